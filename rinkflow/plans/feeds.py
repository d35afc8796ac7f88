"""Scoreboard, media and global-feed tables, and fetch planning.

All of these flatten page payloads row-locally (``posexplode`` of the item
array) and aggregate with map-side combining, so a day repeated under many
offsets or fetches costs one partial row per input partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.operators.relational import pick_per_key


def _items(pages: DataFrame, payload: str, path: str, carry: Sequence[str]) -> DataFrame:
    return pages.select(*carry, F.posexplode(J.get_array(J.parse(payload), path)).alias("pos", "e"))


def _ts(text: Column) -> Column:
    return F.try_to_timestamp(F.regexp_replace(text, "Z$", "")).cast("timestamp_ntz")


def scoreboard_games(landed: DataFrame) -> DataFrame:
    """One row per game listed on a landed scoreboard page."""
    e = _items(landed, "raw_response", "$.games", ["game_date", "page_no"])
    return e.select(
        "game_date", "page_no", F.col("pos").cast("int").alias("pos"),
        J.get_long("e", "$.id").alias("game_id"),
        J.get_int("e", "$.season").alias("season"),
        J.get_int("e", "$.gameType").alias("game_type"),
        F.try_to_date(J.get_str("e", "$.gameDate")).alias("element_date"),
        _ts(J.get_str("e", "$.startTimeUTC")).alias("start_time_utc"),
        J.get_str("e", "$.gameState").alias("game_state"),
        J.get_str("e", "$.venue.default").alias("venue"),
        J.get_str("e", "$.homeTeam.abbrev").alias("home_team"),
        J.get_str("e", "$.awayTeam.abbrev").alias("away_team"),
        J.get_str("e", "$.homeTeam.commonName.default").alias("home_name"),
        J.get_str("e", "$.awayTeam.commonName.default").alias("away_name"),
        J.get_int("e", "$.homeTeam.score").alias("home_score"),
        J.get_int("e", "$.awayTeam.score").alias("away_score"),
        J.get_int("e", "$.homeTeam.sog").alias("home_sog"),
        J.get_int("e", "$.awayTeam.sog").alias("away_sog"),
        J.get_int("e", "$.period").alias("period"),
        J.get_str("e", "$.gameOutcome.lastPeriodType").alias("last_period_type"),
    )


def scoreboard_elements(pages: DataFrame) -> DataFrame:
    """Game elements of every readable raw scoreboard page (no dedup)."""
    e = _items(pages, "payload", "$.games", ["page_id", "game_date", "page_no", "fetched_at"])
    return e.select(
        "page_id", "game_date", "page_no", "fetched_at", "pos",
        J.get_long("e", "$.id").alias("game_id"),
        J.get_int("e", "$.season").alias("season"),
        J.get_int("e", "$.gameType").alias("game_type"),
        J.get_str("e", "$.gameState").alias("game_state"),
        F.try_to_date(J.get_str("e", "$.gameDate")).alias("element_date"),
        J.get_str("e", "$.homeTeam.abbrev").alias("home_team"),
        J.get_str("e", "$.awayTeam.abbrev").alias("away_team"),
    )


def season_dates(pages: DataFrame) -> DataFrame:
    """Distinct dates with a finished regular-season game on any scoreboard,
    with the smallest season shown for that date."""
    e = scoreboard_elements(pages)
    q = e.filter((F.col("game_type") == 2) & F.col("game_state").isin("OFF", "FINAL")
                 & F.col("element_date").isNotNull())
    return q.groupBy(F.col("element_date").alias("game_date")).agg(F.min("season").alias("season"))


def pending_games(pages: DataFrame, landed_detail: DataFrame) -> DataFrame:
    """Finished regular-season scoreboard games with no landed detail yet; a
    game on several pages takes its copy from the earliest fetched page."""
    e = scoreboard_elements(pages).filter(
        (F.col("game_type") == 2) & F.col("game_state").isin("OFF", "FINAL", "F") & F.col("game_id").isNotNull())
    todo = e.join(landed_detail.select("game_id"), "game_id", "left_anti")
    first = pick_per_key(todo.select("game_id", "fetched_at", "page_id", "pos", "element_date", "home_team",
                                     "away_team"), "game_id", ["fetched_at", "page_id", "pos"])
    return first.select("game_id", F.col("element_date").alias("game_date"), "home_team", "away_team")


def docs_for_season(pages: DataFrame, season: int) -> DataFrame:
    """Scoreboard pages listing at least one game of ``season``."""
    games = J.get_array(J.parse("payload"), "$.games")
    n = F.size(F.filter(games, lambda g: J.get_int(g, "$.season") == season))
    return (pages.select("page_id", "game_date", "page_no", F.when(games.isNotNull(), n).alias("n_in_season"))
                 .filter(F.col("n_in_season") > 0)
                 .select("page_id", "game_date", "page_no", F.col("n_in_season").cast("int")))


def plan_backfill(spark: SparkSession, ranges: Sequence[tuple[dt.date, dt.date]], as_of: dt.date,
                  pages: DataFrame) -> DataFrame:
    """Dates of the inclusive ``ranges`` up to ``as_of`` that have no readable
    scoreboard yet. Ranges starting after ``as_of`` contribute nothing."""
    r = spark.createDataFrame(list(ranges), "start date, end date")
    stop = F.least(F.col("end"), F.lit(as_of))
    wanted = (r.filter(F.col("start") <= F.lit(as_of)).filter(F.col("start") <= stop)
               .select(F.explode(F.sequence(F.col("start"), stop)).alias("game_date")).distinct())
    loaded = pages.filter(J.looks_like_object("payload")
                          & J.get_array(J.parse("payload"), "$.games").isNotNull()).select("game_date")
    return wanted.join(loaded, "game_date", "left_anti")


def home_game_counts(landed: DataFrame) -> DataFrame:
    """Distinct regular-season games per home team from landed scoreboards,
    most first."""
    g = scoreboard_games(landed).filter(F.col("game_type") == 2)
    return (g.groupBy("home_team").agg(F.count_distinct("game_id").alias("n_games"))
             .orderBy(F.col("n_games").desc(), F.col("home_team").asc_nulls_first()))


# ---- media scoreboards -------------------------------------------------------

def media_events(landed: DataFrame) -> DataFrame:
    """Events of landed media pages with sides chosen by ``homeAway``; an event
    on several pages keeps the earliest page's copy."""
    e = _items(landed, "raw_response", "$.events", ["game_date", "page_no", "loaded_at"])
    comp = J.node("e", "$.competitions[0]")
    competitors = J.get_array(comp, "$.competitors")
    home = F.get(F.filter(competitors, lambda c: J.get_str(c, "$.homeAway") == "home"), 0)
    away = F.get(F.filter(competitors, lambda c: J.get_str(c, "$.homeAway") == "away"), 0)
    rows = e.select(
        "loaded_at", F.col("game_date").alias("_page_date"), "page_no", "pos",
        J.get_str("e", "$.id").alias("media_game_id"),
        F.try_to_date(F.substring(J.get_str("e", "$.date"), 1, 10)).alias("game_date"),
        J.get_str(home, "$.team.abbreviation").alias("home_team_abbrev"),
        J.get_str(away, "$.team.abbreviation").alias("away_team_abbrev"),
        J.get_str(home, "$.score").alias("home_score"),
        J.get_str(away, "$.score").alias("away_score"),
        J.get_str(comp, "$.venue.fullName").alias("venue_name"),
        J.get_str(comp, "$.venue.address.city").alias("venue_city"),
        J.get_int(comp, "$.attendance").alias("attendance"),
        J.get_int(comp, "$.status.period").alias("period"),
        J.get_str(comp, "$.status.type.name").alias("game_status"),
        J.get_str(comp, "$.broadcasts[0].names[0]").alias("broadcast"),
        J.get_str(comp, "$.headlines[0].description").alias("headline"),
        J.get_str(comp, "$.headlines[0].shortLinkText").alias("short_headline"),
    ).filter(F.col("media_game_id").isNotNull())
    return pick_per_key(rows, "media_game_id", ["loaded_at", "_page_date", "page_no", "pos"]).drop(
        "loaded_at", "_page_date", "page_no", "pos")


def link_media_events(events: DataFrame, games: DataFrame) -> DataFrame:
    """Match each media event to the lowest game id played that date with the
    event's home team on either side; NULL when none.

    The OR condition is rewritten as an equi join: each game becomes one row
    per distinct team, grouped by (date, team) before joining.
    """
    sides = games.select("game_id", "game_date",
                         F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    cand = sides.groupBy("game_date", "team").agg(F.min("game_id").alias("game_id"),
                                                 F.count_distinct("game_id").alias("n_candidates"))
    ev = events.select("media_game_id", F.col("game_date").alias("event_date"), "home_team_abbrev")
    j = ev.join(cand, (ev.event_date == cand.game_date) & (ev.home_team_abbrev == cand.team), "left")
    return j.select("media_game_id", "event_date", "home_team_abbrev", "game_id",
                    F.coalesce(F.col("n_candidates"), F.lit(0)).cast("int").alias("n_candidates"))


MEDIA_META_COLUMNS = ["media_game_id", "game_date", "home_team_abbrev", "away_team_abbrev", "home_score",
                      "away_score", "venue_name", "venue_city", "attendance", "period", "game_status",
                      "broadcast", "headline", "short_headline", "game_id"]


def silver_media_meta(landed_media: DataFrame, games: DataFrame) -> DataFrame:
    """Media metadata per event, linked to at most one game."""
    ev = media_events(landed_media)
    link = link_media_events(ev, games).select("media_game_id", "game_id")
    return ev.join(link, "media_game_id", "left").select(*MEDIA_META_COLUMNS)


def raw_media_games(landed: DataFrame) -> DataFrame:
    """Media events as listed, competitor 0 taken as home and 1 as away."""
    e = _items(landed, "raw_response", "$.events", ["game_date", "page_no"])
    return e.select(
        "game_date", "page_no", F.col("pos").cast("int").alias("pos"),
        J.get_str("e", "$.id").alias("event_id"),
        J.get_str("e", "$.name").alias("event_name"),
        J.get_str("e", "$.shortName").alias("short_name"),
        J.get_int("e", "$.season.year").alias("season_year"),
        J.get_str("e", "$.competitions[0].status.type.detail").alias("status_detail"),
        J.get_int("e", "$.competitions[0].attendance").alias("attendance"),
        J.get_str("e", "$.competitions[0].venue.fullName").alias("venue_name"),
        J.get_str("e", "$.competitions[0].competitors[0].team.abbreviation").alias("home_abbrev"),
        J.get_str("e", "$.competitions[0].competitors[0].score").alias("home_score"),
        J.get_str("e", "$.competitions[0].competitors[1].team.abbreviation").alias("away_abbrev"),
        J.get_str("e", "$.competitions[0].competitors[1].score").alias("away_score"),
    )


# ---- global feed -------------------------------------------------------------

def global_elements(pages: DataFrame) -> DataFrame:
    """Elements of every raw global-feed row whose payload is a JSON array."""
    ok = pages.filter(J.looks_like_array("payload"))
    return _items(ok, "payload", "$", ["page_id", "game_date", "api_offset", "page_no", "fetched_at"])


GLOBAL_FIELDS = [("event_id", "eventId"), ("tournament_id", "tournamentId"),
                 ("tournament_name", "tournamentName"), ("tournament_type", "tournamentType"),
                 ("home_name", "homeName"), ("away_name", "awayName"),
                 ("home_score", "homeScore"), ("away_score", "awayScore"),
                 ("home_p1", "homeResultPeriod1"), ("home_p2", "homeResultPeriod2"),
                 ("home_p3", "homeResultPeriod3"), ("away_p1", "awayResultPeriod1"),
                 ("away_p2", "awayResultPeriod2"), ("away_p3", "awayResultPeriod3"),
                 ("event_stage", "eventStage"), ("winner", "winner"), ("start_utc", "startDateTimeUtc")]


def global_game_rows(elements: DataFrame) -> DataFrame:
    return elements.select(
        "fetched_at", "page_id", "pos", "game_date",
        *[J.get_str("e", f"$.{src}").alias(dst) for dst, src in GLOBAL_FIELDS])


def silver_global_games(pages: DataFrame) -> DataFrame:
    """One row per global-feed event; the copy from the latest fetch wins."""
    rows = global_game_rows(global_elements(pages)).filter(F.col("event_id").isNotNull())
    rows = rows.withColumn("_neg_pos", -F.col("pos"))
    latest = pick_per_key(rows.drop("pos"), "event_id", ["fetched_at", "page_id", "_neg_pos"], latest=True)
    return latest.select(*[d for d, _ in GLOBAL_FIELDS], "game_date")


def raw_global_games(landed: DataFrame) -> DataFrame:
    """Every element of landed global-feed rows, duplicates across offsets kept."""
    e = _items(landed, "raw_response", "$", ["game_date", "api_offset", "page_no"])
    return e.select(
        "game_date", "api_offset", "page_no", F.col("pos").cast("int").alias("pos"),
        J.get_str("e", "$.eventId").alias("event_id"),
        J.get_str("e", "$.tournamentName").alias("tournament_name"),
        J.get_str("e", "$.homeName").alias("home_name"),
        J.get_str("e", "$.awayName").alias("away_name"),
        J.get_str("e", "$.home3CharName").alias("home_short"),
        J.get_str("e", "$.away3CharName").alias("away_short"),
        J.get_str("e", "$.homeScore").alias("home_score"),
        J.get_str("e", "$.awayScore").alias("away_score"),
        J.get_str("e", "$.winner").alias("winner"),
        J.get_str("e", "$.eventStage").alias("event_stage"),
        J.get_long("e", "$.startUtime").alias("start_utime"),
    )


def feed_volume(pages: DataFrame) -> DataFrame:
    """Distinct events and feed rows per date over readable array payloads."""
    ok = pages.filter(J.looks_like_array("payload") & J.get_array(J.parse("payload"), "$").isNotNull())
    rows = ok.groupBy("game_date").agg(F.count(F.lit(1)).alias("n_rows"))
    ev = (ok.select("game_date", F.explode(J.get_array(J.parse("payload"), "$")).alias("e"))
            .select("game_date", J.get_str("e", "$.eventId").alias("event_id"))
            .groupBy("game_date").agg(F.count_distinct("event_id").alias("n_events")))
    return rows.join(ev, "game_date", "left").select(
        "game_date", F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        F.col("n_rows").cast("bigint"))


# Event stage ids of the global feed and their labels.
STAGE_LABELS = {1: "SCHEDULED", 2: "LIVE", 3: "FINISHED", 6: "EXTRA_TIME", 14: "FIRST_PERIOD",
                15: "SECOND_PERIOD", 16: "THIRD_PERIOD", 38: "HALF_TIME", 242: "FULL_TIME"}


def stage_codes(pages: DataFrame) -> DataFrame:
    """Distinct integer stage ids of global-feed elements with their labels."""
    e = global_elements(pages).select(J.get_str("e", "$.eventStageId").alias("raw"))
    ids = e.select(F.when(F.col("raw").rlike(r"^\s*-?\d+\s*$"), F.trim("raw").try_cast("int")).alias("stage_id"))
    counts = ids.filter(F.col("stage_id").isNotNull()).groupBy("stage_id").agg(F.count(F.lit(1)).alias("n_elements"))
    labels = F.create_map(*[x for k, v in STAGE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return counts.select("stage_id", F.coalesce(F.try_element_at(labels, F.col("stage_id")), F.lit("UNKNOWN"))
                         .alias("label"), "n_elements")


# Reference SQL (DuckDB): distinct events and rows per date of the global feed.
FEED_VOLUME_SQL = """
WITH ok AS (SELECT * FROM global_feed_pages WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'),
ev AS (SELECT ok.game_date, json_extract_string(e.value, '$.eventId') AS event_id FROM ok, json_each(ok.payload) e)
SELECT r.game_date, coalesce(v.n_events, 0) AS n_events, r.n_rows
FROM (SELECT game_date, count(*) AS n_rows FROM ok GROUP BY game_date) r
LEFT JOIN (SELECT game_date, count(DISTINCT event_id) AS n_events FROM ev GROUP BY game_date) v
  ON r.game_date = v.game_date
"""

# Reference SQL (DuckDB): dates with a finished regular-season game.
SEASON_DATES_SQL = """
WITH e AS (
  SELECT g.value AS e FROM scoreboard_pages s, json_each(s.payload, '$.games') g
  WHERE json_valid(s.payload) AND json_type(s.payload, '$.games') = 'ARRAY'
)
SELECT TRY_CAST(json_extract_string(e, '$.gameDate') AS DATE) AS game_date,
       min(TRY_CAST(json_extract_string(e, '$.season') AS INTEGER)) AS season
FROM e
WHERE TRY_CAST(json_extract_string(e, '$.gameType') AS INTEGER) = 2
  AND json_extract_string(e, '$.gameState') IN ('OFF', 'FINAL')
  AND TRY_CAST(json_extract_string(e, '$.gameDate') AS DATE) IS NOT NULL
GROUP BY 1
"""

# Reference SQL (DuckDB): scoreboard dates to fetch for the standard ranges
# (2021-10-01..2022-06-30 and 2025-12-20..2026-02-01) as of 2026-01-08.
PLAN_BACKFILL_SQL = """
WITH r(s, e) AS (VALUES (DATE '2021-10-01', DATE '2022-06-30'), (DATE '2025-12-20', DATE '2026-02-01')),
wanted AS (
  SELECT DISTINCT CAST(d AS DATE) AS game_date
  FROM r, generate_series(CAST(s AS TIMESTAMP), CAST(least(e, DATE '2026-01-08') AS TIMESTAMP), INTERVAL 1 DAY) t(d)
  WHERE s <= DATE '2026-01-08'
)
SELECT game_date FROM wanted
WHERE game_date NOT IN (
  SELECT game_date FROM scoreboard_pages
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.games') = 'ARRAY')
"""

# Reference SQL (DuckDB): one row per global-feed event, latest fetch wins.
SILVER_GLOBAL_GAMES_SQL = """
WITH e AS (
  SELECT p.page_id, p.fetched_at, p.game_date, CAST(x.key AS INTEGER) AS pos, x.value AS e
  FROM global_feed_pages p, json_each(p.payload) x
  WHERE json_valid(p.payload) AND json_type(p.payload) = 'ARRAY'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY json_extract_string(e, '$.eventId')
                               ORDER BY fetched_at DESC, page_id DESC, pos) AS rn
  FROM e WHERE json_extract_string(e, '$.eventId') IS NOT NULL
)
SELECT json_extract_string(e, '$.eventId') AS event_id, json_extract_string(e, '$.tournamentId') AS tournament_id,
       json_extract_string(e, '$.tournamentName') AS tournament_name,
       json_extract_string(e, '$.tournamentType') AS tournament_type,
       json_extract_string(e, '$.homeName') AS home_name, json_extract_string(e, '$.awayName') AS away_name,
       json_extract_string(e, '$.homeScore') AS home_score, json_extract_string(e, '$.awayScore') AS away_score,
       json_extract_string(e, '$.homeResultPeriod1') AS home_p1, json_extract_string(e, '$.homeResultPeriod2') AS home_p2,
       json_extract_string(e, '$.homeResultPeriod3') AS home_p3, json_extract_string(e, '$.awayResultPeriod1') AS away_p1,
       json_extract_string(e, '$.awayResultPeriod2') AS away_p2, json_extract_string(e, '$.awayResultPeriod3') AS away_p3,
       json_extract_string(e, '$.eventStage') AS event_stage, json_extract_string(e, '$.winner') AS winner,
       json_extract_string(e, '$.startDateTimeUtc') AS start_utc, game_date
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB): integer stage ids of global-feed elements.
STAGE_CODES_SQL = """
WITH e AS (
  SELECT TRY_CAST(trim(json_extract_string(x.value, '$.eventStageId')) AS INTEGER) AS stage_id
  FROM global_feed_pages p, json_each(p.payload) x
  WHERE json_valid(p.payload) AND json_type(p.payload) = 'ARRAY'
    AND regexp_matches(json_extract_string(x.value, '$.eventStageId'), '^\\s*-?\\d+\\s*$')
)
SELECT stage_id,
       CASE stage_id WHEN 1 THEN 'SCHEDULED' WHEN 2 THEN 'LIVE' WHEN 3 THEN 'FINISHED' WHEN 6 THEN 'EXTRA_TIME'
         WHEN 14 THEN 'FIRST_PERIOD' WHEN 15 THEN 'SECOND_PERIOD' WHEN 16 THEN 'THIRD_PERIOD'
         WHEN 38 THEN 'HALF_TIME' WHEN 242 THEN 'FULL_TIME' ELSE 'UNKNOWN' END AS label,
       count(*) AS n_elements
FROM e WHERE stage_id IS NOT NULL GROUP BY stage_id
"""

# Reference SQL (DuckDB): scoreboard pages listing a game of season 20242025.
DOCS_FOR_SEASON_SQL = """
SELECT page_id, game_date, page_no, CAST(count(*) AS INTEGER) AS n_in_season
FROM scoreboard_pages p, json_each(p.payload, '$.games') g
WHERE json_valid(p.payload) AND json_type(p.payload, '$.games') = 'ARRAY'
  AND TRY_CAST(json_extract_string(g.value, '$.season') AS INTEGER) = 20242025
GROUP BY page_id, game_date, page_no
"""
