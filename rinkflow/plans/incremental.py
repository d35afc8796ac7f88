"""Incremental silver and gold maintenance over versioned tables.

``apply_detail_batch`` takes newly landed detail rows and produces the next
state of every silver and gold table:

* games, skater and goalie lines are upserted (new keys insert, matches
  overwrite only their updatable columns);
* goals and stars insert only new keys; penalties are appended per game only
  when the game has none yet;
* players collapse each column to its maximum over the stored row and the
  batch, so any split of the input into batches gives the same table;
* gold groups touched by the batch (games, team-seasons, player-seasons) are
  recomputed in full from silver and replace their old rows.

``apply_media_batch`` and ``apply_global_batch`` do the same for the two
feed tables: media events upsert (the game link, attendance and headlines
update), and a global-feed event's latest copy replaces the stored one.
``relink_media_events`` re-links stored events when games they could match
land later. Media versions are numbered by the table itself, since one run
may write it twice.
``refresh_run`` takes each source past its own arrival mark, so the three
sources advance independently.

Each table's next state is written as a new version; watermarks are stored
only after every table of the run is written, so a failed run is replayed
from the same mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions.text import utc_time
from rinkflow.operators.relational import append_new_groups, upsert, without_keys
from rinkflow.operators.state import VersionedTable, Watermarks
from rinkflow.plans import feeds, gold, silver
from rinkflow.plans.logs import since_watermark

SKATER_UPDATES = ["goals", "assists", "points", "plus_minus", "toi"]
GOALIE_UPDATES = ["saves", "goals_against", "toi"]
PLAYER_COLUMNS = ["first_name", "last_name", "full_name", "position", "sweater_no"]
MEDIA_UPDATES = ["game_id", "attendance", "headline", "short_headline"]
DETAIL_TABLES = ("silver_games", "silver_players", "silver_goals", "silver_penalties", "silver_three_stars",
                 "silver_skater_stats", "silver_goalie_stats", "gold_games", "gold_team_seasons",
                 "gold_player_seasons")
FEED_TABLES = ("silver_media_meta", "silver_global_games")


class Warehouse:
    """Versioned silver and gold tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.marks = Watermarks(spark, f"{self.path}/_watermarks")
        self._tables: dict[str, VersionedTable] = {}

    def table(self, name: str) -> VersionedTable:
        if name not in self._tables:
            self._tables[name] = VersionedTable(self.spark, f"{self.path}/{name}")
        return self._tables[name]

    def read(self, name: str, like: DataFrame, before: int) -> DataFrame:
        """State of a table older than version ``before`` (the one a run is
        about to write), or an empty frame shaped like ``like``."""
        df = self.table(name).read_before(before)
        return df if df is not None else like.limit(0)

    def write(self, name: str, df: DataFrame, version: int) -> None:
        self.table(name).write_version(df, version)


def _stamp(df: DataFrame, at: dt.datetime) -> DataFrame:
    ts = utc_time(at)
    return df.withColumns({"loaded_at": ts, "updated_at": ts})


def _insert_new(cur: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    return cur.unionByName(new.join(cur.select(*keys), keys, "left_anti").select(*cur.columns))


def apply_detail_batch(wh: Warehouse, batch: DataFrame, teams: DataFrame, version: int,
                       at: dt.datetime) -> dict[str, int]:
    """Apply newly landed detail rows to every silver and gold table and
    write the results as ``version``. Returns row counts per table."""
    parsed = batch
    if not {"landing", "boxscore"} <= set(batch.columns):
        parsed = silver.parsed_detail(batch).drop("landing_json", "boxscore_json").checkpoint()

    # games: upsert
    new_games = _stamp(silver.silver_games(parsed), at)
    games_cur = wh.read("silver_games", new_games, version)
    games = upsert(games_cur, new_games, "game_id", silver.GAME_UPDATE_COLUMNS, at=utc_time(at))
    wh.write("silver_games", games, version)
    games = wh.table("silver_games").read()
    ids = games.select("game_id")

    # players: column-wise maximum over stored and new rows
    new_players = silver.silver_players(parsed)
    players_cur = wh.read("silver_players", new_players, version)
    players = players_cur.unionByName(new_players).groupBy("player_id").agg(
        *[F.max(c).alias(c) for c in PLAYER_COLUMNS])
    wh.write("silver_players", players, version)

    # children of known games
    def step(name: str, new: DataFrame, how: str, keys=None, updates=None) -> None:
        cur = wh.read(name, new, version)
        if how == "insert":
            nxt = _insert_new(cur, new, keys)
        elif how == "groups":
            nxt = append_new_groups(cur, new, "game_id")
        else:
            nxt = upsert(cur, new, keys, updates)
        wh.write(name, nxt, version)

    step("silver_goals", silver.silver_goals(parsed, ids).select(*silver.GOAL_COLUMNS), "insert",
         ["game_id", "event_id"])
    step("silver_penalties", silver.silver_penalties(parsed, ids), "groups")
    step("silver_three_stars", silver.silver_three_stars(parsed, ids), "insert", ["game_id", "star_rank"])
    step("silver_skater_stats", silver.silver_skater_stats(parsed, ids), "upsert", ["game_id", "player_id"],
         SKATER_UPDATES)
    step("silver_goalie_stats", silver.silver_goalie_stats(parsed, ids), "upsert", ["game_id", "player_id"],
         GOALIE_UPDATES)

    refresh_gold_groups(wh, parsed.select("game_id"), teams, version)
    return {name: wh.table(name).read().count() for name in DETAIL_TABLES}


def apply_media_batch(wh: Warehouse, landed_media: DataFrame) -> None:
    """Upsert the media events of newly landed media pages. A stored event
    keeps its first copy except for attendance and headlines, which the new
    copy overwrites; every arriving event is then linked again from its
    stored date and home team against the silver games stored so far."""
    new = (feeds.media_events(landed_media).withColumn("game_id", F.lit(None).cast("bigint"))
           .select(*feeds.MEDIA_META_COLUMNS))
    cur = wh.table("silver_media_meta").read()
    merged = new if cur is None else upsert(cur, new, "media_game_id",
                                            [c for c in MEDIA_UPDATES if c != "game_id"])
    games = wh.table("silver_games").read()
    if games is not None:
        seen = merged.join(new.select("media_game_id"), "media_game_id", "left_semi")
        links = feeds.link_media_events(seen, games).select(
            "media_game_id", F.col("game_id").alias("_link"), F.lit(True).alias("_seen"))
        merged = (merged.join(links, "media_game_id", "left")
                        .withColumn("game_id", F.when(F.col("_seen"), F.col("_link")).otherwise(F.col("game_id")))
                        .select(*feeds.MEDIA_META_COLUMNS))
    wh.table("silver_media_meta").write(merged)


def relink_media_events(wh: Warehouse, landed: DataFrame) -> None:
    """Re-link stored media events whose date and home team match a newly
    landed game. Links are computed against all silver games, and games are
    only ever added, so an event whose (date, team) saw no new game keeps a
    link that already equals a full load's."""
    cur = wh.table("silver_media_meta").read()
    games = wh.table("silver_games").read()
    if cur is None or games is None:
        return
    keys = landed.select("game_date", F.explode(F.array("home_team", "away_team")).alias("home_team_abbrev"))
    touched = cur.join(keys.distinct(), ["game_date", "home_team_abbrev"], "left_semi")
    links = feeds.link_media_events(touched, games).select("media_game_id", F.col("game_id").alias("_link"))
    nxt = (cur.join(links, "media_game_id", "left")
              .withColumn("game_id", F.coalesce(F.col("_link"), F.col("game_id"))).select(*cur.columns))
    wh.table("silver_media_meta").write(nxt)


def apply_global_batch(wh: Warehouse, pages: DataFrame, version: int) -> None:
    """Merge newly fetched global-feed pages: per event the latest copy in the
    batch replaces the stored row. Batches arrive in fetch order, so the
    result equals a full load of every page seen so far."""
    new = feeds.silver_global_games(pages)
    cur = wh.table("silver_global_games").read_before(version)
    wh.write("silver_global_games", new if cur is None else without_keys(cur, new, "event_id").unionByName(new),
             version)


def renamed_seasons(stored: DataFrame, players: DataFrame) -> DataFrame:
    """(player_id, season) of stored player-seasons whose name or position has changed since."""
    now = players.select("player_id", F.col("full_name").alias("new_name"), F.col("position").alias("new_position"))
    return stored.join(now, "player_id").where(
        "not (full_name <=> new_name and position_code <=> new_position)").select("player_id", "season")


def refresh_gold_groups(wh: Warehouse, changed_games: DataFrame, teams: DataFrame, version: int) -> None:
    """Recompute every gold group touched by ``changed_games`` in full from
    silver and replace its rows (never add a batch's partial sums to old
    totals)."""
    games = wh.table("silver_games").read().drop("loaded_at", "updated_at")
    penalties = wh.table("silver_penalties").read()
    stars = wh.table("silver_three_stars").read()
    skaters = wh.table("silver_skater_stats").read().drop("loaded_at", "updated_at")
    players = wh.table("silver_players").read()

    touched = games.join(changed_games.distinct(), "game_id", "left_semi")
    g_new = gold.gold_games(touched, teams, penalties, stars)
    g_cur = wh.read("gold_games", g_new, version)
    wh.write("gold_games", without_keys(g_cur, touched, "game_id").unionByName(g_new), version)

    team_keys = gold.team_games(touched).select("team_abbrev", "season").distinct()
    team_games = gold.team_games(games).join(team_keys, ["team_abbrev", "season"], "left_semi") \
        .select("game_id").distinct()
    t_new = gold.team_season_summary(games.join(team_games, "game_id", "left_semi"), teams) \
        .join(team_keys, ["team_abbrev", "season"], "left_semi")
    t_cur = wh.read("gold_team_seasons", t_new, version)
    wh.write("gold_team_seasons", without_keys(t_cur, team_keys, ["team_abbrev", "season"]).unionByName(t_new),
             version)

    p_keys = (skaters.join(touched.select("game_id", "season"), "game_id")
              .select("player_id", "season").distinct())
    stored = wh.table("gold_player_seasons").read_before(version)
    if stored is not None:   # names and positions cover all games, so a change reaches every season
        p_keys = p_keys.union(renamed_seasons(stored, players)).distinct()
    lines = skaters.join(games.select("game_id", "season"), "game_id") \
        .join(p_keys, ["player_id", "season"], "left_semi").drop("season")
    p_new = gold.player_season_stats(lines, games, players)
    p_cur = wh.read("gold_player_seasons", p_new, version)
    wh.write("gold_player_seasons", without_keys(p_cur, p_keys, ["player_id", "season"]).unionByName(p_new),
             version)


def refresh_run(wh: Warehouse, sources: dict[str, DataFrame], teams: DataFrame, upto: dt.datetime | None,
                at: dt.datetime) -> dict[str, int]:
    """One incremental run over up to three sources, each a frame with a
    ``loaded_at`` arrival column: ``detail`` (landed detail rows), ``media``
    (landed media pages) and ``global`` (raw global-feed pages). Every source
    is cut past its stored mark (and up to ``upto``) and applied in that
    order, so media events link to games of the same run; the marks of
    sources with new rows advance only after all tables are written.
    Returns row counts per table and ``{source}_batch_rows``."""
    marks = wh.marks.read()
    runs = wh.marks.runs()
    counts: dict[str, int] = {}
    new_marks: dict[str, dt.datetime] = {}
    for name in ("detail", "media", "global"):
        if name not in sources:
            continue
        batch = since_watermark(sources[name], marks.get(name), upto=upto).checkpoint()
        n = batch.count()
        counts[f"{name}_batch_rows"] = n
        if n == 0:
            continue
        version = runs.get(name, 0) + 1
        if name == "detail":
            counts.update(apply_detail_batch(wh, batch, teams, version, at))
            relink_media_events(wh, batch)
        elif name == "media":
            apply_media_batch(wh, batch)
        else:
            apply_global_batch(wh, batch, version)
        new_marks[name] = batch.agg(F.max("loaded_at")).first()[0]
    for name in FEED_TABLES:
        t = wh.table(name).read()
        if t is not None:
            counts[name] = t.count()
    if new_marks:
        wh.marks.store(new_marks, at)
    return counts
