"""Silver layer: typed tables flattened from landed JSON documents.

Each document is parsed once into a Variant and read by path. Child arrays are
flattened with ``posexplode`` so document order is available for "first
occurrence wins" rules, and the roster groups of a boxscore are stacked in a
single pass (one ``concat`` of tagged arrays) rather than one scan per group.
Flattening is row-local, so it never shuffles; only the per-key dedups
(map-side combined) and the known-game semi joins do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.functions.text import before_last_word, last_word
from rinkflow.operators.relational import pick_per_key, with_parent

FINISHED_STATES = ("OFF", "FINAL")
REGULAR_SEASON = 2

GAME_COLUMNS = ["game_id", "game_date", "start_time_utc", "season", "game_type", "home_team", "away_team",
                "home_score", "away_score", "home_sog", "away_sog", "last_period_type", "venue",
                "venue_location", "game_state"]
# Columns a later summary fetch may overwrite on an existing game.
GAME_UPDATE_COLUMNS = ["home_score", "away_score", "home_sog", "away_sog", "game_state", "last_period_type"]


def finished_games(df: DataFrame, states=FINISHED_STATES, game_type: int = REGULAR_SEASON) -> DataFrame:
    """Finished games of one type with an id and both teams present."""
    return df.filter((F.col("game_type") == game_type) & F.col("game_state").isin(*states)
                     & F.col("game_id").isNotNull() & F.col("home_team").isNotNull()
                     & F.col("away_team").isNotNull())


def parsed_detail(detail: DataFrame) -> DataFrame:
    """Landed detail with both documents parsed once into Variant columns
    ``landing`` and ``boxscore``; every silver table reads these."""
    add = {}
    if "landing" not in detail.columns and "landing_json" in detail.columns:
        add["landing"] = J.parse("landing_json")
    if "boxscore" not in detail.columns and "boxscore_json" in detail.columns:
        add["boxscore"] = J.parse("boxscore_json")
    return detail.withColumns(add) if add else detail


def game_rows(detail: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed game header rows from summary documents (no filter)."""
    detail = parsed_detail(detail)
    v = F.col("landing")
    start = F.regexp_replace(J.get_str(v, "$.startTimeUTC"), "Z$", "")
    return detail.select(
        "game_id",
        F.try_to_date(J.get_str(v, "$.gameDate")).alias("game_date"),
        F.try_to_timestamp(start).cast("timestamp_ntz").alias("start_time_utc"),
        J.get_int(v, "$.season").alias("season"),
        J.get_int(v, "$.gameType").alias("game_type"),
        J.get_str(v, "$.homeTeam.abbrev").alias("home_team"),
        J.get_str(v, "$.awayTeam.abbrev").alias("away_team"),
        J.get_int(v, "$.homeTeam.score").alias("home_score"),
        J.get_int(v, "$.awayTeam.score").alias("away_score"),
        J.get_int(v, "$.homeTeam.sog").alias("home_sog"),
        J.get_int(v, "$.awayTeam.sog").alias("away_sog"),
        J.get_str(v, "$.periodDescriptor.periodType").alias("last_period_type"),
        J.get_str(v, "$.venue.default").alias("venue"),
        J.get_str(v, "$.venueLocation.default").alias("venue_location"),
        J.get_str(v, "$.gameState").alias("game_state"),
        *(extra or []),
    )


def silver_games(detail: DataFrame) -> DataFrame:
    """Finished regular-season games from landed detail, one row per game."""
    return finished_games(game_rows(detail)).select(*GAME_COLUMNS)


def _known(detail: DataFrame, games: DataFrame | None) -> DataFrame:
    detail = parsed_detail(detail)
    return detail if games is None else with_parent(detail, games, "game_id")


def _tagged(arr: Column, **tags) -> Column:
    """Wrap each element of a Variant array in a struct with constant tags."""
    return F.transform(arr, lambda e: F.struct(*[F.lit(v).alias(k) for k, v in tags.items()], e.alias("e")))


def roster_lines(detail: DataFrame, groups: tuple[str, ...], entry: str = "variant", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per roster entry of the chosen groups on both sides, in document
    order (home before away, groups in the order given), tagged with side,
    team and group. A missing group contributes nothing. ``entry`` is the type of
    column ``e``: a struct reads all its fields at once, which is faster than
    looking up one after the other in a Variant. Every line gets the ``carry`` columns
    of its game."""
    detail = parsed_detail(detail)
    v = F.col("boxscore")
    arrays = []
    for side_key, tag in (("homeTeam", "H"), ("awayTeam", "A")):
        for g in groups:
            entries = F.try_variant_get(v, f"$.playerByGameStats.{side_key}.{g}", f"array<{entry}>")
            arrays.append(_tagged(F.coalesce(entries, F.array().cast(f"array<{entry}>")), home_away=tag, grp=g))
    home = J.get_str(v, "$.homeTeam.abbrev")
    away = J.get_str(v, "$.awayTeam.abbrev")
    return (detail.select("game_id", *carry, home.alias("_home"), away.alias("_away"),
                          F.posexplode(F.concat(*arrays)).alias("pos", "x"))
                  .select("game_id", *carry, "pos", F.col("x.home_away").alias("home_away"), F.col("x.grp").alias("grp"),
                          F.when(F.col("x.home_away") == "H", F.col("_home")).otherwise(F.col("_away"))
                          .alias("team_abbrev"),
                          F.col("x.e").alias("e")))


def silver_players(detail: DataFrame) -> DataFrame:
    """One row per player over all boxscore rosters, every column collapsed to
    its maximum across appearances."""
    lines = roster_lines(detail, ("forwards", "defense", "goalies"),
                         "struct<playerId: bigint, name: struct<default: variant>, position: variant, sweaterNumber: int>")
    full = F.trim(J.get_str("e.name.default"))
    rows = lines.select(
        F.col("e.playerId").alias("player_id"),
        before_last_word(full).alias("first_name"),
        last_word(full).alias("last_name"),
        full.alias("full_name"),
        F.when(F.col("grp") == "goalies", F.lit("G")).otherwise(J.get_str("e.position")).alias("position"),
        F.col("e.sweaterNumber").alias("sweater_no"),
    ).filter(F.col("player_id").isNotNull())
    return rows.groupBy("player_id").agg(
        *[F.max(c).alias(c) for c in ("first_name", "last_name", "full_name", "position", "sweater_no")])


def silver_goals(detail: DataFrame, games: DataFrame | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per goal with an event id, first occurrence per (game, event), with
    the ``carry`` columns of its game."""
    d = _known(detail, games).select("game_id", *carry, F.col("landing").alias("v"))
    periods = d.select("game_id", *carry, F.posexplode(J.get_array("v", "$.summary.scoring")).alias("ppos", "per"))
    goals = periods.select("game_id", *carry, "ppos", J.get_int("per", "$.periodDescriptor.number").alias("period"),
                           F.posexplode(J.get_array("per", "$.goals")).alias("gpos", "g"))
    rows = goals.select(
        "game_id", *carry, "ppos", "gpos",
        J.get_int("g", "$.eventId").alias("event_id"),
        "period",
        J.get_str("g", "$.timeInPeriod").alias("time_in_period"),
        J.get_str("g", "$.teamAbbrev.default").alias("team_abbrev"),
        J.get_str("g", "$.strength").alias("strength"),
        J.get_str("g", "$.shotType").alias("shot_type"),
        J.get_long("g", "$.playerId").alias("scorer_id"),
        J.get_str("g", "$.firstName.default").alias("scorer_first"),
        J.get_str("g", "$.lastName.default").alias("scorer_last"),
        J.get_int("g", "$.homeScore").alias("home_score"),
        J.get_int("g", "$.awayScore").alias("away_score"),
        J.get_int("g", "$.goalsToDate").alias("goals_to_date"),
        J.get_long("g", "$.assists[0].playerId").alias("assist1_id"),
        J.get_str("g", "$.assists[0].firstName.default").alias("assist1_first"),
        J.get_str("g", "$.assists[0].lastName.default").alias("assist1_last"),
        J.get_long("g", "$.assists[1].playerId").alias("assist2_id"),
        J.get_str("g", "$.assists[1].firstName.default").alias("assist2_first"),
        J.get_str("g", "$.assists[1].lastName.default").alias("assist2_last"),
        J.get_str("g", "$.highlightClipSharingUrl").alias("highlight_url"),
    ).filter(F.col("event_id").isNotNull())
    return pick_per_key(rows, ["game_id", "event_id"], ["ppos", "gpos"]).drop("ppos", "gpos")


def raw_goals(detail: DataFrame) -> DataFrame:
    """Every goal of every landed summary with its game, repeated goals and
    those without an event id included. A period without goals gives one row."""
    periods = detail.select("game_id", "game_date", "home_team", "away_team",
                            F.explode(J.get_array("landing", "$.summary.scoring")).alias("per"))
    goals = periods.select("game_id", "game_date", "home_team", "away_team",
                           J.get_int("per", "$.periodDescriptor.number").alias("period_num"),
                           F.explode_outer(J.get_array("per", "$.goals")).alias("g"))
    text = {"scorer_first": "$.firstName.default", "scorer_last": "$.lastName.default",
            "team_abbrev": "$.teamAbbrev.default", "time_in_period": "$.timeInPeriod", "strength": "$.strength",
            "shot_type": "$.shotType"}
    number = {"home_score": "$.homeScore", "away_score": "$.awayScore", "goals_to_date": "$.goalsToDate"}
    return goals.select(
        "game_id", "game_date", "home_team", "away_team", "period_num", J.get_int("g", "$.eventId").alias("event_id"),
        J.get_long("g", "$.playerId").alias("scorer_id"), *[J.get_str("g", p).alias(c) for c, p in text.items()],
        *[J.get_int("g", p).alias(c) for c, p in number.items()],
        J.get_str("g", "$.highlightClipSharingUrl").alias("highlight_url"))


GOAL_COLUMNS = ["game_id", "event_id", "period", "time_in_period", "team_abbrev", "strength", "shot_type",
                "scorer_id", "scorer_first", "scorer_last", "home_score", "away_score", "goals_to_date",
                "assist1_id", "assist1_first", "assist1_last", "assist2_id", "assist2_first", "assist2_last",
                "highlight_url"]


def penalty_rows(detail: DataFrame, games: DataFrame | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per penalty with its ``position`` in the summary, counted from 0
    over all periods, and the ``carry`` columns of its game. Periods without
    penalties give no row."""
    d = _known(detail, games).select("game_id", *carry, F.col("landing").alias("v"))
    listed = F.flatten(F.transform(J.get_array_or_empty("v", "$.summary.penalties"), lambda per: F.transform(
        J.get_array_or_empty(per, "$.penalties"),
        lambda p: F.struct(J.get_int(per, "$.periodDescriptor.number").alias("period"), p.alias("p")))))
    pens = d.select("game_id", *carry, F.posexplode(listed).alias("position", "x")).select("game_id", *carry, "position", "x.*")
    return pens.select(
        "game_id", *carry, "position", "period",
        J.get_str("p", "$.timeInPeriod").alias("time_in_period"),
        J.get_str("p", "$.teamAbbrev.default").alias("team_abbrev"),
        J.get_str("p", "$.type").alias("penalty_type"),
        J.get_int("p", "$.duration").alias("duration"),
        J.get_str("p", "$.descKey").alias("desc_key"),
        J.get_str("p", "$.committedByPlayer.firstName.default").alias("penalized_first"),
        J.get_str("p", "$.committedByPlayer.lastName.default").alias("penalized_last"),
        J.get_int("p", "$.committedByPlayer.sweaterNumber").alias("penalized_no"),
        J.get_str("p", "$.drawnBy.firstName.default").alias("drawn_first"),
        J.get_str("p", "$.drawnBy.lastName.default").alias("drawn_last"),
        J.get_int("p", "$.drawnBy.sweaterNumber").alias("drawn_no"),
    )


def silver_penalties(detail: DataFrame, games: DataFrame | None) -> DataFrame:
    """One row per penalty (a multiset: identical penalties stay separate)."""
    return penalty_rows(detail, games).drop("position")


def star_rows(detail: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Three-star elements of summary documents, in document order, with the
    ``carry`` columns of their game row."""
    d = parsed_detail(detail).select("game_id", *carry, F.col("landing").alias("v"))
    stars = d.select("game_id", *carry,
                     F.posexplode(J.get_array("v", "$.summary.threeStars")).alias("spos", "s"))
    return stars.select(
        "game_id", *carry, "spos",
        J.get_int("s", "$.star").alias("star_rank"),
        J.get_long("s", "$.playerId").alias("player_id"),
        J.get_str("s", "$.name.default").alias("player_name"),
        J.get_str("s", "$.teamAbbrev").alias("team_abbrev"),
        J.get_int("s", "$.sweaterNo").alias("sweater_no"),
        J.get_str("s", "$.position").alias("position"),
        J.get_int("s", "$.goals").alias("goals"),
        J.get_int("s", "$.assists").alias("assists"),
        J.get_int("s", "$.points").alias("points"),
    )


def silver_three_stars(detail: DataFrame, games: DataFrame | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per ranked star; a repeated (game, rank) keeps the first."""
    rows = star_rows(_known(detail, games), carry).filter(F.col("star_rank").isNotNull())
    return pick_per_key(rows, ["game_id", "star_rank"], ["spos"]).drop("spos")


SKATER_COUNTERS = [("goals", "goals"), ("assists", "assists"), ("points", "points"),
                   ("plus_minus", "plusMinus"), ("pim", "pim"), ("hits", "hits"),
                   ("power_play_goals", "powerPlayGoals"), ("shots_on_goal", "sog"),
                   ("blocked_shots", "blockedShots"), ("shifts", "shifts"),
                   ("giveaways", "giveaways"), ("takeaways", "takeaways")]
SKATER_COLUMNS = ["game_id", "player_id", "team_abbrev", "home_away", "sweater_no", "position",
                  "goals", "assists", "points", "plus_minus", "pim", "hits", "power_play_goals",
                  "shots_on_goal", "blocked_shots", "shifts", "giveaways", "takeaways", "faceoff_win_pct", "toi"]


def silver_skater_stats(detail: DataFrame, games: DataFrame | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One line per skater and game from forwards and defense; missing
    counters are 0 and a repeated (game, player) keeps the first."""
    numbers = ", ".join(f"{src}: int" for _, src in SKATER_COUNTERS)
    lines = roster_lines(_known(detail, games), ("forwards", "defense"),
                         f"struct<playerId: bigint, sweaterNumber: int, position: variant, {numbers}, "
                         "faceoffWinningPctg: double, toi: variant>", carry)
    counters = [F.coalesce(F.col(f"e.{src}"), F.lit(0)).alias(dst) for dst, src in SKATER_COUNTERS]
    rows = lines.select(
        "game_id", *carry, "pos", F.col("e.playerId").alias("player_id"), "team_abbrev", "home_away",
        F.col("e.sweaterNumber").alias("sweater_no"),
        J.get_str("e.position").alias("position"),
        *counters,
        F.col("e.faceoffWinningPctg").alias("faceoff_win_pct"),
        J.get_str("e.toi").alias("toi"),
    ).filter(F.col("player_id").isNotNull())
    return pick_per_key(rows, ["game_id", "player_id"], ["pos"]).select(*SKATER_COLUMNS, *carry)


def shots_of_split(split: Column) -> Column:
    """The shot count of a "saves/shots" string; NULL when not of that form."""
    pat = r"^\s*(\d+)\s*/\s*(\d+)\s*$"
    return F.when(split.rlike(pat), F.regexp_extract(split, pat, 2).cast("int"))


GOALIE_COLUMNS = ["game_id", "player_id", "team_abbrev", "home_away", "sweater_no", "toi", "starter",
                  "shots_against", "saves", "goals_against", "pim", "es_shots_against", "pp_shots_against",
                  "sh_shots_against", "es_goals_against", "pp_goals_against", "sh_goals_against"]


def silver_goalie_stats(detail: DataFrame, games: DataFrame | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One line per goalie and game, unused backups included."""
    lines = roster_lines(_known(detail, games), ("goalies",), carry=carry)

    def zero(path: str) -> Column:
        return F.coalesce(J.get_int("e", path), F.lit(0))
    rows = lines.select(
        "game_id", *carry, "pos", J.get_long("e", "$.playerId").alias("player_id"), "team_abbrev", "home_away",
        J.get_int("e", "$.sweaterNumber").alias("sweater_no"),
        J.get_str("e", "$.toi").alias("toi"),
        J.get_bool01("e", "$.starter").alias("starter"),
        zero("$.shotsAgainst").alias("shots_against"),
        zero("$.saves").alias("saves"),
        zero("$.goalsAgainst").alias("goals_against"),
        zero("$.pim").alias("pim"),
        shots_of_split(J.get_str("e", "$.evenStrengthShotsAgainst")).alias("es_shots_against"),
        shots_of_split(J.get_str("e", "$.powerPlayShotsAgainst")).alias("pp_shots_against"),
        shots_of_split(J.get_str("e", "$.shorthandedShotsAgainst")).alias("sh_shots_against"),
        zero("$.evenStrengthGoalsAgainst").alias("es_goals_against"),
        zero("$.powerPlayGoalsAgainst").alias("pp_goals_against"),
        zero("$.shorthandedGoalsAgainst").alias("sh_goals_against"),
    ).filter(F.col("player_id").isNotNull())
    return pick_per_key(rows, ["game_id", "player_id"], ["pos"]).select(*GOALIE_COLUMNS, *carry)


def raw_three_stars(detail: DataFrame, season: int) -> DataFrame:
    """Three stars straight from landed summaries of one season, any state or
    type, with game context; unranked elements kept."""
    d = detail.filter(F.col("season") == season)
    stars = star_rows(d, carry=("game_date", "home_team", "away_team"))
    return stars.select(
        "game_id", "game_date", "home_team", "away_team", "star_rank", "player_id", "player_name",
        "team_abbrev", "position", "goals", "assists", "points")


def _land_sql() -> str:
    from rinkflow.sources.landing import LAND_GAME_DETAILS_SQL
    return LAND_GAME_DETAILS_SQL


# Reference SQL (DuckDB): finished regular-season games from landed detail.
SILVER_GAMES_SQL = f"""
WITH detail AS ({_land_sql()})
SELECT game_id,
       TRY_CAST(json_extract_string(landing_json, '$.gameDate') AS DATE) AS game_date,
       TRY_CAST(regexp_replace(json_extract_string(landing_json, '$.startTimeUTC'), 'Z$', '') AS TIMESTAMP)
         AS start_time_utc,
       TRY_CAST(json_extract_string(landing_json, '$.season') AS INTEGER) AS season,
       TRY_CAST(json_extract_string(landing_json, '$.gameType') AS INTEGER) AS game_type,
       json_extract_string(landing_json, '$.homeTeam.abbrev') AS home_team,
       json_extract_string(landing_json, '$.awayTeam.abbrev') AS away_team,
       TRY_CAST(json_extract_string(landing_json, '$.homeTeam.score') AS INTEGER) AS home_score,
       TRY_CAST(json_extract_string(landing_json, '$.awayTeam.score') AS INTEGER) AS away_score,
       TRY_CAST(json_extract_string(landing_json, '$.homeTeam.sog') AS INTEGER) AS home_sog,
       TRY_CAST(json_extract_string(landing_json, '$.awayTeam.sog') AS INTEGER) AS away_sog,
       json_extract_string(landing_json, '$.periodDescriptor.periodType') AS last_period_type,
       json_extract_string(landing_json, '$.venue.default') AS venue,
       json_extract_string(landing_json, '$.venueLocation.default') AS venue_location,
       json_extract_string(landing_json, '$.gameState') AS game_state
FROM detail
WHERE TRY_CAST(json_extract_string(landing_json, '$.gameType') AS INTEGER) = 2
  AND json_extract_string(landing_json, '$.gameState') IN ('OFF', 'FINAL')
  AND json_extract_string(landing_json, '$.homeTeam.abbrev') IS NOT NULL
  AND json_extract_string(landing_json, '$.awayTeam.abbrev') IS NOT NULL
"""
