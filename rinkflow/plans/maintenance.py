"""Table maintenance: replaying upserts, cascading deletes, processed flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.text import utc_time
from rinkflow.operators.relational import without_keys
from rinkflow.plans import silver
from rinkflow.plans.incremental import Warehouse
from rinkflow.sources import landing

REPLAY_COLUMNS = ["game_id", "game_date", "season", "home_team", "away_team", "home_score", "away_score",
                  "home_sog", "away_sog", "game_state", "last_period_type", "loaded_at", "updated_at"]
INSERT_ONLY = ["game_date", "season", "home_team", "away_team"]


def summary_fetch_games(docs: DataFrame) -> DataFrame:
    """Every valid summary fetch that passes the silver game filter, as a
    typed game row with its fetch time and id (one upsert source row each)."""
    ok = docs.filter(landing.detail_rejection(docs).isNull()).withColumn("landing_json", F.col("payload"))
    rows = silver.game_rows(ok, extra=["fetched_at", "fetch_id"])
    return silver.finished_games(rows)


def replay_game_upserts(fetches: DataFrame) -> DataFrame:
    """Final silver games after upserting ``fetches`` one by one in
    (fetched_at, fetch_id) order: the first fetch of a game inserts every
    column; later ones overwrite only the updatable columns (even with NULL)
    and stamp updated_at.

    Because each column's final value comes from either the first or the
    last fetch of its game, the whole replay is two ordered aggregates per
    game, which combine map-side and so equal any batching of the same
    fetches."""
    order = F.struct("fetched_at", "fetch_id")
    first = F.struct(*INSERT_ONLY, F.col("fetched_at").alias("loaded_at"))
    last = F.struct(*silver.GAME_UPDATE_COLUMNS, F.col("fetched_at").alias("updated_at"))
    agg = fetches.groupBy("game_id").agg(F.min_by(first, order).alias("f"), F.max_by(last, order).alias("l"))
    return agg.select("game_id", *[F.col(f"f.{c}").alias(c) for c in INSERT_ONLY],
                      *[F.col(f"l.{c}").alias(c) for c in silver.GAME_UPDATE_COLUMNS],
                      F.col("f.loaded_at").alias("loaded_at"), F.col("l.updated_at").alias("updated_at")
                      ).select(*REPLAY_COLUMNS)


#: Silver tables whose rows belong to one game each.
GAME_TABLES = ("silver_games", "silver_goals", "silver_penalties", "silver_three_stars", "silver_skater_stats",
               "silver_goalie_stats")


def remove_games(wh: Warehouse, games: DataFrame) -> DataFrame:
    """Rewrite every stored game table without the rows of ``games`` (game_id);
    report rows before, removed and after per table."""
    counts = []
    for name in GAME_TABLES:
        before = wh.table(name).read()
        wh.table(name).write(without_keys(before, games, "game_id"))
        counts.append((name, before.count(), wh.table(name).read().count()))
    found = games.sparkSession.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")
    return found.select("table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                        "rows_after")


def reload_games(wh: Warehouse, games: DataFrame, summaries: DataFrame, boxscores: DataFrame) -> DataFrame:
    """Replace the landed documents of ``games`` (game_id) by their latest valid
    ones, and their rows in every game table by what these say.

    Returns one row per reloaded game that is in the games table afterwards,
    with whether it was there before and its rows per child table. A game
    without a valid document of either kind keeps what it has."""
    of_games = lambda docs: docs.join(games, "game_id", "left_semi")
    latest = landing.land_game_details(of_games(summaries), of_games(boxscores), latest=True).checkpoint()
    detail = wh.table("detail")
    detail.write(without_keys(detail.read(), latest, "game_id").unionByName(latest))
    parsed = silver.parsed_detail(latest)
    finished = silver.silver_games(parsed).checkpoint()
    ids = finished.select("game_id")
    new = dict(zip(GAME_TABLES, [
        finished, silver.silver_goals(parsed, ids).select(*silver.GOAL_COLUMNS), silver.silver_penalties(parsed, ids),
        silver.silver_three_stars(parsed, ids), silver.silver_skater_stats(parsed, ids), silver.silver_goalie_stats(parsed, ids)]))
    stored = wh.table("silver_games").read().select("game_id", F.lit(True).alias("stored"))
    report = finished.join(stored, "game_id", "left").select(
        "game_id", "game_state", "home_score", "away_score", "last_period_type",
        F.coalesce("stored", F.lit(False)).alias("was_stored"))
    for name, rows in new.items():
        wh.table(name).write(without_keys(wh.table(name).read(), latest, "game_id").unionByName(rows))
    for name, column in zip(GAME_TABLES[1:], ("goal_rows", "penalty_rows", "star_rows", "skater_rows", "goalie_rows")):
        counts = wh.table(name).read().groupBy("game_id").agg(F.count("*").alias(column))
        report = report.join(counts, "game_id", "left").withColumn(column, F.coalesce(column, F.lit(0)).cast("long"))
    return report


def mark_processed(detail: DataFrame, at: dt.datetime, mark: dt.datetime) -> DataFrame:
    """Flag landed rows consumed up to ``mark`` as processed at ``at``.
    Idempotent: applying it again with the same arguments changes nothing."""
    done = F.col("loaded_at") <= utc_time(mark)
    return detail.select("game_id", "loaded_at", F.coalesce(done, F.lit(False)).alias("processed_flag"),
                         F.when(done, utc_time(at)).alias("processed_at"))


# Reference SQL (DuckDB): processed flags at 2026-01-08 12:00 for rows
# landed up to 2025-06-30.
MARK_BRONZE_PROCESSED_SQL = f"""
WITH detail AS ({landing.LAND_GAME_DETAILS_SQL})
SELECT game_id, loaded_at, coalesce(loaded_at <= TIMESTAMP '2025-06-30 00:00:00', false) AS processed_flag,
       CASE WHEN loaded_at <= TIMESTAMP '2025-06-30 00:00:00' THEN TIMESTAMP '2026-01-08 12:00:00' END
         AS processed_at
FROM detail
"""
