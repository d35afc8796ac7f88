"""Landed games whose later documents say something else.

Landing keeps the first documents of a game. Only games with a later valid
document are compared, and only their first and last documents are parsed
into rows; which those are is decided from ids and times alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.operators.relational import union_all
from rinkflow.plans import silver
from rinkflow.sources.landing import detail_rejection

HEADER = ["game_date", "game_state", "home_score", "away_score", "home_sog", "away_sog", "last_period_type"]


def valid_fetches(docs: DataFrame) -> DataFrame:
    """Game, time and id of every fetch that could be landed."""
    parsed = J.with_parsed(docs, "payload")
    return parsed.where(detail_rejection(parsed, "v").isNull()).select("game_id", "fetched_at", "fetch_id").checkpoint()


def first_and_last(docs: DataFrame, fetches: DataFrame, landed: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """First and last valid documents, parsed into ``column``, of landed games with more than one."""
    fetch = F.struct("fetched_at", "fetch_id")
    ends = fetches.groupBy("game_id").agg(F.min(fetch).alias("first"), F.max(fetch).alias("last")).where(
        "first.fetch_id <> last.fetch_id").join(landed, "game_id", "left_semi")
    chosen = ends.select(F.col("last.fetched_at").alias("latest_fetched_at"), F.explode(F.array(
        F.struct(F.col("first.fetch_id").alias("fetch_id"), F.lit(False).alias("latest")),
        F.struct(F.col("last.fetch_id").alias("fetch_id"), F.lit(True).alias("latest")))).alias("end")).select(
        "latest_fetched_at", "end.*")
    found = J.with_parsed(docs.select("game_id", "fetch_id", "payload").join(chosen, "fetch_id"), "payload", column).select(
        "game_id", "latest_fetched_at", "latest", column).checkpoint()
    return found.where("not latest"), found.where("latest")


def header_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Header fields that differ, as text."""
    def texts(docs: DataFrame, name: str, *extra: str) -> DataFrame:
        return silver.game_rows(docs, list(extra)).select("game_id", *extra, F.array(
            *[F.col(c).cast("string") for c in HEADER]).alias(name))

    both = texts(stored, "old").join(texts(latest, "new", "latest_fetched_at"), "game_id")
    fields = F.arrays_zip(F.array(*map(F.lit, HEADER)).alias("field"), F.col("old").alias("stored_value"),
                          F.col("new").alias("latest_value"))
    return both.select("game_id", F.explode(fields).alias("f"), "latest_fetched_at").select(
        "game_id", "f.*", "latest_fetched_at").where("not stored_value <=> latest_value")


def row_changes(name: str, rows_of, stored: DataFrame, latest: DataFrame) -> DataFrame:
    """How many rows of a child table only one version of a game has; repeated rows count each time."""
    old, new = rows_of(stored, None), rows_of(latest, None)
    more = union_all([old.withColumn("_n", F.lit(1)), new.withColumn("_n", F.lit(-1))]).groupBy(*old.columns).agg(
        F.sum("_n").alias("_n")).where("_n <> 0")
    counts = more.groupBy("game_id").agg(F.sum(F.greatest("_n", F.lit(0))).alias("gone"),
                                         F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("added"))
    return counts.join(latest.select("game_id", "latest_fetched_at"), "game_id").select(
        "game_id", F.lit(name).alias("field"), F.col("gone").cast("string").alias("stored_value"),
        F.col("added").cast("string").alias("latest_value"), "latest_fetched_at")


def missed_corrections(summaries: DataFrame, boxscores: DataFrame) -> DataFrame:
    """One row per landed game and field that its latest documents would change.

    Header fields give both values. For child tables ``stored_value`` counts the
    rows that only the stored version has, ``latest_value`` those only in the latest."""
    summary_ids, boxscore_ids = valid_fetches(summaries), valid_fetches(boxscores)
    summary = first_and_last(summaries, summary_ids, boxscore_ids, "landing")
    boxscore = first_and_last(boxscores, boxscore_ids, summary_ids, "boxscore")
    goals = lambda docs, games: silver.silver_goals(docs, games).select(*silver.GOAL_COLUMNS)
    return union_all([
        header_changes(*summary), row_changes("silver_goals", goals, *summary),
        row_changes("silver_penalties", silver.silver_penalties, *summary),
        row_changes("silver_three_stars", silver.silver_three_stars, *summary),
        row_changes("silver_skater_stats", silver.silver_skater_stats, *boxscore),
        row_changes("silver_goalie_stats", silver.silver_goalie_stats, *boxscore)])
