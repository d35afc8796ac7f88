"""Loader run logs, watermarks and status screens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.functions.text import utc_time

MESSAGE_LIMIT = 4000


def load_status(log: DataFrame, as_of: dt.datetime, minutes: int) -> DataFrame:
    """Log entries of the last ``minutes`` up to ``as_of``, newest first."""
    start = utc_time(as_of) - F.make_dt_interval(mins=F.lit(minutes))
    recent = log.filter((F.col("logged_at") > start)
                        & (F.col("logged_at") <= utc_time(as_of)))
    return (recent.select("log_id", "source", "unit_key", "status", "records_inserted", "logged_at",
                          F.substring("message", 1, MESSAGE_LIMIT).alias("message"))
                  .orderBy(F.col("logged_at").desc(), F.col("log_id").desc()))


def ingestion_summary(log: DataFrame) -> DataFrame:
    """Entries per (source, status) with totals for successful loads.
    Rows written twice count once; sources are compared in lower case."""
    d = log.dropDuplicates().withColumn("source", F.lower("source"))
    ok = F.col("status") == "SUCCESS"
    agg = d.groupBy("source", "status").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("records_inserted").cast("bigint").alias("records_inserted"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"),
        F.count_distinct("log_id").alias("batches"))
    return agg.select("source", "status", "entries",
                      *[F.when(ok, F.col(c)).alias(c) for c in ("records_inserted", "first_at", "last_at", "batches")])


def classify_load_units(pages: DataFrame) -> DataFrame:
    """Run-log rows for every scoreboard fetch: ERROR for unreadable pages,
    SKIPPED when an earlier usable fetch of the same page exists, EMPTY for
    no games, else SUCCESS."""
    v = J.parse("payload")
    games = J.get_array(v, "$.games")
    usable = J.looks_like_object("payload") & games.isNotNull()
    p = pages.select("page_id", "game_date", "page_no", "fetched_at", "payload",
                     F.coalesce(usable, F.lit(False)).alias("usable"), F.size(games).alias("n"))
    first = (p.filter("usable").groupBy("game_date", "page_no")
              .agg(F.min(F.struct("fetched_at", "page_id")).alias("first")))
    j = p.join(first, ["game_date", "page_no"], "left")
    later = F.struct("fetched_at", "page_id") > F.col("first")
    status = (F.when(~F.col("usable"), "ERROR").when(later, "SKIPPED")
              .when(F.col("n") == 0, "EMPTY").otherwise("SUCCESS"))
    reason = (F.when(F.col("payload").isNull(), F.lit("payload is NULL"))
              .when(v.isNull(), F.concat(F.lit("payload is not valid JSON: "), F.col("payload")))
              .otherwise(F.lit("payload has no games array")))
    fetched = F.when(F.col("usable"), F.col("n")).otherwise(0)
    return j.select(
        "page_id", "game_date", "page_no", status.alias("status"),
        fetched.cast("int").alias("records_fetched"),
        F.when(status == "SUCCESS", fetched).otherwise(0).cast("int").alias("records_inserted"),
        F.when(status == "ERROR", F.substring(reason, 1, MESSAGE_LIMIT)).alias("message"))


def since_watermark(df: DataFrame, mark: dt.datetime | None, col: str = "loaded_at",
                    upto: dt.datetime | None = None) -> DataFrame:
    """Rows that arrived strictly after ``mark`` (all rows when it is None),
    and at or before ``upto`` when given, so every step of one run sees the
    same batch even while new rows keep landing."""
    out = df if mark is None else df.filter(F.col(col) > utc_time(mark))
    return out if upto is None else out.filter(F.col(col) <= utc_time(upto))


def advance_watermarks(batches: dict[str, DataFrame], marks: dict[str, dt.datetime | None],
                       col: str = "loaded_at") -> DataFrame:
    """Per source: the previous mark, the number of rows past it and the mark
    to store once the run succeeds (unchanged when nothing is new). A source
    without a stored mark has never run and takes every row. Marks are a
    handful of values, so they are applied as literals and reach the scan."""
    out = None
    for source, df in batches.items():
        mark = marks.get(source)
        prev = utc_time(mark)
        r = since_watermark(df, mark, col).agg(
            F.count(F.lit(1)).cast("bigint").alias("batch_rows"), F.max(col).alias("_max")).select(
            F.lit(source).alias("source"), prev.alias("previous_mark"), "batch_rows",
            F.coalesce(F.col("_max"), prev).alias("new_mark"))
        out = r if out is None else out.unionByName(r)
    return out


# Reference SQL (DuckDB) for the status screen with its standard parameters:
# as of 2026-01-08 06:00:00, the last 10080 minutes.
LOAD_STATUS_SQL = """
SELECT log_id, source, unit_key, status, records_inserted, logged_at, substr(message, 1, 4000) AS message
FROM load_log
WHERE logged_at > TIMESTAMP '2026-01-08 06:00:00' - INTERVAL 10080 MINUTE
  AND logged_at <= TIMESTAMP '2026-01-08 06:00:00'
ORDER BY logged_at DESC, log_id DESC
"""

# Reference SQL (DuckDB) for the ingestion summary.
INGESTION_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM load_log)
SELECT lower(source) AS source, status, count(*) AS entries,
       CASE WHEN status = 'SUCCESS' THEN sum(records_inserted) END AS records_inserted,
       CASE WHEN status = 'SUCCESS' THEN min(logged_at) END AS first_at,
       CASE WHEN status = 'SUCCESS' THEN max(logged_at) END AS last_at,
       CASE WHEN status = 'SUCCESS' THEN count(DISTINCT log_id) END AS batches
FROM d
GROUP BY lower(source), status
"""
