"""Watching the document streams for games whose second document is late.

A streaming aggregation keeps, per game, when its first valid summary and
boxscore were fetched, and how far the streams have come. What a batch changes
is compared with the games still waiting for a document. Reports are a log:
a game enters it once it is overdue and again when the late document arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.operators.state import VersionedTable, read_if_present
from rinkflow.sources.landing import detail_rejection
from rinkflow.streaming.ingest import detail_documents

KINDS = ("landing", "boxscore")
REPORT = "game_id bigint, missing string, first_at timestamp_ntz, due_at timestamp_ntz, arrived_at timestamp_ntz"


def first_fetches(docs: DataFrame) -> DataFrame:
    """Time of the first valid fetch of either kind per game. The row without a
    game holds the latest fetch of all, valid or not."""
    docs = J.with_parsed(docs, "payload")
    valid = F.when(detail_rejection(docs, "v").isNull(), F.col("game_id"))
    rows = docs.select("kind", "fetched_at", F.explode(F.array_distinct(F.array(valid, F.lit(None)))).alias("game_id"))
    return rows.groupBy("game_id").agg(
        *[F.min(F.when(F.col("kind") == k, F.col("fetched_at"))).alias(k) for k in KINDS], F.max("fetched_at").alias("latest"))


class OverdueWatch:
    """State of the watch below ``path``; a later run goes on where the last one stopped."""

    def __init__(self, spark: SparkSession, path: str, hours: int = 24):
        self.spark = spark
        self.path = path.rstrip("/")
        self.hours = hours
        self.changed = VersionedTable(spark, f"{self.path}/changed")
        self.waiting = VersionedTable(spark, f"{self.path}/waiting")

    def _reports(self, before: int | None = None) -> DataFrame:
        """The last report of every game, from batches before a given one."""
        log = read_if_present(self.spark, f"{self.path}/reports")
        if log is None:
            return self.spark.createDataFrame([], REPORT)
        log = log if before is None else log.where(F.col("batch") < before)
        rest = F.struct("missing", "first_at", "due_at", "arrived_at")
        return log.groupBy("game_id").agg(F.max_by(rest, "batch").alias("r")).select("game_id", "r.*")

    def process(self, firsts: DataFrame, epoch_id: int) -> None:
        batch = epoch_id + 1
        self.changed.write_version(firsts, batch)   # the aggregation runs once
        changed = self.changed.read_version(batch)
        games, before = changed.where("game_id is not null").select("game_id", *KINDS), self.waiting.read_before(batch)
        clock = changed.where("game_id is null").select(F.lit(None).cast("bigint").alias("game_id"), "latest")
        if before is not None:
            clock = clock.unionByName(before.where("game_id is null").select("game_id", "latest"))
            games = games.unionByName(before.where("game_id is not null").join(games, "game_id", "left_anti").select("game_id", *KINDS))
        now = clock.agg(F.max("latest")).first()[0]
        due = F.least(*KINDS) + F.expr(f"interval {self.hours} hours")
        late = F.when(F.col("landing").isNull() | (F.col("landing") > F.col("boxscore")), "landing").otherwise("boxscore")
        second = F.when(F.col("landing").isNotNull() & F.col("boxscore").isNotNull(), F.greatest(*KINDS))
        overdue = (due < F.lit(now)) & (second.isNull() | (second > due))
        told = games.select("game_id", F.when(overdue, F.struct(
            late.alias("missing"), F.least(*KINDS).alias("first_at"), due.alias("due_at"), second.alias("arrived_at"))).alias("r"))
        known = self._reports(batch).select("game_id", F.when(F.col("missing").isNotNull(), F.struct(
            "missing", "first_at", "due_at", "arrived_at")).alias("known"))
        told.join(known, "game_id", "left").where("not r <=> known").select("game_id", "r.*").write.mode("overwrite").parquet(
            f"{self.path}/reports/batch={batch}")
        open_games = games.where("landing is null or boxscore is null").withColumn("latest", F.lit(None).cast("timestamp_ntz"))
        self.waiting.write_version(open_games.unionByName(self.spark.createDataFrame(
            [(None, None, None, now)], "game_id bigint, landing timestamp_ntz, boxscore timestamp_ntz, latest timestamp_ntz")), batch)

    def run(self, raw_root: str, max_files_per_trigger: int | None = None) -> None:
        """Process what has arrived since the last run."""
        docs = detail_documents(self.spark, raw_root, max_files_per_trigger)
        query = (first_fetches(docs).writeStream.outputMode("update").foreachBatch(self.process)
                 .option("checkpointLocation", f"{self.path}/_checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def overdue(self) -> DataFrame:
        """Every overdue game, with the time at which its late document came, if it did."""
        return self._reports().where("missing is not null")
