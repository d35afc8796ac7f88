"""Streaming ingest of game documents and the rolling global feed.

Detail documents: summary and boxscore fetches are read as file streams and
handled per micro-batch in ``foreachBatch``:

1. valid documents join a *pending* table (earliest valid fetch per kind and
   game) that holds only games not landed yet, so its size is bounded by the
   games still waiting for their partner document;
2. games with both documents land in the bronze detail table, appended as
   one folder per epoch (first write wins; a replayed epoch overwrites only
   its own folder, so it never duplicates);
3. the landed rows are applied to the silver and gold tables, or described and
   added to a search index.

Every step is idempotent and keyed by the epoch id, and progress is kept in
the stream's checkpoint, so a stopped or failed query resumes without loss
or double counting.

Global feed: a streaming aggregation keeps, per event id, the copy with the
latest (fetched_at, page_id) in Spark's state store; updated events are
merged into a versioned table per epoch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions.vectors import embed
from rinkflow.operators.relational import pick_per_key
from rinkflow.operators.state import VersionedTable, read_if_present
from rinkflow.plans import feeds, gold, narrative, silver
from rinkflow.plans.incremental import Warehouse, apply_detail_batch
from rinkflow.sources.landing import detail_rejection, land_game_details
from rinkflow.sources.tables import stream_table

DOC_COLUMNS = ["kind", "game_id", "fetched_at", "fetch_id", "http_status", "payload"]


def detail_documents(spark: SparkSession, raw_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    land = stream_table(spark, raw_root, "landing_docs", max_files_per_trigger).withColumn("kind", F.lit("landing"))
    box = stream_table(spark, raw_root, "boxscore_docs", max_files_per_trigger).withColumn("kind", F.lit("boxscore"))
    return land.unionByName(box)


class DetailIngest:
    """State of the detail stream: pending documents, bronze detail, warehouse."""

    def __init__(self, spark: SparkSession, state_root: str, teams: DataFrame):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.teams = teams
        self.pending = VersionedTable(spark, f"{self.root}/pending_documents")
        self.bronze_path = f"{self.root}/bronze_detail"
        self.warehouse = Warehouse(spark, f"{self.root}/warehouse")

    def landed(self) -> DataFrame | None:
        return read_if_present(self.spark, self.bronze_path)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        valid = batch.filter(detail_rejection(batch).isNull()).select(*DOC_COLUMNS)
        prev = self.pending.read_version(epoch_id)
        docs = valid if prev is None else prev.select(*DOC_COLUMNS).unionByName(valid)
        landed = self.landed()
        if landed is not None:
            landed = landed.filter(F.col("epoch") < version)
            docs = docs.join(landed.select("game_id"), "game_id", "left_anti")
        docs = pick_per_key(docs, ["kind", "game_id"], ["fetched_at", "fetch_id"]).checkpoint()
        new = land_game_details(docs.filter(F.col("kind") == "landing").drop("kind"),
                                docs.filter(F.col("kind") == "boxscore").drop("kind")).checkpoint()
        new.withColumn("epoch", F.lit(version)).write.mode("overwrite").parquet(
            f"{self.bronze_path}/epoch={version}")
        self.pending.write_version(docs.join(new.select("game_id"), "game_id", "left_anti"), version)
        self.apply(new, version)

    def apply(self, new: DataFrame, version: int) -> None:
        """Bring the tables behind the stream up to date with newly landed games."""
        if not new.isEmpty():
            at = new.agg(F.max("loaded_at")).first()[0] or dt.datetime(1970, 1, 1)
            apply_detail_batch(self.warehouse, new, self.teams, version, at)

    def run(self, raw_root: str, max_files_per_trigger: int | None = None) -> None:
        q = (detail_documents(self.spark, raw_root, max_files_per_trigger).writeStream
             .foreachBatch(self.process)
             .option("checkpointLocation", f"{self.root}/_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(self.bronze_path).drop("epoch")


class GameIndexIngest(DetailIngest):
    """A search index of finished games that grows with the detail stream.

    A landed game never changes, so each batch describes and encodes only its
    own games and adds them as one folder."""

    COLUMNS = ("game_id bigint, game_date date, home_team_name string, away_team_name string, home_score int, "
               "away_score int, period_type string, narrative_text string, vector array<float>")

    def apply(self, new: DataFrame, version: int) -> None:
        parsed = silver.parsed_detail(new)
        games = silver.silver_games(parsed)
        ids = games.select("game_id")
        rows = gold.gold_games(games, self.teams, silver.silver_penalties(parsed, ids), silver.silver_three_stars(parsed, ids))
        told = rows.join(narrative.game_narratives(rows), "game_id").withColumn(
            "period_type", gold.period_type(F.col("overtime_flag"), F.col("shootout_flag")))
        embed(told, "narrative_text").select(*self.empty().columns).write.mode("overwrite").parquet(
            f"{self.root}/game_index/epoch={version}")

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.COLUMNS)

    def index(self) -> DataFrame:
        found = read_if_present(self.spark, f"{self.root}/game_index")
        return self.empty() if found is None else found.drop("epoch")


GLOBAL_KEEP = [d for d, _ in feeds.GLOBAL_FIELDS if d != "event_id"]


class GlobalFeedIngest:
    """Latest copy of every global-feed event, kept by a streaming aggregation."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.table = VersionedTable(spark, f"{self.root}/global_games")

    def process(self, updated: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        rows = updated.select("event_id", *[F.col(f"r.{c}").alias(c) for c in GLOBAL_KEEP], "game_date")
        prev = self.table.read_version(epoch_id)
        nxt = rows if prev is None else prev.join(rows.select("event_id"), "event_id", "left_anti").unionByName(rows)
        self.table.write_version(nxt, version)

    def run(self, raw_root: str, max_files_per_trigger: int | None = None) -> None:
        pages = stream_table(self.spark, raw_root, "global_feed_pages", max_files_per_trigger)
        rows = (feeds.global_game_rows(feeds.global_elements(pages)).filter(F.col("event_id").isNotNull())
                .withColumn("_neg_pos", -F.col("pos")))
        latest = rows.groupBy("event_id").agg(
            F.max_by(F.struct(*GLOBAL_KEEP, "game_date"), F.struct("fetched_at", "page_id", "_neg_pos")).alias("r"))
        latest = latest.select("event_id", "r", F.col("r.game_date").alias("game_date"))
        q = (latest.writeStream.outputMode("update").foreachBatch(self.process)
             .option("checkpointLocation", f"{self.root}/_checkpoint")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    def current(self) -> DataFrame:
        return self.table.read()
