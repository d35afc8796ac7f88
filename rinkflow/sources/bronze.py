"""Lasting bronze tables that grow run by run.

A run writes its rows to a new folder and names that folder in the run log as
its last step. A table is what the folders of logged runs hold, so stored rows
are never rewritten, a run that failed half-way is not seen, and a run that is
in the log already is not done again. One run loads at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions import json as J
from rinkflow.operators.relational import pick_per_key, union_all
from rinkflow.operators.state import read_if_present
from rinkflow.sources import landing

PAGE = ["game_date", "page_no"]
#: Per page table: the raw table, its key, the path of the listed games, and how it lands.
PAGE_TABLES = {"scoreboard": ("scoreboard_pages", PAGE, "$.games", landing.land_scoreboards),
               "media": ("media_pages", PAGE, "$.events", landing.land_media_scoreboards),
               "global": ("global_feed_pages", [*PAGE, "api_offset"], None, landing.land_global_feed)}


class Bronze:
    """The tables detail, scoreboard, media and global, their quarantine and run log under one folder."""

    LOG = ("run int, table_name string, fetches bigint, rejected bigint, rows_before bigint, inserted bigint, "
           "replaced bigint, rows_after bigint, folder string")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def runs(self) -> DataFrame:
        """The run log: one row per run and table."""
        log = read_if_present(self.spark, f"{self.path}/log")
        return self.spark.createDataFrame([], self.LOG) if log is None else log

    def _read(self, part: str, last_only: bool = False) -> DataFrame | None:
        folders = [r["folder"] for r in self.runs().select("run", "folder").distinct().orderBy("run").collect()]
        folders = folders[-1:] if last_only else folders
        return self.spark.read.parquet(*[f"{f}/{part}" for f in folders]) if folders else None

    def _pages(self, name: str) -> DataFrame | None:
        """The current row of every key, those of empty pages included."""
        stored = self._read(name)
        if stored is None or name != "global":
            return stored
        return pick_per_key(stored, PAGE_TABLES[name][1], ["loaded_at"], latest=True)

    def table(self, name: str) -> DataFrame | None:
        """The rows of a table after the last finished run; None before the first."""
        if name == "detail":
            stored = self._read(name)
            return None if stored is None else stored.drop("landing", "boxscore")
        stored = self._pages(name)
        return None if stored is None else stored.where("game_count > 0")

    def parsed_detail(self) -> DataFrame | None:
        """The table detail with both documents as Variant columns instead of text."""
        stored = self._read("detail")
        return None if stored is None else stored.drop("landing_json", "boxscore_json")

    def feed_fetches(self) -> DataFrame | None:
        """Every readable fetch of the global feed, also those that later ones replace in its table."""
        return self._read("feed")

    def quarantine(self) -> DataFrame | None:
        """Every rejected fetch with its reason and payload."""
        return self._read("rejects")

    def load(self, run: int, raw: dict[str, DataFrame]) -> None:
        """Land the fetches in ``raw``, given by the names of the raw tables, as run number ``run``.

        Page tables that are not in ``raw`` are left out; a folder holds the same tables in every run."""
        log = self.runs()
        if not log.where(F.col("run") == run).isEmpty():
            return
        before = {r["table_name"]: r["rows_after"] for r in log.groupBy("table_name").agg(
            F.max_by("rows_after", "run").alias("rows_after")).collect()}
        folder = f"{self.path}/runs/{uuid.uuid4().hex}"
        documents = {name: self._judged(f"{folder}/judged/{name}", raw[name]) for name in ("landing_docs", "boxscore_docs")}
        rejected = self._store_rejects(f"{folder}/rejects", raw, documents)
        self._store_detail(folder, documents["landing_docs"], documents["boxscore_docs"])
        inserted = self.spark.read.parquet(f"{folder}/detail").count()
        changes = {"detail": (["landing_docs", "boxscore_docs"], inserted, 0, 0)}
        for name, (source, keys, _, land) in PAGE_TABLES.items():
            if source not in raw:
                continue
            stored = self._pages(name)
            land(raw[source], stored, keep_empty=True).write.parquet(f"{folder}/{name}")
            changes[name] = ([source], *self._changes(self.spark.read.parquet(f"{folder}/{name}"), stored, keys))
        if "global_feed_pages" in raw:
            readable = J.with_parsed(raw["global_feed_pages"], "payload").where(landing.page_rejection(None, "v").isNull())
            readable.drop("v").withColumn("loaded_at", F.col("fetched_at")).write.parquet(f"{folder}/feed")
        rows = []
        for name, (sources, new, replaced, removed) in changes.items():
            had = before.get(name, 0)
            rows.append((run, name, sum(raw[s].count() for s in sources), sum(rejected.get(s, 0) for s in sources),
                         had, new, replaced, had + new - removed, folder))
        self.spark.createDataFrame(rows, self.LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _judged(self, path: str, docs: DataFrame) -> DataFrame:
        """The fetches stored with their parsed documents, so that all that follows parses none again."""
        landing.judged_documents(docs).write.parquet(path)
        return self.spark.read.parquet(path)

    def _store_rejects(self, path: str, raw: dict[str, DataFrame], documents: dict[str, DataFrame]) -> dict[str, int]:
        found = [judged.where("reason is not null").select(
            F.lit(s).alias("source"), F.col("fetch_id").cast("bigint").alias("row_id"), "fetched_at", "reason", "payload")
            for s, judged in documents.items()]
        found += [landing.rejects(raw[s], s, "page_id", landing.page_rejection(items, "v"))
                  for s, _, items, _ in PAGE_TABLES.values() if s in raw]
        union_all(found).write.parquet(path)
        return {r["source"]: r["count"] for r in self.spark.read.parquet(path).groupBy("source").count().collect()}

    def _store_detail(self, folder: str, summaries: DataFrame, boxscores: DataFrame) -> None:
        """Land games whose second document has come; valid documents without a partner wait for the next run."""
        docs = {"landing": summaries, "boxscore": boxscores}
        waiting, stored = self._read("waiting", last_only=True), self._read("detail")
        if waiting is not None:
            docs = {kind: d.unionByName(waiting.where(F.col("kind") == kind).drop("kind")) for kind, d in docs.items()}
        landing.land_game_details(docs["landing"], docs["boxscore"], stored, keep_parsed=True).write.parquet(f"{folder}/detail")
        landed = self.spark.read.parquet(f"{folder}/detail").select("game_id")
        landed = landed if stored is None else landed.union(stored.select("game_id"))
        union_all([landing.earliest_valid_documents(d.join(landed, "game_id", "left_anti")).select(
            F.lit(kind).alias("kind"), F.lit(200).alias("http_status"), "game_id", "fetched_at", "fetch_id", "payload", "v",
            F.lit(None).cast("string").alias("reason")) for kind, d in docs.items()]).write.parquet(f"{folder}/waiting")

    @staticmethod
    def _changes(new: DataFrame, stored: DataFrame | None, keys: list[str]) -> tuple[int, int, int]:
        """Keys that a run adds, replaces and, among these, removes by an empty page."""
        if stored is None:
            return new.where("game_count > 0").count(), 0, 0
        old = stored.where("game_count > 0").select(*keys, F.lit(True).alias("had"))
        had, has = F.coalesce("had", F.lit(False)), F.col("game_count") > 0
        return tuple(new.join(old, keys, "left").agg(
            F.count_if(~had & has), F.count_if(had), F.count_if(had & ~has)).first())
