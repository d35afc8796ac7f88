"""Readers for the raw feed tables, stored as ``{root}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rinkflow.session import table_path

FEED_TABLES = ("landing_docs", "boxscore_docs", "scoreboard_pages", "media_pages",
               "global_feed_pages", "team_ref", "load_log", "search_asks")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    JSON parsing is CPU-bound and runs where the scan runs; a raw table held
    in a few large row groups would otherwise be parsed by a few tasks. A
    scan that already has enough splits is left untouched (no shuffle)."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if "payload" in df.columns else df


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream: new files in ``root`` named like it, or
    in folders named like it, are picked up as they arrive."""
    path = f"{root.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
