"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "rinkflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the library relies on.

    Time zone is pinned to UTC because every feed timestamp is UTC without a
    zone. Adaptive execution stays on so shuffle partitions coalesce and
    skewed joins split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    accept_repeated_keys(spark)
    return spark


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects name a key twice; the last value counts.

    Parsed documents are also stored whole: splitting them into columns takes
    longer than parsing them again."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or, where that is unset, from the
    folder the session's context already checkpoints to. Only when neither
    is set and the session runs in local mode (one machine, as in tests) is a
    private temporary folder chosen.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="rinkflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/rinkflow/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a raw feed table stored as ``{root}/{name}.parquet``."""
    return os.path.join(root, f"{name}.parquet")
