"""Versioned table states and watermarks on plain Parquet folders.

Parquet folders cannot be updated in place, so every change writes the next
full state of a table as a new ``version=N`` folder under the table's path
and readers take the highest finished version. A version is noted as finished
after its write, so a failed run leaves the previous state current. Watermarks are a small table of the same kind and
are written last, after every table of a run has been written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None where there is no such path. Other errors are raised."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class VersionedTable:
    """A table whose states are stored as ``{path}/version=N``.

    The current version is looked up once and then tracked through this
    object's own writes, so a run that reads and writes a table many times
    lists its folder once. That assumes one writer per table at a time,
    which the incremental runs and streams guarantee (a run's marks are
    stored only after its writes, and a stream has one active query)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._checked = False
        self._known: int | None = None

    def _versions(self) -> list[int]:
        """Finished versions. Each is noted beside the table after its write, so a
        state without rows counts and a partly written one does not."""
        noted = read_if_present(self.spark, f"{self.path}.versions")
        return [] if noted is None else sorted(r[0] for r in noted.distinct().collect())

    def _note(self, version: int) -> None:
        self.spark.range(version, version + 1, 1, 1).write.mode("append").parquet(f"{self.path}.versions")
        self._known = max(version, self.current_version() or 0)

    def current_version(self) -> int | None:
        if not self._checked:
            self._known = max(self._versions(), default=None)
            self._checked = True
        return self._known

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.path}/version={v}")

    def read_before(self, version: int) -> DataFrame | None:
        """The latest state older than ``version``: what a run writing
        ``version`` starts from, also when it is replayed after a failure
        that left ``version`` partly written (it never reads the folder it
        overwrites)."""
        v = self.current_version()
        if v is not None and v >= version:
            v = max((n for n in self._versions() if n < version), default=None)
        return None if v is None else self.spark.read.parquet(f"{self.path}/version={v}")

    def read_version(self, version: int) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.path}/version={version}") if version in self._versions() else None

    def write_version(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as exactly ``version`` (replacing a partial or earlier
        attempt of the same version, so a replayed micro-batch is idempotent)."""
        df.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        self._note(version)

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number. The frame
        must not read the current version lazily while it is being written;
        writing a new folder keeps that safe."""
        v = (self.current_version() or 0) + 1
        self.write_version(df, v)
        return v


class Watermarks:
    """Arrival high-water marks per source, stored as a versioned table."""

    SCHEMA = "source string, mark timestamp_ntz, last_run_at timestamp_ntz, runs bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def read(self) -> dict[str, dt.datetime | None]:
        df = self.table.read()
        if df is None:
            return {}
        return {r["source"]: r["mark"] for r in df.select("source", "mark").collect()}

    def runs(self) -> dict[str, int]:
        df = self.table.read()
        return {} if df is None else {r["source"]: r["runs"] for r in df.select("source", "runs").collect()}

    def store(self, new_marks: dict[str, dt.datetime | None], at: dt.datetime) -> None:
        """Store marks after a successful run; sources absent keep theirs."""
        old = self.read()
        runs = self.runs()
        rows = []
        for source in sorted(set(old) | set(new_marks)):
            mark = new_marks.get(source, old.get(source))
            n = runs.get(source, 0) + (1 if source in new_marks else 0)
            rows.append((source, mark, at, n))
        self.table.write(self.spark.createDataFrame(rows, self.SCHEMA))

    def reset(self, at: dt.datetime) -> None:
        """Forget all marks: the next run reloads everything."""
        self.table.write(self.spark.createDataFrame([], self.SCHEMA))
