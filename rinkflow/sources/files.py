"""Documents kept in files of their own, exactly as fetched.

Spark's text writer ends every row with a line break and chooses the file
names, so tasks write these files themselves, through the file system that the
folder's path names. A file gets its name only once it is complete, and a name
that exists is never written again; a task may therefore run twice.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI as Hadoop writes it, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


class DocumentFiles:
    """Folders below ``path``, one per kind of document, that grow run by run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        system = place.getFileSystem(spark._jsc.hadoopConfiguration())
        system.mkdirs(place)
        self.uri = system.makeQualified(place).toString()

    def add(self, docs: DataFrame) -> int:
        """Write the documents (kind, file_name, document) whose file does not exist; returns their number."""
        uri = self.uri

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, root = file_system(uri)
            for batch in batches:
                written = 0
                for row in batch.to_pylist():
                    folder = posixpath.join(root, row["kind"])
                    name, draft = posixpath.join(folder, row["file_name"]), posixpath.join(folder, f"_{uuid.uuid4().hex}")
                    if system.get_file_info(name).type != fs.FileType.NotFound:
                        continue
                    system.create_dir(folder, recursive=True)
                    with system.open_output_stream(draft, compression=None) as out:
                        out.write(row["document"].encode())
                    system.move(draft, name)
                    written += 1
                yield pa.RecordBatch.from_pydict({"written": pa.array([written], pa.int64())})

        # Tasks ask for each name themselves, so the driver need not list files that are there.
        return docs.select("kind", "file_name", "document").mapInArrow(write, "written long").agg(
            F.coalesce(F.sum("written"), F.lit(0))).first()[0]

    def read(self) -> DataFrame:
        """One row per file with its size in bytes and its text.

        Tasks list the folders and open the files, so the driver holds no list of them."""
        uri = self.uri
        system, root = file_system(uri)
        kinds = [(f.base_name,) for f in system.get_file_info(fs.FileSelector(root)) if f.type == fs.FileType.Directory]

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, root = file_system(uri)
            for kind in (k for batch in batches for k in batch.column(0).to_pylist()):
                names = [f.base_name for f in system.get_file_info(fs.FileSelector(posixpath.join(root, kind)))
                         if f.is_file and not f.base_name.startswith(("_", "."))]
                for i in range(0, len(names), 10_000):
                    part = names[i:i + 10_000]
                    yield pa.RecordBatch.from_pydict({"kind": [kind] * len(part), "file_name": part})

        def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, root = file_system(uri)
            for batch in batches:
                for i in range(0, batch.num_rows, 100):
                    part, contents = batch.slice(i, 100), []
                    for row in part.to_pylist():
                        with system.open_input_stream(posixpath.join(root, row["kind"], row["file_name"]), compression=None) as file:
                            contents.append(file.read())
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], ["kind", "file_name", "content"])

        names = self.spark.createDataFrame(kinds, "kind string").repartition(max(len(kinds), 1)).mapInArrow(
            listed, "kind string, file_name string")
        tasks = 16 * self.spark.sparkContext.defaultParallelism
        return names.repartition(tasks, "kind", "file_name").mapInArrow(opened, "kind string, file_name string, content binary").select(
            "kind", "file_name", F.octet_length("content").cast("long").alias("n_bytes"), F.decode("content", "UTF-8").alias("document"))
