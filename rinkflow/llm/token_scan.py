"""Token counts of documents in flat token files.

A flat file is one long row of token ids in which an end-of-document id closes
each document; nothing says where documents lie. Blocks of the files are
searched on their own. A running maximum and sum over the blocks' summaries
then tells each block where the document it begins in started, and its number.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkflow.llm.byte_bpe import WordEncoder


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Write each partition's documents to one flat file of 16-bit ids below ``folder``.

    Returns (key, file, nth) per document, to be stored before the files are
    read: a task that ran twice leaves a second file, which no row then names.
    Null texts are empty documents."""
    with open(tokenizer, "rb") as f:
        stored = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[key].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, out = WordEncoder(stored.value, special=False), 0, None
        end, name = np.array([end_id], "<u2").tobytes(), f"{uuid.uuid4().hex}.bin"
        try:
            for batch in batches:
                if out is None:
                    system, place = opened(folder)
                    system.create_dir(place, recursive=True)
                    out = system.open_output_stream(posixpath.join(place, name))
                for value in batch.column(1):
                    ids = np.frombuffer(words.encode(value.as_py()), "<u4")
                    if len(ids) and ids.max() > 65535:
                        raise ValueError("the vocabulary does not fit 16 bits")
                    out.write(ids.astype("<u2").tobytes() + end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * len(batch)), pa.array(range(n, n + len(batch)), pa.int64())],
                    ["key", "file", "nth"])
                n += len(batch)
        finally:
            if out is not None:
                out.close()

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        write, f"key {kind}, file string, nth long").withColumnRenamed("key", key)


def scan_token_files(spark: SparkSession, folder: str, end_id: int, width: int = 2,
                     block_bytes: int = 8 << 20) -> DataFrame:
    """(file, nth, start, n_tokens): every document of the flat files in ``folder``.

    Ids take ``width`` bytes, little-endian. ``n_tokens`` leaves the closing id
    out. Tokens after a file's last closing id count as one more document.
    Files are read in blocks, however long they are.
    """
    if block_bytes % width:
        raise ValueError("blocks must hold whole ids")
    listed = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    blocks = listed.select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {block_bytes}L)")).alias("at"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, at in zip(*(c.to_pylist() for c in batch.columns)):
                system, place = opened(path)
                with system.open_input_file(place) as f:
                    ids = np.frombuffer(f.read_at(min(block_bytes, length - at), at), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + at // width
                if at + block_bytes >= length and (not len(ends) or ends[-1] + 1 < length // width):
                    ends = np.append(ends, length // width)  # the file stops inside a document
                yield pa.RecordBatch.from_pydict({"path": [path], "at": [at], "ends": pa.array([ends], pa.list_(pa.int64()))})

    found = blocks.repartition(F.col("path"), F.col("at")).mapInArrow(search, "path string, at long, ends array<long>")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.withColumns({
        "earlier": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
        "start": F.coalesce(F.max(F.get("ends", F.size("ends") - 1)).over(before) + 1, F.lit(0))})
    spans = F.transform("ends", lambda end, i: F.struct(
        (F.col("earlier") + i).alias("nth"),
        F.when(i == 0, F.col("start")).otherwise(F.get("ends", i - 1) + 1).alias("start"), end.alias("end")))
    each = carried.select("path", F.explode(spans).alias("d"))
    return each.select(F.element_at(F.split("path", "/"), -1).alias("file"), "d.nth", "d.start",
                       (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
