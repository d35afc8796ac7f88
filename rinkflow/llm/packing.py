"""Packing tokenized documents into fixed-length training sequences.

Best-fit works on parts of the corpus first. Sequences that come out nearly
full are final; the others travel up a tree of tasks as items, where best-fit
joins them again, until one task has seen what is left.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.byte_bpe import WordEncoder
from rinkflow.llm.tables import kept


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put items, largest first, where the least room stays.

    Returns each item's bin and place in it, and the filled length of each
    bin. ``free`` has a bit for every amount of room that some bin has left,
    so the tightest fit is its lowest set bit from the item's size up."""
    bins, places, filled = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    open_bins: list[list[int]] = [[] for _ in range(room + 1)]
    free = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            b = open_bins[left].pop()
            if not open_bins[left]:
                free ^= 1 << left
        else:
            left, b = room, len(filled)
            filled.append(0)
        bins[i], places[i] = b, filled[b]
        filled[b] += size
        left -= size
        if left:
            open_bins[left].append(b)
            free |= 1 << left
    return bins, places, np.array(filled, np.int64)


def worth_merging(filled: np.ndarray, room: int, slack: int, fan_in: int) -> np.ndarray:
    """Which bins can still matter further up.

    Best-fit leaves at most one bin half full or less, and only such a bin can
    join another. So at most ``fan_in`` of them meet in the next task, and of
    longer bins of one length no more than that many can be wanted there. A
    task thus passes on at most ``room / 2 * fan_in`` bins, however large its
    input. Bins held back do not return: where one merge uses up those passed on,
    a half-empty bin from another branch may miss a partner further up. That
    costs at most about one extra sequence for every ``fan_in`` parts."""
    seen = pd.Series(filled).groupby(filled).cumcount().to_numpy()
    return (filled < room - slack) & ((2 * filled <= room) | (seen < fan_in))


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 2,
                   room: int = 1024, slack: int = 4, fan_in: int = 16, part: int = 50_000) -> DataFrame:
    """(key, piece, start, length, ids_crc32, sequence_id, offset): one row per piece.

    Documents are encoded with the tokenizer file and closed with ``end_id``.
    A document longer than ``room`` is cut into pieces of that length, of which
    the first takes the remainder. ``part`` documents are packed at a time;
    bins lacking at most ``slack`` tokens are final. A null text counts as
    empty and still takes its closing id; null and repeated keys are packed
    like any other row. Other columns are ignored.
    """
    with open(tokenizer, "rb") as f:
        stored = docs.sparkSession.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)
    key_type = docs.schema[key].dataType.simpleString()
    schema = (f"key {key_type}, piece int, start long, length long, ids_crc32 long, "
              "bin long, place long, filled long, open boolean, leaf long")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, leaf, used = WordEncoder(stored.value), TaskContext.get().partitionId() << 20, 0
        first_bin = TaskContext.get().partitionId() << 40
        keys, rows, waiting = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal used, leaf
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            bins, places, filled = best_fit(length, room)
            still = worth_merging(filled, room, slack, fan_in)
            columns = [pa.array(keys, key_array), pa.array(piece, pa.int32()), start, length, crc,
                       first_bin + used + bins, places, filled[bins], still[bins], np.full(len(rows), leaf)]
            used += len(filled)
            leaf += 1
            return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                              [c.split()[0] for c in schema.split(", ")])

        for batch in batches:
            key_array = batch.schema.field(0).type
            for k, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(words.encode(value.as_py()) + end)
                total, start, n = len(ids) // 4, 0, 0
                while start < total:
                    stop = start + ((total - start) % room or room)
                    keys.append(k)
                    rows.append((n, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, n = stop, n + 1
                waiting += 1
                if waiting >= part or len(rows) >= 4 * part:
                    yield packed()
                    keys, rows, waiting = [], [], 0
        if rows:
            yield packed()

    pieces = kept(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, schema), "pieces")
    moved = merge_bins(pieces.where("open and place = 0").select("bin", "filled", "leaf"), room, slack, fan_in)
    return pieces.join(moved, "bin", "left").select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
        F.coalesce("root", "bin").alias("sequence_id"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"))


def merge_bins(bins: DataFrame, room: int, slack: int, fan_in: int) -> DataFrame:
    """(bin, root, shift) for every bin that joins another one, from (bin, filled, leaf)."""

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("bin", ignore_index=True)
        into, shift, filled = best_fit(group["filled"].to_numpy(), room)
        root = np.zeros(len(filled), np.int64)
        root[into[shift == 0]] = group["bin"][shift == 0]
        return pd.DataFrame({"bin": group["bin"], "root": root[into], "shift": shift, "filled": filled[into],
                             "open": worth_merging(filled, room, slack, fan_in)[into], "leaf": group["leaf"]})

    numbers = bins.select("leaf").distinct().select("leaf", F.row_number().over(Window.orderBy("leaf")).alias("n"))
    bins = bins.join(numbers, "leaf").select("bin", "filled", (F.col("n") - 1).cast("long").alias("leaf"))
    tasks = numbers.count()
    moved = None
    while tasks > 1:
        tasks = -(-tasks // fan_in)
        done = kept(bins.withColumn("leaf", F.floor(F.col("leaf") / fan_in)).groupBy("leaf").applyInPandas(
            merge, "bin long, root long, shift long, filled long, open boolean, leaf long"), "merged")
        step = done.where("bin <> root").select("bin", "root", "shift")
        if moved is not None:
            later = step.select(F.col("bin").alias("root"), F.col("root").alias("top"), F.col("shift").alias("more"))
            moved = moved.join(later, "root", "left").select(
                "bin", F.coalesce("top", "root").alias("root"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")).union(step)
        else:
            moved = step
        bins = done.where("open and bin = root").select("bin", "filled", "leaf")
    return moved if moved is not None else bins.where("false").select("bin", F.col("bin").alias("root"), F.col("filled").alias("shift"))
