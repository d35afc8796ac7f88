"""The trie of shared conversation openings.

Conversations are sorted by their turns and cut into shards, so that a node's
conversations lie side by side. In a shard, every (position, turn) has a bitmap
of the conversations that hold it. A walk from the root intersects a node's
bitmap with those of the next position, which yields its children, their sizes
and the conversations that end there. Only nodes on a shard's first and last
conversation can go on in another shard; these few are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.tables import kept

WORD = r"[^\x20\x09-\x0D]+"
FOUND = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.list_(pa.int64())),
    ("words", pa.int64()), ("edge", pa.binary()), ("up", pa.binary()), ("shard", pa.int64()), ("first", pa.int64()),
    ("last", pa.int64())])
FOUND_SQL = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
             "ends array<long>, words long, edge binary, up binary, shard long, first long, last long")


@dataclass(frozen=True)
class Trie:
    """``nodes``: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens), one row per node.

    ``ends``: (conv_id, depth, part, conv_ids), the conversations that end at a
    node, ascending over the parts and in them. No part is longer than a shard."""

    nodes: DataFrame
    ends: DataFrame


def set_bits(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def prefix_ids(path: list[bytes]) -> list[bytes]:
    """A name for every prefix of a conversation, the empty one first."""
    state, names = hashlib.sha256(), [b"root"]
    for turn in path:
        state.update(turn)
        names.append(state.digest())
    return names


def shard_nodes(rows: list[tuple[int, list[bytes], list[int]]], shard: int) -> list[tuple]:
    """Nodes of one shard's (conversation, turns, words of each turn), in the columns of ``FOUND``.

    Sums of an edge node cover only what hangs below its children that are no edges."""
    first, last = rows[0][1], rows[-1][1]
    names = prefix_ids(first), prefix_ids(last)
    rows = sorted(rows, key=lambda r: r[0])  # so the lowest bit is the smallest conversation
    holding: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for i, (_, path, _) in enumerate(rows):
        for at in enumerate(path):
            holding[at] = holding.get(at, 0) | 1 << i
        ending[len(path)] = ending.get(len(path), 0) | 1 << i
    todo, nodes = [((1 << len(rows)) - 1, 0, -1, True, True)], []
    while todo:
        members, depth, parent, on_first, on_last = todo.pop()
        low = (members & -members).bit_length() - 1
        done = members & ending.get(depth, 0)
        nodes.append([members.bit_count(), depth, parent, on_first, on_last, low, done, 0, 0, 0])
        me, rest = len(nodes) - 1, members ^ done
        while rest:
            turn = rows[(rest & -rest).bit_length() - 1][1][depth]
            child = rest & holding[depth, turn]
            rest ^= child
            todo.append((child, depth + 1, me, on_first and first[depth:depth + 1] == [turn],
                         on_last and last[depth:depth + 1] == [turn]))
    out = []
    for n, depth, parent, on_first, on_last, low, done, children, leaves, saved in reversed(nodes):
        conv, words = rows[low][0], rows[low][2][depth - 1] if depth else 0
        edge = up = above = None
        if on_first or on_last:
            edge = names[not on_first][depth]
            up = names[not on_first][depth - 1] if depth else None
        else:
            # Children come before their parents here, so a node's sums are complete.
            leaves, saved = leaves or 1, saved + (n - 1) * words
            over = nodes[parent]
            over[7] += 1
            over[8] += leaves
            over[9] += saved
            if over[3] or over[4]:
                up = names[not over[3]][depth - 1]
            else:
                above = rows[over[5]][0]
        out.append((conv, depth, above, n, children, leaves, saved, [rows[i][0] for i in set_bits(done)] or None, words,
                    edge, up, shard, shard + (not on_first), shard + on_last))
    return out


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text", shard: int = 8192) -> Trie:
    """Every distinct opening of the conversations, from the empty one down.

    A node is named by its smallest conversation and its depth in turns.
    ``n_leaves`` counts the childless nodes of its subtree, itself included;
    ``saved_tokens`` sums over the subtree what storing each node's last turn
    once saves: its words times its conversations less one. Two turns are the
    same if role and text are equal; null counts as empty. Turns follow their
    number, null first, and under equal numbers their content; repeated rows are
    turns of their own. Rows without a conversation are left out.
    ``conversations`` may name more of them, which then have no turns.
    Without any conversation there is no root. Other columns are ignored. The
    digests of one conversation's turns must fit into a task.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.unhex(F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said), 256))
    rows = turns.select(F.col(conv).cast("long").alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.substring(digest, 1, 16).alias("id"),
        F.regexp_count(said[1], F.lit(WORD)).alias("words")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv).cast("long").alias("conv_id")), allowMissingColumns=True)
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    paths = kept(paths.select("conv_id", F.col("said.id").alias("path"), F.col("said.words").alias("words")), "conversations")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, at = [], TaskContext.get().partitionId() << 32
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND)], schema=FOUND)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.append(row)
                if len(waiting) == shard:
                    yield pack(shard_nodes(waiting, at))
                    waiting, at = [], at + 2
        if waiting:
            yield pack(shard_nodes(waiting, at))

    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = kept(ordered.mapInArrow(walk, FOUND_SQL), "trie")
    edges = kept(join_edges(found.where("edge is not null")), "trie-edges")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    # Each shard has its own copy of an edge's name, so a common opening is no hot key.
    places = found.where("edge is not null").select("shard", "edge").join(
        edges.select("edge", F.col("conv_id").alias("top")), "edge")
    inner = found.where("edge is null")
    below = inner.where("up is not null").drop("edge", "parent_conv_id").join(
        places.withColumnRenamed("edge", "up"), ["shard", "up"]).withColumnRenamed("top", "parent_conv_id")
    nodes = inner.where("up is null").select(columns).union(below.select(columns)).union(edges.select(columns))
    ends = inner.where("ends is not null").select("conv_id", "depth", "shard", "ends").union(
        found.where("edge is not null and ends is not null").select("edge", "depth", "shard", "ends").join(
            edges.select("edge", "conv_id"), "edge").select("conv_id", "depth", "shard", "ends"))
    return Trie(nodes, ends.toDF("conv_id", "depth", "part", "conv_ids"))


def join_edges(parts: DataFrame) -> DataFrame:
    """One row per edge node with its final sums, from the shards' parts of it.

    Each shard has two edge conversations, numbered in order. Those below a node
    are numbers ``first`` to ``last``. A node's own share belongs to its first
    one; a subtree's sum is then the shares from the node down on that one, plus
    all shares of the others, which a running sum over the numbers gives."""
    whole = parts.groupBy("edge").agg(
        *[F.min(c).alias(c) for c in ("up", "depth", "conv_id", "words", "first")], F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    more = whole.where("up is not null").groupBy(F.col("up").alias("edge")).agg(F.count("*").alias("more"))
    tops = whole.select(F.col("edge").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    whole = whole.join(more, "edge", "left").join(tops, "up", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    whole = kept(whole.withColumns({
        "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")}), "trie-shares")
    sums = ["n_leaves", "saved_tokens"]
    shares = whole.groupBy("first").agg(*[F.sum(c).alias(c) for c in sums])
    numbers = whole.select("first").union(whole.select("last")).distinct().join(shares, "first", "left")
    # Two narrow rows per shard of conversations.
    running = numbers.select("first", *[F.coalesce(F.sum(c).over(Window.orderBy("first")), F.lit(0)).alias(c) for c in sums])
    before = running.select("first", *[F.col(c).alias(f"{c}_before") for c in sums])
    upto = running.select(F.col("first").alias("last"), *[F.col(c).alias(f"{c}_upto") for c in sums])
    down = Window.partitionBy("first").orderBy(F.desc("depth"))
    return whole.withColumns({c: F.sum(c).over(down) for c in sums}).join(before, "first").join(upto, "last").withColumns(
        {c: F.col(c) + F.col(f"{c}_upto") - F.col(f"{c}_before") for c in sums})
