"""Near-duplicate vectors: an exact cosine join on tiles.

Vectors are turned so that their leading dimensions carry most of the spread.
Two unit vectors with cosine t are at most sqrt(2 - 2t) apart, and so in every
dimension: a grid of that width over the first dimensions leaves only
neighbouring cells to compare. Cells are cut into tiles of bounded size. In a
pair of tiles the leading dimensions are multiplied first; what the rest can
add is bounded by the lengths of the rests, and only pairs that can still
reach the threshold are followed up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.components import connected_components
from rinkflow.llm.tables import kept

#: Covers the rounding of sums of products when candidates are bounded.
SLACK = 1e-9


def principal_axes(vectors: DataFrame, sample: int = 10_000) -> np.ndarray:
    """Orthonormal axes, the one with most spread first, from a bounded sample.

    Any such axes give the same links; good ones only save work."""
    share = sample / max(sample, vectors.count())
    rows = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").collect()
    data = np.array([r[0] for r in rows] or [[1.0]], np.float64)
    data /= np.sqrt(np.einsum("ij,ij->i", data, data))[:, None]
    return np.linalg.eigh(data.T @ data)[1][:, ::-1]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float, lead: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of turned unit vectors whose cosine can reach the threshold.

    Sums start with ``lead`` dimensions and go on, twice as many at a time, for
    the pairs that the lengths of the remaining parts have not ruled out."""
    tail_a, tail_b = (np.sqrt(np.einsum("ij,ij->i", x[:, lead:], x[:, lead:])) for x in (a, b))
    total = a[:, :lead] @ b[:, :lead].T
    i, j = np.nonzero(total + np.outer(tail_a, tail_b) >= threshold - SLACK)
    total, done = total[i, j], lead
    while done < a.shape[1] and len(i):
        upto = min(a.shape[1], 2 * done)
        for s in range(0, len(i), 1 << 16):
            part = slice(s, s + (1 << 16))
            total[part] += np.einsum("ij,ij->i", a[i[part], done:upto], b[j[part], done:upto])
        rest_a, rest_b = (np.sqrt(np.einsum("ij,ij->i", x[:, upto:], x[:, upto:])) for x in (a, b))
        keep = total + rest_a[i] * rest_b[j] >= threshold - SLACK
        i, j, total, done = i[keep], j[keep], total[keep], upto
    return i, j


def compare_tiles(group: pd.DataFrame, axes: np.ndarray, threshold: float, block: int = 512) -> pd.DataFrame:
    """Links of one pair of tiles as (node, links, other).

    ``links`` counts the rows behind a node's partners in the other tile.
    ``other`` ties linked nodes together through few links instead of all."""
    sides = [group[group["side"] == s] for s in (0, 1)]
    same = bool(group["same"].iloc[0])
    if not len(sides[0]) or not same and not len(sides[1]):
        return pd.DataFrame({"node": [], "links": [], "other": []}, dtype=np.int64)
    sides = sides[:1] * 2 if same else sides
    data = [unit(np.stack(s["vector"].to_numpy()).astype(np.float64)) for s in sides]
    turned = [d @ axes for d in data]
    nodes, copies = [s["node"].to_numpy() for s in sides], [s["copies"].to_numpy() for s in sides]
    links = [np.zeros(len(n), np.int64) for n in nodes]
    ties = []
    for at in range(0, len(nodes[0]), block):
        i, j = close_pairs(turned[0][at:at + block], turned[1], threshold)
        i += at
        for s in range(0, len(i), 1 << 16):
            x, y = i[s:s + (1 << 16)], j[s:s + (1 << 16)]
            real = (np.einsum("ij,ij->i", data[0][x], data[1][y]) >= threshold) & (nodes[0][x] != nodes[1][y])
            x, y = x[real], y[real]
            np.add.at(links[0], x, copies[1][y])
            if not same:
                np.add.at(links[1], y, copies[0][x])
            ties.append(spanning(nodes[0][x], nodes[1][y]))
    out = [pd.DataFrame({"node": n, "links": k, "other": n})[k > 0] for n, k in list(zip(nodes, links))[:2 - same]]
    if ties:
        node, other = spanning(*map(np.concatenate, zip(*ties)))
        out.append(pd.DataFrame({"node": node, "links": 0, "other": other}))
    return pd.concat(out, ignore_index=True)


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the links (a, b) connect: every node with the
    smallest one it reaches."""
    names, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[:len(a)], at[len(a):]
    low = np.arange(len(names))
    while True:
        before = low.copy()
        m = np.minimum(low[x], low[y])
        np.minimum.at(low, x, m)
        np.minimum.at(low, y, m)
        low = low[low]
        if (low == before).all():
            break
    other = low != np.arange(len(names))
    return names[other], names[low[other]]


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 grid: int = 2, tile: int = 4096) -> DataFrame:
    """(key, n_links, component) per row.

    ``n_links`` counts the other rows whose vectors have a cosine of at least
    ``threshold``, in double precision; ``component`` is the smallest key that
    links reach, its own included. Vectors that are null, empty or zero or hold
    null or non-finite components link with nothing, nor do vectors of unlike
    length. Rows with equal vectors are compared once. Null keys count as
    partners, but not as a smallest key. ``grid`` leading dimensions form the
    cells; more of them suit larger tables.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    ok = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)
    whole = F.when(ok, F.transform(vector, lambda x: x.cast("double") + 0.0))
    rows = rows.select(F.col(key).alias("key"), whole.alias("vector"))
    classes = kept(rows.where("vector is not null").groupBy("vector").agg(
        F.min("key").alias("low"), F.count("*").alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()), "vectors")
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    found = [links_of_length(classes.where(F.size("vector") == n), threshold, grid, tile) for n in sizes]
    if not found:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = kept(links, "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "vector", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("group"))
    lowest = known.groupBy("group").agg(F.min("low").alias("component"))
    known = known.join(lowest, "group").select("vector", "n_links", "component")
    return rows.join(known, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vector").isNull(), F.col("key")).otherwise(F.col("component")).alias("component"))


def links_of_length(classes: DataFrame, threshold: float, grid: int, tile: int) -> DataFrame:
    """(node, links, other) over all pairs of tiles of vectors of one length."""
    axes = principal_axes(classes)
    grid, width = min(grid, axes.shape[1]), float(np.sqrt(2 - 2 * threshold)) + SLACK

    @F.pandas_udf("array<int>")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            at = np.floor(unit(np.stack(batch.to_numpy())) @ axes[:, :grid] / width) if len(batch) else np.zeros((0, grid))
            yield pd.Series(list(at.astype(np.int32)))

    placed = kept(classes.select("node", "copies", "vector", cell_of("vector").alias("cell")), "cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n")).withColumn("parts", F.ceil(F.col("n") / tile))
    tiles = cells.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    steps = [s for s in product((-1, 0, 1), repeat=grid) if s >= (0,) * grid]
    near = F.array(*[F.array(*[F.get("cell", i) + step for i, step in enumerate(s)]) for s in steps])
    left = tiles.select(F.col("cell").alias("cell_a"), F.col("part").alias("part_a"), F.explode(near).alias("cell_b"))
    right = tiles.select(F.col("cell").alias("cell_b"), F.col("part").alias("part_b"))
    pairs = left.join(right, "cell_b").where("cell_a <> cell_b or part_a <= part_b")
    same = (F.col("cell_a") == F.col("cell_b")) & (F.col("part_a") == F.col("part_b"))
    pairs = pairs.select("*", F.struct("cell_a", "part_a", "cell_b", "part_b").alias("pair"), same.alias("same"))
    one = pairs.select(F.col("cell_a").alias("cell"), F.col("part_a").alias("part"), F.lit(0).alias("side"), "pair", "same")
    two = pairs.where("not same").select(
        F.col("cell_b").alias("cell"), F.col("part_b").alias("part"), F.lit(1).alias("side"), "pair", "same")
    members = placed.join(cells.select("cell", "parts"), "cell").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    both = members.join(one.union(two), ["cell", "part"]).select(
        "pair", "same", "side", "node", "copies", "vector")
    return both.groupBy("pair").applyInPandas(
        lambda group: compare_tiles(group, axes, threshold), "node long, links long, other long")
