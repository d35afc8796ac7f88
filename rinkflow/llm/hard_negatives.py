"""Hard negatives for contrastive training, from an inverted multi-index.

An anchor's positives are its nearest rows of the same label. Its hard
negatives carry another label, yet score within a window below a positive: near
enough to teach something, not so near that the label is in doubt.

Each shard of the rows is indexed twice, by the first and by the second half of
the vectors' dimensions. A pair of codewords is a cell. What a half can add to
a score is bounded by its codeword and the codeword's radius; a heap visits the
cells from the highest sum of both bounds down, and stops when no later cell
can change any window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.tables import kept

LEAST, MOST = -2 ** 63, 2 ** 63 - 1
FOUND = "anchor_id long, target long, id long, score long"
#: Covers the rounding of bounds.
SLACK = 1e-9


def exact_numbers(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole-number vectors in a type whose inner products are exact: doubles, which are
    fast, below 2^53, else 64-bit integers. Raises OverflowError if those could not hold a product."""
    reach = np.prod([np.sqrt(np.square(x.astype(np.float64)).sum(axis=1)).max(initial=0) for x in (a, b)]) * (1 + SLACK)
    if reach >= 2.0 ** 63:
        raise OverflowError("inner products of these vectors do not fit 64 bits")
    return (a.astype(np.float64), b.astype(np.float64)) if reach < 2.0 ** 53 else (a, b)


class Codebook:
    """Codewords of one half of the dimensions, by k-means, with the radius around each."""

    def __init__(self, half: np.ndarray, size: int, steps: int = 4) -> None:
        self.words = half[np.linspace(0, len(half) - 1, min(size, len(half))).astype(int)]
        for _ in range(steps):
            self.assign(half)
            sums = np.zeros_like(self.words)
            np.add.at(sums, self.word, half)
            filled = np.bincount(self.word, minlength=len(self.words))
            self.words = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], self.words)
        self.assign(half)
        self.radii = np.zeros(len(self.words))
        np.maximum.at(self.radii, self.word, np.linalg.norm(half - self.words[self.word], axis=1))

    def assign(self, half: np.ndarray) -> None:
        self.word = np.argmin(np.square(self.words).sum(axis=1) - 2 * half @ self.words.T, axis=1)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that this half can add to each query's score, by codeword."""
        size = np.linalg.norm(queries, axis=1)[:, None]
        return queries @ self.words.T + size * (self.radii + SLACK * (self.radii + np.linalg.norm(self.words, axis=1)))


class MultiIndex:
    """Rows of a shard by cell, a cell being a pair of codewords."""

    def __init__(self, vectors: np.ndarray, size: int = 16) -> None:
        real = vectors.astype(np.float64)
        self.middle = vectors.shape[1] // 2
        self.books = [Codebook(real[:, :self.middle], size), Codebook(real[:, self.middle:], size)]
        cell = self.books[0].word * len(self.books[1].words) + self.books[1].word
        self.rows = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.rows], np.arange(len(self.books[0].words) * len(self.books[1].words) + 1))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        queries = queries.astype(np.float64)
        return self.books[0].bounds(queries[:, :self.middle]), self.books[1].bounds(queries[:, self.middle:])

    def visit(self, first: np.ndarray, second: np.ndarray, batch: int = 512) -> Iterator[tuple[float, np.ndarray]]:
        """Rows of all cells, the highest bound first, some cells at a time; each time with their highest bound."""
        one, two = np.argsort(-first), np.argsort(-second)
        heap, waiting, size, top = [(-first[one[0]] - second[two[0]], 0, 0)], [], 0, 0.0
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-first[one[i]] - second[two[j + 1]], i, j + 1))
            if not j and i + 1 < len(one):
                heapq.heappush(heap, (-first[one[i + 1]] - second[two[0]], i + 1, 0))
            cell = one[i] * len(two) + two[j]
            rows = self.rows[self.starts[cell]:self.starts[cell + 1]]
            if len(rows):
                top = top if waiting else -bound
                waiting.append(rows)
                size += len(rows)
            if size >= batch:
                yield top, np.concatenate(waiting)
                waiting, size = [], 0
        if waiting:
            yield top, np.concatenate(waiting)


def search_shard(rows: pd.DataFrame, anchors: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
    """The up to k best rows of a shard for each window of each anchor.

    ``same`` asks for rows of the anchor's label, else of any other. An anchor's
    ``windows`` are (target, low, high): a name and the scores allowed."""
    vectors, queries = exact_numbers(*(np.stack(x["vector"].to_numpy()) for x in (rows, anchors)))
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    index = MultiIndex(vectors)
    out = []
    for q, own, label, windows, first, second in zip(
            queries, anchors["id"], anchors["label"], anchors["windows"], *index.bounds(queries)):
        best = {w["target"]: (w["low"], w["high"], np.zeros(0, np.int64), np.zeros(0, np.int64)) for w in windows}
        for bound, at in index.visit(first, second):
            # A window is certain once its k-th score, or its lower end, is out of reach.
            unsure = [t for t, (low, _, _, _) in best.items() if bound >= low]
            if not unsure:
                break
            at = at[((labels[at] == label) == same) & (ids[at] != own)]
            score = (vectors[at] @ q).astype(np.int64)
            for target in unsure:
                low, high, scores, found = best[target]
                fits = (score >= low) & (score <= high)
                if fits.any():
                    scores, found = np.concatenate([scores, score[fits]]), np.concatenate([found, ids[at[fits]]])
                    top = np.lexsort((found, ~scores))[:k]
                    scores, found = scores[top], found[top]
                    best[target] = max(low, int(scores[-1])) if len(top) == k else low, high, scores, found
        out += [pd.DataFrame({"anchor_id": own, "target": t, "id": found, "score": scores})
                for t, (_, _, scores, found) in best.items() if len(found)]
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame(
        {c.split()[0]: np.zeros(0, np.int64) for c in FOUND.split(", ")})


def meet(rows: DataFrame, anchors: DataFrame, same: bool, k: int, shards: int, blocks: int) -> DataFrame:
    """The k best rows (anchor_id, target, id, score, rank) of every window, over all shards."""
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks, "block"))
    right = anchors.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(shards, "shard"))
    place = ["shard", "block", "width"]

    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        return search_shard(rows if len(anchors) else rows[:0], anchors, same, k) if len(rows) and len(anchors) else \
            pd.DataFrame({c.split()[0]: np.zeros(0, np.int64) for c in FOUND.split(", ")})

    found = left.groupBy(place).cogroup(right.groupBy(place)).applyInPandas(search, FOUND)
    best = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, shard: int = 16384, block: int = 8192) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` holds (id, label, vector) with vectors of whole numbers; the score
    of two rows is their inner product, and equal scores go to the smaller id.
    For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels follow that score from ``low`` to
    ``high`` percent of the positive's. Null ids, labels, vectors and components
    take no part, nor do vectors of another length than the anchor's. Rows
    that share an id count as one, the one with the smallest label and vector.
    ``shard`` rows and ``block`` anchors meet in one task at a time.
    """
    clean = "id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    one = rows.where(clean).groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.struct(
        F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))).alias("row"))
    rows = kept(one.select("id", "row.*", F.size("row.vector").alias("width")), "vectors")
    anchors = kept(rows.where(is_anchor), "anchors")
    shards, blocks = (max(1, -(-x.count() // size)) for x, size in ((rows, shard), (anchors, block)))

    def windows(*ends: Column) -> Column:
        return F.struct(*[e.cast("long").alias(n) for e, n in zip(ends, ("target", "low", "high"))])

    anyhow = F.array(windows(F.lit(0), F.lit(LEAST), F.lit(MOST)))
    near = kept(meet(rows, anchors.withColumn("windows", anyhow), True, positives, shards, blocks).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole numbers on either side of the window's ends, without leaving integers.
    score = F.col("positive_score")
    part = lambda percent: F.expr(f"positive_score div 100 * {percent} + (positive_score % 100 * {percent}) div 100")
    top = part(high)
    bottom = part(low) + (F.pmod(score % 100 * low, F.lit(100)) != 0).cast("long")
    asked = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set(windows(score, bottom, top)).alias("windows"))
    found = meet(rows, anchors.join(asked.withColumnRenamed("anchor_id", "id"), "id"), False, negatives, shards, blocks)
    return near.join(found.withColumnRenamed("target", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
