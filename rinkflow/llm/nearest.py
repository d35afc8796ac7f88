"""Exact search for the largest inner products with a KD-tree per shard.

Each shard of the candidates is halved at medians until the leaves are small,
and every leaf keeps the tight box around its vectors. A query cannot score
higher in a leaf than its bound with the box, so it visits leaves from the
highest bound down and stops at the first one below its k-th best score. The
first shard's k-th scores travel with the queries to all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.llm.hard_negatives import LEAST, SLACK, exact_numbers
from rinkflow.llm.tables import kept

FOUND = "query_id long, id long, score long"


def leaves(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows of each leaf: halves at the median of the dimension with the widest box."""
    todo, out = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            out.append(rows)
            continue
        part = vectors[rows]
        axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        middle = len(rows) // 2
        order = np.argpartition(part[:, axis], middle)
        todo += [rows[order[:middle]], rows[order[middle:]]]
    return out


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 least: np.ndarray, k: int, leaf: int = 128) -> pd.DataFrame:
    """The up to k best rows of a shard for each query, other than the query's own.

    ``least`` is a score that k other rows are known to reach; lower ones are not wanted.
    Equal scores go to the smaller id. Scores are exact; only bounds are rounded, upwards."""
    vectors, queries = exact_numbers(vectors, queries)
    members = leaves(vectors, leaf)
    low = np.array([vectors[m].min(axis=0) for m in members], np.float64)
    high = np.array([vectors[m].max(axis=0) for m in members], np.float64)
    asked = queries.astype(np.float64)
    bounds = np.maximum(asked, 0) @ high.T + np.minimum(asked, 0) @ low.T
    bounds += SLACK * (np.abs(asked) @ np.maximum(np.abs(high), np.abs(low)).T)
    order = np.argsort(-bounds, axis=1)
    out = []
    for q in range(len(queries)):
        best_score, best_id, worst, at = np.zeros(0, np.int64), np.zeros(0, np.int64), int(least[q]), 0
        while at < len(members) and bounds[q, order[q, at]] >= worst:
            rows = np.concatenate([members[m] for m in order[q, at:at + 4] if bounds[q, m] >= worst])
            at += 4
            score = (vectors[rows] @ queries[q]).astype(np.int64)
            fine = (score >= worst) & (ids[rows] != query_ids[q])
            best_score = np.concatenate([best_score, score[fine]])
            best_id = np.concatenate([best_id, ids[rows[fine]]])
            top = np.lexsort((best_id, ~best_score))[:k]
            best_score, best_id = best_score[top], best_id[top]
            if len(top) == k:
                worst = max(worst, int(best_score[-1]))
        out.append(pd.DataFrame({"query_id": query_ids[q], "id": best_id, "score": best_score}))
    return pd.concat(out, ignore_index=True)


def largest_products(rows: DataFrame, queries: DataFrame, k: int = 10, shard: int = 8192,
                     block: int = 2048) -> DataFrame:
    """(query_id, rank, id, score): each query's k best rows by inner product.

    Both tables hold (id, vector) with distinct ids and vectors of whole
    numbers of one length; products beyond 64 bits raise an OverflowError. Rows of
    another length than a query's and null ids or vectors take no part. A query
    never finds its own id; equal scores go to the smaller id. ``shard`` rows
    and ``block`` queries meet in one task at a time.
    """
    clean = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    rows, queries = (kept(x.where(clean).select("id", "vector", F.size("vector").alias("width")), "vectors")
                     for x in (rows, queries))
    shards, blocks = (max(1, -(-x.count() // size)) for x, size in ((rows, shard), (queries, block)))
    # Tasks get the same share of rows whatever their ids look like.
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(
        "least", F.lit(LEAST).cast("long"))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(found) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
        stack = lambda x: np.stack(x["vector"].to_numpy()).astype(np.int64)
        return search_shard(stack(found), found["id"].to_numpy(), stack(asked), asked["id"].to_numpy(),
                            asked["least"].to_numpy(), k)

    def meet(rows: DataFrame, queries: DataFrame, shards: range) -> DataFrame:
        every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
        every_shard = F.explode(F.sequence(F.lit(shards.start).cast("long"), F.lit(shards.stop - 1).cast("long"))).alias("shard")
        place = ["shard", "block", "width"]
        left = rows.select("id", "vector", "width", "shard", every_block).groupBy(place)
        right = queries.select("id", "vector", "width", "least", "block", every_shard).groupBy(place)
        return left.cogroup(right).applyInPandas(search, FOUND)

    first = kept(meet(rows.where("shard = 0"), queries, range(1)), "first-shard")
    found = first
    if shards > 1:
        reached = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)
        bounded = queries.drop("least").join(reached.select(F.col("query_id").alias("id"), "least"), "id", "left").fillna(LEAST, "least")
        found = first.union(meet(rows.where("shard > 0"), bounded, range(1, shards)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
