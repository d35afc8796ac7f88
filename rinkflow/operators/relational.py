"""Keyed table operators: dedup, upsert, append, patch, cascade, top-k.

Plain Parquet tables cannot be updated in place, so each operator returns the
next state of a table as a DataFrame; callers write it to a new location.

Deduplication uses ``min_by``/``max_by`` aggregates rather than a
``row_number`` window: aggregates are combined map-side before the shuffle, so
a key holding a large share of all rows (a game polled hundreds of times)
collapses to one row per input partition instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def pick_per_key(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column | str],
                 latest: bool = False, row_id: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest (or, with ``latest``, the
    largest) ordering tuple. The ordering should include a unique tie-break.

    With ``row_id`` (a column unique per row, such as a fetch id) only the
    small ordering tuple goes through the aggregate, and the winning rows are
    fetched back with a semi join on ``row_id``. That keeps wide rows (whole
    documents) out of the aggregation buffers, and because the join key is
    unique, a key with very many rows does not land in one task.
    """
    keys = _cols(keys)
    if row_id is not None:
        order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by], F.col(row_id).alias("_rid"))
        pick = F.max if latest else F.min
        winners = df.groupBy(*keys).agg(pick(order).alias("_w")).select(F.col("_w._rid").alias(row_id))
        return df.join(winners, row_id, "left_semi")
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    payload = F.struct(*[F.col(c) for c in rest])
    pick = F.max_by if latest else F.min_by
    return (df.groupBy(*keys).agg(pick(payload, order).alias("_row"))
              .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
           update_cols: Sequence[str], at: Column | None = None,
           loaded_col: str = "loaded_at", updated_col: str = "updated_at") -> DataFrame:
    """MERGE semantics: insert unseen keys; on a match overwrite only
    ``update_cols`` (even with NULL) and stamp ``updated_col``. Never deletes.

    ``source`` must hold one row per key. ``at`` is the stamp for this batch
    (default: the source's own ``loaded_col``). The target keeps its columns;
    inserted rows get both stamps set to ``at``.
    """
    keys = _cols(keys)
    data_cols = [c for c in target.columns if c not in keys and c not in (loaded_col, updated_col)]
    stamp = at if at is not None else F.col(f"s.{loaded_col}")
    t = target.alias("t")
    s = source.withColumn("_present", F.lit(True)).alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys])
    j = t.join(s, cond, "full_outer")
    src = F.col("s._present").isNotNull()
    tgt_cols = set(target.columns)
    out = [F.when(src, F.col(f"s.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys]
    for c in data_cols:
        if c in update_cols:
            out.append(F.when(src, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col(f"t.{keys[0]}").isNotNull() | ~src, F.col(f"t.{c}"))
                       .otherwise(F.col(f"s.{c}")).alias(c))
    t_exists = reduce(lambda a, b: a | b, [F.col(f"t.{k}").isNotNull() for k in keys])
    if loaded_col in tgt_cols:
        out.append(F.when(t_exists, F.col(f"t.{loaded_col}")).otherwise(stamp).alias(loaded_col))
    if updated_col in tgt_cols:
        out.append(F.when(src, stamp).otherwise(F.col(f"t.{updated_col}")).alias(updated_col))
    return j.select(*out)


def append_new_groups(target: DataFrame, source: DataFrame, group_key: str | Sequence[str]) -> DataFrame:
    """Append all source rows of a group only when the target has none for it
    (for keyless child rows such as penalties)."""
    gk = _cols(group_key)
    fresh = source.join(target.select(*gk).distinct(), gk, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def update_columns(target: DataFrame, patch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Write patch columns back onto matching target rows. Never inserts."""
    keys = _cols(keys)
    pcols = [c for c in patch.columns if c not in keys]
    p = patch.select(*keys, *[F.col(c).alias(f"_p_{c}") for c in pcols]).withColumn("_hit", F.lit(True))
    j = target.join(p, keys, "left")
    out = []
    for c in target.columns:
        if c in pcols:
            out.append(F.when(F.col("_hit"), F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    extra = [F.col(f"_p_{c}").alias(c) for c in pcols if c not in target.columns]
    return j.select(*out, *extra)


def with_parent(children: DataFrame, parents: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep child rows whose parent key exists (EXISTS as a semi join)."""
    k = _cols(key)
    return children.join(parents.select(*k), k, "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Remove rows whose key appears in ``keys`` (DELETE as an anti join)."""
    k = _cols(key)
    return df.join(keys.select(*k), k, "left_anti")


def orphans(child: DataFrame, parent: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Child rows with a non-NULL key that has no parent."""
    k = _cols(key)
    nn = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in k])
    return child.filter(nn).join(parent.select(*k), k, "left_anti")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int | None = None) -> DataFrame:
    """Multi-key sort with an optional limit; callers add a unique tie-break."""
    out = df.orderBy(*order_by)
    return out.limit(k) if k is not None else out


def global_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows from 1 in one order, which should have no ties.

    Rows are dealt to tasks by ranges of that order and numbered in each; the
    counts of the ranges before are then added. No task sees all rows."""
    ranges = df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("_range").count()   # one row per task
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return (ranges.withColumn("_place", place).join(starts, "_range")
            .withColumn(rank_col, F.col("_start") + F.col("_place")).select(*df.columns, rank_col))


def row_counts(tables: dict[str, DataFrame], label: str = "table_name", count_col: str = "rows") -> DataFrame:
    """Labelled row counts of several tables as one DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(label), count_col)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), list(frames))
