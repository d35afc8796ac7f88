"""Text encoders and vector column helpers.

The default encoder is a signed feature-hashing bag of words: lower-cased
text is split on every character that is not a letter or digit, each token
is hashed with MD5 (first eight hex digits as an integer ``h``), added with
sign +1 or -1 (parity of ``h // dim``) at bucket ``h % dim``, and the vector
is scaled to unit length. It needs no model weights, so any executor can
compute it, and equal texts always give equal vectors.

Encoders run inside an iterator pandas UDF: one encoder per task, a batch of
texts per Arrow batch, numpy for the arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPLIT = regex.compile(r"[^\p{L}\p{N}]+")


def tokens(text: str) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return [t for t in _SPLIT.split(text.lower()) if t]


def in_slices(batches: Iterator[pd.Series], rows: int = 1000) -> Iterator[pd.Series]:
    """The rows of ``batches`` in short pieces, as each gives a wide row of numbers."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows].reset_index(drop=True)


class HashingEncoder:
    """Signed hashed bag of words of a fixed dimension, unit length."""

    def __init__(self, dim: int = 384):
        self.dim = dim
        self.name = f"md5-signed-hash-{dim}"
        self._cache: dict[str, tuple[int, float]] = {}

    def _slot(self, token: str) -> tuple[int, float]:
        hit = self._cache.get(token)
        if hit is None:
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
            hit = (h % self.dim, 1.0 if (h // self.dim) % 2 == 0 else -1.0)
            if len(self._cache) > 100_000:
                self._cache.clear()
            self._cache[token] = hit
        return hit

    def encode(self, texts: pd.Series) -> pd.Series:
        n = len(texts)
        out = np.zeros((n, self.dim), dtype=np.float64)
        rows, cols, signs = [], [], []
        valid = np.ones(n, dtype=bool)
        for i, text in enumerate(texts):
            if text is None or (isinstance(text, float) and np.isnan(text)):
                valid[i] = False
                continue
            for t in tokens(text):
                b, s = self._slot(t)
                rows.append(i)
                cols.append(b)
                signs.append(s)
        if rows:
            np.add.at(out, (np.asarray(rows), np.asarray(cols)), np.asarray(signs))
        norms = np.linalg.norm(out, axis=1)
        nz = norms > 0
        out[nz] /= norms[nz, None]
        vecs = out.astype(np.float32)
        return pd.Series([vecs[i] if valid[i] else None for i in range(n)], dtype=object)


def embed(df: DataFrame, text_col: str, out_col: str = "vector", encoder_factory=HashingEncoder) -> DataFrame:
    """Add ``out_col`` (array<float>) encoding ``text_col``; NULL text gives
    NULL. ``encoder_factory`` is called once per task on the executor, so a
    model-backed encoder loads its weights once per task, not per row."""

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def _encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder_factory()
        for texts in in_slices(batches):
            yield enc.encode(texts)

    return df.withColumn(out_col, _encode(F.col(text_col)))


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - cosine similarity of two array columns, in double; NULL when
    either vector is NULL, of different length or all zero."""
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                      lambda acc, x: acc + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    ok = (F.size(a) == F.size(b)) & (na > 0) & (nb > 0)
    return F.when(ok, F.lit(1.0) - dot / (na * nb))


def mean_vector(df: DataFrame, group_cols: list[str], vector_col: str = "vector",
                out_col: str = "vector", count_col: str | None = None, dtype: str = "float32") -> DataFrame:
    """Element-wise mean of the vectors of each group, not renormalised.

    Uses Spark ML's ``Summarizer`` aggregate, which combines partial sums
    map-side, so a very large group costs no more shuffle than a small one."""
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    v = df.filter(F.col(vector_col).isNotNull()).select(*group_cols, array_to_vector(vector_col).alias("_v"))
    aggs = [Summarizer.mean(F.col("_v")).alias("_mean")]
    if count_col:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_col))
    out = v.groupBy(*group_cols).agg(*aggs)
    cols = [*group_cols, vector_to_array("_mean", dtype).alias(out_col)]
    if count_col:
        cols.append(count_col)
    return out.select(*cols)
