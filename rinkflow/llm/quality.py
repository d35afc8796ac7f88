"""Quality of documents from their own text and from the site they come from.

A document classifier gives evidence for each text. Hosts, and paths within
hosts, gather the evidence of their documents; sites with few documents are
drawn towards their host or the whole corpus (empirical Bayes), by as much as
the spread between sites warrants. A document is judged by both.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import kept

#: Kinds of ASCII characters whose share in a text tells prose from junk.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*|!<>{}[]=+~^_\\/@", b".,;:?'\"()-")


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    intercept: float


def features(text: str | None) -> list[float]:
    """Shares of character kinds, repetition, word length and size of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * (len(KINDS) + 4)
    kinds = [1 - len(raw.translate(None, k)) / len(raw) for k in KINDS]
    counts = Counter(words)
    return [*kinds, max(counts.values()) / len(words) if len(words) > 4 else 0.0,
            1 - len(counts) / len(words), min(len(raw) / len(words), 40.0) / 10, float(np.log1p(len(words))) / 10]


def feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([features(x) for x in batch])

    return described(text)


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                max_labelled: int = 20_000) -> QualityModel:
    """Train the document classifier on about ``max_labelled`` labelled documents at most.

    They are picked by a hash of the key. Null keys, labels without a document
    and null labels are ignored. With labels of one kind only, or none, the
    model answers with that kind, or 0.5, for every text."""
    labels = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).where(
        "key is not null and label is not null")
    share = max_labelled / max(max_labelled, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20))
    rows = kept(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(labels, "key").select(
        array_to_vector(feature_column(F.col("text"))).alias("features"), "label"), "labelled")
    kinds = [r[0] for r in rows.groupBy("label").count().collect()]
    if len(kinds) < 2:
        return QualityModel((), 30.0 * (2 * kinds[0] - 1) if kinds else 0.0)
    fitted = LogisticRegression(maxIter=50, regParam=1e-4).fit(rows)
    return QualityModel(tuple(float(w) for w in fitted.coefficients), float(fitted.intercept))


def log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def prior_weight(sites: DataFrame, parent: tuple[str, ...] = ()) -> float:
    """How many documents the prior counts for, from (n, total, squares) per site.

    It is the variance within sites over that between the sites of one
    ``parent`` (the whole corpus if none is named), both by moments: the more
    alike such sites are, the more each is drawn to their common mean."""
    n, total = F.col("n"), F.col("total")
    s = sites.groupBy(*parent).agg(
        F.count("*").alias("k"), F.sum(n).alias("n"), F.sum(total).alias("total"), F.sum("squares").alias("squares"),
        F.sum(total ** 2 / n).alias("explained"), F.sum(n ** 2).alias("n2")).agg(
        F.sum("k").alias("k"), F.count_if(F.col("k") > 0).alias("parents"), F.sum("n").alias("n"), F.sum("squares").alias("squares"),
        F.sum("explained").alias("explained"), F.sum(total ** 2 / n).alias("common"), F.sum(F.col("n2") / n).alias("n2")).first()
    if not s["k"] or s["n"] <= s["k"] or s["k"] <= s["parents"]:
        return 1e6
    within = max(1e-9, (s["squares"] - s["explained"]) / (s["n"] - s["k"]))
    between = (s["explained"] - s["common"] - (s["k"] - s["parents"]) * within) / (s["n"] - s["n2"])
    return min(1e6, within / max(between, 1e-9))


def judge_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, key: str = "doc_id",
                  text: str = "text", threshold: float = 0.5) -> DataFrame:
    """(key, host, path, evidence, site, score, accepted) per row.

    ``evidence`` is the document's own probability of being good, ``site`` the
    mean of the other documents on its path, drawn to the host's and that one
    to the corpus's. The score adds the site's log odds over the corpus's to
    the document's. Null and empty texts are judged by the same features, all
    zero; null hosts and paths are sites of their own. A corpus of one document
    is judged by its text alone.
    """
    found = feature_column(F.col(text))
    rows = docs.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), found.alias("f"))
    logit = sum((F.lit(w) * F.col("f")[i] for i, w in enumerate(model.weights)), F.lit(model.intercept))
    rows = kept(rows.select("key", "host", "path", (1 / (1 + F.exp(-logit))).alias("evidence")), "evidence")
    paths = kept(rows.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total"),
                                                  F.sum(F.col("evidence") ** 2).alias("squares")), "sites")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    whole = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = 0.5 if whole is None else float(whole)
    by_host, by_path = prior_weight(hosts), prior_weight(paths, ("host",))
    sites = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host"))).select(
        F.col("p.host").alias("site_host"), F.col("p.path").alias("site_path"), F.col("p.n").alias("n"),
        F.col("p.total").alias("total"), F.col("h.n").alias("host_n"), F.col("h.total").alias("host_total"))
    judged = rows.join(sites, rows["host"].eqNullSafe(sites["site_host"]) & rows["path"].eqNullSafe(sites["site_path"]))
    own = F.col("evidence")
    of_host = (F.col("host_total") - own + by_host * mean) / (F.col("host_n") - 1 + by_host)
    of_path = (F.col("total") - own + by_path * of_host) / (F.col("n") - 1 + by_path)
    score = 1 / (1 + F.exp(-(log_odds(own) + log_odds(of_path) - log_odds(F.lit(mean)))))
    return judged.select(F.col("key").alias(key), "host", "path", "evidence", of_path.alias("site"),
                         score.alias("score"), (score >= threshold).alias("accepted"))
