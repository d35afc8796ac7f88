"""URL filtering by rules and, where no rule fits, by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host
and path. All steps are Spark's own functions and models.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path; both empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, PARTS, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def ngrams(text: Column, mark: str, size: int) -> Column:
    """Marked character n-grams with the text's ends; digits count as one character."""
    text = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(size))))


def hashed(df: DataFrame, size: int = 3, buckets: int = 1 << 12) -> DataFrame:
    """Add the vector ``features`` of the n-grams of columns host and path."""
    grams = F.concat(ngrams(F.col("host"), "h", size), ngrams(F.col("path"), "p", size))
    return HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="features").transform(
        df.withColumn("grams", grams))


def fit_url_classifier(labelled: DataFrame, max_labelled: int = 20_000) -> LogisticRegressionModel | float:
    """Train on rows of host, path and ``blocked`` (0 or 1).

    Repeated rows count once, and about ``max_labelled`` at most are used,
    picked by a hash. With one kind of label, or none, that share of blocked
    URLs is the answer."""
    rows = labelled.select("host", "path", F.col("blocked").cast("double").alias("label")).where(
        "label is not null").distinct()
    n, blocked = rows.agg(F.count("*"), F.sum("label")).first()
    if not blocked or blocked == n:
        return 1.0 if blocked else 0.0
    rows = rows.where(F.pmod(F.xxhash64("host", "path"), F.lit(1 << 20)) < max_labelled / max(max_labelled, n) * (1 << 20))
    return LogisticRegression(maxIter=50, regParam=1e-3).fit(hashed(rows))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None, key: str = "page_id",
               url: str = "url", threshold: float = 0.5) -> DataFrame:
    """(key, host, path, rule, verdict, probability) per row.

    A rule decides where one fits; else the classifier blocks from
    ``threshold`` up. ``labelled`` holds reviewed URLs (url, blocked 0/1);
    without it, the URLs that rules decide teach the classifier. Null URLs and
    those without ``://`` have empty parts and are judged like others; repeated
    rows get the same answer. Other columns are ignored.
    """
    def parts(df: DataFrame, *columns: Column) -> DataFrame:
        host, path = url_parts(F.col(url))
        return df.select(*columns, host.alias("host"), path.alias("path"))

    ruled = parts(pages, F.col(key).alias("key")).withColumn(
        "ruled", matching_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        reviewed = ruled.where("ruled is not null").withColumn("blocked", (F.col("ruled.verdict") == "block").cast("int"))
    else:
        reviewed = parts(labelled, F.col("blocked"))
    model = fit_url_classifier(reviewed)
    if isinstance(model, float):
        scored, chance = ruled, F.lit(model)
    else:
        scored, chance = model.transform(hashed(ruled)), vector_to_array("probability")[1]
    learned = F.when(chance >= threshold, "block").otherwise("allow")
    return scored.select(F.col("key").alias(key), "host", "path", F.col("ruled.rule").alias("rule"),
                         F.coalesce("ruled.verdict", learned).alias("verdict"), chance.alias("probability"))
