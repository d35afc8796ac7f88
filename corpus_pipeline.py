"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its
result is written to the shared folder and read again as the next stage's
documents. All stages but the last return the columns of documents. Rows that
share a doc_id count as one document and stay or go together; rows without a
doc_id are never dropped by quality or duplicates. Null and empty texts have no
language and go with the first stage. Other columns of documents come through
whatever their names; an empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm import language, packing, quality, secret_scan, simhash
from rinkflow.llm.queries import tokenizer_file
from rinkflow.llm.tables import kept, read


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or too close a call.

    Without a single labelled document nothing could be told, which is an error."""
    model = language.fit_languages(docs)
    if not model.dictionaries and not docs.isEmpty():
        raise ValueError("no document has both a text and a language to learn from")
    found = docs.select(F.struct("*").alias("doc"), language.detect_language(F.col("text"), model).alias("found"))
    return found.where("found.accepted").select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that their text and their site together mark as junk."""
    model = quality.fit_quality(docs, read(spark, root, "labels"))
    judged = quality.judge_quality(docs, model, F.col("source"), F.col("lang"))
    return docs.join(judged.where("not accepted").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = simhash.near_duplicates(docs).where("doc_id <> component")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    clean = secret_scan.redact(docs, secret_scan.scan_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table documents."""
    docs = read(spark, root, "documents")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, root), "corpus")
    return docs
