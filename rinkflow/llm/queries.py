"""Jobs over the corpus tables of one folder: each takes (spark, folder)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm import (hard_negatives, language, near_vectors, nearest, packing, prefix_trie, quality,
                          repeated_passages, secret_scan, sentence_pieces, simhash, token_scan, url_filter)
from rinkflow.llm.tables import kept, read
from rinkflow.session import run_dir

URL_RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow")]
END_OF_TEXT = 50256  # the closing id of the byte-level vocabulary


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Held out are the documents whose key's CRC-32 leaves 2 when divided by 4."""
    docs = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.detect_language(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.margin", "l.accepted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text, its source and the source's language section."""
    docs = read(spark, root, "documents")
    model = quality.fit_quality(docs, read(spark, root, "labels"))
    return quality.judge_quality(docs, model, F.col("source"), F.col("lang"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it is linked to."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every credential-like string of the documents with the forest's verdict."""
    return secret_scan.scan_secrets(read(spark, root, "documents"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block every page's URL."""
    return url_filter.judge_urls(read(spark, root, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted in flat token files that the job writes first."""
    folder = run_dir(spark, "tokens")
    places = kept(token_scan.write_token_files(read(spark, root, "documents"), folder,
                                               tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT), "token-places")
    if places.isEmpty():
        return places.select("doc_id", "file", "nth", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("n_tokens"))
    found = token_scan.scan_token_files(spark, folder, END_OF_TEXT)
    # Both sides grow with the corpus but compress so well that Spark would take them for small.
    return places.join(found.hint("merge"), ["file", "nth"]).select("doc_id", "file", "nth", "start", "n_tokens")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's sentence pieces and of the text decoded from them."""
    found = sentence_pieces.encode_pieces(read(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links of every vector with a cosine of 0.95 or more, and the smallest id they reach."""
    found = near_vectors.link_vectors(read(spark, root, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def in_steps(vector: str, steps: int) -> Column:
    """Components as whole numbers of steps, ``steps`` of them making 1."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best other vectors for each hundredth one, by inner product in 1,024ths."""
    rows = read(spark, root, "embeddings").where(finite("embedding")).select(
        F.col("vec_id").alias("id"), in_steps("embedding", 1024).alias("vector"))
    found = nearest.largest_products(rows, rows.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of conversation openings, with a digest of the conversations that end at each node.

    It covers their ids in ascending order, joined by commas."""
    trie = prefix_trie.build_trie(turns, conversations)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        pack = lambda: pa.RecordBatch.from_pydict({
            "conv_id": [node[0]], "depth": pa.array([node[1]], pa.int32()), "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "conv_ids"))):
                if (conv, depth) == node:
                    state.update(b",")
                else:
                    if node:
                        done.append(pack())
                    node, state = (conv, depth), hashlib.sha256()
                state.update(",".join(map(str, ids)).encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if node:
            yield pack()

    # A node's parts arrive in order and are digested one after the other, however many there are.
    ends = trie.ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").mapInArrow(
        digest, "conv_id long, depth int, ends_sha256 string")
    return trie.nodes.join(ends, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).withColumn("depth", F.col("depth").cast("long"))


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of five positives of every fiftieth vector."""
    rows = embeddings.where(finite("embedding")).select(
        F.col("vec_id").alias("id"), "label", in_steps("embedding", 256).alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents less the passages of 13 and more words that earlier ones hold, as a digest."""
    found = repeated_passages.remove_repeats(read(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
