"""Language identification by compression.

A text compresses best beside text of its own language. Each language gets a
raw-content zstandard dictionary made of sample texts; a document is encoded
with every dictionary, and the smallest encoding names its language. Texts are
encoded in pieces, as a dictionary only helps near the start of an encoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Lower-case ASCII letters and all bytes of longer characters stay; the rest becomes spaces.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
#: Bytes encoded at a time; each piece starts from the dictionary again.
PIECE = 1 << 15


@dataclass(frozen=True)
class LanguageModel:
    """Dictionaries by language, the most common language first."""

    dictionaries: dict[str, bytes]


def plain(text: str) -> bytes:
    """Lower-case words of a text, separated by single spaces."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())


def fit_languages(df: DataFrame, text: str = "text", lang: str = "lang", dictionary_bytes: int = 65536,
                  excerpt_chars: int = 4096) -> LanguageModel:
    """Learn a dictionary per language from rows with text and a language.

    The sample is bounded: per language about four times ``dictionary_bytes``
    of distinct excerpts of at most ``excerpt_chars``, picked by a hash of the
    text, so runs over the same rows learn the same model. The hash also says
    where in its text an excerpt starts, so shared openings weigh no more than
    the rest. Rows without text or language are ignored; with no others the
    model knows no language.
    """
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - excerpt_chars, F.lit(0)) + 1) + 1
    rows = df.select(F.col(lang).alias("lang"), F.substring(F.col(text), start.cast("int"), F.lit(excerpt_chars)).alias(
        "text")).where("lang is not null and text is not null")
    distinct = rows.groupBy("lang", F.xxhash64("text").alias("place")).agg(
        F.count("*").alias("n"), F.max(F.octet_length("text")).alias("size"))
    sizes = distinct.groupBy("lang").agg(F.sum("n").alias("n"), F.sum("size").alias("size")).collect()
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for r in sizes
                           for x in (r["lang"], min(1.0, 4 * dictionary_bytes / max(1, r["size"])))])
    order = F.xxhash64("text")
    sample = (rows.where(F.pmod(order, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
              .distinct().withColumn("place", order).collect())
    texts: dict[str, list[bytes]] = {r["lang"]: [] for r in sorted(sizes, key=lambda r: (-r["n"], r["lang"]))}
    for r in sorted(sample, key=lambda r: r["place"]):
        texts[r["lang"]].append(plain(r["text"]))
    # The end of a dictionary is the cheapest to refer to, so all of it is kept full.
    return LanguageModel({k: b" ".join(v)[:dictionary_bytes] for k, v in texts.items()})


def detect_language(text: Column, model: LanguageModel, min_margin: float = 0.005) -> Column:
    """Struct column of ``lang``, ``score``, ``margin`` and ``accepted`` for whole texts.

    ``margin`` is the share by which the best encoding is smaller than the
    runner-up, over all pieces of the text, so it does not shrink as texts
    grow; a document is accepted from ``min_margin`` up (always, where
    the model knows one language only). ``score`` weighs each language by 2 to
    the power of minus its extra bytes. Null texts and texts without a letter
    are ``und`` with score and margin 0 and are not accepted. Equal sizes go
    to the language with more training rows.
    """
    names, dictionaries = list(model.dictionaries), list(model.dictionaries.values())

    @F.pandas_udf("lang string, score double, margin double, accepted boolean")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = []
        for content in dictionaries:
            setting = zstandard.ZstdCompressionParameters(
                window_log=17, hash_log=15, chain_log=15, search_log=3, min_match=4,
                strategy=zstandard.STRATEGY_LAZY)
            if len(content) >= 8:
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=setting)
                encoders.append(zstandard.ZstdCompressor(dict_data=known, compression_params=setting))
            else:
                encoders.append(zstandard.ZstdCompressor(compression_params=setting))

        def one(value: str | None) -> tuple[str, float, float, bool]:
            if not value or not encoders or not any(map(str.isalpha, value)):
                return UNKNOWN, 0.0, 0.0, False
            words = plain(value)
            pieces = [words[i:i + PIECE] for i in range(0, len(words), PIECE)] or [words]
            sizes = [sum(len(e.compress(p)) for p in pieces) for e in encoders]
            best, *rest = sorted(sizes)
            margin = (rest[0] - best) / rest[0] if rest else 1.0
            score = 1 / sum(2.0 ** -min(s - best, 1000) for s in sizes)
            return names[sizes.index(best)], score, margin, margin >= min_margin

        for batch in batches:
            yield pd.DataFrame([one(x) for x in batch], columns=["lang", "score", "margin", "accepted"])

    return detect(text)
