"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits. Documents link when few of them differ. Instead of
comparing all pairs, the bits are cut into blocks, and each block's space is
covered with anchors: the words of a Hamming code, so that every value lies
within one bit of an anchor. Two fingerprints that link differ by at most
``max_bits // blocks`` bits in some block. There, one visits every anchor
within covering radius plus that threshold of its own value, and so meets the
other at the other's nearest anchor. Nothing that links is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.components import connected_components
from rinkflow.llm.tables import kept

RADIUS = 1  # covering radius of a Hamming code
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a whole text as a signed 64-bit number.

    Words are runs without ASCII white space, A to Z in lower case. Every
    shingle votes with the bits of its XXH64; a bit is set if more than half
    of the votes set it. A text with fewer words is one shingle; one without
    words gets 0, as null does."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(len(words), shingle_words) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(votes), 1 << 16):
        part = votes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(votes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(x, shingle_words) for x in batch], dtype="int64")

    return prints(text)


def check_bits(width: int) -> int:
    """Parity bits r of the longest Hamming code (2^r - 1 bits) that fits a block."""
    return (width + 1).bit_length() - 1


def parities(value: int, r: int) -> int:
    """Exclusive or of the positions, counted from 1, of the set bits that the code covers."""
    out = 0
    for i in range(2 ** r - 1):
        if value >> i & 1:
            out ^= i + 1
    return out


def anchors(value: Column, width: int, reach: int) -> Column:
    """All anchors within ``reach`` bits of ``value``, a number of ``width`` bits.

    Flipping a set of bits leads to an anchor exactly if the value and the
    flipped bits have equal parities, so the flips are listed once by parity."""
    r = check_bits(width)
    flips: list[list[int]] = [[] for _ in range(2 ** r)]
    for n in range(reach + 1):
        for places in combinations(range(width), n):
            flip = sum(1 << i for i in places)
            flips[parities(flip, r)].append(flip)
    masks = [sum(1 << i for i in range(2 ** r - 1) if (i + 1) >> j & 1) for j in range(r)]
    parity = sum((F.bit_count(value.bitwiseAND(F.lit(m))) % 2 * (1 << j) for j, m in enumerate(masks)), F.lit(0))
    table = F.array(*[F.array(*[F.lit(x).cast("long") for x in f]) for f in flips])
    return F.transform(F.get(table, parity.cast("int")), lambda flip: value.bitwiseXOR(flip))


def similar_fingerprints(prints: DataFrame, max_bits: int = 4, blocks: int = 3) -> DataFrame:
    """Linked pairs (a, b), a < b, of the distinct fingerprints in column ``fingerprint``.

    Fewer blocks mean more anchors: each fingerprint is copied more often but
    meets fewer strangers, which pays from some hundred million fingerprints."""
    if not 2 <= blocks <= 64:
        raise ValueError("blocks must be from 2 to 64")
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    home, visits = [], []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        near = anchors(value, high - low, RADIUS)
        far = anchors(value, high - low, RADIUS + max_bits // blocks)
        home.append(F.struct(F.lit(i).alias("block"), F.array_min(near).alias("anchor")))
        visits.append(F.arrays_zip(F.array_repeat(F.lit(i), F.size(far)).alias("block"), far.alias("anchor")))
    a = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*home)).alias("at")).select("a", "at.*")
    b = prints.select(F.col("fingerprint").alias("b"), F.explode(F.concat(*visits)).alias("at")).select(
        "b", "at.block", "at.anchor")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Spark's size estimate misses the copies that explode makes, so it could broadcast them all.
    found = a.join(b.hint("merge"), (a["block"] == b["block"]) & (a["anchor"] == b["anchor"]) & near)
    return found.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    max_bits: int = 4, blocks: int = 3) -> DataFrame:
    """(key, fingerprint, component) per row; component is the smallest key
    that links reach, its own included.

    Equal fingerprints are one point however many rows share them. Null and
    empty texts have fingerprint 0 and link like any other. Null keys stay and
    take no part in the minimum. Other columns of ``docs`` are ignored.
    """
    prints = kept(docs.select(F.col(key).alias("key"), fingerprint_column(F.col(text), shingle_words).alias("fingerprint")),
                  "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("key").alias("low"))
    groups = connected_components(similar_fingerprints(points, max_bits, blocks))
    linked = points.join(groups, points["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("group"))
    lowest = linked.groupBy("group").agg(F.min("low").alias("component"))
    of_print = linked.join(lowest, "group").select("fingerprint", "component")
    return prints.join(of_print, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")
