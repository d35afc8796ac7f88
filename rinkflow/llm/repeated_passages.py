"""Removing passages that an earlier document already holds.

A passage counts from ``window`` words on. Where it occurs earlier is told by
suffix automata: one built from earlier texts gives, word by word, the length
of the longest passage that a streamed document shares with them. Streaming
every document past the automata of all others would take time with the square
of the corpus, so both are dealt out by anchors. A window's anchor is the run
of ``anchor`` words in it with the smallest hash: equal windows have equal
anchors. Only the surroundings of anchors that several documents hold are
compared, and each anchor has an automaton of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkflow.llm.tables import kept

SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random number for every byte, none for white space.
BYTES = np.where(SPACES, 0, np.random.default_rng(1).integers(1, 2 ** 63, 256)).astype(np.uint64)
FACTOR, SLICE, EVERYTHING = np.uint64(0x9E3779B97F4A7C15), 1 << 22, 2 ** 31 - 1


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a text, words being runs without ASCII white space."""
    out, at = [], 0
    while at < len(text):
        part = np.frombuffer(text, np.uint8, min(SLICE, len(text) - at), at)
        if at + len(part) < len(text):
            spaces = np.flatnonzero(SPACES[part])
            if not len(spaces):  # one word of this size or more: take all up to its end
                rest = np.flatnonzero(SPACES[np.frombuffer(text, np.uint8, -1, at)])
                part = np.frombuffer(text, np.uint8, int(rest[0]) + 1 if len(rest) else -1, at)
            else:
                part = part[:spaces[-1] + 1]
        at += len(part)
        space = SPACES[part]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        if len(starts):
            sizes = np.diff(np.append(starts, len(part)))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, sizes)
            powers = np.cumprod(np.full(int(sizes.max()), FACTOR))
            out.append(np.add.reduceat(BYTES[part[starts[0]:]] * powers[place], starts - starts[0]))
    return mixed(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def window_anchors(words: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The anchor of every window of a text."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    runs = np.zeros(len(words) - anchor + 1, np.uint64)
    for i in range(anchor):
        runs = runs * FACTOR + words[i:i + len(runs)]
    low, size, wanted = mixed(runs), 1, window - anchor + 1
    while size < wanted:
        step = min(size, wanted - size)
        low, size = np.minimum(low[:-step], low[step:]), size + step
    return low.view(np.int64)


class SuffixAutomaton:
    """All passages of the texts added so far."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.sizes = [-1], [0]

    def state(self, size: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.sizes.append(size)
        self.links.append(link)
        return len(self.sizes) - 1

    def split(self, before: int, word: int) -> int:
        """The state behind ``before`` and ``word``, cut in two if it also stands for longer passages."""
        after = self.steps[before][word]
        if self.sizes[after] == self.sizes[before] + 1:
            return after
        short = self.state(self.sizes[before] + 1, dict(self.steps[after]), self.links[after])
        self.links[after] = short
        while before >= 0 and self.steps[before].get(word) == after:
            self.steps[before][word] = short
            before = self.links[before]
        return short

    def add(self, words: Iterable[int]) -> None:
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self.split(last, word)
                continue
            new, before = self.state(self.sizes[last] + 1, {}, 0), last
            while before >= 0 and word not in self.steps[before]:
                self.steps[before][word] = new
                before = self.links[before]
            if before >= 0:
                self.links[new] = self.split(before, word)
            last = new

    def shared(self, words: Iterable[int]) -> Iterator[int]:
        """For each word, how many words up to it the automaton knows as one passage."""
        state = size = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.links[state]
                size = self.sizes[state]
            after = self.steps[state].get(word)
            state, size = (after, size + 1) if after is not None else (0, 0)
            yield size


def packed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, place, packed): compressed texts, which take less room on their way; ``place`` tells rows of one key apart."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [squeeze.compress((x.as_py() or "").encode("utf-8", "surrogatepass")) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["key", "place", "packed"])

    return docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("place"), F.col(text).alias("text")).mapInArrow(
        pack, "key long, place long, packed binary")


def shared_anchors(docs: DataFrame, key: str, text: str, window: int, anchor: int) -> DataFrame:
    """(key, anchor) of all anchors that documents with different keys hold; some rows may repeat."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_anchors(word_hashes((x.as_py() or "").encode("utf-8", "surrogatepass")), window, anchor))
                     for x in batch.column(1)]
            keys = np.repeat(batch.column(0).to_numpy(), [len(x) for x in found])
            anchors = np.concatenate(found)
            order = np.lexsort((keys, anchors))
            keys, anchors = keys[order], anchors[order]
            # What is known to be shared needs no meeting place, except for one row that tells the other batches.
            known = in_several(anchors, keys)
            first = known & np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(known)]
            rows = np.concatenate([np.flatnonzero(~known), np.flatnonzero(first), np.flatnonzero(known)])
            passed = np.arange(len(rows)) >= len(rows) - known.sum()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                np.where(passed, keys[rows], anchors[rows]), passed, anchors[rows], keys[rows])], ["deal", "known", "anchor", "key"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((2, 0), np.int64)
        for batch in batches:
            known = batch.column("known").to_numpy(zero_copy_only=False)
            rows = np.array([batch.column(c).to_numpy() for c in ("anchor", "key")])
            met = np.concatenate([last, rows[:, ~known]], axis=1)
            last = met[:, -1:]
            out = np.concatenate([rows[:, known], met[:, in_several(*met)]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(out[1]), pa.array(out[0])], ["key", "anchor"])

    found = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        find, "deal long, known boolean, anchor long, key long")
    return found.repartition("deal").sortWithinPartitions("known", "anchor", "key").mapInArrow(meet, "key long, anchor long")


def in_several(anchors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the sorted rows have a neighbour with the same anchor and another key."""
    differ = (anchors[1:] == anchors[:-1]) & (keys[1:] != keys[:-1])
    out = np.zeros(len(anchors), bool)
    out[1:] |= differ
    out[:-1] |= differ
    return out


def cut_surroundings(texts: DataFrame, window: int, anchor: int, run: int = 32) -> DataFrame:
    """(deal, key, place, start, windows, words): the words around each document's shared anchors.

    They go where ``deal`` says: to their anchor or, if that is a common one, each
    window to a place of its own. Of equal words in one batch only the first
    document's travel; the others are covered, and travel without words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows, first = [], {}
            for key, place, packed, shared, common, copies in zip(*(batch.column(c) for c in (
                    "key", "place", "packed", "anchors", "common", "copies"))):
                key, place = key.as_py(), place.as_py()
                if copies.is_valid and place in copies.as_py():
                    continue
                words = word_hashes(unpack.decompress(packed.as_py()))
                anchors = window_anchors(words, window, anchor)
                starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)])
                stops, names = np.append(starts[1:], len(anchors)), anchors[starts]
                wanted = np.isin(names, shared.values.to_numpy())
                frequent = set(common.as_py())
                for begin, end, name in zip(*(x[wanted].tolist() for x in (starts, stops, names))):
                    step = 1 if name in frequent else run
                    for start in range(begin, end, step):
                        stop = min(end, start + step)
                        content = words[start:stop + window - 1].tobytes()
                        deal = name if step > 1 else xxhash.xxh64_intdigest(content) - 2 ** 63
                        rows.append((deal, key, place, start, stop - start, content))
                        if first.get(content, key) >= key:
                            first[content] = key
            rows = [r if first[r[5]] == r[1] else (r[1], *r[1:5], None) for r in rows]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)],
                                             ["deal", "key", "place", "start", "windows", "words"])

    return texts.mapInArrow(cut, "deal long, key long, place long, start long, windows long, words binary")


def covered_spans(surroundings: DataFrame, window: int) -> DataFrame:
    """(key, place, start, stop): runs of words that documents with smaller keys hold."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = own = None
        earlier, waiting = SuffixAutomaton(), []
        for batch in batches:
            out = []
            for deal, key, place, start, windows, words in zip(*(c.to_pylist() for c in batch.columns)):
                if words is None:
                    out.append((key, place, start, start + windows + window - 1))
                    continue
                if deal != at:
                    at, own, earlier, waiting = deal, key, SuffixAutomaton(), []
                elif key != own:
                    for text in waiting:
                        earlier.add(text)
                    own, waiting = key, []
                text = np.frombuffer(words, np.int64).tolist()
                new = False
                for i, size in enumerate(earlier.shared(text) if len(earlier.sizes) > 1 else [0] * len(text)):
                    if size >= window:
                        begin, end = start + i + 1 - window, start + i + 1
                        if out and out[-1][:2] == (key, place) and out[-1][2] <= begin <= out[-1][3]:
                            begin = out.pop()[2]
                        out.append((key, place, begin, end))
                    else:
                        new |= i + 1 >= window
                if new:
                    waiting.append(text)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * 4)],
                                             ["key", "place", "start", "stop"])

    dealt = surroundings.repartition("deal").sortWithinPartitions("deal", "key", "place", "start")
    return dealt.mapInArrow(match, "key long, place long, start long, stop long")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13, anchor: int = 5,
                   common: int = 10_000) -> DataFrame:
    """(key, n_words, n_removed, text) per row, without words of repeated passages.

    A word goes if one of the windows of ``window`` words over it also starts in
    a document with a smaller key, as the texts were before. Words are runs
    without ASCII white space; those that stay are joined by single spaces.
    Keys are whole numbers; rows that share one count as one document, and rows
    without a key stay as they are. Null texts have no words. Other columns are
    ignored. Anchors that more than ``common`` documents hold are compared
    window by window, so no automaton grows with the number of documents.
    """
    if not 0 < anchor <= window:
        raise ValueError("an anchor must fit into a window")
    names = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("place"),
                        F.substring(F.unhex(F.sha2(F.col(text).cast("binary"), 256)), 1, 16).alias("digest")).where(
        "key is not null and digest is not null")
    # A text that an earlier document holds as a whole needs no comparing.
    firsts = names.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last")
    copies = kept(names.join(firsts, "digest").where("key > first").select("key", "place").distinct(), "copied-texts")
    pairs = kept(shared_anchors(docs, key, text, window, anchor), "shared-anchors")
    frequent = pairs.groupBy("anchor").count().where(F.col("count") > common).select("anchor", F.col("anchor").alias("common"))
    wanted = pairs.join(frequent, "anchor", "left").groupBy("key").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set("common").alias("common"))
    wanted = wanted.join(copies.groupBy("key").agg(F.collect_set("place").alias("copies")), "key", "left")
    texts = packed_texts(docs, key, text)
    spans = covered_spans(cut_surroundings(texts.join(wanted, "key"), window, anchor), window)
    spans = spans.union(copies.select("key", "place", F.lit(0).cast("long"), F.lit(EVERYTHING).cast("long")))
    by_key = kept(spans.groupBy("key").agg(F.collect_list(F.struct("place", "start", "stop")).alias("spans")), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            counts, gone, texts = [], [], []
            for place, packed, spans in zip(*(batch.column(c) for c in ("place", "packed", "spans"))):
                words = unpack.decompress(packed.as_py()).split()
                counts.append(len(words))
                if spans.is_valid:
                    stay = np.ones(len(words), bool)
                    for span in spans.as_py():
                        if span["place"] == place.as_py() and len(words) >= window:
                            stay[span["start"]:span["stop"]] = False
                    words = [words[i] for i in np.flatnonzero(stay)]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                                              pa.array(texts, pa.string())], ["key", "n_words", "n_removed", "text"])

    return texts.join(by_key, "key", "left").select("key", "place", "packed", "spans").mapInArrow(
        remove, "key long, n_words long, n_removed long, text string").withColumnRenamed("key", key)
