"""Exact encoding with merge-type SentencePiece vocabularies, by backtracking.

Merging characters pair by pair is slow. But a row of pieces is what merging
gives exactly if no two neighbours, merged anew from their characters, would
join across the border between them. So a word is walked from the left with the longest
piece that fits its left neighbour; where none does, the walk steps back and
remembers the position as a dead end.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
NORMAL, BYTE = 1, 6
#: A word with all spaces before it, or spaces at the end.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces that merging can form with id and merge order, the ids of byte pieces, and settings."""

    ids: dict[str, int]
    order: dict[str, float]
    halves: dict[str, tuple[str, str]]
    byte_ids: dict[int, int]
    unknown: int
    prefix_space: bool
    words_apart: bool


def load_vocabulary(path: str) -> PieceVocabulary:
    """Read a model file of the merge type without text normalisation."""
    stored = model_format.ModelProto()
    with open(path, "rb") as f:
        stored.ParseFromString(f.read())
    rules = stored.normalizer_spec
    if stored.trainer_spec.model_type != model_format.TrainerSpec.BPE or rules.precompiled_charsmap \
            or rules.remove_extra_whitespaces or any(p.type not in (1, 2, 3, 6) for p in stored.pieces):
        raise ValueError("only merge-type vocabularies without normalisation and added symbols are supported")
    order = {p.piece: -p.score for p in stored.pieces if p.type == NORMAL}
    ids = {p.piece: i for i, p in enumerate(stored.pieces) if p.type == NORMAL}
    halves = {p: merge(p, order, 2) for p in ids}
    formed = {p: i for p, i in ids.items() if len(halves[p]) == 1 or len(halves[p]) == 2 and p == "".join(merge(p, order)[:1])}
    byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(stored.pieces) if p.type == BYTE}
    unknown = next(i for i, p in enumerate(stored.pieces) if p.type == 2)
    apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in ids)
    return PieceVocabulary(formed, order, {p: tuple(halves[p]) for p in formed if len(p) > 1}, byte_ids, unknown, rules.add_dummy_prefix, apart)


def merge(text: str, order: dict[str, float], least: int = 1) -> list[str]:
    """Join neighbours, the earliest learned piece first and from the left, while
    any are a piece and more than ``least`` parts are left."""
    parts = list(text)
    while len(parts) > least:
        rank, i = min((order.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == float("inf"):
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


class PieceEncoder(dict):
    """Maps a word with the spaces before it to its ids as 32-bit numbers and its decoded form."""

    LIMIT = 500_000

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        super().__init__()
        self.known = vocabulary
        self.finder = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.finder.add_word(piece, (len(piece) - 1, piece))
        self.finder.make_automaton()
        self.characters = frozenset(p for p in vocabulary.ids if len(p) == 1)
        prefixes = ((p, next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in vocabulary.ids), "")) for p in vocabulary.ids)
        self.shorter = {p: s for p, s in prefixes if s}
        self.texts = {i: p for p, i in vocabulary.ids.items()}
        self.bytes = {i: b for b, i in vocabulary.byte_ids.items()}
        self.neighbours: dict[tuple[str, str], bool] = {}

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both anew gives the same two pieces.

        Takes the merges back, the latest first. Before each, the two parts at
        the border must not be a piece that merging would have formed earlier;
        of equal pieces it forms the left one first."""
        found = self.neighbours.get((left, right))
        if found is None:
            order, halves = self.known.order, self.known.halves
            a, b, found = left, right, left + right not in order
            while found and len(a) + len(b) > 2:
                if len(b) == 1 or len(a) > 1 and order[a] > order[b]:
                    limit, a = order[a], halves[a][1]
                    found = order.get(a + b, limit) >= limit
                else:
                    limit, b = order[b], halves[b][0]
                    found = order.get(a + b, limit + 1) > limit
            if len(self.neighbours) > 2 * self.LIMIT:
                self.neighbours.clear()
            self.neighbours[left, right] = found
        return found

    def split(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all pieces."""
        longest = {last - more: piece for last, (more, piece) in self.finder.iter(text)}
        shorter, fits = self.shorter, self.fits
        pieces: list[str] = []
        at, dead, left, piece = 0, 0, "", longest[0]
        while True:
            end = at + len(piece)
            if not dead >> end & 1 and (not left or fits(left, piece)):
                pieces.append(piece)
                if end == len(text):
                    return pieces
                at, left, piece = end, piece, longest[end]
                continue
            while piece not in shorter:
                dead |= 1 << at
                piece = pieces.pop()
                at -= len(piece)
                left = pieces[-1] if pieces else ""
            piece = shorter[piece]

    def ids(self, word: str) -> list[int]:
        """Ids of a word; characters without a piece become the ids of their bytes."""
        known, byte_ids = self.known.ids, self.known.byte_ids
        if word in known:
            return [known[word]]
        if self.characters.issuperset(word):
            return [known[p] for p in self.split(word)]
        out: list[int] = []
        for same, run in groupby(word, self.characters.__contains__):
            text = "".join(run)
            if same:
                out += [known[p] for p in self.split(text)]
            else:
                out += [byte_ids[b] for b in text.encode()] if byte_ids else [self.known.unknown] * len(text)
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids with its spaces; runs of byte ids are read as UTF-8."""
        if self.bytes.keys().isdisjoint(ids):
            return "".join([self.texts.get(i, " ⁇ ") for i in ids]).replace(SPACE, " ")
        raw = b"".join(bytes((self.bytes[i],)) if i in self.bytes else self.texts.get(i, " ⁇ ").encode() for i in ids)
        return raw.decode("utf-8", "replace").replace(SPACE, " ")

    def __missing__(self, word: str) -> tuple[bytes, str]:
        ids = self.ids(word)
        found = array("i", ids).tobytes(), self.decode(ids)
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """All ids of a whole text and the text decoded from them."""
        if not text:
            return b"", ""
        if len(self) > self.LIMIT:
            self.clear()
        spaced = (" " if self.known.prefix_space else "") + text
        if self.known.words_apart and SPACE not in text and "  " not in spaced and spaced[0] == " " and text[-1] != " ":
            found = [self[SPACE + w] for w in spaced[1:].split(" ")]
        else:
            spaced = spaced.replace(" ", SPACE)
            found = [self[w] for w in (WORD.findall(spaced) if self.known.words_apart else [spaced])]
        decoded = "".join([f[1] for f in found])
        return b"".join([f[0] for f in found]), decoded[1:] if self.known.prefix_space else decoded


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) per row: the ids of each whole text and the text they decode to.

    Null and empty texts have no ids and decode to an empty text. Repeated
    rows and null keys are encoded like any other; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary.value)
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                found = [encoder.encode(x.as_py()) for x in batch.column(1)]
                ends = np.cumsum([0, *(len(f[0]) // 4 for f in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(f[0] for f in found), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array([f[1] for f in found], pa.string())],
                                                 ["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    found = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        encode, f"key {kind}, ids array<int>, decoded string")
    return found.withColumnRenamed("key", key)
