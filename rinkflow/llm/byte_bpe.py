"""Fast byte-level BPE encoding of long texts from a tokenizer's JSON file."""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that does not stand alone before a word.
LOOSE_SPACE = re.compile(r" (?:\s|$)")
#: White space by the split pattern, in runs long enough to exhaust its matcher.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def load_encoding(content: bytes) -> tiktoken.Encoding:
    """The encoding stored in a tokenizer JSON file.

    Such files spell each byte as one character: printable Latin-1 stands for
    itself, and the other bytes follow in order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain}
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    stored = json.loads(content)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(spelled[c] for c in word): i for word, i in stored["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("stored", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder(dict):
    """Ids of whole texts as 32-bit numbers in this machine's order, little-endian on all common ones.

    No token spans a single space between two words, so a text's ids are those
    of its words with their leading spaces, and each distinct word is encoded
    once. Texts with other spacing are encoded in one go. Special tokens
    written out in a text get their own id, unless ``special`` is false: then
    they are ordinary text."""

    LIMIT = 800_000

    def __init__(self, content: bytes, special: bool = True) -> None:
        super().__init__()
        self.encoding = load_encoding(content)
        self.special = tuple(self.encoding.special_tokens_set) if special else ()

    def __missing__(self, word: str) -> bytes:
        packed = self.whole(word)
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self) > self.LIMIT:
            self.clear()
        if any(s in text for s in self.special):
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
            return b"".join(array("I", [self.encoding.encode_single_token(p)]).tobytes() if i % 2 else self.plain(p)
                            for i, p in enumerate(parts))
        return self.plain(text)

    def plain(self, text: str) -> bytes:
        if not text:
            return b""
        if text[0] == " " or LOOSE_SPACE.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join(map(self.__getitem__, map(" ".__add__, rest)))

    def whole(self, text: str) -> bytes:
        ids, at = array("I"), 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            # The pattern takes a run as one piece, but leaves its last character to the word behind it.
            stop = run.end() - (run.end() < len(text))
            ids.extend(self.encoding.encode_ordinary(text[at:run.start()]))
            ids.extend(self.encoding._encode_single_piece(text[run.start():stop]))
            at = stop
        ids.extend(self.encoding.encode_ordinary(text[at:]))
        return ids.tobytes()
