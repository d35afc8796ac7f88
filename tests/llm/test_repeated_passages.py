"""Repeated passages against a search through all windows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from rinkflow.llm.repeated_passages import SuffixAutomaton, remove_repeats, word_hashes

DOCS = "doc_id long, text string"


def every_window(docs: list[tuple[int, str | None]], size: int) -> list[tuple]:
    first, out = {}, []
    for key, text in docs:
        words = (text or "").encode().split()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            first[window] = min(first.get(window, key), key)
    for key, text in docs:
        words = (text or "").encode().split()
        stay = [True] * len(words)
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < key:
                stay[i:i + size] = [False] * size
        out.append((key, len(words), stay.count(False), b" ".join(w for w, s in zip(words, stay) if s).decode()))
    return sorted(out)


@pytest.mark.parametrize("window,anchor,common", [(13, 5, 10_000), (13, 5, 2), (4, 4, 10_000), (5, 1, 3)])
def test_words_equal_a_search_through_all_windows(spark, window, anchor, common):
    rng = random.Random(window)
    prose = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("xyz") for _ in range(n))
    passage, notice = prose(60), prose(window + 1)
    docs = [(i, prose(rng.randrange(80))) for i in range(40)]
    docs += [(100 - i, f"{prose(9)}\n{passage}\t{prose(9)}") for i in range(9)]
    docs += [(200 + i, f"{prose(20)} {notice} {prose(i)}") for i in range(20)]
    docs += [(300, docs[3][1]), (301, docs[3][1]), (302, "to be " * 200), (303, "to be " * 90), (304, None), (305, ""),
             (306, "é x " * 30), (307, "  é x\u000b" * 14), (308, docs[50][1].upper())]
    table = spark.createDataFrame(docs, DOCS).withColumn("key", F.lit("")).withColumn("spans", F.lit("")).repartition(4)
    found = sorted(map(tuple, remove_repeats(table, window=window, anchor=anchor, common=common).collect()))
    expected = every_window(docs, window)
    assert sum(r[2] for r in expected) > 500
    assert found == expected


def test_rows_without_or_with_the_same_key(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, "new " + text), (6, text + " new"), (None, text)], DOCS)
    found = sorted((str(r["doc_id"]), r["n_removed"], r["text"]) for r in remove_repeats(docs).collect())
    assert found == [("5", 0, "0 1" + text[3:]), ("5", 0, text), ("5", 0, "new " + text), ("6", 20, "new"),
                     ("None", 0, text), ("None", 0, text)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_automaton_tells_the_longest_shared_passage():
    rng = random.Random(3)
    texts = [[rng.randrange(3) for _ in range(rng.randrange(30))] for _ in range(30)]
    known = SuffixAutomaton()
    for i, text in enumerate(texts):
        passages = {tuple(t[a:b]) for t in texts[:i] for a in range(len(t)) for b in range(a + 1, len(t) + 1)}
        longest = [max((n for n in range(1, e + 1) if tuple(text[e - n:e]) in passages), default=0) for e in range(1, len(text) + 1)]
        assert list(known.shared(text)) == longest
        known.add(text)


def test_word_hashes_do_not_depend_on_slices(monkeypatch):
    text = " a bb\tccc  a\n" * 40 + "d" * 300 + " a"
    whole = word_hashes(text.encode())
    assert len(whole) == len(text.split()) and len(set(whole.tolist())) == 4
    for size in (7, 64, 290):
        monkeypatch.setattr("rinkflow.llm.repeated_passages.SLICE", size)
        assert (word_hashes(text.encode()) == whole).all()
