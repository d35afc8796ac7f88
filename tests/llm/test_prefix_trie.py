"""The trie of conversation openings against one built by listing every prefix. All turns are made up."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rinkflow.llm.prefix_trie import build_trie
from rinkflow.llm.queries import shared_openings

TURNS = "conv_id long, turn int, role string, text string"


def every_prefix(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(conv)
            if d:
                children[tuple(talk[:d - 1])].add(tuple(talk[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].split()) if path else 0
    return sorted((min(c), len(p), min(members[p[:-1]]) if p else None, len(c), len(children.get(p, ())), leaves[p], saved[p],
                   hashlib.sha256(",".join(str(x) for x in sorted(c) if len(talks[x]) == len(p)).encode()).hexdigest())
                  for p, c in members.items())


def test_every_opening_is_found_however_shards_are_cut(spark, monkeypatch):
    talks = {i: [("user", f"hello there {i % 3}"), ("assistant", f"hi {i % 5}"), ("user", "thanks a lot")][:i % 4] for i in range(60)}
    talks |= {i: talks[7] for i in range(100, 130)}  # one very common conversation
    talks[200] = [("user", "on and on")] * 300
    talks[201] = talks[200][:299] + [("user", "stop")]
    rows = [(c, n, *turn) for c, talk in talks.items() for n, turn in enumerate(talk)]
    table = spark.createDataFrame(rows, TURNS).withColumn("path", F.lit(1)).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    expected = every_prefix(talks)
    for shard in (8192, 7, 1):
        monkeypatch.setattr(build_trie, "__defaults__", (*build_trie.__defaults__[:-1], shard))
        assert sorted(map(tuple, shared_openings(table, everyone).collect()), key=lambda r: r[:2]) == expected


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 1, "", ""), (2, None, "user", "first"),
            (3, 0, "user", "a b"), (3, 0, "user", "a b"), (None, 0, "user", "nobody")]
    trie = build_trie(spark.createDataFrame(rows, TURNS))
    assert sorted(map(tuple, trie.nodes.collect()))[0] == (1, 0, None, 3, 2, 2, 1)
    assert sorted(map(tuple, trie.nodes.collect()))[1:] == [
        (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 2, 0, 1, 0), (3, 1, 1, 1, 1, 1, 0), (3, 2, 3, 1, 0, 1, 0)]
    assert sorted((r["conv_id"], r["depth"], r["conv_ids"]) for r in trie.ends.collect()) == [(1, 2, [1, 2]), (3, 2, [3])]


@pytest.mark.parametrize("named", [False, True])
def test_no_turns(spark, named):
    nobody = spark.createDataFrame([], TURNS)
    found = build_trie(nobody, spark.createDataFrame([(4,), (3,)], "conv_id long") if named else None)
    assert [tuple(r) for r in found.nodes.collect()] == ([(3, 0, None, 2, 0, 1, 0)] if named else [])
