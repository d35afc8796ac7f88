"""Players like a named one, against plain numpy over every single season."""

from collections import defaultdict

import numpy as np

from rinkflow import queries as Q
from rinkflow.plans.search import find_similar_players

ASKS = "ask_id long, target string, player_name string, same_position_only boolean, top_k int"
CORPUS = "player_id long, season int, full_name string, position_code string, points int, vector array<float>"


def plain(asks, corpus):
    found = {}
    for ask in asks:
        own = [r for r in corpus if ask["player_name"] and ask["player_name"] in (r["full_name"] or "")]
        if ask["target"] != "similar" or not own:
            continue
        probe = np.mean([r["vector"] for r in own], axis=0)
        position = max((r["position_code"] for r in own if r["position_code"]), default=None)
        groups = defaultdict(list)
        for r in corpus:
            if r not in own and np.any(r["vector"]) and (not ask["same_position_only"] or r["position_code"] == position):
                away = 1 - np.dot(probe, r["vector"]) / np.linalg.norm(probe) / np.linalg.norm(r["vector"])
                groups[r["full_name"], r["position_code"]].append((away, r["season"], r["points"]))
        order = sorted((np.mean([g[0] for g in rows]), name or "", position or "", len({g[1] for g in rows}), np.mean([g[2] for g in rows]))
                       for (name, position), rows in groups.items())
        found[ask["ask_id"]] = order
    return found


def compare(asks, corpus, rows):
    expected = plain(asks, corpus)
    k = {a["ask_id"]: a["top_k"] for a in asks}
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["ask_id"], r["rank"])):
        got[r["ask_id"]].append(r)
    assert set(got) == {a for a, order in expected.items() if order and k[a] > 0}
    for ask, hits in got.items():
        assert [r["rank"] for r in hits] == list(range(1, min(k[ask], len(expected[ask])) + 1))
        known = {(name, position): rest for _, name, position, *rest in expected[ask]}
        for r, best in zip(hits, expected[ask]):
            seasons, points = known[r["full_name"] or "", r["position_code"] or ""]
            assert abs(r["avg_distance"] - best[0]) < 1e-4 and r["seasons"] == seasons and abs(r["avg_points"] - points) <= 0.0501
        order = [(r["avg_distance"], r["full_name"] or "", r["position_code"] or "") for r in hits]
        assert order == sorted(order)


def test_groups_are_ranked_by_mean_distance(spark):
    rng = np.random.default_rng(3)
    rows = [(i, 2020 + i % 4, ["A. One", "B. Two", "C. Three", None, f"D. {i}"][i % 5], [None, "C", "D"][i % 3], i,
             [0.0] * 6 if i % 17 == 0 else rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(700)]
    corpus = spark.createDataFrame(rows, CORPUS)
    asks = spark.createDataFrame([(1, "similar", "One", None, 5), (2, "similar", "Two", True, 1000), (3, "similar", "Nobody", None, 5),
                                  (4, "games", "One", None, 5), (5, "similar", None, None, 5), (6, "similar", ".", False, 3)], ASKS)
    compare(asks.collect(), corpus.collect(), find_similar_players(asks, corpus).collect())
    assert find_similar_players(asks, corpus.limit(0)).count() == 0


def test_similar_players_of_the_tables(spark, sf001):
    h = Q._h(spark, sf001)
    asks = h.raw("search_asks").where("target = 'similar'").collect()
    compare(asks, h.player_corpus.collect(), Q.find_similar_players(spark, sf001).collect())
