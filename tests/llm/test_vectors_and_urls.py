"""Vector and URL operators against brute-force versions. All rows are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkflow.llm import near_vectors, nearest, url_filter
from rinkflow.llm.components import connected_components


def vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    rows = [c + 0.07 * s * rng.normal(size=24) for c in centres for s in (1, 1, 1, 2, 3)]
    rows += [rows[0]] * 30 + [rows[1] * 3, rows[2] * 1e-30, rows[3] * 1e30]
    return [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0],
            *[[float(x) for x in r] for r in rows]]


def test_vector_links_of_an_empty_table(spark):
    assert near_vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    only_bad = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_vectors.link_vectors(only_bad).collect())) == [(1, 0, 1), (2, 0, 2)]


@pytest.mark.parametrize("shard,block,size", [(8192, 2048, 9), (50, 7, 9), (50, 7, 10 ** 9)])
def test_largest_products_equal_brute_force(spark, shard, block, size):
    rng = np.random.default_rng(2)
    data = rng.integers(-size, size, size=(400, 6))
    data[100:160] = data[5]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)] + [(1000, None), (1001, [None] * 6)],
                                 "id long, vector array<long>")
    found = {}
    for r in nearest.largest_products(rows, rows.where("id % 20 = 0"), shard=shard, block=block).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    for q in range(0, 400, 20):
        best = sorted((-int(data[q] @ data[i]), i) for i in range(400) if i != q)[:10]
        assert sorted(found.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not found


def test_fewer_candidates_than_asked_for(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (2, [3])], "id long, vector array<long>")
    found = nearest.largest_products(rows, rows.where("id = 0")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 3), (0, 2, 1, 2)]
    assert nearest.largest_products(rows.where("false"), rows.where("false")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    found = {r["node"]: r["component"] for r in
             connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 199: 199, 200: 199}


RULES = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
         url_filter.Rule("example.com", "/de/", "block")]


def test_url_parts_and_rules(spark):
    expected = {
        "http://A.Example.NET/en/1?x=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/#a": ("example.net", "/fr/", "net/", "block"),
        "https://badexample.com/de/1": ("badexample.com", "/de/1", None, None),
        "https://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "HTTP://É.net/a\nb": ("É.net", "/a\nb", "net/", "block"),
        "no scheme.net/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "a://b.com?c://d.net/": ("b.com", "", None, None)}
    rows = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(expected)], "page_id long, url string, host string, label string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(rows, RULES).collect()}
    assert len(found) == len(expected)
    for i, (host, path, rule, verdict) in enumerate(expected.values()):
        r = found[i]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert url_filter.judge_urls(rows.where("false"), RULES).count() == 0


def test_url_classifier_learns_from_reviewed_urls(spark):
    urls = [(i, f"http://{('casino-win', 'garden')[i % 2]}{i}.org/{i}") for i in range(400)]
    rows = spark.createDataFrame(urls, "page_id long, url string")
    reviewed = rows.where("page_id < 200").withColumn("blocked", (F.col("page_id") % 2 == 0).cast("int"))
    found = url_filter.judge_urls(rows.where("page_id >= 200"), RULES, reviewed).collect()
    assert len(found) == 200 and all((r["verdict"] == "block") == (r["page_id"] % 2 == 0) for r in found)
