"""Files of single documents and profiles of JSON values. All documents are made up for these tests."""

import datetime as dt
import pathlib

from rinkflow.operators.relational import union_all
from rinkflow.plans import quality
from rinkflow.session import run_dir, shared_dir
from rinkflow.sources.files import DocumentFiles
from rinkflow.sources.landing import named_documents


def test_files_hold_documents_as_fetched(spark):
    area = DocumentFiles(spark, run_dir(spark, "test-files"))
    assert area.read().count() == 0
    texts = {"a.json": '{"x":\r\n "é "}\n\n', "b.json": " {} ", "c.json": "x" * 3_000_000}
    docs = lambda found: spark.createDataFrame([("score", n, t) for n, t in found.items()], "kind string, file_name string, document string")
    assert area.add(docs({"a.json": texts["a.json"]})) == 1
    assert area.add(docs(texts | {"a.json": "later"})) == 2
    assert area.add(docs(texts)) == 0
    assert {tuple(r) for r in area.read().collect()} == {("score", n, len(t.encode()), t) for n, t in texts.items()}
    assert area.read().inputFiles() == []  # tasks list the files, not the driver


def test_names_of_documents(spark):
    at = lambda n: dt.datetime(2024, 1, n)
    games = spark.createDataFrame([(1, 5, at(2), 200, '{"n":2}'), (2, 5, at(1), 500, ' {"n":1}'), (3, 5, at(1), 200, "[]"), (4, 6, at(1), 200, None)],
                                  "fetch_id long, game_id long, fetched_at timestamp_ntz, http_status int, payload string")
    pages = spark.createDataFrame([(1, at(31).date(), 1, at(3), '{"games":[1]}'), (3, at(31).date(), 1, at(2), '{"games":[3]}'),
                                   (2, at(31).date(), 1, at(2), '{"games":[]}'), (4, at(31).date(), 2, at(1), '{"games":{}}'),
                                   (5, at(31).date(), 1, at(1), "{")],
                                  "page_id long, game_date date, page_no int, fetched_at timestamp_ntz, payload string")
    assert {tuple(r) for r in named_documents(games, games.where("fetch_id = 1"), pages).collect()} == {
        ("landing", "5.json", ' {"n":1}'), ("boxscore", "5.json", '{"n":2}'), ("score", "2024-01-31_1.json", '{"games":[]}')}


def test_value_profiles_merge(spark):
    load = lambda *texts: spark.createDataFrame([("feed", i, t) for i, t in enumerate(texts)], "source string, doc_id long, payload string")
    first = load('{"a":[1.0,1.00,1e0,-2.50],"b":"","c":true,"n":7}', '{"b":" ","c":null,"n":7}', "{", None)
    second = load('{"a":[10.0,1e1,100.5],"b":"X","n":"7"}', '{"b":"x","c":false,"n":' + "9" * 30 + "}", '"' + "long" * 50 + '"')
    parts = [quality.value_profile(d) for d in (first, second)]
    found = {(r["path"], r["json_type"]): (r["n_values"], r["distinct_values"]) for r in quality.merged_profiles(union_all(parts)).collect()}
    assert found == {("$.a[*]", "double"): (7, 4), ("$.b", "string"): (4, 4), ("$.c", "boolean"): (2, 2), ("$.n", "integer"): (3, 2),
                     ("$.n", "string"): (1, 1), ("$", "string"): (1, 1)}
    samples = {r["path"]: r["sample_value"] for r in quality.merged_profiles(union_all(parts[::-1])).collect()}
    assert samples["$"] == "long" * 25 and samples["$.b"] in ("", " ", "x", "X")


def test_many_values_are_told_apart(spark):
    docs = spark.range(30000).selectExpr("'feed' as source", "id as doc_id", "concat('{\"v\":', id div 2, ',\"w\":\"', id, '\"}') as payload")
    halves = [quality.value_profile(docs.where(f"doc_id % 3 {op} 0")) for op in ("=", "<>")]
    found = {r["path"]: (r["n_values"], r["distinct_values"]) for r in quality.merged_profiles(union_all(halves)).collect()}
    for path, true in (("$.v", 15000), ("$.w", 30000)):
        assert found[path][0] == 30000 and abs(found[path][1] - true) < 0.1 * true


def test_documents_are_counted_once_by_id(spark):
    docs = spark.createDataFrame([("s", 1, '{"a":[1,2]}'), ("s", 1, '{"a":[3]}'), ("s", 2, '{"a":[],"b\\ud83d":null}'),
                                  ("s", None, '{"a":[4]}')], "source string, doc_id long, payload string")
    found = {(r["path"], r["json_type"]): (r["occurrences"], r["documents"]) for r in quality.json_path_inventory(docs).collect()}
    assert found == {("$", "object"): (4, 2), ("$.a", "array"): (4, 2), ("$.a[*]", "integer"): (4, 1), ("$.b?", "null"): (1, 1)}


def test_values_are_counted_without_storing_them(spark):
    """Every value once had a row of its own in the checkpoint folder, with all names of its document."""
    held = lambda: {str(p) for p in pathlib.Path(shared_dir(spark).removeprefix("file:")).rglob("part-*")}
    docs = spark.createDataFrame([("s", 1, '{"a":{"b":[1,{"c":"x"}]}}')], "source string, doc_id long, payload string")
    before = held()
    assert quality.json_path_inventory(docs).count() == 6 and quality.value_profile(docs).count() == 2
    assert held() == before
