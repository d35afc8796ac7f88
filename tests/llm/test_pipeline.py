"""All stages of the corpus pipeline over odd documents. All texts are made up; the keys open nothing."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rinkflow.llm.tables import kept

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
SAMPLES = {"en": "the river runs over old stones and then it turns towards our town", "de": "der fluss geht nicht durch die alte stadt und das ist auch gut so",
           "fr": "la rivière passe sous le vieux pont et elle va vers notre ville"}


def corpus():
    rng = random.Random(8)
    rows = []
    for i in range(120):
        lang = sorted(SAMPLES)[i % 3]
        words = SAMPLES[lang].split()
        rows.append((i, " ".join(rng.choice(words) for _ in range(60)), lang, f"site{i % 4}"))
    key = "".join(rng.choices("abcdef0123456789", k=39)) + "a7"
    rows += [(200, f'{rows[0][1]} token = "{key}" and {rows[3][1]}', "en", "site1"), (201, rows[1][1], None, None), (202, None, None, None),
             (203, "", "en", None), (204, rows[0][1] + " " * 1_100_000 + rows[6][1], "en", "site2"), (205, rows[0][1] * 300, "en", "site2"),
             (206, rows[4][1], "de", "site3"), (206, rows[4][1], "de", "site3")]
    return [(*r, len(r[1] or "")) for r in rows], key


def run_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = kept(stage(spark, docs, folder), "test-stage")
        results[name] = docs
    return results


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_survive_odd_documents_and_column_names(spark, folder):
    rows, key = corpus()
    docs = spark.createDataFrame(rows, COLUMNS)
    names = ["detected_language", "found", "doc", "secrets", "places", "secret_key", "component", "fingerprint"]
    stages = run_stages(spark, docs.withColumns({n: F.lit(n) for n in names}), folder)
    for name in ("language", "quality", "near duplicates", "secrets"):
        assert stages[name].columns == [*docs.columns, *names]
        assert stages[name].select(names).distinct().collect() == [tuple(names)]
    ids = {name: {r["doc_id"] for r in df.select("doc_id").collect()} for name, df in stages.items()}
    assert {202, 203}.isdisjoint(ids["language"]) and {0, 1, 204, 205, 206} <= ids["language"]
    assert 1 in ids["near duplicates"] and {201, 206}.isdisjoint(ids["near duplicates"])
    masked = {r["doc_id"]: r["text"] for r in stages["secrets"].collect()}
    assert 'token = "<secret>"' in masked[200] and key not in masked[200]
    assert ids["packing"] == ids["secrets"]


def test_an_empty_table_gives_no_sequences(spark, folder):
    assert run_stages(spark, spark.createDataFrame([], COLUMNS), folder)["packing"].count() == 0


def test_documents_without_any_language_are_an_error(spark, folder):
    with pytest.raises(ValueError):
        corpus_pipeline.keep_known_languages(spark, spark.createDataFrame([(1, "some text", None, None, 9)], COLUMNS), folder)
