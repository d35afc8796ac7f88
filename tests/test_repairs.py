"""Rules that small odd inputs once broke. All rows are made up for these tests."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from rinkflow.operators.state import VersionedTable, Watermarks
from rinkflow.plans import feeds, incremental, narrative, quality, silver
from rinkflow.session import run_dir
from rinkflow.sources import landing

T0 = dt.datetime(2025, 1, 1, 12)


def test_json_paths_of_any_depth_and_number_types(spark):
    deep = "1"
    for _ in range(70):
        deep = '{"a":' + deep + "}"
    docs = spark.createDataFrame([("s", 1, deep), ("s", 2, '{"x":[0.0,5,1.5,1e2,123456789012345678901]}')],
                                 "source string, doc_id long, payload string")
    found = {(r["path"], r["json_type"]): r["occurrences"] for r in quality.json_path_inventory(docs).collect()}
    assert found["$" + ".a" * 70, "integer"] == 1
    assert found["$.x[*]", "integer"] == 2 and found["$.x[*]", "double"] == 3


def test_reset_marks_survive_a_restart(spark):
    path = run_dir(spark, "test-marks")
    Watermarks(spark, path).store({"detail": T0}, T0)
    Watermarks(spark, path).reset(T0)
    again = Watermarks(spark, path)
    assert again.read() == {}
    again.store({"media": T0}, T0)
    assert Watermarks(spark, path).read() == {"media": T0}


def test_unfinished_versions_are_not_seen(spark):
    table = VersionedTable(spark, run_dir(spark, "test-state"))
    table.write(spark.range(3))
    spark.range(9).write.parquet(f"{table.path}/version=2")
    assert VersionedTable(spark, table.path).read().count() == 3
    assert table.read_version(2) is None


def test_later_copy_of_the_rolling_feed_replaces_the_stored_one(spark):
    rows = [(1, dt.date(2025, 1, 1), 0, 1, T0, "[{}]"), (2, dt.date(2025, 1, 2), 0, 1, T0, "[{}]"),
            (3, dt.date(2025, 1, 1), 0, 1, T0 + dt.timedelta(1), "[{},{}]")]
    pages = spark.createDataFrame(rows, "page_id long, game_date date, api_offset int, page_no int, fetched_at timestamp_ntz, payload string")
    stored = landing.land_global_feed(pages.where("page_id < 3"))
    assert [(r["game_count"], r["game_date"].day) for r in landing.land_global_feed(pages, stored).collect()] == [(2, 1)]
    assert landing.land_global_feed(pages.where("page_id < 3"), stored).count() == 0


def test_stage_ids_beyond_the_integer_range_are_dropped(spark):
    payload = json.dumps([{"eventStageId": x} for x in ("2", "99999999999", "x", "77")])
    pages = spark.createDataFrame([(1, dt.date(2025, 1, 1), 0, 1, T0, payload)],
                                  "page_id long, game_date date, api_offset int, page_no int, fetched_at timestamp_ntz, payload string")
    assert sorted(map(tuple, feeds.stage_codes(pages).collect())) == [(2, "LIVE", 1), (77, "UNKNOWN", 1)]


def test_time_limits_do_not_depend_on_the_machine():
    """New rows past a mark are found in a process whose clock is set to New York."""
    code = ("import datetime as dt\nfrom rinkflow.session import build_session\nfrom rinkflow.plans.logs import since_watermark\n"
            "s = build_session('local[1]', 'zone', 1)\nt = dt.datetime(2025, 1, 1, 12)\n"
            "rows = s.sql(\"select timestamp_ntz'2025-01-01 12:00:01' as loaded_at union all select timestamp_ntz'2025-01-01 12:00:00'\")\n"
            "print('found', since_watermark(rows, t).count())")
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
                         env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": top})
    assert "found 1" in out.stdout, out.stderr[-500:]


def test_a_new_name_reaches_older_seasons(spark):
    """Gold rows of seasons that a batch doesn't touch follow a changed name."""
    wh = incremental.Warehouse(spark, run_dir(spark, "test-names"))
    old = spark.createDataFrame([(1, "Old Name", "C"), (2, "Same Name", "D")], "player_id long, full_name string, position string")
    new = old.withColumn("full_name", F.when(F.col("player_id") == 1, "New Name").otherwise(F.col("full_name")))
    stored = spark.createDataFrame([(1, 20232024, "Old Name", "C"), (2, 20232024, "Same Name", "D")],
                                   "player_id long, season int, full_name string, position_code string")
    assert sorted(map(tuple, incremental.renamed_seasons(stored, new).collect())) == [(1, 20232024)]
    assert incremental.renamed_seasons(stored, old).count() == 0


def test_raw_goals_keep_every_goal(spark):
    summary = {"summary": {"scoring": [
        {"periodDescriptor": {"number": 1}, "goals": [{"eventId": "7", "playerId": 5, "firstName": {"default": "Ann"}}, {"playerId": 5}]},
        {"periodDescriptor": {"number": 2}, "goals": []}]}}
    rows = spark.createDataFrame([(1, dt.date(2025, 1, 1), "AAA", "BBB", json.dumps(summary)), (2, None, None, None, "{}")],
                                 "game_id long, game_date date, home_team string, away_team string, text string")
    found = silver.raw_goals(rows.withColumn("landing", F.parse_json("text"))).collect()
    assert sorted((r["period_num"], r["event_id"] or 0, r["scorer_id"] or 0, r["scorer_first"] or "") for r in found) == [
        (1, 0, 5, ""), (1, 7, 5, "Ann"), (2, 0, 0, "")]


def test_rejected_fetches_name_reason_and_recovery(spark):
    docs = spark.createDataFrame([(1, 10, 500, "{}"), (2, 10, 200, '{"id":10}'), (3, 11, 200, None), (4, 11, 200, '{"id"'),
                                  (5, 11, 200, "[1]"), (6, 11, 200, '{"id":12}')],
                                 "fetch_id long, game_id long, http_status int, payload string")
    found = landing.rejected_fetches(docs, "landing", "fetch_id", ["game_id"], landing.detail_rejection(None, "v"))
    assert sorted((r["row_id"], r["reason"], r["recovered"]) for r in found.collect()) == [
        (1, "http_status", True), (3, "missing", False), (4, "unreadable", False), (5, "wrong_shape", False), (6, "wrong_game", False)]


@pytest.mark.parametrize("games,starts,pct,words", [
    (70, 60, 0.92, {"elite", "starter", "durable"}), (20, 10, 0.9, {"strong", "backup", "limited"}),
    (21, 11, 0.879, {"struggled", "starter"}), (0, 0, None, {"backup"}), (30, 10, 0.89, {"backup"})])
def test_goalie_words(spark, games, starts, pct, words):
    season = spark.createDataFrame([(1, 20242025, games, starts, pct)], "player_id long, season int, games long, starts long, save_pct double")
    nobody = spark.createDataFrame([], "player_id long, full_name string")
    text = narrative.goalie_narratives(season, nobody).first()["narrative_text"]
    topical = {"elite", "strong", "struggled", "starter", "backup", "durable", "limited"}
    assert set(text.lower().replace(".", "").replace(",", "").split()) & topical == words
    assert "Player 1" in text and "goaltender" in text and "2024-25" in text and (pct is None or f"{pct:.3f}" in text)
