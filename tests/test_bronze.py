"""Lasting bronze tables, staged reloads and careers. All rows are made up for these tests."""

import datetime as dt
import json

import pytest

from rinkflow.functions import json as J
from rinkflow.plans import gold, narrative
from rinkflow.session import run_dir
from rinkflow.sources import landing
from rinkflow.sources.bronze import Bronze

DAY = dt.date(2025, 1, 1)
DOCS = "fetch_id long, game_id long, fetched_at timestamp_ntz, http_status int, payload string"
PAGES = "page_id long, game_date date, page_no int, fetched_at timestamp_ntz, payload string"
FEED = "page_id long, game_date date, api_offset int, page_no int, fetched_at timestamp_ntz, payload string"


def at(run):
    return dt.datetime(2025, 1, run, 12)


@pytest.mark.parametrize("text,valid", [
    ('{"a":1} junk', False), ('{"a":1}}', False), ("[1]]", False), ("1,2", False), ("", False), (None, False), ('{"a"', False),
    ('{"id":5},"x":1', False), ('{}},{"x":{}', False), ('{"a":1},"v":{"a":2}', False), ("1] junk", False), ("1,2] junk", False),
    ('{"a":1,"a":2}', True), ("null", True), (" [1, 2] ", True), ('"x"', True)])
def test_only_whole_texts_are_json(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(J.parse("t").isNotNull().alias("ok"))
    assert row.first()["ok"] == valid


def test_tables_grow_run_by_run(spark):
    doc = lambda game, note="": json.dumps({"id": game, "note": note})
    summaries = [(1, 10, at(1), 200, doc(10)), (2, 11, at(1), 200, doc(11)), (3, 11, at(2), 200, doc(11, "later")),
                 (4, 12, at(2), 500, doc(12))]
    boxscores = [(1, 11, at(1), 200, doc(11)), (2, 10, at(3), 200, doc(10)), (3, 12, at(3), 200, "{")]
    scores = [(1, DAY, 1, at(1), '{"games":[]}'), (2, DAY, 1, at(2), '{"games":[{}]}'), (3, DAY, 2, at(2), '{"games":[{}]}'),
              (4, DAY, 2, at(3), '{"games":[{},{}]}')]
    feed = [(1, DAY, 0, 1, at(1), "[{}]"), (2, DAY, 0, 2, at(1), "[{}]"), (3, DAY, 0, 1, at(2), "[{},{}]"),
            (4, DAY, 0, 2, at(2), "[]"), (5, DAY, 0, 2, at(3), "[{}]"), (6, DAY, 0, 1, at(3), '{"error":1}')]
    raw = {"landing_docs": spark.createDataFrame(summaries, DOCS), "boxscore_docs": spark.createDataFrame(boxscores, DOCS),
           "scoreboard_pages": spark.createDataFrame(scores, PAGES), "media_pages": spark.createDataFrame([], PAGES),
           "global_feed_pages": spark.createDataFrame(feed, FEED)}
    tables = Bronze(spark, run_dir(spark, "test-bronze"))
    assert tables.table("detail") is None and tables.runs().count() == 0
    for run in (1, 2, 2, 3):
        tables.load(run, {k: v.where(f"day(fetched_at) = {run}") for k, v in raw.items()})
        so_far = {k: v.where(f"day(fetched_at) <= {run}") for k, v in raw.items()}
        whole = {"detail": landing.land_game_details(so_far["landing_docs"], so_far["boxscore_docs"]),
                 "scoreboard": landing.land_scoreboards(so_far["scoreboard_pages"]),
                 "media": landing.land_media_scoreboards(so_far["media_pages"]),
                 "global": landing.land_global_feed(so_far["global_feed_pages"])}
        for name, expected in whole.items():
            found = tables.table(name).select(expected.columns)
            assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())), (run, name)
    assert sorted(tuple(r)[:-1] for r in tables.runs().collect()) == [
        (1, "detail", 3, 0, 0, 1, 0, 1), (1, "global", 2, 0, 0, 2, 0, 2), (1, "media", 0, 0, 0, 0, 0, 0),
        (1, "scoreboard", 1, 0, 0, 0, 0, 0),
        (2, "detail", 2, 1, 1, 0, 0, 1), (2, "global", 2, 0, 2, 0, 2, 1), (2, "media", 0, 0, 0, 0, 0, 0),
        (2, "scoreboard", 2, 0, 0, 1, 0, 1),
        (3, "detail", 2, 1, 1, 1, 0, 2), (3, "global", 2, 1, 1, 1, 0, 2), (3, "media", 0, 0, 0, 0, 0, 0),
        (3, "scoreboard", 1, 0, 1, 0, 0, 1)]
    assert sorted((r["source"], r["row_id"], r["reason"]) for r in tables.quarantine().collect()) == [
        ("boxscore_docs", 3, "not_json"), ("global_feed_pages", 6, "not_array"), ("landing_docs", 4, "http_status")]


def test_staged_games_load_once(spark):
    staged = spark.createDataFrame([("landing", 1, '{"season":"20242025"}'), ("boxscore", 1, "{}"), ("landing", 2, "{}"),
                                    ("landing", 3, "{}"), ("boxscore", 3, "{}")], "kind string, game_id long, document string")
    games = spark.createDataFrame([(1,), (2,)], "game_id long")
    found = landing.land_staged(staged, games)
    assert [(r["game_id"], r["season"], r["landing_json"]) for r in found.collect()] == [(1, 20242025, '{"season":"20242025"}')]
    assert landing.land_staged(staged, games, found).count() == 0


def test_careers_join_skating_and_goal(spark):
    skaters = spark.createDataFrame([(1, 20222023, 10, 2, 3, 5, 4), (1, 20232024, 20, 1, 1, 2, 0), (3, 20232024, 0, 0, 0, 0, 0)],
                                    "player_id long, season int, games_played int, goals int, assists int, points int, pim int")
    goalies = spark.createDataFrame([(1, 20232024, 1, 0, 0, 0), (2, 20232024, 5, 100, 90, 10), (2, 20242025, 5, 51, 46, 5)],
                                    "player_id long, season int, games long, shots_against long, saves long, goals_against long")
    players = spark.createDataFrame([(1, "Ann Example", "C")], "player_id long, full_name string, position string")
    rows = {r["player_id"]: r for r in narrative.with_career_text(gold.player_careers(skaters, goalies, players)).collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    assert (one["seasons_played"], one["total_games"], one["career_points"], one["career_saves"], one["career_save_pct"]) == (2, 31, 7, 0, None)
    assert (two["career_goals"], two["career_save_pct"], two["full_name"]) == (None, 0.901, None)
    assert one["narrative_text"] == ("Ann Example played 31 games from 2022-23 to 2023-24. Career goals: 3. Career assists: 4. "
                                     "Career points: 7.")
    assert two["narrative_text"] == "Player 2 played 10 games from 2023-24 to 2024-25. Career save percentage 0.901."


def test_fetched_documents_are_parsed_once(spark, monkeypatch):
    parse, parsed = J.with_parsed, []
    monkeypatch.setattr(J, "with_parsed", lambda df, *names: parsed.append("fetch_id" in df.columns) or parse(df, *names))
    raw = {"landing_docs": spark.createDataFrame([(1, 10, at(1), 200, '{"id":10,"season":20242025}'), (2, 11, at(1), 200, '{"id":11}')], DOCS),
           "boxscore_docs": spark.createDataFrame([(1, 10, at(1), 200, '{"id":10}'), (2, 12, at(1), 500, "{}")], DOCS)}
    tables = Bronze(spark, run_dir(spark, "test-parsed-once"))
    tables.load(1, raw)
    assert sum(parsed) == 2   # the summaries and the boxscores
    detail = tables.parsed_detail().select("game_id", J.get_int("landing", "$.season"), J.get_int("boxscore", "$.id"))
    assert [tuple(r) for r in detail.collect()] == [(10, 20242025, 10)]
