"""Incremental runs against full loads. All games are made up for these tests."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from rinkflow.plans import feeds, gold, silver
from rinkflow.plans.refresh import GOLD_KEYS, SILVER_KEYS, Batch, Refresh
from rinkflow.session import run_dir
from rinkflow.sources import landing

DOCS = "fetch_id long, game_id long, fetched_at timestamp_ntz, http_status int, payload string"
PAGES = "page_id long, game_date date, page_no int, fetched_at timestamp_ntz, payload string"
FEED = "page_id long, game_date date, api_offset int, page_no int, fetched_at timestamp_ntz, payload string"
TEAMS = "team_abbrev string, full_name string"


def at(day):
    return dt.datetime(2025, 3, day)


def summary(game, season, date, score=(2, 1), state="OFF"):
    side = lambda abbrev, goals: {"abbrev": abbrev, "score": goals, "sog": 20}
    penalty = {"timeInPeriod": "01:00", "type": "MIN", "duration": 2}
    return json.dumps({"id": game, "season": season, "gameType": 2, "gameDate": date, "gameState": state,
                       "homeTeam": side("AAA", score[0]), "awayTeam": side("BBB", score[1]), "summary": {
                           "scoring": [{"periodDescriptor": {"number": 1}, "goals": [{"eventId": 7, "playerId": 1}]}],
                           "threeStars": [{"star": 1, "playerId": 1, "name": {"default": "A. One"}}],
                           "penalties": [{"periodDescriptor": {"number": 1}, "penalties": [penalty, penalty]},
                                         {"periodDescriptor": {"number": 2}}, {"periodDescriptor": {"number": 3}, "penalties": [penalty]}]}})


def boxscore(game, name="A. One"):
    skater = {"playerId": 1, "name": {"default": name}, "position": "C", "goals": 1}
    return json.dumps({"id": game, "homeTeam": {"abbrev": "AAA"}, "awayTeam": {"abbrev": "BBB"}, "playerByGameStats": {
        "homeTeam": {"forwards": [skater], "goalies": [{"playerId": 9, "name": {"default": "G. Nine"}}]}}})


def event(date):
    return json.dumps({"events": [{"id": "e1", "date": f"{date}T23:00Z", "competitions": [
        {"competitors": [{"homeAway": "home", "team": {"abbreviation": "AAA"}}]}]}]})


def feed(*scores):
    return json.dumps([{"eventId": str(i), "homeScore": s} for i, s in enumerate(scores)])


@pytest.fixture(scope="module")
def raw(spark):
    summaries = [(1, 10, at(1), 200, summary(10, 20232024, "2024-01-01")), (2, 11, at(1), 200, summary(11, 20242025, "2024-11-01")),
                 (3, 12, at(2), 200, summary(12, 20242025, "2024-11-02", (0, 3))), (4, 10, at(2), 200, summary(10, 20232024, "2024-01-01", (9, 9))),
                 (5, 13, at(2), 200, summary(13, 20242025, "2024-11-03", state="LIVE")), (6, 14, at(3), 500, None)]
    boxscores = [(1, 10, at(1), 200, boxscore(10)), (2, 11, at(1), 200, boxscore(11)), (3, 12, at(3), 200, boxscore(12, "Z. One")),
                 (4, 13, at(2), 200, boxscore(13))]
    pages = [(1, dt.date(2024, 11, 2), 1, at(1), event("2024-11-02")), (2, dt.date(2024, 11, 3), 1, at(2), '{"events":[]}')]
    fetches = [(1, dt.date(2024, 11, 2), 0, 1, at(1), feed("", "1")), (2, dt.date(2024, 11, 3), -1, 1, at(2), feed("4")),
               (3, dt.date(2024, 11, 3), -1, 1, at(2), feed("5", "1")), (4, dt.date(2024, 11, 3), -1, 1, at(3), '{"error":1}')]
    return {"landing_docs": spark.createDataFrame(summaries, DOCS), "boxscore_docs": spark.createDataFrame(boxscores, DOCS),
            "media_pages": spark.createDataFrame(pages, PAGES), "global_feed_pages": spark.createDataFrame(fetches, FEED)}


def full_load(raw, teams):
    detail = landing.land_game_details(raw["landing_docs"], raw["boxscore_docs"], keep_parsed=True)
    games, players = silver.silver_games(detail), silver.silver_players(detail)
    tables = {"silver_games": games, "silver_players": players, "silver_goals": silver.silver_goals(detail, games).select(silver.GOAL_COLUMNS),
              "silver_penalties": silver.silver_penalties(detail, games), "silver_three_stars": silver.silver_three_stars(detail, games),
              "silver_skater_stats": silver.silver_skater_stats(detail, games), "silver_goalie_stats": silver.silver_goalie_stats(detail, games),
              "silver_media_meta": feeds.silver_media_meta(landing.land_media_scoreboards(raw["media_pages"]), games),
              "silver_global_games": feeds.silver_global_games(raw["global_feed_pages"])}
    return tables | {"gold_games": gold.gold_games(games, teams, tables["silver_penalties"], tables["silver_three_stars"]),
                     "player_season_stats": gold.player_season_stats(tables["silver_skater_stats"], games, players),
                     "team_season_summary": gold.team_season_summary(games, teams)}


def rows(df, columns):
    return Counter(map(tuple, df.select(columns).collect()))


def files(table, part):
    return sorted(os.listdir(f"{table.path.removeprefix('file:')}/part={part}"))


def changes(tables, run):
    log = tables.log().where(f"run = {run} and rows_inserted + rows_updated > 0")
    return {r["table_name"]: (r["rows_inserted"], r["rows_updated"]) for r in log.collect()}


def test_every_run_equals_a_full_load(spark, raw):
    teams = spark.createDataFrame([("AAA", "Team A"), ("BBB", "Team B")], TEAMS)
    tables = Refresh(spark, run_dir(spark, "test-refresh"), teams)
    for day in (1, 2, 3):
        old = files(tables.tables["silver_games"], "season-20232024") if day > 1 else None
        tables.run(day, {k: v.where(f"day(fetched_at) = {day}") for k, v in raw.items()}, at(day))
        for name, expected in full_load({k: v.where(f"day(fetched_at) <= {day}") for k, v in raw.items()}, teams).items():
            assert rows(tables.tables[name].read(), expected.columns) == rows(expected, expected.columns), (day, name)
        assert old in (None, files(tables.tables["silver_games"], "season-20232024"))
    assert tables.log().count() == 3 * len(SILVER_KEYS | GOLD_KEYS)
    assert changes(tables, 2) == {"silver_global_games": (0, 2)}
    # Game 12 completes on the third day: it links the stored media event and renames the player in both seasons.
    assert changes(tables, 3) == {
        "silver_games": (1, 0), "silver_players": (0, 1), "silver_goals": (1, 0), "silver_penalties": (3, 0), "silver_three_stars": (1, 0),
        "silver_skater_stats": (1, 0), "silver_goalie_stats": (1, 0), "silver_media_meta": (0, 1), "gold_games": (1, 0),
        "player_season_stats": (0, 2), "team_season_summary": (0, 2)}
    stamps = tables.changed_rows(list(SILVER_KEYS)).collect()
    assert len({r["row_id"] for r in stamps}) == len(stamps)
    times = {(r["table_name"], r["row_key"]): (r["loaded_at"].day, r["updated_at"].day) for r in stamps}
    assert times["silver_players", "1"] == (1, 3) and times["silver_games", "10"] == (1, 1) and times["silver_penalties", "12:2"] == (3, 3)


def test_a_run_makes_up_for_one_that_broke_off(spark, raw):
    def stop(run, table):
        if run == 3 and table == "silver_three_stars":
            raise InterruptedError("power cut")

    teams = spark.createDataFrame([("AAA", "Team A"), ("BBB", "Team B")], TEAMS)
    tables = Refresh(spark, run_dir(spark, "test-refresh"), teams, stop)
    tables.run(1, {k: v.where("day(fetched_at) < 3") for k, v in raw.items()}, at(2))
    with pytest.raises(InterruptedError):
        tables.run(3, {k: v.where("day(fetched_at) = 3") for k, v in raw.items()}, at(3))
    last = tables.log().where("run = 3 and status = 'ERROR'").collect()
    assert [(r["table_name"], r["message"]) for r in last] == [("silver_three_stars", "InterruptedError: power cut")]
    tables.run(4, {k: v.limit(0) for k, v in raw.items()}, at(4))
    for name, expected in full_load(raw, teams).items():
        assert rows(tables.tables[name].read(), expected.columns) == rows(expected, expected.columns), name
    assert {"silver_games", "silver_penalties"}.isdisjoint(changes(tables, 4)) and changes(tables, 4)["silver_three_stars"] == (1, 0)


def test_season_rows_are_found_without_joins(spark, raw):
    tables = Refresh(spark, run_dir(spark, "test-refresh"), spark.createDataFrame([("AAA", "Team A")], TEAMS))
    tables.bronze.load(1, raw)
    arrived = {"detail": tables.bronze.parsed_detail()}
    batch = Batch(tables, arrived, at(3))
    for name in ("silver_goals", "silver_penalties", "silver_three_stars", "silver_skater_stats", "silver_goalie_stats"):
        new, _ = getattr(batch, name)()
        assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString(), name
