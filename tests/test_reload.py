"""Removing and reloading games, and checks of stored serving tables. All games are made up for these tests."""

import datetime as dt
import json

import pytest

from rinkflow import queries as Q

DOCS = "fetch_id long, game_id long, fetched_at timestamp_ntz, http_status int, payload string"
TEAMS = "team_abbrev string, city string, team_name string, full_name string, conference string, division string, active_from int, active_to int"


def summary(game, season, state, home, away, goals=0):
    return json.dumps({
        "id": game, "season": season, "gameType": 2, "gameDate": "2024-01-02", "gameState": state,
        "homeTeam": {"abbrev": "AAA", "score": home, "sog": 20}, "awayTeam": {"abbrev": "BBB", "score": away, "sog": 30},
        "periodDescriptor": {"periodType": "REG"},
        "summary": {"scoring": [{"periodDescriptor": {"number": 1}, "goals": [{"eventId": i, "playerId": 7} for i in range(goals)]}],
                    "penalties": [], "threeStars": [{"star": 1, "playerId": 7}]}})


def boxscore(game, skaters):
    lines = [{"playerId": i, "name": {"default": f"P. {i}"}, "position": "C", "goals": 1, "toi": "10:00"} for i in range(skaters)]
    return json.dumps({"id": game, "homeTeam": {"abbrev": "AAA"}, "awayTeam": {"abbrev": "BBB"},
                       "playerByGameStats": {"homeTeam": {"forwards": lines}}})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Game 1 was landed live, game 2 was corrected, game 3 is of another season,
    game 4 has no boxscore, and the last document of game 5 says it is not over."""
    root = str(tmp_path_factory.mktemp("raw"))
    day = lambda n: dt.datetime(2024, 12, 1) + dt.timedelta(days=n)
    old, new = 20232024, 20242025
    summaries = [(1, 1, day(0), 200, summary(1, old, "LIVE", 1, 0, 1)), (2, 1, day(1), 200, summary(1, old, "OFF", 2, 1, 3)),
                 (3, 2, day(0), 200, summary(2, old, "OFF", 5, 0, 5)), (4, 2, day(40), 200, summary(2, old, "OFF", 4, 0, 4)),
                 (5, 2, day(50), 500, None), (6, 3, day(0), 200, summary(3, new, "OFF", 1, 0, 1)),
                 (7, 3, day(40), 200, summary(3, new, "OFF", 9, 0, 9)), (8, 4, day(0), 200, summary(4, old, "OFF", 1, 0)),
                 (9, 5, day(0), 200, summary(5, old, "OFF", 1, 0, 1)), (10, 5, day(1), 200, summary(5, old, "LIVE", 1, 0, 1)),
                 (11, 6, day(60), 200, summary(6, new, "OFF", 3, 2, 5))]
    boxscores = [(1, 1, day(0), 200, boxscore(1, 2)), (2, 2, day(0), 200, boxscore(2, 2)), (3, 2, day(9), 200, boxscore(2, 3)),
                 (4, 3, day(0), 200, boxscore(3, 1)), (5, 5, day(0), 200, boxscore(5, 1)), (6, 6, day(60), 200, boxscore(6, 1))]
    teams = [(t, t, t, f"Team {t}", "E", "N", 20212022, None) for t in ("AAA", "BBB")]
    for name, rows, schema in (("landing_docs", summaries, DOCS), ("boxscore_docs", boxscores, DOCS), ("team_ref", teams, TEAMS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_reload_takes_the_latest_documents(spark, folder):
    found = {r[0]: tuple(r)[1:] for r in Q.reload_season(spark, folder, 20232024).collect()}
    assert found == {1: ("OFF", 2, 1, "REG", False, 3, 0, 1, 2, 0), 2: ("OFF", 4, 0, "REG", True, 4, 0, 1, 3, 0)}


def test_removed_games_leave_every_table(spark, folder):
    found = {r[0]: tuple(r)[1:] for r in Q.replay_game_cascade(spark, folder, 2).collect()}
    assert found == {"silver_games": (4, 2, 2), "silver_goals": (12, 6, 6), "silver_penalties": (0, 0, 0),
                     "silver_three_stars": (4, 2, 2), "silver_skater_stats": (5, 3, 2), "silver_goalie_stats": (0, 0, 0)}


def test_stored_prose_is_checked_against_todays_rows(spark, folder):
    found = {(r["entity"], r["entity_key"]): r["reason"] for r in Q.narratives_needing_refresh(spark, folder).collect()}
    assert found["game", "6"] == "no_text"
    assert found["game", "2"] == "short_text"   # there is little to tell of such a game
    assert found["team", "AAA:20242025"] == "outdated_text" and ("team", "AAA:20232024") not in found
    cover = {r["table_name"]: (r["rows"], r["rows_lacking_text"], r["rows_with_vectors"], r["vector_bytes"])
             for r in Q.enrichment_coverage(spark, folder).collect()}
    assert cover["gold_game"] == (4, 1, 3, 3 * 384 * 4)
