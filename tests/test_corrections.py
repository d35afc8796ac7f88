"""Landed games compared with their latest documents. All documents are made up for this test."""

import datetime as dt
import json

from rinkflow.plans.corrections import missed_corrections

DOCS = "fetch_id long, game_id long, fetched_at timestamp_ntz, http_status int, payload string"


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def summary(game, score, penalties=(), goals=(), state="OFF", **more):
    return json.dumps({
        "id": game, "gameDate": "2024-01-31", "gameState": state, "homeTeam": {"score": score}, "awayTeam": {}, **more,
        "summary": {"penalties": [{"penalties": [{"type": p} for p in penalties]}],
                    "scoring": [{"goals": [{"eventId": e, "playerId": p} for e, p in goals]}]}})


def boxscore(game, players):
    return json.dumps({"id": game, "playerByGameStats": {"homeTeam": {
        "forwards": [{"playerId": p, "goals": g} for p, g in players], "goalies": [{"playerId": 30}]}}})


def test_missed_corrections(spark):
    summaries = [
        (1, 1, day(0), 200, summary(1, 3, "ab", [(1, 7), (2, 7)])), (2, 1, day(1), 200, summary(1, 9)),
        (4, 1, day(2), 200, summary(1, "3", "aac", [(2, 8), (1, 7)], "FINAL", periodDescriptor={"periodType": "OT"})),
        (3, 1, day(2), 200, summary(1, 8)), (5, 1, day(3), 500, summary(1, 7)), (6, 1, day(4), 200, summary(2, 7)),
        (7, 2, day(0), 200, summary(2, 1)), (8, 2, day(5), 200, summary(2, 1.0)),       # fetched again, nothing new
        (9, 3, day(0), 200, summary(3, 1)), (10, 3, day(1), 200, summary(3, 2)),        # never landed: no boxscore
        (11, 4, day(0), 200, summary(4, 1, gameDate="2024-02-01")), (12, 4, day(1), 200, summary(4, None, gameDate="soon"))]
    boxscores = [(1, 1, day(0), 200, boxscore(1, [(7, 1), (8, 0)])), (2, 1, day(6), 200, boxscore(1, [(8, 0), (7, 2), (9, 0)])),
                 (3, 2, day(0), 200, boxscore(2, [(7, 1)])), (4, 4, day(0), 200, boxscore(4, [])), (5, 3, day(0), 404, boxscore(3, []))]
    rows = missed_corrections(spark.createDataFrame(summaries, DOCS), spark.createDataFrame(boxscores, DOCS)).collect()
    assert len(rows) == 7 and {tuple(r) for r in rows} == {
        (1, "game_state", "OFF", "FINAL", day(2)), (1, "last_period_type", None, "OT", day(2)),
        (1, "silver_penalties", "1", "2", day(2)), (1, "silver_goals", "1", "1", day(2)),
        (1, "silver_skater_stats", "1", "2", day(6)), (4, "home_score", "1", None, day(1)),
        (4, "game_date", "2024-02-01", None, day(1))}
