"""Landing, silver and gold jobs against brute-force versions, on the test
tables and on the copy with NULLs, repeated rows and repeated keys."""

from decimal import Decimal

import pytest

from rinkflow import queries as Q
from tests import brute


@pytest.fixture(scope="module")
def ref(root):
    detail = brute.land_game_details(root)
    games = brute.silver_games(detail)
    return {"detail": detail, "games": games}


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_land_game_details(spark, root, ref):
    got = by([r.asDict() for r in Q.land_game_details(spark, root).collect()], "game_id")
    exp = ref["detail"]
    assert set(got) == set(exp)
    for gid, e in exp.items():
        g = got[gid]
        for k in ("season", "game_type", "home_team", "away_team", "home_score", "away_score", "game_state",
                  "loaded_at"):
            assert g[k] == e[k], (gid, k)


def test_silver_games(spark, root, ref):
    got = by([r.asDict() for r in Q.silver_games(spark, root).collect()], "game_id")
    exp = ref["games"]
    assert set(got) == set(exp)
    for gid, e in exp.items():
        for k, v in e.items():
            assert got[gid][k] == v, (gid, k)


def test_silver_goals(spark, root, ref):
    got = by([r.asDict() for r in Q.silver_goals(spark, root).collect()], "game_id", "event_id")
    exp = brute.silver_goals(ref["detail"], ref["games"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        for c, v in e.items():
            assert got[k][c] == v, (k, c)


def test_silver_penalties_multiset(spark, root, ref):
    got = [(r.game_id, r.period, r.penalty_type, r.duration, r.team_abbrev, r.drawn_no)
           for r in Q.silver_penalties(spark, root).collect()]
    exp = sorted(brute.silver_penalties(ref["detail"], ref["games"]),
                 key=lambda t: tuple((x is None, x) for x in t))
    got = sorted(got, key=lambda t: tuple((x is None, x) for x in t))
    assert got == exp


def test_silver_skaters_and_goalies(spark, root, ref):
    got = by([r.asDict() for r in Q.silver_skater_stats(spark, root).collect()], "game_id", "player_id")
    exp = brute.silver_skaters(ref["detail"], ref["games"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        for c, v in e.items():
            assert got[k][c] == v, (k, c)
    got = by([r.asDict() for r in Q.silver_goalie_stats(spark, root).collect()], "game_id", "player_id")
    exp = brute.silver_goalies(ref["detail"], ref["games"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        for c, v in e.items():
            assert got[k][c] == v, (k, c)


def test_silver_players(spark, root, ref):
    got = by([r.asDict() for r in Q.silver_players(spark, root).collect()], "player_id")
    exp = brute.silver_players(ref["detail"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        for c, v in e.items():
            assert got[k][c] == v, (k, c)


def test_team_season_summary(spark, root, ref):
    got = by([r.asDict() for r in Q.team_season_summary(spark, root).collect()], "team_abbrev", "season")
    exp = brute.team_season_summary(ref["games"])
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        for c in ("games_played", "wins", "losses", "ot_losses", "goals_for", "goals_against"):
            assert g[c] == e[c], (k, c)
        assert g["points"] == 2 * e["wins"] + e["ot_losses"]
        rate = (Decimal(e["goals_for"]) / Decimal(e["games_played"])).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        assert g["goals_per_game"] == rate


def test_player_season_stats(spark, root, ref):
    skaters = brute.silver_skaters(ref["detail"], ref["games"])
    players = brute.silver_players(ref["detail"])
    exp = brute.player_season_stats(ref["games"], skaters, players)
    got = by([r.asDict() for r in Q.player_season_stats(spark, root).collect()], "player_id", "season")
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        assert g["games_played"] == e["games_played"]
        assert g["goals"] == e["goals"] and g["assists"] == e["assists"]
        assert g["points"] == e["goals"] + e["assists"]
        assert g["shots"] == e["shots_on_goal"] and g["pp_goals"] == e["power_play_goals"]
        if e["shots_on_goal"]:
            pct = (Decimal(100 * e["goals"]) / Decimal(e["shots_on_goal"])).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        else:
            pct = Decimal("0.00")
        assert g["shot_pct"] == pct
