"""Upsert semantics, narrative thresholds at their boundaries and the
inverted-list partition laws, on rows built here."""

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F
from rinkflow.operators.relational import upsert
from rinkflow.plans import maintenance, narrative

T0 = dt.datetime(2025, 1, 1)


def test_upsert_overwrites_only_update_columns(spark):
    target = spark.createDataFrame([(1, "a", 10, T0, T0)], "k long, fixed string, score int, loaded_at timestamp_ntz, "
                                                           "updated_at timestamp_ntz")
    source = spark.createDataFrame([(1, "changed", None, T0 + dt.timedelta(1)), (2, "b", 5, T0 + dt.timedelta(1))],
                                   "k long, fixed string, score int, loaded_at timestamp_ntz")
    got = {r.k: r for r in upsert(target, source, "k", ["score"]).collect()}
    assert got[1].fixed == "a" and got[1].score is None          # overwritten even with NULL
    assert got[1].loaded_at == T0 and got[1].updated_at == T0 + dt.timedelta(1)
    assert got[2].fixed == "b" and got[2].loaded_at == got[2].updated_at == T0 + dt.timedelta(1)


def _fetch_rows(spark):
    rows = []
    for i, (gid, score, state) in enumerate([(1, 1, "LIVE"), (2, 0, "OFF"), (1, 3, "OFF"), (1, None, "FINAL"),
                                             (3, 2, "OFF"), (2, 4, "FINAL")]):
        rows.append((gid, dt.date(2025, 1, gid), 20242025, "AAA", "BBB", score, 1, 20, 21, state, "REG",
                     T0 + dt.timedelta(hours=i), i))
    return spark.createDataFrame(rows, "game_id long, game_date date, season int, home_team string, away_team string, "
                                       "home_score int, away_score int, home_sog int, away_sog int, game_state string, "
                                       "last_period_type string, fetched_at timestamp_ntz, fetch_id long")


def test_replay_equals_any_batching(spark):
    fetches = _fetch_rows(spark)
    whole = sorted(tuple(r) for r in maintenance.replay_game_upserts(fetches).collect())
    cols = maintenance.REPLAY_COLUMNS
    for cut in (1, 3, 5):
        state = None
        for part in (fetches.filter(F.col("fetch_id") < cut), fetches.filter(F.col("fetch_id") >= cut)):
            ordered = part.orderBy("fetch_id").collect()
            for r in ordered:   # one source row at a time, in arrival order
                src = spark.createDataFrame([r], fetches.schema).withColumnRenamed("fetched_at", "loaded_at") \
                    .drop("fetch_id")
                if state is None:
                    state = src.withColumn("updated_at", F.col("loaded_at")).select(*cols)
                else:
                    state = upsert(state, src, "game_id", ["home_score", "away_score", "home_sog", "away_sog",
                                                           "game_state", "last_period_type"]).select(*cols)
                state = spark.createDataFrame(state.collect(), state.schema)
        assert sorted(tuple(r) for r in state.collect()) == whole


def _game(**kw):
    base = dict(game_id=1, game_date=dt.date(2025, 3, 5), season=20242025, home_team_name="Home Town",
                away_team_name="Away City", home_score=3, away_score=2, winner="HOME", margin=1, total_goals=5,
                total_shots=50, overtime_flag=False, shootout_flag=False, total_penalties=5,
                star1_name=None, star2_name=None, star3_name=None)
    base.update(kw)
    return base


GAME_SCHEMA = ("game_id long, game_date date, season int, home_team_name string, away_team_name string, "
               "home_score int, away_score int, winner string, margin int, total_goals int, total_shots int, "
               "overtime_flag boolean, shootout_flag boolean, total_penalties int, star1_name string, "
               "star2_name string, star3_name string")


def test_game_narrative_words_follow_thresholds(spark):
    cases = []
    for i, (tg, m, shots, pens, ot, so) in enumerate(itertools.product(
            (3, 4, 7, 8, None), (0, 1, 3, 4), (70, 71), (2, 3, 9, 10), (False, True), (False, True))):
        if so and not ot:
            continue
        cases.append(_game(game_id=i, total_goals=tg, margin=m, total_shots=shots, total_penalties=pens,
                           overtime_flag=ot, shootout_flag=so, star1_name="A. Star" if i % 2 else None,
                           winner="TIE" if m == 0 else "AWAY", home_score=2, away_score=2 + m))
    df = spark.createDataFrame([tuple(c.values()) for c in cases], GAME_SCHEMA)
    text = {r.game_id: r.narrative_text.lower() for r in narrative.game_narratives(df).collect()}
    for c in cases:
        t = text[c["game_id"]]
        tg, m = c["total_goals"], c["margin"]
        assert ("high-scoring" in t) == (tg is not None and tg >= 8)
        assert ("defensive" in t) == (tg is not None and tg <= 3)
        assert ("dominated" in t) == (m >= 4)
        assert ("single goal" in t) == (m == 1 and c["overtime_flag"])
        assert ("overtime" in t) == (c["overtime_flag"] and not c["shootout_flag"])
        assert ("shootout" in t) == c["shootout_flag"]
        assert ("aggressive" in t) == (c["total_shots"] > 70)
        assert ("chippy" in t) == (c["total_penalties"] >= 10)
        assert ("clean" in t) == (c["total_penalties"] <= 2)
        assert ("a. star" in t) == (c["star1_name"] is not None)
        assert "null" not in t and "march 05, 2025" in t
        assert "home town" in t and "away city" in t


def test_player_and_team_words(spark):
    rows = [(1, 20242025, None, "C", 10, g, a, g + a, pm, 0, 10, pp, pct)
            for g, a, pm, pp, pct in [(40, 40, 16, 10, 15.01), (25, 25, -11, 9, 15.0), (0, 90, 15, 12, 20.0),
                                      (30, 19, -10, 0, 0.0)]]
    rows = [(i,) + r[1:] for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, "player_id long, season int, full_name string, position_code string, "
                                     "games_played int, goals int, assists int, points int, plus_minus int, pim int, "
                                     "shots int, pp_goals int, shot_pct double")
    text = {r.player_id: r.narrative_text.lower() for r in narrative.player_narratives(df).collect()}
    for pid, _, _, _, _, g, a, p, pm, _, _, pp, pct in rows:
        t = text[pid]
        both = g != 0 and a != 0
        assert ("elite" in t) == (both and p >= 80)
        assert ("strong" in t) == (both and 50 <= p < 80)
        assert ("power-play" in t) == (both and pp >= 10)
        assert ("excellent" in t) == (pm > 15)
        assert ("struggles" in t) == (pm < -10)
        assert ("finishing" in t) == (pct > 15)
        assert f"player {pid}" in t and "2024-25" in t
