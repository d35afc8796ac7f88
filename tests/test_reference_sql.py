"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from rinkflow import queries as Q
from rinkflow.plans import feeds, gold, logs, maintenance, quality, silver
from rinkflow.sources import landing

TABLES = ["landing_docs", "boxscore_docs", "scoreboard_pages", "media_pages", "global_feed_pages", "load_log",
          "team_ref"]

CASES = {
    "land_game_details": (Q.land_game_details, landing.LAND_GAME_DETAILS_SQL, False),
    "land_scoreboards": (Q.land_scoreboards, landing.LAND_SCOREBOARDS_SQL, False),
    "land_media_scoreboards": (Q.land_media_scoreboards, landing.LAND_MEDIA_SCOREBOARDS_SQL, False),
    "land_global_feed": (Q.land_global_feed, landing.LAND_GLOBAL_FEED_SQL, False),
    "feed_volume": (Q.feed_volume, feeds.FEED_VOLUME_SQL, False),
    "season_dates": (Q.season_dates, feeds.SEASON_DATES_SQL, False),
    "plan_backfill": (Q.plan_backfill, feeds.PLAN_BACKFILL_SQL, False),
    "load_status": (Q.load_status, logs.LOAD_STATUS_SQL, True),
    "ingestion_summary": (Q.ingestion_summary, logs.INGESTION_SUMMARY_SQL, False),
    "silver_games": (Q.silver_games, silver.SILVER_GAMES_SQL, False),
    "team_season_summary": (Q.team_season_summary, gold.TEAM_SEASON_SUMMARY_SQL, False),
    "mark_bronze_processed": (Q.mark_bronze_processed, maintenance.MARK_BRONZE_PROCESSED_SQL, False),
    "check_constraints": (Q.check_constraints, quality.CHECK_CONSTRAINTS_SQL, False),
    "silver_global_games": (Q.silver_global_games, feeds.SILVER_GLOBAL_GAMES_SQL, False),
    "stage_codes": (Q.stage_codes, feeds.STAGE_CODES_SQL, False),
    "docs_for_season": (Q.docs_for_season, feeds.DOCS_FOR_SEASON_SQL, False),
}


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name):
    job, sql, ordered = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    exp_rel = con.sql(sql)
    cols = exp_rel.columns
    exp = [tuple(norm(v) for v in r) for r in exp_rel.fetchall()]
    got = [tuple(norm(v) for v in r) for r in job(spark, root).select(*cols).collect()]
    if not ordered:
        exp, got = sorted(exp, key=key), sorted(got, key=key)
    assert got == exp
