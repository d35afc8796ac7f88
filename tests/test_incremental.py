"""Incremental runs over the two feed tables: arrivals cut at a date and
applied in two runs give the same tables as one load of all arrivals, and a
run with nothing new changes nothing."""

import datetime as dt

from pyspark.sql import functions as F

from rinkflow import queries as Q
from rinkflow.plans import feeds, incremental
from rinkflow.plans.model import Hockey
from rinkflow.session import run_dir

SPLIT = dt.datetime(2025, 1, 1)
MEDIA_KEPT = [c for c in feeds.MEDIA_META_COLUMNS if c not in incremental.MEDIA_UPDATES]


def _rows(df, cols):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=key)


def _sources(h, with_detail):
    out = {"media": h.media, "global": h.raw("global_feed_pages").withColumn("loaded_at", F.col("fetched_at"))}
    if with_detail:   # media events then link to the games of the same run
        out["detail"] = h.detail.checkpoint()
    return out


def test_feed_tables_two_runs_equal_full_load(spark, root):
    h = Hockey(spark, root, checkpoint=True)
    wh = incremental.Warehouse(spark, run_dir(spark, "test-refresh"))
    with_detail = root.rstrip("/").endswith("odd")
    sources = _sources(h, with_detail)
    first = incremental.refresh_run(wh, sources, h.teams, SPLIT, SPLIT)
    second = incremental.refresh_run(wh, sources, h.teams, None, dt.datetime(2026, 1, 8))
    assert first["global_batch_rows"] + second["global_batch_rows"] == sources["global"].count()
    assert first["media_batch_rows"] + second["media_batch_rows"] == h.media.count()

    cols = [d for d, _ in feeds.GLOBAL_FIELDS] + ["game_date"]
    full_global = feeds.silver_global_games(h.raw("global_feed_pages"))
    assert _rows(wh.table("silver_global_games").read(), cols) == _rows(full_global, cols)

    full_media = feeds.silver_media_meta(h.media, h.games)
    media_cols = MEDIA_KEPT + (["game_id"] if with_detail else [])   # links equal a full load's
    assert _rows(wh.table("silver_media_meta").read(), media_cols) == _rows(full_media, media_cols)

    # a third run finds nothing past the marks and leaves every table as it was
    before = {t: wh.table(t).current_version() for t in incremental.FEED_TABLES}
    third = incremental.refresh_run(wh, sources, h.teams, None, dt.datetime(2026, 1, 9))
    assert third["media_batch_rows"] == third["global_batch_rows"] == 0
    assert third.get("detail_batch_rows", 0) == 0
    assert {t: wh.table(t).current_version() for t in incremental.FEED_TABLES} == before


def test_media_rows_update_link_and_headlines_only(spark, sf001):
    """A later copy of a stored media event overwrites only the game link,
    attendance and headlines."""
    h = Hockey(spark, sf001, checkpoint=True)
    wh = incremental.Warehouse(spark, run_dir(spark, "test-media-upsert"))
    ev = feeds.media_events(h.media).select("media_game_id").orderBy("media_game_id").first()[0]
    stored = feeds.silver_media_meta(h.media, h.games).filter(F.col("media_game_id") == ev)
    wh.write("silver_media_meta", stored, 1)
    later = (stored.withColumn("venue_name", F.lit("changed venue"))
                   .withColumn("attendance", F.lit(12345))
                   .withColumn("headline", F.lit("changed headline")))
    nxt = incremental.upsert(wh.table("silver_media_meta").read(), later, "media_game_id",
                             incremental.MEDIA_UPDATES)
    row = nxt.collect()[0]
    orig = stored.collect()[0]
    assert row["venue_name"] == orig["venue_name"]
    assert row["attendance"] == 12345 and row["headline"] == "changed headline"


def test_replayed_run_rewrites_its_own_version(spark):
    """A run that failed before storing its marks is replayed with the same
    batch and version: it starts from the state before that version, not
    from its own partial output, and gives the same tables."""
    import os
    h = Hockey(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), checkpoint=True)
    wh = incremental.Warehouse(spark, run_dir(spark, "test-replay"))
    batch = h.detail.checkpoint()
    at = dt.datetime(2026, 1, 8)
    first = incremental.apply_detail_batch(wh, batch, h.teams, 1, at)
    cols = ["team_abbrev", "season", "games_played", "wins", "points", "goals_for", "goals_against"]
    before = _rows(wh.table("gold_team_seasons").read(), cols)
    assert incremental.apply_detail_batch(wh, batch, h.teams, 1, at) == first
    restarted = incremental.Warehouse(spark, wh.path)   # a new driver replays the same run
    assert incremental.apply_detail_batch(restarted, batch, h.teams, 1, at) == first
    assert _rows(restarted.table("gold_team_seasons").read(), cols) == before


def test_a_silver_refresh_starts_from_parsed_documents(spark, sf001):
    detail = Q._refresh_sources(Hockey(spark, sf001, checkpoint=True))["detail"]
    assert {"landing", "boxscore"} <= set(detail.columns) and "landing_json" not in detail.columns
