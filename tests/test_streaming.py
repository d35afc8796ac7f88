"""Streaming jobs read arrivals file by file; after all input, and across
a stop and restart, their tables equal the batch jobs on the whole tables."""

import os
import tempfile

import pyarrow.parquet as pq

from rinkflow import queries as Q
from rinkflow.functions.vectors import embed
from rinkflow.session import run_dir
from rinkflow.streaming.ingest import DetailIngest, GameIndexIngest, GlobalFeedIngest


def _split(src_root, dst_root, name, parts):
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet")).sort_by("fetched_at")
    n = t.num_rows
    files = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(dst_root, f"{name}-{i:03d}.parquet")
        files.append((path, chunk))
    return files


def test_detail_stream_equals_batch_across_restart(spark, sf001):
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    files = _split(sf001, arrivals, "landing_docs", 3) + _split(sf001, arrivals, "boxscore_docs", 3)
    teams = spark.read.parquet(os.path.join(sf001, "team_ref.parquet"))
    job = DetailIngest(spark, run_dir(spark, "test-detail-stream"), teams)
    first = [f for f in files if f[0].endswith(("-000.parquet", "-001.parquet"))]
    rest = [f for f in files if f not in first]
    for path, chunk in first:
        pq.write_table(chunk, path)
    job.run(arrivals, max_files_per_trigger=1)
    for path, chunk in rest:   # more documents arrive; the query is restarted from its checkpoint
        pq.write_table(chunk, path)
    job.run(arrivals, max_files_per_trigger=1)

    def rows(df, cols):
        return sorted(tuple(r) for r in df.select(*cols).collect())
    cols = ["game_id", "game_state", "home_score", "away_score", "loaded_at"]
    assert rows(job.bronze(), cols) == rows(Q.land_game_details(spark, sf001), cols)
    tcols = ["team_abbrev", "season", "games_played", "wins", "losses", "ot_losses", "points", "goals_for",
             "goals_against"]
    assert rows(job.warehouse.table("gold_team_seasons").read(), tcols) == \
        rows(Q.team_season_summary(spark, sf001), tcols)
    pcols = ["player_id", "season", "games_played", "goals", "assists", "points", "shots"]
    assert rows(job.warehouse.table("gold_player_seasons").read(), pcols) == \
        rows(Q.player_season_stats(spark, sf001), pcols)


def test_global_stream_latest_wins(spark, sf001):
    arrivals = tempfile.mkdtemp(prefix="global-arrivals-")
    t = pq.read_table(os.path.join(sf001, "global_feed_pages.parquet")).sort_by("fetched_at")
    n = t.num_rows
    # later fetches land first, so processing order differs from fetch order
    pq.write_table(t.slice(n // 2), os.path.join(arrivals, "global_feed_pages-000.parquet"))
    job = GlobalFeedIngest(spark, run_dir(spark, "test-global-stream"))
    job.run(arrivals, max_files_per_trigger=1)
    pq.write_table(t.slice(0, n // 2), os.path.join(arrivals, "global_feed_pages-001.parquet"))
    job.run(arrivals, max_files_per_trigger=1)
    cols = ["event_id", "home_name", "away_name", "home_score", "away_score", "winner", "event_stage", "game_date"]
    got = sorted(tuple(r) for r in job.current().select(*cols).collect())
    exp = sorted(tuple(r) for r in Q.silver_global_games(spark, sf001).select(*cols).collect())
    assert got == exp


def test_game_index_is_the_same_for_any_split(spark, sf001):
    arrivals = tempfile.mkdtemp(prefix="index-arrivals-")
    files = _split(sf001, arrivals, "landing_docs", 2) + _split(sf001, arrivals, "boxscore_docs", 2)
    teams = spark.read.parquet(os.path.join(sf001, "team_ref.parquet"))
    job = GameIndexIngest(spark, run_dir(spark, "test-game-index"), teams)
    assert job.index().count() == 0
    for part in (files[:2] + files[3:], files[2:3]):   # the first boxscores come last, after a restart
        for path, chunk in part:
            pq.write_table(chunk, path)
        job = GameIndexIngest(spark, job.root, teams)
        job.run(arrivals, max_files_per_trigger=1)
    found = job.index()
    whole = Q.stream_game_index(spark, sf001)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))
    told = Q.game_narratives(spark, sf001).select("game_id", "narrative_text")
    assert sorted(map(tuple, told.collect())) == sorted(map(tuple, found.select("game_id", "narrative_text").collect()))
    again = embed(found.drop("vector"), "narrative_text")
    assert again.select("game_id", "vector").exceptAll(found.select("game_id", "vector")).isEmpty()


def _in_folders(root):
    """The same tables, each stored as a folder of files."""
    out = tempfile.mkdtemp(prefix="folders-")
    for name in ("landing_docs", "boxscore_docs", "global_feed_pages", "team_ref"):
        os.mkdir(os.path.join(out, f"{name}.parquet"))
        os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(out, f"{name}.parquet", "part-0.parquet"))
    return out


def test_details_stream_from_folders(spark, sf001):
    found = {tuple(r) for r in Q.ingest_stream(spark, _in_folders(sf001)).collect()}
    assert found and found == {tuple(r) for r in Q.ingest_stream(spark, sf001).collect()}


def test_player_totals_stream_from_folders(spark, sf001):
    found = Q.stream_player_season_stats(spark, _in_folders(sf001))
    expected = Q.player_season_stats(spark, sf001).select(found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []


def test_global_games_stream_from_folders(spark, sf001):
    found = Q.stream_global_games(spark, _in_folders(sf001))
    expected = Q.silver_global_games(spark, sf001).select(found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []


def test_team_standings_stream_from_folders(spark, sf001):
    found = Q.stream_team_standings(spark, _in_folders(sf001))
    expected = Q.team_season_summary(spark, sf001).select(found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []
