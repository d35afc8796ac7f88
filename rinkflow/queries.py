"""Named jobs over a folder of raw feed tables.

Each function takes a SparkSession and the folder holding the raw tables
(``{root}/{table}.parquet``) and returns a lazy DataFrame. They are the
entry points a scheduler or notebook calls; the logic lives in ``plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions.text import utc_time
from rinkflow.functions.vectors import HashingEncoder, embed
from rinkflow.operators.relational import row_counts, union_all
from rinkflow.operators.state import VersionedTable
from rinkflow.plans import (corrections, feeds, gold, incremental, logs, maintenance, narrative, player_details, quality,
                            search, serving, silver, standings)
from rinkflow.plans.model import Hockey
from rinkflow.plans.refresh import GOLD_KEYS, SILVER_KEYS, Refresh
from rinkflow.session import run_dir
from rinkflow.sources import landing
from rinkflow.sources.bronze import Bronze
from rinkflow.sources.files import DocumentFiles
from rinkflow.streaming import ingest as streaming_ingest
from rinkflow.streaming.overdue import OverdueWatch


def _h(spark: SparkSession, root: str) -> Hockey:
    return Hockey(spark, root, checkpoint=True)


# ---- landing -----------------------------------------------------------------

def land_game_details(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).detail


def land_scoreboards(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).scoreboards


def land_media_scoreboards(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).media


def land_global_feed(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).global_feed


BRONZE_RUNS = [(None, dt.datetime(2025, 1, 1)), (dt.datetime(2025, 1, 1), dt.datetime(2025, 12, 1)),
               (dt.datetime(2025, 12, 1), None)]


def _loads(h: Hockey, tables) -> list[dict[str, DataFrame]]:
    """What each run gets of the raw tables, by time of fetch."""
    at = F.col("fetched_at")
    return [{name: h.raw(name).where((F.lit(start is None) | (at >= utc_time(start))) & (F.lit(end is None) | (at < utc_time(end))))
             for name in tables} for start, end in BRONZE_RUNS]


def bronze_load_runs(spark: SparkSession, root: str) -> DataFrame:
    """Load all raw feeds into lasting bronze tables in three runs by time of
    fetch, and return the run log."""
    h = _h(spark, root)
    tables = Bronze(spark, run_dir(spark, "bronze"))
    for run, raw in enumerate(_loads(h, PAYLOAD_TABLES), 1):
        tables.load(run, raw)
    return tables.runs().drop("folder")


# ---- planning ------------------------------------------------------------------

BACKFILL_RANGES = [(dt.date(2021, 10, 1), dt.date(2022, 6, 30)), (dt.date(2025, 12, 20), dt.date(2026, 2, 1))]
BACKFILL_AS_OF = dt.date(2026, 1, 8)


def plan_backfill(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return feeds.plan_backfill(spark, BACKFILL_RANGES, BACKFILL_AS_OF, h.raw("scoreboard_pages"))


def season_dates(spark: SparkSession, root: str) -> DataFrame:
    return feeds.season_dates(_h(spark, root).raw("scoreboard_pages"))


def pending_games(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return feeds.pending_games(h.raw("scoreboard_pages"), h.detail)


def docs_for_season(spark: SparkSession, root: str, season: int = 20242025) -> DataFrame:
    return feeds.docs_for_season(_h(spark, root).raw("scoreboard_pages"), season)


def scoreboard_games(spark: SparkSession, root: str) -> DataFrame:
    return feeds.scoreboard_games(_h(spark, root).scoreboards)


# ---- silver ------------------------------------------------------------------

def silver_games(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).games


def silver_players(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).players


def silver_goals(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).goals.select(*silver.GOAL_COLUMNS)


def raw_goals(spark: SparkSession, root: str) -> DataFrame:
    return silver.raw_goals(_h(spark, root).parsed)


def silver_penalties(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).penalties


def silver_three_stars(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).stars


def silver_skater_stats(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).skaters


def silver_goalie_stats(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).goalies


def silver_media_meta(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).media_meta


def silver_global_games(spark: SparkSession, root: str) -> DataFrame:
    return feeds.silver_global_games(_h(spark, root).raw("global_feed_pages"))


def raw_three_stars_by_season(spark: SparkSession, root: str, season: int = 20232024) -> DataFrame:
    return silver.raw_three_stars(_h(spark, root).detail, season)


def raw_media_games(spark: SparkSession, root: str) -> DataFrame:
    return feeds.raw_media_games(_h(spark, root).media)


def raw_global_games(spark: SparkSession, root: str) -> DataFrame:
    return feeds.raw_global_games(_h(spark, root).global_feed)


def game_results(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return gold.game_results(h.games, h.teams, h.media_meta)


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return gold.player_game_log(h.skaters, h.games, h.players)


def three_stars_report(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return gold.three_stars_report(h.stars, h.games)


def link_media_events(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return feeds.link_media_events(feeds.media_events(h.media), h.games)


# ---- gold --------------------------------------------------------------------

def gold_games(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).gold_games


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).player_seasons


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).team_seasons


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """League tables of every season with ranks by conference and division."""
    h = _h(spark, root)
    return standings.season_standings(h.games, h.goals, h.teams)


def player_season_details(spark: SparkSession, root: str) -> DataFrame:
    """Add ice time, decisive goals and goalkeeping to the stored gold player-seasons, and return what was added."""
    h = _h(spark, root)
    table = VersionedTable(spark, f"{run_dir(spark, 'gold')}/gold_player_seasons")
    table.write(h.player_seasons)
    details = player_details.player_season_details(
        table.read(), gold.goalie_season_stats(h.goalies, h.games), h.skaters, h.goalies, h.goals, h.games)
    table.write(player_details.completed(table.read(), details))
    return table.read().select(*details.columns)


def penalty_summary(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return gold.penalty_summary(h.penalties, h.games)


def penalty_kind_totals(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return gold.penalty_kind_totals(h.penalties, h.games)


def goalie_season_stats(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return gold.goalie_season_stats(h.goalies, h.games)


def goalie_narratives(spark: SparkSession, root: str) -> DataFrame:
    """Write goalie-seasons with prose and search vector to a fresh folder and return both."""
    h = _h(spark, root)
    seasons = gold.goalie_season_stats(h.goalies, h.games)
    out = run_dir(spark, "goalie-seasons")
    embed(seasons.join(narrative.goalie_narratives(seasons, h.players), ["player_id", "season"]),
          "narrative_text").write.parquet(out)
    return spark.read.parquet(out).select("player_id", "season", "narrative_text", "vector")


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    """Write one searchable career row per player to a fresh folder and return the table."""
    h = _h(spark, root)
    careers = gold.player_careers(h.player_seasons, gold.goalie_season_stats(h.goalies, h.games), h.players)
    out = run_dir(spark, "player-careers")
    embed(narrative.with_career_text(careers), "narrative_text").write.parquet(out)
    return spark.read.parquet(out).select(
        "player_id", "full_name", "primary_position", "first_season", "last_season", "seasons_played", "total_games",
        *[f"career_{c}" for c in ("goals", "assists", "points", "pim", "saves", "sa", "ga", "save_pct")],
        "narrative_text", "vector")


def period_scoring(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).period_scoring


def game_flow(spark: SparkSession, root: str) -> DataFrame:
    return _h(spark, root).game_flow


def home_game_counts(spark: SparkSession, root: str) -> DataFrame:
    return feeds.home_game_counts(_h(spark, root).scoreboards)


def feed_volume(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_volume(_h(spark, root).raw("global_feed_pages"))


def stage_codes(spark: SparkSession, root: str) -> DataFrame:
    return feeds.stage_codes(_h(spark, root).raw("global_feed_pages"))


# ---- narratives --------------------------------------------------------------

def game_summary_text(spark: SparkSession, root: str) -> DataFrame:
    return narrative.game_summary_text(_h(spark, root).gold_games)


def game_narratives(spark: SparkSession, root: str) -> DataFrame:
    return narrative.game_narratives(_h(spark, root).gold_games)


def player_narratives(spark: SparkSession, root: str) -> DataFrame:
    return narrative.player_narratives(_h(spark, root).player_seasons)


def team_narratives(spark: SparkSession, root: str) -> DataFrame:
    return narrative.team_narratives(_h(spark, root).team_seasons)


def rich_game_narratives(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return narrative.rich_game_narratives(h.gold_games, h.game_flow, h.games)


def rich_player_narratives(spark: SparkSession, root: str) -> DataFrame:
    return narrative.rich_player_narratives(_h(spark, root).player_seasons)


# ---- search ------------------------------------------------------------------

def hash_embed_texts(spark: SparkSession, root: str) -> DataFrame:
    return search.hash_embed_texts(_h(spark, root).raw("search_asks"))


def semantic_search_games(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return search.semantic_search_games(h.raw("search_asks"), h.game_corpus)


def search_games(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return search.search_games(h.raw("search_asks"), h.game_corpus)


def search_players(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return search.search_players(h.raw("search_asks"), h.player_corpus)


def search_teams(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return search.search_teams(h.raw("search_asks"), h.team_corpus)


def mean_vector_by_player(spark: SparkSession, root: str) -> DataFrame:
    return search.mean_vector_by_player(search.player_corpus(_h(spark, root).player_seasons))


def find_similar_players(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return search.find_similar_players(h.raw("search_asks"), h.player_corpus)


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return search.precision_at_k(spark, h.game_corpus, h.player_corpus)


def search_result_summary(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    hits = search.search_games(h.raw("search_asks"), h.game_corpus)
    return search.search_result_summary(hits, h.gold_games)


# ---- run logs and watermarks -------------------------------------------------

def load_status(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2026, 1, 8, 6, 0, 0),
                minutes: int = 10080) -> DataFrame:
    return logs.load_status(_h(spark, root).raw("load_log"), as_of, minutes)


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    return logs.ingestion_summary(_h(spark, root).raw("load_log"))


def classify_load_units(spark: SparkSession, root: str) -> DataFrame:
    return logs.classify_load_units(_h(spark, root).raw("scoreboard_pages"))


WATERMARKS_BEFORE = {"detail": dt.datetime(2025, 12, 1), "scoreboard": None, "global": dt.datetime(2026, 1, 1)}


def advance_watermarks(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    batches = {"detail": h.detail, "scoreboard": h.scoreboards, "media": h.media, "global": h.global_feed}
    return logs.advance_watermarks(batches, WATERMARKS_BEFORE)


# ---- quality -----------------------------------------------------------------

def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return quality.check_constraints(h.detail, h.teams)


def _all_children(h: Hockey) -> dict[str, DataFrame]:
    """Child rows flattened from every landed document, known game or not."""
    p = h.parsed
    return {"goals": silver.silver_goals(p, None), "penalties": silver.silver_penalties(p, None),
            "stars": silver.silver_three_stars(p, None), "skaters": silver.silver_skater_stats(p, None),
            "goalies": silver.silver_goalie_stats(p, None)}


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return quality.child_orphans(_all_children(h), h.game_ids)


def reconcile_children(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return quality.reconcile_children(h.games, h.goals, h.stars, h.goalies)


def spot_check_sample(spark: SparkSession, root: str, n: int = 25, seed: str = "7") -> DataFrame:
    h = _h(spark, root)
    children = {"goals": h.goals, "penalties": h.penalties, "stars": h.stars, "skaters": h.skaters,
                "goalies": h.goalies}
    return quality.spot_check_sample(h.games, children, n, seed)


TABLE_COUNT_BASELINE = dt.datetime(2025, 1, 1)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    now = _h(spark, root)
    cut = F.col("fetched_at") < utc_time(TABLE_COUNT_BASELINE)
    then = Hockey(spark, root, checkpoint=True, raw_where={"landing_docs": cut, "boxscore_docs": cut})
    cur = row_counts(now.silver_tables(), count_col="rows")
    base = row_counts(then.silver_tables(), count_col="baseline_rows")
    return cur.join(base, "table_name").select("table_name", "baseline_rows", "rows",
                                               (F.col("rows") - F.col("baseline_rows")).alias("change"))


def json_path_inventory(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    docs = h.raw("landing_docs").select(F.lit("landing").alias("source"), F.col("fetch_id").alias("doc_id"),
                                        "payload").unionByName(
        h.raw("boxscore_docs").select(F.lit("boxscore").alias("source"), F.col("fetch_id").alias("doc_id"),
                                      "payload"))
    return quality.json_path_inventory(docs)


def profile_json_values(spark: SparkSession, root: str) -> DataFrame:
    """Number of values, of different values and a sample per JSON path of all
    raw feeds, from the stored profiles of three loads."""
    out = run_dir(spark, "value-profiles")
    for load, raw in enumerate(_loads(_h(spark, root), PAYLOAD_TABLES), 1):
        quality.value_profile(union_all(
            df.select(F.lit(name).alias("source"), F.col(PAYLOAD_TABLES[name]).alias("doc_id"), "payload")
            for name, df in raw.items())).write.parquet(f"{out}/load={load}")
    return quality.merged_profiles(spark.read.parquet(out))


def classify_fields(spark: SparkSession, root: str) -> DataFrame:
    return quality.classify_fields(feeds.global_elements(_h(spark, root).raw("global_feed_pages")))


def normalize_feed_aliases(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return quality.normalize_feed_aliases(h.raw("scoreboard_pages"), "scoreboard_pages").unionByName(
        quality.normalize_feed_aliases(h.raw("media_pages"), "media_pages")).unionByName(
        quality.normalize_feed_aliases(h.raw("global_feed_pages"), "global_feed_pages"))


# ---- maintenance -------------------------------------------------------------

def games_upsert_replay(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.replay_game_upserts(maintenance.summary_fetch_games(_h(spark, root).raw("landing_docs")))


def _stored_games(h: Hockey) -> incremental.Warehouse:
    """The landed detail and all tables with rows of single games, stored in a fresh folder."""
    wh = incremental.Warehouse(h.spark, run_dir(h.spark, "warehouse"))
    tables = h.silver_tables()
    for name in maintenance.GAME_TABLES:
        wh.table(name).write(tables[name].select(*silver.GOAL_COLUMNS) if name == "silver_goals" else tables[name])
    return wh


def replay_game_cascade(spark: SparkSession, root: str, n_games: int = 3) -> DataFrame:
    """Rewrite the stored game tables without the games of the lowest ids, so
    that they can be loaded again, and report what is left."""
    wh = _stored_games(_h(spark, root))
    return maintenance.remove_games(wh, wh.table("silver_games").read().select("game_id").orderBy("game_id").limit(n_games))


def reload_season(spark: SparkSession, root: str, season: int = 20232024) -> DataFrame:
    """Load one season's games again from their latest documents, so that
    corrections and games landed while live come through."""
    h = _h(spark, root)
    wh = _stored_games(h)
    wh.table("detail").write(h.detail)
    games = wh.table("detail").read().where(F.col("season") == season).select("game_id")
    return maintenance.reload_games(wh, games, h.raw("landing_docs"), h.raw("boxscore_docs"))


def missed_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Fields and rows in which landed games differ from their latest documents, as a worklist for reloading."""
    h = _h(spark, root)
    return corrections.missed_corrections(h.raw("landing_docs"), h.raw("boxscore_docs"))


MARK_PROCESSED_AT = dt.datetime(2026, 1, 8, 12, 0, 0)
MARK_PROCESSED_UPTO = dt.datetime(2025, 6, 30, 0, 0, 0)


def mark_bronze_processed(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.mark_processed(_h(spark, root).detail, MARK_PROCESSED_AT, MARK_PROCESSED_UPTO)


def stage_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stage documents into a fresh folder under the shared folder and read
    the staging area back."""
    h = _h(spark, root)
    area = run_dir(spark, "staged-documents")
    landing.write_staged(landing.stage_documents(h.raw("landing_docs"), h.raw("boxscore_docs")), area)
    return spark.read.parquet(area).select("kind", "game_id", "document")


def staging_files(spark: SparkSession, root: str) -> DataFrame:
    """Store every document as a file of its own in three runs, and read the files back."""
    area = DocumentFiles(spark, run_dir(spark, "document-files"))
    for raw in _loads(_h(spark, root), ("landing_docs", "boxscore_docs", "scoreboard_pages")):
        area.add(landing.named_documents(raw["landing_docs"], raw["boxscore_docs"], raw["scoreboard_pages"]))
    return area.read()


def load_from_staging(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild landed detail from the staging area, for every finished
    regular-season game on a landed scoreboard, in a fresh folder."""
    h = _h(spark, root)
    area, out = run_dir(spark, "staged-documents"), run_dir(spark, "detail-from-staging")
    landing.write_staged(landing.stage_documents(h.raw("landing_docs"), h.raw("boxscore_docs")), area)
    finished = feeds.scoreboard_games(h.scoreboards).where("game_type = 2 and game_state in ('OFF', 'FINAL', 'F')")
    landing.land_staged(spark.read.parquet(area), finished.select("game_id").distinct()).write.parquet(out)
    return spark.read.parquet(out)


def rejected_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Store every rejected fetch with its payload in a fresh quarantine folder
    and list what to fetch again."""
    h = _h(spark, root)
    page = ["game_date", "page_no"]
    tables = [("landing_docs", "landing", ["game_id"], None), ("boxscore_docs", "boxscore", ["game_id"], None),
              ("scoreboard_pages", "scoreboard", page, "$.games"), ("media_pages", "media", page, "$.events"),
              ("global_feed_pages", "global", [*page, "api_offset"], None)]
    out = run_dir(spark, "quarantine")
    union_all([landing.rejected_fetches(
        h.raw(t), source, PAYLOAD_TABLES[t], keys,
        landing.detail_rejection(None, "v") if keys == ["game_id"] else landing.page_rejection(items, "v"))
        for t, source, keys, items in tables]).write.partitionBy("source").parquet(out)
    return spark.read.parquet(out).select("source", "row_id", "reason", "recovered")


PAYLOAD_TABLES = {"landing_docs": "fetch_id", "boxscore_docs": "fetch_id", "scoreboard_pages": "page_id",
                  "media_pages": "page_id", "global_feed_pages": "page_id"}


def parse_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Parse every payload to Variant, write parsed rows and rejects to a
    fresh folder, and report per row whether it parsed."""
    h = _h(spark, root)
    parsed, rejects = landing.parse_payloads({t: h.raw(t) for t in PAYLOAD_TABLES}, PAYLOAD_TABLES)
    out = run_dir(spark, "parsed-payloads")
    parsed.write.partitionBy("source").parquet(f"{out}/parsed")
    rejects.write.partitionBy("source").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/parsed").select("source", "row_id", "parsed", "is_null")


# ---- serving tables and vector index ------------------------------------------

def _serving(h: Hockey) -> dict[str, DataFrame]:
    return {"game": serving.serving_table(h.gold_games, "game"),
            "player": serving.serving_table(h.player_seasons, "player"),
            "team": serving.serving_table(h.team_seasons, "team")}


def embed_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    return serving.entity_vectors(_serving(_h(spark, root)))


def _served(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Today's gold rows with what serving tables stored at an earlier date hold for them."""
    cut = F.col("fetched_at") < utc_time(TABLE_COUNT_BASELINE)
    then = Hockey(spark, root, checkpoint=True, raw_where={"landing_docs": cut, "boxscore_docs": cut})
    out = run_dir(spark, "serving")
    for entity, df in _serving(then).items():
        df.write.parquet(f"{out}/gold_{entity}")
    now = _h(spark, root)
    gold_now = {"game": now.gold_games, "player": now.player_seasons, "team": now.team_seasons}
    return {e: serving.as_stored(df, spark.read.parquet(f"{out}/gold_{e}"), e) for e, df in gold_now.items()}


def narratives_needing_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What to write or encode anew in the serving tables since they were stored, and why."""
    return union_all(serving.needing_refresh(df, entity, HashingEncoder().name) for entity, df in _served(spark, root).items())


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How far the stored serving tables cover today's gold rows with prose and vectors."""
    return quality.enrichment_coverage({f"gold_{k}": v for k, v in _served(spark, root).items()})


def build_search_tables(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate, write prose, encode and write the three serving tables as
    new versions under the shared folder; report what was written."""
    h = _h(spark, root)
    out = run_dir(spark, "serving")
    counts = []
    for entity, df in _serving(h).items():
        table = VersionedTable(spark, f"{out}/gold_{entity}")
        version = table.write(df)
        counts.append(table.read().agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_if(F.col("narrative_vector").isNotNull()).alias("rows_with_vectors"))
                      .select(F.lit(f"gold_{entity}").alias("table_name"), F.lit(version).alias("version"),
                              "rows", "rows_with_vectors"))
    return union_all(counts)


N_LISTS = 16
N_PROBE = 8


INDEX_BUILT = dt.datetime(2025, 12, 1)


# ---- incremental and streaming -------------------------------------------------

REFRESH_SPLIT = dt.datetime(2025, 1, 1)


def _refresh_sources(h: Hockey) -> dict[str, DataFrame]:
    """Arrivals for incremental runs: landed detail with parsed documents, landed
    media pages and the raw global-feed pages (arrival = fetch time)."""
    return {"detail": h.parsed, "media": h.media,
            "global": h.raw("global_feed_pages").withColumn("loaded_at", F.col("fetched_at"))}


def refresh_silver(spark: SparkSession, root: str) -> DataFrame:
    """Two incremental runs over the landed detail, media pages and global
    feed (arrivals before a split date, then the rest) into a fresh
    warehouse; per run, rows taken per source and rows per table after it."""
    h = _h(spark, root)
    wh = incremental.Warehouse(spark, run_dir(spark, "warehouse"))
    sources = _refresh_sources(h)
    rows = []
    for run, upto in ((1, REFRESH_SPLIT), (2, None)):
        counts = incremental.refresh_run(wh, sources, h.teams, upto, upto or dt.datetime(2026, 1, 8))
        rows += [(run, t, int(n)) for t, n in counts.items()]
    return spark.createDataFrame(rows, "run int, table_name string, rows bigint")


#: When the runs take place; each gets what was fetched before.
REFRESH_RUNS = [dt.datetime(2025, 1, 1), dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 9)]
REFRESHED = ("landing_docs", "boxscore_docs", "media_pages", "global_feed_pages")


def _refreshed(spark: SparkSession, root: str, fails_at: tuple[int, str] | None = None) -> Refresh:
    """Bronze, silver and gold in a fresh folder after three runs, one of which may break off at a table."""
    h = _h(spark, root)

    def stop(run: int, table: str) -> None:
        if (run, table) == fails_at:
            raise InterruptedError(f"run {run} was stopped at {table}")

    tables = Refresh(spark, run_dir(spark, "refresh"), h.teams, stop)
    fetched, last = F.col("fetched_at"), len(REFRESH_RUNS) - 1
    for i, at in enumerate(REFRESH_RUNS):
        arrived = (F.lit(i == 0) | (fetched >= utc_time(REFRESH_RUNS[i - 1]))) & (F.lit(i == last) | (fetched < utc_time(at)))
        try:
            tables.run(i + 1, {name: h.raw(name).where(arrived) for name in REFRESHED}, at)
        except InterruptedError:  # the next run takes over
            pass
    return tables


def refresh_runs_report(spark: SparkSession, root: str) -> DataFrame:
    """What each of three incremental runs changed in every silver and gold table."""
    return _refreshed(spark, root).log().select(
        "run", "table_name", "rows_before", F.col("rows_inserted").alias("inserted"), F.col("rows_updated").alias("updated"), "rows_after")


def recover_failed_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Drill: the second of three runs breaks off midway and the third makes up for it; the log of all tables tried."""
    return _refreshed(spark, root, fails_at=(2, "silver_skater_stats")).log().select(
        "run", "table_name", "status", "rows_inserted", "rows_updated", "message")


def silver_row_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate id, first load and last change of every silver row after three runs."""
    return _refreshed(spark, root).changed_rows(list(SILVER_KEYS))


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Games, player-seasons and team-seasons that the last of three runs inserted or changed in gold."""
    return _refreshed(spark, root).changed_rows(list(GOLD_KEYS), since=REFRESH_RUNS[-1])


def _detail_stream(spark: SparkSession, root: str) -> streaming_ingest.DetailIngest:
    job = streaming_ingest.DetailIngest(spark, run_dir(spark, "detail-stream"), _h(spark, root).teams)
    job.run(root)
    return job


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    return _detail_stream(spark, root).bronze().select("game_id", "game_state", "home_score", "away_score",
                                                        "loaded_at")


def stream_team_standings(spark: SparkSession, root: str) -> DataFrame:
    t = _detail_stream(spark, root).warehouse.table("gold_team_seasons").read()
    return t.select("team_abbrev", "season", "games_played", "wins", "losses", "ot_losses", "points",
                    "goals_for", "goals_against")


def stream_player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    p = _detail_stream(spark, root).warehouse.table("gold_player_seasons").read()
    return p.select("player_id", "season", "games_played", "goals", "assists", "points", "shots")


def stream_game_index(spark: SparkSession, root: str) -> DataFrame:
    """Finished games with prose and search vector, described as their documents stream in."""
    job = streaming_ingest.GameIndexIngest(spark, run_dir(spark, "game-index-stream"), _h(spark, root).teams)
    job.run(root)
    return job.index()


def stream_overdue_documents(spark: SparkSession, root: str) -> DataFrame:
    """Games whose second document came more than a day after the first, or not at all."""
    watch = OverdueWatch(spark, run_dir(spark, "overdue-stream"))
    watch.run(root)
    return watch.overdue()


def stream_global_games(spark: SparkSession, root: str) -> DataFrame:
    job = streaming_ingest.GlobalFeedIngest(spark, run_dir(spark, "global-stream"))
    job.run(root)
    return job.current().select("event_id", "home_name", "away_name", "home_score", "away_score", "winner",
                                "event_stage", "game_date")


def player_search_summary(spark: SparkSession, root: str) -> DataFrame:
    h = _h(spark, root)
    return search.player_search_summary(search.search_players(h.raw("search_asks"), h.player_corpus))
