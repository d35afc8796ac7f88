"""Search over the gold tables: hashed text vectors plus column filters.

Search vectors encode a row's names and the topical words that apply to it
(the same thresholds as the prose), so a query such as "high-scoring
overtime thriller" lands near games with those properties. Queries come
from the search requests table; each request names its target table, its
own k and, for hybrid search, its own column filters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkflow.functions.text import season_label
from rinkflow.functions.vectors import embed, mean_vector
from rinkflow.operators.substring_index import join_containing, texts_containing
from rinkflow.operators.vector_search import empty_frame, grid_apply, unit_rows, vector_top_k
from rinkflow.plans.gold import period_type
from rinkflow.plans.narrative import game_topics, player_topics, team_topics


# ---- corpora -----------------------------------------------------------------

def game_corpus(gold_games: DataFrame) -> DataFrame:
    """Gold games with ``search_text`` and its ``vector``."""
    text = F.concat_ws(" ", "home_team_name", "away_team_name", game_topics())
    return embed(gold_games.withColumn("search_text", text), "search_text")


def player_corpus(player_seasons: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", "full_name", "position_code", player_topics())
    return embed(player_seasons.withColumn("search_text", text), "search_text")


def team_corpus(team_seasons: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("team_name", "team_abbrev"), team_topics())
    return embed(team_seasons.withColumn("search_text", text), "search_text")


def ask_vectors(asks: DataFrame) -> DataFrame:
    """Encode each request's query text (requests without text are left out)."""
    return embed(asks.filter(F.col("query_text").isNotNull()), "query_text")


def hash_embed_texts(asks: DataFrame) -> DataFrame:
    return ask_vectors(asks).select("ask_id", "vector")


# ---- filters -----------------------------------------------------------------

def _given(v) -> bool:
    if v is None:
        return False
    if isinstance(v, float) and np.isnan(v):
        return False
    return True


def _listed(v) -> list | None:
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    lst = list(v)
    return lst if lst else None


def game_row_filter(q: pd.Series, c: pd.DataFrame) -> np.ndarray:
    """Hybrid game filters of one request, ANDed; NULL filters are ignored."""
    m = np.ones(len(c), dtype=bool)
    teams = _listed(q["teams"])
    if teams is not None:
        m &= (c["home_team_name"].isin(teams) | c["away_team_name"].isin(teams)).to_numpy()
    tg = pd.to_numeric(c["total_goals"], errors="coerce")
    if _given(q["min_total_goals"]):
        m &= (tg >= q["min_total_goals"]).to_numpy()
    if _given(q["max_total_goals"]):
        m &= (tg <= q["max_total_goals"]).to_numpy()
    if _given(q["min_goal_diff"]):
        m &= (pd.to_numeric(c["margin"], errors="coerce") >= q["min_goal_diff"]).to_numpy()
    dates = pd.to_datetime(c["game_date"], errors="coerce")
    if _given(q["date_from"]):
        m &= (dates >= pd.Timestamp(q["date_from"])).to_numpy()
    if _given(q["date_to"]):
        m &= (dates <= pd.Timestamp(q["date_to"])).to_numpy()
    if _given(q["overtime_only"]) and bool(q["overtime_only"]):
        m &= c["overtime_flag"].map(lambda x: x is True or x == 1).to_numpy(dtype=bool)
    return m


def player_row_filter(q: pd.Series, c: pd.DataFrame) -> np.ndarray:
    m = np.ones(len(c), dtype=bool)
    positions = _listed(q["positions"])
    if positions is not None:
        m &= c["position_code"].isin(positions).to_numpy()
    pts = pd.to_numeric(c["points"], errors="coerce")
    if _given(q["min_points"]):
        m &= (pts >= q["min_points"]).to_numpy()
    if _given(q["max_points"]):
        m &= (pts <= q["max_points"]).to_numpy()
    if _given(q["min_games"]):
        m &= (pd.to_numeric(c["games_played"], errors="coerce") >= q["min_games"]).to_numpy()
    seasons = _listed(q["seasons"])
    if seasons is not None:
        m &= c["season"].isin([int(s) for s in seasons]).to_numpy()
    return m


GAME_FILTERS = ["teams", "min_total_goals", "max_total_goals", "min_goal_diff", "date_from", "date_to",
                "overtime_only"]
GAME_FILTER_COLUMNS = ["home_team_name", "away_team_name", "total_goals", "margin", "game_date", "overtime_flag"]
PLAYER_FILTERS = ["positions", "min_points", "max_points", "min_games", "seasons"]
PLAYER_FILTER_COLUMNS = ["position_code", "points", "games_played", "season"]


#: Per target of a request: the corpus, its key, and the filters of a stored index.
INDEXED = {"games": ("game_corpus", ["game_id"], (GAME_FILTERS, GAME_FILTER_COLUMNS, game_row_filter)),
           "players": ("player_corpus", ["player_id", "season"], (PLAYER_FILTERS, PLAYER_FILTER_COLUMNS, player_row_filter)),
           "teams": ("team_corpus", ["team_abbrev", "season"], ())}


def _target(asks: DataFrame, target: str) -> DataFrame:
    return asks.filter(F.col("target") == target)


# ---- searches ----------------------------------------------------------------

def semantic_search_games(asks: DataFrame, games_corpus: DataFrame) -> DataFrame:
    """Nearest games per game request, filters ignored."""
    q = ask_vectors(_target(asks, "games"))
    hits = vector_top_k(q, games_corpus, ["game_id"])
    return hits.select("ask_id", "rank", "game_id", F.round("distance", 4).alias("distance"))


def search_games(asks: DataFrame, games_corpus: DataFrame) -> DataFrame:
    """Hybrid game search: each request's filters first, then cosine rank."""
    q = ask_vectors(_target(asks, "games"))
    hits = vector_top_k(q, games_corpus, ["game_id"], query_cols=GAME_FILTERS,
                        corpus_cols=GAME_FILTER_COLUMNS, row_filter=game_row_filter)
    g = games_corpus.select("game_id", "game_date", "home_team_name", "away_team_name", "home_score",
                            "away_score", period_type(F.col("overtime_flag"), F.col("shootout_flag"))
                            .alias("period_type"))
    return hits.join(g, "game_id").select(
        "ask_id", "rank", "game_id", "game_date", "home_team_name", "away_team_name", "home_score",
        "away_score", "period_type", F.round("distance", 4).alias("distance"))


def search_players(asks: DataFrame, players_corpus: DataFrame) -> DataFrame:
    """Hybrid player-season search by position, points, games and seasons."""
    q = ask_vectors(_target(asks, "players"))
    hits = vector_top_k(q, players_corpus, ["player_id", "season"], query_cols=PLAYER_FILTERS,
                        corpus_cols=PLAYER_FILTER_COLUMNS, row_filter=player_row_filter)
    p = players_corpus.select("player_id", "season", "full_name", "position_code", "games_played", "goals",
                              "assists", "points", "plus_minus")
    return hits.join(p, ["player_id", "season"]).select(
        "ask_id", "rank", "player_id", "full_name", season_label(F.col("season")).alias("season_label"),
        "position_code", "games_played", "goals", "assists", "points", "plus_minus",
        F.round("distance", 4).alias("distance"))


def search_teams(asks: DataFrame, teams_corpus: DataFrame) -> DataFrame:
    """Nearest team-seasons per team request."""
    q = ask_vectors(_target(asks, "teams"))
    hits = vector_top_k(q, teams_corpus, ["team_abbrev", "season"])
    t = teams_corpus.select("team_abbrev", "season", "team_name", "wins", "losses", "ot_losses", "points",
                            "goals_for", "goals_against")
    return hits.join(t, ["team_abbrev", "season"]).select(
        "ask_id", "rank", "team_abbrev", "season", "team_name", "wins", "losses", "ot_losses", "points",
        "goals_for", "goals_against", F.round("distance", 4).alias("distance"))


def mean_vector_by_player(players_corpus: DataFrame) -> DataFrame:
    return mean_vector(players_corpus, ["player_id"], count_col="n_seasons").select("player_id", "n_seasons",
                                                                                    "vector")


def player_name_search(asks: DataFrame, players: DataFrame, seasons: DataFrame, index: DataFrame) -> DataFrame:
    """All players whose full name contains a request's player name, namesakes apart.

    ``seasons`` holds (player_id, season) of every line; ``index`` is that of the full names."""
    named = asks.where("player_name is not null").select("ask_id", "player_name")
    span = seasons.where("season is not null").groupBy("player_id").agg(
        F.count_distinct("season").cast("int").alias("seasons"), F.min("season").alias("first_season"), F.max("season").alias("last_season"))
    found = named.join(texts_containing(named, "player_name", index).withColumnRenamed("text", "full_name"), "player_name")
    return found.join(players.select("player_id", "full_name", "position"), "full_name").join(span, "player_id", "left").select(
        "ask_id", "player_id", "full_name", "position", F.coalesce("seasons", F.lit(0)).alias("seasons"), "first_season", "last_season")


def player_groups(players_corpus: DataFrame) -> DataFrame:
    """One row per player name and position with the mean of its seasons' unit vectors.

    The mean distance of the seasons to a probe is 1 minus the product of the
    probe and that mean, so a request meets each group once, however many
    seasons it has. Seasons without a vector are left out."""
    group = ["full_name", "position_code"]
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    # exploded, as the length would otherwise be worked out anew for every element
    rows = players_corpus.select("*", F.explode(F.array(length)).alias("length")).where("length > 0").select(
        F.struct(*group).alias("group"), "season", "points",
        F.transform("vector", lambda x: x.cast("double") / F.col("length")).alias("unit"))
    totals = rows.groupBy("group").agg(F.size(F.collect_set("season")).alias("seasons"),
                                       F.round(F.avg("points"), 1).alias("avg_points"))
    return mean_vector(rows, ["group"], "unit", "mean", dtype="float64").join(totals, "group").select(
        "group.*", "seasons", "avg_points", "mean")


def find_similar_players(asks: DataFrame, players_corpus: DataFrame) -> DataFrame:
    """Players most like a named one.

    The probe is the mean vector of every season whose name contains the
    requested text; those players are excluded, and the others are ranked by
    their seasons' mean distance. Of each block of players, at most ``top_k``
    go on to the final ranking of a request.
    """
    req = _target(asks, "similar").filter(F.col("player_name").isNotNull()).select(
        "ask_id", "player_name", "same_position_only", "top_k")
    m = join_containing(req.select("ask_id", "player_name"), "player_name",
                        players_corpus.select("full_name", "position_code", "vector"), "full_name")
    probe = mean_vector(m, ["ask_id"], out_col="vector").join(
        m.groupBy("ask_id").agg(F.max("position_code").alias("probe_position")), "ask_id")
    probes = req.join(probe, "ask_id")
    groups = player_groups(players_corpus)
    order = ["avg_distance", "full_name", "position_code"]
    schema = T.StructType([T.StructField("ask_id", T.LongType()), T.StructField("top_k", T.IntegerType()),
                           T.StructField("full_name", T.StringType()), T.StructField("position_code", T.StringType()),
                           T.StructField("seasons", T.IntegerType()), T.StructField("avg_points", T.DoubleType()),
                           T.StructField("avg_distance", T.DoubleType())])

    def cell(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or cpdf.empty:
            return empty_frame(schema)
        means = np.stack(cpdf["mean"].to_numpy())
        probes, usable = unit_rows(qpdf["vector"], means.shape[1])
        distances = np.floor((1.0 - probes @ means.T) * 1e4 + 0.5) / 1e4
        named, names = cpdf["full_name"].notna(), cpdf["full_name"].fillna("").astype(str)
        parts = []
        for i in np.flatnonzero(usable):
            ask = qpdf.iloc[i]
            keep = ~(named & names.str.contains(ask["player_name"], regex=False)).to_numpy(bool)
            if _given(ask["same_position_only"]) and bool(ask["same_position_only"]):
                keep &= (cpdf["position_code"] == ask["probe_position"]).to_numpy(bool)
            found, k = cpdf.loc[keep].assign(avg_distance=distances[i, keep]), int(ask["top_k"])
            if 0 < k < len(found):
                found = found[found["avg_distance"] <= np.partition(found["avg_distance"], k - 1)[k - 1]]
            parts.append(found.sort_values(order, na_position="first").head(max(k, 0)).assign(ask_id=ask["ask_id"], top_k=k))
        return pd.concat(parts, ignore_index=True)[schema.names] if parts else empty_frame(schema)

    best = grid_apply(probes, groups, "ask_id", ["full_name", "position_code"], cell, schema)
    if best is None:
        best = asks.sparkSession.createDataFrame([], schema)
    w = Window.partitionBy("ask_id").orderBy(*order)
    return best.withColumn("rank", F.row_number().over(w)).where("rank <= top_k").select(
        "ask_id", "rank", "full_name", "position_code", "seasons", "avg_points", "avg_distance")


# ---- relevance checks --------------------------------------------------------

# Probe queries of the relevance check: (name, corpus, text, measure, relevant-when, pass mark).
RELEVANCE_PROBES = [
    ("blowout", "games", "dominant one-sided blowout crushing victory", "margin", ">=", 4, 6),
    ("defensive", "games", "defensive battle goaltending duel low scoring tight", "total_goals", "<=", 3, 7),
    ("high_scoring", "games", "offensive shootout high scoring many goals back and forth", "total_goals", ">=", 7, 6),
    ("elite", "players", "elite superstar many points scoring leader offensive force", "points", ">=", 50, 6),
]


def precision_at_k(spark: SparkSession, games_corpus: DataFrame, players_corpus: DataFrame,
                   k: int = 10) -> DataFrame:
    """Share of each probe's top-k hits meeting its relevance rule, pass or
    fail, then an overall row (mean precision, passed when all pass).
    Probes against the same corpus are searched together."""
    probes = spark.createDataFrame(
        [(n, c, t, m, op, float(b), int(p), k) for n, c, t, m, op, b, p in RELEVANCE_PROBES],
        "probe string, corpus string, query_text string, measure string, op string, bound double, "
        "pass_mark int, top_k int")
    parts = []
    for corpus_name, corpus, keys, measures in (
            ("games", games_corpus, ["game_id"], ["margin", "total_goals"]),
            ("players", players_corpus, ["player_id", "season"], ["points"])):
        q = embed(probes.filter(F.col("corpus") == corpus_name), "query_text")
        hits = vector_top_k(q, corpus, keys, query_key="probe").join(corpus.select(*keys, *measures), keys)
        hits = hits.join(probes, "probe")
        value = F.coalesce(*[F.when(F.col("measure") == m, F.col(m).cast("double")) for m in measures])
        parts.append(hits.select("probe", "distance", "bound", "op", "pass_mark", value.alias("value")))
    hits = parts[0].unionByName(parts[1])
    rel = F.when(F.col("op") == ">=", F.col("value") >= F.col("bound")).otherwise(F.col("value") <= F.col("bound"))
    per = hits.groupBy("probe").agg(
        F.count_if(rel).cast("int").alias("relevant"),
        F.avg("value").alias("mean_measure"),
        F.avg(F.round("distance", 4)).alias("mean_distance"),
        F.first("pass_mark").alias("pass_mark"))
    per = per.select("probe", "relevant", (F.col("relevant") / F.lit(float(k))).alias("precision"),
                     "mean_measure", "mean_distance", (F.col("relevant") >= F.col("pass_mark")).alias("passed"))
    overall = per.agg(F.sum("relevant").cast("int").alias("relevant"), F.avg("precision").alias("precision"),
                      F.bool_and("passed").alias("passed")).select(
        F.lit("overall").alias("probe"), "relevant", "precision",
        F.lit(None).cast("double").alias("mean_measure"), F.lit(None).cast("double").alias("mean_distance"),
        "passed")
    return per.unionByName(overall)


def search_result_summary(game_hits: DataFrame, gold_games: DataFrame) -> DataFrame:
    """Per game request: hits, mean goals and margin, OT/SO count, mean distance."""
    j = game_hits.join(gold_games.select("game_id", "total_goals", "margin"), "game_id")
    return j.groupBy("ask_id").agg(
        F.count(F.lit(1)).cast("int").alias("hits"),
        F.avg(F.col("total_goals").cast("double")).alias("avg_total_goals"),
        F.avg(F.col("margin").cast("double")).alias("avg_margin"),
        F.count_if(F.col("period_type").isin("OT", "SO")).cast("int").alias("ot_so_count"),
        F.avg("distance").alias("avg_distance"))


def player_search_summary(player_hits: DataFrame) -> DataFrame:
    """Per player request: hits and the mean points, goals, assists and
    reported distance of the returned player-seasons."""
    return player_hits.groupBy("ask_id").agg(
        F.count(F.lit(1)).cast("int").alias("hits"),
        F.avg(F.col("points").cast("double")).alias("avg_points"),
        F.avg(F.col("goals").cast("double")).alias("avg_goals"),
        F.avg(F.col("assists").cast("double")).alias("avg_assists"),
        F.avg("distance").alias("avg_distance"))
