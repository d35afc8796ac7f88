"""What player-seasons lack in skating totals: ice time, decisive goals and goalkeeping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.plans.fingerprints import KEYS, clock_seconds

SHOOTOUT, OVERTIME = 5, 4


def _ratio(total: Column, by: Column) -> Column:
    """A quotient rounded half up to 2 places; NULL where the divisor is 0 or NULL."""
    whole = lambda c: c.cast("decimal(20,0)")
    return F.round(whole(total) / F.nullif(whole(by), F.lit(0).cast("decimal(20,0)")), 2).cast("double")


def scorer_goals(goals: DataFrame, games: DataFrame) -> DataFrame:
    """Short-handed, overtime and game-winning goals per scorer and season, without shootouts.

    The winning goal takes its side one past the loser's final score."""
    final = games.select("game_id", "season", "home_team", "away_team", F.col("home_score").alias("home_final"),
                         F.col("away_score").alias("away_final"))
    scored = goals.where(~F.col("period").eqNullSafe(SHOOTOUT)).join(final, "game_id")

    def wins(own: str, other: str) -> Column:
        return ((F.col("team_abbrev") == F.col(f"{own}_team")) & (F.col(f"{own}_final") > F.col(f"{other}_final"))
                & (F.col(f"{own}_score") == F.col(f"{other}_final") + 1))

    return scored.groupBy(F.col("scorer_id").alias("player_id"), "season").agg(
        F.count_if(F.col("strength") == "sh").alias("sh_goals"), F.count_if(F.col("period") == OVERTIME).alias("ot_goals"),
        F.count_if(wins("home", "away") | wins("away", "home")).alias("gw_goals"))


def shutouts(goalies: DataFrame, games: DataFrame) -> DataFrame:
    """Games per goalie and season without a goal against, alone in goal for the side."""
    played = goalies.where(clock_seconds(F.col("toi")) > 0).groupBy("game_id", "home_away").agg(
        F.count(F.lit(1)).alias("goalies"), F.max("player_id").alias("player_id"), F.max("goals_against").alias("against"))
    return played.where("goalies = 1 and against = 0").join(games.select("game_id", "season"), "game_id").groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("shutouts"))


def player_season_details(skater_seasons: DataFrame, goalie_seasons: DataFrame, skaters: DataFrame, goalies: DataFrame,
                          goals: DataFrame, games: DataFrame) -> DataFrame:
    """One row per player and season on the ice or in goal; games without a season make one of their own.

    Each source is summed by itself. The sums are then stacked and grouped, as
    grouping keeps NULL seasons together where joins would lose them."""
    season = games.select("game_id", "season")
    seconds = F.sum(clock_seconds(F.col("toi")))
    parts = [
        skater_seasons.select(*KEYS, F.col("games_played").alias("games_as_skater"), F.lit(True).alias("listed")),
        goalie_seasons.select(*KEYS, F.col("games").alias("games_as_goalie"), F.lit(True).alias("listed"), "goals_against"),
        skaters.join(season, "game_id").groupBy(*KEYS).agg(seconds.alias("skater_seconds")),
        goalies.join(season, "game_id").groupBy(*KEYS).agg(seconds.alias("goalie_seconds")),
        scorer_goals(goals, games), shutouts(goalies, games)]
    counts = ("games_as_skater", "games_as_goalie", "skater_seconds", "goalie_seconds", "sh_goals", "gw_goals", "ot_goals",
              "shutouts")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    rows = stacked.groupBy(*KEYS).agg(F.max("listed").alias("listed"), F.sum("goals_against").alias("goals_against"), *[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]).where("listed")
    ice = F.col("skater_seconds") + F.col("goalie_seconds")
    whole = lambda c: F.col(c).cast("int").alias(c)
    return rows.select(
        *KEYS, whole("games_as_skater"), whole("games_as_goalie"), ice.alias("toi_seconds"),
        _ratio(ice, F.col("games_as_skater") + F.col("games_as_goalie")).alias("avg_toi_per_game"),
        whole("sh_goals"), whole("gw_goals"), whole("ot_goals"),
        _ratio(3600 * F.col("goals_against"), F.col("goalie_seconds")).alias("goals_against_avg"), whole("shutouts"))


def completed(player_seasons: DataFrame, details: DataFrame) -> DataFrame:
    """Gold player-seasons with their details; goalies get rows of their own."""
    stored = player_seasons.withColumnsRenamed({c: f"_{c}" for c in KEYS})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEYS]
    return details.join(stored, same, "left").drop(*[f"_{c}" for c in KEYS])
