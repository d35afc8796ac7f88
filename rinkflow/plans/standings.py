"""League tables per season, with the conference and division of each season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkflow.plans.gold import OVERTIME_TYPES

KEYS = ["season", "team_abbrev"]
COUNTS = ("games_played", "points", "home_wins", "home_losses", "away_wins", "away_losses", "blowout_wins", "comeback_wins")
BLOWOUT = 4


def active_teams(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Each team once per season with games in which it is active.

    The different seasons, of which a league has one a year, come as one array,
    so that every team picks its own without a join on a range."""
    last = F.coalesce("active_to", F.lit(2**31 - 1))
    own = F.filter("seasons", lambda season: season.between(F.col("active_from"), last))
    return teams.withColumn("seasons", games.agg(F.collect_set("season")).scalar()).select(F.explode(own).alias("season"), "team_abbrev", F.col("full_name").alias("team_name"),
                        "conference", "division")


def early_goals(goals: DataFrame, games: DataFrame) -> DataFrame:
    """Goals of either side over periods 1 and 2, per game that has any."""
    early = goals.where("period in (1, 2)").select("game_id", F.col("team_abbrev").alias("scored"))
    return early.join(games.select("game_id", "home_team", "away_team"), "game_id").groupBy("game_id").agg(
        F.count_if(F.col("scored") == F.col("home_team")).alias("home_early"),
        F.count_if(F.col("scored") == F.col("away_team")).alias("away_early"))


def season_records(games: DataFrame, goals: DataFrame) -> DataFrame:
    """Points and wins by kind per season and team with games."""
    early = lambda side: F.coalesce(f"{side}_early", F.lit(0))

    def side(own: str, other: str):
        return F.struct(F.lit(own).alias("side"), F.col(f"{own}_team").alias("team_abbrev"),
                        (F.col(f"{own}_score") - F.col(f"{other}_score")).alias("lead"),
                        (early(own) - early(other)).alias("early_lead"))

    sides = games.where("season is not null").join(early_goals(goals, games), "game_id", "left").select(
        "season", "last_period_type", F.explode(F.array(side("home", "away"), side("away", "home"))).alias("s")).select(
        "season", "last_period_type", "s.*")
    won, lost, at_home = F.col("lead") > 0, F.col("lead") < 0, F.col("side") == "home"
    late = F.col("last_period_type").isin(*OVERTIME_TYPES)
    return sides.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("games_played"), (2 * F.count_if(won) + F.count_if(lost & late)).alias("points"),
        F.count_if(won & at_home).alias("home_wins"), F.count_if(lost & at_home).alias("home_losses"),
        F.count_if(won & ~at_home).alias("away_wins"), F.count_if(lost & ~at_home).alias("away_losses"),
        F.count_if(F.col("lead") >= BLOWOUT).alias("blowout_wins"),
        F.count_if(won & (F.col("early_lead") < 0)).alias("comeback_wins"))


def season_standings(games: DataFrame, goals: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per season and team that is active in it or has games in it.

    Teams with equal points share a rank. Teams that are not active in a season
    have no conference there, and so no rank."""
    rows = active_teams(teams, games).join(season_records(games, goals), KEYS, "full").select(
        *KEYS, "team_name", "conference", "division", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in COUNTS])

    def rank(group: str):
        place = F.rank().over(Window.partitionBy("season", group).orderBy(F.desc("points")))
        return F.when(F.col(group).isNotNull(), place).alias(f"{group}_rank")

    return rows.select("*", rank("conference"), rank("division"))
