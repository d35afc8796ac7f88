"""Gold layer: serving tables and reports aggregated from silver.

Spark broadcasts the small team lookup by its size. Child tables are pre-aggregated per game
before they meet the games table, so every join is one-to-one on game_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.text import clock_minutes

OVERTIME_TYPES = ("OT", "SO")


def _dec2(x: Column, precision: int) -> Column:
    """Round half up to 2 places as decimal(precision, 2)."""
    return F.round(x.cast("decimal(38,10)"), 2).cast(f"decimal({precision},2)")


def with_outcome(games: DataFrame) -> DataFrame:
    """Winner, margin, totals and overtime flags of each game."""
    hs, as_ = F.col("home_score"), F.col("away_score")
    return games.withColumns({
        "winner": F.when(hs > as_, "HOME").when(hs < as_, "AWAY").when(hs == as_, "TIE"),
        "margin": F.abs(hs - as_),
        "total_goals": hs + as_,
        "total_shots": F.col("home_sog") + F.col("away_sog"),
        "overtime_flag": F.coalesce(F.col("last_period_type").isin(*OVERTIME_TYPES), F.lit(False)),
        "shootout_flag": F.coalesce(F.col("last_period_type") == "SO", F.lit(False)),
    })


def period_type(overtime: Column, shootout: Column) -> Column:
    """Reverse of the flags: SO, OT or REG."""
    return F.when(shootout, "SO").when(overtime, "OT").otherwise("REG")


def penalty_totals(penalties: DataFrame) -> DataFrame:
    """Penalty count and minutes per game (only games with penalties)."""
    return penalties.groupBy("game_id").agg(F.count(F.lit(1)).alias("total_penalties"),
                                            F.sum("duration").alias("total_pim"))


def pivot_stars(stars: DataFrame) -> DataFrame:
    """Ranks 1 to 3 as six name and team columns."""
    aggs = []
    for r in (1, 2, 3):
        hit = F.col("star_rank") == r
        aggs.append(F.max(F.when(hit, F.col("player_name"))).alias(f"star{r}_name"))
        aggs.append(F.max(F.when(hit, F.col("team_abbrev"))).alias(f"star{r}_team"))
    return stars.groupBy("game_id").agg(*aggs)


GOLD_GAME_COLUMNS = ["game_id", "game_date", "season", "home_team_abbrev", "home_team_name", "away_team_abbrev",
                     "away_team_name", "home_score", "away_score", "winner", "margin", "total_goals", "home_shots",
                     "away_shots", "total_shots", "overtime_flag", "shootout_flag", "total_penalties", "total_pim",
                     "star1_name", "star1_team", "star2_name", "star2_team", "star3_name", "star3_team"]


def gold_games(games: DataFrame, teams: DataFrame, penalties: DataFrame, stars: DataFrame) -> DataFrame:
    """Serving row per finished game whose two teams are both known."""
    names = teams.select("team_abbrev", "full_name")
    home = names.select(F.col("team_abbrev").alias("home_team"), F.col("full_name").alias("home_team_name"))
    away = names.select(F.col("team_abbrev").alias("away_team"), F.col("full_name").alias("away_team_name"))
    g = (with_outcome(games).join(home, "home_team").join(away, "away_team")
         .join(penalty_totals(penalties), "game_id", "left")
         .join(pivot_stars(stars), "game_id", "left"))
    return g.select(
        "game_id", "game_date", "season",
        F.col("home_team").alias("home_team_abbrev"), "home_team_name",
        F.col("away_team").alias("away_team_abbrev"), "away_team_name",
        "home_score", "away_score", "winner", "margin", "total_goals",
        F.col("home_sog").alias("home_shots"), F.col("away_sog").alias("away_shots"), "total_shots",
        "overtime_flag", "shootout_flag",
        F.coalesce("total_penalties", F.lit(0)).cast("int").alias("total_penalties"),
        F.coalesce("total_pim", F.lit(0)).cast("int").alias("total_pim"),
        "star1_name", "star1_team", "star2_name", "star2_team", "star3_name", "star3_team")


PLAYER_SEASON_COLUMNS = ["player_id", "season", "full_name", "position_code", "sweater_number", "games_played",
                         "goals", "assists", "points", "plus_minus", "pim", "shots", "pp_goals", "shot_pct"]


def player_season_stats(skaters: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Per skater and season totals with shooting percentage.

    Skater lines are unique per (game, player), so games played is a plain
    count. Numbers are summed first (a hash aggregate); names are joined to
    the much smaller result afterwards."""
    lines = skaters.join(games.select("game_id", "season"), "game_id")
    agg = lines.groupBy("player_id", "season").agg(
        F.max("sweater_no").alias("sweater_number"),
        F.count(F.lit(1)).alias("games_played"),
        F.sum("goals").alias("goals"), F.sum("assists").alias("assists"),
        F.sum("plus_minus").alias("plus_minus"), F.sum("pim").alias("pim"),
        F.sum("shots_on_goal").alias("shots"), F.sum("power_play_goals").alias("pp_goals"))
    agg = agg.join(players.select("player_id", "full_name", F.col("position").alias("position_code")),
                   "player_id")
    pct = F.when(F.col("shots") > 0, _dec2(F.col("goals") * 100.0 / F.col("shots"), 5)) \
        .otherwise(F.lit(0).cast("decimal(5,2)"))
    return agg.select(
        "player_id", "season", "full_name", "position_code", "sweater_number",
        F.col("games_played").cast("int"), F.col("goals").cast("int"), F.col("assists").cast("int"),
        (F.col("goals") + F.col("assists")).cast("int").alias("points"),
        F.col("plus_minus").cast("int"), F.col("pim").cast("int"), F.col("shots").cast("int"),
        F.col("pp_goals").cast("int"), pct.alias("shot_pct"))


def team_games(games: DataFrame) -> DataFrame:
    """Each game as two rows, one per side, with own and opposing score.

    This replaces the join condition "team is home OR away", which would plan
    as a nested loop, with a row-local explode."""
    side = F.explode(F.array(
        F.struct(F.col("home_team").alias("team_abbrev"), F.col("home_score").alias("gf"),
                 F.col("away_score").alias("ga")),
        F.struct(F.col("away_team").alias("team_abbrev"), F.col("away_score").alias("gf"),
                 F.col("home_score").alias("ga"))))
    return games.select("game_id", "season", "last_period_type", side.alias("s")).select(
        "game_id", "season", "last_period_type", "s.team_abbrev", "s.gf", "s.ga")


TEAM_SEASON_COLUMNS = ["team_abbrev", "season", "team_name", "games_played", "wins", "losses", "ot_losses",
                       "points", "goals_for", "goals_against", "goal_diff", "goals_per_game", "goals_against_pg"]


def team_season_counts(games: DataFrame) -> DataFrame:
    """Record and goal totals per team and season (losses include overtime
    losses, as the standings this mirrors count them)."""
    tg = team_games(games)
    won, lost = F.col("gf") > F.col("ga"), F.col("gf") < F.col("ga")
    ot = F.col("last_period_type").isin(*OVERTIME_TYPES)
    return tg.groupBy("team_abbrev", "season").agg(
        F.count(F.lit(1)).cast("int").alias("games_played"),
        F.count_if(won).cast("int").alias("wins"),
        F.count_if(lost).cast("int").alias("losses"),
        F.count_if(lost & ot).cast("int").alias("ot_losses"),
        F.sum("gf").cast("int").alias("goals_for"),
        F.sum("ga").cast("int").alias("goals_against"))


def team_season_summary(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team and season over finished games: record, points, rates."""
    c = team_season_counts(games)
    names = teams.select("team_abbrev", F.col("full_name").alias("team_name"))
    c = c.join(names, "team_abbrev", "left")
    return c.select(
        "team_abbrev", "season", "team_name", "games_played", "wins", "losses", "ot_losses",
        (2 * F.col("wins") + F.col("ot_losses")).cast("int").alias("points"),
        "goals_for", "goals_against", (F.col("goals_for") - F.col("goals_against")).cast("int").alias("goal_diff"),
        _dec2(F.col("goals_for") / F.col("games_played"), 4).alias("goals_per_game"),
        _dec2(F.col("goals_against") / F.col("games_played"), 4).alias("goals_against_pg"))


def penalty_summary(penalties: DataFrame, games: DataFrame) -> DataFrame:
    """Per game and team: penalties, minutes, majors and misconducts."""
    p = penalties.join(games.select("game_id", "game_date"), "game_id")
    return p.groupBy("game_id", "team_abbrev").agg(
        F.first("game_date").alias("game_date"),
        F.count(F.lit(1)).cast("int").alias("penalty_count"),
        F.sum("duration").cast("int").alias("penalty_minutes"),
        F.count_if(F.col("penalty_type") == "MAJ").cast("int").alias("majors"),
        F.count_if(F.col("penalty_type") == "MIS").cast("int").alias("misconducts"),
    ).select("game_id", "team_abbrev", "game_date", "penalty_count", "penalty_minutes", "majors", "misconducts")


def penalty_kind_totals(penalties: DataFrame, games: DataFrame) -> DataFrame:
    """Per season, penalty type and description: count, minutes, games."""
    p = penalties.join(games.select("game_id", "season"), "game_id")
    return p.groupBy("season", "penalty_type", "desc_key").agg(
        F.count(F.lit(1)).alias("penalties"), F.sum("duration").cast("bigint").alias("minutes"),
        F.count_distinct("game_id").alias("games"))


def period_scoring(goals: DataFrame, games: DataFrame) -> DataFrame:
    """Per game and scoring period: goals by side, power-play goals, and
    whether one came at minute 15 or later."""
    g = goals.join(games.select("game_id", "home_team", "away_team"), "game_id")
    return g.groupBy("game_id", "period").agg(
        F.count(F.lit(1)).cast("int").alias("goals"),
        F.count_if(F.col("team_abbrev") == F.col("home_team")).cast("int").alias("home_goals"),
        F.count_if(F.col("team_abbrev") == F.col("away_team")).cast("int").alias("away_goals"),
        F.count_if(F.col("strength") == "pp").cast("int").alias("pp_goals"),
        F.coalesce(F.bool_or(clock_minutes(F.col("time_in_period")) >= 15), F.lit(False)).alias("late_goal"))


def game_flow(periods: DataFrame, games: DataFrame) -> DataFrame:
    """Comeback, late drama, power-play total and shot dominance per game.

    A comeback needs goals in at least three periods and a winner who trailed
    over periods 1 and 2."""
    early = F.col("period").isin(1, 2)
    per = periods.groupBy("game_id").agg(
        F.count_distinct("period").alias("n_periods"),
        F.sum(F.when(early, F.col("home_goals")).otherwise(0)).alias("home_early"),
        F.sum(F.when(early, F.col("away_goals")).otherwise(0)).alias("away_early"),
        F.bool_or("late_goal").alias("any_late"),
        F.sum("pp_goals").alias("pp_total"))
    g = games.select("game_id", "home_score", "away_score", "home_sog", "away_sog").join(per, "game_id", "left")
    hs, as_ = F.col("home_score"), F.col("away_score")
    three = F.coalesce(F.col("n_periods"), F.lit(0)) >= 3
    comeback = three & (((hs > as_) & (F.col("home_early") < F.col("away_early")))
                        | ((as_ > hs) & (F.col("away_early") < F.col("home_early"))))
    late = three & F.coalesce(F.col("any_late"), F.lit(False)) & (F.abs(hs - as_) <= 1)
    dom = (F.col("home_sog").isNotNull() & F.col("away_sog").isNotNull() & (F.col("home_sog") != 0)
           & (F.col("away_sog") != 0) & (F.abs(F.col("home_sog") - F.col("away_sog")) >= 15))
    return g.select("game_id",
                    F.coalesce(comeback, F.lit(False)).alias("comeback"),
                    F.coalesce(late, F.lit(False)).alias("late_drama"),
                    F.coalesce(F.col("pp_total"), F.lit(0)).cast("int").alias("pp_total"),
                    F.coalesce(dom, F.lit(False)).alias("shot_dominance"))


def _save_pct(saves: str, shots: str) -> Column:
    """Saves per shot to three places; NULL without shots."""
    return F.when(F.col(shots) > 0, F.round(F.col(saves).cast("decimal(38,10)") / F.col(shots), 3).cast("double"))


def player_careers(skaters: DataFrame, goalies: DataFrame, players: DataFrame) -> DataFrame:
    """One row per player over all seasons with a game, on the ice or in goal.

    Skating totals are NULL for players without a skater season, goalie totals
    for those without a goalie season. Namesakes stay apart."""
    seasons = skaters.where("games_played > 0").select(
        "player_id", "season", F.col("games_played").alias("games"), "goals", "assists", "points", "pim").unionByName(
        goalies.where("games > 0").select("player_id", "season", "games", "saves", F.col("shots_against").alias("sa"),
                                          F.col("goals_against").alias("ga")), allowMissingColumns=True)
    totals = seasons.groupBy("player_id").agg(
        F.min("season").alias("first_season"), F.max("season").alias("last_season"),
        F.count_distinct("season").cast("int").alias("seasons_played"), F.sum("games").alias("total_games"),
        *[F.sum(c).alias(f"career_{c}") for c in ("goals", "assists", "points", "pim", "saves", "sa", "ga")])
    names = players.select("player_id", "full_name", F.col("position").alias("primary_position"))
    return totals.join(names, "player_id", "left").withColumn("career_save_pct", _save_pct("career_saves", "career_sa"))


def goalie_season_stats(goalies: DataFrame, games: DataFrame) -> DataFrame:
    """Per goalie and season: games played, starts, shots, saves, save pct."""
    g = goalies.join(games.select("game_id", "season"), "game_id")
    played = F.coalesce(F.col("toi"), F.lit("")) != "00:00"
    agg = g.groupBy("player_id", "season").agg(
        F.count_distinct(F.when(played, F.col("game_id"))).alias("games"),
        F.count_if(F.col("starter")).alias("starts"),
        F.sum("shots_against").cast("bigint").alias("shots_against"),
        F.sum("saves").cast("bigint").alias("saves"),
        F.sum("goals_against").cast("bigint").alias("goals_against"))
    return agg.select("player_id", "season", F.col("games").cast("bigint"), F.col("starts").cast("bigint"),
                      "shots_against", "saves", "goals_against", _save_pct("saves", "shots_against").alias("save_pct"))


def game_results(games: DataFrame, teams: DataFrame, media_meta: DataFrame) -> DataFrame:
    """Game results with both team names and any linked media metadata."""
    names = teams.select("team_abbrev", "full_name")
    home = names.select(F.col("team_abbrev").alias("home_team"), F.col("full_name").alias("home_name"))
    away = names.select(F.col("team_abbrev").alias("away_team"), F.col("full_name").alias("away_name"))
    meta = media_meta.filter(F.col("game_id").isNotNull()).select(
        "game_id", "attendance", "broadcast", "headline", "media_game_id")
    g = games.join(home, "home_team", "left").join(away, "away_team", "left").join(meta, "game_id", "left")
    return g.select("game_id", "game_date", "season", "home_team", "home_name", "away_team", "away_name",
                    "home_score", "away_score", "last_period_type", "venue", "attendance", "broadcast",
                    "headline", "media_game_id")


def player_game_log(skaters: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Per skater line with game date, season, opponent and player name."""
    g = games.select("game_id", "game_date", "season", "home_team", "away_team")
    p = players.select("player_id", "full_name", "position")
    j = skaters.drop("position").join(g, "game_id").join(p, "player_id")
    opp = F.when(F.col("home_away") == "H", F.col("away_team")).otherwise(F.col("home_team"))
    return j.select("player_id", "full_name", "position", "game_id", "game_date", "season", "team_abbrev",
                    opp.alias("opponent"), "home_away", "goals", "assists", "points", "plus_minus", "pim",
                    "shots_on_goal", "toi")


def three_stars_report(stars: DataFrame, games: DataFrame) -> DataFrame:
    """Stars with their game, newest game first, then by rank."""
    g = games.select("game_id", "game_date", "home_team", "away_team", "home_score", "away_score")
    return (stars.join(g, "game_id")
            .select("game_id", "game_date", "home_team", "away_team", "home_score", "away_score", "star_rank",
                    "player_name", "team_abbrev", "position", "goals", "assists", "points")
            .orderBy(F.col("game_date").desc_nulls_last(), F.col("game_id").desc(), F.col("star_rank").asc()))


def _silver_games_sql() -> str:
    from rinkflow.plans.silver import SILVER_GAMES_SQL
    return SILVER_GAMES_SQL


# Reference SQL (DuckDB): team-season records over finished games.
TEAM_SEASON_SUMMARY_SQL = f"""
WITH g AS ({_silver_games_sql()}),
s AS (
  SELECT home_team AS team_abbrev, season, home_score AS gf, away_score AS ga, last_period_type FROM g
  UNION ALL
  SELECT away_team, season, away_score, home_score, last_period_type FROM g
),
c AS (
  SELECT team_abbrev, season, count(*) AS games_played,
         count(*) FILTER (WHERE gf > ga) AS wins, count(*) FILTER (WHERE gf < ga) AS losses,
         count(*) FILTER (WHERE gf < ga AND last_period_type IN ('OT', 'SO')) AS ot_losses,
         sum(gf) AS goals_for, sum(ga) AS goals_against
  FROM s GROUP BY team_abbrev, season
)
SELECT c.team_abbrev, c.season, t.full_name AS team_name, CAST(games_played AS INTEGER) AS games_played,
       CAST(wins AS INTEGER) AS wins, CAST(losses AS INTEGER) AS losses, CAST(ot_losses AS INTEGER) AS ot_losses,
       CAST(2 * wins + ot_losses AS INTEGER) AS points, CAST(goals_for AS INTEGER) AS goals_for,
       CAST(goals_against AS INTEGER) AS goals_against, CAST(goals_for - goals_against AS INTEGER) AS goal_diff,
       CAST(round(CAST(goals_for AS DECIMAL(18, 6)) / games_played, 2) AS DECIMAL(4, 2)) AS goals_per_game,
       CAST(round(CAST(goals_against AS DECIMAL(18, 6)) / games_played, 2) AS DECIMAL(4, 2)) AS goals_against_pg
FROM c LEFT JOIN team_ref t ON t.team_abbrev = c.team_abbrev
"""
