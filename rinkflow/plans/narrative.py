"""Rule-based prose for the gold tables, written as whole-table projections.

Each sentence is a ``concat`` of its parts, so a sentence whose inputs are
NULL disappears instead of printing "null"; ``concat_ws`` then joins the
sentences that apply. The topical words follow fixed thresholds because
keyword and vector search depend on them. ``*_topics`` return just those
words, which is what the search vectors are built from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkflow.functions.text import long_date, season_label


def _s(*parts) -> Column:
    """A sentence from literal strings and columns; NULL if any column is NULL."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])


def _when(cond: Column, text: Column | str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), text if isinstance(text, Column) else F.lit(text))


def _join(*sentences: Column) -> Column:
    return F.concat_ws(" ", *sentences)


def _topics(*pairs: tuple[Column, str]) -> Column:
    return F.concat_ws(" ", *[_when(c, w) for c, w in pairs])


# ---- games -------------------------------------------------------------------

def _score_line(home: Column, away: Column) -> Column:
    hs, as_, w = F.col("home_score"), F.col("away_score"), F.col("winner")
    return (F.when(w == "HOME", _s(home, " beat ", away, " ", hs, "-", as_, "."))
            .when(w == "AWAY", _s(away, " won at ", home, " ", as_, "-", hs, "."))
            .when(w == "TIE", _s(home, " and ", away, " finished level at ", hs, "-", as_, "."))
            .otherwise(_s(home, " hosted ", away, ".")))


def game_summary_text(games: DataFrame) -> DataFrame:
    """Short summary: teams and score, OT or SO marker, winner and margin,
    goals, penalties and the first star."""
    home, away = F.col("home_team_name"), F.col("away_team_name")
    ot = F.col("overtime_flag") & ~F.col("shootout_flag")
    marker = F.when(F.col("shootout_flag"), " (SO)").when(ot, " (OT)").otherwise("")
    scoreline = _s(home, " ", F.col("home_score"), ", ", away, " ", F.col("away_score"), marker, ".")
    winner = (F.when(F.col("winner") == "HOME", _s("Winner: ", home, " by ", F.col("margin"), "."))
              .when(F.col("winner") == "AWAY", _s("Winner: ", away, " by ", F.col("margin"), "."))
              .when(F.col("winner") == "TIE", F.lit("The game ended in a tie.")))
    text = _join(
        F.coalesce(scoreline, _s(home, " vs ", away, ".")),
        winner,
        _s(F.col("total_goals"), " goals scored."),
        _s(F.col("total_penalties"), " penalties called."),
        _s("First star: ", F.col("star1_name"), "."),
    )
    return games.select("game_id", text.alias("summary_text"))


def game_topics(g: DataFrame | None = None) -> Column:
    """Topical words of a gold game row, by threshold."""
    tg, m, ot, so = F.col("total_goals"), F.col("margin"), F.col("overtime_flag"), F.col("shootout_flag")
    return _topics((tg >= 8, "high-scoring"), (tg <= 3, "defensive"), (m >= 4, "dominated"),
                   ((m == 1) & ot, "single goal"), (ot & ~so, "overtime"), (so, "shootout"),
                   (F.col("total_shots") > 70, "aggressive"), (F.col("total_penalties") >= 10, "chippy"),
                   (F.col("total_penalties") <= 2, "clean"))


def game_narratives(games: DataFrame) -> DataFrame:
    """Prose per gold game: date, teams, winning score first and topical words."""
    home, away = F.col("home_team_name"), F.col("away_team_name")
    tg, m, ot, so = F.col("total_goals"), F.col("margin"), F.col("overtime_flag"), F.col("shootout_flag")
    pens, shots = F.col("total_penalties"), F.col("total_shots")
    text = _join(
        _s("Game of ", long_date(F.col("game_date")), "."),
        _score_line(home, away),
        _when(ot & ~so, "It was settled in overtime."),
        _when(so, "It was settled by a shootout."),
        _when(tg >= 8, _s("A high-scoring game with ", tg, " goals.")),
        _when(tg <= 3, _s("A defensive game with ", tg, " goals.")),
        _when((tg > 3) & (tg < 8), _s(tg, " goals in total.")),
        _when(m >= 4, _s("The winners dominated by ", m, " goals.")),
        _when((m == 1) & ot, "A single goal separated the sides."),
        _when(shots > 70, _s("An aggressive game with ", shots, " shots on goal.")),
        _when(pens >= 10, _s("A chippy game with ", pens, " penalties.")),
        _when(pens <= 2, _s("A clean game with ", pens, " penalties.")),
        _when((pens > 2) & (pens < 10), _s(pens, " penalties were called.")),
        _when(F.col("star1_name").isNotNull(),
              _s("Stars of the game: ", F.concat_ws(", ", "star1_name", "star2_name", "star3_name"), ".")),
    )
    return games.select("game_id", text.alias("narrative_text"))


def rich_game_narratives(games: DataFrame, flow: DataFrame, venues: DataFrame) -> DataFrame:
    """Richer game prose from margin bands, scoring pace and game flow."""
    g = games.join(flow, "game_id", "left").join(venues.select("game_id", "venue"), "game_id", "left")
    home, away = F.col("home_team_name"), F.col("away_team_name")
    tg, m = F.col("total_goals"), F.col("margin")
    ot, so = F.col("overtime_flag"), F.col("shootout_flag")
    home_won, away_won = F.col("winner") == "HOME", F.col("winner") == "AWAY"
    comeback = F.coalesce(F.col("comeback"), F.lit(False))
    text = _join(
        _s("On ", long_date(F.col("game_date")), ", ", away, " played at ", home, "."),
        _when(F.col("venue").isNotNull(), _s("The venue was ", F.col("venue"), ".")),
        _score_line(home, away),
        _when(m >= 4, "It turned into a blowout."),
        _when(m == 0, "Neither side could break the stalemate."),
        _when(m == 1, "The result was narrow."),
        _when(m == 2, "It stayed competitive to the end."),
        _when(tg >= 8, _s("A high-scoring night with ", tg, " goals.")),
        _when(tg <= 3, _s("A defensive struggle with ", tg, " goals.")),
        _when(tg.isin(6, 7), _s("A back-and-forth game with ", tg, " goals.")),
        _when(comeback & home_won, _s(home, " completed a comeback after trailing through two periods.")),
        _when(comeback & away_won, _s(away, " answered with a rally after trailing through two periods.")),
        _when(F.col("late_drama"), "Late goals made it a nail-biter."),
        _when(ot & ~so, "Extra time was needed in overtime."),
        _when(so, "A shootout decided it."),
        _when(F.col("pp_total") >= 3, _s("Special teams mattered with ", F.col("pp_total"), " power-play goals.")),
        _when(F.col("shot_dominance"), "One side outshot the other by a wide gap."),
    )
    return g.select("game_id", text.alias("narrative_text"))


# ---- players -----------------------------------------------------------------

def _both_scored() -> Column:
    return (F.coalesce(F.col("goals"), F.lit(0)) != 0) & (F.coalesce(F.col("assists"), F.lit(0)) != 0)


def player_topics() -> Column:
    """Topical words of a player-season row, by threshold."""
    both, p = _both_scored(), F.col("points")
    return _topics((both & (p >= 80), "elite"), (both & (p >= 50) & (p < 80), "strong"),
                   (both & (F.col("pp_goals") >= 10), "power-play"),
                   (F.col("plus_minus") > 15, "excellent"), (F.col("plus_minus") < -10, "struggles"),
                   (F.col("shot_pct") > 15, "finishing"))


def _player_name() -> Column:
    return F.coalesce(F.col("full_name"), _s("Player ", F.col("player_id")))


def player_narratives(seasons: DataFrame) -> DataFrame:
    """Prose per player-season: name, position, games, season and topical words."""
    both, p = _both_scored(), F.col("points")
    text = _join(
        _s(_player_name(), " (", F.coalesce(F.col("position_code"), F.lit("?")), ") played ",
           F.coalesce(F.col("games_played"), F.lit(0)), " games in ",
           F.coalesce(season_label(F.col("season")), F.lit("an unknown season")), "."),
        _when(both, _s("Totals: ", F.col("goals"), " goals, ", F.col("assists"), " assists, ", p, " points.")),
        _when(both & (p >= 80), "An elite scoring season."),
        _when(both & (p >= 50) & (p < 80), "A strong scoring season."),
        _when(both & (F.col("pp_goals") >= 10), _s("A power-play threat with ", F.col("pp_goals"), " goals with the extra man.")),
        _when(F.col("plus_minus") > 15, _s("An excellent plus-minus of ", F.col("plus_minus"), ".")),
        _when(F.col("plus_minus") < -10, _s("The player struggles at even strength at ", F.col("plus_minus"), ".")),
        _when(F.col("shot_pct") > 15, _s("Sharp finishing at ", F.col("shot_pct"), " percent.")),
    )
    return seasons.select("player_id", "season", text.alias("narrative_text"))


POSITION_WORDS = {"C": "center", "L": "left wing", "R": "right wing", "D": "defenseman"}


def position_words(code: Column) -> Column:
    m = F.create_map(*[x for k, v in POSITION_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, code), code, F.lit("player"))


def rich_player_narratives(seasons: DataFrame) -> DataFrame:
    """Richer prose per player-season: tier, style, durability, plus-minus,
    physical play and shooting."""
    p, g, a = F.col("points"), F.col("goals"), F.col("assists")
    gp, pm, pct = F.col("games_played"), F.col("plus_minus"), F.col("shot_pct")
    both = _both_scored()
    text = _join(
        _s(_player_name(), ", ", position_words(F.col("position_code")), ", in ",
           F.coalesce(season_label(F.col("season")), F.lit("an unknown season")), "."),
        _when(p >= 60, _s("An elite season with ", p, " points.")),
        _when((p >= 40) & (p < 60), _s("A strong season with ", p, " points.")),
        _when((p >= 20) & (p < 40), _s("A solid season with ", p, " points.")),
        _when(p < 20, _s(p, " points over ", gp, " games.")),
        _when(both & (g > 2 * a), "A pure scorer."),
        _when(both & (a > 2 * g), "A playmaker first."),
        _when(both & (g <= 2 * a) & (a <= 2 * g), "A balanced contributor."),
        _when(gp >= 70, _s("Durable across ", gp, " games.")),
        _when((gp >= 1) & (gp <= 20), _s("Limited to ", gp, " games.")),
        _when((gp > 20) & (gp < 70), _s("Appeared in ", gp, " games.")),
        _when(pm >= 15, _s("Responsible defensively at +", pm, ".")),
        _when(pm <= -15, _s("Struggled at ", pm, ".")),
        _when((F.abs(pm) >= 5) & (pm > -15) & (pm < 15), _s("Plus-minus of ", pm, ".")),
        _when(F.col("pim") >= 50, _s("A physical presence with ", F.col("pim"), " penalty minutes.")),
        _when(pct >= 15, _s("A sniper at ", pct, " percent shooting.")),
        _when((pct >= 10) & (pct < 15), _s("A good touch at ", pct, " percent shooting.")),
    )
    return seasons.select("player_id", "season", text.alias("narrative_text"))


# ---- teams -------------------------------------------------------------------

def team_topics() -> Column:
    """Topical words of a team-season row, by threshold."""
    pts, gpg, gapg, gd = F.col("points"), F.col("goals_per_game"), F.col("goals_against_pg"), F.col("goal_diff")
    return _topics((pts >= 100, "contender"), (pts < 70, "struggled"), (gpg < 2.5, "struggled to score"),
                   (gpg >= 3.5, "scoring depth"), (gapg < 2.5, "stingy"), (gapg >= 3.5, "defensive issues"),
                   (gd > 40, "dominated"), (gd < -40, "struggles"))


def team_narratives(seasons: DataFrame) -> DataFrame:
    """Prose per team-season: name, season, record and topical words."""
    pts, gpg, gapg, gd = F.col("points"), F.col("goals_per_game"), F.col("goals_against_pg"), F.col("goal_diff")
    name = F.coalesce(F.col("team_name"), F.col("team_abbrev"))
    text = _join(
        _s(name, " in ", F.coalesce(season_label(F.col("season")), F.lit("an unknown season")), " went ",
           F.col("wins"), "-", F.col("losses"), "-", F.col("ot_losses"), "."),
        _when(pts >= 100, _s("A contender with ", pts, " points.")),
        _when(pts < 70, _s("The team struggled, finishing with ", pts, " points.")),
        _when(gpg < 2.5, _s("It struggled to score at ", gpg, " goals a game.")),
        _when(gpg >= 3.5, _s("Scoring depth produced ", gpg, " goals a game.")),
        _when(gapg < 2.5, _s("A stingy side allowing ", gapg, " a game.")),
        _when(gapg >= 3.5, _s("Defensive issues: ", gapg, " allowed a game.")),
        _when(gd > 40, _s("It dominated with a goal difference of ", gd, ".")),
        _when(gd < -40, _s("It struggles with a goal difference of ", gd, ".")),
    )
    return seasons.select("team_abbrev", "season", text.alias("narrative_text"))


def goalie_narratives(seasons: DataFrame, players: DataFrame) -> DataFrame:
    """Prose per goalie-season: name, season, games, starts, save percentage and topical words."""
    pct, games = F.col("save_pct"), F.col("games")
    name = F.coalesce("full_name", _s("Player ", F.col("player_id")))
    text = _join(
        _s(name, ", goaltender, played ", games, " games in ", season_label(F.col("season")), " with ", F.col("starts"), " starts."),
        _when(pct.isNotNull(), _s("Save percentage ", F.format_string("%.3f", pct), ".")),
        _when(pct >= 0.92, "An elite season in goal."),
        _when((pct >= 0.9) & (pct < 0.92), "A strong season in goal."),
        _when(pct < 0.88, "The goalie struggled to stop shots."),
        F.when(F.col("starts") * 2 > games, "The usual starter.").otherwise("Mostly the backup."),
        _when(games >= 70, "A durable workload."),
        _when(games.between(1, 20), "A limited workload."))
    named = seasons.join(players.select("player_id", "full_name"), "player_id", "left")
    return named.select("player_id", "season", text.alias("narrative_text"))


def with_career_text(careers: DataFrame) -> DataFrame:
    """Add ``narrative_text``: name, span, games and the totals that a career has."""
    pct = F.col("career_save_pct")
    text = _join(
        _s(_player_name(), " played ", F.col("total_games"), " games from ", season_label(F.col("first_season")), " to ",
           season_label(F.col("last_season")), "."),
        *[_when(F.col(f"career_{c}").isNotNull(), _s("Career ", c, ": ", F.col(f"career_{c}"), "."))
          for c in ("goals", "assists", "points")],
        _when(pct.isNotNull(), _s("Career save percentage ", F.format_string("%.3f", pct), ".")))
    return careers.withColumn("narrative_text", text)
