"""League tables and player-season details over a few games made up for these tests."""

from rinkflow.plans import player_details, standings

GAMES = ("game_id long, season int, home_team string, away_team string, home_score int, away_score int, "
         "last_period_type string")
GOALS = "game_id long, period int, team_abbrev string, strength string, scorer_id long, home_score int, away_score int"
S1, S2 = 20222023, 20232024


def test_standings(spark):
    games = spark.createDataFrame([
        (1, S1, "AAA", "BBB", 5, 1, "REG"), (2, S1, "BBB", "AAA", 3, 2, "SO"), (3, S1, "CCC", "ZZZ", 0, 1, None),
        (4, S2, "BBB", "CCC", None, 2, "REG"), (5, None, "AAA", "BBB", 9, 0, "REG")], GAMES)
    goals = spark.createDataFrame(
        [(2, p, t, "ev", 1, 0, 0) for p, t in ((1, "AAA"), (2, "AAA"), (2, "BBB"), (3, "BBB"), (None, "BBB"))], GOALS)
    teams = spark.createDataFrame([
        ("AAA", "A", "East", "North", S1, S1), ("BBB", "B", "East", "South", S1, None), ("CCC", "C", "East", None, S2, None),
        ("DDD", "D", "East", "North", 20212022, S1), ("EEE", "E", "West", "West", 20242025, None)],
        "team_abbrev string, full_name string, conference string, division string, active_from int, active_to int")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in standings.season_standings(games, goals, teams).collect()}
    assert found == {
        (S1, "AAA"): ("A", "East", "North", 2, 3, 1, 0, 0, 1, 1, 0, 1, 1),
        (S1, "BBB"): ("B", "East", "South", 2, 2, 1, 0, 0, 1, 0, 1, 2, 1),
        (S1, "DDD"): ("D", "East", "North", 0, 0, 0, 0, 0, 0, 0, 0, 3, 2),
        (S1, "CCC"): (None, None, None, 1, 0, 0, 1, 0, 0, 0, 0, None, None),
        (S1, "ZZZ"): (None, None, None, 1, 2, 0, 0, 1, 0, 0, 0, None, None),
        (S2, "BBB"): ("B", "East", "South", 1, 0, 0, 0, 0, 0, 0, 0, 1, 1),
        (S2, "CCC"): ("C", "East", None, 1, 0, 0, 0, 0, 0, 0, 0, 1, None)}


def test_player_season_details(spark):
    games = spark.createDataFrame([
        (1, S1, "AAA", "BBB", 3, 1, "REG"), (2, S1, "BBB", "AAA", 1, 2, "OT"), (3, None, "AAA", "BBB", 1, 0, "SO")], GAMES)
    goals = spark.createDataFrame([
        (1, 1, "AAA", "ev", 7, 1, 0), (1, 2, "BBB", "sh", 8, 1, 1), (1, 3, "AAA", "sh", 7, 2, 1), (1, 3, "AAA", "SH", 7, 3, 1),
        (2, 4, "AAA", "ev", 7, 1, 2), (3, 5, "AAA", "sh", 7, 1, 0), (1, 1, "AAA", "sh", 99, 1, 0)], GOALS)
    skaters = spark.createDataFrame([(1, 7, "10:00"), (2, 7, "61:01"), (3, 7, "soon"), (1, 8, None)],
                                    "game_id long, player_id long, toi string")
    goalies = spark.createDataFrame([
        (1, 30, "H", "60:00", 1), (2, 30, "A", "40:00", 0), (2, 31, "A", "20:00", 1), (3, 30, "H", "65:00", 0),
        (3, 31, "H", "00:00", 0), (3, 32, "A", "65:00", 1)],
        "game_id long, player_id long, home_away string, toi string, goals_against int")
    skater_seasons = spark.createDataFrame([(7, S1, 2), (7, None, 1), (8, S1, 1)], "player_id long, season int, games_played int")
    goalie_seasons = spark.createDataFrame([(30, S1, 2, 1), (31, S1, 1, 1), (30, None, 1, 0), (31, None, 0, 0), (32, None, 1, 1)],
                                           "player_id long, season int, games long, goals_against long")
    details = player_details.player_season_details(skater_seasons, goalie_seasons, skaters, goalies, goals, games)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in details.collect()}
    assert found == {
        (7, S1): (2, 0, 4261, 2130.5, 1, 2, 1, None, 0), (7, None): (1, 0, 0, 0.0, 0, 0, 0, None, 0),
        (8, S1): (1, 0, 0, 0.0, 1, 0, 0, None, 0), (30, S1): (0, 2, 6000, 3000.0, 0, 0, 0, 0.6, 0),
        (31, S1): (0, 1, 1200, 1200.0, 0, 0, 0, 3.0, 0), (30, None): (0, 1, 3900, 3900.0, 0, 0, 0, 0.0, 1),
        (31, None): (0, 0, 0, None, 0, 0, 0, None, 0), (32, None): (0, 1, 3900, 3900.0, 0, 0, 0, 0.92, 0)}
    stored = player_details.completed(skater_seasons, details).collect()
    assert {(r["player_id"], r["season"]): r["games_played"] for r in stored} == {
        k: {(7, S1): 2, (7, None): 1, (8, S1): 1}.get(k) for k in found}
