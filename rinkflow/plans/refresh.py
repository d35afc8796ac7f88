"""Silver and gold kept up to date from lasting bronze tables.

A run takes the bronze rows that arrived since the last successful one, works
out what they add to each table and merges it. Only seasons with new games are
read and only folders with changed rows are written. The run log tells every
table's outcome, also when a run breaks off. The arrival marks move only when all
tables are done, so the next run makes up for one that broke off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.functions.text import utc_time
from rinkflow.operators.relational import union_all
from rinkflow.operators.stamped import Change, StampedTable
from rinkflow.operators.state import Watermarks, read_if_present
from rinkflow.plans import feeds, gold, silver
from rinkflow.plans.logs import MESSAGE_LIMIT, since_watermark
from rinkflow.sources.bronze import Bronze

#: Every refreshed table with its key, in the order of a run.
SILVER_KEYS = {
    "silver_games": ["game_id"], "silver_players": ["player_id"], "silver_goals": ["game_id", "event_id"],
    "silver_penalties": ["game_id", "position"], "silver_three_stars": ["game_id", "star_rank"],
    "silver_skater_stats": ["game_id", "player_id"], "silver_goalie_stats": ["game_id", "player_id"],
    "silver_media_meta": ["media_game_id"], "silver_global_games": ["event_id"]}
GOLD_KEYS = {"gold_games": ["game_id"], "player_season_stats": ["player_id", "season"],
             "team_season_summary": ["team_abbrev", "season"]}


def season_part(season: str = "season") -> Column:
    return F.concat(F.lit("season-"), F.coalesce(F.col(season).cast("string"), F.lit("unknown")))


def month_part() -> Column:
    return F.concat(F.lit("month-"), F.coalesce(F.date_format("game_date", "yyyy-MM"), F.lit("unknown")))


class Refresh:
    """Bronze, silver and gold tables, marks and run log under one folder.

    ``before_write`` is called with the run's number and a table's name before
    the table is merged; what it raises ends the run there."""

    LOG = ("run int, table_name string, status string, rows_before bigint, rows_inserted bigint, rows_updated bigint, "
           "rows_after bigint, message string, finished_at timestamp_ntz")

    def __init__(self, spark: SparkSession, path: str, teams: DataFrame,
                 before_write: Callable[[int, str], None] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.teams = teams
        self.before_write = before_write
        self.bronze = Bronze(spark, f"{self.path}/bronze")
        self.marks = Watermarks(spark, f"{self.path}/marks")
        self.tables = {name: StampedTable(spark, f"{self.path}/{name}", keys) for name, keys in (SILVER_KEYS | GOLD_KEYS).items()}

    def log(self) -> DataFrame:
        """One row per run and table tried."""
        log = read_if_present(self.spark, f"{self.path}/log")
        return self.spark.createDataFrame([], self.LOG) if log is None else log

    def run(self, number: int, raw: dict[str, DataFrame], at: dt.datetime) -> None:
        """Land the fetches in ``raw`` and bring all tables up to date, as run ``number`` at time ``at``."""
        self.bronze.load(number, raw)
        marks = self.marks.read()
        arrived = {name: since_watermark(df, marks.get(name)) for name, df in (
            ("detail", self.bronze.parsed_detail()), ("media", self.bronze.table("media")), ("global", self.bronze.feed_fetches()))}
        batch, outcomes = Batch(self, arrived, at), []
        try:
            for name in self.tables:
                try:
                    if self.before_write:
                        self.before_write(number, name)
                    change = batch.merge(name)
                except Exception as error:
                    message = f"{type(error).__name__}: {error}"[:MESSAGE_LIMIT]
                    outcomes.append((number, name, "ERROR", None, 0, 0, None, message, at))
                    raise
                outcomes.append((number, name, "SUCCESS", change.before, change.inserted, change.updated, change.after, None, at))
        finally:
            self.spark.createDataFrame(outcomes, self.LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        latest = {name: df.agg(F.max("loaded_at")).first()[0] for name, df in arrived.items()}
        self.marks.store({name: mark for name, mark in latest.items() if mark is not None}, at)

    def changed_rows(self, names: list[str], since: dt.datetime | None = None) -> DataFrame:
        """(table_name, row_key, row_id, loaded_at, updated_at) of all rows, or of those changed from ``since`` on."""
        rows = [self.tables[n].stored().select(F.lit(n).alias("table_name"), self.tables[n].row_key().alias("row_key"),
                                               *StampedTable.STAMPS) for n in names]
        return union_all(rows).where(F.lit(True) if since is None else F.col("updated_at") >= utc_time(since))


class Batch:
    """What the arrivals of one run mean for each table."""

    def __init__(self, refresh: Refresh, arrived: dict[str, DataFrame], at: dt.datetime):
        self.tables, self.teams, self.arrived, self.at = refresh.tables, refresh.teams, arrived, at
        self.detail = arrived["detail"]
        # A landed game's documents never change, so known games of the batch are those that it brings.
        self.known = silver.finished_games(self.detail)
        self.games = silver.silver_games(self.known).checkpoint()
        self.seasons = [r[0] for r in self.games.select(season_part()).distinct().collect()]

    def merge(self, name: str) -> Change:
        new, parts = getattr(self, name)()
        return self.tables[name].merge(new, self.at, parts)

    def _of_games(self, rows_of: Callable[..., DataFrame]) -> tuple[DataFrame, list[str]]:
        """Rows of the batch's games, which lie in the folder of the game's season.

        They bring the season along, since looking it up would shuffle all of them."""
        return rows_of(self.known, None, carry=("season",)).withColumn("part", season_part()).drop("season"), self.seasons

    def silver_games(self):
        return self.games.withColumn("part", season_part()), self.seasons

    def silver_players(self):
        new, table = silver.silver_players(self.detail), self.tables["silver_players"]
        if table.stored() is not None:  # every column is the maximum over all appearances
            new = new.unionByName(table.read().join(new.select("player_id"), "player_id", "left_semi")).groupBy("player_id").agg(
                *[F.max(c).alias(c) for c in new.columns if c != "player_id"])
        return new.withColumn("part", F.lit("all")), None

    def silver_goals(self):
        return self._of_games(silver.silver_goals)

    def silver_penalties(self):
        return self._of_games(silver.penalty_rows)

    def silver_three_stars(self):
        return self._of_games(silver.silver_three_stars)

    def silver_skater_stats(self):
        return self._of_games(silver.silver_skater_stats)

    def silver_goalie_stats(self):
        return self._of_games(silver.silver_goalie_stats)

    def silver_media_meta(self):
        """New events, and stored ones whose day and team a new game could match. Stored events keep their first copy."""
        table = self.tables["silver_media_meta"]
        events = feeds.media_events(self.arrived["media"])
        if table.stored() is not None:
            stored = table.read().drop("game_id")
            played = self.games.select("game_date", F.explode(F.array("home_team", "away_team")).alias("home_team_abbrev"))
            again = stored.join(played, ["game_date", "home_team_abbrev"], "left_semi")
            events = events.join(stored, "media_game_id", "left_anti").unionByName(again)
        links = feeds.link_media_events(events, self.tables["silver_games"].read()).select("media_game_id", "game_id")
        return events.join(links, "media_game_id", "left").select(*feeds.MEDIA_META_COLUMNS, month_part().alias("part")), None

    def silver_global_games(self):
        """Fetches arrive in order, so an event's latest copy in the batch is its latest of all."""
        return feeds.silver_global_games(self.arrived["global"]).withColumn("part", month_part()), None

    def gold_games(self):
        penalties, stars = (self.tables[t].read(self.seasons).join(self.games, "game_id", "left_semi")
                            for t in ("silver_penalties", "silver_three_stars"))
        return gold.gold_games(self.games, self.teams, penalties, stars).withColumn("part", season_part()), self.seasons

    def player_season_stats(self):
        """All players of the seasons with new games, and the new names of players in other seasons."""
        table, players = self.tables["player_season_stats"], self.tables["silver_players"].read()
        new = gold.player_season_stats(self.tables["silver_skater_stats"].read(self.seasons),
                                       self.tables["silver_games"].read(self.seasons), players).withColumn("part", season_part())
        stored = table.stored()
        if stored is not None:
            others = stored.where(~F.col("part").isin(self.seasons)).drop(*table.STAMPS, "full_name", "position_code")
            names = players.select("player_id", "full_name", F.col("position").alias("position_code"))
            new = new.unionByName(others.join(names, "player_id"))
        return new, None

    def team_season_summary(self):
        games = self.tables["silver_games"].read(self.seasons)
        return gold.team_season_summary(games, self.teams).withColumn("part", season_part()), self.seasons
