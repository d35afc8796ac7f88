"""The hockey tables wired together from the raw feed tables.

``Hockey`` builds each layer lazily from a folder of raw tables. Nothing runs
until a DataFrame is acted on, so a job that needs only the games table plans
only the scans and flattening that table needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from rinkflow.plans import feeds, gold, search, silver
from rinkflow.sources import landing
from rinkflow.session import accept_repeated_keys, shared_dir
from rinkflow.sources.tables import read_table


class Hockey:
    """Raw, bronze, silver and gold hockey tables over one folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str, checkpoint: bool = False,
                 raw_where: dict[str, Column] | None = None):
        """``checkpoint=True`` writes the parsed bronze detail to the shared
        checkpoint folder once, so jobs that build several silver tables read
        and parse the raw documents a single time and keep a short lineage."""
        self.spark = spark
        self.root = root
        self.checkpoint = checkpoint
        self.raw_where = raw_where or {}
        accept_repeated_keys(spark)
        if checkpoint:
            shared_dir(spark)

    def raw(self, name: str) -> DataFrame:
        """A raw table, restricted by ``raw_where[name]`` when given (for
        example to rebuild the tables as of an earlier date)."""
        df = read_table(self.spark, self.root, name)
        cond = self.raw_where.get(name)
        return df if cond is None else df.filter(cond)

    # bronze
    @cached_property
    def detail(self) -> DataFrame:
        return landing.land_game_details(self.raw("landing_docs"), self.raw("boxscore_docs"))

    @cached_property
    def scoreboards(self) -> DataFrame:
        return landing.land_scoreboards(self.raw("scoreboard_pages"))

    @cached_property
    def media(self) -> DataFrame:
        return landing.land_media_scoreboards(self.raw("media_pages"))

    @cached_property
    def global_feed(self) -> DataFrame:
        return landing.land_global_feed(self.raw("global_feed_pages"))

    @cached_property
    def parsed(self) -> DataFrame:
        """Bronze detail with both documents parsed to Variant columns."""
        p = landing.land_game_details(self.raw("landing_docs"), self.raw("boxscore_docs"), keep_parsed=True, keep_text=False)
        return p.checkpoint() if self.checkpoint else p

    @cached_property
    def known(self) -> DataFrame:
        """Parsed detail of the games in the silver table. A game's detail is one
        row, so no join is needed to find it."""
        return silver.finished_games(self.parsed)

    # silver
    @cached_property
    def games(self) -> DataFrame:
        return silver.silver_games(self.parsed)

    @cached_property
    def game_ids(self) -> DataFrame:
        return self.games.select("game_id")

    @cached_property
    def players(self) -> DataFrame:
        return silver.silver_players(self.parsed)

    @cached_property
    def goals(self) -> DataFrame:
        return silver.silver_goals(self.known, None)

    @cached_property
    def penalties(self) -> DataFrame:
        return silver.silver_penalties(self.known, None)

    @cached_property
    def stars(self) -> DataFrame:
        return silver.silver_three_stars(self.known, None)

    @cached_property
    def skaters(self) -> DataFrame:
        return silver.silver_skater_stats(self.known, None)

    @cached_property
    def goalies(self) -> DataFrame:
        return silver.silver_goalie_stats(self.known, None)

    @cached_property
    def media_meta(self) -> DataFrame:
        return feeds.silver_media_meta(self.media, self.games)

    @cached_property
    def teams(self) -> DataFrame:
        return self.raw("team_ref")

    # gold
    @cached_property
    def gold_games(self) -> DataFrame:
        return gold.gold_games(self.games, self.teams, self.penalties, self.stars)

    @cached_property
    def player_seasons(self) -> DataFrame:
        return gold.player_season_stats(self.skaters, self.games, self.players)

    @cached_property
    def team_seasons(self) -> DataFrame:
        return gold.team_season_summary(self.games, self.teams)

    @cached_property
    def period_scoring(self) -> DataFrame:
        return gold.period_scoring(self.goals, self.games)

    @cached_property
    def game_flow(self) -> DataFrame:
        return gold.game_flow(self.period_scoring, self.games)

    # serving tables with search vectors
    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint() if self.checkpoint else df

    @cached_property
    def game_corpus(self) -> DataFrame:
        return self._keep(search.game_corpus(self.gold_games))

    @cached_property
    def player_corpus(self) -> DataFrame:
        return self._keep(search.player_corpus(self.player_seasons))

    @cached_property
    def team_corpus(self) -> DataFrame:
        return self._keep(search.team_corpus(self.team_seasons))

    def silver_tables(self) -> dict[str, DataFrame]:
        return {"silver_games": self.games, "silver_players": self.players, "silver_goals": self.goals,
                "silver_penalties": self.penalties, "silver_three_stars": self.stars,
                "silver_skater_stats": self.skaters, "silver_goalie_stats": self.goalies}
