"""Lazily defined tables of the whole model, from raw families to marts.

``Tables`` wires the operators together the way the refresh runs them. Each
attribute is a DataFrame definition built on first access. Small tables that
several others read are stored at that moment, and so are the deduplicated
events where ``keep_events`` asks for it; all else runs when an action asks
for it. :meth:`Tables.close` removes what was stored on the way. Construct it from landed raw tables (``from_landed``),
from raw JSON (``from_json``), or from already stored star-schema tables
(``from_star``), in which case the marts read the stored tables instead of
recomputing them.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import marts, staging, star
from matchlake.session import checkpoint_dir
from matchlake.sources.raw import read_landed, read_raw_json
from matchlake.sources.sinks import TableStore, remove_folder

STAR_TABLES = [
    "dim_competition",
    "dim_season",
    "dim_manager",
    "dim_referee",
    "dim_stadium",
    "dim_team",
    "dim_match",
    "dim_player",
    "dim_position",
    "dim_event_type",
    "fact_lineups",
    "fact_events",
]

MART_TABLES = [
    "player_match_stats",
    "team_match_stats",
    "passing_network",
    "player_season_aggregates",
]


class Tables:
    """Every table of the model as a lazily built DataFrame."""

    def __init__(
        self,
        spark: SparkSession,
        competitions: DataFrame | None = None,
        matches: DataFrame | None = None,
        lineups: DataFrame | None = None,
        events: DataFrame | None = None,
        stored: dict[str, DataFrame] | None = None,
        share: bool = True,
        keep_events: bool = False,
    ):
        self.spark = spark
        self.competitions = competitions
        self.matches = matches
        self.lineups = lineups
        self.events = events
        self._stored = dict(stored or {})
        self.share = share
        self.keep_events = keep_events
        self._run_store: TableStore | None = None

    # -------------------------------------------------------------- builders

    @classmethod
    def from_landed(cls, spark: SparkSession, root: str, keep_events: bool = False) -> Tables:
        """Raw families landed as Parquet below ``root``.

        ``keep_events`` stores the deduplicated events on first use, which pays
        where several results read them.
        """
        return cls(
            spark,
            keep_events=keep_events,
            competitions=read_landed(spark, root, "competitions"),
            matches=read_landed(spark, root, "matches"),
            lineups=read_landed(spark, root, "lineups"),
            events=read_landed(spark, root, "events"),
        )

    @classmethod
    def from_json(cls, spark: SparkSession, root: str, xg_field: str = "xg") -> Tables:
        """Raw multi-line JSON files below ``root``; ``xg_field`` names a shot's expected goals in them."""
        return cls(
            spark,
            competitions=read_raw_json(spark, root, "competitions"),
            matches=read_raw_json(spark, root, "matches"),
            lineups=read_raw_json(spark, root, "lineups"),
            events=read_raw_json(spark, root, "events", xg_field=xg_field),
        )

    @classmethod
    def from_star(cls, spark: SparkSession, store: TableStore) -> Tables:
        """Star-schema tables already stored in ``store``."""
        return cls(spark, stored={name: store.read(spark, name) for name in STAR_TABLES})

    def _get(self, name: str, build):
        if name in self._stored:
            return self._stored[name]
        return build()

    def _shared(self, name: str, build):
        """A table that several others read: stored once per run, in a folder of its own.

        Spark then knows its size, so it broadcasts a small dimension and
        shuffles a large one; and nothing outlives the run in memory. Builds
        that store every table themselves get the plain definition.
        """
        if name in self._stored or not self.share:
            return self._get(name, build)
        self._run_store = self._run_store or TableStore(f"{checkpoint_dir(self.spark)}/matchlake/runs/{uuid.uuid4().hex}")
        self._stored[name] = self._run_store.write_and_read(self.spark, build(), name)
        return self._stored[name]

    def close(self) -> None:
        """Remove the tables that this object stored for itself; frames that read them must have run by now."""
        if self._run_store:
            remove_folder(self.spark, self._run_store.root)
            self._run_store = None

    # ------------------------------------------------------------ dimensions

    @cached_property
    def dim_competition(self) -> DataFrame:
        return self._shared("dim_competition", lambda: star.dim_competition(self.competitions))

    @cached_property
    def dim_season(self) -> DataFrame:
        return self._shared("dim_season", lambda: star.dim_season(self.competitions))

    @cached_property
    def dim_manager(self) -> DataFrame:
        return self._shared("dim_manager", lambda: star.dim_manager(self.matches))

    @cached_property
    def dim_referee(self) -> DataFrame:
        return self._shared("dim_referee", lambda: star.dim_referee(self.matches))

    @cached_property
    def dim_stadium(self) -> DataFrame:
        return self._shared("dim_stadium", lambda: star.dim_stadium(self.matches))

    @cached_property
    def dim_team(self) -> DataFrame:
        return self._shared("dim_team", lambda: star.dim_team(self.matches))

    @cached_property
    def dim_match(self) -> DataFrame:
        return self._shared("dim_match", lambda: star.dim_match(self.matches))

    @cached_property
    def dim_player(self) -> DataFrame:
        return self._shared("dim_player", lambda: star.dim_player(self.lineups))

    @cached_property
    def fact_lineups(self) -> DataFrame:
        return self._get("fact_lineups", lambda: star.fact_lineups(self.lineups))

    @cached_property
    def dim_position(self) -> DataFrame:
        return self._shared("dim_position", lambda: star.dim_position(self.fact_lineups))

    @cached_property
    def dim_event_type(self) -> DataFrame:
        return self._shared("dim_event_type", lambda: star.dim_event_type(self.events))

    @cached_property
    def fact_events(self) -> DataFrame:
        return self._get("fact_events", lambda: star.fact_events(self.events, self.dim_event_type))

    def star_table(self, name: str) -> DataFrame:
        return getattr(self, name)

    # --------------------------------------------------------------- staging

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.fact_events)

    @cached_property
    def stg_matches(self) -> DataFrame:
        return staging.stg_matches(self.dim_match)

    @cached_property
    def stg_players(self) -> DataFrame:
        return staging.stg_players(self.dim_player)

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.dim_team)

    @cached_property
    def stg_event_types(self) -> DataFrame:
        return staging.stg_event_types(self.dim_event_type)

    @cached_property
    def distinct_events(self) -> DataFrame:
        get = self._shared if self.keep_events else self._get
        return get("distinct_events", lambda: staging.distinct_events(self.stg_events))

    # ----------------------------------------------------------------- marts

    @cached_property
    def player_match_stats(self) -> DataFrame:
        return self._get(
            "player_match_stats",
            lambda: marts.player_match_stats(
                self.distinct_events,
                self.stg_event_types,
                self.dim_match,
                self.stg_players,
                self.stg_teams,
            ),
        )

    @cached_property
    def possession_share(self) -> DataFrame:
        return marts.possession_share(self.distinct_events)

    @cached_property
    def team_match_totals(self) -> DataFrame:
        return marts.team_match_totals(self.player_match_stats)

    @cached_property
    def team_fixtures(self) -> DataFrame:
        return marts.team_fixtures(self.stg_matches)

    @cached_property
    def team_match_stats(self) -> DataFrame:
        return self._get(
            "team_match_stats",
            lambda: marts.team_match_stats(
                self.team_fixtures, self.team_match_totals, self.possession_share, self.stg_teams
            ),
        )

    @cached_property
    def player_pass_locations(self) -> DataFrame:
        return marts.player_pass_locations(self.distinct_events, self.stg_event_types)

    @cached_property
    def passing_network(self) -> DataFrame:
        return self._get(
            "passing_network",
            lambda: marts.passing_network(self.distinct_events, self.stg_event_types),
        )

    @cached_property
    def match_seasons(self) -> DataFrame:
        return marts.match_seasons(self.dim_match)

    @cached_property
    def player_season_aggregates(self) -> DataFrame:
        return self._get(
            "player_season_aggregates",
            lambda: marts.player_season_aggregates(self.player_match_stats, self.stg_matches),
        )

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_stored(self, stored: dict[str, DataFrame]) -> Tables:
        """A copy for builds: it reads the given tables from storage and only defines the others."""
        merged = {**self._stored, **stored}
        return Tables(
            self.spark, self.competitions, self.matches, self.lineups, self.events, merged, share=False
        )
