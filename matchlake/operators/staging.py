"""Staging: the event and match columns every mart reads, with derived flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STG_EVENTS_COLUMNS = [
    "event_id", "match_id", "team_id", "player_id", "event_type_sk", "period", "minute",
    "second", "match_seconds", "timestamp", "location_x", "location_y", "end_location_x",
    "end_location_y", "shot_xg", "pass_length", "pass_outcome", "pass_recipient_id",
    "possession_team_id", "duration", "is_pass_successful", "shot_outcome", "is_goal",
    "dribble_outcome", "is_dribble_complete", "under_pressure", "counterpress", "play_pattern_id",
]


def stg_events(fact_events_df: DataFrame) -> DataFrame:
    """Staged events: 24 fact columns plus match-clock seconds and three outcome flags.

    ``is_pass_successful`` is "no pass outcome recorded", so it is true for
    every event that is not a pass. The flags are never NULL; comparisons are
    exact and case-sensitive.
    """
    return fact_events_df.select(
        *[c for c in STG_EVENTS_COLUMNS[:8]],
        (F.col("minute") * 60 + F.col("second")).alias("match_seconds"),
        "timestamp", "location_x", "location_y", "end_location_x", "end_location_y",
        "shot_xg", "pass_length", "pass_outcome", "pass_recipient_id", "possession_team_id",
        "duration",
        F.col("pass_outcome").isNull().alias("is_pass_successful"),
        "shot_outcome",
        F.col("shot_outcome").eqNullSafe("Goal").alias("is_goal"),
        "dribble_outcome",
        F.col("dribble_outcome").eqNullSafe("Complete").alias("is_dribble_complete"),
        "under_pressure", "counterpress", "play_pattern_id",
    )


def stg_matches(dim_match_df: DataFrame) -> DataFrame:
    """Staged matches with the winning team (NULL for a draw or a missing score)."""
    home, away = F.col("home_score"), F.col("away_score")
    winner = F.when(home > away, F.col("home_team_id")).when(away > home, F.col("away_team_id"))
    return dim_match_df.select(
        "match_id", "season_id", "competition_id", "match_date", "home_team_id",
        "away_team_id", "home_score", "away_score", winner.alias("winner_team_id"),
    )


def stg_players(dim_player_df: DataFrame) -> DataFrame:
    """Staged players: the player dimension as it is."""
    return dim_player_df


def stg_teams(dim_team_df: DataFrame) -> DataFrame:
    """Staged teams: the team dimension as it is."""
    return dim_team_df


def stg_event_types(dim_event_type_df: DataFrame) -> DataFrame:
    """Staged event types: the event-type dimension as it is."""
    return dim_event_type_df


def distinct_events(stg_events_df: DataFrame) -> DataFrame:
    """Staged events with whole-row repeats removed: the shared input of every mart.

    Rows that share an event id but differ in any staged column (a re-sent
    event with a new duration) both stay.

    Spark plans this as a hash aggregate on all 28 columns with a map-side
    combine: copies of a row collapse before the shuffle, and hashing on all
    columns spreads even a very large match over many partitions. Every mart
    then pre-aggregates map-side again before its own (small) shuffle.
    """
    return stg_events_df.distinct()
