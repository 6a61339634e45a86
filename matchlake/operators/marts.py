"""The four marts and their building blocks.

Every mart reads the de-duplicated staged events (``distinct_events``) and
aggregates before it joins: events are reduced to one row per match, team
and player (or per pass edge) first, and only those small results are joined
to dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import round_half_up, safe_ratio, season_label


def _type_names(event_types: DataFrame) -> DataFrame:
    return event_types.select("event_type_sk", F.col("event_type_name").alias("type_name"))


def with_type_name(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Attach ``type_name`` to events through the (broadcast) type dimension."""
    return events.join(_type_names(event_types), "event_type_sk", "left")


def events_of_type(events: DataFrame, event_types: DataFrame, type_name: str) -> DataFrame:
    """Events whose type name is exactly ``type_name``, via a broadcast semi join."""
    wanted = event_types.where(F.col("event_type_name") == type_name).select("event_type_sk")
    return events.join(wanted, "event_type_sk", "left_semi")


def _is(type_name: str) -> Column:
    return F.col("type_name") == type_name


PLAYER_MATCH_MEASURES = [
    "passes_attempted", "passes_completed", "progressive_passes", "total_shots",
    "total_goals", "total_xg", "dribbles_attempted", "dribbles_completed", "counterpressures",
]


def player_match_measures(distinct: DataFrame, event_types: DataFrame, passes_only: bool = False) -> DataFrame:
    """The nine measures per match, team and non-NULL player, before names are attached.

    ``progressive_passes`` counts rows of any type that have no pass outcome
    and move the ball more than 10 units forward, so forward carries and shots
    count too; ``passes_only=True`` restricts it to passes.
    """
    ev = with_type_name(distinct.where(F.col("player_id").isNotNull()), event_types)
    forward = (F.col("end_location_x") - F.col("location_x")) > 10
    progressive = F.col("is_pass_successful") & forward
    if passes_only:
        progressive = progressive & _is("Pass")
    return ev.groupBy("match_id", "team_id", "player_id").agg(
        F.count_if(_is("Pass")).alias("passes_attempted"),
        F.count_if(_is("Pass") & F.col("is_pass_successful")).alias("passes_completed"),
        F.count_if(progressive).alias("progressive_passes"),
        F.count_if(_is("Shot")).alias("total_shots"),
        F.count_if(F.col("is_goal")).alias("total_goals"),
        F.sum(F.coalesce(F.col("shot_xg"), F.lit(0.0))).alias("total_xg"),
        F.count_if(_is("Dribble")).alias("dribbles_attempted"),
        F.count_if(F.col("is_dribble_complete")).alias("dribbles_completed"),
        F.count_if(F.col("counterpress")).alias("counterpressures"),
    )


def player_match_stats(
    distinct: DataFrame,
    event_types: DataFrame,
    dim_match_df: DataFrame,
    dim_player_df: DataFrame,
    dim_team_df: DataFrame,
    passes_only: bool = False,
) -> DataFrame:
    """Per match, team and player: passes, progressive passes, shots, goals, xG, dribbles, counterpresses.

    Events without a player are left out. Match date, player and team names
    are left-joined after aggregation, so the joins see one row per player
    and match rather than one per event.
    """
    measures = player_match_measures(distinct, event_types, passes_only)
    dates = dim_match_df.select("match_id", "match_date")
    players = dim_player_df.select("player_id", "player_name")
    teams = dim_team_df.select("team_id", "team_name")
    out = (
        measures.join(dates, "match_id", "left")
        .join(players, "player_id", "left")
        .join(teams, "team_id", "left")
    )
    return out.select(
        "match_id", "team_id", "player_id", "match_date", "player_name", "team_name",
        *PLAYER_MATCH_MEASURES,
    )


def possession_share(distinct: DataFrame) -> DataFrame:
    """Share of each match's total event duration that belongs to each possession team.

    Events without a player count. A zero or missing match total gives NULL.
    """
    per_team = distinct.groupBy("match_id", "possession_team_id").agg(
        F.sum("duration").alias("team_duration")
    )
    match_total = F.sum("team_duration").over(Window.partitionBy("match_id"))
    out = per_team.withColumn("match_duration", match_total)
    pct = round_half_up(safe_ratio(F.col("team_duration"), F.col("match_duration")) * 100, 2)
    return out.select(
        "match_id", "possession_team_id", "team_duration", "match_duration",
        pct.alias("possession_pct"),
    )


def team_match_totals(player_match: DataFrame) -> DataFrame:
    """Team totals per match summed from player rows.

    ``total_passes`` is completed passes and ``total_pressures`` counterpress
    events, as the team mart has always reported them.
    """
    return player_match.groupBy("match_id", "team_id").agg(
        F.sum("total_xg").alias("total_team_xg"),
        F.sum("total_goals").alias("total_team_goals"),
        F.sum("passes_completed").alias("total_passes"),
        F.sum("total_shots").alias("total_shots"),
        F.sum("counterpressures").alias("total_pressures"),
    )


def team_fixtures(stg_matches_df: DataFrame) -> DataFrame:
    """Two rows per match, one per side, with opponent and result from the score.

    A NULL score makes both sides a 'Loss'. Both sides come from one pass over
    the matches.
    """

    def side(team: str, opp: str, gf: str, ga: str, is_home: bool) -> Column:
        return F.struct(
            F.col(team).alias("team_id"),
            F.lit(is_home).alias("is_home"),
            F.col(opp).alias("opponent_team_id"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        )

    sides = stg_matches_df.select(
        "match_id",
        "match_date",
        F.inline(
            F.array(
                side("home_team_id", "away_team_id", "home_score", "away_score", True),
                side("away_team_id", "home_team_id", "away_score", "home_score", False),
            )
        ),
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    result = F.when(gf > ga, "Win").when(gf == ga, "Draw").otherwise("Loss")
    return sides.select(
        "match_id", "team_id", "is_home", "match_date", "opponent_team_id", "goals_for",
        "goals_against", result.alias("match_result"),
    )


def team_match_stats(
    fixtures: DataFrame,
    totals: DataFrame,
    possession: DataFrame,
    dim_team_df: DataFrame,
) -> DataFrame:
    """Per match and side: result, xG for and against, passes, shots, counterpresses, possession.

    Every fixture row stays, including matches without events (NULL
    measures). A side that never had possession gets 0 %; a match whose total
    duration is 0 or missing gets NULL.
    """
    teams = dim_team_df.select("team_id", "team_name")
    own = totals
    opp = totals.select(
        "match_id",
        F.col("team_id").alias("opponent_team_id"),
        F.col("total_team_xg").alias("opponent_xg"),
    )
    side_duration = possession.select(
        "match_id", F.col("possession_team_id").alias("team_id"), "team_duration"
    )
    match_duration = possession.groupBy("match_id").agg(F.max("match_duration").alias("match_duration"))
    out = (
        fixtures.join(teams, "team_id", "left")
        .join(own, ["match_id", "team_id"], "left")
        .join(opp, ["match_id", "opponent_team_id"], "left")
        .join(side_duration, ["match_id", "team_id"], "left")
        .join(match_duration, "match_id", "left")
    )
    pct = safe_ratio(F.coalesce(F.col("team_duration"), F.lit(0.0)), F.col("match_duration")) * 100
    return out.select(
        "match_id", "team_id", "match_date", "team_name", "opponent_team_id", "match_result",
        "total_team_xg", "total_team_goals", "opponent_xg",
        (F.col("total_team_xg") - F.col("opponent_xg")).alias("xg_difference"),
        "total_passes", "total_shots", "total_pressures",
        round_half_up(pct, 2).alias("possession_pct"),
    )


def player_pass_locations(distinct: DataFrame, event_types: DataFrame) -> DataFrame:
    """Average start position of each player's passes (failed ones included) per match and team."""
    passes = events_of_type(distinct, event_types, "Pass")
    return passes.groupBy("match_id", "team_id", "player_id").agg(
        F.avg("location_x").alias("avg_x"), F.avg("location_y").alias("avg_y")
    )


def passing_network(distinct: DataFrame, event_types: DataFrame, min_passes: int = 3) -> DataFrame:
    """Directed passer-to-recipient edges per match and team with at least ``min_passes`` passes.

    Edges are counted first and only the surviving edges are joined to node
    positions. Node positions are joined on match and player (not team); a
    recipient who never passed in the match has NULL coordinates. Self-passes
    and a NULL passer are kept.
    """
    edges = (
        distinct.where(F.col("is_pass_successful") & F.col("pass_recipient_id").isNotNull())
        .groupBy(
            "match_id",
            "team_id",
            F.col("player_id").alias("passer_player_id"),
            F.col("pass_recipient_id").alias("recipient_player_id"),
        )
        .agg(F.count(F.lit(1)).alias("pass_count"))
        .where(F.col("pass_count") >= min_passes)
    )
    locs = player_pass_locations(distinct, event_types).select("match_id", "player_id", "avg_x", "avg_y")
    passer = locs.select(
        "match_id",
        F.col("player_id").alias("passer_player_id"),
        F.col("avg_x").alias("passer_x"),
        F.col("avg_y").alias("passer_y"),
    )
    recipient = locs.select(
        "match_id",
        F.col("player_id").alias("recipient_player_id"),
        F.col("avg_x").alias("recipient_x"),
        F.col("avg_y").alias("recipient_y"),
    )
    out = edges.join(passer, ["match_id", "passer_player_id"], "left").join(
        recipient, ["match_id", "recipient_player_id"], "left"
    )
    return out.select(
        "match_id", "team_id", "passer_player_id", "recipient_player_id", "pass_count",
        "passer_x", "passer_y", "recipient_x", "recipient_y",
    )


def match_seasons(dim_match_df: DataFrame, start_month: int = 8) -> DataFrame:
    """Season label of every match from its date, turning over on 1 August by default."""
    return dim_match_df.select(
        "match_id", "match_date", season_label(F.col("match_date"), start_month).alias("season")
    )


def player_season_aggregates(
    player_match: DataFrame,
    stg_matches_df: DataFrame,
    min_matches: int = 3,
    start_month: int = 8,
) -> DataFrame:
    """Season totals and per-match rates for players with ``min_matches`` or more matches.

    Grouped by player, team, season (from the match date) and competition.
    Percentages divide first, then multiply by 100; a zero denominator gives
    NULL. Player match rows are unique per match, team and player, so the
    distinct matches of a group are its rows with a match id.
    """
    comps = stg_matches_df.select("match_id", "competition_id")
    rows = player_match.join(comps, "match_id", "left").withColumn(
        "season", season_label(F.col("match_date"), start_month)
    )
    keys = ["player_id", "player_name", "team_id", "team_name", "season", "competition_id"]
    g = rows.groupBy(*keys).agg(
        F.count("match_id").alias("n"),
        F.sum("passes_attempted").alias("total_passes_attempted"),
        F.sum("passes_completed").alias("total_passes_completed"),
        F.sum("progressive_passes").alias("total_progressive_passes"),
        F.sum("total_shots").alias("total_shots"),
        F.sum("total_goals").alias("total_goals"),
        F.sum("total_xg").alias("total_xg"),
        F.sum("dribbles_attempted").alias("total_dribbles_attempted"),
        F.sum("dribbles_completed").alias("total_dribbles_completed"),
        F.sum("counterpressures").alias("total_counterpressures"),
    ).where(F.col("n") >= min_matches)
    n = F.col("n")

    def rate(col: str, digits: int = 2) -> Column:
        return round_half_up(safe_ratio(F.col(col), n), digits)

    def pct(num: str, den: str) -> Column:
        return round_half_up(safe_ratio(F.col(num), F.col(den)) * 100, 2)

    out = g.select(
        *keys,
        n.alias("matches_played"),
        (n * 90).alias("total_minutes_estimated"),
        "total_passes_attempted",
        "total_passes_completed",
        pct("total_passes_completed", "total_passes_attempted").alias("pass_completion_pct"),
        "total_progressive_passes",
        rate("total_progressive_passes").alias("progressive_passes_per_match"),
        "total_shots",
        "total_goals",
        "total_xg",
        round_half_up(F.col("total_goals") - F.col("total_xg"), 2).alias("goals_minus_xg"),
        rate("total_shots").alias("shots_per_match"),
        rate("total_goals").alias("goals_per_match"),
        rate("total_xg").alias("xg_per_match"),
        pct("total_goals", "total_shots").alias("shot_conversion_pct"),
        round_half_up(safe_ratio(F.col("total_xg"), F.col("total_shots")), 3).alias("xg_per_shot"),
        "total_dribbles_attempted",
        "total_dribbles_completed",
        pct("total_dribbles_completed", "total_dribbles_attempted").alias("dribble_success_pct"),
        rate("total_dribbles_completed").alias("dribbles_completed_per_match"),
        "total_counterpressures",
        rate("total_counterpressures").alias("counterpressures_per_match"),
    )
    return out.orderBy(F.col("season").desc(), F.col("total_goals").desc())
