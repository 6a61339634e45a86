"""What teams and players do with the ball's possession: pressing that wins it, and attacks built together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.marts import with_type_name

WINNING_BACK = 5  # seconds after a pressure in which a recovery counts as its success


def pressing_recoveries(distinct: DataFrame, event_types: DataFrame, seconds: int = WINNING_BACK) -> DataFrame:
    """Pressures, ball recoveries, and recoveries at most ``seconds`` after a pressure, per match and team.

    Every team with an event in a match has a row. The team must be the same
    for both events, the players need not; both may share a second. Events
    are first counted per second, so the look back in time is a window over a
    team's seconds in a match and never pairs events.
    """
    known = with_type_name(distinct.where(F.col("match_id").isNotNull() & F.col("team_id").isNotNull()), event_types)
    per_second = known.groupBy("match_id", "team_id", "period", "match_seconds").agg(
        F.count_if(F.col("type_name") == "Pressure").alias("pressures"),
        F.count_if(F.col("type_name") == "Ball Recovery").alias("recoveries"),
    )
    before = Window.partitionBy("match_id", "team_id", "period").orderBy("match_seconds").rangeBetween(-seconds, 0)
    pressed = per_second.withColumn("pressed", F.sum("pressures").over(before) > 0)
    return pressed.groupBy("match_id", "team_id").agg(
        F.sum("pressures").alias("pressures"),
        F.sum("recoveries").alias("recoveries"),
        F.sum(F.when(F.col("pressed"), F.col("recoveries")).otherwise(0)).alias("pressing_recoveries"),
    )


def player_xg_chain(fact_events: DataFrame, event_types: DataFrame, seasons: DataFrame) -> DataFrame:
    """Each player's possessions for a team in a season, and the xG of the shots they ended in.

    ``xg_chain`` counts every possession with at least one event of the player
    for the team in possession, ``xg_buildup`` only those in which the player
    took no shot. Periods 1 to 4. Rows equal in all columns count once; that
    only matters for shots, so other events shrink to one row per player and
    possession before anything is shuffled.
    """
    columns = fact_events.columns
    play = fact_events.where(F.col("period").between(1, 4) & F.col("match_id").isNotNull() & (F.col("team_id") == F.col("possession_team_id")))
    shot = F.coalesce(F.col("type_name") == "Shot", F.lit(False))
    possession = ["match_id", "possession_id", "team_id"]
    rows = with_type_name(play, event_types).select(*possession, "player_id", F.when(shot, F.struct(*columns)).alias("shot")).distinct()
    part = rows.groupBy(*possession, "player_id").agg(
        F.count("shot").alias("shots"), F.sum(F.coalesce(F.col("shot.shot_xg"), F.lit(0.0))).alias("xg")
    )
    part = part.withColumn("total", F.sum("xg").over(Window.partitionBy(*possession))).where(F.col("player_id").isNotNull())
    per_match = part.groupBy("player_id", "team_id", "match_id").agg(
        F.count(F.lit(1)).alias("possessions"),
        F.sum("total").alias("xg_chain"),
        F.sum(F.when(F.col("shots") == 0, F.col("total")).otherwise(0.0)).alias("xg_buildup"),
    )
    return per_match.join(seasons.select("match_id", "season"), "match_id", "left").groupBy("player_id", "team_id", "season").agg(
        F.sum("possessions").alias("possessions"), F.sum("xg_chain").alias("xg_chain"), F.sum("xg_buildup").alias("xg_buildup")
    )
