"""Minutes on the pitch from lineup sheets, and what they are the base of: rates per 90 and on-off balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import match_id_from_file_name, round_half_up, safe_ratio

FULL_TIME = 90 * 60  # end of a match without events

# Rate column by the player-match measure behind it.
PER_90 = {
    "goals_per90": "total_goals",
    "xg_per90": "total_xg",
    "shots_per90": "total_shots",
    "passes_completed_per90": "passes_completed",
    "progressive_passes_per90": "progressive_passes",
    "counterpressures_per90": "counterpressures",
}


def clock_seconds(text: Column) -> Column:
    """Seconds of a match clock reading 'MM:SS' (minutes may pass 99); NULL for anything else."""
    parts = F.split(text, ":")
    return F.when(text.rlike(r"^\d{2,4}:[0-5]\d$"), parts[0].cast("long") * 60 + parts[1].cast("long"))


def match_ends(stg_events: DataFrame) -> DataFrame:
    """The last second of play of every match with events in periods 1 to 4."""
    played = stg_events.where(F.col("period").between(1, 4) & F.col("match_id").isNotNull())
    return played.groupBy("match_id").agg(F.max("match_seconds").alias("match_end"))


def listed_spells(lineups: DataFrame) -> DataFrame:
    """Spells on the pitch as the lineup sheets list them, in seconds of the match clock.

    ``stays`` marks a spell without an end. Spells with unreadable times are
    left out, repeated ones count once.
    """
    listed = lineups.select(match_id_from_file_name(F.col("file_name")).alias("match_id"), "team_id", F.explode("lineup").alias("p"))
    listed = listed.where(F.col("match_id").isNotNull()).select("match_id", "team_id", F.col("p.player_id").alias("player_id"), F.explode("p.positions").alias("s"))
    spells = listed.select(
        "match_id", "team_id", "player_id", clock_seconds(F.col("s.from")).alias("start"), clock_seconds(F.col("s.to")).alias("stop"), F.col("s.to").isNull().alias("stays")
    )
    return spells.where(F.col("start").isNotNull() & (F.col("stays") | F.col("stop").isNotNull())).distinct()


def player_minutes(lineups: DataFrame, ends: DataFrame) -> DataFrame:
    """Minutes that every player spent on the pitch, per match and team.

    A lineup sheet lists a player's positions with the time taken up and left;
    a position without an end lasts to the end of the match. Unreadable times
    and spells that end before they start add nothing, and time covered by
    several spells, or listed on several sheets, counts once.
    """
    stop = F.when(F.col("stays"), F.coalesce("match_end", F.lit(FULL_TIME))).otherwise(F.col("stop"))
    spells = listed_spells(lineups).join(ends, "match_id", "left").withColumn("stop", stop).where(F.col("stop") > F.col("start"))
    earlier = Window.partitionBy("match_id", "team_id", "player_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.coalesce(F.max("stop").over(earlier), F.col("start")))
    seconds = spells.withColumn("seconds", F.greatest(F.col("stop") - covered, F.lit(0)))
    played = seconds.groupBy("match_id", "team_id", "player_id").agg(F.sum("seconds").alias("seconds"))
    return played.select("match_id", "team_id", "player_id", "seconds", (F.col("seconds") / 60).alias("minutes"))


def player_on_off(lineups: DataFrame, ends: DataFrame, shots: DataFrame, seasons: DataFrame) -> DataFrame:
    """A team's xG balance per season while a player is on the pitch and while not, in matches that the player took part in.

    ``shots`` are distinct staged shots. Those of a match, and a player's
    spells in it, are few, so both travel as short lists and no row is made
    per player and shot. A shot in the second in which a spell starts is on,
    one in the second in which it ends is off; a spell without an end includes
    everything after its start.
    """
    side = ["match_id", "team_id", "player_id"]
    spell = F.struct("start", F.when(~F.col("stays"), F.col("stop")).alias("stop"))
    spells = listed_spells(lineups).where(F.col("player_id").isNotNull()).groupBy(*side).agg(F.collect_list(spell).alias("spells"))
    taken = shots.where(F.col("period").between(1, 4) & F.col("match_id").isNotNull())
    shot = F.struct("match_seconds", F.col("team_id").alias("team"), F.coalesce("shot_xg", F.lit(0.0)).alias("xg"))
    taken = taken.groupBy("match_id").agg(F.collect_list(shot).alias("shots"))
    rows = player_minutes(lineups, ends).where(F.col("seconds") > 0).join(spells, side)
    rows = rows.join(ends, "match_id", "left").join(taken, "match_id", "left").join(seasons.select("match_id", "season"), "match_id", "left")

    def on(shot: Column) -> Column:
        second = shot["match_seconds"]
        return F.exists("spells", lambda s: (second >= s["start"]) & (s["stop"].isNull() | (second < s["stop"])))

    def balance(wanted) -> Column:
        signed = F.transform(F.filter("shots", wanted), lambda s: F.when(s["team"].eqNullSafe(F.col("team_id")), s["xg"]).otherwise(-s["xg"]))
        return F.sum(F.coalesce(F.aggregate(signed, F.lit(0.0), lambda total, xg: total + xg), F.lit(0.0)))

    rest = F.greatest(F.coalesce("match_end", F.lit(FULL_TIME)) - F.col("seconds"), F.lit(0))
    totals = rows.groupBy("player_id", "team_id", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        (F.sum("seconds") / 60).alias("minutes_on"),
        (F.sum(rest) / 60).alias("minutes_off"),
        balance(on).alias("xg_difference_on"),
        balance(lambda s: ~on(s)).alias("xg_difference_off"),
    )
    impact = safe_ratio(F.col("xg_difference_on"), F.col("minutes_on")) - safe_ratio(F.col("xg_difference_off"), F.col("minutes_off"))
    return totals.withColumn("impact_per90", 90 * impact)


def player_season_per90(minutes: DataFrame, player_match: DataFrame, dim_match: DataFrame, seasons: DataFrame, min_matches: int = 3) -> DataFrame:
    """Season rates per 90 minutes played, for players with time on the pitch in ``min_matches`` or more matches.

    Per player, team, season and competition. Matches in which a player has no
    events count with their minutes.
    """
    measures = player_match.select("match_id", "team_id", "player_id", *PER_90.values())
    rows = minutes.join(measures, ["match_id", "team_id", "player_id"], "left")
    rows = rows.join(dim_match.select("match_id", "competition_id"), "match_id", "left").join(seasons.select("match_id", "season"), "match_id", "left")
    totals = rows.groupBy("player_id", "team_id", "season", "competition_id").agg(
        F.count(F.lit(1)).alias("matches_played"),
        (F.sum("seconds") / 60).alias("minutes_played"),
        *[F.sum(F.coalesce(F.col(measure), F.lit(0))).alias(measure) for measure in PER_90.values()],
    )
    rates = [round_half_up(safe_ratio(F.col(measure), F.col("minutes_played")) * 90, 2).alias(rate) for rate, measure in PER_90.items()]
    return totals.where(F.col("matches_played") >= min_matches).select(
        "player_id", "team_id", "season", "competition_id", "matches_played", "minutes_played", *rates
    )
