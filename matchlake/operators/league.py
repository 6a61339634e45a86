"""League tables: points won beside the points that each team's chances deserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def goal_chances(chances: Column) -> Column:
    """Probability of 0, 1, 2 ... goals from independent shots with these chances."""
    none = F.array(F.lit(0.0))

    def after(before: Column, chance: Column) -> Column:
        return F.zip_with(F.concat(before, none), F.concat(none, before), lambda miss, hit: miss * (1 - chance) + hit * chance)

    return F.aggregate(chances, F.array(F.lit(1.0)), after)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def expected_points(own: Column, other: Column) -> Column:
    """3 x the probability of more goals than the opponent + that of equally many, from two lists of goal chances."""
    won = F.transform(own, lambda chance, goals: chance * _total(F.slice(other, 1, goals)))
    level = F.zip_with(own, other, lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    return 3 * _total(won) + _total(level)


def expected_points_table(matches: DataFrame, seasons: DataFrame, events: DataFrame, shots: DataFrame) -> DataFrame:
    """League tables of every competition and season, with expected points from the xG of each match's shots.

    ``matches`` are staged matches; those without both scores or two different
    teams are left out. ``shots`` are distinct staged shots. Matches without
    any of the staged ``events`` count in the table, but neither in the
    expected points nor in the points compared with them.
    """
    played = matches.where("home_score is not null and away_score is not null and home_team_id != away_team_id")
    played = played.join(seasons.select("match_id", "season"), "match_id", "left")
    chance = F.least(F.greatest(F.coalesce("shot_xg", F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    sides = shots.where(F.col("period").between(1, 4)).groupBy("match_id", "team_id").agg(goal_chances(F.array_sort(F.collect_list(chance))).alias("goals"))
    covered = events.select("match_id").distinct().withColumn("covered", F.lit(True))
    rows = played.join(covered, "match_id", "left")
    for side in ("home", "away"):
        found = sides.select("match_id", F.col("team_id").alias(f"{side}_team_id"), F.col("goals").alias(f"{side}_goals"))
        rows = rows.join(found, ["match_id", f"{side}_team_id"], "left").withColumn(f"{side}_goals", F.coalesce(f"{side}_goals", F.array(F.lit(1.0))))

    def result(side: str, other: str) -> Column:
        ahead = F.col(f"{side}_score") - F.col(f"{other}_score")
        points = F.when(ahead > 0, 3).when(ahead == 0, 1).otherwise(0).cast("long")
        deserved = F.when(F.col("covered"), expected_points(F.col(f"{side}_goals"), F.col(f"{other}_goals"))).otherwise(0.0)
        return F.struct(
            F.col(f"{side}_team_id").alias("team_id"), ahead.alias("ahead"), points.alias("points"),
            F.when(F.col("covered"), points).otherwise(0).alias("compared"), deserved.alias("deserved"),
        )

    rows = rows.select("competition_id", "season", F.inline(F.array(result("home", "away"), result("away", "home"))))
    table = rows.groupBy("competition_id", "season", "team_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("points").alias("points"), F.sum("ahead").alias("goal_difference"),
        F.sum("deserved").alias("expected_points"), F.sum("compared").alias("compared"),
    )
    best = Window.partitionBy("competition_id", "season").orderBy(F.desc("points"), F.desc("goal_difference"))
    return table.select(
        "competition_id", "season", "team_id", "matches", "points", "goal_difference", F.rank().over(best).alias("position"),
        "expected_points", (F.col("compared") - F.col("expected_points")).alias("points_over_expected"),
    )
