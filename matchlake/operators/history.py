"""Earlier names and countries of players, teams, managers, referees and stadiums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.frames import keep_smallest


def _statement(dimension: str, entity: str, name: str, country: str) -> Column:
    return F.struct(
        F.lit(dimension).alias("dimension"), F.col(entity).alias("entity_id"), F.col(name).alias("name"), F.col(country).alias("country")
    )


def _statements(matches: DataFrame, lineups: DataFrame) -> DataFrame:
    """What each raw row says about each entity, as of the time of its file."""

    def managers(side: str) -> Column:
        stated = F.transform(
            f"{side}_team.managers",
            lambda m: F.struct(F.lit("manager").alias("dimension"), m["id"].alias("entity_id"), m["name"].alias("name"), m["country"]["name"].alias("country")),
        )
        return F.coalesce(stated, F.array().cast("array<struct<dimension:string,entity_id:bigint,name:string,country:string>>"))

    single = [
        *[_statement("team", f"{s}_team.{s}_team_id", f"{s}_team.{s}_team_name", f"{s}_team.country.name") for s in ("home", "away")],
        *[_statement(d, f"{d}.id", f"{d}.name", f"{d}.country.name") for d in ("referee", "stadium")],
    ]
    said = matches.select("file_modified", F.inline(F.concat(F.array(*single), managers("home"), managers("away"))))
    players = lineups.select("file_modified", F.explode("lineup").alias("p"))
    players = players.select("file_modified", _statement("player", "p.player_id", "p.player_name", "p.country.name").alias("s"))
    return said.unionByName(players.select("file_modified", "s.*")).where(F.col("entity_id").isNotNull())


def dimension_history(matches: DataFrame, lineups: DataFrame) -> DataFrame:
    """One row per entity and version of its name and country, with the period in which the version held.

    A version starts with the file that first states it and ends when the next
    one starts; the last one is open. Where files of the same time disagree,
    the smallest name, then country, counts, NULL first. Text is compared as
    it is, so a change of spelling is a change.

    Statements shrink to one per entity and file time, with a map-side
    combine, before an entity's times are put in order.
    """
    entity = ["dimension", "entity_id"]
    stated = keep_smallest(_statements(matches, lineups), [*entity, "file_modified"], ["name", "country"])
    order = Window.partitionBy(*entity).orderBy("file_modified")
    now = F.struct("name", "country")
    changed = stated.withColumn("before", F.lag(now).over(order)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(now))
    versions = changed.withColumn("valid_to", F.lead("file_modified").over(order))
    return versions.select(*entity, F.col("file_modified").alias("valid_from"), "valid_to", "name", "country")
