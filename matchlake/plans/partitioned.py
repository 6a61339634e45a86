"""Event facts divided by competition and season, so that a season can be read or reloaded alone."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.streaming.event_log import write_partitions

PART = ["competition_id", "season"]
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # folder name of a NULL


def with_part(fact_events: DataFrame, dim_match: DataFrame, seasons: DataFrame) -> DataFrame:
    """Event facts with their match's competition and season; both are NULL for an unknown match."""
    parts = dim_match.select("match_id", "competition_id").join(seasons.select("match_id", "season"), "match_id", "left")
    return fact_events.join(parts.where("match_id is not null"), "match_id", "left").select(*fact_events.columns, *PART)


class PartitionedEvents:
    """Stored event facts with one folder per competition and season.

    Reads declare all types, so that NULL parts and season texts come back as
    they were; a filter on competition and season opens only their files.
    """

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path, schema

    def write(self, events: DataFrame) -> None:
        """Store all parts anew; ``events`` comes from :func:`with_part`."""
        self._grouped(events).write.mode("overwrite").partitionBy(*PART).parquet(self.path)

    @staticmethod
    def _grouped(events: DataFrame) -> DataFrame:
        # A part's rows meet in few files; adaptive execution splits parts that are too large for one task.
        return events.hint("rebalance", *PART)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def part(self, spark: SparkSession, competition_id: int | None, season: str | None) -> DataFrame:
        """The rows of one part."""
        return self.read(spark).where(self._is(competition_id, season))

    @staticmethod
    def _is(competition_id: int | None, season: str | None):
        known = [(F.col("competition_id"), competition_id), (F.col("season"), season)]
        return known[0][0].eqNullSafe(F.lit(known[0][1])) & known[1][0].eqNullSafe(F.lit(known[1][1]))

    def reload(self, events: DataFrame, competition_id: int | None, season: str | None) -> None:
        """Replace one part by its rows among ``events``; files of other parts stay as they are."""
        rows = events.where(self._is(competition_id, season))
        if rows.isEmpty():
            names = [NO_VALUE if value is None else quote(str(value), safe="") for value in (competition_id, season)]
            folder = "/".join(f"{column}={name}" for column, name in zip(PART, names, strict=True))
            rows.drop(*PART).write.mode("overwrite").parquet(f"{self.path}/{folder}")
        else:
            write_partitions(self._grouped(rows), self.path, PART)


def part_sizes(stored: DataFrame) -> DataFrame:
    """Matches and rows of every stored part."""
    return stored.groupBy(*PART).agg(F.count_distinct("match_id").alias("matches"), F.count(F.lit(1)).alias("events"))
