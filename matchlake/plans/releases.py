"""Complete refreshes kept side by side as versions, with one of them current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import builds
from matchlake.plans.tables import MART_TABLES, STAR_TABLES, Tables
from matchlake.sources.ledger import Ledger
from matchlake.sources.sinks import TableStore

RELEASED = [*STAR_TABLES, *MART_TABLES, builds.STYLE_TABLE]


class Releases:
    """Versions of all published tables below one root.

    A refresh fills a folder of its own and becomes current only when all its
    tables are complete. Readers who name no version always get the tables of
    one and the same refresh; a refresh that stops halfway gets no number.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.ledger = spark, Ledger(spark, root)

    def publish(self, raw: Tables) -> int:
        """Run the whole refresh over ``raw`` as a new version, make it current and return its number."""
        folder = self.ledger.new_folder()
        builds.monthly_refresh(self.spark, raw, TableStore(self.ledger.path(folder)))
        record = self.ledger.latest()
        versions = [*record.get("versions", []), folder]
        self.ledger.add({"versions": versions, "current": len(versions)})
        return len(versions)

    def versions(self) -> list[int]:
        return list(range(1, len(self.ledger.latest().get("versions", [])) + 1))

    def current(self) -> int | None:
        return self.ledger.latest().get("current")

    def restore(self, version: int) -> None:
        """Make an earlier (or later) version current again, as it was stored."""
        record = self.ledger.latest()
        if not 1 <= version <= len(record.get("versions", [])):
            raise ValueError(f"there is no version {version}")
        self.ledger.add({**record, "current": version})

    def store(self, version: int | None = None) -> TableStore:
        """The tables of a version, by default the current one. Keep the store to read several tables of one version."""
        record = self.ledger.latest()
        if not record:
            raise LookupError("nothing has been published yet")
        return TableStore(self.ledger.path(record["versions"][(version or record["current"]) - 1]))

    def contents(self) -> DataFrame:
        """Rows of every table in every version, and which version is current."""
        current, parts = self.current(), []
        for version in self.versions():
            counts = builds.table_counts(self.spark, self.store(version), RELEASED).collect()  # one row per table
            parts += [(version, row.table_name, row.row_count, version == current) for row in counts]
        return self.spark.createDataFrame(parts, "version int, table_name string, row_count bigint, is_current boolean")
