"""Event facts stored as they arrive, and kept fast by merging small files.

Every load adds a folder of its own and leaves earlier files alone. A ledger
lists the folders in use; it also keeps what a caller wants remembered together
with a load, such as how far it has read its source. Both change in one step,
so a load that stops halfway and runs again adds its rows once.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchlake.operators import star
from matchlake.schemas import raw_schema
from matchlake.sources.ledger import Ledger
from matchlake.sources.sinks import remove_folder

FULL = 256 << 20  # bytes from which a folder counts as large enough
AT_ONCE = 8  # loads whose folders are written at the same time


def stored_rows(raw_events: DataFrame) -> DataFrame:
    """Flattened rows of raw events with their type names, source file and arrival time."""
    names = [F.col("type.name").alias("event_type_name"), star.subtype_name().alias("event_subtype_name")]
    return star.flatten_events(raw_events, extra=[*names, F.col("file_name").alias("source_file"), "file_modified"])


@dataclass
class EventStore:
    """The event facts below a ledger's root.

    Event-type keys are attached on reading, from all types stored so far: a
    type that first arrives late renumbers the keys of every row without
    rewriting any.
    """

    ledger: Ledger
    full: int = FULL
    _made: set[str] = field(default_factory=set)

    @classmethod
    def at(cls, spark: SparkSession, root: str, full: int = FULL) -> EventStore:
        return cls(Ledger(spark, root), full)

    def _write(self, rows: DataFrame) -> str:
        folder = self.ledger.new_folder()
        rows.write.parquet(self.ledger.path(folder))
        self._made.add(folder)
        return folder

    def remembered(self) -> dict:
        """What the last load asked to remember."""
        return self.ledger.latest().get("remember", {})

    @cached_property
    def _schemas(self) -> dict[str, StructType]:
        """Columns of the stored rows and of their event types."""
        rows = stored_rows(self.ledger.spark.createDataFrame([], raw_schema("events")))
        return {"events": rows.schema, "types": star.event_type_pairs_of_flat(rows).schema}

    def load(self, raw_events: DataFrame, remember: dict | None = None) -> None:
        """Add raw events, and replace what is remembered in the same step."""
        self._add([raw_events], remember)

    def load_each(self, arrivals: Iterable[DataFrame]) -> None:
        """Add raw events that arrived one after the other, each as a load of its own.

        Small loads leave most of a cluster idle, so the folders of several are
        written at the same time. They enter the ledger one by one, in order;
        if one fails, those before it stay and none after it enters.
        """
        self._add(arrivals)

    def _add(self, arrivals: Iterable[DataFrame], remember: dict | None = None) -> None:
        newest = (self.ledger.numbers() or [0])[-1]
        record = self.ledger.read(newest) if newest else {"events": [], "types": [], "remember": {}}
        record["remember"] = remember or record["remember"]
        with ThreadPoolExecutor(AT_ONCE) as pool:
            for events, types in pool.map(self._store, arrivals):
                record["events"].append(events)
                record["types"].append(types)
                newest = self.ledger.add(record, newest)

    def _store(self, raw_events: DataFrame) -> tuple[str, str]:
        """Write raw events and their types to new folders."""
        events = self._write(stored_rows(raw_events))
        return events, self._write(star.event_type_pairs_of_flat(self._read("events", [events])))

    def _read(self, kind: str, folders: list[str]) -> DataFrame:
        spark, schema = self.ledger.spark, self._schemas[kind]
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*map(self.ledger.path, folders))

    def rows(self) -> DataFrame:
        """All stored rows as they arrived, with ``source_file`` and ``file_modified``."""
        return self._read("events", self.ledger.latest().get("events", []))

    def event_types(self) -> DataFrame:
        """The event-type dimension over everything stored."""
        return star.dim_event_type_from_pairs(self._read("types", self.ledger.latest().get("types", [])).distinct())

    def fact_events(self) -> DataFrame:
        """The stored rows as event facts, 39 columns, repeats kept."""
        return star.attach_event_type(self.rows(), self.event_types()).select(*star.FACT_EVENTS_COLUMNS)

    def maintain(self) -> int:
        """Merge folders that are smaller than ``full`` and return how many were replaced.

        Rows of a match come to lie together, in as few files as their size
        asks for. Replaced folders leave the ledger in the same step as the
        merged one enters. Those that this object made are then deleted;
        folders of other runs stay on disk, unused, for the storage to expire.
        With fewer than two small folders nothing changes.
        """
        newest = (self.ledger.numbers() or [0])[-1]
        if not newest:
            return 0
        record, replaced = self.ledger.read(newest), []
        for kind in ("events", "types"):
            sizes = {folder: self.ledger.size(folder) for folder in record[kind]}
            small = [folder for folder in record[kind] if sizes[folder] < self.full]
            if len(small) < 2:
                continue
            rows, files = self._read(kind, small), -(-sum(sizes[folder] for folder in small) // self.full)
            if kind == "events":
                rows = rows.repartitionByRange(files, "match_id", "source_file").sortWithinPartitions("match_id")
            else:
                rows = rows.distinct().coalesce(1)
            record[kind] = [folder for folder in record[kind] if folder not in small] + [self._write(rows)]
            replaced += small
        if replaced:
            self.ledger.add(record, newest)
            for folder in self._made.intersection(replaced):
                remove_folder(self.ledger.spark, self.ledger.path(folder))
            self._made.difference_update(replaced)
        return len(replaced)


def arrivals(rows: DataFrame) -> DataFrame:
    """Stored rows and last arrival per match; rows without a match id share one row."""
    return rows.groupBy("match_id").agg(F.count(F.lit(1)).alias("events"), F.max("file_modified").alias("last_arrival"))
