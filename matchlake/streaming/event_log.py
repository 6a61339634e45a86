"""The stored log of received events behind the live tables.

Received raw events are flattened and stored with their type names, the
source file name and a ``bucket`` of their match. Every batch has a folder of
its own, a partition of the table, in which rows stay in the order of the raw files.
Writing the same batch twice (a micro-batch replayed after a restart)
therefore replaces rather than duplicates it. A small table lists the matches
of every batch, so jobs that need some matches read only the batches that hold
rows of them, and of these only the pages with their buckets.

Each folder is written as a plain table: a write that also divides the rows
into partitions sorts them first, which takes several times as long for rows this wide.

The event-type key is attached when the log is read, from the type pairs of
everything received so far, so a type first seen in a late file numbers the
keys of all stored rows consistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators import star
from matchlake.schemas import raw_schema
from matchlake.sources.sinks import TableStore

# Number of match buckets: late rows of a match are joined by reading its bucket in earlier batches.
DEFAULT_BUCKETS = 8


def match_bucket(match_id: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a row's match. All rows of a match share a bucket; rows without a readable match id share one."""
    return F.pmod(F.xxhash64(match_id), F.lit(buckets)).cast("int")


def log_rows(raw_events: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Flattened rows to store in the log for a frame of raw events."""
    flat = star.flatten_events(
        raw_events,
        extra=[
            F.col("type.name").alias("event_type_name"),
            star.subtype_name().alias("event_subtype_name"),
            F.col("file_name").alias("source_file"),
        ],
    )
    return flat.withColumn("bucket", match_bucket(F.col("match_id"), buckets))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions ``df`` holds rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def of_matches(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """The rows of the given matches (match_id); a NULL id stands for all rows without one."""
    wanted = F.broadcast(matches.select(F.col("match_id").alias("wanted")))
    return rows.join(wanted, F.col("match_id").eqNullSafe(F.col("wanted")), "left_semi")


class EventLog:
    """Stored received events below ``store`` under the table name ``name``."""

    def __init__(self, store: TableStore, name: str = "event_log", buckets: int = DEFAULT_BUCKETS):
        self.store = store
        self.name = name
        self.buckets = buckets

    @property
    def path(self) -> str:
        return self.store.path(self.name)

    @property
    def types_path(self) -> str:
        """Distinct type pairs (with spellings) seen by each batch: a small table."""
        return self.store.path(f"{self.name}_types")

    @property
    def matches_path(self) -> str:
        """The matches of each batch and their buckets: a small table."""
        return self.store.path(f"{self.name}_matches")

    def write_batch(self, raw_events: DataFrame, batch_id: int) -> None:
        """Store one batch of raw events, replacing any earlier write of the same batch."""
        if raw_events.isEmpty():
            return
        batch = F.lit(int(batch_id)).cast("bigint")
        folder = f"{self.path}/batch={int(batch_id)}"
        log_rows(raw_events, self.buckets).write.mode("overwrite").parquet(folder)
        rows = self._batches(raw_events.sparkSession, [folder])
        write_partitions(star.event_type_pairs_of_flat(rows).withColumn("batch", batch), self.types_path, ["batch"])
        write_partitions(rows.select("match_id", "bucket", "batch").distinct(), self.matches_path, ["batch"])

    def _batches(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """The stored rows in these folders of the log; without any, an empty frame."""
        empty = log_rows(spark.createDataFrame([], raw_schema("events")), self.buckets).withColumn("batch", F.lit(0).cast("bigint"))
        return spark.read.schema(empty.schema).option("basePath", self.path).parquet(*paths) if paths else empty

    def matches(self, spark: SparkSession) -> DataFrame:
        """match_id, bucket and batch of everything received: one row per match and batch."""
        schema = "match_id bigint, bucket int, batch bigint"
        if not path_exists(spark, self.matches_path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.matches_path)

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession, matches: DataFrame | None = None) -> DataFrame:
        """The stored rows, optionally only those of some matches (match_id)."""
        if matches is None:
            return spark.read.parquet(self.path)
        parts = of_matches(self.matches(spark), matches).select("bucket", "batch").distinct().collect()
        rows = self._batches(spark, [f"{self.path}/batch={batch}" for batch in sorted({part.batch for part in parts})])
        return of_matches(rows.where(F.col("bucket").isin(sorted({part.bucket for part in parts}))), matches)

    def event_types(self, spark: SparkSession) -> DataFrame:
        """The event-type dimension over everything received so far."""
        pairs = spark.read.parquet(self.types_path).drop("batch").distinct()
        return star.dim_event_type_from_pairs(pairs)

    def fact_events(self, spark: SparkSession, matches: DataFrame | None = None) -> DataFrame:
        """fact_events over the stored rows, or those of some matches, keyed against all types received.

        Before anything has been stored this is an empty, typed frame.
        """
        if not self.exists(spark):
            empty = log_rows(spark.createDataFrame([], raw_schema("events")), self.buckets)
            pairs = star.event_type_pairs_of_flat(empty)
            joined = star.attach_event_type(empty, star.dim_event_type_from_pairs(pairs))
        else:
            joined = star.attach_event_type(self.read(spark, matches), self.event_types(spark))
        return joined.select(*star.FACT_EVENTS_COLUMNS)
