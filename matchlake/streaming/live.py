"""Structured Streaming jobs over arriving raw files.

All three jobs read raw files as a file stream (in modification-time order)
and handle each micro-batch in ``foreachBatch``:

* ``ingest_events`` appends the flattened events to the :class:`EventLog`;
* ``live_scoreboard`` also recomputes goals, own goals, shoot-out goals and
  shots for every match the batch holds rows of;
* ``live_team_match_stats`` reads event and match files as one stream and
  recomputes team-per-match statistics for those matches.

Recomputing whole matches from the stored log, instead of adding increments
to running totals, is what makes late and repeated files safe: a re-sent
file or a restarted batch yields the same rows again rather than counts
added twice. A batch adds the new rows of its matches to the live table, and
readers take each match's rows from the last batch that touched it. Batches are
keyed by their id, so a batch replayed from the checkpoint after a failure
replaces its own earlier output. No watermark drops anything, so files that
arrive months after their match still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlake.operators import marts, reports, staging, star
from matchlake.schemas import raw_schema
from matchlake.sources.raw import raw_file_name
from matchlake.sources.sinks import TableStore
from matchlake.streaming.event_log import DEFAULT_BUCKETS, EventLog, match_bucket, of_matches, path_exists, write_partitions


def file_stream(
    spark: SparkSession,
    source_dir: str,
    family: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of raw rows of one family from files landing in ``source_dir``.

    Parquet files carry ``file_name`` and ``file_modified`` columns; JSON
    files get them from the scan's file metadata.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(raw_schema(family)).parquet(source_dir)
    df = reader.schema(raw_schema(family, with_file_columns=False)).option("multiLine", True).json(source_dir)
    return df.select(
        raw_file_name(F.col("_metadata.file_path"), family).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        *[c for c in df.columns],
    )


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------ event ingest


def ingest_events(
    events_stream: DataFrame, log: EventLog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving event to the stored event log, exactly once per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)

    return _start(events_stream, handle, checkpoint, available_now)


# -------------------------------------------------------------- scoreboard


def scoreboard_of(spark: SparkSession, log: EventLog, matches: DataFrame) -> DataFrame:
    """Goals, own goals, shoot-out goals and shots per match and team of some matches."""
    types = log.event_types(spark)
    rows = reports.goal_count_rows(staging.stg_events(log.fact_events(spark, matches)), types)
    counts = reports.team_goal_counts(rows, types)
    per_match = Window.partitionBy("match_id")
    oga_total = F.sum("own_goals_against").over(per_match)
    return counts.select(
        "match_id",
        "team_id",
        "goals",
        (oga_total - F.col("own_goals_against")).alias("own_goals_for"),
        "shootout_goals",
        "shots",
    )


def live_scoreboard(
    events_stream: DataFrame,
    log: EventLog,
    store: TableStore,
    checkpoint: str,
    name: str = "live_scoreboard",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a per-match, per-team scoreboard current as event files stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log.write_batch(batch, batch_id)
        touched = log.matches(spark).where(F.col("batch") == batch_id).select("match_id")
        write_current(scoreboard_of(spark, log, touched), touched, store.path(name), batch_id)

    return _start(events_stream, handle, checkpoint, available_now)


def write_current(rows: DataFrame, matches: DataFrame, path: str, batch_id: int) -> None:
    """Add what a batch makes of its matches to a live table; a match without result rows gets one that is not ``found``."""
    rows = rows.withColumnRenamed("match_id", "of").withColumn("found", F.lit(True))
    rows = matches.join(rows, F.col("match_id").eqNullSafe(F.col("of")), "left").drop("of")
    write_partitions(rows.withColumn("batch", F.lit(int(batch_id)).cast("bigint")), path, ["batch"])


def read_live_table(spark: SparkSession, store: TableStore, name: str) -> DataFrame:
    """Current rows of a live table: those that the last batch with rows of their match made."""
    latest = F.max("batch").over(Window.partitionBy("match_id"))
    rows = spark.read.parquet(store.path(name)).withColumn("latest", latest)
    return rows.where("batch = latest and found").drop("found", "batch", "latest")


# ------------------------------------------------------ team match stats


class MatchLog:
    """Stored received match records, partitioned by match bucket and batch."""

    def __init__(self, store: TableStore, name: str = "match_log", buckets: int = DEFAULT_BUCKETS):
        self.store, self.name, self.buckets = store, name, buckets

    @property
    def path(self) -> str:
        return self.store.path(self.name)

    def write_batch(self, matches: DataFrame, batch_id: int) -> None:
        rows = matches.withColumn("bucket", match_bucket(F.col("match_id"), self.buckets))
        rows = rows.withColumn("batch", F.lit(int(batch_id)).cast("bigint")).persist()
        try:
            if not rows.isEmpty():
                write_partitions(rows, self.path, ["bucket", "batch"])
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All received records, with the batch that brought them."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], raw_schema("matches").add("batch", "long"))
        return spark.read.schema(raw_schema("matches").add("bucket", "integer").add("batch", "long")).parquet(self.path).drop("bucket")


LIVE_TEAM_COLUMNS = [
    "match_id", "team_id", "opponent_team_id", "match_result", "total_team_xg",
    "total_team_goals", "total_passes", "total_shots", "total_pressures", "possession_pct",
]


def team_stats_of(spark: SparkSession, log: EventLog, records: DataFrame, distinct: DataFrame) -> DataFrame:
    """team_match_stats rows of the matches that have these records and deduplicated events."""
    fixtures = marts.team_fixtures(staging.stg_matches(star.dim_match(records)))
    dim_team = star.dim_team(records)
    types = log.event_types(spark) if log.exists(spark) else star.dim_event_type_from_pairs(
        star.event_type_pairs_of_flat(distinct.select(
            F.lit(None).cast("bigint").alias("source_type_id"),
            F.lit(None).cast("string").alias("event_type_name"),
            F.lit(None).cast("bigint").alias("source_subtype_id"),
            F.lit(None).cast("string").alias("event_subtype_name"),
        ))
    )
    totals = marts.team_match_totals(marts.player_match_measures(distinct, types))
    possession = marts.possession_share(distinct)
    stats = marts.team_match_stats(fixtures, totals, possession, dim_team)
    return stats.select(*LIVE_TEAM_COLUMNS)


def envelope(stream: DataFrame, family: str) -> DataFrame:
    """Wrap raw rows of any family into one common shape, so families share one stream."""
    payload = [c for c in stream.columns if c not in ("file_name", "file_modified")]
    return stream.select(
        F.lit(family).alias("family"),
        "file_name",
        "file_modified",
        F.to_json(F.struct(*payload)).alias("payload"),
    )


def open_envelope(batch: DataFrame, family: str) -> DataFrame:
    """Raw rows of one family back from the common stream shape."""
    schema = raw_schema(family, with_file_columns=False)
    rows = batch.where(F.col("family") == family)
    return rows.select("file_name", "file_modified", F.from_json("payload", schema).alias("p")).select(
        "file_name", "file_modified", "p.*"
    )


def live_team_match_stats(
    events_stream: DataFrame,
    matches_stream: DataFrame,
    log: EventLog,
    matches: MatchLog,
    store: TableStore,
    checkpoint: str,
    name: str = "live_team_match_stats",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep team-per-match statistics current while event and match files stream in.

    Both families travel in one stream, so each micro-batch sees a consistent
    state of both logs; a late file for a match rewrites that match's two
    rows rather than adding rows.
    """
    stream = envelope(events_stream, "events").unionByName(envelope(matches_stream, "matches"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            log.write_batch(open_envelope(batch, "events"), batch_id)
            matches.write_batch(open_envelope(batch, "matches"), batch_id)
        finally:
            batch.unpersist()
        records, now = matches.read(spark), F.col("batch") == batch_id
        touched = log.matches(spark).where(now).select("match_id").union(records.where(now).select("match_id")).distinct()
        records = of_matches(records.drop("batch"), touched)
        distinct = staging.distinct_events(staging.stg_events(log.fact_events(spark, touched))).persist()  # read three times
        try:
            write_current(team_stats_of(spark, log, records, distinct), touched, store.path(name), batch_id)
        finally:
            distinct.unpersist()

    return _start(stream, handle, checkpoint, available_now)
