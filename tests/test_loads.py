"""Streaming ingest, live tables and incremental loads end equal to the batch results,
also across a restart, late files and repeated files."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from matchlake.plans.tables import Tables
from matchlake.sources.sinks import TableStore
from matchlake.streaming import live
from matchlake.streaming.event_log import EventLog
from tests.helpers import rows_of, same_rows


def _split_files(root, table):
    t = pq.read_table(f"{root}/{table}.parquet")
    names = t.column("file_name").to_pylist()
    groups = {}
    for i, n in enumerate(names):
        groups.setdefault(n, []).append(i)
    files = [(max(t.take(pa.array(ix)).column("file_modified").to_pylist()), n, t.take(pa.array(ix)))
             for n, ix in groups.items()]
    return sorted(files, key=lambda x: (x[0], x[1]))


def _land(files, folder, start):
    os.makedirs(folder, exist_ok=True)
    for i, (modified, _, part) in enumerate(files, start):
        path = f"{folder}/f{i:05d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (modified.timestamp(), modified.timestamp()))


def _drain(q):
    q.awaitTermination()
    assert q.exception() is None


FACT_COLS = ["event_id", "match_id", "team_id", "player_id", "event_type_sk", "period", "minute",
             "second", "duration", "shot_xg", "foul_type", "end_location_x"]


def test_a_batch_recomputes_only_its_own_matches(spark, data_dir, scratch_dir):
    store = TableStore(f"{scratch_dir}/store")
    files = _split_files(f"{data_dir}/sf0.001", "match_events")
    _land([*files, files[0]], f"{scratch_dir}/events", 0)  # the first file is delivered a second time
    stream = live.file_stream(spark, f"{scratch_dir}/events", "events", max_files_per_trigger=1)
    _drain(live.live_scoreboard(stream, EventLog(store, buckets=1), store, f"{scratch_dir}/ckpt"))
    written = spark.read.parquet(store.path("live_scoreboard")).groupBy("batch").agg(F.countDistinct("match_id").alias("n"))
    assert [row.n for row in written.collect()] == [1] * (len(files) + 1)
    board = live.read_live_table(spark, store, "live_scoreboard")
    assert board.count() == board.select("match_id", "team_id").distinct().count() > 0


def test_live_team_match_stats_equal_batch(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.001"
    store = TableStore(f"{scratch_dir}/store")
    log, matches = EventLog(store, buckets=4), live.MatchLog(store, buckets=4)
    _land(_split_files(root, "match_events"), f"{scratch_dir}/events", 0)
    _land(_split_files(root, "match_records"), f"{scratch_dir}/matches", 0)
    q = live.live_team_match_stats(
        live.file_stream(spark, f"{scratch_dir}/events", "events", max_files_per_trigger=1),
        live.file_stream(spark, f"{scratch_dir}/matches", "matches", max_files_per_trigger=1),
        log, matches, store, f"{scratch_dir}/ckpt")
    _drain(q)
    got = live.read_live_table(spark, store, "live_team_match_stats")
    want = Tables.from_landed(spark, root).team_match_stats.select(*live.LIVE_TEAM_COLUMNS)
    assert same_rows(rows_of(got, live.LIVE_TEAM_COLUMNS), rows_of(want, live.LIVE_TEAM_COLUMNS))
