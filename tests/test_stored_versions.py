"""Stored tables that change in one step: ledgers, the event store, parts by season, and releases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from matchlake.operators import marts
from matchlake.plans import builds, jobs, partitioned
from matchlake.plans.releases import Releases
from matchlake.plans.tables import Tables
from matchlake.sources.event_store import EventStore
from matchlake.sources.ledger import Ledger
from matchlake.sources.raw import read_landed
from tests.helpers import rows_of, same_rows


def files_below(folder: str) -> dict[str, float]:
    """Data files and their modification times."""
    found = (os.path.join(where, name) for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))
    return {path: os.stat(path).st_mtime_ns for path in found}


def test_only_one_of_two_writers_adds_a_record(spark, scratch_dir):
    ledger = Ledger(spark, scratch_dir)
    assert ledger.latest() == {} and ledger.add({"a": 1}) == 1
    assert ledger.add({"a": 2}, after=1) == 2
    with pytest.raises(RuntimeError):
        ledger.add({"a": 3}, after=1)
    assert ledger.latest() == {"a": 2} and ledger.read(1) == {"a": 1}


def test_event_store_grows_and_merges_without_changing_rows(spark, data_dir, scratch_dir, monkeypatch):
    events = read_landed(spark, f"{data_dir}/odd", "events")
    want = rows_of(Tables(spark, events=events).fact_events)
    store = EventStore.at(spark, scratch_dir)
    cuts = [None, *events.selectExpr("inline(transform(percentile_approx(unix_micros(file_modified), array(0.2, 0.5, 0.7)), x -> struct(x)))").toPandas().iloc[:, 0], None]
    for low, high in zip(cuts, cuts[1:]):
        before = files_below(scratch_dir)
        time = F.unix_micros("file_modified")
        store.load(events.where((F.lit(True) if low is None else time > low) & (F.lit(True) if high is None else time <= high)))
        assert before.items() <= files_below(scratch_dir).items()
    assert same_rows(rows_of(store.fact_events()), want)

    with monkeypatch.context() as patch:  # maintenance stopped before its last step
        patch.setattr(Ledger, "add", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            store.maintain()
    assert same_rows(rows_of(store.fact_events()), want)

    scattered = sum(len(files_below(store.ledger.path(folder))) for folder in store.ledger.latest()["events"])
    assert store.maintain() == 8
    merged = files_below(store.ledger.path(store.ledger.latest()["events"][0]))
    assert len(merged) == 1 < scattered and same_rows(rows_of(store.fact_events()), want)
    assert store.maintain() == 0 and merged.items() <= files_below(scratch_dir).items()


def test_arrivals_written_side_by_side_enter_in_order(spark, data_dir, scratch_dir, monkeypatch):
    events = read_landed(spark, f"{data_dir}/sf0.001", "events")
    names = [row[0] for row in events.select("file_name").distinct().orderBy("file_name").collect()] * 2
    store = EventStore.at(spark, scratch_dir)
    store.load_each(events.where(F.col("file_name") == name) for name in names)
    assert store.ledger.numbers() == list(range(1, len(names) + 1)) and store.rows().count() == 2 * events.count()
    for folder, name in zip(store.ledger.latest()["events"], names, strict=True):
        assert [row[0] for row in store._read("events", [folder]).select("source_file").distinct().collect()] == [name]

    whole, write = store.ledger.latest(), EventStore._store
    monkeypatch.setattr(EventStore, "_store", lambda self, rows: write(self, rows) if rows is not None else 1 / 0)
    with pytest.raises(ZeroDivisionError):  # the second of three made-up arrivals fails
        store.load_each([events, None, events])
    assert store.ledger.latest()["events"][:-1] == whole["events"] and store.rows().count() == 3 * events.count()


def test_one_season_reloads_alone(spark, data_dir, scratch_dir):
    t = Tables.from_landed(spark, f"{data_dir}/odd")
    events = partitioned.with_part(t.fact_events, t.dim_match, marts.match_seasons(t.dim_match)).cache()
    parts = partitioned.PartitionedEvents(f"{scratch_dir}/parts", events.schema)
    parts.write(events)
    assert same_rows(rows_of(parts.read(spark)), rows_of(events))
    some = events.where("competition_id is not null and season is not null").select("competition_id", "season").first()
    plan = parts.part(spark, *some)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull" in plan or "PartitionFilters: [(competition_id" in plan
    read = {os.path.dirname(row[0]) for row in parts.part(spark, *some).select("_metadata.file_path").distinct().collect()}
    assert len(read) == 1

    for key, rows in ((some, events.where("event_id > 'a'")), ((None, None), events), (some, events.limit(0))):
        before = {path: time for path, time in files_below(scratch_dir).items()}
        parts.reload(rows, *key)
        changed = {os.path.dirname(path) for path, _ in before.items() ^ files_below(scratch_dir).items()}
        assert len(changed) <= 1
        assert parts.part(spark, *key).count() == rows.where(partitioned.PartitionedEvents._is(*key)).count()
    rest = events.where(~partitioned.PartitionedEvents._is(*some))
    assert same_rows(rows_of(parts.read(spark)), rows_of(rest))
    events.unpersist()


def test_readers_meet_whole_releases_only(spark, data_dir, scratch_dir, monkeypatch):
    raw = Tables.from_landed(spark, f"{data_dir}/sf0.001")
    few = Tables(spark, raw.competitions.limit(3), raw.matches, raw.lineups, raw.events)
    releases = Releases(spark, scratch_dir)
    with pytest.raises(LookupError):
        releases.store()
    assert releases.publish(few) == 1
    first = files_below(scratch_dir)
    with monkeypatch.context() as patch:
        patch.setattr(builds, "marts_build", lambda *_: (_ for _ in ()).throw(OSError("made-up failure")))
        with pytest.raises(OSError):
            releases.publish(raw)
    assert releases.versions() == [1] and releases.store().read(spark, "dim_competition").count() <= 3
    assert releases.publish(raw) == 2 and first.items() <= files_below(scratch_dir).items()
    whole = raw.dim_competition.count()
    assert releases.store().read(spark, "dim_competition").count() == whole > 3
    releases.restore(1)
    assert releases.store().read(spark, "dim_competition").count() <= 3
    current = {(row.version, row.is_current) for row in releases.contents().collect()}
    assert current == {(1, True), (2, False)}


def test_reports_leave_no_copy_of_the_events(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    runs = f"{spark.conf.get('spark.checkpoint.dir')}/matchlake/runs"
    before = files_below(runs)
    for report in (jobs.possession_share, jobs.season_overview, jobs.network_centrality):
        report(spark, root).count()
    assert files_below(runs) == before


def test_catalog_answers_by_name(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {(row.schema_name, row.relation_name): row for row in jobs.catalog_publish(spark, root).collect()}
    assert len(found) == 9 and [row.kind for row in found.values()].count("view") == 5
    t = Tables.from_landed(spark, root)
    for (_, name), row in found.items():
        assert (row.column_count, row.row_count) == (len(getattr(t, name).columns), getattr(t, name).count())
    assert same_rows(rows_of(spark.table("staging.stg_events")), rows_of(t.stg_events))
    assert same_rows(rows_of(spark.table("staging.stg_matches")), rows_of(t.stg_matches))

    matches = spark.table("marts.team_match_stats").count()
    builds.star_schema_load(spark, Tables(spark, t.competitions, t.matches.limit(4), t.lineups, t.events), jobs.warehouse(spark))
    assert spark.table("staging.stg_matches").count() <= 4
    assert spark.table("marts.team_match_stats").count() == matches
