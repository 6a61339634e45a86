"""Sketch-based reports beside exact counts, and the typed load of the star schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlake.plans import jobs
from matchlake.plans.tables import Tables


def test_approximate_players_are_near_the_exact_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = Tables.from_landed(spark, root)
    exact = t.fact_events.join(t.match_seasons, "match_id").groupBy("team_id", "season")
    want = {(row.team_id, row.season): row.n for row in exact.agg(F.count_distinct("player_id").alias("n")).collect()}
    got = {(row.team_id, row.season): row.approx_players for row in jobs.approx_active_players(spark, root).collect()}
    assert want.keys() <= got.keys()
    assert all(got[key] == pytest.approx(n, rel=0.1, abs=1) for key, n in want.items())


def test_xg_quantiles_are_ordered_and_within_range(spark, data_dir):
    rows = jobs.approx_xg_quantiles(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(row.shots > 0 and 0 <= row.xg_p50 <= row.xg_p90 <= 1.1 for row in rows if row.xg_p50 is not None)


def test_typed_tables_hold_every_row_in_declared_types(spark, data_dir):
    from matchlake.plans.star_types import STAR_SCHEMAS  # its types are parsed by a running session

    counts = {row.table_name: row.row_count for row in jobs.typed_star_load(spark, f"{data_dir}/sf0.001").collect()}
    store = jobs.warehouse(spark)
    assert counts == {name: store.read(spark, name).count() for name in STAR_SCHEMAS}
