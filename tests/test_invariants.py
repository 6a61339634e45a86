"""Invariants of the marts on a real table folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchlake.plans.tables import Tables
from matchlake.sources.raw import read_landed
from tests.helpers import rows_of, same_rows


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables.from_landed(spark, f"{data_dir}/sf0.01")


def test_two_team_rows_per_match(tables):
    per_match = tables.team_match_stats.groupBy("match_id").count()
    assert per_match.where(F.col("count") != 2).count() == 0
    assert per_match.count() == tables.dim_match.count()


def test_xg_differences_cancel_and_possession_sums_to_100(tables):
    sums = tables.team_match_stats.groupBy("match_id").agg(
        F.sum("xg_difference").alias("xg"), F.sum("possession_pct").alias("pct"),
        F.count("possession_pct").alias("n"))
    for r in sums.collect():
        if r.xg is not None:
            assert abs(r.xg) < 1e-9
        if r.n == 2:
            assert abs(r.pct - 100) <= 0.011


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    base = Tables.from_landed(spark, root)
    shuffled = Tables(
        spark,
        competitions=read_landed(spark, root, "competitions").repartition(5),
        matches=read_landed(spark, root, "matches").repartition(3),
        lineups=read_landed(spark, root, "lineups").repartition(4),
        events=read_landed(spark, root, "events").repartition(13),
    )
    for name in ["dim_event_type", "dim_team", "dim_player", "player_match_stats",
                 "team_match_stats", "passing_network", "player_season_aggregates"]:
        assert same_rows(rows_of(getattr(base, name)), rows_of(getattr(shuffled, name))), name
