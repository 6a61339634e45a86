"""Checks fire on planted defects; stored builds replace their tables and rerun identically;
plans carry no Python UDF and broadcast the type lookup."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlake.operators import quality
from matchlake.plans import builds
from matchlake.plans.tables import MART_TABLES, STAR_TABLES, Tables
from matchlake.sources.sinks import TableStore
from tests.helpers import rows_of


def test_planted_defects_are_found(spark, data_dir):
    t = Tables.from_landed(spark, f"{data_dir}/sf0.001")
    stg = t.stg_events
    # made-up defects: a NULL event id, an orphan match and an xG above 1
    broken = stg.limit(3).select(
        F.lit(None).cast("string").alias("event_id"), *[c for c in stg.columns if c != "event_id"]
    ).unionByName(stg.limit(1).withColumn("match_id", F.lit(-5).cast("bigint"))).unionByName(
        stg.limit(1).withColumn("shot_xg", F.lit(1.5))
    )
    bad = stg.unionByName(broken)
    assert quality.check_event_not_null(bad).where(F.col("missing") == "event_id").count() >= 3
    assert quality.check_event_match_relationship(bad, t.stg_matches).where(F.col("match_id") == -5).count() == 1
    assert quality.check_shot_xg_range(bad).where(F.col("shot_xg") == 1.5).count() == 1
    tms = t.team_match_stats.withColumn(
        "match_result", F.when(F.col("team_id") == F.col("team_id"), F.lit("Won"))
    ).withColumn("possession_pct", F.lit(101.0))
    checks = {r["check"] for r in quality.check_team_match_values(tms).collect()}
    assert checks == {"match_result accepted", "possession_pct range"}
    styles = spark.createDataFrame([], "TEAM_NAME string, SEASON string")
    problems = {(r.problem, r.item) for r in quality.check_style_input(styles).collect()}
    assert ("empty table", None) in problems and ("missing column", "MANAGER_NAME") in problems


def test_builds_replace_and_rerun_identically(spark, data_dir, scratch_dir):
    store = TableStore(f"{scratch_dir}/warehouse")
    raw = Tables.from_landed(spark, f"{data_dir}/sf0.001")
    first = {r.table_name: r.row_count for r in builds.monthly_refresh(spark, raw, store).collect()}
    assert set(first) == set(STAR_TABLES) | set(MART_TABLES) | {"team_styles"}
    assert first["fact_events"] == raw.fact_events.count()
    assert first["player_match_stats"] == raw.player_match_stats.count()
    before = rows_of(store.read(spark, "player_match_stats"))
    again = {r.table_name: r.row_count for r in builds.monthly_refresh(spark, raw, store).collect()}
    assert again == first
    assert rows_of(store.read(spark, "player_match_stats")) == before
    styles = store.read(spark, "team_styles")
    assert all(c == c.upper() for c in styles.columns)
    report = store.read(spark, "quality_report")
    assert report.count() == 15


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_and_broadcast_types(spark, data_dir):
    t = Tables.from_landed(spark, f"{data_dir}/sf0.001")
    for df in [t.fact_events, t.player_match_stats, t.team_match_stats, t.passing_network]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in _plan(t.fact_events) or "BroadcastNestedLoopJoin" not in _plan(t.fact_events)
    assert "Broadcast" in _plan(t.fact_events)
