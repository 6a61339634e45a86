"""The hand-worked match gives the expected player, team, network and check rows."""

from __future__ import annotations

import pytest

from matchlake.operators import quality
from tests.fixtures_worked import worked_tables


@pytest.fixture(scope="module")
def tables(spark):
    return worked_tables(spark)


def test_player_rows(tables):
    rows = {r["player_id"]: r for r in tables.player_match_stats.collect()}
    assert set(rows) == {11, 12, 21}
    p11, p12, p21 = rows[11], rows[12], rows[21]
    assert (p11.passes_attempted, p11.passes_completed, p11.progressive_passes) == (4, 3, 1)
    assert (p12.passes_attempted, p12.progressive_passes) == (0, 2)
    assert (p12.total_shots, p12.total_goals, p12.total_xg) == (1, 1, 0.25)
    assert (p21.dribbles_attempted, p21.dribbles_completed, p21.counterpressures) == (1, 1, 1)
    assert p11.player_name == "Player 11" and p11.team_name == "Team 1"


def test_team_rows(tables):
    rows = {r["team_id"]: r for r in tables.team_match_stats.collect()}
    t1, t2 = rows[1], rows[2]
    assert (t1.match_result, t1.xg_difference, t1.total_passes, t1.total_shots) == ("Win", 0.25, 3, 1)
    assert (t1.total_pressures, t1.possession_pct) == (0, 75.0)
    assert (t2.match_result, t2.xg_difference, t2.total_passes, t2.total_shots) == ("Loss", -0.25, 0, 0)
    assert (t2.total_pressures, t2.possession_pct) == (1, 25.0)


def test_network(tables):
    edges = tables.passing_network.collect()
    assert len(edges) == 1
    e = edges[0]
    assert (e.passer_player_id, e.recipient_player_id, e.pass_count) == (11, 12, 3)
    assert (e.passer_x, e.passer_y) == (35.0, 35.0)
    assert e.recipient_x is None and e.recipient_y is None


def test_checks_and_season_mart(tables):
    report = {r["check_name"]: r["failures"] for r in quality.quality_report(
        tables.stg_events, tables.stg_matches, tables.stg_players,
        tables.player_match_stats, tables.team_match_stats).collect()}
    failing = {k: v for k, v in report.items() if v}
    assert failing == {"stg_events.event_id unique": 1}
    assert len(report) == 15
    assert tables.player_season_aggregates.count() == 0


def test_end_location_and_foul_branching(tables):
    rows = {r["event_id"]: r for r in tables.fact_events.collect()}
    assert rows["e5"].end_location_x == 75.0
    assert rows["e6"].end_location_x == 120.0 and rows["e6"].shot_end_location_y == 40.0
    assert rows["e9"].end_location_x is None and rows["e9"].foul_type is None
    assert rows["e9"].player_id is None
