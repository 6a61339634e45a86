"""Minutes, threat, possessions and pressing on hand-worked matches. All players and events are made up."""

from __future__ import annotations

import numpy as np
import pytest

from matchlake.operators import minutes, possessions, threat
from matchlake.plans.tables import Tables
from tests.helpers import event, frame, ref, rows_of

MATCH = "events/7.json"
RECORD = {
    "file_name": "matches/1/2.json", "match_id": 7, "match_date": "2021-09-01",
    "competition": {"competition_id": 11, "country_name": None, "competition_name": None},
    "season": {"season_id": 4, "season_name": "2021/2022"},
}


def model(spark, events=(), lineups=()) -> Tables:
    for i, row in enumerate(events):
        row["id"] = row["id"] or f"e{i}"
    return Tables(
        spark, matches=frame(spark, "matches", [RECORD]), events=frame(spark, "events", list(events)), lineups=frame(spark, "lineups", list(lineups))
    )


def sheet(spells: dict, file_name: str = "lineups/7.json", team: int = 1) -> dict:
    def spell(start, stop):
        return {"position_id": 1, "position": "Goalkeeper", "from": start, "to": stop, "start_reason": None, "end_reason": None}

    players = [
        {"player_id": player, "player_name": str(player), "player_nickname": None, "jersey_number": 1, "country": None, "positions": [spell(*s) for s in listed]}
        for player, listed in spells.items()
    ]
    return {"file_name": file_name, "team_id": team, "team_name": "T", "lineup": players}


def test_minutes_count_covered_time_once(spark):
    spells = {
        1: [("00:00", None)],
        2: [("00:00", "30:00"), ("20:00", "40:30"), ("35:00", "36:00")],
        3: [("10:00", "20:00"), ("10:00", "20:00"), ("50:00", "60:00")],
        4: [("70:00", "70:00"), (None, "20:00"), ("half time", None), ("60:00", "10:00"), ("10:75", "20:00")],
        5: [("80:00", "soon"), ("100:00", None)],
        6: [],
    }
    events = [event(None, MATCH, 1, 1, 30, "Pass", minute=104, second=30, period=4), event(None, MATCH, 1, 1, 16, "Shot", minute=120, period=5)]
    t = model(spark, events, [sheet(spells), sheet({2: [("00:00", "10:00")]}), sheet({1: [("00:00", None)]}, "lineups/8.json"), sheet({1: [("00:00", None)]}, "lineups/7 (1).json")])
    got = minutes.player_minutes(t.lineups, minutes.match_ends(t.stg_events))
    found = {(row.match_id, row.player_id): row.minutes for row in got.collect()}
    assert found == {(7, 1): 104.5, (7, 2): 40.5, (7, 3): 20.0, (7, 5): 4.5, (8, 1): 90.0}


def test_rates_use_minutes_of_matches_without_events(spark):
    played = spark.createDataFrame([(m, 1, 9, 2700, 45.0) for m in (1, 2, 3)] + [(1, 1, 8, 60, 1.0)], "match_id long, team_id long, player_id long, seconds long, minutes double")
    names = ", ".join(f"{column} double" for column in minutes.PER_90.values())
    stats = spark.createDataFrame([(1, 1, 9, 2.0, 0.5, 3.0, 10.0, 1.0, 0.0), (2, 2, 9, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0)], f"match_id long, team_id long, player_id long, {names}")
    matches = spark.createDataFrame([(1, 3), (2, 3), (3, 3)], "match_id long, competition_id long")
    seasons = spark.createDataFrame([(m, "2021/2022") for m in (1, 2, 3)], "match_id long, season string")
    assert [tuple(row) for row in minutes.player_season_per90(played, stats, matches, seasons).collect()] == [
        (9, 1, "2021/2022", 3, 3, 135.0, 1.33, 0.33, 2.0, 6.67, 0.67, 0.0)
    ]


@pytest.mark.parametrize("loop", [False, True])
def test_cell_values_equal_plain_iteration(loop):
    rng = np.random.default_rng(4)
    moves = rng.integers(0, 5, (96, 96)).astype(float)
    goals, lost = rng.integers(0, 3, 96).astype(float), rng.integers(1, 9, 96)
    if loop:  # three cells that only pass among themselves and never lose the ball
        moves[:3] = 0
        moves[[0, 1, 2], [1, 2, 0]] = 4
        goals[:3] = lost[:3] = 0
        moves[5], goals[5], lost[5] = 0, 0, 0  # nothing happens here
    actions = moves.sum(axis=1) + goals + lost
    values = np.zeros(96)
    for _ in range(5000):
        values = np.divide(goals + moves @ values, actions, out=np.zeros(96), where=actions > 0)
    found = threat.solve_values(actions, goals, moves)
    assert np.allclose(found, values, atol=1e-9) and (found[:3] == 0).all() == loop


def test_threat_of_moves_between_cells(spark):
    def move(kind, player, start, end, **more):
        return event(None, MATCH, 1, player, 30 if kind == "pass" else 43, kind.title(), location=start, **{kind: {"end_location": end, **more}})

    def shot(outcome, period=1):
        return event(None, MATCH, 1, 3, 16, "Shot", location=[115.0, 40.0], period=period, shot={"outcome": ref(1, outcome), "xg": 0.1})

    events = [
        shot("Goal"), shot("Saved"), shot("Goal", period=5),
        move("pass", 1, [50.0, 40.0], [115.0, 45.0]),  # to the shooting cell
        move("carry", 1, [115.0, 40.0], [120.0, 80.0]),  # beyond the edge: the corner cell, a loss
        move("pass", 2, [50.0, 40.0], [10.0, 10.0], outcome=ref(9, "Incomplete")),
        move("pass", 2, [50.0, 40.0], None), move("pass", None, [50.0, 49.9], [50.0, 40.0]),
    ]
    t = model(spark, events)
    actions = threat.ball_actions(t.distinct_events, t.dim_event_type)
    values = threat.cell_values(spark, actions)
    worth = {row.cell: (row.actions, row.goals, row.value) for row in values.collect()}
    # Cell 92 (x 110, y 40): a goal in three actions. Cell 44 (x 50, y 40): to 92, to itself, and lost: v = (1/3 + v) / 3.
    assert len(worth) == 96 and worth[92] == (3, 1, pytest.approx(1 / 3)) and worth[44] == (3, 0, pytest.approx(1 / 6))
    assert worth[95] == (0, 0, 0.0)
    got = [tuple(row) for row in threat.player_threat(actions, values, t.match_seasons).collect()]
    assert got == [(1, 1, "2021/2022", 2, pytest.approx(1 / 6))]


def test_possession_credits_each_player_once(spark):
    def touch(player, team=1, possession=1, kind=(30, "Pass"), **more):
        row = event(None, MATCH, team, player, *kind, possession_team=1, **more)
        row["possession"] = possession
        return row

    def shot(player, xg, possession=1):
        return touch(player, possession=possession, kind=(16, "Shot"), shot={"xg": xg})

    repeated = shot(3, 0.2)
    repeated["id"] = "again"
    events = [
        touch(1), touch(1), touch(2), repeated, dict(repeated), shot(4, 0.3), touch(9, team=2),
        touch(1, possession=2), shot(1, None, possession=2), shot(2, 0.5, possession=3), shot(None, 0.1, possession=3),
        touch(5, possession=1, period=5),
    ]
    t = model(spark, events)
    got = {row.player_id: tuple(row)[1:] for row in possessions.player_xg_chain(t.fact_events, t.dim_event_type, t.match_seasons).collect()}
    season = (1, "2021/2022")
    assert got == {
        1: (*season, 2, pytest.approx(0.5), pytest.approx(0.5)),
        2: (*season, 2, pytest.approx(1.1), pytest.approx(0.5)),
        3: (*season, 1, pytest.approx(0.5), 0.0),
        4: (*season, 1, pytest.approx(0.5), 0.0),
    }


def test_recoveries_follow_a_pressure_of_the_same_team(spark):
    def at(second, kind, team=1, period=1):
        return event(None, MATCH, team, None, 17 if kind == "Pressure" else 2, kind, second=second, period=period)

    events = [
        at(10, "Pressure"), at(10, "Ball Recovery"), at(15, "Ball Recovery"), at(16, "Ball Recovery"), at(9, "Ball Recovery"),
        at(12, "Ball Recovery", team=2), at(12, "Ball Recovery", period=2), at(40, "Pressure"), at(41, "Pressure"), at(42, "Ball Recovery"),
    ]
    t = model(spark, events)
    assert rows_of(possessions.pressing_recoveries(t.distinct_events, t.dim_event_type)) == [(7, 1, 3, 6, 3), (7, 2, 0, 1, 0)]
