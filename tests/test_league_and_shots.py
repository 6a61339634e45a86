"""Expected points, on-off balances, entity histories and the shot model. All matches, players and names are made up."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest

from matchlake.operators import history, league, minutes, shot_model
from matchlake.plans import jobs
from tests.helpers import frame
from tests.test_player_value import sheet


def test_expected_points_equal_every_outcome(spark):
    """Two sides' shots, played out in every combination of hits and misses."""
    own, other = [0.3, 0.05, 1.0, 0.0], [0.5, 0.2]
    points = 0.0
    for hits in product([0, 1], repeat=6):
        chance = np.prod([p if hit else 1 - p for p, hit in zip(own + other, hits)])
        ahead = sum(hits[:4]) - sum(hits[4:])
        points += chance * (3 if ahead > 0 else ahead == 0)
    for a, b, want in ((own, other, points), ([], [], 1.0), ([], [1.0], 0.0), ([1.0], [], 3.0)):
        rows = spark.createDataFrame([(a, b)], "a array<double>, b array<double>")
        found = rows.select(league.expected_points(league.goal_chances(rows["a"]), league.goal_chances(rows["b"])).alias("p")).first().p
        assert found == pytest.approx(want)


def test_table_positions_and_matches_without_events(spark):
    matches = spark.createDataFrame(
        [(1, 5, 1, 2, 2, 0), (2, 5, 3, 4, 2, 0), (3, 5, 1, 3, 1, 1), (4, 5, 1, 1, 1, 0), (5, 5, 1, 2, None, 0), (6, 5, None, 2, 1, 0)],
        "match_id long, competition_id long, home_team_id long, away_team_id long, home_score long, away_score long",
    )
    seasons = spark.createDataFrame([(i, "2021/2022") for i in (1, 2, 3)], "match_id long, season string")
    events = spark.createDataFrame([(1,), (1,), (3,), (9,)], "match_id long")
    shots = spark.createDataFrame([(1, 1, 1, 1.5), (1, 2, 1, None), (1, 2, 5, 0.9), (1, 2, 2, -0.2)], "match_id long, team_id long, period int, shot_xg double")
    rows = league.expected_points_table(matches, seasons, events, shots).collect()
    found = {r.team_id: (r.matches, r.points, r.goal_difference, r.position, r.expected_points, r.points_over_expected) for r in rows}
    assert found == {1: (2, 4, 2, 1, 4.0, 0.0), 3: (2, 4, 2, 1, 1.0, 0.0), 2: (1, 0, -2, 3, 0.0, 0.0), 4: (1, 0, -2, 3, 0.0, 0.0)}


def test_shots_at_the_edges_of_a_spell(spark):
    lineups = frame(spark, "lineups", [sheet({1: [("00:00", "10:00"), ("05:00", "20:00")], 2: [("20:00", None)], 3: [], 4: [("00:00", None)]})] * 2)
    ends = spark.createDataFrame([(7, 2400)], "match_id long, match_end long")
    shots = spark.createDataFrame(
        [(7, 1, 1, 0, 0.1), (7, 1, 1, 1199, 0.2), (7, 1, 1, 1200, 0.4), (7, 2, 1, 2400, 0.8), (7, 1, 5, 0, 9.0), (7, None, 1, 60, None)],
        "match_id long, team_id long, period int, match_seconds long, shot_xg double",
    )
    seasons = spark.createDataFrame([(7, "2021/2022")], "match_id long, season string")
    found = {r.player_id: tuple(r)[3:] for r in minutes.player_on_off(lineups, ends, shots, seasons).collect()}
    assert found == {
        1: (1, 20.0, 20.0, pytest.approx(0.3), pytest.approx(-0.4), pytest.approx(90 * 0.7 / 20)),
        2: (1, 20.0, 20.0, pytest.approx(-0.4), pytest.approx(0.3), pytest.approx(-90 * 0.7 / 20)),
        4: (1, 40.0, 0.0, pytest.approx(-0.1), 0.0, None),
    }


def test_a_return_to_an_earlier_name_is_a_new_version(spark):
    def match(day, *names):
        referees = [{"id": 3, "name": name, "country": None} for name in names]
        return [{"match_id": 1, "file_modified": dt.datetime(2021, 1, day), "referee": referee} for referee in referees]

    matches = frame(spark, "matches", [*match(4, "Ann"), *match(1, "Ann"), *match(2, "Ann", "Zoe"), *match(3, None, "Ann"), *match(4, "Ann")])
    rows = history.dimension_history(matches, frame(spark, "lineups", [])).orderBy("valid_from").collect()
    assert [(r.dimension, r.entity_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.name) for r in rows] == [
        ("referee", 3, 1, 3, "Ann"), ("referee", 3, 3, 4, None), ("referee", 3, 4, None, "Ann"),
    ]


def _newton(x, goals):
    """The penalised fit by plain Newton steps."""
    spread = x.std(axis=0)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)])
    penalty, weights = np.diag([0.0, 1, 1, 1]), np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - goals) + penalty @ weights)
    return 1 / (1 + np.exp(-x @ weights))


@pytest.mark.parametrize("outcome", ["mixed", "none", "all"])
def test_shot_model_equals_plain_fit(spark, outcome):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.uniform(3, 40, 60), rng.uniform(0.1, 1.5, 60), np.zeros(60)])
    goals = (rng.random(60) < 0.3).astype(float) if outcome == "mixed" else np.full(60, float(outcome == "all"))
    rows = [(str(i), 1, None, *map(float, values), float(goal)) for i, (values, goal) in enumerate(zip(x, goals))]
    shots = spark.createDataFrame(rows, "event_id string, match_id long, shot_xg double, distance double, angle double, header double, goal double")
    found = {int(r.event_id): r.model_xg for r in shot_model.value(shot_model.fit(shots), shots).collect()}
    want = _newton(x, goals) if outcome == "mixed" else goals
    assert np.allclose([found[i] for i in range(60)], want, atol=1e-5)


def test_saved_model_values_add_up_to_the_goals(spark, data_dir):
    rows = jobs.shot_quality_model(spark, f"{data_dir}/sf0.001").collect()
    goals = spark.read.parquet(f"{jobs.warehouse(spark).root}/located_shots").where("goal = 1").count()
    assert rows and sum(r.model_xg for r in rows) == pytest.approx(goals, abs=1e-3)
