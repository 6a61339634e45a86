"""Value of pitch areas by the chance that play from them ends in a goal, and the players who add to it.

The pitch is a grid of cells. Play in a cell goes on with an action: a shot,
which may score, a pass or carry that keeps the ball and moves it to a cell,
or one that loses it. A cell's value is the share of its actions that score
plus the values of the cells its moves lead to, over all its actions. That is
one linear equation per cell; the matches enter it only through counts per
pair of cells, however many there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.marts import with_type_name

CELL = 10.0  # side of a cell, in pitch units
COLUMNS, ROWS = 12, 8  # of a pitch 120 long and 80 wide
CELLS = COLUMNS * ROWS


def cell_of(x: Column, y: Column) -> Column:
    """Number of a point's cell, column by column; points beyond the edge belong to the nearest cell."""

    def place(value: Column, count: int) -> Column:
        return F.least(F.greatest(F.floor(value / CELL), F.lit(0)), F.lit(count - 1))

    return (place(x, COLUMNS) * ROWS + place(y, ROWS)).cast("int")


def ball_actions(distinct: DataFrame, event_types: DataFrame) -> DataFrame:
    """How often each player took the ball from one cell to another, shot or lost it there, per match and team.

    Passes, carries and shots of the four playing periods with a known start.
    ``end_cell`` is set for moves that kept the ball; such moves without a
    known end are left out. ``goals`` counts scoring shots.
    """
    play = with_type_name(distinct.where(F.col("period").between(1, 4)), event_types)
    shot = F.col("type_name") == "Shot"
    move = F.col("type_name").isin("Pass", "Carry") & F.col("is_pass_successful")
    end = cell_of(F.col("end_location_x"), F.col("end_location_y"))
    rows = play.where(F.col("type_name").isin("Pass", "Carry", "Shot") & F.col("location_x").isNotNull() & F.col("location_y").isNotNull())
    rows = rows.where(~move | (F.col("end_location_x").isNotNull() & F.col("end_location_y").isNotNull()))
    return rows.groupBy(
        "match_id", "team_id", "player_id", cell_of(F.col("location_x"), F.col("location_y")).alias("cell"), F.when(move, end).alias("end_cell")
    ).agg(F.count(F.lit(1)).alias("actions"), F.count_if(shot & F.col("is_goal")).alias("goals"))


def solve_values(actions: np.ndarray, goals: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The smallest values v >= 0 with ``v = (goals + moves @ v) / actions``; 0 for cells without actions.

    Cells from which no chain of moves reaches a goal are worth nothing. Left
    in, they could keep the ball among themselves for ever and make the
    equations singular.
    """
    scoring = goals > 0
    while True:
        reaching = scoring | (moves[:, scoring].sum(axis=1) > 0)
        if (reaching == scoring).all():
            break
        scoring = reaching
    values = np.zeros(len(actions))
    if scoring.any():
        at = np.flatnonzero(scoring)
        shares = moves[np.ix_(at, at)] / actions[at, None]
        values[at] = np.linalg.solve(np.eye(len(at)) - shares, goals[at] / actions[at])
    return values


def cell_values(spark: SparkSession, actions: DataFrame) -> DataFrame:
    """One row per pitch cell: its bounds' lower corner, its actions, goals and value.

    ``actions`` comes from :func:`ball_actions`. Only the sums per pair of
    cells (at most 96 x 97 rows) reach the driver.
    """
    sums = actions.groupBy("cell", "end_cell").agg(F.sum("actions").alias("n"), F.sum("goals").alias("goals"))
    totals, goals, moves = np.zeros(CELLS), np.zeros(CELLS), np.zeros((CELLS, CELLS))
    for row in sums.collect():
        totals[row.cell] += row.n
        goals[row.cell] += row.goals
        if row.end_cell is not None:
            moves[row.cell, row.end_cell] += row.n
    values = solve_values(totals, goals, moves)
    rows = [(c, CELL * (c // ROWS), CELL * (c % ROWS), int(totals[c]), int(goals[c]), float(values[c])) for c in range(CELLS)]
    return spark.createDataFrame(rows, "cell int, x double, y double, actions bigint, goals bigint, value double")


def player_threat(actions: DataFrame, values: DataFrame, seasons: DataFrame) -> DataFrame:
    """Moves of each player for a team in a season, and the value they added by them.

    A move adds the value of its end cell minus that of its start cell, or
    nothing if that is a loss. ``values`` has one row per cell.
    """
    worth = {row.cell: row.value for row in values.collect()}
    listed = F.array(*[F.lit(worth.get(cell, 0.0)) for cell in range(CELLS)])
    gain = F.greatest(F.get(listed, F.col("end_cell")) - F.get(listed, F.col("cell")), F.lit(0.0))
    moves = actions.where(F.col("player_id").isNotNull() & F.col("end_cell").isNotNull())
    per_match = moves.groupBy("player_id", "team_id", "match_id").agg(
        F.sum("actions").alias("moves"), F.sum(gain * F.col("actions")).alias("threat_created")
    )
    found = per_match.join(seasons.select("match_id", "season"), "match_id", "left")
    return found.groupBy("player_id", "team_id", "season").agg(
        F.sum("moves").alias("moves"), F.sum("threat_created").alias("threat_created")
    )
