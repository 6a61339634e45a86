"""Whitening and near-duplicate vectors against plain NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import pivots, whitening

VECTORS = "vec_id long, embedding array<double>, label int, x string"


def brute_whitened(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    centred = vectors - vectors.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(vectors))
    order = np.argsort(-variances)[:k]
    return centred @ components[:, order] / np.sqrt(variances[order]), variances[order] / variances.sum()


def test_leading_components_of_a_flat_spectrum():
    """Ninety dimensions with nearly equal variances, so that the filter has to do the work."""
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(90, 90)))[0]
    spectrum = np.linspace(2.0, 1.0, 90)
    covariance = (turn * spectrum) @ turn.T
    found = whitening.leading(lambda block: covariance @ block, 90, spectrum.sum(), k=8)
    assert found.passes > 1 and found.residual < 1e-11
    assert np.allclose(found.variances, spectrum[:8], atol=1e-12)
    assert np.allclose(np.abs(turn[:, :8].T @ found.components), np.eye(8), atol=1e-9)


def test_whitened_values_equal_an_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 60)) * np.linspace(3, 0.5, 60)
    rows = [(i, v.tolist(), 0, "same name") for i, v in enumerate(vectors)]
    rows += [(7, vectors[7].tolist(), None, None), (900, None, 1, ""), (901, [None] * 60, 1, ""), (902, [math.nan] * 60, 1, ""), (903, [1e300] * 60, 1, "")]
    df = spark.createDataFrame(rows, VECTORS)
    whole = df.select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x"), F.lit(1).alias("n"))
    got = whitening.whiten(whole, k=10).toPandas()
    used = np.floor(64 * np.vstack([vectors, vectors[7]])) + 1_000_000
    want, explained = brute_whitened(used, 10)
    assert len(got) == 301 * 10 and set(got.n) == {301} and got.identity_error.max() < 1e-10
    sums = [int(total) for total in used.sum(axis=0)]
    for i in (0, 7, 299):
        one = got[got.vec_id == i].drop_duplicates("component").sort_values("component")
        assert np.allclose(np.abs(one.whitened), np.abs(want[i]), atol=1e-8)
        assert np.allclose(one.explained, explained, rtol=1e-9)
        assert set(map(int, one.deviation)) == {sum((301 * int(x) - total) ** 2 for x, total in zip(used[i], sums))}


@pytest.mark.parametrize("vectors", [[], [[1, 2]], [[3, 3], [3, 3]], [[], []]])
def test_nothing_to_whiten(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, x array<long>")
    assert whitening.whiten(df).count() == 0


def test_short_vectors_count_as_filled_with_zeros(spark):
    df = spark.createDataFrame([(1, [1, 0]), (2, [3]), (3, [-4])], "vec_id long, x array<long>")
    got = whitening.whiten(df).orderBy("vec_id").collect()
    assert [row.component for row in got] == [1] * 3 and sum(row.whitened for row in got) == pytest.approx(0)


def brute_groups(rows: list[tuple], cosine: float) -> dict[int, tuple[int, int]]:
    """Partners and smallest reachable id of every vector, from all pairs."""
    sound = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    near = {i: {j for j, w, other in sound if j != i and other == label and v @ w >= cosine} for i, v, label in sound}
    found = {}
    for i, *_ in rows:
        reached, queue = {i}, [i]
        while queue:
            queue += (new := near.get(queue.pop(), set()) - reached)
            reached |= new
        found[i] = (len(near.get(i, ())), min(reached))
    return found


@pytest.mark.parametrize("block", [pivots.BLOCK, 40])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    """Copies, a dense group, a chain of steps and lone vectors; small blocks make every way of splitting lists run."""
    monkeypatch.setattr(pivots, "BLOCK", block)
    rng = np.random.default_rng(9)
    centre, lone = rng.normal(size=24), rng.normal(size=(150, 24))
    dense = centre + 0.1 * rng.normal(size=(120, 24))
    turn = [np.r_[math.cos(a), math.sin(a), np.zeros(22)] for a in np.arange(0, 1.5, 0.3)]
    vectors = [*lone, *dense, *turn, *[lone[0]] * 60, 2 * lone[1]]
    rows = [(1000 - i, [float(x) for x in v], i % 2 if i < 150 else 1) for i, v in enumerate(vectors)]
    rows += [(1, None, 1), (2, [0.0] * 24, 1), (3, [math.nan] * 24, 1), (4, [None] * 24, 1), (5, rows[0][1], None)]
    df = spark.createDataFrame([(*row, "x") for row in rows], VECTORS).withColumn("node", F.lit(1))
    got = {row.vec_id: (row.n_links, row.component_id) for row in pivots.near_vectors(df).collect()}
    want = brute_groups(rows, 0.93)
    assert all(n <= want[i][0] for i, (n, _) in got.items())
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert got == want


def test_groups_of_small_and_odd_tables(spark):
    assert pivots.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    one = [(4, [1.0, 2.0], 3, ""), (None, [1.0, 2.0], 3, ""), (6, [0.0], 3, "")]
    got = {tuple(row) for row in pivots.near_vectors(spark.createDataFrame(one, VECTORS)).collect()}
    assert got == {(4, 0, 4, True), (None, 0, None, True), (6, 0, 6, True)}
    twice = [(4, [1.0, 2.0], 3, ""), (4, [1.0, 2.0], 3, ""), (2, [1e-200, 2e-200], 3, ""), (3, [1.0, 2.0], 1, "")]
    got = sorted(tuple(row) for row in pivots.near_vectors(spark.createDataFrame(twice, VECTORS)).collect())
    assert got == [(2, 2, 2, True), (3, 0, 3, True), (4, 2, 2, False), (4, 2, 2, False)]
