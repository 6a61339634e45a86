"""Exact k-nearest search over vectors with an index of pivot cells.

Some candidates serve as pivots, and every candidate belongs to the cell of
its nearest pivot, in the ring given by its distance from it. A target first
looks into the cells next to it. The k-th distance found there bounds how far
the search has to go: by the triangle inequality, a candidate within that
bound has about the target's own distance from every pivot, which rules out
most cells and most rings of the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_PIVOTS = 1000
FIRST_LOOK = 4  # the first cells hold this many times k candidates
SLACK = 1e-6  # covers rounding in the distances compared
RINGS = 1 << 20  # more than any cell has


def euclidean(a: str, b: str) -> Column:
    """Distance between two columns of equally long vectors."""
    gaps = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap))


def _whole(vector: str) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))


def metric_nearest(
    targets: DataFrame,
    candidates: DataFrame,
    *,
    target_key: str,
    target_vector: str,
    candidate_vector: str,
    valid: Callable[[], Column],
    tie_breakers: Sequence[str],
    k: int,
    rank_digits: int = 9,
) -> DataFrame:
    """For every target, its ``k`` nearest valid candidates with ``distance`` and ``rank``, from 1.

    The two frames have no column name in common; ``valid`` is a condition on
    the joined pair. Distances equal in ``rank_digits`` decimals are ties and
    fall back to ``tie_breakers``. Vectors that are null or hold a null take
    no part. A target with fewer than ``k`` valid candidates gets them all.
    """
    targets, candidates = targets.where(_whole(target_vector)), candidates.where(_whole(candidate_vector))
    total = candidates.count()
    count = min(MOST_PIVOTS, math.ceil(7 * math.sqrt(total)))
    chosen = candidates.select(candidate_vector).orderBy(F.xxhash64(candidate_vector), candidate_vector).limit(count).collect()
    if not chosen:
        return targets.join(candidates, F.lit(False)).select("*", F.lit(0.0).alias("distance"), F.lit(1).alias("rank"))
    pivots = np.array([row[0] for row in chosen], dtype=float)

    def distances(vectors: pd.Series) -> np.ndarray:
        points = np.stack(vectors.to_numpy()).astype(float)
        square = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
        return np.sqrt(np.maximum(square, 0))

    @F.pandas_udf("_cell int, _radius double")
    def home(vectors: pd.Series) -> pd.DataFrame:
        away = distances(vectors)
        return pd.DataFrame({"_cell": away.argmin(axis=1), "_radius": away.min(axis=1)})

    indexed = candidates.withColumn("_home", home(candidate_vector)).select(*candidates.columns, "_home.*")
    sizes, reach = np.zeros(len(pivots)), np.full(len(pivots), -1.0)
    for row in indexed.groupBy("_cell").agg(F.count(F.lit(1)).alias("n"), F.max("_radius").alias("reach")).collect():
        sizes[row["_cell"]], reach[row["_cell"]] = row.n, row.reach

    @F.pandas_udf("array<int>")
    def next_cells(vectors: pd.Series) -> pd.Series:
        order = np.argsort(distances(vectors), axis=1)
        enough = (np.cumsum(sizes[order], axis=1) < FIRST_LOOK * k).sum(axis=1) + 1
        return pd.Series([cells[:n] for cells, n in zip(order.astype(np.int32), enough, strict=True)])

    order = Window.partitionBy(target_key).orderBy(F.round("distance", rank_digits), *tie_breakers)

    def best(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where(valid()).withColumn("distance", euclidean(target_vector, candidate_vector))
        return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    looking = targets.withColumn("_cell", F.explode(next_cells(target_vector)))
    bounds = best(looking.join(indexed, "_cell")).where(F.col("rank") == k).select(target_key, (F.col("distance") + SLACK).alias("_bound")).checkpoint()
    width = (bounds.agg(F.avg("_bound")).first()[0] or reach.max() + 1) / 2

    @F.pandas_udf("array<long>")
    def rings(vectors: pd.Series, bound: pd.Series) -> pd.Series:
        away, limit = distances(vectors), bound.to_numpy()[:, None]
        closest = away.min(axis=1, keepdims=True)
        open_ = (away - reach <= limit) & (away - closest <= 2 * limit) & (sizes > 0)
        first = np.floor(np.maximum(away - limit, 0) / width)
        last = np.floor(np.minimum(away + limit, reach) / width)
        found = []
        for cells, low, high in zip(open_, first, last, strict=True):
            at = np.flatnonzero(cells)
            spans = np.maximum(high[at] - low[at] + 1, 0).astype(np.int64)
            ring = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans) + np.repeat(low[at], spans)
            found.append(np.repeat(at, spans) * RINGS + ring.astype(np.int64))
        return pd.Series(found)

    looking = targets.join(bounds, target_key, "left")
    looking = looking.withColumn("_ring", F.explode(rings(target_vector, F.coalesce("_bound", F.lit(float("inf"))))))
    indexed = indexed.withColumn("_ring", F.col("_cell").cast("long") * RINGS + F.floor(F.col("_radius") / width))
    return best(looking.join(indexed, "_ring").drop("_ring", "_cell", "_radius", "_bound"))
