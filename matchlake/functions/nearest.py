"""Exact k-nearest search by widening bands, without pairing every target with
every candidate.

Candidates are bucketed on one or more coordinates into cells as wide as the
current search radius ``r``; each open target is joined (an equi-join on the
cell) only with candidates of the cells that overlap ``[t - r, t + r]`` on
every banded coordinate. The distance is never smaller than the largest gap
on those coordinates, so once a target's
k-th nearest found distance is at most ``r``, no unseen candidate can beat it
and the target is finished. Unfinished targets repeat with a radius four
times wider; a radius that spans the whole coordinate range finishes every
target. Dense neighbourhoods therefore finish in the first narrow round and
only sparse ones ever look further.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def banded_nearest(
    targets: DataFrame,
    candidates: DataFrame,
    *,
    target_key: Sequence[str],
    target_coord: str | Sequence[str],
    candidate_coord: str | Sequence[str],
    equal_keys: Sequence[tuple[str, str]] = (),
    valid: Callable[[], Column],
    distance: Callable[[], Column],
    tie_breakers: Sequence[str],
    k: int,
    first_fraction: float = 1 / 16,
    rank_digits: int = 9,
) -> DataFrame:
    """For every target, its ``k`` nearest valid candidates, ranked from 1.

    ``target_coord`` and ``candidate_coord`` name one coordinate or several;
    with several, cells form a grid and each target looks at the 3 x 3 x ...
    cells around it. ``targets`` and ``candidates`` must have disjoint column
    names. Rows with a NULL coordinate take no part (callers handle them).
    ``valid`` and ``distance`` build Columns over the joined pair;
    ``distance`` must be at least the largest absolute gap over the banded
    coordinates. Ties on distance break on ``tie_breakers`` (candidate
    columns); distances are compared rounded to ``rank_digits`` decimals, so
    values equal but for floating-point noise count as ties. Returns the
    joined pair columns plus ``distance`` and ``rank``.
    """
    t_coords = [target_coord] if isinstance(target_coord, str) else list(target_coord)
    c_coords = [candidate_coord] if isinstance(candidate_coord, str) else list(candidate_coord)
    for c in t_coords:
        targets = targets.where(F.col(c).isNotNull())
    for c in c_coords:
        candidates = candidates.where(F.col(c).isNotNull())
    aggs = []
    for i, (tc, cc) in enumerate(zip(t_coords, c_coords)):
        values = targets.select(F.col(tc).alias("v"), F.lit(0).alias("c")).unionByName(
            candidates.select(F.col(cc).alias("v"), F.lit(1).alias("c"))
        )
        aggs.append(
            values.agg(
                F.min("v").alias("lo"),
                F.max("v").alias("hi"),
                F.sum("c").alias("n"),
            ).first()
        )
    if aggs[0]["lo"] is None:
        return _empty_result(targets, candidates)
    span = max(float(a["hi"] - a["lo"]) for a in aggs)
    dims = len(t_coords)
    n = max(int(aggs[0]["n"] or 0), 1)
    # Start near the gap that holds k candidates at even density, so dense
    # neighbourhoods finish in narrow bands and no cell pairs up large groups.
    expected = span * min(1.0, 2 * k / n) ** (1.0 / dims)
    radius = min(span * first_fraction, expected) if span > 0 else 1.0
    order = Window.partitionBy(*target_key).orderBy(
        F.round(F.col("distance"), rank_digits).asc(), *tie_breakers
    )
    pending = targets
    finished: list[DataFrame] = []
    cached: list[DataFrame] = []
    while True:
        last = radius >= span
        width = F.lit(radius)
        open_targets = pending
        for i, tc in enumerate(t_coords):
            t = F.col(tc)
            cells = F.sequence(F.floor((t - width) / width), F.floor((t + width) / width))
            open_targets = open_targets.withColumn(f"_cell{i}", F.explode(cells))
        cand = candidates
        for i, cc in enumerate(c_coords):
            cand = cand.withColumn(f"_cell{i}", F.floor(F.col(cc) / width))
        cond = [open_targets[f"_cell{i}"] == cand[f"_cell{i}"] for i in range(dims)] + [
            open_targets[a] == cand[b] for a, b in equal_keys
        ]
        pairs = open_targets.join(cand, cond, "inner")
        near = F.lit(True)
        for i, (tc, cc) in enumerate(zip(t_coords, c_coords)):
            pairs = pairs.drop(open_targets[f"_cell{i}"]).drop(cand[f"_cell{i}"])
            near = near & (F.abs(F.col(cc) - F.col(tc)) <= width)
        pairs = pairs.where(valid() & near).withColumn("distance", distance())
        ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if last:
            finished.append(ranked)
            break
        ranked = ranked.persist()
        cached.append(ranked)
        done = (
            ranked.groupBy(*target_key)
            .agg(F.count(F.lit(1)).alias("_n"), F.max("distance").alias("_far"))
            .where((F.col("_n") == k) & (F.col("_far") <= width))
            .select(*target_key)
        )
        finished.append(ranked.join(done, list(target_key), "left_semi"))
        pending = pending.join(done, list(target_key), "left_anti").persist()
        cached.append(pending)
        if pending.limit(1).count() == 0:
            break
        radius *= 4
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    if cached:
        # Store the result in the checkpoint folder so the round caches can go.
        out = out.checkpoint(eager=True)
        for df in cached:
            df.unpersist()
    return out


def _empty_result(targets: DataFrame, candidates: DataFrame) -> DataFrame:
    fields = targets.schema.fields + candidates.schema.fields
    schema = StructType(
        fields + [StructField("distance", DoubleType()), StructField("rank", IntegerType())]
    )
    return targets.sparkSession.createDataFrame([], schema)
