"""Whitening of embeddings: projections on the leading components, scaled to unit variance.

The components are eigenvectors of the covariance, found by subspace iteration
with a Chebyshev filter. Only products of the covariance with a thin block of
columns are ever formed, each in one pass over the centred vectors, so the
covariance itself stays out of memory however long the vectors are. Between
two solutions the block goes through a polynomial of the covariance that stays
small on the unwanted end of the spectrum and grows fast above it. A QR and a
Rayleigh-Ritz step then give the best components within the block; the
iteration ends when their residuals are down to rounding error.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import slices, stored
from matchlake.llm.vectors import filled, summed

SEED = 7
GUARD = 16  # columns iterated beside those wanted; they take up the slow end of the convergence
GROWTH = 1e8  # how much one filter may favour the first component over the unwanted ones
CERTAIN = 1e-14  # residual, as a share of the largest variance, that rounding alone explains
LEAST = 1e-12  # share of the largest variance below which a component is rounding error
LARGEST = 10**38  # first whole number too long for the deviation column


def whole_numbers(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """``floor(scale * c) + shift`` of every entry c of a vector.

    Entries that are null, non-finite or at least 2**40 after scaling become
    null; :func:`whiten` drops such vectors.
    """

    def whole(c: Column) -> Column:
        scaled = c.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**40, F.floor(scaled) + shift)

    return F.transform(vector, whole)


@dataclass(frozen=True)
class Centre:
    """The mean of whole-number vectors, kept exact: ``near + rest / n`` per dimension."""

    n: int
    near: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, n: int, sums: list[int]) -> Centre:
        near = [total // n for total in sums]
        rest = [total - n * whole for total, whole in zip(sums, near, strict=True)]
        return cls(n, np.array(near, dtype=np.int64), np.array(rest, dtype=np.int64))

    def offsets(self, batch: pa.RecordBatch) -> np.ndarray:
        """Whole-number distance of each vector from the near whole mean."""
        return filled(batch["x"], len(self.near), np.int64) - self.near

    def centred(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.offsets(batch) - self.rest / self.n

    def deviations(self, batch: pa.RecordBatch) -> list[int | None]:
        """Sum over the dimensions of (n x - sum)^2 per vector, exact; None beyond 38 digits."""
        away = self.offsets(batch).astype(object)
        found = ((self.n * away - self.rest.astype(object)) ** 2).sum(axis=1)
        return [value if value < LARGEST else None for value in found]


@dataclass(frozen=True)
class Spectrum:
    """Leading components (columns) with their variances, the total variance, and what finding them took."""

    components: np.ndarray
    variances: np.ndarray
    total: float
    residual: float
    passes: int


def leading(multiply: Callable[[np.ndarray], np.ndarray], width: int, total: float, k: int) -> Spectrum:
    """The ``k`` leading eigenvectors of a covariance known by its products and its trace ``total``.

    The unwanted end of the spectrum reaches up to a guard column's variance;
    its lower end lies about as far below the mean of the variances outside
    the block as its upper end lies above, or at the smallest one seen. The
    loop ends at a residual of ``CERTAIN``, or once a residual near it stops
    falling, which means that only rounding is left.
    """
    size = min(width, k + GUARD)
    block = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width, size)))[0]
    passes, smallest, before = 0, np.inf, np.inf
    while True:
        image = multiply(block)
        passes += 1
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        largest = max(values[0], np.finfo(float).tiny)
        residual = np.linalg.norm(image - block * values, axis=0)[:k].max() / largest
        if size == width or residual < CERTAIN or before / 2 < residual < 1000 * CERTAIN:
            kept = np.flatnonzero(values[:k] > LEAST * largest)
            signs = np.sign(block[np.abs(block).argmax(axis=0), np.arange(size)])
            return Spectrum((block * signs)[:, kept], values[kept], total, residual, passes)
        before, smallest = min(before, residual), min(smallest, values[-1])
        high = values[min(k + GUARD // 2, size - 1)]
        outside = (total - values.sum()) / (width - size)
        low = max(min(2 * outside - high, smallest), 0.0)
        middle, half = (high + low) / 2, max((high - low) / 2, LEAST * largest)
        reach = np.arccosh(max((largest - middle) / half, 1 + 1e-9))
        older, newer = block, (image - middle * block) / half
        for _ in range(int(np.clip(np.log(2 * GROWTH) / reach, 2, 20)) - 1):
            older, newer = newer, 2 * (multiply(newer) - middle * newer) / half - older
            passes += 1
        block = np.linalg.qr(newer)[0]


def whiten(vectors: DataFrame, k: int = 32) -> DataFrame:
    """Whitened values of all vectors on the ``k`` leading components of their covariance.

    ``vectors`` has vec_id and x, a list of whole numbers; a large common
    offset does no harm, as all centring is exact. Per vector and component,
    numbered from 1 by falling variance: vec_id, component, n (vectors),
    deviation (sum over dimensions of (n x - sum)^2; null beyond 38 digits),
    whitened (the centred vector's projection over the component's standard
    deviation), explained (share of the total variance) and identity_error
    (largest difference between the covariance of all whitened values and the
    identity).

    Vectors that are null or hold null entries are dropped, and shorter ones
    count as filled with zeros. Repeated rows count as often as they occur, and rows
    without an id take part. There are fewer than ``k`` components where
    fewer have any variance; an empty table or equal vectors give no rows.
    """
    usable = F.coalesce(F.forall("x", lambda x: x.isNotNull()), F.lit(False))
    rows = stored(vectors.where(usable).select("vec_id", F.col("x").cast("array<bigint>").alias("x")), "whole-vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    sums = {at: total for at, total in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()} if width else {}
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not sums:
        return rows.sparkSession.createDataFrame([], schema)
    centre = Centre.of(n, [sums[at] for at in range(width)])
    table = rows.select("x")

    def over_slices(batch, value):
        return sum(value(centre.centred(part)) for part in slices(batch))

    total = float(summed(table, lambda batch: over_slices(batch, lambda x: np.array([(x * x).sum()])))[0]) / n
    if not total:
        return rows.sparkSession.createDataFrame([], schema)
    found = leading(lambda block: summed(table, lambda batch: over_slices(batch, lambda x: x.T @ (x @ block))) / n, width, total, k)
    scaled = found.components / np.sqrt(found.variances)
    means = summed(table, lambda batch: over_slices(batch, lambda x: (x @ scaled).sum(axis=0))) / n

    def spread(x: np.ndarray) -> np.ndarray:
        values = x @ scaled - means
        return values.T @ values

    error = np.abs(summed(table, lambda batch: over_slices(batch, spread)) / n - np.eye(len(found.variances))).max()

    def project(batches):
        for batch in batches:
            for part in slices(batch):
                values = centre.centred(part) @ scaled
                lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
                deviations = pa.array(centre.deviations(part), pa.decimal128(38, 0))
                yield pa.record_batch([part["vec_id"], deviations, lists], ["vec_id", "deviation", "whitened"])

    projected = rows.mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")
    shares = F.lit((found.variances / total).tolist())
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
