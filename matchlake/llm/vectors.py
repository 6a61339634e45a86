"""Embedding columns as arrays, and sums over all rows of a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMBINERS = 8  # tasks that add up the other tasks' sums before the driver sees them


def finite(vector: Column) -> Column:
    """Whether a vector is present and has neither null nor non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound, F.lit(False))


def filled(column: pa.Array, width: int, kind=np.float64) -> np.ndarray:
    """Lists of at most ``width`` numbers as rows of a matrix, shorter ones filled with zeros."""
    sizes = np.asarray(column.value_lengths(), dtype=np.int64)
    values = np.asarray(column.flatten()).astype(kind, copy=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), dtype=kind)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def summed(rows: DataFrame, part) -> np.ndarray | None:
    """Sum of ``part(batch)``, a float array of fixed shape, over all rows; None without rows.

    Each task sends one array, and a few tasks add these up again, so what the
    driver receives does not grow with the table.
    """

    def add(batches, part=part):
        total = None
        for batch in batches:
            if batch.num_rows:
                values = part(batch)
                total = values if total is None else total + values
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([list(total.shape)], pa.list_(pa.int64()))], ["total", "shape"])

    def unpacked(batch) -> np.ndarray:
        return sum(np.frombuffer(total).reshape(shape) for total, shape in zip(batch["total"].to_pylist(), batch["shape"].to_pylist(), strict=True))

    schema = "total binary, shape array<long>"
    parts = rows.mapInArrow(add, schema).repartition(COMBINERS)
    found = parts.mapInArrow(lambda batches: add(batches, unpacked), schema).toArrow()
    return unpacked(found) if found.num_rows else None
