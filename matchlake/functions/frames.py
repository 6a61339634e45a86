"""Deterministic choice of one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def keep_smallest(df: DataFrame, keys: Sequence[str], others: Sequence[str]) -> DataFrame:
    """One row per key: the candidate whose ``others``, compared in order, are smallest.

    Strings compare by code point, NULL sorts first and false before true, so
    the choice never depends on partitioning or file order. Rows with a NULL
    key form one group of their own.

    The candidates are first made distinct, which Spark plans as a hash
    aggregate with a map-side combine: a key that recurs in a third of all
    input rows still reaches the shuffle as a handful of distinct rows. Only
    that small result goes through the ``min(struct)`` aggregate.
    """
    keys, others = list(keys), list(others)
    if not others:
        return df.select(*keys).distinct()
    candidates = df.select(*keys, *others).distinct()
    best = candidates.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in others])
