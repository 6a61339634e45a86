"""Helpers shared by the text operators: stored intermediates and bounded Arrow slices."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.session import checkpoint_dir


def new_folder(spark, name: str) -> str:
    """A folder name no other run uses, below the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/matchlake/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps read the stored rows, so nothing before them runs again when
    they are used twice or when an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark) -> Iterator[None]:
    """Inside, Spark deletes the shuffle files of each job when it ends, for steps that read only stored rows of others."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id's text, modulo ``modulus``: a split that depends on the id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def slices(batch: pa.RecordBatch, rows: int = 2000, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``rows`` rows and about ``size`` bytes, to bound what a task unpacks at once."""
    step = max(1, min(rows, batch.num_rows * size // max(batch.nbytes, 1)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long number lists as a two-dimensional array."""
    return np.asarray(column.flatten(), dtype=float).reshape(len(column), -1)


def summed_over_partitions(df: DataFrame, part) -> np.ndarray:
    """Sum of ``part(batch)``, an array of fixed shape, over all batches of ``df``.

    Each task adds up its own batches and sends one array, so the driver gets
    as many arrays as ``df`` has partitions; callers bound that number.
    """

    def add(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                values = np.asarray(part(batch), dtype=float)
                total = values if total is None else total + values
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    rows = df.mapInArrow(add, "total binary").collect()
    return sum(np.frombuffer(row.total) for row in rows) if rows else np.zeros(0)
