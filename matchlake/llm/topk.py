"""Exact top-k search by inner product, through histograms of all scores.

Every query is scored against every vector, but scores never leave the task
that made them. Tasks send counts per score interval instead; the interval
that holds a query's k-th best score is split again until it is one value.
A last pass keeps the scores above it and the smallest ids among its ties.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import slices

BLOCK = 1024  # queries scored in one pass over the vectors
BITS = 10  # each pass splits an interval into 2 ** BITS
SCALE = 1024


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, padded with zeros to ``width`` and cut there."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(column.value_lengths(), dtype=np.int64)
    flat = np.asarray(column.flatten(), dtype=np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width), dtype=np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row[place < width], place[place < width]] = flat[place < width]
    return out


class _Block:
    """Queries searched together, and their scores against batches of vectors."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, largest: int):
        self.ids, self.queries = ids, queries
        self.bound = int(np.abs(queries).sum(axis=1).max(initial=0)) * largest + 1
        self.exact = self.bound < 2**53  # floating-point products are exact up to here

    def scores(self, batches):
        """Yield (vector ids, scores, allowed) per slice; a query's own id is not allowed."""
        for batch in batches:
            for part in slices(batch, 2000):
                vectors = _vectors(part["x"], self.queries.shape[1])
                if self.exact:
                    scores = (self.queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
                else:
                    scores = self.queries @ vectors.T
                ids = np.asarray(part["vec_id"])
                yield ids, scores, self.ids[:, None] != ids[None, :]


def _kth_scores(vectors: DataFrame, block: _Block, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query: its k-th best score (or the least possible one) and how many scores beat it."""
    low = np.full(len(block.ids), -block.bound)
    above = np.zeros(len(block.ids), dtype=np.int64)
    shift = max((2 * block.bound).bit_length() - BITS, 0)
    width = BITS
    while True:

        def count(batches, low=low, above=above, shift=shift, width=width):
            size = 1 << width
            seen = np.zeros(len(low) * size, dtype=np.int64)
            for _, scores, allowed in block.scores(batches):
                bins = (scores - low[:, None]) >> shift
                inside = allowed & (bins >= 0) & (bins < size)
                place = bins + np.arange(len(low))[:, None] * size
                seen += np.bincount(place[inside], minlength=len(seen))
            seen = seen.reshape(len(low), size)
            # A partition's own k best scores are enough to place the k-th of all.
            better = np.cumsum(seen[:, ::-1], axis=1)[:, ::-1] - seen
            query, bin_ = np.nonzero((seen > 0) & (better < (k - above)[:, None]))
            columns = [pa.array(query), pa.array(bin_), pa.array(seen[query, bin_])]
            yield pa.record_batch(columns, ["query", "bin", "n"])

        counts = vectors.mapInArrow(count, "query long, bin long, n long")
        counts = counts.groupBy("query", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        counts = counts.withColumn("better", F.sum("n").over(down) - F.col("n"))
        need = F.lit(k)
        if above.any():
            need = need - F.element_at(F.lit(above.tolist()), F.col("query").cast("int") + 1)
        place = counts.where(F.col("better") < need).groupBy("query")
        place = place.agg(F.min_by(F.struct("bin", "better", "n"), "bin").alias("at")).toPandas()
        for query, (bin_, better, n) in zip(place["query"], place["at"], strict=True):
            if shift or above[query] + better + n >= k:
                low[query] += bin_ << shift
                above[query] += better
        if not shift:
            return low, above
        width = min(BITS, shift)
        shift -= width


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest scores of each query: query_id, rank, vec_id, score.

    Both frames have vec_id and embedding. Components become
    floor(scale * x); a score is the inner product of these whole numbers,
    and ties go to the smaller vec_id. A query never finds its own vec_id;
    with fewer than ``k`` other vectors it gets them all. Vectors that are
    null or hold a null or non-finite component take no part, nor do rows
    without an id; a vector shorter than a query counts as filled with zeros.
    Queries are read in blocks of ``BLOCK``, one set of passes each. A query
    id that repeats is searched once, with its smallest vector.
    """
    value = F.col("embedding")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("x")
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", whole)
    queries = queries.where(F.col("vec_id").isNotNull() & usable).select("vec_id", whole)
    queries = queries.groupBy("vec_id").agg(F.min("x").alias("x"))
    largest = vectors.agg(F.max(F.array_max(F.transform("x", F.abs)))).first()[0] or 0
    result, last = None, None
    while True:
        rest = queries if last is None else queries.where(F.col("vec_id") > last)
        rows = rest.orderBy("vec_id").limit(BLOCK).toArrow()
        if result is not None and not rows.num_rows:
            return result
        found = _search_block(vectors, rows, k, largest)
        result = found if result is None else result.union(found)
        if rows.num_rows < BLOCK:
            return result
        last = rows["vec_id"][-1].as_py()


def _search_block(vectors: DataFrame, rows: pa.Table, k: int, largest: int) -> DataFrame:
    width = max((len(x) for x in rows["x"]), default=0)
    block = _Block(np.asarray(rows["vec_id"], dtype=np.int64), _vectors(rows["x"], width), largest)
    kth, above = _kth_scores(vectors, block, k) if rows.num_rows else (np.zeros(0), np.zeros(0))

    def keep(batches):
        best = [np.zeros(0, dtype=np.int64)] * 3
        for ids, scores, allowed in block.scores(batches):
            query, at = np.nonzero(allowed & (scores >= kth[:, None]))
            new = query, scores[query, at], ids[at]
            best = [np.concatenate(pair) for pair in zip(best, new, strict=True)]
            order = np.lexsort((best[2], -best[1], best[0]))
            best = [column[order] for column in best]
            place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
            best = [column[place < k] for column in best]
        columns = [pa.array(block.ids[best[0]]), pa.array(best[2]), pa.array(best[1])]
        yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    found = vectors.mapInArrow(keep, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
