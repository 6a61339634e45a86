"""Near-duplicate embeddings, found through an index of their nearest reference points.

Some vectors that lie well apart serve as pivots. Each vector is
described by its nearest ones, in order of how rarely they occur. Close
vectors have nearly the same nearest pivots, so candidates are those that
share enough of them, and their cosine decides. Pivots have inverted lists of
the vectors near them. As candidates share several pivots, a vector needs to
stand in the lists of its rarest ones only, and a pair is judged in one list:
that of the rarest pivots it shares.

Long lists are split by a further shared pivot, which loses no candidate, and
what stays long is compared block by block. Tasks return link counts and a
spanning forest of the links, never all pairs of a dense group.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from matchlake.llm.common import slices, stored
from matchlake.llm.graph import components
from matchlake.llm.vectors import filled, finite

SAMPLE = 8192  # distinct vectors that pivots are chosen from, a bounded sample
PIVOTS = 128
APART = 0.8  # largest cosine between two pivots, so that no dense group holds many
NEAREST = 8  # pivots that describe a vector
SHARED = 4  # pivots that candidates have in common
BLOCK = 2048  # vectors of a list compared in one piece
STRIP = 512  # rows of a piece scored at once


def directions(column: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length one, in double precision and without overflow for very long or short ones."""
    vectors = filled(column, width)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose(sample: np.ndarray, count: int = PIVOTS, apart: float = APART) -> np.ndarray:
    """Up to ``count`` of the sample's directions, in its order, no two with a cosine above ``apart``."""
    chosen, free = [], np.ones(len(sample), dtype=bool)
    while free.any() and len(chosen) < count:
        chosen.append(sample[free.argmax()])
        free &= sample @ chosen[-1] <= apart
        free[: free.argmax()] = False
    return np.array(chosen)


def nearest(points: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the ``count`` nearest pivots of each point, nearest first."""
    return np.argsort(-(points @ pivots.T), axis=1, kind="stable")[:, :count]


def linked(first: tuple, second: tuple | None, key: list[int], shared: int, cosine: float):
    """Links between two blocks of a list, or within one, as a matrix of yes and no.

    A block is (directions, rarity ranks of their pivots); ``key`` holds the
    list's own ranks. Pairs whose rarest common pivots are others belong to
    another list and are left out here.
    """
    other = second or first
    size = int(max(first[1].max(), other[1].max())) + 1

    def members(ranks: np.ndarray) -> np.ndarray:
        found = np.zeros((len(ranks), size), dtype=np.float32)
        np.put_along_axis(found, ranks, 1, axis=1)
        return found

    a, b = members(first[1]), members(other[1])
    found = np.zeros((len(a), len(b)), dtype=bool)
    for start in range(0, len(a), STRIP):
        rows = slice(start, start + STRIP)
        candidates = a[rows] @ b.T >= shared
        candidates &= a[rows, : key[-1]] @ b[:, : key[-1]].T == len(key) - 1
        if candidates.any():
            found[rows] = candidates & (first[0][rows] @ other[0].T >= cosine)
    if second is None:
        np.fill_diagonal(found, False)
    return found


def forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Links (root, member) that connect what a symmetric matrix connects, one per member."""
    links, free = [], near.any(axis=1)
    while free.any():
        root = int(free.argmax())
        frontier = np.array([root])
        free[root] = False
        while len(frontier):
            frontier = np.flatnonzero(near[frontier].any(axis=0) & free)
            free[frontier] = False
            links += [(root, member) for member in frontier.tolist()]
    return links


def _judge(shared: int, cosine: float, width: int):
    """Compares one piece of a list; gives rows with a vector's number of links, and rows with a root that it links to."""

    def judge(piece: pa.Table) -> pa.Table:
        piece = piece.combine_chunks()
        ranks = np.stack(piece["ranks"].to_numpy())
        points = directions(piece["vector"].combine_chunks(), width)
        nodes, copies = np.asarray(piece["node"]), np.asarray(piece["copies"])
        key, side = piece["key"][0].as_py(), np.asarray(piece["side"])
        if side.any():
            a, b = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
            if len(a) and len(b):
                across = linked((points[a], ranks[a]), (points[b], ranks[b]), key, shared, cosine)
            else:
                across = np.zeros((len(a), len(b)), dtype=bool)
            near = np.zeros((len(nodes), len(nodes)), dtype=bool)
            near[np.ix_(a, b)], near[np.ix_(b, a)] = across, across.T
        else:
            near = linked((points, ranks), None, key, shared, cosine)
        counts = np.array([copies[row].sum() for row in near], dtype=np.int64)
        some, links = np.flatnonzero(counts), np.array(forest(near), dtype=np.int64).reshape(-1, 2)
        at = np.concatenate([some, links[:, 1]])
        is_count = np.arange(len(at)) < len(some)
        roots = nodes[np.concatenate([some, links[:, 0]])]
        columns = [nodes[at], np.asarray(piece["check"])[at], pa.array(counts[at], mask=~is_count), pa.array(roots, mask=is_count)]
        return pa.table(columns, names=["node", "check", "n", "root"])

    return judge


VALUES = ["node", "check", "copies", "ranks", "vector"]


def _pieces(rows: DataFrame, shared: int, nearest: int) -> DataFrame:
    """The rows in the pieces of the lists to search, each with ``key`` (the list), ``part`` and ``side``.

    A first list has one pivot as its key. Rows of lists longer than a block
    move on to lists with one more pivot in the key, up to ``shared`` of them.
    The lists still too long are dealt into blocks, which meet pair by pair.
    """
    last = nearest - shared  # the last place where the rarest common pivot can stand
    level = rows.select("*", F.posexplode("ranks").alias("place", "rank")).where(F.col("place") <= last)
    level = level.withColumn("key", F.array("rank")).drop("rank")
    alone, pieces = F.array(F.lit(0), F.lit(0)).alias("part"), []
    for depth in range(1, shared + 1):
        sizes = level.groupBy("label", "key").agg(F.count(F.lit(1)).alias("members"))
        long = stored(sizes.where(F.col("members") > BLOCK), "long-lists")
        pieces.append(level.join(long, ["label", "key"], "left_anti").select("label", "key", alone, F.lit(0).alias("side"), *VALUES))
        level = level.join(long, ["label", "key"])
        if long.isEmpty():
            break
        if depth < shared:
            level = level.drop("members").withColumn("place", F.explode(F.sequence(F.col("place") + 1, F.lit(last + depth))))
            level = level.withColumn("key", F.concat("key", F.array(F.get("ranks", F.col("place")))))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = level.withColumn("own", F.pmod(F.xxhash64("node", "check"), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    part = F.array(F.least("own", "other"), F.greatest("own", "other"))
    pieces.append(dealt.select("label", "key", part.alias("part"), side.alias("side"), *VALUES))
    return reduce(DataFrame.union, pieces)


def _links(alike: DataFrame, total: int, width: int, cosine: float, shared: int) -> DataFrame:
    """What the index finds among distinct vectors: links per vector, and a forest of links."""
    draw = F.pmod(F.xxhash64("check"), F.lit(1 << 30))
    sample = alike.where(draw < min(1.0, SAMPLE / total) * (1 << 30)).orderBy("check", "node").select("vector").toArrow()
    if not sample.num_rows:
        sample = alike.orderBy("check", "node").limit(1).select("vector").toArrow()
    pivots = choose(directions(sample["vector"].combine_chunks(), width))
    count = min(NEAREST, len(pivots))
    shared = min(shared, count)

    def describe(batches):
        for batch in batches:
            for part in slices(batch):
                near = nearest(directions(part["vector"], width), pivots, count)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel().astype(np.int32)), count).cast(pa.list_(pa.int32()))
                yield pa.record_batch([*part.columns, lists], [*part.schema.names, "pivots"])

    columns = ["label", "node", "check", "copies", "vector"]
    schema = alike.select(*columns).schema.add("pivots", ArrayType(IntegerType()))
    described = stored(alike.select(*columns).mapInArrow(describe, schema), "described-vectors")
    used = dict(described.select(F.explode("pivots").alias("pivot")).groupBy("pivot").count().collect())
    order = sorted(range(len(pivots)), key=lambda pivot: (used.get(pivot, 0), pivot))
    rank = F.lit([order.index(pivot) for pivot in range(len(pivots))])
    rows = described.withColumn("ranks", F.array_sort(F.transform("pivots", lambda pivot: F.get(rank, pivot))))
    pieces = _pieces(rows, shared, count)
    return pieces.groupBy("label", "key", "part").applyInArrow(_judge(shared, cosine, width), "node long, check long, n long, root long")


def near_vectors(vectors: DataFrame, cosine: float = 0.93, shared: int = SHARED) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id and kept.

    Two vectors link if their labels are equal and they have at least this
    cosine; ``n_links`` counts a row's partners and ``component_id`` is the
    smallest vec_id that links reach. Equal vectors are searched once and
    count as often as they occur. The search can miss a pair that shares fewer
    than ``shared`` of its nearest pivots, but never links a pair below the
    threshold.

    Rows without a label, and vectors that are null, all zero, or hold null or
    non-finite components, link with nothing; so do rows without an id, whose
    component_id is null. Shorter vectors count as filled with zeros. Rows
    that share an id are one member of a component, though each row has its
    own count of partners.
    """
    value = F.col("embedding")
    usable = finite(value) & F.exists(value, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    key = F.when(usable, F.struct("label", F.xxhash64(value).alias("check"), F.xxhash64(F.lit(1), value).alias("second")))
    rows = stored(vectors.select("vec_id", key.alias("key"), F.when(usable, value).alias("vector")), "vectors")
    alike = rows.where("key is not null").groupBy("key")
    alike = alike.agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
    alike = stored(alike.select("key", "key.label", "key.check", "node", "copies", "vector"), "distinct-vectors")
    total, width = alike.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(_links(alike, total, width, cosine, shared), "vector-links")
    roots = components(links.where("root is not null").select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.where("root is null").groupBy("node", "check").agg(F.sum("n").alias("n"))
    known = alike.join(counts, ["node", "check"], "left").join(roots, "node", "left")
    known = known.select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "node").alias("root"))
    found = rows.select("vec_id", "key").join(known, "key", "left")
    component = F.coalesce("root", "vec_id")
    kept = F.coalesce(F.col("vec_id") == component, F.lit(True))
    return found.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), kept.alias("kept"))
