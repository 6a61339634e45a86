"""Near-duplicate groups from SimHash fingerprints, searched with vantage-point trees.

Fingerprints of near-duplicates differ in few of their 64 bits. Distances
between whole unrelated fingerprints all lie close to 32, where the triangle
inequality prunes little, so each half of the fingerprint has a tree of its
own: of two fingerprints with at most ``2 r + 1`` different bits, one half
differs in at most ``r``. A tree splits on the distance to a vantage point,
and only points less than ``r`` beyond the split go to both sides. The top of each
tree deals fingerprints out to shards; each shard grows its part further and
compares whole fingerprints in the small leaves.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import free_name, stored
from matchlake.llm.graph import components

SEED = 42
SHARD = 20_000  # distinct fingerprints aimed at per shard
LEAF = 256  # fingerprints compared directly with each other
SAMPLE = 100_000  # fingerprints that the top of a tree is grown from
HASHES = 1 << 16  # shingle hashes counted at once
HALVES = (np.uint64(0xFFFFFFFF), np.uint64(0xFFFFFFFF00000000))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the whole text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. With
    fewer words than ``shingle`` the whole sequence counts as one; without
    any (or null) the fingerprint is zero. A bit is set where more than half
    of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    starts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    ones, n = np.zeros(64, dtype=np.int64), max(len(words) - shingle + 1, 1)
    hashed = map(lambda parts: xxhash.xxh64_intdigest(b" ".join(parts), SEED), zip(*starts, strict=False))
    for start in range(0, n, HASHES):
        part = np.fromiter(hashed, dtype="<u8", count=min(HASHES, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def _distance(a, b) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _split(points: np.ndarray, half: np.uint64, radius: int) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance that splits ``points`` most evenly; None if none helps."""
    best = None
    for vantage in points[:: max(len(points) // 4, 1)][:5]:
        count = np.bincount(_distance(points & half, vantage & half), minlength=33 + radius)
        nearer = np.concatenate([[0], np.cumsum(count)])  # nearer[t]: points closer than t
        inner, outer = nearer[radius : radius + 33], len(points) - nearer[:33]
        worst = np.maximum(inner, outer)
        t = int(worst.argmin())
        if best is None or worst[t] < best[0]:
            best = (worst[t], vantage, t)
    return (best[1], best[2]) if best and best[0] < 0.9 * len(points) else None


@dataclass
class Tree:
    """The top of a tree: inner nodes are (vantage, split, inner side, outer side), leaves are shard numbers."""

    half: np.uint64
    radius: int
    root: tuple | int = 0
    shards: int = 0

    def grow(self, points: np.ndarray, size: float) -> tuple | int:
        found = _split(points, self.half, self.radius) if len(points) > size else None
        if found is None:
            self.shards += 1
            return self.shards - 1
        d = _distance(points & self.half, found[0] & self.half)
        inner, outer = points[d < found[1] + self.radius], points[d >= found[1]]
        return (*found, self.grow(inner, size), self.grow(outer, size))

    def route(self, points: np.ndarray):
        """Yield (shard, positions) so that any two points within the radius share a shard."""
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, at = stack.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at
                continue
            vantage, t, inner, outer = node
            d = _distance(points[at] & self.half, vantage & self.half)
            stack += [(inner, at[d < t + self.radius]), (outer, at[d >= t])]


def _leaf_links(points: np.ndarray, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join every group of ``points`` connected by steps of at most ``bits`` bits.

    Each group is searched from its first point; a point reached once leaves
    the search, so there is one link per point however dense the group is.
    """
    links = []
    if len(points) <= 4 * LEAF:
        near = _distance(points[:, None], points[None, :]) <= bits
        points = points[near.sum(axis=1) > 1]
    while len(points) > 1:
        frontier, rest, group = points[:1], points[1:], []
        while len(frontier) and len(rest):
            reached = np.zeros(len(rest), dtype=bool)
            for start in range(0, len(frontier), LEAF):
                left = np.flatnonzero(~reached)
                close = _distance(frontier[start : start + LEAF, None], rest[None, left]) <= bits
                reached[left[close.any(axis=0)]] = True
            frontier, rest = rest[reached], rest[~reached]
            group.append(frontier)
        if group and (members := np.concatenate(group)).size:
            links.append((np.full(len(members), points[0]), members))
        points = rest
    return links


def links_within(points: np.ndarray, half: np.uint64, radius: int, bits: int) -> list:
    """Grow the rest of a tree over ``points`` and link the close ones in its leaves."""
    links, stack = [], [points]
    while stack:
        points = stack.pop()
        found = _split(points, half, radius) if len(points) > LEAF else None
        if found is None:
            links += _leaf_links(points, bits)
            continue
        d = _distance(points & half, found[0] & half)
        stack += [points[d < found[1] + radius], points[d >= found[1]]]
    return links


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints; they connect exactly the groups that steps of at most ``bits`` differing bits connect.

    ``prints`` has one column, fingerprint, without repeats.
    """
    radius = bits // 2
    total = prints.count()
    draw = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < min(1.0, SAMPLE / max(total, 1)) * (1 << 30)
    sample = prints.where(draw).toPandas().fingerprint.to_numpy().view(np.uint64)
    sample = np.sort(sample)[np.random.default_rng(SEED).permutation(len(sample))]
    trees, first = [], 0
    for half in HALVES:
        tree = Tree(half, radius)
        tree.root = tree.grow(sample, SHARD * len(sample) / max(total, 1))
        trees.append((tree, first))
        first += tree.shards

    def deal(batches):
        for batch in batches:
            points = np.asarray(batch["fingerprint"]).view(np.uint64)
            for tree, offset in trees:
                for shard, at in tree.route(points):
                    columns = [pa.array(np.full(len(at), shard + offset)), pa.array(points[at].view(np.int64))]
                    yield pa.record_batch(columns, ["shard", "fingerprint"])

    def search(key: tuple[Any, ...], frame: pd.DataFrame) -> pd.DataFrame:
        half = HALVES[int(key[0] >= trees[1][1])]
        points = np.sort(frame.fingerprint.to_numpy().view(np.uint64))
        links = links_within(points, half, radius, bits)
        a, b = (np.concatenate([link[i] for link in links] or [points[:0]]).view(np.int64) for i in (0, 1))
        return pd.DataFrame({"a": a, "b": b})

    dealt = prints.mapInArrow(deal, "shard long, fingerprint long")
    return dealt.groupBy("shard").applyInPandas(search, "a long, b long").distinct()


def near_groups(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint and component_id.

    Fingerprints link when at most ``bits`` bits differ; ``component_id`` is
    the smallest doc_id that a chain of links reaches. Copies share one
    fingerprint, so they never pair up. Rows with a null doc_id are
    fingerprinted and linked too, but never name a group unless it has no id.
    """
    prints = stored(docs.select("doc_id", fingerprints(docs["text"], shingle).alias("fingerprint")), "simhash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    joined = components(near_links(distinct.select("fingerprint"), bits))
    member = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = member.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = member.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(member, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one with the smallest id.

    Of rows that repeat this id, the one with the smallest text stays. Rows
    with a null doc_id can't be named and all stay.
    """
    key, row = free_name(docs, "kept"), free_name(docs, "row")
    groups = near_groups(docs.where("doc_id is not null"), shingle, bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    named = docs.join(kept, docs["doc_id"] == kept[key], "left_semi")
    named = named.withColumn(row, F.row_number().over(Window.partitionBy("doc_id").orderBy("text")))
    return named.where(F.col(row) == 1).drop(row).unionByName(docs.where("doc_id is null"))
