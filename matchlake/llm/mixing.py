"""Mixtures of sources with target sizes, planned as a minimum-cost flow.

A document may belong to several sources. Documents with the same memberships
are interchangeable for the plan, so only their total sizes matter: words flow
from each membership pattern to the quotas of its sources, and each further
repetition of a pattern costs more than the one before. The plan then says how
often each pattern is taken whole and how many words of one more round it
gives; a seeded draw picks the documents of that round.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import free_name, stored

REPEATS = 3  # a document is taken at most this often
BITS = 12  # a draw's interval is split into 2 ** BITS at a time
LAST = 64  # documents behind a cut that are tried one by one before the next cut
PARTS = "spans array<struct<start: long, end: long, most: long>>, more array<long>"  # see _cuts


def words(text: Column) -> Column:
    """Number of words of a whole text, ended by ASCII white space; 0 for null."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(t.encode("utf-8", "replace").split()) if t else 0 for t in texts], dtype="int64")

    return count(text)


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], repeats: int = REPEATS) -> dict:
    """Share out the total size by weight; what exceeds ``repeats`` times a source's size goes to the others."""
    total, given, open_ = float(sum(sizes.values())), {}, set(sizes)
    while open_:
        rest = total - sum(given.values())
        weight = sum(weights[s] for s in open_)
        over = {s for s in open_ if rest * weights[s] / weight > repeats * sizes[s]}
        if not over:
            return given | {s: rest * weights[s] / weight for s in open_}
        given |= {s: float(repeats * sizes[s]) for s in over}
        open_ -= over
    return given


def plan_flow(patterns: dict[str, tuple[list, int]], quotas: dict[str | None, int], repeats: int = REPEATS) -> dict[str, int]:
    """Words to take from each pattern (its sources and size), at the least cost of repetition.

    Shortest augmenting paths run from the start over a pattern's next free
    repetition and one of its sources to the end; residual edges let a later
    path move words that an earlier one placed.
    """
    edges: list[list] = []  # [to, capacity left, cost]; edge i ^ 1 is the reverse of edge i
    leaving = defaultdict(list)

    def connect(a, b, capacity, cost=0):
        for x, y, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[x].append(len(edges))
            edges.append([y, room, price])

    for pattern, (sources, size) in patterns.items():
        for copy in range(repeats):
            connect("start", ("pattern", pattern), size, copy)
        for source in sources:
            connect(("pattern", pattern), ("source", source), repeats * size)
    for source, quota in quotas.items():
        connect(("source", source), "end", quota)
    while True:
        cost, via, queue = {"start": 0}, {}, ["start"]
        while queue:
            node = queue.pop(0)
            for i in leaving[node]:
                to, room, price = edges[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, i
                    queue.append(to)
        if "end" not in via:
            break
        path, node = [], "end"
        while node != "start":
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        step = min(edges[i][1] for i in path)
        for i in path:
            edges[i][1] -= step
            edges[i ^ 1][1] += step
    return {p: sum(edges[i ^ 1][1] for i in leaving["start"] if edges[i][0] == ("pattern", p)) for p in patterns}


def _cuts(rows: DataFrame, needed: dict[str, int]) -> dict[str, tuple[list[tuple[int, int, int]], list[int]]]:
    """Per pattern: spans of draws (start, end, largest size taken) and single draws that give the needed words.

    Documents are taken in order of their draw. One that is larger than what
    is still needed is set aside, and the search goes on behind it among all
    that fit, until none does.
    """
    low, rest, open_ = dict.fromkeys(needed, 0), dict(needed), set(needed)
    spans: dict[str, list[tuple[int, int, int]]] = {pattern: [] for pattern in needed}
    more: dict[str, list[int]] = {pattern: [] for pattern in needed}
    while open_:
        for pattern, (end, left) in _cut(rows, {p: (low[p], rest[p]) for p in open_}).items():
            spans[pattern].append((low[pattern], end, rest[pattern]))
            low[pattern], rest[pattern] = end, left
        tried = _fitting(rows, {p: (low[p], rest[p]) for p in open_})
        near = tried.withColumn("place", F.row_number().over(Window.partitionBy("pattern").orderBy("draw"))).where(F.col("place") <= LAST)
        seen = dict.fromkeys(open_, 0)
        for row in near.orderBy("pattern", "draw").collect():
            seen[row.pattern] += 1
            low[row.pattern] = row.draw + 1
            if row["size"] <= rest[row.pattern]:
                rest[row.pattern] -= row["size"]
                more[row.pattern].append(row.draw)
        open_ = {p for p in open_ if seen[p] == LAST and rest[p]}
    short = {p: (0, 2 * rest[p] - 1) for p in needed if rest[p]}
    if short:  # one more document, where that comes nearer
        planned = rows.sparkSession.createDataFrame([(p, spans[p], more[p]) for p in short], f"pattern string, {PARTS}")
        others = rows.join(F.broadcast(planned), "pattern").where(~_in_part(F.col("draw"), F.col("size")))
        least = _fitting(others.select(rows.columns), short).groupBy("pattern").agg(F.min(F.struct("size", "draw")).alias("least"))
        for row in least.collect():
            more[row.pattern].append(row.least.draw)
    return {pattern: (spans[pattern], more[pattern]) for pattern in needed}


def _from(rows: DataFrame, starts: dict[str, tuple[int, int]]) -> DataFrame:
    """The rows of each pattern from a draw (``low``) on whose size is at most ``most``."""
    edges = rows.sparkSession.createDataFrame([(p, *start) for p, start in starts.items()], "pattern string, low long, most long")
    inside = rows.join(F.broadcast(edges), "pattern")  # one row per pattern, made from driver memory
    return inside.where((F.col("draw") >= F.col("low")) & (F.col("size") > 0) & (F.col("size") <= F.col("most")))


def _fitting(rows: DataFrame, starts: dict[str, tuple[int, int]]) -> DataFrame:
    """The draws of :func:`_from` with the size of all rows that share one, which are taken together."""
    sums = _from(rows, starts).groupBy("pattern", "draw", "most").agg(F.sum("size").alias("size"))
    return sums.where(F.col("size") <= F.col("most"))


def _cut(rows: DataFrame, starts: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
    """Per pattern: a draw up to which all rows of :func:`_from` are needed, and the words needed beyond it.

    Sizes are summed per interval of the draw; the interval in which a
    pattern reaches what it needs is split until few documents lie in it.
    """
    spark = rows.sparkSession
    low, rest = ({p: start[i] for p, start in starts.items()} for i in range(2))
    open_, shift = set(starts), 62
    while open_ and shift > 0:
        shift = max(shift - BITS, 0)
        inside = _from(rows, {p: (low[p], starts[p][1]) for p in open_})
        inside = inside.withColumn("bin", F.shiftright(F.col("draw") - F.col("low"), shift)).where(F.col("bin") < 1 << BITS)
        sums = inside.groupBy("pattern", "bin").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        order = Window.partitionBy("pattern").orderBy("bin")
        sums = sums.withColumn("before", F.sum("size").over(order) - F.col("size"))
        sums = sums.join(F.broadcast(spark.createDataFrame([(p, rest[p]) for p in open_], "pattern string, rest long")), "pattern")
        at = sums.where("before <= rest and before + size > rest").groupBy("pattern").agg(F.min(F.struct("bin", "before", "n")).alias("at"))
        total = sums.groupBy("pattern").agg(F.sum("size").alias("total"))
        crossed = {row.pattern: row for row in total.join(at, "pattern", "left").collect()}
        for pattern in list(open_):
            found = crossed.get(pattern)
            if found is None or found["at"] is None:  # all of it is needed
                low[pattern] = 1 << 62
                rest[pattern] -= found.total if found else 0
                open_.discard(pattern)
                continue
            low[pattern] += found["at"].bin << shift
            rest[pattern] -= found["at"].before
            if found["at"].n <= LAST:
                open_.discard(pattern)
    return {pattern: (low[pattern], rest[pattern]) for pattern in starts}


def _in_part(drawn: Column, size: Column, prefix: str = "") -> Column:
    """Whether the planned part of a round takes a document."""
    inside = F.exists(f"{prefix}spans", lambda s: (drawn >= s["start"]) & (drawn < s["end"]) & (size <= s["most"]))
    return inside | F.array_contains(f"{prefix}more", drawn)


def members(sources: Column) -> Column:
    """Name of a membership pattern: the document's sources in order, as JSON."""
    return F.coalesce(F.to_json(F.array_sort(F.array_distinct(sources))), F.lit("[]"))


def draw(docs: DataFrame, seed: int) -> Column:
    """A number of 62 bits that depends on id, text and seed alone, so that reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 2)


def measure(docs: DataFrame, sources: Column, seed: int = 0) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, pattern, size in words and draw.

    ``sources`` is an array of source names; null is a name like any other.
    """
    rows = docs.select("doc_id", members(sources).alias("pattern"), words(docs["text"]).alias("size"), draw(docs, seed).alias("draw"))
    return stored(rows, "mix-sizes")


def source_sizes(measured: DataFrame) -> tuple[dict[str, int], dict[str | None, int]]:
    """Total size of each membership pattern, and of each source."""
    totals = {row.pattern: row.total for row in measured.groupBy("pattern").agg(F.sum("size").alias("total")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, total in totals.items():
        for source in json.loads(pattern):
            sizes[source] += total
    return totals, dict(sizes)


def plan(measured: DataFrame, quotas: dict[str | None, float]) -> DataFrame:
    """How often to take the documents of each membership pattern, so that sources reach their ``quotas``.

    One row per pattern: ``whole`` rounds of all its documents, and one more
    of those that fit one of the ``spans`` or whose draw is listed in ``more``.
    """
    totals, _ = source_sizes(measured)
    flow = plan_flow({p: (json.loads(p), n) for p, n in totals.items()}, {s: round(q) for s, q in quotas.items()})
    parts = {p: flow[p] % n for p, n in totals.items() if n and flow[p] % n}
    cuts = _cuts(measured, parts) if parts else {}
    rows = [(p, flow[p] // n if n else 1, *cuts.get(p, ([], []))) for p, n in totals.items()]
    return measured.sparkSession.createDataFrame(rows, f"pattern string, whole int, {PARTS}")


def copies(rows: DataFrame, planned: DataFrame, pattern: Column, drawn: Column, size: Column, name: str = "copies") -> DataFrame:
    """``rows`` with the number of times that the mix takes each of them (0 to ``REPEATS``).

    The plan has one row per membership pattern and comes from the driver's
    memory, so it is broadcast.
    """
    prefix = f"{name}_"
    while any(column.lower().startswith(prefix.lower()) for column in rows.columns):
        prefix += "_"
    planned = planned.select([F.col(c).alias(f"{prefix}{c}") for c in planned.columns])
    extra = _in_part(drawn, size, prefix)
    joined = rows.join(F.broadcast(planned), pattern == F.col(f"{prefix}pattern"), "left")
    return joined.withColumn(name, F.col(f"{prefix}whole") + extra.cast("int")).drop(*planned.columns)


def mixed(docs: DataFrame, sources: Column, quotas_of, seed: int = 0) -> DataFrame:
    """The mix itself: each document as many times as the plan takes it, with its columns unchanged.

    ``quotas_of`` maps a dictionary of source sizes to one of target sizes.
    """
    measured = measure(docs, sources, seed)
    planned = plan(measured, quotas_of(source_sizes(measured)[1]))
    name, size = free_name(docs, "copies"), free_name(docs, "size")
    rows = docs.withColumn(size, words(docs["text"]))
    rows = copies(rows, planned, members(sources), draw(docs, seed), F.col(size), name).drop(size)
    return rows.withColumn(name, F.explode(F.array_repeat(F.lit(1), F.col(name)))).drop(name)
