"""Fingerprints of whole texts that change little when a text is edited little.

Characters are embedded by shared random walks: all texts use the same random
table, which says for each step and character whether the walk moves on. Two
walks over strings that differ by a few insertions or deletions fall into
step again, so a small edit distance becomes a small Hamming distance of the
characters they pass. Every stretch of ``REACH`` characters holds the start of
a walk, picked by the characters that follow it, so walks cover texts with and
without spaces alike and an edit disturbs only the walks near it. Each band
samples a few steps of every walk, and the fingerprint keeps, for each of the
band's bins, eight bits of the smallest sample hashed into it. Two texts
share about as many bins as they share text. Keys sampled from these bits find
near copies, which the edit distance of the texts then confirms.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.common import slices, stored
from matchlake.llm.graph import components

STEPS = 32  # steps of a walk; it passes about half as many characters
REACH = 8  # characters of a text within which at least one walk starts; a power of two
WALKS = 500_000  # walks followed at once
BANDS, BINS, SAMPLED = 4, 32, 10  # bands, bins in each, steps sampled by each
CHUNK = 4_000_000  # characters embedded at once, or one text if it is longer
RNG = np.random.default_rng(20_24)
MOVES = RNG.integers(0, 2, (STEPS, 256), dtype=np.int64)
SAMPLES = np.array([np.isin(np.arange(STEPS), RNG.permutation(STEPS)[:SAMPLED]) for _ in range(BANDS)])
ODD = np.uint64(0x9E3779B97F4A7C15)
KEYS = np.array([RNG.permutation(BANDS * BINS)[:4] for _ in range(64)])  # bins that make up each key of a text
SHARED = 3  # equal keys that make two texts worth comparing
PASSAGE = 16  # characters of a passage by which two texts are laid over each other; a power of two
DETAIL = 8  # characters of a passage that tells in what a text differs from another; a power of two
SIEVE = 1 << 22  # different hashes of document ids by which documents are filtered before they move
BLOCK = 1000  # texts or teams with the same key that are paired in one task


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BANDS * BINS`` bytes per text; zeros mark empty bins, an empty text has no others."""
    out, start = [], 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and (end == start or size + len(texts[end]) <= CHUNK):
            size += len(texts[end]) + STEPS
            end += 1
        out.append(_embed(texts[start:end]))
        start = end
    return np.concatenate(out) if out else np.zeros((0, BANDS * BINS), dtype=np.uint8)


def _starts(symbols: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places whose next four symbols have the least hash of some stretch of ``REACH`` places inside a text."""
    ahead = np.zeros(len(symbols), dtype=np.uint32)
    for i in range(4):
        ahead[: len(symbols) - i] |= symbols[i:].astype(np.uint32) << np.uint32(8 * i)
    ahead *= np.uint32(0x85EBCA6B)
    ahead ^= ahead >> np.uint32(15)
    ahead *= np.uint32(0xC2B2AE35)
    rank = np.where(inside, ahead | np.uint32(1), np.uint32(0))  # stretches that leave a text have the least rank 0
    least, width = rank, 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    most, width = np.pad(least, REACH - 1), 1
    while width < REACH:
        most = np.maximum(most[:-width], most[width:])
        width *= 2
    return inside & (rank == most)


def _embed(texts: list[str]) -> np.ndarray:
    gap = "\0" * STEPS
    codes = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(text) for text in texts])
    first = np.cumsum(np.concatenate([[STEPS], lengths + STEPS]))[:-1]
    symbols = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    inside = np.repeat(np.arange(2 * len(texts) + 1) % 2 == 1, np.append(np.stack([np.full(len(texts), STEPS), lengths], axis=1), STEPS))
    picked = _starts(symbols, inside)
    picked[first[lengths > 0]] = True
    starts = np.flatnonzero(picked)
    least = np.full(len(texts) * BANDS * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(starts), WALKS):
        at = starts[i : i + WALKS]
        _walk(symbols, at, np.searchsorted(first, at, side="right") - 1, least)
    empty = least == np.iinfo(np.uint64).max
    return np.where(empty, 0, (least >> np.uint64(8)) % np.uint64(255) + np.uint64(1)).astype(np.uint8).reshape(len(texts), -1)


def _walk(symbols: np.ndarray, at: np.ndarray, owner: np.ndarray, least: np.ndarray) -> None:
    """Follow the walks that start ``at`` these places and keep the smallest samples of their texts in ``least``."""
    keys = [np.full(len(at), band + 1, dtype=np.uint64) for band in range(BANDS)]
    for step in range(STEPS):
        passed = symbols[at]
        for band in np.flatnonzero(SAMPLES[:, step]):
            keys[band] = (keys[band] ^ passed) * ODD
        at = at + MOVES[step][passed]
    for band, key in enumerate(keys):
        key = (key ^ key >> np.uint64(32)) * ODD
        place = (owner * BANDS + band) * BINS + (key >> np.uint64(59)).astype(np.int64)
        np.minimum.at(least, place, key << np.uint64(5))


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of text in common, 0 to 1, for rows of fingerprints; two empty texts are alike."""
    either = ((a > 0) | (b > 0)).sum(axis=1)
    overlap = ((a == b) & (a > 0)).sum(axis=1) / np.maximum(either, 1)
    return np.where(either > 0, 2 * overlap / (1 + overlap), 1.0)


def _keys(prints: np.ndarray) -> np.ndarray:
    """One row of ``len(KEYS)`` numbers per fingerprint; an empty bin counts as the next one that is not."""
    size = prints.shape[1]
    twice = np.where(np.tile(prints > 0, 2), np.arange(2 * size), 2 * size - 1)
    following = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :size] % size
    sampled = np.take_along_axis(prints, following, axis=1)[:, KEYS].astype(np.int64)
    return sampled @ (1 << np.arange(0, 32, 8)) + (np.arange(len(KEYS)) << 32)


def near_groups(docs: DataFrame, prints: DataFrame, most: float = 0.02) -> DataFrame:
    """Groups of texts that are few edits apart: text_sha256 and near_id, one row per different text.

    ``prints`` is the stored result of :func:`compare_with_next` for ``docs``.
    ``most`` is the largest edit distance of a link, as a share of the longer
    text, and near_id the smallest doc_id that links lead to, the text's own
    documents included. Null ids come last; null texts count as empty.

    Two texts are worth comparing if at least ``SHARED`` of their keys, samples
    of the fingerprint, are equal; texts that share two thirds of their walks
    miss each other about once in ten thousand, but texts of a few words have
    too few walks to be found surely.

    Most keys belong to one text alone and are dropped as soon as that shows.
    The others join texts to families. Each text is compared with the head of
    its family, the text whose keys are the most common, and the passages in
    which it differs from the head are noted. Two texts of a family that are
    near copies are as a rule both linked to the head or differ from it in the
    same passage. The texts that share a difference are compared with one of them,
    too, the one most like the others, and differences from it noted. So a
    large family of texts that are alike is not compared pair by pair; only
    texts are that share a rare difference, or enough keys across families.
    Near copies that differ from those texts in the same place but by other
    characters, such as two names where the others have none, can be missed.
    """

    def keyed(batches):
        for batch in batches:
            for part in slices(batch):
                rows = np.frombuffer(bytes.fromhex("".join(part["fingerprint"].to_pylist())), dtype=np.uint8)
                found = _keys(rows.reshape(part.num_rows, -1))
                repeated = [np.repeat(part[name].to_numpy(zero_copy_only=False), len(KEYS)) for name in ("id", "size")]
                yield pa.record_batch([*repeated, found.ravel()], ["id", "size", "key"])

    def close(batches):
        for batch in batches:
            for part in slices(batch):
                texts = zip(part["text_a"].to_pylist(), part["text_b"].to_pylist(), strict=True)
                near = [within(a, b, int(max(len(a), len(b)) * most)) for a, b in texts]
                yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    one = F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("doc_id")
    texts = prints.groupBy("text_sha256", "fingerprint", F.col("n_chars").alias("size")).agg(one)
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "near-texts")
    long = texts.where((F.col("size") + 1) * most >= 1)  # shorter texts have no room for an edit
    rows = long.select("id", "size", "fingerprint").mapInArrow(keyed, "id long, size long, key long")
    rows = rows.withColumn("owners", F.count("*").over(Window.partitionBy("key"))).where("owners > 1")
    rows = stored(rows, "near-keys")

    families = _families(rows)
    first = _against(docs, texts, families.select(F.col("id").alias("a"), F.col("family").alias("b")), most)
    rows = rows.join(families, "id", "left").select("key", "id", "size", F.coalesce("family", "id").alias("team"), F.col("id").alias("root"), F.lit(1).alias("weight"))

    own = _differences(first)
    own = own.withColumn("owners", F.count("*").over(Window.partitionBy("key"))).where("owners > 1")
    total = F.sum("owners").over(Window.partitionBy("id"))
    own = own.withColumn("unlike", F.col("owners") * F.col("differences") - 2 * total)  # least if it has what most of them have
    own = stored(own.withColumn("lead", F.min(F.struct("unlike", "id")).over(Window.partitionBy("key"))["id"]), "near-own")
    teams = stored(own.groupBy("id").agg(F.max(F.struct("owners", "lead"))["lead"].alias("team")), "near-teams")
    second = _against(docs, texts, teams.select(F.col("id").alias("a"), F.col("team").alias("b")), most)

    columns = ["key", "id", "size", "team", "root", F.lit(SHARED).alias("weight")]
    rows = rows.union(own.join(teams, "id").select(columns)).union(_differences(second).withColumn("team", F.col("root")).select(columns))
    more = _with_texts(docs, texts, _across_teams(rows, most)).mapInArrow(close, "a long, b long")
    links = first.union(second).where("near").select("a", "b").union(more)

    joined = components(links).withColumnRenamed("node", "id")
    known = texts.select("id", "text_sha256", "doc_id").join(joined, "id", "left").withColumn("root", F.coalesce("root", "id"))
    least = known.groupBy("root").agg(F.min("doc_id").alias("near_id"))
    return known.join(least, "root").select("text_sha256", F.when(F.col("near_id") < 2**63 - 1, F.col("near_id")).alias("near_id"))


def _families(rows: DataFrame) -> DataFrame:
    """Texts joined by equal keys, as (id, family); a family is named by its head, texts without one are left out.

    Each text is joined to those that lead at least ``SHARED`` of its keys. A
    key is led by the text that has the most keys in common with others.
    """
    rows = rows.withColumn("common", F.sum("owners").over(Window.partitionBy("id")))
    rows = rows.withColumn("lead", F.max(F.struct("common", "id")).over(Window.partitionBy("key")))
    kin = rows.where("id != lead.id").groupBy(F.col("id").alias("a"), "lead").agg(F.count("*").alias("shared"))
    kin = stored(kin.where(F.col("shared") >= SHARED).select("a", F.col("lead.id").alias("b"), "lead"), "near-kin")
    roots = components(kin.select("a", "b"))
    roots = roots.union(roots.select("root", "root").distinct())
    heads = kin.join(roots, kin["b"] == roots["node"]).groupBy("root").agg(F.max("lead")["id"].alias("family"))
    return stored(roots.join(heads, "root").select(F.col("node").alias("id"), "family"), "near-families")


def _against(docs: DataFrame, texts: DataFrame, pairs: DataFrame, most: float) -> DataFrame:
    """For pairs of text ids (a, b): whether the texts are ``near`` copies, and passages in which a differs, its ``own``."""

    def compared(batches):
        for batch in batches:
            for part in slices(batch):
                texts = list(zip(part["text_a"].to_pylist(), part["text_b"].to_pylist(), strict=True))
                near = pa.array([within(a, b, int(max(len(a), len(b)) * most)) for a, b in texts], pa.bool_())
                size = pa.array([len(a) for a, _ in texts], pa.int64())
                own = pa.array([_differing(a, b) for a, b in texts], pa.list_(pa.int64()))
                yield pa.record_batch([part["a"], part["b"], near, size, own], ["a", "b", "near", "size", "own"])

    pairs = _with_texts(docs, texts, pairs.where("a != b"))
    return stored(pairs.mapInArrow(compared, "a long, b long, near boolean, size long, own array<long>"), "near-compared")


def _differences(compared: DataFrame) -> DataFrame:
    """One row per text and passage in which it differs from the text it was compared with; the key names both."""
    root = F.when(F.col("near"), F.col("b")).otherwise(F.col("a")).alias("root")
    rows = compared.select(F.col("a").alias("id"), "b", "size", root, F.size("own").alias("differences"), F.explode("own").alias("passage"))
    return rows.withColumn("key", F.xxhash64("b", "passage")).drop("b", "passage")


def _across_teams(rows: DataFrame, most: float) -> DataFrame:
    """Pairs (a, b) of texts of different teams whose equal keys weigh ``SHARED`` or more and whose lengths allow a link.

    A row first meets the other teams of its key and then their rows, so that
    no time goes into pairs within a team. Texts with the same root are linked already. Both meetings are in blocks, which
    spreads a key that many texts share over tasks.
    """
    teams = rows.groupBy("key", "team").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    shared = teams.groupBy("key").agg(F.count("*").alias("teams")).where("teams > 1")
    teams = teams.join(shared.select("key", F.ceil(F.col("teams") / BLOCK).cast("int").alias("parts")), "key")
    rows = stored(rows.join(teams, ["key", "team"]), "near-open")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    others = rows.select("key", F.col("team").alias("other"), "blocks", F.pmod(F.xxhash64("team"), "parts").cast("int").alias("part")).distinct()
    left = rows.select("key", "weight", "team", F.col("root").alias("root_a"), F.col("id").alias("a"), F.col("size").alias("size_a"), every("parts").alias("part"))
    left = left.join(others, ["key", "part"]).where("team < other").withColumn("block", every("blocks"))
    right = rows.select("key", F.col("team").alias("other"), F.col("root").alias("root_b"), F.col("id").alias("b"), F.col("size").alias("size_b"), F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    allowed = F.floor(F.greatest("size_a", "size_b") * F.lit(most))
    pairs = left.join(right, ["key", "other", "block"]).where("a != b and root_a != root_b").where(F.abs(F.col("size_a") - F.col("size_b")) <= allowed)
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.agg(F.sum("weight").alias("shared")).where(F.col("shared") >= SHARED).select("a", "b")


def _with_texts(docs: DataFrame, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs of text ids (a, b) with their texts, text_a and text_b.

    Most documents are in no pair. A broadcast of the hashes of those that are,
    of at most ``SIEVE`` values, keeps nearly all others out of the shuffle.
    """
    pairs = stored(pairs, "near-pairs")
    needed = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
    needed = texts.join(needed, "id").select("id", "doc_id", "text_sha256")
    bodies = docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sieve = F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE)).alias("sieve")
    bodies = bodies.select("*", sieve).join(F.broadcast(needed.select(sieve).distinct()), "sieve", "left_semi").drop("sieve")
    bodies = bodies.join(needed, "doc_id").where(F.sha2("text", 256) == F.col("text_sha256")).dropDuplicates(["doc_id", "id"])
    bodies = stored(bodies.select("id", "text"), "near-bodies")
    for side in ("a", "b"):
        pairs = pairs.join(bodies.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs


def within(a: str, b: str, most: int) -> bool:
    """Whether ``b`` can be made from ``a`` by ``most`` edits or fewer.

    Passages of ``PASSAGE`` characters that occur once in each text are laid
    over each other, and only what lies between them is compared character by
    character. An edit changes at most ``PASSAGE`` passages, so texts that
    share too few are told apart at once.
    """
    if min(len(a), len(b)) < 2 * PASSAGE:
        return _edits(a, b) <= most
    (seen_a, at_a, n_a), (seen_b, at_b, n_b) = (_different(text) for text in (a, b))
    _, i, j = np.intersect1d(seen_a, seen_b, assume_unique=True, return_indices=True)
    if np.minimum(n_a[i], n_b[j]).sum() < max(len(a), len(b)) - PASSAGE + 1 - PASSAGE * most:
        return False
    once = (n_a[i] == 1) & (n_b[j] == 1)
    x, y = at_a[i[once]], at_b[j[once]]
    order = np.argsort(x)
    x, y = _rising(x[order], y[order])
    x, y = np.concatenate([[-PASSAGE], x, [len(a)]]), np.concatenate([[-PASSAGE], y, [len(b)]])
    step_x, step_y = np.diff(x), np.diff(y)
    edits = 0
    for k in np.flatnonzero((step_x != step_y) | (step_x > PASSAGE)):
        overlap = max(PASSAGE - step_x[k], PASSAGE - step_y[k], 0)
        edits += _edits(a[x[k] + PASSAGE : x[k + 1] + overlap], b[y[k] + PASSAGE : y[k + 1] + overlap])
        if edits > most:
            return False
    return True


@lru_cache(maxsize=4)
def _different(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's different passages, their first places and their counts; pairs that share a text follow each other."""
    return np.unique(_passages(text), return_index=True, return_counts=True)


def _differing(a: str, b: str) -> np.ndarray:
    """Hashes of passages that ``a`` has more or less often than ``b``; every stretch of ``a`` that was edited has one."""
    (own, n), (other, m) = _details(a), _details(b)
    at = np.minimum(np.searchsorted(other, own), len(other) - 1)
    return own[(other[at] != own) | (m[at] != n)].view(np.int64)


@lru_cache(maxsize=4)
def _details(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's different short passages, also those that reach over its ends, and their counts."""
    edge = "\0" * (DETAIL - 1)
    return np.unique(_passages(edge + text + edge, DETAIL), return_counts=True)


def _passages(text: str, size: int = PASSAGE) -> np.ndarray:
    """A hash of the ``size`` characters from each place on."""
    rows = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32) * ODD
    width = 1
    while width < size:
        rows = (rows[:-width] ^ rows[:-width] >> np.uint64(29)) * ODD + rows[width:]
        width *= 2
    return rows


def _rising(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest part of the places (x, y), in order of x, in which y rises too."""
    if (np.diff(y) > 0).all():
        return x, y
    ends, last, before = [], [], []  # least end of a rising part of each length, its place, and each place's forerunner
    for i, value in enumerate(y.tolist()):
        at = bisect_left(ends, value)
        before.append(last[at - 1] if at else -1)
        ends[at : at + 1], last[at : at + 1] = [value], [i]
    kept, i = [], last[-1]
    while i >= 0:
        kept.append(i)
        i = before[i]
    return x[kept[::-1]], y[kept[::-1]]


def _edits(a: str, b: str) -> int:
    """Edit distance. A column of the distance table is kept as two numbers, with a bit where it rises and where it falls."""
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    every, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    rises, falls, distance = every, 0, len(a)
    for char in b:
        equal = places.get(char, 0)
        level = (((equal & rises) + rises) ^ rises) | equal
        up, down = falls | (every & ~(level | rises)), rises & level
        distance += bool(up & last) - bool(down & last)
        up, down = (up << 1 | 1) & every, down << 1 & every
        rises, falls = down | (every & ~(equal | falls | up)), up & (equal | falls)
    return distance


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited copy of it, and compare with the following document.

    The following document is the next one in descending doc_id order, and
    the first one after the last. The edited copy has the last half of the
    characters replaced by as many from the start of the following document
    (all, if it has fewer). Null texts count as empty, a null doc_id comes
    last, and rows that repeat an id follow each other in order of their text.

    Documents move once, in ranges of ids. The first document of each range
    is also sent to the range before it, where the last one needs it.
    """
    least = -(2**63)
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("doc_id", F.lit(least)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.select(F.col("doc_id").cast("double").alias("x")).approxQuantile("x", shares, 1 / (4 * parts)) if shares else []
    cuts = np.unique(np.array(cuts))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts, ids.to_numpy().astype(float)), dtype="int32")

    heads = docs.select("doc_id").groupBy(range_of("doc_id").alias("range")).agg(F.max("doc_id").alias("head"))
    heads = heads.toPandas().sort_values("range")
    before = dict(zip(heads["head"], np.roll(heads["range"], 1), strict=True))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = len(cuts) - np.searchsorted(cuts, ids.to_numpy().astype(float))
        return pd.Series([[a, -1 - before[i]] if i in before else [a] for a, i in zip(own, ids, strict=True)])

    sent = docs.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text")
    sent = sent.select((F.col("place") < 0).alias("extra"), F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("place"), "doc_id", "text")
    sent = sent.repartitionById(len(cuts) + 1, F.col("place")).sortWithinPartitions("extra", F.desc("doc_id"), "text")

    def compare(batches):
        held = None
        for batch in batches:
            for part in slices(batch.select(["extra", "doc_id", "text"])):
                rows = [*([held] if held else []), *zip(*(part[i].to_pylist() for i in range(3)), strict=True)]
                held = rows[-1]
                ends = next((i for i, row in enumerate(rows) if row[0]), len(rows) - 1)
                if ends:
                    yield _compared(rows[: ends + 1])
                if held[0]:
                    return

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, text_sha256 string"
    return sent.mapInArrow(compare, schema)


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    texts = [row[2] for row in rows]
    edited = []
    for text, following in zip(texts, texts[1:]):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + following[:half])
    prints, changed = fingerprints(texts), fingerprints(edited)
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([None if row[1] == -(2**63) else row[1] for row in rows[:-1]], pa.int64()),
            "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() for text in edited],
            "fingerprint": [row.tobytes().hex() for row in prints[:-1]],
            "edited_fingerprint": [row.tobytes().hex() for row in changed],
            "near_edited": likeness(prints[:-1], changed),
            "near_next": likeness(prints[:-1], prints[1:]),
            "text_sha256": [hashlib.sha256(text.encode("utf-8", "replace")).hexdigest() for text in texts[:-1]],
        }
    )
