"""Language identification with bit-sliced Bloom filters of character n-grams.

One filter serves all languages: every slot holds a bit mask with one bit per
language, so looking up an n-gram's slots and combining their masks gives
every language that contains the n-gram at once. A text gets the language
whose bit is set for most of its n-grams, after removing the hits that a
filter of that fill gives by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_ROWS = 10_000  # labelled documents used per language, chosen by a hash of the id
MIN_SHARE = 2e-5  # share of a language's n-grams that an n-gram needs; bounds them to 1 / MIN_SHARE
MIN_RATIO = 0.1  # and of the share that it has in the language where it is most common
SLOTS = 1 << 20
PROBES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
WINDOW = 1 << 20  # characters handled at once


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """Keys of the three-character windows of the lower-cased words, word ends included.

    All that is no letter separates words. A key packs its three code points,
    so different n-grams never share one.
    """
    parts = []
    for start in range(0, len(text), WINDOW):
        piece = text[max(start - 2, 0) : start + WINDOW].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.concatenate([[32], np.where(_letters()[codes], codes, 32), [32]]).astype(np.uint64)
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        keys = codes[:-2] | codes[1:-1] << np.uint64(21) | codes[2:] << np.uint64(42)
        parts.append(keys[codes[1:-1] != 32])
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _slots(keys: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    mixed = keys ^ keys >> np.uint64(29)
    return [(mixed * np.uint64(p)) >> shift for p in PROBES]


@dataclass
class LanguageFilters:
    """Fitted filters; ``masks`` has a row per slot and a 64-bit word per 64 languages."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray  # how often each language's bits are all set for an unknown n-gram

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and its share of all languages' corrected hits.

        ``und`` with score 0 for null, for a text without a letter, and when
        no language was learnt. Ties go to the language first in order.
        """
        keys = ngrams(text or "")
        if not len(keys) or not self.languages:
            return UNKNOWN, 0.0
        hits = np.zeros(len(self.languages))
        slots = _slots(keys)
        for word in range(self.masks.shape[1]):
            column = self.masks[:, word]
            found = column[slots[0]]
            for more in slots[1:]:
                found = found & column[more]
            for i in range(64 * word, min(64 * word + 64, len(hits))):
                hits[i] = np.count_nonzero(found & np.uint64(1 << i % 64))
        real = np.maximum((hits - self.chance * len(keys)) / (1 - self.chance), 0)
        best = int(real.argmax())
        total = real.sum()
        return self.languages[best], float(real[best] / total) if total else 0.0

    def identify(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score`` for each whole text."""

        @F.pandas_udf("lang_pred string, score double")
        def language_of(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([self.predict(t) for t in texts], columns=["lang_pred", "score"])

        return language_of(text)


def fit(docs: DataFrame, max_rows: int = MAX_ROWS) -> LanguageFilters:
    """Learn filters from text and lang of ``docs``; rows with a null in either take no part.

    At most about ``max_rows`` documents per language are read in full. A
    language keeps the n-grams that make up at least ``MIN_SHARE`` of its own.
    """
    docs = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row.lang: row["count"] for row in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((SLOTS, 1), np.uint64), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_rows / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6

    def count(batches):
        totals: dict[str, pd.Series] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang").text:
                keys, n = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                new = pd.Series(n, index=keys)
                totals[lang] = totals[lang].add(new, fill_value=0) if lang in totals else new
        for lang, n in totals.items():
            columns = [pa.array([lang] * len(n)), pa.array(n.index.astype("int64")), pa.array(n.astype("int64"))]
            yield pa.record_batch(columns, ["lang", "gram", "n"])

    sample = docs.where(draw < shares[F.col("lang")]).select("lang", "text")
    counts = sample.mapInArrow(count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = {row.lang: row.n for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    total = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, float(n))]) if totals else None
    common = counts.withColumn("share", F.col("n") / total[F.col("lang")]).where(F.col("share") >= MIN_SHARE) if totals else counts
    table = common.toPandas()
    counts.unpersist()
    masks = np.zeros((SLOTS, -(-len(languages) // 64)), np.uint64)
    if len(table):
        table = table[table.share >= MIN_RATIO * table.groupby("gram").share.transform("max")]
        for i, lang in enumerate(languages):
            for slots in _slots(table.gram[table.lang == lang].to_numpy().astype(np.uint64)):
                masks[slots, i // 64] |= np.uint64(1 << i % 64)
    fill = np.array([np.mean(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))])
    return LanguageFilters(languages, masks, fill ** len(PROBES))
