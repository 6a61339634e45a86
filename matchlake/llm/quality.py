"""Document quality scores from random Fourier features of text statistics.

A ridge regression on random Fourier features approximates a Gaussian-kernel
classifier over a few statistics of each text. Its normal equations are sums
over rows, so every partition adds up its own share; an isotonic step then
turns the raw scores into calibrated probabilities.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import matrix, remainder, stored, summed_over_partitions

FEATURES = 256  # random Fourier features
RIDGE = 1e-3  # penalty per training row
WIDTH = 4.0  # width of the Gaussian kernel, in standard deviations of the statistics
MAX_ROWS = 50_000  # labelled rows used to fit, chosen by a hash of the id
PARTS = 16  # tasks, and so partial sums, of a fit

SENTENCE_MARKS = np.frombuffer(b".,;:?'\"()-", dtype=np.uint8)


def statistics(text: str | None) -> list[float]:
    """Language-independent statistics of a whole text; null counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    size = max(len(data), 1)
    seen = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    marks = seen[SENTENCE_MARKS].sum()
    ascii_marks = seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum()
    shares = seen[seen > 0] / size
    upper = seen[65:91].sum()
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / (len(words) + 1),
        len(counts) / (len(words) + 1),
        max(counts.values(), default=0) / (len(words) + 1),
        len(set(lines)) / len(lines),
        len(lines) / (len(words) + 1),
        len(zlib.compress(data, 1)) / (len(data) + 20),
        -(shares * np.log(shares)).sum(),
        upper / (upper + seen[97:123].sum() + 1),
        seen[48:58].sum() / size,
        marks / (len(words) + 1),
        np.log1p(100 * (ascii_marks - marks) / (len(words) + 1)),
        seen[128:].sum() / size,
        (seen[:9].sum() + seen[14:32].sum()) / size,
        sum(len(word) < 4 for word in counts) / (len(counts) + 1),
    ]


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing least-squares fit of ``label`` on ``raw``.

    Equal raw scores are one block from the start, with the mean of their
    labels. Adjacent blocks merge while they are out of order. Each block gives
    one knot at its mean raw score; in between, scores interpolate, so that the
    calibrated scores keep the order of the raw ones.
    """
    blocks: list[list[float]] = []
    scores, place, sizes = np.unique(raw, return_inverse=True, return_counts=True)
    for x, y, n in zip(scores.tolist(), np.bincount(place, label).tolist(), sizes.tolist(), strict=True):
        blocks.append([x * n, y, float(n)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    table = np.array(blocks)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


@dataclass
class QualityModel:
    """A fitted classifier. ``score`` maps a text column to a probability of good quality."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, values: np.ndarray) -> np.ndarray:
        scaled = np.clip((values - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, scaled / 10, np.ones((len(values), 1))])

    def probability(self, values: np.ndarray) -> np.ndarray:
        return np.interp(self.features(values) @ self.weights, *self.knots)

    def score(self, text: Column) -> Column:
        """Probability of good quality of each whole text; null and empty texts get one too."""

        @F.pandas_udf("double")
        def quality_score(texts: pd.Series) -> pd.Series:
            return pd.Series(self.probability(np.array([statistics(t) for t in texts])))

        return quality_score(text)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, seed: int = 0) -> QualityModel:
    """Fit on the labelled documents, at most about ``max_rows`` of them.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (0 or 1);
    other columns are ignored, and rows with a null id or label take no part.
    A repeated id counts once, with its lowest label. A fifth of the rows is
    held back from the regression for calibration. With fewer than two
    classes every text gets the share of good labels (0.5 without labels).
    """
    labels = labels.where("doc_id is not null and quality is not null")
    labels = labels.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    spread = 1_000_000
    share = min(1.0, max_rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < share * spread)
    columns = F.udf(statistics, "array<double>", useArrow=True)("text").alias("x")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("label", (remainder(F.col("doc_id"), 5) == 0).alias("calibrate"), columns)
    rows = stored(rows, "quality-sample").repartition(PARTS)
    train, rest = rows.where("not calibrate"), rows.where("calibrate")

    def moments(batch):
        x = matrix(batch["x"])
        y = np.asarray(batch["label"])
        return np.concatenate([[len(x), y.sum()], x.sum(axis=0), (x * x).sum(axis=0)])

    total = summed_over_partitions(train, moments)
    width = len(statistics(""))
    rng = np.random.default_rng(seed)
    n, good = total[:2] if len(total) else (0, 0)
    mean = total[2 : 2 + width] / n if n else np.zeros(width)
    spread_of = np.sqrt(np.maximum(total[2 + width :] / n - mean**2, 0)) if n else np.ones(width)
    model = QualityModel(
        mean,
        np.where(spread_of > 1e-9, spread_of, 1.0),
        rng.normal(size=(width, FEATURES)) / WIDTH,
        rng.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + width + 1),
        (np.zeros(1), np.full(1, good / n if n else 0.5)),
    )
    if not 0 < good < n:
        return model

    def equations(batch):
        z, y = model.features(matrix(batch["x"])), np.asarray(batch["label"])
        return np.column_stack([z.T @ z, z.T @ y])

    sums = summed_over_partitions(train, equations).reshape(len(model.weights), -1)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * n * np.eye(len(sums)) / 10, sums[:, -1])
    held = rest.toPandas()
    if held.label.nunique() < 2:
        held = train.toPandas()
    raw = model.features(np.array(held.x.tolist())) @ model.weights
    model.knots = isotonic(raw, held.label.to_numpy())
    return model


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents scored ``threshold`` or higher, with all their columns unchanged."""
    return docs.where(model.score(docs["text"]) >= threshold)
