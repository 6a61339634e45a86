"""Secrets in texts: known credential formats, and any token that looks random.

Three fixed formats are matched first. Every other long token then goes
through a battery of randomness tests. Each test asks how likely a token of
this length made of ordinary words, names or paths would look at least this
random, so short tokens need stronger evidence than long ones:

* alphabet uniformity: the chi-squared statistic against equal use of the
  encoding's characters. It grows with the number of equal pairs among the
  characters, which is compared with the number that words would have;
* runs: the number of changes between lower case, upper case and digits;
* serial correlation: how much a character's place in the alphabet follows
  that of the character before.

The evidence of the three is added up as normal scores into one p-value.
Within each text, false discoveries among the tokens are held to ``LEVEL`` by
a step-up procedure that weighs tokens by length.
"""

from __future__ import annotations

import hashlib
import math
import re
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "random")

TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
ENCODINGS = [  # name, characters in order of value
    ("hex", "0123456789abcdef"),
    ("HEX", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("BASE36", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
LEVEL = 0.0001  # share of false finds among the random tokens of a text
WORD_PAIRS = 0.065  # chance that two characters of ordinary words are equal; higher in small alphabets
WORD_CHANGES = 0.3  # chance that character kind changes between neighbours in names and paths
NUMBER_CHANGES = 0.1  # the same where letters have one case and only numbers interrupt them
WORD_CORRELATION = 0.3  # serial correlation of characters' places in names and paths
PART = 1000  # characters of a longer token that are tested at once
REPEATED = re.compile(r"(.)\1{7,}", re.S)  # filling, such as the zeros that a file starts with


def _poisson_at_most(k: int, mean: float) -> float:
    if mean > 700:  # nearly normal by then, and exp(-mean) would be zero
        return NormalDist().cdf(2 * (math.sqrt(k + 1) - math.sqrt(mean)))
    term = total = math.exp(-mean)
    for i in range(1, k + 1):
        term *= mean / i
        total += term
    return min(total, 1.0)


def _binomial_at_least(k: int, n: int, p: float) -> float:
    return min(1.0, sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1)))


def p_value(token: str) -> float:
    """Chance that ordinary writing of this length looks as random as ``token``.

    Long repetitions of one character count as one character. A long token may
    be random in some places only, so it is tested in parts that overlap by half.
    """
    token = REPEATED.sub(r"\1", token.rstrip("="))
    if len(token) <= PART:
        return _p_value(token)
    parts = [*(token[i : i + PART] for i in range(0, len(token) - PART, PART // 2)), token[-PART:]]
    return min(1.0, len(parts) * min(map(_p_value, parts)))


def _p_value(token: str) -> float:
    alphabet = next((chars for _, chars in ENCODINGS if set(token) <= set(chars)), None)
    n = len(token)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.islower() else "o" for c in token]
    if alphabet is None or n < 4 or len(set(kinds)) < 2:
        return 1.0
    seen = np.bincount([alphabet.index(c) for c in token], minlength=len(alphabet))
    chi_squared = len(alphabet) / n * float((seen * seen).sum()) - n
    equal_pairs = round((chi_squared + n) * n / len(alphabet) - n) // 2
    uniform = _poisson_at_most(equal_pairs, max(WORD_PAIRS, 2.5 / len(alphabet)) * n * (n - 1) / 2)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    runs = _binomial_at_least(changes, n - 1, NUMBER_CHANGES if len(alphabet) < 40 else WORD_CHANGES)
    place = np.array([alphabet.index(c) for c in token], dtype=float)
    if place[1:].std() == 0 or place[:-1].std() == 0:
        return 1.0
    serial = min(max(np.corrcoef(place[1:], place[:-1])[0, 1], -0.999), 0.999)
    z = (math.atanh(serial) - math.atanh(WORD_CORRELATION)) * math.sqrt(n - 3)
    scores = [NormalDist().inv_cdf(min(max(p, 1e-15), 1 - 1e-15)) for p in (uniform, runs)]
    return NormalDist().cdf((sum(scores) + z) / math.sqrt(3))


def random_tokens(text: str) -> list[tuple[int, int]]:
    """Spans of the tokens that count as random after false-discovery control."""
    spans = [m.span() for m in TOKEN.finditer(text)]
    if not spans:
        return []
    lengths = np.array([end - start for start, end in spans], dtype=float)
    weighted = np.array([p_value(text[a:b]) for a, b in spans]) / (lengths / lengths.mean())
    order = np.argsort(weighted, kind="stable")
    passed = np.flatnonzero(weighted[order] <= LEVEL * np.arange(1, len(spans) + 1) / len(spans))
    return [spans[i] for i in sorted(order[: passed[-1] + 1])] if len(passed) else []


def find(text: str | None) -> list[tuple[int, str, int]]:
    """All secrets of a whole text as (start, kind, end), in order; null counts as empty.

    Matches of one kind never overlap; a random token is listed only where no
    match of a fixed format overlaps it. Positions count code points.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS) or not text.isascii():
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = [(a, b) for a, _, b in found]
    found += [(a, 3, b) for a, b in random_tokens(text) if not any(a < d and c < b for c, d in base)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def redact(text: str | None) -> str | None:
    """The text with each stretch of secrets replaced by ``<secret>``; null stays null."""
    parts, at = [], 0
    for start, _, end in find(text):
        if start >= at:
            parts += [text[at:start], "<secret>"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def _listed(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts by format and all spans as text.

    ``base_sha256`` is a digest of the spans of the three fixed formats, for
    comparing scans. Every row gives one row, repeated ids included.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    def secrets_of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find(text)
            base = _listed([s for s in spans if s[1] != "random"])
            counts = [sum(s[1] == kind for s in spans) for kind in KINDS]
            rows.append([*counts, hashlib.sha256(base.encode()).hexdigest(), _listed(spans)])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.select("doc_id", secrets_of("text").alias("found")).select("doc_id", "found.*")


def redacted(text: Column) -> Column:
    """``text`` with its secrets replaced; see :func:`redact`."""
    return F.pandas_udf(lambda texts: texts.map(redact, na_action="ignore"), "string")(text)
