"""Token alignment against the tokenizers' own libraries and a plain search for common ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchlake.llm import alignment

TEXTS = [
    "Plain words, and words again. Plain words!", "", None, "two  spaces", " leading", "trailing ", "tab\tand \n line\r\n",
    "don't stop", "<|endoftext|> and </s> are plain text", "zero \0 byte", "日本語のテキスト and ｗｉｄｅ letters", "a▁b is changed", "word▁ twice",
    "x" * 5000, "é é ﬁne   space", "1234567 !!! ...", " ", "\n", "Plain words, and words again. Plain words!",
]


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute(text: str | None, files: tuple[str, str], pair: alignment.Alignment) -> list[tuple[list[int], list[int]]]:
    """Groups of ids from sets of end offsets."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    if not text:
        return []
    spelt = [[(i, pair.a.spelt[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids], [(i, pair.b.spelt[i]) for i in second.encode(text)]]
    if any(b"".join(token for _, token in tokens) != f" {text}".encode() for tokens in spelt):
        return []
    ends = [np.cumsum([len(token) for _, token in tokens]).tolist() for tokens in spelt]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for (i, _), at in zip(tokens, places) if start < at <= end] for tokens, places in zip(spelt, ends)))
        start = end
    return groups


def test_gallop_equals_a_sorted_search():
    rng = np.random.default_rng(2)
    for size in (1, 2, 7, 300):
        offsets = np.unique(rng.integers(0, 1000, size))
        wanted = np.sort(rng.choice(np.arange(offsets[-1] + 1), 50))
        want = np.searchsorted(offsets, wanted)
        start = np.maximum(want - rng.integers(0, 20, 50), 0)
        assert (alignment.gallop(wanted, offsets, start) == want).all()


def test_statistics_equal_the_libraries(spark, files):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int")
    got = {row.doc_id: tuple(row)[1:] for row in alignment.link_statistics(docs, *files).collect()}
    pair = alignment.load(*files)
    groups = [brute(text, files, pair) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for i, found in enumerate(groups):
        linked = [(a[-1], b[-1]) for a, b in found]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in found)
        want = (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
            sum(counts[link] == most[link[1]] for link in linked), sum(counts[link] for link in linked),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )
        assert got[i] == want, TEXTS[i]


def test_groups_are_written_in_full(spark, files):
    docs = spark.createDataFrame([(1, "unbelievable words"), (2, None)], "doc_id long, text string")
    rows = {row.doc_id: row for row in alignment.aligned(docs, *files).collect()}
    want = brute("unbelievable words", files, alignment.load(*files))
    assert rows[1].groups == ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in want)
    assert len(rows[1].links) == len(want) and rows[2].groups == "" and rows[2].links == []


def test_an_empty_table(spark, files):
    assert alignment.link_statistics(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
