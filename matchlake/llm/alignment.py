"""Alignment of two tokenizers' tokens over the same texts, and how often ids go together.

Both tokenizers cut the same bytes, so their tokens can be compared by the byte
offsets where they end. The list with fewer ends drives a galloping search
through the other: from a start, steps double until they pass the wanted
offset, and a binary search finishes in the last step. Offsets found in both
lists cut the tokens into groups that spell the same bytes, and the ranks of
neighbouring common offsets give the tokens of each group.

Two tokens that end together are linked. The shorter one's bytes then end the
longer one's, so the two vocabularies alone bound how many pairs of ids can
ever be linked, and counts of all of them fit in every task.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matchlake.llm.common import slices, stored
from matchlake.llm.tokens import _byte_letters

SPACE = "▁"  # stands for a space inside pieces
WORDS = 200_000  # words remembered per worker
TOGETHER = 2000  # new words encoded at once
# How byte-level tokenizers split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNEVEN = re.compile(rf"^ | $|\s | \s|{SPACE}")  # texts whose words can't be told apart by single spaces


def gallop(wanted: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Place in ascending ``offsets`` of the first one not below each wanted value, searched from ``start`` on."""
    low, step = start.astype(np.int64), np.ones(len(wanted), dtype=np.int64)
    last = len(offsets) - 1
    going = offsets[np.minimum(low, last)] < wanted
    high = low.copy()
    while going.any():
        high[going] = low[going] + step[going]
        passed = offsets[np.minimum(high, last)] >= wanted
        low[going & ~passed] = high[going & ~passed]
        step[going] *= 2
        going &= ~passed & (high < last)
    high = np.minimum(high, last)
    while (open_ := high - low > 1).any():
        middle = (low + high) // 2
        below = offsets[middle] < wanted
        low, high = np.where(open_ & below, middle, low), np.where(open_ & ~below, middle, high)
    return np.where(offsets[np.minimum(low, last)] >= wanted, low, high)


def common_ends(a: np.ndarray, b: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``a`` and ``b`` of the offsets in both lists, which are ascending.

    ``cuts`` are offsets known to be in both; each search starts at the last
    one before it, so it never gallops further than a word is long.
    """
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    starts = np.concatenate([[0], np.searchsorted(long, cuts, "right")])
    found = gallop(short, long, np.minimum(starts[np.searchsorted(cuts, short, "left")], len(long) - 1))
    both = np.flatnonzero(long[found] == short)
    return (both, found[both]) if short is a else (found[both], both)


class Vocabulary:
    """What each id of a tokenizer spells."""

    def __init__(self, spelt: dict[int, bytes]):
        self.spelt = spelt
        self.sizes = np.zeros(max(spelt) + 1, dtype=np.int64)
        self.ids: dict[bytes, list[int]] = {}
        for i, token in spelt.items():
            self.sizes[i] = len(token)
            self.ids.setdefault(token, []).append(i)

    def text(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.spelt.__getitem__, ids.tolist()))

    def ending(self, token: bytes) -> list[int]:
        """Ids that spell an end of ``token`` or all of it."""
        return [i for at in range(len(token)) for i in self.ids.get(token[at:], ())]


class ByteTokens:
    """A byte-level tokenizer file, applied to plain text: strings of special tokens have no meaning in it."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        bytes_of = {chr(letter): byte for byte, letter in _byte_letters().items()}
        spelt = {i: bytes(bytes_of.get(c, ord(c)) for c in token) for token, i in model["vocab"].items()}
        merged = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "") for merge in model["merges"]]
        order = [token for token in model["vocab"] if len(token) == 1] + merged
        self.ids = np.array([model["vocab"][token] for token in order])
        ranks = {spelt[model["vocab"][token]]: rank for rank, token in enumerate(order)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.vocabulary = Vocabulary(spelt)

    def encode(self, text: str) -> np.ndarray:
        return self.ids[self.encoding.encode_ordinary(text)]


class Alignment:
    """A byte-level tokenizer (first) and a SentencePiece model with byte pieces and a space before each text (second)."""

    def __init__(self, first: str, second: str):
        self.first = ByteTokens(first)
        self.second = SentencePieceProcessor(model_file=second)
        self.a = self.first.vocabulary
        self.b = Vocabulary({i: self._piece(i) for i in range(self.second.get_piece_size())})
        found = array("q", (a << 32 | b for a, token in self.a.spelt.items() for b in self.b.ending(token)))
        found.extend(a << 32 | b for b, token in self.b.spelt.items() for a in self.a.ending(token))
        self.pairs = np.unique(np.array(found))
        numbers = [list(map(str, range(len(vocabulary.sizes)))) for vocabulary in (self.a, self.b)]
        self.written = [f"{i}{sign}" for ids, signs in zip(numbers, (",|", ",;"), strict=True) for sign in signs for i in ids]
        self.lengths = np.array(list(map(len, self.written)))
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.second.is_control(i) else piece.replace(SPACE, " ").encode()

    def _align(self, words: list[str]) -> list[tuple | None]:
        """Per word, each with a space before it: tokens of either kind, links, and groups as text with a closing semicolon.

        None for words that a tokenizer changes.
        """
        text = " ".join(words)
        whole = f" {text}".encode()
        a, b = self.first.encode(f" {text}"), np.array(self.second.encode(text, num_threads=1), dtype=np.int64)
        if self.a.text(a) != whole or self.b.text(b) != whole:
            return [None] if len(words) == 1 else [self._align([word])[0] for word in words]
        ends_a, word_ends = np.cumsum(self.a.sizes[a]), np.cumsum([len(word.encode()) + 1 for word in words])
        in_a, in_b = common_ends(ends_a, np.cumsum(self.b.sizes[b]), word_ends[:-1])
        links = np.searchsorted(self.pairs, a[in_a] << 32 | b[in_b]).astype(np.int32)
        to_a, to_b = in_a + 1, in_b + 1
        text, lengths = self._write(a, b, to_a, to_b)
        last = np.searchsorted(ends_a[in_a], word_ends)  # each word's last group
        places = np.concatenate([[0], np.cumsum(lengths)])[to_a[last] + to_b[last]]
        bounds = [np.concatenate([[0], column]).tolist() for column in (to_a[last], to_b[last], last + 1, places)]
        return [
            (a1 - a0, b1 - b0, links[g0:g1].tobytes(), text[c0:c1])
            for (a0, a1), (b0, b1), (g0, g1), (c0, c1) in zip(*(zip(column, column[1:]) for column in bounds), strict=True)
        ]

    def _write(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> tuple[str, np.ndarray]:
        """The groups that end at ranks ``to_a`` and ``to_b`` as text, and the length of every token with its sign."""
        group_a, group_b = np.searchsorted(to_a, np.arange(len(a)), "right"), np.searchsorted(to_b, np.arange(len(b)), "right")
        size_a, size_b = len(self.a.sizes), len(self.b.sizes)
        closing_a, closing_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        closing_a[to_a - 1], closing_b[to_b - 1] = size_a, size_b
        order = np.zeros(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.concatenate([[0], to_b])[group_a]] = a + closing_a
        order[np.arange(len(b)) + to_a[group_b]] = b + closing_b + 2 * size_a
        return "".join(map(self.written.__getitem__, order.tolist())), self.lengths[order]

    def _look_up(self, words: list[str]) -> list[tuple | None]:
        """:meth:`_align` of single words; those of the last ``WORDS`` or so are remembered."""
        if len(self.known) * 2 > WORDS:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        for start in range(0, len(new), TOGETHER):
            part = new[start : start + TOGETHER]
            self.known.update(zip(part, self._align(part), strict=True))
        return [self.known[word] for word in words]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, np.ndarray, str]]:
        """Per text, with a space before it: tokens of the first and the second kind, links, and groups as text.

        Links are places in ``pairs``. Null and empty texts, and those that
        either tokenizer changes, have no tokens.
        """
        even = [bool(text) and not UNEVEN.search(text) for text in texts]
        split = pc.split_pattern(pa.array([text for text, plain in zip(texts, even, strict=True) if plain], pa.string()), " ")
        coded = split.flatten().dictionary_encode()
        known = self._look_up(coded.dictionary.to_pylist())
        a, b, links, groups = zip(*(entry or CHANGED for entry in known), strict=True) if known else ((), (), (), ())
        at = coded.indices.to_numpy()
        sizes = np.fromiter(map(len, links), dtype=np.int64, count=len(links)) // 4
        starts, table = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(links), dtype=np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        table = table[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])]
        counts_a, counts_b, changed = (
            np.concatenate([[0], np.cumsum(np.array(column, dtype=np.int64)[at])]) for column in (a, b, [entry is None for entry in known])
        )
        places, bounds = at.tolist(), iter(zip(np.asarray(split.offsets).tolist(), np.asarray(split.offsets)[1:].tolist()))
        found = []
        for text, plain in zip(texts, even, strict=True):
            row = None
            if plain:
                i, j = next(bounds)
                if changed[i] == changed[j]:
                    row = counts_a[j] - counts_a[i], counts_b[j] - counts_b[i], table[ends[i] : ends[j]], "".join(map(groups.__getitem__, places[i:j]))
            elif text and (whole := self._align([text])[0]):
                row = *whole[:2], np.frombuffer(whole[2], dtype=np.int32), whole[3]
            found.append((*row[:3], row[3][:-1]) if row else NO_TOKENS)
        return found


CHANGED = (0, 0, b"", "")
NO_TOKENS = (0, 0, np.zeros(0, dtype=np.int32), "")


@cache
def load(first: str, second: str) -> Alignment:
    """The pair of tokenizers, built once per worker."""
    return Alignment(first, second)


def aligned(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_a, n_b, groups and links of the whole text with a space before it.

    ``first`` is the file of a byte-level tokenizer, ``second`` a
    SentencePiece model. ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of the
    first kind, a bar, ids of the second. ``links`` holds one place in the
    list of all linkable pairs of ids per pair of tokens that end together.
    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros, no links and an empty ``groups``.
    """
    return docs.select("doc_id", "text").mapInArrow(_rows(first, second, digest=False), "doc_id long, n_a long, n_b long, groups string, links array<int>")


def _rows(first: str, second: str, digest: bool):
    def rows(batches):
        pair = load(first, second)
        for batch in batches:
            for part in slices(batch, rows=1000, size=1 << 20):
                a, b, links, groups = zip(*pair.align(part["text"].to_pylist()), strict=True)
                if digest:
                    groups = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups]
                offsets = np.concatenate([[0], np.cumsum(list(map(len, links)))]).astype(np.int32)
                codes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(links)))
                columns = [part["doc_id"], pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(groups, pa.string()), codes]
                yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "groups", "links"])

    return rows


def pair_counts(rows: DataFrame, size: int) -> np.ndarray:
    """How often each linkable pair is linked in all ``rows``, by its place in the list of ``size`` pairs."""

    def count(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch["links"].flatten()), minlength=size)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], ["pair", "n"])

    found = rows.select("links").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, dtype=np.int64)
    counts[np.asarray(found["pair"])] = np.asarray(found["n"])
    return counts


def link_statistics(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Per document of ``docs`` (doc_id, text), how its tokens of two kinds go together in the whole corpus.

    doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is
    the most frequent one of its second id, ties included), count_sum (the
    corpus-wide counts of all its links added up) and groups_sha256, the
    digest of the groups as :func:`aligned` writes them. Documents without
    tokens have zeros and an empty digest. Repeated rows count as often as
    they occur.
    """
    rows = stored(docs.select("doc_id", "text").mapInArrow(_rows(first, second, digest=True), "doc_id long, n_a long, n_b long, groups string, links array<int>"), "aligned")
    pairs = load(first, second).pairs
    counts = pair_counts(rows, len(pairs))
    second_ids = pairs & (2**32 - 1)
    most = np.zeros(int(second_ids.max()) + 1, dtype=np.int64)
    np.maximum.at(most, second_ids, counts)
    shared = rows.sparkSession.sparkContext.broadcast((counts, counts == most[second_ids]))

    def judge(batches):
        counts, best = shared.value
        for batch in batches:
            for part in slices(batch):
                links, sizes = np.asarray(part["links"].flatten()), np.asarray(part["links"].value_lengths())
                ends = np.cumsum(sizes)
                sums = [np.concatenate([[0], np.cumsum(values)]) for values in (best[links].astype(np.int64), counts[links])]
                n_best, count_sum = (total[ends] - total[ends - sizes] for total in sums)
                links_of = pa.array(sizes.astype(np.int64))
                columns = [part["doc_id"], part["n_a"], part["n_b"], links_of, links_of, pa.array(n_best), pa.array(count_sum), part["groups"]]
                yield pa.record_batch(columns, NAMES)

    return rows.mapInArrow(judge, ", ".join(f"{name} long" for name in NAMES[:-1]) + f", {NAMES[-1]} string")


NAMES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
