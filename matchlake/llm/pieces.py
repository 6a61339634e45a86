"""SentencePiece encoding and decoding with one automaton over all pieces.

An Aho-Corasick automaton of the pieces reads a text once. At each position
its output links list every piece that ends there, and the best segmentation
up to that position is extended over each of them:

* for a unigram model the best one has the highest sum of piece scores;
* a byte-pair model ranks merges instead of scoring segmentations. There the
  segmentation of each prefix is unique, and a piece extends it exactly when
  no merge would have joined the two pieces across their border.

Texts are cut where no piece can span, chiefly between words, and the ids of
recurring words are remembered.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from matchlake.llm.common import slices
from matchlake.llm.wordids import Recent, WordIds

SPACE = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst piece
SEGMENTS = 400_000  # stretches of letters remembered per worker
UNKNOWN_TEXT = " ⁇ "  # what an unknown piece decodes to


class PieceModel:
    """A SentencePiece model file of type unigram or byte-pair, with normal, byte, control and unknown pieces."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        self.kind = proto.trainer_spec.model_type
        kinds = {piece.type for piece in proto.pieces}
        if self.kind not in (UNIGRAM, BPE) or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{path}: unsupported model type {self.kind} or piece types {sorted(kinds)}")
        rules = proto.normalizer_spec
        self.prefix = rules.add_dummy_prefix
        plain = rules.escape_whitespaces and not (rules.precompiled_charsmap or rules.remove_extra_whitespaces)
        plain = plain and not proto.trainer_spec.treat_whitespace_as_suffix
        self.rules = None if plain else SentencePieceProcessor(model_file=path)
        self.ids = {piece.piece: i for i, piece in enumerate(proto.pieces) if piece.type == NORMAL}
        self.pieces = [piece.piece for piece in proto.pieces]
        self.scores = [piece.score for piece in proto.pieces]
        self.unknown = next(i for i, piece in enumerate(proto.pieces) if piece.type == UNKNOWN)
        self.bytes = [i for i, piece in enumerate(proto.pieces) if piece.type == BYTE]
        self.texts = [self._text(piece, i) for i, piece in enumerate(proto.pieces)]
        self.worst = min((self.scores[i] for i in self.ids.values()), default=0.0) - UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.joined = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.by_word = bool(self.bytes) and not any(pair[1] == SPACE != pair[0] for pair in self.joined)
        self.words = WordIds(lambda word: self._word(SPACE + word))
        self.segments = Recent(lambda part: array("i", self.segment(part)).tobytes(), SEGMENTS)
        self.parts: dict[str, tuple[str, str] | None] = {}
        self.borders = Recent(self._border_holds)  # by the ids of two neighbours

    def _text(self, piece, i: int) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        return {CONTROL: b"", UNKNOWN: UNKNOWN_TEXT.encode()}.get(piece.type, piece.piece.replace(SPACE, " ").encode())

    def normalize(self, text: str) -> str:
        """The text as the model's pieces spell it."""
        if self.rules:
            return self.rules.normalize(text)
        return (SPACE if self.prefix and text else "") + text.replace(" ", SPACE)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None for a single character."""
        if piece not in self.parts:
            symbols = list(piece)
            while len(symbols) > 2:
                ranks = [self._rank(a + b) for a, b in zip(symbols, symbols[1:])]
                at = ranks.index(min(ranks))
                symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            self.parts[piece] = tuple(symbols) if len(symbols) == 2 else None
        return self.parts[piece]

    def _rank(self, piece: str) -> float:
        return -self.scores[self.ids[piece]] if piece in self.ids else float("inf")

    def _border_holds(self, pair: int) -> bool:
        """Whether merging the joint text of two pieces ends with these two.

        While the pieces form, parts of them meet at the border. Two parts
        would merge if their joint piece ranks before the merges that take
        each of them up; on equal ranks the merge further left comes first.
        """
        ends, starts = ([(self.pieces[i], float("inf"))] for i in divmod(pair, 1 << 32))
        while halves := self._halves(ends[-1][0]):
            ends.append((halves[1], self._rank(ends[-1][0])))
        while halves := self._halves(starts[-1][0]):
            starts.append((halves[0], self._rank(starts[-1][0])))
        return not any(
            (rank := self._rank(a + b)) < taken_a and rank <= taken_b and rank < float("inf")
            for a, taken_a in ends
            for b, taken_b in starts
        )

    def _by_score(self, text: str) -> tuple[list[int], list[int]]:
        """Per position of a text: the last piece of the best segmentation up to it, and where that piece starts."""
        size = len(text)
        score, last, start = [0.0] * (size + 1), [self.unknown] * (size + 1), [0] * (size + 1)
        matches = self.automaton.iter(text)
        end, found = next(matches, (size, None))
        for at in range(size):
            best = float("-inf")
            while end == at:
                piece, length = found
                total = score[at + 1 - length] + self.scores[piece]
                if total > best:
                    best, last[at + 1], start[at + 1] = total, piece, at + 1 - length
                end, found = next(matches, (size, None))
            if text[at] not in self.ids and score[at] + self.worst > best:
                best, last[at + 1], start[at + 1] = score[at] + self.worst, self.unknown, at
            score[at + 1] = best
        return last, start

    def _by_merges(self, text: str) -> tuple[list[int], list[int]]:
        """Like :meth:`_by_score`, for the one segmentation of each prefix that merging gives."""
        last, start = [-1] * (len(text) + 1), list(range(-1, len(text)))
        borders = self.borders
        for end, (piece, length) in self.automaton.iter(text):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before >= 0:
                    if not borders[before << 32 | piece]:
                        continue
                last[end + 1], start[end + 1] = piece, end + 1 - length
        return last, start

    def segment(self, text: str) -> list[int]:
        """Ids of a normalized text, in one pass over it."""
        last, start = self._by_score(text) if self.kind == UNIGRAM else self._by_merges(text)
        ids, at = [], len(text)
        while at:
            piece, begin = last[at], start[at]
            if piece >= 0 and piece != self.unknown:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[byte] for byte in reversed(text[begin:at].encode("utf-8", "replace"))]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)  # a run of unknown characters gives one id
            at = begin
        return ids[::-1]

    def _word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers; it is cut where no piece spans two characters."""
        if not self.bytes:
            return array("i", self.segment(word)).tobytes()  # runs of unknown characters must stay whole
        if word.isalpha():
            return self.segments[word]
        cuts = [at for at in range(1, len(word)) if word[at - 1 : at + 1] not in self.joined]
        return b"".join(self.segments[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True))

    def _encode_alone(self, text: str) -> np.ndarray:
        text = self.normalize(text)
        words = WORDS.findall(text) if self.by_word else [text]
        return np.frombuffer(b"".join(map(self._word, words)), dtype="<i4")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text; null counts as empty.

        Single spaces cut a text into words that are looked up together. Texts
        with other runs of spaces, and models that rewrite texts or have
        pieces across words, are encoded text by text.
        """
        texts = [text or "" for text in texts]
        plain = [bool(self.by_word and not self.rules and self.prefix and t) and not UNEVEN.search(t) for t in texts]
        words = pc.split_pattern(pa.array([t if p else None for t, p in zip(texts, plain, strict=True)], pa.string()), " ")
        found = self.words.spell(pc.fill_null(words, pa.scalar([], words.type)))
        return [np.frombuffer(ids, dtype="<i4") if p else self._encode_alone(t) for ids, p, t in zip(found, plain, texts, strict=True)]

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell, without the space put before the first word."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


UNEVEN = re.compile(f"^ |  |{SPACE}")
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}*\n|{SPACE}+")


@cache
def load(path: str) -> PieceModel:
    """The model, built once per worker."""
    return PieceModel(path)


def _lists(ids: list[np.ndarray]) -> tuple[pa.Array, pa.Array]:
    """The number of ids of each text, and the ids as lists."""
    sizes = np.array([len(i) for i in ids], dtype=np.int64)
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
    return pa.array(sizes), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, "<i4"), *ids])))


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens and ids of the whole text; none for null or empty texts."""

    def ids_of(batches):
        pieces = load(model)
        for batch in batches:
            for part in slices(batch):
                ids = pieces.encode(part["text"].to_pylist())
                yield pa.record_batch([part["doc_id"], *_lists(ids)], ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(ids_of, "doc_id long, n_tokens long, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Per row of ``encoded`` (doc_id, ids): doc_id and the text that the ids spell; null ids give an empty text."""

    def texts_of(batches):
        pieces = load(model)
        for batch in batches:
            for part in slices(batch):
                texts = [pieces.decode(ids or []) for ids in part["ids"].to_pylist()]
                yield pa.record_batch([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(texts_of, "doc_id long, text string")


def encode_and_verify(docs: DataFrame, model: str) -> DataFrame:
    """:func:`encode`, with ``exact``: whether the ids decode to the whole text again (null counts as empty).

    It is false where the model itself changes texts, for example by
    normalizing characters or for want of byte pieces.
    """

    def verified(batches):
        pieces = load(model)
        for batch in batches:
            for part in slices(batch):
                texts = part["text"].to_pylist()
                ids = pieces.encode(texts)
                exact = [pieces.decode(i.tolist()) == (text or "") for i, text in zip(ids, texts, strict=True)]
                yield pa.record_batch([part["doc_id"], *_lists(ids), pa.array(exact, pa.bool_())], ["doc_id", "n_tokens", "ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(verified, "doc_id long, n_tokens long, ids array<int>, exact boolean")
