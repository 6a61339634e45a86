"""Ids of texts put together from the ids of their distinct words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


TEXTS = 200  # texts put together at once


class Recent(dict):
    """Results of ``make`` by key; about ``limit`` of those asked for lately are kept."""

    def __init__(self, make: Callable, limit: int = 200_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        if len(self) * 2 > self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value


class WordIds:
    """The 32-bit ids of texts from ``ids_of``, which gives those of a word as bytes.

    Words recur, so each batch of texts looks up its distinct words only, and
    new ones alone are worked out.
    """

    def __init__(self, ids_of: Callable[[str], bytes], limit: int = 200_000):
        self.known = Recent(ids_of, limit)

    def spell(self, texts: pa.ListArray) -> list[bytes]:
        """The ids of each text, given as a list of words."""
        coded = texts.flatten().dictionary_encode()
        ids = [self.known[word] for word in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids)) // 4
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        table = np.frombuffer(b"".join(ids), dtype="<i4")
        words, offsets = coded.indices.to_numpy(), np.asarray(texts.offsets) - texts.offsets[0].as_py()
        found = []
        for first in range(0, len(texts), TEXTS):
            bounds = offsets[first : first + TEXTS + 1]
            at = words[bounds[0] : bounds[-1]]
            ends = np.concatenate([[0], np.cumsum(sizes[at])])
            spelt = table[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])]
            cuts = ends[bounds - bounds[0]].tolist()
            found += [spelt[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
        return found
