"""Encode whole texts word by word, each distinct word once, with a bounded memory of words."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

from paytrail.llm.anchors import RangeHash

#: Words remembered by one task; when the memory is full, only those of the present texts stay.
REMEMBERED = 400_000
#: Words looked up at once.
STEP = 1 << 18
_SPACE, _MARK, _PLAIN = (np.isin(np.arange(256), list(letters)) for letters in (
    b" \t\n\v\f\r", b".,;:!?", string.ascii_letters.encode() + string.digits.encode()))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class WordEncoder:
    """Token ids of whole texts, for tokenizers that never join words.

    Known words are kept in flat arrays, found by a 64-bit hash, so that very many of them take little memory.
    With ``marks_apart``, for tokenizers that never join letters and punctuation, a sentence mark after a plain
    letter or digit counts as a word of its own, which leaves far fewer distinct words.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], kind: type = np.int32, marks_apart: bool = False):
        self.encode, self.marks_apart = encode, marks_apart
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, kind)
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def __call__(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        texts = list(texts)
        data = np.frombuffer(b" ".join(texts), np.uint8)
        gap = np.concatenate([[True], _SPACE[data], [True]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, stops = edges[::2], edges[1::2]
        firsts = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        if self.marks_apart:
            marked = np.flatnonzero((stops - starts > 1) & _MARK[data[stops - 1]] & _PLAIN[data[stops - 2]])
            starts, stops = np.insert(starts, marked + 1, stops[marked] - 1), np.insert(stops, marked, stops[marked] - 1)
            firsts += np.searchsorted(marked, firsts)
        parts = [self.look_up(data, starts[low:low + STEP], stops[low:low + STEP]) for low in range(0, len(starts), STEP)]
        ids = np.concatenate([self.ids[:0], *(part for part, _ in parts)])
        ends = np.concatenate([[0], *(sizes for _, sizes in parts)]).cumsum()[firsts]
        return [ids[low:high] for low, high in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def look_up(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words in a row, and how many each word has."""
        origin = starts[0]
        hashes, first, which = np.unique(RangeHash(data[origin:stops[-1]])(starts - origin, stops - origin),
                                         return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < len(self.hashes)
        if not known.all():
            if len(self.hashes) + len(hashes) > REMEMBERED:
                self.keep(at[known])
            first = first[~known]
            self.learn(hashes[~known], [data[a:b].tobytes().decode() for a, b in zip(starts[first].tolist(), stops[first].tolist())])
            at = np.searchsorted(self.hashes, hashes)
        return self.ids_at(at[which])

    def ids_at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes

    def keep(self, at: np.ndarray) -> None:
        """Forget all words but those at the given places."""
        self.hashes, (self.ids, self.sizes) = self.hashes[at], self.ids_at(at)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = [self.ids], []
        for low in range(0, len(words), 5_000):
            found = self.encode(words[low:low + 5_000])
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), self.ids.dtype))
        sizes = np.array(sizes, np.int64)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.ids = np.insert(self.hashes, at, hashes), np.concatenate(ids)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)
