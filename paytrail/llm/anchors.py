"""Content-defined anchors: send equal passages of any two documents to the same place.

Each window (a run of consecutive words or bytes) picks the gram with the smallest hash inside it
as its anchor. Equal windows pick equal anchors wherever they occur, so passages can be compared
anchor by anchor, without comparing documents in pairs. Neighbouring windows mostly share an anchor
and travel together as one segment: about one row for every twenty windows of 50 words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST_ID = 2**63 - 1
#: Windows of one document handled at once; longer documents take several steps, so memory stays bounded.
STEP = 1 << 19
_POSITION = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
#: Powers are products of two from short tables, so that a long text leaves nothing large behind in a worker.
_STRIDE = 1 << 12


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x94D049BB133111EB)) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    factors = np.full(count, base % 2**64, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_INVERSE = pow(_BASE, -1, 2**64)
_UP, _DOWN = _powers(_BASE, _STRIDE), _powers(_INVERSE, _STRIDE)


class RangeHash:
    """Hashes of any byte ranges of one text in constant time each; equal ranges have equal hashes."""

    def __init__(self, data: np.ndarray):
        strides = len(data) // _STRIDE + 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        up = np.multiply.outer(_powers(pow(_BASE, _STRIDE, 2**64), strides), _UP).ravel()[:len(data)]
        np.cumsum(np.multiply(up, _BYTE_VALUES[data], out=up), out=self.sums[1:])
        self.down = _powers(pow(_INVERSE, _STRIDE, 2**64), strides)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return scramble((self.sums[stop] - self.sums[start]) * (self.down[start // _STRIDE] * _DOWN[start % _STRIDE]))


@dataclass(frozen=True)
class Units:
    """What a window counts: ``split`` turns a text into its bytes and the byte range of each unit."""

    window: int
    gram: int
    split: Callable[[bytes], tuple[np.ndarray, np.ndarray, np.ndarray]]


def split_bytes(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(text or b"", np.uint8)
    places = np.arange(len(data) + 1)
    return data, places[:-1], places[1:]


def split_words(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space, joined by one space each."""
    return word_bounds(b" ".join((text or b"").split()))


def word_bounds(joined: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes and the byte range of each word of words joined by one space."""
    data = np.frombuffer(joined, np.uint8)
    if not len(data):
        return data, np.empty(0, np.int64), np.empty(0, np.int64)
    spaces = np.flatnonzero(data == 32)
    return data, np.concatenate(([0], spaces + 1)), np.append(spaces, len(data))


def segments(text: bytes | None, units: Units) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, segment, first window, number of windows) arrays; every window of the text is in one segment."""
    data, starts, stops = units.split(text)
    n_windows = len(starts) - units.window + 1
    span = units.window - units.gram + 1
    for first in range(0, n_windows, STEP):
        last = min(first + STEP, n_windows)
        begin, end = starts[first:last + units.window - 1], stops[first:last + units.window - 1]
        origin = begin[0]
        hashed = RangeHash(data[origin:end[-1]])
        begin, end = begin - origin, end - origin
        grams = hashed(begin[:len(begin) - units.gram + 1], end[units.gram - 1:])
        lowest = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if span > width:
            lowest = np.minimum(lowest[:width - span], lowest[span - width:])
        opens = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        closes = np.append(opens[1:], len(lowest))
        anchor = grams[(lowest[opens] & _POSITION).astype(np.int64)]
        content = hashed(begin[opens], end[closes + units.window - 2])
        yield anchor.view(np.int64), content.view(np.int64), first + opens, closes - opens


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text as bytes, and a row key; equal rows share a key, and a missing id orders after all others."""
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)).alias("row"))


def spots(texts: DataFrame, units: Units) -> DataFrame:
    """One row per segment of every document: anchor, segment, row, doc_id, start and windows."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owner = [], []
            for i, text in enumerate(batch["text"]):
                for part in segments(text, units):
                    found.append(part)
                    owner.append(np.full(len(part[0]), i))
            if found:
                anchor, segment, start, windows = (np.concatenate(x) for x in zip(*found))
                at = np.concatenate(owner)
                yield pd.DataFrame({"anchor": anchor, "segment": segment, "row": batch["row"].to_numpy()[at],
                                    "doc_id": batch["doc_id"].to_numpy()[at], "start": start, "windows": windows})

    return texts.mapInPandas(find, "anchor long, segment long, row long, doc_id long, start long, windows int")


def distinct_segments(found: DataFrame) -> DataFrame:
    """The distinct segments that can hold a repeated window: places, the first place by doc_id, and rivals.

    ``places`` counts the segment's occurrences and ``rivals`` the distinct segments of its anchor. Where
    both are one, no window of the segment occurs anywhere else, and the segment is left out.
    """
    distinct = (found.groupBy("anchor", "segment")
                .agg(F.count("*").alias("places"), F.min(F.struct("doc_id", "start", "row", "windows")).alias("first")))
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    return distinct.join(rivals, "anchor", "left").withColumn("rivals", F.coalesce("rivals", F.lit(1))).where("places > 1 or rivals > 1")


def passages(texts: DataFrame, wanted: DataFrame, units: Units) -> DataFrame:
    """The wanted segments (anchor, row, start, windows) with their bytes in ``content``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc_id, text, anchor, start, windows in batch.itertuples(index=False):
                data, starts, stops = units.split(text)
                data = data.tobytes()
                bounds = zip(starts[start].tolist(), stops[start + windows + units.window - 2].tolist())
                rows += [(a, row, doc_id, s, w, data[low:high])
                         for a, s, w, (low, high) in zip(anchor.tolist(), start.tolist(), windows.tolist(), bounds)]
            yield pd.DataFrame(rows, columns=["anchor", "row", "doc_id", "start", "windows", "content"])

    parts = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("parts"))
    return (texts.join(parts, "row").select("row", "doc_id", "text", "parts.anchor", "parts.start", "parts.windows")
            .mapInPandas(cut, "anchor long, row long, doc_id long, start long, windows int, content binary"))


def by_anchor(found: DataFrame, compare: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
              block_bytes: int = 1 << 20) -> DataFrame:
    """Apply ``compare`` to blocks of whole anchors, each block little more than ``block_bytes`` of content."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            anchors = held["anchor"].to_numpy()
            last = len(held) - int(np.argmax(anchors[::-1] != anchors[-1])) if anchors[0] != anchors[-1] else 0
            yield from compared(held.iloc[:last])
            held = held.iloc[last:]
        yield from compared(held)

    def compared(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows):
            before = np.cumsum(rows["content"].str.len().to_numpy())
            anchors = rows["anchor"].to_numpy()
            opens = np.append(True, anchors[1:] != anchors[:-1])
            block = (before[opens] // block_bytes)[np.cumsum(opens) - 1]
            for _, part in rows.groupby(block):
                yield compare(part.reset_index(drop=True))

    return found.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(blocks, schema)


def window_hashes(found: DataFrame, units: Units) -> DataFrame:
    """One row per window of the given passages: anchor, window (its hash), row, doc_id, start."""

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.iloc[low:low + 2000]
                hashes, owner, offset = hash_windows(part["content"], units)
                yield pd.DataFrame({"anchor": part["anchor"].to_numpy()[owner], "window": hashes.view(np.int64),
                                    "row": part["row"].to_numpy()[owner], "doc_id": part["doc_id"].to_numpy()[owner],
                                    "start": part["start"].to_numpy()[owner] + offset})

    return found.mapInPandas(explode, "anchor long, window long, row long, doc_id long, start long")


def hash_windows(contents: pd.Series, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every window of each passage: (hash, index of the passage, unit offset in it)."""
    hashes, counts = [np.empty(0, np.uint64)], [0]
    for content in contents:
        data, starts, stops = units.split(content)
        hashes.append(RangeHash(data)(starts[:len(starts) - units.window + 1], stops[units.window - 1:]))
        counts.append(len(hashes[-1]))
    counts = np.array(counts[1:], np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    return np.concatenate(hashes), owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def with_runs(texts: DataFrame, runs: DataFrame, *more: str) -> DataFrame:
    """Every text with the runs of windows found in it: row, doc_id, text, and arrays start, windows and ``more``, or nulls."""
    columns = ["start", "windows", *more]
    parts = runs.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("parts"))
    return texts.join(parts, "row", "left").select("row", "doc_id", "text", *[f"parts.{c}" for c in columns])


def covered(size: int, start: np.ndarray | None, windows: np.ndarray | None, window: int) -> np.ndarray:
    """Mark which of ``size`` units lie in a window that starts in one of the runs."""
    edges = np.zeros(size + 1, np.int64)
    if start is not None:
        np.add.at(edges, start, 1)
        np.add.at(edges, start + windows + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0
