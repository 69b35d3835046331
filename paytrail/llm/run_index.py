"""Substring deduplication on bytes with a run-length index.

Passages that can hold a match (see ``anchors``) are gathered in blocks. Each block gets a
Burrows-Wheeler transform, kept as runs of equal letters, with text positions sampled at both ends of
every run. Matching statistics, the longest match that starts at each position and also occurs
elsewhere, fall by one from each position to the next unless a run ends there. So the samples give all
long matches, and a repetitive block has few of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm import anchors
from paytrail.storage import stored
from paytrail.llm.suffixes import suffix_order

RUN = "row long, start long, windows int"
#: Anchors with more distinct passages are compared window by window in Spark, not inside one task.
CROWD = 8000


def byte_units(window: int) -> anchors.Units:
    return anchors.Units(window, min(32, window), anchors.split_bytes)


def common_prefix(a: np.ndarray, b: np.ndarray, letters: np.ndarray, ranks: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Length of the common prefix of each pair of suffixes, up to the ranks' full depth."""
    n = len(letters)
    length = np.zeros(len(a), np.int64)
    for size, rank in reversed(ranks):
        for _ in range(2 if size == ranks[-1][0] else 1):
            x, y = a + length, b + length
            inside = (x < n) & (y < n)
            length += size * (inside & (rank[np.minimum(x, n - 1)] == rank[np.minimum(y, n - 1)]))
    alike = np.ones(len(a), bool)
    for _ in range(ranks[0][0] - 1):
        x, y = a + length, b + length
        alike &= (x < n) & (y < n) & (letters[np.minimum(x, n - 1)] == letters[np.minimum(y, n - 1)])
        length += alike
    return length


def repeated_runs(block: pd.DataFrame, window: int) -> pd.DataFrame:
    """Runs of window starts whose ``window`` bytes occur at another place of the block."""
    contents = block["content"].tolist()
    sizes = np.array([len(c) for c in contents], np.int64)
    letters = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum(sizes + 1) - 1
    letters[ends] = 1
    passage = np.repeat(np.arange(len(sizes)), sizes + 1)
    start4 = np.append(letters, np.zeros(4, np.uint16)).astype(np.uint64)
    start4 = sum(start4[k:k + len(letters)] << np.uint64(27 - 9 * k) for k in range(4))
    order, ranks = suffix_order(start4, 36, 4, int(sizes.max()) + 1)

    before = letters[order - 1]
    run_ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 1))
    a, b = order[run_ends], order[run_ends + 1]
    near = next((rank for size, rank in reversed(ranks) if size <= window), ranks[0][1])
    alike = near[a] == near[b]
    a, b = a[alike], b[alike]
    length = np.minimum(common_prefix(a, b, letters, ranks), np.minimum(ends[passage[a]] - a, ends[passage[b]] - b))
    long = length >= window
    at, length = np.concatenate([a[long], b[long]]), np.tile(length[long], 2)
    owner = passage[at]
    return pd.DataFrame({"row": block["row"].to_numpy()[owner],
                         "start": block["start"].to_numpy()[owner] + at - (ends - sizes)[owner],
                         "windows": length - window + 1})


def repeated_windows(texts: DataFrame, window: int = 400, crowd: int = CROWD) -> DataFrame:
    """Runs of window starts (row, start, windows) whose ``window`` bytes occur at another place of the corpus."""
    units = byte_units(window)
    found = stored(anchors.spots(texts, units), "byte-segments")
    distinct = stored(anchors.distinct_segments(found), "distinct-byte-segments")
    copies = distinct.where("places > 1").select("anchor", "segment")
    whole = found.join(copies, ["anchor", "segment"]).select("row", "start", "windows")

    fresh = distinct.where("rivals > 1").select("anchor", "rivals", "places", "first.*")
    usual = anchors.passages(texts, fresh.where(F.col("rivals") <= crowd), units)
    indexed = anchors.by_anchor(usual, lambda block: repeated_runs(block, window), RUN)

    crowded = anchors.window_hashes(anchors.passages(texts, fresh.where(F.col("rivals") > crowd), units), units)
    twice = crowded.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    single = crowded.join(twice, ["anchor", "window"]).select("row", "start", F.lit(1).alias("windows"))
    return whole.unionByName(indexed).unionByName(single)


def remove_repeated_bytes(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text",
                          crowd: int = CROWD) -> DataFrame:
    """Remove every byte inside a string of ``window`` bytes that occurs at any other place of the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes, which may cut a character).
    Texts count as UTF-8, a missing text as empty; a match never crosses documents. Repeated rows are
    copies of each other. Other columns of ``docs`` are ignored.
    """
    texts = anchors.keyed(docs, id_col, text_col)
    runs = repeated_windows(texts, window, crowd)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, doc_id, text, start, windows in batch.itertuples(index=False):
                gone = anchors.covered(len(text), start, windows, window)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((None if doc_id == anchors.LAST_ID else doc_id, len(text), int(gone.sum()),
                             int(np.count_nonzero(np.diff(gone, prepend=False) & gone)), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return anchors.with_runs(texts, runs).mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
