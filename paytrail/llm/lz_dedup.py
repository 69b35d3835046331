"""Substring deduplication by a relative Lempel-Ziv parse.

The passages of earlier documents are indexed in blocks, one set of anchors each (see ``anchors``), and a
document's words are looked up in every block that can hold a match for them. Matches that go on in the same
source across blocks are joined. The parse then runs through the document and takes, wherever it stands, the match
that reaches furthest as its next factor. A factor may share words with the one before it: at their border it is
followed back to where its match begins, so that no copied window across the border is missed. Factors of at
least ``window`` words are duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm import anchors
from paytrail.storage import stored

SOURCE = ["source_doc_id", "source_start"]
FACTOR = "row long, start long, windows int, source_doc_id long, source_start long"
#: Anchors with more distinct passages are compared window by window in Spark, not inside one task.
CROWD = 20000


def word_units(window: int) -> anchors.Units:
    return anchors.Units(window, min(8, window), anchors.split_words)


def match_block(block: pd.DataFrame, units: anchors.Units) -> pd.DataFrame:
    """Matches of a block's passages with its passages of a smaller doc_id."""
    hashes, owner, offset = anchors.hash_windows(block["content"], units)
    doc_id, start = block["doc_id"].to_numpy()[owner], block["start"].to_numpy()[owner] + offset
    key = hashes ^ anchors.scramble(block["anchor"].to_numpy().view(np.uint64))[owner]
    order = np.lexsort((start, doc_id, key))
    opens = np.append(True, key[order][1:] != key[order][:-1])
    source = np.empty(len(key), np.int64)
    source[order] = order[np.flatnonzero(opens)][np.cumsum(opens) - 1]
    hit = np.flatnonzero(doc_id[source] < doc_id)
    if not len(hit):
        return pd.DataFrame(columns=["row", "start", "windows", "source_doc_id", "source_start"])
    same = ((np.diff(hit) == 1) & (np.diff(owner[hit]) == 0) & (np.diff(owner[source[hit]]) == 0)
            & (np.diff(start[source[hit]]) == 1))
    heads = np.flatnonzero(np.append(True, ~same))
    first = hit[heads]
    return pd.DataFrame({"row": block["row"].to_numpy()[owner[first]], "start": start[first],
                         "windows": np.diff(np.append(heads, len(hit))),
                         "source_doc_id": doc_id[source[first]], "source_start": start[source[first]]})


def indexed_matches(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    """Where each document's windows first occur in an earlier one, in pieces that end where a block's passage does."""
    units = word_units(window)
    found = stored(anchors.spots(texts, units), "word-segments")
    distinct = stored(anchors.distinct_segments(found), "distinct-word-segments").select(
        "anchor", "segment", "rivals", F.col("first.doc_id").alias("source_doc_id"), F.col("first.start").alias("source_start"))
    known = found.join(distinct, ["anchor", "segment"])
    whole = known.where("doc_id > source_doc_id").select("row", "start", "windows", "source_doc_id", "source_start")

    fresh = known.where("doc_id = source_doc_id and rivals > 1")
    usual = anchors.passages(texts, fresh.where(F.col("rivals") <= crowd), units)
    matches = anchors.by_anchor(usual, lambda block: match_block(block, units), FACTOR)

    crowded = anchors.window_hashes(anchors.passages(texts, fresh.where(F.col("rivals") > crowd), units), units)
    origin = (crowded.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("o"))
              .where("n > 1").select("anchor", "window", F.col("o.doc_id").alias("source_doc_id"),
                                     F.col("o.start").alias("source_start")))
    single = (crowded.join(origin, ["anchor", "window"]).where("doc_id > source_doc_id")
              .select("row", "start", F.lit(1).alias("windows"), "source_doc_id", "source_start"))
    return whole.unionByName(matches).unionByName(single)


def parse(start: np.ndarray, windows: np.ndarray, source_doc_id: np.ndarray, source_start: np.ndarray,
          window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The greedy factors of one document, from its matches in any order: the same four columns, a row for each factor."""
    shift = source_start - start
    order = np.lexsort((start, shift, source_doc_id))
    start, stop, source, shift = start[order], (start + windows)[order], source_doc_id[order], shift[order]
    opens = np.flatnonzero(np.append(True, (source[1:] != source[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] > stop[:-1])))
    start, stop, source, shift = start[opens], np.maximum.reduceat(stop, opens), source[opens], shift[opens]
    factors, at, longest, reach = [], 0, -1, 0
    order = np.argsort(start, kind="stable")
    for match, low, high in zip(order.tolist(), start[order].tolist(), (stop[order] + window - 1).tolist()):
        if low > at and longest >= 0:
            factors.append(longest)
            at, longest = reach, -1
        at = max(at, low) if longest < 0 else at
        if high > max(at, reach):
            longest, reach = match, high
    factors += [longest] * (longest >= 0)
    return start[factors], (stop - start)[factors], source[factors], (start + shift)[factors]


def duplicate_factors(texts: DataFrame, window: int = 50, crowd: int = CROWD) -> DataFrame:
    """Long factors of each document: first word, number of window starts, and where the earlier copy is.

    ``texts`` comes from ``anchors.keyed``. A factor of w window starts covers w + window - 1 words.
    """

    def factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, *matches in batch.itertuples(index=False):
                found = parse(*matches, window)
                yield pd.DataFrame({"row": row, **dict(zip(["start", "windows", *SOURCE], found))})

    matches = indexed_matches(texts, window, crowd).groupBy("row").agg(F.collect_list(F.struct("start", "windows", *SOURCE)).alias("m"))
    return matches.select("row", "m.start", "m.windows", *[f"m.{c}" for c in SOURCE]).mapInPandas(factor, FACTOR)


def remove_duplicate_spans(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                           crowd: int = CROWD) -> DataFrame:
    """Remove every word inside a run of ``window`` words that an earlier document also holds.

    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one space) and n_spans.
    A missing text counts as empty. Rows without an id come last in the order of documents. Rows that
    share an id are no copies of each other. Other columns of ``docs`` are ignored.
    """
    texts = anchors.keyed(docs, id_col, text_col)
    matches = indexed_matches(texts, window, crowd)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for _, doc_id, text, *found in batch.itertuples(index=False):
                words = text.split()
                start, windows, *_ = found if found[0] is None else parse(*found, window)
                gone = anchors.covered(len(words), start, windows, window)
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((None if doc_id == anchors.LAST_ID else doc_id, len(words), int(gone.sum()), b" ".join(kept),
                             int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_text", "n_spans"]).astype({"doc_id": "Int64"})

    return (anchors.with_runs(texts, matches, *SOURCE)
            .mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text binary, n_spans long")
            .withColumn("kept_text", F.col("kept_text").cast("string")))
