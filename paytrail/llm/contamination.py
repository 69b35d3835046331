"""Benchmark decontamination with suffix arrays over shards of the training documents.

Each task sorts the word suffixes of its documents, one bounded shard at a time, and looks up every
suffix of the benchmark by binary search. That gives all places where a benchmark window occurs word for
word, and the longest match around each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.anchors import RangeHash, split_words
from paytrail.storage import stored
from paytrail.llm.suffixes import suffix_order
from paytrail.llm.workers import frugal

#: Bytes of documents in a suffix array, and of benchmark text that is sent to the tasks at once.
SHARD_BYTES = 4 << 20
BENCHMARK_BYTES = 32 << 20
_WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_SYMBOL_BITS = 42


def plain_words(text: bytes | None) -> bytes:
    """Lower-case words of letters a-z, digits and non-ASCII characters, joined by one space."""
    return b" ".join((text or b"").translate(_WORD_BYTES).split())


class Words:
    """The words of several texts in a row, with a separator that is no word after each text."""

    def __init__(self, texts: list[bytes], separator: bytes):
        data, self.starts, self.stops = split_words(b"".join(t + b" " + separator + b" " for t in texts))
        self.hashed = RangeHash(data)
        codes = self.hashed(self.starts, self.stops)
        ends = np.flatnonzero((self.stops - self.starts == 1) & (data[self.starts] == separator[0]))
        self.first = np.append(0, ends + 1)[:-1]
        self.size = ends - self.first
        self.owner = np.repeat(np.arange(len(texts)), self.size + 1)
        self.symbols = codes >> np.uint64(64 - _SYMBOL_BITS)

    def ranges(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        return self.hashed(self.starts[at], self.stops[at + size - 1])


def bounds(shard: Words, order: np.ndarray, suffix: np.ndarray, benchmark: Words, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each benchmark suffix, the range of ``order`` whose first ``need`` words equal the suffix's."""
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(order), np.int64)
    for depth in range(int(need.max(initial=0))):
        active = np.flatnonzero((need > depth) & (low < high))
        wanted = benchmark.symbols[suffix[active] + depth]
        edges = []
        for above in (False, True):
            a, b = low[active].copy(), high[active].copy()
            while (a < b).any():
                middle = (a + b) // 2
                seen = shard.symbols[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(order) - 1)]
                right = (a < b) & ((seen <= wanted) if above else (seen < wanted))
                b = np.where((a < b) & ~right, middle, b)
                a = np.where(right, middle + 1, a)
            edges.append(a)
        low[active], high[active] = edges
    return low, high


def find_matches(texts: list[bytes], benchmark: Words, window: int) -> pd.DataFrame:
    """One row per place of a benchmark window in the texts: text, start, size, item, and the benchmark place."""
    shard = Words(texts, b"\0")
    order, _ = suffix_order(shard.symbols, _SYMBOL_BITS, 1, window)
    within = np.arange(len(benchmark.symbols)) - benchmark.first[benchmark.owner]
    size = benchmark.size[benchmark.owner]
    suffix = np.flatnonzero((within <= size - window) | ((within == 0) & (size > 0)))
    need = np.minimum(window, size[suffix])
    low, high = bounds(shard, order, suffix, benchmark, need)
    count = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(suffix)), count)
    start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    same = start + need[which] <= len(order)
    which, start = which[same], start[same]
    same = shard.ranges(start, need[which]) == benchmark.ranges(suffix[which], need[which])
    which, start = which[same], start[same]
    text = shard.owner[start]
    return pd.DataFrame({"text": text, "start": start - shard.first[text], "size": need[which],
                         "item": benchmark.owner[suffix[which]], "place": suffix[which]})


def longest(matches: pd.DataFrame) -> pd.DataFrame:
    """Per text, the longest word-for-word match (longest_match, longest_start), joined from adjoining windows."""
    matches = matches.assign(line=matches["place"] - matches["start"]).sort_values(["text", "item", "line", "start"])
    step = matches[["text", "item", "line"]].diff().ne(0).any(axis=1) | matches["start"].diff().ne(1)
    runs = matches.groupby(step.cumsum()).agg(text=("text", "first"), start=("start", "first"), last=("start", "last"), size=("size", "first"))
    runs["longest_match"] = runs["last"] - runs["start"] + runs["size"]
    runs = runs.sort_values(["text", "longest_match", "start"], ascending=[True, False, True]).drop_duplicates("text")
    return runs.set_index("text")[["longest_match", "start"]]


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list[str], list[bytes]]]:
    """The benchmark's items with a word, in blocks of bounded size."""
    items, texts, held = [], [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        words = plain_words(text)
        if words:
            items.append(str(item))
            texts.append(words)
            held += len(words)
        if held >= BENCHMARK_BYTES:
            yield items, texts
            items, texts, held = [], [], 0
    if items:
        yield items, texts


FOUND = "doc_id long, row long, n_words long, start array<long>, size array<long>, items array<string>, longest_match long, longest_start long"


def search_shard(part: pd.DataFrame, names: list[str], items: Words, window: int) -> pd.DataFrame:
    """One row of FOUND for each text of a shard: its benchmark windows (start and size), their items, and the longest match."""
    n = len(part)
    start, size, found = [np.empty(0, np.int64)] * n, [np.empty(0, np.int64)] * n, [[] for _ in range(n)]
    best = np.zeros((n, 2), np.int64)
    matches = find_matches(part["words"].tolist(), items, window) if names else pd.DataFrame()
    if len(matches):
        for text, rows in matches.groupby("text"):
            start[text], size[text] = rows["start"].to_numpy(), rows["size"].to_numpy()
            found[text] = [names[i] for i in rows["item"].unique()]
        joined = longest(matches)
        best[joined.index] = joined.to_numpy()
    return pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(), "row": part["row"].to_numpy(),
                         "n_words": [w.count(b" ") + bool(w) for w in part["words"]], "start": start, "size": size, "items": found,
                         "longest_match": best[:, 0], "longest_start": best[:, 1]})


def search_block(rows: DataFrame, block: Broadcast, window: int, only_hits: bool) -> DataFrame:
    """The windows of one block of the benchmark in all texts; ``only_hits`` leaves out texts without any."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, texts = block.value
        items = Words(texts, b"\1")
        for batch in batches:
            words = [plain_words(t) for t in batch["text"]]
            ends = np.cumsum([len(w) + 3 for w in words])
            for _, part in batch.assign(words=words).groupby(ends // SHARD_BYTES):
                found = search_shard(part, names, items, window)
                yield found[found["longest_match"] > 0] if only_hits else found

    return rows.mapInPandas(frugal(run), FOUND)


def join_blocks(first: DataFrame, others: DataFrame) -> DataFrame:
    """Add to each row of ``first`` what other blocks of the benchmark found in the same text."""
    best = lambda: F.struct("longest_match", (-F.col("longest_start")).alias("early"))
    more = others.groupBy("row").agg(F.collect_set(F.struct("start", "size", "items")).alias("more"), F.max(best()).alias("best"))  # a set: repeated rows find the same
    both = lambda name: F.concat(name, F.coalesce(F.flatten(f"more.{name}"), F.array())).alias(name)
    return (first.join(more, "row", "left").withColumn("best", F.greatest(best(), "best"))
            .select("doc_id", "row", "n_words", both("start"), both("size"), both("items"), F.col("best.longest_match").alias("longest_match"),
                    (-F.col("best.early")).alias("longest_start")))


def count_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the places of windows by ``n_hit``, the number of words that they cover."""
    for batch in batches:
        hits = []
        for n, start, size in zip(batch["n_words"], batch["start"], batch["size"]):
            edges = np.zeros(n + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + size, -1)
            hits.append(np.count_nonzero(np.cumsum(edges[:-1])))
        yield batch.assign(n_hit=hits, doc_id=batch["doc_id"].astype("Int64"))[
            ["doc_id", "n_words", "n_hit", "items", "longest_match", "longest_start"]]


def mark_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: n_words, n_hit, items (sorted), longest_match and longest_start in words.

    A word is hit if it lies in any occurrence of a benchmark window; an item with fewer words than a window
    is one window. Missing texts have no words. Other columns are ignored, and repeated rows stay. A large
    benchmark is searched block by block: each reads the documents again, and only its matches are stored.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"),
                       F.col(text_col).cast("binary").alias("text"))
    blocks = benchmark_blocks(benchmark, item_col, item_text_col)
    block, following = next(blocks, ([], [])), next(blocks, None)
    if following is None:
        found = search_block(rows, context.broadcast(block), window, only_hits=False)
    else:
        parts = []
        for block in chain([block, following], blocks):
            sent = context.broadcast(block)
            parts.append(stored(search_block(rows, sent, window, only_hits=bool(parts)), "benchmark-matches"))
            sent.destroy()  # tasks hold one block at a time
        found = join_blocks(parts[0], reduce(DataFrame.unionByName, parts[1:]))
    return (found.mapInPandas(frugal(count_hits), "doc_id long, n_words long, n_hit long, items array<string>, longest_match long, longest_start long")
            .withColumn("items", F.array_sort(F.array_distinct("items"))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents of which less than ``share`` of the words is benchmark text, with all their columns."""
    row = F.xxhash64(id_col, text_col).alias("row")
    found = mark_benchmark_overlap(docs.select(row, F.col(text_col).alias("text")), benchmark, window, "row").where(
        (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))).select(F.col("doc_id").alias("row"))
    return docs.select(row, F.struct("*").alias("doc")).join(stored(found, "contaminated-rows"), "row", "left_anti").select("doc.*")
