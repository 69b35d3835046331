"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

Each bit position of a fingerprint gets a label of radius + 1 bits. A table keeps the positions whose
label has an odd product with the table's own number. Up to ``radius`` differing positions always leave
one table that keeps none of them, so every pair within the radius shares a bucket there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.llm.anchors import split_words
from paytrail.storage import stored
from paytrail.llm.workers import frugal

BITS = 64
#: Buckets with more fingerprints are split by a finer covering of the bits that their table leaves out.
BUCKET = 1000
ALL_ONES = (1 << BITS) - 1


def fingerprint(text: bytes | None, shingle: int) -> int:
    """A bit is set when over half of the word shingles' XXH64 hashes set it; no words give zero."""
    data, starts, stops = split_words((text or b"").lower())
    if not len(starts):
        return 0
    width = min(shingle, len(starts))
    data, votes, total = data.tobytes(), np.zeros(BITS, np.int64), len(starts) - width + 1
    for low in range(0, total, 1 << 16):
        ends = stops[width - 1 + low:width - 1 + min(low + (1 << 16), total)].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in zip(starts[low:].tolist(), ends)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, row (a hash of id and text) and fingerprint (a long with the 64 bits) of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "row": batch["row"], "fingerprint": values.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(id_col).cast("long"), text_col).alias("row"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(frugal(compute), "doc_id long, row long, fingerprint long")


def covering_masks(radius: int, free: int = ALL_ONES) -> list[int]:
    """Masks over the free bits; for any ``radius`` of these bits, some mask keeps none of them."""
    places = [i for i in range(BITS) if free >> i & 1]
    labels = (1 << (radius + 1)) - 1
    return [sum(1 << p for k, p in enumerate(places) if (table & (1 + k % labels)).bit_count() % 2)
            for table in range(1, labels + 1)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def link_members(members: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a bucket, the first one it is linked with, directly or through others."""
    near = np.bitwise_count(members[:, None] ^ members[None, :]) <= radius
    label = np.arange(len(members))
    while True:
        lowest = np.where(near, label[None, :], len(members)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def near_links(distinct: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other, few per bucket."""
    spark = distinct.sparkSession

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            sizes = batch["members"].str.len().to_numpy()
            if (sizes == 2).any():
                pairs = np.stack(batch["members"][sizes == 2].to_list())
                pairs = pairs[np.bitwise_count((pairs[:, 0] ^ pairs[:, 1]).view(np.uint64)) <= radius]
                a.append(pairs[:, 0])
                b.append(pairs[:, 1])
            for members in batch["members"][sizes > 2]:
                label = link_members(members.view(np.uint64), radius)
                other = label != np.arange(len(label))
                a.append(members[other])
                b.append(members[label[other]])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    tables = {ALL_ONES: covering_masks(radius)}
    found, rows = None, distinct.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks = [(0, signed(m)) for m in tables[ALL_ONES]]
    while masks:
        finer = F.broadcast(spark.createDataFrame(masks, "mask long, finer long"))
        keyed = (rows.join(finer, "mask").select("fingerprint", F.col("finer").alias("mask"),
                                                 F.col("fingerprint").bitwiseAND(F.col("finer")).alias("key")))
        sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        sized = keyed.join(sizes, ["mask", "key"])
        last = all(BITS - (m & ALL_ONES).bit_count() <= 10 for _, m in masks)
        small = sized if last else sized.where(F.col("n") <= bucket)
        links = (small.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
                 .select("members").mapInPandas(link, "a long, b long"))
        found = links if found is None else found.unionByName(links)
        rows = sized.where(F.col("n") > bucket).select("fingerprint", "mask")
        masks = [] if last else [(m, signed((m & ALL_ONES) | extra)) for m in sorted({m for _, m in masks})
                                 for extra in covering_masks(radius, ALL_ONES ^ (m & ALL_ONES))]
    return found.distinct()


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) for every node of the links.

    Each step points nodes at smaller neighbours, first from their larger and then from their smaller
    side, until nothing changes. Steps are written to shared storage; nothing is gathered in one place.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        larger = larger.where("node <> root").distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node")
        smaller = smaller.select(F.col("root").alias("node"), F.col("low").alias("root")).unionByName(
            lowest.select("node", F.col("low").alias("root"))).where("node <> root").distinct()
        edges = stored(smaller, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def near_groups(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str, bucket: int) -> DataFrame:
    """doc_id, row, fingerprint, component_id, and the one row that stands for the group (keeper)."""
    rows = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min(order).alias("first")), "distinct-fingerprints")
    linked = components(near_links(distinct, radius, bucket))
    rooted = (distinct.join(linked.select(F.col("node").alias("fingerprint"), "root"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    named = rooted.groupBy("root").agg(F.min("first").alias("first"))
    names = rooted.select("fingerprint", "root").join(named, "root").select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("keeper"))
    return rows.join(stored(names, "components"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text",
                    bucket: int = BUCKET) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id linked with the document.

    Two documents are linked when their fingerprints differ in at most ``radius`` bits. A missing text
    counts as empty; a row without an id names a component only where no other row has an id.
    """
    return near_groups(docs, shingle, radius, id_col, text_col, bucket).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text",
                     bucket: int = BUCKET) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all its columns."""
    groups = near_groups(docs, shingle, radius, id_col, text_col, bucket)
    state = groups.groupBy("row").agg(F.max(F.col("row") == F.col("keeper")).alias("keep"), F.count("*").alias("n"))
    dropped = stored(state.where("not keep or n > 1").select("row", "keep"), "dropped-rows")
    rows = docs.select(F.xxhash64(F.col(id_col).cast("long"), text_col).alias("row"), F.struct("*").alias("doc"))
    repeated = rows.join(dropped.where("keep"), "row", "left_semi").dropDuplicates(["row"])
    return rows.join(dropped, "row", "left_anti").unionByName(repeated).select("doc.*")
