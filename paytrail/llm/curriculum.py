"""Mix sources to target weights with a weight schedule over training time.

Each source's schedule is integrated to its cumulative demand for words. A document's place in its
source's shuffled order is a point on that curve, and inverting the curve there gives the training
position at which the document is read. Sorting by position interleaves the sources.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paytrail.storage import stored
from paytrail.llm.workers import frugal

#: Slices of a source's shuffled order; running totals are taken inside slices and carried between them.
SLICES = 1024


def fill_targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: float) -> list[float]:
    """Share the total size by weight, no source above ``most_repeats`` times its size; excess is shared again."""
    targets, open_ones, rest = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(sum(sizes))
    while open_ones:
        unit = rest / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if weights[i] * unit > most_repeats * sizes[i]]
        for i in full or open_ones:
            targets[i] = most_repeats * sizes[i] if full else weights[i] * unit
        rest -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in full] if full else []
    return targets


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3.0,
             schedules: Mapping[str, Sequence[float]] | Sequence[Sequence[float]] = (), id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source") -> DataFrame:
    """doc_id, source, size, source_size, target, taken and positions of every document.

    Sources take the given weights in turn, by name in code-point order with a missing name last. The mix is
    as long as the input. ``schedules`` gives a source's relative weight in equal phases of training, by name or
    in turn like the weights; others stay constant. Its total stays the same. A source's documents are taken in shuffled order until its target is reached, again from
    the start if needed, and the last one in part. ``positions`` (0 to 1) has one entry for each reading.
    Missing texts have no words; they are taken with zero words. Equal input gives equal output.
    """
    spark = docs.sparkSession

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(size=[len(t.split()) for t in batch["text"]], doc_id=batch["doc_id"].astype("Int64")).drop(columns="text")

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit("mix"), id_col, text_col).alias("turn"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    sized = stored(rows.mapInPandas(frugal(count), "doc_id long, source string, turn long, size long"), "sizes")
    sized = sized.withColumn("slice", F.pmod(F.shiftright("turn", 40), F.lit(SLICES)))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("size")).collect()  # one row per configured source
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode("utf-32-be")))
    sizes = [r["size"] for r in sources]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    named = spark.createDataFrame([(r.source, r["size"], t) for r, t in zip(sources, targets)],
                                  "source string, source_size long, target double")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "slice").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
    placed = (placed.join(offsets.alias("o"), F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.slice") == F.col("o.slice")))
              .join(named.alias("n"), F.col("d.source").eqNullSafe(F.col("n.source"))))
    placed = placed.select("d.doc_id", "d.source", "d.size", "n.source_size", "n.target", (F.col("offset") + F.col("before")).alias("before"))

    if schedules and not isinstance(schedules, Mapping):
        schedules = {r.source: schedules[i % len(schedules)] for i, r in enumerate(sources)}
    curves = {name: np.cumsum([0.0, *phases]) / sum(phases) for name, phases in dict(schedules).items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            taken, positions = [], []
            for source, size, total, target, before in batch[["source", "size", "source_size", "target", "before"]].itertuples(index=False):
                target = round(target)
                starts = before + total * np.arange(target // total + 1 if total else 1)
                starts = starts[(starts < target) | (starts == before) & (size == 0)]
                taken.append(int(np.minimum(size, np.maximum(target - starts, 0)).sum()))
                curve = curves.get(source, np.array([0.0, 1.0]))
                positions.append(np.interp(starts / max(target, 1), curve, np.linspace(0, 1, len(curve))))
            yield batch.assign(taken=taken, positions=positions, doc_id=batch["doc_id"].astype("Int64")).drop(columns="before")

    return placed.mapInPandas(place, "doc_id long, source string, size long, source_size long, target double, taken long, positions array<double>")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents in training order with all their columns, once for each reading of at least half of the document."""
    row = F.xxhash64(id_col, text_col).alias("row")
    sizes = docs.select(row, F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    readings = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    chosen = (plan_mix(sizes, id_col="row", **options).groupBy("doc_id")
              .agg(F.max(readings).alias("readings"), F.max("positions").alias("positions"))
              .select(F.col("doc_id").alias("row"), F.explode(F.slice("positions", F.lit(1), F.col("readings"))).alias("position")))
    return (docs.select(row, F.struct("*").alias("doc")).join(stored(chosen, "readings"), "row")
            .repartitionByRange("position").sortWithinPartitions("position", "row").select("doc.*"))
