"""Exact and approximate quantiles that never gather a column into one task.

Exact quantiles need the rank of every distinct value. ``cumulative_counts`` computes it in
parallel: distinct values are counted (a map-side combined aggregate), cut into buckets at
approximate quantiles of the distinct values (a bounded sketch), each bucket is ranked on
its own, and a small table of per-bucket offsets turns local ranks into global ones. No task
ever holds more than one bucket, and a value repeated a billion times is a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64
SKETCH_ACCURACY = 10000
#: Range boundaries are searched in blocks of this many: first for the block, then inside it.
BLOCK = 32


def bucket_count(spark) -> int:
    """Value ranges per group: at least ``DEFAULT_BUCKETS``, and one per shuffle partition on larger
    clusters, so the ranking step keeps every core busy."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_BUCKETS))
    try:
        return max(DEFAULT_BUCKETS, int(partitions))
    except ValueError:
        return DEFAULT_BUCKETS


def cumulative_counts(df: DataFrame, value: str, groups: Sequence[str] = (),
                      n_buckets: int | None = None) -> DataFrame:
    """Distinct non-null values of ``value`` per group with their counts and global ranks.

    Returns columns ``groups..., value, cnt, cum_prev, cum, n``: the value occupies ranks
    ``cum_prev + 1 .. cum`` (1 = smallest) among the ``n`` non-null values of its group.
    ``n_buckets`` value ranges are ranked in parallel; by default :func:`bucket_count`.
    """
    groups = list(groups)
    n_buckets = n_buckets or bucket_count(df.sparkSession)
    whole = not groups
    if whole:
        # a constant group key keeps every step an equi-join on a bounded table
        df, groups = df.withColumn("_all", F.lit(0)), ["_all"]
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    if n_buckets < 2:
        bucketed = counts.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = counts.groupBy(*groups).agg(
            F.percentile_approx(value, probs, SKETCH_ACCURACY).alias("_bounds")) \
            .withColumn("_blocks", F.filter("_bounds", lambda b, i: i % BLOCK == BLOCK - 1))
        below = lambda limits: F.size(F.filter(limits, lambda b: b < F.col(value)))
        # one row per group: bounded by the number of groups
        bucketed = counts.join(F.broadcast(bounds), groups).withColumn(
            "_block", BLOCK * below("_blocks")).withColumn(
            "_bucket", F.col("_block") + below(F.slice("_bounds", F.col("_block") + 1, F.lit(BLOCK)))) \
            .drop("_bounds", "_blocks", "_block")
    totals = bucketed.groupBy(*groups, "_bucket").agg(F.sum("cnt").alias("_bucket_n"))
    by_group = Window.partitionBy(*groups)
    offsets = totals.select(
        *groups, "_bucket",
        F.coalesce(F.sum("_bucket_n").over(by_group.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_bucket_n").over(by_group).alias("n"))
    # offsets hold at most n_buckets rows per group
    ranked = bucketed.join(F.broadcast(offsets), [*groups, "_bucket"])
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = F.col("_offset") + F.sum("cnt").over(in_bucket)
    keep = [] if whole else groups
    return ranked.select(*keep, value, "cnt", (cum - F.col("cnt")).alias("cum_prev"), cum.alias("cum"), "n")


def discrete_cuts(df: DataFrame, value: str, n_groups: int = 10, groups: Sequence[str] = ()) -> DataFrame:
    """Equal-frequency cut points: cut j is the smallest value whose cumulative count reaches j*n/g.

    Equal cuts merge. Returns ``groups..., cut_index, cut`` with ``cut_index`` 1, 2, ... in
    increasing order. Integer arithmetic decides which cuts a value closes, so there is no
    floating-point doubt at the boundaries.
    """
    groups = list(groups)
    ranks = cumulative_counts(df, value, groups)
    g = F.lit(n_groups).cast("long")
    first_j = F.floor(g * F.col("cum_prev") / F.col("n")).cast("long") + 1
    last_j = F.floor(g * F.col("cum") / F.col("n")).cast("long")
    # a value is a cut for every j with cum_prev < j*n/g <= cum, i.e. first_j..last_j
    closing = ranks.where(last_j >= first_j).select(*groups, F.col(value).alias("cut"))
    order = (Window.partitionBy(*groups) if groups else Window.partitionBy()).orderBy("cut")
    return closing.select(*groups, F.row_number().over(order).cast("int").alias("cut_index"), "cut")


def cut_array(cuts: DataFrame) -> DataFrame:
    """The (at most g) cut points as one sorted array, as a one-row DataFrame."""
    return cuts.agg(F.array_sort(F.collect_list("cut")).alias("cuts"))


def assign_bins(df: DataFrame, value: str, cuts: DataFrame, n_groups: int = 10, out: str = "bin") -> DataFrame:
    """Bin number of each row: 1 plus the number of cuts strictly below its value; null stays null.

    The cut array is a one-row scalar subquery, referenced once so that it is planned and
    evaluated once; the at most ``n_groups`` cuts are compared per row with no join against
    the rows.
    """
    below = F.coalesce(F.array_size(F.filter("_cuts", lambda cut: cut < F.col(value))), F.lit(0))
    return df.withColumn("_cuts", cut_array(cuts).scalar()) \
        .withColumn(out, F.when(F.col(value).isNotNull(), (F.lit(1) + below).cast("int"))).drop("_cuts")


def interpolated_quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
                           names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation (position ``1 + (n - 1) p`` in the sorted values).

    Returns ``groups..., <name per prob>`` with one row per group that has a non-null value.
    """
    groups = list(groups)
    names = list(names or [f"q{int(p * 100)}" for p in probs])
    ranks = cumulative_counts(df, value, groups)
    n = F.col("n")
    targets = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + (n - 1) * F.lit(float(p))
        targets.append(F.struct(F.lit(i).alias("k"), F.lit(0).alias("side"), F.floor(h).alias("r"), h.alias("h")))
        targets.append(F.struct(F.lit(i).alias("k"), F.lit(1).alias("side"), F.ceil(h).alias("r"), h.alias("h")))
    hits = ranks.select(*groups, value, F.explode(F.filter(
        F.array(*targets), lambda t: (F.col("cum_prev") < t["r"]) & (t["r"] <= F.col("cum")))).alias("t"))
    picked = hits.groupBy(*groups, F.col("t.k").alias("k")).agg(
        F.max(F.when(F.col("t.side") == 0, F.col(value))).alias("lo"),
        F.max(F.when(F.col("t.side") == 1, F.col(value))).alias("hi"),
        F.max("t.h").alias("h"))
    q = F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo"))
    return picked.groupBy(*groups).agg(*[
        F.max(F.when(F.col("k") == i, q.cast("double"))).alias(name) for i, name in enumerate(names)])


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One bounded-memory pass: Greenwald-Khanna quantiles with rank error about n / accuracy."""
    return df.agg(F.percentile_approx(value, list(probs), accuracy).alias("q"))
