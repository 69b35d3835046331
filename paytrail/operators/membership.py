"""Marking rows whose value belongs to a set computed from the data (``x %in% set``).

Membership here is two-valued: a row is either in the set or not, never null. Whether a null
value can match a null member is a choice (``match_nulls``). The set is computed once, stored and
joined, never collected: it is broadcast only after a count shows it is small, otherwise Spark
shuffles both sides, and adaptive execution splits any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.storage import stored

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def fits_broadcast(members: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when the set has at most ``max_rows`` rows and about ``max_bytes`` of key data."""
    dtype = dict(members.dtypes)[key]
    size = F.sum(F.length(key)) if dtype == "string" else F.count(F.lit(1)) * 8
    row = members.agg(F.count(F.lit(1)).alias("n"), F.coalesce(size, F.lit(0)).alias("b")).first()
    return row["n"] <= max_rows and row["b"] <= max_bytes


def maybe_broadcast(members: DataFrame, key: str, **limits) -> DataFrame:
    """``members`` with a broadcast hint when its measured size allows, else as it is."""
    return F.broadcast(members) if fits_broadcast(members, key, **limits) else members


def mark_members(df: DataFrame, column: str, members: DataFrame, member_column: str, mark: str,
                 match_nulls: bool = False, extra: list[str] | None = None, **limits) -> DataFrame:
    """Add boolean ``mark``: true when ``df[column]`` occurs in ``members[member_column]``.

    ``members`` must hold each value once. ``extra`` names further columns of ``members`` to
    carry onto the matched rows (null where nothing matched).
    """
    extra = extra or []
    right = members.select(F.col(member_column).alias("_member"), F.lit(True).alias("_hit"), *extra)
    if not match_nulls:
        right = right.where(F.col("_member").isNotNull())
    right = maybe_broadcast(stored(right, "members"), "_member", **limits)
    cond = F.col(column).eqNullSafe(F.col("_member")) if match_nulls else F.col(column) == F.col("_member")
    joined = df.join(right, cond, "left")
    return joined.withColumn(mark, F.coalesce(F.col("_hit"), F.lit(False))).drop("_member", "_hit")
