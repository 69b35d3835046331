"""Per-physician payment roll-ups.

Every feature is a named aggregate over one physician's payment rows. ``physician_rollup``
fuses all requested features into a single ``groupBy(physician_id).agg(...)``: one scan of
the payments and one shuffle, with partial aggregation on the map side, so a physician who
holds a third of all payments still sends one partial row per map task.

Features that compare a row with the whole table (flagged companies and notes, the global
decile of the amount, days since the first payment) first attach a mark to each row. The
global statistics behind the marks are small aggregates: a set joined after a size check,
or a one-row scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.levels import (FORM_LEVELS, NATURE_LEVELS, PRODUCT_LEVELS, PRODUCT_SLOTS,
                                       RECIPIENT_LEVELS, RELATED_LEVELS)
from paytrail.operators.membership import mark_members, maybe_broadcast
from paytrail.operators.quantiles import assign_bins, discrete_cuts
from paytrail.storage import stored

PHYSICIAN = "physician_id"
COMPANY = "company_id"
NOTE = "contextual_information"
AMOUNT = "total_amount_of_payment_usdollars"
OWN = "ownership_indicator"
FORM = "form_of_payment_or_transfer_of_value"
NATURE = "nature_of_payment_or_transfer_of_value"
RECIPIENT = "third_party_recipient"
RELATED = "related_product_indicator"

LABEL = "physician_ownership_interest"

# The 39 payment features, in the order of the feature table.
FEATURES = [
    "company", "company_interest_unique", "avg_payment", "group", "date", "number_of_payments",
    *FORM_LEVELS, *NATURE_LEVELS, *RECIPIENT_LEVELS, "charity", "contextual_information",
    *RELATED_LEVELS, *PRODUCT_LEVELS,
]

# Money is summed as an exact decimal, so a mean does not depend on summation order.
MONEY = "decimal(38,6)"


def is_ownership(c: str = OWN) -> Column:
    """An ownership row: the parsed ownership flag is true (null and false are not)."""
    return F.coalesce(F.col(c), F.lit(False))


def flagged_companies(payments: DataFrame) -> DataFrame:
    """Companies with at least one ownership payment, with how many; a null company is one row."""
    return payments.where(is_ownership()).groupBy(COMPANY).agg(F.count(F.lit(1)).alias("n_ownership_rows"))


def flagged_contexts(payments: DataFrame) -> DataFrame:
    """Distinct non-null notes carried by ownership payments, with how many such payments."""
    return payments.where(is_ownership() & F.col(NOTE).isNotNull()).groupBy(NOTE) \
        .agg(F.count(F.lit(1)).alias("n_ownership_rows"))


def payment_day_zero(payments: DataFrame) -> DataFrame:
    """One row: the earliest parsed date, and how many rows are dated and undated."""
    return payments.agg(F.min("date").alias("day_zero"),
                        F.count("date").alias("n_dated"),
                        F.count_if(F.col("date").isNull()).alias("n_undated"))


def amount_decile_cuts(payments: DataFrame, n_groups: int = 10) -> DataFrame:
    """Exact equal-frequency cut points of the amount over every row, duplicate cuts merged."""
    return discrete_cuts(payments.select(AMOUNT), AMOUNT, n_groups)


def with_amount_decile(payments: DataFrame, out: str = "decile", n_groups: int = 10) -> DataFrame:
    """Each row's global equal-frequency bin of amount; ties share a bin; null amount, null bin."""
    return assign_bins(payments, AMOUNT, amount_decile_cuts(payments, n_groups), n_groups, out)


def leak_safe_flaggers(payments: DataFrame, physicians: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: the least and greatest training physician whose ownership row carries it.

    A value is flagged for physician p when some *other* training physician flagged it, that
    is unless both the least and the greatest flagger are p. Two ids per value replace the
    full list of flaggers, so the table is bounded by the number of distinct values.
    """
    train = physicians.where(F.col("set") == "train").select(F.col("id").alias(PHYSICIAN))
    owners = payments.where(is_ownership() & F.col(key).isNotNull()).select(PHYSICIAN, key)
    owners = owners.join(maybe_broadcast(train, PHYSICIAN), PHYSICIAN, "left_semi")
    return owners.groupBy(key).agg(F.min(PHYSICIAN).alias("_first_flagger"),
                                   F.max(PHYSICIAN).alias("_last_flagger"))


@dataclass(frozen=True)
class PaymentStatistics:
    """What leak-safe roll-ups compare single payments with: flaggers of companies and notes, decile cuts and day zero."""
    companies: DataFrame
    notes: DataFrame
    cuts: DataFrame
    day_zero: DataFrame

    def save(self, path: str) -> None:
        """Write the statistics to ``path``, which must not exist yet."""
        for field in fields(self):
            getattr(self, field.name).write.parquet(f"{path}/{field.name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PaymentStatistics":
        return PaymentStatistics(*[spark.read.parquet(f"{path}/{field.name}") for field in fields(PaymentStatistics)])


def training_statistics(payments: DataFrame, physicians: DataFrame) -> PaymentStatistics:
    """The statistics of the payments of training physicians alone."""
    train = physicians.where(F.col("set") == "train").select(F.col("id").alias(PHYSICIAN))
    known = payments.join(maybe_broadcast(train, PHYSICIAN), PHYSICIAN, "left_semi")
    return PaymentStatistics(leak_safe_flaggers(known, physicians, COMPANY), leak_safe_flaggers(known, physicians, NOTE),
                             amount_decile_cuts(known), known.agg(F.min("date").alias("day_zero")))


def _mark_leak_safe(rows: DataFrame, flaggers: DataFrame, key: str, mark: str) -> DataFrame:
    marked = mark_members(rows, key, flaggers, key, "_hit_" + mark, extra=["_first_flagger", "_last_flagger"])
    only_self = (F.col("_first_flagger") == F.col(PHYSICIAN)) & (F.col("_last_flagger") == F.col(PHYSICIAN))
    return marked.withColumn(mark, F.col("_hit_" + mark) & ~F.coalesce(only_self, F.lit(False))) \
        .drop("_hit_" + mark, "_first_flagger", "_last_flagger")


def physician_rollup(payments: DataFrame, features: Sequence[str] = FEATURES, label: bool = False,
                     leak_safe: bool = False, physicians: DataFrame | None = None,
                     learned: PaymentStatistics | None = None) -> DataFrame:
    """One row per ``physician_id`` of ``payments`` (null and unknown ids included) with ``features``.

    ``payments`` are cleaned payment rows. With ``leak_safe`` the roll-ups skip the physician's
    own ownership rows, and a company or note counts only if another training physician of
    ``physicians`` flagged it; the label, when asked for, always uses every row. With ``learned``
    statistics, which are leak-safe, a physician's row does not depend on anyone else's payments.
    """
    need = set(features)
    unknown = need - set(FEATURES)
    if unknown:
        raise ValueError(f"unknown features: {sorted(unknown)}")
    leak_safe = leak_safe or learned is not None
    if leak_safe and physicians is None and learned is None:
        raise ValueError("leak-safe features need the physician table to know who is training")
    rows = payments
    if need & {"company", "company_interest_unique"}:
        if leak_safe:
            flaggers = learned.companies if learned else leak_safe_flaggers(payments, physicians, COMPANY)
            rows = _mark_leak_safe(rows, flaggers, COMPANY, "_flag_company")
        else:
            rows = mark_members(rows, COMPANY, flagged_companies(payments), COMPANY, "_flag_company",
                                match_nulls=True)
    if "contextual_information" in need:
        if leak_safe:
            flaggers = learned.notes if learned else leak_safe_flaggers(payments, physicians, NOTE)
            rows = _mark_leak_safe(rows, flaggers, NOTE, "_flag_note")
        else:
            rows = mark_members(rows, NOTE, flagged_contexts(payments), NOTE, "_flag_note")
    if "group" in need:
        cuts = learned.cuts if learned else stored(amount_decile_cuts(payments), "decile-cuts")
        rows = assign_bins(rows, AMOUNT, cuts, 10, "_decile")
    if "date" in need:
        day_zero = (learned.day_zero if learned else payments.agg(F.min("date"))).scalar()
        rows = rows.withColumn("_days", F.datediff(F.col("date"), day_zero))

    # count_if counts rows whose condition is true, so a null condition is not counted
    counted = ~is_ownership() if leak_safe else None

    def count_where(cond: Column) -> Column:
        return F.count_if(cond if counted is None else counted & cond)

    def kept(c: Column) -> Column:
        return c if counted is None else F.when(counted, c)

    exprs: dict[str, Column] = {
        "company": count_where(F.col("_flag_company")) if "company" in need else None,
        "company_interest_unique": F.count_distinct(
            F.when(F.col("_flag_company") if counted is None else counted & F.col("_flag_company"),
                   F.struct(F.col(COMPANY)))) if "company_interest_unique" in need else None,
        "avg_payment": (F.sum(kept(F.col(AMOUNT).cast(MONEY))).cast("double")
                        / F.count(kept(F.col(AMOUNT)))),
        "group": F.bround(F.avg(kept(F.col("_decile"))), 0).cast("int") if "group" in need else None,
        "date": F.sum(kept(F.col("_days"))).cast("bigint") if "date" in need else None,
        "number_of_payments": F.sum(kept(F.col("number_of_payments"))).cast("bigint"),
        "charity": count_where(F.col("charity")),
        "contextual_information": count_where(F.col("_flag_note")) if "contextual_information" in need else None,
    }
    for name, level in FORM_LEVELS.items():
        exprs[name] = count_where(F.col(FORM) == level)
    for name, level in NATURE_LEVELS.items():
        exprs[name] = count_where(F.col(NATURE) == level)
    for name, level in RECIPIENT_LEVELS.items():
        exprs[name] = count_where(F.col(RECIPIENT) == level)
    for name, level in RELATED_LEVELS.items():
        exprs[name] = count_where(F.col(RELATED) == level)
    for name, level in PRODUCT_LEVELS.items():
        # one sum for all slots: with a count for each, the roll-up's code is too large for the JVM to compile
        slots = sum((F.when(F.col(slot) == level, 1).otherwise(0) for slot in PRODUCT_SLOTS), F.lit(0))
        exprs[name] = F.sum(slots if counted is None else F.when(counted, slots).otherwise(0))

    aggs = [exprs[name].alias(name) for name in features]
    if label:
        aggs.append(F.bool_or(is_ownership()).alias(LABEL))
    return rows.groupBy(PHYSICIAN).agg(*aggs)


def known_physicians(rollup: DataFrame, physicians: DataFrame) -> DataFrame:
    """Keep roll-up rows whose physician is in the physician table (orphans and null dropped)."""
    ids = physicians.select(F.col("id").alias(PHYSICIAN))
    return rollup.join(ids, PHYSICIAN, "left_semi")


def ownership_label(physicians: DataFrame, payments: DataFrame) -> DataFrame:
    """Every physician, labelled true when some payment row of theirs is an ownership row."""
    owners = payments.where(is_ownership() & F.col(PHYSICIAN).isNotNull()).select(
        F.col(PHYSICIAN).alias("id")).distinct().withColumn("_owner", F.lit(True))
    return physicians.select("id", "set").join(owners, "id", "left").select(
        "id", "set", F.coalesce("_owner", F.lit(False)).alias(LABEL))
