"""Shaping the physician table into one wide row per licensed physician."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.functions.levels import LICENSE_SLOTS, SPECIALTY_LEVELS, STATES
from paytrail.functions.text import split_part_or_null, underscore_spaces

LICENSE_COLUMNS = [f"license_{code.lower()}" for code in STATES]


def has_licence_slot() -> Column:
    """At least one of the five licence slots is filled (any code, territories included)."""
    filled = F.col(LICENSE_SLOTS[0]).isNotNull()
    for slot in LICENSE_SLOTS[1:]:
        filled = filled | F.col(slot).isNotNull()
    return filled


def slot_count(slots: list[str], levels: str | list[str]) -> Column:
    """How many of ``slots`` hold one of ``levels`` exactly; a level held twice counts twice.

    One SQL expression per count (an array of the slots, filtered and sized) keeps a wide
    projection of many counts cheap to build and inside generated code.
    """
    wanted = [levels] if isinstance(levels, str) else list(levels)
    quoted = ", ".join("'" + v.replace("'", "''") + "'" for v in wanted)
    test = f"x = {quoted}" if len(wanted) == 1 else f"x IN ({quoted})"
    return F.expr(f"CAST(size(filter(array({', '.join(slots)}), x -> {test})) AS BIGINT)")


def shape_physicians(physicians: DataFrame) -> DataFrame:
    """Typed physicians to the wide shape: one row per physician holding a licence slot.

    The specialty path is split on '|' into three levels (missing pieces null, extras
    dropped); each of the 50 states gets a licence count over the five slots; territories and
    lower-case codes count nowhere; ``amount_licenses`` totals the 50 counts; spaces in the
    city become underscores. A single projection and filter: no shuffle.
    """
    specialties = [split_part_or_null("primary_specialty", "|", i + 1).alias(name)
                   for i, name in enumerate(SPECIALTY_LEVELS)]
    licences = [slot_count(LICENSE_SLOTS, code).alias(name) for code, name in zip(STATES, LICENSE_COLUMNS)]
    return physicians.where(has_licence_slot()).select(
        "id", "set", underscore_spaces("city").alias("city"), "state", *specialties, *licences,
        slot_count(LICENSE_SLOTS, STATES).alias("amount_licenses"))


def feature_physicians(physicians: DataFrame, payments: DataFrame) -> DataFrame:
    """Physicians that get a feature row: a licence slot and at least one payment row."""
    payers = payments.select(F.col("physician_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return physicians.where(has_licence_slot()).join(payers, "id", "left_semi")


def nominal_columns(physicians: DataFrame) -> DataFrame:
    """The nominal predictors of feature-table physicians: city (underscored), state, three specialty levels."""
    specialties = [split_part_or_null("primary_specialty", "|", i + 1).alias(name)
                   for i, name in enumerate(SPECIALTY_LEVELS)]
    return physicians.select("id", "set", underscore_spaces("city").alias("city"), "state", *specialties)
