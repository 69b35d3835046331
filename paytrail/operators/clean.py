"""Payment cleaning and record de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.functions.levels import FALLBACK_FORM, KEPT_FORMS, RELATED_RECODE
from paytrail.functions.text import collapse_levels, recode_values
from paytrail.sources.tables import PAYMENT_COLUMNS

FORM = "form_of_payment_or_transfer_of_value"
RELATED = "related_product_indicator"
TRAVEL_CITY = "city_of_travel"
AMOUNT = "total_amount_of_payment_usdollars"


def clean_payments(typed: DataFrame) -> DataFrame:
    """The payment cleaning rules on typed rows: one projection, no rows merged or dropped.

    * related-product 'None' becomes 'No' (null stays null);
    * the travel city is upper-cased;
    * payment forms other than cash and in-kind, null included, collapse into the
      ownership-interest form.
    """
    return typed.withColumns({
        RELATED: recode_values(RELATED, RELATED_RECODE),
        TRAVEL_CITY: F.upper(F.col(TRAVEL_CITY)),
        FORM: collapse_levels(FORM, KEPT_FORMS, FALLBACK_FORM),
    })


def latest_versions(typed: DataFrame, key: str = "record_id",
                    order: tuple[str, ...] = ("published_at", AMOUNT)) -> DataFrame:
    """One row per ``key``: the version with the latest ``published_at``, then the greatest amount.

    Written as a ``max`` over a struct ordered by the version rule. Rows are shuffled before
    they are compared: few records repeat, so combining them earlier would sort every wide row
    of an input split in memory and save next to nothing. Exact repeats collapse; a null amount
    loses to any amount. Remaining ties are broken by the other columns, so the choice is
    deterministic.
    """
    others = [c for c in typed.columns if c != key and c not in order]
    version = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    picked = typed.repartition(key).groupBy(key).agg(F.max(version).alias("_v"))
    return picked.select(F.col(key), *[F.col(f"_v.{c}").alias(c) for c in typed.columns if c != key]) \
        .select(*typed.columns)


def ingested_payments(typed: DataFrame) -> DataFrame:
    """Typed payments with repeated reports collapsed to the current version of each record."""
    return latest_versions(typed.select(*PAYMENT_COLUMNS))
