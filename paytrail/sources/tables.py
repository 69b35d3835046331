"""Reading the raw tables and typing them by column name.

Raw tables arrive the way a CSV export gives them: every text field untrimmed, yes/no flags
and dates as text. The typed loaders bind columns by name (never by position), leave out
the columns the jobs never use, and apply the text rules of ``paytrail.functions.text``.
All of them are projections, so Spark prunes the unread columns at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.levels import PAYMENT_SKIPPED, PHYSICIAN_SKIPPED
from paytrail.functions.text import clean_text, parse_mdy_date, parse_yes_no

YES_NO_COLUMNS = ["ownership_indicator", "charity", "third_party_covered"]

# Typed payment columns in output order, with the type each one takes.
PAYMENT_TYPES = [
    ("record_id", "bigint"),
    ("physician_id", "bigint"),
    ("company_id", "bigint"),
    ("number_of_payments", "int"),
    ("date", "date"),
    ("published_at", "timestamp"),
    ("total_amount_of_payment_usdollars", "double"),
    ("form_of_payment_or_transfer_of_value", "string"),
    ("nature_of_payment_or_transfer_of_value", "string"),
    ("ownership_indicator", "boolean"),
    ("charity", "boolean"),
    ("third_party_covered", "boolean"),
    ("third_party_recipient", "string"),
    ("related_product_indicator", "string"),
    ("contextual_information", "string"),
    ("city_of_travel", "string"),
    ("product_type_1", "string"),
    ("product_type_2", "string"),
    ("product_type_3", "string"),
    ("product_category_1", "string"),
    ("product_category_2", "string"),
    ("product_category_3", "string"),
]
PAYMENT_COLUMNS = [name for name, _ in PAYMENT_TYPES]
# As loaded from a file, dates and yes/no flags are still text.
LOADED_PAYMENT_TYPES = [(name, "string" if dtype in ("date", "boolean") else dtype) for name, dtype in PAYMENT_TYPES]

PHYSICIAN_TYPES = [
    ("id", "bigint"),
    ("set", "string"),
    ("city", "string"),
    ("state", "string"),
    ("primary_specialty", "string"),
    ("license_state_1", "string"),
    ("license_state_2", "string"),
    ("license_state_3", "string"),
    ("license_state_4", "string"),
    ("license_state_5", "string"),
]
PHYSICIAN_COLUMNS = [name for name, _ in PHYSICIAN_TYPES]

COMPANY_TYPES = [
    ("company_id", "bigint"),
    ("name", "string"),
    ("state", "string"),
    ("country", "string"),
    ("company_type", "string"),
]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder per table) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def _typed(raw: DataFrame, types: list[tuple[str, str]], special: dict | None = None) -> DataFrame:
    """Project ``raw`` to ``types`` by name: text is cleaned, other values cast with ``try_cast``."""
    special = special or {}
    present = {c.lower(): c for c in raw.columns}
    missing = [name for name, _ in types if name.lower() not in present]
    if missing:
        raise ValueError(f"the input has no column {', '.join(missing)}")
    exprs = []
    for name, dtype in types:
        source = present[name.lower()]
        if name in special:
            exprs.append(special[name](F.col(source)).cast(dtype).alias(name))
        elif dtype == "string":
            exprs.append(clean_text(F.col(source)).alias(name))
        elif dict(raw.dtypes)[source] == "string":
            exprs.append(clean_text(F.col(source)).try_cast(dtype).alias(name))
        else:
            exprs.append(F.col(source).try_cast(dtype).alias(name))
    return raw.select(*exprs)


def typed_payments(raw: DataFrame) -> DataFrame:
    """Type every payment field by name; the two travel location columns are not loaded.

    Dates are parsed from month/day/year text, yes/no flags become booleans, text is trimmed
    with empty text and 'NA' read as null. Ids, counts, amounts and publication times are
    unchanged. Rows are neither merged nor dropped.
    """
    special = {"date": parse_mdy_date}
    special.update({c: parse_yes_no for c in YES_NO_COLUMNS})
    return _typed(raw.drop(*PAYMENT_SKIPPED), PAYMENT_TYPES, special)


def loaded_payments(raw: DataFrame) -> DataFrame:
    """Payments with numbers and times typed and text trimmed; dates and yes/no flags stay as written."""
    return _typed(raw.drop(*PAYMENT_SKIPPED), LOADED_PAYMENT_TYPES)


def typed_physicians(raw: DataFrame) -> DataFrame:
    """Type the physician table by name, leaving out the personal name and address columns."""
    return _typed(raw.drop(*PHYSICIAN_SKIPPED), PHYSICIAN_TYPES)


def typed_companies(raw: DataFrame) -> DataFrame:
    """Type the company table by name; text trimmed, case and inner spaces kept."""
    return _typed(raw, COMPANY_TYPES)


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_payments(read_table(spark, data_dir, "payments"))


def load_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_physicians(read_table(spark, data_dir, "physicians"))


def load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_companies(read_table(spark, data_dir, "companies"))
