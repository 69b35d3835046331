"""Typed tables: ingestion, cleaning, physician shaping and product family codes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.levels import DEVICE_FAMILY, DRUG_FAMILY, PRODUCT_SLOTS, STATES
from paytrail.operators.clean import clean_payments as clean_rows
from paytrail.operators.clean import ingested_payments
from paytrail.operators.entities import LICENSE_COLUMNS
from paytrail.operators.entities import shape_physicians as shape_rows
from paytrail.plans.sql_text import clean_payments_select, text, typed_payments_select, typed_physicians_select
from paytrail.session import shared_folder
from paytrail.sources.csv import read_raw_csv, write_table
from paytrail.sources.tables import (PAYMENT_COLUMNS, load_companies, load_payments, load_physicians, loaded_payments,
                                     table_path, typed_companies, typed_physicians)


def written(table: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write ``table`` to a new folder ``name`` and read it back; by default under the shared checkpoint folder."""
    spark = table.sparkSession
    path = f"{(out_dir or f'{shared_folder(spark)}/ingested-{uuid.uuid4().hex}').rstrip('/')}/{name}"
    write_table(table, path)
    return spark.read.parquet(path)


def ingest_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed payments, one row per record id: the latest published version, then the greatest amount."""
    return written(ingested_payments(load_payments(spark, data_dir)), "payments", out_dir)


def ingest_physicians(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed physicians without the personal name and address columns."""
    return written(load_physicians(spark, data_dir), "physicians", out_dir)


def ingest_companies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed companies."""
    return written(load_companies(spark, data_dir), "companies", out_dir)


def load_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str, multi_line: bool = True) -> DataFrame:
    """Load payments.csv, physicians.csv and companies.csv into tables under ``out_dir``; returns the payments.

    Every other job then takes ``out_dir`` as its data folder. Columns are found by header name. Text may hold
    line breaks inside quotes, unless ``multi_line`` is turned off, which saves a pass over the files. Payment dates and yes/no flags stay text, as the jobs expect them.
    """
    for name, typed in (("payments", loaded_payments), ("physicians", typed_physicians), ("companies", typed_companies)):
        write_table(typed(read_raw_csv(spark, f"{csv_dir}/{name}.csv", multi_line)), table_path(out_dir, name))
    return spark.read.parquet(table_path(out_dir, "payments"))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row typed and cleaned; repeated rows stay repeated."""
    return clean_rows(load_payments(spark, data_dir))


def shape_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per physician holding a licence slot."""
    return shape_rows(load_physicians(spark, data_dir))


def family_code(c: str) -> F.Column:
    """Device family 1, drug family 2, anything else or missing 0."""
    return (F.when(F.col(c).isin(*DEVICE_FAMILY), 1).when(F.col(c).isin(*DRUG_FAMILY), 2)
            .otherwise(0).cast("int"))


def product_family_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment row's three product slots coded by family."""
    payments = load_payments(spark, data_dir)
    return payments.select("record_id", "physician_id",
                           *[family_code(s).alias(f"product_family_{i}") for i, s in enumerate(PRODUCT_SLOTS, 1)])


# Versions tied on time and amount are told apart by the remaining columns, greatest first.
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in PAYMENT_COLUMNS
                       if c not in ("record_id", "published_at", "total_amount_of_payment_usdollars"))

INGEST_PAYMENTS_SQL = f"""
WITH t AS ({typed_payments_select()}),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY published_at DESC,
  total_amount_of_payment_usdollars DESC NULLS LAST, {_TIE_BREAK}) AS rn FROM (SELECT DISTINCT * FROM t) d)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1"""

INGEST_PHYSICIANS_SQL = typed_physicians_select()

INGEST_COMPANIES_SQL = ("SELECT company_id, " + ", ".join(f"{text(c)} AS {c}" for c in
                        ["name", "state", "country", "company_type"]) + " FROM companies")

CLEAN_PAYMENTS_SQL = clean_payments_select()

_slots = [f"license_state_{i}" for i in range(1, 6)]
_lic = ", ".join(
    "CAST(" + " + ".join(f"(CASE WHEN {s} = '{code}' THEN 1 ELSE 0 END)" for s in _slots) + f" AS BIGINT) AS {name}"
    for code, name in zip(STATES, LICENSE_COLUMNS))
_states = ", ".join(f"'{c}'" for c in STATES)
_total = " + ".join(f"(CASE WHEN {s} IN ({_states}) THEN 1 ELSE 0 END)" for s in _slots)

SHAPE_PHYSICIANS_SQL = f"""
WITH ph AS ({typed_physicians_select()})
SELECT id, "set", replace(city, ' ', '_') AS city, state,
  CASE WHEN len(string_split(primary_specialty, '|')) >= 1 THEN string_split(primary_specialty, '|')[1] END
    AS primary_specialty_1,
  CASE WHEN len(string_split(primary_specialty, '|')) >= 2 THEN string_split(primary_specialty, '|')[2] END
    AS primary_specialty_2,
  CASE WHEN len(string_split(primary_specialty, '|')) >= 3 THEN string_split(primary_specialty, '|')[3] END
    AS primary_specialty_3,
  {_lic}, CAST({_total} AS BIGINT) AS amount_licenses
FROM ph WHERE coalesce({", ".join(_slots)}) IS NOT NULL"""

_fam = ", ".join(
    f"CAST(CASE WHEN {text(f'product_type_{i}')} IN ('Device', 'Device or Medical Supply', 'Medical Supply') THEN 1 "
    f"WHEN {text(f'product_type_{i}')} IN ('Drug', 'Drug or Biological', 'Biological') THEN 2 ELSE 0 END AS INTEGER)"
    f" AS product_family_{i}" for i in range(1, 4))
PRODUCT_FAMILY_CODES_SQL = f"SELECT record_id, physician_id, {_fam} FROM payments"
