"""Streaming jobs over the payments table of a data folder, run until the input is drained.

Each job starts the upserting stream with an available-now trigger, waits for it to finish, and returns
its result. Given the ``location`` of an earlier run, a job resumes there and takes in only reports it has
not seen; otherwise it starts in a new folder under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paytrail.plans.tables import INGEST_PAYMENTS_SQL
from paytrail.session import shared_folder
from paytrail.sources.tables import table_path
from paytrail.streaming import payments_stream as ps


def drain(spark: SparkSession, data_dir: str, location: str | None) -> str:
    """Take in all reports that are there, and return the stream's location."""
    location = location or f"{shared_folder(spark)}/streams/{uuid.uuid4().hex}"
    ps.start_change_log(spark, table_path(data_dir, "payments"), location).awaitTermination()
    return location


def stream_clean_payments(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The typed payments table kept current by streaming upserts: one row per record id."""
    return ps.current_records(spark, drain(spark, data_dir, location))


def stream_physician_rollup(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Per-physician totals over current record versions, maintained with retractions."""
    return ps.physician_totals(ps.read_changes(spark, drain(spark, data_dir, location)))


def stream_flagged_companies(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Companies with current ownership records, maintained with retractions."""
    return ps.flagged_company_counts(ps.read_changes(spark, drain(spark, data_dir, location)))


_CURRENT = f"cur AS ({INGEST_PAYMENTS_SQL})"

STREAM_PHYSICIAN_ROLLUP_SQL = f"""
WITH {_CURRENT}
SELECT physician_id, count(*) AS n_records, CAST(sum(number_of_payments) AS BIGINT) AS number_of_payments,
  CAST(sum(CAST(total_amount_of_payment_usdollars AS DECIMAL(38,6))) AS DOUBLE) AS total_amount,
  bool_or(coalesce(ownership_indicator, false)) AS any_ownership
FROM cur WHERE physician_id IS NOT NULL GROUP BY physician_id"""

STREAM_FLAGGED_COMPANIES_SQL = f"""
WITH {_CURRENT}
SELECT company_id, count(*) AS n_ownership_records FROM cur WHERE ownership_indicator GROUP BY company_id"""
