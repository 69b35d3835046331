"""Checks of delivered payments: which rows cannot be rolled up, which labels disagree, and how totals change later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.functions.levels import KEPT_FORMS, NATURE_LEVELS
from paytrail.functions.text import parse_mdy_date
from paytrail.operators.membership import mark_members
from paytrail.operators.rollup import AMOUNT, FORM, MONEY, NATURE, PHYSICIAN
from paytrail.plans.sql_text import mdy_date, typed_payments_select
from paytrail.sources.csv import write_table
from paytrail.sources.tables import load_payments, load_physicians, read_table, table_path
from paytrail.storage import new_folder

REASONS = ["bad_physician", "bad_date", "no_amount", "no_count"]
OWNERSHIP_NATURE = NATURE_LEVELS["current_or_prospective_ownership"]


def quarantine_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part payments that a roll-up would lose or leave missing from the rest; returns the rejected rows.

    ``payments.parquet`` under ``out_dir`` gets the accepted rows as delivered, so that other jobs can read them,
    and ``rejected_payments.parquet`` the rejected ones with a true or false for each reason. Without ``out_dir``
    both are deleted when the session ends. Each row is judged by itself; repeated rows stay repeated.
    """
    out_dir = out_dir or new_folder(spark, "quarantine")
    payments = read_table(spark, data_dir, "payments")
    known = read_table(spark, data_dir, "physicians").select("id").distinct()
    judged = mark_members(payments, PHYSICIAN, known, "id", "_known").select(
        *payments.columns, (~F.col("_known")).alias("bad_physician"), parse_mdy_date("date").isNull().alias("bad_date"),
        F.col(AMOUNT).isNull().alias("no_amount"), F.col("number_of_payments").isNull().alias("no_count"))
    rejected = " OR ".join(REASONS)
    write_table(judged.where(f"NOT ({rejected})").drop(*REASONS), table_path(out_dir, "payments"))
    write_table(judged.where(rejected), table_path(out_dir, "rejected_payments"))
    return read_table(spark, out_dir, "rejected_payments").select("record_id", PHYSICIAN, "published_at", "date", *REASONS)


def ownership_marks_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments by the three marks of an ownership payment (flag, nature, form) and by the physician's set.

    Rows where the marks disagree are missed labels, and marked rows of test physicians give their label away.
    A mark that is missing or unreadable is null, and so is the set of an unlisted physician.
    """
    marks = [F.col("ownership_indicator").alias("by_indicator"), (F.col(NATURE) == OWNERSHIP_NATURE).alias("by_nature"),
             (~F.col(FORM).isin(KEPT_FORMS)).alias("by_form")]
    per_physician = (load_payments(spark, data_dir).groupBy(PHYSICIAN, *marks)
                     .agg(F.count("*").alias("n"), F.sum(F.col(AMOUNT).cast(MONEY)).alias("amount")))
    sets = load_physicians(spark, data_dir).select(F.col("id").alias(PHYSICIAN), "set")
    # a physician now has one row for each combination, so counting rows counts physicians
    return (per_physician.join(sets, PHYSICIAN, "left").groupBy("set", "by_indicator", "by_nature", "by_form")
            .agg(F.sum("n").alias("n_payments"), F.count(PHYSICIAN).alias("n_physicians"),
                 F.sum("amount").cast("double").alias("total_amount")))


def utc_year(instant: str) -> Column:
    return F.year(F.to_utc_timestamp(instant, F.current_timezone()))


def payment_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each program year's payments as they stood at the end of every year of publication.

    A record counts by its latest version published until then: on a tie the greatest amount, then the latest
    program year. ``n_restated`` counts records with several different versions by then.
    """
    payments = read_table(spark, data_dir, "payments")
    # the hash skips missing values, so their places are hashed as well
    version = F.xxhash64(*payments.columns, *[F.col(c).isNull() for c in payments.columns])
    reports = payments.select("record_id", "published_at", AMOUNT, F.year(parse_mdy_date("date")).alias("program_year"), version.alias("version"))
    # one shuffle by record serves the yearly versions and their order, and no task sorts a whole input split
    yearly = reports.repartition("record_id").groupBy("record_id", utc_year("published_at").alias("since")).agg(
        F.max(F.struct("published_at", AMOUNT, "program_year")).alias("latest"), (F.min("version") != F.max("version")).alias("differs"))
    # a version stands until the next year in which its record was published again
    record = Window.partitionBy("record_id").orderBy("since")
    standing = yearly.select("since", F.lead("since").over(record).alias("until"), "latest.program_year", f"latest.{AMOUNT}",
                             (F.bool_or("differs").over(record) | (F.row_number().over(record) > 1)).alias("restated"))
    spans = standing.groupBy("since", "until", "program_year").agg(
        F.count("*").alias("n"), F.count_if("restated").alias("restated"), F.sum(F.col(AMOUNT).cast(MONEY)).alias("amount"))
    years = payments.select(utc_year("published_at").alias("publication_year")).distinct()
    # both sides hold calendar years only, however many payments there are
    known = spans.join(F.broadcast(years), F.expr("publication_year >= since AND (until IS NULL OR publication_year < until)"))
    return known.groupBy("publication_year", "program_year").agg(
        F.sum("n").alias("n_records"), F.sum("restated").alias("n_restated"), F.sum("amount").cast("double").alias("total_amount"))


QUARANTINE_PAYMENTS_SQL = f"""
WITH j AS (SELECT record_id, physician_id, published_at, date,
  physician_id IS NULL OR physician_id NOT IN (SELECT id FROM physicians) AS bad_physician,
  {mdy_date('date')} IS NULL AS bad_date, {AMOUNT} IS NULL AS no_amount, number_of_payments IS NULL AS no_count FROM payments)
SELECT * FROM j WHERE bad_physician OR bad_date OR no_amount OR no_count"""

OWNERSHIP_MARKS_CHECK_SQL = f"""
WITH p AS ({typed_payments_select()})
SELECT "set", ownership_indicator AS by_indicator, {NATURE} = '{OWNERSHIP_NATURE}' AS by_nature,
  {FORM} NOT IN ('{"', '".join(KEPT_FORMS)}') AS by_form, count(*) AS n_payments, count(DISTINCT physician_id) AS n_physicians,
  CAST(sum(CAST({AMOUNT} AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM p LEFT JOIN physicians ON physician_id = id GROUP BY ALL"""

PAYMENT_RESTATEMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payments),
y AS (SELECT DISTINCT CAST(year(published_at) AS INTEGER) AS publication_year FROM payments),
k AS (SELECT publication_year, record_id, {AMOUNT} AS amount, CAST(year({mdy_date('date')}) AS INTEGER) AS program_year,
  count(*) OVER (PARTITION BY publication_year, record_id) AS versions,
  row_number() OVER (PARTITION BY publication_year, record_id ORDER BY published_at DESC, {AMOUNT} DESC NULLS LAST,
    year({mdy_date('date')}) DESC NULLS LAST) AS place
  FROM d JOIN y ON year(published_at) <= publication_year)
SELECT publication_year, program_year, count(*) AS n_records, count(*) FILTER (WHERE versions > 1) AS n_restated,
  CAST(sum(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM k WHERE place = 1 GROUP BY publication_year, program_year"""
