"""Table-wide statistics behind the features: flagged sets, day zero and amount deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators import rollup
from paytrail.operators.quantiles import approx_quantiles
from paytrail.plans.payment_features import cleaned_payments
from paytrail.plans.sql_text import clean_payments_select

AMOUNT = rollup.AMOUNT
DECILES = [j / 10 for j in range(1, 11)]
QUARTILES = [0.25, 0.5, 0.75]


def flagged_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with an ownership payment and how many; drives the exposure features."""
    return rollup.flagged_companies(cleaned_payments(spark, data_dir))


def flagged_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct notes of ownership payments and how many carry each."""
    return rollup.flagged_contexts(cleaned_payments(spark, data_dir))


def payment_day_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest parsed payment date, with counts of dated and undated rows."""
    return rollup.payment_day_zero(cleaned_payments(spark, data_dir))


def amount_decile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact decile cut points of the amount, duplicates merged, numbered from 1."""
    return rollup.amount_decile_cuts(cleaned_payments(spark, data_dir))


def payment_amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment's exact decile bin of amount."""
    binned = rollup.with_amount_decile(cleaned_payments(spark, data_dir))
    return binned.select("record_id", "physician_id", AMOUNT, "decile")


def approx_amount_decile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten approximate decile cuts in one bounded-memory pass (rank error about n / 10,000)."""
    q = approx_quantiles(cleaned_payments(spark, data_dir), AMOUNT, DECILES)
    return q.select(F.posexplode("q").alias("pos", "cut")).select(
        (F.col("pos") + 1).cast("int").alias("cut_index"), F.col("cut").cast("double").alias("cut"))


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the numeric payment measures, with exact value counts."""
    payments = cleaned_payments(spark, data_dir)
    cols = ["number_of_payments", AMOUNT]
    long = payments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("x")
    ).select("x.*")
    return long.groupBy("column_name").agg(
        F.count("v").alias("n_values"),
        F.percentile_approx("v", QUARTILES, 10000).alias("q")).select(
        "column_name", "n_values", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
        F.get("q", 2).alias("q3"))


_P = f"p AS ({clean_payments_select()})"

FLAGGED_COMPANIES_SQL = f"""
WITH {_P}
SELECT company_id, count(*) AS n_ownership_rows FROM p WHERE ownership_indicator GROUP BY company_id"""

FLAGGED_CONTEXTS_SQL = f"""
WITH {_P}
SELECT contextual_information, count(*) AS n_ownership_rows FROM p
WHERE ownership_indicator AND contextual_information IS NOT NULL GROUP BY contextual_information"""

PAYMENT_DAY_ZERO_SQL = f"""
WITH {_P}
SELECT min(date) AS day_zero, count(date) AS n_dated, CAST(count(*) - count(date) AS BIGINT) AS n_undated FROM p"""

_CUTS = f"""{_P},
vc AS (SELECT total_amount_of_payment_usdollars AS v, count(*) AS c FROM p
  WHERE total_amount_of_payment_usdollars IS NOT NULL GROUP BY 1),
cum AS (SELECT v, c, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM vc),
cuts AS (SELECT v AS cut FROM cum WHERE (10 * cum) // n >= (10 * (cum - c)) // n + 1)"""

AMOUNT_DECILE_CUTS_SQL = f"""
WITH {_CUTS}
SELECT CAST(row_number() OVER (ORDER BY cut) AS INTEGER) AS cut_index, cut FROM cuts"""

PAYMENT_AMOUNT_DECILES_SQL = f"""
WITH {_CUTS}
SELECT record_id, physician_id, total_amount_of_payment_usdollars,
  CAST(CASE WHEN total_amount_of_payment_usdollars IS NOT NULL THEN
    1 + (SELECT count(*) FROM cuts WHERE cut < total_amount_of_payment_usdollars) END AS INTEGER) AS decile
FROM p"""
