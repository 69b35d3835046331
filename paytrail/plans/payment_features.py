"""Per-physician payment features, each a job of (spark, data_dir).

Each job reads the raw ``payments`` and ``physicians`` tables under ``data_dir``, types and
cleans the payments, and returns one row per physician of the physician table that has at
least one payment row (orphan and null physician ids keep feeding the global statistics but
get no row). The SQL constants state the same results in DuckDB, over views named after the
raw tables, and serve as the tests' second opinion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.functions.levels import (FORM_LEVELS, NATURE_LEVELS, PRODUCT_LEVELS, RECIPIENT_LEVELS,
                                       RELATED_LEVELS)
from paytrail.operators.clean import clean_payments
from paytrail.operators.entities import shape_physicians
from paytrail.operators.rollup import (AMOUNT, FEATURES, LABEL, MONEY, PHYSICIAN, PaymentStatistics, known_physicians,
                                       physician_rollup, with_amount_decile)
from paytrail.operators.rollup import ownership_label as label_physicians
from paytrail.plans.sql_text import clean_payments_select, typed_physicians_select
from paytrail.sources.tables import load_payments, load_physicians


def cleaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_payments(load_payments(spark, data_dir))


def rollup_job(spark: SparkSession, data_dir: str, features: list[str], label: bool = False,
               leak_safe: bool = False) -> DataFrame:
    """Roll the cleaned payments up to the requested features for known physicians."""
    payments = cleaned_payments(spark, data_dir)
    physicians = load_physicians(spark, data_dir)
    rolled = physician_rollup(payments, features, label=label, leak_safe=leak_safe, physicians=physicians)
    return known_physicians(rolled, physicians)


def flagged_company_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments each physician got, of any kind, from companies with any ownership payment."""
    return rollup_job(spark, data_dir, ["company"])


def flagged_company_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flagged companies that paid each physician (a null company counts once)."""
    return rollup_job(spark, data_dir, ["company_interest_unique"])


def mean_payment_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per payment row, not weighted by the number of payments."""
    return rollup_job(spark, data_dir, ["avg_payment"])


def typical_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The physician's mean global decile bin of amount, rounded half to even."""
    return rollup_job(spark, data_dir, ["group"])


def elapsed_days_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of days from the table's earliest payment date to each of the physician's dates."""
    return rollup_job(spark, data_dir, ["date"])


def payment_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the reported number-of-payments field (not a row count)."""
    return rollup_job(spark, data_dir, ["number_of_payments"])


def payment_form_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per collapsed payment form; the three counts sum to the physician's rows."""
    return rollup_job(spark, data_dir, list(FORM_LEVELS))


def payment_nature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per each of the 14 named natures of payment."""
    return rollup_job(spark, data_dir, list(NATURE_LEVELS))


def recipient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per kind of third-party recipient."""
    return rollup_job(spark, data_dir, list(RECIPIENT_LEVELS))


def charity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows marked as charity."""
    return rollup_job(spark, data_dir, ["charity"])


def flagged_context_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose note exactly equals the note of some ownership payment."""
    return rollup_job(spark, data_dir, ["contextual_information"])


def related_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per related-product level, 'None' read as 'No'."""
    return rollup_job(spark, data_dir, list(RELATED_LEVELS))


def product_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each product type over the three product slots."""
    return rollup_job(spark, data_dir, list(PRODUCT_LEVELS))


def missing_aware_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount, typical decile, elapsed days and payment count, each missing if any value behind it is.

    An incomplete total then never passes for a complete one. Day zero is missing if any payment lacks a valid
    date, and with it every sum of days.
    """
    payments = cleaned_payments(spark, data_dir)
    day_zero = payments.agg(F.when(F.count("date") == F.count("*"), F.min("date"))).scalar()
    rows = with_amount_decile(payments).withColumn("days", F.datediff("date", day_zero))

    def complete(column: str, value: F.Column) -> F.Column:
        return F.when(F.count(column) == F.count("*"), value)

    rolled = rows.groupBy(PHYSICIAN).agg(
        complete(AMOUNT, F.sum(F.col(AMOUNT).cast(MONEY)).cast("double") / F.count("*")).alias("avg_payment"),
        complete("decile", F.bround(F.avg("decile"), 0).cast("int")).alias("group"),
        complete("days", F.sum("days")).alias("date"),
        complete("number_of_payments", F.sum("number_of_payments")).alias("number_of_payments"))
    return known_physicians(rolled, load_physicians(spark, data_dir))


def physician_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core slice: mean amount, total payments, rows per form, flagged-company rows, label."""
    return rollup_job(spark, data_dir, ["avg_payment", "number_of_payments", *FORM_LEVELS, "company"], label=True)


def leak_safe_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged-company exposure that ignores the physician's own ownership rows and own flags."""
    return rollup_job(spark, data_dir, ["company", "company_interest_unique"], leak_safe=True)


def leak_safe_context_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged-note count that ignores the physician's own ownership rows and own flags."""
    return rollup_job(spark, data_dir, ["contextual_information"], leak_safe=True)


def ownership_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physician with the training target: some payment of theirs is an ownership payment."""
    return label_physicians(load_physicians(spark, data_dir), cleaned_payments(spark, data_dir))


def feature_table(physicians: DataFrame, payments: DataFrame, leak_safe: bool = False,
                  learned: PaymentStatistics | None = None) -> DataFrame:
    """The wide feature table: shaped physician columns, the 39 payment features and the label.

    One row per physician with a licence slot and a payment (inner joins, as in the original
    workflow). Both inputs are joined on the physician key after the payments are rolled up,
    so the only shuffle of the payments is the roll-up itself.
    """
    rolled = physician_rollup(payments, FEATURES, label=True, leak_safe=leak_safe, physicians=physicians, learned=learned)
    shaped = shape_physicians(physicians).withColumnRenamed("id", "physician_id")
    return shaped.join(rolled, "physician_id", "inner")


def physician_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 98-column feature table (key, set, city, state, specialties, licences, features, label)."""
    return feature_table(load_physicians(spark, data_dir), cleaned_payments(spark, data_dir))


def leak_safe_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with roll-ups that skip ownership rows and flags that skip the physician's own."""
    return feature_table(load_physicians(spark, data_dir), cleaned_payments(spark, data_dir), leak_safe=True)


# ---------------------------------------------------------------------------------------------
# The same results in DuckDB SQL.

_P = f"p AS ({clean_payments_select()})"
_KNOWN = "physician_id IN (SELECT id FROM physicians)"


def _counts_sql(levels: dict[str, str], column: str) -> str:
    cols = ", ".join(f"CAST(count(*) FILTER (WHERE {column} = '{lvl}') AS BIGINT) AS {name}"
                     for name, lvl in levels.items())
    return f"WITH {_P} SELECT physician_id, {cols} FROM p WHERE {_KNOWN} GROUP BY physician_id"


FLAGGED_COMPANY_PAYMENTS_SQL = f"""
WITH {_P}, f AS (SELECT DISTINCT company_id FROM p WHERE ownership_indicator)
SELECT physician_id, CAST(count(f.company_id) + count(*) FILTER (WHERE p.company_id IS NULL AND
  EXISTS (SELECT 1 FROM f WHERE f.company_id IS NULL)) AS BIGINT) AS company
FROM p LEFT JOIN f ON p.company_id = f.company_id
WHERE {_KNOWN} GROUP BY physician_id"""

FLAGGED_COMPANY_DISTINCT_SQL = f"""
WITH {_P}, f AS (SELECT DISTINCT company_id FROM p WHERE ownership_indicator)
SELECT physician_id, CAST(count(DISTINCT f.company_id) + max(CASE WHEN p.company_id IS NULL AND
  EXISTS (SELECT 1 FROM f WHERE f.company_id IS NULL) THEN 1 ELSE 0 END) AS BIGINT) AS company_interest_unique
FROM p LEFT JOIN f ON p.company_id = f.company_id
WHERE {_KNOWN} GROUP BY physician_id"""

MEAN_PAYMENT_AMOUNT_SQL = f"""
WITH {_P}
SELECT physician_id, CAST(sum(CAST(total_amount_of_payment_usdollars AS DECIMAL(38,6))) AS DOUBLE)
  / count(total_amount_of_payment_usdollars) AS avg_payment
FROM p WHERE {_KNOWN} GROUP BY physician_id"""

_CUTS = """vc AS (SELECT total_amount_of_payment_usdollars AS v, count(*) AS c FROM p
  WHERE total_amount_of_payment_usdollars IS NOT NULL GROUP BY 1),
cum AS (SELECT v, c, sum(c) OVER (ORDER BY v) AS cum, sum(c) OVER () AS n FROM vc),
cuts AS (SELECT v AS cut FROM cum WHERE (10 * cum) // n >= (10 * (cum - c)) // n + 1)"""

TYPICAL_AMOUNT_DECILE_SQL = f"""
WITH {_P}, {_CUTS},
b AS (SELECT physician_id, CASE WHEN total_amount_of_payment_usdollars IS NOT NULL THEN
  1 + (SELECT count(*) FROM cuts WHERE cut < total_amount_of_payment_usdollars) END AS bin FROM p)
SELECT physician_id, CAST(round_even(avg(bin), 0) AS INTEGER) AS "group"
FROM b WHERE {_KNOWN} GROUP BY physician_id"""

ELAPSED_DAYS_SUM_SQL = f"""
WITH {_P}, z AS (SELECT min(date) AS d0 FROM p)
SELECT physician_id, CAST(sum(date_diff('day', (SELECT d0 FROM z), date)) AS BIGINT) AS date
FROM p WHERE {_KNOWN} GROUP BY physician_id"""

PAYMENT_COUNT_TOTAL_SQL = f"""
WITH {_P}
SELECT physician_id, CAST(sum(number_of_payments) AS BIGINT) AS number_of_payments
FROM p WHERE {_KNOWN} GROUP BY physician_id"""

PAYMENT_FORM_COUNTS_SQL = _counts_sql(FORM_LEVELS, "form_of_payment_or_transfer_of_value")
PAYMENT_NATURE_COUNTS_SQL = _counts_sql(NATURE_LEVELS, "nature_of_payment_or_transfer_of_value")
RECIPIENT_COUNTS_SQL = _counts_sql(RECIPIENT_LEVELS, "third_party_recipient")
RELATED_PRODUCT_COUNTS_SQL = _counts_sql(RELATED_LEVELS, "related_product_indicator")

CHARITY_COUNT_SQL = f"""
WITH {_P}
SELECT physician_id, CAST(count(*) FILTER (WHERE charity) AS BIGINT) AS charity
FROM p WHERE {_KNOWN} GROUP BY physician_id"""

FLAGGED_CONTEXT_COUNT_SQL = f"""
WITH {_P}, f AS (SELECT DISTINCT contextual_information AS note FROM p
  WHERE ownership_indicator AND contextual_information IS NOT NULL)
SELECT physician_id, CAST(count(f.note) AS BIGINT) AS contextual_information
FROM p LEFT JOIN f ON p.contextual_information = f.note
WHERE {_KNOWN} GROUP BY physician_id"""

PRODUCT_TYPE_COUNTS_SQL = "WITH " + _P + " SELECT physician_id, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE product_type_1 = '{lvl}') + count(*) FILTER (WHERE product_type_2 = '{lvl}')"
    f" + count(*) FILTER (WHERE product_type_3 = '{lvl}') AS BIGINT) AS {name}"
    for name, lvl in PRODUCT_LEVELS.items()) + f" FROM p WHERE {_KNOWN} GROUP BY physician_id"

PHYSICIAN_PAYMENT_ROLLUP_SQL = f"""
WITH {_P}, f AS (SELECT DISTINCT company_id FROM p WHERE ownership_indicator),
fnull AS (SELECT count(*) > 0 AS has_null FROM f WHERE company_id IS NULL)
SELECT physician_id,
  CAST(sum(CAST(total_amount_of_payment_usdollars AS DECIMAL(38,6))) AS DOUBLE)
    / count(total_amount_of_payment_usdollars) AS avg_payment,
  CAST(sum(number_of_payments) AS BIGINT) AS number_of_payments,
  CAST(count(*) FILTER (WHERE form_of_payment_or_transfer_of_value = 'In-kind items and services') AS BIGINT)
    AS in_kind_items_and_services,
  CAST(count(*) FILTER (WHERE form_of_payment_or_transfer_of_value = 'Cash or cash equivalent') AS BIGINT)
    AS cash_or_cash_equivalent,
  CAST(count(*) FILTER (WHERE form_of_payment_or_transfer_of_value = 'Any other ownership interest') AS BIGINT)
    AS any_other_ownership_interest,
  CAST(count(f.company_id) + count(*) FILTER (WHERE p.company_id IS NULL AND (SELECT has_null FROM fnull))
    AS BIGINT) AS company,
  bool_or(coalesce(ownership_indicator, false)) AS physician_ownership_interest
FROM p LEFT JOIN f ON p.company_id = f.company_id
WHERE {_KNOWN} GROUP BY physician_id"""

MISSING_AWARE_ROLLUP_SQL = f"""
WITH {_P}, {_CUTS}, z AS (SELECT CASE WHEN count(date) = count(*) THEN min(date) END AS d0 FROM p),
b AS (SELECT *, total_amount_of_payment_usdollars AS amount, CASE WHEN total_amount_of_payment_usdollars IS NOT NULL
  THEN 1 + (SELECT count(*) FROM cuts WHERE cut < total_amount_of_payment_usdollars) END AS bin FROM p)
SELECT physician_id,
  CASE WHEN count(amount) = count(*) THEN CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) / count(*) END AS avg_payment,
  CASE WHEN count(amount) = count(*) THEN CAST(round_even(avg(bin), 0) AS INTEGER) END AS "group",
  CAST(sum(date_diff('day', (SELECT d0 FROM z), date)) AS BIGINT) AS date,
  CASE WHEN count(number_of_payments) = count(*) THEN CAST(sum(number_of_payments) AS BIGINT) END AS number_of_payments
FROM b WHERE {_KNOWN} GROUP BY physician_id"""

_TRAIN_OWNERS = """ph AS (SELECT id FROM physicians WHERE trim("set") = 'train')"""

LEAK_SAFE_EXPOSURE_SQL = f"""
WITH {_P}, {_TRAIN_OWNERS},
fl AS (SELECT DISTINCT physician_id AS flagger, company_id FROM p
  WHERE ownership_indicator AND company_id IS NOT NULL AND physician_id IN (SELECT id FROM ph)),
m AS (SELECT p.physician_id, p.company_id, ownership_indicator,
  EXISTS (SELECT 1 FROM fl WHERE fl.company_id = p.company_id AND fl.flagger IS DISTINCT FROM p.physician_id) AS hit
  FROM p)
SELECT physician_id,
  CAST(count(*) FILTER (WHERE hit AND NOT coalesce(ownership_indicator, false)) AS BIGINT) AS company,
  CAST(count(DISTINCT company_id) FILTER (WHERE hit AND NOT coalesce(ownership_indicator, false)) AS BIGINT)
    AS company_interest_unique
FROM m WHERE {_KNOWN} GROUP BY physician_id"""

LEAK_SAFE_CONTEXT_COUNT_SQL = f"""
WITH {_P}, {_TRAIN_OWNERS},
fl AS (SELECT DISTINCT physician_id AS flagger, contextual_information AS note FROM p
  WHERE ownership_indicator AND contextual_information IS NOT NULL AND physician_id IN (SELECT id FROM ph)),
m AS (SELECT p.physician_id, ownership_indicator,
  EXISTS (SELECT 1 FROM fl WHERE fl.note = p.contextual_information AND fl.flagger IS DISTINCT FROM p.physician_id) AS hit
  FROM p)
SELECT physician_id,
  CAST(count(*) FILTER (WHERE hit AND NOT coalesce(ownership_indicator, false)) AS BIGINT) AS contextual_information
FROM m WHERE {_KNOWN} GROUP BY physician_id"""

OWNERSHIP_LABEL_SQL = f"""
WITH {_P}, ph AS ({typed_physicians_select()})
SELECT id, "set", id IN (SELECT physician_id FROM p WHERE ownership_indicator AND physician_id IS NOT NULL)
  AS {LABEL}
FROM ph"""
