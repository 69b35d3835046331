"""Exposure to flagged companies and notes, computed anew for each cross-validation fold.

A fold's held-out physicians must not help decide which companies and notes are flagged, or the fold's
score is too good. Per value it is enough to know, for each fold, the least and the greatest physician who
flagged it: a value is flagged for someone unless all flaggers outside the fold are that person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytrail.operators.rollup import COMPANY, NOTE, PHYSICIAN, is_ownership
from paytrail.plans.payment_features import cleaned_payments
from paytrail.plans.sql_text import clean_payments_select
from paytrail.plans.trials import STRATIFIED_FOLDS_SQL, stratified_folds
from paytrail.storage import stored

FOLDS = (1, 2, 3, 4, 5)


def flagged_rows(rows: DataFrame, value: str) -> DataFrame:
    """fold, physician_id, n (rows with a flagged value) and n_distinct (their distinct values).

    ``rows`` are the payments of the physicians with their own fold (own_fold). They are counted per physician
    and value first, so a company with a large share of all payments sends one row per physician.
    """
    counts = (rows.where(F.col(value).isNotNull()).groupBy(PHYSICIAN, "own_fold", value)
              .agg(F.count_if(is_ownership()).alias("owned"), F.count_if(~is_ownership()).alias("n")))
    flaggers = (counts.where("owned > 0").groupBy(value, "own_fold").agg(F.min(PHYSICIAN).alias("low"), F.max(PHYSICIAN).alias("high"))
                .groupBy(value).agg(F.collect_list(F.struct("own_fold", "low", "high")).alias("flaggers")))
    someone_else = lambda f: (f["low"] != F.col(PHYSICIAN)) | (f["high"] != F.col(PHYSICIAN))
    folds = F.filter(F.array(*map(F.lit, FOLDS)), lambda fold: F.exists(
        "flaggers", lambda f: (f["own_fold"] != fold) & someone_else(f)))
    return (counts.where("n > 0").join(flaggers, value).select(PHYSICIAN, "n", F.explode(folds).alias("fold"))
            .groupBy("fold", PHYSICIAN).agg(F.sum("n").alias("n"), F.count("*").alias("n_distinct")))


def leak_safe_fold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and training physician: payments from flagged companies, those companies, and flagged notes.

    Only ownership payments of other training physicians outside the fold flag a company or note, and only a
    physician's other payments are counted.
    """
    members = stored(stratified_folds(spark, data_dir).select(F.col("id").alias(PHYSICIAN), F.col("fold").alias("own_fold")), "folds")
    rows = cleaned_payments(spark, data_dir).select(PHYSICIAN, COMPANY, NOTE, "ownership_indicator").join(members, PHYSICIAN)
    companies = flagged_rows(rows, COMPANY).withColumnsRenamed({"n": "company", "n_distinct": "company_interest_unique"})
    notes = flagged_rows(rows, NOTE).select("fold", PHYSICIAN, F.col("n").alias("contextual_information"))
    every = members.select(F.explode(F.array(*map(F.lit, FOLDS))).alias("fold"), PHYSICIAN, "own_fold")
    return (every.join(companies, ["fold", PHYSICIAN], "left").join(notes, ["fold", PHYSICIAN], "left")
            .select("fold", PHYSICIAN, (F.col("fold") == F.col("own_fold")).alias("held_out"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("company", "company_interest_unique", "contextual_information")]))


def _flagged(value: str) -> str:
    return f"""SELECT r.fold, r.id, count(*) AS n_distinct, sum(q.n) AS n FROM r
  JOIN (SELECT physician_id, {value} AS v, count(*) AS n FROM p WHERE NOT coalesce(ownership_indicator, false)
    GROUP BY ALL) q ON q.physician_id = r.id
  WHERE EXISTS (SELECT 1 FROM own WHERE own.{value} = q.v AND own.fold <> r.fold AND own.id <> r.id) GROUP BY r.fold, r.id"""


LEAK_SAFE_FOLD_FEATURES_SQL = f"""
WITH p AS ({clean_payments_select()}), m AS ({STRATIFIED_FOLDS_SQL}),
own AS (SELECT DISTINCT m.id, m.fold, company_id, contextual_information FROM p JOIN m ON p.physician_id = m.id
  WHERE ownership_indicator),
r AS (SELECT CAST(k AS INTEGER) AS fold, m.id, m.fold = k AS held_out FROM m, range(1, 6) t(k)),
c AS ({_flagged(COMPANY)}), n AS ({_flagged(NOTE)})
SELECT r.fold, r.id AS physician_id, held_out, CAST(coalesce(c.n, 0) AS BIGINT) AS company,
  coalesce(c.n_distinct, 0) AS company_interest_unique, CAST(coalesce(n.n, 0) AS BIGINT) AS contextual_information
FROM r LEFT JOIN c ON c.fold = r.fold AND c.id = r.id LEFT JOIN n ON n.fold = r.fold AND n.id = r.id"""
