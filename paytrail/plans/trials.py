"""Scoring the tuning search from its stored held-out predictions.

The trial table lists each candidate the search tried; the fold prediction table holds
every candidate's held-out predictions. Truth comes from the payments, so these jobs check
the search without refitting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paytrail.functions.levels import SPECIALTY_LEVELS
from paytrail.functions.text import split_part_or_null
from paytrail.operators.folds import stratified_folds as assign_folds
from paytrail.operators.metrics import accuracy, balanced_accuracy, cohen_kappa, confusion_counts, printed_metrics
from paytrail.operators.quantiles import cumulative_counts
from paytrail.operators.rollup import LABEL, PHYSICIAN, is_ownership
from paytrail.plans.payment_features import cleaned_payments
from paytrail.plans.sql_text import clean_payments_select, typed_physicians_select
from paytrail.sources.tables import load_physicians, read_table
from paytrail.storage import stored

PARAMS = ["mtry", "min_n", "tree_depth", "learn_rate", "loss_reduction", "sample_size"]


def owners(payments: DataFrame) -> DataFrame:
    """Distinct physician ids with an ownership row."""
    return payments.where(is_ownership() & F.col(PHYSICIAN).isNotNull()).select(PHYSICIAN).distinct()


def with_truth(df: DataFrame, payments: DataFrame, key: str = PHYSICIAN, out: str = "truth") -> DataFrame:
    """Add the boolean truth: the row's physician has an ownership payment."""
    pos = owners(payments).select(F.col(PHYSICIAN).alias(key), F.lit(True).alias("_pos"))
    return df.join(pos, key, "left").withColumn(out, F.coalesce("_pos", F.lit(False))).drop("_pos")


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = read_table(spark, data_dir, "fold_predictions")
    preds = preds.withColumn("predicted", F.col("pred_class") == "TRUE")
    return with_truth(preds, cleaned_payments(spark, data_dir))


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = confusion_counts(scored_predictions(spark, data_dir), "truth", "predicted", ["trial_id", "fold"])
    return counts.select("trial_id", "fold", "n_rows", balanced_accuracy().alias("balanced_accuracy"))


def fold_balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced accuracy of each trial on each held-out fold."""
    return fold_scores(spark, data_dir)


def trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial: mean of its non-null fold scores, their number and standard error, and parameters."""
    per_trial = fold_scores(spark, data_dir).groupBy("trial_id").agg(
        F.avg("balanced_accuracy").alias("mean"), F.count("balanced_accuracy").alias("n"),
        F.when(F.count("balanced_accuracy") >= 2,
               F.stddev_samp("balanced_accuracy") / F.sqrt(F.count("balanced_accuracy"))).alias("std_err"))
    trials = read_table(spark, data_dir, "tuning_trials")
    return trials.join(per_trial, "trial_id", "left").fillna(0, subset=["n"])


def ranked_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    # one row per trial of the search history, a table of tens of rows
    order = Window.orderBy(F.col("mean").desc_nulls_last(), F.col("trial_id").asc())
    return trial_summary(spark, data_dir).withColumn("rank", F.row_number().over(order).cast("int"))


def top_trials(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best trials by mean fold balanced accuracy, with parameters, fold count and standard error."""
    return ranked_trials(spark, data_dir).where(F.col("rank") <= n).select(
        "rank", "trial_id", *PARAMS, "mean", "n", "std_err")


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best trial (lowest id on ties) with its parameters and mean."""
    return ranked_trials(spark, data_dir).where(F.col("rank") == 1).select("trial_id", *PARAMS, "mean")


def trial_agreement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, kappa and balanced accuracy of each trial's predictions pooled over its folds."""
    counts = confusion_counts(scored_predictions(spark, data_dir), "truth", "predicted", ["trial_id"])
    return counts.select("trial_id", "n_rows", accuracy().alias("accuracy"), cohen_kappa().alias("kap"),
                         balanced_accuracy().alias("balanced_accuracy"))


def best_trial_report(spark: SparkSession, data_dir: str, trial_id: int | None = None) -> DataFrame:
    """How well a trial predicts held-out physicians: over all, by state and by specialty, as text with two decimals.

    The trial is the best one by mean fold balanced accuracy unless given. Physicians who are not listed, or lack the
    value, form a level of their own, which is null.
    """
    if trial_id is None:
        trial_id = best_trial(spark, data_dir).first().trial_id
    physicians = load_physicians(spark, data_dir).select(
        F.col("id").alias(PHYSICIAN), "state",
        *[split_part_or_null("primary_specialty", "|", i + 1).alias(name) for i, name in enumerate(SPECIALTY_LEVELS)])
    scored = scored_predictions(spark, data_dir).where(F.col("trial_id") == trial_id).join(physicians, PHYSICIAN, "left")
    levels = F.array(F.struct(F.lit("all").alias("attribute"), F.lit(None).cast("string").alias("level")),
                     *[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("level")) for c in ["state", *SPECIALTY_LEVELS]])
    rows = scored.select("truth", "predicted", F.inline(levels))
    return confusion_counts(rows, "truth", "predicted", ["attribute", "level"]).select(
        "attribute", "level", F.col("n_rows").alias("n_physicians"), F.expr("tp + fn").alias("n_owners"), *printed_metrics())


def best_probability_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trial, the probability cut with the best balanced accuracy over all folds; the greatest one on ties.

    The best cut is always the probability of some owner: raising a cut past rows without owners only removes
    false alarms. So the ranks of owners among owners and among all rows are enough. Both values are missing
    where a trial has only owners or none.
    """
    rows = stored(scored_predictions(spark, data_dir).select("trial_id", F.col("pred_prob_true").alias("cut"), "truth"), "scored")
    below = cumulative_counts(rows, "cut", ["trial_id"]).select("trial_id", "cut", F.col("cum_prev").alias("rows_below"), "n")
    owned = cumulative_counts(rows.where("truth"), "cut", ["trial_id"]).select(
        "trial_id", "cut", F.col("cum_prev").alias("missed"), F.col("n").alias("positives"))
    cuts = below.join(owned, ["trial_id", "cut"]).where("positives < n").selectExpr(
        "trial_id", "cut", "positives", "n - positives AS negatives", "positives - missed AS tp", "rows_below - missed AS tn")
    exact = F.expr("cast(tp AS decimal(19,0)) * negatives + cast(tn AS decimal(19,0)) * positives")
    best = cuts.groupBy("trial_id").agg(F.max(F.struct(
        exact.alias("exact"), "cut", F.expr("(tp / positives + tn / negatives) / 2").alias("balanced_accuracy"))).alias("best"))
    return rows.select("trial_id").distinct().join(best, "trial_id", "left").select("trial_id", "best.cut", "best.balanced_accuracy")


def search_progress(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """The search trial by trial: mean, best so far, whether it improved, rounds without gain, stop flag."""
    trials = trial_summary(spark, data_dir).select("trial_id", "origin", "mean")
    # the search history is tens of rows, so one ordered window is the natural tool
    upto = Window.orderBy("trial_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("trial_id").rowsBetween(Window.unboundedPreceding, -1)
    prev_best = F.max("mean").over(before)
    improved = F.col("mean").isNotNull() & (prev_best.isNull() | (F.col("mean") > prev_best))
    searched = F.count_if(F.col("origin") == "search").over(upto)
    step = trials.select("trial_id", "origin", "mean", F.max("mean").over(upto).alias("best_so_far"),
                         improved.alias("improved"), searched.alias("_searched"))
    at_gain = F.coalesce(F.max(F.when(F.col("improved"), F.col("_searched"))).over(upto), F.lit(0))
    rounds = F.when(F.col("improved") | (F.col("origin") == "initial"), F.lit(0)).otherwise(
        F.col("_searched") - at_gain).cast("int")
    out = step.withColumn("rounds_without_gain", rounds)
    return out.select("trial_id", "origin", "mean", "best_so_far", "improved", "rounds_without_gain",
                      (F.col("rounds_without_gain") >= patience).alias("stop_reached"))


def training_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training physicians that get a feature row, with their truth."""
    from paytrail.operators.entities import feature_physicians
    payments = cleaned_payments(spark, data_dir)
    physicians = feature_physicians(load_physicians(spark, data_dir), payments)
    train = physicians.where(F.col("set") == "train").select(F.col("id"))
    return with_truth(train, payments, key="id", out=LABEL)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of the training feature-table physicians, stratified by label, from seed 2021."""
    return assign_folds(training_physicians(spark, data_dir), "id", LABEL).select("id", LABEL, "fold")


_P = f"p AS ({clean_payments_select()})"
_SCORED = f"""{_P}, pos AS (SELECT DISTINCT physician_id FROM p WHERE ownership_indicator AND physician_id IS NOT NULL),
s AS (SELECT f.*, pred_class = 'TRUE' AS predicted, f.physician_id IN (SELECT physician_id FROM pos) AS truth
  FROM fold_predictions f)"""
_CONF = """count(*) AS n_rows,
  count(*) FILTER (WHERE truth AND predicted) AS tp, count(*) FILTER (WHERE truth AND NOT predicted) AS fn,
  count(*) FILTER (WHERE NOT truth AND predicted) AS fp, count(*) FILTER (WHERE NOT truth AND NOT predicted) AS tn"""
_BA = ("((CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END) + (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END)) / 2")

FOLD_BALANCED_ACCURACY_SQL = f"""
WITH {_SCORED}, c AS (SELECT trial_id, fold, {_CONF} FROM s GROUP BY trial_id, fold)
SELECT trial_id, fold, n_rows, {_BA} AS balanced_accuracy FROM c"""

_SUMMARY = f"""{_SCORED}, c AS (SELECT trial_id, fold, {_CONF} FROM s GROUP BY trial_id, fold),
fb AS (SELECT trial_id, {_BA} AS ba FROM c),
pt AS (SELECT trial_id, avg(ba) AS mean, count(ba) AS n,
  CASE WHEN count(ba) >= 2 THEN stddev_samp(ba) / sqrt(count(ba)) END AS std_err FROM fb GROUP BY trial_id),
t AS (SELECT tt.*, pt.mean, pt.n, pt.std_err FROM tuning_trials tt LEFT JOIN pt USING (trial_id)),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, trial_id) AS INTEGER) AS rank FROM t)"""

TOP_TRIALS_SQL = f"""
WITH {_SUMMARY}
SELECT rank, trial_id, mtry, min_n, tree_depth, learn_rate, loss_reduction, sample_size, mean, n, std_err
FROM r WHERE rank <= 10"""

BEST_TRIAL_SQL = f"""
WITH {_SUMMARY}
SELECT trial_id, mtry, min_n, tree_depth, learn_rate, loss_reduction, sample_size, mean FROM r WHERE rank = 1"""

TRIAL_AGREEMENT_METRICS_SQL = f"""
WITH {_SCORED}, c AS (SELECT trial_id, {_CONF} FROM s GROUP BY trial_id),
m AS (SELECT *, (tp + tn) / n_rows AS po,
  ((tp + fn) / n_rows) * ((tp + fp) / n_rows) + ((tn + fp) / n_rows) * ((tn + fn) / n_rows) AS pe FROM c)
SELECT trial_id, n_rows, po AS accuracy, CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kap,
  {_BA} AS balanced_accuracy FROM m"""

def _printed(top: str, bottom: str) -> str:
    """DuckDB text of a quotient with two decimals, exact halves to the even digit."""
    h = (f"((100 * abs({top})) // ({bottom}) + CASE WHEN 2 * ((100 * abs({top})) % ({bottom})) > {bottom} "
         f"OR (2 * ((100 * abs({top})) % ({bottom})) = {bottom} AND ((100 * abs({top})) // ({bottom})) % 2 = 1) THEN 1 ELSE 0 END)")
    return f"CASE WHEN {bottom} <> 0 THEN (CASE WHEN {top} < 0 AND {h} > 0 THEN '-' ELSE '' END) || printf('%d.%02d', {h} // 100, {h} % 100) END"


_CHANCE = "((tp + fn) * (tp + fp) + (tn + fp) * (tn + fn))"
BEST_TRIAL_REPORT_SQL = f"""
WITH {_SUMMARY}, ph AS ({typed_physicians_select()}),
h AS (SELECT s.truth, s.predicted, ph.state, string_split(primary_specialty, '|') AS parts
  FROM s LEFT JOIN ph ON s.physician_id = ph.id WHERE trial_id = (SELECT trial_id FROM r WHERE rank = 1)),
l AS (SELECT 'all' AS attribute, CAST(NULL AS VARCHAR) AS level, truth, predicted FROM h
  UNION ALL SELECT 'state', state, truth, predicted FROM h
  UNION ALL SELECT 'primary_specialty_' || i, parts[i], truth, predicted FROM h, (VALUES (1), (2), (3)) v(i)),
g AS (SELECT attribute, level, {_CONF} FROM l GROUP BY attribute, level)
SELECT attribute, level, n_rows AS n_physicians, tp + fn AS n_owners, {_printed('(tp + tn)', 'n_rows')} AS accuracy,
  {_printed(f'(n_rows * (tp + tn) - {_CHANCE})', f'(n_rows * n_rows - {_CHANCE})')} AS kap,
  {_printed('(tp * (tn + fp) + tn * (tp + fn))', '(2 * (tp + fn) * (tn + fp))')} AS balanced_accuracy FROM g"""

BEST_PROBABILITY_CUT_SQL = f"""
WITH {_SCORED}, c AS (SELECT trial_id, pred_prob_true AS cut, count(*) FILTER (WHERE truth) AS pos,
  count(*) FILTER (WHERE NOT truth) AS neg FROM s GROUP BY ALL),
w AS (SELECT trial_id, cut, sum(pos) OVER (PARTITION BY trial_id ORDER BY cut DESC) AS tp,
  sum(neg) OVER (PARTITION BY trial_id ORDER BY cut DESC) AS fp,
  sum(pos) OVER (PARTITION BY trial_id) AS p, sum(neg) OVER (PARTITION BY trial_id) AS n FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY tp * n + (n - fp) * p DESC, cut DESC) AS rk FROM w)
SELECT trial_id, CASE WHEN p > 0 AND n > 0 THEN cut END AS cut,
  CASE WHEN p > 0 AND n > 0 THEN (tp / p + (n - fp) / n) / 2 END AS balanced_accuracy FROM r WHERE rk = 1"""

SEARCH_PROGRESS_SQL = f"""
WITH {_SUMMARY},
a AS (SELECT trial_id, origin, mean,
  max(mean) OVER (ORDER BY trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
  max(mean) OVER (ORDER BY trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best,
  count(*) FILTER (WHERE origin = 'search') OVER (ORDER BY trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS searched FROM t),
b AS (SELECT *, mean IS NOT NULL AND (prev_best IS NULL OR mean > prev_best) AS improved FROM a),
g AS (SELECT *, coalesce(max(CASE WHEN improved THEN searched END) OVER (ORDER BY trial_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS at_gain FROM b),
d AS (SELECT *, CAST(CASE WHEN improved OR origin = 'initial' THEN 0 ELSE searched - at_gain END AS INTEGER)
  AS rounds_without_gain FROM g)
SELECT trial_id, origin, mean, best_so_far, improved, rounds_without_gain, rounds_without_gain >= 10 AS stop_reached
FROM d"""

STRATIFIED_FOLDS_SQL = f"""
WITH {_P}, ph AS ({typed_physicians_select()}),
fp AS (SELECT id FROM ph WHERE "set" = 'train'
  AND coalesce(license_state_1, license_state_2, license_state_3, license_state_4, license_state_5) IS NOT NULL
  AND id IN (SELECT physician_id FROM p WHERE physician_id IS NOT NULL)),
lab AS (SELECT id, id IN (SELECT physician_id FROM p WHERE ownership_indicator AND physician_id IS NOT NULL)
  AS {LABEL} FROM fp)
SELECT id, {LABEL}, CAST(((row_number() OVER (PARTITION BY {LABEL} ORDER BY md5('2021:' || CAST(id AS VARCHAR)), id)
  - 1) % 5) + 1 AS INTEGER) AS fold FROM lab"""
