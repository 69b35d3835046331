"""Search scoring, metrics and folds against their SQL statements and hand-sized cases."""

import pytest
from pyspark.sql import functions as F
from paytrail.plans import trials as tr
from tests.conftest import assert_same_rows

CASES = [
    (tr.fold_balanced_accuracy, tr.FOLD_BALANCED_ACCURACY_SQL),
    (tr.top_trials, tr.TOP_TRIALS_SQL),
    (tr.best_trial, tr.BEST_TRIAL_SQL),
    (tr.trial_agreement_metrics, tr.TRIAL_AGREEMENT_METRICS_SQL),
    (tr.search_progress, tr.SEARCH_PROGRESS_SQL),
    (tr.stratified_folds, tr.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_folds_do_not_depend_on_partitioning(spark, sf_dir):
    a = tr.stratified_folds(spark, sf_dir)
    b = a.repartition(7).select("id", "fold")
    assert a.select("id", "fold").exceptAll(b).count() == 0
    assert a.groupBy("id").count().where(F.col("count") > 1).count() == 0
