"""Per-physician payment features against their SQL statements, on the test tables and the odd copy."""

import re

import pytest

from paytrail.operators.rollup import physician_rollup
from paytrail.plans import payment_features as pf
from paytrail.sources.tables import load_physicians
from tests.conftest import assert_same_rows

CASES = [
    (pf.flagged_company_payments, pf.FLAGGED_COMPANY_PAYMENTS_SQL),
    (pf.flagged_company_distinct, pf.FLAGGED_COMPANY_DISTINCT_SQL),
    (pf.mean_payment_amount, pf.MEAN_PAYMENT_AMOUNT_SQL),
    (pf.typical_amount_decile, pf.TYPICAL_AMOUNT_DECILE_SQL),
    (pf.elapsed_days_sum, pf.ELAPSED_DAYS_SUM_SQL),
    (pf.payment_count_total, pf.PAYMENT_COUNT_TOTAL_SQL),
    (pf.payment_form_counts, pf.PAYMENT_FORM_COUNTS_SQL),
    (pf.payment_nature_counts, pf.PAYMENT_NATURE_COUNTS_SQL),
    (pf.recipient_counts, pf.RECIPIENT_COUNTS_SQL),
    (pf.charity_count, pf.CHARITY_COUNT_SQL),
    (pf.flagged_context_count, pf.FLAGGED_CONTEXT_COUNT_SQL),
    (pf.related_product_counts, pf.RELATED_PRODUCT_COUNTS_SQL),
    (pf.product_type_counts, pf.PRODUCT_TYPE_COUNTS_SQL),
    (pf.physician_payment_rollup, pf.PHYSICIAN_PAYMENT_ROLLUP_SQL),
    (pf.leak_safe_exposure, pf.LEAK_SAFE_EXPOSURE_SQL),
    (pf.leak_safe_context_count, pf.LEAK_SAFE_CONTEXT_COUNT_SQL),
    (pf.ownership_label, pf.OWNERSHIP_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_rollup_code_is_small_enough_to_compile(spark, sf_dir, capsys):
    """The JVM only interprets generated methods of over 8,000 bytes, which doubles the time of the roll-up."""
    physicians, payments = load_physicians(spark, sf_dir), pf.cleaned_payments(spark, sf_dir)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        physician_rollup(payments, label=True, leak_safe=True, physicians=physicians).explain(mode="codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) < 8000
