"""Typed tables and table-wide statistics against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from paytrail.plans import global_stats as gs
from paytrail.plans import tables as tb
from tests.conftest import assert_same_rows

CASES = [
    (tb.ingest_payments, tb.INGEST_PAYMENTS_SQL),
    (tb.ingest_physicians, tb.INGEST_PHYSICIANS_SQL),
    (tb.ingest_companies, tb.INGEST_COMPANIES_SQL),
    (tb.clean_payments, tb.CLEAN_PAYMENTS_SQL),
    (tb.shape_physicians, tb.SHAPE_PHYSICIANS_SQL),
    (tb.product_family_codes, tb.PRODUCT_FAMILY_CODES_SQL),
    (gs.flagged_companies, gs.FLAGGED_COMPANIES_SQL),
    (gs.flagged_contexts, gs.FLAGGED_CONTEXTS_SQL),
    (gs.payment_day_zero, gs.PAYMENT_DAY_ZERO_SQL),
    (gs.amount_decile_cuts, gs.AMOUNT_DECILE_CUTS_SQL),
    (gs.payment_amount_deciles, gs.PAYMENT_AMOUNT_DECILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def _rank_ok(values, cut, target, n):
    below = sum(1 for v in values if v < cut)
    at_most = sum(1 for v in values if v <= cut)
    return below + 1 - 0.01 * n <= target <= at_most + 0.01 * n


def test_approx_decile_cuts_within_one_percent_rank(spark, sf_dir, duck):
    values = sorted(r[0] for r in duck.execute(
        "SELECT total_amount_of_payment_usdollars FROM payments WHERE total_amount_of_payment_usdollars IS NOT NULL"
    ).fetchall())
    n = len(values)
    cuts = gs.approx_amount_decile_cuts(spark, sf_dir).orderBy("cut_index").collect()
    assert [r.cut_index for r in cuts] == list(range(1, 11))
    assert all(a.cut <= b.cut for a, b in zip(cuts, cuts[1:]))
    assert cuts[-1].cut == values[-1]
    for r in cuts:
        assert r.cut in set(values)
        assert _rank_ok(values, r.cut, r.cut_index * n / 10, n)


def test_approx_quartiles_within_one_percent_rank(spark, sf_dir, duck):
    got = {r.column_name: r for r in gs.approx_profile_quartiles(spark, sf_dir).collect()}
    for col in ["number_of_payments", "total_amount_of_payment_usdollars"]:
        values = sorted(r[0] for r in duck.execute(f"SELECT {col} FROM payments WHERE {col} IS NOT NULL").fetchall())
        n = len(values)
        assert got[col].n_values == n
        for p, q in [(0.25, got[col].q1), (0.5, got[col].median), (0.75, got[col].q3)]:
            assert _rank_ok(values, q, p * n, n)


def test_decile_bins_never_decrease_with_amount(spark, sf_dir):
    binned = gs.payment_amount_deciles(spark, sf_dir).where(F.col("decile").isNotNull())
    pairs = binned.groupBy("decile").agg(F.min("total_amount_of_payment_usdollars").alias("lo"),
                                         F.max("total_amount_of_payment_usdollars").alias("hi")).orderBy("decile").collect()
    assert all(a.hi < b.lo for a, b in zip(pairs, pairs[1:]))
