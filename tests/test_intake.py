"""Delivery checks, rows about future owners and the printed trial report, against SQL and small tables."""

import pytest

from paytrail.operators.clean import ingested_payments
from paytrail.plans import intake
from paytrail.sources.tables import load_payments


def test_quarantine_parts_every_row(spark, odd_dir, tmp_path):
    rejected = intake.quarantine_payments(spark, odd_dir, str(tmp_path))
    given = spark.read.parquet(f"{odd_dir}/payments.parquet")
    accepted = spark.read.parquet(str(tmp_path / "payments.parquet"))
    kept = spark.read.parquet(str(tmp_path / "rejected_payments.parquet")).select(given.columns)
    assert accepted.columns == given.columns and rejected.count() > 0
    assert accepted.unionByName(kept).exceptAll(given).count() == 0
    assert accepted.count() + kept.count() == given.count()


def test_payments_are_sorted_after_the_shuffle_by_record(spark, sf_dir):
    """Sorting before it would hold a whole input split in memory."""
    for frame in (ingested_payments(load_payments(spark, sf_dir)), intake.payment_restatements(spark, sf_dir)):
        steps = frame._jdf.queryExecution().executedPlan().toString()
        assert steps.count("Exchange hashpartitioning(record_id") == 1
        assert "Sort" not in steps[steps.index("Exchange hashpartitioning(record_id"):].split("BroadcastExchange")[0]
