"""Streaming upserts: out-of-order files, a stop and a restart, against the batch SQL over the same rows."""

import os

import pyarrow.parquet as pq
import pytest

from paytrail.plans.tables import INGEST_PAYMENTS_SQL
from paytrail.streaming import jobs
from paytrail.streaming import payments_stream as ps
from tests.conftest import assert_same_rows, data_root, duck_for, rows_of


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Split the small payments table into shuffled files, stream half, stop, add the rest, resume."""
    source_dir = os.path.join(data_root(), "sf0.001")
    table = pq.read_table(os.path.join(source_dir, "payments.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    chunks = [table.take(order[k::4]) for k in range(4)]
    incoming = tmp_path_factory.mktemp("incoming") / "payments.parquet"
    incoming.mkdir()
    location = str(tmp_path_factory.mktemp("stream") / "state")
    for files in ((2, 0), (3, 1)):
        for k in files:
            pq.write_table(chunks[k], os.path.join(incoming, f"part-{k}.parquet"))
        ps.start_change_log(spark, str(incoming), location, max_files_per_trigger=1).awaitTermination()
    return location, str(incoming.parent), duck_for(source_dir)


def test_current_records_match_batch_ingest(spark, streamed):
    location, _, duck = streamed
    assert_same_rows(ps.current_records(spark, location), duck, INGEST_PAYMENTS_SQL)


def test_physician_totals_match_current_versions(spark, streamed):
    location, _, duck = streamed
    assert_same_rows(ps.physician_totals(ps.read_changes(spark, location)), duck, jobs.STREAM_PHYSICIAN_ROLLUP_SQL)


def test_flagged_companies_match_current_versions(spark, streamed):
    location, _, duck = streamed
    assert_same_rows(ps.flagged_company_counts(ps.read_changes(spark, location)), duck, jobs.STREAM_FLAGGED_COMPANIES_SQL)


def test_every_retraction_follows_an_addition(spark, streamed):
    per_record = ps.read_changes(spark, streamed[0]).groupBy("record_id").sum("change").collect()
    assert all(r["sum(change)"] == 1 for r in per_record)


def test_a_job_resumes_at_a_given_location(spark, streamed):
    """Nothing new has arrived, so the resumed job adds no batch and returns the same table."""
    location, data_dir, duck = streamed
    before = ps.part_folders(spark, location)
    assert_same_rows(jobs.stream_clean_payments(spark, data_dir, location), duck, INGEST_PAYMENTS_SQL)
    assert sorted(ps.part_folders(spark, location)) == sorted(before)


def test_a_correction_takes_back_the_old_version(spark):
    """Made-up versions of two records: a late old report changes nothing, a newer one replaces the stored one."""
    def version(record, day, amount):
        return (record, f"2020-01-{day:02} 00:00:00", float(amount))

    def reports(rows):
        typed = spark.createDataFrame(rows, "record_id long, day string, amount double").selectExpr(
            "record_id", "timestamp(day) published_at", "amount total_amount_of_payment_usdollars")
        missing = [f"cast(null as {ps.TYPES[c]}) {c}" for c in ps.VERSION if c not in typed.columns]
        return typed.selectExpr("*", *missing)

    stored = ps.merge_versions(reports([version(1, 5, 10), version(2, 5, 20)]), ps.read_parts(spark, []))
    merged = ps.merge_versions(reports([version(1, 3, 99), version(2, 9, 7)]), stored.select("record_id", "version"))
    changes = ps.changes_of(merged).select("record_id", "total_amount_of_payment_usdollars", "change")
    assert rows_of(changes.collect()) == rows_of([(2, 20.0, -1), (2, 7.0, 1)])


def test_versions_are_shuffled_once_by_part(spark):
    """The merge leaves rows where their part is written, so payments cross the network a single time."""
    plan = ps.merge_versions(spark.range(1000).selectExpr("id record_id", *[f"cast(null as {ps.TYPES[c]}) {c}" for c in ps.VERSION]), ps.read_parts(spark, []))
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert "part" in plan.columns and steps.count("Exchange") == steps.count("Exchange hashpartitioning(part") == 1


def test_stream_jobs_match_sql_on_odd_rows(spark):
    """Repeated rows and keys, nulls and corrections in the odd tables, streamed in one pass."""
    odd = os.path.join(data_root(), "odd")
    con = duck_for(odd)
    assert_same_rows(jobs.stream_clean_payments(spark, odd), con, INGEST_PAYMENTS_SQL)
    assert_same_rows(jobs.stream_physician_rollup(spark, odd), con, jobs.STREAM_PHYSICIAN_ROLLUP_SQL)
    assert_same_rows(jobs.stream_flagged_companies(spark, odd), con, jobs.STREAM_FLAGGED_COMPANIES_SQL)
