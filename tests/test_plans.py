"""Plan properties of the batch jobs that matter at scale."""

import contextlib
import io
import os

import pytest

from lookback.plans import customers, enrichment, feed_reports, topic_jobs

BATCH_JOBS = [
    enrichment.enrich_transactions, enrichment.sender_lookup, enrichment.receiver_lookup,
    enrichment.late_customer_matches, enrichment.match_outcome_summary,
    enrichment.unmatched_accounts, enrichment.deleted_customer_matches,
    enrichment.source_wait_collisions, enrichment.destination_wait_collisions,
    enrichment.grace_sensitivity,
    customers.customer_latest, customers.customer_history, customers.account_number_changes,
    customers.customer_arrival_lag, feed_reports.redelivered_transactions,
    feed_reports.capture_lag_percentiles,
    topic_jobs.cdc_decode, topic_jobs.cdc_triage, topic_jobs.triage_summary,
    topic_jobs.schema_drift_fields, topic_jobs.arrival_disorder, topic_jobs.committed_offset_lag,
    topic_jobs.source_start_position, topic_jobs.json_export,
    topic_jobs.resume_from_group_offsets,
]

# Operators that would not survive a large input: row-at-a-time Python, all-pairs
# joins, and exchanges that gather everything into one partition.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_plan_has_no_unscalable_operator(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(customers.customer_arrival_lag(spark, small_dir))
    assert "ReadSchema: struct<arrival_ms:bigint,src_acct:string,dest_acct:string>" in plan
    assert "PushedFilters: [IsNotNull(op), Not(EqualTo(op,d)), IsNotNull(acct_number)]" in plan


@pytest.mark.parametrize("job", [enrichment.match_outcome_summary, enrichment.unmatched_timeouts,
                                 enrichment.null_destination_bypass])
def test_outcome_reports_scan_each_feed_once_per_side(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert plan.count("\nLocation: ") <= 3
    assert "Window" not in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    base = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(enrichment.enrich_transactions(spark, base).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
