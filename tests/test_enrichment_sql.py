import os

import pytest

from lookback.plans import enrichment, enrichment_sql
from tests.oracle import assert_matches_sql, duck_connection

CASES = [
    (enrichment.enrich_transactions, enrichment_sql.ENRICHED_TRANSACTIONS),
    (enrichment.enrich_with_grace, enrichment_sql.ENRICHED_TRANSACTIONS_MINUTE_GRACE),
    (enrichment.sender_lookup, enrichment_sql.SENDER_LOOKUP),
    (enrichment.receiver_lookup, enrichment_sql.RECEIVER_LOOKUP),
    (enrichment.null_destination_bypass, enrichment_sql.NULL_DESTINATION_BYPASS),
    (enrichment.late_customer_matches, enrichment_sql.LATE_CUSTOMER_MATCHES),
    (enrichment.unmatched_timeouts, enrichment_sql.UNMATCHED_TIMEOUTS),
    (enrichment.match_outcome_summary, enrichment_sql.MATCH_OUTCOME_SUMMARY),
    (enrichment.unmatched_accounts, enrichment_sql.UNMATCHED_ACCOUNTS),
    (enrichment.deleted_customer_matches, enrichment_sql.DELETED_CUSTOMER_MATCHES),
    (enrichment.source_wait_collisions, enrichment_sql.SOURCE_WAIT_COLLISIONS),
    (enrichment.destination_wait_collisions, enrichment_sql.DESTINATION_WAIT_COLLISIONS),
    (enrichment.grace_sensitivity, enrichment_sql.GRACE_SENSITIVITY),
    (enrichment.busy_account_profile, enrichment_sql.BUSY_ACCOUNT_PROFILE),
    (enrichment.unmatched_repair, enrichment_sql.REPAIRED_TRANSACTIONS),
    (enrichment.customer_erasure, enrichment_sql.TRANSACTIONS_AFTER_ERASURE),
    (enrichment.customer_daily_totals, enrichment_sql.CUSTOMER_DAILY_TOTALS),
]


def test_grace_sensitivity_agrees_with_the_lookup(spark, data_root):
    from pyspark.sql import functions as F
    from lookback.operators.lookup import resolve_lookups
    from lookback.sources.tables import customer_changes, transactions
    base = os.path.join(data_root, "sf0.01")
    trx, cust = transactions(spark, base), customer_changes(spark, base)
    deferred = (resolve_lookups(trx, cust).where(F.col("src_match") == "deferred").count())
    row = enrichment.grace_sensitivity(spark, base).agg(F.sum("matched_within_5s")).first()
    assert row[0] == deferred


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), duck_connection(base), sql)
