import math
import os

import pandas as pd
import pytest

from lookback.plans import customers, customers_sql, feed_reports
from lookback.streaming.customer_table import LatestCustomers
from tests.oracle import assert_matches_sql, duck_connection

CASES = [
    (customers.customer_latest, customers_sql.LATEST_CUSTOMER_PER_ACCOUNT),
    (customers.customer_as_of, customers_sql.CUSTOMER_PER_ACCOUNT_AS_OF),
    (customers.customer_history, customers_sql.CUSTOMER_VALIDITY_INTERVALS),
    (customers.customer_table_upsert, customers_sql.CUSTOMER_MIRROR),
    (customers.account_number_changes, customers_sql.ACCOUNT_NUMBER_CHANGES),
    (customers.customer_arrival_lag, customers_sql.CUSTOMER_ARRIVAL_LAG),
    (feed_reports.redelivered_transactions, customers_sql.REDELIVERED_TRANSACTIONS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), duck_connection(base), sql)


def test_capture_lag_percentiles_within_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = feed_reports.capture_lag_percentiles(spark, base).collect()
    con = duck_connection(base)
    exact = {}
    for day, trx_type, lag in con.execute(
            "SELECT CAST(CAST(make_timestamp(arrival_ms * 1000) AS DATE) AS VARCHAR), trx_type,"
            " (arrival_ms * 1000 - epoch_us(trx_timestamp)) / 1000.0 FROM trx_rows"
            " WHERE trx_timestamp IS NOT NULL").fetchall():
        exact.setdefault((day, trx_type), []).append(lag)
    assert len(got) == len(exact)
    for row in got:
        lags = sorted(exact[(str(row.day), row.trx_type)])
        n = len(lags)
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lags) if abs(v - value) < 1e-6]
            assert ranks, (row, q)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (row, q)


def test_one_state_call_handles_many_accounts():
    """Made-up changes in two micro-batches, out of order: only accounts that changed come out."""
    class Held:
        value = None

        def get(self):
            return self.value

        def update(self, value):
            self.value = value

    def changes(*rows):
        return iter([pd.DataFrame([(acct, cif, None, None, None, ms, seq) for acct, cif, ms, seq in rows],
                                  columns=["acct_number", "cif", "first_name", "last_name", "city", "arrival_ms", "seq"])])

    table = LatestCustomers()
    table.current = Held()

    def upserts(*rows):
        return {(r.acct_number, r.cif) for part in table.handleInputRows((0,), changes(*rows), None) for r in part.itertuples()}

    assert upserts(("1", "a", 5, 2), ("1", "b", 5, 1), ("2", "c", 9, 3)) == {("1", "a"), ("2", "c")}
    assert upserts(("2", "d", 8, 4), ("3", "e", 1, 5), ("1", "a", 5, 2)) == {("3", "e")}
    assert upserts(("1", "a", 5, 2)) == set()
    assert upserts(("2", "f", 9, 4)) == {("2", "f")}
