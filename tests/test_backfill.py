import json
import os

from lookback.plans import enrichment_sql, topic_jobs, topic_jobs_sql
from tests.oracle import duck_connection

SHIFT = 1 << 40  # (partition, offset) -> one ordered number, for the test's SQL only


def _expected(base):
    con = duck_connection(base)
    con.execute(f"CREATE TABLE dec_t AS {topic_jobs_sql.DECODED_TRANSACTIONS}")
    con.execute(f"CREATE TABLE dec_c AS {topic_jobs_sql.DECODED_CUSTOMERS}")
    con.execute(f'CREATE OR REPLACE VIEW trx_rows AS SELECT "partition" * {SHIFT} + "offset" AS seq, '
                "arrival_ms, src_acct, dest_acct, trx_type, amount, trx_timestamp FROM dec_t")
    con.execute(f'CREATE OR REPLACE VIEW customer_versions AS SELECT "partition" * {SHIFT} + "offset" '
                "AS seq, arrival_ms, op, cif, acct_number, first_name, last_name, city FROM dec_c")
    out = {}
    for row in con.execute(enrichment_sql.ENRICHED_TRANSACTIONS).fetchall():
        seq, *fields = row
        ts = fields[-1]
        fields[-1] = None if ts is None else ts.strftime("%Y-%m-%d %H:%M:%S")
        out[(seq // SHIFT, seq % SHIFT)] = fields
    return out


def _parsed(rows):
    keys = ["src_acct", "dest_acct", "trx_type", "amount", "cif", "src_name", "dest_name",
            "trx_timestamp"]
    got = {}
    for r in rows:
        doc = json.loads(r.value)
        assert list(doc) == keys
        got[(r.src_partition, r.src_offset)] = [doc[k] for k in keys]
    return got


def test_backfill_equals_decode_then_enrich(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = _parsed(topic_jobs.topic_enrichment_backfill(spark, base).collect())
    assert got == _expected(base)


def test_resume_is_backfill_from_group_start(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    full = _parsed(topic_jobs.topic_enrichment_backfill(spark, base).collect())
    resumed = _parsed(topic_jobs.resume_from_group_offsets(spark, base).collect())
    starts = {(r.partition, r.offset) for r in topic_jobs.source_start_position(spark, base).collect()}
    assert resumed == {k: v for k, v in full.items() if k in starts}
    assert 0 < len(resumed) < len(full)
