import json
import os

import pytest

from lookback.plans import topic_jobs, topic_jobs_sql
from lookback.plans.enrichment import enrich_transactions
from tests.oracle import assert_matches_sql, duck_connection

CASES = [
    (topic_jobs.cdc_decode, topic_jobs_sql.DECODED_TRANSACTIONS),
    (topic_jobs.cdc_decode_customers, topic_jobs_sql.DECODED_CUSTOMERS),
    (topic_jobs.cdc_triage, topic_jobs_sql.RECORD_STATUS),
    (topic_jobs.quarantine_bad_messages, topic_jobs_sql.QUARANTINED_RECORDS),
    (topic_jobs.topic_dedup, topic_jobs_sql.DISTINCT_TOPIC_RECORDS),
    (topic_jobs.triage_summary, topic_jobs_sql.STATUS_BY_HOUR),
    (topic_jobs.schema_drift_fields, topic_jobs_sql.UNKNOWN_FIELDS),
    (topic_jobs.arrival_disorder, topic_jobs_sql.RECORD_TIME_DISORDER),
    (topic_jobs.committed_offset_lag, topic_jobs_sql.CONSUMER_LAG),
    (topic_jobs.source_start_position, topic_jobs_sql.RECORDS_FROM_GROUP_START),
    (topic_jobs.quarantine_replay, topic_jobs_sql.REPLAYED_QUARANTINE),
    (topic_jobs.customer_topic_compaction, topic_jobs_sql.COMPACTED_CUSTOMER_TOPIC),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, base), duck_connection(base), sql)


def test_landing_keeps_json_content(spark, data_root):
    base = os.path.join(data_root, "odd")
    landed = topic_jobs.json_landing(spark, base)
    got = {(r.topic, r.partition, r.offset): (r.is_json, r.doc) for r in landed.selectExpr(
        "topic", "partition", "offset", "is_json", "to_json(value) AS doc").collect()}
    con = duck_connection(base)
    want = {}
    for topic, part, off, raw in con.execute(
            'SELECT topic, "partition", "offset", value FROM trx_records '
            'UNION ALL SELECT topic, "partition", "offset", value FROM customer_records').fetchall():
        doc = None
        if raw is not None:
            try:
                doc = json.loads(bytes(raw).decode("utf-8"))
            except (UnicodeDecodeError, ValueError):
                doc = None
        want[(topic, part, off)] = doc
    assert set(got) == set(want)
    for key, doc in want.items():
        is_json, text = got[key]
        assert is_json == (doc is not None), key
        if doc is not None:
            assert json.loads(text) == doc, key


def test_landing_extract_agrees_with_decoding(spark, data_root):
    base = os.path.join(data_root, "odd")
    extracted = sorted(topic_jobs.landing_extract(spark, base).collect())
    decoded = sorted(topic_jobs.cdc_decode_customers(spark, base).drop("op").collect())
    assert extracted == decoded


def test_export_parses_back_to_enriched_rows(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    enriched = {r.seq: r for r in enrich_transactions(spark, base).collect()}
    exported = topic_jobs.json_export(spark, base).collect()
    assert len(exported) == len(enriched)
    for row in exported:
        doc = json.loads(row.value)
        assert list(doc) == ["src_acct", "dest_acct", "trx_type", "amount", "cif", "src_name",
                             "dest_name", "trx_timestamp"]
        e = enriched[row.seq]
        assert doc["src_name"] == e.src_name and doc["dest_name"] == e.dest_name
        assert doc["amount"] == e.amount
        if e.trx_timestamp is None:
            assert doc["trx_timestamp"] is None
        else:
            assert len(doc["trx_timestamp"]) == 19


def test_sink_and_debug_outputs_match_export(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    exported = {r.seq: json.loads(r.value) for r in topic_jobs.json_export(spark, base).collect()}
    sunk = topic_jobs.sink_enriched(spark, base, target="audit_topic").collect()
    assert all(r.key is None and r.topic == "audit_topic" and r.value is not None for r in sunk)
    assert sorted(json.dumps(json.loads(bytes(r.value).decode()), sort_keys=True) for r in sunk) == \
        sorted(json.dumps(d, sort_keys=True) for d in exported.values())
    debug = topic_jobs.sink_debug_json(spark, base).collect()
    assert all("\n" in r.text and json.loads(r.text) == exported[r.seq] for r in debug)
    assert topic_jobs.sink_debug_json(spark, base, debug=False).count() == 0
