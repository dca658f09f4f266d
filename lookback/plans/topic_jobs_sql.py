"""Expected-result SQL (DuckDB dialect) for the topic jobs, used by the tests.  The record
tables are registered as views under their names; DuckDB's JSON functions stand in
for the Variant parsing the jobs use."""

from __future__ import annotations

_TRANSACTION_FIELDS = ["src_acct", "dest_acct", "trx_type", "amount", "trx_timestamp"]
_CUSTOMER_FIELDS = ["cif", "acct_number", "first_name", "last_name", "city"]
_DECIMAL = "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _parsed(table: str, fields: list[str], check_amount: bool) -> str:
    """One row per distinct record of ``table`` with ``txt``, ``status`` and
    ``extra_fields``."""
    known = ", ".join(f"'{f}'" for f in fields)
    bad_amount = (f"""WHEN json_type(txt, '$.payload.after.amount') = 'VARCHAR'
              AND NOT regexp_full_match(json_extract_string(txt, '$.payload.after.amount'), '{_DECIMAL}')
             THEN 'bad_field'""" if check_amount else "")
    return f"""
  SELECT *,
    CASE WHEN value IS NULL THEN 'tombstone'
         WHEN txt IS NULL OR NOT json_valid(txt) THEN 'malformed'
         WHEN json_type(txt, '$.payload.after') IS NULL
           OR json_type(txt, '$.payload.after') NOT IN ('OBJECT', 'NULL') THEN 'no_payload'
         WHEN json_type(txt, '$.payload.after') = 'NULL' THEN 'delete'
         {bad_amount}
         ELSE 'ok' END AS status,
    CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.payload.after') = 'OBJECT'
         THEN list_sort(list_filter(json_keys(txt, '$.payload.after'), lambda k: k NOT IN ({known})))
    END AS extra_fields
  FROM (SELECT *, try(decode(value)) AS txt
        FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {table}))"""


def _string(field: str) -> str:
    path = f"'$.payload.after.{field}'"
    return f"CASE WHEN json_type(txt, {path}) = 'VARCHAR' THEN json_extract_string(txt, {path}) END AS {field}"


TRANSACTIONS_PARSED = _parsed("trx_records", _TRANSACTION_FIELDS, True)
CUSTOMERS_PARSED = _parsed("customer_records", _CUSTOMER_FIELDS, False)

_AMOUNT = """CASE WHEN json_type(txt, '$.payload.after.amount') = 'VARCHAR'
         THEN CAST(json_extract_string(txt, '$.payload.after.amount') AS DOUBLE)
         WHEN json_type(txt, '$.payload.after.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(txt, '$.payload.after.amount') AS DOUBLE) END AS amount"""
_MICROS = """CASE WHEN json_type(txt, '$.payload.after.trx_timestamp') IN ('BIGINT', 'UBIGINT')
              AND CAST(json_extract(txt, '$.payload.after.trx_timestamp') AS HUGEINT)
                  BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN CAST(json_extract(txt, '$.payload.after.trx_timestamp') AS BIGINT) END"""

DECODED_TRANSACTIONS = f"""
WITH p AS ({TRANSACTIONS_PARSED}
), d AS (
  SELECT "partition", "offset", epoch_ms("timestamp") AS arrival_ms,
         {_string('src_acct')}, {_string('dest_acct')}, {_string('trx_type')}, {_AMOUNT},
         {_MICROS} AS micros
  FROM p WHERE status = 'ok'
)
SELECT "partition", "offset", arrival_ms, src_acct, dest_acct, trx_type, amount,
       make_timestamp(micros - micros % 1000000) AS trx_timestamp
FROM d"""

DECODED_CUSTOMERS = f"""
WITH p AS ({CUSTOMERS_PARSED})
SELECT "partition", "offset", epoch_ms("timestamp") AS arrival_ms,
       json_extract_string(txt, '$.payload.op') AS op,
       {_string('cif')}, {_string('acct_number')}, {_string('first_name')},
       {_string('last_name')}, {_string('city')}
FROM p WHERE status = 'ok'"""

RECORD_STATUS = f"""
WITH t AS ({TRANSACTIONS_PARSED}), c AS ({CUSTOMERS_PARSED})
SELECT topic, "partition", "offset", status, extra_fields FROM t
UNION ALL
SELECT topic, "partition", "offset", status, extra_fields FROM c"""

QUARANTINED_RECORDS = f"""
WITH t AS ({TRANSACTIONS_PARSED}), c AS ({CUSTOMERS_PARSED})
SELECT topic, "partition", "offset", status, epoch_ms("timestamp") AS arrival_ms, value
FROM (SELECT * FROM t UNION ALL SELECT * FROM c)
WHERE status IN ('malformed', 'no_payload', 'bad_field')"""

DISTINCT_TOPIC_RECORDS = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timestampType
FROM (SELECT * FROM trx_records UNION ALL SELECT * FROM customer_records)"""

STATUS_BY_HOUR = f"""
WITH t AS ({TRANSACTIONS_PARSED}), c AS ({CUSTOMERS_PARSED})
SELECT topic, make_timestamp((epoch_ms("timestamp") // 3600000) * 3600000 * 1000) AS hour,
       status, count(*) AS n_records
FROM (SELECT * FROM t UNION ALL SELECT * FROM c)
GROUP BY ALL"""

UNKNOWN_FIELDS = f"""
WITH t AS ({TRANSACTIONS_PARSED}), c AS ({CUSTOMERS_PARSED}),
u AS (SELECT topic, "timestamp", unnest(extra_fields) AS field
      FROM (SELECT * FROM t UNION ALL SELECT * FROM c) WHERE extra_fields IS NOT NULL)
SELECT topic, field, count(*) AS n_records, timezone('UTC', min("timestamp")) AS first_seen,
       timezone('UTC', max("timestamp")) AS last_seen
FROM u GROUP BY topic, field"""

RECORD_TIME_DISORDER = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         epoch_ms("timestamp") AS ts
  FROM (SELECT * FROM trx_records UNION ALL SELECT * FROM customer_records)
), l AS (
  SELECT *, greatest(coalesce(max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts, 0), 0) AS lateness
  FROM r
)
SELECT topic, "partition", count(*) AS n_records, count(*) FILTER (WHERE lateness > 0) AS n_late,
       max(lateness) AS max_lateness_ms
FROM l GROUP BY topic, "partition\""""

CONSUMER_LAG = """
WITH c AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset
  FROM consumer_offsets GROUP BY ALL
), e AS (
  SELECT topic, "partition", max("offset") + 1 AS log_end_offset
  FROM (SELECT * FROM trx_records UNION ALL SELECT * FROM customer_records) GROUP BY ALL
)
SELECT group_id, c.topic, c."partition", committed_offset,
       coalesce(log_end_offset, 0) AS log_end_offset,
       coalesce(log_end_offset, 0) - committed_offset AS lag
FROM c LEFT JOIN e USING (topic, "partition")"""

RECORDS_FROM_GROUP_START = """
WITH s AS (
  SELECT topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS start_offset
  FROM consumer_offsets WHERE group_id = 'enrichment-replay' GROUP BY ALL
)
SELECT DISTINCT r."partition", r."offset", epoch_ms(r."timestamp") AS arrival_ms
FROM trx_records r LEFT JOIN s USING (topic, "partition")
WHERE s.start_offset IS NULL OR r."offset" >= s.start_offset"""

_AMOUNT_TEXT = "CASE WHEN status = 'bad_field' THEN json_extract_string(txt, '$.payload.after.amount') END"

REPLAYED_QUARANTINE = f"""
WITH t AS ({TRANSACTIONS_PARSED}), c AS ({CUSTOMERS_PARSED}), q AS (
  SELECT *, {_AMOUNT_TEXT} AS amount_text FROM t WHERE status IN ('malformed', 'no_payload', 'bad_field')
), again AS (
  SELECT *, coalesce(amount_text = '' OR regexp_full_match(
      amount_text, '[+-]?([0-9]+|[0-9]{{1,3}}(\\.[0-9]{{3}})+),[0-9]+'), false) AS recovered FROM q
), typed AS (
  SELECT topic, "partition", "offset", status, recovered, {_string('src_acct')}, {_string('dest_acct')},
         {_string('trx_type')}, {_MICROS} AS micros,
         replace(replace(amount_text, '.', ''), ',', '.') AS plain
  FROM (SELECT * REPLACE (CASE WHEN recovered THEN txt END AS txt) FROM again)
)
SELECT topic, "partition", "offset", status, recovered, src_acct, dest_acct, trx_type,
       CASE WHEN recovered THEN try_cast(plain AS DOUBLE) END AS amount,
       make_timestamp(micros - micros % 1000000) AS trx_timestamp
FROM typed
UNION ALL
SELECT topic, "partition", "offset", status, false, NULL, NULL, NULL, NULL, NULL
FROM c WHERE status IN ('malformed', 'no_payload', 'bad_field')"""

COMPACTED_CUSTOMER_TOPIC = f"""
WITH p AS ({CUSTOMERS_PARSED}), d AS (
  SELECT topic, "partition", "offset", "timestamp", {_string('acct_number')}
  FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN txt END AS txt) FROM p)
  WHERE epoch_ms("timestamp") <= 1772668800000
), last AS (
  SELECT topic, "partition", "offset" FROM d WHERE acct_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY acct_number
                             ORDER BY epoch_ms("timestamp") DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM p WHERE epoch_ms("timestamp") > 1772668800000
   OR (topic, "partition", "offset") IN (SELECT (topic, "partition", "offset") FROM last)"""
