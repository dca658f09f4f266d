"""Expected-result SQL (DuckDB dialect) for the enrichment jobs, used by the tests as an
independent statement of what each job returns.  Tables are registered as views
under their names (``trx_rows``, ``customer_versions``).

The lookups are written with DuckDB's ``ASOF LEFT JOIN``, one join per lookup
point, which is a different formulation from the bucketed window the jobs use.
"""

from __future__ import annotations


def _lookups(grace_ms: int = 5000) -> str:
    """CTEs ending in ``looked``: one row per transaction with both lookups."""
    return f"""
WITH ver AS (
  SELECT acct_number AS acct, arrival_ms AS ms, seq AS vseq, cif,
         regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''),
                        '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name
  FROM customer_versions
  WHERE op <> 'd' AND acct_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY acct_number, arrival_ms ORDER BY seq DESC) = 1
), t AS (
  SELECT *, arrival_ms + {grace_ms} AS deadline_ms FROM trx_rows
), sa AS (
  SELECT t.*, v.cif AS sa_cif, v.name AS sa_name, v.vseq AS sa_seq, v.ms AS sa_ms
  FROM t ASOF LEFT JOIN ver v ON t.src_acct = v.acct AND t.arrival_ms >= v.ms
), sd AS (
  SELECT sa.*, v.cif AS sd_cif, v.name AS sd_name, v.vseq AS sd_seq, v.ms AS sd_ms
  FROM sa ASOF LEFT JOIN ver v ON sa.src_acct = v.acct AND sa.deadline_ms >= v.ms
), src AS (
  SELECT *,
    CASE WHEN src_acct IS NULL THEN 'no_key' WHEN sa_seq IS NOT NULL THEN 'immediate'
         WHEN sd_seq IS NOT NULL THEN 'deferred' ELSE 'unmatched' END AS src_match
  FROM sd
), src2 AS (
  SELECT *,
    CASE WHEN src_match IN ('no_key', 'immediate') THEN arrival_ms ELSE deadline_ms END AS src_leave_ms,
    CASE src_match WHEN 'immediate' THEN sa_cif WHEN 'deferred' THEN sd_cif END AS cif,
    CASE src_match WHEN 'immediate' THEN sa_name WHEN 'deferred' THEN sd_name END AS src_name,
    CASE src_match WHEN 'immediate' THEN sa_seq WHEN 'deferred' THEN sd_seq END AS src_vseq,
    CASE src_match WHEN 'immediate' THEN sa_ms WHEN 'deferred' THEN sd_ms END AS src_vms
  FROM src
), dl AS (
  SELECT s.*, v.name AS dl_name, v.vseq AS dl_seq, v.ms AS dl_ms
  FROM src2 s ASOF LEFT JOIN ver v ON s.dest_acct = v.acct AND s.src_leave_ms >= v.ms
), dd AS (
  SELECT s.*, v.name AS dd_name, v.vseq AS dd_seq, v.ms AS dd_ms
  FROM dl s ASOF LEFT JOIN ver v ON s.dest_acct = v.acct AND s.deadline_ms >= v.ms
), looked AS (
  SELECT *,
    CASE WHEN dest_acct IS NULL THEN 'no_key' WHEN dl_seq IS NOT NULL THEN 'immediate'
         WHEN dd_seq IS NOT NULL THEN 'deferred' ELSE 'unmatched' END AS dest_match,
    CASE WHEN dest_acct IS NULL OR dl_seq IS NOT NULL THEN src_leave_ms ELSE deadline_ms END AS emitted_ms,
    CASE WHEN dl_seq IS NOT NULL THEN dl_name ELSE dd_name END AS dest_name,
    CASE WHEN dl_seq IS NOT NULL THEN dl_seq ELSE dd_seq END AS dest_vseq,
    CASE WHEN dl_seq IS NOT NULL THEN dl_ms ELSE dd_ms END AS dest_vms
  FROM dd
), sides AS (
  SELECT seq, 'src' AS side, src_acct AS acct, src_match AS outcome, arrival_ms, deadline_ms,
         arrival_ms AS start_ms, src_vseq AS vseq, src_vms AS vms, src_name AS name FROM looked
  UNION ALL
  SELECT seq, 'dest', dest_acct, dest_match, arrival_ms, deadline_ms,
         src_leave_ms, dest_vseq, dest_vms, dest_name FROM looked
)"""


# Timestamps come out as naive UTC TIMESTAMP, as Spark returns them.
ENRICHED_TRANSACTIONS = _lookups() + """
SELECT seq, src_acct, dest_acct, trx_type, amount, cif, src_name, dest_name,
       timezone('UTC', trx_timestamp) AS trx_timestamp
FROM looked"""

ENRICHED_TRANSACTIONS_MINUTE_GRACE = _lookups(60_000) + """
SELECT seq, src_acct, dest_acct, trx_type, amount, cif, src_name, dest_name,
       timezone('UTC', trx_timestamp) AS trx_timestamp
FROM looked"""

SENDER_LOOKUP = _lookups() + """
SELECT seq, src_acct, cif, src_name, src_match, src_leave_ms FROM looked"""

SENDER_STREAM_COLUMNS = _lookups() + """
SELECT seq, src_acct, cif, src_name, src_match FROM looked"""

RECEIVER_LOOKUP = _lookups() + """
SELECT seq, dest_acct, dest_name, dest_match, emitted_ms FROM looked"""

NULL_DESTINATION_BYPASS = _lookups() + """
SELECT seq, src_leave_ms, emitted_ms, dest_name FROM looked WHERE dest_acct IS NULL"""

LATE_CUSTOMER_MATCHES = _lookups() + """
SELECT seq, side, acct, arrival_ms, deadline_ms, vseq AS version_seq, vms AS version_ms, name
FROM sides WHERE outcome = 'deferred'"""

UNMATCHED_TIMEOUTS = _lookups() + """
SELECT seq, side, acct, arrival_ms, deadline_ms FROM sides WHERE outcome = 'unmatched'"""

MATCH_OUTCOME_SUMMARY = _lookups() + """
SELECT date_trunc('hour', make_timestamp(arrival_ms * 1000)) AS hour, side, outcome,
       count(*) AS n
FROM sides GROUP BY ALL"""

UNMATCHED_ACCOUNTS = _lookups() + """
SELECT acct, side, count(*) AS n_unmatched, min(arrival_ms) AS first_arrival_ms,
       acct IN (SELECT acct FROM ver) AS known_ever
FROM sides WHERE outcome = 'unmatched' AND acct IS NOT NULL GROUP BY acct, side"""

DELETED_CUSTOMER_MATCHES = _lookups() + """
, used AS (
  SELECT seq, side, acct, vseq, vms,
         CASE WHEN outcome = 'immediate' THEN start_ms ELSE deadline_ms END AS lookup_ms
  FROM sides WHERE outcome IN ('immediate', 'deferred')
)
SELECT u.seq, u.side, u.acct, min(c.arrival_ms) AS delete_ms
FROM used u JOIN customer_versions c
  ON c.op = 'd' AND c.acct_number = u.acct
 AND (c.arrival_ms > u.vms OR (c.arrival_ms = u.vms AND c.seq > u.vseq))
 AND c.arrival_ms <= u.lookup_ms
GROUP BY u.seq, u.side, u.acct"""

SOURCE_WAIT_COLLISIONS = _lookups() + """
, waiting AS (
  SELECT seq, src_acct, arrival_ms FROM looked WHERE src_match IN ('deferred', 'unmatched')
), nxt AS (
  SELECT *, lead(seq) OVER w AS next_seq, lead(arrival_ms) OVER w AS next_ms
  FROM waiting WINDOW w AS (PARTITION BY src_acct ORDER BY arrival_ms, seq)
)
SELECT seq, src_acct, arrival_ms, next_seq AS overwritten_by
FROM nxt WHERE next_ms < arrival_ms + 5000"""

DESTINATION_WAIT_COLLISIONS = _lookups() + """
, waiting AS (
  SELECT seq, dest_acct, src_leave_ms AS wait_start_ms, deadline_ms
  FROM looked WHERE dest_match IN ('deferred', 'unmatched')
), nxt AS (
  SELECT *, lead(seq) OVER w AS next_seq, lead(wait_start_ms) OVER w AS next_start
  FROM waiting WINDOW w AS (PARTITION BY dest_acct ORDER BY wait_start_ms, seq)
)
SELECT seq, dest_acct, wait_start_ms, next_seq AS overwritten_by
FROM nxt WHERE next_start < deadline_ms"""

GRACE_SENSITIVITY = """
WITH born AS (
  SELECT acct_number, min(arrival_ms) AS first_ms FROM customer_versions
  WHERE op <> 'd' AND acct_number IS NOT NULL GROUP BY acct_number
), waiting AS (
  SELECT t.arrival_ms, b.first_ms - t.arrival_ms AS lag, b.first_ms
  FROM trx_rows t LEFT JOIN born b ON t.src_acct = b.acct_number
  WHERE t.src_acct IS NOT NULL AND (b.first_ms IS NULL OR b.first_ms > t.arrival_ms)
)
SELECT make_timestamp((arrival_ms // 3600000) * 3600000 * 1000) AS hour,
       count(*) AS n_waiting,
       count(*) FILTER (WHERE lag <= 1000) AS matched_within_1s,
       count(*) FILTER (WHERE lag <= 5000) AS matched_within_5s,
       count(*) FILTER (WHERE lag <= 30000) AS matched_within_30s,
       count(*) FILTER (WHERE lag <= 60000) AS matched_within_60s,
       count(*) FILTER (WHERE first_ms IS NULL) AS never_known
FROM waiting GROUP BY ALL"""

BUSY_ACCOUNT_PROFILE = _lookups() + """
, counts AS (
  SELECT acct, side, make_timestamp((arrival_ms // 3600000) * 3600000 * 1000) AS hour,
         count(*) AS n_trx, count(*) FILTER (WHERE outcome IN ('deferred', 'unmatched')) AS n_waiting
  FROM sides WHERE acct IS NOT NULL GROUP BY ALL
)
SELECT *, n_trx / sum(n_trx) OVER (PARTITION BY side, hour) AS share FROM counts"""

# The first version after the deadline is taken literally, by an as-of join.
REPAIRED_TRANSACTIONS = _lookups() + """
, firsts AS (
  SELECT acct_number AS acct, arrival_ms AS ms, cif,
         regexp_replace(coalesce(first_name, '') || ' ' || coalesce(last_name, ''),
                        '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name
  FROM customer_versions WHERE op <> 'd' AND acct_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY acct_number, arrival_ms ORDER BY seq) = 1
), s AS (
  SELECT l.*, f.cif AS s_cif, f.name AS s_name, f.ms AS s_ms
  FROM (SELECT *, CASE WHEN src_match = 'unmatched' THEN src_acct END AS open_src,
               CASE WHEN dest_match = 'unmatched' THEN dest_acct END AS open_dest FROM looked) l
  ASOF LEFT JOIN firsts f ON l.open_src = f.acct AND l.deadline_ms < f.ms
), b AS (
  SELECT s.*, f.name AS d_name, f.ms AS d_ms
  FROM s ASOF LEFT JOIN firsts f ON s.open_dest = f.acct AND s.deadline_ms < f.ms
)
SELECT seq, CASE WHEN s_ms IS NULL THEN cif ELSE s_cif END AS cif,
       CASE WHEN s_ms IS NULL THEN src_name ELSE s_name END AS src_name,
       CASE WHEN d_ms IS NULL THEN dest_name ELSE d_name END AS dest_name,
       s_ms IS NOT NULL AS src_repaired, d_ms IS NOT NULL AS dest_repaired,
       greatest(s_ms, d_ms) AS repaired_ms
FROM b WHERE s_ms IS NOT NULL OR d_ms IS NOT NULL"""

TRANSACTIONS_AFTER_ERASURE = _lookups() + """
, gone AS (
  SELECT cif FROM customer_versions GROUP BY cif HAVING arg_max(op, (arrival_ms, seq)) = 'd'
), used AS (
  SELECT l.*, l.src_vseq IN (SELECT seq FROM customer_versions JOIN gone USING (cif)) AS s,
         l.dest_vseq IN (SELECT seq FROM customer_versions JOIN gone USING (cif)) AS d
  FROM looked l
)
SELECT seq, src_acct, dest_acct, trx_type, amount, CASE WHEN s THEN NULL ELSE cif END AS cif,
       CASE WHEN s THEN NULL ELSE src_name END AS src_name,
       CASE WHEN d THEN NULL ELSE dest_name END AS dest_name,
       timezone('UTC', trx_timestamp) AS trx_timestamp,
       coalesce(s, false) AS src_erased, coalesce(d, false) AS dest_erased
FROM used"""

CUSTOMER_DAILY_TOTALS = _lookups() + """
, once AS (
  SELECT * FROM looked
  QUALIFY row_number() OVER (PARTITION BY src_acct, dest_acct, trx_type, amount, trx_timestamp
                             ORDER BY arrival_ms, seq) = 1
)
SELECT cif, CAST(timezone('UTC', trx_timestamp) AS DATE) AS day, count(*) AS n_trx,
       sum(coalesce(amount, 0)) AS total_amount
FROM once GROUP BY ALL"""
