"""Expected results of the account-history jobs as DuckDB SQL over the same tables."""

from lookback.plans.enrichment_sql import ENRICHED_TRANSACTIONS

_FIRST_DELIVERIES = """
    SELECT * FROM trx_rows QUALIFY row_number() OVER (
        PARTITION BY src_acct, dest_acct, trx_type, amount, trx_timestamp ORDER BY arrival_ms, seq) = 1
"""

ACCOUNT_STATEMENTS = f"""
WITH enriched AS ({ENRICHED_TRANSACTIONS}),
once AS ({_FIRST_DELIVERIES}),
current_customer AS (
    SELECT acct_number, cif FROM customer_versions WHERE op <> 'd' AND acct_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY acct_number ORDER BY arrival_ms DESC, seq DESC) = 1),
entry AS (
    SELECT seq, 'out' AS direction, src_acct AS acct_number, dest_acct AS other_acct, dest_name AS other_name,
           trx_timestamp, -amount AS amount FROM enriched SEMI JOIN once USING (seq)
    UNION ALL
    SELECT seq, 'in', dest_acct, src_acct, src_name, trx_timestamp, amount FROM enriched SEMI JOIN once USING (seq))
SELECT acct_number, seq, direction, cif, other_acct, other_name, trx_timestamp, amount,
       CAST(round(sum(coalesce(CAST(amount AS DECIMAL(28, 6)), 0)) OVER (
           PARTITION BY acct_number ORDER BY trx_timestamp NULLS LAST, seq, direction DESC
           ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE) AS running_total
FROM entry JOIN current_customer USING (acct_number)
"""

TRANSACTION_RISK_SIGNALS = f"""
WITH once AS ({_FIRST_DELIVERIES}),
pair AS (
    SELECT a.seq, a.arrival_ms, a.dest_acct, b.seq AS earlier, b.arrival_ms AS earlier_ms, b.amount,
           b.dest_acct AS earlier_dest, a.arrival_ms - b.arrival_ms < 86400000 AS in_day
    FROM once a LEFT JOIN once b ON a.src_acct = b.src_acct AND (b.arrival_ms, b.seq) < (a.arrival_ms, a.seq)
    WHERE a.src_acct IS NOT NULL),
signal AS (
    SELECT seq, count(earlier) FILTER (in_day) AS n_day,
           CAST(round(coalesce(sum(CAST(amount AS DECIMAL(28, 6))) FILTER (in_day), 0), 2) AS DOUBLE) AS amount_day,
           min(arrival_ms - earlier_ms) AS since_last_ms,
           CAST(sum(CAST(amount AS DECIMAL(28, 6))) AS DOUBLE) / nullif(count(amount), 0) AS usual_amount,
           NOT coalesce(bool_or(earlier_dest = dest_acct), FALSE) AS is_new
    FROM pair GROUP BY seq)
SELECT seq, src_acct, n_day, amount_day, since_last_ms, usual_amount,
       CASE WHEN dest_acct IS NOT NULL AND src_acct IS NOT NULL THEN is_new END AS new_receiver
FROM once LEFT JOIN signal USING (seq)
"""

# The trail of account 000440017 with 24 hours between receiving and passing on.
MONEY_TRAIL = f"""
WITH RECURSIVE enriched AS ({ENRICHED_TRANSACTIONS}),
once AS ({_FIRST_DELIVERIES}),
transfer AS (
    SELECT seq, src_acct, dest_acct, trx_timestamp FROM once
    WHERE src_acct IS NOT NULL AND dest_acct IS NOT NULL AND trx_timestamp IS NOT NULL AND amount > 0),
trail(seq, dest_acct, trx_timestamp, step) USING KEY (seq) AS (
    SELECT seq, dest_acct, trx_timestamp, 1 FROM transfer WHERE src_acct = '000440017'
    UNION
    SELECT t.seq, t.dest_acct, t.trx_timestamp, min(r.step) + 1
    FROM trail r JOIN transfer t ON t.src_acct = r.dest_acct AND t.trx_timestamp > r.trx_timestamp
         AND t.trx_timestamp <= r.trx_timestamp + INTERVAL 24 HOURS
    WHERE t.seq NOT IN (SELECT seq FROM recurring.trail)
    GROUP BY ALL)
SELECT seq, src_acct, enriched.dest_acct, amount, enriched.trx_timestamp, cif, src_name, dest_name, step
FROM enriched JOIN trail USING (seq)
"""
