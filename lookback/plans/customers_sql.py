"""Expected-result SQL (DuckDB dialect) for the customer-state and typed-feed jobs, used by
the tests.  Tables are registered as views under their names."""

LATEST_CUSTOMER_PER_ACCOUNT = """
SELECT acct_number, cif, first_name, last_name, city, arrival_ms, seq
FROM customer_versions
WHERE op <> 'd' AND acct_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY acct_number ORDER BY arrival_ms DESC, seq DESC) = 1"""

CUSTOMER_PER_ACCOUNT_AS_OF = """
SELECT acct_number, cif, first_name, last_name, city, arrival_ms, seq
FROM customer_versions
WHERE op <> 'd' AND acct_number IS NOT NULL AND arrival_ms <= 1772712000000
QUALIFY row_number() OVER (PARTITION BY acct_number ORDER BY arrival_ms DESC, seq DESC) = 1"""

CUSTOMER_VALIDITY_INTERVALS = """
WITH kept AS (
  SELECT * FROM customer_versions
  WHERE op <> 'd' AND acct_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY acct_number, arrival_ms ORDER BY seq DESC) = 1
)
SELECT acct_number, arrival_ms AS valid_from_ms,
       lead(arrival_ms) OVER (PARTITION BY acct_number ORDER BY arrival_ms) AS valid_to_ms,
       cif, first_name, last_name, city, seq
FROM kept"""

CUSTOMER_MIRROR = """
SELECT cif, acct_number, first_name, last_name, city, arrival_ms, seq
FROM customer_versions
QUALIFY row_number() OVER (PARTITION BY cif ORDER BY arrival_ms DESC, seq DESC) = 1
   AND op <> 'd'"""

ACCOUNT_NUMBER_CHANGES = """
WITH v AS (
  SELECT * FROM customer_versions WHERE op <> 'd' AND acct_number IS NOT NULL
), per AS (
  SELECT cif, acct_number, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms
  FROM v GROUP BY cif, acct_number
), cur AS (
  SELECT cif, acct_number AS current_acct FROM v
  QUALIFY row_number() OVER (PARTITION BY cif ORDER BY arrival_ms DESC, seq DESC) = 1
)
SELECT per.cif, per.acct_number, first_ms, last_ms, per.acct_number = cur.current_acct AS is_current
FROM per JOIN cur USING (cif)
WHERE per.cif IN (SELECT cif FROM per GROUP BY cif HAVING count(*) >= 2)"""

CUSTOMER_ARRIVAL_LAG = """
WITH uses AS (
  SELECT acct, min(arrival_ms) AS first_use_ms FROM (
    SELECT src_acct AS acct, arrival_ms FROM trx_rows
    UNION ALL SELECT dest_acct, arrival_ms FROM trx_rows) u
  WHERE acct IS NOT NULL GROUP BY acct
), born AS (
  SELECT acct_number, min(arrival_ms) AS first_version_ms FROM customer_versions
  WHERE op <> 'd' AND acct_number IS NOT NULL GROUP BY acct_number
)
SELECT acct_number, first_use_ms, first_version_ms, first_version_ms - first_use_ms AS lag_ms,
       first_version_ms - first_use_ms <= 5000 AS within_grace
FROM uses JOIN born ON uses.acct = born.acct_number
WHERE first_version_ms > first_use_ms"""

REDELIVERED_TRANSACTIONS = """
SELECT src_acct, dest_acct, trx_type, amount, timezone('UTC', trx_timestamp) AS trx_timestamp,
       count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM trx_rows GROUP BY src_acct, dest_acct, trx_type, amount, trx_timestamp
HAVING count(*) >= 2"""
