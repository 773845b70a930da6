"""Reference SQL (DuckDB) of the investigations, over the delivered tables."""

ACCOUNT_STATEMENTS = """
WITH lines AS (
  SELECT sender_id AS user_id, currency, tx_id, 'out' AS direction, receiver_id AS counterparty_id, timestamp, -amount AS amount
  FROM ledger WHERE status = 'completed'
  UNION ALL
  SELECT receiver_id, currency, tx_id, 'in', sender_id, timestamp, amount FROM ledger WHERE status = 'completed')
SELECT *, CAST(sum(amount) OVER (PARTITION BY user_id, currency ORDER BY timestamp, tx_id, direction DESC
                                 ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS balance
FROM lines"""

SENDER_VELOCITY = """
WITH paced AS (
  SELECT sender_id, count(*) OVER (PARTITION BY sender_id ORDER BY timestamp
    RANGE BETWEEN INTERVAL '3599.999999 seconds' PRECEDING AND CURRENT ROW) AS pace
  FROM ledger),
speed AS (SELECT min(CAST(json_extract_string(params, '$.max_per_hour') AS BIGINT)) AS most
          FROM validation_rules WHERE active AND rule_type = 'velocity_limit')
SELECT sender_id, count(*) AS payments, max(pace) AS peak_per_hour,
       CASE WHEN any_value(most) IS NOT NULL THEN count(*) FILTER (WHERE pace > most) END AS breaches
FROM paced, speed GROUP BY sender_id"""

LOAD_RECONCILIATION = """
WITH closing AS (
  SELECT * FROM load_audit WHERE end_time IS NOT NULL AND load_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY end_time DESC) = 1),
ids AS (SELECT load_id FROM load_audit UNION SELECT load_id FROM ledger UNION SELECT load_id FROM load_errors
        UNION SELECT load_id FROM flagged_payments),
counted AS (
  SELECT i.load_id, c.load_id IS NOT NULL AS closed, approved_rows, rejected_rows, suspicious_cases,
    process_status = 'rejected_errors_detected' AS refused, coalesce(l.n, 0) AS ledger_rows, coalesce(e.n, 0) AS error_rows,
    coalesce(f.n, 0) AS flag_rows
  FROM ids i LEFT JOIN closing c USING (load_id)
  LEFT JOIN (SELECT load_id, count(*) AS n FROM ledger GROUP BY 1) l USING (load_id)
  LEFT JOIN (SELECT load_id, count(*) AS n FROM load_errors GROUP BY 1) e USING (load_id)
  LEFT JOIN (SELECT load_id, count(*) AS n FROM flagged_payments GROUP BY 1) f USING (load_id)
  WHERE i.load_id IS NOT NULL)
SELECT load_id, approved_rows, ledger_rows, rejected_rows, error_rows, suspicious_cases, flag_rows,
  CASE WHEN NOT closed THEN ledger_rows + error_rows + flag_rows = 0
       ELSE coalesce(approved_rows = ledger_rows
         AND (rejected_rows = error_rows OR (refused AND rejected_rows IS NOT NULL AND error_rows = 0))
         AND (suspicious_cases = flag_rows OR (refused AND suspicious_cases = -1 AND flag_rows = 0)), false) END AS reconciled
FROM counted"""

RESCREEN = """
WITH broken AS (
  SELECT transaction_id, 'Amount ' || amount || ' exceeds threshold 10000' AS violation_reason, 'high' AS violation_severity
  FROM ledger WHERE amount > 10000
  UNION
  SELECT transaction_id, 'Sender ' || sender_id || ' is blacklisted', 'critical' FROM ledger WHERE sender_id IN (3, 41, 58, 19)),
flags AS (SELECT transaction_id, violation_reason, count(*) AS flags FROM flagged_payments GROUP BY ALL)
SELECT coalesce(b.transaction_id, f.transaction_id) AS transaction_id, coalesce(b.violation_reason, f.violation_reason) AS violation_reason,
  CASE WHEN b.transaction_id IS NULL THEN 'unfounded' WHEN flags IS NULL THEN 'missed' ELSE 'confirmed' END AS state,
  violation_severity, coalesce(flags, 0) AS flags
FROM broken b FULL JOIN flags f ON b.transaction_id = f.transaction_id AND b.violation_reason = f.violation_reason"""

FILTERED_TRANSACTIONS = """
WITH names AS (SELECT user_id, first_name || ' ' || last_name AS name FROM app_users)
SELECT transaction_id, CAST(timestamp AS DATE) AS transaction_date, timestamp AS transaction_datetime, s.name AS sender,
  r.name AS receiver, status, currency, amount, load_id
FROM ledger l LEFT JOIN names s ON s.user_id = sender_id LEFT JOIN names r ON r.user_id = receiver_id
WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' AND status IN ('completed', 'pending')
  AND currency IN ('HKD', 'USD', 'EUR') AND amount BETWEEN 100 AND 9000
  AND s.name IN (SELECT name FROM names WHERE user_id BETWEEN 1 AND 10)"""
