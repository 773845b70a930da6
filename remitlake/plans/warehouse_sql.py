"""Reference SQL (DuckDB) for the warehouse queries: typed payments, user dimension, fact."""

from remitlake.plans.dashboard_sql import MART

DWH_TRANSACTIONS = """
SELECT tx_id, transaction_id, sender_id, receiver_id, amount, currency, "timestamp" AS transaction_datetime,
       CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS transaction_date, status, load_id
FROM ledger"""

DIM_USER = MART + "SELECT * FROM dim_user"

FACT_TRANSACTION = MART + "SELECT * FROM fact"

# Payments, first and last time of the ledger's monthly partitions.
LEDGER_BY_MONTH = """
SELECT partition_name, count(tx_id) AS payments, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (SELECT 'transactions_2025' || lpad(m::text, 2, '0') AS partition_name FROM range(1, 13) t(m) UNION ALL SELECT 'transactions_default')
LEFT JOIN (SELECT *, CASE WHEN year(timestamp) = 2025 THEN 'transactions_' || strftime(timestamp, '%Y%m') ELSE 'transactions_default' END AS p
           FROM ledger) ON p = partition_name
GROUP BY partition_name"""
