"""Reference SQL (DuckDB) for the dashboard queries.

Each constant states, over the delivered tables registered as views under
their own names, what the matching query in ``dashboard`` returns.  The SQL
joins the star schema row by row, as the definitions read, so it checks the
DataFrame plans (which pre-aggregate on keys) independently.
"""

# Reporting instant: 2025-12-20 12:00:00 UTC; today is 2025-12-20.

_UTC_DATE = "CAST((l.\"timestamp\" AT TIME ZONE 'UTC') AS DATE)"

# The star schema over the delivered tables: dimensions with unknown members and the fact.
MART = f"""
WITH dim_user AS (
    SELECT user_id AS user_key, first_name, last_name, date_of_birth, sex, age AS age_in_years,
        CASE WHEN age BETWEEN 0 AND 9 THEN '0-9' WHEN age BETWEEN 10 AND 19 THEN '10-19'
             WHEN age BETWEEN 20 AND 29 THEN '20-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
             WHEN age BETWEEN 40 AND 49 THEN '40-49' WHEN age BETWEEN 50 AND 59 THEN '50-59'
             WHEN age BETWEEN 60 AND 69 THEN '60-69' WHEN age >= 70 THEN '70+' ELSE 'N/A' END AS age_bucket_decade,
        CASE WHEN age < 18 THEN '<18' WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
             WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
             WHEN age BETWEEN 55 AND 64 THEN '55-64' WHEN age >= 65 THEN '65+' ELSE 'N/A' END AS age_bucket_life_stage,
        CASE WHEN age < 18 THEN 'Children' WHEN age BETWEEN 18 AND 24 THEN 'Young Adults'
             WHEN age BETWEEN 25 AND 34 THEN 'Early Career' WHEN age BETWEEN 35 AND 44 THEN 'Mid Career / Young Families'
             WHEN age BETWEEN 45 AND 54 THEN 'Established' WHEN age BETWEEN 55 AND 64 THEN 'Pre-Retirement'
             WHEN age >= 65 THEN 'Retirement / Seniors' ELSE 'N/A' END AS age_bucket_life_stage_name
    FROM (SELECT *, CAST(2025 - year(date_of_birth)
                 - CASE WHEN month(date_of_birth) > 12 OR (month(date_of_birth) = 12 AND day(date_of_birth) > 20)
                        THEN 1 ELSE 0 END AS INTEGER) AS age
          FROM app_users)
    UNION ALL
    SELECT -1, 'N/A', 'N/A', DATE '1900-01-01', 'X', NULL, NULL, NULL, NULL
),
dim_currency AS (
    SELECT currency_id AS currency_key, currency_code, currency_name FROM currencies
    UNION ALL SELECT -1, 'N/A', 'N/A'
),
dim_transaction_status AS (
    SELECT transaction_status_id AS transaction_status_key, transaction_status FROM tx_statuses
    UNION ALL SELECT -1, 'N/A'
),
fact AS (
    SELECT
        CASE WHEN {_UTC_DATE} BETWEEN DATE '2023-01-01' AND DATE '2030-12-31' THEN {_UTC_DATE}
             ELSE DATE '1900-01-01' END AS date_key,
        COALESCE(s.user_id, -1) AS sender_key,
        COALESCE(r.user_id, -1) AS receiver_key,
        COALESCE(c.currency_id, -1) AS currency_key,
        COALESCE(t.transaction_status_id, -1) AS transaction_status_key,
        l.amount, l."timestamp" AS transaction_datetime, l.transaction_id
    FROM ledger l
    LEFT JOIN app_users s ON l.sender_id = s.user_id
    LEFT JOIN app_users r ON l.receiver_id = r.user_id
    LEFT JOIN currencies c ON l.currency = c.currency_code
    LEFT JOIN tx_statuses t ON l.status = t.transaction_status
),
tcs AS (
    SELECT f.transaction_id, f.date_key AS date, c.currency_name, c.currency_code, st.transaction_status,
           CASE WHEN f.date_key = DATE '1900-01-01' THEN 'N/A' ELSE dayname(f.date_key) END AS day_name, f.amount,
           f.sender_key, f.receiver_key
    FROM fact f
    JOIN dim_currency c ON f.currency_key = c.currency_key
    JOIN dim_transaction_status st ON f.transaction_status_key = st.transaction_status_key
),
parties AS (
    SELECT t.transaction_id, t.date, su.first_name || ' ' || su.last_name AS sender,
           ru.first_name || ' ' || ru.last_name AS receiver, t.currency_code, t.transaction_status, t.amount,
           su.age_bucket_decade AS sender_age_decade, su.age_bucket_life_stage AS sender_life_stage,
           su.age_bucket_life_stage_name || ' (' || su.age_bucket_life_stage || ')' AS sender_stage_label,
           ru.age_bucket_decade AS receiver_age_decade, ru.age_bucket_life_stage AS receiver_life_stage,
           ru.age_bucket_life_stage_name || ' (' || ru.age_bucket_life_stage || ')' AS receiver_stage_label
    FROM tcs t
    JOIN dim_user su ON t.sender_key = su.user_key
    JOIN dim_user ru ON t.receiver_key = ru.user_key
),
window30 AS (
    SELECT * FROM tcs WHERE CAST(date AS TIMESTAMP) >= TIMESTAMP '2025-12-20 12:00:00' - INTERVAL 30 DAY
),
flow AS (
    SELECT s.user_key, u.first_name || ' ' || u.last_name AS user_name, s.currency_code,
           CAST(r.received - s.sent AS DECIMAL(28,2)) AS net_flow
    FROM (SELECT sender_key AS user_key, currency_code, SUM(amount) AS sent FROM window30 GROUP BY ALL) s
    JOIN (SELECT receiver_key AS user_key, currency_code, SUM(amount) AS received FROM window30 GROUP BY ALL) r
      ON s.user_key = r.user_key AND s.currency_code = r.currency_code
    JOIN dim_user u ON u.user_key = s.user_key
),
raw AS (
    SELECT l.transaction_id, {_UTC_DATE} AS transaction_date, l."timestamp" AS transaction_datetime,
           s.first_name || ' ' || s.last_name AS sender, r.first_name || ' ' || r.last_name AS receiver,
           l.status, l.currency, l.amount, l.load_id
    FROM ledger l
    LEFT JOIN app_users s ON l.sender_id = s.user_id
    LEFT JOIN app_users r ON l.receiver_id = r.user_id
),
violations AS (
    SELECT fp.id, {_UTC_DATE} AS transaction_date, u.first_name || ' ' || u.last_name AS sender, fp.violation_severity
    FROM flagged_payments fp
    JOIN ledger l ON fp.transaction_id = l.transaction_id
    JOIN app_users u ON l.sender_id = u.user_id
),
history AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT a.load_id,
               CASE a.source_system_id WHEN 1 THEN 'transactions_batch_loading'
                                       WHEN 2 THEN 'transactions_stream_loading' END AS source_system_name,
               a.file_name, a.mode, a.start_time, a.end_time, a.process_status, a.total_rows, a.approved_rows,
               a.rejected_rows, a.suspicious_cases, a.duration_seconds,
               row_number() OVER (PARTITION BY a.load_id
                                  ORDER BY (a.end_time IS NOT NULL) DESC, a.end_time DESC, a.start_time DESC) AS rn
        FROM load_audit a)
    WHERE rn = 1
),
ranked_errors AS (
    SELECT load_id, errors, CAST(dense_rank() OVER (ORDER BY errors) AS INTEGER) AS dr
    FROM (SELECT load_id, COUNT(*) AS errors FROM load_errors GROUP BY load_id)
),
ratio_counts AS (
    SELECT COUNT(*) AS n_all, COUNT(*) FILTER (WHERE transaction_status = 'completed') AS c_all,
           COUNT(*) FILTER (WHERE CAST(date AS TIMESTAMP) >= TIMESTAMP '2025-11-20 12:00:00') AS n_30,
           COUNT(*) FILTER (WHERE transaction_status = 'completed'
                            AND CAST(date AS TIMESTAMP) >= TIMESTAMP '2025-11-20 12:00:00') AS c_30
    FROM tcs
),
ratio AS (
    -- 100 * c / n rounded half up to two decimals, in exact integer arithmetic.
    SELECT CASE WHEN n_all > 0 THEN CAST(((20000 * c_all + n_all) // (2 * n_all)) / 100 AS DECIMAL(5,2)) END
               AS completed_pct_all,
           CASE WHEN n_30 > 0 THEN CAST(((20000 * c_30 + n_30) // (2 * n_30)) / 100 AS DECIMAL(5,2)) END
               AS completed_pct_30d
    FROM ratio_counts
),
top5 AS (
    SELECT date, transactions, CAST(dense_rank() OVER (ORDER BY transactions DESC) AS INTEGER) AS dr
    FROM (SELECT date, COUNT(*) AS transactions FROM tcs GROUP BY date)
)
"""

TRANSACTIONS_BY_CURRENCY_STATUS = MART + """
SELECT transaction_id, date, currency_name, currency_code, transaction_status, day_name, amount FROM tcs"""

TRANSACTION_PARTIES = MART + "SELECT * FROM parties"

TRANSACTIONS_RAW = MART + "SELECT * FROM raw"

CURRENCY_DISTRIBUTION = MART + "SELECT currency_code, COUNT(*) AS transactions FROM tcs GROUP BY currency_code"

COMPLETED_RATIO = MART + "SELECT * FROM ratio"

TOP_DAYS = MART + "SELECT * FROM top5 WHERE dr <= 5"

NET_FLOW = MART + "SELECT * FROM flow ORDER BY user_key, currency_code"

USER_VIOLATIONS = MART + "SELECT * FROM violations"

LOAD_HISTORY = MART + "SELECT * FROM history"

ERRORS_BY_LOAD = MART + "SELECT * FROM ranked_errors WHERE dr <= 5"

TOTAL_TRANSACTIONS = MART + "SELECT COUNT(amount) AS transactions FROM tcs"

TOTAL_TRANSACTIONS_LAST_MONTH = MART + """
SELECT COUNT(amount) AS transactions FROM tcs WHERE date >= DATE '2025-11-20' AND date < DATE '2025-12-20'"""

AVG_PER_DAY = MART + """
SELECT CAST(CASE WHEN MAX(date) - MIN(date) > 0 THEN COUNT(*) // (MAX(date) - MIN(date)) END AS BIGINT) AS avg_per_day
FROM tcs"""

AVG_PER_DAY_LAST_MONTH = MART + """
SELECT CAST(CASE WHEN MAX(date) - MIN(date) > 0 THEN COUNT(*) // (MAX(date) - MIN(date)) END AS BIGINT) AS avg_per_day
FROM tcs WHERE date >= DATE '2025-11-20' AND date < DATE '2025-12-20'"""

COMPLETED_PCT = MART + "SELECT completed_pct_all AS completed_pct FROM ratio"

COMPLETED_PCT_30D = MART + "SELECT completed_pct_30d AS completed_pct FROM ratio"

DAILY_VOLUME = MART + """
SELECT date, COUNT(*) AS transactions FROM tcs GROUP BY date ORDER BY transactions DESC, date LIMIT 10000"""

DAILY_STATUS = MART + """
SELECT date,
       NULLIF(COUNT(*) FILTER (WHERE transaction_status = 'completed'), 0) AS completed,
       NULLIF(COUNT(*) FILTER (WHERE transaction_status = 'pending'), 0) AS pending,
       NULLIF(COUNT(*) FILTER (WHERE transaction_status = 'failed'), 0) AS failed,
       NULLIF(COUNT(*) FILTER (WHERE transaction_status = 'N/A'), 0) AS not_available
FROM tcs GROUP BY date"""

WEEKDAY_VOLUME = MART + "SELECT day_name, COUNT(*) AS transactions FROM tcs GROUP BY day_name ORDER BY transactions DESC"

CURRENCY_SUMMARY = MART + """
SELECT currency_code, COUNT(*) AS transactions, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount,
       COUNT(*) / (SELECT COUNT(*) FROM tcs) AS share
FROM tcs GROUP BY currency_code"""

CURRENCY_WEIGHTS = MART + "SELECT currency_code, COUNT(*) AS transactions FROM tcs GROUP BY currency_code"

BUSIEST_DAYS = MART + "SELECT date, transactions FROM top5 WHERE dr <= 5 ORDER BY transactions DESC, date"

_DETAIL = """
SELECT *, (SELECT COUNT(*) FROM {src}) AS total_rows FROM {src}
ORDER BY transaction_datetime DESC, transaction_id LIMIT 50"""

TRANSACTION_DETAILS = MART + _DETAIL.format(src="raw")

PREVIOUS_DAY_TRANSACTIONS = (MART + ", yesterday AS (SELECT * FROM raw WHERE transaction_date = DATE '2025-12-19')"
                             + _DETAIL.format(src="yesterday"))

FILTER_OPTIONS = MART + """
SELECT DISTINCT * FROM (
    SELECT 'date' AS filter, strftime(transaction_date, '%Y-%m-%d') AS value FROM raw
    UNION ALL SELECT 'sender', sender FROM raw
    UNION ALL SELECT 'receiver', receiver FROM raw
    UNION ALL SELECT 'status', status FROM raw
    UNION ALL SELECT 'currency', currency FROM raw)
WHERE value IS NOT NULL"""

TOP_SENDERS = MART + """
SELECT sender, COUNT(*) AS transactions FROM parties GROUP BY sender ORDER BY transactions DESC, sender LIMIT 10000"""

SENDER_DAILY_VOLUME = MART + """
SELECT date, sender, COUNT(*) AS transactions FROM parties GROUP BY date, sender
ORDER BY transactions DESC, date, sender LIMIT 50000"""

SENDER_DAILY_CURRENCY = MART + """
, g AS (SELECT sender, date, currency_code, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount, COUNT(*) AS transactions
        FROM parties GROUP BY sender, date, currency_code)
SELECT *, (SELECT COUNT(*) FROM g) AS total_rows FROM g
ORDER BY amount DESC, sender, date, currency_code LIMIT 10"""

SENDER_CURRENCY_COUNTS = MART + """
SELECT sender, currency_code, COUNT(*) AS transactions FROM parties GROUP BY sender, currency_code
ORDER BY transactions DESC, sender, currency_code LIMIT 1000"""

PAYMENT_EDGES = MART + """
SELECT sender, receiver, COUNT(*) AS transactions FROM parties GROUP BY sender, receiver
ORDER BY transactions DESC, sender, receiver LIMIT 50000"""

SENDER_RECEIVER_MATRIX = MART + """
, cells AS (SELECT sender, receiver, COUNT(*) AS transactions FROM parties GROUP BY sender, receiver),
ranked AS (
    SELECT *, (
        (rank() OVER (ORDER BY transactions) + (COUNT(*) OVER (PARTITION BY transactions)) - 1
         + rank() OVER (ORDER BY transactions)) / 2.0) / COUNT(*) OVER () AS pct_rank
    FROM cells)
SELECT sender, receiver, transactions, pct_rank FROM ranked ORDER BY sender, receiver LIMIT 10000"""

CURRENCY_BY_AGE_DECADE = MART + """
SELECT sender_age_decade AS age_bucket_decade, currency_code, COUNT(*) AS transactions
FROM parties GROUP BY sender_age_decade, currency_code"""

CURRENCY_BY_LIFE_STAGE = MART + """
SELECT sender_stage_label AS stage_label, currency_code, COUNT(*) AS transactions
FROM parties GROUP BY sender_stage_label, currency_code"""

NET_FLOW_BY_CURRENCY = MART + """
SELECT user_name, currency_code, CAST(SUM(net_flow) AS DECIMAL(28,2)) AS net_flow FROM flow
GROUP BY user_name, currency_code ORDER BY net_flow DESC, user_name, currency_code LIMIT 1000"""

TOP_VIOLATORS = MART + """
SELECT sender, violation_severity, COUNT(*) AS violations FROM violations GROUP BY sender, violation_severity
ORDER BY violations DESC, sender, violation_severity LIMIT 50000"""

DAILY_VIOLATIONS = MART + """
SELECT transaction_date, sender, COUNT(*) AS violations FROM violations GROUP BY transaction_date, sender
ORDER BY violations DESC, transaction_date, sender LIMIT 1000"""

LOAD_COUNT = MART + "SELECT COUNT(DISTINCT load_id) AS loads FROM history"

LOADS_BY_STATUS = MART + "SELECT process_status, COUNT(*) AS loads FROM history GROUP BY process_status"

LOAD_DETAILS = MART + "SELECT * FROM history ORDER BY load_id DESC LIMIT 1000"

LOAD_ERROR_TOTALS = MART + """
SELECT load_id, errors FROM ranked_errors WHERE dr <= 5 ORDER BY errors DESC, load_id NULLS LAST"""

VIOLATIONS_BY_LOAD = """
SELECT load_id, COUNT(*) AS violations FROM flagged_payments GROUP BY load_id
ORDER BY violations DESC, load_id LIMIT 10000"""

VIOLATION_LISTING = "SELECT * FROM flagged_payments ORDER BY id LIMIT 1000"

ERROR_LISTING = "SELECT * FROM load_errors ORDER BY id LIMIT 1000"

USERS_LISTING = "SELECT * FROM app_users ORDER BY user_id LIMIT 1000"

CURRENCIES_LISTING = "SELECT * FROM currencies"

STATUSES_LISTING = "SELECT * FROM tx_statuses"

RULES_LISTING = "SELECT * FROM validation_rules"

LOAD_THROUGHPUT = MART + """
SELECT load_id, source_system_name, mode, total_rows, duration_seconds,
       total_rows / CAST(duration_seconds AS DOUBLE) AS rows_per_second
FROM history
WHERE end_time IS NOT NULL AND duration_seconds > 0 AND total_rows IS NOT NULL
ORDER BY load_id"""

SOURCE_SYSTEMS_LISTING = "SELECT source_system_id, source_system_name, created_at FROM source_systems"
