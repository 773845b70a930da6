"""Reference SQL (DuckDB) for the monitoring queries in ``monitoring``.

Rates follow the same definition as the DataFrame plans: per series and
epoch-aligned tumbling window, the reset-corrected increase over the
seconds between the window's first and last sample.
"""


def _rates(metric_filter: str, seconds: int) -> str:
    width = seconds * 1_000_000
    return f"""
WITH s AS (
    SELECT metric, job, instance, topic, gc, ts, MAX(value) AS value
    FROM metric_samples
    WHERE value IS NOT NULL AND job = 'kafka' AND {metric_filter}
    GROUP BY metric, job, instance, topic, gc, ts
),
w AS (
    SELECT *, make_timestamp((epoch_us(ts) // {width}) * {width}) AS window_start,
           LAG(value) OVER (PARTITION BY metric, job, instance, topic, gc,
                                         (epoch_us(ts) // {width}) ORDER BY ts) AS prev
    FROM s
),
rates AS (
    SELECT metric, job, instance, topic, gc, window_start,
           SUM(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END)
             / ((epoch_us(MAX(ts)) - epoch_us(MIN(ts))) / 1000000.0) AS rate
    FROM w
    GROUP BY metric, job, instance, topic, gc, window_start
    HAVING COUNT(*) >= 2 AND MAX(ts) > MIN(ts)
)
"""


_TOPIC = "topic IS NOT NULL AND topic <> ''"

CPU_RATE = _rates("metric = 'process_cpu_seconds_total'", 60) + """
SELECT instance, window_start, rate FROM rates"""

BROKER_PANELS = (_rates(f"""(metric = 'jvm_gc_collection_seconds_sum'
    OR (metric IN ('kafka_server_brokertopicmetrics_bytesin_total', 'kafka_server_brokertopicmetrics_bytesout_total',
                   'kafka_server_brokertopicmetrics_messagesin_total') AND {_TOPIC}))""", 300) + """
SELECT 'gc_time' AS panel, instance AS label, window_start, SUM(rate) AS rate
FROM rates WHERE metric = 'jvm_gc_collection_seconds_sum' GROUP BY instance, window_start, metric, job, topic
UNION ALL
SELECT CASE metric WHEN 'kafka_server_brokertopicmetrics_bytesin_total' THEN 'bytes_in'
                   WHEN 'kafka_server_brokertopicmetrics_bytesout_total' THEN 'bytes_out'
                   ELSE 'messages_in' END, topic, window_start, SUM(rate)
FROM rates WHERE metric <> 'jvm_gc_collection_seconds_sum' GROUP BY metric, job, topic, gc, window_start""")

MESSAGES_PER_MINUTE = _rates(f"metric = 'kafka_server_brokertopicmetrics_messagesin_total' AND {_TOPIC}", 300) + """
SELECT topic, window_start, 60 * AVG(rate) AS per_minute FROM rates GROUP BY topic, window_start"""

PAYMENT_TOPIC_TOTAL = """
SELECT SUM(value) AS messages FROM (
    SELECT arg_max(value, ts) AS value
    FROM metric_samples
    WHERE value IS NOT NULL AND job = 'kafka' AND topic = 'transactions'
      AND metric = 'kafka_server_brokertopicmetrics_messagesin_total'
    GROUP BY metric, job, instance, topic, gc)"""

TOP_LEVELS = """
WITH per AS (SELECT level, COUNT(*) AS events FROM app_logs GROUP BY level),
ranked AS (SELECT *, row_number() OVER (ORDER BY events DESC, level) AS r FROM per),
named AS (SELECT CASE WHEN r <= 5 THEN level ELSE 'Other' END AS level, SUM(events) AS events
          FROM ranked GROUP BY 1)
SELECT level, CAST(events AS BIGINT) AS events, events / (SELECT COUNT(*) FROM app_logs) AS share
FROM named WHERE events > 0"""

TOP_APPS_LEVELS = """
WITH l AS (SELECT * FROM app_logs WHERE app_name IS NOT NULL),
apps AS (SELECT app_name, row_number() OVER (ORDER BY COUNT(*) DESC, app_name) AS r FROM l GROUP BY app_name),
g AS (SELECT CASE WHEN a.r <= 5 THEN l.app_name ELSE 'Other' END AS app, l.level, COUNT(*) AS events
      FROM l JOIN apps a USING (app_name) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY app ORDER BY events DESC, level) AS rn FROM g)
SELECT app, CASE WHEN rn <= 3 THEN level ELSE 'Other' END AS level, CAST(SUM(events) AS BIGINT) AS events
FROM r GROUP BY 1, 2 HAVING SUM(events) > 0"""

LOG_HISTOGRAM = """
WITH b AS (SELECT date_trunc('hour', logged_at) AS h FROM app_logs),
hours AS (SELECT UNNEST(generate_series(MIN(h), MAX(h), INTERVAL 1 HOUR)) AS bucket_start FROM b)
SELECT hours.bucket_start, COUNT(b.h) AS events
FROM hours LEFT JOIN b ON b.h = hours.bucket_start GROUP BY hours.bucket_start"""
