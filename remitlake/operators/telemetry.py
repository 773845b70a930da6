"""Pipeline telemetry: counter rates from metric samples, summaries of log events.

A counter series is the samples sharing ``metric, job, instance, topic, gc``.
Null values are dropped and a scrape stored twice counts once.  Rates are
taken per tumbling window aligned to the epoch: within a window the
series' samples in time order give the increase -- the sum of
``v(i) - v(i-1)``, or ``v(i)`` where the counter fell (a process restart
resets it) -- divided by the seconds between the window's first and last
sample.  A window needs two samples for a rate.

The lag runs over (series, window) partitions, which hold at most one
window's samples, so no task ever sees a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["metric", "job", "instance", "topic", "gc"]

CPU_SECONDS = "process_cpu_seconds_total"
GC_SECONDS = "jvm_gc_collection_seconds_sum"
TOPIC_METRICS = {
    "bytes_in": "kafka_server_brokertopicmetrics_bytesin_total",
    "bytes_out": "kafka_server_brokertopicmetrics_bytesout_total",
    "messages_in": "kafka_server_brokertopicmetrics_messagesin_total",
}


def clean_samples(samples: DataFrame) -> DataFrame:
    """Non-null samples, one per series and timestamp."""
    s = samples.where(F.col("value").isNotNull())
    return s.groupBy(*SERIES, "ts").agg(F.max("value").alias("value"))


def window_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    epoch_us = F.unix_micros(ts)
    width = seconds * 1_000_000
    return F.timestamp_micros(epoch_us - F.pmod(epoch_us, F.lit(width)))


def counter_rate(samples: DataFrame, seconds: int) -> DataFrame:
    """Per series and window: ``rate`` (per second), with ``samples`` used."""
    s = clean_samples(samples).withColumn("window_start", window_start(F.col("ts"), seconds))
    w = Window.partitionBy(*SERIES, "window_start").orderBy("ts")
    prev = F.lag("value").over(w)
    s = s.select("*", F.when(prev.isNull(), F.lit(None))
                 .when(F.col("value") >= prev, F.col("value") - prev)
                 .otherwise(F.col("value")).alias("inc"))
    agg = s.groupBy(*SERIES, "window_start").agg(
        F.sum("inc").alias("increase"), F.count(F.lit(1)).alias("samples"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    span = (F.unix_micros(F.col("last_ts")) - F.unix_micros(F.col("first_ts"))) / 1_000_000.0
    return agg.where((F.col("samples") >= 2) & (span > 0)).select(
        *SERIES, "window_start", (F.col("increase") / span).alias("rate"), "samples")


def sum_rate_without(rates: DataFrame, label: str) -> DataFrame:
    """Sum rates across ``label``: group by every other series label and the window."""
    keep = [c for c in SERIES if c != label]
    return rates.groupBy(*keep, "window_start").agg(F.sum("rate").alias("rate"))


def latest_total(samples: DataFrame) -> DataFrame:
    """Each series' latest non-null value, summed over the given samples."""
    s = clean_samples(samples)
    latest = s.groupBy(*SERIES).agg(F.max_by("value", "ts").alias("value"))
    return latest.agg(F.sum("value").alias("messages"))


# ------------------------------------------------------------------ logs

def top_levels(logs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent levels (ties by name) with counts and shares; the rest as Other."""
    per = logs.groupBy("level").agg(F.count(F.lit(1)).alias("events"))
    ranked = per.withColumn("r", F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("level"))))
    named = ranked.withColumn("level", F.when(F.col("r") <= n, F.col("level")).otherwise(F.lit("Other")))
    out = named.groupBy("level").agg(F.sum("events").cast("bigint").alias("events")).where(F.col("events") > 0)
    total = F.sum("events").over(Window.partitionBy())
    return out.withColumn("share", F.col("events") / total).orderBy(F.col("events").desc(), "level")


def top_apps_levels(logs: DataFrame, apps: int = 5, levels: int = 3) -> DataFrame:
    """Events of the top apps and, within each, the top levels, with Other buckets."""
    l = logs.where(F.col("app_name").isNotNull())
    per_app_level = l.groupBy("app_name", "level").agg(F.count(F.lit(1)).alias("events"))
    per_app = per_app_level.groupBy("app_name").agg(F.sum("events").alias("n"))
    top = per_app.orderBy(F.col("n").desc(), "app_name").limit(apps).select("app_name", F.lit(True).alias("top"))
    grouped = per_app_level.join(top, "app_name", "left").select(
        F.when(F.col("top"), F.col("app_name")).otherwise(F.lit("Other")).alias("app"), "level", "events")
    per = grouped.groupBy("app", "level").agg(F.sum("events").alias("events"))
    w = Window.partitionBy("app").orderBy(F.col("events").desc(), F.col("level"))
    per = per.withColumn("r", F.row_number().over(w))
    named = per.select("app", F.when(F.col("r") <= levels, F.col("level")).otherwise(F.lit("Other")).alias("level"),
                       "events")
    return named.groupBy("app", "level").agg(F.sum("events").cast("bigint").alias("events")) \
        .where(F.col("events") > 0)


BUCKET_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
BUCKETS_A_ROW = 10_000


def log_histogram(logs: DataFrame, unit: str = "hour") -> DataFrame:
    """Events per time bucket (``minute``, ``hour`` or ``day``) from the earliest to the latest, empty ones as 0.

    The buckets are listed in stretches, so a time far off makes many rows but no huge one.
    """
    bucket = F.date_trunc(unit, F.col("logged_at"))
    counts = logs.groupBy(bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("events"))
    width = BUCKET_MICROS[unit]
    bounds = logs.agg(F.unix_micros(F.min(bucket)).alias("lo"), F.unix_micros(F.max(bucket)).alias("hi")).where("lo is not null")
    stretches = bounds.select("hi", F.explode(F.sequence("lo", "hi", F.lit(width * BUCKETS_A_ROW))).alias("lo"))
    stretch_end = F.least(F.col("hi"), F.col("lo") + width * (BUCKETS_A_ROW - 1))
    all_buckets = stretches.select(F.explode(F.sequence("lo", stretch_end, F.lit(width))).alias("at")).select(
        F.timestamp_micros("at").alias("bucket_start"))
    return all_buckets.join(counts, "bucket_start", "left").select(
        "bucket_start", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))


def log_listing(logs: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest events with time, app, level and message."""
    return logs.orderBy(F.col("logged_at").desc()).limit(n).select("logged_at", "app_name", "level", "message")
