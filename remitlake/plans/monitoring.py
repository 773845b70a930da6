"""Monitoring panels over broker counter samples and application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators import telemetry as M
from remitlake.session import utc_session
from remitlake.sources.tables import read_input

BROKER_JOB = "kafka"
PAYMENT_TOPIC = "transactions"


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return read_input(spark, folder, "metric_samples").where(F.col("job") == BROKER_JOB)


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return read_input(spark, folder, "app_logs")


def _has_topic() -> F.Column:
    return F.col("topic").isNotNull() & (F.col("topic") != "")


def cpu_rate(samples: DataFrame, seconds: int = 60) -> DataFrame:
    """Per-second CPU use of each broker instance per window."""
    r = M.counter_rate(samples.where(F.col("metric") == M.CPU_SECONDS), seconds)
    return r.select("instance", "window_start", "rate")


def broker_panels(samples: DataFrame, seconds: int = 300) -> DataFrame:
    """GC time per instance; bytes in/out and messages in per topic across instances."""
    gc = M.sum_rate_without(M.counter_rate(samples.where(F.col("metric") == M.GC_SECONDS), seconds), "gc")
    parts = [gc.select(F.lit("gc_time").alias("panel"), F.col("instance").alias("label"), "window_start", "rate")]
    for panel, metric in M.TOPIC_METRICS.items():
        r = M.counter_rate(samples.where((F.col("metric") == metric) & _has_topic()), seconds)
        s = M.sum_rate_without(r, "instance")
        parts.append(s.select(F.lit(panel).alias("panel"), F.col("topic").alias("label"), "window_start", "rate"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def messages_per_minute(samples: DataFrame, seconds: int = 300) -> DataFrame:
    """Messages in per minute per topic, averaged across instances."""
    r = M.counter_rate(samples.where((F.col("metric") == M.TOPIC_METRICS["messages_in"]) & _has_topic()), seconds)
    return r.groupBy("topic", "window_start").agg((F.avg("rate") * 60).alias("per_minute"))


def payment_topic_total(samples: DataFrame, topic: str = PAYMENT_TOPIC) -> DataFrame:
    s = samples.where((F.col("metric") == M.TOPIC_METRICS["messages_in"]) & (F.col("topic") == topic))
    return M.latest_total(s)


def counter_rate_report(spark, folder):
    return cpu_rate(_samples(spark, folder))


def sum_rate_without_report(spark, folder):
    return broker_panels(_samples(spark, folder))


def avg_per_minute_report(spark, folder):
    return messages_per_minute(_samples(spark, folder))


def latest_total_report(spark, folder):
    return payment_topic_total(_samples(spark, folder))


def top_levels_report(spark, folder):
    return M.top_levels(_logs(spark, folder))


def top_apps_levels_report(spark, folder):
    return M.top_apps_levels(_logs(spark, folder))


def log_histogram_report(spark, folder):
    return M.log_histogram(_logs(spark, folder))


def log_listing_report(spark, folder):
    return M.log_listing(_logs(spark, folder))
