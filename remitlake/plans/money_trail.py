"""Follow money from blacklisted senders through the payments that may pass it on.

A payment is on the trail if its sender is listed, or received a trail payment in
the 24 hours before it.  ``hops`` counts the hands along the shortest such way.

What a payment makes its receiver able to do is kept per user and day as two
instants only.  On the same day every payment after the user's first receipt is
reached; on the next day every payment up to 24 hours after the last one.  So a
user with very many payments is never gathered in one task, and nothing is paired.
Each round reads just the days that the round before it opened, from the ledger itself:
only the trail is written, never a copy of all payments.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions import dates as D
from remitlake.operators.rules import blacklist_ids
from remitlake.session import new_run_folder, utc_session
from remitlake.sources.tables import read_input

DAY_MICROS = 86_400_000_000
COLUMNS = ["tx_id", "transaction_id", "sender_id", "receiver_id", "amount", "currency", "timestamp"]
REACH = "sender_id bigint, day int, first bigint, last bigint"


def listed_senders(rules: DataFrame) -> list[int]:
    """All user ids that active blacklist rules name."""
    ids: set[int] = set()
    for row in rules.where("active and rule_type = 'sender_blacklist'").select("params").collect():
        try:
            params = json.loads(row["params"] or "{}")
        except ValueError:
            continue
        if isinstance(params, dict):
            ids.update(i for i in blacklist_ids(params.get("blacklist")) if abs(i) < 1 << 63)
    return sorted(ids)


def _reached(first: Column, last: Column) -> Column:
    """Whether a payment follows the day's first receipt, or the previous day's last one within 24 hours."""
    at = F.col("at")
    return F.coalesce(at > first, F.lit(False)) | F.coalesce(at - DAY_MICROS <= last, F.lit(False))


def money_trail(ledger: DataFrame, listed: list[int], scratch: str) -> DataFrame:
    """Completed payments on the trail with their ``hops``; intermediate tables go to ``scratch``.

    There are as many rounds as the longest trail has hops.  Without listed users the
    result is empty.
    """
    spark = ledger.sparkSession
    payments = ledger.where("status = 'completed'").select(
        *COLUMNS, F.unix_micros("timestamp").alias("at"), F.unix_date(D.utc_date(F.col("timestamp"))).alias("day"))
    is_listed = F.col("sender_id").isin(listed) if listed else F.lit(False)
    found, hops = payments.where(is_listed), 1
    while True:
        found.write.parquet(f"{scratch}/trail/hops={hops}")
        received = spark.read.schema(payments.schema).parquet(f"{scratch}/trail/hops={hops}").groupBy("receiver_id", "day").agg(
            F.min("at").alias("first"), F.max("at").alias("last"))
        none = F.lit(None).cast("bigint")
        reach = received.select(F.col("receiver_id").alias("sender_id"), F.explode(F.array(
            F.struct("day", "first", none.alias("last")),
            F.struct((F.col("day") + 1).alias("day"), none.alias("first"), "last"))).alias("r")).groupBy(
            "sender_id", F.col("r.day").alias("day")).agg(F.min("r.first").alias("first"), F.max("r.last").alias("last"))
        known = (spark.read.schema(REACH).parquet(f"{scratch}/reach/*") if hops > 1 else spark.createDataFrame([], REACH)).groupBy(
            "sender_id", "day").agg(F.min("first").alias("known_first"), F.max("last").alias("known_last"))
        wider = (F.coalesce(F.col("first") < F.col("known_first"), F.col("first").isNotNull())
                 | F.coalesce(F.col("last") > F.col("known_last"), F.col("last").isNotNull()))
        opened = reach.join(known, ["sender_id", "day"], "left").where(wider)
        opened.write.parquet(f"{scratch}/reach/{hops}")
        opened = spark.read.schema(opened.schema).parquet(f"{scratch}/reach/{hops}")
        days = opened.agg(F.min("day").alias("low"), F.max("day").alias("high")).first()
        if days["low"] is None:
            break
        # Bounds on the stored timestamp let the scan skip parts of the ledger.
        start, end = (F.timestamp_seconds(F.lit(day * 86_400)) for day in (days["low"], days["high"] + 1))
        found = (payments.where((F.col("timestamp") >= start) & (F.col("timestamp") < end) & ~is_listed).join(opened, ["sender_id", "day"])
                 .where(_reached(F.col("first"), F.col("last")) & ~_reached(F.col("known_first"), F.col("known_last")))
                 .select(*payments.columns))
        hops += 1
    stored = ledger.select(*COLUMNS).schema.add("hops", "integer")
    return spark.read.schema(stored).parquet(f"{scratch}/trail")


def blacklist_money_trail_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that may carry money of blacklisted senders, with the hands it went through."""
    utc_session(spark)
    listed = listed_senders(read_input(spark, folder, "validation_rules"))
    return money_trail(read_input(spark, folder, "ledger"), listed, new_run_folder(spark, "trail"))
