"""Payments that were delivered with differing contents.

A load keeps the first delivery of an id and rejects later ones as duplicates, so
a correction that arrives under the same id is lost.  This report finds such ids
over files, messages and the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.operators import classify as K
from remitlake.session import new_run_folder, utc_session
from remitlake.sources.messages import decode_messages
from remitlake.sources.records import bind_records
from remitlake.sources.tables import read_input

CONTENT = ["sender_id", "receiver_id", "amount", "currency", "timestamp", "status"]


def valid_records(raw: DataFrame, scratch: str) -> DataFrame:
    """Typed contents of the records that pass the schema rules.

    Checked records are written to ``scratch`` before they are filtered, or the filter
    would run every check once more.
    """
    K.validate(raw).write.parquet(scratch)
    return raw.sparkSession.read.parquet(scratch).where(F.size("schema_errors") == 0).select(
        "transaction_id", F.col("t_sender").alias("sender_id"), F.col("t_receiver").alias("receiver_id"),
        F.col("t_amount").alias("amount"), "currency", F.col("t_timestamp").alias("timestamp"), "status")


def conflicting_deliveries(lines: DataFrame, messages: DataFrame, ledger: DataFrame, scratch: str) -> DataFrame:
    """Ids with two or more versions, and the fields in which these differ.

    Equal versions are counted together before ids are, so an id that was delivered
    very many times is no burden.  Message rows with the same position are one message.
    """
    single = messages.groupBy("topic", "partition", "offset").agg(F.first("value").alias("value"))
    delivered = valid_records(bind_records(lines), f"{scratch}/lines").unionByName(
        valid_records(decode_messages(single), f"{scratch}/messages"))
    every = delivered.withColumn("delivered", F.lit(1)).unionByName(
        ledger.where("transaction_id is not null").select("transaction_id", *CONTENT, F.lit(0).alias("delivered")))
    versions = every.groupBy("transaction_id", *CONTENT).agg(
        F.sum("delivered").alias("delivered"), F.min("delivered").alias("source"))
    differs = [F.when((F.min(c) != F.max(c)) | (F.count(c) > 0) & (F.count(c) < F.count("*")), F.lit(c)) for c in CONTENT]
    return versions.groupBy("transaction_id").agg(
        F.sum("delivered").alias("deliveries"), F.count("*").alias("versions"), (F.min("source") == 0).alias("in_ledger"),
        F.concat_ws(",", *differs).alias("differing_fields")).where("versions > 1")


def conflicting_deliveries_report(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return conflicting_deliveries(*(read_input(spark, folder, t) for t in ("file_lines", "topic_messages", "ledger")),
                                  new_run_folder(spark, "deliveries"))
