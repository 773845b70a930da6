"""The ledger rewritten into monthly partitions.

Loads scatter payments of all times over many small files.  ``partition_ledger``
sorts them into one partition for each month of a year and one for all other times,
so a reader of one month opens that month's few files.

Every run writes a layout of its own and then names it in a small table.  Readers
follow the newest name, so they see the old layout or the new one, never a mix.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.plans.jobs import new_store
from remitlake.plans.loads import read_ledger
from remitlake.sources import schemas as S
from remitlake.sources.tables import Store

TABLE = "staging/transactions_by_month"
LAYOUTS = "staging/transactions_by_month_layouts"
OTHER_TIMES = "transactions_default"


def partition_names(year: int) -> list[str]:
    return [f"transactions_{year}{month:02d}" for month in range(1, 13)] + [OTHER_TIMES]


def partition_of(timestamp: Column, year: int) -> Column:
    """Name of the partition that a time (UTC) belongs to."""
    start, end = (F.lit(dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc)) for y in (year, year + 1))
    month = F.concat(F.lit("transactions_"), F.date_format(timestamp, "yyyyMM"))
    return F.when((timestamp >= start) & (timestamp < end), month).otherwise(F.lit(OTHER_TIMES))


def _newest(store: Store) -> tuple[int, str]:
    layouts = store.read_written(LAYOUTS)
    last = None if layouts is None else layouts.agg(F.max(F.struct("number", "layout")).alias("last")).first()["last"]
    return (0, "") if last is None else (last["number"], last["layout"])


def partition_ledger(store: Store, year: int) -> None:
    """Write the visible ledger into monthly partitions of ``year`` and let readers use them."""
    number, layout = _newest(store)[0] + 1, uuid.uuid4().hex
    rows = read_ledger(store).withColumn("partition_name", partition_of(F.col("timestamp"), year))
    store.overwrite(rows, f"{TABLE}/{layout}", partition_by=["partition_name"], cluster_by=["timestamp"])
    store.append(store.spark.range(1).select(F.lit(number).alias("number"), F.lit(layout).alias("layout")), LAYOUTS)


def read_partitioned(store: Store) -> DataFrame:
    """Ledger rows with their ``partition_name``; a filter on it opens only the partitions that it names."""
    schema = store.spark.createDataFrame([], S.LEDGER).schema.add("partition_name", "string")
    return store.spark.read.schema(schema).parquet(store.path(f"{TABLE}/{_newest(store)[1]}"))


def ledger_by_month_job(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Partition the ledger by month; payments, first and last time of every partition, empty ones included."""
    store = new_store(spark, folder, "months")
    partition_ledger(store, year)
    found = read_partitioned(store).groupBy("partition_name").agg(
        F.count("*").alias("payments"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, partition_names(year)))).alias("partition_name"))
    return names.join(found, "partition_name", "left").fillna(0, ["payments"])
