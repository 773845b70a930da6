"""Payments and amounts per day, currency and status, kept current by every load.

Once ``start`` has summed up the ledger, each load adds the totals of what it
accepts.  Its rows follow the loads' commit protocol: they are written under the
load's own key, so a repeated load replaces them, and count once the load has closed.
Reports on days then read this table, whose size follows days and loads, not payments.
``start`` can be called again at any time to fold the loads' rows into one set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions import dates as D
from remitlake.operators.reporting import in_period
from remitlake.sources.tables import Store

TABLE = "dm/daily_totals"
KEYS = ["transaction_date", "currency", "status"]
START = "start"
COLUMNS = ("transaction_date date, currency string, status string, payments bigint, amount decimal(28,2), load_id bigint, "
           "generation int, writer string")


def totals_of(ledger: DataFrame) -> DataFrame:
    """Totals computed afresh from ledger rows."""
    return ledger.groupBy(D.utc_date(F.col("timestamp")).alias("transaction_date"), "currency", "status").agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount"), F.min("load_id").alias("load_id"))


def _stored(store: Store) -> DataFrame:
    return store.spark.read.schema(COLUMNS).parquet(store.path(TABLE))


def _generation(store: Store) -> int:
    last = _stored(store).agg(F.max("generation")).first()[0] if store.written(TABLE) else None
    return 0 if last is None else last


def _write(store: Store, rows: DataFrame, generation: int, writer: str) -> None:
    keyed = totals_of(rows).withColumns({"generation": F.lit(generation), "writer": F.lit(writer)})
    store.overwrite(keyed.coalesce(1) if writer != START else keyed, TABLE, partition_by=["generation", "writer"], dynamic=True)


def start(store: Store, ledger: DataFrame) -> None:
    """Sum up the visible ``ledger``; from now on loads keep the totals current."""
    _write(store, ledger, _generation(store) + 1, START)


def add(store: Store, rows: DataFrame, writer: str) -> None:
    """Add a load's new ledger rows, if the store keeps totals."""
    if store.written(TABLE):
        _write(store, rows, _generation(store), writer)


def read(store: Store, closed_loads: DataFrame) -> DataFrame:
    """The totals of all loads that count (``load_id``): all loads of one writer close together."""
    rows = _stored(store).where(F.col("generation") == _generation(store))
    added = rows.where(F.col("writer") != START).join(closed_loads, "load_id", "left_semi")
    return rows.where(F.col("writer") == START).unionByName(added).groupBy(*KEYS).agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast("decimal(28,2)").alias("amount"))


def period_volume(totals: DataFrame, today: dt.date, period: str = "Last month") -> DataFrame:
    """``transactions`` and ``avg_per_day`` of a dashboard period, from the days' totals."""
    days = in_period(totals.withColumn("date", D.calendar_date_key(F.col("transaction_date"))), "date", period, today)
    found = days.agg(F.coalesce(F.sum("payments"), F.lit(0)).alias("transactions"), F.datediff(F.max("date"), F.min("date")).alias("span"))
    return found.select("transactions", F.when(F.col("span") > 0, F.expr("transactions div span")).alias("avg_per_day"))
