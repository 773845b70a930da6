"""Take back everything that a faulty source system loaded.

The withdrawn loads are named in a small table first.  From then on no reader of the
ledger, the rejected records or the violations sees their rows, and their ids are free
for later loads.  Then the days that held their payments are rewritten in the
warehouse and in the star schema, and the audit history gets a closing row for each load
that says so.  All steps start from what the loads stored, so a run after a crash
completes the withdrawal, and one more run changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions import dates as D
from remitlake.plans import daily_totals
from remitlake.plans import loads as L
from remitlake.plans import refresh as R
from remitlake.plans import warehouse as W
from remitlake.plans.dashboard import REPORT_TODAY
from remitlake.plans.jobs import new_store
from remitlake.plans.views import latest_audit
from remitlake.sources.tables import Store, read_input

WITHDRAWN_STATUS = "withdrawn"


def _any_of(column: str, days: set[dt.date | None]) -> Column:
    found = F.col(column).isin([d for d in days if d is not None])
    return found | F.col(column).isNull() if None in days else found


def _replace_days(store: Store, table: str, column: str, rows: DataFrame, days: set[dt.date | None]) -> None:
    """Let ``rows`` take the place of all that the table holds for ``days``; days without rows become empty."""
    filled = {row[0] for row in rows.select(column).distinct().collect()}  # days, not payments
    if filled:
        store.overwrite(rows, table, partition_by=[column], dynamic=True, cluster_by=["transaction_id"])
    for day in days - filled:
        folder = f"{store.path(table)}/{column}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"
        store.spark.createDataFrame([], rows.drop(column).schema).write.mode("overwrite").parquet(folder)


def withdraw_source(store: Store, source_system_id: int, after_marking=None) -> None:
    """Withdraw all loads of a source from every layer of ``store``.

    A load belongs to the source if any of its audit rows says so.  ``after_marking``
    (for crash drills) is called when readers no longer see the loads and the warehouse still does.
    """
    spark = store.spark
    audit = store.read("load_audit")
    source = audit.where((F.col("source_system_id") == source_system_id) & F.col("load_id").isNotNull()).select("load_id").distinct()
    run = f"{store.root}/_runs/withdrawal-{uuid.uuid4().hex[:12]}"
    source.write.parquet(f"{run}/loads")
    source = spark.read.schema("load_id bigint").parquet(f"{run}/loads")
    store.overwrite(source.withColumn("source", F.lit(source_system_id)), L.WITHDRAWN, partition_by=["source"], dynamic=True)
    if after_marking is not None:
        after_marking()

    stored = store.read("ledger").join(source, "load_id", "left_semi")
    days = {row[0] for row in stored.select(D.utc_date(F.col("timestamp"))).distinct().collect()}
    if days and store.written(R.DWH_TX):
        payments = spark.read.parquet(store.path(R.DWH_TX))
        kept = payments.where(_any_of("transaction_date", days)).join(source, "load_id", "left_anti").select(*payments.columns)
        _replace_days(store, R.DWH_TX, "transaction_date", kept, days)
    if days and store.written("dm/fact_transaction"):
        mart = W.read_mart(store)
        keys = {d if d is not None and D.CALENDAR_START <= d <= D.CALENDAR_END else D.UNKNOWN_DATE for d in days}
        touched = _any_of("transaction_date", days)
        if D.UNKNOWN_DATE in keys:
            touched |= D.calendar_date_key(F.col("transaction_date")) == F.lit(D.UNKNOWN_DATE)
        payments = spark.read.parquet(store.path(R.DWH_TX)).where(touched)
        fact = W.fact_transaction(payments, mart.dim_user, mart.dim_currency, mart.dim_transaction_status)
        _replace_days(store, "dm/fact_transaction", "date_key", fact.select(*mart.fact.columns), keys)
    if store.written(daily_totals.TABLE):
        daily_totals.start(store, L.read_ledger(store))

    last = latest_audit(audit.join(source, "load_id", "left_semi")).where(F.col("process_status") != WITHDRAWN_STATUS)
    now = L.utc_now()
    last.withColumns({"process_status": F.lit(WITHDRAWN_STATUS), "end_time": F.lit(now)}).write.parquet(f"{run}/audit")
    L.write_audit(store, spark.read.schema(last.schema).parquet(f"{run}/audit"), f"withdrawal-{run[-12:]}")


def withdraw_source_job(spark: SparkSession, folder: str, source_system_id: int = L.STREAM_SOURCE) -> DataFrame:
    """Build both warehouse layers, withdraw one source's loads and return the warehouse payments that stay."""
    store = new_store(spark, folder, "withdrawal")
    R.refresh_from_loads(store)
    R.refresh_star_schema(store, *(read_input(spark, folder, t) for t in ("app_users", "currencies", "tx_statuses")), REPORT_TODAY, check=False)
    withdraw_source(store, source_system_id)
    return spark.read.parquet(store.path(R.DWH_TX)).select("tx_id", "transaction_id", "transaction_datetime", "transaction_date", "load_id")
