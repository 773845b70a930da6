"""Warehouse refresh: build, check, build the star schema, check.

``full_refresh`` overwrites every warehouse and star-schema table, running
the warehouse suite before the star schema is built and the star-schema
suite after it; a failed step stops the refresh.

``incremental_refresh`` merges new ledger rows into the warehouse payments
table and rewrites only the date partitions it touches.  ``by="key"`` takes
every ledger row whose ``transaction_id`` the warehouse lacks, so late rows
are kept; ``by="event_time"`` takes rows strictly after the warehouse's
latest ``transaction_datetime`` (a high-water mark), which skips late and
equal-time rows.  ``refresh_from_loads`` needs no comparison: it remembers which
loads it has merged and takes the others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.functions import dates as D
from remitlake.operators.quality import mart_suite, run_checks, warehouse_suite
from remitlake.plans import loads as L
from remitlake.plans import warehouse as W
from remitlake.sources import schemas as S
from remitlake.sources.tables import Store, conform

DWH_TX = "dwh/transactions"
MERGED = "dwh/merged_loads"


class CheckFailed(RuntimeError):
    """A data-quality suite found failing rows; later refresh steps did not run."""

    def __init__(self, layer: str, failures: list):
        super().__init__(f"{layer} checks failed: {failures}")
        self.failures = failures


def warehouse_tables(wh: W.Warehouse) -> dict[str, DataFrame]:
    return {"dwh_transactions": wh.transactions, "dwh_users": wh.users, "dwh_currencies": wh.currencies,
            "dwh_transaction_statuses": wh.statuses, "dwh_calendar": wh.calendar}


def mart_tables(m: W.Mart) -> dict[str, DataFrame]:
    return {"fact_transaction": m.fact, "dim_user": m.dim_user, "dim_currency": m.dim_currency,
            "dim_transaction_status": m.dim_transaction_status, "dim_calendar": m.dim_calendar}


def check_layer(tables: dict[str, DataFrame], suite, layer: str, raise_on_failure: bool = True) -> DataFrame:
    """Run a suite; raise ``CheckFailed`` when any check fails."""
    results = run_checks(tables, suite)
    rows = results.collect()  # one small row per check
    failed = [(r["check_name"], r["failures"]) for r in rows if not r["passed"]]
    if failed and raise_on_failure:
        raise CheckFailed(layer, failed)
    return results.sparkSession.createDataFrame(rows, results.schema)


def full_refresh(spark: SparkSession, store: Store, ledger: DataFrame, users: DataFrame, currencies: DataFrame,
                 statuses: DataFrame, as_of: dt.date) -> DataFrame:
    """Rebuild and check both layers; returns ``table_name, row_count`` per built table."""
    W.write_warehouse(store, W.build_warehouse(spark, ledger, users, currencies, statuses))
    wh = W.read_warehouse(store)
    check_layer(warehouse_tables(wh), warehouse_suite(), "warehouse")
    W.write_mart(store, W.build_mart(wh, as_of))
    mart = W.read_mart(store)
    check_layer(mart_tables(mart), mart_suite(), "star schema")
    return table_counts({**warehouse_tables(wh), **mart_tables(mart)})


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ incremental

def new_rows(source: DataFrame, target: DataFrame, by: str = "key") -> DataFrame:
    """Warehouse rows of ``source`` (typed) that an incremental refresh adds."""
    if by == "key":
        return source.join(target.select("transaction_id"), "transaction_id", "left_anti")
    if by == "event_time":
        mark = target.agg(F.max("transaction_datetime")).first()[0]
        floor = mark if mark is not None else dt.datetime.combine(D.UNKNOWN_DATE, dt.time(), dt.timezone.utc)
        return source.where(F.col("transaction_datetime") > F.lit(floor))
    raise ValueError(f"unknown incremental mode {by!r}")


def upsert_partitions(store: Store, table: str, delta: DataFrame, key: str, partition: str, new_keys: bool = False) -> int:
    """Merge ``delta`` into a partitioned table: rows with a delta key are
    replaced; only partitions holding delta rows or replaced rows are read in full and
    rewritten, once.  With ``new_keys`` the table is known to hold no delta key, so
    it isn't searched for them.  Returns the number of partitions rewritten."""
    spark = store.spark
    run = f"{store.root}/_runs/upsert-{uuid.uuid4().hex[:12]}"
    delta.write.parquet(f"{run}/delta")
    delta = spark.read.parquet(f"{run}/delta")
    target = spark.read.parquet(store.path(table))
    keys = delta.select(key).distinct()
    touched = delta.select(partition)
    if not new_keys:
        touched = touched.union(target.join(keys, key, "left_semi").select(partition))
    values = [row[0] for row in touched.distinct().collect()]  # partitions, such as days
    if values:
        kept = target.where(F.col(partition).isin(values)).join(keys, key, "left_anti")
        # The rewritten partitions replace the ones they were read from when the write commits.
        store.overwrite(kept.unionByName(delta.select(*target.columns)), table, partition_by=[partition], dynamic=True, cluster_by=[key])
    return len(values)


def incremental_refresh(store: Store, ledger: DataFrame, by: str = "key") -> DataFrame:
    """Bring the warehouse payments table up to date with ``ledger``; returns the table."""
    spark = store.spark
    source = W.dwh_transactions(ledger)
    if not store.written(DWH_TX):
        store.overwrite(source, DWH_TX, partition_by=["transaction_date"], cluster_by=["transaction_id"])
    else:
        target = spark.read.parquet(store.path(DWH_TX))
        upsert_partitions(store, DWH_TX, new_rows(source, target, by), "transaction_id", "transaction_date", new_keys=by == "key")
    return spark.read.parquet(store.path(DWH_TX))


def unmerged_rows(store: Store) -> DataFrame:
    """Ledger rows of closed loads that no refresh has merged yet; reads only those loads' files."""
    written = store.spark.read.schema(T.StructType([*S.LEDGER.fields, T.StructField("writer", T.StringType())])).parquet(store.path("ledger"))
    merged = store.read_written(MERGED)
    loads = written.select("writer", "load_id").distinct().join(L.committed_load_ids(store), "load_id", "left_semi")
    if merged is not None:
        written = written.where(~F.col("writer").isin([r[0] for r in merged.select("writer").distinct().collect()]))
    return written.join(loads.select("load_id").distinct(), "load_id", "left_semi")


def refresh_from_loads(store: Store) -> DataFrame:
    """Bring the warehouse payments table up to date with the loads of ``store``; returns the table.

    The refresh keeps a record of the loads it has merged.  It reads the other closed
    loads and the dates that their payments touch, nothing else: loads only add ids
    that the ledger lacked.  A refresh that stopped before its record was written
    merges the same rows again, with the same result.
    """
    spark = store.spark
    first = not store.written(DWH_TX)
    if not store.written("ledger"):
        return incremental_refresh(store, L.read_ledger(store)) if first else spark.read.parquet(store.path(DWH_TX))
    rows = unmerged_rows(store)
    writers = rows.select("writer").distinct()
    run = f"{store.root}/_runs/merged-{uuid.uuid4().hex[:12]}"
    writers.write.parquet(run)
    if first:
        incremental_refresh(store, L.read_ledger(store))
    else:
        upsert_partitions(store, DWH_TX, W.dwh_transactions(conform(rows, S.LEDGER)), "transaction_id", "transaction_date", new_keys=True)
    store.append(spark.read.schema("writer string").parquet(run), MERGED)
    return spark.read.parquet(store.path(DWH_TX))


def refresh_star_schema(store: Store, users: DataFrame, currencies: DataFrame, statuses: DataFrame,
                        as_of: dt.date, check: bool = True) -> W.Mart:
    """Rewrite the master-data warehouse tables, check the warehouse, rebuild
    the star schema from it and check that.  The payments table is left as
    the incremental refresh maintains it."""
    spark = store.spark
    store.overwrite(W.calendar(spark), "dwh/calendar")
    store.overwrite(W.dwh_users(users), "dwh/users")
    store.overwrite(W.dwh_currencies(currencies), "dwh/currencies")
    store.overwrite(W.dwh_statuses(statuses), "dwh/transaction_statuses")
    wh = W.read_warehouse(store)
    if check:
        check_layer(warehouse_tables(wh), warehouse_suite(), "warehouse")
    W.write_mart(store, W.build_mart(wh, as_of))
    mart = W.read_mart(store)
    if check:
        check_layer(mart_tables(mart), mart_suite(), "star schema")
    return mart
