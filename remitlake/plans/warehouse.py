"""Warehouse layer and star schema.

The warehouse layer holds typed copies of the staging tables plus the
calendar; the star schema (mart) holds four dimensions, each with one
unknown member, and the payment fact whose keys fall back to those members.

The date key needs no calendar join (the calendar is a contiguous range of
days).  Currency and status dimensions are tiny and fall under the
planner's broadcast threshold; the user dimension grows with the data, so
the two user lookups are key joins whose strategy the planner (and AQE's
skew handling, at run time with actual sizes) chooses.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions import dates as D
from remitlake.sources import schemas as S
from remitlake.sources.tables import Store, conform

# ---------------------------------------------------------------- warehouse layer

def calendar(spark: SparkSession, start: dt.date = D.CALENDAR_START, end: dt.date = D.CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` with its 23 attributes."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("d"))
    return days.select(D.calendar_columns(F.col("d")))


def dwh_users(users: DataFrame) -> DataFrame:
    return conform(users, S.USERS)


def dwh_currencies(currencies: DataFrame) -> DataFrame:
    return conform(currencies, S.CURRENCIES)


def dwh_statuses(statuses: DataFrame) -> DataFrame:
    return conform(statuses, S.STATUSES)


def dwh_transactions(ledger: DataFrame) -> DataFrame:
    """Typed copy of the ledger: ``timestamp`` becomes ``transaction_datetime``
    and its UTC date ``transaction_date``.  No filtering or repair."""
    return ledger.select(
        F.col("tx_id").cast("bigint"),
        F.col("transaction_id").cast("string"),
        F.col("sender_id").cast("bigint"),
        F.col("receiver_id").cast("bigint"),
        F.col("amount").cast(S.MONEY),
        F.col("currency").cast("string"),
        F.col("timestamp").cast("timestamp").alias("transaction_datetime"),
        D.utc_date(F.col("timestamp")).alias("transaction_date"),
        F.col("status").cast("string"),
        F.col("load_id").cast("bigint"),
    )


# ---------------------------------------------------------------- star schema

def dim_calendar(cal: DataFrame) -> DataFrame:
    """Calendar keyed by ``date_key`` plus the unknown day."""
    dim = cal.withColumnRenamed("date_id", "date_key")
    unknown = {
        "date_key": D.UNKNOWN_DATE, "date_number": D.UNKNOWN_ID,
        "day_name": D.UNKNOWN_TEXT, "day_name_abbr": D.UNKNOWN_TEXT,
        "month_number": D.UNKNOWN_ID, "month_name": D.UNKNOWN_TEXT, "month_name_abbr": D.UNKNOWN_TEXT,
        "quarter_number": D.UNKNOWN_ID, "quarter_name": D.UNKNOWN_TEXT,
        "start_of_month": D.UNKNOWN_DATE, "end_of_month": D.UNKNOWN_DATE,
        "start_of_quarter": D.UNKNOWN_DATE, "end_of_quarter": D.UNKNOWN_DATE,
        "start_of_year": D.UNKNOWN_DATE, "end_of_year": D.UNKNOWN_DATE,
        "yyyymm": str(D.UNKNOWN_ID), "yyyymmdd": str(D.UNKNOWN_ID),
        "year_number": D.UNKNOWN_ID, "year_only": D.UNKNOWN_TEXT, "year_quarter": D.UNKNOWN_TEXT,
        "year_quarter_month": D.UNKNOWN_TEXT, "year_month": D.UNKNOWN_TEXT, "is_weekend": D.UNKNOWN_ID,
    }
    return with_unknown_member(dim, unknown)


def dim_currency(cur: DataFrame) -> DataFrame:
    dim = cur.withColumnRenamed("currency_id", "currency_key")
    return with_unknown_member(dim, {"currency_key": D.UNKNOWN_ID, "currency_code": D.UNKNOWN_TEXT,
                                     "currency_name": D.UNKNOWN_TEXT})


def dim_transaction_status(st: DataFrame) -> DataFrame:
    dim = st.withColumnRenamed("transaction_status_id", "transaction_status_key")
    return with_unknown_member(dim, {"transaction_status_key": D.UNKNOWN_ID,
                                     "transaction_status": D.UNKNOWN_TEXT})


def dim_user(users: DataFrame, as_of: dt.date) -> DataFrame:
    """Users with age in completed years at ``as_of`` and three age buckets,
    plus the unknown user (sex ``X``, null age and buckets)."""
    age = D.age_in_years(F.col("date_of_birth"), as_of)
    dim = users.select(
        F.col("user_id").alias("user_key"), "first_name", "last_name", "date_of_birth", "sex",
        age.alias("age_in_years"),
    ).select(
        "*",
        D.decade_bucket(F.col("age_in_years")).alias("age_bucket_decade"),
        D.life_stage_bucket(F.col("age_in_years")).alias("age_bucket_life_stage"),
        D.life_stage_name(F.col("age_in_years")).alias("age_bucket_life_stage_name"),
    )
    return with_unknown_member(dim, {"user_key": D.UNKNOWN_ID, "first_name": D.UNKNOWN_TEXT,
                                     "last_name": D.UNKNOWN_TEXT, "date_of_birth": D.UNKNOWN_DATE,
                                     "sex": "X"})


def with_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Add the dimension's one sentinel row; columns not given are null."""
    spark = dim.sparkSession
    row = spark.range(1).select([
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields
    ])
    return dim.unionByName(row)


def fact_transaction(tx: DataFrame, dim_user_df: DataFrame, dim_currency_df: DataFrame,
                     dim_status_df: DataFrame, cal_start: dt.date = D.CALENDAR_START,
                     cal_end: dt.date = D.CALENDAR_END, check_parties: bool = True) -> DataFrame:
    """One row per warehouse payment with keys into the four dimensions.

    The date key needs no join: the calendar is the contiguous range
    ``cal_start..cal_end``, so a range test gives the same key.  The two user
    lookups only need the set of user keys, so they join a single key column.
    Without ``check_parties`` the party keys are the payments' own user ids, known
    or not; reports that aggregate first look users up in the grouped rows.
    """
    # Distinct keys: the lookups cannot repeat a payment, and a lookup whose
    # key no report reads is removed by the optimizer.
    users = dim_user_df.select(F.col("user_key")).where(F.col("user_key") != D.UNKNOWN_ID).distinct()
    senders = users.select(F.col("user_key").alias("_sender_key"))
    receivers = users.select(F.col("user_key").alias("_receiver_key"))
    cur = (dim_currency_df.where(F.col("currency_key") != D.UNKNOWN_ID)
           .select("currency_key", F.col("currency_code").alias("_cc")))
    sts = (dim_status_df.where(F.col("transaction_status_key") != D.UNKNOWN_ID)
           .select("transaction_status_key", F.col("transaction_status").alias("_ts")))
    if check_parties:
        parties = (tx.join(senders, tx["sender_id"] == senders["_sender_key"], "left")
                   .join(receivers, tx["receiver_id"] == receivers["_receiver_key"], "left"))
    else:
        parties = tx.withColumns({"_sender_key": F.col("sender_id"), "_receiver_key": F.col("receiver_id")})
    out = (
        parties.join(cur, tx["currency"] == cur["_cc"], "left")
        .join(sts, tx["status"] == sts["_ts"], "left")
    )
    return out.select(
        D.calendar_date_key(F.col("transaction_date"), cal_start, cal_end).alias("date_key"),
        F.coalesce(F.col("_sender_key"), F.lit(D.UNKNOWN_ID).cast("bigint")).alias("sender_key"),
        F.coalesce(F.col("_receiver_key"), F.lit(D.UNKNOWN_ID).cast("bigint")).alias("receiver_key"),
        F.coalesce(F.col("currency_key"), F.lit(D.UNKNOWN_ID).cast("bigint")).alias("currency_key"),
        F.coalesce(F.col("transaction_status_key"), F.lit(D.UNKNOWN_ID).cast("bigint")).alias("transaction_status_key"),
        F.col("amount"),
        F.col("transaction_datetime"),
        F.col("transaction_id"),
    )


@dataclass
class Mart:
    """The star schema as DataFrames.

    ``payments`` is the fact for reports that aggregate before they look users up:
    its party keys may lack a user.
    """

    fact: DataFrame
    dim_user: DataFrame
    dim_currency: DataFrame
    dim_transaction_status: DataFrame
    dim_calendar: DataFrame
    payments: DataFrame


@dataclass
class Warehouse:
    """The warehouse layer as DataFrames."""

    transactions: DataFrame
    users: DataFrame
    currencies: DataFrame
    statuses: DataFrame
    calendar: DataFrame


def build_warehouse(spark: SparkSession, ledger: DataFrame, users: DataFrame, currencies: DataFrame,
                    statuses: DataFrame) -> Warehouse:
    return Warehouse(dwh_transactions(ledger), dwh_users(users), dwh_currencies(currencies),
                     dwh_statuses(statuses), calendar(spark))


def build_mart(wh: Warehouse, as_of: dt.date) -> Mart:
    du = dim_user(wh.users, as_of)
    dc = dim_currency(wh.currencies)
    ds = dim_transaction_status(wh.statuses)
    fact = fact_transaction(wh.transactions, du, dc, ds)
    payments = fact_transaction(wh.transactions, du, dc, ds, check_parties=False)
    return Mart(fact, du, dc, ds, dim_calendar(wh.calendar), payments)


def mart_from_tables(spark: SparkSession, ledger: DataFrame, users: DataFrame, currencies: DataFrame,
                     statuses: DataFrame, as_of: dt.date) -> Mart:
    """The star schema computed on the fly from staging tables (nothing is written)."""
    return build_mart(build_warehouse(spark, ledger, users, currencies, statuses), as_of)


# ---------------------------------------------------------------- stored layers

def read_warehouse(store: Store) -> Warehouse:
    sp = store.spark
    return Warehouse(sp.read.parquet(store.path("dwh/transactions")), sp.read.parquet(store.path("dwh/users")),
                     sp.read.parquet(store.path("dwh/currencies")),
                     sp.read.parquet(store.path("dwh/transaction_statuses")),
                     sp.read.parquet(store.path("dwh/calendar")))


def read_mart(store: Store) -> Mart:
    sp = store.spark
    fact = sp.read.parquet(store.path("dm/fact_transaction"))
    return Mart(fact, sp.read.parquet(store.path("dm/dim_user")),
                sp.read.parquet(store.path("dm/dim_currency")),
                sp.read.parquet(store.path("dm/dim_transaction_status")),
                sp.read.parquet(store.path("dm/dim_calendar")), fact)


def write_warehouse(store: Store, wh: Warehouse) -> None:
    """Overwrite every warehouse table in full; payments are partitioned by date."""
    store.overwrite(wh.calendar, "dwh/calendar")
    store.overwrite(wh.users, "dwh/users")
    store.overwrite(wh.currencies, "dwh/currencies")
    store.overwrite(wh.statuses, "dwh/transaction_statuses")
    store.overwrite(wh.transactions, "dwh/transactions", partition_by=["transaction_date"],
                    cluster_by=["transaction_id"])


def write_mart(store: Store, mart: Mart) -> None:
    """Overwrite every star-schema table in full; the fact is partitioned by date key."""
    store.overwrite(mart.dim_calendar, "dm/dim_calendar")
    store.overwrite(mart.dim_user, "dm/dim_user")
    store.overwrite(mart.dim_currency, "dm/dim_currency")
    store.overwrite(mart.dim_transaction_status, "dm/dim_transaction_status")
    store.overwrite(mart.fact, "dm/fact_transaction", partition_by=["date_key"], cluster_by=["transaction_id"])
