"""Report views over the star schema, the warehouse and the audit tables.

Each view is a DataFrame function.  The mart's inner joins to dimensions
that hold every fact key (unknown members included) cannot drop or repeat a
fact row, so a view joins only the dimensions whose columns it shows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitlake.functions import dates as D
from remitlake.functions.text import display_name, stage_label
from remitlake.operators.reporting import dense_rank_within
from remitlake.plans.warehouse import Mart

# Seeded source systems: id and name.
SOURCE_SYSTEMS = [(1, "transactions_batch_loading"), (2, "transactions_stream_loading")]


def source_systems(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("source_system_id", T.LongType()),
                           T.StructField("source_system_name", T.StringType())])
    return spark.createDataFrame(SOURCE_SYSTEMS, schema)


def _day_name_of_key(date_key) -> F.Column:
    """The calendar dimension's ``day_name`` for a fact date key."""
    return F.when(date_key == F.lit(D.UNKNOWN_DATE), F.lit(D.UNKNOWN_TEXT)).otherwise(D.day_name(date_key))


def _currency(mart: Mart) -> DataFrame:
    return mart.dim_currency.select("currency_key", "currency_code", "currency_name")


def _status(mart: Mart) -> DataFrame:
    return mart.dim_transaction_status.select("transaction_status_key", "transaction_status")


def transactions_by_currency_status(mart: Mart) -> DataFrame:
    """Fact rows with currency, status and day attributes."""
    f = mart.fact.join(_currency(mart), "currency_key").join(_status(mart), "transaction_status_key")
    return f.select(
        "transaction_id", F.col("date_key").alias("date"), "currency_name", "currency_code",
        "transaction_status", _day_name_of_key(F.col("date_key")).alias("day_name"), "amount",
    )


def party_attributes(dim_user: DataFrame) -> DataFrame:
    """Per user key: display name, decade, life stage and stage label."""
    return dim_user.select(
        "user_key",
        display_name(F.col("first_name"), F.col("last_name")).alias("name"),
        F.col("age_bucket_decade").alias("age_decade"),
        F.col("age_bucket_life_stage").alias("life_stage"),
        stage_label(F.col("age_bucket_life_stage_name"), F.col("age_bucket_life_stage")).alias("stage_label"),
    )


def transaction_parties(mart: Mart) -> DataFrame:
    """Fact rows with named parties and each party's own age buckets; each party is looked up once."""
    p = party_attributes(mart.dim_user)
    unknown = F.lit(f"{D.UNKNOWN_TEXT} {D.UNKNOWN_TEXT}")
    s = p.select([F.col(c).alias(f"s_{c}") for c in p.columns])
    r = p.select([F.col(c).alias(f"r_{c}") for c in p.columns])
    f = (mart.payments.join(_currency(mart), "currency_key").join(_status(mart), "transaction_status_key")
         .join(s, F.col("sender_key") == F.col("s_user_key"), "left")
         .join(r, F.col("receiver_key") == F.col("r_user_key"), "left"))
    return f.select(
        "transaction_id", F.col("date_key").alias("date"),
        F.when(F.col("s_user_key").isNull(), unknown).otherwise(F.col("s_name")).alias("sender"),
        F.when(F.col("r_user_key").isNull(), unknown).otherwise(F.col("r_name")).alias("receiver"),
        "currency_code", "transaction_status", "amount",
        F.col("s_age_decade").alias("sender_age_decade"), F.col("s_life_stage").alias("sender_life_stage"),
        F.col("s_stage_label").alias("sender_stage_label"),
        F.col("r_age_decade").alias("receiver_age_decade"), F.col("r_life_stage").alias("receiver_life_stage"),
        F.col("r_stage_label").alias("receiver_stage_label"),
    )


def transactions_raw(dwh_tx: DataFrame, users: DataFrame, *more: str) -> DataFrame:
    """Warehouse payments with party names (null when the id has no user) and any ``more`` of their columns."""
    names = users.select("user_id", display_name(F.col("first_name"), F.col("last_name")).alias("name"))
    s = names.select(F.col("user_id").alias("_s"), F.col("name").alias("sender"))
    r = names.select(F.col("user_id").alias("_r"), F.col("name").alias("receiver"))
    t = (dwh_tx.join(s, dwh_tx["sender_id"] == s["_s"], "left")
         .join(r, dwh_tx["receiver_id"] == r["_r"], "left"))
    return t.select("transaction_id", "transaction_date", "transaction_datetime", "sender", "receiver",
                    "status", "currency", "amount", "load_id", *more)


def currency_distribution(mart: Mart) -> DataFrame:
    """Payments per currency code ('N/A' for codes not in the master data)."""
    per_key = mart.fact.groupBy("currency_key").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.join(_currency(mart), "currency_key")
            .groupBy("currency_code").agg(F.sum("n").alias("transactions")))


def _window_start(as_of: dt.datetime, days: int = 30) -> F.Column:
    return F.lit(as_of) - F.expr(f"INTERVAL {days} DAYS")


def _in_trailing_window(date_key, as_of: dt.datetime, days: int = 30) -> F.Column:
    """Midnight of the date at or after ``as_of - days``; no upper bound."""
    return date_key.cast("timestamp") >= _window_start(as_of, days)


def completed_ratio(mart: Mart, as_of: dt.datetime) -> DataFrame:
    """Percent of completed payments, all time and in the trailing 30 days."""
    f = mart.fact.join(_status(mart), "transaction_status_key")
    done = F.col("transaction_status") == "completed"
    recent = _in_trailing_window(F.col("date_key"), as_of)
    agg = f.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count(F.when(done, 1)).alias("c_all"),
        F.count(F.when(recent, 1)).alias("n_30"),
        F.count(F.when(recent & done, 1)).alias("c_30"),
    )
    return agg.select(
        percent_half_up("c_all", "n_all").alias("completed_pct_all"),
        percent_half_up("c_30", "n_30").alias("completed_pct_30d"),
    )


def percent_half_up(num: str, den: str) -> F.Column:
    """``round(100 * num / den, 2)`` half up, in exact integer arithmetic; null when den is 0."""
    q = F.expr(f"(20000 * {num} + {den}) div (2 * {den})")
    return F.when(F.col(den) > 0, (q.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def top_days(mart: Mart, n: int = 5) -> DataFrame:
    """Days whose payment count is among the ``n`` highest distinct counts."""
    per_day = mart.fact.groupBy(F.col("date_key").alias("date")).agg(F.count(F.lit(1)).alias("transactions"))
    return dense_rank_within(per_day, "transactions", n, descending=True)


def net_flow(mart: Mart, as_of: dt.datetime) -> DataFrame:
    """Money received minus money sent per user and currency over 30 days;
    users who only sent or only received in a currency are absent.

    One pass: every payment becomes a sent row for its sender and a received
    row for its receiver, and one aggregate per (user, currency) sums both."""
    f = mart.fact.where(_in_trailing_window(F.col("date_key"), as_of)).join(_currency(mart), "currency_key")
    sides = f.select("currency_code", "amount", F.explode(F.array(
        F.struct(F.col("sender_key").alias("user_key"), F.lit(True).alias("sent")),
        F.struct(F.col("receiver_key").alias("user_key"), F.lit(False).alias("sent")))).alias("side"))
    per = sides.groupBy(F.col("side.user_key").alias("user_key"), "currency_code").agg(
        F.sum(F.when(F.col("side.sent"), F.col("amount"))).alias("sent"),
        F.sum(F.when(~F.col("side.sent"), F.col("amount"))).alias("received"),
        F.count_if(F.col("side.sent")).alias("n_sent"),
        F.count_if(~F.col("side.sent")).alias("n_received"))
    names = mart.dim_user.select("user_key", display_name(F.col("first_name"), F.col("last_name")).alias("user_name"))
    out = per.where((F.col("n_sent") > 0) & (F.col("n_received") > 0)).join(names, "user_key", "left")
    return out.select(
        "user_key", "user_name", "currency_code",
        (F.col("received") - F.col("sent")).cast("decimal(28,2)").alias("net_flow"),
    ).orderBy("user_key", "currency_code")


def user_violations(flagged: DataFrame, ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Flags joined to their payment and its sender; flags without a payment drop out."""
    tx = ledger.select("transaction_id", D.utc_date(F.col("timestamp")).alias("transaction_date"), "sender_id")
    names = users.select("user_id", display_name(F.col("first_name"), F.col("last_name")).alias("sender"))
    j = (flagged.select("id", "transaction_id", "violation_severity")
         .join(tx, "transaction_id")
         .join(names, F.col("sender_id") == F.col("user_id")))
    return j.select("id", "transaction_date", "sender", "violation_severity")


AUDIT_COLUMNS = ["load_id", "source_system_id", "file_name", "mode", "start_time", "end_time", "process_status",
                 "total_rows", "approved_rows", "rejected_rows", "suspicious_cases", "duration_seconds"]


def latest_audit(audit: DataFrame) -> DataFrame:
    """One row per load: its closing row if it has one, else its opening row."""
    closed = F.col("end_time").isNotNull()
    latest = audit.groupBy("load_id").agg(
        F.max_by(F.struct(*[c for c in AUDIT_COLUMNS if c != "load_id"]),
                 F.struct(closed.cast("int"), F.col("end_time"), F.col("start_time"))).alias("s"))
    return latest.select("load_id", "s.*")


def load_history(audit: DataFrame, systems: DataFrame) -> DataFrame:
    """Each load's latest audit state with its source-system name."""
    latest = latest_audit(audit)
    j = latest.join(systems.select("source_system_id", "source_system_name"),
                    "source_system_id", "left")
    return j.select("load_id", "source_system_name", *[c for c in AUDIT_COLUMNS if c not in ("load_id", "source_system_id")])


def errors_by_load(errors: DataFrame, n: int = 5, descending: bool = False) -> DataFrame:
    """Error counts per load keeping the ``n`` lowest distinct counts (ascending,
    as the dashboard ranks them) or, with ``descending``, the highest."""
    per = errors.groupBy("load_id").agg(F.count(F.lit(1)).alias("errors"))
    return dense_rank_within(per, "errors", n, descending=descending)
