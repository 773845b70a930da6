"""Dashboard reports as DataFrame queries.

Reports over named parties group by display name, so namesakes merge.  To
keep the shuffles small they first aggregate the fact on its integer keys
(a map-side partial aggregate), attach names to the much smaller grouped
rows, and then re-aggregate by name.  The result equals grouping the
joined view row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.functions import dates as D
from remitlake.functions.text import display_name
from remitlake.operators.reporting import (filter_options, in_period, page, percentile_rank, pivot_counts,
                                           share_of_total, top_rows)
from remitlake.plans import views as V
from remitlake.plans.warehouse import Mart



def _count() -> F.Column:
    return F.count(F.lit(1))


# ------------------------------------------------------------ transactions dashboard

def total_transactions(view: DataFrame) -> DataFrame:
    return view.agg(F.count("amount").alias("transactions"))


def total_transactions_period(view: DataFrame, today: dt.date, period: str = "Last month") -> DataFrame:
    return total_transactions(in_period(view, "date", period, today))


def avg_per_day(view: DataFrame) -> DataFrame:
    """Rows divided by (latest date - earliest date) in days, truncating; null for a zero span."""
    a = view.agg(_count().alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi"))
    span = F.datediff(F.col("hi"), F.col("lo"))
    return a.select(F.when(span > 0, F.expr("n div datediff(hi, lo)")).cast("bigint").alias("avg_per_day"))


def avg_per_day_period(view: DataFrame, today: dt.date, period: str = "Last month") -> DataFrame:
    return avg_per_day(in_period(view, "date", period, today))


def completed_pct(ratio: DataFrame, column: str = "completed_pct_all") -> DataFrame:
    return ratio.select(F.col(column).alias("completed_pct"))


def daily_volume(view: DataFrame, cap: int = 10_000) -> DataFrame:
    per = view.groupBy("date").agg(_count().alias("transactions"))
    return top_rows(per, [F.col("transactions").desc(), F.col("date").asc()], cap)


# Output column -> status value counted in it.
STATUS_COLUMNS = {"completed": "completed", "pending": "pending", "failed": "failed",
                  "not_available": D.UNKNOWN_TEXT}


def daily_status(view: DataFrame) -> DataFrame:
    return pivot_counts(view, "date", "transaction_status", STATUS_COLUMNS).orderBy("date")


def weekday_volume(view: DataFrame) -> DataFrame:
    per = view.groupBy("day_name").agg(_count().alias("transactions"))
    return per.orderBy(F.col("transactions").desc(), F.col("day_name").asc())


def currency_summary(view: DataFrame) -> DataFrame:
    per = view.groupBy("currency_code").agg(_count().alias("transactions"),
                                            F.sum("amount").cast("decimal(28,2)").alias("amount"))
    return share_of_total(per, "transactions").orderBy(F.col("transactions").desc(), "currency_code")


def currency_weights(distribution: DataFrame) -> DataFrame:
    return distribution.groupBy("currency_code").agg(F.sum("transactions").cast("bigint").alias("transactions"))


def busiest_days(top: DataFrame) -> DataFrame:
    per = top.groupBy("date").agg(F.sum("transactions").cast("bigint").alias("transactions"))
    return per.orderBy(F.col("transactions").desc(), F.col("date").asc())


def _detail_order() -> list[F.Column]:
    return [F.col("transaction_datetime").desc(), F.col("transaction_id").asc()]


def _named_page(payments: DataFrame, users: DataFrame, size: int, number: int = 1) -> DataFrame:
    """One page of warehouse payments; only its rows look up their parties' names."""
    rows = page(payments, _detail_order(), size, number)
    return V.transactions_raw(rows, users, "total_rows").orderBy(*_detail_order())


def transaction_details(payments: DataFrame, users: DataFrame, size: int = 50, number: int = 1) -> DataFrame:
    return _named_page(payments, users, size, number)


def previous_day_transactions(payments: DataFrame, users: DataFrame, today: dt.date, size: int = 50) -> DataFrame:
    return _named_page(in_period(payments, "transaction_date", "Last day", today), users, size)


# ------------------------------------------------------------ users dashboard

def _names(mart: Mart) -> DataFrame:
    return V.party_attributes(mart.dim_user)


def _by_party(mart: Mart, key_cols: list[str], extra_keys: list[str] | None = None,
              sums: dict[str, str] | None = None) -> DataFrame:
    """Aggregate the fact per key columns (plus currency code or date), counting rows."""
    f = mart.payments
    keys = list(key_cols) + list(extra_keys or [])
    if "currency_code" in keys:
        f = f.join(V._currency(mart), "currency_key")
    if "date" in keys:
        f = f.withColumnRenamed("date_key", "date")
    aggs = [_count().alias("transactions")] + [F.sum(c).alias(a) for a, c in (sums or {}).items()]
    return f.groupBy(*keys).agg(*aggs)


def _name_of(df: DataFrame, names: DataFrame, key: str, as_name: str, attr: str = "name") -> DataFrame:
    """Replace a party key of grouped rows by an attribute; keys without a user get the unknown user's."""
    known = names.select(F.col("user_key").alias("_known"))
    keyed = df.join(known, F.col(key) == F.col("_known"), "left").withColumn(
        key, F.coalesce("_known", F.lit(D.UNKNOWN_ID).cast("bigint"))).drop("_known")
    return keyed.join(names.select(F.col("user_key").alias(key), F.col(attr).alias(as_name)), key).drop(key)


def top_senders(mart: Mart, cap: int = 10_000) -> DataFrame:
    per = _name_of(_by_party(mart, ["sender_key"]), _names(mart), "sender_key", "sender")
    per = per.groupBy("sender").agg(F.sum("transactions").cast("bigint").alias("transactions"))
    return top_rows(per, [F.col("transactions").desc(), F.col("sender").asc()], cap)


def sender_daily_volume(mart: Mart, cap: int = 50_000) -> DataFrame:
    per = _name_of(_by_party(mart, ["sender_key"], ["date"]), _names(mart), "sender_key", "sender")
    per = per.groupBy("date", "sender").agg(F.sum("transactions").cast("bigint").alias("transactions"))
    return top_rows(per, [F.col("transactions").desc(), F.col("date").asc(), F.col("sender").asc()], cap)


def sender_daily_currency(mart: Mart, size: int = 10, number: int = 1) -> DataFrame:
    per = _by_party(mart, ["sender_key"], ["date", "currency_code"], {"amount": "amount"})
    per = _name_of(per, _names(mart), "sender_key", "sender")
    groups = per.groupBy("sender", "date", "currency_code").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.sum("transactions").cast("bigint").alias("transactions"))
    order = [F.col("amount").desc(), F.col("sender").asc(), F.col("date").asc(), F.col("currency_code").asc()]
    return page(groups, order, size, number).select(
        "sender", "date", "currency_code", "amount", "transactions", "total_rows")


def sender_currency_counts(mart: Mart, cap: int = 1_000) -> DataFrame:
    per = _name_of(_by_party(mart, ["sender_key"], ["currency_code"]), _names(mart), "sender_key", "sender")
    per = per.groupBy("sender", "currency_code").agg(F.sum("transactions").cast("bigint").alias("transactions"))
    return top_rows(per, [F.col("transactions").desc(), F.col("sender").asc(), F.col("currency_code").asc()], cap)


def payment_edge_counts(mart: Mart) -> DataFrame:
    """Payment counts per (sender name, receiver name), over all pairs."""
    names = _names(mart)
    per = _by_party(mart, ["sender_key", "receiver_key"])
    per = _name_of(_name_of(per, names, "sender_key", "sender"), names, "receiver_key", "receiver")
    return per.groupBy("sender", "receiver").agg(F.sum("transactions").cast("bigint").alias("transactions"))


def payment_edges(mart: Mart, cap: int = 50_000) -> DataFrame:
    return top_rows(payment_edge_counts(mart),
                    [F.col("transactions").desc(), F.col("sender").asc(), F.col("receiver").asc()], cap)


def sender_receiver_matrix(mart: Mart, cap: int = 10_000) -> DataFrame:
    cells = percentile_rank(payment_edge_counts(mart), "transactions")
    return top_rows(cells.select("sender", "receiver", "transactions", "pct_rank"),
                    [F.col("sender").asc(), F.col("receiver").asc()], cap)


def _by_sender_attribute(mart: Mart, attr: str, out_name: str) -> DataFrame:
    per = _by_party(mart, ["sender_key"], ["currency_code"])
    per = _name_of(per, _names(mart), "sender_key", out_name, attr)
    return per.groupBy(out_name, "currency_code").agg(F.sum("transactions").cast("bigint").alias("transactions"))


def currency_by_age_decade(mart: Mart) -> DataFrame:
    return _by_sender_attribute(mart, "age_decade", "age_bucket_decade")


def currency_by_life_stage(mart: Mart) -> DataFrame:
    return _by_sender_attribute(mart, "stage_label", "stage_label")


def net_flow_by_currency(flow: DataFrame, cap: int = 1_000) -> DataFrame:
    per = flow.groupBy("user_name", "currency_code").agg(F.sum("net_flow").cast("decimal(28,2)").alias("net_flow"))
    return top_rows(per, [F.col("net_flow").desc(), F.col("user_name").asc(), F.col("currency_code").asc()], cap)


def top_violators(violations: DataFrame, cap: int = 50_000) -> DataFrame:
    per = violations.groupBy("sender", "violation_severity").agg(_count().alias("violations"))
    return top_rows(per, [F.col("violations").desc(), F.col("sender").asc(), F.col("violation_severity").asc()], cap)


def daily_violations(violations: DataFrame, cap: int = 1_000) -> DataFrame:
    per = violations.groupBy("transaction_date", "sender").agg(_count().alias("violations"))
    return top_rows(per, [F.col("violations").desc(), F.col("transaction_date").asc(), F.col("sender").asc()], cap)


# ------------------------------------------------------------ audit dashboard

def load_count(history: DataFrame) -> DataFrame:
    return history.agg(F.countDistinct("load_id").alias("loads"))


def loads_by_status(history: DataFrame) -> DataFrame:
    return history.groupBy("process_status").agg(_count().alias("loads"))


def load_details(history: DataFrame, cap: int = 1_000) -> DataFrame:
    return top_rows(history, [F.col("load_id").desc()], cap)


def load_error_totals(ranked: DataFrame) -> DataFrame:
    per = ranked.groupBy("load_id").agg(F.sum("errors").cast("bigint").alias("errors"))
    return per.orderBy(F.col("errors").desc(), F.col("load_id").asc_nulls_last())


def violations_by_load(flagged: DataFrame, cap: int = 10_000) -> DataFrame:
    per = flagged.groupBy("load_id").agg(_count().alias("violations"))
    return top_rows(per, [F.col("violations").desc(), F.col("load_id").asc()], cap)


def listing(df: DataFrame, key: str, cap: int | None = 1_000) -> DataFrame:
    """Rows as stored, ordered by ``key``; at most ``cap`` of them."""
    ordered = df.orderBy(F.col(key).asc())
    return ordered.limit(cap) if cap is not None else ordered


def transaction_filter_options(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Values offered by the date, sender, receiver, status and currency filters.

    The parties' distinct ids are found first, then their names.
    """
    found = filter_options(payments, {
        "date": F.date_format(F.col("transaction_date"), "yyyy-MM-dd"),
        "sender": F.col("sender_id"),
        "receiver": F.col("receiver_id"),
        "status": F.col("status"),
        "currency": F.col("currency"),
    })
    party = F.col("filter").isin("sender", "receiver")
    names = users.select(F.col("user_id").cast("string").alias("_id"), display_name(F.col("first_name"), F.col("last_name")).alias("_name"))
    named = found.join(names, party & (F.col("value") == F.col("_id")), "left")
    return named.select("filter", F.when(party, F.col("_name")).otherwise(F.col("value")).alias("value")).where("value is not null").distinct()


def load_throughput(history: DataFrame) -> DataFrame:
    """Rows per second of every closed load with a recorded duration."""
    closed = history.where(F.col("end_time").isNotNull() & (F.col("duration_seconds") > 0)
                           & F.col("total_rows").isNotNull())
    return closed.select(
        "load_id", "source_system_name", "mode", "total_rows", "duration_seconds",
        (F.col("total_rows") / F.col("duration_seconds").cast("double")).alias("rows_per_second"),
    ).orderBy("load_id")
