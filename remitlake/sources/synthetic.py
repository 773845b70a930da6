"""Synthetic payment tables for load and throughput testing.

``generate_transactions`` builds a table of ``rows`` payments with ids
``tx1..txN`` as a distributed job: every field is drawn from a hash of
``(seed, row id, field)``, so the output does not depend on how Spark
partitions the work.  ``skew`` bends every draw towards the first values, so
few senders, currencies and small amounts make most payments.  Write the result with ``plans.jobs.write_csv`` to
get payment files, or encode it with ``sources.messages.payment_messages``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.checks import CURRENCIES, STATUSES

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, row: Column, field: str) -> Column:
    """A reproducible draw in [0, 1) for one field of one row."""
    h = F.xxhash64(F.lit(seed), row, F.lit(field))
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def _pick(draw: Column, values: Sequence[str]) -> Column:
    """The value at the drawn share of the list."""
    return F.element_at(F.array(*map(F.lit, values)), F.floor(draw * len(values)).cast("int") + 1)


def generate_transactions(spark: SparkSession, rows: int, min_amount: float = 1.0, max_amount: float = 10_000.0,
                          start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31),
                          people: int = 10, seed: int = 0, skew: float = 0.0) -> DataFrame:
    """``rows`` payments with the seven record fields, typed.

    Senders and receivers are ``1..people``, amounts lie in ``[min_amount,
    max_amount]``.  With ``skew`` 0 all values are equally likely; otherwise a
    draw ``u`` counts as ``u ** (1 + skew)``, which gives the first tenth of the
    senders ``0.1 ** (1 / (1 + skew))`` of all payments.  Receivers always differ
    from senders; times are uniform between the two dates at midnight UTC.
    """
    if people < 2:
        raise ValueError("payments need at least two people")
    ids = spark.range(rows)
    row = F.col("id")

    def draw(field: str) -> Column:
        return F.pow(uniform(seed, row, field), F.lit(1.0 + skew))

    sender = (F.floor(draw("sender") * people) + 1).cast("bigint")
    amount = F.round(F.lit(min_amount) + draw("amount") * F.lit(max_amount - min_amount), 2).cast("decimal(18,2)")
    currency, status = _pick(draw("currency"), CURRENCIES), _pick(draw("status"), STATUSES)
    shift = (F.floor(uniform(seed, row, "receiver") * (people - 1)) + 1).cast("bigint")
    receiver = ((F.col("sender_id") - 1 + shift) % people) + 1
    t0 = dt.datetime.combine(start, dt.time()).replace(tzinfo=dt.timezone.utc)
    t1 = dt.datetime.combine(end, dt.time()).replace(tzinfo=dt.timezone.utc)
    lo = int(t0.timestamp() * 1_000_000)
    span = int((t1 - t0).total_seconds() * 1_000_000)
    ts = F.timestamp_micros(F.lit(lo) + (uniform(seed, row, "timestamp") * span).cast("bigint"))
    return ids.select(
        F.concat(F.lit("tx"), (row + 1).cast("string")).alias("transaction_id"),
        sender.alias("sender_id"), amount.alias("amount"), currency.alias("currency"),
        ts.alias("timestamp"), status.alias("status"), row,
    ).select("transaction_id", "sender_id", receiver.cast("bigint").alias("receiver_id"), "amount", "currency",
             "timestamp", "status")
