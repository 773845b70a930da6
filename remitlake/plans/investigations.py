"""Investigations over the ledger: statements, payment pace, screening and data quality.

The busiest user makes a tenth of all payments, so nothing here puts a whole
account or sender into one task: running values are built per hour and joined
with totals of the hours before.
"""

from __future__ import annotations

import json
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.functions.text import display_name
from remitlake.operators import classify as K
from remitlake.operators.components import connected_groups
from remitlake.operators.numbering import dense_ordinal
from remitlake.operators.reporting import apply_filters
from remitlake.operators.rules import load_rules, violations
from remitlake.plans import views as V
from remitlake.plans.jobs import new_store
from remitlake.plans.loads import utc_now
from remitlake.plans.warehouse import dwh_transactions
from remitlake.session import utc_session
from remitlake.sources import schemas as S
from remitlake.sources.messages import decode_messages
from remitlake.sources.records import bind_records
from remitlake.sources.tables import conform, read_input

HOUR_MICROS = 3_600_000_000
VELOCITY_RULE = "velocity_limit"
SEVERITIES = ("critical", "high", "medium", "low")  # the most severe first


def _hour(micros: Column) -> Column:
    return F.floor(micros / HOUR_MICROS).cast("bigint")


# ------------------------------------------------------------ accounts

def account_statements(ledger: DataFrame) -> DataFrame:
    """Every completed payment as a line of both parties' accounts, with the balance after it.

    An account is a user and a currency, exactly as written.  Lines are ordered by
    time, then ``tx_id``, then ``out`` before ``in``.
    """
    done = ledger.where("status = 'completed'")

    def side(direction: str, own: str, other: str, amount: Column) -> DataFrame:
        return done.select(F.col(own).alias("user_id"), "currency", "tx_id", F.lit(direction).alias("direction"),
                           F.col(other).alias("counterparty_id"), "timestamp", amount.cast(S.MONEY).alias("amount"))

    lines = side("out", "sender_id", "receiver_id", -F.col("amount")).unionByName(
        side("in", "receiver_id", "sender_id", F.col("amount"))).withColumn("_hour", _hour(F.unix_micros("timestamp")))
    account = ["user_id", "currency"]
    earlier = Window.partitionBy(*account).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = lines.groupBy(*account, "_hour").agg(F.sum("amount").alias("_sum")).select(
        *account, "_hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*account, "_hour").orderBy("timestamp", "tx_id", F.col("direction").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    return lines.withColumn("_within", F.sum("amount").over(so_far)).join(hours, [*account, "_hour"]).select(
        "user_id", "currency", "tx_id", "direction", "counterparty_id", "timestamp", "amount",
        (F.col("_before") + F.col("_within")).cast("decimal(28,2)").alias("balance"))


def account_statements_report(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return account_statements(read_input(spark, folder, "ledger"))


# ------------------------------------------------------------ pace of senders

def velocity_limit(rules: DataFrame) -> tuple[int, str] | None:
    """The lowest hourly limit of the active velocity rules and its severity."""
    rows = rules.where(F.col("active") & (F.col("rule_type") == VELOCITY_RULE)).select("params", "violation_severity").collect()
    limits = [(int(json.loads(r["params"])["max_per_hour"]), r["violation_severity"]) for r in rows]
    return min(limits, default=None)


def payment_pace(ledger: DataFrame) -> DataFrame:
    """Each payment's ``pace``: payments of its sender in the hour that ends with it.

    Every payment is also shown to the next hour's task, so one task needs no more
    than two hours of a sender.
    """
    micros = F.unix_micros("timestamp")
    rows = ledger.select("tx_id", "transaction_id", "sender_id", "load_id", micros.alias("_at"), F.explode(
        F.array(_hour(micros), _hour(micros) + 1)).alias("_task"))
    hour_before = Window.partitionBy("sender_id", "_task").orderBy("_at").rangeBetween(1 - HOUR_MICROS, 0)
    return (rows.withColumn("pace", F.count("*").over(hour_before)).where(F.col("_task") == _hour(F.col("_at")))
            .drop("_task", "_at"))


def sender_velocity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payments, highest pace and breaches of the hourly limit per sender.

    Writes one violation per breach to a fresh store.
    """
    store = new_store(spark, folder, "velocity")
    limit = velocity_limit(read_input(spark, folder, "validation_rules"))
    paced = payment_pace(read_input(spark, folder, "ledger"))
    over = F.lit(None).cast("bigint")
    if limit is not None:
        over = F.count(F.when(F.col("pace") > limit[0], 1))
        breaches = paced.where(F.col("pace") > limit[0])
        last = read_input(spark, folder, "flagged_payments").agg(F.max("id")).first()[0] or 0
        numbered = dense_ordinal(breaches, ["tx_id"], "id", last, f"{store.root}/_runs/breaches")
        reason = F.format_string(f"%d payments within an hour exceed {limit[0]}", F.col("pace"))
        store.append(conform(numbered.select(
            "id", "load_id", "transaction_id", reason.alias("violation_reason"), F.lit(limit[1]).alias("violation_severity"),
            F.lit(utc_now()).alias("created_at")), S.FLAGGED), "flagged_payments")
    return paced.groupBy("sender_id").agg(
        F.count("*").alias("payments"), F.max("pace").alias("peak_per_hour"), over.alias("breaches"))


# ------------------------------------------------------------ loads and flags

def load_reconciliation(audit: DataFrame, ledger: DataFrame, errors: DataFrame, flagged: DataFrame) -> DataFrame:
    """What each load reported next to what is stored for it, and whether both agree."""
    reported = audit.where("load_id is not null").groupBy("load_id").agg(F.max_by(
        F.struct("approved_rows", "rejected_rows", "suspicious_cases", "process_status"),
        F.when(F.col("end_time").isNotNull(), F.col("end_time"))).alias("r"))
    stored = [t.where("load_id is not null").groupBy("load_id").agg(F.count("*").alias(name))
              for t, name in ((ledger, "ledger_rows"), (errors, "error_rows"), (flagged, "flag_rows"))]
    every = reduce(lambda a, b: a.join(b, "load_id", "full"), [reported, *stored]).fillna(0, ["ledger_rows", "error_rows", "flag_rows"])
    rejected = F.col("r.process_status") == "rejected_errors_detected"
    same = ((F.col("r.approved_rows") == F.col("ledger_rows"))
            & ((F.col("r.rejected_rows") == F.col("error_rows")) | rejected & F.col("r.rejected_rows").isNotNull() & (F.col("error_rows") == 0))
            & ((F.col("r.suspicious_cases") == F.col("flag_rows")) | rejected & (F.col("r.suspicious_cases") == -1) & (F.col("flag_rows") == 0)))
    nothing = F.col("ledger_rows") + F.col("error_rows") + F.col("flag_rows") == 0
    return every.select(
        "load_id", "r.approved_rows", "ledger_rows", "r.rejected_rows", "error_rows", "r.suspicious_cases", "flag_rows",
        F.when(F.col("r").isNull(), nothing).otherwise(F.coalesce(same, F.lit(False))).alias("reconciled"))


def load_reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return load_reconciliation(*(read_input(spark, folder, t) for t in ("load_audit", "ledger", "load_errors", "flagged_payments")))


def rescreen(ledger: DataFrame, rules: DataFrame, flagged: DataFrame) -> DataFrame:
    """Today's rules on every payment against the flags on record: missed, confirmed or unfounded."""
    typed = ledger.select("transaction_id", F.col("sender_id").alias("t_sender"), F.col("amount").alias("t_amount"))
    rank = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("v.violation_severity"))
    pair = ["transaction_id", "violation_reason"]
    found = typed.select("transaction_id", F.explode(violations(load_rules(rules))).alias("v")).groupBy(
        "transaction_id", F.col("v.violation_reason").alias("violation_reason")).agg(
        F.min_by("v.violation_severity", rank).alias("violation_severity"), F.lit(True).alias("_broken"))
    flags = flagged.groupBy(*pair).agg(F.count("*").alias("flags"))
    return found.join(flags, pair, "full").select(
        *pair, F.when(F.col("_broken").isNull(), "unfounded").when(F.col("flags").isNull(), "missed").otherwise("confirmed").alias("state"),
        "violation_severity", F.coalesce("flags", F.lit(0)).cast("bigint").alias("flags"))


def rescreen_report(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return rescreen(*(read_input(spark, folder, t) for t in ("ledger", "validation_rules", "flagged_payments")))


# ------------------------------------------------------------ data quality of deliveries

def field_errors(records: DataFrame, kind: str, source: str) -> DataFrame:
    """How often each field fails per source; ``record`` and ``parties`` stand for whole records.

    Every record is judged once: its source's total and failures are counted side by
    side, and only these counts are turned into rows.
    """
    field = F.when(F.col("shape_error").isNotNull(), F.array(F.lit("record"))).otherwise(F.transform("schema_errors", lambda e: F.when(
        F.substring_index(e, ":", 1).isin(*S.FIELDS), F.substring_index(e, ":", 1)).otherwise("parties")))
    judged = K.validate(records).select(F.col(source).alias("source"), field.alias("fields"))
    names = ["record", *S.FIELDS, "parties"]
    counts = judged.groupBy("source").agg(
        F.count("*").alias("records"), *[F.count_if(F.array_contains("fields", name)).alias(name) for name in names])
    failures = counts.select("source", "records", F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("failures")) for name in names])).alias("f")).where("f.failures > 0")
    return failures.select(F.lit(kind).alias("source_kind"), "source", "f.field", "f.failures",
                           (F.col("f.failures") / F.col("records")).alias("share"))


def field_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failing fields of every payment file and topic."""
    utc_session(spark)
    files = field_errors(bind_records(read_input(spark, folder, "file_lines")), "file", "file_name")
    return files.unionByName(field_errors(decode_messages(read_input(spark, folder, "topic_messages")), "topic", "topic"))


# ------------------------------------------------------------ filtered listing

def filtered_transactions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payments of January 2025 from the ten busiest users, by status, currency and amount.

    Filters on the payments' own columns come first; names are looked up for what is left.
    """
    utc_session(spark)
    users = read_input(spark, folder, "app_users")
    busiest = users.where("user_id between 1 and 10").select(display_name(F.col("first_name"), F.col("last_name")).alias("name"))
    names = [r["name"] for r in busiest.distinct().collect()]  # ten at most
    payments = apply_filters(
        dwh_transactions(read_input(spark, folder, "ledger")).where("transaction_date between date'2025-01-01' and date'2025-01-31'"),
        {"status": ["completed", "pending"], "currency": ["HKD", "USD", "EUR"]}, {"amount": (Decimal("100.00"), Decimal("9000.00"))})
    return apply_filters(V.transactions_raw(payments, users), {"sender": names})


# ------------------------------------------------------------ cases

def flagged_user_groups(ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """Users connected through flagged payments, directly or over others, as one case each.

    A group is known by its smallest user id.  ``group_payments`` counts the flagged
    payments between its users, each once however often it was flagged.
    """
    flagged = ledger.join(flags.select("transaction_id").distinct(), "transaction_id", "left_semi")
    links = flagged.groupBy(F.least("sender_id", "receiver_id").alias("a"), F.greatest("sender_id", "receiver_id").alias("b")).agg(
        F.count("*").alias("payments"))
    users = connected_groups(links.select("a", "b"))
    totals = users.groupBy("group_id").agg(F.count("*").alias("group_users")).join(
        links.join(users, F.col("a") == F.col("node")).groupBy("group_id").agg(F.sum("payments").alias("group_payments")), "group_id")
    return users.join(totals, "group_id").select(F.col("node").alias("user_id"), "group_id", "group_users", "group_payments")


def flagged_user_groups_report(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return flagged_user_groups(read_input(spark, folder, "ledger"), read_input(spark, folder, "flagged_payments"))
