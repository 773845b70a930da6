"""Data-quality checks: each counts failing rows and passes when there are none.

Kinds: ``not_null``, ``unique`` (nulls ignored; counts duplicated values),
``accepted_values`` (an optional ``where`` exempts rows such as a sentinel),
``relationships`` (non-null keys missing from the parent) and
``expression_is_true`` (rows where the expression is false; null passes) and
``max_length`` (text longer than the declared width).

``run_checks`` fuses every row-level check of a table into one aggregate
(one scan per table, ``count_if`` per check) and runs the set-level checks
as grouped counts and anti joins; results come back as one row per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED = "accepted_values"
RELATIONSHIPS = "relationships"
EXPRESSION = "expression_is_true"
MAX_LENGTH = "max_length"


@dataclass(frozen=True)
class Check:
    table: str
    kind: str
    column: str
    values: tuple = ()
    where: str | None = None
    expression: str | None = None
    parent: str | None = None
    field: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.table}_{self.column}"


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Failing rows: ``col`` is null."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """Failing rows: values of ``col`` that occur more than once (nulls ignored)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def accepted_values(df: DataFrame, col: str, values: Iterable, where: str | None = None) -> DataFrame:
    """Failing rows: ``col`` outside ``values`` (rows not matching ``where`` are exempt)."""
    cond = ~F.col(col).isin(list(values))
    if where:
        cond = cond & F.expr(where)
    return df.where(cond)


def relationships(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Failing rows: non-null ``col`` values absent from ``parent.field``."""
    keys = parent.select(F.col(field).alias(col)).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def expression_is_true(df: DataFrame, expression: str) -> DataFrame:
    """Failing rows: the expression is false (a null result passes)."""
    return df.where(~F.expr(expression))


def _row_condition(c: Check, marker: str | None = None) -> F.Column:
    if c.kind == NOT_NULL:
        return F.col(c.column).isNull()
    if c.kind == ACCEPTED:
        cond = ~F.col(c.column).isin(list(c.values))
        return cond & F.expr(c.where) if c.where else cond
    if c.kind == EXPRESSION:
        return ~F.expr(c.expression)
    if c.kind == RELATIONSHIPS:
        return F.col(c.column).isNotNull() & F.col(marker).isNull()
    if c.kind == MAX_LENGTH:
        return F.length(F.col(c.column)) > F.lit(c.values[0])
    raise ValueError(c.kind)


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """One row per check: ``check_name, table_name, kind, column_name, failures, passed``.

    Row-level checks and relationships of one table are counted in a single
    pass over it: each relationship left-joins the parent's distinct keys
    (Spark broadcasts them while they are small) and counts unmatched non-null keys."""
    checks = list(checks)
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind != UNIQUE:
            by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        df = tables[table]
        markers = {}
        for i, c in enumerate(cs):
            if c.kind == RELATIONSHIPS:
                marker = f"_rel{i}"
                keys = tables[c.parent].select(F.col(c.field).alias(f"_key{i}")).distinct() \
                    .withColumn(marker, F.lit(True))
                df = df.join(keys, F.col(c.column) == F.col(f"_key{i}"), "left")
                markers[i] = marker
        agg = df.agg(*[F.count_if(F.coalesce(_row_condition(c, markers.get(i)), F.lit(False))).alias(f"c{i}")
                       for i, c in enumerate(cs)])
        long = agg.unpivot([], [f"c{i}" for i in range(len(cs))], "idx", "failures")
        meta = long.sparkSession.createDataFrame(
            [(f"c{i}", c.name, c.table, c.kind, c.column) for i, c in enumerate(cs)],
            "idx string, check_name string, table_name string, kind string, column_name string")
        parts.append(long.join(F.broadcast(meta), "idx").drop("idx"))
    for c in checks:
        if c.kind != UNIQUE:
            continue
        failing = unique(tables[c.table], c.column)
        parts.append(failing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.name).alias("check_name"), F.lit(c.table).alias("table_name"), F.lit(c.kind).alias("kind"),
            F.lit(c.column).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = {c.name: i for i, c in enumerate(checks)}
    ranks = out.sparkSession.createDataFrame(list(order.items()), "check_name string, pos int")
    return (out.join(F.broadcast(ranks), "check_name").orderBy("pos")
            .select("check_name", "table_name", "kind", "column_name", F.col("failures").cast("bigint"),
                    (F.col("failures") == 0).alias("passed")))


# ------------------------------------------------------------------ suites

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DAY_ABBRS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]
MONTH_ABBRS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
CALENDAR_NOT_NULL = ["day_name", "day_name_abbr", "month_number", "month_name", "month_name_abbr",
                     "quarter_number", "quarter_name", "start_of_month", "end_of_month", "start_of_quarter",
                     "end_of_quarter", "start_of_year", "end_of_year", "yyyymm", "yyyymmdd", "year_number",
                     "year_only", "year_quarter", "year_quarter_month", "year_month", "is_weekend"]


def _calendar_checks(table: str, key: str) -> list[Check]:
    out = [Check(table, UNIQUE, key), Check(table, NOT_NULL, key),
           Check(table, UNIQUE, "date_number"), Check(table, NOT_NULL, "date_number")]
    out += [Check(table, NOT_NULL, c) for c in CALENDAR_NOT_NULL]
    out += [
        Check(table, ACCEPTED, "day_name", tuple(DAY_NAMES), "day_name != 'N/A'"),
        Check(table, ACCEPTED, "day_name_abbr", tuple(DAY_ABBRS), "day_name_abbr != 'N/A'"),
        Check(table, ACCEPTED, "month_number", tuple(range(1, 13)), "month_number != -1"),
        Check(table, ACCEPTED, "month_name", tuple(MONTH_NAMES), "month_name != 'N/A'"),
        Check(table, ACCEPTED, "month_name_abbr", tuple(MONTH_ABBRS), "month_name_abbr != 'N/A'"),
        Check(table, ACCEPTED, "quarter_number", (1, 2, 3, 4), "quarter_number != -1"),
        Check(table, ACCEPTED, "quarter_name", ("Q1", "Q2", "Q3", "Q4"), "quarter_name != 'N/A'"),
    ]
    return out


def _master_checks(users: str, currencies: str, statuses: str, user_key: str, currency_key: str,
                   status_key: str) -> list[Check]:
    out = []
    for col in (currency_key, "currency_code", "currency_name"):
        out += [Check(currencies, UNIQUE, col), Check(currencies, NOT_NULL, col)]
    out += [Check(users, UNIQUE, user_key)]
    out += [Check(users, NOT_NULL, c) for c in (user_key, "first_name", "last_name", "date_of_birth", "sex")]
    for col in (status_key, "transaction_status"):
        out += [Check(statuses, UNIQUE, col), Check(statuses, NOT_NULL, col)]
    return out


def warehouse_suite() -> list[Check]:
    """Checks of the warehouse layer (57)."""
    t = "dwh_transactions"
    out = [Check(t, NOT_NULL, c) for c in ("transaction_date", "sender_id", "receiver_id", "currency", "status",
                                           "amount", "transaction_datetime")]
    out += [Check(t, EXPRESSION, "receiver_id", expression="receiver_id <> sender_id"),
            Check(t, EXPRESSION, "amount", expression="amount > 0")]
    out += _master_checks("dwh_users", "dwh_currencies", "dwh_transaction_statuses", "user_id", "currency_id",
                          "transaction_status_id")
    out += _calendar_checks("dwh_calendar", "date_id")
    return out


def mart_suite() -> list[Check]:
    """Checks of the star schema (62), including fact-to-dimension relationships."""
    t = "fact_transaction"
    keys = [("date_key", "dim_calendar", "date_key"), ("sender_key", "dim_user", "user_key"),
            ("receiver_key", "dim_user", "user_key"), ("currency_key", "dim_currency", "currency_key"),
            ("transaction_status_key", "dim_transaction_status", "transaction_status_key")]
    out = []
    for col, parent, field in keys:
        out += [Check(t, NOT_NULL, col), Check(t, RELATIONSHIPS, col, parent=parent, field=field)]
    out += [Check(t, EXPRESSION, "receiver_key", expression="receiver_key <> sender_key"),
            Check(t, NOT_NULL, "amount"), Check(t, EXPRESSION, "amount", expression="amount > 0"),
            Check(t, NOT_NULL, "transaction_datetime")]
    out += _master_checks("dim_user", "dim_currency", "dim_transaction_status", "user_key", "currency_key",
                          "transaction_status_key")
    out += _calendar_checks("dim_calendar", "date_key")
    return out


def constraint_suite() -> list[Check]:
    """Declared constraints of the staging and master-data tables: keys, widths
    and allowed values (ledger ids fit 50 characters, codes 3, names 50)."""
    out = [Check("ledger", NOT_NULL, c) for c in ("tx_id", "transaction_id", "sender_id", "receiver_id",
                                                   "amount", "currency", "timestamp", "status")]
    out += [Check("ledger", UNIQUE, "tx_id"), Check("ledger", UNIQUE, "transaction_id"),
            Check("ledger", MAX_LENGTH, "transaction_id", (50,)),
            Check("ledger", EXPRESSION, "transaction_id", expression="transaction_id LIKE 'tx%'"),
            Check("ledger", EXPRESSION, "amount", expression="amount > 0"),
            Check("ledger", EXPRESSION, "receiver_id", expression="receiver_id <> sender_id"),
            Check("ledger", ACCEPTED, "status", ("completed", "pending", "failed")),
            Check("ledger", RELATIONSHIPS, "sender_id", parent="app_users", field="user_id"),
            Check("ledger", RELATIONSHIPS, "receiver_id", parent="app_users", field="user_id")]
    out += [Check("app_users", UNIQUE, "user_id")]
    out += [Check("app_users", NOT_NULL, c) for c in ("user_id", "first_name", "last_name", "date_of_birth", "sex")]
    out += [Check("app_users", MAX_LENGTH, c, (50,)) for c in ("first_name", "last_name")]
    out += [Check("app_users", MAX_LENGTH, "sex", (1,)), Check("app_users", ACCEPTED, "sex", ("M", "F"))]
    out += [Check("currencies", UNIQUE, "currency_code"), Check("currencies", MAX_LENGTH, "currency_code", (3,)),
            Check("tx_statuses", UNIQUE, "transaction_status"),
            Check("validation_rules", UNIQUE, "rule_type"),
            Check("validation_rules", ACCEPTED, "violation_severity", ("low", "medium", "high", "critical"))]
    return out
