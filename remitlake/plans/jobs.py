"""Load and refresh jobs over a folder of delivered tables.

Each ``*_job(spark, folder)`` function runs a job that writes -- a file load,
a warehouse refresh, an export -- into a fresh folder below the session's
shared root (``spark.checkpoint.dir``), starting from the delivered tables
in ``folder``, and returns a DataFrame over what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.functions.text import money_text
from remitlake.operators.quality import constraint_suite, mart_suite, run_checks, warehouse_suite
from remitlake.plans import loads as L
from remitlake.plans import refresh as R
from remitlake.plans import views as V
from remitlake.plans import warehouse as W
from remitlake.plans.dashboard import REPORT_TODAY
from remitlake.plans.retries import retry_rejected
from remitlake.session import new_run_folder, utc_session
from remitlake.sources import schemas as S
from remitlake.sources.messages import payment_messages, publish
from remitlake.sources.records import read_csv_files
from remitlake.sources.tables import Store, conform, input_store, read_input

FILE_AUDIT_COLUMNS = ["file_name", "source_system_id", "mode", "process_status", "total_rows", "approved_rows",
                      "rejected_rows", "suspicious_cases"]


def new_store(spark: SparkSession, folder: str, label: str) -> Store:
    """A store under a fresh run folder whose history starts from ``folder``'s tables."""
    utc_session(spark)
    return input_store(spark, folder, new_run_folder(spark, label))


def run_file_load(spark: SparkSession, folder: str, store: Store, mode: str = L.LOAD_VALID,
                  max_files: int | None = None) -> L.FileLoadResult:
    return L.load_files(store, read_input(spark, folder, "file_lines"), read_input(spark, folder, "app_users"),
                        read_input(spark, folder, "validation_rules"), mode=mode, max_files=max_files)


def file_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every data line of every payment file, loaded in the default mode."""
    res = run_file_load(spark, folder, new_store(spark, folder, "file-load"))
    return res.records


def file_load_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The closing audit row of every file the default-mode load processed."""
    store = new_store(spark, folder, "file-load-audit")
    res = run_file_load(spark, folder, store)
    return res.audit.select(*FILE_AUDIT_COLUMNS)


def file_load_violations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rule violations the default-mode load records, one per broken rule per record."""
    res = run_file_load(spark, folder, new_store(spark, folder, "file-load-violations"))
    return res.violations


def file_load_all_or_nothing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit outcome per file when any error rejects the whole file."""
    store = new_store(spark, folder, "file-load-all-or-nothing")
    res = run_file_load(spark, folder, store, mode=L.ALL_OR_NOTHING)
    return res.audit.select(*[c for c in FILE_AUDIT_COLUMNS if c != "source_system_id"])


# ------------------------------------------------------------------ warehouse

def _staging(spark: SparkSession, folder: str):
    utc_session(spark)
    return (read_input(spark, folder, "ledger"), read_input(spark, folder, "app_users"),
            read_input(spark, folder, "currencies"), read_input(spark, folder, "tx_statuses"))


def dwh_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed warehouse copy of the ledger (computed, not stored)."""
    ledger, *_ = _staging(spark, folder)
    return W.dwh_transactions(ledger)


def dim_user_job(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension with ages at the reporting date, plus the unknown user."""
    _, users, _, _ = _staging(spark, folder)
    return W.dim_user(W.dwh_users(users), REPORT_TODAY)


def fact_transaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fact with keys into the four dimensions (computed, not stored)."""
    return W.mart_from_tables(spark, *_staging(spark, folder), REPORT_TODAY).fact


def warehouse_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of both layers into a fresh store; row count per built table."""
    store = new_store(spark, folder, "warehouse-refresh")
    return R.full_refresh(spark, store, *_staging(spark, folder), REPORT_TODAY)


def dwh_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse suite's results, one row per check."""
    wh = W.build_warehouse(spark, *_staging(spark, folder))
    return run_checks(R.warehouse_tables(wh), warehouse_suite())


def mart_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """The star-schema suite's results, one row per check."""
    mart = W.mart_from_tables(spark, *_staging(spark, folder), REPORT_TODAY)
    return run_checks(R.mart_tables(mart), mart_suite())


# ------------------------------------------------------------------ master data and exports

def seed_master_data(store: Store, users: DataFrame, currencies: DataFrame, statuses: DataFrame,
                     rules: DataFrame, created_at: dt.datetime | None = None) -> DataFrame:
    """Create the five layers and write the master data; returns the source systems."""
    spark = store.spark
    store.create_layers()
    systems = V.source_systems(spark).withColumn(
        "created_at", F.lit(created_at or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp"))
    store.overwrite(systems, "source_systems")
    store.overwrite(conform(rules, S.RULES), "validation_rules")
    store.overwrite(conform(users, S.USERS), "app_users")
    store.overwrite(conform(currencies, S.CURRENCIES), "currencies")
    store.overwrite(conform(statuses, S.STATUSES), "tx_statuses")
    return store.read("source_systems").select("source_system_id", "source_system_name")


def seed_master_data_job(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder, "seed")
    _, users, currencies, statuses = _staging(spark, folder)
    return seed_master_data(store, users, currencies, statuses, read_input(spark, folder, "validation_rules"))


def publish_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every ledger payment as a topic message and write them to a message folder."""
    store = new_store(spark, folder, "publish")
    ledger, *_ = _staging(spark, folder)
    target = f"{store.root}/topic"
    publish(payment_messages(ledger), target)
    return spark.read.schema("transaction_id string, value string").json(target)


# Column order of delivered payment files.
CSV_HEADER = list(S.FIELDS)
# Fields exactly as stored; quotes inside a field are doubled.
CSV_FORM = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Write payments as CSV files with a header and ISO-8601 UTC times."""
    out = df.select(
        "transaction_id", F.col("sender_id").cast("string"), F.col("receiver_id").cast("string"),
        money_text(F.col("amount")).alias("amount"), "currency",
        F.date_format(F.col("timestamp"), CSV_TIMESTAMP).alias("timestamp"), "status")
    out.write.options(**CSV_FORM).csv(path)


def export_transactions_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger as payment files and read them back as text."""
    store = new_store(spark, folder, "export")
    ledger, *_ = _staging(spark, folder)
    target = f"{store.root}/export"
    write_csv(ledger, target)
    schema = ", ".join(f"{c} string" for c in CSV_HEADER)
    return spark.read.options(**CSV_FORM, multiLine=True).schema(schema).csv(target)


def reload_exported_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ledger as CSV files, load that folder into an empty ledger and return the new ledger."""
    utc_session(spark)
    store = Store(spark, new_run_folder(spark, "reload"))
    target = f"{store.root}/export"
    write_csv(read_input(spark, folder, "ledger"), target)
    L.load_files(store, read_csv_files(spark, target), read_input(spark, folder, "app_users"),
                 read_input(spark, folder, "validation_rules"))
    return L.read_ledger(store).select(*S.FIELDS)


def retry_rejected_job(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every rejected record on record, loaded again under today's users and rules."""
    store = new_store(spark, folder, "retry")
    return retry_rejected(store, read_input(spark, folder, "load_errors"), read_input(spark, folder, "app_users"),
                          read_input(spark, folder, "validation_rules"))


def staging_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared constraints of the ledger and master data, one result per check."""
    utc_session(spark)
    tables = {t: read_input(spark, folder, t)
              for t in ("ledger", "app_users", "currencies", "tx_statuses", "validation_rules")}
    return run_checks(tables, constraint_suite())
