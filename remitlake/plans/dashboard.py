"""Dashboard queries over a folder of delivered tables.

Each ``*_report(spark, folder)`` function reads the tables it needs from
``folder``, builds the star schema on the fly (nothing is written) and
returns the report as a lazy DataFrame.  Reports that depend on the clock use
``REPORT_AS_OF``, the reporting instant of the delivered data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.plans import reports as R
from remitlake.plans import views as V
from remitlake.plans.warehouse import Mart, dwh_transactions, mart_from_tables
from remitlake.session import utc_session
from remitlake.sources.tables import read_input

# Reporting instant (UTC) of the delivered data, and its calendar day.
REPORT_AS_OF = dt.datetime(2025, 12, 20, 12, tzinfo=dt.timezone.utc)
REPORT_TODAY = REPORT_AS_OF.date()
# No report on the last month or the last 30 days needs a payment from before this instant.
RECENT = dt.datetime.combine(REPORT_TODAY - dt.timedelta(days=31), dt.time(), dt.timezone.utc)


def load_mart(spark: SparkSession, folder: str, as_of: dt.date = REPORT_TODAY, since: dt.datetime | None = None) -> Mart:
    """The star schema of the payments made since an instant, or of all of them."""
    utc_session(spark)
    ledger = read_input(spark, folder, "ledger")
    if since is not None:
        ledger = ledger.where(F.col("timestamp") >= F.lit(since))
    return mart_from_tables(spark, ledger, read_input(spark, folder, "app_users"),
                            read_input(spark, folder, "currencies"), read_input(spark, folder, "tx_statuses"),
                            as_of)


def _payments(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Warehouse payments and the users to name their parties with."""
    utc_session(spark)
    return dwh_transactions(read_input(spark, folder, "ledger")), read_input(spark, folder, "app_users")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return V.transactions_raw(*_payments(spark, folder))


def _view(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    return V.transactions_by_currency_status(load_mart(spark, folder, since=since))


def _violations(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return V.user_violations(read_input(spark, folder, "flagged_payments"), read_input(spark, folder, "ledger"),
                             read_input(spark, folder, "app_users"))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    utc_session(spark)
    return V.load_history(read_input(spark, folder, "load_audit"), V.source_systems(spark))


# ----------------------------------------------------------------- views

def transactions_by_currency_status_report(spark, folder):
    return _view(spark, folder)


def transaction_parties_report(spark, folder):
    return V.transaction_parties(load_mart(spark, folder))


def transactions_raw_report(spark, folder):
    return _raw(spark, folder)


def currency_distribution_report(spark, folder):
    return V.currency_distribution(load_mart(spark, folder))


def completed_ratio_report(spark, folder):
    return V.completed_ratio(load_mart(spark, folder), REPORT_AS_OF)


def top_days_report(spark, folder):
    return V.top_days(load_mart(spark, folder))


def net_flow_report(spark, folder):
    return V.net_flow(load_mart(spark, folder, since=RECENT), REPORT_AS_OF)


def user_violations_report(spark, folder):
    return _violations(spark, folder)


def load_history_report(spark, folder):
    return _history(spark, folder)


def errors_by_load_report(spark, folder):
    utc_session(spark)
    return V.errors_by_load(read_input(spark, folder, "load_errors"))


# ----------------------------------------------------------------- transactions dashboard

def total_transactions_report(spark, folder):
    return R.total_transactions(_view(spark, folder))


def total_transactions_30d_report(spark, folder):
    return R.total_transactions_period(_view(spark, folder, RECENT), REPORT_TODAY)


def avg_per_day_report(spark, folder):
    return R.avg_per_day(_view(spark, folder))


def avg_per_day_30d_report(spark, folder):
    return R.avg_per_day_period(_view(spark, folder, RECENT), REPORT_TODAY)


def completed_pct_report(spark, folder):
    return R.completed_pct(completed_ratio_report(spark, folder), "completed_pct_all")


def completed_pct_30d_report(spark, folder):
    return R.completed_pct(completed_ratio_report(spark, folder), "completed_pct_30d")


def daily_volume_report(spark, folder):
    return R.daily_volume(_view(spark, folder))


def daily_status_report(spark, folder):
    return R.daily_status(_view(spark, folder))


def weekday_volume_report(spark, folder):
    return R.weekday_volume(_view(spark, folder))


def currency_summary_report(spark, folder):
    return R.currency_summary(_view(spark, folder))


def currency_weights_report(spark, folder):
    return R.currency_weights(currency_distribution_report(spark, folder))


def busiest_days_report(spark, folder):
    return R.busiest_days(top_days_report(spark, folder))


def transaction_details_report(spark, folder):
    return R.transaction_details(*_payments(spark, folder))


def previous_day_transactions_report(spark, folder):
    return R.previous_day_transactions(*_payments(spark, folder), REPORT_TODAY)


def filter_options_report(spark, folder):
    return R.transaction_filter_options(*_payments(spark, folder))


# ----------------------------------------------------------------- users dashboard

def top_senders_report(spark, folder):
    return R.top_senders(load_mart(spark, folder))


def sender_daily_volume_report(spark, folder):
    return R.sender_daily_volume(load_mart(spark, folder))


def sender_daily_currency_report(spark, folder):
    return R.sender_daily_currency(load_mart(spark, folder))


def sender_currency_counts_report(spark, folder):
    return R.sender_currency_counts(load_mart(spark, folder))


def payment_edges_report(spark, folder):
    return R.payment_edges(load_mart(spark, folder))


def sender_receiver_matrix_report(spark, folder):
    return R.sender_receiver_matrix(load_mart(spark, folder))


def currency_by_age_decade_report(spark, folder):
    return R.currency_by_age_decade(load_mart(spark, folder))


def currency_by_life_stage_report(spark, folder):
    return R.currency_by_life_stage(load_mart(spark, folder))


def net_flow_by_currency_report(spark, folder):
    return R.net_flow_by_currency(net_flow_report(spark, folder))


def top_violators_report(spark, folder):
    return R.top_violators(_violations(spark, folder))


def daily_violations_report(spark, folder):
    return R.daily_violations(_violations(spark, folder))


# ----------------------------------------------------------------- audit and master data

def load_count_report(spark, folder):
    return R.load_count(_history(spark, folder))


def loads_by_status_report(spark, folder):
    return R.loads_by_status(_history(spark, folder))


def load_details_report(spark, folder):
    return R.load_details(_history(spark, folder))


def load_error_totals_report(spark, folder):
    return R.load_error_totals(errors_by_load_report(spark, folder))


def violations_by_load_report(spark, folder):
    utc_session(spark)
    return R.violations_by_load(read_input(spark, folder, "flagged_payments"))


def violation_listing_report(spark, folder):
    utc_session(spark)
    return R.listing(read_input(spark, folder, "flagged_payments"), "id")


def error_listing_report(spark, folder):
    utc_session(spark)
    return R.listing(read_input(spark, folder, "load_errors"), "id")


def users_listing_report(spark, folder):
    return R.listing(read_input(spark, folder, "app_users"), "user_id")


def currencies_listing_report(spark, folder):
    return R.listing(read_input(spark, folder, "currencies"), "currency_id", cap=None)


def statuses_listing_report(spark, folder):
    return R.listing(read_input(spark, folder, "tx_statuses"), "transaction_status_id", cap=None)


def source_systems_listing_report(spark, folder):
    utc_session(spark)
    return R.listing(read_input(spark, folder, "source_systems"), "source_system_id", cap=None)


def rules_listing_report(spark, folder):
    utc_session(spark)
    return R.listing(read_input(spark, folder, "validation_rules"), "id", cap=None)


def load_throughput_report(spark, folder):
    return R.load_throughput(_history(spark, folder))
