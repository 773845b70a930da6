"""Every dashboard query equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from remitlake.plans import dashboard as D
from remitlake.plans import dashboard_sql as Q

CASES = [
    (D.transactions_by_currency_status_report, Q.TRANSACTIONS_BY_CURRENCY_STATUS),
    (D.transaction_parties_report, Q.TRANSACTION_PARTIES),
    (D.transactions_raw_report, Q.TRANSACTIONS_RAW),
    (D.currency_distribution_report, Q.CURRENCY_DISTRIBUTION),
    (D.completed_ratio_report, Q.COMPLETED_RATIO),
    (D.top_days_report, Q.TOP_DAYS),
    (D.net_flow_report, Q.NET_FLOW),
    (D.user_violations_report, Q.USER_VIOLATIONS),
    (D.load_history_report, Q.LOAD_HISTORY),
    (D.errors_by_load_report, Q.ERRORS_BY_LOAD),
    (D.total_transactions_report, Q.TOTAL_TRANSACTIONS),
    (D.total_transactions_30d_report, Q.TOTAL_TRANSACTIONS_LAST_MONTH),
    (D.avg_per_day_report, Q.AVG_PER_DAY),
    (D.avg_per_day_30d_report, Q.AVG_PER_DAY_LAST_MONTH),
    (D.completed_pct_report, Q.COMPLETED_PCT),
    (D.completed_pct_30d_report, Q.COMPLETED_PCT_30D),
    (D.daily_volume_report, Q.DAILY_VOLUME),
    (D.daily_status_report, Q.DAILY_STATUS),
    (D.weekday_volume_report, Q.WEEKDAY_VOLUME),
    (D.currency_summary_report, Q.CURRENCY_SUMMARY),
    (D.currency_weights_report, Q.CURRENCY_WEIGHTS),
    (D.busiest_days_report, Q.BUSIEST_DAYS),
    (D.transaction_details_report, Q.TRANSACTION_DETAILS),
    (D.previous_day_transactions_report, Q.PREVIOUS_DAY_TRANSACTIONS),
    (D.filter_options_report, Q.FILTER_OPTIONS),
    (D.top_senders_report, Q.TOP_SENDERS),
    (D.sender_daily_volume_report, Q.SENDER_DAILY_VOLUME),
    (D.sender_daily_currency_report, Q.SENDER_DAILY_CURRENCY),
    (D.sender_currency_counts_report, Q.SENDER_CURRENCY_COUNTS),
    (D.payment_edges_report, Q.PAYMENT_EDGES),
    (D.sender_receiver_matrix_report, Q.SENDER_RECEIVER_MATRIX),
    (D.currency_by_age_decade_report, Q.CURRENCY_BY_AGE_DECADE),
    (D.currency_by_life_stage_report, Q.CURRENCY_BY_LIFE_STAGE),
    (D.net_flow_by_currency_report, Q.NET_FLOW_BY_CURRENCY),
    (D.top_violators_report, Q.TOP_VIOLATORS),
    (D.daily_violations_report, Q.DAILY_VIOLATIONS),
    (D.load_count_report, Q.LOAD_COUNT),
    (D.loads_by_status_report, Q.LOADS_BY_STATUS),
    (D.load_details_report, Q.LOAD_DETAILS),
    (D.load_error_totals_report, Q.LOAD_ERROR_TOTALS),
    (D.load_throughput_report, Q.LOAD_THROUGHPUT),
    (D.violations_by_load_report, Q.VIOLATIONS_BY_LOAD),
    (D.violation_listing_report, Q.VIOLATION_LISTING),
    (D.error_listing_report, Q.ERROR_LISTING),
    (D.users_listing_report, Q.USERS_LISTING),
    (D.currencies_listing_report, Q.CURRENCIES_LISTING),
    (D.statuses_listing_report, Q.STATUSES_LISTING),
    (D.rules_listing_report, Q.RULES_LISTING),
]


@pytest.fixture(scope="module")
def con(medium_dir):
    return duck(medium_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, con, query, sql):
    assert_same_rows(rows_of_spark(query(spark, medium_dir)), rows_of_duck(con, sql))
