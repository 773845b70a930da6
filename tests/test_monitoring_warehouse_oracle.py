"""Monitoring and warehouse queries equal their reference SQL (sf0.01 and the odd tables)."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from remitlake.plans import jobs as J
from remitlake.plans import monitoring as M
from remitlake.plans import monitoring_sql as MQ
from remitlake.plans import warehouse_sql as WQ

CASES = [
    (M.counter_rate_report, MQ.CPU_RATE),
    (M.sum_rate_without_report, MQ.BROKER_PANELS),
    (M.avg_per_minute_report, MQ.MESSAGES_PER_MINUTE),
    (M.latest_total_report, MQ.PAYMENT_TOPIC_TOTAL),
    (M.top_levels_report, MQ.TOP_LEVELS),
    (M.top_apps_levels_report, MQ.TOP_APPS_LEVELS),
    (M.log_histogram_report, MQ.LOG_HISTOGRAM),
    (J.dwh_transactions_job, WQ.DWH_TRANSACTIONS),
    (J.dim_user_job, WQ.DIM_USER),
    (J.fact_transaction_job, WQ.FACT_TRANSACTION),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_duck(duck(folder), sql))


def test_log_listing_is_the_newest_hundred(spark, folder):
    got = M.log_listing_report(spark, folder).collect()
    want = duck(folder).execute("SELECT logged_at FROM app_logs ORDER BY logged_at DESC LIMIT 100").fetchall()
    assert sorted(r["logged_at"] for r in got) == sorted(w[0].replace(tzinfo=None) for w in want)
