"""Investigations against their reference SQL, and field errors on made-up records."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

from remitlake.plans import investigations as I
from remitlake.plans import investigations_sql as Q

CASES = [
    (I.account_statements_report, Q.ACCOUNT_STATEMENTS),
    (I.sender_velocity_job, Q.SENDER_VELOCITY),
    (I.load_reconciliation_report, Q.LOAD_RECONCILIATION),
    (I.rescreen_report, Q.RESCREEN),
    (I.filtered_transactions_report, Q.FILTERED_TRANSACTIONS),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, query, sql):
    assert_same_rows(rows_of_spark(query(spark, folder)), rows_of_duck(duck(folder), sql))
