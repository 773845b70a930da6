"""Report modifiers on small hand-built rows (made-up values)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from remitlake.operators import reporting as P
from remitlake.operators.telemetry import log_histogram


@pytest.fixture(scope="module")
def days(spark):
    rows = [(dt.date(2025, 12, d), s, a) for d, s, a in
            [(18, "completed", 5), (19, "completed", 7), (19, "pending", 1), (20, "failed", 3), (1, "completed", 2)]]
    rows.append((dt.date(2025, 11, 20), "pending", 4))
    return spark.createDataFrame(rows, "date date, status string, amount int")


def test_periods(days):
    today = dt.date(2025, 12, 20)
    assert P.in_period(days, "date", "Last day", today).count() == 2
    assert P.in_period(days, "date", "Last month", today).count() == 5
    assert P.in_period(days, "date", "No filter", today).count() == 6
    with pytest.raises(ValueError):
        P.in_period(days, "date", "Last fortnight", today)


def test_value_and_range_filters(days):
    out = P.apply_filters(days, {"status": ["completed", "pending"]}, {"amount": (2, 5)})
    assert sorted(r["amount"] for r in out.collect()) == [2, 4, 5]


def test_pages_carry_the_total(days):
    order = [F.col("amount").desc(), F.col("date").asc()]
    first = P.page(days, order, 4).collect()
    second = P.page(days, order, 4, number=2).collect()
    assert [r["amount"] for r in first] == [7, 5, 4, 3] and [r["amount"] for r in second] == [2, 1]
    assert {r["total_rows"] for r in first + second} == {6}


def test_pivot_leaves_missing_cells_null(days):
    wide = {r["date"]: r for r in P.pivot_counts(days, "date", "status",
                                                   {"completed": "completed", "pending": "pending"}).collect()}
    assert wide[dt.date(2025, 12, 19)]["pending"] == 1 and wide[dt.date(2025, 12, 20)]["completed"] is None


def test_share_and_ranks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 3), ("d", 5)], "k string, n long")
    share = {r["k"]: r["share"] for r in P.share_of_total(df, "n").collect()}
    assert share["d"] == pytest.approx(5 / 12)
    pct = {r["k"]: r["pct_rank"] for r in P.percentile_rank(df, "n").collect()}
    assert pct == {"a": 1 / 4, "b": 2.5 / 4, "c": 2.5 / 4, "d": 4 / 4}
    low = {r["k"]: r["dr"] for r in P.dense_rank_within(df, "n", 2, descending=False).collect()}
    assert low == {"a": 1, "b": 2, "c": 2}


def test_filter_options_skip_nulls(spark):
    df = spark.createDataFrame([("x", None), ("x", "y"), (None, "y")], "a string, b string")
    got = sorted(tuple(r) for r in P.filter_options(df, {"a": F.col("a"), "b": F.col("b")}).collect())
    assert got == [("a", "x"), ("b", "y")]


def test_histogram_with_a_time_far_off(spark):
    """A made-up log line of the year 1970 gives half a million empty hours, listed in stretches."""
    logs = spark.sql("SELECT explode(array(timestamp'1970-01-01 05:30:00', timestamp'2025-03-01 00:00:00', timestamp'2025-03-01 00:59:59')) AS logged_at")
    found = log_histogram(logs)
    hours = (20148 * 24) - 5 + 1  # days from 1970-01-01 to 2025-03-01
    assert found.agg({"events": "sum"}).first()[0] == 3 and found.count() == hours == found.select("bucket_start").distinct().count()
    assert [r["events"] for r in found.where("events > 0").orderBy("bucket_start").collect()] == [1, 2]
    assert log_histogram(logs.where("false")).count() == 0
