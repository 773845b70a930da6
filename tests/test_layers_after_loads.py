"""Monthly partitions, daily totals and withdrawn sources, against the ledger computed afresh."""

from __future__ import annotations

import tempfile

import pytest

from oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark
from remitlake.plans import daily_totals, months, reports
from remitlake.plans import loads as L
from remitlake.plans import views as V
from remitlake.plans.dashboard import REPORT_TODAY, load_mart
from remitlake.plans.warehouse_sql import LEDGER_BY_MONTH
from remitlake.sources.tables import input_store, read_input


def test_ledger_by_month(spark, small_dir):
    assert_same_rows(rows_of_spark(months.ledger_by_month_job(spark, small_dir)), rows_of_duck(duck(small_dir), LEDGER_BY_MONTH))


def test_month_reader_opens_one_partition(spark, small_dir):
    store = input_store(spark, small_dir, tempfile.mkdtemp(prefix="months-"))
    months.partition_ledger(store, 2025)
    before = months.read_partitioned(store)
    rows = before.count()
    march = before.where("partition_name = 'transactions_202503'")
    assert {f.split("partition_name=")[1].split("/")[0] for f in march.inputFiles()} >= {"transactions_202503"}
    assert "PartitionFilters: [isnotnull(partition_name" in march._jdf.queryExecution().toString()
    months.partition_ledger(store, 2025)
    assert before.count() == rows == months.read_partitioned(store).count()  # the old layout can still be read


def totals(store):
    return rows_of_spark(daily_totals.read(store, L.committed_load_ids(store)))


def test_period_reports_read_days(spark, small_dir):
    mart = load_mart(spark, small_dir)
    view = V.transactions_by_currency_status(mart)
    days = daily_totals.totals_of(read_input(spark, small_dir, "ledger"))
    for period in ("Last month", "No filter"):
        want = (*reports.total_transactions_period(view, REPORT_TODAY, period).first(),
                *reports.avg_per_day_period(view, REPORT_TODAY, period).first())
        assert tuple(daily_totals.period_volume(days, REPORT_TODAY, period).first()) == want
