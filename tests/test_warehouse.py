"""Star schema, quality suites, refreshes and exports.

Users and payments built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitlake.operators import quality as Q
from remitlake.plans import jobs as J
from remitlake.plans import refresh as R
from remitlake.plans import views as V
from remitlake.plans import warehouse as W
from remitlake.plans.dashboard import REPORT_AS_OF
from remitlake.plans.loads import read_ledger, utc_now
from remitlake.sources import schemas as S
from remitlake.sources.tables import Store, input_store, read_input


def test_calendar_days_and_attributes(spark):
    cal = W.calendar(spark)
    assert cal.count() == 2922
    d = cal.where(F.col("date_id") == dt.date(2023, 1, 1)).first()
    assert (d["day_name"], d["year_number"], d["year_only"], d["is_weekend"]) == ("Sunday", 2022, "2023", 1)
    assert (d["quarter_name"], d["year_quarter_month"], d["end_of_month"]) == ("Q1", "2023-Q1-Jan", dt.date(2023, 1, 31))
    dim = W.dim_calendar(cal)
    unknown = dim.where(F.col("date_key") == dt.date(1900, 1, 1)).first()
    assert unknown["yyyymm"] == "-1" and unknown["day_name"] == "N/A" and dim.count() == 2923


def _users(spark, rows):
    return spark.createDataFrame(rows, S.USERS)


def test_ages_and_buckets(spark):
    users = _users(spark, [(1, "A", "B", dt.date(2000, 2, 29), "F"), (2, "C", "D", dt.date(2030, 1, 1), "M"),
                           (3, "E", "F", dt.date(1950, 6, 1), "M")])
    dim = {r["user_key"]: r for r in W.dim_user(users, dt.date(2025, 2, 28)).collect()}
    assert dim[1]["age_in_years"] == 24 and dim[1]["age_bucket_decade"] == "20-29"
    assert dim[1]["age_bucket_life_stage"] == "18-24" and dim[1]["age_bucket_life_stage_name"] == "Young Adults"
    assert dim[2]["age_bucket_decade"] == "N/A" and dim[2]["age_bucket_life_stage"] == "<18"
    assert dim[3]["age_bucket_decade"] == "70+" and dim[3]["age_bucket_life_stage"] == "65+"
    assert dim[-1]["sex"] == "X" and dim[-1]["age_in_years"] is None and dim[-1]["first_name"] == "N/A"


def _ledger(spark, rows):
    full = [(i, t, s, r, Decimal(a), c, ts, st, 1) for i, (t, s, r, a, c, ts, st) in enumerate(rows, 1)]
    return spark.createDataFrame(full, S.LEDGER)


def _master(spark):
    cur = spark.createDataFrame([(1, "HKD", "Hong Kong Dollar"), (3, "USD", "US Dollar")], S.CURRENCIES)
    st = spark.createDataFrame([(1, "completed"), (2, "pending"), (3, "failed")], S.STATUSES)
    users = _users(spark, [(1, "A", "B", dt.date(1990, 1, 1), "F"), (2, "A", "B", dt.date(1980, 1, 1), "M"),
                           (3, "C", "D", dt.date(1970, 1, 1), "M")])
    return users, cur, st


def test_fact_keys_fall_back_to_unknown_members(spark):
    users, cur, st = _master(spark)
    ledger = _ledger(spark, [
        ("tx1", 1, 2, "5.00", "USD", dt.datetime(2025, 1, 1, 23, 0), "completed"),
        ("tx2", 1, 99, "5.00", "usd", dt.datetime(2019, 5, 1), "unknown"),
        ("tx3", 2, 3, "5.00", "JPY", dt.datetime(2031, 1, 1), "pending"),
    ])
    mart = W.mart_from_tables(spark, ledger, users, cur, st, dt.date(2025, 12, 20))
    f = {r["transaction_id"]: r for r in mart.fact.collect()}
    assert f["tx1"]["date_key"] == dt.date(2025, 1, 1) and f["tx1"]["currency_key"] == 3
    assert f["tx2"]["date_key"] == dt.date(1900, 1, 1) and f["tx2"]["receiver_key"] == -1
    assert f["tx2"]["currency_key"] == -1 and f["tx2"]["transaction_status_key"] == -1
    assert f["tx3"]["date_key"] == dt.date(1900, 1, 1)
    parties = {r["transaction_id"]: r for r in V.transaction_parties(mart).collect()}
    assert parties["tx2"]["receiver"] == "N/A N/A" and parties["tx2"]["receiver_stage_label"] is None
    assert parties["tx1"]["sender"] == parties["tx1"]["receiver"] == "A B"


def test_top_days_keeps_ties_and_net_flow_drops_one_sided_users(spark):
    users, cur, st = _master(spark)
    per_day = {1: 4, 2: 5, 3: 4, 4: 3, 5: 2, 6: 2, 7: 1}  # day 1 gets two more rows below
    days = [d for d, n in per_day.items() for _ in range(n)]
    rows = [(f"tx{i}", 1, 2, "10.00", "USD", dt.datetime(2025, 12, d, 12), "completed") for i, d in enumerate(days)]
    rows += [("txr", 2, 1, "3.00", "USD", dt.datetime(2025, 12, 1, 12), "completed"),
             ("txs", 3, 1, "7.00", "USD", dt.datetime(2025, 12, 1, 12), "completed")]
    mart = W.mart_from_tables(spark, _ledger(spark, rows), users, cur, st, dt.date(2025, 12, 20))
    top = {r["date"].day: r["dr"] for r in V.top_days(mart).collect()}
    assert top == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}
    flow = {(r["user_key"], r["currency_code"]): r["net_flow"] for r in
            V.net_flow(mart, dt.datetime(2025, 12, 20, 12, tzinfo=dt.timezone.utc)).collect()}
    sent_by_1 = Decimal("10.00") * len(days)
    assert flow == {(1, "USD"): Decimal("10.00") - sent_by_1, (2, "USD"): sent_by_1 - Decimal("3.00")}


def _tables_of(spark, folder):
    return (read_input(spark, folder, "ledger"), read_input(spark, folder, "app_users"),
            read_input(spark, folder, "currencies"), read_input(spark, folder, "tx_statuses"))


def test_suites_pass_on_delivered_tables(spark, medium_dir):
    wh = W.build_warehouse(spark, *_tables_of(spark, medium_dir))
    dwh = Q.run_checks(R.warehouse_tables(wh), Q.warehouse_suite()).collect()
    mart = W.build_mart(wh, dt.date(2025, 12, 20))
    dm = Q.run_checks(R.mart_tables(mart), Q.mart_suite()).collect()
    assert len(dwh) == 57 and len(dm) == 62
    assert all(r["passed"] for r in dwh + dm), [r for r in dwh + dm if not r["passed"]]


def test_each_check_kind_fails_on_bad_rows(spark):
    df = spark.createDataFrame([(1, "a", 5, 1), (1, None, -2, 1), (2, "zz", 3, 9)],
                               "k long, v string, amount long, parent_key long")
    parent = spark.createDataFrame([(1,), (2,)], "parent_key long")
    checks = [Q.Check("t", Q.NOT_NULL, "v"), Q.Check("t", Q.UNIQUE, "k"),
              Q.Check("t", Q.ACCEPTED, "v", ("a",), "v != 'zz'"), Q.Check("t", Q.ACCEPTED, "v", ("a",)),
              Q.Check("t", Q.EXPRESSION, "amount", expression="amount > 0"),
              Q.Check("t", Q.RELATIONSHIPS, "parent_key", parent="p", field="parent_key")]
    res = [r["failures"] for r in Q.run_checks({"t": df, "p": parent}, checks).collect()]
    assert res == [1, 1, 0, 1, 1, 1]


def test_failed_warehouse_check_stops_refresh(spark):
    users, cur, st = _master(spark)
    bad = _ledger(spark, [("tx1", 1, 1, "5.00", "USD", dt.datetime(2025, 1, 1), "completed")])
    store = Store(spark, tempfile.mkdtemp(prefix="refresh-"))
    with pytest.raises(R.CheckFailed):
        R.full_refresh(spark, store, bad, users, cur, st, dt.date(2025, 12, 20))
    assert not store.written("dm/fact_transaction")


def test_full_refresh_counts(spark, small_dir):
    store = Store(spark, tempfile.mkdtemp(prefix="refresh-"))
    out = {r["table_name"]: r["row_count"] for r in
           R.full_refresh(spark, store, *_tables_of(spark, small_dir), dt.date(2025, 12, 20)).collect()}
    n = read_input(spark, small_dir, "ledger").count()
    users = read_input(spark, small_dir, "app_users").count()
    assert out["dwh_transactions"] == out["fact_transaction"] == n
    assert out["dwh_calendar"] == 2922 and out["dim_calendar"] == 2923 and out["dim_user"] == users + 1


def test_incremental_by_key_keeps_late_rows_event_time_skips_them(spark):
    users, cur, st = _master(spark)
    first = [("tx1", 1, 2, "1.00", "USD", dt.datetime(2025, 3, 1), "completed"),
             ("tx2", 1, 2, "1.00", "USD", dt.datetime(2025, 3, 5), "completed")]
    late = [("tx3", 1, 2, "1.00", "USD", dt.datetime(2025, 3, 2), "completed"),
            ("tx4", 1, 2, "1.00", "USD", dt.datetime(2025, 3, 5), "completed"),
            ("tx5", 1, 2, "1.00", "USD", dt.datetime(2025, 3, 6), "completed")]
    for by, want in (("key", {"tx1", "tx2", "tx3", "tx4", "tx5"}), ("event_time", {"tx1", "tx2", "tx5"})):
        store = Store(spark, tempfile.mkdtemp(prefix="inc-"))
        R.incremental_refresh(store, _ledger(spark, first))
        out = R.incremental_refresh(store, _ledger(spark, first + late), by=by)
        assert {r["transaction_id"] for r in out.collect()} == want


def test_incremental_equals_full_refresh(spark, medium_dir):
    ledger = read_input(spark, medium_dir, "ledger")
    store = Store(spark, tempfile.mkdtemp(prefix="inc-"))
    R.incremental_refresh(store, ledger.where(F.col("tx_id") % 2 == 0))
    got = R.incremental_refresh(store, ledger)
    cols = ["tx_id", "transaction_id", "transaction_datetime", "transaction_date", "load_id", "amount"]
    full = W.dwh_transactions(ledger).select(*cols)
    assert got.select(*cols).exceptAll(full).count() == 0 and full.exceptAll(got.select(*cols)).count() == 0


def test_refresh_from_loads_reads_new_loads_and_touched_dates(spark, small_dir, monkeypatch):
    store = input_store(spark, small_dir, tempfile.mkdtemp(prefix="refresh-"))
    R.refresh_from_loads(store)
    J.run_file_load(spark, small_dir, store, max_files=3)
    plans = []
    overwrite = store.overwrite
    monkeypatch.setattr(store, "overwrite", lambda df, table, **how: (plans.append((table, df)), overwrite(df, table, **how)))
    loads = R.unmerged_rows(store).select("load_id", F.to_date("timestamp").alias("day")).distinct().collect()
    found = R.refresh_from_loads(store)
    [(table, merged)] = plans
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert table == R.DWH_TX and len({r["load_id"] for r in loads}) <= 3 and "PartitionFilters: [transaction_date" in plan.replace("isnotnull(transaction_date#", "")
    want = W.dwh_transactions(read_ledger(store))
    assert found.count() == want.count() and want.exceptAll(found.select(*want.columns)).count() == 0
    assert R.unmerged_rows(store).count() == 0
    J.run_file_load(spark, small_dir, store)
    assert R.refresh_from_loads(store).count() == read_ledger(store).count() > want.count()


def test_upsert_rewrites_only_touched_partitions(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="upsert-"))
    base = spark.createDataFrame([("a", 1, dt.date(2025, 1, 1)), ("b", 1, dt.date(2025, 1, 2))],
                                 "k string, v long, d date")
    store.overwrite(base, "t", partition_by=["d"])
    untouched = os.path.join(store.path("t"), "d=2025-01-02")
    before = sorted(os.listdir(untouched))
    delta = spark.createDataFrame([("a", 2, dt.date(2025, 1, 1)), ("c", 3, dt.date(2025, 1, 3))],
                                  "k string, v long, d date")
    assert R.upsert_partitions(store, "t", delta, "k", "d") == 2
    assert sorted(os.listdir(untouched)) == before
    got = {(r["k"], r["v"]) for r in spark.read.parquet(store.path("t")).collect()}
    assert got == {("a", 2), ("b", 1), ("c", 3)}


def test_csv_export_round_trips(spark, small_dir):
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-"))
    out = J.export_transactions_csv_job(spark, small_dir)
    ledger = read_input(spark, small_dir, "ledger")
    assert out.count() == ledger.count()
    back = out.select("transaction_id", F.col("sender_id").cast("long"), F.col("receiver_id").cast("long"),
                      F.col("amount").cast("decimal(18,2)"), "currency",
                      F.to_timestamp("timestamp").alias("timestamp"), "status")
    orig = ledger.select("transaction_id", "sender_id", "receiver_id", "amount", "currency", "timestamp", "status")
    assert back.exceptAll(orig).count() == 0
    assert out.where(~F.col("amount").rlike(r"^-?[0-9]+\.[0-9]{2}$")).count() == 0


def test_instants_do_not_depend_on_the_machine_zone(spark, monkeypatch):
    stored = set()
    try:
        for zone in ("UTC", "Pacific/Auckland"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            stored.add(spark.range(1).select(F.unix_seconds(F.lit(REPORT_AS_OF))).first()[0])
            assert abs(spark.range(1).select(F.unix_seconds(F.lit(utc_now()))).first()[0] - time.time()) < 600
    finally:
        monkeypatch.undo()
        time.tzset()
    assert stored == {int(REPORT_AS_OF.timestamp())}
