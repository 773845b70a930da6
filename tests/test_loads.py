"""File and stream loads agree with the row-by-row statement of the rules."""

from __future__ import annotations

import os
import tempfile
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import brute_force as B
from remitlake.plans import jobs as J
from remitlake.plans import loads as L
from remitlake.sources.records import read_csv_files
from remitlake.sources.schemas import FIELDS
from remitlake.sources.tables import input_store, read_input


def _rows(folder, table, cols="*"):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT {cols} FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _inputs(folder):
    lines = [(r["file_name"], r["line_number"], r["line"]) for r in _rows(folder, "file_lines")]
    ledger_ids = {r["transaction_id"] for r in _rows(folder, "ledger", "transaction_id")}
    users = {r["user_id"] for r in _rows(folder, "app_users", "user_id")}
    rules = _rows(folder, "validation_rules")
    return lines, ledger_ids, users, rules


def _store(spark, folder, label):
    return input_store(spark, folder, tempfile.mkdtemp(prefix=f"{label}-"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    store = _store(spark, folder, "file-load")
    res = J.run_file_load(spark, folder, store)
    return folder, store, res


def test_record_outcomes_match(loaded):
    folder, _, res = loaded
    want, _ = B.file_load(*_inputs(folder))
    got = {(r["file_name"], r["line_number"]): (r["transaction_id"], r["outcome"], r["violations"])
           for r in res.records.collect()}
    assert len(got) == len(want)
    for f, n, tid, outcome, vio in want:
        assert got[(f, n)] == (tid, outcome, len(vio)), (f, n)


def test_audit_counters_match(loaded):
    folder, _, res = loaded
    _, want = B.file_load(*_inputs(folder))
    got = {r["file_name"]: r for r in res.audit.collect()}
    assert set(got) == set(want)
    for f, (n, s, i, v) in want.items():
        r = got[f]
        status = "completed_no_errors" if s + i == 0 else "completed_errors_detected"
        assert (r["total_rows"], r["approved_rows"], r["rejected_rows"], r["suspicious_cases"]) == (n, n - s - i, s + i, v)
        assert r["process_status"] == status and r["mode"] == "load_valid_report_invalid"
        assert r["source_system_id"] == 1


def test_violation_rows_match(loaded):
    folder, _, res = loaded
    want, _ = B.file_load(*_inputs(folder))
    want_rows = Counter((f, n, reason, sev) for f, n, _, _, vio in want for reason, sev in vio)
    got = Counter((r["file_name"], r["line_number"], r["violation_reason"], r["violation_severity"])
                  for r in res.violations.collect())
    assert got == want_rows


def test_outputs_are_written_and_consistent(spark, loaded):
    folder, store, res = loaded
    want, _ = B.file_load(*_inputs(folder))
    accepted = sum(1 for r in want if r[3] == "accepted")
    rejected = sum(1 for r in want if r[3] != "accepted")
    own = store.read_written("ledger")
    assert own.count() == accepted
    assert own.select("transaction_id").distinct().count() == accepted
    prior = read_input(spark, folder, "ledger").agg(F.max("tx_id")).first()[0]
    assert own.agg(F.min("tx_id")).first()[0] > prior
    assert L.read_ledger(store).select("tx_id").distinct().count() == L.read_ledger(store).count()
    assert store.read_written("load_errors").count() == rejected
    errors = store.read_written("load_errors")
    assert errors.select("id").distinct().count() == rejected
    assert store.read_written("flagged_payments").count() == res.violations.count()


def test_reload_adds_nothing(spark, loaded):
    folder, store, _ = loaded
    before = L.read_ledger(store).count()
    again = J.run_file_load(spark, folder, store)
    assert again.records.count() == 0
    assert L.read_ledger(store).count() == before


def test_all_or_nothing_matches(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    want = B.all_or_nothing(*_inputs(folder))
    res = J.run_file_load(spark, folder, _store(spark, folder, "aon"), mode=L.ALL_OR_NOTHING)
    got = {r["file_name"]: (r["process_status"], r["total_rows"], r["approved_rows"], r["rejected_rows"],
                            r["suspicious_cases"]) for r in res.audit.collect()}
    assert got == want


def test_chained_files_are_settled_in_name_order(spark, tmp_path):
    """File k shares one id with file k + 1; some also share one with a file further on."""
    n = 600
    held = {f"f{k:04}": {f"tx{k}", f"tx{k + 1}"} | ({f"far{k % 50}"} if k % 7 == 0 else set()) for k in range(n)}
    held["alone"], held["bad"] = {"tx-alone"}, {"tx0"}
    taken, want = set(), set()
    for name in sorted(held):
        if name != "bad" and taken.isdisjoint(held[name]):
            want.add(name)
            taken |= held[name]
    classified = spark.createDataFrame([(name, i) for name, ids in held.items() for i in ids], "file_name string, transaction_id string")
    files = spark.createDataFrame([(name, k, 0, int(name == "bad")) for k, name in enumerate(sorted(held))], "file_name string, load_id long, s int, i int")
    out = L._resolve_all_or_nothing(spark, classified, files, f"{tmp_path}/run").collect()
    assert {r["file_name"] for r in out if r["accepted"]} == want and len(out) == len(held)


def test_crashed_load_leaves_nothing_visible(spark, small_dir):
    store = _store(spark, small_dir, "crash")
    lines = read_input(spark, small_dir, "file_lines")
    users, rules = read_input(spark, small_dir, "app_users"), read_input(spark, small_dir, "validation_rules")

    class Stop(Exception):
        pass

    def stop():
        raise Stop()
    with pytest.raises(Stop):
        L.load_files(store, lines, users, rules, max_files=2, after_outputs=stop)
    for table in ("ledger", "load_errors", "flagged_payments"):
        assert L.read_closed(store, table).count() == read_input(spark, small_dir, table).count()
    J.run_file_load(spark, small_dir, store)
    clean = _store(spark, small_dir, "clean")
    J.run_file_load(spark, small_dir, clean)
    for table, column in (("ledger", "transaction_id"), ("load_errors", "error"), ("flagged_payments", "transaction_id")):
        once, again = (sorted(str(r[0]) for r in L.read_closed(s, table).select(column).collect()) for s in (clean, store))
        assert once == again


# ------------------------------------------------------------------ stream


def test_exported_files_load_back(spark, small_dir):
    """What passes the rules comes back from CSV files unchanged."""
    ledger = read_input(spark, small_dir, "ledger").select(*FIELDS)
    users = {r[0] for r in read_input(spark, small_dir, "app_users").select("user_id").collect()}
    passing = Counter(tuple(r) for r in ledger.collect() if r["currency"] in {"HKD", "PHP", "USD", "EUR", "GBP"} and r["sender_id"] != r["receiver_id"]
                      and {r["sender_id"], r["receiver_id"]} <= users and len(r["transaction_id"]) <= 50)
    assert Counter(tuple(r) for r in J.reload_exported_files_job(spark, small_dir).collect()) == passing


def test_csv_records_are_numbered_over_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h1,h2\r\n"x\ny","say ""hi"""\r\n\r\n z ,\r\n', newline="")
    rows = read_csv_files(spark, f"file://{tmp_path}").orderBy("line_number").collect()
    assert [(r["line_number"], r["line"]) for r in rows] == [(1, '"h1","h2"'), (2, '"x\ny","say ""hi"""'), (3, '" z ",""')]
