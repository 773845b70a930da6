"""Record validation, rules and key checks on small hand-built rows.

All payments, ids and users here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from remitlake.operators import classify as K
from remitlake.operators import rules
from remitlake.operators.rules import compile_rule, load_rules
from remitlake.sources.records import bind_records
from remitlake.sources.schemas import FIELDS

VALID = {"transaction_id": "tx100", "sender_id": "1", "receiver_id": "2", "amount": "123.45",
         "currency": "USD", "timestamp": "2025-01-01T10:00:00Z", "status": "pending"}


def _validate(spark, **changes):
    rec = {**VALID, **changes}
    df = spark.createDataFrame([tuple(rec[f] for f in FIELDS) + (None,)],
                               ", ".join(f"{f} string" for f in FIELDS) + ", shape_error string")
    return K.validate(df).first()


@pytest.mark.parametrize("changes", [
    {},
    {"amount": "1234567890123456.12"},
    {"amount": "9298.060"},
    {"amount": "0.50"},
    {"sender_id": "7.0"},
    {"sender_id": " 7 "},
    {"timestamp": "2025-01-01 10:00:00"},
    {"timestamp": "2025-01-01T10:00:00.123456+08:00"},
    {"timestamp": "2025-01-01T10:00"},
    {"timestamp": "1744197256"},
    {"timestamp": "2025"},
    {"timestamp": (dt.datetime.now(dt.timezone.utc) + dt.timedelta(days=1)).isoformat()},
])
def test_valid_records(spark, changes):
    assert _validate(spark, **changes)["schema_errors"] == []


@pytest.mark.parametrize("changes,field", [
    ({"receiver_id": "1"}, "sender and receiver are the same user"),
    ({"currency": "ABC"}, "currency"), ({"currency": "usd"}, "currency"), ({"currency": "EURO"}, "currency"),
    ({"currency": "Hong Kong Dollar"}, "currency"), ({"currency": "USD "}, "currency"),
    ({"amount": "-10.00"}, "amount"), ({"amount": "0"}, "amount"), ({"amount": "12345678901234567.12"}, "amount"),
    ({"amount": "1.005"}, "amount"), ({"amount": "abc"}, "amount"), ({"amount": ""}, "amount"),
    ({"transaction_id": "100"}, "transaction_id"), ({"transaction_id": "txABC"}, "transaction_id"),
    ({"transaction_id": "TX123"}, "transaction_id"), ({"transaction_id": "tx123\n"}, "transaction_id"),
    ({"sender_id": "abc"}, "sender_id"), ({"sender_id": "-4"}, "sender_id"), ({"sender_id": "7.5"}, "sender_id"),
    ({"timestamp": "now"}, "timestamp"), ({"timestamp": "not-a-time"}, "timestamp"),
    ({"timestamp": "31/12/2025 10:00"}, "timestamp"), ({"timestamp": "2025-02-30T10:00:00Z"}, "timestamp"),
    ({"status": "Completed"}, "status"), ({"status": "completed "}, "status"), ({"status": None}, "status"),
])
def test_invalid_records(spark, changes, field):
    errors = _validate(spark, **changes)["schema_errors"]
    assert len(errors) == 1 and field in errors[0], errors


def test_amount_is_exact(spark):
    assert _validate(spark, amount="1234567890123456.12")["t_amount"] == Decimal("1234567890123456.12")


def test_times_are_utc(spark):
    r = _validate(spark, timestamp="2025-01-01T21:21:57+08:00")
    assert r["t_timestamp"] == dt.datetime(2025, 1, 1, 13, 21, 57)


def test_file_records_bind_by_header(spark):
    lines = spark.createDataFrame([
        ("f.csv", 1, "amount,timestamp,sender_id,receiver_id,currency,status,transaction_id"),
        ("f.csv", 2, '"10.00","2025-01-01T00:00:00Z","1","2","USD","pending","tx1"'),
        ("f.csv", 3, '10.00,2025-01-01T00:00:00Z,1,2,USD,pending'),
        ("f.csv", 4, '10.00,2025-01-01T00:00:00Z,1,2,USD,pending,tx4,extra'),
        ("f.csv", 5, '"1,000.00",2025-01-01T00:00:00Z,1,2,USD,pending,"tx5\n"'),
        ("f.csv", 6, '"10.0""0",2025-01-01T00:00:00Z,1,2,USD,pending,tx6'),
    ], "file_name string, line_number long, line string")
    rows = {r["line_number"]: r for r in bind_records(lines).collect()}
    assert rows[2]["transaction_id"] == "tx1" and rows[2]["amount"] == "10.00" and rows[2]["shape_error"] is None
    assert rows[3]["shape_error"] is not None and rows[4]["shape_error"] is not None
    assert rows[5]["amount"] == "1,000.00" and rows[5]["transaction_id"] == "tx5\n"
    assert rows[6]["amount"] == '10.0"0'


def _rules(spark, rows):
    df = spark.createDataFrame(rows, "id long, rule_type string, params string, violation_severity string, "
                                     "active boolean")
    return load_rules(df)


def test_rules_flag_without_blocking(spark):
    rules = _rules(spark, [
        (1, "amount_threshold", '{"threshold": 10000}', "high", True),
        (2, "sender_blacklist", '{"blacklist": [3, "41", 58, " 19"]}', "critical", True),
        (3, "velocity_limit", '{"max_per_hour": 20}', "medium", True),
        (4, "amount_threshold", '{"threshold": 1}', "low", False),
    ])
    assert [r.rule_type for r in rules] == ["amount_threshold", "sender_blacklist"]
    recs = [("tx1", "5", "2", "10000.00"), ("tx2", "5", "2", "10000.01"), ("tx3", "19", "2", "10000.01"),
            ("tx4", "41", "2", "5.00")]
    df = spark.createDataFrame([(t, s, r, a, "USD", "2025-01-01T00:00:00Z", "pending", None) for t, s, r, a in recs],
                               ", ".join(f"{f} string" for f in FIELDS) + ", shape_error string")
    users = spark.createDataFrame([(i,) for i in range(1, 60)], "user_id long")
    ledger = spark.createDataFrame([], "transaction_id string")
    out = {r["transaction_id"]: r for r in K.classify(df, rules, users, ledger, ["transaction_id"]).collect()}
    assert out["tx1"]["violations"] == []
    assert [v["violation_reason"] for v in out["tx2"]["violations"]] == ["Amount 10000.01 exceeds threshold 10000"]
    assert len(out["tx3"]["violations"]) == 2
    assert out["tx4"]["violations"][0]["violation_reason"] == "Sender 41 is blacklisted"
    assert all(r["outcome"] == "accepted" for r in out.values())


def test_unknown_rule_type_is_skipped():
    assert compile_rule("velocity_limit", "{}", "low") is None


def test_rejected_record_claims_no_id(spark):
    rows = [(1, "tx1", "999", "2"), (2, "tx1", "1", "2"), (3, "tx1", "1", "3"), (4, "tx9", "1", "2"),
            (5, "tx" + "1" * 60, "1", "2")]
    df = spark.createDataFrame(
        [(n, t, s, r, "5.00", "USD", "2025-01-01T00:00:00Z", "pending", None) for n, t, s, r in rows],
        "line_number long, " + ", ".join(f"{f} string" for f in FIELDS) + ", shape_error string")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    ledger = spark.createDataFrame([("tx9",)], "transaction_id string")
    out = {r["line_number"]: r for r in K.classify(df, [], users, ledger, ["line_number"]).collect()}
    assert out[1]["outcome"] == "integrity_error" and "sender_id" in out[1]["integrity_error"]
    assert out[2]["outcome"] == "accepted"
    assert out[3]["outcome"] == "integrity_error" and "already exists" in out[3]["integrity_error"]
    assert out[4]["outcome"] == "integrity_error"
    assert out[5]["outcome"] == "integrity_error" and "too long" in out[5]["integrity_error"]


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from remitlake.sources.tables import read_input
    lines = read_input(spark, small_dir, "file_lines")
    users = read_input(spark, small_dir, "app_users")
    rules = load_rules(read_input(spark, small_dir, "validation_rules"))
    ledger = read_input(spark, small_dir, "ledger")

    def run(n):
        raw = bind_records(lines.repartition(n))
        out = K.classify(raw, rules, users, ledger, ["file_name", "line_number"])
        return sorted((r["file_name"], r["line_number"], r["outcome"]) for r in
                      out.select("file_name", "line_number", "outcome").collect())
    assert run(1) == run(7)


def test_dense_ordinal_numbers_in_order(spark):
    import tempfile

    from remitlake.operators.numbering import dense_ordinal
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    out = dense_ordinal(df, ["k"], "n", 100, tempfile.mkdtemp(prefix="ordinal-")).collect()
    assert sorted((r["k"], r["n"]) for r in out) == [(k, 101 + k) for k in range(5000)]


def test_a_registered_rule_flags_payments(spark, monkeypatch):
    """The rule type is made up for the test."""
    monkeypatch.setattr(rules, "_FACTORIES", dict(rules._FACTORIES))
    rules.register_rule("round_amount", lambda params, text, severity: F.when(F.col("t_amount") % params["unit"] == 0, F.lit("round amount")))
    compiled = [rules.compile_rule("round_amount", '{"unit": 100}', "low")]
    rows = spark.createDataFrame([(100,), (150,)], "t_amount int")
    found = {r["t_amount"]: [tuple(v) for v in r["violations"]] for r in rules.apply_rules(rows, compiled).collect()}
    assert found == {100: [("round amount", "low")], 150: []}
