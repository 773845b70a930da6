"""Money trails and conflicting deliveries against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

import brute_force as B
from remitlake.plans.deliveries import conflicting_deliveries_report
from remitlake.plans.money_trail import COLUMNS, blacklist_money_trail_job, money_trail

DAY = dt.timedelta(days=1)


def table(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    columns = [c[0] for c in found.description]
    return [dict(zip(columns, row)) for row in found.fetchall()]


def utc(time):
    return time.replace(tzinfo=dt.timezone.utc) if time.tzinfo is None else time.astimezone(dt.timezone.utc)


def trail(payments, listed):
    """Fewest hops by row number: every level looks at every payment."""
    done = [k for k, p in enumerate(payments) if p["status"] == "completed"]
    hops = {k: 1 for k in done if payments[k]["sender_id"] in listed}
    level = list(hops)
    while level:
        received = {}
        for k in level:
            received.setdefault(payments[k]["receiver_id"], []).append(payments[k]["timestamp"])
        last = hops[level[0]]
        level = [k for k in done if k not in hops and any(
            t < payments[k]["timestamp"] <= t + DAY for t in received.get(payments[k]["sender_id"], []))]
        hops.update(dict.fromkeys(level, last + 1))
    return hops


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_trail_of_the_ledger(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    payments = table(folder, "ledger")
    listed = set()
    for rule in table(folder, "validation_rules"):
        if rule["active"] and rule["rule_type"] == "sender_blacklist":
            listed |= {int(x) for x in json.loads(rule["params"])["blacklist"] if str(x).strip().lstrip("+-").isdigit()}
    want = sorted((payments[k]["tx_id"], n) for k, n in trail(payments, listed).items())
    found = blacklist_money_trail_job(spark, folder)
    assert found.columns == [*COLUMNS, "hops"]
    assert sorted((r["tx_id"], r["hops"]) for r in found.collect()) == want and want


def test_long_trail_and_its_limits(spark):
    """A chain of 12 hands, a day apart each; equal times and a microsecond over a day carry nothing.  Payments are made up."""
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(k, k, k + 1, start + k * DAY, "completed") for k in range(12)]
    rows += [(100, 1, 50, start, "completed"), (101, 1, 50, start + DAY + dt.timedelta(microseconds=1), "completed"),
             (102, 1, 50, start + DAY / 2, "pending"), (103, 3, 0, start + 2 * DAY + dt.timedelta(hours=1), "completed"),
             (103, 3, 0, start + 2 * DAY + dt.timedelta(hours=1), "completed")]
    payments = [dict(zip(("tx_id", "sender_id", "receiver_id", "timestamp", "status"), r)) for r in rows]
    ledger = spark.createDataFrame([(r[0], "tx1", r[1], r[2], Decimal(1), "EUR", r[3], r[4]) for r in rows],
                                   "tx_id long, transaction_id string, sender_id long, receiver_id long, amount decimal(18,2), "
                                   "currency string, timestamp timestamp, status string")
    for listed in ([0], []):
        want = sorted((payments[k]["tx_id"], n) for k, n in trail(payments, set(listed)).items())
        found = money_trail(ledger, listed, tempfile.mkdtemp(prefix="trail-")).collect()
        assert sorted((r["tx_id"], r["hops"]) for r in found) == want
        assert max((n for _, n in want), default=0) == 12 * len(listed)


def test_only_the_trail_is_written(spark):
    """Payments off the trail are read where they are, not copied."""
    noon = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)
    # Made up for the test: user 1 is listed, 2 passes money on after midnight, 5 has nothing to do with it.
    rows = [(1, "a", 1, 2, Decimal(5), "USD", noon, "completed"), (3, "c", 5, 6, Decimal(5), "USD", noon, "completed"),
            (2, "b", 2, 3, Decimal(5), "USD", noon + dt.timedelta(hours=24), "completed")]
    ledger = spark.createDataFrame(rows, "tx_id long, transaction_id string, sender_id long, receiver_id long, amount decimal(18,2), "
                                         "currency string, timestamp timestamp, status string")
    scratch = tempfile.mkdtemp(prefix="trail-")
    assert {(r["tx_id"], r["hops"]) for r in money_trail(ledger, [1], scratch).collect()} == {(1, 1), (2, 2)}
    assert set(os.listdir(scratch)) == {"trail", "reach"}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_conflicting_deliveries(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    records = [rec for recs in B.file_records([(r["file_name"], r["line_number"], r["line"]) for r in table(folder, "file_lines")]).values()
               for _, rec, _ in recs]
    records += map(B.decode, {(r["topic"], r["partition"], r["offset"]): r["value"] for r in table(folder, "topic_messages")}.values())
    versions, deliveries, stored = {}, {}, set()
    for rec in filter(B.schema_ok, records):
        key = rec["transaction_id"]
        deliveries[key] = deliveries.get(key, 0) + 1
        versions.setdefault(key, set()).add((B.party(rec["sender_id"]), B.party(rec["receiver_id"]), B.amount(rec["amount"]),
                                             rec["currency"], B.timestamp(rec["timestamp"]), rec["status"]))
    names = ("sender_id", "receiver_id", "amount", "currency", "timestamp", "status")
    for r in table(folder, "ledger"):
        stored.add(r["transaction_id"])
        versions.setdefault(r["transaction_id"], set()).add(tuple(utc(r[c]) if c == "timestamp" else r[c] for c in names))
    want = sorted((key, deliveries.get(key, 0), len(v), key in stored, ",".join(n for n, seen in zip(names, zip(*v)) if len(set(seen)) > 1))
                  for key, v in versions.items() if len(v) > 1)
    assert sorted(map(tuple, conflicting_deliveries_report(spark, folder).collect())) == want and want
