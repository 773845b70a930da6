"""Retried records and groups of flagged users against plain Python."""

from __future__ import annotations

import os
import random
import tempfile

import duckdb
import pytest

import brute_force as B
from remitlake.operators.components import connected_groups
from remitlake.plans import loads as L
from remitlake.plans.investigations import flagged_user_groups_report
from remitlake.plans.retries import accepted_retries, retry_rejected
from remitlake.sources.tables import input_store, read_input


def _table(folder, name, columns="*"):
    found = duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')")
    return [dict(zip(found.columns, row)) for row in found.fetchall()]


def test_retry_accepts_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    taken = {r["transaction_id"] for r in _table(folder, "ledger", "transaction_id")}
    users = {r["user_id"] for r in _table(folder, "app_users", "user_id")}
    want = {}
    for row in sorted(_table(folder, "load_errors"), key=lambda r: r["id"]):
        record = {f: "" if row[f] is None else str(row[f]) for f in B.FIELDS}
        if not B.schema_ok(record):
            want[row["id"]] = "schema_error"
        elif {B.party(record["sender_id"]), B.party(record["receiver_id"])} <= users and record["transaction_id"] not in taken \
                and len(record["transaction_id"]) <= 50:
            taken.add(record["transaction_id"])
            want[row["id"]] = "accepted"
        else:
            want[row["id"]] = "integrity_error"

    store = input_store(spark, folder, tempfile.mkdtemp(prefix="retry-"))
    errors, people, rules = (read_input(spark, folder, t) for t in ("load_errors", "app_users", "validation_rules"))
    before = L.read_ledger(store).count()
    found = {r["id"]: r["outcome"] for r in retry_rejected(store, errors, people, rules).collect()}
    accepted = {i for i, outcome in want.items() if outcome == "accepted"}
    assert found == want and accepted
    assert L.read_ledger(store).count() == before + len(accepted)
    assert {r["error_id"] for r in accepted_retries(store).collect()} == accepted

    again = retry_rejected(store, errors, people, rules)
    assert again.where("outcome = 'accepted'").count() == 0
    assert L.read_ledger(store).count() == before + len(accepted)


def groups(links):
    """Smallest node that each node reaches, by union and find."""
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(up)}


@pytest.mark.parametrize("kind", ["chain", "hot user", "random", "none"])
def test_groups_equal_union_find(spark, kind):
    rng = random.Random(2)
    nodes = rng.sample(range(10**6), 1500)
    links = {"chain": list(zip(nodes, nodes[1:])), "hot user": [(nodes[0], n) for n in nodes] + [(nodes[5], 2_000_000)],
             "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(900)], "none": []}[kind]
    found = connected_groups(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["group_id"] for r in found.collect()} == groups(links)


def test_flagged_groups_of_the_ledger(spark, medium_dir):
    flags = {r["transaction_id"] for r in _table(medium_dir, "flagged_payments", "transaction_id")}
    links = [(r["sender_id"], r["receiver_id"]) for r in _table(medium_dir, "ledger", "transaction_id, sender_id, receiver_id")
             if r["transaction_id"] in flags]
    group = groups(links)
    members, payments = list(group.values()), [group[a] for a, _ in links]
    want = sorted((u, g, members.count(g), payments.count(g)) for u, g in group.items())
    assert sorted(map(tuple, flagged_user_groups_report(spark, medium_dir).collect())) == want
