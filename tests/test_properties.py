"""Property tests: the Spark field checks agree with the plain-Python rules on generated text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

import brute_force as B
from remitlake.operators import classify as K
from remitlake.operators import quality as Q
from remitlake.sources.schemas import FIELDS

# Text built from the characters that matter to numbers and times.
NUMBERISH = st.text(alphabet="0123456789.+- eE\t", min_size=0, max_size=22)
TIMEISH = st.one_of(
    st.text(alphabet="0123456789-:T .+Zz", max_size=32),
    st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2100, 1, 1)).map(
        lambda d: d.isoformat(sep=" ")),
    st.integers(min_value=-10**13, max_value=10**13).map(str),
    st.sampled_from(["-62135510400", "-62135510401", "-62135596800", "253402300799", "253402300800", "000000000000", "9" * 30,
                     "0001-01-01T00:00:00+05:00", "9999-12-31 23:59:59-05:00"]),
)


def _validated(spark, field, values):
    base = {"transaction_id": "tx1", "sender_id": "1", "receiver_id": "2", "amount": "1.00", "currency": "USD",
            "timestamp": "2025-01-01T00:00:00Z", "status": "pending"}
    rows = [tuple(v if f == field else base[f] for f in FIELDS) + (None,) for v in values]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in FIELDS) + ", shape_error string")
    return [r["schema_errors"] == [] for r in K.validate(df).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=40))
def test_amount_rule_matches(spark, values):
    want = [B.amount(v) is not None for v in values]
    assert _validated(spark, "amount", values) == want


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=40))
def test_party_rule_matches(spark, values):
    want = [(B.party(v) or 0) >= 1 and B.party(v) != 2 for v in values]
    assert _validated(spark, "sender_id", values) == want


@settings(max_examples=25, deadline=None)
@given(st.lists(TIMEISH, min_size=1, max_size=40))
def test_timestamp_rule_matches(spark, values):
    want = [B.timestamp(v) is not None for v in values]
    assert _validated(spark, "timestamp", values) == want


def test_constraint_suite_passes_on_delivered_tables(spark, medium_dir):
    from remitlake.sources.tables import read_input
    tables = {t: read_input(spark, medium_dir, t)
              for t in ("ledger", "app_users", "currencies", "tx_statuses", "validation_rules")}
    res = Q.run_checks(tables, Q.constraint_suite()).collect()
    failed = {r["check_name"] for r in res if not r["passed"]}
    assert failed <= {"unique_ledger_transaction_id", "relationships_ledger_sender_id",
                      "relationships_ledger_receiver_id"}, failed
