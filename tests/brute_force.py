"""Row-by-row Python statement of the load rules, used to check the Spark loaders.

It shares no code with the library: records are parsed with ``csv`` and
``json``, money with ``Decimal``, times with ``datetime``, and key checks run
in input order over Python sets.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from decimal import Decimal

FIELDS = ["transaction_id", "sender_id", "receiver_id", "amount", "currency", "timestamp", "status"]
CURRENCIES = {"HKD", "PHP", "USD", "EUR", "GBP"}
STATUSES = {"pending", "completed", "failed"}
WS = "[ \t\n\x0b\f\r]*"
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}:?[0-9]{2})?")
FIRST_INSTANT = dt.datetime(1, 1, 2, tzinfo=dt.timezone.utc)  # datetime.fromtimestamp reads none before it
EPOCH = re.compile(r"[+-]?[0-9]+")


def party(s):
    if s is None:
        return None
    m = re.fullmatch(WS + r"\+?([0-9]+)(\.0*)?" + WS, s)
    return int(m.group(1)) if m else None


def amount(s):
    if s is None:
        return None
    t = s.strip(" \t\n\x0b\f\r")
    m = re.fullmatch(r"[+-]?(([0-9]+)(\.([0-9]*))?|\.([0-9]+))", t)
    if not m:
        return None
    whole = (m.group(2) or "").lstrip("0")
    frac = (m.group(4) if m.group(4) is not None else (m.group(5) or "")).rstrip("0")
    if len(whole) > 16 or len(frac) > 2:
        return None
    v = Decimal(t)
    return v if v > 0 else None


def timestamp(s):
    t = _instant(s)
    return t if t is None or t >= FIRST_INSTANT else None


def _instant(s):
    if s is None:
        return None
    if ISO.fullmatch(s):
        try:
            d = dt.datetime.fromisoformat(s.replace("z", "Z"))
        except ValueError:
            return None
        if d.tzinfo is None:
            d = d.replace(tzinfo=dt.timezone.utc)
        try:
            return d.astimezone(dt.timezone.utc)
        except OverflowError:
            return None
    if EPOCH.fullmatch(s):
        try:
            return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=int(s))
        except (OverflowError, ValueError):
            return None
    return None


def schema_ok(rec) -> bool:
    """All seven fields present and valid, and two different parties."""
    if rec is None or any(rec.get(f) is None for f in FIELDS):
        return False
    if not re.fullmatch(r"tx[0-9]+", rec["transaction_id"]):
        return False
    s, r = party(rec["sender_id"]), party(rec["receiver_id"])
    if s is None or r is None or s < 1 or r < 1:
        return False
    if amount(rec["amount"]) is None or timestamp(rec["timestamp"]) is None:
        return False
    if rec["currency"] not in CURRENCIES or rec["status"] not in STATUSES:
        return False
    return s != r


def compile_rules(rules):
    """(kind, param, severity, text) for active rules of known type."""
    out = []
    for r in sorted(rules, key=lambda r: r["id"]):
        if not r["active"]:
            continue
        params = json.loads(r["params"], parse_int=str, parse_float=str)
        if r["rule_type"] == "amount_threshold":
            text = str(params.get("threshold", "5000"))
            out.append(("amount", Decimal(text), r["violation_severity"], text))
        elif r["rule_type"] == "sender_blacklist":
            ids = set()
            for e in params.get("blacklist", []):
                e = str(e).strip()
                if re.fullmatch(r"[+-]?[0-9]+", e):
                    ids.add(int(e))
            out.append(("blacklist", ids, r["violation_severity"], None))
    return out


def violations(rec, rules):
    out = []
    for kind, param, severity, text in rules:
        if kind == "amount":
            a = amount(rec["amount"])
            if a > param:
                out.append((f"Amount {a.quantize(Decimal('0.01'))} exceeds threshold {text}", severity))
        else:
            s = party(rec["sender_id"])
            if s in param:
                out.append((f"Sender {s} is blacklisted", severity))
    return out


def key_ok(rec, users, taken) -> bool:
    """Parties exist, id fits 50 characters and is not taken."""
    s, r = party(rec["sender_id"]), party(rec["receiver_id"])
    tid = rec["transaction_id"]
    return s in users and r in users and len(tid) <= 50 and tid not in taken


def parse_line(line: str):
    return next(csv.reader(io.StringIO(line, newline="")), [""])


def file_records(lines):
    """{file: [(line_number, record or None, raw id)]} with fields bound by header name."""
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    out = {}
    for f in sorted(files):
        rows = files[f]
        header = [h.strip() for h in parse_line(rows[1])] if 1 in rows else None
        recs = []
        for n in sorted(k for k in rows if k > 1):
            fields = parse_line(rows[n])
            bound = dict(zip(header, fields)) if header else {}
            rec = {k: bound.get(k) for k in FIELDS}
            ok_shape = header is not None and len(fields) == len(header)
            recs.append((n, rec if ok_shape else None, rec.get("transaction_id")))
        out[f] = recs
    return out


def file_load(lines, ledger_ids, users, rules):
    """Per record: (file, line, id, outcome, [violations]); per file: audit counters."""
    rules = compile_rules(rules)
    taken = set(ledger_ids)
    records, audit = [], {}
    for f, recs in file_records(lines).items():
        n = s = i = v = 0
        for line_no, rec, tid in recs:
            n += 1
            if not schema_ok(rec):
                s += 1
                records.append((f, line_no, tid, "schema_error", []))
                continue
            vio = violations(rec, rules)
            v += len(vio)
            if key_ok(rec, users, taken):
                taken.add(rec["transaction_id"])
                records.append((f, line_no, tid, "accepted", vio))
            else:
                i += 1
                records.append((f, line_no, tid, "integrity_error", vio))
        audit[f] = (n, s, i, v)
    return records, audit


def all_or_nothing(lines, ledger_ids, users, rules):
    """Per file: (status, total, approved, rejected, suspicious)."""
    rules = compile_rules(rules)
    taken = set(ledger_ids)
    out = {}
    for f, recs in file_records(lines).items():
        n = s = i = v = 0
        mine = set()
        for _, rec, _ in recs:
            n += 1
            if not schema_ok(rec):
                s += 1
                continue
            v += len(violations(rec, rules))
            if key_ok(rec, users, taken | mine):
                mine.add(rec["transaction_id"])
            else:
                i += 1
        if s:
            out[f] = ("rejected_errors_detected", n, 0, s, -1)
        elif i:
            out[f] = ("rejected_errors_detected", n, 0, n, -1)
        else:
            taken |= mine
            out[f] = ("completed_no_errors", n, n, 0, v)
    return out


def decode(value):
    """The seven fields of a message, or None when it is not a JSON object holding them."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    rec = {}
    for k in FIELDS:
        v = obj.get(k)
        rec[k] = v if v is None or isinstance(v, str) else (str(v).lower() if isinstance(v, bool) else str(v))
    return rec


def stream_load(messages, ledger_ids, users, rules):
    """Per delivery in order: (topic, partition, offset, id, outcome, n_violations, value)."""
    rules = compile_rules(rules)
    taken = set(ledger_ids)
    out = []
    ordered = sorted(messages, key=lambda m: (m["msg_time"], m["partition"], m["offset"]))
    for m in ordered:
        rec = decode(m["value"])
        tid = rec.get("transaction_id") if rec else None
        pos = (m["topic"], m["partition"], m["offset"])
        if not schema_ok(rec):
            out.append((*pos, tid, "schema_error", 0, m["value"]))
            continue
        vio = violations(rec, rules)
        if key_ok(rec, users, taken):
            taken.add(rec["transaction_id"])
            out.append((*pos, tid, "accepted", len(vio), m["value"]))
        else:
            out.append((*pos, tid, "integrity_error", len(vio), m["value"]))
    return out
