"""Risk rules: flag suspicious payments without blocking them.

A rule row holds a type, JSON parameters and a severity.  ``load_rules``
compiles the active rows of known type into column expressions; the rule
table is master data with a handful of rows, so it is read on the driver.
``apply_rules`` evaluates every compiled rule on every schema-valid record
and yields an ``array<struct<violation_reason, violation_severity>>`` of the
rules the record breaks -- all in one projection, no UDF.

New rule types are added with ``register_rule``: a factory receives the
parsed parameters, their raw JSON text and the severity, and returns a
``Column`` holding the violation reason (null when the record passes).  The
column may read the typed fields ``t_sender``, ``t_receiver``, ``t_amount``,
``t_timestamp`` and the raw ``transaction_id``, ``currency``, ``status``; it
may wrap a ``pandas_udf`` when the logic has no built-in form.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

VIOLATION = T.StructType([T.StructField("violation_reason", T.StringType()),
                          T.StructField("violation_severity", T.StringType())])

# Defaults when a rule's parameters omit their value.
DEFAULT_THRESHOLD = "5000"


@dataclass(frozen=True)
class Rule:
    rule_type: str
    severity: str
    reason: Column  # violation reason, null when the record passes


RuleFactory = Callable[[dict, str, str], Column]
_FACTORIES: dict[str, RuleFactory] = {}


def register_rule(rule_type: str, factory: RuleFactory) -> None:
    """Make ``rule_type`` known; ``factory(params, params_text, severity)`` returns the reason column."""
    _FACTORIES[rule_type] = factory


def known_rule_types() -> list[str]:
    return sorted(_FACTORIES)


def _number_text(params_text: str, key: str) -> str | None:
    """A number's text exactly as written in the JSON parameters."""
    parsed = json.loads(params_text, parse_int=str, parse_float=str)
    value = parsed.get(key) if isinstance(parsed, dict) else None
    return None if value is None else str(value)


def amount_threshold(params: dict, params_text: str, severity: str) -> Column:
    """Flags ``amount > threshold`` whatever the currency."""
    text = _number_text(params_text, "threshold") or DEFAULT_THRESHOLD
    try:
        limit = Decimal(text)
    except InvalidOperation:
        limit = Decimal(DEFAULT_THRESHOLD)
        text = DEFAULT_THRESHOLD
    amount = F.col("t_amount")
    return F.when(amount > F.lit(limit), F.concat(F.lit("Amount "), amount.cast("string"),
                                                  F.lit(f" exceeds threshold {text}")))


def blacklist_ids(entries) -> list[int]:
    """Listed sender ids read as integers; blanks are ignored, non-integers dropped."""
    ids = []
    for e in entries if isinstance(entries, list) else []:
        s = str(e).strip()
        if re.fullmatch(r"[+-]?[0-9]+", s):
            ids.append(int(s))
    return sorted(set(ids))


def sender_blacklist(params: dict, params_text: str, severity: str) -> Column:
    """Flags a payment whose sender is listed (long lists plan as a hash-set lookup)."""
    ids = blacklist_ids(params.get("blacklist", []))
    sender = F.col("t_sender")
    if not ids:
        return F.lit(None).cast("string")
    return F.when(sender.isin(ids), F.concat(F.lit("Sender "), sender.cast("string"), F.lit(" is blacklisted")))


register_rule("amount_threshold", amount_threshold)
register_rule("sender_blacklist", sender_blacklist)


def compile_rule(rule_type: str, params_text: str | None, severity: str) -> Rule | None:
    factory = _FACTORIES.get(rule_type)
    if factory is None:
        log.warning("rule type %s is not known; skipped", rule_type)
        return None
    try:
        params = json.loads(params_text) if params_text else {}
    except ValueError:
        params = {}
    if not isinstance(params, dict):
        params = {}
    return Rule(rule_type, severity, factory(params, params_text or "{}", severity))


def load_rules(rules: DataFrame) -> list[Rule]:
    """Compile the active rules of known type, in id order."""
    rows = rules.where(F.col("active")).select("id", "rule_type", "params", "violation_severity") \
        .orderBy("id").collect()
    compiled = [compile_rule(r["rule_type"], r["params"], r["violation_severity"]) for r in rows]
    return [r for r in compiled if r is not None]


def violations(rules: list[Rule]) -> Column:
    """The broken rules of a record as ``array<struct<violation_reason, violation_severity>>``."""
    if not rules:
        return F.array().cast(T.ArrayType(VIOLATION))
    items = [F.when(r.reason.isNotNull(), F.struct(r.reason.alias("violation_reason"),
                                                   F.lit(r.severity).alias("violation_severity")))
             for r in rules]
    return F.array_compact(F.array(*items))


def apply_rules(valid: DataFrame, rules: list[Rule], name: str = "violations") -> DataFrame:
    """Add the violation array to schema-valid records."""
    return valid.withColumn(name, violations(rules))
