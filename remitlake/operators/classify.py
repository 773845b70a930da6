"""Classify raw payment records: schema errors, rule violations, key checks.

One classifier serves file loads and stream flushes:

1. ``validate`` checks the seven fields of every record (plus its shape) and
   types the valid ones.
2. Rules run on every schema-valid record (violations never block a record).
3. ``check_integrity`` applies the ledger's constraints in order: both
   parties must be users, the id must fit 50 characters, the id must not be
   taken already, and within the input the first eligible record of an id
   (in input order) claims it.  Rejected records claim no id.

Outcome per record: ``schema_error``, ``integrity_error`` or ``accepted``.

The duplicate check takes either the ledger's ids or a function that looks
candidate ids up, such as ``remitlake.plans.known_ids.taken``.  First-claim ranking
aggregates the minimum input position of every id that several records claim (a
partial aggregate, safe for a hot id) and joins it back, instead of a window
that would put all records of one id in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.functions import checks as C
from remitlake.operators.rules import Rule, violations
from remitlake.session import at_once

SCHEMA_ERROR = "schema_error"
INTEGRITY_ERROR = "integrity_error"
ACCEPTED = "accepted"


def validate(raw: DataFrame) -> DataFrame:
    """Add ``schema_errors`` (array of messages, empty when valid) and the typed
    fields ``t_sender``, ``t_receiver``, ``t_amount``, ``t_timestamp``.

    ``raw`` holds the seven raw fields and ``shape_error`` (a record whose
    shape is wrong gets only that error).  Parsing runs in its own projection
    and the checks read its results, so each regular expression runs once.
    """
    parsed = raw.select(
        "*",
        C.parse_party(F.col("sender_id")).alias("_p_sender"),
        C.parse_party(F.col("receiver_id")).alias("_p_receiver"),
        C.amount_whole_digits(F.col("amount")).alias("_amt_whole"),
        C.amount_decimals(F.col("amount")).alias("_amt_dec"),
        C.parse_timestamp(F.col("timestamp")).alias("_p_timestamp"),
    ).withColumn("_p_amount", C.parse_amount(F.col("amount"), F.col("_amt_whole"), F.col("_amt_dec")))
    msgs = {
        "transaction_id": C.check_id(F.col("transaction_id")),
        "sender_id": C.check_party(F.col("sender_id"), F.col("_p_sender")),
        "receiver_id": C.check_party(F.col("receiver_id"), F.col("_p_receiver")),
        "amount": C.check_amount(F.col("amount"), F.col("_p_amount"), F.col("_amt_whole"), F.col("_amt_dec")),
        "currency": C.check_currency(F.col("currency")),
        "timestamp": C.check_timestamp(F.col("timestamp"), F.col("_p_timestamp")),
        "status": C.check_status(F.col("status")),
    }
    checked = parsed.select("*", *[m.alias(f"_e_{k}") for k, m in msgs.items()])
    errors = F.array_compact(F.array(*[
        F.when(F.col(f"_e_{k}").isNotNull(), F.concat(F.lit(f"{k}: "), F.col(f"_e_{k}"))) for k in msgs]))
    same = C.check_distinct_parties(F.col("_p_sender"), F.col("_p_receiver"))
    ok = F.col("shape_error").isNull()
    with_errors = checked.select("*", errors.alias("_errors"))
    all_errors = (F.when(~ok, F.array(F.col("shape_error")))
                  .when((F.size("_errors") == 0) & same.isNotNull(), F.array(same))
                  .otherwise(F.col("_errors")))
    out = with_errors.select(
        "*",
        all_errors.alias("schema_errors"),
        F.when(ok, F.col("_p_sender")).alias("t_sender"),
        F.when(ok, F.col("_p_receiver")).alias("t_receiver"),
        F.when(ok, F.col("_p_amount")).alias("t_amount"),
        F.when(ok, F.col("_p_timestamp")).alias("t_timestamp"),
    )
    helpers = [c for c in out.columns if c.startswith("_p_") or c.startswith("_e_") or c.startswith("_amt")
               or c == "_errors"]
    return out.drop(*helpers)


LedgerIds = DataFrame | Callable[[DataFrame], DataFrame]


def taken_ids(ledger_ids: LedgerIds, candidates: DataFrame) -> DataFrame:
    """The ``candidates`` (distinct ``transaction_id``) already present in the ledger (distinct)."""
    if callable(ledger_ids):
        return ledger_ids(candidates)
    return ledger_ids.select("transaction_id").join(candidates, "transaction_id", "left_semi").distinct()


def check_integrity(valid: DataFrame, user_ids: DataFrame, ledger_ids: LedgerIds,
                    order: Sequence[str], claim_scope: Sequence[str] = (), scratch: str | None = None) -> DataFrame:
    """Add ``integrity_error`` (null when the record may be inserted) to
    schema-valid records.  ``order`` names the input-order columns;
    ``claim_scope`` limits first-claim ranking to groups (e.g. per file).

    Only ids are compared and moved between tasks, never whole records: the checks
    first list the unknown parties, the ids that are taken and those that several
    records claim, then look each record up in these lists.  With ``scratch`` the lists
    are written there, so the result doesn't change when the ledger grows."""
    def kept(rows: DataFrame, name: str) -> DataFrame:
        if scratch is None:
            return rows
        rows.write.mode("overwrite").parquet(f"{scratch}_{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch}_{name}")

    tid, keys = F.col("transaction_id"), ["transaction_id", *claim_scope]
    parties = valid.select(F.explode(F.array("t_sender", "t_receiver")).alias("user_id")).distinct()
    unknown = kept(parties.join(user_ids.select("user_id"), "user_id", "left_anti"), "unknown")
    party_error = (F.when(F.col("_no_sender").isNotNull(), F.format_string(
        'Key (sender_id)=(%s) is not present in table "users".', F.col("t_sender").cast("string")))
        .when(F.col("_no_receiver").isNotNull(), F.format_string(
            'Key (receiver_id)=(%s) is not present in table "users".', F.col("t_receiver").cast("string"))))
    length_error = F.when(F.length(tid) > C.MAX_ID_LENGTH,
                          F.lit("value too long for type character varying(50)"))
    v = (valid.join(unknown.select(F.col("user_id").alias("_no_sender")), F.col("t_sender") == F.col("_no_sender"), "left")
         .join(unknown.select(F.col("user_id").alias("_no_receiver")), F.col("t_receiver") == F.col("_no_receiver"), "left")
         .withColumn("_pre_error", F.coalesce(party_error, length_error)).drop("_no_sender", "_no_receiver"))

    eligible = v.where(F.col("_pre_error").isNull())
    claims = kept(eligible.groupBy(*keys).agg(F.count("*").alias("_claims")), "claims")
    candidates = claims.select("transaction_id")
    several = claims.where(F.col("_claims") > 1).select(*keys)
    pos = F.struct(*[F.col(c) for c in order])
    taken, firsts = at_once(
        valid.sparkSession,
        lambda: kept(taken_ids(ledger_ids, candidates.distinct() if claim_scope else candidates).withColumn("_taken", F.lit(True)), "taken"),
        lambda: kept(eligible.join(several, keys, "left_semi").groupBy(*keys).agg(F.min(pos).alias("_first")), "firsts"))
    dup_error = F.format_string("Key (transaction_id)=(%s) already exists.", tid)
    integrity = (F.when(F.col("_pre_error").isNotNull(), F.col("_pre_error"))
                 .when(F.col("_taken").isNotNull(), dup_error)
                 .when(pos != F.col("_first"), dup_error))
    return (v.join(taken, "transaction_id", "left").join(firsts, keys, "left")
            .withColumn("integrity_error", integrity).drop("_pre_error", "_taken", "_first"))


def classify(raw: DataFrame, rules: list[Rule], user_ids: DataFrame, ledger_ids: LedgerIds,
             order: Sequence[str], claim_scope: Sequence[str] = (), scratch: str | None = None) -> DataFrame:
    """Every input record with ``schema_errors``, ``violations``,
    ``integrity_error``, ``outcome`` and the typed fields.

    With ``scratch`` (a folder in shared storage) the validated records and the
    findings of the key checks are written once and read back.  The result can then be
    read repeatedly: nothing is validated or checked again."""
    checked = validate(raw)
    schema_ok = F.size("schema_errors") == 0
    checked = checked.withColumn("violations", F.when(schema_ok, violations(rules))
                                 .otherwise(F.array().cast("array<struct<violation_reason:string,"
                                                           "violation_severity:string>>")))
    if scratch is not None:
        checked.write.mode("overwrite").option("compression", "zstd").parquet(scratch)
        checked = checked.sparkSession.read.schema(checked.schema).parquet(scratch)
    good = check_integrity(checked.where(schema_ok), user_ids, ledger_ids, order, claim_scope,
                           scratch)
    bad = checked.where(~schema_ok).withColumn("integrity_error", F.lit(None).cast("string"))
    both = good.unionByName(bad)
    outcome = (F.when(F.size("schema_errors") > 0, F.lit(SCHEMA_ERROR))
               .when(F.col("integrity_error").isNotNull(), F.lit(INTEGRITY_ERROR))
               .otherwise(F.lit(ACCEPTED)))
    return both.withColumn("outcome", outcome)


def error_text(schema_errors: Column, integrity_error: Column) -> Column:
    """One message for a rejected record."""
    return F.when(F.size(schema_errors) > 0, F.concat_ws("\n", schema_errors)).otherwise(integrity_error)


def error_type(outcome: Column) -> Column:
    return F.when(outcome == SCHEMA_ERROR, F.lit(SCHEMA_ERROR)).when(outcome == INTEGRITY_ERROR,
                                                                     F.lit(INTEGRITY_ERROR))

