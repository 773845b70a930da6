"""Load rejected records of past loads again, as one audited load.

Users may have been added since, or a record may have been rejected for a rule that
has changed.  The records are judged anew, in the order of their ids, by the rules of
file loads.  What passes joins the ledger, and a mark ties the old error row to the
load that accepted it; what fails is written as a new error.  The old rows stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.operators import classify as K
from remitlake.operators.joins import attach_scalar
from remitlake.operators.numbering import dense_ordinal
from remitlake.operators.rules import load_rules
from remitlake.plans import loads as L
from remitlake.sources import schemas as S
from remitlake.sources.tables import Store

ACCEPTED_RETRIES = "audit/accepted_retries"


def accepted_retries(store: Store) -> DataFrame:
    """Which error rows a later load accepted: ``error_id`` and that ``load_id``."""
    marks = store.read_written(ACCEPTED_RETRIES)
    if marks is None:
        return store.spark.createDataFrame([], "error_id long, load_id long")
    return marks.join(L.committed_load_ids(store), "load_id", "left_semi").select("error_id", "load_id")


def retry_rejected(store: Store, errors: DataFrame, users: DataFrame, rules: DataFrame, clock=L.utc_now) -> DataFrame:
    """Judge ``errors`` (rows of rejected records) anew and load those that pass.

    A null field counts as an empty one.  Returns one row per error row: ``id``,
    ``transaction_id``, ``outcome`` and ``violations``.
    """
    spark, start = store.spark, clock()
    writer = f"retry-{uuid.uuid4().hex[:12]}"
    run = f"{store.root}/_runs/{writer}"
    load_id = L._max_or_zero(store.read("load_audit"), "load_id") + 1
    opening = spark.range(1).select(
        F.lit(load_id).cast("bigint").alias("load_id"), F.lit(L.FILE_SOURCE).cast("bigint").alias("source_system_id"),
        F.lit(writer).alias("file_name"), F.lit(L.LOAD_VALID).alias("mode"))
    L.write_audit(store, L._audit_row(opening, start, None, F.lit(L.IN_PROGRESS)), writer)

    compiled, prior = load_rules(rules), L.high_marks(store, writer)
    raw = errors.select(F.col("id").alias("old_id"), "line_number", F.col("transaction_id").alias("stored_id"),
                        *[F.coalesce(f, F.lit("")).alias(f) for f in S.FIELDS], F.lit(None).cast("string").alias("shape_error"))
    judged = K.classify(raw, compiled, users.select("user_id"), L.ledger_lookup(store, load_id), ["old_id"], scratch=f"{run}/validated")
    rows = dense_ordinal(judged, ["old_id"], "record_seq", 0, f"{run}/judged").select(
        "*", F.lit(load_id).cast("bigint").alias("load_id"), (F.lit(prior["ledger"]) + F.col("record_seq")).alias("tx_id"),
        (F.lit(prior["load_errors"]) + F.col("record_seq")).alias("error_id"), F.col("line_number").alias("err_line"),
        F.lit(prior["flagged_payments"]).alias("flag_base"))

    created, passed = clock(), F.col("outcome") == K.ACCEPTED
    counts = rows.agg(F.count("*").alias("n"), F.count_if(passed).alias("a"), F.coalesce(F.sum(F.size("violations")), F.lit(0)).alias("v"))
    L.reserve_ids(store, writer, prior, L._max_or_zero(rows, "record_seq"), len(compiled))
    L.write_ledger(store, rows.where(passed), writer)
    L.write_output(store, L.error_rows(rows.where(~passed), created), "load_errors", writer)
    L.write_output(store, L.violation_rows(rows, len(compiled), created), "flagged_payments", writer)
    store.overwrite(rows.where(passed).select(F.col("old_id").alias("error_id"), "load_id", F.lit(writer).alias("writer")),
                    ACCEPTED_RETRIES, partition_by=["writer"], dynamic=True)
    closing = L._audit_row(attach_scalar(opening, counts), start, clock(),
                           F.when(F.col("n") == F.col("a"), F.lit(L.NO_ERRORS)).otherwise(F.lit(L.ERRORS_DETECTED)),
                           {"total_rows": F.col("n"), "approved_rows": F.col("a"), "rejected_rows": F.col("n") - F.col("a"),
                            "suspicious_cases": F.col("v")})
    L.write_audit(store, closing, f"{writer}-closed")
    return rows.select(F.col("old_id").alias("id"), F.col("stored_id").alias("transaction_id"), "outcome",
                       F.size("violations").cast("int").alias("violations"))
