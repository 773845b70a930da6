"""Batch loads of payment files, with an audit trail.

Every file is one load.  All pending files are classified in one
distributed job -- input order is ``(file_name, line_number)``, so "files run
by ascending name" is a sort key, not a loop -- and the outputs of all files are
written together, each row with its file's ``load_id``.

Commit protocol (one writer assumed): a load first gets an ``in_progress``
audit row; its ledger, error and violation rows are then written; its
closing audit row is written last.  Readers
(``read_closed``) see a load's rows only once the closing row exists, so a crash leaves
nothing visible, and a rerun skips the files whose load closed and loads the
interrupted one afresh under a new id.

Classification is written to the run's folder before any output is
written, so no output is ever recomputed against a ledger that has already
grown.  New ``tx_id`` values are the prior maximum plus the record's
position in the run (file offset + line number), like a database sequence
that leaves gaps where records were rejected.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitlake.operators import classify as K
from remitlake.operators.components import connected_groups
from remitlake.operators.rules import load_rules
from remitlake.plans import daily_totals, known_ids
from remitlake.plans.views import latest_audit
from remitlake.session import at_once
from remitlake.sources import schemas as S
from remitlake.sources.records import bind_records
from remitlake.sources.tables import Store, conform

LOAD_VALID = "load_valid_report_invalid"
ALL_OR_NOTHING = "all_or_nothing"
STREAM_LOADING = "stream_loading"
FILE_SOURCE = 1
STREAM_SOURCE = 2

IN_PROGRESS = "in_progress"
NO_ERRORS = "completed_no_errors"
ERRORS_DETECTED = "completed_errors_detected"
REJECTED = "rejected_errors_detected"


# ------------------------------------------------------------------ store views

WITHDRAWN = "audit/withdrawn_loads"


def not_withdrawn(store: Store, rows: DataFrame) -> DataFrame:
    """``rows`` (with ``load_id``) without those of withdrawn loads; rows without a load stay."""
    if not store.written(WITHDRAWN):
        return rows
    withdrawn = store.spark.read.schema("load_id bigint").parquet(store.path(WITHDRAWN))
    return rows.join(withdrawn, "load_id", "left_anti")


def committed_load_ids(store: Store) -> DataFrame:
    """Loads whose closing audit row exists and that were not withdrawn."""
    audit = store.read("load_audit")
    return not_withdrawn(store, audit.where(F.col("end_time").isNotNull()).select("load_id").distinct())


def read_closed(store: Store, table: str) -> DataFrame:
    """What readers may see of an output table: base rows and rows of loads that closed."""
    schema = store.schema(table)
    parts = []
    if table in store.base:
        parts.append(conform(not_withdrawn(store, store.spark.read.parquet(store.base[table])), schema))
    own = store.read_written(table)
    if own is not None:
        parts.append(conform(own.join(committed_load_ids(store), "load_id", "left_semi"), schema))
    return reduce(DataFrame.unionByName, parts) if parts else store.spark.createDataFrame([], schema)


def read_ledger(store: Store) -> DataFrame:
    """The visible ledger."""
    return read_closed(store, "ledger")


def utc_now() -> dt.datetime:
    """The current instant; it carries its zone, so Spark stores it alike on any machine."""
    return dt.datetime.now(dt.timezone.utc)


def _max_or_zero(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


HIGH_MARKS = "audit/high_marks"


def high_marks(store: Store, writer: str) -> dict[str, int]:
    """The highest ids in use, per output table, apart from those of ``writer`` itself.

    They are kept in a small table, so a load never scans the ledger for them; only
    a store's first load looks into the tables that it starts from.
    """
    keys = {"ledger": "tx_id", "load_errors": "id", "flagged_payments": "id"}
    if not store.written(HIGH_MARKS):
        _write_marks(store, "start", {table: _max_or_zero(store.read(table), key) for table, key in keys.items()})
    stored = store.spark.read.schema(", ".join(f"{t} bigint" for t in keys) + ", writer string").parquet(store.path(HIGH_MARKS))
    marks = stored.where(F.col("writer") != writer).agg(*[F.max(t).alias(t) for t in keys]).first()
    return {table: int(marks[table]) for table in keys}


def reserve_ids(store: Store, writer: str, prior: dict[str, int], records: int, n_rules: int) -> None:
    """Record the ids that ``writer`` may use for this many records, before it writes any output."""
    _write_marks(store, writer, {"ledger": prior["ledger"] + records, "load_errors": prior["load_errors"] + records,
                                 "flagged_payments": prior["flagged_payments"] + (records + 1) * max(n_rules, 1)})


def _write_marks(store: Store, writer: str, marks: dict[str, int]) -> None:
    row = store.spark.range(1).select(*[F.lit(n).cast("bigint").alias(t) for t, n in marks.items()], F.lit(writer).alias("writer"))
    store.overwrite(row, HIGH_MARKS, partition_by=["writer"], dynamic=True)


def write_output(store: Store, rows: DataFrame, table: str, writer: str) -> None:
    """Write a load's rows under its writer key; a repeated write replaces them.

    One key covers all loads of a run, so files follow the data, not the loads.
    """
    store.overwrite(rows.withColumn("writer", F.lit(writer)), table, partition_by=["writer"], dynamic=True)


def write_ledger(store: Store, accepted: DataFrame, writer: str) -> None:
    """Write a load's accepted records to the ledger, the table of known ids and the daily totals."""
    at_once(store.spark,
            lambda: write_output(store, ledger_rows(accepted), "ledger", writer),
            lambda: known_ids.remember(store, accepted, writer),
            lambda: daily_totals.add(store, ledger_rows(accepted), writer))


def ledger_lookup(store: Store, own_load: int | None = None) -> Callable[[DataFrame], DataFrame]:
    """The duplicate check of a load: which candidate ids the visible ledger holds."""
    return lambda candidates: known_ids.taken(store, candidates, committed_load_ids(store), own_load,
                                              lambda known: not_withdrawn(store, known))


def write_audit(store: Store, rows: DataFrame, writer: str) -> None:
    """Write audit rows under their writer key; rewriting a key replaces its rows."""
    store.overwrite(conform(rows, S.LOAD_AUDIT).withColumn("writer", F.lit(writer)), "load_audit",
                    partition_by=["writer"], dynamic=True)


def _audit_row(df: DataFrame, start: dt.datetime, end: dt.datetime | None, status: F.Column,
               counters: dict | None = None) -> DataFrame:
    dur = None if end is None else round((end - start).total_seconds(), 2)
    counters = counters or {}
    cols = {
        "load_id": F.col("load_id"), "source_system_id": F.col("source_system_id"),
        "file_name": F.col("file_name"), "mode": F.col("mode"),
        "start_time": F.lit(start), "end_time": F.lit(end).cast("timestamp"), "process_status": status,
        "total_rows": counters.get("total_rows", F.lit(None)),
        "approved_rows": counters.get("approved_rows", F.lit(None)),
        "rejected_rows": counters.get("rejected_rows", F.lit(None)),
        "suspicious_cases": counters.get("suspicious_cases", F.lit(None)),
        "duration_seconds": F.lit(dur).cast("decimal(10,2)"),
    }
    return df.select([c.cast(f.dataType).alias(f.name) for f, c in
                      ((f, cols[f.name]) for f in S.LOAD_AUDIT.fields)])


# ------------------------------------------------------------------ outputs

def ledger_rows(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        F.col("tx_id"), F.col("transaction_id"), F.col("t_sender").alias("sender_id"),
        F.col("t_receiver").alias("receiver_id"), F.col("t_amount").alias("amount"), F.col("currency"),
        F.col("t_timestamp").alias("timestamp"), F.col("status"), F.col("load_id"))


def error_rows(rejected: DataFrame, created_at: dt.datetime) -> DataFrame:
    return rejected.select(
        F.col("error_id").alias("id"), F.col("load_id"), F.col("err_line").alias("line_number"),
        *[F.col(f) for f in S.FIELDS],
        K.error_text(F.col("schema_errors"), F.col("integrity_error")).alias("error"),
        K.error_type(F.col("outcome")).alias("error_type"),
        F.lit(created_at).alias("created_at"))


def violation_rows(classified: DataFrame, n_rules: int, created_at: dt.datetime) -> DataFrame:
    """One row per broken rule of a schema-valid record."""
    v = classified.select("load_id", "transaction_id", "record_seq", "flag_base",
                          F.posexplode("violations").alias("rule_pos", "v"))
    return v.select(
        (F.col("flag_base") + F.col("record_seq") * max(n_rules, 1) + F.col("rule_pos")).alias("id"),
        "load_id", "transaction_id", F.col("v.violation_reason").alias("violation_reason"),
        F.col("v.violation_severity").alias("violation_severity"), F.lit(created_at).alias("created_at"))


# ------------------------------------------------------------------ file loads

@dataclass
class FileLoadResult:
    records: DataFrame     # file_name, line_number, transaction_id, outcome, violations (count)
    audit: DataFrame       # closing audit rows of this run
    violations: DataFrame  # violation rows written, with file_name and line_number
    run_folder: str


def closed_files(store: Store) -> DataFrame:
    """Files whose file load has a closing audit row."""
    latest = not_withdrawn(store, latest_audit(store.read("load_audit")))
    return latest.where((F.col("source_system_id") == FILE_SOURCE) & F.col("end_time").isNotNull()) \
        .select("file_name").distinct()


def _pending_files(store: Store, lines: DataFrame, mode: str, max_files: int | None) -> DataFrame:
    files = lines.groupBy("file_name").agg(F.max("line_number").alias("last_line"))
    files = files.join(closed_files(store), "file_name", "left_anti")
    if max_files is not None:
        files = files.orderBy("file_name").limit(max_files)
    prior_load = _max_or_zero(store.read("load_audit"), "load_id")
    w = Window.orderBy("file_name")  # one row per file: a small, bounded window
    return files.select(
        "file_name",
        (F.lit(prior_load) + F.row_number().over(w)).cast("bigint").alias("load_id"),
        F.coalesce(F.sum("last_line").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .cast("bigint").alias("line_offset"),
        F.lit(FILE_SOURCE).cast("bigint").alias("source_system_id"),
        F.lit(mode).alias("mode"),
    )


def load_files(store: Store, lines: DataFrame, users: DataFrame, rules: DataFrame,
               mode: str = LOAD_VALID, max_files: int | None = None,
               clock=utc_now,
               after_outputs=None) -> FileLoadResult:
    """Load every pending file of ``lines`` (``file_name, line_number, line``) into ``store``.

    ``mode`` is ``load_valid_report_invalid`` (keep good records, report bad
    ones) or ``all_or_nothing`` (any error rejects the whole file).  Files
    whose load already closed are skipped; ``max_files`` loads only the
    first pending files by name.  ``after_outputs`` (for crash drills) is
    called after the outputs are written and before the loads close.
    """
    if mode not in (LOAD_VALID, ALL_OR_NOTHING):
        raise ValueError(f"unknown load mode {mode!r}")
    spark = store.spark
    run = f"{store.root}/_runs/files-{uuid.uuid4().hex[:12]}"
    start = clock()

    files = _pending_files(store, lines, mode, max_files)
    files.write.parquet(f"{run}/files")
    files = spark.read.parquet(f"{run}/files")
    write_audit(store, _audit_row(files, start, None, F.lit(IN_PROGRESS)), f"files-open-{run[-12:]}")

    compiled = load_rules(rules)
    writer = f"files-{run[-12:]}"
    prior = high_marks(store, writer)

    pending_lines = lines.join(files.select("file_name"), "file_name", "left_semi")
    bind_records(pending_lines).drop("line").write.option("compression", "zstd").parquet(f"{run}/raw")
    raw = spark.read.parquet(f"{run}/raw")
    scope = ["file_name"] if mode == ALL_OR_NOTHING else []
    classified = K.classify(raw, compiled, users.select("user_id"), ledger_lookup(store),
                            ["file_name", "line_number"], claim_scope=scope, scratch=f"{run}/validated")
    info = files.select("file_name", "load_id", "line_offset")
    seq = F.col("line_offset") + F.col("line_number")
    classified = classified.join(info, "file_name").select(
        "*", seq.alias("record_seq"),
        (F.lit(prior["ledger"]) + seq).alias("tx_id"),
        (F.lit(prior["load_errors"]) + seq).alias("error_id"),
        F.col("line_number").alias("err_line"),
        F.lit(prior["flagged_payments"]).alias("flag_base"),
    )
    classified.write.option("compression", "zstd").parquet(f"{run}/classified")
    classified = spark.read.parquet(f"{run}/classified")

    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("outcome") == K.SCHEMA_ERROR, 1)).alias("s"),
        F.count(F.when(F.col("outcome") == K.INTEGRITY_ERROR, 1)).alias("i"),
        F.sum(F.size("violations")).alias("v"),
    )
    files_all = files.join(per_file, "file_name", "left").fillna(0, ["n", "s", "i", "v"])

    if mode == ALL_OR_NOTHING:
        files_all = _resolve_all_or_nothing(spark, classified, files_all, run)
        keep = files_all.where(F.col("accepted")).select("file_name")
        schema_files = files_all.where(F.col("s") > 0).select("file_name")
        accepted = classified.join(keep, "file_name", "left_semi")
        to_ledger = accepted
        errors = classified.where(F.col("outcome") == K.SCHEMA_ERROR) \
            .join(schema_files, "file_name", "left_semi")
        flagged = accepted
        status = F.when(F.col("accepted"), F.lit(NO_ERRORS)).otherwise(F.lit(REJECTED))
        counters = {
            "total_rows": F.col("n"),
            "approved_rows": F.when(F.col("accepted"), F.col("n")).otherwise(F.lit(0)),
            "rejected_rows": F.when(F.col("accepted"), F.lit(0))
            .when(F.col("s") > 0, F.col("s")).otherwise(F.col("n")),
            "suspicious_cases": F.when(F.col("accepted"), F.col("v")).otherwise(F.lit(-1)),
        }
    else:
        to_ledger = classified.where(F.col("outcome") == K.ACCEPTED)
        errors = classified.where(F.col("outcome") != K.ACCEPTED)
        flagged = classified
        status = F.when(F.col("s") + F.col("i") == 0, F.lit(NO_ERRORS)).otherwise(F.lit(ERRORS_DETECTED))
        counters = {
            "total_rows": F.col("n"),
            "approved_rows": F.col("n") - F.col("s") - F.col("i"),
            "rejected_rows": F.col("s") + F.col("i"),
            "suspicious_cases": F.col("v"),
        }

    created = clock()
    reserve_ids(store, writer, prior, _max_or_zero(classified, "record_seq"), len(compiled))
    at_once(store.spark,
            lambda: write_ledger(store, to_ledger.where(F.col("outcome") == K.ACCEPTED), writer),
            lambda: write_output(store, error_rows(errors, created), "load_errors", writer),
            lambda: write_output(store, violation_rows(flagged, len(compiled), created), "flagged_payments", writer))

    if after_outputs is not None:
        after_outputs()
    end = clock()
    closing = _audit_row(files_all, start, end, status, counters)
    closing.write.parquet(f"{run}/closing")
    closing = spark.read.parquet(f"{run}/closing")
    write_audit(store, closing, f"files-closed-{run[-12:]}")

    records = classified.select("file_name", "line_number", "transaction_id", "outcome",
                                F.size("violations").cast("int").alias("violations"))
    vio = classified.select("file_name", "line_number", "transaction_id",
                            F.explode("violations").alias("v")).select(
        "file_name", "line_number", "transaction_id", "v.violation_reason", "v.violation_severity")
    return FileLoadResult(records, closing.join(files.select("file_name"), "file_name"), vio, run)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accept files of a group in name order, unless an accepted one holds one of their ids.

    Rows (``group_id``, ``file_name``, ``transaction_id``) arrive sorted, and are
    judged as they stream by; only the ids that accepted files took are kept.
    """
    group, name, ids, taken = None, None, set(), set()

    def accepted() -> list[str]:
        if name is None or not taken.isdisjoint(ids):
            return []
        taken.update(ids)
        return [name]

    for batch in batches:
        names = []
        for row_group, row_name, row_id in zip(*(batch.column(c).to_pylist() for c in ("group_id", "file_name", "transaction_id"))):
            if (row_group, row_name) != (group, name):
                names += accepted()
                if row_group != group:
                    taken = set()
                group, name, ids = row_group, row_name, set()
            ids.add(row_id)
        yield pa.RecordBatch.from_pydict({"file_name": pa.array(names, pa.string())})
    yield pa.RecordBatch.from_pydict({"file_name": pa.array(accepted(), pa.string())})


def _resolve_all_or_nothing(spark, classified: DataFrame, files_all: DataFrame, run: str) -> DataFrame:
    """Decide which files an all-or-nothing run accepts.

    A file is a candidate when it has no schema error and no integrity error
    of its own (ids are checked within the file and against the ledger).  In
    name order, a candidate is accepted unless it shares an id with an
    earlier accepted file.  Only ids held by two or more candidates matter.
    Candidates connected over such ids form a group; every group is settled in
    one pass, apart from the others.
    """
    cand = files_all.where((F.col("s") == 0) & (F.col("i") == 0)).select("file_name", "load_id")
    held = classified.select("transaction_id", "file_name").join(cand, "file_name").distinct()
    shared_ids = held.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("holders"), F.min("load_id").alias("first")) \
        .where(F.col("holders") > 1).select("transaction_id", "first")
    held.join(shared_ids, "transaction_id").write.parquet(f"{run}/shared_ids")
    shared = spark.read.parquet(f"{run}/shared_ids")
    groups = connected_groups(shared.select(F.col("first").alias("a"), F.col("load_id").alias("b")))
    rows = shared.join(groups, F.col("load_id") == F.col("node")).select("group_id", "file_name", "transaction_id")
    settled = rows.repartition("group_id").sortWithinPartitions("group_id", "file_name").mapInArrow(_settle, "file_name string")
    settled.write.parquet(f"{run}/settled")
    free = cand.select("file_name").join(shared.select("file_name").distinct(), "file_name", "left_anti")
    accepted = free.unionByName(spark.read.schema("file_name string").parquet(f"{run}/settled")).withColumn("accepted", F.lit(True))
    return files_all.join(accepted, "file_name", "left").withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))
