"""Declared schemas of every stored table.

Money is ``decimal(18,2)``; ids are 64-bit; times are UTC instants.
Rejected records keep their seven fields as raw text, so any input can be
stored whatever its shape.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The seven fields of a payment record, in the order files are written.
FIELDS = ("transaction_id", "sender_id", "receiver_id", "amount", "currency", "timestamp", "status")

RAW_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in FIELDS])

LEDGER = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("sender_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("load_id", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("sex", T.StringType()),
])

CURRENCIES = T.StructType([
    T.StructField("currency_id", T.LongType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("currency_name", T.StringType()),
])

STATUSES = T.StructType([
    T.StructField("transaction_status_id", T.LongType()),
    T.StructField("transaction_status", T.StringType()),
])

RULES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("rule_type", T.StringType()),
    T.StructField("rule_description", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("violation_severity", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

SOURCE_SYSTEMS = T.StructType([
    T.StructField("source_system_id", T.LongType()),
    T.StructField("source_system_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

LOAD_AUDIT = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("source_system_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("process_status", T.StringType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("approved_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("suspicious_cases", T.LongType()),
    T.StructField("duration_seconds", T.DecimalType(10, 2)),
])

LOAD_ERRORS = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("load_id", T.LongType()),
     T.StructField("line_number", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in FIELDS]
    + [T.StructField("error", T.StringType()), T.StructField("error_type", T.StringType()),
       T.StructField("created_at", T.TimestampType())]
)

FLAGGED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("violation_reason", T.StringType()),
    T.StructField("violation_severity", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

FILE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

DEAD_LETTER = T.StructType([
    T.StructField("original_topic", T.StringType()),
    T.StructField("original_partition", T.IntegerType()),
    T.StructField("original_offset", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

METRIC_SAMPLES = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("instance", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("gc", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

APP_LOGS = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("logger", T.StringType()),
    T.StructField("module", T.StringType()),
    T.StructField("func_name", T.StringType()),
    T.StructField("lineno", T.IntegerType()),
])

# Input tables by name, as delivered in a data folder.
INPUTS = {
    "ledger": LEDGER,
    "app_users": USERS,
    "currencies": CURRENCIES,
    "tx_statuses": STATUSES,
    "validation_rules": RULES,
    "load_audit": LOAD_AUDIT,
    "load_errors": LOAD_ERRORS,
    "flagged_payments": FLAGGED,
    "file_lines": FILE_LINES,
    "source_systems": SOURCE_SYSTEMS,
    "topic_messages": MESSAGES,
    "metric_samples": METRIC_SAMPLES,
    "app_logs": APP_LOGS,
}
