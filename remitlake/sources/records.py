"""Payment files as raw records.

A delivered file is a set of record lines ``(file_name, line_number, line)``:
line 1 is the header, later lines are data records in RFC 4180 form (fields
separated by commas, optionally double-quoted; a quoted field may hold
commas, doubled quotes and line breaks).  Fields bind to the seven record
fields by the header's names, so files with a reordered header load alike.

Splitting is a JVM-side regular expression, not a Python UDF.
``read_csv_files`` makes such lines from a folder of CSV files.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.sources.schemas import FIELDS

# One CSV field behind a comma: a quoted run (with doubled quotes) and whatever
# follows it, or an unquoted run.  A quote that never closes takes the whole rest.
# The possessive quantifiers keep the match in constant stack, however long a field is.
FIELD_RE = r'(?s),("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^,]*+)'
QUOTED_RE = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)\z'


def split_fields(line: Column) -> Column:
    """The record's fields as ``array<string>``: quotes removed, text behind a closing quote kept."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_RE), 1)
    return F.transform(raw, lambda x: F.when(x.startswith('"'), F.concat(
        F.replace(F.regexp_extract(x, QUOTED_RE, 1), F.lit('""'), F.lit('"')), F.regexp_extract(x, QUOTED_RE, 2))).otherwise(x))


def bind_records(lines: DataFrame) -> DataFrame:
    """Data records of every file with the seven raw fields bound by header name.

    Output: ``file_name, line_number, line, n_fields, n_header``, the seven
    fields (null when the header lacks the name or the record is short) and
    ``shape_error`` (non-null when the field count differs from the header's).
    """
    split = lines.select("file_name", "line_number", "line", split_fields(F.col("line")).alias("fields"))
    headers = split.where(F.col("line_number") == 1).select(
        "file_name", F.transform("fields", lambda x: F.trim(x)).alias("header"))
    data = split.where(F.col("line_number") > 1)
    bound = data.join(F.broadcast(headers), "file_name", "left")  # one row per file; the records stay where they are
    fields = [F.get(F.col("fields"), F.array_position(F.col("header"), name).cast("int") - 1).alias(name)
              for name in FIELDS]
    n_fields, n_header = F.size("fields"), F.size("header")
    shape = (F.when(F.col("header").isNull(), F.lit("File has no header line"))
             .when(n_fields != n_header,
                   F.format_string("Record has %d fields, the header has %d", n_fields, n_header)))
    return bound.select("file_name", "line_number", "line", *fields, shape.alias("shape_error"))



def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ``*.csv`` files in a folder as ``file_name, line_number, line``.

    Records are numbered, not physical lines, since a quoted field may hold line
    breaks; blank lines are no records.  A file is read as a stream by one task,
    files spread over tasks.  Lines come out with every field quoted.
    """
    def numbered(path: str, first: int, lines: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([path] * len(lines), pa.string()), pa.array(range(first, first + len(lines)), pa.int64()),
             pa.array(lines, pa.string())], ["file_name", "line_number", "line"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, inner = pyarrow.fs.FileSystem.from_uri(path)
                with system.open_input_stream(inner) as stream:
                    lines: list[str] = []
                    number = 1
                    for fields in filter(None, csv.reader(io.TextIOWrapper(stream, "utf-8", newline=""))):
                        lines.append(",".join('"' + field.replace('"', '""') + '"' for field in fields))
                        if len(lines) == 10_000:
                            yield numbered(path, number, lines)
                            number, lines = number + len(lines), []
                    yield numbered(path, number, lines)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder).select("path")
    return files.mapInArrow(records, "file_name string, line_number bigint, line string")
