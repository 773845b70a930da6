"""Splitting of record lines and decoding of messages.  All lines and messages are made up."""

from __future__ import annotations

import csv
import re

from pyspark.sql import functions as F
from remitlake.sources.records import bind_records, split_fields
from remitlake.sources.schemas import FIELDS

HEADER = "currency,transaction_id,sender_id,receiver_id,amount,timestamp,status"


def test_fields_split_like_the_csv_module(spark):
    lines = ["a,b,c", ",b,c", '"",b', 'a,"x, ""y""" ,c', '"completed"   ', '"a"b"c,d', '"open, never', "a,", ",", '"x\ny",z', 'a"b,c"d',
             '"' + "a" * 1_000_000 + '",b', '"' + '""' * 100_000 + '",b']
    frame = spark.createDataFrame(enumerate(lines), "i int, line string")
    found = [r[0] for r in frame.orderBy("i").select(split_fields(F.col("line"))).collect()]
    limit = csv.field_size_limit(1 << 30)
    try:
        assert found == [next(csv.reader(line.splitlines(True))) for line in lines]
    finally:
        csv.field_size_limit(limit)


def test_empty_first_field_keeps_its_place_under_another_header(spark):
    lines = spark.createDataFrame([("f", 1, HEADER), ("f", 2, ",tx1,1,2,5.00,2025-01-01T00:00:00,completed")],
                                  "file_name string, line_number long, line string")
    row = bind_records(lines).first()
    assert (row["currency"], row["transaction_id"], row["status"], row["shape_error"]) == ("", "tx1", "completed", None)
