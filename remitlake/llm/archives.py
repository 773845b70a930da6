"""Web archives (WARC 1.1): a distributed writer and a reader that salvages damage.

Writing uses Spark's own text sink: a record is one row, and the blank lines that
end a record are the row separator.  Tasks can be repeated or lost, since the
sink only publishes complete files.

Reading walks each archive record by record.  A record has to pass all checks: a
version line, a declared length, the closing blank lines and the payload's
digest.  After a failed check the reader searches for the next version line (or,
in a compressed archive, the next gzip member) that starts a valid record, goes
on from there and reports the bytes in between as a quarantined gap.  It holds
one record in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitlake.llm.staging import staged

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
CHUNK = 1 << 20
MAX_HEAD = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
SPARK_RECORDS = ("path string, offset bigint, length bigint, problem string, record_id string, record_type string, "
                 "target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary")


def base32_sha1(text: Column) -> Column:
    """Upper-case base32 SHA-1: every five hexadecimal digits are four base32 digits."""
    hexadecimal = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(hexadecimal, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``id`` bigint, ``url``, ``payload`` strings).

    Of the rows with equal payloads the one with the largest id is stored as a
    ``response``; the others become ``revisit`` records that refer to it and hold
    no payload.  Payloads shorter than ``min_revisit_bytes`` are always stored.
    A null payload is empty.  A null id counts as smaller than any other and is
    written empty.  Rows that repeat the largest id are all stored.  Line breaks
    in a URL become blanks.
    """
    rows = pages.select("id", "url", F.coalesce("payload", F.lit("")).alias("payload")).withColumns(
        {"digest": base32_sha1(F.col("payload")), "octets": F.octet_length("payload")})
    keep = (rows.where(F.col("octets") >= min_revisit_bytes).groupBy(F.col("digest").alias("_digest"))
            .agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1"))
    keep = staged(keep, "copies")  # its size is then known, and few copies don't make the payloads shuffle
    rows = rows.join(keep, (F.col("digest") == F.col("_digest")) & (F.col("octets") >= min_revisit_bytes), "left")
    revisit = F.coalesce(F.col("kept") > F.coalesce(F.col("id"), F.lit(-(1 << 63))), F.lit(False))

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("octets").cast("string"), F.lit("\r\n\r\n"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("octets"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")), F.lit(f"\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), name(F.col("kept")), F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), length.cast("string"), F.lit("\r\n\r\n"),
        http, F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", END.decode()).text(path)


class Damaged(ValueError):
    """The bytes at this place aren't a valid record."""


def parse_record(data: bytes) -> dict:
    """Fields of one whole record; raises Damaged where a check fails."""
    head, found, block = data.partition(END)
    if not found or not head.startswith(VERSION):
        raise Damaged("no version line")
    fields = dict((k.strip().lower(), v.strip()) for k, _, v in
                  (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]))
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no length")
    size = int(fields["content-length"])
    if len(block) != size + len(END) or not block.endswith(END):
        raise Damaged("wrong length")
    payload = block[:size]
    octets = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
        octets = len(payload)
        if fields.get("warc-type") == "revisit":
            lengths = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            octets = int(lengths[0]) if lengths else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("warc-type") != "revisit":
        actual = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, actual):
            raise Damaged("wrong digest")
        digest = actual
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload_digest": digest, "payload_bytes": octets, "payload": payload}


def record_at(file: pa.NativeFile, offset: int, compressed: bool) -> tuple[dict, int]:
    """The record that starts at ``offset`` and the offset behind it."""
    file.seek(offset)
    if compressed:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            chunk = file.read(CHUNK)
            if not chunk:
                raise Damaged("member is cut off")
            try:
                parts.append(inflate.decompress(chunk))
            except zlib.error as error:
                raise Damaged("member is damaged") from error
        return parse_record(b"".join(parts)), file.tell() - len(inflate.unused_data)
    head = b""
    while END not in head:
        chunk = file.read(4096)
        if not chunk or len(head) > MAX_HEAD or not (head + chunk).startswith(VERSION):
            raise Damaged("no version line")
        head += chunk
    at = head.index(END)
    lengths = [line.split(b":")[1].strip() for line in head[:at].split(b"\r\n") if line.lower().startswith(b"content-length:")]
    if len(lengths) != 1 or not lengths[0].isdigit():
        raise Damaged("no length")
    size = at + len(END) + int(lengths[0]) + len(END)
    if offset + size > file.size():
        raise Damaged("record is cut off")
    return parse_record(head[:size] + file.read(max(0, size - len(head)))), offset + size


def next_mark(file: pa.NativeFile, offset: int, mark: bytes) -> int:
    """Where the next version line or member begins, at or after ``offset``; else the end."""
    kept, size = b"", file.size()
    while offset < size:
        file.seek(offset)
        data = kept + file.read(CHUNK)
        if (at := data.find(mark)) >= 0:
            return offset - len(kept) + at
        offset = file.tell()
        kept = data[-len(mark) + 1:]
    return size


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """Every valid record of an archive, and a row with a ``problem`` for each gap between them."""
    file.seek(0)
    compressed = file.read(2) == MEMBER[:2]
    mark, size, offset, gap, problem = MEMBER if compressed else VERSION, file.size(), 0, None, None
    while offset < size:
        try:
            record, after = record_at(file, offset, compressed)
        except Damaged as error:
            if gap is None:
                gap, problem = offset, str(error)
            offset = next_mark(file, offset + 1, mark)
            continue
        if gap is not None:
            yield {"offset": gap, "length": offset - gap, "problem": problem}
            gap = None
        yield record | {"offset": offset, "length": after - offset}
        offset = after
    if gap is not None:
        yield {"offset": gap, "length": size - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and quarantined gaps of all archives below ``path``, plain or gzip by member.

    A gap has ``problem`` set, with its offset and length; a record has it null.
    Without ``payloads`` the payloads are checked but not returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                system, inner = pyarrow.fs.FileSystem.from_uri(uri)
                with system.open_input_file(inner) as file:
                    rows, held = [], 0
                    for row in salvage(file):
                        held += len(row.get("payload") or b"") + 500
                        if not payloads:
                            row["payload"] = None
                        rows.append(row | {"path": uri})
                        if held > 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.where("length > 0").select("path").mapInArrow(read, SPARK_RECORDS)
