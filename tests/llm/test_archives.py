"""Round trips through web archives, and recovery from damage made for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow as pa

from remitlake.llm import archives

PAGES = [(1, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (3, None, ""), (4, "http://c/\r\nX: y", None),
         (5, "http://d/", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"), (6, "u", "é\U0001F600\r\n\r\n" * 3000),
         (6, "u", "another"), (None, "n", "no id")]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def written(spark, tmp_path, **options) -> str:
    pages = spark.createDataFrame(PAGES, "id long, url string, payload string").coalesce(1)
    archives.write_archives(pages, str(tmp_path / "warc"), **options)
    return str(tmp_path / "warc")


def test_round_trip_with_revisits(spark, tmp_path):
    rows = archives.read_archives(spark, written(spark, tmp_path)).collect()
    assert not [r for r in rows if r["problem"]] and len(rows) == len(PAGES)
    by_key = {(r["record_id"], r["payload_digest"]): r for r in rows}
    for page, _, text in PAGES:
        r = by_key[f"<urn:page:{'' if page is None else page}>", digest(text)]
        assert r["payload_bytes"] == len((text or "").encode())
        if page in (1, 3):
            assert (r["record_type"], r["refers_to"]) == ("revisit", f"<urn:page:{page + 1}>")
        else:
            assert r["record_type"] == "response" and bytes(r["payload"]).decode() == (text or "")


def test_short_payloads_are_always_stored(spark, tmp_path):
    rows = archives.read_archives(spark, written(spark, tmp_path, min_revisit_bytes=5), payloads=False).collect()
    assert [r["record_id"] for r in rows if r["record_type"] == "revisit"] == ["<urn:page:1>"]


def one_file(spark, tmp_path) -> bytes:
    path = written(spark, tmp_path)
    return b"".join(p.read_bytes() for p in sorted((tmp_path / "warc").glob("part-*"))) if path else b""


def test_salvage_goes_on_after_damage(spark, tmp_path):
    data = one_file(spark, tmp_path)
    whole = list(archives.salvage(pa.PythonFile(io.BytesIO(data), "r")))
    second, third = whole[1]["offset"], whole[2]["offset"]
    broken = bytearray(data)
    broken[third - 6] ^= 1  # a byte of the second record's payload or head
    rows = list(archives.salvage(pa.PythonFile(io.BytesIO(bytes(broken)), "r")))
    gaps = [r for r in rows if r.get("problem")]
    assert [(g["offset"], g["length"]) for g in gaps] == [(second, third - second)]
    assert [r["record_id"] for r in rows if not r.get("problem")] == [r["record_id"] for k, r in enumerate(whole) if k != 1]
    cut = list(archives.salvage(pa.PythonFile(io.BytesIO(data[:-9]), "r")))
    assert cut[-1]["problem"] and cut[-1]["offset"] == whole[-1]["offset"] and len(cut) == len(whole)


def test_salvage_finds_the_next_gzip_member(spark, tmp_path):
    data = one_file(spark, tmp_path)
    whole = list(archives.salvage(pa.PythonFile(io.BytesIO(data), "r")))
    members = [gzip.compress(data[r["offset"]:r["offset"] + r["length"]]) for r in whole]
    packed = b"".join([members[0], b"noise", members[1][:-12], *members[2:]])
    rows = list(archives.salvage(pa.PythonFile(io.BytesIO(packed), "r")))
    assert [r["record_id"] for r in rows if not r.get("problem")] == [r["record_id"] for k, r in enumerate(whole) if k != 1]
    assert sum(r["length"] for r in rows) == len(packed) and len([r for r in rows if r.get("problem")]) == 1


def test_empty_table(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([], "id long, url string, payload string"), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0
