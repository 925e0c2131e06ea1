"""Archives written and read back, conditions applied on headers, and records of other writers."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from eventide.llm import warc

LONG = b"<p>" + b"long page " * 3000


def read(data, wanted=lambda row: True, with_payload=True):
    return list(warc.read_records(io.BufferedReader(io.BytesIO(data)), wanted, with_payload))


def records():
    rows = [{"record_id": f"urn:x:{i}", "target_uri": u, "payload": p, "refers_to": r} for i, (u, p, r) in enumerate(
        [("http://a/b c\r\nd", LONG, None), (None, None, None), ("http://a/", b"\r\n\r\nWARC/1.1\r\n", None), ("u", LONG, "urn:x:0")])]
    return rows, [warc.record_bytes(r, "2026-01-01T00:00:00Z") for r in rows]


@pytest.mark.parametrize("packed", [warc._member, gzip.compress, bytes])
def test_records_read_back(packed):
    rows, data = records()
    got = read(b"".join(map(packed, data)))
    assert [g["record_id"] for g in got] == [r["record_id"] for r in rows]
    assert [g["payload"] for g in got] == [LONG, b"", b"\r\n\r\nWARC/1.1\r\n", None]
    assert [g["payload_bytes"] for g in got] == [len(LONG), 0, 14, len(LONG)]
    assert got[3]["payload_digest"] == hashlib.sha1(LONG).hexdigest()
    assert got[0]["target_uri"] == "http://a/b%20c%0D%0Ad" and got[1]["target_uri"] is None
    only = read(b"".join(map(packed, data)), lambda row: row["record_type"] == "revisit", False)
    assert [(g["record_id"], g["refers_to"], g["payload"]) for g in only] == [("urn:x:3", "urn:x:0", None)]


def test_unwanted_payloads_are_not_decompressed():
    _, data = records()
    members = [bytearray(warc._member(d)) for d in data]
    members[0][-40:] = bytes(40)  # damaged on purpose, far behind the headers
    assert [g["record_id"] for g in read(b"".join(members), lambda row: row["record_type"] == "revisit")] == ["urn:x:3"]


def test_a_session_writes_and_reads_archives(spark, tmp_path):
    warc.register(spark)
    rows = [(i, f"urn:p:{i}", t, 7) for i, t in enumerate(["same" * 300, "short", "same" * 300, None, "short", "", "é" * 600, "same" * 300])]
    table = spark.createDataFrame(rows, "n int, record_id string, payload string, digest int")
    table = table.withColumn("payload", table.payload.cast("binary"))
    marked = warc.with_revisits(table, table.n)
    assert marked.columns == [*table.columns, "refers_to"]
    marked.repartition(3).write.format("warc").mode("append").save(str(tmp_path))
    back = spark.read.format("warc").load(str(tmp_path))
    got = {r.record_id: r for r in back.collect()}
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {"urn:p:0": "urn:p:7", "urn:p:2": "urn:p:7"}
    for n, key, text, _ in rows:
        want = (text or "").encode()
        assert got[key].payload_bytes == len(want) and got[key].payload_digest == hashlib.sha1(want).hexdigest()
        assert (got[key].payload is None) if got[key].refers_to else bytes(got[key].payload) == want
    few = back.where("record_type = 'response' and record_id like 'urn:p:7%' and payload_bytes > 5").select("payload")
    assert bytes(few.first().payload) == b"same" * 300 and few.count() == 1
    assert not [f.name for f in tmp_path.iterdir() if f.name.startswith("_")]
    with pytest.raises(Exception, match="only added to"):
        marked.write.format("warc").mode("overwrite").save(str(tmp_path))


def test_empty_tables_and_folders(spark, tmp_path):
    warc.register(spark)
    none = spark.createDataFrame([], "record_id string, payload binary, refers_to string")
    none.write.format("warc").mode("append").save(str(tmp_path))
    assert spark.read.format("warc").load(str(tmp_path)).count() == 0
