"""Web archives (WARC files) as a Spark data source, and payloads stored once.

``register`` makes the format ``warc`` known to a session.  Reading plans
partitions over files, applies conditions on record types and headers while
only headers are parsed, and passes over payloads that are not selected.
Records written here carry their compressed length, so that skipping one costs
no decompression; archives from elsewhere are read as well.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from eventide.session import ship_package

#: Columns taken from record headers alone; conditions on them are applied before anything else is read.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "content_type": "Content-Type",
           "payload_digest": "WARC-Payload-Digest"}

SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Small files are read together up to this size; larger ones alone.  New files are begun at FILE_BYTES.
SPLIT_BYTES, FILE_BYTES = 128 << 20, 1 << 30

#: Read at a time, and decompressed at a time while a payload is passed over.
CHUNK = 64 << 10

#: Payloads gathered before they go to Spark.
BATCH_BYTES, BATCH_RECORDS = 16 << 20, 4096


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


# ---------------------------------------------------------------- reading

class Record:
    """One record of an open archive, of which no more is read than asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.begin = file, file.tell()
        start = file.read(20)
        file.seek(self.begin)
        self.inflate = zlib.decompressobj(31) if start[:2] == b"\x1f\x8b" else None
        # a gzip header with an extra field "sl" tells the compressed length of the record
        known = len(start) == 20 and self.inflate and start[3] == 4 and start[12:14] == b"sl"
        self.stored = struct.unpack("<I", start[16:20])[0] if known else None
        self.ready, self.taken, self.ended = b"", 0, not start

    def _more(self) -> None:
        if self.inflate is None:
            data = self.file.read(CHUNK)
            self.ended = not data
        else:
            raw = self.inflate.unconsumed_tail or self.file.read(CHUNK)
            data = self.inflate.decompress(raw, CHUNK)
            self.ended = self.inflate.eof or not raw
        self.ready += data

    def lines(self, most: int | None = None) -> list[str] | None:
        """The lines up to an empty one, or None if there is none within ``most`` bytes."""
        while b"\r\n\r\n" not in self.ready and not self.ended and (most is None or len(self.ready) < most):
            self._more()
        head, end, rest = self.ready.partition(b"\r\n\r\n")
        if not end or most is not None and len(head) + 4 > most:
            return None
        self.taken, self.ready = self.taken + len(head) + 4, rest
        return head.decode("utf-8", "replace").split("\r\n")

    def take(self, size: int) -> bytes:
        parts, have = [self.ready], len(self.ready)
        self.ready = b""
        while have < size and not self.ended:
            self._more()
            parts.append(self.ready)
            have += len(self.ready)
            self.ready = b""
        data = b"".join(parts)
        self.ready = data[size:]
        self.taken += min(size, len(data))
        return data[:size]

    def leave(self, length: int) -> None:
        """Go to the next record; ``length`` counts all bytes of this one."""
        if self.inflate is None:
            self.file.seek(self.begin + length)
        elif self.stored:
            self.file.seek(self.begin + self.stored)
        else:
            while not self.ended:
                self.ready = b""
                self._more()
            self.file.seek(-len(self.inflate.unused_data), io.SEEK_CUR)


def _fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _hex_digest(text: str | None) -> str | None:
    """``sha1:`` digests in lower-case hex, however the archive spells them."""
    name, _, value = (text or "").partition(":")
    if name.lower() != "sha1":
        return text
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def read_records(file: io.BufferedReader, wanted, with_payload: bool) -> Iterator[dict]:
    """The records whose header columns pass ``wanted``."""
    while True:
        record = Record(file)
        head = record.lines()
        if head is None:
            return
        fields = _fields(head)
        row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
        row |= {c: row[c].strip("<>") for c in ("record_id", "refers_to") if row[c]}
        row["payload_digest"] = _hex_digest(row["payload_digest"])
        block, length = int(fields.get("content-length", 0)), record.taken + int(fields.get("content-length", 0)) + 4
        if wanted(row):
            http = {}
            if (row["content_type"] or "").startswith("application/http"):
                before = record.taken
                http = _fields(record.lines(block) or [])
                block -= record.taken - before
            revisit = row["record_type"] == "revisit"
            row["payload_bytes"] = int(http.get("content-length", 0)) if revisit else block
            row["payload"] = record.take(block) if with_payload and not revisit else None
            yield row
        record.leave(length)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.conditions = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, EqualNullSafe, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.conditions.append(f)
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        return all(_passes(f, row[f.attribute[0]]) for f in self.conditions)

    def partitions(self) -> list[Files]:
        """Whole files; small ones share a task."""
        fs, root = _file_system(self.path)
        infos = fs.get_file_info(pafs.FileSelector(root, recursive=True)) if (
            fs.get_file_info(root).type == pafs.FileType.Directory) else [fs.get_file_info(root)]
        files = sorted((f for f in infos if f.type == pafs.FileType.File and re.search(r"\.warc(\.gz)?$", f.path)
                        and not re.search(r"/[._][^/]*(/|$)", f.path[len(root):])), key=lambda f: f.path)
        parts, size = [], 0
        for f in files:
            if not parts or size + f.size > SPLIT_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].paths.append(f.path)
            size += f.size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fs, _ = _file_system(self.path)
        schema = to_arrow_schema(self.schema)
        rows, size = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as raw, io.BufferedReader(raw, CHUNK) as file:
                for row in read_records(file, self.wanted, "payload" in self.schema.names):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _passes(f: Filter, value: str | None) -> bool:
    if isinstance(f, EqualNullSafe):
        return value == f.value
    if value is None:
        return False
    if isinstance(f, In):
        return value in f.value
    return isinstance(f, IsNotNull) or (value.startswith(f.value) if isinstance(f, StringStartsWith) else value == f.value)


# ---------------------------------------------------------------- writing

def _member(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its compressed and full length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    size = 24 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, size, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _header_text(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(row: dict, now: str) -> bytes:
    """A response with its payload, or a revisit that refers to the response with an equal one."""
    payload = row["payload"] or b""
    revisit = row.get("refers_to") is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_header_text(row['record_id'])}>"),
              ("WARC-Date", now), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if row.get("target_uri") is not None:
        fields.append(("WARC-Target-URI", _header_text(row["target_uri"])))
    if revisit:
        fields += [("WARC-Refers-To", f"<{_header_text(row['refers_to'])}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes hidden files of its own; those of successful tasks are shown when all have ended."""

    def __init__(self, path: str):
        self.path = path
        self.now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, root = _file_system(self.path)
        fs.create_dir(root, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = fs.open_output_stream(f"{root}/_{names[-1]}", compression=None), 0
                member = _member(record_bytes(row, self.now))
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
        return Written(names)

    def _written(self, messages: list[Written | None]) -> Iterator[tuple[pafs.FileSystem, str, str]]:
        fs, root = _file_system(self.path)
        return ((fs, root, name) for m in messages if m for name in m.names)

    def commit(self, messages: list[Written | None]) -> None:
        for fs, root, name in self._written(messages):
            fs.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        for fs, root, name in self._written(messages):
            fs.delete_file(f"{root}/_{name}")


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc").mode("append")``.

    Reading gives the columns of SCHEMA, or those named in ``.schema(...)``:
    without ``payload`` no payload is decoded.  Revisits have no payload, but
    the length and digest of the one they repeat.  Writing takes ``record_id``,
    ``payload`` and, if present, ``target_uri`` and ``refers_to``; a row with
    the latter becomes a revisit.  A file is the smallest part a task reads.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder or mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session, with conditions applied inside the reader."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(rows: DataFrame, number: Column, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: for a repeated payload, the record id of the row that keeps it.

    Of rows with equal payloads of at least ``least_bytes`` that with the greatest
    ``number`` keeps it; rows that tie for it all do.  ``rows`` has ``record_id`` and
    ``payload``; null payloads count as empty.  Other columns stay as they are, but a
    column ``refers_to`` is replaced.
    """
    keyed = rows.select(F.struct("*").alias("row"), number.alias("number"),
                        F.sha1(F.coalesce("payload", F.lit(b""))).alias("digest"))
    keepers = (keyed.where(F.octet_length("row.payload") >= least_bytes).groupBy("digest")
               .agg(F.count("*").alias("times"), F.max(F.struct("number", "row.record_id")).alias("keeper"))
               .where("times > 1").drop("times"))
    refers_to = F.when(F.col("number") < F.col("keeper.number"), F.col("keeper.record_id"))
    return keyed.join(keepers, "digest", "left").select(
        *(F.col("row")[c].alias(c) for c in rows.columns if c != "refers_to"), refers_to.alias("refers_to"))
