"""Conversion of legacy ARC web archives to WARC, and reading WARC back.

An ARC file has no markers between records: each header line declares the length of
what follows, in a layout that the file's first record names. The converter walks those
lengths and makes up what WARC asks for besides: record ids, ISO times, types, digests.
Of captures with equal payloads the first is kept whole and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a header line before the length, after the URL, by format version.
FIELDS = {
    b"1": ("ip", "date", "content_type"),
    b"2": ("ip", "date", "content_type", "status", "checksum", "location", "offset", "filename"),
}
RECORD_END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
GZIP = b"\x1f\x8b\x08"

HEADERS = "archive string, position long, uri string, date string, payload_bytes long, payload_digest string, fault string"
CAPTURES = f"{HEADERS}, ip string, content_type string, block binary, payload_at long"
RECORDS = (
    "record_type string, record_id string, uri string, date string, payload_bytes long, payload_digest string, "
    "refers_to string, refers_to_uri string, block binary, fault string"
)


def _open(content: bytes) -> BinaryIO:
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content.startswith(GZIP) else raw


def _member_end(content: bytes, start: int) -> int | None:
    """Where the gzip member at ``start`` ends, or None if it is damaged."""
    member, at = zlib.decompressobj(31), start
    try:
        while not member.eof and at < len(content):
            member.decompress(content[at : at + 65536])
            at += 65536
    except zlib.error:
        return None
    return min(at, len(content)) - len(member.unused_data) if member.eof else None


def _member_after_damage(content: bytes, start: int) -> int:
    """Where the first sound gzip member after a damaged one starts, or -1."""
    while (end := _member_end(content, start)) is not None:
        start = end
    while (start := content.find(GZIP, start + 1)) >= 0 and _member_end(content, start) is None:
        pass
    return start


def _rows(content: bytes, read: Callable[[BinaryIO], Iterator[dict]]) -> Iterator[dict]:
    """What ``read`` makes of a file; after damaged compression it goes on at the next sound member.

    Positions count unpacked bytes. After damage they only go on rising.
    """
    start = base = position = 0
    while start >= 0:
        try:
            for row in read(_open(content[start:])):
                position = base + row["position"]
                yield {**row, "position": position}
            return
        except (OSError, EOFError, zlib.error) as error:
            base = position + 1
            yield {"position": base, "fault": f"damaged compression: {error}"}
            base, start = base + 1, _member_after_damage(content, start)


def payload_start(block: bytes) -> int:
    """Where a captured answer's body begins: after its HTTP headers, if it has any."""
    if not block.startswith(b"HTTP/"):
        return 0
    ends = [at + len(mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := block.find(mark)) >= 0]
    return min(ends, default=len(block))


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _arc_header(line: bytes, version: bytes) -> dict | None:
    """The fields of a capture's header line, or None if the line isn't one."""
    names = ("uri", *FIELDS[version], "length")
    texts = line.rstrip(b"\r\n").decode("utf-8", "replace").rsplit(" ", len(names) - 1)
    if line.startswith(b"filedesc:"):  # describes the file; its own layout varies
        return {"uri": texts[0], "length": texts[-1]} if texts[-1].isdecimal() else None
    if len(texts) < len(names):
        return None
    known = dict(zip(names, texts, strict=True))
    return known if ":" in known["uri"] and known["date"].isdecimal() and known["length"].isdecimal() else None


def read_arc(content: bytes) -> Iterator[dict]:
    """The captures of one ARC file, plain or gzipped.

    A header that can't be read, or a length that doesn't lead to a record's end, gives a
    row whose ``fault`` says why; reading goes on at the next line that is a header. Only
    an unknown version ends it.
    """
    version = b"1"

    def captures(stream: BinaryIO) -> Iterator[dict]:
        nonlocal version
        position, searching, line = 0, False, stream.readline()
        while line:
            head, fault = _arc_header(line, version), "no header"
            if head:
                size = int(head["length"])
                block, after = stream.read(size), stream.readline()
                if line.startswith(b"filedesc:"):
                    version = block[:1]
                    if version not in FIELDS:
                        yield {"position": position, "fault": f"unknown version {version!r}"}
                        return
                if len(block) == size and (not after.strip() or _arc_header(after, version)):
                    if not line.startswith(b"filedesc:"):
                        at = payload_start(block)
                        yield {
                            **{name: head[name] for name in ("uri", "ip", "date", "content_type")},
                            "position": position, "block": block, "payload_at": at, "payload_bytes": size - at,
                            "payload_digest": digest(block[at:]), "fault": None,
                        }
                    position, searching, line = position + len(line) + size, False, after
                    continue
                fault = f"no record ends after {size} bytes"
                stream.seek(position + len(line))
            if line.strip() and (head or not searching):
                yield {"position": position, "fault": f"unreadable record: {fault}"}
                searching = True
            position, line = position + len(line), stream.readline()

    return _rows(content, captures)


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row.get("block") or b"")
        if size > BATCH_BYTES or len(waiting) == 4096:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def _per_file(files: DataFrame, read, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows = read(content.as_py() or b"")
                yield from _in_batches(({"archive": path.as_py(), **row} for row in rows), schema)

    return files.select("path", "content").mapInArrow(run, columns)


def _iso(date: str) -> str:
    digits = (date + "00000101000000"[len(date) :])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def record_id(archive: str, position: int) -> str:
    """The same id for the same capture each time it is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def _warc_record(row: dict) -> bytes:
    block, at = row["block"], row["payload_at"]
    answer = block.startswith(b"HTTP/")
    fields = {
        "WARC-Type": "response" if answer else "resource",
        "WARC-Record-ID": record_id(row["archive"], row["position"]),
        "WARC-Date": _iso(row["date"]),
        "WARC-Target-URI": row["uri"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
        "Content-Type": "application/http; msgtype=response" if answer else row["content_type"],
    }
    if row["first_archive"] is not None:
        block = block[:at]
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT,
            "WARC-Refers-To": record_id(row["first_archive"], row["first_position"]),
            "WARC-Refers-To-Target-URI": row["first_uri"],
            "WARC-Refers-To-Date": _iso(row["first_date"]),
            "X-Payload-Length": str(row["payload_bytes"]),
        }
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    lines = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v)])
    return f"{lines}\r\n\r\n".encode() + block


def convert_arc(files: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write the captures of ARC files (path, content) as gzipped WARC files in ``folder``.

    Among captures with equal payloads of at least ``least_bytes`` the earliest is kept,
    ties going to the smaller URI, file and position; the others become revisits of it.
    Paths must differ, as record ids are made of them. Returns the records that could not be
    read: (archive, position, fault).
    """
    captures = _per_file(files, read_arc, CAPTURES)
    heads = _per_file(files, lambda c: ({k: v for k, v in r.items() if k != "block"} for r in read_arc(c)), HEADERS)
    faults = heads.filter("fault IS NOT NULL").select("archive", "position", "fault")
    heads = heads.filter(F.col("fault").isNull() & (F.col("payload_bytes") >= least_bytes))
    place = F.struct("date", "uri", "archive", "position")
    groups = heads.groupBy("payload_digest", "payload_bytes").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    revisits = (
        heads.join(groups.filter("n > 1"), ["payload_digest", "payload_bytes"]).filter(place != F.col("first"))
        .select("archive", "position", *[F.col("first")[c].alias(f"first_{c}") for c in ("date", "uri", "archive", "position")])
    )
    marked = captures.filter(F.col("fault").isNull()).join(revisits.hint("shuffle_hash"), ["archive", "position"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = pa.array([_warc_record(row) for row in batch.to_pylist()], pa.binary())
            yield pa.record_batch([records], names=["record"])

    # Spark writes a string's bytes as they are, so records of any content pass.
    (
        marked.mapInArrow(run, "record binary").select(F.col("record").cast("string")).write
        .option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
        .text(folder)
    )
    return faults


def _warc_record_of(fields: dict[str, str], block: bytes) -> dict:
    """A record as a row; its digest is that of the bytes read, unless it refers to another's."""
    length, at = fields.get("x-payload-length"), payload_start(block)
    named = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    found = named if fields.get("warc-type") == "revisit" else digest(block[at:])
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
        "payload_bytes": int(length) if length else len(block) - at, "payload_digest": found,
        "refers_to": fields.get("warc-refers-to"), "refers_to_uri": fields.get("warc-refers-to-target-uri"),
        "block": block, "fault": None if named in (None, found) else f"payload differs from its digest {named}",
    }


def read_warc_file(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, by their declared lengths.

    A damaged header gives a row whose ``fault`` says why, and reading goes on at the next
    line that starts a record. A payload that differs from its stated SHA-1 is a fault too.
    """

    def records(stream: BinaryIO) -> Iterator[dict]:
        position, searching, line = 0, False, stream.readline()
        while line:
            fault, starts = "no header", line.startswith(b"WARC/")
            if starts:
                fields, read = {}, len(line)
                while (field := stream.readline()).strip():
                    name, _, value = field.decode("utf-8", "replace").partition(":")
                    fields[name.lower()] = value.strip()
                    read += len(field)
                length = fields.get("content-length", "")
                size = int(length) if length.isdecimal() else 0
                block, after = stream.read(size), stream.readline()
                if length.isdecimal() and len(block) == size and not after.strip():
                    yield {"position": position, **_warc_record_of(fields, block)}
                    position, searching, line = position + read + len(field) + size, False, after
                    continue
                fault = f"no record ends after {length or 'unknown'} bytes"
                stream.seek(position + len(line))
            if line.strip() and (starts or not searching):
                yield {"position": position, "fault": f"unreadable record: {fault}"}
                searching = True
            position, line = position + len(line), stream.readline()

    return _rows(content, records)


def read_warc(spark: SparkSession, folder: str, blocks: bool = True) -> DataFrame:
    """Records of all WARC files in a folder; without ``blocks`` their contents stay behind."""
    files = spark.read.format("binaryFile").load(folder)
    if blocks:
        return _per_file(files, read_warc_file, RECORDS)
    return _per_file(files, lambda c: ({**r, "block": None} for r in read_warc_file(c)), RECORDS).drop("block")
