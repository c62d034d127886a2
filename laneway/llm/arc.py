"""Converting legacy ARC web archives to WARC.

An ARC file begins with a ``filedesc:`` record that names its version; version 1 has five fields in the line before
each record, version 2 has ten. The last field is the length of the record. The WARC records get identifiers made from
the place of their source, so that a repeated conversion gives the same ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of the line before a record, by version.
FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}

_RECORD_END = "\r\n\r\n"
_ARC_SCHEMA = "record_id string, kind string, url string, ip string, date string, http_header binary, payload binary, digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, header fields and body of each record. Lines that are no header are passed over."""
    at, version = 0, b"1"
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line, body = content[at:end], end + 1
        names = FIELDS[b"1"] if line.startswith(b"filedesc:") else FIELDS[version]
        values = line.rsplit(b" ", len(names) - 1)  # a URL may hold spaces
        if len(values) != len(names) or not values[-1].strip().isdigit() or not re.fullmatch(rb"[0-9]{8,14}", values[2]):
            at = body
            continue
        fields = {k: v.decode("utf-8", "replace") for k, v in zip(names, values)}
        record = content[body: body + int(values[-1])]
        if line.startswith(b"filedesc:"):
            version = record[:1] if record[:1] in FIELDS else b"1"
        yield at, fields, record
        at = body + len(record)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _ARC_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.binary(), pa.binary(), pa.string()]
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows, size = [], 0
            for at, fields, body in arc_records(content or b""):
                header, payload, kind = b"", body, "resource"
                if fields["url"].startswith("filedesc:"):
                    kind = "warcinfo"
                elif body.startswith(b"HTTP/") and (cut := body.find(b"\r\n\r\n")) >= 0:
                    header, payload, kind = body[: cut + 4], body[cut + 4:], "response"
                date = fields["date"].ljust(14, "0")
                when = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"
                rows.append((f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}", kind, fields["url"], fields["ip"], when, header, payload, payload_digest(payload)))
                size += len(body)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files, given as rows of path and content (as Spark's ``binaryFile`` source has them).

    Returns record_id, kind (warcinfo, response or resource), url, ip, date (ISO 8601), http_header, payload and digest
    (SHA-1 in base 32). A null or empty file has no records; a record cut short keeps what is there.
    """
    return files.select("path", "content").mapInArrow(_parse, _ARC_SCHEMA)


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Add ``refers_to``: for a captured payload seen before, the record_id of its first capture by ``order`` (null last), else null."""
    captured = F.col("kind") != "warcinfo"
    firsts = records.where(captured).groupBy("digest").agg(F.min(F.struct(order.isNull().alias("unknown"), order.alias("place"), "record_id")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first.record_id")
    joined = records.alias("r").join(firsts.alias("f"), "digest", "left")
    return joined.select("r.*", F.when(captured & (F.col("f.record_id") != F.col("r.record_id")), F.col("f.record_id")).alias("refers_to"))


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for r in batch.to_pylist():
            revisit = r["refers_to"] is not None
            block = r["http_header"] + (b"" if revisit else r["payload"])
            http = bool(r["http_header"])
            lines = [
                "WARC/1.1", f"WARC-Type: {'revisit' if revisit else r['kind']}", f"WARC-Record-ID: <{r['record_id']}>", f"WARC-Date: {r['date']}",
                *([] if r["kind"] == "warcinfo" else [f"WARC-Target-URI: {r['url']}", f"WARC-IP-Address: {r['ip']}"]),
                f"WARC-Payload-Digest: sha1:{r['digest']}", f"ARC-Payload-Length: {len(r['payload'])}",
                *([f"WARC-Refers-To: <{r['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
                f"Content-Type: {'application/http; msgtype=response' if http else 'application/octet-stream'}", f"Content-Length: {len(block)}",
            ]
            records.append("\r\n".join(lines).encode() + b"\r\n\r\n" + block)
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def write_warc(records: DataFrame, path: str) -> None:
    """Write records, as from ``mark_revisits``, as gzipped WARC files, one for each partition.

    Spark's text writer puts the end of a record between lines and leaves their bytes as they are, so any
    file system that Spark can write to will do.
    """
    lines = records.mapInArrow(_write, "record binary").select(F.col("record").cast("string"))
    lines.write.option("lineSep", _RECORD_END).option("compression", "gzip").text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a gzipped WARC file, unpacked piece by piece."""
    unpack, held, at = zlib.decompressobj(31), bytearray(), 0

    def more() -> bool:
        nonlocal at, unpack
        while at < len(content) or unpack.unconsumed_tail:
            if unpack.eof:  # the next member
                rest = unpack.unused_data
                unpack = zlib.decompressobj(31)
                at -= len(rest)
            piece = unpack.unconsumed_tail or content[at: at + (1 << 20)]
            at += 0 if unpack.unconsumed_tail else len(piece)
            if got := unpack.decompress(piece, 4 << 20):
                held.extend(got)
                return True
        return False

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            if not more():
                return
        lines = held[:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        last = end + 4 + int(fields["content-length"])
        while len(held) < last + 4 and more():
            pass
        yield fields, bytes(held[end + 4: last])
        del held[: last + 4]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0).to_pylist():
            rows = []
            for fields, block in warc_records(content):
                header = block[: block.find(b"\r\n\r\n") + 4] if fields["content-type"].startswith("application/http") else b""
                payload = block[len(header):]
                revisit = fields["warc-type"] == "revisit"
                rows.append({
                    "record_id": fields["warc-record-id"].strip("<>"), "kind": fields["warc-type"], "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
                    "http_header": header.decode("utf-8", "replace"), "payload_bytes": int(fields["arc-payload-length"]) if revisit else len(payload),
                    "digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                    "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None})
                if len(rows) == 4096:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    names = ("record_id", "kind", "url", "date", "http_header", "payload_bytes", "digest", "refers_to")
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], pa.int64() if n == "payload_bytes" else pa.string()) for n in names], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files that ``write_warc`` wrote to a folder.

    Returns record_id, kind, url, date, http_header, payload_bytes, digest and refers_to. Length and digest of a
    response are taken from its payload, those of a revisit from its header.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_read, "record_id string, kind string, url string, date string, http_header string, payload_bytes long, digest string, refers_to string")
