"""WARC archives of web pages: written by Spark tasks and read back in byte ranges.

Each record is a gzip member of its own. Of pages with equal payloads the one with the smallest
id is stored in full; the others become revisit records that refer to it. A reading task owns
the records that start inside its byte range: it looks for the gzip signature, takes a place for
a record only if it inflates to a WARC header, and then goes from member to member. Ranges
therefore need no index, and damaged records cost only themselves.

A null payload is empty. Pages with a null id are stored in full, each for itself, and repeated
rows of one page are repeated records. Null addresses are written as the page's own name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msglens.llm.tables import open_store, stored
from msglens.session import job_dir

_SIGNATURE = b"\x1f\x8b\x08"
_WINDOW = 1 << 16
RANGE_BYTES = 32 << 20
RECORDS = (
    "page_id long, target_uri string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: its header, the page's HTTP header and, unless it refers elsewhere, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_name(page_id)}>",
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else _name(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        header["WARC-Refers-To"] = f"<{_name(refers_to)}>"
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html); the table of archives: ``path`` and ``size``.

    Payloads under ``least_bytes`` are never replaced by a revisit.
    """
    folder = f"{job_dir(pages.sparkSession, 'archives')}/data"
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.where(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload.cast("binary")).alias("_sum"))
    first = keyed.groupBy("_sum").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("_n")).where("_n > 1")
    revisits = keyed.join(first, "_sum").where("page_id > refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, path = None, 0, f"{folder}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, html, refers_to = (v.as_py() for v in row)
                if out is None:
                    store, at = open_store(path)
                    store.create_dir(at.rpartition("/")[0])
                    out = store.open_output_stream(at, compression=None)
                record = _record(page_id, url, (html or "").encode(), refers_to, date)
                size += out.write(gzip.compress(record, 5, mtime=0))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "size": size}])

    rows = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(write, "path string, size long"), "archive-list")


def _inflate(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The record at ``at`` and its compressed length, or nothing where none begins."""
    member, parts, taken = zlib.decompressobj(31), [], 0
    try:
        while not member.eof:
            data = file.read_at(_WINDOW, at + taken)
            if not data:
                return None
            parts.append(member.decompress(data))
            taken += len(data) - len(member.unused_data)
            if not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return b"".join(parts), taken


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Every record that starts at ``start`` or later and before ``end``."""
    at = start
    while at < end:
        data = file.read_at(min(_WINDOW, end - at) + len(_SIGNATURE) - 1, at)
        place = data.find(_SIGNATURE)
        if place < 0:
            at += max(1, len(data) - len(_SIGNATURE) + 1)
            continue
        found = _inflate(file, at + place)
        if found:
            yield found[0]
        at += place + (found[1] if found else 1)


def _parse(record: bytes) -> tuple:
    """The values of one row of ``RECORDS``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(header["Content-Length"])]
    http, _, body = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.decode("latin-1").split("\r\n") if x.startswith("Content-Length: "))[16:])
    kind, stated = header["WARC-Type"], header["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(body) != size or digest(body) != stated):
        raise ValueError(f"the payload of {header['WARC-Record-ID']} differs from its header")
    return (
        _page(header["WARC-Record-ID"]), header["WARC-Target-URI"], kind, _page(header.get("WARC-Refers-To")),
        size, stated, body if kind == "response" else None,
    )


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of a table of archives; a revisit has no ``payload`` of its own."""
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def rows(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, at = open_store(part["path"])
                held, size = [], 0
                with store.open_input_file(at) as file:
                    for record in read_range(file, part["start"], min(part["start"] + range_bytes, part["size"])):
                        held.append(_parse(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield rows(held)
                            held, size = [], 0
                if held:
                    yield rows(held)

    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    ranges = archives.where("size > 0").select("path", "size", starts.alias("start"))
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS)
