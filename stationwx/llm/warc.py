"""Web archives (WARC 1.1, one gzip member a record) with an index, and reads by byte range.

Archives are written by the tasks straight into a shared folder.  The index
is what makes a record exist: it's written as a table once all tasks are
done, so what a failed or repeated task left in the folder is never read.
Reads take the wanted index rows in order of file and offset and fetch
neighbouring records together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationwx.llm.arrow import slices
from stationwx.session import run_folder
from stationwx.sources.sinks import materialize

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
# Records this close are fetched by one read, of up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
INDEX = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, "
         "file string, offset bigint, length bigint")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the HTTP response with its payload, or without it where another record has the same."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = {
        "WARC-Type": kind, "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:?#[]@!$&'()*+,;=~") or "urn:unknown",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def parsed(member: bytes) -> dict:
    """What a record says: its page, type, the page it refers to, and the payload's size, digest and text."""
    data = gzip.decompress(member)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := fields.get(name, "")[10:-1]) else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    whole = fields["WARC-Type"] == "response"
    if whole and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest, "payload": payload.decode() if whole else None}


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` and return the index, a row for each record.

    Of rows with equal payloads of at least 1000 bytes the one with the
    largest id is written whole (``response``); the others (``revisit``)
    refer to it.  A null payload is empty; a null address is written as
    ``urn:unknown``; rows that repeat the largest id are all written whole.
    The archives lie in a new folder under the session's shared one.
    """
    folder = run_folder(pages.sparkSession, "archives")
    text = F.coalesce(pages[payload], F.lit(""))
    rows = pages.select(pages[key].cast("bigint").alias("page_id"), pages[url].cast("string").alias("url"), text.alias("payload"),
                        F.sha1(text.cast("binary")).alias("digest"), F.octet_length(text).alias("size"))
    copied = (rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(copied, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        stream, name, offset = None, "", 0
        for batch in slices(batches, 64):
            index = []
            for row in batch.to_pylist():
                if stream is None or offset >= ARCHIVE_BYTES:
                    if stream:
                        stream.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    stream = system.open_output_stream(f"{root}/{name}", compression=None)
                data = row["payload"].encode()
                member = record(row["page_id"], row["url"], data, row["digest"], row["refers_to"], date)
                stream.write(member)
                index.append({"page_id": row["page_id"], "url": row["url"], "record_type": "response" if row["refers_to"] is None else "revisit",
                              "refers_to": row["refers_to"], "payload_bytes": len(data), "payload_digest": row["digest"],
                              "file": f"{folder}/{name}", "offset": offset, "length": len(member)})
                offset += len(member)
            yield pa.RecordBatch.from_pylist(index, SCHEMA)
        if stream:
            stream.close()

    return materialize(rows.mapInArrow(write, INDEX), "archive-index")


SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (x.split() for x in INDEX.split(", "))])
READ = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                  ("payload_digest", pa.string()), ("payload", pa.string())])


def ranges(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted (file, offset, length) joined into reads: file, start, end, and the members inside."""
    current: tuple[str, int, int, list[tuple[int, int]]] | None = None
    for file, offset, length in places:
        end = offset + length
        if current and current[0] == file and offset - current[2] <= GAP_BYTES and end - current[1] <= READ_BYTES:
            current = file, current[1], max(end, current[2]), current[3]
            current[3].append((offset, end))
        else:
            if current:
                yield current
            current = file, offset, end, [(offset, end)]
    if current:
        yield current


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of index rows back from the archives.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (bare hex SHA-1) and ``payload`` (null for revisits).
    A payload that doesn't match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, file = None, None
        for batch in slices(batches, 1024):
            for path, start, end, members in ranges(list(zip(*(c.to_pylist() for c in batch.columns), strict=True))):
                if path != name:
                    system, inner = FileSystem.from_uri(path)
                    name, file = path, system.open_input_file(inner)
                data = file.read_at(end - start, start)
                yield pa.RecordBatch.from_pylist([parsed(data[a - start:b - start]) for a, b in members], READ)

    schema = "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload string"
    return (index.select("file", "offset", "length").repartitionByRange("file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, schema))
