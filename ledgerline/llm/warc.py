"""Web archives in WARC 1.1: written in parallel, with an index, and read back by byte range.

Each writing task streams its records into one archive in the shared folder and
returns a line per record: archive, offset, length, URL and digest. These lines
are the index. Reading starts from the index: the selected records are sorted by
place, neighbouring ranges are merged into one read, and only those bytes are
fetched. An archive left behind by a lost task is in no index, so it is never
read.

Archives are opened through Arrow's file systems, so the folder may be local, on
HDFS or in an object store.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.session import job_dir
from ledgerline.sources.tables import read_table, spread

INDEX = "archive string, offset long, length long, page_id long, url string, digest string"
# Smaller payloads are stored again rather than referred to.
SMALLEST_REVISIT = 1000
# Ranges less than _GAP bytes apart are read together, up to about _READ bytes at once.
_GAP = 1 << 16
_READ = 1 << 23


def with_revisits(pages: DataFrame, smallest: int = SMALLEST_REVISIT) -> DataFrame:
    """``pages`` with ``refers_to``: the page whose response holds the same payload, null for responses.

    Among equal payloads of at least ``smallest`` bytes the largest ``page_id``
    is the response. Copies are counted by digest before they are joined back,
    so a payload with very many copies costs one row per task. A column named
    ``refers_to`` is replaced.
    """
    pages = pages.drop("refers_to")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select(F.struct(*pages.columns).alias("page"), "page_id", F.when(F.length(payload) >= smallest, F.sha1(payload)).alias("payload_key"))
    holders = stored(
        keyed.where("payload_key IS NOT NULL").groupBy("payload_key")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
        "warc_repeated",
    )
    return keyed.join(holders, "payload_key", "left").select(
        "page.*", F.when(F.col("page_id") != F.col("holder"), F.col("holder")).alias("refers_to")
    )


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One WARC record and its payload's digest. A revisit holds the response's headers and no payload."""
    payload = (html or "").encode("utf-8", "replace")
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        # Characters that would end a header line are escaped.
        headers["WARC-Target-URI"] = quote(url, safe=str.join("", map(chr, range(33, 127))))
    if refers_to is None:
        block += payload
    else:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", digest


def written(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record into new archives under ``folder``; returns the index.

    ``pages`` needs ``page_id``, ``url``, ``html`` and ``refers_to``. A null
    html is an empty payload, a null url is left out, and repeated rows are
    repeated records. Without rows there are no archives.
    """
    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, sink, offset = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc", None, 0
        try:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    if sink is None:
                        files, path = pa.fs.FileSystem.from_uri(archive)
                        files.create_dir(path.rsplit("/", 1)[0])
                        sink = files.open_output_stream(path)
                    data, digest = record(page["page_id"], page["url"], page["html"], page["refers_to"], date)
                    sink.write(data)
                    rows.append((archive, offset, len(data), page["page_id"], page["url"], digest))
                    offset += len(data)
                yield _batch(rows, _INDEX_TYPES)
        finally:
            if sink is not None:
                sink.close()

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInArrow(archived, INDEX), "warc_index")


_INDEX_TYPES = {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64(), "page_id": pa.int64(),
                "url": pa.string(), "digest": pa.string()}
_RECORD_TYPES = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                 "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}


def _batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def parsed(data: bytes, url: str | None) -> tuple:
    """A record's fields, in the order of ``read``. Raises ValueError if the payload does not match its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    page, refers_to = (headers.get(name, "").removeprefix("<urn:page:").rstrip(">") for name in ("WARC-Record-ID", "WARC-Refers-To"))
    size = int(http.rpartition(b"Content-Length: ")[2])
    return (int(page) if page else None, url, headers["WARC-Type"], int(refers_to) if revisit else None,
            digest.hex(), size, None if revisit else payload)


def read(index: DataFrame) -> DataFrame:
    """The records that ``index`` selects: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    Digest (hexadecimal SHA-1) and size are those of the full payload; a
    revisit's own ``payload`` is null. Any part of an index can be read, and an
    empty one gives no records.
    """
    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            for reads in _coalesced(batch.to_pylist()):
                archive, start = reads[0]["archive"], reads[0]["offset"]
                if archive != opened:
                    files, path = pa.fs.FileSystem.from_uri(archive)
                    opened, source = archive, files.open_input_file(path)
                data = source.read_at(max(r["offset"] + r["length"] for r in reads) - start, start)
                yield _batch([parsed(data[r["offset"] - start:r["offset"] - start + r["length"]], r["url"]) for r in reads],
                             _RECORD_TYPES)

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    placed = index.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return placed.select("archive", "offset", "length", "url").mapInArrow(fetched, schema)


def _coalesced(records: list[dict]) -> Iterator[list[dict]]:
    """Records in order of place, grouped into single reads."""
    group: list[dict] = []
    for r in records:
        if group:
            first, last = group[0], group[-1]
            near = r["offset"] - last["offset"] - last["length"] <= _GAP and r["offset"] + r["length"] - first["offset"] <= _READ
            if r["archive"] != first["archive"] or not near:
                yield group
                group = []
        group.append(r)
    if group:
        yield group


def archived_pages(spark, tables_dir: str) -> DataFrame:
    """Archive every stored page and describe the records as read back from the archives."""
    pages = spread(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
    index = written(with_revisits(pages), job_dir(spark, "llm/warc"))
    return read(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
