"""WARC archives of web pages, and a reader that recovers what damage has left."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabmeter.llm.tables import read_table, staged
from cabmeter.session import job_dir

#: Smaller payloads are stored anew each time.
MIN_REVISIT_BYTES = 1000
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
HEADER_BYTES = 1 << 16
#: Payload bytes that a task hands over at once.
BATCH_BYTES = 16 << 20

WRITTEN = pa.schema([("archive", pa.string()), ("records", pa.int64())])
FOUND = pa.schema([
    ("archive", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("problem", pa.string()),
    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


class Damaged(Exception):
    """What stands at a place of an archive is no whole record."""


def record_bytes(page: dict, date: str) -> bytes:
    """One gzip member with the response, or revisit, that stores a page."""
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{page['digest']}", f"WARC-Block-Digest: sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if page["url"]:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Store every page (``page_id``, ``url``, ``html``) as a record of an archive.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the largest ``page_id`` is stored and the others refer to it.  A null ``html``
    is an empty payload, a null ``url`` leaves the address out, and a page without
    an id is stored itself.  A task that is run again writes files under new names, and only those in the returned table
    of ``archive`` and ``records`` count.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    stored = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    first = (
        pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
        .where(F.col("n") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    roles = stored.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original"))
    ).drop("original")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(name: str, done: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": done}], WRITTEN)

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, done, size = None, "", 0, 0
        for part in parts:
            for page in part.to_pylist():
                if out is None:
                    name, done, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                data = record_bytes(page, date)
                out.write(data)
                done, size = done + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield written(name, done)
        if out is not None:
            out.close()
            yield written(name, done)

    return staged(roles.mapInArrow(write, "archive string, records bigint"), "archives")


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at ``at`` and where it ends; its lengths and digests must be right."""
    end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or end < 0:
        raise Damaged("no record header")
    fields = dict(
        (k.strip().lower(), v.strip())
        for k, _, v in (line.partition(":") for line in data[at:end].decode("utf-8", "replace").split("\r\n")[1:])
    )
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        raise Damaged("no content length")
    start, stop = end + 4, end + 4 + int(fields["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    block = data[start:stop]
    http, _, payload = block.partition(b"\r\n\r\n") if "http" in fields.get("content-type", "") else (b"", b"", block)
    digest, revisit = hashlib.sha1(payload).hexdigest(), fields.get("warc-type") == "revisit"
    for name, held in (("warc-block-digest", hashlib.sha1(block)), ("warc-payload-digest", None if revisit else hashlib.sha1(payload))):
        kind, _, said = fields.get(name, "").partition(":")
        if held and kind == "sha1" and len(said) == 40 and said.lower() != held.hexdigest():
            raise Damaged("wrong digest")
    size = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
        "payload": None if revisit else payload,
        "payload_bytes": int(size[1]) if revisit and size else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").partition(":")[2].lower() if revisit else digest,
    }, stop + 4


def records_within(data: bytes) -> list[dict]:
    """All records of an unpacked member; stretches that fail a check have a ``problem`` only."""
    found, place = [], 0
    while 0 <= place < len(data):
        try:
            record, place = parse_record(data, place)
            found.append(record)
        except Damaged as e:
            found.append({"problem": str(e)})
            place = data.find(b"WARC/1.", place + 1)
    return found


def records_at(source, at: int) -> tuple[list[dict], int]:
    """The records that start at a byte of an archive, and the byte behind them."""
    head = source.read_at(HEADER_BYTES, at)
    if head.startswith(b"\x1f\x8b\x08"):
        unpack, parts, pos, problem = zlib.decompressobj(31), [], at, None
        while not unpack.eof and not problem:
            chunk = source.read_at(CHUNK, pos)
            try:
                parts.append(unpack.decompress(chunk))
                problem = None if chunk else "cut short"
            except zlib.error:
                problem = "broken compression"
            pos += len(chunk)
        found = records_within(b"".join(parts))
        if problem:
            # The last record touches the damage, and no checksum of the member vouches for it.
            found = found[:-1]
        if all("problem" in record for record in found):
            raise Damaged(problem or (found[0]["problem"] if found else "no record header"))
        if problem:
            # The search goes on behind the start of this member.
            return [*found, {"problem": problem}], next_start(source, at + 1, source.size())
        return found, pos - len(unpack.unused_data)
    if not head.startswith(b"WARC/1."):
        raise Damaged("no record header")
    while (end := head.find(b"\r\n\r\n")) < 0:
        more = source.read_at(len(head), at + len(head))
        if not more:
            raise Damaged("no record header")
        head += more
    size = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head[:end])
    if not size:
        raise Damaged("no content length")
    # Longer numbers than the archive's own size has cannot be right, and need not be read.
    left = source.size() - at
    if len(size[1]) > 18 or int(size[1]) > left:
        raise Damaged("wrong length")
    record, stop = parse_record(source.read_at(end + 8 + int(size[1]), at))
    return [record], at + stop


def next_start(source, at: int, size: int) -> int:
    """The next byte that looks like the start of a member or record, or the end."""
    while at < size:
        chunk = source.read_at(CHUNK, at)
        if found := _START.search(chunk):
            return at + found.start()
        at += max(1, len(chunk) - 10)
        if len(chunk) <= 10:
            break
    return size


def read_archive(source, size: int) -> Iterator[dict]:
    """Records of an archive, and the gaps between them that no check accepts.

    After a failed check, the search goes on from the next byte, until a member
    or version line starts a record that is whole.
    """
    at, gap, problem = 0, None, None
    while at < size:
        try:
            found, stop = records_at(source, at)
        except Damaged as e:
            gap, problem = (at, str(e)) if gap is None else (gap, problem)
            at = next_start(source, at + 1, size)
            continue
        if gap is not None:
            yield {"start": gap, "stop": at, "problem": problem}
            gap = None
        for record in found:
            yield {"start": at, "stop": stop, **record}
        at = stop
    if gap is not None:
        yield {"start": gap, "stop": size, "problem": problem}


def read_archives(archives: DataFrame) -> DataFrame:
    """Records and quarantined gaps of the archives whose paths ``archive`` lists.

    Each row has ``archive``, ``start`` and ``stop`` (bytes).  A gap has a
    ``problem`` and nothing else; a record has ``record_type``, ``record_id``,
    ``target_uri``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest``.  An empty archive has no rows.
    """
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for part in parts for a in part["archive"].to_pylist()):
            store, path = fs.FileSystem.from_uri(archive)
            rows, held = [], 0
            with store.open_input_file(path) as source:
                for row in read_archive(source, source.size()):
                    rows.append({"archive": archive, **row})
                    held += len(row.get("payload") or b"") + 200
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, FOUND)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, FOUND)

    paths = archives.select("archive")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, from_arrow_schema(FOUND))


def archived_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to archives, read them back and tell how each was stored.

    Returns per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (the page that holds a revisit's payload).  A null ``page_id`` stays null.
    """
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return read_archives(write_archives(pages, folder)).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a table folder below the shared work folder."""
    return archived_pages(read_table(spark, folder, "pages"), job_dir(spark, "llm", f"warc-{uuid.uuid4().hex}"))
