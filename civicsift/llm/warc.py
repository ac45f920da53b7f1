"""WARC archives: write pages, normalise whole-file gzip streams, read by offset.

An archive compressed as one gzip stream can only be read from its start.  The
normaliser inflates such a stream once and rewrites every record as a gzip member
of its own, and a sidecar index records where each member starts, so that later jobs
fetch single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import heavy_keys, lookup_join, written

ARCHIVE = "archive string, records long"
INDEX = ("archive string, offset long, length long, record_id string, record_type string, "
         "target_uri string, page_id long")
RECORD = ("page_id long, record_type string, target_uri string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")
_CHUNK = 1 << 20


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _record_uri(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _record(page: dict, date: str) -> bytes:
    """One WARC record: the HTTP head, and the payload unless it is a revisit."""
    payload = page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {_record_uri(page['page_id'])}", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if page["page_id"] is not None:
        lines.append(f"X-Page-ID: {page['page_id']}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_uri(page['refers_to'])}", f"X-Refers-To-Page-ID: {page['refers_to']}"]
    body = head if revisit else head + payload
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Adds payload, payload_digest and refers_to to ``page_id, url, html`` rows.

    Among equal payloads of at least ``least_bytes`` bytes the one with the largest
    page_id is stored; the others refer to it.  Null html is an empty payload.  A row
    without page_id refers to the stored one, if any has an id."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload")) \
        .withColumn("payload_digest", F.sha1("payload"))
    groups = written(
        pages.where(F.length("payload") >= least_bytes).groupBy("payload_digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null"),
        f"{folder}/repeated-payloads")
    heavy = heavy_keys(groups, "payload_digest", "n")
    return lookup_join(pages, groups.drop("n"), "payload_digest", heavy).withColumn(
        "refers_to", F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))).drop("kept")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``mark_revisits`` as WARC files of one gzip stream each.

    A task starts a new file after ``archive_bytes`` of records.  Returns one row per
    file.  Names hold the task attempt, so a repeated task never touches the files of
    another; only files named in the result count."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        done, out, size, count = [], None, 0, 0
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{len(done):04d}.warc.gz"
                    stream = store.open_output_stream(f"{root}/{name}", compression=None)
                    out, size, count = gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=1, mtime=0), 0, 0
                size += out.write(_record(page, date))
                count += 1
                if size >= archive_bytes:
                    out.close(), stream.close()
                    done.append((f"{folder}/{name}", count))
                    out = None
        if out is not None:
            out.close(), stream.close()
            done.append((f"{folder}/{name}", count))
        yield pa.RecordBatch.from_pydict({"archive": pa.array([d[0] for d in done], pa.string()),
                                          "records": pa.array([d[1] for d in done], pa.int64())})

    columns = pages.select("page_id", "url", "payload", "payload_digest", "refers_to")
    return written(columns.mapInArrow(write, ARCHIVE), f"{folder}/manifest")


def read_stream(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of an uncompressed WARC stream: header fields by lower-case name, body."""
    while True:
        line = stream.readline()
        while line in (b"\r\n", b"\n"):
            line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {"": line.decode("latin-1").strip()}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        body = stream.read(size)
        if len(body) < size:
            raise ValueError("WARC record is cut short")
        yield fields, body


def _member(fields: dict[str, str], body: bytes) -> bytes:
    names = {"warc-type": "WARC-Type", "warc-record-id": "WARC-Record-ID", "content-length": "Content-Length"}
    lines = [fields[""]] + [f"{names.get(k, k)}: {v}" for k, v in fields.items() if k]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    data = "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    return packer.compress(data) + packer.flush()


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC files with one gzip member per record and index them.

    ``archives`` names files in its column ``archive``: one gzip stream, several
    members or no compression.  Each file is inflated once, as a stream, and holds one
    record in memory at a time.  Beside every new file stands ``<name>.idx`` with the
    offset, length and id of each record; the same index is returned as a table."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                source, name = _filesystem(path)
                target = re.sub(r"(\.warc)?(\.gz)?$", "", path.rsplit("/", 1)[-1]) + \
                    f"-{TaskContext.get().taskAttemptId()}.members.warc.gz"
                rows, offset = [], 0
                with source.open_input_stream(name, compression=None) as raw, \
                        store.open_output_stream(f"{root}/{target}", compression=None) as out:
                    stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)
                    for fields, body in read_stream(stream):
                        member = _member(fields, body)
                        out.write(member)
                        page = fields.get("x-page-id")
                        rows.append((f"{folder}/{target}", offset, len(member), fields.get("warc-record-id"),
                                     fields.get("warc-type"), fields.get("warc-target-uri"), int(page) if page else None))
                        offset += len(member)
                with store.open_output_stream(f"{root}/{target}.idx") as index:
                    index.write("".join(f"{r[1]} {r[2]} {r[3]}\n" for r in rows).encode())
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                                 names=[c.split()[0] for c in INDEX.split(", ")])

    files = archives.select("archive")
    spread = files.repartition(max(1, min(files.count(), 10000)), F.xxhash64("archive"))
    return written(spread.mapInArrow(rewrite, INDEX), f"{folder}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Fetch the records an index names, each inflated from its own offset.

    Payload length and digest always describe the full payload; a revisit takes them
    from its stored HTTP head and has no payload of its own.  The digest of a response
    is computed from the payload read, not copied from its header."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != path:
                    if file:
                        file.close()
                    store, name = _filesystem(archive)
                    path, file = archive, store.open_input_file(name)
                file.seek(offset)
                fields, body = next(read_stream(io.BytesIO(zlib.decompress(file.read(length), 31))))
                head, _, payload = body.partition(b"\r\n\r\n")
                if fields["warc-type"] == "revisit":
                    size = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                else:
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                page, refers = fields.get("x-page-id"), fields.get("x-refers-to-page-id")
                rows.append((int(page) if page else None, fields["warc-type"], fields.get("warc-target-uri"), size,
                             digest, int(refers) if refers else None, payload if payloads else None))
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                             names=[c.split()[0] for c in RECORD.split(", ")])
        if file:
            file.close()

    return index.select("archive", "offset", "length").mapInArrow(fetch, RECORD)
