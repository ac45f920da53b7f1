"""Ingest of raw CSV bodies: encoding classification and record splitting.

Bodies arrive as one binary cell per file, in an unknown encoding.  The only
Python in the library runs here, inside ``mapInArrow`` so that whole Arrow
batches cross the JVM boundary at once; everything downstream is built-in
Spark expressions.  Each file is handled alone, so one bad file never
affects another, and the work spreads over the scan's partitions.
"""

from __future__ import annotations

import csv
import io
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BOM = b"\xef\xbb\xbf"

# Encoding names, in the order they are tried.
EMPTY, UTF8_BOM, BAD_BOM, UTF8, CP932, UNSUPPORTED = (
    "empty", "utf8_bom", "bad_bom", "utf8", "cp932", "unsupported",
)
DECODABLE = (UTF8_BOM, UTF8, CP932)

DECODED_SCHEMA = (
    "file_id string, encoding string, has_bom boolean, has_nul boolean, "
    "n_bytes bigint, text string"
)

RECORDS_SCHEMA = (
    "file_id string, encoding string, has_bom boolean, has_nul boolean, "
    "n_bytes bigint, parse_error string, n_records bigint, header array<string>, "
    "record_no bigint, n_fields int, fields array<string>"
)

# The batch functions below run in Python workers.  Shipping this module's
# code with each task lets jobs run on executors where the package is not
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quoted field, and a quote that opens one; quotes inside plain fields are text.
_QUOTED = re.compile(r'(?:(?<=[,\r\n])|\A)"(?:[^"]++|"")*+"')
_OPENED = re.compile(r'(?:(?<=[,\r\n])|\A)"')
_BARE_CR = re.compile(r"\r(?!\n)")


def classify(content: bytes) -> tuple[str, bool, bool, str | None]:
    """(encoding, has_bom, has_nul, text) of one body.  The text has the BOM
    removed and is otherwise unchanged."""
    has_nul = b"\x00" in content
    if len(content) == 0:
        return EMPTY, False, has_nul, ""
    if content.startswith(BOM):
        try:
            return UTF8_BOM, True, has_nul, content[3:].decode("utf-8")
        except UnicodeDecodeError:
            return BAD_BOM, True, has_nul, None
    try:
        return UTF8, False, has_nul, content.decode("utf-8")
    except UnicodeDecodeError:
        pass
    try:
        return CP932, False, has_nul, content.decode("cp932")
    except UnicodeDecodeError:
        return UNSUPPORTED, False, has_nul, None


def split_records(text: str) -> list[list[str]] | None:
    """CSV records of a decoded body, or None when it cannot be parsed.

    Records end at LF (CRLF counts as LF); double quotes enclose fields that
    may hold commas, doubled quotes and line breaks.  A CR not followed by LF
    outside quotes, or an unclosed quote, makes the body unparsable.  A quote
    inside a field that does not start with one is plain text, and fields may
    have any length.
    """
    outside = _QUOTED.sub("x", text)
    if _OPENED.search(outside) or _BARE_CR.search(outside):
        return None
    csv.field_size_limit(sys.maxsize)  # set here: this runs in Python workers
    try:
        return list(csv.reader(io.StringIO(text)))
    except csv.Error:
        return None


def _rows(batch, *names):
    """The named cells of each row, taken out of the Arrow batch one row at a time: a batch may
    hold thousands of bodies, and copies of all of them would add up."""
    columns = [batch.column(name) for name in names]
    for row in range(batch.num_rows):
        yield [column[row].as_py() for column in columns]


def _decode_batches(batches):
    out, held = [], 0
    for batch in batches:
        for fid, body in _rows(batch, "file_id", "content"):
            body = body or b""
            enc, bom, nul, text = classify(body)
            out.append((fid, enc, bom, nul, len(body), text))
            held += len(text or "")
            if len(out) >= _OUT_BATCH_ROWS or held >= _OUT_BATCH_CHARS:
                yield _arrow_batch(out, _DECODED_ARROW)
                out, held = [], 0
    if out:
        yield _arrow_batch(out, _DECODED_ARROW)


def _arrow_batch(rows, schema):
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_DECODED_ARROW = pa.schema([
    ("file_id", pa.string()), ("encoding", pa.string()), ("has_bom", pa.bool_()),
    ("has_nul", pa.bool_()), ("n_bytes", pa.int64()), ("text", pa.string()),
])

_RECORDS_ARROW = pa.schema([
    ("file_id", pa.string()), ("encoding", pa.string()), ("has_bom", pa.bool_()),
    ("has_nul", pa.bool_()), ("n_bytes", pa.int64()), ("parse_error", pa.string()),
    ("n_records", pa.int64()), ("header", pa.list_(pa.string())),
    ("record_no", pa.int64()), ("n_fields", pa.int32()), ("fields", pa.list_(pa.string())),
])

# Rows and characters after which an Arrow batch is passed on, so many files, or one of
# many or long records, stream out in pieces instead of one huge batch.
_OUT_BATCH_ROWS = 8192
_OUT_BATCH_CHARS = 2 << 20


def _records_batches(batches, keep=(), arrow_schema=_RECORDS_ARROW):
    out, held = [], 0
    for batch in batches:
        for fid, body, *extra in _rows(batch, "file_id", "content", *keep):
            body = body or b""
            for chars, row in _body_rows(fid, body):
                out.append((*row, *extra))
                held += chars
                if len(out) >= _OUT_BATCH_ROWS or held >= _OUT_BATCH_CHARS:
                    yield _arrow_batch(out, arrow_schema)
                    out, held = [], 0
    if out:
        yield _arrow_batch(out, arrow_schema)


def _body_rows(fid, body):
    """One body's rows of ``RECORDS_SCHEMA``, each with the characters it holds."""
    enc, bom, nul, text = classify(body)
    base = (fid, enc, bom, nul, len(body))
    records = split_records(text) if enc in DECODABLE else []
    if enc not in DECODABLE:
        yield 0, (*base, None, None, None, None, None, None)
    elif records is None:
        yield 0, (*base, "DECODE", None, None, None, None, None)
    elif not records:
        yield 0, (*base, None, 0, None, None, None, None)
    else:
        n, header = len(records), records[0]
        repeated = sum(map(len, header))
        for i, rec in enumerate(records, start=1):
            yield repeated + sum(map(len, rec)), (*base, None, n, header, i, len(rec), rec)


def decode_bodies(bodies: DataFrame) -> DataFrame:
    """One row per body: encoding, BOM and NUL flags, byte length and text.

    ``encoding`` is 'empty', 'utf8_bom', 'bad_bom', 'utf8', 'cp932' or
    'unsupported'; text is null when the body does not decode.
    """
    return bodies.select("file_id", "content").mapInArrow(_decode_batches, DECODED_SCHEMA)


def body_records(bodies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every body split into numbered CSV records, with file facts on each row.

    Decodable bodies give one row per record (record_no 1 is the header and
    every row carries the header), or one row with ``parse_error`` 'DECODE'
    when the CSV cannot be parsed, or one row with ``n_records`` 0 when the
    body holds no record.  Other bodies give one row with null record columns.
    So ``coalesce(record_no, 1) = 1`` selects exactly one row per file.
    Columns named in ``keep`` are copied from the body row to each record.
    """
    keep = tuple(keep)
    if not keep:
        return bodies.select("file_id", "content").mapInArrow(_records_batches, RECORDS_SCHEMA)
    kept_schema = bodies.select(*keep).schema
    out_schema = StructType(_spark_records_schema().fields + kept_schema.fields)
    arrow_schema = pa.schema(list(_RECORDS_ARROW) + [
        pa.field(f.name, to_arrow_type(f.dataType)) for f in kept_schema.fields])

    def run(batches):
        return _records_batches(batches, keep, arrow_schema)

    return bodies.select("file_id", "content", *keep).mapInArrow(run, out_schema)


def _spark_records_schema() -> StructType:
    return StructType.fromDDL(RECORDS_SCHEMA)
