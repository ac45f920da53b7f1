"""Records of CSV bodies, and their projection onto the eight site columns.

Every record row carries its file's header, so mapping a field to a column
name is a row-local expression: no join back to a header table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift import config
from civicsift.sources.ingest import DECODABLE, body_records

_BASE_SORTED = sorted(config.BASE_COLUMNS)
_NOTE_SORTED = sorted(config.SITE_COLUMNS)


def field(name: str, header="header", fields="fields") -> Column:
    """The record's field under header name ``name``; null when the header
    has no such name or the record is too short."""
    h, f = F.col(header), F.col(fields)
    return F.get(f, F.array_position(h, F.lit(name)).cast("int") - 1)


def cell(name: str) -> Column:
    """Like ``field`` but '' when absent, as site cells use '' for missing."""
    return F.coalesce(field(name), F.lit(""))


def header_has(name: str) -> Column:
    return F.coalesce(F.array_contains("header", F.lit(name)), F.lit(False))


def header_set_ok() -> Column:
    """The header holds exactly the base columns, optionally plus note.

    Only headers in another order are sorted."""
    s = F.array_sort(F.array_distinct("header"))
    base = F.array(*[F.lit(c) for c in _BASE_SORTED])
    with_note = F.array(*[F.lit(c) for c in _NOTE_SORTED])
    return header_order_ok() | F.coalesce((s == base) | (s == with_note), F.lit(False))


def header_order_ok() -> Column:
    """The header is the base order, with note last when present."""
    base = F.array(*[F.lit(c) for c in config.BASE_COLUMNS])
    with_note = F.array(*[F.lit(c) for c in config.SITE_COLUMNS])
    return F.coalesce((F.col("header") == base) | (F.col("header") == with_note), F.lit(False))


def beyond_record(name: str) -> Column:
    """The header names ``name`` at a position the record does not reach."""
    pos = F.array_position("header", F.lit(name))
    return F.coalesce((pos > 0) & (pos > F.col("n_fields")), F.lit(False))


def site_cells() -> list[Column]:
    return [cell(c).alias(c) for c in config.SITE_COLUMNS]


def is_readable() -> Column:
    """The body decoded and parsed into at least one record."""
    return (
        F.col("encoding").isin(*DECODABLE)
        & F.col("parse_error").isNull()
        & (F.coalesce("n_records", F.lit(0)) > 0)
    )


def records_of(inputs: DataFrame, csv_bodies: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Records of the bodies of the given input files, carrying ``keep``.

    The body table is joined to the (smaller) list of inputs before parsing,
    so only wanted files are decoded and each body crosses into Python once.
    """
    wanted = inputs.select("file_id", *keep)
    bodies = csv_bodies.join(wanted, "file_id", "inner")
    return body_records(bodies, keep)


def csv_records(csv_bodies: DataFrame) -> DataFrame:
    """Numbered CSV records of every decodable, non-empty body without NUL."""
    r = body_records(csv_bodies)
    return (
        r.filter(F.col("encoding").isin(*DECODABLE) & ~F.col("has_nul") & (F.col("n_bytes") > 0))
        .filter(F.col("record_no").isNotNull() | F.col("parse_error").isNotNull())
        .select("file_id", "record_no", "n_fields", "fields", "parse_error")
    )


def project_sites(csv_bodies: DataFrame) -> DataFrame:
    """Data records of files with a valid header, as the eight site columns."""
    r = body_records(csv_bodies)
    r = r.filter(F.col("encoding").isin(*DECODABLE) & ~F.col("has_nul") & (F.col("n_bytes") > 0))
    r = r.filter((F.col("record_no") >= 2) & header_set_ok())
    return r.select("file_id", "record_no", "n_fields", *site_cells(),
                    header_order_ok().alias("header_order_ok"))
