"""Validation of input files: body, header, row and duplicate checks.

All checks work on one records table (one row per CSV record, each carrying
its file's facts, group and exemption flag), so every check is a filter,
a row-local expression or a window inside one file.  Findings become rows
with a rule and a severity instead of log lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicsift import config
from civicsift.functions.text import is_valid_coordinate
from civicsift.operators import discovery
from civicsift.operators.records import (
    beyond_record, cell, field, header_has, header_order_ok, header_set_ok, records_of,
)
from civicsift.sources.ingest import BAD_BOM, CP932, UNSUPPORTED, UTF8_BOM

REJECTING_BODY_RULES = ("NUL", "EMPTY", "DECODE", "ENCODING")
ROW_RULES = ("ARITY", "OWNER", "SHORT_ROW", "COORDS", "DUPLICATE")

_GROUP = ("group_pref", "group_city")


def _soft(exempt: Column, strict: str = config.ERROR, soft: str = config.WARNING) -> Column:
    return F.when(exempt, F.lit(soft)).otherwise(F.lit(strict))


def exempt_inputs(sheet_rows: DataFrame, drive_items: DataFrame,
                  exemptions: DataFrame, inputs: DataFrame | None = None) -> DataFrame:
    """Validation inputs (default: every target's) with the group's
    exemption flag."""
    if inputs is None:
        inputs = discovery.validation_inputs(sheet_rows, drive_items)
    ex = (
        exemptions.select(F.col("prefecture").alias("group_pref"),
                          F.col("city").alias("group_city"))
        .distinct().withColumn("exempt", F.lit(True))
    )
    # The exemption list is a short hand-kept list that does not grow.
    return (
        inputs.join(F.broadcast(ex), list(_GROUP), "left")
        .withColumn("exempt", F.coalesce("exempt", F.lit(False)))
    )


def validation_records(sheet_rows, drive_items, csv_bodies, exemptions) -> DataFrame:
    """Records of every validation input, with group and exemption flag."""
    inputs = exempt_inputs(sheet_rows, drive_items, exemptions)
    recs = records_of(inputs, csv_bodies, keep=("group_pref", "group_city", "exempt"))
    # Several checks read the same records; parse the bodies once per run.
    return recs.persist(StorageLevel.MEMORY_AND_DISK)


def _file_rows(records: DataFrame) -> DataFrame:
    """Exactly one row per file: its header record or its only row."""
    return records.filter(F.coalesce("record_no", F.lit(1)) == 1)


def body_rule() -> Column:
    return (
        F.when(F.col("has_nul"), F.lit("NUL"))
        .when((F.col("n_bytes") == 0) | (F.col("n_records") == 0), F.lit("EMPTY"))
        .when((F.col("encoding") == BAD_BOM) | (F.col("parse_error") == "DECODE"), F.lit("DECODE"))
        .when(F.col("encoding") == UNSUPPORTED, F.lit("ENCODING"))
        .when(F.col("encoding") == CP932, F.lit("SHIFT_JIS"))
        .when(F.col("encoding") == UTF8_BOM, F.lit("BOM"))
    )


def _with_file_verdicts(df: DataFrame) -> DataFrame:
    """Adds body_rule, body_ok, header_rule and header_ok to record rows."""
    rule = body_rule()
    body_ok = ~F.coalesce(rule.isin(*REJECTING_BODY_RULES), F.lit(False))
    has_records = F.coalesce(F.col("n_records"), F.lit(0)) > 0
    parses = F.col("encoding").isin(UTF8_BOM, "utf8", CP932) & F.col("parse_error").isNull() & has_records
    header_rule = (
        F.when(~parses, F.lit(None))
        .when(~header_set_ok(), F.lit("HEADER"))
        .when(~header_order_ok(), F.lit("HEADER_ORDER"))
    )
    return (
        df.withColumn("body_rule", rule)
        .withColumn("body_ok", body_ok)
        .withColumn("parses", parses)
        .withColumn("header_rule", header_rule)
        .withColumn("header_ok", body_ok & parses & F.coalesce(header_rule != "HEADER", F.lit(True)))
    )


def check_file_bodies(records: DataFrame) -> DataFrame:
    """One row per input file with a body: the first body rule that applies."""
    f = _with_file_verdicts(_file_rows(records))
    rule = F.col("body_rule")
    severity = (
        F.when(rule.isin(*REJECTING_BODY_RULES), _soft(F.col("exempt")))
        .when(rule == "SHIFT_JIS", F.lit(config.WARNING))
        .when(rule == "BOM", F.lit(config.INFO))
    )
    return f.select(
        *_GROUP, "file_id", rule.alias("rule"), severity.alias("severity"),
        F.col("body_ok").alias("ok"),
        F.col("encoding").isin(UTF8_BOM, BAD_BOM).alias("has_bom"),
    )


def check_headers(records: DataFrame) -> DataFrame:
    """One row per readable input: HEADER, HEADER_ORDER or null."""
    f = _with_file_verdicts(_file_rows(records)).filter(F.col("parses"))
    rule = F.col("header_rule")
    severity = (
        F.when(rule == "HEADER", _soft(F.col("exempt")))
        .when(rule == "HEADER_ORDER", F.lit(config.INFO))
    )
    return f.select(*_GROUP, "file_id", rule.alias("rule"), severity.alias("severity"), "header")


def accepted_data_records(records: DataFrame) -> DataFrame:
    """Data records of files whose body and header pass."""
    return _with_file_verdicts(records).filter(
        F.col("header_ok") & (F.col("record_no") >= 2))


def coords_valid() -> Column:
    return is_valid_coordinate(field("lat")) & is_valid_coordinate(field("long"))


def row_issues() -> Column:
    """Array of the row-level issues of a data record, in check order, as
    ``struct(rule, severity)`` values (nulls for rules that do not apply)."""
    n, w = F.col("n_fields"), F.size("header")
    exempt = F.col("exempt")
    skip = (w == 8) & (n == 7)
    arity = n != w
    stop = arity & (n < 2)
    owner = (cell("prefecture") != F.col("group_pref")) | (cell("city") != F.col("group_city"))
    short = beyond_record("lat") | beyond_record("long") | beyond_record("address") | beyond_record("note")
    excused = cell("note").isin(*config.EXCUSING_NOTES)

    def issue(cond, rule, severity):
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), severity.alias("severity")))

    return F.array(
        issue(~skip & arity, "ARITY", _soft(exempt)),
        issue(~skip & ~stop & owner, "OWNER", _soft(exempt)),
        issue(~skip & ~stop & short, "SHORT_ROW", F.lit(config.ERROR)),
        issue(~skip & ~stop & ~short & ~coords_valid(), "COORDS",
              F.when(excused | exempt, F.lit(config.INFO)).otherwise(F.lit(config.ERROR))),
    )


def _faultless() -> Column:
    """True for records that ``row_issues`` finds nothing in, told without building its array:
    full width, the group's own, with valid coordinates.  Most records are."""
    own = (cell("prefecture") == F.col("group_pref")) & (cell("city") == F.col("group_city"))
    return F.coalesce((F.col("n_fields") == F.size("header")) & own & coords_valid(), F.lit(False))


def check_rows(records: DataFrame) -> DataFrame:
    """Row-level issues: ARITY, OWNER, SHORT_ROW and COORDS, in check order."""
    d = accepted_data_records(records).filter(~_faultless())
    return (
        d.select(*_GROUP, "file_id", "record_no",
                 F.explode(F.filter(row_issues(), lambda x: x.isNotNull())).alias("i"))
        .select(*_GROUP, "file_id", "record_no", "i.rule", "i.severity")
    )


def _duplicate_eligible() -> Column:
    return (
        (F.col("n_fields") == F.size("header")) & coords_valid()
        & (cell("number") != "") & (cell("name") != "") & (cell("address") != "")
    )


def _duplicate_window() -> Window:
    return Window.partitionBy(*_GROUP, "file_id", "_number", "_name", "_address")


def _site_key_columns() -> list[Column]:
    return [cell("number").alias("_number"), cell("name").alias("_name"),
            cell("address").alias("_address")]


def flag_duplicate_sites(records: DataFrame) -> DataFrame:
    """Repeats of (number, name, address) within a file after the first,
    among complete rows with valid coordinates.  The window key includes the
    site key, so even a very large file spreads over many tasks."""
    d = accepted_data_records(records)
    d = d.filter(_duplicate_eligible()).select(
        *_GROUP, "file_id", "record_no", "exempt", *_site_key_columns())
    return (
        d.withColumn("first_record_no", F.min("record_no").over(_duplicate_window()))
        .filter(F.col("record_no") > F.col("first_record_no"))
        .select(*_GROUP, "file_id", "record_no", "first_record_no",
                _soft(F.col("exempt")).alias("severity"))
    )


def _bad_coord_records(records: DataFrame) -> DataFrame:
    """Data records of header-passing files lacking or with invalid lat/long."""
    d = accepted_data_records(records)
    return d.filter(~coords_valid())


def file_status(records: DataFrame, mode: str = "check") -> DataFrame:
    """Per input file: ok, bad coordinates, all excused and the next step.

    One pass over the data records: the duplicate window marks repeats, and
    a single aggregation per file counts row issues, bad coordinates and
    unexcused bad rows; the file's own verdicts come from its header row.
    """
    if mode not in ("check", "update"):
        raise ValueError("mode must be 'check' or 'update'")
    files = _with_file_verdicts(_file_rows(records)).select(
        *_GROUP, "file_id", "encoding", "body_ok", "header_ok", "header_rule",
        header_has(config.NOTE_COLUMN).alias("has_note"))
    data = accepted_data_records(records).select(
        *_GROUP, "file_id", "record_no", *_site_key_columns(),
        _duplicate_eligible().alias("_eligible"),
        (~_faultless() & (F.size(F.filter(row_issues(), lambda x: x.isNotNull())) > 0)).alias("_issue"),
        (~coords_valid()).alias("_bad"),
        ((F.array_position("header", F.lit(config.NOTE_COLUMN)) <= F.col("n_fields"))
         & ~cell("note").isin(*config.EXCUSING_NOTES)).alias("_unexcused"),
    )
    # Only eligible rows take part in the duplicate rule; others get their
    # own window partition through the record number.
    key_rn = F.when(F.col("_eligible"), F.lit(None).cast("bigint")).otherwise(F.col("record_no"))
    first = F.min("record_no").over(Window.partitionBy(
        *_GROUP, "file_id", "_number", "_name", "_address", "_eligible", key_rn.alias("_k")))
    data = data.withColumn("_dup", F.col("_eligible") & (F.col("record_no") > first))
    per_file = data.groupBy(*_GROUP, "file_id").agg(
        F.max(F.col("_issue") | F.col("_dup")).alias("_row_issue"),
        F.count_if("_bad").alias("n_bad"),
        F.count_if(F.col("_bad") & F.col("_unexcused")).alias("_n_unexcused"),
    )
    j = files.join(per_file, [*_GROUP, "file_id"], "left")
    bad_coords = F.coalesce(F.col("n_bad"), F.lit(0)) > 0
    ok = F.col("body_ok") & F.col("header_ok") & ~F.coalesce("_row_issue", F.lit(False))
    all_excused = F.col("has_note") & bad_coords & (F.coalesce("_n_unexcused", F.lit(0)) == 0)
    transcode = F.col("body_ok") & F.col("encoding").isin(UTF8_BOM, CP932)
    next_step = (
        F.when(bad_coords, F.lit("report" if mode == "check" else "repair"))
        .when(transcode, F.lit("transcode"))
        .otherwise(F.lit("none"))
    )
    return j.select(
        *_GROUP, "file_id", ok.alias("ok"), bad_coords.alias("bad_coords"),
        all_excused.alias("all_excused"), next_step.alias("next_step"),
    )


def file_coords_notice(records: DataFrame) -> DataFrame:
    """One notice per non-exempt file with bad coordinates; INFO when every
    bad row reaching the note column is noted as removed or unknown."""
    bad = _bad_coord_records(records).filter(~F.col("exempt"))
    note_reach = F.array_position("header", F.lit(config.NOTE_COLUMN)) <= F.col("n_fields")
    unexcused = note_reach & ~cell("note").isin(*config.EXCUSING_NOTES)
    agg = bad.groupBy(*_GROUP, "file_id").agg(
        F.count("*").alias("n_bad"),
        F.count_if(unexcused).alias("_n_unexcused"),
        F.first(header_has(config.NOTE_COLUMN)).alias("_has_note"),
    )
    severity = F.when(F.col("_has_note") & (F.col("_n_unexcused") == 0), F.lit(config.INFO)) \
        .otherwise(F.lit(config.WARNING))
    return agg.select(*_GROUP, "file_id", severity.alias("severity"), "n_bad")


def issues(records: DataFrame) -> DataFrame:
    """Every finding of a validation run as one table.

    Columns: group_pref, group_city, file_id, record_no, rule, severity.
    """
    body = check_file_bodies(records).filter(F.col("rule").isNotNull()).select(
        *_GROUP, "file_id", F.lit(None).cast("bigint").alias("record_no"), "rule", "severity")
    head = check_headers(records).filter(F.col("rule").isNotNull()).select(
        *_GROUP, "file_id", F.lit(None).cast("bigint").alias("record_no"), "rule", "severity")
    rows = check_rows(records)
    dups = flag_duplicate_sites(records).select(
        *_GROUP, "file_id", "record_no", F.lit("DUPLICATE").alias("rule"), "severity")
    notice = file_coords_notice(records).select(
        *_GROUP, "file_id", F.lit(None).cast("bigint").alias("record_no"),
        F.lit("FILE_COORDS").alias("rule"), "severity")
    return body.unionByName(head).unionByName(rows).unionByName(dups).unionByName(notice)
