"""File, header, row and duplicate checks with their severities."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicsift.operators import validation
from civicsift.plans.runs import ValidationRun
from world import HEADER, HEADER_NOTE, World, body

PREF, CITY = "東京都", "港区"


def _records(spark, content: bytes, exempt: bool = False, name=None):
    w = World(spark).group(2, PREF, CITY, "F1")
    w.csv("f", "F1", name or f"{CITY}_normalized.csv", content)
    if exempt:
        w.exempt.append((PREF, CITY))
    t = w.tables()
    return validation.validation_records(t["sheet_rows"], t["drive_items"], t["csv_bodies"],
                                         t["exemptions"])


def _row_issues(recs):
    out = validation.check_rows(recs).unionByName(
        validation.flag_duplicate_sites(recs).select(
            "group_pref", "group_city", "file_id", "record_no",
            F.lit("DUPLICATE").alias("rule"), "severity"))
    return sorted((r.record_no, r.rule, r.severity) for r in out.collect())


def _file(recs):
    return validation.check_file_bodies(recs).first()


def test_nul_body_is_rejected(spark):
    r = _file(_records(spark, body(HEADER, "a\x00")))
    assert (r.rule, r.severity, r.ok) == ("NUL", "ERROR", False)


def test_bom_body_is_ok_with_flag(spark):
    recs = _records(spark, body(HEADER, f"{PREF},{CITY},1,芝1,会場,35.6,139.7", bom=True))
    r = _file(recs)
    assert (r.rule, r.severity, r.ok, r.has_bom) == ("BOM", "INFO", True, True)
    assert _row_issues(recs) == []


def test_empty_body_and_exempt_softening(spark):
    r = _file(_records(spark, b""))
    assert (r.rule, r.severity) == ("EMPTY", "ERROR")
    r = _file(_records(spark, b"", exempt=True))
    assert (r.rule, r.severity) == ("EMPTY", "WARNING")


def test_unknown_header(spark):
    recs = _records(spark, body("foo,bar", "1,2"))
    h = validation.check_headers(recs).first()
    assert (h.rule, h.severity) == ("HEADER", "ERROR")
    recs = _records(spark, body("foo,bar", "1,2"), exempt=True)
    assert validation.check_headers(recs).first().severity == "WARNING"


def test_reordered_header_is_information_only(spark):
    hdr = "prefecture,city,number,address,name,note,lat,long"
    recs = _records(spark, body(hdr, f"{PREF},{CITY},1,芝1,会場,,35.6,139.7"))
    h = validation.check_headers(recs).first()
    assert (h.rule, h.severity) == ("HEADER_ORDER", "INFO")
    assert _row_issues(recs) == []


def test_owner_mismatch(spark):
    recs = _records(spark, body(HEADER, f"大阪府,大阪市,1,梅田1,会場,34.7,135.5"))
    assert _row_issues(recs) == [(2, "OWNER", "ERROR")]


def test_duplicates_after_first(spark):
    rows = [f"{PREF},{CITY},1,芝1,会場,35.6,139.7", f"{PREF},{CITY},1,芝1,会場,35.7,139.8",
            f"{PREF},{CITY},1,芝1,会場,35.8,139.9", f"{PREF},{CITY},1,芝1,会場B,35.6,139.7"]
    recs = _records(spark, body(HEADER, *rows))
    assert _row_issues(recs) == [(3, "DUPLICATE", "ERROR"), (4, "DUPLICATE", "ERROR")]


def test_empty_key_part_or_case_difference_is_no_duplicate(spark):
    rows = [f"{PREF},{CITY},,芝1,会場,35.6,139.7", f"{PREF},{CITY},,芝1,会場,35.6,139.7",
            f"{PREF},{CITY},2,芝1,Hall,35.6,139.7", f"{PREF},{CITY},2,芝1,hall,35.6,139.7"]
    assert _row_issues(_records(spark, body(HEADER, *rows))) == []


def test_bad_coordinates_do_not_count_as_duplicates(spark):
    rows = [f"{PREF},{CITY},1,芝1,会場,,", f"{PREF},{CITY},1,芝1,会場,abc,139"]
    assert _row_issues(_records(spark, body(HEADER, *rows))) == [
        (2, "COORDS", "ERROR"), (3, "COORDS", "ERROR")]


def test_excused_and_exempt_coordinates_are_information(spark):
    rows = [f"{PREF},{CITY},1,芝1,会場,,,削除", f"{PREF},{CITY},2,芝2,会場,,,"]
    assert _row_issues(_records(spark, body(HEADER_NOTE, *rows))) == [
        (2, "COORDS", "INFO"), (3, "COORDS", "ERROR")]
    rows = [f"{PREF},{CITY},1,芝1,会場,,"]
    assert _row_issues(_records(spark, body(HEADER, *rows), exempt=True)) == [(2, "COORDS", "INFO")]


def test_blank_line_and_one_field_row(spark):
    content = f"{HEADER}\n\nx\n".encode()
    assert _row_issues(_records(spark, content)) == [(2, "ARITY", "ERROR"), (3, "ARITY", "ERROR")]


def test_seven_fields_under_note_header_skip_row_checks(spark):
    rows = [f"{PREF},別の市,1,芝1,会場,abc,139"]
    assert _row_issues(_records(spark, body(HEADER_NOTE, *rows))) == []


def test_two_owner_fields_only(spark):
    rows = [f"{PREF},{CITY}"]
    assert _row_issues(_records(spark, body(HEADER, *rows))) == [
        (2, "ARITY", "ERROR"), (2, "SHORT_ROW", "ERROR")]


def test_file_status_next_steps(spark):
    w = World(spark).group(2, PREF, CITY, "F1")
    w.csv("good", "F1", f"{CITY}_normalized.csv", body(HEADER, f"{PREF},{CITY},1,a,b,35,139"))
    w.csv("sjis", "F1", f"{CITY}_normalized_20250701append.csv",
          body(HEADER, f"{PREF},{CITY},2,a,b,35,139", encoding="cp932"))
    w.csv("bad", "F1", f"{CITY}_normalized_20250702append.csv",
          body(HEADER_NOTE, f"{PREF},{CITY},3,a,b,,,不明"))
    t = w.tables()
    recs = validation.validation_records(t["sheet_rows"], t["drive_items"], t["csv_bodies"],
                                         t["exemptions"])
    got = {r.file_id: (r.ok, r.bad_coords, r.all_excused, r.next_step)
           for r in validation.file_status(recs).collect()}
    assert got == {"good": (True, False, False, "none"), "sjis": (True, False, False, "transcode"),
                   "bad": (False, True, True, "report")}
    notice = validation.file_coords_notice(recs).first()
    assert (notice.file_id, notice.severity, notice.n_bad) == ("bad", "INFO", 1)


def test_validation_run_plans_and_skips(spark):
    from datetime import datetime
    w = World(spark).group(2, PREF, CITY, "F1")
    w.csv("old", "F1", f"{CITY}_normalized.csv", body(HEADER, f"{PREF},{CITY},1,a,b,35,139"),
          modified_at=datetime(2025, 6, 1))
    w.csv("new", "F1", f"{CITY}_normalized_20250801append.csv", b"",
          modified_at=datetime(2025, 8, 1))
    w.csv("del", "F1", "古い一覧_削除希望.csv", b"x\n")
    t = w.tables()
    run = ValidationRun(t["sheet_rows"], t["drive_items"], t["csv_bodies"], t["exemptions"],
                        cutoff_jst="20250701")
    rules = sorted((r.file_id, r.rule) for r in run.issues().collect())
    assert rules == [("del", "DELETE_REQUESTED"), ("new", "EMPTY"), ("old", "SKIPPED_OLD")]
    s = run.summary().first()
    assert (s.groups, s.files_checked, s.files_skipped, s.errors, s.infos,
            s.deletions_requested, s.deletions_applied) == (1, 1, 1, 1, 2, 1, 0)


def test_records_told_faultless_have_no_issue(spark):
    """Most records are passed over at first sight; none of them may have an issue."""
    good = [f"{PREF},{CITY},{i},本町{i},会場,35.5,139.6" for i in range(5)]
    bad = ["大阪府,北区,1,a,b,35.5,139.6", f"{PREF},{CITY},1,a,b,x,139.6", f"{PREF},{CITY},1,a,b,35.5", f"{PREF},{CITY},1,a,b,,"]
    records = validation.accepted_data_records(_records(spark, body(HEADER, *good, *bad)))
    has_issue = F.size(F.filter(validation.row_issues(), lambda x: x.isNotNull())) > 0
    told = records.select(validation._faultless().alias("faultless"), has_issue.alias("issue")).collect()
    assert sorted((r.faultless, r.issue) for r in told) == [(False, True)] * 4 + [(True, False)] * 5
