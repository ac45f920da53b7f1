"""Reports on hand-built tables with known answers.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from civicsift import config
from civicsift.operators import consolidate, discovery, sync
from civicsift.operators.records import project_sites
from tests.world import HEADER, HEADER_NOTE, World, body, file, folder


def _line(n, lat="35.1", pref="東京都", city="青市", address=None):
    return f"{pref},{city},{n},{address or f'本町{n}'},第{n}会館,{lat},139.1"


def test_append_files_are_ranked_by_name_across_dates(spark):
    w = World(spark).group(2, "東京都", "青市", "G1").group(3, "東京都", "赤市", "G1")
    names = [f"青市_normalized_{day}{more}append.csv" for day in ("", "2", "20250101", "20250102", "20250102x", "😀", "｡")
             for more in ("", "_", "_b", "_a")]
    w.items += [file(f"F{i:02}", "G1", name) for i, name in enumerate(names)]
    w.items += [file("A", "G1", names[9]), file("B", "G1", "青市_normalized.csv"), file("C", "G1", "other.csv")]
    found = discovery.discover_inputs(w.df("sheet_rows"), w.df("drive_items")).collect()
    ranked = [r.file_id for r in sorted(found, key=lambda r: r.file_rank)]
    appends = sorted([(name, f"F{i:02}") for i, name in enumerate(names)] + [(names[9], "A")])
    assert ranked == ["B"] + [i for _, i in appends]
    assert sorted(r.file_rank for r in found) == list(range(len(names) + 2))


def test_fetch_by_name(spark):
    w = World(spark)
    w.items += [folder("D", "ROOT", "list.csv"), file("1", "D", "LIST.csv"), file("2", "D", "List.csv"),
                file("3", "D", "A.csv", trashed=True), file("4", "D", "b.csv"), folder("5", "D", "c.csv")]
    w.bodies = [("1", b"x"), ("2", b"y"), ("3", b"z")]
    wanted = spark.createDataFrame([("D", n) for n in ("list.CSV", "a.csv", "B.csv", "c.csv", " list.csv")], "folder_id string, filename string")
    got = {r.filename: (r.file_id, r.content and bytes(r.content), r.status)
           for r in discovery.fetch_by_name(w.df("drive_items"), w.df("csv_bodies"), wanted).collect()}
    assert got == {"list.CSV": ("1", b"x", "ok"), "B.csv": ("4", None, "no_body"),
                   **dict.fromkeys(("a.csv", "c.csv", " list.csv"), (None, None, "not_found"))}


def test_project_sites_follows_each_files_header(spark):
    w = World(spark)
    w.bodies = [("F1", body("name,prefecture,city,number,address,long,lat", "館,東京都,青市,1, 本町 ,139,35,extra", "館")),
                ("F2", body(HEADER_NOTE, "東京都,青市,1,本町,館,35,139,n")), ("F3", body(HEADER + ",other", "1"))]
    rows = {(r.file_id, r.record_no): tuple(r)[2:] for r in project_sites(w.df("csv_bodies")).collect()}
    assert rows == {("F1", 2): (8, "東京都", "青市", "1", " 本町 ", "館", "35", "139", "", False),
                    ("F1", 3): (1, "", "", "", "", "館", "", "", "", False),
                    ("F2", 2): (8, "東京都", "青市", "1", "本町", "館", "35", "139", "n", True)}


def test_merge_findings(spark):
    w = World(spark)
    for n, city in enumerate("甲乙丙丁", 2):
        w.group(n, "東京都", city, f"G{n}")
    w.csv("F1", "G3", "乙_normalized.csv", body("a,b", "1,2")).csv("F2", "G3", "乙_normalized_append.csv", body(HEADER, _line(1)))
    w.csv("F3", "G4", "丙_normalized.csv", body(HEADER)).csv("F4", "G4", "丙_normalized_append.csv", b"")
    w.csv("F5", "G5", "丁_normalized.csv", body(HEADER, _line(1)))
    got = {tuple(r)[1:] for r in consolidate.check_merge_inputs(w.df("sheet_rows"), w.df("drive_items"), w.df("csv_bodies")).collect()}
    assert got == {("甲", None, "NO_INPUT", "ERROR"), ("乙", "F1", "NO_COORD_COLUMNS", "ERROR"),
                   ("乙", "F2", "HEADER_MISMATCH", "WARNING"), ("丙", "F4", "UNREADABLE", "ERROR"), ("丙", None, "NO_ROWS", "ERROR")}


def test_registry_coverage(spark):
    w = World(spark).group(2, "東京都", "青市", "G1").group(3, "東京都", "赤市", "G2", status="")
    w.sheet.append((4, " 東京都", "黒市 ", None, None, None))
    w.items += [file("F1", "G1", "青市_normalized.csv"), file("F2", "G1", "青市_normalized_1append.csv"),
                file("F3", "G1", " 青市_normalized_final.csv"), file("F4", "G2", "赤市_normalized_final.csv", trashed=True)]
    w.items += [folder("DEST", None, config.DEST_ROOT_NAME), folder("DP", "DEST", "東京都"), folder("DC", "DP", "青市")]

    def coverage():
        return {r.row_num: tuple(r)[3:] for r in sync.registry_coverage(w.df("sheet_rows"), w.df("drive_items")).collect()}

    assert coverage() == {2: ("G1", True, 1, True, False), 3: ("G2", False, 0, False, False), 4: (None, False, 0, False, False)}
    w.items.append(file("COPY", "DC", "青市_normalized_final.csv", modified_at=datetime(2026, 1, 1)))
    assert coverage()[2] == ("G1", True, 1, True, True)
