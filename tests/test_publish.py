"""Publishing final lists, linking the registry and snapshots on a small
hand-built tree.  All names are made up for the test."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from civicsift import config
from civicsift.operators import sync, tree
from civicsift.sources.tables import SCHEMAS
from world import file, folder, shortcut

W = config.WRAPPER_FOLDER
UPD1, UPD2 = config.UPDATE_FOLDERS


def _items():
    d = datetime
    return [
        folder("SRC", None, config.SOURCE_ROOT_NAME),
        folder("P1", "SRC", "東京都"),
        folder("C1", "P1", "港区"),
        file("f1", "C1", "港区_normalized_final.csv", modified_at=d(2025, 7, 10)),
        file("b1", "C1", "港区_normalized.csv"),
        folder("U1", "C1", UPD1), folder("U2", "C1", UPD2),
        file("u1", "U1", "港区_normalized_final_upd.csv", modified_at=d(2025, 7, 11)),
        file("u2", "U2", "港区_normalized_final_upd.csv", modified_at=d(2025, 7, 12)),
        folder("C2", "P1", "新宿区 "),
        file("f2", "C2", "新宿区_normalized_final.csv　"),
        folder("WR", "SRC", W), folder("P2", "WR", "大阪府"), folder("C3", "P2", "北区"),
        file("f3", "C3", "北区_normalized_final.csv"),
        folder("P3", "SRC", "神奈川県"), folder("W3", "P3", W), folder("C4", "W3", "葉山町"),
        file("f4", "C4", "葉山町_normalized_final.csv"),
        folder("P4", "SRC", "京都府"), folder("C5", "P4", "京都市"),
        file("f5", "C5", "京都市_normalized_final.csv", modified_at=d(2025, 7, 1)),
        shortcut("s5", "C5", "京都市_normalized_final_upd.csv", "f5"),
        file("t5", "C5", "京都市_normalized_final_upd.csv", trashed=True),
        folder("DST", None, config.DEST_ROOT_NAME),
        folder("DP1", "DST", "東京都"), folder("DC1", "DP1", "港区"),
        file("d1", "DC1", "港区_normalized_final.csv", modified_at=d(2025, 7, 1)),
        folder("DP4", "DST", "京都府"), folder("DC5", "DP4", "京都市"),
        file("d5", "DC5", "京都市_normalized_final.csv", modified_at=d(2025, 7, 1)),
    ]


def _df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else _items(), SCHEMAS["drive_items"])


def test_select_publishable(spark):
    got = {tuple(r.dest_path): (r.source_id, r.file_type)
           for r in sync.select_publishable(_df(spark)).collect()}
    assert got == {
        ("東京都", "港区", "港区_normalized_final.csv"): ("f1", "final"),
        ("東京都", "港区", "港区_normalized_final_upd.csv"): ("u2", "final_upd"),
        ("東京都", "新宿区", "新宿区_normalized_final.csv"): ("f2", "final"),
        (W, "大阪府", "北区", "北区_normalized_final.csv"): ("f3", "final"),
        ("京都府", "京都市", "京都市_normalized_final.csv"): ("f5", "final"),
    }


def test_publish_plan_and_second_run_changes_nothing(spark):
    items = _df(spark)
    plan = {tuple(r.dest_path)[-1]: (r.action, r.reason, r.existing_id)
            for r in sync.publish_final_files(items).collect()}
    assert plan["港区_normalized_final.csv"] == ("overwrite", "newer", "d1")
    assert plan["京都市_normalized_final.csv"] == ("skip", "not_newer", "d5")
    assert plan["新宿区_normalized_final.csv"] == ("new", "no_dest", None)
    missing = {tuple(r.path) for r in sync.missing_dest_folders(items).collect()}
    assert missing == {("東京都", "新宿区"), (W,), (W, "大阪府"), (W, "大阪府", "北区")}
    # The applied catalog is a new table version: materialise it, as a run
    # that writes it would, before planning against it.
    after = sync.apply_publish_plan(items).withColumn(
        "shortcut_target", F.lit(None).cast("string")).checkpoint(eager=True)
    again = sync.publish_final_files(after).collect()
    assert len(again) == 5
    assert {r.action for r in again} == {"skip"}
    assert sync.missing_dest_folders(after).count() == 0
    stats = {r.file_type: (r.total, r.copied, r.skipped)
             for r in sync.sync_stats(sync.publish_final_files(items)).collect()}
    assert stats == {"final": (4, 3, 1), "final_upd": (1, 1, 0)}


def test_snapshot_and_resume(spark):
    items = _df(spark)
    at = datetime(2026, 1, 2, 3, 4, 5)
    snap = tree.snapshot_tree(items, spark.createDataFrame([], SCHEMAS["csv_bodies"]), "P1", at)
    rows = {r.source_id: tuple(r.snapshot_path) for r in snap.collect()}
    label = "東京都_backup_20260102_030405"
    assert rows["P1"] == (label,)
    assert rows["C1"] == (label, "港区")
    assert rows["u2"] == (label, "港区", UPD2, "港区_normalized_final_upd.csv")
    assert set(rows) == {"P1", "C1", "f1", "b1", "U1", "U2", "u1", "u2", "C2", "f2"}
    ledger = spark.createDataFrame([("C1", at), ("f1", at), ("gone", at)], SCHEMAS["backup_ledger"])
    pending = {r.source_id for r in tree.resume_snapshot(
        items, spark.createDataFrame([], SCHEMAS["csv_bodies"]), ledger, "P1", at).collect()}
    assert pending == set(rows) - {"C1", "f1"}
    assert tree.snapshot_tree(items, spark.createDataFrame([], SCHEMAS["csv_bodies"]),
                              "f1", at).count() == 0


def test_second_publish_on_odd_tables_skips_everything(spark, odd_dir):
    from civicsift.sources.tables import read_table
    items = read_table(spark, odd_dir, "drive_items")
    # The applied catalog is a new table version; materialise it before planning.
    after = sync.apply_publish_plan(items).withColumn(
        "shortcut_target", F.lit(None).cast("string")).checkpoint(eager=True)
    assert after.count() == after.select("id").distinct().count()
    again = sync.publish_final_files(after)
    assert again.count() == sync.publish_final_files(items).count()
    assert again.filter(F.col("action") != "skip").count() == 0
    assert sync.missing_dest_folders(after).count() == 0
