"""Versions of polling places, coordinates against other sources, and restoring a tree.

All lists, points and folders here are made up for the tests."""

from __future__ import annotations

from itertools import groupby

from civicsift.operators import consolidate, restore
from civicsift.plans import jobs
from world import World, file, folder


def _records(w):
    return consolidate.merge_records(w.df("sheet_rows"), w.df("drive_items"), w.df("csv_bodies"))


def test_site_history_matches_a_plain_model(spark, sf_small):
    records = jobs._merge_records(spark, sf_small)
    rows = [r for r in consolidate.site_union(records).collect() if r.lat and r.long and r.number and r.name]
    rows.sort(key=lambda r: (r.row_num, r.number, r.name, r.file_rank, r.record_no))
    expected, cells = {}, ("address", "lat", "long", "note")
    for site, held in groupby(rows, key=lambda r: (r.row_num, r.number, r.name)):
        runs = [list(g) for _, g in groupby(held, key=lambda r: tuple(r[c] for c in cells))]
        for n, run in enumerate(runs):
            changed = [c for c in cells if n and run[0][c] != runs[n - 1][0][c]]
            expected[(*site, n + 1)] = (run[0].file_id, run[0].record_no, len(run), *(run[0][c] for c in cells), changed, n + 1 == len(runs))
    got = consolidate.site_history(records).collect()
    assert len(got) == len(expected) and any(key[3] > 1 for key in expected)
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == expected


def test_a_tree_goes_back_to_its_snapshot(spark):
    w = World(spark)
    w.items += [folder("A", "ROOT", "a"), folder("B", "ROOT", "b"), file("lost", "A", "lost.csv"), file("moved", "A", "moved.csv"),
                file("edited", "B", "edited.csv", size=1), file("same", "B", "same.csv"), file("unrecorded", "B", "x.csv"), folder("C", "B", "c")]
    w.changes = [folder("A", "ROOT", "a", trashed=True), file("moved", "B", "renamed.csv"), file("edited", "B", "edited.csv", size=2),
                 file("unrecorded", "B", "y.csv"), file("new", "B", "new.csv")]
    w.ledger = [(i, None) for i in ("lost", "moved", "edited", "same", "C", "ROOT", "gone", "lost")]
    w.bodies = [("lost", b"x")]
    items, changes = w.df("drive_items"), w.df("drive_changes")
    plan = restore.restore_plan(items, changes, w.df("backup_ledger"), w.df("csv_bodies"), "ROOT")
    got = {r.id: (r.actions, r.path, r.has_body) for r in plan.collect()}
    assert got == {"lost": (["restore"], ["a", "lost.csv"], True), "moved": (["move", "rename"], ["a", "moved.csv"], False),
                   "edited": (["revert"], ["b", "edited.csv"], False)}
    after = restore.restored_inventory(items, changes, plan, "ROOT")
    rows = {r.id: r for r in after.collect()}
    assert after.count() == len(rows) == len(w.items) + 1
    assert not rows["A"].trashed and rows["moved"].parent_id == "A" and rows["edited"].size == 1 and rows["unrecorded"].name == "y.csv"
    nothing = spark.createDataFrame([], changes.schema)
    assert restore.restore_plan(after, nothing, w.df("backup_ledger"), w.df("csv_bodies"), "ROOT").count() == 0
