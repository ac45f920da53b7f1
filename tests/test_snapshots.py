"""Snapshot updates: what needs copying, and copying it in steps that survive a stop.

All items and bodies here are made up for the tests."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from civicsift import config
from civicsift.operators import tree
from civicsift.plans import jobs, snapshots
from civicsift.sources.tables import BACKUP_LEDGER, CSV_BODIES, DRIVE_ITEMS, read_table
from world import file, folder, shortcut

T1, T2, T3 = datetime(2025, 8, 1), datetime(2025, 9, 1), datetime(2025, 10, 1)


def _model(items, changes, ledger, root_id, skip_shortcuts=False):
    """Expected (id, action) pairs by a plain walk."""
    now = {i["id"]: i for i in items} | {i["id"]: i for i in changes}
    root = now.get(root_id)
    if root is None or root["mime_type"] != config.FOLDER_MIME:
        return set()
    below = defaultdict(list)
    for item in now.values():
        below[item["parent_id"]].append(item)
    found, stack = {root_id: root}, [root]
    while stack:
        for item in below[stack.pop()["id"]]:
            if item["trashed"] or item["id"] in found or (skip_shortcuts and item["mime_type"] == config.SHORTCUT_MIME):
                continue
            found[item["id"]] = item
            if item["mime_type"] == config.FOLDER_MIME:
                stack.append(item)
    done = {}
    for entry in ledger:
        done[entry["id"]] = max(entry["done_at"], done.get(entry["id"], entry["done_at"]))
    out = {(i, "remove") for i in done if i not in found}
    for i, item in found.items():
        if i not in done:
            out.add((i, "add"))
        elif item["modified_at"] is None or item["modified_at"] >= done[i]:
            out.add((i, "refresh"))
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
@pytest.mark.parametrize("skip_shortcuts", [False, True])
def test_changes_match_a_plain_walk(spark, data_root, which, skip_shortcuts):
    t = {n: read_table(spark, f"{data_root}/{which}", n) for n in ("drive_items", "drive_changes", "backup_ledger")}
    rows = {n: [r.asDict() for r in df.collect()] for n, df in t.items()}
    root = min(r["id"] for r in rows["drive_items"] if r["parent_id"] is None and r["name"] == config.SOURCE_ROOT_NAME)
    inventory = tree.current_inventory(t["drive_items"], t["drive_changes"])
    got = tree.snapshot_changes(inventory, t["backup_ledger"], root, skip_shortcuts).collect()
    assert len(got) == len({r.id for r in got})
    assert {(r.id, r.action) for r in got} == _model(*rows.values(), root, skip_shortcuts)
    assert {r.action for r in got} == {"add", "refresh", "remove"}


def test_no_changes_without_a_root_folder(spark):
    items = spark.createDataFrame([folder("R", None, "r"), file("f", "R", "f.csv")], DRIVE_ITEMS)
    ledger = spark.createDataFrame([("gone", T1)], BACKUP_LEDGER)
    assert [(r.id, r.action) for r in tree.snapshot_changes(items, ledger, "R").orderBy("id").collect()] == [
        ("R", "add"), ("f", "add"), ("gone", "remove")]
    for root in ("missing", "f", ""):
        assert tree.snapshot_changes(items, ledger, root).collect() == []


def _bodies(spark, path, bodies):
    """One Parquet file per body, so each can be a step of its own."""
    for body in bodies:
        spark.createDataFrame([body], CSV_BODIES).coalesce(1).write.mode("append").parquet(path)
    return path


def _held(snapshot):
    return {r.id: (r.name, r.content and bytes(r.content)) for r in snapshot.items().collect()}


def test_an_update_that_was_stopped_goes_on(spark, tmp_path, monkeypatch):
    items = spark.createDataFrame(
        [folder("R", None, "r"), *(file(f"f{i}", "R", f"{i}.csv", modified_at=T1) for i in range(4)),
         shortcut("s", "R", "link", "f0")], DRIVE_ITEMS)
    bodies = _bodies(spark, str(tmp_path / "bodies"), [(f"f{i}", b"%d" % i) for i in range(3)])
    snapshot = snapshots.Snapshot(spark, str(tmp_path / "snapshot"))
    assert snapshot.items().count() == 0

    def update():
        changes = tree.snapshot_changes(items, snapshot.ledger(), "R")
        return snapshot.update(changes, items, bodies, T2, "first", files_per_step=1)

    stamp, calls = snapshots.ts_lit, []

    def stops_in_the_third_step(at):
        calls.append(at)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return stamp(at)

    monkeypatch.setattr(snapshots, "ts_lit", stops_in_the_third_step)
    with pytest.raises(Exception, match="stopped"):
        update()
    done = {r.id for r in snapshot.ledger().collect()}
    assert {"R", "s", "f3"} < done and len(done) == 4  # items without a body, and one body
    assert done == set(_held(snapshot))
    calls.clear()
    monkeypatch.setattr(snapshots, "ts_lit", lambda at: calls.append(at) or stamp(at))
    assert {r.action for r in update().collect()} == {"add"}
    assert len(calls) == 2  # the two bodies that were left
    assert _held(snapshot) == {"R": ("r", None), "s": ("link", None), "f3": ("3.csv", None),
                               **{f"f{i}": (f"{i}.csv", b"%d" % i) for i in range(3)}}
    # Items of unknown time may have changed at any moment.
    assert {(r.id, r.action) for r in tree.snapshot_changes(items, snapshot.ledger(), "R").collect()} == {
        ("R", "refresh"), ("s", "refresh")}


def test_a_later_update_copies_only_what_changed(spark, tmp_path):
    old = [folder("R", None, "r")[:5] + (T1, False, None), file("a", "R", "a.csv", modified_at=T1),
           file("b", "R", "b.csv", modified_at=T1), file("c", "R", "c.csv", modified_at=T1)]
    items = spark.createDataFrame(old, DRIVE_ITEMS)
    snapshot = snapshots.Snapshot(spark, str(tmp_path / "snapshot"))
    bodies = _bodies(spark, str(tmp_path / "one"), [("a", b"a1"), ("b", b"b1"), ("c", b"c1")])
    snapshot.update(tree.snapshot_changes(items, snapshot.ledger(), "R"), items, bodies, T2, "first")
    now = tree.current_inventory(items, spark.createDataFrame(
        [file("b", "R", "b renamed.csv", modified_at=T2), file("c", "R", "c.csv", trashed=True), file("d", "R", "d.csv")], DRIVE_ITEMS))
    bodies = _bodies(spark, str(tmp_path / "two"), [("a", b"a2"), ("b", b"b2"), ("d", b"d2")])
    earlier = spark.createDataFrame([("x", T1), ("c", T1)], BACKUP_LEDGER)
    done = snapshot.update(tree.snapshot_changes(now, snapshot.ledger(earlier), "R"), now, bodies, T3, "second")
    assert {(r.id, r.action) for r in done.collect()} == {("b", "refresh"), ("c", "remove"), ("d", "add"), ("x", "remove")}
    assert _held(snapshot) == {"R": ("r", None), "a": ("a.csv", b"a1"), "b": ("b renamed.csv", b"b2"), "d": ("d.csv", b"d2")}
    assert {r.id for r in snapshot.ledger(earlier).collect()} == {"R", "a", "b", "d"}


def test_the_job_writes_what_it_reports(spark, sf_small, tmp_path):
    changes = jobs.update_snapshot(spark, sf_small, snapshot_dir=str(tmp_path)).collect()
    held = snapshots.Snapshot(spark, str(tmp_path)).items()
    assert {r.id for r in changes if r.action != "remove"} == {r.id for r in held.select("id").collect()}
    known = {r.file_id for r in read_table(spark, sf_small, "csv_bodies").select("file_id").collect()}
    with_body = {r.id for r in held.filter("content is not null").select("id").collect()}
    assert with_body == known & {r.id for r in changes if r.action != "remove"}
    assert jobs.update_snapshot(spark, sf_small, snapshot_dir=str(tmp_path)).count() == len(changes)
