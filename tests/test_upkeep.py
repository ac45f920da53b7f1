"""Changes in the drive, stray folders and open geocoding work against plain models.

All items here are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from civicsift import config
from civicsift.operators import discovery, sync, tree, upkeep
from civicsift.plans import jobs
from civicsift.sources.tables import DRIVE_ITEMS, SCHEMAS, read_table
from world import World, file, folder


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_refresh_plan_equals_two_full_listings(spark, data_root, which):
    t = {n: read_table(spark, f"{data_root}/{which}", n) for n in ("sheet_rows", "drive_items", "drive_changes")}
    now = tree.current_inventory(t["drive_items"], t["drive_changes"])
    links, inputs = [], []
    for inventory in (t["drive_items"], now):
        links.append({r.row_num: r.value for r in sync.link_registry(t["sheet_rows"], sync.folder_map(inventory)).collect()})
        inputs.append({(r.row_num, r.file_id): (r.name, r.size, r.modified_at)
                       for r in discovery.input_files(t["sheet_rows"], inventory).collect()})
    counts = defaultdict(Counter)
    for key in inputs[0].keys() | inputs[1].keys():
        old, new = inputs[0].get(key), inputs[1].get(key)
        if old != new:
            counts[key[0]]["added" if old is None else "removed" if new is None else "edited"] += 1
    expected = {(n, links[0][n], links[1][n], *(counts[n][c] for c in ("added", "removed", "edited")))
                for n in links[0] if links[0][n] != links[1][n] or n in counts}
    got = upkeep.refresh_plan(t["sheet_rows"], t["drive_items"], t["drive_changes"]).collect()
    assert expected and {tuple(r) for r in got} == expected and len(got) == len(expected)


def _inventory(spark):
    return spark.createDataFrame([
        folder("R", None, config.SOURCE_ROOT_NAME), folder("P", "R", "東京都"), folder("W", "R", config.WRAPPER_FOLDER),
        folder("WP", "W", "東京都"), folder("PW", "P", config.WRAPPER_FOLDER), folder("a1", "P", "青市"), folder("a2", "WP", "青市　"),
        folder("b1", "P", "緑市"), folder("b2", "P", " 緑市"), folder("c", "PW", "白市"), folder("d", "WP", "黒市", trashed=True),
        folder("d1", "P", "黒市"), file("f", "c", "f.csv"), file("g", "c", "g.csv", trashed=True), folder("h", "c", "sub"),
    ], DRIVE_ITEMS)


def test_layout_conflicts_and_unregistered_folders(spark):
    items = _inventory(spark)
    got = upkeep.folder_layout_conflicts(items).collect()
    # First-level folders are visited by name, so the wrapper folder comes last.
    assert config.WRAPPER_FOLDER > "東京都"
    assert [tuple(r) for r in got] == [("東京都", "青市", [1, 2], ["a1", "a2"], "a2", 2)]
    kept = {(r.prefecture, r.city): (r.folder_id, r.layout) for r in sync.folder_map(items).collect()}
    assert (got[0].kept_folder_id, got[0].kept_layout) == kept["東京都", "青市"]
    sheet = spark.createDataFrame([(2, "東京都 ", "青市", "", None, None), (3, "東京都", "緑市", None, None, None),
                                   (4, "東京都", "黒市", None, None, None), (6, None, "白", None, "c", None),
                                   (5, "東京都", None, None, "c", None)], SCHEMAS["sheet_rows"])
    assert [tuple(r) for r in upkeep.unregistered_folders(sheet, items).collect()] == [("東京都", "白市", "c", 3, [5, 6], 1)]


def test_ledger_duplicates(spark, odd_dir):
    entries = defaultdict(list)
    for r in read_table(spark, odd_dir, "backup_ledger").collect():
        entries[r.id].append(r.done_at)
    got = {r.id: (r.n_records, r.first_done_at, r.last_done_at) for r in jobs.ledger_duplicates(spark, odd_dir).collect()}
    assert got and got == {i: (len(at), min(at), max(at)) for i, at in entries.items() if len(at) > 1}


def test_no_changes_need_no_refresh(spark):
    w = World(spark).group(2, "東京都", "青市", "G1")
    w.csv("F1", "G1", "青市_normalized.csv", b"x")
    assert upkeep.refresh_plan(w.df("sheet_rows"), w.df("drive_items"), w.df("drive_changes")).collect() == []
    w.changes = [w.items[-1]]  # a change that changes nothing
    assert upkeep.refresh_plan(w.df("sheet_rows"), w.df("drive_items"), w.df("drive_changes")).collect() == []


@pytest.mark.parametrize("which", ["odd", "sf0.001", "made up", "root"])
def test_city_folders_after_changes_equal_a_fresh_walk(spark, data_root, which):
    if which in ("odd", "sf0.001"):
        items, changes = (read_table(spark, f"{data_root}/{which}", n) for n in ("drive_items", "drive_changes"))
    else:
        items = _inventory(spark)
        changes = spark.createDataFrame({
            "made up": [folder("P", "W", "京都府"), folder("a1", "NP", "青市"), folder("NP", "R", "大阪府"), folder("b1", "P", "緑市", trashed=True),
                        folder("d", "WP", "黒市"), file("f", "b2", "f.csv")],
            "root": [folder("R", None, "renamed")]}[which], DRIVE_ITEMS)

    def rows(cities):
        return sorted((r.prefecture, r.city, r.folder_id, r.layout, [tuple(x) for x in r.order], r.sp) for r in cities.collect())

    updated = rows(upkeep.updated_city_folders(sync.city_folders(items), items, changes))
    assert updated == rows(sync.city_folders(tree.current_inventory(items, changes)))
    assert (updated == []) == (which == "root") and updated != rows(sync.city_folders(items))
