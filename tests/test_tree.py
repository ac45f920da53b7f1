"""Tree walks against a brute-force walk of the same inventory."""

from __future__ import annotations

from collections import defaultdict

import pytest

from civicsift.operators import tree
from civicsift.sources.tables import DRIVE_ITEMS, read_table

FOLDER = "application/vnd.google-apps.folder"


def _brute_descendants(items, include_trashed=False):
    children = defaultdict(list)
    for it in items:
        children[it["parent_id"]].append(it)
    ids = {it["id"] for it in items}
    roots = [it for it in items if it["parent_id"] is None or it["parent_id"] not in ids]
    out = set()
    for root in roots:
        if root["parent_id"] is not None:
            continue
        stack = [(root["id"], 0, (), {root["id"]})]
        while stack:
            fid, depth, path, seen = stack.pop()
            for ch in children.get(fid, []):
                if ch["id"] in seen or (ch["trashed"] and not include_trashed):
                    continue
                p = path + (ch["name"],)
                out.add((root["id"], ch["id"], depth + 1, p))
                if ch["mime_type"] == FOLDER:
                    stack.append((ch["id"], depth + 1, p, seen | {ch["id"]}))
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_descendants_match_brute_force(spark, data_root, which):
    items_df = read_table(spark, f"{data_root}/{which}", "drive_items")
    items = [r.asDict() for r in items_df.collect()]
    got = {(r.root_id, r.id, r.depth, tuple(r.path))
           for r in tree.descendants(items_df).collect()}
    assert got == _brute_descendants(items)


def test_counts_and_sizes_with_shortcuts_and_empty_folders(spark):
    rows = [("R", None, "root", FOLDER, None, None, False, None),
            ("a", "R", "a.csv", "text/csv", 1024, None, False, None),
            ("s", "R", "s", "application/vnd.google-apps.shortcut", None, None, False, "a"),
            ("D", "R", "d", FOLDER, 999, None, False, None),
            ("b", "D", "b.csv", "text/csv", 2048, None, False, None),
            ("t", "D", "t", "application/vnd.google-apps.shortcut", None, None, False, "b"),
            ("E", "R", "e", FOLDER, None, None, False, None)]
    df = spark.createDataFrame(rows, DRIVE_ITEMS)
    counts = {r.root_id: (r.folders, r.files, r.shortcuts, r.total)
              for r in tree.tree_counts(df).collect()}
    assert counts["R"] == (2, 2, 2, 6) and counts["E"] == (0, 0, 0, 0)
    no_short = {r.root_id: r.total for r in tree.tree_counts(df, skip_shortcuts=True).collect()}
    assert no_short["R"] == 4
    sizes = {r.root_id: (r.bytes, r.size_text) for r in tree.tree_size(df).collect()}
    assert sizes["R"] == (3072, "3.00 KB") and sizes["E"] == (0, "0 B")


def _brute_listing(items, root_id):
    by_id = {it["id"]: it for it in items}
    children = defaultdict(list)
    for it in items:
        if not it["trashed"]:
            children[it["parent_id"]].append(it)
    out = []

    def kind(it):
        if it["mime_type"] == FOLDER:
            return "folder"
        return "shortcut" if it["mime_type"] == "application/vnd.google-apps.shortcut" else "file"

    def visit(it, depth):
        kids = sorted(children.get(it["id"], []), key=lambda c: (c["name"], c["id"])) \
            if kind(it) == "folder" else []
        out.append((len(out) + 1, it["id"], depth, it["name"], kind(it),
                    kind(it) == "folder" and not kids))
        for c in kids:
            visit(c, depth + 1)

    visit(by_id[root_id], 0)
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_tree_listing_matches_brute_force(spark, data_root, which):
    from civicsift import config
    items_df = read_table(spark, f"{data_root}/{which}", "drive_items")
    items = [r.asDict() for r in items_df.collect()]
    root = min(it["id"] for it in items
               if it["parent_id"] is None and it["name"] == config.SOURCE_ROOT_NAME)
    got = [(r.position, r.id, r.depth, r.name, r.kind, r.empty)
           for r in tree.tree_listing(items_df, root).orderBy("position").collect()]
    assert got == _brute_listing(items, root)


def test_cleanup_matches_brute_force(spark, odd_dir):
    from civicsift.operators import discovery, sync
    t = {n: read_table(spark, odd_dir, n) for n in ("sheet_rows", "drive_items")}
    items = [r.asDict() for r in t["drive_items"].collect()]
    deleted = {r.id for r in discovery.deletion_plan(t["sheet_rows"], t["drive_items"]).collect()}
    renames = {r.file_id: r.new_name
               for r in discovery.rename_plan(t["sheet_rows"], t["drive_items"]).collect()}
    children = defaultdict(list)
    for it in items:
        children[it["parent_id"]].append(it["id"])
    gone, stack = set(), list(deleted)
    while stack:
        i = stack.pop()
        if i in gone:
            continue
        gone.add(i)
        stack.extend(children.get(i, []))
    expected = {(it["id"], renames.get(it["id"], it["name"])) for it in items if it["id"] not in gone}
    got = {(r.id, r.name) for r in sync.apply_cleanup(t["sheet_rows"], t["drive_items"]).collect()}
    assert deleted and renames
    assert got == expected


def _brute_counts(items):
    children = defaultdict(list)
    for it in items:
        children[it["parent_id"]].append(it)
    out = {}
    for root in (it for it in items if it["mime_type"] == FOLDER):
        counts = {"folder": 0, "file": 0, "shortcut": 0}
        size, stack, seen = 0, [root["id"]], {root["id"]}
        while stack:
            for ch in children.get(stack.pop(), []):
                if ch["trashed"] or ch["id"] in seen:
                    continue
                seen.add(ch["id"])
                kind = ("folder" if ch["mime_type"] == FOLDER else
                        "shortcut" if ch["mime_type"] == "application/vnd.google-apps.shortcut"
                        else "file")
                counts[kind] += 1
                if kind == "file":
                    size += ch["size"] or 0
                if kind == "folder":
                    stack.append(ch["id"])
        out[root["id"]] = (counts["folder"], counts["file"], counts["shortcut"], size)
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_tree_counts_and_sizes_match_brute_force(spark, data_root, which):
    items_df = read_table(spark, f"{data_root}/{which}", "drive_items")
    items = [r.asDict() for r in items_df.collect()]
    counts = {r.root_id: (r.folders, r.files, r.shortcuts, r.total)
              for r in tree.tree_counts(items_df).collect()}
    sizes = {r.root_id: r.bytes for r in tree.tree_size(items_df).collect()}
    expected = _brute_counts(items)
    assert set(counts) == set(sizes) == set(expected)
    for rid, (fo, fi, sh, size) in expected.items():
        assert counts[rid] == (fo, fi, sh, fo + fi + sh), rid
        assert sizes[rid] == size, rid


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_prefecture_usage_matches_brute_force(spark, data_root, which):
    from civicsift import config
    items_df = read_table(spark, f"{data_root}/{which}", "drive_items")
    items = [r.asDict() for r in items_df.collect()]
    by_id = {it["id"]: it for it in items}
    counts = _brute_counts(items)

    def live_folder(it):
        return it["mime_type"] == FOLDER and not it["trashed"]

    def stripped(name):
        return name.strip()

    expected = {}
    for it in items:
        parent = by_id.get(it["parent_id"])
        if not live_folder(it) or parent is None:
            continue
        top = parent if parent["parent_id"] is None else None
        if top is not None and stripped(it["name"]) != config.WRAPPER_FOLDER:
            root = top
        elif (parent["parent_id"] in by_id and by_id[parent["parent_id"]]["parent_id"] is None
              and stripped(parent["name"]) == config.WRAPPER_FOLDER and not parent["trashed"]):
            root = by_id[parent["parent_id"]]
        else:
            continue
        fo, fi, sh, size = counts[it["id"]]
        expected[it["id"]] = (root["id"], stripped(it["name"]), size, fo + fi + sh)
    got = {r.folder_id: (r.root_id, r.prefecture, r.bytes, r.items)
           for r in tree.prefecture_usage(items_df).collect()}
    assert got == expected


def _chain(spark, depth):
    """A made-up tree of one chain of folders, beside a cycle and items below a file."""
    rows = [(f"c{i}", f"c{i - 1}" if i else None, f"n{i}", FOLDER, None, None, False, None) for i in range(depth)]
    rows += [("x", "y", "x", FOLDER, None, None, False, None), ("y", "x", "y", FOLDER, None, None, False, None),
             ("z", "y", "z", "text/csv", 1, None, False, None), ("f", "c0", "f", "text/csv", 5, None, False, None),
             ("g", "f", "g", FOLDER, None, None, False, None), ("h", "g", "h", "text/csv", 1, None, False, None)]
    return spark.createDataFrame(rows, DRIVE_ITEMS)


def test_deep_trees_need_few_jobs_and_cycles_end(spark):
    jobs = {}
    for depth in (5, 70):
        items = _chain(spark, depth)
        spark.sparkContext.setJobGroup(f"depth-{depth}", "count jobs")
        counts = {r.root_id: r.total for r in tree.tree_counts(items).collect()}
        jobs[depth] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth-{depth}"))
        assert counts == {**{f"c{i}": depth - 1 - i + (i == 0) for i in range(depth)}, "x": 0, "y": 0, "g": 0}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[70] < jobs[5] + 40  # four more rounds, not 65 more levels
