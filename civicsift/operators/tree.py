"""Folder trees of the drive inventory: descendants, counts, sizes, listings,
storage reports and snapshots.

The inventory is an edge list (``parent_id``).  ``closure`` finds every folder's
way up by pointer doubling: each round joins the folders with themselves and
doubles the length of the known part of every way, so the number of jobs grows
with the logarithm of the tree's depth.  All other items then meet their folder
in one join.  Every item carries the list of ancestors it counts for, and any
per-root report is an ``explode`` of that list followed by an aggregation with
map-side combine, which stays balanced even when one folder holds a large share
of all items.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift import config
from civicsift.functions.numeric import format_size
from civicsift.functions.text import kind_of, strip_ws
from civicsift.functions.times import snapshot_suffix
from civicsift.operators.ordering import positions
from civicsift.session import ensure_checkpoint_dir

_ITEM_COLS = ("id", "parent_id", "name", "mime_type", "kind", "size", "modified_at", "trashed")


def _ways_up(items: DataFrame, start_id: str | None) -> DataFrame:
    """``id`` and ``way`` of every folder below a top: the steps (id, trashed and, if the
    items have one, name) from the top down to the folder itself.

    Folders in a cycle or below an item that is no folder have no way up."""
    step = F.struct("id", "trashed", *[c for c in ("name",) if c in items.columns])
    folders = items.filter(F.col("kind") == "folder")
    known = items.select(F.col("id").alias("up"), F.lit(True).alias("_known"))
    up = F.when(F.col("_known") & ~F.col("id").eqNullSafe(F.lit(start_id)), F.col("up"))
    ways = folders.select("id", F.col("parent_id").alias("up"), F.array(step).alias("way")).join(
        known, "up", "left").select("id", up.alias("up"), "way").checkpoint()
    waiting = None
    while True:
        left = ways.filter(F.col("up").isNotNull()).count()
        if left in (0, waiting):  # those that make no progress lead into a cycle
            return ways.filter(F.col("up").isNull()).select("id", "way")
        waiting = left
        above = ways.select(F.col("id").alias("_id"), F.col("up").alias("_up"), F.col("way").alias("_way"))
        longer = ways.filter(F.col("up").isNotNull()).join(above, F.col("up") == F.col("_id")).select(
            "id", F.col("_up").alias("up"), F.concat("_way", "way").alias("way"))
        ways = ways.filter(F.col("up").isNull()).unionByName(longer).checkpoint()


def closure(drive_items: DataFrame, include_trashed: bool = False, start_id: str | None = None,
            paths: bool = True) -> DataFrame:
    """Every item reachable from a top root (an item whose parent is null or unknown), with
    its place in the tree.

    Columns: the item columns, ``top_id``, ``depth`` (0 for a top root),
    ``ids`` (ids from the top root down to the item), ``names`` (names below
    the top root down to the item), ``order`` (``(name, id)`` pairs below the
    top root, for pre-order sorting) and ``anc``: the ancestors, nearest
    first, whose subtree reports include this item.  With
    ``include_trashed`` false a trashed folder cuts the list, so items below
    it count for that folder only.  ``start_id`` limits the result to that item and
    those below it, and makes it their top root.
    Reports that only need ``anc`` set ``paths`` to false: the result then has no
    ``names`` and ``order``.
    """
    ensure_checkpoint_dir(drive_items.sparkSession)
    items = drive_items.withColumn("kind", kind_of("mime_type")).select(*_ITEM_COLS)
    ways = _ways_up(items if paths else items.drop("name"), start_id)
    parents = items.select("id").join(ways, "id", "left").select(
        F.col("id").alias("parent_id"), "way", F.lit(True).alias("_known"))
    own_top = F.col("_known").isNull() | F.col("id").eqNullSafe(F.lit(start_id))
    placed = items.join(parents, "parent_id", "left").filter(own_top | F.col("way").isNotNull())
    way = F.when(~own_top, F.col("way"))
    empty = F.array().cast("array<string>")
    placed = placed.withColumn("way", way).withColumn("ids", F.concat(F.coalesce("way.id", empty), F.array("id")))
    if start_id is not None:
        placed = placed.filter(F.get("ids", F.lit(0)) == start_id)
    above = F.reverse(F.coalesce("way.id", empty))
    if not include_trashed:
        cut = F.array_position(F.reverse(F.col("way.trashed")), True).cast("int")
        above = F.when(cut > 0, F.slice(above, F.lit(1), cut)).otherwise(above)
    columns = [*_ITEM_COLS, F.get("ids", F.lit(0)).alias("top_id"), (F.size("ids") - 1).alias("depth"), "ids"]
    if paths:
        pair = F.struct(F.col("name").alias("name"), F.col("id").alias("id"))
        below = F.slice("way", F.lit(2), F.size("way"))
        pairs = F.when(F.col("way").isNull(), F.array().cast("array<struct<name:string,id:string>>")).otherwise(
            F.concat(F.transform(below, lambda s: F.struct(s["name"].alias("name"), s["id"].alias("id"))), F.array(pair)))
        placed = placed.withColumn("order", pairs)
        columns += [F.col("order.name").alias("names"), "order"]
    return placed.select(*columns, above.alias("anc"))


def upper_levels(drive_items: DataFrame, roots: DataFrame, max_depth: int, folders_only: bool = False) -> DataFrame:
    """Items at most ``max_depth`` levels below some roots (one column of ids).

    Columns as of ``closure``, but for ``anc``.  The few levels are planned as that many joins,
    without jobs of their own."""
    items = drive_items.withColumn("kind", kind_of("mime_type")).select(*_ITEM_COLS)
    if folders_only:
        items = items.filter(F.col("kind") == "folder")
    starts = roots.select(F.col(roots.columns[0]).alias("_sid")).distinct()
    pair = F.struct(F.col("name").alias("name"), F.col("id").alias("id"))
    level = items.join(starts, items.id == starts._sid, "left_semi").select(
        *_ITEM_COLS, F.col("id").alias("top_id"), F.lit(0).alias("depth"), F.array("id").alias("ids"),
        F.array().cast("array<string>").alias("names"),
        F.array().cast("array<struct<name:string,id:string>>").alias("order")).persist(StorageLevel.MEMORY_AND_DISK)
    found = level
    for depth in range(1, max_depth + 1):
        above = level.filter(F.col("kind") == "folder").select(
            F.col("id").alias("_fid"), "top_id", *[F.col(c).alias(f"_{c}") for c in ("ids", "names", "order")])
        level = items.join(above, items.parent_id == above._fid).filter(~F.array_contains("_ids", F.col("id"))).select(
            *_ITEM_COLS, "top_id", F.lit(depth).alias("depth"), F.concat("_ids", F.array("id")).alias("ids"),
            F.concat("_names", F.array("name")).alias("names"), F.concat("_order", F.array(pair)).alias("order"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        found = found.unionByName(level)
    return found


def descendant_pairs(tree: DataFrame, include_trashed: bool = False) -> DataFrame:
    """(root_id, item) pairs for every ancestor an item counts for.

    Adds ``root_id``, ``rel_depth`` (1 for direct children) and, if the walk kept
    names, ``path`` (names from the root's child down to the item)."""
    t = tree if include_trashed else tree.filter(~F.col("trashed"))
    p = t.select("*", F.posexplode("anc").alias("_pos", "root_id"))
    rel = F.col("_pos") + 1
    if "names" in tree.columns:
        p = p.withColumn("path", F.slice("names", F.size("names") - rel + 1, rel))
    return p.withColumn("rel_depth", rel.cast("int")).drop("_pos")


def _roots(drive_items: DataFrame, roots: DataFrame | None, default: str) -> DataFrame:
    if roots is not None:
        return roots.select(F.col(roots.columns[0]).alias("root_id")).distinct()
    if default == "top":
        return drive_items.filter(F.col("parent_id").isNull()).select(F.col("id").alias("root_id"))
    return drive_items.filter(F.col("mime_type") == config.FOLDER_MIME).select(
        F.col("id").alias("root_id"))


def _known_folders(drive_items: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The given roots that the inventory knows; by default every folder."""
    r = _roots(drive_items, roots, "folders")
    if roots is None:
        return r.filter(F.col("root_id").isNotNull())
    return r.join(drive_items.select(F.col("id").alias("root_id")), "root_id", "left_semi")


def descendants(drive_items: DataFrame, roots: DataFrame | None = None,
                include_trashed: bool = False) -> DataFrame:
    """All items below each root (default: the items without parent)."""
    pairs = descendant_pairs(closure(drive_items, include_trashed), include_trashed)
    r = _roots(drive_items, roots, "top")
    return pairs.join(r, "root_id", "left_semi").select(
        "root_id", "id", "parent_id", F.col("rel_depth").alias("depth"), "kind", "path")


def tree_counts(drive_items: DataFrame, roots: DataFrame | None = None,
                skip_shortcuts: bool = False, include_trashed: bool = False) -> DataFrame:
    """Folders, files, shortcuts and total items below each root (default:
    every folder); roots with nothing below them give zeros."""
    pairs = descendant_pairs(closure(drive_items, include_trashed, paths=False), include_trashed)
    if skip_shortcuts:
        pairs = pairs.filter(F.col("kind") != "shortcut")
    agg = pairs.groupBy("root_id").agg(
        F.count_if(F.col("kind") == "folder").alias("folders"),
        F.count_if(F.col("kind") == "file").alias("files"),
        F.count_if(F.col("kind") == "shortcut").alias("shortcuts"),
    )
    r = _known_folders(drive_items, roots)
    out = r.join(agg, "root_id", "left").fillna(0, subset=["folders", "files", "shortcuts"])
    return out.withColumn("total", F.col("folders") + F.col("files") + F.col("shortcuts"))


def tree_size(drive_items: DataFrame, roots: DataFrame | None = None,
              include_trashed: bool = False) -> DataFrame:
    """Bytes of all files below each root (default: every folder)."""
    pairs = descendant_pairs(closure(drive_items, include_trashed, paths=False), include_trashed)
    agg = pairs.groupBy("root_id").agg(
        F.sum(F.when(F.col("kind") == "file", F.coalesce("size", F.lit(0))).otherwise(0)).alias("bytes"))
    r = _known_folders(drive_items, roots)
    out = r.join(agg, "root_id", "left").fillna(0, subset=["bytes"])
    return out.select("root_id", F.col("bytes").cast("bigint"), format_size("bytes").alias("size_text"))


def subtree(drive_items: DataFrame, root_id: str, skip_shortcuts: bool = False,
            include_trashed: bool = False) -> DataFrame:
    """The root and every item below it, with depth relative to the root."""
    tree = closure(drive_items, include_trashed, start_id=root_id)
    below = descendant_pairs(tree, include_trashed).filter(F.col("root_id") == root_id)
    if skip_shortcuts:
        below = below.filter(F.col("kind") != "shortcut")
    below = below.select(*_ITEM_COLS, "order", F.col("rel_depth").alias("rel_depth"), "path")
    root = tree.filter(F.col("id") == root_id).select(
        *_ITEM_COLS, "order", F.lit(0).alias("rel_depth"),
        F.array().cast("array<string>").alias("path"))
    return root.unionByName(below)


def tree_listing(drive_items: DataFrame, root_id: str, skip_shortcuts: bool = False,
                 include_trashed: bool = False) -> DataFrame:
    """Depth-first pre-order outline of one tree, siblings by (name, id)."""
    items = subtree(drive_items, root_id, skip_shortcuts, include_trashed)
    parents = items.select(F.col("parent_id").alias("_pid")).distinct()
    listed = items.join(parents, items.id == parents._pid, "left").withColumn(
        "empty", (F.col("kind") == "folder") & F.col("_pid").isNull())
    ordered = positions(listed, [], ["order"])
    return ordered.select("position", "id", F.col("rel_depth").alias("depth"), "name", "kind", "empty")


def snapshot_tree(drive_items: DataFrame, csv_bodies: DataFrame, root_id: str,
                  taken_at: datetime, skip_shortcuts: bool = False) -> DataFrame:
    """A snapshot of one folder subtree under '{root}_backup_{time}'.

    No rows unless the root exists and is a folder."""
    # Item ids are unique, so the root side holds at most one row.
    root = drive_items.filter(
        (F.col("id") == root_id) & (F.col("mime_type") == config.FOLDER_MIME)
    ).select(F.col("id").alias("_rid"),
             F.concat(F.col("name"), F.lit(snapshot_suffix(taken_at))).alias("_label"))
    items = subtree(drive_items, root_id, skip_shortcuts).withColumn("_rid", F.lit(root_id))
    snap = items.join(F.broadcast(root), "_rid", "inner")
    bodies = csv_bodies.select(F.col("file_id").alias("id"), "content")
    snap = snap.join(bodies, "id", "left")
    return snap.select(
        F.col("id").alias("source_id"), F.col("rel_depth").alias("depth"), "kind",
        F.concat(F.array(F.col("_label")), F.col("path")).alias("snapshot_path"),
        "size", "modified_at", "content")


def resume_snapshot(drive_items: DataFrame, csv_bodies: DataFrame, ledger: DataFrame,
                    root_id: str, taken_at: datetime, skip_shortcuts: bool = False) -> DataFrame:
    """Snapshot items not yet recorded as finished in the ledger."""
    snap = snapshot_tree(drive_items, csv_bodies, root_id, taken_at, skip_shortcuts).drop("content")
    done = ledger.select(F.col("id").alias("source_id"))
    return snap.join(done, "source_id", "left_anti").select(
        "source_id", "depth", "kind", "snapshot_path")


def current_inventory(drive_items: DataFrame, drive_changes: DataFrame) -> DataFrame:
    """The inventory after its changes: a changed row replaces the one of its id or is added."""
    return drive_items.join(drive_changes.select("id"), "id", "left_anti").select(*drive_items.columns).unionByName(
        drive_changes.select(*drive_items.columns))


def snapshot_changes(inventory: DataFrame, ledger: DataFrame, root_id: str, skip_shortcuts: bool = False) -> DataFrame:
    """What a snapshot of the tree below ``root_id`` needs to be up to date.

    An item that the ledger lacks is to 'add'.  A recorded one is to 'refresh' if it may have
    changed since it was last recorded: its time is unknown or not before that.  Recorded ids
    that the tree no longer holds are to 'remove'; ``kind`` and ``modified_at`` are null then.
    Up-to-date items give no row, and neither does anything if the root is missing or no folder."""
    root = inventory.filter((F.col("id") == root_id) & (F.col("mime_type") == config.FOLDER_MIME)).select(
        F.col("id").alias("_rid"))
    items = subtree(inventory, root_id, skip_shortcuts).select("id", "kind", "modified_at")
    recorded = ledger.groupBy("id").agg(F.max("done_at").alias("recorded_at"))
    changed = F.col("modified_at").isNull() | (F.col("modified_at") >= F.col("recorded_at"))
    action = (F.when(F.col("kind").isNull(), "remove").when(F.col("recorded_at").isNull(), "add").when(changed, "refresh"))
    found = items.join(recorded, "id", "full").withColumn("action", action).filter(F.col("action").isNotNull())
    # Ids are unique, so the root side holds at most one row.
    return found.withColumn("_rid", F.lit(root_id)).join(F.broadcast(root), "_rid", "left_semi").select(
        "id", "action", "kind", "modified_at", "recorded_at")


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Ids that a snapshot ledger records more than once, with their first and last times."""
    return ledger.groupBy("id").agg(
        F.count("*").alias("n_records"), F.min("done_at").alias("first_done_at"),
        F.max("done_at").alias("last_done_at")).filter("n_records > 1")


def prefecture_usage(drive_items: DataFrame, include_trashed: bool = False) -> DataFrame:
    """Recursive bytes and item counts of each prefecture folder: folders
    directly under a root other than the wrapper, and folders directly under
    a root's wrapper folder."""
    tree = closure(drive_items, include_trashed)
    live_folder = (F.col("kind") == "folder") & ~F.col("trashed")
    wrapper = strip_ws(F.get("names", 0)) == config.WRAPPER_FOLDER
    prefs = tree.filter(live_folder & (
        ((F.col("depth") == 1) & ~(strip_ws("name") == config.WRAPPER_FOLDER))
        | ((F.col("depth") == 2) & wrapper))
    ).select(F.col("id").alias("folder_id"), F.col("top_id").alias("root_id"),
             strip_ws("name").alias("prefecture"))
    # A wrapper folder in the trash hides its prefectures.
    trashed_wrappers = tree.filter((F.col("depth") == 1) & F.col("trashed")).select(
        F.col("id").alias("_wid"))
    wrapper_of = tree.filter(F.col("depth") == 2).select(
        F.col("id").alias("folder_id"), F.get("ids", 1).alias("_wid"))
    hidden = wrapper_of.join(trashed_wrappers, "_wid").select("folder_id")
    prefs = prefs.join(hidden, "folder_id", "left_anti")
    pairs = descendant_pairs(tree, include_trashed)
    agg = pairs.groupBy(F.col("root_id").alias("folder_id")).agg(
        F.sum(F.when(F.col("kind") == "file", F.coalesce("size", F.lit(0))).otherwise(0)).alias("bytes"),
        F.count("*").alias("items"))
    out = prefs.join(agg, "folder_id", "left").fillna(0, subset=["bytes", "items"])
    return out.select("folder_id", "root_id", "prefecture", F.col("bytes").cast("bigint"),
                      F.col("items").cast("bigint"), format_size("bytes").alias("size_text"))


def folder_usage(targets: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Bytes and count of each target folder's direct non-folder children."""
    kids = drive_items.filter(
        ~F.col("trashed") & (F.col("mime_type") != config.FOLDER_MIME) & F.col("parent_id").isNotNull()
    ).groupBy(F.col("parent_id").alias("folder_id")).agg(
        F.sum(F.coalesce("size", F.lit(0))).alias("bytes"), F.count("*").alias("files"))
    out = targets.join(kids, "folder_id", "left").fillna(0, subset=["bytes", "files"])
    return out.select("row_num", "prefecture", "city", F.col("bytes").cast("bigint"),
                      F.col("files").cast("bigint"), format_size("bytes").alias("size_text"))


def usage_total(usage: DataFrame) -> DataFrame:
    """Targets, total bytes and total files over a folder usage report."""
    return usage.agg(
        F.count("*").alias("targets"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files"),
    ).withColumn("size_text", format_size("bytes"))


def top_folders(usage: DataFrame, k: int = 10) -> DataFrame:
    """The k targets using the most bytes, ties in registry row order.  A
    top-k with a small k plans as a single take-ordered step."""
    top = usage.orderBy(F.col("bytes").desc(), F.col("row_num").asc()).limit(k)
    w = Window.orderBy(F.col("bytes").desc(), F.col("row_num").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "row_num", "prefecture", "city", "bytes", "files", "size_text")
