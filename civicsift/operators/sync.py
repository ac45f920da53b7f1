"""Folder maps, registry links, publishing plans and catalog versions.

Paths are arrays of stripped names below a tree root, computed by the
level-by-level walk of ``tree.upper_levels``, as the folder layouts use few
levels.  Matching a source file to its destination copy, or a registry
row to its folder, is then an equi-join on those arrays or names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift import config
from civicsift.functions.text import add_suffix, is_append_name, strip_ws
from civicsift.operators import discovery
from civicsift.operators.tree import closure, descendant_pairs, upper_levels

W = config.WRAPPER_FOLDER
_OUT_ITEM_COLS = ("id", "parent_id", "name", "mime_type", "size", "modified_at", "trashed")


def root_id_by_name(drive_items: DataFrame, name: str) -> DataFrame:
    """Ids of top-level items with the given name (one column ``root_id``)."""
    return drive_items.filter(F.col("parent_id").isNull() & (F.col("name") == name)).select(
        F.col("id").alias("root_id"))


def _tree_below(drive_items: DataFrame, root_name: str, max_depth: int,
                folders_only: bool = False) -> DataFrame:
    """Live items below the named root, with stripped name paths ``sp``."""
    live = drive_items.filter(~F.col("trashed"))
    roots = root_id_by_name(drive_items, root_name)
    t = upper_levels(live, roots, max_depth, folders_only).filter(F.col("depth") >= 1)
    return t.withColumn("sp", F.transform("names", lambda x: strip_ws(x)))


def _sp(i: int) -> Column:
    return F.get(F.col("sp"), i)


def city_folders(drive_items: DataFrame, source_root: str = config.SOURCE_ROOT_NAME,
                 layouts: tuple[int, ...] = (1, 2, 3), src_tree: DataFrame | None = None) -> DataFrame:
    """City folders of the source tree: prefecture, city, folder_id, layout
    and ``order``, the (name, id) path used to pick among duplicates.
    ``src_tree`` is a deeper walk of the same tree to reuse."""
    if src_tree is not None:
        t = src_tree.filter((F.col("kind") == "folder") & (F.col("depth") <= 3))
    else:
        t = _tree_below(drive_items, source_root, 3, folders_only=True)
    l1 = (F.col("depth") == 2) & (_sp(0) != W) & (_sp(1) != W)
    l2 = (F.col("depth") == 3) & (_sp(0) == W)
    l3 = (F.col("depth") == 3) & (_sp(0) != W) & (_sp(1) == W)
    layout = F.when(l1, 1).when(l2, 2).when(l3, 3)
    pref = F.when(l2, _sp(1)).otherwise(_sp(0))
    city = F.when(l1, _sp(1)).otherwise(_sp(2))
    out = t.withColumn("layout", layout).filter(F.col("layout").isin(*layouts))
    return out.select(pref.alias("prefecture"), city.alias("city"),
                      F.col("id").alias("folder_id"), F.col("layout").cast("int").alias("layout"),
                      "order", "sp")


def folder_map(drive_items: DataFrame, source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    """(prefecture, city) -> folder id across the three layouts; among
    several folders for one key the last visited in (name, id) order wins."""
    return kept_folders(city_folders(drive_items, source_root))


def kept_folders(cities: DataFrame) -> DataFrame:
    """The folder map made of ``city_folders``."""
    best = cities.groupBy("prefecture", "city").agg(
        F.max_by(F.struct("folder_id", "layout"), F.col("order")).alias("_b"))
    return best.select("prefecture", "city", F.col("_b.folder_id").alias("folder_id"),
                       F.col("_b.layout").alias("layout"))


def link_registry(sheet_rows: DataFrame, fmap: DataFrame,
                  missing: str = "not found") -> DataFrame:
    """Each registry row's new folder-column value and whether it was linked."""
    keys = sheet_rows.select(
        "row_num", "folder_id",
        strip_ws(F.coalesce("prefecture", F.lit(""))).alias("_p"),
        strip_ws(F.coalesce("city", F.lit(""))).alias("_c"))
    m = fmap.select(F.col("prefecture").alias("_p"), F.col("city").alias("_c"),
                    F.col("folder_id").alias("_mapped"))
    j = keys.join(m, ["_p", "_c"], "left")
    linked = (F.col("_p") != "") & (F.col("_c") != "")
    value = F.when(linked, F.coalesce("_mapped", F.lit(missing))).otherwise(F.col("folder_id"))
    return j.select("row_num", value.alias("value"), linked.alias("linked"),
                    F.col("_mapped").isNotNull().alias("_found"))


def link_stats(links: DataFrame) -> DataFrame:
    """Rows linked, found in the folder map and not found."""
    lk = links.filter("linked")
    return lk.agg(F.count("*").alias("total"), F.count_if("_found").alias("found")).withColumn(
        "not_found", F.col("total") - F.col("found"))


def _layout_prefix(is_wrapped: Column, pref: Column, city: Column) -> Column:
    return F.when(is_wrapped, F.array(F.lit(W), pref, city)).otherwise(F.array(pref, city))


def select_publishable(drive_items: DataFrame, source_root: str = config.SOURCE_ROOT_NAME,
                       suffix: str = "", src_tree: DataFrame | None = None) -> DataFrame:
    """Final and update lists to publish with their destination path; one
    winner per destination path (latest time, then direct over update
    subfolder, then smallest id)."""
    if src_tree is None:
        # Other files never reach the plan, so the walk does not carry them.
        ending = strip_ws("name")
        listed = F.endswith(ending, F.lit(config.FINAL_SUFFIX)) | F.endswith(ending, F.lit(config.FINAL_UPD_SUFFIX))
        src_tree = _tree_below(drive_items.filter((F.col("mime_type") == config.FOLDER_MIME) | listed), source_root, 5)
    t = src_tree.filter(~F.col("kind").isin("folder", "shortcut"))
    wrapped = _sp(0) == W
    l1 = ~wrapped & (_sp(1) != W)
    city_depth = F.when(wrapped, 3).otherwise(2)
    pref = F.when(wrapped, _sp(1)).otherwise(_sp(0))
    city = F.when(wrapped, _sp(2)).otherwise(_sp(1))
    name = F.element_at(F.col("sp"), -1)
    is_final = F.endswith(name, F.lit(config.FINAL_SUFFIX))
    is_upd = F.endswith(name, F.lit(config.FINAL_UPD_SUFFIX))
    sub = F.get(F.col("sp"), city_depth)
    upd_rank = F.when(sub == config.UPDATE_FOLDERS[0], 1).when(sub == config.UPDATE_FOLDERS[1], 2)
    direct = (F.col("depth") == city_depth + 1) & (is_final | is_upd)
    hoisted = (F.col("depth") == city_depth + 2) & upd_rank.isNotNull() & is_upd
    cand = t.filter((wrapped | l1) & (direct | hoisted)).select(
        F.concat(_layout_prefix(wrapped, pref, city), F.array(add_suffix(name, suffix))).alias("dest_path"),
        F.col("id").alias("source_id"),
        F.when(is_upd, "final_upd").otherwise("final").alias("file_type"),
        "modified_at", "mime_type", "size",
        F.when(direct, 0).otherwise(upd_rank).alias("_src_rank"),
    )
    pick = F.struct(F.col("modified_at").isNull(), -F.unix_micros("modified_at"),
                    F.col("_src_rank"), F.col("source_id"))
    best = cand.groupBy("dest_path").agg(
        F.min_by(F.struct("source_id", "file_type", "modified_at", "mime_type", "size"), pick).alias("_b"))
    return best.select("dest_path", "_b.source_id", "_b.file_type", "_b.modified_at",
                       "_b.mime_type", "_b.size")


def dest_entries(drive_items: DataFrame, dest_root: str = config.DEST_ROOT_NAME,
                 max_depth: int = 4, dst_tree: DataFrame | None = None) -> DataFrame:
    """Live items of the destination tree with their stripped path.
    ``dst_tree`` is a walk of the same tree at least ``max_depth`` deep."""
    if dst_tree is not None:
        t = dst_tree.filter(F.col("depth") <= max_depth)
    else:
        t = _tree_below(drive_items, dest_root, max_depth)
    return t.select(
        "id", "kind", "modified_at", F.col("sp").alias("path"))


def publish_final_files(drive_items: DataFrame, source_root: str = config.SOURCE_ROOT_NAME,
                        dest_root: str = config.DEST_ROOT_NAME, suffix: str = "",
                        src_tree: DataFrame | None = None,
                        dst_tree: DataFrame | None = None) -> DataFrame:
    """Copy plan: for each publishable file, new, overwrite or skip."""
    pub = select_publishable(drive_items, source_root, suffix, src_tree)
    dest = dest_entries(drive_items, dest_root, 4, dst_tree).filter(F.col("kind") != "folder")
    pick = F.struct(F.col("modified_at").isNull(), -F.unix_micros("modified_at"), F.col("id"))
    existing = dest.groupBy(F.col("path").alias("dest_path")).agg(
        F.min_by(F.struct(F.col("id").alias("existing_id"), F.col("modified_at").alias("_dest_at")),
                 pick).alias("_e"))
    j = pub.join(existing, "dest_path", "left")
    src_at, dst_at = F.col("modified_at"), F.col("_e._dest_at")
    def act(a, r):
        return F.struct(F.lit(a).alias("a"), F.lit(r).alias("r"))

    action = (
        F.when(F.col("_e").isNull(), act("new", "no_dest"))
        .when(src_at.isNull(), act("skip", "source_time_unknown"))
        .when(dst_at.isNull(), act("overwrite", "dest_time_unknown"))
        .when(src_at > dst_at, act("overwrite", "newer"))
        .otherwise(act("skip", "not_newer"))
    )
    return j.select(
        "dest_path", "source_id", F.col("_e.existing_id").alias("existing_id"), "file_type",
        action["a"].alias("action"), action["r"].alias("reason"),
        "modified_at", "mime_type", "size",
    )


def missing_dest_folders(drive_items: DataFrame, source_root: str = config.SOURCE_ROOT_NAME,
                         dest_root: str = config.DEST_ROOT_NAME,
                         src_tree: DataFrame | None = None,
                         dst_tree: DataFrame | None = None) -> DataFrame:
    """Wrapper, prefecture and city folder paths the destination lacks."""
    cities = city_folders(drive_items, source_root, layouts=(1, 2), src_tree=src_tree)
    wrapped = F.col("layout") == 2
    p, c = F.col("prefecture"), F.col("city")
    needed = cities.select(F.explode(F.when(
        wrapped, F.array(F.array(F.lit(W)), F.array(F.lit(W), p), F.array(F.lit(W), p, c))
    ).otherwise(F.array(F.array(p), F.array(p, c)))).alias("path")).distinct()
    have = dest_entries(drive_items, dest_root, 3, dst_tree).filter(
        F.col("kind") == "folder").select("path")
    return needed.join(have, "path", "left_anti").withColumn("depth", F.size("path").cast("int"))


def _new_id(path: Column, tag: str) -> Column:
    """A new item id derived from a destination path; it cannot collide with
    inventory ids, which never contain ':'."""
    return F.concat(F.lit(f"{tag}:"), F.substring(F.sha2(F.to_json(path), 256), 1, 40))


def apply_publish_plan(drive_items: DataFrame, source_root: str = config.SOURCE_ROOT_NAME,
                       dest_root: str = config.DEST_ROOT_NAME, suffix: str = "") -> DataFrame:
    """The catalog after publishing: missing folders created, stale copies
    replaced, new copies added; every other item unchanged.  Each tree is
    walked once, and the walk is shared by the plan and the folder checks."""
    src = _tree_below(drive_items, source_root, 5)
    dst = _tree_below(drive_items, dest_root, 4)
    plan = publish_final_files(drive_items, source_root, dest_root, suffix, src, dst)
    missing = missing_dest_folders(drive_items, source_root, dest_root, src, dst)
    # Folder id of every destination path: existing (smallest id when the
    # name repeats), newly created, or the root itself for the empty path.
    root_path = root_id_by_name(drive_items, dest_root).groupBy().agg(
        F.min("root_id").alias("_fid")).select(
        F.array().cast("array<string>").alias("path"), "_fid")
    have = dest_entries(drive_items, dest_root, 3, dst).filter(F.col("kind") == "folder").groupBy(
        "path").agg(F.min("id").alias("_fid"))
    new_folders = missing.select("path", _new_id(F.col("path"), "folder").alias("_fid"))
    folder_ids = have.unionByName(new_folders).unionByName(root_path).select(
        F.col("path").alias("_ppath"), F.col("_fid").alias("_parent"))
    folders_out = (
        missing.withColumn("_ppath", F.slice("path", 1, F.size("path") - 1))
        .join(folder_ids, "_ppath", "left")
        .select(
            _new_id(F.col("path"), "folder").alias("id"),
            F.col("_parent").alias("parent_id"),
            F.element_at("path", -1).alias("name"),
            F.lit(config.FOLDER_MIME).alias("mime_type"),
            F.lit(None).cast("bigint").alias("size"),
            F.lit(None).cast("timestamp").alias("modified_at"),
            F.lit(False).alias("trashed"),
        )
    )
    copies = plan.filter(F.col("action").isin("new", "overwrite"))
    files_out = (
        copies.withColumn("_ppath", F.slice("dest_path", 1, F.size("dest_path") - 1))
        .join(folder_ids, "_ppath", "left")
        .select(
            _new_id(F.col("dest_path"), "copy").alias("id"),
            F.col("_parent").alias("parent_id"),
            F.element_at("dest_path", -1).alias("name"),
            "mime_type", "size", "modified_at", F.lit(False).alias("trashed"),
        )
    )
    replaced = plan.filter(F.col("action") == "overwrite").select(F.col("existing_id").alias("id"))
    kept = drive_items.join(replaced, "id", "left_anti").select(*_OUT_ITEM_COLS)
    return kept.unionByName(folders_out).unionByName(files_out)


def sync_stats(plan: DataFrame) -> DataFrame:
    """Per file type: plan rows, copies made and files skipped."""
    return plan.groupBy("file_type").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("action").isin("new", "overwrite")).alias("copied"),
        F.count_if(F.col("action") == "skip").alias("skipped"),
    )


def registry_coverage(sheet_rows: DataFrame, drive_items: DataFrame,
                      source_root: str = config.SOURCE_ROOT_NAME,
                      dest_root: str = config.DEST_ROOT_NAME) -> DataFrame:
    """Per registry row with both keys: folder link, input lists, final list
    and whether an up-to-date published copy exists."""
    keys = discovery.registry_keys(sheet_rows)
    fmap = folder_map(drive_items, source_root)
    rows = keys.join(fmap.select("prefecture", "city", "folder_id"), ["prefecture", "city"], "left")
    files = drive_items.filter(
        ~F.col("trashed") & ~F.col("mime_type").isin(config.FOLDER_MIME, config.SHORTCUT_MIME)
    ).select(F.col("parent_id").alias("folder_id"), F.col("id").alias("file_id"),
             strip_ws("name").alias("_name"))
    plan = publish_final_files(drive_items, source_root, dest_root).filter(
        F.col("action") == "skip").select(F.col("source_id").alias("file_id")).withColumn("_pub", F.lit(True))
    j = rows.join(files, "folder_id", "left").join(plan, "file_id", "left")
    city = F.col("city")
    is_final = F.col("_name") == F.concat(city, F.lit(config.FINAL_SUFFIX))
    agg = j.groupBy("row_num", "prefecture", "city", "folder_id").agg(
        F.coalesce(F.max(F.col("_name") == F.concat(city, F.lit(config.BASE_SUFFIX))), F.lit(False)).alias("has_base"),
        F.count_if(is_append_name(F.col("_name"), city)).alias("n_appends"),
        F.coalesce(F.max(is_final), F.lit(False)).alias("has_final"),
        F.coalesce(F.max(is_final & F.coalesce("_pub", F.lit(False))), F.lit(False)).alias("published"),
    )
    return agg.select("row_num", "prefecture", "city", "folder_id", "has_base", "n_appends",
                      "has_final", "published")


def apply_cleanup(sheet_rows: DataFrame, drive_items: DataFrame) -> DataFrame:
    """The catalog after the deletion plan (with subtrees) and the rename
    plan of stand-in base files."""
    deletions = discovery.deletion_plan(sheet_rows, drive_items).select(
        F.col("id").alias("root_id")).distinct()
    pairs = descendant_pairs(closure(drive_items, include_trashed=True), include_trashed=True)
    below = pairs.join(deletions, "root_id", "left_semi").select("id")
    gone = deletions.select(F.col("root_id").alias("id")).unionByName(below).distinct()
    renames = discovery.rename_plan(sheet_rows, drive_items).select(
        F.col("file_id").alias("id"), "new_name").dropDuplicates(["id"])
    kept = drive_items.join(gone, "id", "left_anti").join(renames, "id", "left")
    return kept.select(
        "id", "parent_id", F.coalesce("new_name", "name").alias("name"),
        "mime_type", "size", "modified_at", "trashed")
