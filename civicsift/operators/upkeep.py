"""Keeping the registry and the source tree in step: what changes in the drive touch, folders
that no registry row names, and municipalities with folders under several layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift import config
from civicsift.functions.text import strip_ws
from civicsift.operators import discovery, sync
from civicsift.operators.tree import current_inventory, upper_levels
from civicsift.session import ensure_checkpoint_dir


def changed_inputs(sheet_rows: DataFrame, drive_items: DataFrame, drive_changes: DataFrame) -> DataFrame:
    """Per target row whose input files changed: how many were added, removed and edited.

    Only folders that hold or held a changed item can differ, so only their targets are
    listed, before and after."""
    ids = drive_changes.select("id")
    touched = drive_changes.select("parent_id").unionByName(drive_items.join(ids, "id", "left_semi").select("parent_id"))
    targets = discovery.registry_targets(sheet_rows).join(
        touched.select(F.col("parent_id").alias("folder_id")).distinct(), "folder_id", "left_semi")

    def inputs(inventory: DataFrame, name: str) -> DataFrame:
        files = discovery.input_files(sheet_rows, inventory, targets=targets)
        return files.select("row_num", "file_id", F.struct("name", "size", "modified_at").alias(name))

    both = inputs(drive_items, "old").join(
        inputs(current_inventory(drive_items, drive_changes), "new"), ["row_num", "file_id"], "full")
    edited = F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    return both.groupBy("row_num").agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(edited).alias("edited")).filter("added + removed + edited > 0")


def updated_city_folders(cities: DataFrame, drive_items: DataFrame, drive_changes: DataFrame,
                         source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    """``sync.city_folders`` after changes in the drive, made from the earlier ``cities``.

    Only first-level folders that held or hold a changed folder are walked again.  A change of
    the root itself touches everything and leads to a full walk."""
    now = current_inventory(drive_items, drive_changes)
    is_folder = F.col("mime_type") == config.FOLDER_MIME
    roots = [r.root_id for r in sync.root_id_by_name(drive_items.unionByName(drive_changes), source_root).distinct().collect()]
    if drive_changes.filter(F.col("id").isin(roots)).limit(1).count():
        return sync.city_folders(now, source_root)
    changed = drive_changes.filter(is_folder).select("id").unionByName(
        drive_items.filter(is_folder).join(drive_changes.select("id"), "id", "left_semi").select("id")).distinct()
    first = F.get("order.id", F.lit(0)).alias("top")
    tops = cities.select(first, F.explode("order.id").alias("id")).join(changed, "id", "left_semi").select("top")
    folders = now.filter(is_folder & ~F.col("trashed"))
    way = folders.select("id", "parent_id")
    step = way.join(changed, "id", "left_semi")
    for _ in range(3):  # city folders lie at most three levels below the root
        tops = tops.unionByName(step.filter(F.col("parent_id").isin(roots)).select(F.col("id").alias("top")))
        step = step.select(F.col("parent_id").alias("id")).distinct().join(way, "id")
    ensure_checkpoint_dir(drive_items.sparkSession)
    tops = tops.distinct().checkpoint()  # few rows behind a long plan
    kept = cities.withColumn("top", first).join(tops, "top", "left_anti").drop("top")
    again = folders.filter(F.col("parent_id").isin(roots)).join(tops, F.col("id") == F.col("top"), "left_semi")
    above = again.select(F.col("id").alias("top_id"), F.struct("name", "id").alias("_top"))
    walked = upper_levels(folders, again.select("id"), 2, folders_only=True).join(above, "top_id").select(
        "id", "kind", (F.col("depth") + 1).alias("depth"), F.concat(F.array("_top"), "order").alias("order"))
    walked = walked.withColumn("sp", F.transform("order.name", lambda name: strip_ws(name)))
    return kept.unionByName(sync.city_folders(now, source_root, src_tree=walked))


def refresh_plan(sheet_rows: DataFrame, drive_items: DataFrame, drive_changes: DataFrame,
                 source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    """Registry rows that changes in the drive touch: the old and new folder link, and counts of
    changed input files.  Rows with neither are left out."""
    def links(cities: DataFrame, name: str) -> DataFrame:
        found = sync.link_registry(sheet_rows, sync.kept_folders(cities))
        return found.select("row_num", F.col("value").alias(name))

    ensure_checkpoint_dir(drive_items.sparkSession)
    before = sync.city_folders(drive_items, source_root).checkpoint()
    after = updated_city_folders(before, drive_items, drive_changes, source_root)
    counts = changed_inputs(sheet_rows, drive_items, drive_changes)
    rows = links(before, "old_value").join(links(after, "new_value"), "row_num").join(counts, "row_num", "left")
    return rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value")) | F.col("added").isNotNull()).fillna(
        0, subset=["added", "removed", "edited"])


def folder_layout_conflicts(inventory: DataFrame, source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    """Municipalities with folders under several layouts, and the folder that the map keeps."""
    found = sync.city_folders(inventory, source_root).groupBy("prefecture", "city").agg(
        F.sort_array(F.collect_set("layout")).alias("layouts"), F.sort_array(F.collect_list("folder_id")).alias("folder_ids"),
        F.max_by(F.struct("folder_id", "layout"), F.col("order")).alias("kept"))
    return found.filter(F.size("layouts") > 1).select(
        "prefecture", "city", "layouts", "folder_ids", F.col("kept.folder_id").alias("kept_folder_id"),
        F.col("kept.layout").alias("kept_layout"))


def unregistered_folders(sheet_rows: DataFrame, drive_items: DataFrame,
                         source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    """Municipality folders that no registry row names, with the rows that point at them all the
    same and the number of files in them."""
    loose = sync.folder_map(drive_items, source_root).join(
        discovery.registry_keys(sheet_rows).select("prefecture", "city"), ["prefecture", "city"], "left_anti")
    pointing = sheet_rows.groupBy("folder_id").agg(F.sort_array(F.collect_list("row_num")).alias("row_nums"))
    files = drive_items.filter(~F.col("trashed") & (F.col("mime_type") != config.FOLDER_MIME)).groupBy(
        F.col("parent_id").alias("folder_id")).agg(F.count("*").alias("files"))
    return loose.join(pointing, "folder_id", "left").join(files, "folder_id", "left").select(
        "prefecture", "city", "folder_id", "layout",
        F.coalesce("row_nums", F.array().cast("array<bigint>")).alias("row_nums"), F.coalesce("files", F.lit(0)).alias("files"))
