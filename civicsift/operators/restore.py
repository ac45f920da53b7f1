"""Undoing what happened to a folder tree since its snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.operators.tree import closure, current_inventory, subtree


def restore_plan(drive_items: DataFrame, drive_changes: DataFrame, ledger: DataFrame, csv_bodies: DataFrame, root_id: str) -> DataFrame:
    """Items of the snapshot below ``root_id`` that are no longer as they were.

    The snapshot holds the items of ``drive_items`` that the ledger records.  Those that the tree
    has lost are to 'restore'; others to 'move', 'rename' or 'revert' (content), whatever
    applies.  ``has_body`` tells whether the content is at hand.  Newer items are left alone."""
    details = ("parent_id", "name", "size", "modified_at", "shortcut_target")
    recorded = drive_items.join(ledger.select("id"), "id", "left_semi").select("id", "shortcut_target")
    before = subtree(drive_items, root_id).filter("rel_depth > 0").join(recorded, "id")
    now = current_inventory(drive_items, drive_changes)
    live = subtree(now, root_id).select("id").join(now, "id").select("id", F.struct(*details).alias("_now"))

    def differs(name: str):
        return ~F.col(name).eqNullSafe(F.col(f"_now.{name}"))

    content = (F.col("kind") != "folder") & (differs("size") | differs("modified_at") | differs("shortcut_target"))
    edits = F.array_compact(F.array(F.when(differs("parent_id"), "move"), F.when(differs("name"), "rename"), F.when(content, "revert")))
    actions = F.when(F.col("_now").isNull(), F.array(F.lit("restore"))).otherwise(edits)
    todo = before.join(live, "id", "left").withColumn("actions", actions).filter(F.size("actions") > 0)
    bodies = csv_bodies.select(F.col("file_id").alias("id")).distinct().withColumn("_body", F.lit(True))
    return todo.join(bodies, "id", "left").select("id", "kind", "path", "actions", F.coalesce("_body", F.lit(False)).alias("has_body"))


def restored_inventory(drive_items: DataFrame, drive_changes: DataFrame, plan: DataFrame, root_id: str) -> DataFrame:
    """The inventory as it stands after ``plan``: planned items have their old rows again, and so
    have lost folders on the way to them, recorded or not."""
    now = current_inventory(drive_items, drive_changes)
    ways = closure(drive_items, start_id=root_id, paths=False).join(plan, "id", "left_semi").select(F.explode("ids").alias("id")).distinct()
    untouched = subtree(now, root_id).select("id").join(plan, "id", "left_anti")
    back = ways.filter(F.col("id") != root_id).join(untouched, "id", "left_anti")
    return now.join(back, "id", "left_anti").unionByName(drive_items.join(back, "id", "left_semi"))
