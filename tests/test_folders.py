"""A folder tree on disk read as inventory and bodies, then checked.
The folder names and list contents are made up for the test."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from civicsift.operators import discovery, tree, validation
from civicsift.sources.folders import folder_bodies, folder_inventory, qualified
from civicsift.sources.tables import SCHEMAS

HEADER = "prefecture,city,number,address,name,lat,long\n"


def _tree():
    root = tempfile.mkdtemp(prefix="lists-")
    city = os.path.join(root, "東京都", "港区")
    os.makedirs(city)
    with open(os.path.join(city, "港区_normalized.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "東京都,港区,1,芝1,会場,35.6,139.7\n")
    with open(os.path.join(city, "港区_normalized_20250701append.csv"), "wb") as f:
        f.write((HEADER + "東京都,港区,2,芝2,会場,35.6,139.7\n").encode("cp932"))
    with open(os.path.join(city, "memo.txt"), "w") as f:
        f.write("x")
    os.makedirs(os.path.join(root, "大阪府", "大阪市", "2025参院選後"))
    with open(os.path.join(root, "大阪府", "大阪市", "2025参院選後", "a.csv"), "w") as f:
        f.write(HEADER)
    return root


def test_inventory_and_checks_from_a_folder(spark):
    root = _tree()
    items = folder_inventory(spark, root).cache()
    qroot = qualified(spark, root)
    by_name = {r.name: r for r in items.collect()}
    assert by_name[os.path.basename(root)].parent_id is None
    assert by_name["港区"].parent_id == qroot + "/東京都"
    assert by_name["2025参院選後"].mime_type == "application/vnd.google-apps.folder"
    assert items.count() == 10
    counts = {r.root_id: r.total for r in tree.tree_counts(items).collect()}
    assert counts[qroot] == 9

    sheet = spark.createDataFrame(
        [(2, "東京都", "港区", "全部あり", qroot + "/東京都/港区", None)], SCHEMAS["sheet_rows"])
    inputs = discovery.discover_inputs(sheet, items)
    assert sorted((r.name, r.file_rank) for r in inputs.collect()) == [
        ("港区_normalized.csv", 0), ("港区_normalized_20250701append.csv", 1)]
    bodies = folder_bodies(spark, root)
    assert bodies.count() == 3
    exemptions = spark.createDataFrame([], SCHEMAS["exemptions"])
    recs = validation.validation_records(sheet, items, bodies, exemptions)
    rules = {r.file_id.rsplit("/", 1)[-1]: r.rule
             for r in validation.check_file_bodies(recs).collect()}
    assert rules == {"港区_normalized.csv": None, "港区_normalized_20250701append.csv": "SHIFT_JIS"}
    assert validation.check_rows(recs).filter(F.col("severity") == "ERROR").count() == 0
