"""Jobs called with other roots, suffixes and shortcut handling than their defaults."""

from __future__ import annotations

import pytest

from civicsift import config
from civicsift.plans import jobs
from civicsift.sources.tables import SCHEMAS
from world import file, folder, shortcut


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A made-up inventory with a second pair of source and destination trees."""
    items = [
        folder("SRC", None, config.SOURCE_ROOT_NAME),
        folder("OTHER", None, "other lists"), folder("P", "OTHER", "東京都"), folder("C", "P", "港区"),
        file("f", "C", "港区_normalized_final.csv"), file("n", "C", "notes.csv"), shortcut("s", "C", "link", "f"),
        folder("COPY", None, "other copies"), folder("CP", "COPY", "東京都"), folder("CC", "CP", "港区"),
        file("d", "CC", "港区_normalized_final_v2.csv"),
    ]
    path = tmp_path_factory.mktemp("inventory")
    spark.createDataFrame(items, SCHEMAS["drive_items"]).write.parquet(f"{path}/drive_items.parquet")
    return str(path)


def test_tree_jobs_take_a_root_and_skip_shortcuts(spark, tables):
    assert [(r.root_id, r.total) for r in jobs.tree_counts(spark, tables, "P").collect()] == [("P", 4)]
    assert [r.total for r in jobs.tree_counts(spark, tables, "P", skip_shortcuts=True).collect()] == [3]
    assert [r.root_id for r in jobs.tree_size(spark, tables, "C").collect()] == ["C"]
    assert jobs.tree_counts(spark, tables, "unknown").collect() == []
    listed = jobs.tree_listing(spark, tables, "P", skip_shortcuts=True).orderBy("position").collect()
    assert [r.id for r in listed] == ["P", "C", "n", "f"]


def test_publishing_takes_roots_and_a_name_suffix(spark, tables):
    assert jobs.publish_final_files(spark, tables).collect() == []
    plan = jobs.publish_final_files(spark, tables, "_v2", "other lists", "other copies").collect()
    assert [(r.dest_path[-1], r.source_id, r.existing_id) for r in plan] == [("港区_normalized_final_v2.csv", "f", "d")]
    found = jobs.select_publishable(spark, tables, source_root="other lists").collect()
    assert [r.dest_path[-1] for r in found] == ["港区_normalized_final.csv"]


def test_other_roots_reach_folders_counts_and_links(spark, tables):
    assert jobs.folder_map(spark, tables).collect() == []
    assert [(r.city, r.folder_id) for r in jobs.folder_map(spark, tables, "other lists").collect()] == [("港区", "C")]
    assert jobs.missing_dest_folders(spark, tables, "other lists", "other copies").collect() == []
    assert jobs.missing_dest_folders(spark, tables, "other lists", config.SOURCE_ROOT_NAME).count() == 2
    stats = jobs.sync_stats(spark, tables, "_v2", "other lists", "other copies").collect()
    assert [(r.file_type, r.total, r.skipped) for r in stats] == [("final", 1, 1)]
    after = jobs.apply_publish_plan(spark, tables, "_v3", "other lists", "other copies")
    assert [r.parent_id for r in after.filter("name = '港区_normalized_final_v3.csv'").collect()] == ["CC"]
