"""Nothing gets lost on the way: long cells, stray quotes, repairs, new uploads,
changed tables.  All files and rows here are made up for the tests."""

from __future__ import annotations

import csv
import os
import shutil
import tempfile

import pytest

from civicsift import config
from civicsift.operators import consolidate
from civicsift.plans import jobs
from civicsift.sources.ingest import split_records
from tests.world import HEADER, World, body


def _row(n, lat="35.1", long="139.1", name=None, *more):
    return ",".join(["東京都", "青市", str(n), f"本町{n}", name or f"第{n}会館", lat, long, *more])


def test_quotes_and_long_fields():
    assert split_records('a,5" pipe,"x ""y"", z"\n') == [["a", '5" pipe', 'x "y", z']]
    assert split_records('a,"open\nb') is None
    assert split_records('a\rb') is None
    assert len(split_records("a," + "n" * 1_000_000)[0][1]) == 1_000_000


def test_missing_coordinate_columns_name_the_file(spark):
    w = World(spark).group(2, "東京都", "青市", "G1")
    w.csv("F1", "G1", "青市_normalized.csv", body("prefecture,city,number", "東京都,青市,1"))
    found = consolidate.check_merge_inputs(w.df("sheet_rows"), w.df("drive_items"), w.df("csv_bodies")).collect()
    assert [(r.rule, r.file_id) for r in found] == [("NO_COORD_COLUMNS", "F1")]


@pytest.fixture()
def world_folder(spark):
    """A small project as table files, which tests may change."""
    w = World(spark).group(2, "東京都", "青市", "G1")
    w.csv("F1", "G1", "青市_normalized.csv", body(HEADER, _row(1), _row(2)))
    w.items.append(("S1", "G1", "link", config.SHORTCUT_MIME, None, None, False, "F1"))
    w.items.append(("DEST", None, config.DEST_ROOT_NAME, config.FOLDER_MIME, None, None, False, None))
    folder = tempfile.mkdtemp(prefix="world-")
    for name, df in w.tables().items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return w, folder


def test_refresh_follows_changed_tables_and_keeps_shortcuts(spark, world_folder):
    w, folder = world_folder
    first = {r.stage: (r.rows, r.status) for r in jobs.daily_refresh(spark, folder).collect()}
    again = {r.stage: r.status for r in jobs.daily_refresh(spark, folder).collect()}
    assert first["final_lists"] == (2, "ran") and set(again.values()) == {"reused"}
    w.csv("F2", "G1", "青市_normalized_20250801append.csv", body(HEADER, _row(3)))
    for name in ("drive_items", "csv_bodies"):
        w.df(name).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    changed = {r.stage: (r.rows, r.status) for r in jobs.daily_refresh(spark, folder).collect()}
    assert changed["final_lists"] == (3, "ran")
    runs = f"{spark.sparkContext.getCheckpointDir().rsplit('/', 1)[0]}/daily_refresh"
    catalogs = spark.read.parquet(f"{runs}/*/catalog")
    assert {r.shortcut_target for r in catalogs.where("id = 'S1'").collect()} == {"F1"}


def test_new_upload_replaces_the_old_one(spark, world_folder):
    w, folder = world_folder
    landing = tempfile.mkdtemp(prefix="uploads-")
    for number, rows in enumerate(([_row(1), _row(2, "abc")], [_row(1), _row(5)])):
        part = f"{folder}/upload-{number}"
        spark.createDataFrame([("F1", body(HEADER, *rows))], "file_id string, content binary").coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        shutil.copy(f"{part}/{name}", f"{landing}/{number}.parquet")
        lists = jobs.stream_final_upsert(spark, folder, source=landing)
        counts = jobs.stream_issue_counts(spark, folder, source=landing)
        assert {r.number for r in lists.collect()} == ({"1", "2"} if number == 0 else {"1", "5"})
        assert [r.rule for r in counts.collect()] == (["COORDS"] if number == 0 else [])
