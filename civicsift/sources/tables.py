"""Readers of the project's tables, each with a fixed schema.

The schema is declared, never inferred, so a changed file surfaces as an
error instead of a silently different column type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DRIVE_ITEMS = (
    "id string, parent_id string, name string, mime_type string, size bigint, "
    "modified_at timestamp, trashed boolean, shortcut_target string"
)
CSV_BODIES = "file_id string, content binary"
SHEET_ROWS = (
    "row_num bigint, prefecture string, city string, status string, "
    "folder_id string, memo string"
)
GEOCODES = (
    "provider string, full_address string, candidate_rank int, lat double, long double"
)
EXEMPTIONS = "prefecture string, city string"
BACKUP_LEDGER = "id string, done_at timestamp"

SCHEMAS = {
    "drive_items": DRIVE_ITEMS,
    "csv_bodies": CSV_BODIES,
    "sheet_rows": SHEET_ROWS,
    "geocodes": GEOCODES,
    "exemptions": EXEMPTIONS,
    "backup_ledger": BACKUP_LEDGER,
    "drive_changes": DRIVE_ITEMS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one project table from ``{base_dir}/{name}.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """The project tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)
