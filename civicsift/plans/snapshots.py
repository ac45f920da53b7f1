"""Snapshots of a folder tree that are brought up to date in steps.

A snapshot is a folder of change sets.  Every update adds one, written step by step: first the
items without a body and those that are gone, then the bodies, a few files of the body table at
a time.  A step's rows and the record that they are finished are the same files, so nothing is
recorded that was not written.  An update that was stopped goes on after its last finished
step, and every body is read once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.operators.discovery import ts_lit
from civicsift.plans.runs import StagedRun
from civicsift.session import hadoop_path
from civicsift.sources.tables import BACKUP_LEDGER, CSV_BODIES
from civicsift.streaming.bodies import body_stream

_ITEM = ("parent_id", "name", "mime_type", "size", "shortcut_target")
ROWS = ("id string, action string, kind string, modified_at timestamp, parent_id string, name string, mime_type string, "
        "size bigint, shortcut_target string, content binary, done_at timestamp")


class Snapshot:
    """The snapshot in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _newest(self) -> DataFrame:
        """Each id's rows of the latest update that touched it."""
        store, path = hadoop_path(self.spark, f"{self.folder}/rows")
        if not store.exists(path):
            return self.spark.createDataFrame([], ROWS)
        rows = self.spark.read.schema(ROWS).option("recursiveFileLookup", "true").parquet(f"{self.folder}/rows")
        newest = rows.groupBy("id").agg(F.max("done_at").alias("done_at"))
        return rows.join(newest, ["id", "done_at"], "left_semi")

    def items(self) -> DataFrame:
        """The items in the snapshot as they were copied, with their bodies where known."""
        return self._newest().filter(F.col("action") != "remove").drop("action")

    def ledger(self, earlier: DataFrame | None = None) -> DataFrame:
        """``id`` and ``done_at`` of what is recorded as finished.  ``earlier`` is a ledger from
        before this snapshot; what was removed since then no longer counts."""
        mine = self._newest().select("id", "done_at", (F.col("action") == "remove").alias("gone"))
        if earlier is None:
            earlier = self.spark.createDataFrame([], BACKUP_LEDGER)
        entries = mine.unionByName(earlier.select("id", "done_at", F.lit(False).alias("gone")))
        return entries.groupBy("id").agg(F.max(F.struct("done_at", "gone")).alias("last")).filter(
            ~F.col("last.gone")).select("id", "last.done_at")

    def update(self, changes: DataFrame, inventory: DataFrame, bodies: str, taken_at: datetime, run: str,
               files_per_step: int | None = None) -> DataFrame:
        """Apply ``changes`` (of ``tree.snapshot_changes``) and return them.

        ``bodies`` is the path of the body table and ``taken_at`` the time of the inventory,
        later for each update: what changes afterwards is copied next time.  Called again with
        the same ``run``, a stopped update goes on, and a finished one does nothing."""
        stages = StagedRun(self.spark, f"{self.folder}/runs/{run}")
        todo = stages.stage("plan", lambda: changes.join(inventory.select("id", *_ITEM), "id", "left"))
        copied = todo.filter(F.col("action") != "remove")

        def write(rows: DataFrame, step: str) -> None:
            rows.select("id", "action", "kind", "modified_at", *_ITEM, "content", ts_lit(taken_at).alias("done_at")) \
                .write.mode("overwrite").parquet(f"{self.folder}/rows/{run}/{step}")

        def without_body() -> None:
            known = self.spark.read.schema(CSV_BODIES).parquet(bodies).select(F.col("file_id").alias("id"))
            rest = copied.join(known, "id", "left_anti").unionByName(todo.filter(F.col("action") == "remove"))
            write(rest.withColumn("content", F.lit(None).cast("binary")), "without-body")

        def with_body(batch: DataFrame, number: int) -> None:
            write(copied.join(batch.withColumnRenamed("file_id", "id"), "id"), f"bodies-{number}")

        stages.action("without_body", without_body)
        (body_stream(self.spark, bodies, files_per_step).writeStream.foreachBatch(with_body)
         .option("checkpointLocation", f"{self.folder}/runs/{run}/_progress").trigger(availableNow=True)
         .start().awaitTermination())
        return todo.select("id", "action", "kind", "modified_at", "recorded_at")
