"""Checks and merges kept current while CSV bodies stream in.

Bodies arrive as Parquet files of ``(file_id, content)`` in a landing folder
(or as one file).  The registry, inventory and exemption tables are static:
they fix each file's group, rank and exemption, so a stream-static join
places every arriving body.

Each job runs with ``trigger(availableNow=True)``: it processes whatever has
landed, records its progress in a checkpoint on shared storage and stops.
Started again, it resumes after the last committed batch.  Outputs are
written either by the exactly-once file sink or, where a batch needs
windows or a merge, by ``foreachBatch`` into a folder named after the batch
id, so a batch replayed after a failure overwrites its own output instead
of adding to it.  Readers then fold the per-batch outputs into the current
result.
"""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift import config
from civicsift.operators import consolidate, discovery, validation
from civicsift.operators.records import records_of
from civicsift.session import ensure_checkpoint_dir
from civicsift.sources.tables import CSV_BODIES

_GROUP = ("group_pref", "group_city")


def body_stream(spark: SparkSession, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``(file_id, content)`` rows from a folder of Parquet files,
    or from a single Parquet file."""
    reader = spark.readStream.schema(CSV_BODIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source.rstrip("/")
    if not path.endswith("*") and os.path.splitext(path)[1]:
        # A single file: the file source watches folders, so watch the
        # parent folder through a pattern that matches only this file.
        parent, name = os.path.split(path)
        pattern = _glob.escape(name[:-1]) + "[" + name[-1] + "]"
        reader = reader.option("basePath", parent)
        path = f"{parent}/{pattern}"
    return reader.parquet(path)


def _fixed(static: DataFrame) -> DataFrame:
    """The static side of a stream, computed once and written to the shared
    checkpoint folder: micro-batches then read it instead of recomputing
    the file listing, and its lineage is cut."""
    ensure_checkpoint_dir(static.sparkSession)
    return static.checkpoint(eager=True)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _latest(rows: DataFrame) -> DataFrame:
    """Rows of each file's latest batch: a new upload replaces the one before."""
    newest = rows.groupBy("file_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["file_id", "batch_id"], "left_semi")


# --- file checks -----------------------------------------------------------------------

def stream_file_checks(bodies: DataFrame, sheet_rows: DataFrame, drive_items: DataFrame,
                       exemptions: DataFrame, out_dir: str) -> None:
    """Append the body check of every arriving input file to ``{out_dir}/log``.

    The check is row-local (one body per row), so it runs inside the stream
    and the file sink commits each batch exactly once.  Each row carries the
    batch's processing time, which orders repeated arrivals of a file.
    """
    inputs = _fixed(validation.exempt_inputs(sheet_rows, drive_items, exemptions))
    recs = records_of(inputs, bodies, keep=(*_GROUP, "exempt"))
    checks = validation.check_file_bodies(recs).withColumn("checked_at", F.current_timestamp())
    writer = (checks.writeStream.format("parquet").outputMode("append")
              .option("path", f"{out_dir.rstrip('/')}/log"))
    _run(writer, f"{out_dir.rstrip('/')}/_checkpoint")


def current_file_checks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest check of each file from the check log."""
    log = spark.read.parquet(f"{out_dir.rstrip('/')}/log")
    latest = log.groupBy("file_id").agg(
        F.max_by(F.struct(*[c for c in log.columns if c not in ("file_id", "checked_at")]),
                 "checked_at").alias("c"))
    return latest.select(
        "c.group_pref", "c.group_city", "file_id", "c.rule", "c.severity", "c.ok", "c.has_bom")


# --- issue counts ----------------------------------------------------------------------

def stream_issue_counts(bodies: DataFrame, sheet_rows: DataFrame, drive_items: DataFrame,
                        exemptions: DataFrame, out_dir: str) -> None:
    """Add each batch's row-level issue counts per (group, rule, severity).

    Duplicate flags need a window within each file, which a streaming plan
    cannot hold, so each batch is checked as a static DataFrame inside
    ``foreachBatch``.  A file arrives whole in one batch, so per-file checks
    of one batch are complete.  The batch's counts go to their own
    ``batch_id`` folder, written with overwrite.
    """
    inputs = _fixed(validation.exempt_inputs(sheet_rows, drive_items, exemptions))
    root = f"{out_dir.rstrip('/')}/counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        recs = records_of(inputs, batch, keep=(*_GROUP, "exempt"))
        rows = validation.check_rows(recs).select(*_GROUP, "file_id", "rule", "severity")
        dups = validation.flag_duplicate_sites(recs).select(
            *_GROUP, "file_id", F.lit("DUPLICATE").alias("rule"), "severity")
        # A row without a rule records that the file arrived, also if it has no issue.
        seen = recs.select(*_GROUP, "file_id").distinct().select(
            "*", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("severity"))
        counts = rows.unionByName(dups).unionByName(seen).groupBy(*_GROUP, "file_id", "rule", "severity").agg(
            F.count("*").alias("n"))
        counts.write.mode("overwrite").parquet(_batch_path(root, batch_id))

    _run(bodies.writeStream.foreachBatch(write_batch), f"{out_dir.rstrip('/')}/_checkpoint")


def current_issue_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running totals over the latest upload of every file."""
    counts = _latest(spark.read.schema(
        "group_pref string, group_city string, file_id string, rule string, severity string, n bigint, "
        "batch_id int").parquet(f"{out_dir.rstrip('/')}/counts"))
    return counts.filter(F.col("rule").isNotNull()).groupBy(*_GROUP, "rule", "severity").agg(F.sum("n").cast("bigint").alias("n"))


# --- final lists -----------------------------------------------------------------------

_LINEAGE = ("row_num", "group_pref", "group_city", "file_rank")


# Parsed records are kept in as many parts, by group, so a batch reads only those of its groups.
GROUP_PARTS = 64


def _group_part() -> Column:
    return F.pmod(F.xxhash64("row_num"), F.lit(GROUP_PARTS)).cast("int")


def records_of_groups(spark: SparkSession, path: str, groups: DataFrame, batch_id: int) -> DataFrame:
    """The latest upload of every input file of some groups, up to a batch.

    Folders that hold none of the groups are not read."""
    parts = [r.part for r in groups.select(_group_part().alias("part")).distinct().collect()]  # at most GROUP_PARTS
    history = spark.read.parquet(path).filter(F.col("part").isin(parts) & (F.col("batch_id") <= batch_id))
    return _latest(history.join(groups, "row_num", "left_semi")).drop("batch_id", "part")


def stream_final_upsert(bodies: DataFrame, sheet_rows: DataFrame, drive_items: DataFrame,
                        out_dir: str) -> None:
    """Keep every group's final list current as its input files arrive.

    Each batch stores its parsed records under ``records/batch_id=N``, in parts by group, then
    rebuilds the final lists of the groups it touched from the latest upload of
    each of their files, and upserts them keyed by group: the
    lists go to ``lists/batch_id=N`` and the touched groups to
    ``touched/batch_id=N``; a group's current list is the one of the latest
    batch that touched it.  File ranks come from the static inventory, so a
    file arriving late still loses to files of higher rank.
    """
    inputs = _fixed(discovery.input_files(sheet_rows, drive_items))
    root = out_dir.rstrip("/")
    spark = bodies.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        recs = records_of(inputs, batch, keep=_LINEAGE)
        recs.withColumn("part", _group_part()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(
            _batch_path(f"{root}/records", batch_id))
        fresh = spark.read.schema(recs.schema).parquet(_batch_path(f"{root}/records", batch_id))
        touched = fresh.select("row_num").distinct()
        touched.write.mode("overwrite").parquet(_batch_path(f"{root}/touched", batch_id))
        touched = spark.read.schema("row_num bigint").parquet(_batch_path(f"{root}/touched", batch_id))
        group_recs = records_of_groups(spark, f"{root}/records", touched, batch_id)
        lists = consolidate.final_sites(group_recs).select(
            "row_num", "position", *config.SITE_COLUMNS)
        lists.write.mode("overwrite").parquet(_batch_path(f"{root}/lists", batch_id))

    _run(bodies.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")


def current_final_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each group's list from the latest batch that touched the group."""
    root = out_dir.rstrip("/")
    touched = spark.read.parquet(f"{root}/touched")
    latest = touched.groupBy("row_num").agg(F.max("batch_id").alias("batch_id"))
    lists = spark.read.parquet(f"{root}/lists")
    return lists.join(latest, ["row_num", "batch_id"], "left_semi").select(
        "row_num", "position", *config.SITE_COLUMNS)

