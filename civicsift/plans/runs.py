"""Whole runs assembled from the operators.

* ``ValidationRun``: one validation pass over the target groups: choose the
  targets, find their input files, drop files older than an optional
  cutoff, plan deletions and renames, check every file and row.  Its
  DataFrames share one parse of the bodies.
* ``update_outcomes``: the update-mode run on top of a validation: repair
  coordinates where both geocoders answer, re-encode clean BOM and Shift-JIS
  files, and give each file's new body.
* ``daily_refresh``: the scheduled run, written stage by stage to a run
  folder on shared storage so that a stopped run resumes where it stopped.

Nothing here collects rows to the driver; the summaries are one-row
aggregates computed on the executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicsift import config
from civicsift.functions.times import parse_cutoff_jst
from civicsift.operators import consolidate, discovery, repair, sync, validation
from civicsift.operators.discovery import ts_lit
from civicsift.operators.records import records_of
from civicsift.session import hadoop_path
from civicsift.sources.ingest import decode_bodies
from civicsift.sources.sinks import relinked_registry, write_final_files

_GROUP = ("group_pref", "group_city")
ISSUE_COLUMNS = ("group_pref", "group_city", "file_id", "record_no", "rule", "severity", "detail")


class ValidationRun:
    """One validation pass; every attribute is a lazy DataFrame.

    ``targets`` overrides the registry selection (for example, only the
    groups changed since the last run).  ``cutoff_jst`` ('yyyyMMdd' or
    'yyyyMMddHHmm', Japan time) skips files whose known modification time is
    strictly earlier.  Stand-in base files are checked under their planned
    new name, as a run that renames them would check them.
    """

    def __init__(self, sheet_rows: DataFrame, drive_items: DataFrame, csv_bodies: DataFrame,
                 exemptions: DataFrame, prefecture: str | None = None, city: str | None = None,
                 cutoff_jst: str | None = None, targets: DataFrame | None = None):
        self.sheet_rows, self.drive_items, self.csv_bodies = sheet_rows, drive_items, csv_bodies
        self.targets = (targets if targets is not None
                        else discovery.registry_targets(sheet_rows, prefecture, city))
        inputs = discovery.validation_inputs(sheet_rows, drive_items, self.targets,
                                             with_stand_in=True)
        if cutoff_jst is not None:
            at = ts_lit(parse_cutoff_jst(cutoff_jst))
            skipped = F.coalesce(F.col("modified_at") < at, F.lit(False))
        else:
            skipped = F.lit(False)
        self.inputs = validation.exempt_inputs(
            sheet_rows, drive_items, exemptions, inputs.withColumn("skipped", skipped))
        checked = self.inputs.filter(~F.col("skipped"))
        self.records = records_of(checked, csv_bodies, keep=(*_GROUP, "exempt")).persist(
            StorageLevel.MEMORY_AND_DISK)
        self.deletions = discovery.deletion_plan(sheet_rows, drive_items, targets=self.targets)
        self.renames = discovery.rename_plan(sheet_rows, drive_items, targets=self.targets)

    def issues(self) -> DataFrame:
        """Every finding of the run, file checks and plans alike."""
        found = validation.issues(self.records).withColumn(
            "detail", F.lit(None).cast("string"))
        skipped = self.inputs.filter("skipped").select(
            *_GROUP, "file_id", F.lit(None).cast("bigint").alias("record_no"),
            F.lit("SKIPPED_OLD").alias("rule"), F.lit(config.INFO).alias("severity"),
            F.date_format("modified_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("detail"))
        deletions = self.deletions.select(
            *_GROUP, F.col("id").alias("file_id"), F.lit(None).cast("bigint").alias("record_no"),
            F.lit("DELETE_REQUESTED").alias("rule"), F.lit(config.INFO).alias("severity"),
            F.col("name").alias("detail"))
        renames = self.renames.select(
            *_GROUP, "file_id", F.lit(None).cast("bigint").alias("record_no"),
            F.lit("RENAME").alias("rule"), F.lit(config.INFO).alias("severity"),
            F.concat_ws(" -> ", "old_name", "new_name").alias("detail"))
        return (found.unionByName(skipped).unionByName(deletions).unionByName(renames)
                .select(*ISSUE_COLUMNS))

    def summary(self, applied_deletions: DataFrame | None = None) -> DataFrame:
        """One row: groups, files checked and skipped, findings by severity,
        deletions requested and applied, renames planned.

        ``applied_deletions`` holds the ids a cleanup actually removed; each
        requested deletion found there counts as applied."""
        plan_ids = self.deletions.select("id").distinct()
        if applied_deletions is not None:
            done = plan_ids.join(applied_deletions.select("id"), "id", "left_semi")
        else:
            done = plan_ids.limit(0)
        # One tagged row per counted fact, then one global aggregate: every
        # task pre-aggregates its share, so only a handful of partial counts
        # reach the final task.
        facts = (
            self.targets.select(F.lit("groups").alias("fact"))
            .unionByName(self.inputs.select(
                F.when(F.col("skipped"), F.lit("files_skipped"))
                .otherwise(F.lit("files_checked")).alias("fact")))
            .unionByName(self.issues().select(F.lower("severity").alias("fact")))
            .unionByName(plan_ids.select(F.lit("deletions_requested").alias("fact")))
            .unionByName(done.select(F.lit("deletions_applied").alias("fact")))
            .unionByName(self.renames.select(F.lit("renames_planned").alias("fact")))
        )
        names = ("groups", "files_checked", "files_skipped", "error", "warning", "info",
                 "deletions_requested", "deletions_applied", "renames_planned")
        labels = {"error": "errors", "warning": "warnings", "info": "infos"}
        return facts.agg(*[
            F.count_if(F.col("fact") == n).alias(labels.get(n, n)) for n in names])


def removed_by_cleanup(sheet_rows: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Ids the cleanup (deletion plan with subtrees) removes from the catalog."""
    after = sync.apply_cleanup(sheet_rows, drive_items).select("id")
    return drive_items.select("id").join(after, "id", "left_anti")


def update_outcomes(run: ValidationRun, geocodes: DataFrame) -> DataFrame:
    """Update mode on top of a validation run: one row per checked file.

    ``action`` is 'repaired' (every bad row answered by both geocoders; the
    new body carries the primary geocoder's points), 'unresolved' (some bad
    row unanswered or not repairable: the file is left unchanged), 'exempt'
    (bad coordinates in an exempt group, never repaired), 'transcoded'
    (clean BOM or Shift-JIS file re-encoded as plain UTF-8) or 'none'.
    ``content`` is the new body, null when the file stays as it is.
    """
    recs = run.records
    status = validation.file_status(recs, mode="update")
    exempt = recs.filter(F.coalesce("record_no", F.lit(1)) == 1).select(
        "file_id", "exempt").dropDuplicates(["file_id"])
    gate = repair.repair_gate(recs, geocodes)
    repairs = repair.repair_coordinates(recs, geocodes)
    repaired = repair.repaired_bodies(recs, repairs).withColumnRenamed("content", "_repaired")
    to_transcode = status.filter(F.col("next_step") == "transcode").select("file_id")
    transcoded = (
        decode_bodies(run.csv_bodies.join(to_transcode, "file_id", "left_semi"))
        .select("file_id", F.encode("text", "UTF-8").alias("_transcoded"))
    )
    j = (status.join(exempt, "file_id", "left").join(gate, "file_id", "left")
         .join(repaired, "file_id", "left").join(transcoded, "file_id", "left"))
    step = F.col("next_step")
    action = (
        F.when((step == "repair") & F.coalesce("exempt", F.lit(False)), F.lit("exempt"))
        .when((step == "repair") & F.col("_repaired").isNotNull(), F.lit("repaired"))
        .when(step == "repair", F.lit("unresolved"))
        .when((step == "transcode") & F.col("_transcoded").isNotNull(), F.lit("transcoded"))
        .otherwise(F.lit("none"))
    )
    content = (F.when(action == "repaired", F.col("_repaired"))
               .when(action == "transcoded", F.col("_transcoded")))
    return j.select(
        *_GROUP, "file_id", "ok", "next_step",
        F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        F.coalesce("n_answered", F.lit(0)).cast("bigint").alias("n_answered"),
        action.alias("action"), content.alias("content"))


def updated_bodies(csv_bodies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The body table after an update run: new bodies replace old ones."""
    new = outcomes.filter(F.col("content").isNotNull()).select("file_id", "content")
    return csv_bodies.select("file_id", "content").join(new, "file_id", "left_anti").unionByName(new)


# --- scheduled refresh ----------------------------------------------------------------

class StagedRun:
    """Runs named stages once, writing each result to ``{run_dir}/{stage}``.

    A stage whose output folder holds the commit marker (``_SUCCESS``) is
    read back instead of recomputed, so a stopped run resumes after its last
    finished stage.  Outputs live on shared storage, which also cuts the
    lineage of later stages.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.status: dict[str, str] = {}

    def _done(self, path: str) -> bool:
        store, marker = hadoop_path(self.spark, f"{path}/_SUCCESS")
        return bool(store.exists(marker))

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def stage(self, name: str, build: Callable[[], DataFrame], partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = self.path(name)
        if self._done(path):
            self.status[name] = "reused"
        else:
            seen = Observation()
            build().observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").partitionBy(
                *partition_by).parquet(path)
            self.spark.range(1).select(F.lit(seen.get.get("rows", 0)).cast("bigint").alias("rows")).write.mode(
                "overwrite").parquet(self.path(f"counts/{name}"))
            self.status[name] = "ran"
        return self.spark.read.parquet(path)

    def rows(self, name: str) -> DataFrame:
        """One row: how many rows the stage wrote, counted while it wrote them."""
        return self.spark.read.schema("rows bigint").parquet(self.path(f"counts/{name}"))

    def action(self, name: str, run: Callable[[], None]) -> None:
        """A stage that writes to a place of its own.  ``run`` must bear being repeated: the
        stage's folder is marked as finished only afterwards."""
        path = self.path(name)
        if self._done(path):
            self.status[name] = "reused"
        else:
            run()
            self.spark.range(0).write.mode("overwrite").parquet(path)
            self.status[name] = "ran"


def table_versions(spark: SparkSession, *paths: str) -> tuple[str, datetime | None]:
    """A digest of the files behind some tables (names, sizes, times) and the time of
    the newest.  File contents are not read."""
    files = None
    for path in paths:
        part = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
            "path", "length", "modificationTime")
        files = part if files is None else files.unionByName(part)
    n, total, newest = files.agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
        F.max("modificationTime")).first()
    return f"{n}:{total}", newest


def run_key(*parts: str) -> str:
    """A stable folder name for one run, so a restart finds its stages."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def _finals_in_catalog(drive_items: DataFrame, targets: DataFrame, merged: DataFrame,
                       written_at: datetime) -> DataFrame:
    """The catalog with each merged group's final list file updated (or
    added) at ``written_at``, as writing the lists leaves it."""
    name = F.concat(F.col("city"), F.lit(config.FINAL_SUFFIX))
    groups = targets.join(merged, "row_num", "left_semi").select(
        "folder_id", name.alias("_fname"))
    existing = drive_items.filter(~F.col("trashed")).select(
        F.col("id").alias("_eid"), F.col("parent_id").alias("folder_id"), F.col("name").alias("_fname"))
    finals = groups.join(existing, ["folder_id", "_fname"], "left").groupBy(
        "folder_id", "_fname").agg(F.min("_eid").alias("_eid")).select(
        F.coalesce("_eid", F.concat(F.lit("final-"), F.col("folder_id"))).alias("id"),
        F.col("folder_id").alias("parent_id"), F.col("_fname").alias("name"),
        F.lit("text/csv").alias("mime_type"), F.lit(None).cast("bigint").alias("size"),
        ts_lit(written_at).alias("modified_at"), F.lit(False).alias("trashed"),
        F.lit(None).cast("string").alias("shortcut_target"))
    cols = finals.columns
    return drive_items.select(*cols).join(finals.select("id"), "id", "left_anti").unionByName(finals)


def daily_refresh(spark: SparkSession, sheet_rows: DataFrame, drive_items: DataFrame,
                  csv_bodies: DataFrame, exemptions: DataFrame, geocodes: DataFrame,
                  run_dir: str, lists_dir: str, changed_since: datetime, run_at: datetime) -> DataFrame:
    """The scheduled run, one stage after another:

    1. ``changed``: target groups with an input modified since
       ``changed_since`` (UTC) or of unknown time;
    2. ``issues``: the validation of those groups;
    3. ``updates``: repairs and re-encodings, with new bodies;
    4. ``merge_stats``: what the merge of each changed group reads and drops;
       ``final_lists``: the merged lists, read from the updated bodies; and
       ``final_csv``: those lists as CSV files under ``lists_dir``, which holds
       the latest list of every group across runs;
    5. ``catalog_finals``: the catalog with the new final lists dated
       ``run_at``; ``publish_plan`` and ``catalog``: the copy plan into the
       destination tree and the catalog after it;
    6. ``registry``: the next version of the registry, relinked against that catalog.

    Returns one row per stage: its name, its row count and whether it ran
    now or was reused from an earlier, stopped run.
    """
    st = StagedRun(spark, run_dir)
    changed = st.stage("changed", lambda: discovery.changed_groups(
        sheet_rows, drive_items, changed_since))
    targets = discovery.registry_targets(sheet_rows).join(
        changed.select("row_num"), "row_num", "left_semi")
    run = ValidationRun(sheet_rows, drive_items, csv_bodies, exemptions, targets=targets)
    st.stage("issues", run.issues)
    updates = st.stage("updates", lambda: update_outcomes(run, geocodes))
    bodies = updated_bodies(csv_bodies, updates)

    records = consolidate.merge_records(sheet_rows, drive_items, bodies, targets=targets)
    stats = st.stage("merge_stats", lambda: consolidate.merge_stats(records))
    lists = st.stage("final_lists", lambda: consolidate.finalize_site_lists(records))
    records.unpersist()
    st.action("final_csv", lambda: write_final_files(
        lists, stats.select("row_num", F.col("group_city").alias("city")), lists_dir))
    # The catalog with the new final lists is a table version of its own;
    # writing it lets the tree walks below read a plain table.
    catalog_in = st.stage("catalog_finals", lambda: _finals_in_catalog(
        drive_items, targets, stats.select("row_num"), run_at))
    st.stage("publish_plan", lambda: sync.publish_final_files(catalog_in).select(
        "dest_path", "source_id", "existing_id", "file_type", "action", "reason"))
    # Publishing replaces and adds plain files only, so shortcuts keep their targets.
    targets_of = catalog_in.filter(F.col("shortcut_target").isNotNull()).select("id", "shortcut_target")
    catalog = st.stage("catalog", lambda: sync.apply_publish_plan(catalog_in).drop(
        "shortcut_target").join(targets_of, "id", "left"))
    st.stage("registry", lambda: relinked_registry(sheet_rows, sync.link_registry(
        sheet_rows, sync.folder_map(catalog)).drop("_found")))
    report = None
    for order, name in enumerate(n for n in st.status if n != "final_csv"):
        part = st.rows(name).select(F.lit(order + 1).alias("step"), F.lit(name).alias("stage"), "rows",
                                    F.lit(st.status[name]).alias("status"))
        report = part if report is None else report.unionByName(part)
    return report
