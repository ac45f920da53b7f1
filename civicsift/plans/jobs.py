"""Ready-made jobs over a folder of project tables.

Each job takes a session and the folder holding the tables
(``drive_items``, ``csv_bodies``, ``sheet_rows``, ``geocodes``,
``exemptions``, ``backup_ledger`` as Parquet) and returns a DataFrame with
the default parameters of the project.  The operators they call take
DataFrames and parameters, for use on other inputs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import civicsift
from civicsift import config
from civicsift.operators import consolidate, discovery, places, points, quality, repair, restore, sync, tree, upkeep, validation
from civicsift.operators.records import csv_records as _csv_records
from civicsift.operators.records import project_sites as _project_sites
from civicsift.plans import runs
from civicsift.plans.snapshots import Snapshot
from civicsift.streaming import bodies as streams
from civicsift.session import ensure_checkpoint_dir
from civicsift.sources.ingest import decode_bodies
from civicsift.sources.sinks import write_final_files
from civicsift.sources.tables import Tables

# Default cutoffs of the incremental jobs: the start of the 2025 upper-house
# election update, in Japan time and in UTC.
DEFAULT_CUTOFF_JST = "20250701"
DEFAULT_CUTOFF_UTC = datetime(2025, 7, 1, 0, 0, 0)

# Default time stamped on snapshot names when none is given.
DEFAULT_SNAPSHOT_TIME = datetime(2026, 1, 1, 0, 0, 0)


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# --- registry and discovery --------------------------------------------------------

def registry_targets(spark, base_dir, prefecture=None, city=None) -> DataFrame:
    return discovery.registry_targets(_t(spark, base_dir).sheet_rows, prefecture, city)


def registry_keys(spark, base_dir) -> DataFrame:
    return discovery.registry_keys(_t(spark, base_dir).sheet_rows)


def mark_exempt(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.mark_exempt(t.sheet_rows, t.exemptions)


def registry_folder_check(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.registry_folder_check(t.sheet_rows, t.drive_items)


def catalog_children(spark, base_dir) -> DataFrame:
    return discovery.catalog_children(_t(spark, base_dir).drive_items)


def check_roots(spark, base_dir) -> DataFrame:
    return discovery.check_roots(_t(spark, base_dir).drive_items)


def fetch_by_name(spark, base_dir) -> DataFrame:
    """Fetch every target group's base list by name from its folder."""
    t = _t(spark, base_dir)
    req = discovery.registry_targets(t.sheet_rows).select(
        "folder_id", F.concat("city", F.lit("_normalized.csv")).alias("filename"))
    return discovery.fetch_by_name(t.drive_items, t.csv_bodies, req)


def discover_inputs(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.discover_inputs(t.sheet_rows, t.drive_items)


def rename_plan(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.rename_plan(t.sheet_rows, t.drive_items)


def modified_since(spark, base_dir, cutoff: str = DEFAULT_CUTOFF_JST) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.modified_since(t.sheet_rows, t.drive_items, cutoff)


def changed_groups(spark, base_dir, cutoff: datetime = DEFAULT_CUTOFF_UTC) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.changed_groups(t.sheet_rows, t.drive_items, cutoff)


def registry_duplicates(spark, base_dir) -> DataFrame:
    return discovery.registry_duplicates(_t(spark, base_dir).sheet_rows)


def orphan_bodies(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.orphan_bodies(t.csv_bodies, t.drive_items)


def deletion_plan(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.deletion_plan(t.sheet_rows, t.drive_items)


def stale_final_lists(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return discovery.stale_final_lists(t.sheet_rows, t.drive_items)


# --- ingest ------------------------------------------------------------------------

def decode_csv_bodies(spark, base_dir) -> DataFrame:
    return decode_bodies(_t(spark, base_dir).csv_bodies)


def csv_records(spark, base_dir) -> DataFrame:
    return _csv_records(_t(spark, base_dir).csv_bodies)


def project_sites(spark, base_dir) -> DataFrame:
    return _project_sites(_t(spark, base_dir).csv_bodies)


# --- validation ----------------------------------------------------------------------

def _validation_records(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return validation.validation_records(t.sheet_rows, t.drive_items, t.csv_bodies, t.exemptions)


def check_file_bodies(spark, base_dir) -> DataFrame:
    return validation.check_file_bodies(_validation_records(spark, base_dir))


def check_headers(spark, base_dir) -> DataFrame:
    return validation.check_headers(_validation_records(spark, base_dir))


def check_rows(spark, base_dir) -> DataFrame:
    return validation.check_rows(_validation_records(spark, base_dir))


def flag_duplicate_sites(spark, base_dir) -> DataFrame:
    return validation.flag_duplicate_sites(_validation_records(spark, base_dir))


def file_status(spark, base_dir, mode: str = "check") -> DataFrame:
    return validation.file_status(_validation_records(spark, base_dir), mode).drop(
        "group_pref", "group_city")


def file_coords_notice(spark, base_dir) -> DataFrame:
    return validation.file_coords_notice(_validation_records(spark, base_dir))


# --- consolidation ---------------------------------------------------------------------

def _merge_records(spark, base_dir, prefecture=None, city=None, bodies: DataFrame | None = None) -> DataFrame:
    t = _t(spark, base_dir)
    targets = discovery.registry_targets(t.sheet_rows, prefecture, city)
    return consolidate.merge_records(t.sheet_rows, t.drive_items, t.csv_bodies if bodies is None else bodies, targets=targets)


def site_union(spark, base_dir) -> DataFrame:
    return consolidate.site_union(_merge_records(spark, base_dir)).select(
        "row_num", "group_pref", "group_city", "file_id", "file_rank", "record_no", "n_fields",
        "prefecture", "city", "number", "address", "name", "lat", "long", "note")


def dedup_keep_last(spark, base_dir) -> DataFrame:
    return consolidate.dedup_keep_last(_merge_records(spark, base_dir))


def final_lists_dir(spark, base_dir) -> str:
    """Default folder of the final lists made from the tables in ``base_dir``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/final_lists/{runs.run_key(base_dir)}"


def finalize_site_lists(spark, base_dir, prefecture=None, city=None, out_dir: str | None = None,
                        bodies: DataFrame | None = None) -> DataFrame:
    """Final lists of all target groups, or of one prefecture or municipality.

    Each merged group's list also becomes the file
    ``{out_dir}/{row_num}/{city}_normalized_final.csv`` in place of its previous one;
    ``out_dir`` is by default the same folder every time (``final_lists_dir``).
    ``bodies`` stands in for the table ``csv_bodies``; one from ``sources.body_tables`` is
    joined in place."""
    records = _merge_records(spark, base_dir, prefecture, city, bodies)
    lists = consolidate.finalize_site_lists(records).checkpoint()  # read for the files and by the caller
    write_final_files(lists, consolidate.merged_cities(records), out_dir or final_lists_dir(spark, base_dir))
    return lists


def _unique_records(spark, base_dir) -> DataFrame:
    """Merge records with each list once, also if several registry rows name it."""
    t = _t(spark, base_dir)
    targets = places.distinct_lists(discovery.registry_targets(t.sheet_rows))
    return consolidate.merge_records(t.sheet_rows, t.drive_items, t.csv_bodies, targets=targets)


def _national_table(spark, base_dir, out_dir: str | None) -> DataFrame:
    t = _t(spark, base_dir)
    version, _ = runs.table_versions(spark, *map(t.path, ("sheet_rows", "drive_items", "csv_bodies")))
    key = runs.run_key(civicsift.__version__, base_dir, version)
    run = runs.StagedRun(spark, out_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/national_sites/{key}")
    run.stage(f"sites-{key}", lambda: places.national_sites(consolidate.final_sites(_unique_records(spark, base_dir))),
              partition_by=("usable",))
    return spark.read.schema(places.SITES).parquet(run.path(f"sites-{key}"))


def national_site_table(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """All polling places with usable coordinates, as one typed table.

    One pass over the final lists writes these rows and, beside them, the rows that
    ``quarantined_sites`` returns."""
    return _national_table(spark, base_dir, out_dir).filter("usable").drop("usable", "written")


def quarantined_sites(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """The rows that ``national_site_table`` leaves out, with their text as it was."""
    return places.as_listed(_national_table(spark, base_dir, out_dir))


def site_conflicts(spark, base_dir) -> DataFrame:
    """Polling places that a final list holds several times with different coordinates."""
    return places.site_conflicts(consolidate.final_sites(_merge_records(spark, base_dir)))


def site_history(spark, base_dir) -> DataFrame:
    """Every polling place's versions through its municipality's lists."""
    return consolidate.site_history(_merge_records(spark, base_dir))


def merge_stats(spark, base_dir) -> DataFrame:
    return consolidate.merge_stats(_merge_records(spark, base_dir))


def check_merge_inputs(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return consolidate.check_merge_inputs(t.sheet_rows, t.drive_items, t.csv_bodies)


# --- repair and reports ---------------------------------------------------------------

def _site_rows(spark, base_dir) -> DataFrame:
    return consolidate.site_union(_merge_records(spark, base_dir))


def site_full_addresses(spark, base_dir) -> DataFrame:
    return repair.site_full_addresses(_validation_records(spark, base_dir))


def geocoder_disagreement(spark, base_dir) -> DataFrame:
    return repair.geocoder_disagreement(_t(spark, base_dir).geocodes)


def repair_coordinates(spark, base_dir) -> DataFrame:
    return repair.repair_coordinates(_validation_records(spark, base_dir), _t(spark, base_dir).geocodes)


def repair_gate(spark, base_dir) -> DataFrame:
    return repair.repair_gate(_validation_records(spark, base_dir), _t(spark, base_dir).geocodes)


def geocode_worklist(spark, base_dir) -> DataFrame:
    return repair.geocode_worklist(_validation_records(spark, base_dir), _t(spark, base_dir).geocodes)


def _records_to_check(spark, base_dir) -> DataFrame:
    """Merge records of all target groups that are not exempt."""
    t = _t(spark, base_dir)
    exempt = discovery.mark_exempt(t.sheet_rows, t.exemptions).filter("exempt").select("row_num")
    targets = discovery.registry_targets(t.sheet_rows).join(exempt, "row_num", "left_anti")
    return consolidate.merge_records(t.sheet_rows, t.drive_items, t.csv_bodies, targets=targets)


def audit_coordinates(spark, base_dir, threshold_m: float = config.SUSPICIOUS_DISTANCE_M) -> DataFrame:
    """Distance of every final row from the primary geocoder's answer for its address."""
    return points.audit_coordinates(consolidate.final_sites(_records_to_check(spark, base_dir)), _t(spark, base_dir).geocodes, threshold_m)


def reuse_known_points(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Fill unusable coordinates from other rows of the same address.

    Writes the new bodies of all files with filled rows as the table ``bodies`` (file_id,
    content) in ``out_dir``, by default a folder beside the checkpoints for each state of the
    tables, and returns what was filled."""
    t = _t(spark, base_dir)
    version, _ = runs.table_versions(spark, *map(t.path, ("sheet_rows", "drive_items", "csv_bodies", "exemptions")))
    key = runs.run_key(civicsift.__version__, base_dir, version)
    run = runs.StagedRun(spark, out_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/known_points/{key}")
    records = _records_to_check(spark, base_dir)
    filled = run.stage("filled", lambda: points.reuse_known_points(records))
    run.stage("bodies", lambda: repair.repaired_bodies(records, points.as_repairs(filled)))
    return filled


def natural_sort_keys(spark, base_dir) -> DataFrame:
    return quality.natural_sort_keys(_site_rows(spark, base_dir))


def extract_wards(spark, base_dir) -> DataFrame:
    return quality.extract_wards(_site_rows(spark, base_dir))


def transcode_plan(spark, base_dir) -> DataFrame:
    return quality.transcode_plan(_t(spark, base_dir).csv_bodies)


def approx_geocode_demand(spark, base_dir) -> DataFrame:
    return quality.approx_geocode_demand(_validation_records(spark, base_dir))


def approx_body_size_quantiles(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    inputs = discovery.input_files(t.sheet_rows, t.drive_items)
    return quality.approx_body_size_quantiles(inputs, t.csv_bodies)


def group_scorecard(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return quality.group_scorecard(
        discovery.registry_targets(t.sheet_rows),
        discovery.input_files(t.sheet_rows, t.drive_items),
        t.csv_bodies, _validation_records(spark, base_dir), _merge_records(spark, base_dir))


# --- trees ------------------------------------------------------------------------------

def _source_root_id(spark, base_dir) -> str:
    """Id of the source tree root, looked up once as a job parameter."""
    row = (sync.root_id_by_name(_t(spark, base_dir).drive_items, config.SOURCE_ROOT_NAME)
           .orderBy("root_id").first())
    if row is None:
        raise ValueError("no source tree root in the inventory")
    return row["root_id"]


def descendants(spark, base_dir) -> DataFrame:
    return tree.descendants(_t(spark, base_dir).drive_items)


def _one_root(spark, root_id: str | None) -> DataFrame | None:
    return None if root_id is None else spark.range(1).select(F.lit(root_id).alias("root_id"))


def tree_counts(spark, base_dir, root_id: str | None = None, skip_shortcuts: bool = False) -> DataFrame:
    """Item counts below every folder, or below one."""
    return tree.tree_counts(_t(spark, base_dir).drive_items, _one_root(spark, root_id), skip_shortcuts)


def tree_size(spark, base_dir, root_id: str | None = None) -> DataFrame:
    """Bytes below every folder, or below one."""
    return tree.tree_size(_t(spark, base_dir).drive_items, _one_root(spark, root_id))


def tree_listing(spark, base_dir, root_id: str | None = None, skip_shortcuts: bool = False) -> DataFrame:
    """Outline of the tree below ``root_id``, by default the source tree."""
    return tree.tree_listing(_t(spark, base_dir).drive_items, root_id or _source_root_id(spark, base_dir),
                             skip_shortcuts)


def snapshot_tree(spark, base_dir, taken_at: datetime = DEFAULT_SNAPSHOT_TIME,
                  root_id: str | None = None, skip_shortcuts: bool = False) -> DataFrame:
    """Snapshot of the tree below ``root_id``, by default the source tree."""
    t = _t(spark, base_dir)
    return tree.snapshot_tree(t.drive_items, t.csv_bodies, root_id or _source_root_id(spark, base_dir),
                              taken_at, skip_shortcuts)


def resume_snapshot(spark, base_dir, taken_at: datetime = DEFAULT_SNAPSHOT_TIME,
                    root_id: str | None = None, skip_shortcuts: bool = False) -> DataFrame:
    """What the ledger lacks of the snapshot with the same arguments."""
    t = _t(spark, base_dir)
    return tree.resume_snapshot(t.drive_items, t.csv_bodies, t.backup_ledger,
                                root_id or _source_root_id(spark, base_dir), taken_at, skip_shortcuts)


def update_snapshot(spark, base_dir, root_id: str | None = None, skip_shortcuts: bool = False,
                    snapshot_dir: str | None = None, files_per_step: int | None = None) -> DataFrame:
    """Bring a snapshot up to date with the inventory and its changes; returns what was done.

    The snapshot in ``snapshot_dir`` keeps a ledger of its own, which goes on from
    ``backup_ledger``.  Without a folder, each state of the tables gets a new one beside the
    checkpoints.  A stopped update goes on when the job is started again."""
    t = _t(spark, base_dir)
    inventory = tree.current_inventory(t.drive_items, t.drive_changes)
    if root_id is None:
        named = sync.root_id_by_name(inventory, config.SOURCE_ROOT_NAME).agg(F.min("root_id")).first()
        root_id = named[0] or ""
    version, newest = runs.table_versions(spark, *map(t.path, ("drive_items", "drive_changes", "csv_bodies", "backup_ledger")))
    key = runs.run_key(civicsift.__version__, base_dir, version, root_id, str(skip_shortcuts))
    snapshot = Snapshot(spark, snapshot_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/snapshots/{key}")
    changes = tree.snapshot_changes(inventory, snapshot.ledger(t.backup_ledger), root_id, skip_shortcuts)
    return snapshot.update(changes, inventory, t.path("csv_bodies"), newest, key, files_per_step)


def restore_from_snapshot(spark, base_dir, root_id: str | None = None, restored_dir: str | None = None) -> DataFrame:
    """What it takes to put the tree back as its snapshot holds it.

    Only if ``restored_dir`` names a new folder is the plan applied: the restored inventory is
    written there as a table."""
    t = _t(spark, base_dir)
    root_id = root_id or _source_root_id(spark, base_dir)
    plan = restore.restore_plan(t.drive_items, t.drive_changes, t.backup_ledger, t.csv_bodies, root_id)
    if restored_dir is not None:
        restore.restored_inventory(t.drive_items, t.drive_changes, plan, root_id).write.parquet(restored_dir)
    return plan


def ledger_duplicates(spark, base_dir) -> DataFrame:
    return tree.ledger_duplicates(_t(spark, base_dir).backup_ledger)


def prefecture_usage(spark, base_dir) -> DataFrame:
    return tree.prefecture_usage(_t(spark, base_dir).drive_items)


def folder_usage(spark, base_dir, prefecture=None, city=None) -> DataFrame:
    t = _t(spark, base_dir)
    return tree.folder_usage(discovery.registry_targets(t.sheet_rows, prefecture, city), t.drive_items)


def usage_total(spark, base_dir) -> DataFrame:
    return tree.usage_total(folder_usage(spark, base_dir))


def top_folders(spark, base_dir, k: int = 10) -> DataFrame:
    return tree.top_folders(folder_usage(spark, base_dir), k)


# --- link and publish ------------------------------------------------------------------------

def folder_map(spark, base_dir, source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    return sync.folder_map(_t(spark, base_dir).drive_items, source_root)


def link_registry(spark, base_dir, source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    """Folder links of the registry rows, looked up below the named tree root."""
    t = _t(spark, base_dir)
    return sync.link_registry(t.sheet_rows, sync.folder_map(t.drive_items, source_root)).drop("_found")


def link_stats(spark, base_dir, source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    t = _t(spark, base_dir)
    return sync.link_stats(sync.link_registry(t.sheet_rows, sync.folder_map(t.drive_items, source_root)))


def select_publishable(spark, base_dir, suffix: str = "",
                       source_root: str = config.SOURCE_ROOT_NAME) -> DataFrame:
    """Files to publish; ``suffix`` goes before the ending of their new names."""
    return sync.select_publishable(_t(spark, base_dir).drive_items, source_root, suffix).select(
        "dest_path", "source_id", "file_type", "modified_at")


def publish_final_files(spark, base_dir, suffix: str = "", source_root: str = config.SOURCE_ROOT_NAME,
                        dest_root: str = config.DEST_ROOT_NAME) -> DataFrame:
    """Copy plan from one named tree to another."""
    return sync.publish_final_files(_t(spark, base_dir).drive_items, source_root, dest_root, suffix).select(
        "dest_path", "source_id", "existing_id", "file_type", "action", "reason")


def missing_dest_folders(spark, base_dir, source_root: str = config.SOURCE_ROOT_NAME,
                         dest_root: str = config.DEST_ROOT_NAME) -> DataFrame:
    """Folders that the destination tree lacks for the source tree's municipalities."""
    return sync.missing_dest_folders(_t(spark, base_dir).drive_items, source_root, dest_root)


def apply_publish_plan(spark, base_dir, suffix: str = "", source_root: str = config.SOURCE_ROOT_NAME,
                       dest_root: str = config.DEST_ROOT_NAME) -> DataFrame:
    """The inventory as it stands after ``publish_final_files`` with the same arguments."""
    return sync.apply_publish_plan(_t(spark, base_dir).drive_items, source_root, dest_root, suffix)


def sync_stats(spark, base_dir, suffix: str = "", source_root: str = config.SOURCE_ROOT_NAME,
               dest_root: str = config.DEST_ROOT_NAME) -> DataFrame:
    """Counts over ``publish_final_files`` with the same arguments."""
    return sync.sync_stats(sync.publish_final_files(_t(spark, base_dir).drive_items, source_root, dest_root, suffix))


def registry_coverage(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return sync.registry_coverage(t.sheet_rows, t.drive_items)


def apply_cleanup(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return sync.apply_cleanup(t.sheet_rows, t.drive_items)


def refresh_plan(spark, base_dir) -> DataFrame:
    """What the changes since the inventory was exported mean for each registry row."""
    t = _t(spark, base_dir)
    return upkeep.refresh_plan(t.sheet_rows, t.drive_items, t.drive_changes)


def folder_layout_conflicts(spark, base_dir) -> DataFrame:
    """Municipalities whose folders stand under several layouts, changes included."""
    t = _t(spark, base_dir)
    return upkeep.folder_layout_conflicts(tree.current_inventory(t.drive_items, t.drive_changes))


def unregistered_folders(spark, base_dir) -> DataFrame:
    t = _t(spark, base_dir)
    return upkeep.unregistered_folders(t.sheet_rows, t.drive_items)


# --- whole runs ----------------------------------------------------------------------------

def _validation_run(spark, base_dir, prefecture=None, city=None, cutoff_jst=None):
    t = _t(spark, base_dir)
    return runs.ValidationRun(t.sheet_rows, t.drive_items, t.csv_bodies, t.exemptions,
                              prefecture, city, cutoff_jst)


def validate_site_files(spark, base_dir, prefecture=None, city=None,
                        cutoff_jst: str | None = None) -> DataFrame:
    """The validation run's issue table (file checks, row checks and plans)."""
    return _validation_run(spark, base_dir, prefecture, city, cutoff_jst).issues()


def run_summary(spark, base_dir, cutoff_jst: str | None = None,
                apply_deletions: bool = True) -> DataFrame:
    """One summary row of a validation run; with ``apply_deletions`` the
    cleanup is applied to a new catalog version and its removals counted."""
    t = _t(spark, base_dir)
    run = _validation_run(spark, base_dir, cutoff_jst=cutoff_jst)
    applied = runs.removed_by_cleanup(t.sheet_rows, t.drive_items) if apply_deletions else None
    return run.summary(applied)


def validate_and_repair(spark, base_dir, prefecture=None, city=None,
                        cutoff_jst: str | None = None) -> DataFrame:
    """Update-mode run: per file, the action taken and the new body."""
    run = _validation_run(spark, base_dir, prefecture, city, cutoff_jst)
    return runs.update_outcomes(run, _t(spark, base_dir).geocodes)


def daily_refresh(spark, base_dir, changed_since: datetime = DEFAULT_CUTOFF_UTC,
                  run_at: datetime | None = None, lists_dir: str | None = None) -> DataFrame:
    """Scheduled refresh, staged under the shared checkpoint folder.

    The final lists go to ``lists_dir``, by default the folder that
    ``finalize_site_lists`` writes to.

    Calling it again resumes the same run as long as no input table has changed;
    changed tables start a new one.  ``run_at`` dates the new lists, by default with
    the time of the newest input file."""
    t = _t(spark, base_dir)
    version, newest = runs.table_versions(spark, *(t.path(name) for name in (
        "sheet_rows", "drive_items", "csv_bodies", "exemptions", "geocodes")))
    run_at = run_at or newest
    key = runs.run_key(civicsift.__version__, base_dir, version, changed_since.isoformat(),
                       run_at.isoformat())
    run_dir = f"{ensure_checkpoint_dir(spark).rstrip('/')}/daily_refresh/{key}"
    return runs.daily_refresh(spark, t.sheet_rows, t.drive_items, t.csv_bodies, t.exemptions,
                              t.geocodes, run_dir, lists_dir or final_lists_dir(spark, base_dir), changed_since, run_at)


# --- streams ---------------------------------------------------------------------------------

def _stream_dir(spark, base_dir, name: str, source: str) -> str:
    """Output and checkpoint folder of one stream job over one source; the same job
    resumes from it.  A changed registry, inventory or exemption list starts anew, so
    that it also applies to files read before."""
    t = _t(spark, base_dir)
    version, _ = runs.table_versions(spark, *map(t.path, ("sheet_rows", "drive_items", "exemptions")))
    key = runs.run_key(civicsift.__version__, name, source, version)
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{name}/{key}"


def stream_file_checks(spark, base_dir, source: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Body checks of input files as they land in ``source`` (default: the
    body table), one current result per file."""
    t = _t(spark, base_dir)
    source = source or t.path("csv_bodies")
    out = _stream_dir(spark, base_dir, "file_checks", source)
    stream = streams.body_stream(spark, source, max_files_per_trigger)
    streams.stream_file_checks(stream, t.sheet_rows, t.drive_items, t.exemptions, out)
    return streams.current_file_checks(spark, out)


def stream_issue_counts(spark, base_dir, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row-issue counts per group, rule and severity."""
    t = _t(spark, base_dir)
    source = source or t.path("csv_bodies")
    out = _stream_dir(spark, base_dir, "issue_counts", source)
    stream = streams.body_stream(spark, source, max_files_per_trigger)
    streams.stream_issue_counts(stream, t.sheet_rows, t.drive_items, t.exemptions, out)
    return streams.current_issue_counts(spark, out)


def stream_final_upsert(spark, base_dir, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Final site lists kept current as input files land."""
    t = _t(spark, base_dir)
    source = source or t.path("csv_bodies")
    out = _stream_dir(spark, base_dir, "final_upsert", source)
    stream = streams.body_stream(spark, source, max_files_per_trigger)
    streams.stream_final_upsert(stream, t.sheet_rows, t.drive_items, out)
    return streams.current_final_lists(spark, out)
