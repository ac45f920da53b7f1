"""Registry targets and the discovery of each group's input files.

A *group* is one registry row marked complete, keyed by its sheet row
number.  Every operator here is a join of the registry against the drive
inventory on folder id, so all groups are found in one plan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift import config
from civicsift.functions.text import (
    is_append_name, kind_of, strip_ws,
)
from civicsift.functions.times import parse_cutoff_jst


def ts_lit(value: datetime):
    """A timestamp literal for a naive UTC datetime, independent of zones."""
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast("timestamp")


# --- registry ------------------------------------------------------------------

def registry_targets(sheet_rows: DataFrame, prefecture: str | None = None,
                     city: str | None = None,
                     status: str = config.STATUS_COMPLETE) -> DataFrame:
    """Registry rows marked complete, optionally for one prefecture or one
    prefecture and city.  Keys are not trimmed; null cells count as ''."""
    if city is not None and prefecture is None:
        raise ValueError("a city filter needs a prefecture")
    df = sheet_rows.select(
        "row_num",
        F.coalesce("prefecture", F.lit("")).alias("prefecture"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("folder_id", F.lit("")).alias("folder_id"),
        F.coalesce("status", F.lit("")).alias("status"),
    ).filter(F.col("status") == status)
    if prefecture is not None:
        df = df.filter(F.col("prefecture") == prefecture)
    if city is not None:
        df = df.filter(F.col("city") == city)
    return df.drop("status")


def registry_keys(sheet_rows: DataFrame) -> DataFrame:
    """Stripped (prefecture, city) join keys; rows with a blank key dropped."""
    return (
        sheet_rows.select(
            "row_num",
            strip_ws(F.coalesce("prefecture", F.lit(""))).alias("prefecture"),
            strip_ws(F.coalesce("city", F.lit(""))).alias("city"),
        )
        .filter((F.col("prefecture") != "") & (F.col("city") != ""))
    )


def mark_exempt(sheet_rows: DataFrame, exemptions: DataFrame) -> DataFrame:
    """Each target row with a flag telling whether its group is exempt."""
    ex = exemptions.select("prefecture", "city").distinct().withColumn("exempt", F.lit(True))
    t = registry_targets(sheet_rows)
    return (
        t.join(F.broadcast(ex), ["prefecture", "city"], "left")
        .select("row_num", "prefecture", "city",
                F.coalesce("exempt", F.lit(False)).alias("exempt"))
    )


def registry_folder_check(sheet_rows: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Whether each complete registry row points at an existing live folder."""
    t = sheet_rows.filter(F.coalesce("status", F.lit("")) == config.STATUS_COMPLETE).select(
        "row_num", "prefecture", "city", "folder_id")
    items = drive_items.select(
        F.col("id").alias("_id"), F.col("name").alias("folder_name"), "mime_type", "trashed")
    j = t.join(items, t.folder_id == items._id, "left")
    status = (
        F.when(F.coalesce(F.col("folder_id"), F.lit("")) == "", F.lit("no_id"))
        .when(F.col("_id").isNull(), F.lit("missing"))
        .when(F.col("mime_type") != config.FOLDER_MIME, F.lit("not_folder"))
        .when(F.col("trashed"), F.lit("trashed"))
        .otherwise(F.lit("ok"))
    )
    return j.select("row_num", "prefecture", "city", "folder_id",
                    status.alias("status"), "folder_name")


# --- inventory -----------------------------------------------------------------

def catalog(drive_items: DataFrame) -> DataFrame:
    """The drive inventory with a ``kind`` column: folder, shortcut or file."""
    return drive_items.withColumn("kind", kind_of("mime_type"))


def catalog_children(drive_items: DataFrame, folder_ids: DataFrame | None = None,
                     include_trashed: bool = False,
                     skip_shortcuts: bool = False) -> DataFrame:
    """Direct children of the given folders (default: every folder)."""
    items = catalog(drive_items)
    if folder_ids is None:
        folder_ids = items.filter(F.col("kind") == "folder").select("id")
    parents = folder_ids.select(F.col(folder_ids.columns[0]).alias("_pid")).distinct()
    df = items.join(parents, items.parent_id == parents._pid, "left_semi")
    if not include_trashed:
        df = df.filter(~F.col("trashed"))
    if skip_shortcuts:
        df = df.filter(F.col("kind") != "shortcut")
    return df.select("parent_id", "id", "name", "kind", "size", "modified_at")


def check_roots(drive_items: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Whether each requested root exists and is a folder, with its name."""
    if ids is None:
        ids = drive_items.filter(F.col("parent_id").isNull()).select("id")
    req = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
    items = drive_items.select(F.col("id").alias("_id"), "name", "mime_type", "trashed")
    j = req.join(items, req.id == items._id, "left")
    status = (
        F.when(F.col("_id").isNull(), F.lit("missing"))
        .when(F.col("mime_type") != config.FOLDER_MIME, F.lit("not_folder"))
        .otherwise(F.lit("ok"))
    )
    return j.select("id", status.alias("status"), "name", "trashed")


def fetch_by_name(drive_items: DataFrame, csv_bodies: DataFrame,
                  requests: DataFrame) -> DataFrame:
    """Body of the first file in each requested folder whose name equals the
    requested name ignoring case; smallest (name, id) wins."""
    req = requests.select("folder_id", "filename").distinct()
    files = catalog(drive_items).filter(
        (~F.col("trashed")) & (F.col("kind") == "file")
    ).select(F.col("parent_id").alias("_pid"), F.col("id").alias("_fid"),
             F.col("name").alias("_name"))
    cand = req.join(
        files,
        (req.folder_id == files._pid) & (F.lower(req.filename) == F.lower(files._name)),
        "left",
    )
    chosen = cand.groupBy("folder_id", "filename").agg(
        F.min(F.struct("_name", "_fid")).alias("_best"))
    chosen = chosen.select("folder_id", "filename", F.col("_best._fid").alias("file_id"))
    bodies = csv_bodies.select(F.col("file_id").alias("_bid"), "content")
    out = chosen.join(bodies, chosen.file_id == bodies._bid, "left")
    status = (
        F.when(F.col("file_id").isNull(), F.lit("not_found"))
        .when(F.col("_bid").isNull(), F.lit("no_body"))
        .otherwise(F.lit("ok"))
    )
    return out.select("folder_id", "filename", "file_id", "content", status.alias("status"))


# --- group files ------------------------------------------------------------------

def group_files(targets: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Non-trashed plain files directly in each target's folder.

    The inventory side is the large one; it is filtered before the join so
    only candidate files are shuffled, and AQE splits a hot folder's
    partition when one municipality holds far more files than the rest.
    """
    files = catalog(drive_items).filter(
        (~F.col("trashed")) & (F.col("kind") == "file") & F.col("parent_id").isNotNull()
    ).select(
        F.col("parent_id").alias("_pid"), F.col("id").alias("file_id"), "name",
        "size", "modified_at", "mime_type",
    )
    return targets.join(files, targets.folder_id == files._pid, "inner").drop("_pid")


def _input_role(name, city):
    base = F.concat(city, F.lit(config.BASE_SUFFIX))
    return (
        F.when(name == base, F.lit("base"))
        .when(is_append_name(name, city), F.lit("append"))
    )


def _stand_in_priority(name, city):
    base = F.concat(city, F.lit(config.BASE_SUFFIX))
    p = None
    for i, suffix in enumerate(config.MISSPELT_BASE_SUFFIXES, start=1):
        cond = name == F.concat(city, F.lit(suffix))
        p = F.when(cond, F.lit(i)) if p is None else p.when(cond, F.lit(i))
    k = len(config.MISSPELT_BASE_SUFFIXES) + 1
    return p.when(F.endswith(name, base) & (F.length(name) > F.length(base)), F.lit(k))


def _classified_files(targets: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Group files with their role: 'base', 'append', or a stand-in priority.

    ``_append_rank`` numbers a group's append files 1, 2, ... in (name, id) order.

    A municipality may hold a large share of all files, so no task gets a whole
    group: files are counted and ranked by the beginning of their names, which for
    append files reaches to the end of the date.  One row for each of these parts then
    tells how many append files the earlier parts hold, whether the group has its
    base list, and which stand-in ranks first.
    """
    city, name = F.col("city"), F.col("name")
    files = group_files(targets, drive_items).withColumns({
        "_role": _input_role(name, city), "_prio": _stand_in_priority(name, city),
        "_part": F.substring(name, F.lit(1), F.length(city) + F.lit(len(config.APPEND_INFIX) + len("yyyymmdd"))),
    })
    parts = files.groupBy("row_num", "_part").agg(
        F.count_if(F.col("_role") == "append").alias("_appends"),
        F.max(F.coalesce(F.col("_role") == "base", F.lit(False))).alias("_has_base"),
        F.min(F.when(F.col("_prio").isNotNull(),
                     F.struct(F.col("_prio"), F.col("name"), F.col("file_id")))).alias("_best"),
    )
    group = Window.partitionBy("row_num")
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "row_num", "_part", F.coalesce(F.sum("_appends").over(earlier), F.lit(0)).alias("_earlier"),
        F.max("_has_base").over(group).alias("_has_base"), F.min("_best").over(group).alias("_best"))
    in_part = Window.partitionBy("row_num", "_part", "_role").orderBy("name", "file_id")
    return (
        files.join(parts, ["row_num", "_part"], "inner")
        .withColumn("_is_stand_in", (~F.col("_has_base")) & F.col("_prio").isNotNull()
                    & (F.struct(F.col("_prio"), F.col("name"), F.col("file_id")) == F.col("_best")))
        .withColumn("_append_rank", F.when(
            F.col("_role") == "append", F.col("_earlier") + F.row_number().over(in_part)))
    )


def rename_plan(sheet_rows: DataFrame, drive_items: DataFrame,
                targets: DataFrame | None = None) -> DataFrame:
    """For groups with no base list, the one stand-in file to rename to it."""
    t = targets if targets is not None else registry_targets(sheet_rows)
    return _classified_files(t, drive_items).filter(F.col("_is_stand_in")).select(
        "row_num",
        F.col("prefecture").alias("group_pref"),
        F.col("city").alias("group_city"),
        "file_id",
        F.col("name").alias("old_name"),
        F.concat("city", F.lit(config.BASE_SUFFIX)).alias("new_name"),
    )


def input_files(sheet_rows: DataFrame, drive_items: DataFrame,
                with_stand_in: bool = True, targets: DataFrame | None = None) -> DataFrame:
    """Each target's input files in merge order.

    The base list (or its stand-in when missing and ``with_stand_in``) has
    file_rank 0; append files follow as 1, 2, ... in (name, id) order.
    Columns: row_num, group_pref, group_city, folder_id, file_id, name,
    size, modified_at, mime_type, file_rank, is_stand_in.
    """
    t = targets if targets is not None else registry_targets(sheet_rows)
    files = _classified_files(t, drive_items)
    keep = F.col("_role").isNotNull()
    if with_stand_in:
        keep = keep | F.col("_is_stand_in")
    chosen = files.filter(keep)
    return chosen.select(
        "row_num",
        F.col("prefecture").alias("group_pref"),
        F.col("city").alias("group_city"),
        "folder_id", "file_id", "name", "size", "modified_at", "mime_type",
        F.coalesce("_append_rank", F.lit(0)).cast("int").alias("file_rank"),
        (F.col("_role").isNull()).alias("is_stand_in"),
    )


def discover_inputs(sheet_rows: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Each target group's input files in merge order (see ``input_files``)."""
    return input_files(sheet_rows, drive_items).select(
        "row_num", "group_pref", "group_city", "file_id", "name", "file_rank", "is_stand_in")


def validation_inputs(sheet_rows: DataFrame, drive_items: DataFrame,
                      targets: DataFrame | None = None,
                      with_stand_in: bool = False) -> DataFrame:
    """Files a validation run checks: base and append lists of each group,
    one row per (group, file) even when a municipality is listed twice."""
    return (
        input_files(sheet_rows, drive_items, with_stand_in=with_stand_in, targets=targets)
        .select("group_pref", "group_city", "file_id", "name", "file_rank", "modified_at")
        .dropDuplicates(["group_pref", "group_city", "file_id"])
    )


def modified_since(sheet_rows: DataFrame, drive_items: DataFrame, cutoff: str) -> DataFrame:
    """Inputs split into checked and skipped by a 'yyyyMMdd[HHmm]' JST cutoff.

    A file is skipped only when its time is known and strictly earlier."""
    at = ts_lit(parse_cutoff_jst(cutoff))
    inputs = input_files(sheet_rows, drive_items)
    return inputs.select(
        "row_num", "file_id", "modified_at",
        F.coalesce(F.col("modified_at") < at, F.lit(False)).alias("skipped"),
    )


def changed_groups(sheet_rows: DataFrame, drive_items: DataFrame,
                   cutoff: datetime) -> DataFrame:
    """Target groups with an input modified at or after a UTC cutoff, or of
    unknown time."""
    at = ts_lit(cutoff)
    inputs = input_files(sheet_rows, drive_items)
    changed = F.col("modified_at").isNull() | (F.col("modified_at") >= at)
    agg = inputs.groupBy("row_num", "group_pref", "group_city").agg(
        F.count_if(changed).alias("n_changed"),
        F.count("*").alias("n_inputs"),
        F.max("modified_at").alias("last_modified"),
    )
    return agg.filter(F.col("n_changed") > 0)


def deletion_plan(sheet_rows: DataFrame, drive_items: DataFrame,
                  marker: str = config.DELETION_MARKER,
                  targets: DataFrame | None = None) -> DataFrame:
    """Direct children of target folders whose name carries the marker."""
    t = targets if targets is not None else registry_targets(sheet_rows)
    items = catalog(drive_items).filter(
        (~F.col("trashed")) & F.col("name").contains(marker) & F.col("parent_id").isNotNull()
    ).select(F.col("parent_id").alias("_pid"), "id", "name", "kind")
    j = t.join(items, t.folder_id == items._pid)
    return j.select(
        "row_num", F.col("prefecture").alias("group_pref"),
        F.col("city").alias("group_city"), "id", "name", "kind")


def stale_final_lists(sheet_rows: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Groups whose final list is missing or older than one of its inputs."""
    t = registry_targets(sheet_rows)
    inputs = input_files(sheet_rows, drive_items)
    newest = inputs.groupBy("row_num").agg(
        F.max("modified_at").alias("newest_input"),
        F.count_if(F.col("modified_at").isNull()).alias("_n_null"),
    )
    # Several finals: the latest known time wins, then the smallest id.
    finals = (
        group_files(t, drive_items)
        .filter(F.col("name") == F.concat("city", F.lit(config.FINAL_SUFFIX)))
        .groupBy("row_num")
        .agg(F.min_by(
            F.struct(F.col("file_id").alias("final_id"), F.col("modified_at").alias("final_at")),
            F.struct(F.col("modified_at").isNull(), -F.unix_micros("modified_at"), F.col("file_id")),
        ).alias("_f"))
        .select("row_num", "_f.final_id", "_f.final_at")
    )
    j = t.join(finals, "row_num", "left").join(newest, "row_num", "left")
    older = (F.coalesce(F.col("_n_null"), F.lit(0)) > 0) | (F.col("newest_input") > F.col("final_at"))
    reason = (
        F.when(F.col("final_id").isNull(), F.lit("missing"))
        .when(F.col("final_at").isNull(), F.lit("unknown_time"))
        .when(older, F.lit("older"))
    )
    return j.select(
        "row_num", F.col("prefecture").alias("group_pref"), F.col("city").alias("group_city"),
        "final_id", reason.alias("reason"), "newest_input",
    ).filter(F.col("reason").isNotNull())


def registry_duplicates(sheet_rows: DataFrame) -> DataFrame:
    """Municipalities listed on more than one registry row, compared on the
    stripped keys, with their row numbers in order."""
    keys = registry_keys(sheet_rows)
    return (
        keys.groupBy("prefecture", "city")
        .agg(F.count("*").alias("n_rows"), F.array_sort(F.collect_list("row_num")).alias("row_nums"))
        .filter(F.col("n_rows") > 1)
    )


def orphan_bodies(csv_bodies: DataFrame, drive_items: DataFrame) -> DataFrame:
    """Bodies without a live file in the inventory: 'missing' (no item),
    'trashed', or 'not_file' (the id is a folder or shortcut)."""
    items = catalog(drive_items).select(F.col("id").alias("file_id"), "trashed", "kind")
    j = csv_bodies.select("file_id", F.length("content").cast("bigint").alias("n_bytes")).join(
        items, "file_id", "left")
    reason = (
        F.when(F.col("kind").isNull(), F.lit("missing"))
        .when(F.col("trashed"), F.lit("trashed"))
        .when(F.col("kind") != "file", F.lit("not_file"))
    )
    return j.select("file_id", reason.alias("reason"), "n_bytes").filter(F.col("reason").isNotNull())
