"""Merge of each group's base and append lists into one final site list.

Pipeline: union of every group's readable inputs (lineage: group, file rank,
record number) -> drop rows with blank coordinates -> keep the last row of
every repeated (number, name, lat, long) -> natural sort -> positions.
Each list is merged by one task.  For a municipality holding very many rows the
dedup window is keyed by the site key, not by the group, and positions come from
a range-partitioned sort, so that its list spreads over many tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift import config
from civicsift.functions.text import extract_ward, natural_key
from civicsift.operators import discovery
from civicsift.operators.ordering import positions
from civicsift.operators.records import header_has, is_readable, records_of, site_cells

_LINEAGE = ("row_num", "group_pref", "group_city", "file_rank")
_DEDUP_KEY = ("number", "name", "lat", "long")

# Records up to which one task merges a municipality's whole list; some 50 MB of text.
LONG_LIST = 250_000


def merge_records(sheet_rows, drive_items, csv_bodies, targets=None) -> DataFrame:
    """Records of every group's merge inputs (base or stand-in, appends),
    for all targets or the given ones.

    The result feeds several aggregates of one merge, so it is persisted
    (memory, spilling to disk) and the bodies are parsed once per job.
    """
    inputs = discovery.input_files(sheet_rows, drive_items, targets=targets)
    return records_of(inputs, csv_bodies, keep=_LINEAGE).persist(StorageLevel.MEMORY_AND_DISK)


def readable_files(records: DataFrame) -> DataFrame:
    """One row per readable input: decoded, parsed and holding a record."""
    return records.filter((F.col("record_no") == 1) & is_readable()).select(
        *_LINEAGE, "file_id", "header", "n_records")


def merge_groups(records: DataFrame) -> DataFrame:
    """Per group: readable file count and whether the first readable input
    has both coordinate columns (groups without it are not merged)."""
    files = readable_files(records)
    return files.groupBy("row_num", "group_pref", "group_city").agg(
        F.count("*").alias("n_files"),
        F.min_by(header_has("lat") & header_has("long"),
                 F.struct("file_rank", "file_id")).alias("mergeable"),
    )


def merged_cities(records: DataFrame) -> DataFrame:
    """``row_num`` and ``city`` of every group that is merged, also if no row is left."""
    return merge_groups(records).filter(F.col("mergeable")).select("row_num", F.col("group_city").alias("city"))


def site_union(records: DataFrame) -> DataFrame:
    """Every data record of every readable input, aligned by header name."""
    d = records.filter(is_readable() & (F.col("record_no") >= 2))
    return d.select(*_LINEAGE, "file_id", "record_no", "n_fields", *site_cells())


def _non_blank(sites: DataFrame) -> DataFrame:
    return sites.filter((F.col("lat") != "") & (F.col("long") != ""))


def mark_removed(sites: DataFrame) -> DataFrame:
    """Adds ``removed``: not the last, by (file_rank, record_no), among rows
    of its group with equal (number, name, lat, long).  Rows with an empty
    number or name never take part: each forms its own window partition, so
    they neither pile up in one task nor remove anything."""
    eligible = (F.col("number") != "") & (F.col("name") != "")
    key = F.when(eligible, F.struct(*[F.col(c) for c in _DEDUP_KEY])).otherwise(
        F.struct(F.col("file_id").alias("number"), F.col("record_no").cast("string").alias("name"),
                 F.lit(None).cast("string").alias("lat"), F.lit(None).cast("string").alias("long")))
    w = Window.partitionBy("row_num", "_dedup_key")
    last = F.max(F.struct("file_rank", "record_no")).over(w)
    return (
        sites.withColumn("_dedup_key", key)
        .withColumn("removed", F.struct("file_rank", "record_no") != last)
        .drop("_dedup_key")
    )


def dedup_keep_last(records: DataFrame) -> DataFrame:
    """Each non-blank data record with whether the keep-last rule removes it."""
    marked = mark_removed(_non_blank(site_union(records)))
    return marked.select("row_num", "file_id", "record_no", "file_rank", "removed")


def site_history(records: DataFrame) -> DataFrame:
    """Every polling place's successive versions through its municipality's lists.

    Rows of one municipality with equal number and name are one site, read in merge order,
    removed rows included.  A version is a run of rows that agree in address, lat, long and note;
    ``changed`` names those that differ from the version before."""
    site, cells = ("row_num", "number", "name"), ("address", "lat", "long", "note")
    rows = _non_blank(site_union(records)).filter((F.col("number") != "") & (F.col("name") != ""))
    order = Window.partitionBy(*site).orderBy("file_rank", "record_no", "file_id")
    names = F.array_compact(F.array(*(F.when(F.col(c) != F.col(f"_before.{c}"), c) for c in cells)))
    numbered = rows.withColumn("_before", F.lag(F.struct(*cells)).over(order)).withColumn(
        "_row", F.row_number().over(order)).withColumn("_rows", F.count("*").over(Window.partitionBy(*site)))
    first = numbered.withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(names)).filter(
        F.col("_before").isNull() | (F.size("changed") > 0))
    following = F.lead("_row").over(order)
    return first.select(
        *site, F.row_number().over(order).cast("bigint").alias("version"), "file_id", "record_no",
        (F.coalesce(following, F.col("_rows") + 1) - F.col("_row")).cast("bigint").alias("n_rows"), *cells, "changed",
        following.isNull().alias("is_current"))


def final_sites(records: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Surviving rows of mergeable groups with their position in the list, their ward
    and where they were read.

    The rows of a group are brought together once, and repeats and positions are found where
    they lie.  Only groups with more than ``long_list`` records are spread over several tasks."""
    order = [F.col("_ward").asc_nulls_first(), "_key", "file_rank", "record_no", "file_id"]
    files = readable_files(records).groupBy("row_num").agg(F.sum("n_records").alias("n"))
    long = [r.row_num for r in files.filter(F.col("n") > long_list).select("row_num").collect()]
    groups = merge_groups(records).filter(F.col("mergeable")).select("row_num")

    def kept(recs: DataFrame, groups: DataFrame, together: bool) -> DataFrame:
        sites = _non_blank(site_union(recs)).drop("n_fields")
        if together:
            sites = sites.repartition("row_num")
        rows = mark_removed(sites.join(groups, "row_num", "left_semi")).filter(~F.col("removed"))
        return rows.withColumn("_ward", extract_ward(F.col("address"))).withColumn("_key", natural_key(F.col("number")))

    is_long = F.col("row_num").isin(long)
    ordered = kept(records.filter(~is_long), groups.filter(~is_long), True).withColumn(
        "position", F.row_number().over(Window.partitionBy("row_num").orderBy(*order)).cast("bigint"))
    if long:
        ordered = ordered.unionByName(positions(kept(records.filter(is_long), groups.filter(is_long), False), ["row_num"], order))
    return ordered.select("row_num", "group_pref", "group_city", "position", *config.SITE_COLUMNS,
                          F.col("_ward").alias("ward"), "file_rank", "record_no")


def finalize_site_lists(records: DataFrame) -> DataFrame:
    """The final list of every mergeable group, one row per position."""
    return final_sites(records).select("row_num", "position", *config.SITE_COLUMNS)


def merge_stats(records: DataFrame) -> DataFrame:
    """Per mergeable group: rows read, blank rows dropped, duplicates removed
    and rows written."""
    groups = merge_groups(records).filter(F.col("mergeable"))
    sites = site_union(records)
    blank = (F.col("lat") == "") | (F.col("long") == "")
    marked = mark_removed(_non_blank(sites))
    read = sites.groupBy("row_num").agg(
        F.count("*").alias("rows_read"), F.count_if(blank).alias("blank_dropped"))
    removed = marked.groupBy("row_num").agg(F.count_if("removed").alias("duplicates_removed"))
    out = (
        groups.join(read, "row_num", "left")
        .join(removed, "row_num", "left")
        .fillna(0, subset=["rows_read", "blank_dropped", "duplicates_removed"])
    )
    return out.select(
        "row_num", "group_pref", "group_city", F.col("n_files").cast("bigint").alias("n_files"),
        "rows_read", "blank_dropped", "duplicates_removed",
        (F.col("rows_read") - F.col("blank_dropped") - F.col("duplicates_removed")).alias("rows_written"),
    )


def check_merge_inputs(sheet_rows, drive_items, csv_bodies) -> DataFrame:
    """Findings before a merge: NO_INPUT, UNREADABLE, NO_COORD_COLUMNS,
    HEADER_MISMATCH and NO_ROWS, for the base and append lists of each group."""
    targets = discovery.registry_targets(sheet_rows)
    inputs = discovery.input_files(sheet_rows, drive_items, with_stand_in=False)
    bodies = csv_bodies.select("file_id").withColumn("_has_body", F.lit(True))
    with_body = inputs.join(bodies, "file_id", "left")
    recs = records_of(inputs, csv_bodies, keep=_LINEAGE)
    files = recs.filter(F.coalesce("record_no", F.lit(1)) == 1)
    readable = files.filter(is_readable())
    decodable_unparsed = ~is_readable() & ~(
        F.col("encoding").isin("utf8", "utf8_bom", "cp932") & F.col("parse_error").isNull()
        & (F.col("n_records") == 0) & (F.col("n_bytes") > 0))
    unreadable_body = files.filter(decodable_unparsed).select(*_LINEAGE, "file_id")
    no_body = with_body.filter(F.col("_has_body").isNull()).select(*_LINEAGE, "file_id")
    unreadable = unreadable_body.unionByName(no_body).select(
        "group_pref", "group_city", "file_id", F.lit("UNREADABLE").alias("rule"))

    first = readable.groupBy("row_num", "group_pref", "group_city").agg(
        F.min_by(F.struct("header", "file_id"), F.struct("file_rank", "file_id")).alias("_first"),
        F.max(F.col("n_records") > 1).alias("_has_rows"),
    )
    no_coords = first.filter(
        ~(F.array_contains("_first.header", "lat") & F.array_contains("_first.header", "long"))
    ).select("group_pref", "group_city", "_first.file_id", F.lit("NO_COORD_COLUMNS").alias("rule"))
    mismatch = (
        readable.join(first.select("row_num", "_first"), "row_num")
        .filter((F.col("file_id") != F.col("_first.file_id")) & (F.col("header") != F.col("_first.header")))
        .select("group_pref", "group_city", "file_id", F.lit("HEADER_MISMATCH").alias("rule"))
    )
    has_input = inputs.select("row_num").distinct().withColumn("_in", F.lit(True))
    t = targets.join(has_input, "row_num", "left").join(
        first.select("row_num", "_has_rows"), "row_num", "left")
    no_input = t.filter(F.col("_in").isNull()).select(
        F.col("prefecture").alias("group_pref"), F.col("city").alias("group_city"),
        F.lit(None).cast("string").alias("file_id"), F.lit("NO_INPUT").alias("rule"))
    no_rows = t.filter(F.col("_in") & ~F.coalesce("_has_rows", F.lit(False))).select(
        F.col("prefecture").alias("group_pref"), F.col("city").alias("group_city"),
        F.lit(None).cast("string").alias("file_id"), F.lit("NO_ROWS").alias("rule"))
    out = no_input.unionByName(unreadable).unionByName(no_coords).unionByName(mismatch).unionByName(no_rows)
    return out.withColumn(
        "severity",
        F.when(F.col("rule") == "HEADER_MISMATCH", F.lit(config.WARNING)).otherwise(F.lit(config.ERROR)))
