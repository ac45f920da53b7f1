"""A folder tree on a file system read as the inventory and body tables.

Lists kept in a plain folder tree (local, HDFS, object storage) can be
checked with the same jobs as an exported drive inventory.  Spark's
``binaryFile`` source lists every file below the root in parallel; item ids
are the qualified paths, so the registry's folder ids are folder paths.

Folders are not listed by the source, so they are derived from the files'
paths: every folder holding a file, directly or deeper, appears once.
Folders without any file below them, and files and folders whose names
start with ``_`` or ``.``, are not visible to the source and do not appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift import config

# MIME type given to files by name extension; other files are plain bytes.
CSV_MIME = "text/csv"
OTHER_MIME = "application/octet-stream"


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included), as listed."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)


def folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Items below ``root`` in the ``drive_items`` layout; the root folder
    itself is the one item without a parent.  File bodies are not read."""
    qroot = qualified(spark, root)
    files = _listing(spark, root).select("path", "length", "modificationTime")
    parent = F.regexp_extract("path", r"^(.*)/[^/]+$", 1)
    name = F.substring_index("path", "/", -1)
    mime = F.when(F.lower(name).endswith(".csv"), F.lit(CSV_MIME)).otherwise(F.lit(OTHER_MIME))
    file_items = files.select(
        F.col("path").alias("id"), parent.alias("parent_id"), name.alias("name"),
        mime.alias("mime_type"), F.col("length").alias("size"),
        F.col("modificationTime").alias("modified_at"))
    # Every folder between the root and a file: prefixes of the relative path.
    up = F.col("_parent")
    rel = F.split(F.substr(up, F.lit(len(qroot) + 2)), "/")
    depth = F.when(up == F.lit(qroot), F.lit(0)).otherwise(F.size(rel))
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(depth, F.lit(1))),
        lambda i: F.concat_ws("/", F.lit(qroot), F.concat_ws("/", F.slice(rel, 1, i))))
    folders = (
        files.select(parent.alias("_parent")).distinct()
        .filter(up != F.lit(qroot))
        .select(F.explode(prefixes).alias("id")).distinct()
        .select("id", F.regexp_extract("id", r"^(.*)/[^/]+$", 1).alias("parent_id"),
                F.substring_index("id", "/", -1).alias("name"))
    )
    root_item = spark.range(1).select(
        F.lit(qroot).alias("id"), F.lit(None).cast("string").alias("parent_id"),
        F.lit(qroot.rsplit("/", 1)[-1]).alias("name"))
    folder_items = folders.unionByName(root_item).select(
        "id", "parent_id", "name", F.lit(config.FOLDER_MIME).alias("mime_type"),
        F.lit(None).cast("bigint").alias("size"), F.lit(None).cast("timestamp").alias("modified_at"))
    return file_items.unionByName(folder_items).select(
        "id", "parent_id", "name", "mime_type", "size", "modified_at",
        F.lit(False).alias("trashed"), F.lit(None).cast("string").alias("shortcut_target"))


def folder_bodies(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Bodies of the files below ``root`` whose name ends with ``suffix``
    (any case), in the ``csv_bodies`` layout."""
    files = _listing(spark, root)
    keep = F.lower(F.col("path")).endswith(suffix.lower())
    return files.filter(keep).select(F.col("path").alias("file_id"), "content")
