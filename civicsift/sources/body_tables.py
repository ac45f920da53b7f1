"""The body table stored by file id, so that joins with file lists leave the bodies in place.

A plain Parquet table of bodies is shuffled in full whenever a list of files that is too long to
broadcast is joined to it.  In a bucketed table every bucket holds its own range of hashed ids,
and only the list moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def store_bodies(csv_bodies: DataFrame, table: str, path: str, buckets: int) -> None:
    """Write bodies as the catalog table ``table`` with its files under ``path``.

    ``buckets`` should be at least ``spark.sql.shuffle.partitions``, or Spark deals the bodies
    out anew to use more tasks."""
    (csv_bodies.select("file_id", "content").repartition(buckets, "file_id").write.mode("overwrite").format("parquet")
     .bucketBy(buckets, "file_id").sortBy("file_id").option("path", path).saveAsTable(table))


def open_bodies(spark: SparkSession, table: str, path: str, buckets: int) -> DataFrame:
    """The table that ``store_bodies`` wrote with the same arguments, also in a session whose
    catalog does not know it yet."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} (file_id STRING, content BINARY) USING parquet "
                  f"CLUSTERED BY (file_id) SORTED BY (file_id) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return spark.table(table)
