"""Streaming jobs end equal to their batch counterparts, whatever the
arrival order, and a restart adds nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from civicsift.operators import validation
from civicsift.plans import jobs
from civicsift.streaming import bodies


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    """The body table split into several files, landing in random order."""
    path = tempfile.mkdtemp(prefix="landing-") + "/bodies"
    spark.read.parquet(f"{sf_small}/csv_bodies.parquet").repartition(5).write.parquet(path)
    return path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_file_checks_stream(spark, sf_small, landing):
    s = jobs.stream_file_checks(spark, sf_small, source=landing, max_files_per_trigger=2)
    assert _same(s, jobs.check_file_bodies(spark, sf_small))


def test_issue_counts_stream_and_restart(spark, sf_small, landing):
    s = jobs.stream_issue_counts(spark, sf_small, source=landing, max_files_per_trigger=1)
    recs = jobs._validation_records(spark, sf_small)
    batch = validation.check_rows(recs).select("group_pref", "group_city", "rule", "severity") \
        .unionByName(validation.flag_duplicate_sites(recs).select(
            "group_pref", "group_city", F.lit("DUPLICATE").alias("rule"), "severity")) \
        .groupBy("group_pref", "group_city", "rule", "severity").agg(F.count("*").alias("n"))
    assert _same(s, batch)
    again = jobs.stream_issue_counts(spark, sf_small, source=landing, max_files_per_trigger=1)
    assert _same(again, batch)


def test_final_upsert_stream(spark, sf_small, landing):
    s = jobs.stream_final_upsert(spark, sf_small, source=landing, max_files_per_trigger=2)
    assert _same(s, jobs.finalize_site_lists(spark, sf_small))


def test_a_batch_reads_only_the_groups_it_touches(spark, tmp_path):
    path = str(tmp_path / "records")
    rows = spark.range(4000).selectExpr("id % 400 as row_num", "cast(id as string) as file_id", "0 as batch_id")
    rows.withColumn("part", bodies._group_part()).write.partitionBy("batch_id", "part").parquet(path)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        groups = spark.createDataFrame([(7,), (8,)], "row_num bigint")
        found = bodies.records_of_groups(spark, path, groups, 0)
        assert found.count() == 20
        found.collect()
        scans, read = [found._jdf.queryExecution().executedPlan()], []
        while scans:
            node = scans.pop()
            if node.children().size() == 0 and "FileScan" in node.toString():
                read.append(node.metrics().get("numOutputRows").get().value())
            scans += [node.children().apply(i) for i in range(node.children().size())]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert read and max(read) < 400  # two of 64 parts, not all 4,000 rows
