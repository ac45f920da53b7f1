"""Whole runs: the summary agrees with the issue table; the scheduled
refresh resumes finished stages instead of redoing them."""

from __future__ import annotations

import csv
from collections import Counter

from pyspark.sql import functions as F

from civicsift.plans import jobs


def test_summary_matches_issue_table(spark, sf_small):
    issues = jobs.validate_site_files(spark, sf_small)
    s = jobs.run_summary(spark, sf_small).first()
    by_sev = {r.severity: r.n for r in issues.groupBy("severity").agg(F.count("*").alias("n")).collect()}
    assert s.errors == by_sev.get("ERROR", 0)
    assert s.warnings == by_sev.get("WARNING", 0)
    assert s.infos == by_sev.get("INFO", 0)
    assert s.deletions_requested == jobs.deletion_plan(spark, sf_small).select("id").distinct().count()
    assert s.deletions_applied == s.deletions_requested
    assert s.groups == jobs.registry_targets(spark, sf_small).count()


def test_update_run_actions(spark, sf_small):
    out = jobs.validate_and_repair(spark, sf_small)
    rows = out.collect()
    assert {r.action for r in rows} <= {"repaired", "unresolved", "exempt", "transcoded", "none"}
    for r in rows:
        assert (r.content is not None) == (r.action in ("repaired", "transcoded"))
        if r.action == "transcoded":
            r.content.decode("utf-8")


def test_daily_refresh_resumes(spark, sf_small, tmp_path):
    def refresh():
        report = jobs.daily_refresh(spark, sf_small, lists_dir=str(tmp_path)).collect()
        return {r.stage: (r.rows, r.status) for r in report}, {
            str(p.relative_to(tmp_path)): p.stat().st_mtime_ns for p in tmp_path.rglob("*") if p.is_file()}

    first, lists = refresh()
    second, same_lists = refresh()
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()}
    assert all(status == "reused" for _, status in second.values())
    assert len(lists) == first["merge_stats"][0] and all(p.endswith("_normalized_final.csv") for p in lists)
    assert same_lists == lists  # a restart writes no list again


def test_finalizing_writes_one_file_per_merged_group(spark, sf_small, tmp_path):
    for _ in range(2):
        rows = jobs.finalize_site_lists(spark, sf_small, out_dir=str(tmp_path)).collect()
        files = {int(p.parent.name): p for p in tmp_path.rglob("*.csv")}
        assert len(list(tmp_path.rglob("*_final.csv"))) == len(files)
        assert set(files) == {r.row_num for r in jobs.merge_stats(spark, sf_small).collect()}
    held = {n: sum(1 for _ in csv.reader(p.open(encoding="utf-8", newline=""))) - 1 for n, p in files.items()}
    counts = Counter(r.row_num for r in rows)
    assert held == {n: counts[n] for n in files}


def test_scorecard_final_rows_equal_final_lists(spark, sf_small):
    card = jobs.group_scorecard(spark, sf_small).select("row_num", "final_rows")
    final = jobs.finalize_site_lists(spark, sf_small).groupBy("row_num").agg(
        F.count("*").alias("n"))
    j = card.join(final, "row_num", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    assert j.filter(F.col("n") != F.col("final_rows")).count() == 0
    assert card.count() == jobs.registry_targets(spark, sf_small).count()
