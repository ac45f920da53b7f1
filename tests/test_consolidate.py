"""Final merge: blank-coordinate drop, keep-last dedup, natural order."""

from __future__ import annotations

from civicsift.operators import consolidate
from world import HEADER, HEADER_NOTE, World, body

PREF, CITY = "神奈川県", "横浜市"


def _final(spark, *files):
    w = World(spark).group(2, PREF, CITY, "F1")
    for i, (name, content) in enumerate(files):
        w.csv(f"f{i}", "F1", name, content)
    t = w.tables()
    recs = consolidate.merge_records(t["sheet_rows"], t["drive_items"], t["csv_bodies"])
    return recs, [r for r in consolidate.finalize_site_lists(recs).orderBy("position").collect()]


def row(number, name="会場", lat="35.5", long="139.6", address="本町1"):
    return f"{PREF},{CITY},{number},{address},{name},{lat},{long}"


def test_blank_coordinates_dropped_but_text_kept(spark):
    _, out = _final(spark, (f"{CITY}_normalized.csv", body(
        HEADER, row(1), row(2, lat=""), row(3, long=""), row(4, lat="abc"))))
    assert [r.number for r in out] == ["1", "4"]


def test_natural_order_of_numbers(spark):
    _, out = _final(spark, (f"{CITY}_normalized.csv", body(
        HEADER, row("3-1"), row("1-1"), row("2-1"), row("10-1"))))
    assert [r.number for r in out] == ["1-1", "2-1", "3-1", "10-1"]
    assert [r.position for r in out] == [1, 2, 3, 4]


def test_ward_then_number(spark):
    _, out = _final(spark, (f"{CITY}_normalized.csv", body(
        HEADER, row("3-1", address="港北区a"), row("1-2", address="中区b"),
        row("10-1", address="港北区c"), row("2-1", address="中区d"), row("1-1", address="港北区e"))))
    assert [(r.address[:-1], r.number) for r in out] == [
        ("中区", "1-2"), ("中区", "2-1"), ("港北区", "1-1"), ("港北区", "3-1"), ("港北区", "10-1")]


def test_keep_last_within_and_across_files(spark):
    recs, out = _final(
        spark,
        (f"{CITY}_normalized.csv", body(HEADER, row("A"), row("B"), row("A"), row("C"))),
        (f"{CITY}_normalized_20250701append.csv",
         body(HEADER_NOTE, row("A", address="新町9") + ",追記")))
    assert [(r.number, r.address, r.note) for r in out] == [
        ("A", "新町9", "追記"), ("B", "本町1", ""), ("C", "本町1", "")]
    stats = consolidate.merge_stats(recs).first()
    assert (stats.rows_read, stats.blank_dropped, stats.duplicates_removed, stats.rows_written) == \
        (5, 0, 2, 3)


def test_empty_number_or_name_bypasses_dedup(spark):
    _, out = _final(spark, (f"{CITY}_normalized.csv", body(
        HEADER, row("1"), row("1", lat=""), row(""), row("", name=""), row("2", name=""),
        row("2", name=""))))
    assert len(out) == 5


def test_group_without_coordinate_columns_is_not_merged(spark):
    _, out = _final(spark, (f"{CITY}_normalized.csv", body(
        "prefecture,city,number,address,name", f"{PREF},{CITY},1,a,b")))
    assert out == []


def test_positions_follow_sort_key_at_scale(spark, sf_mid):
    """Positions are 1..n per group and follow (ward, natural key, file
    rank, record) order, checked against a plain sort of the same rows."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from civicsift.functions.text import extract_ward, natural_key
    from civicsift.plans import jobs
    recs = jobs._merge_records(spark, sf_mid)
    final = consolidate.final_sites(recs)
    w = Window.partitionBy("row_num").orderBy(F.col("position"))
    bad_numbering = final.withColumn("_rn", F.row_number().over(w)).filter(
        F.col("_rn") != F.col("position")).count()
    assert bad_numbering == 0
    keyed = final.withColumn("_ward", extract_ward(F.col("address"))).withColumn(
        "_key", natural_key(F.col("number")))
    prev = Window.partitionBy("row_num").orderBy("position")
    out_of_order = keyed.withColumn("_pw", F.lag("_ward").over(prev)).withColumn(
        "_pk", F.lag("_key").over(prev)).filter(
        (F.col("_pw").isNotNull() & F.col("_ward").isNull())
        | (F.col("_pw") > F.col("_ward"))
        | ((F.col("_pw").eqNullSafe(F.col("_ward"))) & (F.col("_pk") > F.col("_key")))).count()
    assert out_of_order == 0


def test_list_is_merged_where_its_rows_meet(spark):
    """Repeats and positions of a list are found after one move of its rows, and a list long
    enough to be spread over several tasks comes out the same."""
    files = [(f"{CITY}_normalized.csv", body(
        HEADER, row("3-1"), row("10-1", address="中区b"), row("3-1"), row("第2投票区"), row("4", lat=""), row("12番-3"))),
        (f"{CITY}_normalized_20250701append.csv", body(HEADER, row("10-1", address="港北区c"), row("1-1")))]
    recs, out = _final(spark, *files)
    final = consolidate.final_sites(recs)
    plan = final._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Exchange")[0].count("Window [") == 2
    spread = consolidate.final_sites(recs, long_list=3)
    assert [r.number for r in out] == ["1-1", "第2投票区", "3-1", "12番-3", "10-1"]
    assert sorted(spread.collect()) == sorted(final.collect())
