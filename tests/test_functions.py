"""Column functions: natural keys, wards, addresses, sizes, names, times,
distances and coordinate validity."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from civicsift.functions.text import (
    add_suffix, extract_ward, full_address, is_valid_coordinate, natural_key, strip_ws,
)

INF = None  # marks a non-numeric key


def _keys(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", natural_key(F.col("v")).alias("k")).collect()
    return {r.v: (None if r.k.non_numeric else r.k.m, r.k.n, r.k.text) for r in rows}


@pytest.mark.parametrize("value,expected", [
    ("123", (123, 0, "")),
    ("第10投票区", (10, 0, "")),
    ("10丁目", (10, 0, "丁目")),
    ("1番地-2", (1, 2, "番地-2")),
    ("3-1", (3, 1, "")),
    ("3_1", (3, 1, "")),
    ("3:1", (3, 1, "")),
    ("3.1", (3, 1, "")),
    ("3/1", (3, 1, "")),
    ("3 1", (3, 1, "")),
    ("3-", (3, 0, "")),
    ("", (0, 0, "")),
    ("a-b", (INF, 0, "a-b")),
    ("3-1-2", (3, 1, "")),
    ("-5", (-5, 0, "")),
    ("1-A", (1, 0, "-A")),
    ("１２", (12, 0, "")),
    ("第2投票区-5", (2, 0, "")),
])
def test_natural_key_values(spark, value, expected):
    assert _keys(spark, [value])[value] == expected


def test_natural_key_null_is_zero(spark):
    df = spark.createDataFrame([(None,)], "v string")
    k = df.select(natural_key(F.col("v")).alias("k")).first().k
    assert (k.non_numeric, k.m, k.n, k.text) == (False, 0, 0, "")


def test_natural_key_order(spark):
    values = ["10番地", "3-1", "2丁目", "第2投票区", "1-5", "第1投票区"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ordered = [r.v for r in df.orderBy(natural_key(F.col("v")), "v").collect()]
    assert ordered == ["第1投票区", "1-5", "第2投票区", "2丁目", "3-1", "10番地"]


@pytest.mark.parametrize("address,ward", [
    ("港北区港北3-1", "港北区"),
    ("渋谷3-1", None),
    ("新宿区新宿3-1", None),
    ("横浜市中区1", "中区"),
    ("大阪市北区梅田", None),
    ("東京都新宿区1", "東京都新宿区"),
    ("城南区早良区西新", "城南区早良区"),
])
def test_extract_ward(spark, address, ward):
    df = spark.createDataFrame([(address,)], "a string")
    assert df.select(extract_ward(F.col("a")).alias("w")).first().w == ward


@pytest.mark.parametrize("address", ["神南1", "渋谷区神南1", "東京都渋谷区神南1"])
def test_full_address(spark, address):
    df = spark.createDataFrame([("東京都", "渋谷区", address)], "p string, c string, a string")
    out = df.select(full_address(F.col("p"), F.col("c"), F.col("a")).alias("x")).first().x
    assert out == "東京都渋谷区神南1"


@pytest.mark.parametrize("name,suffix,out", [
    ("a.csv", "_x", "a_x.csv"), ("a.CSV", "_x", "a.CSV_x"), ("a.csv", "", "a.csv"),
])
def test_add_suffix(spark, name, suffix, out):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(add_suffix(F.col("n"), suffix).alias("o")).first().o == out


def test_strip_ws_removes_ideographic_space(spark):
    df = spark.createDataFrame([("　 東京都\t ",), ("a b",)], "s string")
    assert [r.s for r in df.select(strip_ws(F.col("s")).alias("s")).collect()] == ["東京都", "a b"]


@pytest.mark.parametrize("text,ok", [
    ("35.5", True), ("-139", True), ("３５.５", True), ("1_0", True), ("nan", True),
    ("inf", True), (" 35.5 ", True), ("1e3", True),
    ("", False), ("abc", False), ("不明", False), ("35,68", False), ("1d", False),
    ("0x1p3", False), (None, False),
])
def test_coordinate_validity_follows_python_float(spark, text, ok):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.coalesce(is_valid_coordinate(F.col("t")), F.lit(False)).alias("v")).first().v
    assert got is ok
    if text is not None:
        try:
            float(text)
            python_ok = True
        except ValueError:
            python_ok = False
        assert python_ok is ok


# --- natural key against a plain Python model of its rules ------------------------------

_SEPS = ["-", "_", ":", ".", "/", "\\", "|", "~", "+", "=", " "]


def _py_int(t):
    if not re.fullmatch(r"\s*[+-]?[0-9０-９](?:_?[0-9０-９])*\s*", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def _model(s):
    if s is None or s == "":
        return (False, 0, 0, "")
    m = re.search(r"第(\d+)投票区", s)
    if m and _py_int(m.group(1)) is not None:
        return (False, _py_int(m.group(1)), 0, "")
    for sep in _SEPS:
        if sep not in s:
            continue
        head, tail = s.split(sep, 1)
        mm = _py_int(head)
        if mm is None:
            continue
        if tail.strip() == "":
            return (False, mm, 0, "")
        cut = next((tail.split(x, 1)[0] for x in _SEPS if x in tail), tail)
        nn = _py_int(cut)
        if nn is not None:
            return (False, mm, nn, "")
    m = re.match(r"^(\d+)(\D.*)", s)
    if m:
        lead, text = _py_int(m.group(1)), m.group(2)
        n = 0
        sep = next((x for x in _SEPS if x in text), None)
        if sep is not None:
            d = re.match(r"^(\d+)", text.split(sep, 1)[1])
            n = _py_int(d.group(1)) if d else 0
        if lead is not None and n is not None:
            return (False, lead, n, text)
    v = _py_int(s)
    if v is not None:
        return (False, v, 0, "")
    return (True, 0, 0, s)


def _spark_keys(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [(r.v, (r.k.non_numeric, r.k.m, r.k.n, r.k.text))
            for r in df.select("v", natural_key(F.col("v")).alias("k")).collect()]


def test_natural_key_matches_model_on_data(spark, odd_dir, sf_mid):
    from civicsift.plans import jobs
    values = set()
    for folder in (odd_dir, sf_mid):
        values |= {r.number for r in jobs.site_union(spark, folder).select("number").distinct().collect()}
    for v, k in _spark_keys(spark, sorted(values)):
        assert k == _model(v), v


_ALPHABET = list("0123456789０１２３") + _SEPS + list("第投票区番地丁目aA\t　")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=8), min_size=50, max_size=200))
def test_natural_key_matches_model_on_generated(spark, values):
    for v, k in _spark_keys(spark, values):
        assert k == _model(v), repr(v)


def _ward_model(address):
    from civicsift import config
    if address is None:
        return None
    m = re.search(r"[^市\s]+区", address)
    if not m or m.group(0) in config.TOKYO_SPECIAL_WARDS:
        return None
    return m.group(0)


def test_extract_ward_matches_model_on_data(spark, odd_dir, sf_mid):
    from civicsift.plans import jobs
    values = set()
    for folder in (odd_dir, sf_mid):
        values |= {r.address for r in
                   jobs.site_union(spark, folder).select("address").distinct().collect()}
    values |= {"城南区早良区西新", "東京都新宿区1", "大阪市北区梅田", "区", "市区", "a 区b"}
    df = spark.createDataFrame([(v,) for v in values], "a string")
    for r in df.select("a", extract_ward(F.col("a")).alias("w")).collect():
        assert r.w == _ward_model(r.a), r.a


def test_coordinate_validity_matches_python_on_data(spark, odd_dir, sf_mid):
    from civicsift.plans import jobs
    values = set()
    for folder in (odd_dir, sf_mid):
        sites = jobs.site_union(spark, folder)
        values |= {r.v for r in sites.select(F.col("lat").alias("v")).distinct().collect()}
        values |= {r.v for r in sites.select(F.col("long").alias("v")).distinct().collect()}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", is_valid_coordinate(F.col("v")).alias("ok")).collect():
        try:
            float(r.v)
            expected = True
        except (ValueError, TypeError):
            expected = False
        assert r.ok is expected, repr(r.v)
