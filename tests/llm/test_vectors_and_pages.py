"""Vector search, page archives and URL rules against plain models.

All vectors and pages here are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from civicsift.llm import url_rules, vector_search, warc
from civicsift.llm.common import new_run_folder
from civicsift.llm.components import connected_components


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=40).round(1).tolist()) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 720)] + [(800, None), (801, [None] * 40), (802, [float("nan")] * 40),
                                                          (803, [1.0]), (804, [2.0]), (None, rows[0][1]), (5, rows[5][1])]
    rows += [(900, [1e12, 3.0]), (901, [1e12, 5.0]), (902, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    got = vector_search.search(vectors.where("vec_id % 3 = 0"), vectors, k=5, queries_per_pass=100).collect()
    usable = {(i, tuple(int(np.floor(256 * x)) for x in v)) for i, v in rows
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = set()
    for query, a in usable:
        if query % 3 == 0:
            scores = sorted((-min(sum(x * y for x, y in zip(a, b)), 2 ** 63 - 1), i)
                            for i, b in usable if i != query and len(a) == len(b))[:5]
            expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def test_search_keeps_pairs_off_the_driver(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(3000, 8)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    tracemalloc.start()
    found = vector_search.search(vectors, vectors, k=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20  # 9 million pairs take over 200 MB
    assert found.count() == 6000


def test_archive_round_trip(spark):
    rng = random.Random(2)
    same = "<p>" + "equal " * 300
    rows = [(i, f"http://a.example/{i}", rng.choice([same, f"page {i} é", None, "short", "x" * i])) for i in range(1500)]
    rows += [(None, None, same), (7000, "http://b.example/\r\nx y", same)]
    folder = new_run_folder(spark, "test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = warc.write_archives(warc.mark_revisits(pages, folder), f"{folder}/streams", archive_bytes=200_000)
    assert archives.count() > 3
    index = warc.normalise(archives, f"{folder}/members")
    records = warc.read_records(index).collect()
    groups = {}
    for page, _, text in rows:
        groups.setdefault(text or "", []).append(page)
    expected = []
    for text, ids in groups.items():
        data, kept = text.encode(), max(i for i in ids if i is not None)
        for i in ids:
            alone = len(data) < 1000 or len(ids) == 1 or i == kept
            expected.append((i, "response" if alone else "revisit", len(data), hashlib.sha1(data).hexdigest(),
                             None if alone else kept, data if alone else b""))
    assert sorted(map(repr, expected)) == sorted(repr((r.page_id, r.record_type, r.payload_bytes, r.payload_digest,
                                                       r.refers_to, bytes(r.payload))) for r in records)
    one = index.first()
    with open(one.archive, "rb") as file, open(f"{one.archive}.idx") as sidecar:
        file.seek(one.offset)
        assert gzip.decompress(file.read(one.length)).startswith(b"WARC/1.1")
        assert f"{one.offset} {one.length} {one.record_id}" in sidecar.read().splitlines()
    assert os.path.getsize(one.archive) > 0


def test_url_verdicts(spark):
    rows = [(i, f"https://spam.shop{i % 7}.example/deal/{i}") for i in range(100)]
    rows += [(100 + i, f"https://news{i % 7}.example/deal/{i}") for i in range(100)]
    rows += [(300, "http://WWW.Example.com/en/1?q"), (301, "http://a.example.com/en/"), (302, "http://x.com"),
             (303, "x://b.net/fr/#a"), (304, None), (305, "no address"), (None, "http://y.com/a")]
    labels = spark.createDataFrame([(i, i < 100) for i in range(200)] + [(None, True), (5000, None)], "doc_id long, bad boolean")
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit("other"))
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block")]
    got = {r.page_id: r for r in url_rules.judge(pages, labels, rules, new_run_folder(spark, "test")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].verdict == "block" and "spam" in got[i].mined for i in range(100))
    assert all(got[i].verdict == "allow" and got[i].rule is None for i in range(100, 200))
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (300, 301, 302, 303, 304, 305, None)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("x.com", "", None, "allow"), ("b.net", "/fr/", "net/fr/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("y.com", "/a", "com/", "allow")]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 400)] + [(500, 500), (None, 3), (7, 6)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), new_run_folder(spark, "test"))
    assert {r.node: r.root for r in got.collect()} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 400)}
    assert got.count() == 361


def test_bad_pages_of_one_site_are_blocked_at_any_table_size(spark):
    """Forty bad pages among 2,000 URLs, and among 60,000."""
    for rows in (2_000, 60_000):
        pages = spark.range(rows).selectExpr("id as page_id", "concat('https://', if(id < 40, 'bad-site.org', concat('site', "
                                             "char(97 + id % 26), char(97 + id div 26 % 26), '.net')), '/page/', id) as url")
        labels = pages.selectExpr("page_id", "page_id < 40 as bad")
        got = url_rules.judge(pages, labels, (), new_run_folder(spark, "test")).where("verdict = 'block'")
        assert sorted(r.page_id for r in got.collect()) == list(range(40)), rows
