"""Centroid clusters, near duplicates by shingles, and periodic runs against plain models.

All texts and vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicsift.llm import minhash, queries
from civicsift.llm.centroids import Centroids, cluster
from civicsift.llm.common import new_run_folder
from civicsift.llm.periodic import collapse_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- centroid clusters ----------------------------------------------------------------

def test_nearest_centroid_equals_a_full_comparison():
    rng = np.random.default_rng(3)
    for k, dims, spread in [(1, 4, 9), (8, 64, 300), (40, 3, 2), (25, 8, 100_000)]:
        centroids = rng.integers(-spread, spread + 1, (k, dims))
        vectors = np.concatenate([rng.integers(-spread, spread + 1, (500, dims)), centroids, centroids + 1])
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, best = Centroids(centroids).nearest(vectors)
        assert (best == distance.min(axis=1)).all()
        assert (number == distance.argmin(axis=1)).all()  # the first of equal ones


def model_clusters(rows, k, rounds, dims, scale, seed):
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in usable if i is not None)
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = {}
        for _, v in usable:
            held.setdefault(nearest(v)[1], []).append(v)
        for n, vectors in held.items():
            centroids[n] = [sum(column) // len(vectors) for column in zip(*vectors)]
    return [(i, nearest(v)[1], nearest(v)[0]) for i, v in usable], centroids


def test_clusters_match_a_plain_model(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(6)]) for i in range(150)]
    rows += [(5, rows[5][1])] * 3 + [(None, rows[7][1]), (900, None), (901, [0.5] * 5), (902, [0.5, None] * 3),
                                     (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    table = spark.createDataFrame(rows, "id long, v array<double>").withColumn("cluster", F.lit("other"))
    got, centroids = cluster(table, new_run_folder(spark, "test"), k=5, rounds=4, dims=6, scale=100.0, seed="s")
    expected, points = model_clusters(rows, 5, 4, 6, 100.0, "s")
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1:])) == sorted(
        expected, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))
    inertia = {}
    for _, n, distance in expected:
        inertia[n] = inertia.get(n, 0) + distance
    assert {r.cluster: (r.centroid, r.inertia) for r in centroids.collect()} == {
        n: (c, inertia.get(n, 0)) for n, c in enumerate(points)}


def test_clusters_of_few_or_no_vectors(spark):
    folder = new_run_folder(spark, "test")
    few = spark.createDataFrame([(1, [0.0, 1.0]), (2, [5.0, 1.0])], "id long, v array<float>")
    got, centroids = cluster(few, f"{folder}/few", dims=2)
    assert sorted(r.distance for r in got.collect()) == [0, 0] and centroids.count() == 2
    got, centroids = cluster(few, f"{folder}/none", dims=3)
    assert got.count() == 0 and centroids.count() == 0


def test_components_that_are_too_large_are_refused(spark):
    table = spark.createDataFrame([(1, [1e12, 0.0])], "id long, v array<double>")
    with pytest.raises(Exception, match="squared distances would not fit"):
        cluster(table, new_run_folder(spark, "test"), dims=2)[0].collect()


# --- near duplicates by shingles ------------------------------------------------------

def shingle_set(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def model_groups(rows, percent=80):
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            # Rows without an id link only with equal sets.
            near = sets[a] == sets[b] or (None not in (rows[a][0], rows[b][0])
                                          and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
            if sets[a] and sets[b] and near and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    first = {}
    for (i, _), g in zip(rows, group):
        first[g] = min(x for x in (i, first.get(g)) if x is not None) if (i, first.get(g)) != (None, None) else None
    return [(i, len(s), first[g] if s else i) for (i, _), s, g in zip(rows, sets, group)]


def edited_copies(rng, n_texts, copies, n_words=60):
    for _ in range(n_texts):
        text = [f"w{rng.randrange(5000)}" for _ in range(n_words)]
        for _ in range(copies):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(n_words)] = rng.choice(["changed", "other"])
            yield " ".join(copy)


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x) for x in r))


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "one two three four", "One two three four", "é é é é é"]
    rows = list(enumerate(texts + list(edited_copies(rng, 40, 6))))
    rows += [(12, rows[12][1]), (12, rows[40][1]), (None, rows[20][1]), (None, "alone without an id"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shape", F.lit(1)).withColumn("key", F.lit(1))
    got = minhash.near_duplicates(table, new_run_folder(spark, "test"))
    assert in_order(map(tuple, got.collect())) == in_order(model_groups(rows))


def test_crowded_buckets_are_searched_in_tiles(spark):
    rng = random.Random(7)
    rows = list(enumerate([*edited_copies(rng, 2, 120), *edited_copies(rng, 5, 3)]))
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), new_run_folder(spark, "test"),
                                  early_bands=2, tile_rows=16)
    assert in_order(map(tuple, got.collect())) == in_order(model_groups(rows))


def test_bands_find_nearly_all_pairs_at_the_threshold():
    rng = np.random.default_rng(8)
    missed = 0
    for _ in range(400):
        values = rng.integers(2 ** 63, size=180, dtype=np.uint64)
        pair = np.concatenate([np.sort(values[:162]), np.sort(values[18:])])  # 144 of 180 in common
        keys = minhash.band_keys(pair, np.array([0, 162]), 30, 5)
        missed += not (keys[0] == keys[1]).any()
    assert missed <= 1


def test_similar_texts_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(empty, new_run_folder(spark, "test")).collect() == []


# --- periodic runs --------------------------------------------------------------------

def model_runs(text, min_words=24):
    words = WORD.findall(text or "")
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, 3 * period):
                runs.setdefault((start, length), period)
            start = max(end, start + 1)
    runs = sorted((s, n, p) for (s, n), p in runs.items())
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive_text(rng):
    words = []
    while len(words) < rng.randint(0, 250):
        piece = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 40))]
        words += (piece[:rng.randint(1, 3)] * 15 if rng.random() < 0.3 else piece) * rng.randint(1, 6)
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("min_words", [24, 1])
def test_periodic_runs_match_brute_force(spark, min_words):
    rng = random.Random(9)
    texts = [None, "", "  ", "one", "x " * 23, "x " * 24, "x " * 30, "ab cd " * 5000 + "ef " * 7]
    rows = list(enumerate(texts + [repetitive_text(rng) for _ in range(300)])) + [(3, "one"), (None, "y " * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    got = collapse_runs(table, min_words=min_words, words_at_once=2000).collect()
    expected = []
    for i, text in rows:
        if text is not None and len(text) > 20000:
            runs, kept = [(0, 10000, 2), (10000, 7, 1)][:2 if min_words == 1 else 1], "ab cd ef"
            kept = kept if min_words == 1 else "ab cd " + " ".join(["ef"] * 7)
        else:
            runs, kept = model_runs(text, min_words)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((i, runs, best, kept))
    assert in_order((r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.text) for r in got) == in_order(expected)


# --- on the standard tables -----------------------------------------------------------

def test_queries_return_a_row_per_text_or_vector(spark, sf_small):
    vectors = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    clusters = queries.vector_clusters(spark, sf_small).collect()
    assert len(clusters) == vectors.count()
    assert {r.inertia for r in clusters} == {sum(r.distance for r in clusters)}
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()
    groups = queries.similar_documents(spark, sf_small)
    assert groups.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {r.doc_id for r in groups.collect() if r.kept} == {i for i, _, first in model_groups([tuple(d) for d in docs]) if i == first}
