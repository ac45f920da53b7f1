"""Near-duplicate texts by circulant MinHash.

A text counts as the set of its word shingles.  One permutation shuffles the shingles' hashes
once; a second one, shifted circularly by one place for each coordinate, gives all minima of
the signature.  Equal sets fall together first.  Those that agree on a band of their signature
meet in a bucket, and links in a bucket are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import heavy_keys, lookup_join, written
from civicsift.llm.linking import connect


def _permuted(values: np.ndarray, first: int, second: int) -> np.ndarray:
    """A permutation of all 64-bit numbers; both factors are odd."""
    values = values * np.uint64(first)
    values ^= values >> np.uint64(32)
    values *= np.uint64(second)
    return values


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct word shingles of a text, A-Z lower-cased, in ascending order.

    Fewer words than ``size`` make one shingle, no words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # at the six ASCII white-space characters
    if not words:
        return np.zeros(0, np.uint64)
    parts = zip(*(words[i:] for i in range(size))) if len(words) > size else [words]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, map(b" ".join, parts)), np.uint64))


def band_keys(values: np.ndarray, first: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys of shingle sets that stand one after another, beginning at ``first``."""
    shuffled = _permuted(values, 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
    shuffled ^= shuffled >> np.uint64(29)
    keys = np.empty((len(first), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(first), band + 1, np.uint64)
        for coordinate in range(band * rows, (band + 1) * rows):
            least = np.minimum.reduceat(_permuted(shuffled + np.uint64(coordinate), 0xD6E8FEB86659FD93, 0x94D049BB133111EB), first)
            key = _permuted(key ^ least, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    return keys


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = [shingles(text.as_py(), size) for text in batch.column(1)]
                counts = np.array([len(s) for s in sets])
                held = np.flatnonzero(counts)
                keys = np.zeros((0, bands), np.uint64)
                if len(held):
                    keys = band_keys(np.concatenate(sets), (np.cumsum(counts) - counts)[held], bands, rows)
                names = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names, pa.binary()), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    names=["doc_id", "shape", "n_shingles", "bands"])

    return docs.mapInArrow(sign, "doc_id long, shape binary, n_shingles long, bands array<long>")


def _sets(texts: DataFrame, size: int) -> DataFrame:
    """The shingles of texts whose set is the one named ``shape``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                sets = [shingles(text.as_py(), size) for text in batch.column(1)]
                same = [name.as_py() == xxhash.xxh3_128_digest(s.tobytes()) for name, s in zip(batch.column(0), sets)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).filter(pa.array(same, pa.bool_())),
                     pa.array([s.view(np.int64) for s, ok in zip(sets, same) if ok], pa.list_(pa.int64()))], names=["shape", "hashes"])

    return texts.mapInArrow(build, "shape binary, hashes array<long>")


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 4, percent: int = 80, bands: int = 30,
                    rows: int = 5, early_bands: int = 5, tile_rows: int = 512, tile_shingles: int = 1 << 20) -> DataFrame:
    """Near-duplicate groups of texts: ``doc_id``, ``n_shingles`` and ``component_id``.

    Rows hold an id and a text, in this order.  Texts link when their sets of distinct word
    shingles share at least ``percent`` % of their union; component_id is the smallest doc_id
    that links reach.  The default bands miss one link in 100,000 at a similarity of 0.8.

    * Null texts and texts without words have an empty set and link with nothing.
    * Every row takes part by its own text, also where an id occurs again.
    * Rows without an id link only with equal sets, and never name a group.

    Buckets of more than ``tile_rows`` different texts, or ``tile_shingles`` shingles, are cut
    into tiles that are compared in tasks of their own.  Intermediate tables are written under
    ``folder``."""
    docs = docs.select(F.col(docs.columns[0]).cast("long").alias("doc_id"), F.col(docs.columns[1]).cast("string").alias("text"))
    marked = written(_signatures(docs, shingle_words, bands, rows), f"{folder}/signatures")
    classes = written(marked.where("n_shingles > 0").groupBy("shape").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"),
        F.first("bands").alias("bands")), f"{folder}/classes")

    def read_sets(wanted: DataFrame) -> DataFrame:
        first = wanted.join(classes, "shape").select("shape", F.col("first").alias("doc_id"))
        return _sets(docs.join(first, "doc_id").select("shape", "text"), shingle_words)

    keyed = classes.where("first is not null").select("shape", "n", F.posexplode("bands").alias("band", "key"))
    final = connect(keyed, read_sets, folder, percent, early_bands, tile_rows, tile_shingles).withColumnRenamed("node", "shape")

    joined = written(classes.select("shape", "first", "copies").join(final, "shape", "left")
                     .withColumn("root", F.coalesce("root", "shape")), f"{folder}/roots")
    named = written(joined.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("members")), f"{folder}/named")
    groups = written(lookup_join(joined, named, "root", heavy_keys(named, "root", "members"))
                     .select("shape", "component_id", "copies"), f"{folder}/groups")
    return lookup_join(marked.select("doc_id", "shape", "n_shingles"), groups, "shape", heavy_keys(groups, "shape", "copies")).select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
