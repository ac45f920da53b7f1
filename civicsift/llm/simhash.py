"""SimHash near-duplicates: fingerprints that differ in few bits, linked into groups.

Fingerprints are embedded as bit counts of short segments.  The Manhattan distance
of two such count vectors never exceeds the number of differing bits, so a grid over
the counts finds every pair within the limit; the pairs found are then checked
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import heavy_keys, lookup_join, written
from civicsift.llm.components import connected_components

SEED = 42
_PIECE = 1 << 20


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut at white space into pieces of about a megabyte, so long texts stay small."""
    start = 0
    while len(data) - start > _PIECE:
        end = start + _PIECE
        while end < len(data) and data[end] not in b" \t\n\r\v\f":
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the word shingles of a text, A-Z lower-cased.

    Fewer words than a shingle holds count as one shingle, no words as zero."""
    ones, total, tail = np.zeros(64, dtype=np.int64), 0, []
    for piece in _pieces((text or "").encode("utf-8", "surrogatepass").lower()):
        words = tail + piece.split()  # bytes split at the six ASCII white-space characters
        hashes = list(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))),
                          repeat(SEED)))
        if hashes:
            bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        tail = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED) if tail else 0
    return sum(1 << int(i) for i in np.flatnonzero(2 * ones > total))


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and its fingerprint (as a signed long) for rows of id and text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fp"])

    ids, texts = docs.columns[:2]
    return docs.select(F.col(ids).cast("long").alias("doc_id"), F.col(texts).cast("string").alias("text")) \
        .mapInArrow(compute, "doc_id long, fp long")


def _cells(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Grid cells of each fingerprint, one column per pair of coordinate groups.

    Coordinates are the bit counts of 32 two-bit segments, dealt into ``max_bits + 2``
    groups.  Vectors at most ``max_bits`` apart differ in at most that many groups, so
    they agree in full on two groups, and share the cell of these two."""
    groups = max_bits + 2
    pairs = fps - ((fps >> np.uint64(1)) & np.uint64(0x5555555555555555))  # count of each segment, two bits wide
    bounds = np.linspace(0, 32, groups + 1).astype(int)
    parts = [(pairs >> np.uint64(2 * lo)) & np.uint64((1 << 2 * (hi - lo)) - 1) for lo, hi in zip(bounds, bounds[1:])]
    out = []
    for number, (a, b) in enumerate(combinations(range(groups), 2)):
        key = (parts[a] << np.uint64(2 * (bounds[b + 1] - bounds[b]))) | parts[b]
        out.append((key * np.uint64(groups * groups) + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15))
    return np.stack(out, axis=1)


def _link(cell: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside each cell that join everything within ``max_bits``, at most one
    per fingerprint: every member of a linked group to the group's first."""
    ones = np.bitwise_count(fps).astype(np.int16)
    order = np.lexsort((fps, ones, cell))
    cell, fps, ones = cell[order], fps[order], ones[order]
    label = np.arange(len(fps))
    left, step = np.arange(len(fps) - 1), 1
    while len(left):
        left = left[left + step < len(fps)]
        right = left + step
        # Total counts bound the Manhattan distance, so a row's range ends where they part.
        near = (cell[left] == cell[right]) & (ones[right] - ones[left] <= max_bits)
        left, right = left[near], right[near]
        close = (label[left] != label[right]) & (np.bitwise_count(fps[left] ^ fps[right]) <= max_bits)
        a, b = left[close], right[close]
        while len(a):
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
        step += 1
    moved = np.flatnonzero(label != np.arange(len(fps)))
    return fps[moved], fps[label[moved]]


def near_pairs(distinct: DataFrame, folder: str, max_bits: int = 4, cell_rows: int = 8192) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect exactly those
    within ``max_bits`` bits of each other, directly or through others.

    A cell of more than ``cell_rows`` fingerprints is split into blocks, and every two
    blocks meet in a task of their own."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            cells = _cells(fps, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(cells.ravel().view(np.int64)),
                                              pa.array(np.repeat(fps, cells.shape[1]).view(np.int64))], names=["cell", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = fps = np.zeros(0, dtype=np.int64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column(0).to_numpy()])
            fps = np.concatenate([fps, batch.column(1).to_numpy()])
            cut = np.searchsorted(cells, cells[-1]) if len(cells) else 0  # the last cell may go on
            if cut >= 100_000:
                a, b = _link(cells[:cut], fps[:cut].view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
                cells, fps = cells[cut:], fps[cut:]
        a, b = _link(cells, fps.view(np.uint64), max_bits)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    rows = distinct.select("fp").mapInArrow(spread, "cell long, fp long")
    crowded = written(rows.groupBy("cell").count().where(F.col("count") > cell_rows)
                      .select("cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("blocks")), f"{folder}/crowded")
    if not crowded.isEmpty():
        mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
        tile = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                                     lambda o: F.xxhash64("cell", F.least(mine, o), F.greatest(mine, o))))
        rows = rows.join(crowded, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        rows = rows.where("blocks = 1").select("cell", "fp").unionByName(
            rows.where("blocks > 1").select(tile.alias("cell"), "fp"))
    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Near-duplicate groups of texts: ``doc_id``, ``fp`` and ``component_id``.

    Rows hold an id and a text, in this order.  Fingerprints link when they differ in
    at most ``max_bits`` bits; component_id is the smallest doc_id that links reach.
    Null and empty texts have fingerprint zero and link like any other.  Rows without
    an id are returned, but never name a group.  Intermediate tables are written
    under ``folder``."""
    marked = written(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
                       f"{folder}/distinct")
    roots = connected_components(near_pairs(distinct, folder, max_bits), f"{folder}/components")
    grouped = written(distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
                      .select("fp", "first", "n", F.coalesce("root", "fp").alias("root")), f"{folder}/roots")
    named = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("members"))
    named = written(named, f"{folder}/named")
    sizes = grouped.groupBy("root").agg(F.count("*").alias("k"))
    groups = lookup_join(grouped, named.select("root", "component_id"), "root", heavy_keys(sizes, "root", "k"))
    groups = written(groups.select("fp", "component_id"), f"{folder}/groups")
    return lookup_join(marked, groups, "fp", heavy_keys(distinct, "fp", "n")).select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows that name their near-duplicate group, with all their columns: of every
    group the document with the smallest id stays.  Rows without an id stay."""
    groups = near_duplicates(docs.select(doc_id, text), folder, shingle_words, max_bits)
    gone = written(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(doc_id)), f"{folder}/gone")
    return docs.join(gone, doc_id, "left_anti").select(*docs.columns)
