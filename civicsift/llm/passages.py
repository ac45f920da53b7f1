"""Passages that repeat across documents, found by MinHash banding of short paragraphs.

Texts are cut into lines and sentences, and these at words picked by their hash, so that a
repeated passage is found wherever it stands in a text.  Equal paragraphs fall together at once.  Different ones meet when a band
of their MinHash values agrees, are compared by the exact Jaccard similarity of their
five-word shingles, and are clustered by connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicsift.llm.common import heavy_keys, lookup_join, written
from civicsift.llm.linking import connect
from civicsift.llm.words import WORD, WordHasher

SHINGLE = 5
_CUT = re.compile(r"\s*\n\s*|(?<=[.!?])\s+")
_REACH = 18  # with this, 51 repeated words keep at least 15 in paragraphs cut alike
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LISTED = 1 << 20  # paragraphs a task remembers to have listed keys of
UNITS = "doc_id long, unit int, word int, start int, end int, words int, whole long, keys array<long>"


def tune_bands(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """(bands, rows per band): the most selective split of ``hashes`` MinHash values that
    finds a pair of the given similarity with a probability of at least ``recall``."""
    for rows in range(hashes, 0, -1):
        if 1 - (1 - similarity ** rows) ** (hashes // rows) >= recall:
            return hashes // rows, rows
    return hashes, 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hash of the five words from each position on; meaningless near the end."""
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    out = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        out = out * np.uint64(0x100000001B3) + padded[i:i + len(words)]
    return _mixed(out)


def _running(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``n`` values from each position on; shorter by n - 1."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def paragraph_starts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """First words of the paragraphs, for lines and sentences that begin at ``first``.

    A cut follows each word whose hash, taken with the next word of its line or sentence, is
    the smallest of some ``_REACH`` in a row there.  A repeated passage is thus cut alike in every copy,
    but for up to ``_REACH`` words at either end."""
    cut = np.zeros(len(words) + 1, dtype=bool)
    cut[first] = True
    if len(words) >= _REACH:
        ends = np.append(first[1:], len(words))
        following = np.append(words[1:], np.uint64(0))
        following[ends - 1] = 0
        order = _mixed(words * _MIX + following)
        least = _running(order, _REACH, np.minimum)
        least[(np.repeat(ends, ends - first) - np.arange(len(words)))[:len(least)] < _REACH] = 0
        edge = np.zeros(_REACH - 1, np.uint64)
        cut[1:] |= _running(np.concatenate([edge, least, edge]), _REACH, np.maximum) == order
    return np.flatnonzero(cut[:-1])


def _places(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first words of all lines and sentences, start and end of every word) of all texts.

    The first and last word of a line or sentence reach to its edges."""
    firsts, starts, ends, total = [], [], [], 0
    for text in texts:
        spans = np.fromiter(chain.from_iterable(m.span() for m in WORD.finditer(text)), np.int64).reshape(-1, 2)
        start, end = spans[:, 0].copy(), spans[:, 1].copy()
        cuts = np.array([(0, 0), *(m.span() for m in _CUT.finditer(text)), (len(text), len(text))])
        first = np.searchsorted(start, cuts[:, 0])
        first[0], first[-1] = 0, len(start)
        held = np.flatnonzero(first[1:] > first[:-1])
        start[first[held]], end[first[held + 1] - 1] = cuts[held, 1], cuts[held + 1, 0]
        firsts.append(first[held] + total), starts.append(start), ends.append(end)
        total += len(start)
    return np.concatenate(firsts), np.concatenate(starts), np.concatenate(ends)


def _units(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """All paragraphs with hash and band keys, the number of their first word, and the
    number of paragraphs of at least five words up to them.

    Those of fewer than five words are too common alone: their hash takes in the words
    before them, nine in all.  Paragraphs of fewer than five shingles have no keys: at a
    similarity of 0.8 they are equal or different.  Equal paragraphs have equal keys, so most
    copies leave them out: at least one of each kind lists them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, listed = WordHasher(), np.zeros(_LISTED, np.uint64)
        factors = np.random.default_rng(7).integers(1 << 62, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for whole_batch in batches:
            for at in range(0, whole_batch.num_rows, 256):
                batch = whole_batch.slice(at, 256)
                texts = [text or "" for text in batch.column(1).to_pylist()]
                words, bounds = hasher.texts(texts)
                if not len(words):
                    continue
                lines, starts, ends = _places(texts)
                first = paragraph_starts(words, lines)
                last = np.append(first[1:], len(words)) - 1
                size = last - first + 1
                doc = np.searchsorted(bounds, first, "right") - 1
                begin = bounds[doc]
                long = np.cumsum(size >= SHINGLE)
                before = np.concatenate([[0], long])[np.searchsorted(first, begin)]
                position = np.arange(len(words)) - np.repeat(first, size)
                whole = np.add.reduceat(_mixed(words + position.astype(np.uint64) * _MIX), first)
                short = np.flatnonzero(size < SHINGLE)
                context = size[short].astype(np.uint64)
                for back in range(2 * SHINGLE - 1):
                    place = last[short] - back
                    context = _mixed(context ^ np.where(place >= begin[short], words[place], np.uint64(0)))
                whole[short] = context
                shingles = _shingles(words)
                inside = position <= np.repeat(size, size) - SHINGLE
                slot = whole % np.uint64(_LISTED)
                keyed = np.zeros(len(size), bool)
                keyed[np.unique(whole, return_index=True)[1]] = True
                keyed &= (size >= 2 * SHINGLE - 1) & (listed[slot] != whole)
                listed[slot[keyed]] = whole[keyed]
                keys = np.empty((len(size), bands), np.uint64)
                for band in range(bands):
                    key = np.full(len(size), band + 1, np.uint64)
                    for factor in factors[band * rows:(band + 1) * rows]:
                        order = np.where(inside, _mixed(shingles * factor), np.uint64(2 ** 64 - 1))
                        key = _mixed(key ^ np.minimum.reduceat(order, first))
                    keys[:, band] = (key & ~np.uint64(255)) | np.uint64(band)  # the lowest byte tells the band
                offsets = np.concatenate([[0], np.cumsum(keyed * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array((long - before).astype(np.int32)),
                     pa.array((first - begin).astype(np.int32)), pa.array(starts[first].astype(np.int32)),
                     pa.array(ends[last].astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(whole.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[keyed].ravel().view(np.int64)))],
                    names=[c.split()[0] for c in UNITS.split(", ")])

    return docs.mapInArrow(cut, UNITS)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows (key, shape) whose key has at least two shapes, of rows in this order."""
    last, met = np.zeros((2, 0), np.int64), np.zeros(0, bool)  # the next batch may go on with the last key
    for batch in batches:
        rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
        rows = rows[:, new]
        again = rows[0, 1:] == rows[0, :-1]
        keep = np.zeros(rows.shape[1], bool)
        keep[:len(met)] = met
        keep[1:] |= again
        keep[:-1] |= again
        last, met = rows[:, -1:], keep[-1:]
        yield pa.RecordBatch.from_arrays([pa.array(c[:-1][keep[:-1]]) for c in rows], names=["key", "shape"])
    yield pa.RecordBatch.from_arrays([pa.array(c[met]) for c in last], names=["key", "shape"])


def _sets(paragraphs: DataFrame) -> DataFrame:
    """The distinct five-word shingles of paragraphs, hashed, by the paragraph's name."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                words, bounds = hasher.texts(batch.column(1).to_pylist())
                sets = [np.unique(_shingles(words[low:high])[:max(high - low - SHINGLE + 1, 0)]).view(np.int64)
                        for low, high in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["shape", "hashes"])

    return paragraphs.mapInArrow(build, "shape long, hashes array<long>")


def repeated_passages(docs: DataFrame, folder: str, similarity: float = 0.8, recall: float = 0.95, hashes: int = 8,
                      min_words: int = 15) -> DataFrame:
    """Passages of at least ``min_words`` words whose paragraphs all occur elsewhere too.

    Rows hold an id and a text, in this order.  Returns one row per passage: doc_id, start
    and end (code points), n_words, first_doc_id (the smallest id that holds any of it),
    and parts: the start, end, and keep of each paragraph.  Of every cluster of similar
    paragraphs, keep is true for the first by doc_id and place and false for all others,
    so dropping the parts that are not kept leaves each text once.

    * Repeats within one document count as well.
    * Paragraphs of fewer than five words repeat together with the words before them, nine in
      all.  Others of that length end a passage only where ``min_words`` words or more of them
      stand in a row.
    * Null and empty texts have no repeats.
    * Rows without an id come after all others in the order of what to keep."""
    bands, rows = tune_bands(similarity, recall, hashes)
    docs = docs.select(F.col(docs.columns[0]).cast("long").alias("doc_id"), F.col(docs.columns[1]).cast("string").alias("text"))
    units = written(_units(docs, bands, rows), f"{folder}/units")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "start", "end")
    classes = written(units.groupBy("whole").agg(F.min(place).alias("place"), F.count("*").alias("n")), f"{folder}/classes")

    def read_sets(wanted: DataFrame) -> DataFrame:
        places = wanted.join(classes, F.col("shape") == F.col("whole")).select("shape", "place.*")
        cut = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
        return _sets(places.join(docs.where("text is not null"), places.doc_id.eqNullSafe(docs.doc_id)).select("shape", cut.alias("text")))

    # Most keys have no partner; only the keys themselves are dealt out to find that.
    keyed = written(units.select(F.explode("keys").alias("key"), F.col("whole").alias("shape")).repartition("key")
                    .sortWithinPartitions("key", "shape").mapInArrow(_shared, "key long, shape long"), f"{folder}/shared")
    keyed = keyed.select("key", "shape", F.lit(_REACH).alias("n"), F.pmod("key", F.lit(256)).alias("band"))
    roots = written(connect(keyed, read_sets, folder, round(100 * similarity), early_bands=1).withColumnRenamed("node", "whole"),
                    f"{folder}/linked")

    # Paragraphs that occur once and have no link repeat nothing, and are left behind here.
    joined = classes.join(roots, "whole").unionByName(
        classes.where("n > 1").join(roots, "whole", "left_anti").withColumn("root", F.col("whole")))
    joined = written(joined, f"{folder}/joined")
    clusters = joined.groupBy("root").agg(F.min("place").alias("kept"))
    groups = written(joined.select("whole", "root", "n").join(clusters, "root").select("whole", "kept", "n"), f"{folder}/groups")
    repeated = lookup_join(units.drop("keys"), groups.drop("n"), "whole", heavy_keys(groups, "whole", "n")).where("kept is not null")
    # Rows move to their document without the place they were compared to.
    repeated = repeated.select("doc_id", "unit", "word", "start", "end", "words", place.eqNullSafe(F.col("kept")).alias("keep"),
                               F.col("kept.doc_id").alias("first_doc_id"))

    order = Window.partitionBy("doc_id").orderBy("word")
    missed = F.col("unit") - (F.col("words") >= SHINGLE).cast("int") > F.lag("unit").over(order)
    apart = F.col("word") - F.lag(F.col("word") + F.col("words")).over(order) >= min_words
    return (repeated.withColumn("new", F.coalesce(missed | apart, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order))
            .withColumn("part", F.struct("start", "end", "keep"))
            .groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                          F.sum("words").alias("n_words"), F.min("first_doc_id").alias("first_doc_id"),
                                          F.sort_array(F.collect_list("part")).alias("parts"))
            .where(F.col("n_words") >= min_words).drop("run"))
