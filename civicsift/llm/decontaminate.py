"""Benchmark passages in documents, found despite small edits.

A random walk reads a window of words and repeats or steps on at each word by a random
bit (the CGK embedding).  Two windows that differ by few insertions, deletions and
replacements fall back into step, so their walks agree in most places: edit distance
becomes Hamming distance.  Keys made of a few sampled places of the walk then collide
for similar windows, and repeated walks bring the recall to its target.  Every collision
is checked by exact edit distance over words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import keep_texts
from civicsift.llm.words import WORD, WordHasher

MATCH = "doc_id long, item_id long, distance int, item_words int, start int, end int"
_BUCKETS = 20  # bits of the table that tells most windows apart before the search


@dataclass(frozen=True)
class Windows:
    """Window size in words, distance between window starts, and walks per window."""

    size: int
    step: int
    repeats: int
    places: int


def window_for(words: int, edits: float, recall: float, places: int = 5) -> Windows | None:
    """Windows for an item of ``words`` words: the largest size of 3, 6, 12, 24, ... at
    which a copy holds a whole window at every possible start.

    A key of ``places`` places survives a share ``edits`` of edited words with probability
    ``(1 - edits) ** places``; the number of walks reaches ``recall`` from there."""
    size = 3
    if words < size:
        return None
    while 2 * size + max(1, 2 * size // 4) - 1 <= words:
        size *= 2
    places = min(size, places)
    survives = (1 - edits) ** places
    return Windows(size, max(1, size // 4), max(1, math.ceil(math.log(1 - recall) / math.log(1 - survives))), places)


def walk_keys(words: np.ndarray, starts: np.ndarray, windows: Windows, walk: int) -> np.ndarray:
    """Key of the windows at ``starts`` under one random walk.

    ``words`` are word hashes, followed by at least ``size`` others."""
    random = np.random.default_rng([windows.size, walk])
    bits = words * np.uint64(int(random.integers(1 << 62)) * 2 + 1)  # top bits: one random bit per word and step
    # One place from each of equal parts of the walk, so that few keys repeat one word.
    parts = np.linspace(0, windows.size, windows.places + 1).astype(int)
    sampled = {int(random.integers(low, high)) for low, high in zip(parts, parts[1:])}
    at, keys = starts.astype(np.int64), np.full(len(starts), walk + 1, dtype=np.uint64)
    read = np.empty(len(starts), np.uint64)
    for step in range(windows.size):
        if step and step % 48 == 0:
            bits = bits * np.uint64(int(random.integers(1 << 62)) * 2 + 1)
        if step in sampled:
            keys ^= np.take(words, at, out=read, mode="clip")
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        np.take(bits, at, out=read, mode="clip")
        read >>= np.uint64(63 - step % 48)
        read &= np.uint64(1)
        at += read.view(np.int64)
    return keys


def edit_match(item: list, text: list) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` closest to ``item`` in edits, by
    bit-parallel dynamic programming; the earliest end among equals."""
    masks: dict = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score, best = every, 0, len(item), (len(item), 0)
    for position, word in enumerate(text, 1):
        equal = masks.get(word, 0)
        vertical = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & every, fall << 1 & every
        up, down = fall | (every & ~(vertical | rise)), rise & vertical
        if score < best[0]:
            best = score, position
    return best


class _Items:
    """Benchmark items of one pass and their keys, by windows and walk."""

    def __init__(self, ids: list[int], texts: list[str], edits: float, recall: float):
        self.hasher = WordHasher()
        words, bounds = self.hasher.texts(texts)
        self.ids, self.edits = ids, edits
        self.words = [words[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        grouped: dict[Windows, list[int]] = {}
        for number, words in enumerate(self.words):
            if windows := window_for(len(words), edits, recall):
                grouped.setdefault(windows, []).append(number)
        self.keys = []
        for windows, numbers in grouped.items():
            for walk in range(windows.repeats):
                found = []
                for number in numbers:
                    words = np.array(self.words[number] + [0] * windows.size, dtype=np.uint64)
                    starts = np.arange(len(self.words[number]) - windows.size + 1)
                    found.append((walk_keys(words, starts, windows, walk), np.full(len(starts), number), starts))
                keys, owners, offsets = map(np.concatenate, zip(*found))
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
                table = np.zeros(1 << _BUCKETS, dtype=bool)
                table[keys >> np.uint64(64 - _BUCKETS)] = True
                self.keys.append((windows, walk, table, keys, owners[order], offsets[order]))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """(text, item, distance, first word, end word) for texts cut from ``words`` at
        ``bounds``: the closest place of every item in every text."""
        candidates = set()
        length = bounds[-1]
        for windows, walk, table, keys, owners, offsets in self.keys:
            starts = np.arange(0, length, windows.step)
            found = walk_keys(words, starts, windows, walk)
            hit = np.flatnonzero(table[found >> np.uint64(64 - _BUCKETS)])
            low = np.searchsorted(keys, found[hit], "left")
            count = np.searchsorted(keys, found[hit], "right") - low
            where = np.repeat(starts[hit], count)
            row = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text = np.searchsorted(bounds, where, "right") - 1
            candidates.update(zip(text.tolist(), owners[row].tolist(), (where - offsets[row]).tolist()))
        best: dict = {}
        seen: dict = {}
        for text, item, begin in sorted(candidates):
            wanted = self.words[item]
            allowed = int(self.edits * len(wanted))
            # Shifts by a few words lie within the slack of the region just checked.
            if seen.get((text, item), -1 << 60) >= begin - allowed // 2:
                continue
            seen[text, item] = begin
            first = max(int(bounds[text]), begin - 2 * allowed - 1)
            region = words[first:min(int(bounds[text + 1]), begin + len(wanted) + 2 * allowed + 1)].tolist()
            distinct = set(wanted)
            if len(distinct.intersection(region)) < len(distinct) - allowed:
                continue
            distance, end = edit_match(wanted, region)
            if distance <= allowed and distance < best.get((text, item), (1 << 60,))[0]:
                _, back = edit_match(wanted[::-1], region[:end][::-1])
                best[text, item] = distance, first + end - back - int(bounds[text]), first + end - int(bounds[text])
        return [(*key, *value) for key, value in best.items()]


    def search_texts(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """``search`` over a batch of texts."""
        words, bounds = self.hasher.texts(texts)
        longest = max((k[0].size for k in self.keys), default=0)
        return self.search(np.concatenate([words, np.zeros(longest + 1, np.uint64)]), bounds)


def _passes(benchmark: DataFrame, items_per_pass: int) -> Iterator:
    """Ids and texts of the benchmark, shared with tasks in passes of bounded size."""
    benchmark = benchmark.select(F.col(benchmark.columns[0]).cast("long").alias("item_id"),
                                 F.col(benchmark.columns[1]).cast("string").alias("text")).where("text is not null")
    passes = -(-benchmark.count() // items_per_pass)
    for number in range(passes):
        block = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast((block.column(0).to_pylist(), block.column(1).to_pylist()))


def find_passages(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.95,
                  items_per_pass: int = 20000) -> DataFrame:
    """Benchmark items contained in texts: the closest place of each item in each text.

    Both tables hold an id and a text, in this order.  An item counts as contained when
    some part of the text differs from it in at most a share ``edits`` of its words, each
    inserted, deleted or replaced word being one edit; case and punctuation do not count.
    Returns doc_id, item_id, distance, item_words, and the code points start and end.

    * Exact copies are always found; edited ones with a probability of at least about
      ``recall``.
    * Items of fewer than three words are too common to mark a text and are left out.
    * Null and empty texts contain nothing; equal items are all reported.

    Items travel to the tasks in passes of about ``items_per_pass``, and every pass reads
    all texts, so nothing but the matches is shuffled or stored."""
    docs = docs.select(F.col(docs.columns[0]).cast("long").alias("doc_id"), F.col(docs.columns[1]).cast("string").alias("text"))
    results = docs.sparkSession.createDataFrame([], MATCH)
    for shared in _passes(benchmark, items_per_pass):

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = _Items(*shared.value, edits, recall)
            for whole in batches:
                for start in range(0, whole.num_rows, 512):
                    batch = whole.slice(start, 512)
                    texts, rows = batch.column(1).to_pylist(), []
                    for text, item, distance, first, end in items.search_texts(texts):
                        spans = [m.span() for m in WORD.finditer(texts[text])]
                        rows.append((batch.column(0)[text].as_py(), items.ids[item], distance, len(items.words[item]),
                                     spans[first][0], spans[end - 1][1]))
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
                    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                                                     names=[c.split()[0] for c in MATCH.split(", ")])

        results = results.unionByName(docs.mapInArrow(scan, MATCH))
    return results


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", edits: float = 0.2,
                      recall: float = 0.95, items_per_pass: int = 20000) -> DataFrame:
    """The rows that contain no benchmark item, with all their columns; see
    ``find_passages`` for what counts as containing one."""
    for shared in _passes(benchmark, items_per_pass):

        def make_test(shared=shared):
            items = _Items(*shared.value, edits, recall)

            def clean(texts: list[str | None]) -> list[bool]:
                found = {text for text, *_ in items.search_texts(texts)}
                return [i not in found for i in range(len(texts))]

            return clean

        docs = keep_texts(docs, text, make_test)
    return docs
