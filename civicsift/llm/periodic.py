"""Periodic runs: stretches of words that repeat themselves at least three times in a row.

Runs are found with string synchronising sets.  At each scale, which doubles every time, a
hash picks positions by the words that follow them, so equal surroundings are picked alike
wherever they stand.  Two picked positions with equal surroundings propose their distance as
a period, and the proposal is followed word by word in both directions.  No position is picked
inside stretches of much smaller periods, but those were found at smaller scales, the
smallest of all by comparing each word with its near neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LAST = np.uint64(2 ** 64 - 1)
RUN = "struct<start:long,length:long,period:long>"


def _shuffled(names: np.ndarray) -> np.ndarray:
    """An order of the names that has nothing to do with where they stand."""
    values = names.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(32))) >> np.uint64(1)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``width`` values from each position on; shorter by ``width - 1``."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _doubled(names: np.ndarray, repeated: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names for twice as many words, from those for ``length`` words.

    The name of some words is the first position that holds them, so equal names mean equal
    words.  Only positions whose halves both occur again need a comparison."""
    out, again = np.arange(len(names)), np.zeros(len(names), bool)
    live = np.flatnonzero(repeated[:-length] & repeated[length:])
    if len(live):
        key = names[live] * len(names) + names[live + length]
        order = np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.cumsum(new) - 1
        out[live] = live[new][group]
        again[live] = np.bincount(group)[group] > 1
    return out, again


def _near_runs(words: np.ndarray, period: int) -> np.ndarray:
    """Runs (start, end, period) of one small period, by comparing all words at that distance."""
    same = np.concatenate([[False], words[:-period] == words[period:], [False]]).astype(np.int8)
    start, end = np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1) + period
    return np.stack([start, end, np.full(len(start), period)], axis=1)


def _picked(names: np.ndarray, length: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of one scale, from the names for ``length`` words."""
    order = _shuffled(names)
    dense = runs[(3 * runs[:, 2] <= length) & (runs[:, 1] - runs[:, 0] >= length)]
    depth = np.zeros(len(names) + 1, np.int64)
    np.add.at(depth, dense[:, 0], 1)
    np.add.at(depth, dense[:, 1] - length + 1, -1)
    order[np.cumsum(depth[:-1]) > 0] = _LAST
    least = _least(order, length + 1)
    return np.flatnonzero((least != _LAST) & ((least == order[:len(least)]) | (least == order[length:])))


def _equal_words(words: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words agree from two positions on, forwards or backwards."""
    agreed, size = 0, 16
    while True:
        room = min(size, len(words) - max(one, other) - agreed) if step > 0 else min(size, min(one, other) + 1 - agreed)
        if room <= 0:
            return agreed
        a, b = one + step * agreed, other + step * agreed
        if step > 0:
            differ = np.flatnonzero(words[a:a + room] != words[b:b + room])
        else:
            differ = np.flatnonzero(words[a - room + 1:a + 1][::-1] != words[b - room + 1:b + 1][::-1])
        if len(differ):
            return agreed + int(differ[0])
        agreed, size = agreed + room, 2 * size


def _proposed(words: np.ndarray, at: np.ndarray, context: np.ndarray, length: int) -> np.ndarray:
    """Runs with periods from 3 * length - 2 to 6 * length - 3 words, proposed by the picked
    positions ``at`` whose next ``2 * length`` words, named in ``context``, are equal."""
    at = at[np.argsort(context[at], kind="stable")]
    name, starts, periods, ahead = context[at], [], [], 1
    while ahead < len(at):
        gap = np.where(name[ahead:] == name[:-ahead], at[ahead:] - at[:-ahead], 6 * length)
        if gap.min() > 6 * length - 3:
            break
        fits = (gap >= 3 * length - 2) & (gap <= 6 * length - 3)
        starts.append(at[:-ahead][fits]), periods.append(gap[fits])
        ahead += 1
    start, period = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, periods))
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    # Proposals of one period that touch belong to one run.
    new = np.flatnonzero(np.concatenate([[True], (period[1:] != period[:-1]) | (start[1:] > start[:-1] + 2 * length)])[:len(start)])
    ends = start[np.append(new[1:], len(start)) - 1] + 2 * length if len(new) else new
    runs = []
    for begin, end, step in zip(start[new].tolist(), ends.tolist(), period[new].tolist()):
        begin -= _equal_words(words, begin - 1, begin - 1 + step, -1)
        end += _equal_words(words, end, end + step, 1)
        runs.append((begin, end + step, step))
    return np.array(runs, np.int64).reshape(-1, 3)


def _cubic(runs: np.ndarray) -> np.ndarray:
    """Runs that hold their period three times, each once and with its smallest period."""
    runs = np.unique(runs[runs[:, 1] - runs[:, 0] >= 3 * runs[:, 2]], axis=0)
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[:len(runs)]]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, smallest period) that hold their period at least three times.

    ``words`` holds, for every word, the first position of an equal one; the texts in it are
    set apart by values of their own and have at most ``longest`` words."""
    runs = _cubic(np.concatenate([_near_runs(words, p) for p in (1, 2, 3)]))
    counts = np.bincount(words, minlength=len(words))
    names, repeated, length = *_doubled(words, counts[words] > 1, 1), 2
    while 3 * (3 * length - 2) <= longest and repeated.any():
        context, repeated = _doubled(names, repeated, length)
        at = _picked(names, length, runs)
        runs = _cubic(np.concatenate([runs, _proposed(words, at[repeated[at]], context, length)]))
        names, length = context, 2 * length
    return runs


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """All words of some texts as the first position of an equal word in the same text, with
    one place of its own after each text."""
    out = []
    for words in texts:
        seen = {}
        out += [seen.setdefault(word, place) for place, word in enumerate(words, len(out))]
        out.append(len(out))
    return np.array(out, np.int64)


def _portions(texts: list, words_at_once: int) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of texts with about ``words_at_once`` words together."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass").split())  # split at the six ASCII white-space characters
        size += len(held[-1])
        if size >= words_at_once:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse_runs(docs: DataFrame, min_words: int = 24, words_at_once: int = 1 << 18) -> DataFrame:
    """Periodic runs of whole texts, and the texts with each run cut to its first period.

    Rows hold an id and a text, in this order.  Words are separated by ASCII white space and
    numbered from 0.  A run is a stretch of at least ``min_words`` words, and of three periods,
    that no neighbouring word extends; its period is the smallest one.  Returns one row per
    row of ``docs``: doc_id, runs (start, length, period; by start, then period), strongest
    (the run that holds its period most often; ties to the smallest start, then period; null
    without runs) and text (the words kept, joined by one space).

    * Null and empty texts have no runs and an empty text.
    * Repeated rows and rows without an id are returned like any other.
    * Texts stay where they are: nothing is shuffled, and a text needs about a hundred bytes
      of memory per word."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                found, strongest, kept = [], [], []
                for texts in _portions(batch.column(1).to_pylist(), words_at_once):
                    runs = find_runs(_numbered(texts), max(map(len, texts)))
                    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
                    first = np.cumsum([0] + [len(words) + 1 for words in texts])
                    owner = np.searchsorted(runs[:, 0], first)
                    for words, base, low, high in zip(texts, first.tolist(), owner, owner[1:]):
                        own = [(s - base, e - s, p) for s, e, p in runs[low:high].tolist()]
                        own.sort(key=lambda run: (run[0], run[2]))
                        if own:
                            keep = np.ones(len(words), bool)
                            for start, length, period in own:
                                keep[start + period:start + length] = False
                            words = [words[i] for i in np.flatnonzero(keep)]
                        named = [dict(zip(("start", "length", "period"), run)) for run in own]
                        found.append(named)
                        strongest.append(max(named, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]),
                                             default=None))
                        kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(found, pa.list_(run)), pa.array(strongest, run), pa.array(kept, pa.string())],
                    names=["doc_id", "runs", "strongest", "text"])

    return docs.select(F.col(docs.columns[0]).cast("long").alias("doc_id"), F.col(docs.columns[1]).cast("string").alias("text")) \
        .mapInArrow(collapse, f"doc_id long, runs array<{RUN}>, strongest {RUN}, text string")
