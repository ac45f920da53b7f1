"""Language identification with string kernels.

Two texts are compared by the letter n-grams they share: for each length n, the number
of distinct n-grams present in both, scaled by both numbers of distinct n-grams (a
blended-spectrum presence kernel).  Landmark texts approximate the kernel space
(Nyström), and one ridge regression per language learns that language against the
rest.  The kernel is a product of presence vectors, so landmarks and regressions fold
into one weight per n-gram and language, and a batch of texts is scored by one matrix
product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LENGTHS = (1, 2, 3)
_NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class Model:
    """Learned languages, the landmarks' n-grams (sorted) and their weights."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def spectrum(text: str | None) -> list[np.ndarray]:
    """Distinct n-grams of the letters of a text, one array of hashes per length.

    Runs of anything but letters count as one space.  Empty without letters."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters:
        return []
    points = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    grams, out = np.zeros(len(points), dtype=np.uint64), []
    for n in LENGTHS:
        grams = grams[:len(points) - n + 1] * np.uint64(1 << 21) + points[n - 1:]
        out.append(np.unique(grams + np.uint64(n << 61)) if n < 3 else np.unique(grams | np.uint64(1 << 63)))
    return out


def _presence(spectra: list[list[np.ndarray]], grams: np.ndarray) -> np.ndarray:
    """Presence of known n-grams, a row per text, scaled to the kernel's norm."""
    rows = np.zeros((len(spectra), len(grams)), dtype=np.float32)
    for row, spectrum_ in zip(rows, spectra):
        for found in spectrum_:
            at = np.searchsorted(grams, found)
            at[at == len(grams)] = 0
            row[at[grams[at] == found]] = 1 / np.sqrt(len(found) * len(LENGTHS))
    return rows


def fit(texts: list[str], languages: list[str], landmarks: int = 256, ridge: float = 0.01) -> Model:
    """Learn from labelled texts held in memory; see ``learn`` for tables."""
    pairs = [(s, y) for s, y in ((spectrum(t), y) for t, y in zip(texts, languages)) if s]
    names = sorted({y for _, y in pairs})
    if not names:
        return Model([], np.zeros(0, dtype=np.uint64), np.zeros((0, 0), dtype=np.float32))
    pairs.sort(key=lambda p: p[1])  # even steps then take landmarks from every language
    chosen = [pairs[i][0] for i in np.unique(np.linspace(0, len(pairs) - 1, landmarks).astype(int))]
    grams = np.unique(np.concatenate([g for s in chosen for g in s]))
    marks = _presence(chosen, grams)
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    kernel = np.concatenate([_presence([s for s, _ in pairs[i:i + 256]], grams) @ marks.T for i in range(0, len(pairs), 256)])
    features = kernel.astype(np.float64) @ root
    targets = np.array([[y == name for name in names] for _, y in pairs], dtype=np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * len(pairs) / len(names) * np.eye(features.shape[1]),
                             features.T @ targets)
    return Model(names, grams, (marks.T @ (root @ solved)).astype(np.float32))


def learn(labelled: DataFrame, per_language: int = 300, landmarks: int = 256) -> Model:
    """Learn from rows of id, text and language, in this order.

    Learning uses a sample: about ``per_language`` rows of each language, chosen by a
    hash of the id.  Rows without text or language are left out."""
    labelled = labelled.toDF("id", "text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.try_element_at(share, "lang") * (1 << 20)
    sample = labelled.where(drawn).orderBy("lang", F.xxhash64("id")).select("text", "lang").toArrow()
    return fit(sample.column("text").to_pylist(), sample.column("lang").to_pylist(), landmarks)


def predict(texts: list[str | None], model: Model) -> tuple[list[str], np.ndarray]:
    """Language and score of each text of a batch."""
    spectra = [spectrum(text) for text in texts]
    if not model.languages or not spectra:
        return [UNKNOWN] * len(spectra), np.zeros(len(spectra))
    outputs = _presence(spectra, model.grams) @ model.weights
    names = [model.languages[best] if s else UNKNOWN for best, s in zip(outputs.argmax(axis=1), spectra)]
    return names, np.where([bool(s) for s in spectra], outputs.max(axis=1).clip(0, 1), 0).astype(float)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for rows of id and text, in this order.

    The whole text counts.  The score is the winning regression's output, kept within 0
    and 1; ties go to the first language in alphabetical order.  Texts that are null or
    have no letters, and all texts when nothing was learned, are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.grams, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                names, scores = predict(batch.column(1).to_pylist(), model)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["doc_id", "lang_pred", "score"])

    ids, texts = docs.columns[:2]
    return docs.select(F.col(ids).cast("long").alias("doc_id"), F.col(texts).cast("string").alias("text")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")


def fill_languages(docs: DataFrame, model: Model, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows whose text is in some language, with the predicted one where ``lang`` is null.

    Rows that ``identify`` calls ``und`` go; all other columns and languages stay as they
    are.  When nothing was learned, only texts that are null or have no letters go, and
    missing languages stay null.  Rows stay where they are: nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.grams, model.weights))
    text_at, lang_at = docs.columns.index(text), docs.columns.index(lang)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                texts = batch.column(text_at).to_pylist()
                if model.languages:
                    names = pa.array([None if name == UNKNOWN else name for name in predict(texts, model)[0]], pa.string())
                    columns, kept = batch.columns, names.is_valid()
                    columns[lang_at] = pc.coalesce(columns[lang_at], names.cast(columns[lang_at].type))
                    batch = pa.RecordBatch.from_arrays(columns, names=batch.schema.names)
                else:
                    kept = pa.array([bool(_NOT_LETTERS.sub("", text or "")) for text in texts], pa.bool_())
                yield batch.filter(kept)

    return docs.mapInArrow(run, docs.schema)
