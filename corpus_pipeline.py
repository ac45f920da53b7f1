"""Prepares a training corpus from the table ``documents``, stage by stage.

Every stage works on all rows that the stage before it kept.  The first four return the
columns of ``documents``; the last returns the tokenised corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.llm import byte_bpe, decontaminate, language, private_data, queries, simhash
from civicsift.llm.common import new_run_folder, read_columns, written


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give documents without a language the one their text is in, and drop those in none:
    null texts and texts without letters."""
    return language.fill_languages(docs, language.learn(docs.select("doc_id", "text", "lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, new_run_folder(spark, "near-duplicates"), shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also a slightly edited one."""
    return decontaminate.drop_contaminated(docs, read_columns(spark, sf_dir, "benchmark", "item_id", "text"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring n_chars up to date."""
    run, texts = new_run_folder(spark, "personal-data"), docs.select("doc_id", "text")
    spans = private_data.locate(texts, run)
    contexts = private_data.learn_contexts(texts, spans, run)
    return private_data.redact(docs, spans, contexts).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return byte_bpe.encode(docs.select("doc_id", "text"), queries.tokenizer_file(), decoded=True)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next reads it."""
    docs = read_columns(spark, sf_dir, "documents", "*")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
