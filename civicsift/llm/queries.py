"""The operators applied to the standard text tables.

Every function takes a session and the folder that holds the tables and works on
whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.llm import (
    byte_bpe, decontaminate, language, main_text, minhash, passages, private_data, simhash, url_rules, vector_search, warc,
)
from civicsift.llm import centroids as centroid_clusters
from civicsift.llm.common import new_run_folder, read_columns


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Five best matches by integer inner product for every fiftieth vector."""
    vectors = read_columns(spark, folder, "embeddings", "vec_id", "embedding")
    return vector_search.search(vectors.where("vec_id % 50 = 0"), vectors, k=5, scale=256.0)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as WARC archives, normalised, and read back by offset."""
    run = new_run_folder(spark, "page-archive")
    pages = warc.mark_revisits(read_columns(spark, folder, "pages", "page_id", "url", "html"), run)
    archives = warc.write_archives(pages, f"{run}/streams")
    index = warc.normalise(archives, f"{run}/members")
    return warc.read_records(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    groups = simhash.near_duplicates(docs, new_run_folder(spark, "near-duplicates"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


# Rules on hosts and paths that stand before anything learned.
SITE_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL: site rules, then combinations learned from labels."""
    labels = read_columns(spark, folder, "labels", "doc_id", "quality", "toxic")
    judged = url_rules.judge(
        read_columns(spark, folder, "pages", "page_id", "url"),
        labels.select("doc_id", F.expr("toxic = 1 or quality = 0").alias("bad")),
        SITE_RULES, new_run_folder(spark, "url-verdicts"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = main_text.extract(read_columns(spark, folder, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.learn(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenizer_file() -> str:
    """Address of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    tokens = byte_bpe.encode(read_columns(spark, folder, "documents", "doc_id", "text"),
                             tokenizer or tokenizer_file(), decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, also when slightly edited."""
    return decontaminate.find_passages(read_columns(spark, folder, "documents", "doc_id", "text"),
                                       read_columns(spark, folder, "benchmark", "item_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat within and across documents."""
    return passages.repeated_passages(read_columns(spark, folder, "documents", "doc_id", "text"),
                                      new_run_folder(spark, "repeated-passages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the fixed patterns, all spans."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    run = new_run_folder(spark, "personal-data")
    spans = private_data.locate(docs, run)
    found = private_data.find(docs, spans, private_data.learn_contexts(docs, spans, run))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(private_data.span_list(F.col("base")), 256).alias("base_sha256"),
                        private_data.span_list(F.concat("base", "added")).alias("spans"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector of 64 components, with inertia and a digest of its centroid."""
    assigned, centroids = centroid_clusters.cluster(
        read_columns(spark, folder, "embeddings", "vec_id", "embedding"), new_run_folder(spark, "vector-clusters"))
    total = sum(row.inertia for row in centroids.select("inertia").collect())  # one row per centroid
    described = centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document among those that share 80 % of their word shingles."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    groups = minhash.near_duplicates(docs, new_run_folder(spark, "similar-documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
