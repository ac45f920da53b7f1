"""Connected components of an edge list by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.llm.common import heavy_keys, lookup_join, written


def _star(edges: DataFrame, path: str, large: bool) -> DataFrame:
    """One contraction: link neighbours of every node to the smallest of them.

    The large star moves a node's larger neighbours, the small star its smaller
    ones; alternating both ends in one star per component."""
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        pairs = pairs.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = written(
        pairs.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        .select("u", F.least("u", "m").alias("m"), "n"), f"{path}-lowest")
    heavy = heavy_keys(lowest, "u", "n")
    joined = lookup_join(pairs, lowest.select("u", "m"), "u", heavy)
    if large:
        moved = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return written(moved.where("a <> b").distinct(), f"{path}-edges")


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Component of every node of ``edges`` (columns a, b of one orderable type).

    Returns ``node`` and ``root``, the smallest node reachable from it; roots map to
    themselves.  Each contraction is written under ``folder`` before the next reads
    it.  Null ends and loops are ignored; no edges give an empty table."""
    current = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b").distinct(), f"{folder}/start")
    state = None
    step = 0
    while True:
        after = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after[0] == 0 or after == state:
            break
        state = after
        current = _star(current, f"{folder}/{step}-large", large=True)
        current = _star(current, f"{folder}/{step}-small", large=False)
        step += 1
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
