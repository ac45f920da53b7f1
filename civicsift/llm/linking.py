"""Groups of similar sets whose bands of MinHash values agree.

A few bands first join most near copies into groups, in blocks of bounded size; afterwards all
bands are searched for links between different groups, which leaves little to compare in
buckets that one large group fills.  Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from civicsift.llm.common import heavy_keys, lookup_join, written
from civicsift.llm.components import connected_components


def linked(sets: list[np.ndarray], groups: list, percent: int) -> list[tuple[int, int]]:
    """Pairs of sets that connect all groups with a link between them; ``groups`` names the
    group each set is in already."""
    sizes = np.array([len(s) for s in sets])
    first = np.cumsum(sizes) - sizes
    distinct, place = np.unique(np.concatenate(sets), return_inverse=True)
    label = np.unique(np.array(groups, object), return_inverse=True)[1]
    marks, out = np.zeros(len(distinct), np.int32), []
    for one in range(len(sets) - 1):
        later = slice(one + 1, None)
        other = (label[later] != label[one]) & (100 * np.minimum(sizes[later], sizes[one]) >= percent * np.maximum(sizes[later], sizes[one]))
        if not other.any():
            continue
        own = place[first[one]:first[one] + sizes[one]]
        marks[own] = 1
        common = np.add.reduceat(marks[place[first[one + 1]:]], first[later] - first[one + 1])
        marks[own] = 0
        for found in np.flatnonzero(other & (100 * common >= percent * (sizes[later] + sizes[one] - common))) + one + 1:
            if label[found] != label[one]:
                out.append((one, int(found)))
                label[label == label[found]] = label[one]
    return out


def _links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the sets that share a tile; rows hold tile, shape and root."""
    name = rows.schema["shape"].dataType
    kind, text = to_arrow_type(name), name.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(names: list, groups: list, held: list) -> pa.RecordBatch:
            pairs = linked(held, groups, percent) if len(names) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([names[i] for i, _ in pairs], kind),
                                               pa.array([names[j] for _, j in pairs], kind)], names=["a", "b"])

        tile, names, groups, held = None, [], [], []
        for batch in batches:
            hashes = batch.column(3)
            for row, (number, shape, root) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)))):
                if number != tile:
                    if len(names) > 1:
                        yield close(names, groups, held)
                    tile, names, groups, held = number, [], [], []
                names.append(shape), groups.append(root), held.append(hashes[row].values.to_numpy())
        yield close(names, groups, held)

    return (rows.join(sets, "shape").select("tile", "shape", "root", "hashes").repartition("tile")
            .sortWithinPartitions("tile").mapInArrow(link, f"a {text}, b {text}"))


def _tiles(rows: DataFrame, folder: str, tile_rows: int, tile_shingles: int) -> DataFrame:
    """Tiles in which every two rows of a bucket from different groups meet.

    The largest group of a bucket is never compared with itself: its blocks meet only those
    of the other rows.  Buckets with one group are left out."""
    parts = rows.groupBy("key", "root").agg(F.count("*").alias("members"), F.sum("n").alias("size"))
    weight = F.greatest(F.col("members") / tile_rows, F.col("size") / tile_shingles)
    buckets = written(parts.withColumn("weight", weight).groupBy("key").agg(
        F.count("*").alias("groups"), F.sum("members").alias("members"), F.sum("weight").alias("weight"),
        F.max(F.struct("weight", "root")).alias("main")).where("groups > 1").select(
        "key", "members", F.col("main.root").alias("main"), F.ceil("main.weight").cast("int").alias("across"),
        F.ceil(F.col("weight") - F.col("main.weight")).cast("int").alias("down")), f"{folder}/mixed")
    held = lookup_join(rows, buckets.drop("members"), "key", heavy_keys(buckets, "key", "members")).where("main is not null")
    in_main, block = F.col("root") == F.col("main"), F.xxhash64("shape", "key")
    column, line = F.pmod(block, F.col("across")).cast("int"), F.pmod(block, F.col("down")).cast("int")

    def numbers(end: str):
        return F.sequence(F.lit(0), F.col(end) - 1)

    with_main = F.when(in_main, F.transform(numbers("down"), lambda d: F.xxhash64("key", column, d))) \
        .otherwise(F.transform(numbers("across"), lambda a: F.xxhash64("key", a, line)))
    among = F.transform(F.filter(numbers("down"), lambda d: ~in_main & (d != line)),
                        lambda d: F.xxhash64("key", F.lit(-1), F.least(d, line), F.greatest(d, line)))
    return held.select(F.explode(F.concat(with_main, among)).alias("tile"), "shape", "root")


def connect(keyed: DataFrame, read_sets: Callable[[DataFrame], DataFrame], folder: str, percent: int, early_bands: int,
            tile_rows: int = 512, tile_shingles: int = 1 << 20) -> DataFrame:
    """Components (node, root) of sets that share at least ``percent`` % of their union.

    ``keyed`` holds a row per set and band: shape (the set's name), n (its size), band and key.
    It is read twice and should be cheap to read.  ``read_sets`` turns a table of names
    (``shape``) into one with the hashes of each set as well, or some names more than once.

    Buckets of more than ``tile_rows`` sets, or ``tile_shingles`` elements, are cut into tiles
    that are compared in tasks of their own.  Sets without a link are left out."""
    buckets = written(keyed.groupBy("key").agg(F.count("*").alias("members"), F.sum("n").alias("size")).where("members > 1")
                      .select("key", "members", F.ceil(F.greatest(F.col("members") / tile_rows, F.col("size") / tile_shingles))
                              .cast("int").alias("blocks")), f"{folder}/buckets")
    met = written(lookup_join(keyed, buckets, "key", heavy_keys(buckets, "key", "members")).where("blocks is not null"),
                  f"{folder}/met")
    sets = written(read_sets(met.select("shape").distinct()).dropDuplicates(["shape"]), f"{folder}/sets")

    own = F.pmod(F.xxhash64("shape", "key"), F.col("blocks"))
    early = met.where(F.col("band") < early_bands).select(F.xxhash64("key", own).alias("tile"), "shape", F.col("shape").alias("root"))
    roots = written(connected_components(_links(early, sets, percent), f"{folder}/early"), f"{folder}/early-roots")

    grouped = met.where((F.col("band") >= early_bands) | (F.col("blocks") > 1)).join(
        roots.withColumnRenamed("node", "shape"), "shape", "left").withColumn("root", F.coalesce("root", "shape"))
    late = _links(_tiles(written(grouped, f"{folder}/grouped"), folder, tile_rows, tile_shingles), sets, percent)
    links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(late)
    return connected_components(links, f"{folder}/late")
