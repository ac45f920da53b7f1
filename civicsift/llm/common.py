"""Shared helpers: table reads, written intermediate tables, joins on hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.session import ensure_checkpoint_dir


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``{folder}/{table}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run, in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: cuts the lineage, survives lost
    executors, and gives the planner true sizes for its join choices."""
    schema = df.schema
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def heavy_keys(counts: DataFrame, key: str, count: str, share: float = 1 / 256) -> list:
    """Non-null keys that hold more than ``share`` of all rows: fewer than
    ``1 / share`` of them, whatever the size of the data.  ``counts`` has one row
    per key and should be cheap to read twice."""
    total = counts.agg(F.sum(count)).first()[0] or 0
    rows = counts.where(F.col(key).isNotNull() & (F.col(count) > max(total * share, 1))).select(key)
    return [r[0] for r in rows.collect()]


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, heavy: list) -> DataFrame:
    """Left join of ``rows`` with ``lookup``, which holds each key once.

    Rows of the ``heavy`` keys meet a broadcast of just those lookup rows (at most
    one per heavy key), so no task receives a whole hot group; all others join by
    shuffle.  ``rows`` is read twice and should be a written table."""
    if not heavy:
        return rows.join(lookup, key, "left")
    is_heavy = F.coalesce(F.col(key).isin(heavy), F.lit(False))
    hot = rows.where(is_heavy).join(F.broadcast(lookup.where(F.col(key).isin(heavy))), key, "left")
    return hot.unionByName(rows.where(~is_heavy).join(lookup, key, "left"))


def keep_texts(docs: DataFrame, text: str, make_test: Callable[[], Callable[[list], list]]) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text passes a test.

    ``make_test`` builds the test once per task; the test takes a list of texts and
    returns a boolean for each.  Rows stay where they are: nothing is shuffled."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                yield batch.filter(pa.array(test(batch.column(place).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
