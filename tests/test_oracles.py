"""Each query with an SQL statement of its result equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone
from collections import Counter

import duckdb
import pytest

from civicsift.plans import jobs
from civicsift.plans.oracles import ORACLE_SQL

TABLES = ("drive_items", "csv_bodies", "sheet_rows", "geocodes", "exemptions", "backup_ledger")


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def folders(sf_mid, odd_dir):
    return {"sf0.01": sf_mid, "odd": odd_dir}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_equals_its_sql(spark, folders, which, name):
    folder = folders[which]
    df = getattr(jobs, name)(spark, folder)
    con = _duck(folder)
    try:
        cur = con.execute(ORACLE_SQL[name])
        cols = [d[0] for d in cur.description]
        rows = cur.fetchall()
    finally:
        con.close()
    assert cols == df.columns
    want = Counter(tuple(_norm(v) for v in row) for row in rows)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == want
