"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "deliveries",
    "raw_files",
    "dump_rows",
    "dump_activity",
    "list_rows",
    "merge_history",
    "referrals",
    "institutions",
    "code_labels",
)


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, columns, places: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i], places) for i, c in enumerate(columns)) for r in rows)


def diff(spark_df, folder: str, sql: str, places: int = 6) -> tuple[Counter, Counter]:
    """Rows only in Spark and rows only in DuckDB (column order of the Spark result)."""
    cols, drows = duckdb_rows(folder, sql)
    scols = spark_df.columns
    missing = [c for c in scols if c not in cols]
    assert not missing, f"DuckDB statement lacks columns {missing}"
    idx = [cols.index(c) for c in scols]
    d = normalise([tuple(r[i] for i in idx) for r in drows], scols, places)
    s = normalise([tuple(r) for r in spark_df.collect()], scols, places)
    return s - d, d - s
