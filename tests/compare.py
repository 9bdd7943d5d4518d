"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

import datetime
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("raw_messages", "image_detections", "tracked_channels", "message_exports", "photos", "lake_files")


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytearray):
        return bytes(value)
    return value


def assert_same_rows(df, root: str, sql: str, drop=("updated_at",)):
    """The Spark DataFrame and the SQL give the same columns and the same multiset of rows."""
    columns, expected = duckdb_rows(root, sql)
    keep = [c for c in df.columns if c not in drop]
    assert keep == [c for c in columns if c not in drop], (keep, columns)
    idx = [columns.index(c) for c in keep]
    got = Counter(tuple(_norm(v) for v in row) for row in df.select(*keep).collect())
    want = Counter(tuple(_norm(row[i]) for i in idx) for row in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
