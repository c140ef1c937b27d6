"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from importlib import resources

import duckdb

TABLES = ("shoppers", "purchases", "raw_lines", "points", "boxes", "airfield_records",
          "links", "bios", "category_parents", "category_children", "vectors", "centers")


def reference_sql(name: str) -> str:
    return resources.files("tessera.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return [norm(r) for r in con.execute(sql).fetchall()]


def norm(v):
    """Turn nested values into comparable plain tuples."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [norm(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    got = sorted(spark_rows(spark_df), key=_key)
    want = sorted(duckdb_rows(data_dir, sql), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
    return len(got)
