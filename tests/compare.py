"""Order-insensitive comparison of a Spark result with a DuckDB check query."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import duckdb

TABLES = ("feed_messages", "readings", "journeys", "journey_steps")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if re.search(rf"\b{name}\b", sql):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    return duck_rows(sql, tables_dir)


def norm(v):
    """A comparable plain value: timestamps as UTC microseconds, NaN as a marker."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return v.toordinal()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, repr(v))
                 for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, expected: tuple[list[str], list[tuple]], rel: float = 1e-9) -> None:
    """Same columns, same multiset of rows (floats within ``rel``, NaN equal to NaN)."""
    cols, got = spark_rows(spark_df)
    ecols, exp = expected
    assert list(cols) == list(ecols), (cols, ecols)
    g = sorted([tuple(norm(v) for v in r) for r in got], key=_sort_key)
    e = sorted([tuple(norm(v) for v in r) for r in exp], key=_sort_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not close(x, y, rel)]
    assert not bad, f"{len(bad)} of {len(g)} rows differ, first: {bad[:3]}"


def duck_views(sql: str, views: dict[str, str]) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over Parquet folders or files registered as named views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, path in views.items():
        pattern = path if path.endswith(".parquet") else f"{path}/*.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()
