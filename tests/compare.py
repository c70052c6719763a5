"""Running the DuckDB statements and comparing their rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def ordered(sql: str) -> bool:
    """True when the statement ends in its own ORDER BY (possibly with LIMIT)."""
    tail = sql.strip().rsplit(")", 1)[-1].upper()
    return "ORDER BY" in tail


def assert_same(spark_df, folder: str, sql: str, keep_order: bool | None = None) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if keep_order is None:
        keep_order = ordered(sql)
    if not keep_order:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != duckdb {w}"
