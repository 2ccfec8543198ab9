"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

SQL_ROOT = Path(__file__).resolve().parent.parent / "quillspark"


def sql_file(name: str) -> str:
    matches = sorted(SQL_ROOT.rglob(f"{name}.sql"))
    assert matches, f"no reference SQL named {name}"
    return matches[0].read_text()


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.sql(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str) -> int:
    """Same column names and the same multiset of rows (doubles to six places)."""
    names, expected = duckdb_rows(sql, tables_dir)
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    got = Counter(norm(tuple(r)) for r in df.collect())
    want = Counter(norm(r) for r in expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return sum(want.values())
