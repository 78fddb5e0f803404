"""Helpers to compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

FARE_TABLES = ("fare_feed", "fare_landed", "landing_events", "fare_requests", "sql_questions", "fare_vocab")


def duckdb_rows(sql: str, tables_dir: str, tables: Iterable[str] = FARE_TABLES) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL with each table of ``tables_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if v.__class__.__name__ == "Decimal":
        return float(v)
    return v


def _sort_key(row: tuple):
    def k(x):
        if isinstance(x, float):
            return (1, "", round(x, 3) if not math.isnan(x) else float("inf"))
        if isinstance(x, tuple):
            return (2, str(tuple(round(y, 3) if isinstance(y, float) else y for y in x)), 0)
        return (0 if x is None else 3, str(x), 0)
    return tuple(k(x) for x in row)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalized(rows: Iterable[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def compare(df: DataFrame, sql: str, tables_dir: str, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark result and DuckDB SQL, ignoring row order;
    floating values are compared with relative tolerance ``rel``."""
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [tuple(r) for r in df.collect()]
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns {df.columns} != {cols}")
    a, b = normalized(got), normalized(expected)
    if len(a) != len(b):
        problems.append(f"rows {len(a)} vs {len(b)}")
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(_same(p, q, rel) for p, q in zip(x, y)))]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: spark {bad[0][0]} duckdb {bad[0][1]}")
    return problems
