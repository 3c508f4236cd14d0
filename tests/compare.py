"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = ("users", "cell_towers", "calls", "call_records", "flat_call_records")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((2, "nan") if math.isnan(v) else (1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows: list, duck_rows: list) -> None:
    left = sorted((tuple(r) for r in spark_rows), key=_key)
    right = sorted((tuple(r) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"column counts differ: {a} vs {b}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ: spark {a} vs reference {b}"


def check_against_sql(df, sql: str, data_dir: str) -> int:
    rows = df.collect()
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(rows, expected)
    return len(rows)
