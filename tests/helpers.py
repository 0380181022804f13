"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("reviews", "businesses", "review_lines", "business_lines", "study_states")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (no default on purpose)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def folder_or_skip(name: str) -> str:
    """A data folder under the test data root; skips the test when it is absent."""
    import pytest

    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder")
    return path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return _close(float(a), float(b), rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row):
    parts = []
    for v in row:
        if v is None:
            parts.append((0, ""))
        elif isinstance(v, float) and not math.isinf(v):
            parts.append((1, f"{v:.6e}"))
        else:
            parts.append((2, repr(v)))
    return tuple(parts)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality with a relative tolerance on floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"row {x} != expected {y}"


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in duck(folder).execute(sql).fetchall()]


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9) -> None:
    expected = sql_rows(folder, sql)
    assert_same_rows(spark_rows(df), expected, rel)
