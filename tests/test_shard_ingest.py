"""Shard parsing against a plain-Python parser of the same rules."""

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T
from reviewlens.sources.ndjson import parse_business_lines, parse_review_lines
from reviewlens.sources.schemas import RAW_BUSINESS_SCHEMA, RAW_REVIEW_SCHEMA
from tests.helpers import data_root

SPECIAL_DOUBLES = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf}
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class WrongType(Exception):
    pass


def _text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def convert(value, dtype):
    """Python reading of one JSON value into a Spark type; WrongType marks corrupt."""
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return _text(value)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        lo, hi = (LONG_MIN, LONG_MAX) if isinstance(dtype, T.LongType) else (INT_MIN, INT_MAX)
        if isinstance(value, bool) or not isinstance(value, int) or not lo <= value <= hi:
            raise WrongType
        return value
    if isinstance(dtype, T.DoubleType):
        if isinstance(value, bool):
            raise WrongType
        if isinstance(value, (int, float)):
            return float(value)
        if isinstance(value, str) and value in SPECIAL_DOUBLES:
            return SPECIAL_DOUBLES[value]
        raise WrongType
    if isinstance(dtype, T.ArrayType):
        if not isinstance(value, list):
            raise WrongType
        return [convert(v, dtype.elementType) for v in value]
    if isinstance(dtype, T.MapType):
        if not isinstance(value, dict):
            raise WrongType
        return {k: convert(v, dtype.valueType) for k, v in value.items()}
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            raise WrongType
        return parse_object(value, dtype)[0]
    raise AssertionError(dtype)


def parse_object(obj, schema):
    out, corrupt = {}, False
    for field in schema.fields:
        try:
            out[field.name] = convert(obj.get(field.name), field.dataType)
        except WrongType:
            out[field.name] = None
            corrupt = True
    return out, corrupt


def parse_line(line, schema):
    if re.fullmatch(r"[ \t\n\r\x0b\x0c]*", line):
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {f.name: None for f in schema.fields}, True
    return parse_object(obj, schema)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def expected_rows(lines, schema):
    rows = {}
    for line_id, shard, line in lines:
        parsed = parse_line(line, schema)
        if parsed is None:
            continue
        values, corrupt = parsed
        rows[line_id] = (shard, *[_norm(values[f.name]) for f in schema.fields], corrupt)
    return rows


def actual_rows(df, schema):
    return {
        r["line_id"]: (r["shard"], *[_norm(r[f.name]) for f in schema.fields], r["corrupt"])
        for r in df.collect()
    }


# Each line below is made up for the test; several are deliberately broken.
DIRTY_REVIEW_LINES = [
    (1, "s", '{"time":1,"gmap_id":"a","pics":[{"url":["x"]}],"rating":5}'),
    (2, "s", '{"time":2,"gmap_id":"b","resp":{}}'),
    (3, "s", "{bad"),
    (4, "s", '{"time":"soon","gmap_id":"c","rating":3}'),
    (5, "s", '{"time":5,"rating":"NaN"}'),
    (6, "s", '{"time":5,"rating":"5.0","gmap_id":"d"}'),
    (7, "s", "   "),
    (8, "s", ""),
    (9, "s", '{"time":5,"resp":"late"}'),
    (10, "s", '{"time":5,"pics":"p.jpg","extra":1}'),
    (11, "s", '{"time":5,"rating":"-Infinity","user_id":null}'),
    (12, "s", '"just text"'),
    (13, "s", '{"time":5,"gmap_id":"x","user_id":"u"'),
    (14, "s", '{"time":5,"rating":"+INF","gmap_id":"y"}'),
    (15, "s", '{"time":5,"gmap_id":"z"} trailing'),
    (16, "s", '{"time":5,"rating":"Infinity","gmap_id":"w"}  '),
]


def test_dirty_review_lines(spark):
    lines = spark.createDataFrame(DIRTY_REVIEW_LINES, "line_id long, shard string, line string")
    got = actual_rows(parse_review_lines(lines), RAW_REVIEW_SCHEMA)
    want = expected_rows(DIRTY_REVIEW_LINES, RAW_REVIEW_SCHEMA)
    assert got == want
    assert set(got) == {1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16}
    assert [k for k, v in sorted(got.items()) if v[-1]] == [3, 4, 6, 9, 10, 12, 13, 14, 15]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_review_lines_match_python(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    lines = spark.read.parquet(os.path.join(path, "review_lines.parquet"))
    want = expected_rows([tuple(r) for r in lines.select("line_id", "shard", "line").collect()], RAW_REVIEW_SCHEMA)
    assert actual_rows(parse_review_lines(lines), RAW_REVIEW_SCHEMA) == want


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_business_lines_match_python(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    lines = spark.read.parquet(os.path.join(path, "business_lines.parquet"))
    want = expected_rows([tuple(r) for r in lines.select("line_id", "shard", "line").collect()], RAW_BUSINESS_SCHEMA)
    assert actual_rows(parse_business_lines(lines), RAW_BUSINESS_SCHEMA) == want


def _clean_shard_rows(path, schema, columns):
    """Clean rows of a shard table, parsed in Python, as dictionaries."""
    rows = []
    for r in pq.read_table(path).to_pylist():
        parsed = parse_line(r["line"], schema)
        if parsed is not None and not parsed[1]:
            rows.append({c: parsed[0][c] for c in columns})
    return rows


def test_corrupt_lines_keep_the_exact_text(spark):
    from reviewlens.sources.ndjson import corrupt_lines

    lines = spark.createDataFrame(DIRTY_REVIEW_LINES, "line_id long, shard string, line string")
    got = sorted(tuple(r) for r in corrupt_lines(lines, RAW_REVIEW_SCHEMA).collect())
    assert got == sorted(t for t in DIRTY_REVIEW_LINES if t[0] in {3, 4, 6, 9, 10, 12, 13, 14, 15})
