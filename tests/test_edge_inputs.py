"""Rare inputs that must neither vanish nor pass as clean; all made up for the tests."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.functions.states import resolve_state, state_pairs
from reviewlens.operators.approx import approx_distinct
from reviewlens.operators.prepare import normalize_businesses
from reviewlens.operators.reports import _band_per_group
from reviewlens.sources.ndjson import parse_review_lines
from reviewlens.sources.results import read_category_results, read_strategy_results
from reviewlens.sources.schemas import CATEGORY_RESULT_SCHEMA, RAW_BUSINESS_SCHEMA
from reviewlens.sources.sinks import write_single_csv


@pytest.mark.parametrize(
    "line, corrupt",
    [
        ('{"time":5}{"time":6}', True),
        ('{"time":5} }', True),
        ('{"time":5} x{}', True),
        ("{'time':5}", True),
        ('{"rating":NaN}', True),
        ('{"time":5}', False),
        ('{"rating":"NaN"}', False),
        (' {"name":"a } b","time":5} ', False),
    ],
)
def test_only_one_whole_object_is_a_clean_line(spark, line, corrupt):
    lines = spark.createDataFrame([(1, "s", line)], "line_id long, shard string, line string")
    row = parse_review_lines(lines).first()
    assert row["corrupt"] == corrupt
    assert not corrupt or row["time"] is None


def test_empty_ids_count_in_estimates(spark):
    ids = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "id string")
    assert ids.agg(approx_distinct("id")).first()[0] == 3


def test_results_keep_nan_means_and_odd_categories(spark, tmp_folder):
    columns = "year int, state string, response_strategy string, avg_rating double"
    rows = spark.createDataFrame([(2020, "A", "x", float("nan")), (2020, "A", "y", None)], columns)
    write_single_csv(rows, f"{tmp_folder}/strategy")
    assert [r["response_strategy"] for r in read_strategy_results(spark, f"{tmp_folder}/strategy").collect()] == ["x"]
    sample = {"string": "\\N", "integer": 2020, "double": 3.0}
    row = tuple(sample[f.dataType.typeName()] for f in CATEGORY_RESULT_SCHEMA)
    write_single_csv(spark.createDataFrame([row], CATEGORY_RESULT_SCHEMA), f"{tmp_folder}/category")
    assert tuple(read_category_results(spark, f"{tmp_folder}/category").first()) == row


def test_long_state_lists_resolve(spark):
    pairs = [(f"State{a}{b}", a + b) for a, b in itertools.product("ABCDEFGHI", repeat=2)]
    states = state_pairs(spark.createDataFrame(pairs, "state_name string, state_code string"))
    assert len(states) == 81
    address = spark.createDataFrame([("1 Road, Town, II 12345",)], "address string")
    assert address.select(resolve_state(F.col("address"), states)).first()[0] == "II"


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 12, 30])
def test_bootstrap_band_matches_enumeration_or_simulation(n):
    values = np.sort(np.random.default_rng(n).uniform(1, 5, n))
    group = pd.DataFrame({"category": "c", "year": 2020, "avg_rating": values})
    row = _band_per_group((0.025, 0.975))(group).iloc[0]
    if n <= 6:
        means = np.sort(values[np.indices((n,) * n).reshape(n, -1)].mean(axis=0))
        tolerance = 0.001
    else:
        means = np.sort(values[np.random.default_rng(0).integers(0, n, (200_000, n))].mean(axis=1))
        tolerance = 0.05
    for got, level in ((row["lower"], 0.025), (row["upper"], 0.975)):
        expected = means[int(np.ceil(level * len(means) - 1e-9)) - 1]
        assert abs(got - expected) <= tolerance * (means[-1] - means[0])


def test_normalized_listings_have_no_null_collections(spark):
    filled = {"gmap_id": "a", "category": ["x"], "MISC": {"k": ["v"]}}
    names = RAW_BUSINESS_SCHEMA.fieldNames()
    rows = [tuple(filled.get(n) for n in names), tuple(None for _ in names)]
    first, second = normalize_businesses(spark.createDataFrame(rows, RAW_BUSINESS_SCHEMA)).collect()
    assert first["category"] == ["x"]
    assert second["category"] == []
