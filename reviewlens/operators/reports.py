"""Chart and map tables built from the two job results.

Every input row weighs the same, and ``Unknown`` is an ordinary state. A selector
of ``None`` computes every slice in one pass; an empty selection gives an empty
table. Results are ordered by their keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.price import price_tier

# The price-band columns of the state-by-price grid, cheapest first.
MATRIX_BANDS = {"p1": "*", "p2": "**", "p3": "***", "p4": "****"}

BOOTSTRAP_CONFIDENCE = 0.95
BOOTSTRAP_STEPS = 4096


def _select(df: DataFrame, column: str, values: str | Sequence[str] | None) -> DataFrame:
    if values is None:
        return df
    if isinstance(values, str):
        values = [values]
    return df.where(F.col(column).isin(list(values)))


def strategy_trend(strategy_results: DataFrame, state: str | None = None) -> DataFrame:
    """Mean rating by (state, year, response_strategy) for one state or all."""
    return (
        _select(strategy_results, "state", state)
        .groupBy("state", "year", "response_strategy")
        .agg(F.avg("avg_rating").alias("avg_rating"))
        .orderBy("state", "year", "response_strategy")
    )


def state_price_matrix(category_results: DataFrame, category: str | None = None) -> DataFrame:
    """State by price band grid of mean rating across years; empty cells are null."""
    cells = [
        F.avg(F.when(F.col("price") == F.lit(band), F.col("avg_rating"))).alias(name)
        for name, band in MATRIX_BANDS.items()
    ]
    return (
        _select(category_results, "category", category)
        .groupBy("category", "state")
        .agg(*cells)
        .orderBy("category", "state")
    )


def category_trend(
    category_results: DataFrame, categories: str | Sequence[str] | None = None
) -> DataFrame:
    """Mean rating by (category, year) across states and price bands."""
    return (
        _select(category_results, "category", categories)
        .groupBy("category", "year")
        .agg(F.avg("avg_rating").alias("avg_rating"))
        .orderBy("category", "year")
    )


def state_ratings(category_results: DataFrame, category: str | None = None) -> DataFrame:
    """Mean rating of a category per state, across price bands and years."""
    return (
        _select(category_results, "category", category)
        .groupBy("category", "state")
        .agg(F.avg("avg_rating").alias("avg_rating"))
        .orderBy("category", "state")
    )


def list_categories(category_results: DataFrame) -> DataFrame:
    """Distinct categories, ascending by code point."""
    return category_results.select("category").distinct().orderBy("category")


def with_price_tier(category_results: DataFrame) -> DataFrame:
    """Category rows with star bands renamed Low, Medium, High and Premium."""
    return category_results.withColumn("price", price_tier(F.col("price")))


def category_trend_interval(
    category_results: DataFrame,
    categories: str | Sequence[str] | None = None,
    confidence: float = BOOTSTRAP_CONFIDENCE,
) -> DataFrame:
    """Mean rating by (category, year) with a percentile bootstrap band.

    The band holds the (1 - confidence) / 2 and (1 + confidence) / 2 quantiles
    of the bootstrap distribution of the group mean. Spark groups the rows by
    (category, year); each group holds one category-table row per (state, price
    band), a number bounded by the state list and the few price bands, so the
    band of one group is a small NumPy step in ``applyInPandas``.
    """
    keys = ["category", "year"]
    rows = _select(category_results, "category", categories).select(*keys, "avg_rating")
    levels = ((1 - confidence) / 2, (1 + confidence) / 2)
    per_group = _band_per_group(levels)
    schema = "category string, year int, avg_rating double, lower double, upper double"
    # The table is small but each group costs real CPU; spread the groups over
    # the cores instead of letting adaptive
    # execution fold them into one task.
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
    return spread.groupBy(*keys).applyInPandas(per_group, schema).orderBy(*keys)


def _band_per_group(levels: tuple[float, float]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The per-group step, built as a closure so executors need only NumPy and pandas.

    The mean of n values drawn with replacement has a known distribution: that of one
    draw, convolved with itself n times. It is computed on a grid of BOOTSTRAP_STEPS
    steps between the lowest and the highest value, so that no draws are simulated and
    groups of any size are treated alike. A quantile is the first mean whose cumulative
    share reaches the level.
    """
    steps = BOOTSTRAP_STEPS

    def band(values: np.ndarray) -> tuple[float, float]:
        n, lo, hi = len(values), float(values[0]), float(values[-1])
        if lo == hi or not np.isfinite(values).all():
            return lo, hi
        draw = np.bincount(np.rint((values - lo) / (hi - lo) * steps).astype(int)) / n
        size = 1 << (n * steps).bit_length()
        share = np.cumsum(np.fft.irfft(np.fft.rfft(draw, size) ** n, size)[: n * steps + 1])
        picks = [int(np.argmax(share >= level - 1e-9)) for level in levels]
        return tuple(lo + pick / (n * steps) * (hi - lo) for pick in picks)

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(pdf["avg_rating"].to_numpy(dtype="float64"))
        lower, upper = band(values)
        return pd.DataFrame(
            {
                "category": [pdf["category"].iloc[0]],
                "year": [int(pdf["year"].iloc[0])],
                "avg_rating": [math.fsum(values) / len(values)],
                "lower": [lower],
                "upper": [upper],
            }
        )

    return per_group
