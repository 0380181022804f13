"""Table operators that add one derived column each.

They wrap the column expressions of ``reviewlens.functions`` for callers who work
with whole DataFrames; every one is a single projection of native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.formatting import two_decimals
from reviewlens.functions.labels import business_suggestion, response_strategy
from reviewlens.functions.price import price_band, price_tier
from reviewlens.functions.states import resolve_state, zip_state
from reviewlens.functions.time import reply_delay_ms, seconds_timestamp, utc_year

States = list[tuple[str, str]]


def with_timestamp(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Epoch-ms ``column`` as a whole-second timestamp (replacing it by default)."""
    return df.withColumn(output or column, seconds_timestamp(F.col(column)))


def with_year(df: DataFrame, column: str = "time", output: str = "year") -> DataFrame:
    """UTC calendar year of the epoch-ms review time."""
    return df.withColumn(output, utc_year(F.col(column)))


def with_zip_state(df: DataFrame, output: str = "zip_state") -> DataFrame:
    """Two-letter code of the ZIP-form address, with no state list."""
    return df.withColumn(output, zip_state(F.col("address")))


def with_state(df: DataFrame, states: States, output: str = "us_state") -> DataFrame:
    """Studied US state resolved from ``address`` (``state`` is the opening status)."""
    return df.withColumn(output, resolve_state(F.col("address"), states))


def with_price_band(df: DataFrame, symbol: str = "*", output: str = "price_band") -> DataFrame:
    """One ``symbol`` per character of ``price``; null stays null."""
    return df.withColumn(output, price_band(F.col("price"), symbol))


def with_price_tier(df: DataFrame, column: str = "price") -> DataFrame:
    """Bands of one to four stars renamed Low, Medium, High and Premium."""
    return df.withColumn(column, price_tier(F.col(column)))


def with_response_strategy(df: DataFrame, **thresholds) -> DataFrame:
    """Reply strategy from ``response_rate`` and ``avg_response_hours``."""
    return df.withColumn(
        "response_strategy",
        response_strategy(F.col("response_rate"), F.col("avg_response_hours"), **thresholds),
    )


def with_suggestion(df: DataFrame, **thresholds) -> DataFrame:
    """Recommendation from ``avg_rating``."""
    return df.withColumn("business_suggestion", business_suggestion(F.col("avg_rating"), **thresholds))


def with_formatted_rating(df: DataFrame, column: str = "avg_rating") -> DataFrame:
    """``column`` as text with exactly two decimals, half up."""
    return df.withColumn(column, two_decimals(F.col(column)))


def with_response_delay(df: DataFrame, output: str = "delay_ms") -> DataFrame:
    """Reply delay in ms after cutting both raw times to whole seconds."""
    return df.withColumn(output, reply_delay_ms(F.col("time"), F.col("resp.time")))


def explode_categories(df: DataFrame, column: str = "category") -> DataFrame:
    """One row per element of ``column``; empty and null lists give no row."""
    return df.withColumn(column, F.explode(column))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, n_null) for ``columns``, counted in one pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column", "n_null")
