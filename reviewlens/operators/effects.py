"""What replying does to ratings: comparisons between groups of business-years.

All of these start from one row per business and year, so they handle far fewer
rows than there are reviews.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.labels import RARE_OR_NONE


def reply_strategy_effect(metrics: DataFrame, located_listings: DataFrame) -> DataFrame:
    """Compare each reply strategy with businesses that rarely or never reply.

    ``metrics`` holds business-year reply metrics, ``located_listings`` distinct
    (gmap_id, state) pairs. One row per (year, state, response_strategy) other than
    the baseline, with both means and the two-sided p-value of Welch's t test. The
    p-value is null when a side has fewer than two business-years or neither varies.
    """
    keys = ["year", "state"]
    rating = F.col("avg_rating")
    groups = (
        metrics.where(~F.isnan(rating))
        .join(located_listings, "gmap_id")
        .groupBy(*keys, "response_strategy")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(rating).alias("mean"),
            # Equal values have no variance, whatever rounding leaves of it.
            F.when(F.min(rating) == F.max(rating), F.lit(0.0))
            .otherwise(F.var_samp(rating))
            .alias("variance"),
        )
    )
    is_baseline = F.col("response_strategy") == F.lit(RARE_OR_NONE)
    # A year and state has one row per strategy, so this window is a handful of rows.
    baseline = F.max(F.when(is_baseline, F.struct("n", "mean", "variance"))).over(
        Window.partitionBy(*keys)
    )
    return (
        groups.withColumn("base", baseline)
        .where(~is_baseline)
        .select(
            *keys,
            "response_strategy",
            F.col("n").alias("n_businesses"),
            F.col("mean").alias("avg_rating"),
            F.coalesce("base.n", F.lit(0)).cast("long").alias("n_baseline"),
            F.col("base.mean").alias("baseline_rating"),
            _welch_p_value(
                (F.col("n"), F.col("mean"), F.col("variance")),
                (F.col("base.n"), F.col("base.mean"), F.col("base.variance")),
            ).alias("p_value"),
        )
    )


def _welch_p_value(left: tuple[Column, ...], right: tuple[Column, ...]) -> Column:
    """Two-sided p-value for two (count, mean, variance) sides; null if undefined."""
    (n1, mean1, var1), (n2, mean2, var2) = left, right
    error1, error2 = var1 / n1, var2 / n2
    error = error1 + error2
    freedom = error * error / (error1 * error1 / (n1 - 1) + error2 * error2 / (n2 - 1))
    defined = (n1 > 1) & (n2 > 1) & (error > 0)
    t_squared = (mean1 - mean2) * (mean1 - mean2) / error
    return _student_tail(F.when(defined, t_squared), F.when(defined, freedom))


def _student_tail(t_squared: Column, freedom: Column) -> Column:
    two_sided = student_two_sided()

    def tails(t_squared: pd.Series, freedom: pd.Series) -> pd.Series:
        pairs = zip(t_squared, freedom)
        known = [None if pd.isna(t2) or pd.isna(v) else two_sided(t2, v) for t2, v in pairs]
        return pd.Series(known, dtype="float64")

    return F.pandas_udf(tails, "double")(t_squared, freedom)


def student_two_sided() -> Callable[[float, float], float]:
    """Probability, by t squared and degrees of freedom, that Student's t lies further out.

    Built as a closure so executors need only pandas.
    """

    def beta_share(x: float, rest: float, a: float, b: float) -> float:
        """Regularised incomplete beta function at ``x``, where ``rest`` is 1 - x.

        Its continued fraction is evaluated from the front, on the side where it
        converges fast.
        """
        if x <= 0 or rest <= 0:
            return 0.0 if x <= 0 else 1.0
        if x > (a + 1) / (a + b + 2):
            return 1 - beta_share(rest, x, b, a)
        log_scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
        scale = math.exp(log_scale + a * math.log(x) + b * math.log(rest)) / a
        value = upper = 1.0
        lower = 0.0
        for step in count(1):
            k = step // 2
            if step % 2:
                term = -(a + k) * (a + b + k) * x / ((a + 2 * k) * (a + 2 * k + 1))
            else:
                term = k * (b - k) * x / ((a + 2 * k - 1) * (a + 2 * k))
            lower = 1 / (1 + term * lower)
            upper = 1 + term / upper
            value *= upper * lower
            if abs(upper * lower - 1) < 1e-14:
                return scale / value

    def two_sided(t_squared: float, freedom: float) -> float:
        total = freedom + t_squared
        return beta_share(freedom / total, t_squared / total, freedom / 2, 0.5)

    return two_sided


def reply_habit_changes(metrics: DataFrame) -> DataFrame:
    """How ratings move when a business's reply strategy changes, or does not.

    Pairs each business-year with the same business's year before, across no gap.
    One row per (year, from_strategy, to_strategy), where year is the later one.
    """
    by_year = Window.partitionBy("gmap_id").orderBy("year")
    before = F.lag(F.struct("year", "response_strategy", "avg_rating")).over(by_year)
    return (
        metrics.select("gmap_id", "year", "response_strategy", "avg_rating")
        .withColumn("before", before)
        .where(F.col("before.year") == F.col("year") - 1)
        .groupBy(
            "year",
            F.col("before.response_strategy").alias("from_strategy"),
            F.col("response_strategy").alias("to_strategy"),
        )
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.avg("before.avg_rating").alias("avg_before"),
            F.avg("avg_rating").alias("avg_after"),
        )
    )


def related_business_benchmark(yearly: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each business's yearly mean next to that of the businesses it names as related.

    ``yearly`` holds (gmap_id, year, avg_rating). A related business counts once
    however often it is listed, needs no listing of its own, and the relation holds
    in the listed direction only.
    """
    related = (
        businesses.where(F.col("gmap_id").isNotNull())
        .select("gmap_id", F.explode("relative_results").alias("related_id"))
        .where(F.col("related_id") != F.col("gmap_id"))
        .distinct()
    )
    others = yearly.select(
        F.col("gmap_id").alias("related_id"), "year", F.col("avg_rating").alias("related_rating")
    )
    benchmark = (
        related.join(others, "related_id")
        .groupBy("gmap_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n_related"),
            F.avg("related_rating").alias("related_avg_rating"),
        )
    )
    return yearly.join(benchmark, ["gmap_id", "year"]).select(
        "gmap_id", "year", "avg_rating", "n_related", "related_avg_rating"
    )
