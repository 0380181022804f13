"""Fast distinct-count estimates from mergeable HyperLogLog sketches.

Each task builds a small sketch per group and only sketches cross the shuffle,
instead of every distinct value. The sketches keep exact lists while a group is
small, so a count up to a few hundred comes out exact, and with 2**16 registers
the relative standard error of larger counts is about 0.4%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.time import utc_year
from reviewlens.operators.prepare import STUDY_CUTOFF_MS, reviews_after

# log2 of the number of HyperLogLog registers.
SKETCH_LG_K = 16


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``column``.

    Sketches pass over empty strings, so values are sketched with a fixed prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k))


def approx_distinct_businesses(businesses: DataFrame) -> DataFrame:
    return businesses.agg(approx_distinct("gmap_id").alias("n_businesses_est"))


def approx_reviews_per_user(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Exact count of reviews with a user over an estimated count of users."""
    return (
        reviews_after(reviews, cutoff_ms)
        .where(F.col("user_id").isNotNull())
        .agg(
            (
                F.count(F.lit(1)) / F.nullif(approx_distinct("user_id"), F.lit(0))
            ).alias("avg_reviews_per_user_est")
        )
    )


def approx_yearly_activity(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Per UTC year: exact review count, estimated active businesses and reviewers."""
    return (
        reviews_after(reviews, cutoff_ms)
        .select(utc_year(F.col("time")).alias("year"), "gmap_id", "user_id")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            approx_distinct("gmap_id").alias("n_businesses_est"),
            approx_distinct("user_id").alias("n_users_est"),
        )
    )
