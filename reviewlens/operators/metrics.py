"""The two aggregation levels of the jobs.

First level: one row per business and UTC year, over rated studied reviews.
Second level: the unweighted mean of those business-year means per report
group, so each business-year weighs the same however many reviews it has.

Reviews are aggregated before any join: Spark combines partial aggregates on the
map side, so even a business holding a large share of all reviews sends only one
partial row per (business, year, task) through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.labels import business_suggestion, response_strategy
from reviewlens.functions.time import MS_PER_HOUR, MS_PER_SECOND, int_div
from reviewlens.operators.prepare import STUDY_CUTOFF_MS, studied_rated_reviews


def business_year_ratings(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """(gmap_id, year, avg_rating) over rated studied reviews."""
    sums = reply_sums(studied_rated_reviews(reviews, cutoff_ms))
    return sums.select("gmap_id", "year", (F.col("rating_sum") / F.col("n_reviews")).alias("avg_rating"))


def reply_sums(rated: DataFrame) -> DataFrame:
    """Additive per business-year sums: rating sum, reviews, replies, delay seconds.

    Sums stay additive so streaming and batch runs can share them, and both jobs
    build on them, so one run of both can persist them. Delays are summed in whole
    seconds, which keeps a long sum far from overflow.
    """
    delay_s = F.col("reply_s") - F.col("time_s")
    return rated.groupBy("gmap_id", "year").agg(
        F.sum("rating").alias("rating_sum"),
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("reply_s").alias("n_replies"),
        F.sum(delay_s).alias("delay_s_sum"),
    )


def reply_metrics_from_sums(
    sums: DataFrame,
    frequent_rate: float = 0.5,
    rapid_hours: float = 96,
    occasional_rate: float = 0.15,
) -> DataFrame:
    """Mean rating, reply share, truncated mean reply hours and strategy.

    Mean delay = (sum of delays in ms) div replies, then div 3,600,000; both
    divisions truncate toward zero, negative delays included. Without a reply the
    hours are +Infinity. The ms sum is formed in decimal so it cannot overflow.
    """
    replies = F.col("n_replies")
    mean_ms = int_div(F.col("delay_s_sum").cast("decimal(38,0)") * F.lit(MS_PER_SECOND), replies)
    hours = F.when(replies > 0, int_div(mean_ms, MS_PER_HOUR).cast("double")).otherwise(
        F.lit(float("inf"))
    )
    rate = replies / F.col("n_reviews")
    return sums.select(
        "gmap_id",
        "year",
        (F.col("rating_sum") / F.col("n_reviews")).alias("avg_rating"),
        rate.alias("response_rate"),
        hours.alias("avg_response_hours"),
    ).withColumn(
        "response_strategy",
        response_strategy(
            F.col("response_rate"),
            F.col("avg_response_hours"),
            frequent_rate,
            rapid_hours,
            occasional_rate,
        ),
    )


def business_year_reply_metrics(
    reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS
) -> DataFrame:
    """(gmap_id, year, avg_rating, response_rate, avg_response_hours, response_strategy)."""
    return reply_metrics_from_sums(reply_sums(studied_rated_reviews(reviews, cutoff_ms)))


def reply_rate_by_rating(rated: DataFrame, located_listings: DataFrame) -> DataFrame:
    """Share of reviews answered per (year, state, star rating).

    ``rated`` holds rated studied reviews (``studied_rated_reviews``) and
    ``located_listings`` (gmap_id, state) listing rows. Reviews are counted per
    (gmap_id, year, rating) before the join, so the join sees one row per
    business, year and star; a business listed twice counts twice, as in the
    reply-strategy table.
    """
    per_business = rated.groupBy("gmap_id", "year", "rating").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("reply_s").alias("n_replies")
    )
    return (
        per_business.join(located_listings, "gmap_id", "inner")
        .groupBy("year", "state", "rating")
        .agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_replies").alias("n_replies"))
        .withColumn("response_rate", F.col("n_replies") / F.col("n_reviews"))
    )


def strategy_summary(located: DataFrame, with_count: bool = False) -> DataFrame:
    """Mean of business-year means per (year, state, response_strategy)."""
    aggs = [F.avg("avg_rating").alias("avg_rating")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_businesses"))
    return located.groupBy("year", "state", "response_strategy").agg(*aggs)


def category_summary(pairs: DataFrame) -> DataFrame:
    """Mean of business-year means and its label per (category, state, price, year)."""
    return (
        pairs.groupBy("category", "state", "price", "year")
        .agg(F.avg("avg_rating").alias("avg_rating"))
        .withColumn("business_suggestion", business_suggestion(F.col("avg_rating")))
    )
