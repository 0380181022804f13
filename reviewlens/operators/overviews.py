"""Overviews of when reviews come, how long replies take and how ratings add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.price import price_band
from reviewlens.functions.states import resolve_state
from reviewlens.functions.time import MS_PER_HOUR
from reviewlens.operators.metrics import business_year_ratings
from reviewlens.operators.prepare import priced_businesses, reviews_after, studied_rated_reviews

#: A burst goes on while the next review comes within this time, and has so many at least.
BURST_GAP, BURST_REVIEWS = "1 day", 5
#: Shares of replies that came at least as fast as the reported delays.
REPLY_SHARES = {"median_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def review_bursts(reviews: DataFrame) -> DataFrame:
    """(gmap_id, start_time, end_time, n_reviews, avg_rating) of runs of reviews close together.

    Such runs come from campaigns, attacks and events. Times are in epoch milliseconds,
    and a repeated row counts each time.
    """
    rated = reviews_after(reviews).where("gmap_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    return (
        rated.groupBy("gmap_id", F.session_window(F.timestamp_millis("time"), BURST_GAP))
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("n_reviews"),
            F.avg("rating").alias("avg_rating"),
        )
        .where(F.col("n_reviews") >= BURST_REVIEWS)
        .drop("session_window")
    )


def reply_delay_percentiles(reviews: DataFrame, located_listings: DataFrame) -> DataFrame:
    """(year, state, n_replies, median_hours, p90_hours, p99_hours) of the time until replies.

    Each business and year has a quantile sketch, and those of a state are merged, so that
    no review meets the listings. Small groups are exact; in large ones the share of faster
    replies is off by about a percent. Replies before their review took no time.
    """
    delay = F.greatest((F.col("reply_s") - F.col("time_s")) * 1000, F.lit(0))
    per_business = (
        studied_rated_reviews(reviews)
        .where("reply_s IS NOT NULL")
        .groupBy("gmap_id", "year")
        .agg(F.kll_sketch_agg_bigint(delay).alias("sketch"))
    )
    merged = (
        per_business.join(located_listings, "gmap_id")
        .groupBy("year", "state")
        .agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    )
    return merged.select(
        "year",
        "state",
        F.kll_sketch_get_n_bigint("sketch").alias("n_replies"),
        *(
            (F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)) / MS_PER_HOUR).alias(name)
            for name, share in REPLY_SHARES.items()
        ),
    )


def rating_subtotals(reviews: DataFrame, businesses: DataFrame, states: list[tuple[str, str]]) -> DataFrame:
    """(state, price, year, n_business_years, avg_rating) for all combinations and their totals.

    Null in one of the first three columns stands for all of its values. Means are over the
    yearly mean ratings of businesses; a business counts once in each state and price band.
    """
    listed = priced_businesses(businesses).select(
        "gmap_id", resolve_state(F.col("address"), states).alias("state"), price_band(F.col("price")).alias("price")
    )
    return (
        business_year_ratings(reviews)
        .join(listed.distinct(), "gmap_id")
        .cube("state", "price", "year")
        .agg(F.count("*").alias("n_business_years"), F.avg("avg_rating").alias("avg_rating"))
    )
