"""Per-listing attributes and the joins that attach them.

A business's US state is resolved once per listing row, before any join or
explode, so the address regexes run once per listing. All joins are inner
equi-joins on ``gmap_id``: a business-year without a listing drops out, and a
business listed twice pairs twice. No broadcast is forced: Spark broadcasts the
listing side only when its estimated size is under the broadcast threshold, and
adaptive execution re-checks that at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.price import price_band
from reviewlens.functions.states import resolve_state, zip_state
from reviewlens.functions.time import reply_delay_ms, seconds_timestamp, utc_year
from reviewlens.operators.prepare import STUDY_CUTOFF_MS, reviews_after

States = list[tuple[str, str]]


def business_states(businesses: DataFrame, states: States) -> DataFrame:
    """(gmap_id, address, state) for every listing row, repeats included."""
    return businesses.select(
        "gmap_id", "address", resolve_state(F.col("address"), states).alias("state")
    )


def zip_states(businesses: DataFrame) -> DataFrame:
    """(gmap_id, address, zip_state): the ZIP-form code alone, no state list."""
    return businesses.select(
        "gmap_id", "address", zip_state(F.col("address")).alias("zip_state")
    )


def business_price_bands(businesses: DataFrame) -> DataFrame:
    """(gmap_id, price, price_band) for every listing row."""
    return businesses.select("gmap_id", "price", price_band(F.col("price")).alias("price_band"))


def business_categories(businesses: DataFrame) -> DataFrame:
    """One (gmap_id, pos, category) row per element of each listing's list."""
    return businesses.select("gmap_id", F.posexplode("category").alias("pos", "category"))


def listing_states(businesses: DataFrame, states: States, dedupe: bool = False) -> DataFrame:
    """(gmap_id, state) per listing row; with ``dedupe`` the distinct pairs."""
    located = businesses.select(
        "gmap_id", resolve_state(F.col("address"), states).alias("state")
    )
    return located.distinct() if dedupe else located


def located_business_years(
    metrics: DataFrame, businesses: DataFrame, states: States, dedupe: bool = False
) -> DataFrame:
    """Business-year reply metrics paired with each listing's state."""
    return attach_states(metrics, listing_states(businesses, states, dedupe))


def attach_states(metrics: DataFrame, located_listings: DataFrame) -> DataFrame:
    """Pair business-year metrics with (gmap_id, state) listing rows."""
    joined = metrics.join(located_listings, "gmap_id", "inner")
    return joined.select(
        "gmap_id",
        "year",
        "state",
        "avg_rating",
        "response_rate",
        "avg_response_hours",
        "response_strategy",
    )


def priced_listing_categories(
    businesses: DataFrame, states: States, dedupe: bool = False
) -> DataFrame:
    """(gmap_id, category, state, price) per category element of priced listings.

    ``price`` is the band. With ``dedupe`` the listings are first reduced to
    distinct (gmap_id, category list, state, band) tuples; repeats inside a
    list are kept either way.
    """
    listings = businesses.where(F.col("price").isNotNull()).select(
        "gmap_id",
        "category",
        resolve_state(F.col("address"), states).alias("state"),
        price_band(F.col("price")).alias("price"),
    )
    if dedupe:
        listings = listings.distinct()
    return listings.select(
        "gmap_id", F.explode("category").alias("category"), "state", "price"
    )


def category_business_years(
    yearly: DataFrame, businesses: DataFrame, states: States, dedupe: bool = False
) -> DataFrame:
    """Each category of each priced listing paired with each business-year mean."""
    return attach_categories(yearly, priced_listing_categories(businesses, states, dedupe))


def attach_categories(yearly: DataFrame, listing_categories: DataFrame) -> DataFrame:
    """Pair business-year means with (gmap_id, category, state, price) rows."""
    joined = listing_categories.join(yearly, "gmap_id", "inner")
    return joined.select("gmap_id", "category", "state", "price", "year", "avg_rating")


def enrich_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    states: States,
    cutoff_ms: int = STUDY_CUTOFF_MS,
) -> DataFrame:
    """Rated studied reviews with their listing's state, categories and band.

    One row per (review, listing row) pair. A very busy business concentrates its
    reviews on one join key; adaptive execution splits such a skewed partition.
    """
    rated = (
        reviews_after(reviews, cutoff_ms)
        .where(F.col("gmap_id").isNotNull() & F.col("rating").isNotNull())
        .select(
            "gmap_id",
            "user_id",
            seconds_timestamp(F.col("time")).alias("time"),
            utc_year(F.col("time")).alias("year"),
            "rating",
        )
    )
    listings = businesses.select(
        "gmap_id",
        resolve_state(F.col("address"), states).alias("state"),
        F.coalesce(F.col("category"), F.array().cast("array<string>")).alias("category"),
        price_band(F.col("price")).alias("price"),
    )
    return rated.join(listings, "gmap_id", "inner").select(
        "gmap_id", "user_id", "time", "year", "rating", "state", "category", "price"
    )


def reply_delays(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """(gmap_id, user_id, time, delay_ms) for studied reviews, rated or not."""
    return (
        reviews_after(reviews, cutoff_ms)
        .where(F.col("gmap_id").isNotNull())
        .select(
            "gmap_id",
            "user_id",
            seconds_timestamp(F.col("time")).alias("time"),
            reply_delay_ms(F.col("time"), F.col("resp.time")).alias("delay_ms"),
        )
    )
