"""Profiles of the inputs: missing values, distinct counts, reply rates and
address coverage. Each returns a DataFrame; several counts share one scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.states import UNKNOWN_STATE, resolution_rule, resolve_state, zip_state
from reviewlens.functions.time import utc_year
from reviewlens.operators.columns import null_counts
from reviewlens.operators.prepare import STUDY_CUTOFF_MS, reviews_after
from reviewlens.sources.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS

States = list[tuple[str, str]]


def missing_value_counts(
    reviews: DataFrame, businesses: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS
) -> DataFrame:
    """Null rating and user_id among prepared reviews; null price and address among listings."""
    return null_counts(reviews_after(reviews, cutoff_ms), ["rating", "user_id"]).unionByName(
        null_counts(businesses, ["price", "address"])
    )


def distinct_businesses(businesses: DataFrame) -> DataFrame:
    """Exact number of distinct gmap_id values; a null id counts as one value."""
    return businesses.agg(
        (
            F.count_distinct("gmap_id")
            + F.max(F.col("gmap_id").isNull().cast("long"))
        ).alias("n_businesses")
    ).select(F.coalesce("n_businesses", F.lit(0)).cast("long").alias("n_businesses"))


def _per_key(reviews: DataFrame, key: str, alias: str) -> DataFrame:
    return reviews.where(F.col(key).isNotNull()).agg(
        (F.count(F.lit(1)) / F.nullif(F.count_distinct(key), F.lit(0))).alias(alias)
    )


def reviews_per_user(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Mean number of prepared reviews per non-null reviewer id, unrated included."""
    return _per_key(reviews_after(reviews, cutoff_ms), "user_id", "avg_reviews_per_user")


def reviews_per_business(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Mean number of prepared reviews per business id seen in reviews (orphans count)."""
    return _per_key(reviews_after(reviews, cutoff_ms), "gmap_id", "avg_reviews_per_business")


def overall_response_rate(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Percentage of prepared reviews with a non-null reply, rated or not."""
    return reviews_after(reviews, cutoff_ms).agg(
        (
            F.lit(100.0)
            * F.count_if(F.col("resp").isNotNull())
            / F.nullif(F.count(F.lit(1)), F.lit(0))
        ).alias("response_rate_pct")
    )


def yearly_activity(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Per UTC year: prepared reviews, and exact numbers of active businesses and reviewers.

    The exact counterpart of ``approx.approx_yearly_activity``; each distinct
    count shuffles the distinct (year, id) pairs once.
    """
    return (
        reviews_after(reviews, cutoff_ms)
        .select(utc_year(F.col("time")).alias("year"), "gmap_id", "user_id")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("gmap_id").alias("n_businesses"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def businesses_per_zip_state(businesses: DataFrame) -> DataFrame:
    """Listing rows per ZIP-form state, exposing states outside the study."""
    return (
        businesses.select(zip_state(F.col("address")).alias("state"))
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def state_coverage(businesses: DataFrame, states: States) -> DataFrame:
    """Listings with no address, outside the list by ZIP form, and unresolved."""
    codes = [code for _, code in states]
    return businesses.select(
        F.col("address").isNull().alias("no_address"),
        (~zip_state(F.col("address")).isin(codes)).alias("outside_zip"),
        (resolve_state(F.col("address"), states) == F.lit(UNKNOWN_STATE)).alias("unknown"),
    ).agg(
        F.count_if("no_address").alias("n_null_address"),
        F.count_if("outside_zip").alias("n_outside_zip"),
        F.count_if("unknown").alias("n_unknown"),
    )


def state_resolution_rules(businesses: DataFrame, states: States) -> DataFrame:
    """Listing rows per deciding address rule and resolved state.

    Shows how much of the state assignment rests on each rule, and how many
    listings a ZIP-form match outside the study turns into ``Unknown``.
    """
    return (
        businesses.select(
            resolution_rule(F.col("address"), states).alias("rule"),
            resolve_state(F.col("address"), states).alias("state"),
        )
        .groupBy("rule", "state")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def unresolved_addresses(businesses: DataFrame, states: States) -> DataFrame:
    """Non-null addresses whose state resolves to Unknown, repeats included."""
    return (
        businesses.where(F.col("address").isNotNull())
        .select("gmap_id", "address", resolve_state(F.col("address"), states).alias("state"))
        .where(F.col("state") == F.lit(UNKNOWN_STATE))
    )


def reviews_by_name(reviews: DataFrame, name: str, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Prepared reviews whose author name equals ``name`` exactly."""
    return reviews_after(reviews, cutoff_ms).where(F.col("name") == F.lit(name)).select(*REVIEW_COLUMNS)


def business_by_id(businesses: DataFrame, gmap_id: str) -> DataFrame:
    """Every listing row with that exact id, repeated and conflicting copies included."""
    return businesses.where(F.col("gmap_id") == F.lit(gmap_id)).select(*BUSINESS_COLUMNS)
