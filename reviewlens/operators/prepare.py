"""Preparing raw reviews and businesses for the analysis.

The studied data set keeps reviews strictly after 2015-01-01 00:00 UTC, compared
in raw epoch milliseconds. Rated studied reviews, the input of both jobs, also
need a rating and a business id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.sampling import in_sample
from reviewlens.functions.time import epoch_seconds, seconds_timestamp, utc_year_of_seconds
from reviewlens.sources.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS

# 2015-01-01 00:00:00 UTC in epoch milliseconds: reviews must be strictly later.
STUDY_CUTOFF_MS = 1420070400000

# The sample used for quick runs of the jobs: 5% of rows, seed 42, keyed by
# business, reviewer and time.
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42
SAMPLE_KEYS = ("gmap_id", "user_id", "time")


def reviews_after(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Raw reviews with a non-null time strictly after ``cutoff_ms``."""
    return reviews.where(F.col("time") > F.lit(cutoff_ms))


def merge_shards(*frames: DataFrame) -> DataFrame:
    """Concatenate review (or business) sets by column name, keeping duplicates."""
    if not frames:
        raise ValueError("merge_shards needs at least one DataFrame")
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged


def normalize_reviews(raw: DataFrame) -> DataFrame:
    """Typed review layout: whole-second timestamps and empty picture lists."""
    resp = F.col("resp")
    return raw.select(
        "user_id",
        "name",
        seconds_timestamp(F.col("time")).alias("time"),
        "rating",
        "text",
        F.coalesce(F.col("pics"), F.array().cast("array<string>")).alias("pics"),
        F.when(
            resp.isNotNull(),
            F.struct(
                seconds_timestamp(resp["time"]).alias("time"),
                resp["text"].alias("text"),
            ),
        ).alias("resp"),
        "gmap_id",
    )


def normalize_businesses(raw: DataFrame) -> DataFrame:
    """Typed business layout: empty lists and maps instead of nulls."""
    replacements = {
        "category": F.coalesce(F.col("category"), F.array().cast("array<string>")),
        "hours": F.coalesce(F.col("hours"), F.array().cast("array<array<string>>")),
        "MISC": F.coalesce(F.col("MISC"), F.create_map().cast("map<string,array<string>>")),
        "relative_results": F.coalesce(F.col("relative_results"), F.array().cast("array<string>")),
    }
    return raw.select(*[replacements.get(c, F.col(c)).alias(c) for c in BUSINESS_COLUMNS])


def studied_rated_reviews(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """Rated studied reviews as (gmap_id, time_s, year, rating, reply_s).

    Times are whole epoch seconds; ``reply_s`` is null without a reply time. Only
    the four raw fields the jobs need are read.
    """
    resp_time = F.col("resp.time")
    time_s = epoch_seconds(F.col("time"))
    return (
        reviews_after(reviews, cutoff_ms)
        .where(F.col("gmap_id").isNotNull() & F.col("rating").isNotNull())
        .select(
            "gmap_id",
            time_s.alias("time_s"),
            utc_year_of_seconds(time_s).alias("year"),
            "rating",
            epoch_seconds(resp_time).alias("reply_s"),
        )
    )


def rated_reviews(reviews: DataFrame, cutoff_ms: int = STUDY_CUTOFF_MS) -> DataFrame:
    """The review fields the jobs use: gmap_id, time, year, rating, reply_time."""
    return studied_rated_reviews(reviews, cutoff_ms).select(
        "gmap_id",
        F.timestamp_seconds("time_s").alias("time"),
        "year",
        "rating",
        F.timestamp_seconds("reply_s").alias("reply_time"),
    )


def priced_businesses(businesses: DataFrame) -> DataFrame:
    """Listings that state a price (an empty string counts as stated)."""
    return businesses.where(F.col("price").isNotNull()).select(
        "gmap_id", "name", "address", "category", "price"
    )


def sample_reviews(
    reviews: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    keys: Sequence[str] | None = SAMPLE_KEYS,
) -> DataFrame:
    """Seeded sample of review rows.

    With ``keys`` (the default) a row is kept by a hash of its keys, so the
    sample is the same on any cluster and rows with equal keys stay together
    (see ``functions.sampling``). With ``keys=None`` it is Spark's Bernoulli
    sample, which is cheaper but depends on the input partitioning.
    """
    if keys is None:
        return reviews.sample(withReplacement=False, fraction=fraction, seed=seed)
    return reviews.where(in_sample(seed, fraction, [F.col(k) for k in keys]))


def raw_review_columns(df: DataFrame) -> DataFrame:
    """The eight raw review columns, in order."""
    return df.select(*REVIEW_COLUMNS)


def raw_business_columns(df: DataFrame) -> DataFrame:
    """The fifteen raw business columns, in order."""
    return df.select(*BUSINESS_COLUMNS)
