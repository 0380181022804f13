"""Data-quality checks: required-field breaches and repeated rows.

The raw layouts declare some fields required, but a JSON reader cannot enforce
that; these operators list the rows that break the contract so they can be
quarantined, and the repeats that would change job results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.sources.schemas import BUSINESS_COLUMNS, REVIEW_COLUMNS
from reviewlens.sources.storage import written

# Fields a business listing must carry, in the order breaches are reported.
REQUIRED_BUSINESS_FIELDS = ("gmap_id", "latitude", "longitude", "avg_rating", "num_of_reviews", "url")


def _violations(checks: Sequence[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in order; an empty list when all pass."""
    return F.filter(
        F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]),
        lambda x: x.isNotNull(),
    )


def check_required(df: DataFrame, checks: Sequence[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    """Rows failing at least one (name, failed) check: ``keep`` columns plus
    ``violations``, the names of the failed checks in order."""
    return (
        df.select(*keep, _violations(checks).alias("violations"))
        .where(F.size("violations") > 0)
    )


def review_required_violations(reviews: DataFrame) -> DataFrame:
    """Reviews with a null time or gmap_id, or a reply without a time."""
    checks = [
        ("time", F.col("time").isNull()),
        ("gmap_id", F.col("gmap_id").isNull()),
        ("resp.time", F.col("resp").isNotNull() & F.col("resp.time").isNull()),
    ]
    return check_required(reviews, checks, REVIEW_COLUMNS)


def business_required_violations(
    businesses: DataFrame, required: Sequence[str] = REQUIRED_BUSINESS_FIELDS
) -> DataFrame:
    """Listings with a null required field: gmap_id, name, address, violations."""
    checks = [(c, F.col(c).isNull()) for c in required]
    return check_required(businesses, checks, ["gmap_id", "name", "address"])


def _comparable(column: str, df: DataFrame) -> Column:
    """A column in a form Spark can group on; maps become ordered entry lists."""
    if df.schema[column].dataType.typeName() == "map":
        return F.map_entries(F.col(column)).alias(column)
    return F.col(column)


def duplicate_business_ids(businesses: DataFrame) -> DataFrame:
    """(gmap_id, n_rows, n_versions) for ids listed more than once.

    Only ids are shuffled at first, to find the ones listed more than once, and
    only the listings of those ids reach the grouping of whole rows. Rows are
    reduced to distinct versions with their counts, so the last aggregation sees
    one row per version however often a listing repeats.
    """
    listed = businesses.where(F.col("gmap_id").isNotNull())
    repeated = (
        listed.groupBy("gmap_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("gmap_id")
    )
    listed = listed.join(written(repeated, "repeated-listings"), "gmap_id", "left_semi")
    versions = (
        listed.select(*[_comparable(c, businesses) for c in BUSINESS_COLUMNS])
        .groupBy(*BUSINESS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        versions.groupBy("gmap_id")
        .agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def _row_fingerprint(columns: Sequence[str]) -> Column:
    """A 96-bit fingerprint of a row, equal for rows that group together.

    ``+ 0.0`` folds -0.0 into 0.0 as grouping does; NaN hashes canonically.
    """
    def canonical(c: str) -> Column:
        return F.col(c) + F.lit(0.0) if c == "rating" else F.col(c)

    values = [canonical(c) for c in columns]
    return F.struct(F.xxhash64(*values).alias("h1"), F.hash(*values).alias("h2"))


def duplicate_review_rows(reviews: DataFrame) -> DataFrame:
    """Distinct review rows occurring more than once, with their ``copies``.

    Grouping whole rows shuffles every review with its text. A first pass
    shuffles only a fingerprint per row (combined on the map side) and keeps the
    ones seen at least twice. Only the rows carrying one of them reach the exact
    grouping (a fingerprint collision merely adds a candidate).
    """
    fingerprinted = reviews.select(*REVIEW_COLUMNS, _row_fingerprint(REVIEW_COLUMNS).alias("fp"))
    repeated = (
        fingerprinted.groupBy("fp")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("fp.*")
    )
    repeated = written(repeated, "repeated-reviews")
    candidates = fingerprinted.select("*", "fp.*").join(repeated, ["h1", "h2"], "left_semi")
    return (
        candidates.groupBy(*REVIEW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
