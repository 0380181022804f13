"""Business ratings freed from the habits of their reviewers.

Every business and every reviewer gets an offset from the overall mean, and both
are estimated together by regularised least squares. Once the reviewers' offsets
are expressed through the businesses', one linear equation per business is left,
which conjugate gradients solve in a few passes over the (business, reviewer) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.prepare import STUDY_CUTOFF_MS, reviews_after
from reviewlens.sources.storage import written

# Largest error left in any adjusted rating, in stars.
ADJUSTED_RATING_TOLERANCE = 1e-4


def reviewer_adjusted_ratings(
    reviews: DataFrame,
    cutoff_ms: int = STUDY_CUTOFF_MS,
    tolerance: float = ADJUSTED_RATING_TOLERANCE,
) -> DataFrame:
    """(gmap_id, n_reviews, avg_rating, adjusted_rating) over rated studied reviews.

    The offsets minimise the squared error of (mean + business + reviewer) over all
    reviews plus the squares of all offsets. A review without a reviewer id has no
    reviewer offset.
    """
    rating = F.col("rating")
    rated = reviews_after(reviews, cutoff_ms).where(
        F.col("gmap_id").isNotNull() & rating.isNotNull() & ~F.isnan(rating)
    )
    businesses = written(
        rated.select("gmap_id", "user_id", "rating")
        .repartition("gmap_id")
        .groupBy("gmap_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("stars"))
        .groupBy("gmap_id")
        .agg(
            F.sum("n").alias("n_reviews"),
            F.sum("stars").alias("all_stars"),
            F.collect_list(F.struct("user_id", "n", "stars")).alias("reviewers"),
        )
        .withColumn("business", F.monotonically_increasing_id()),
        "rated-businesses",
    )
    mean = businesses.agg(F.sum("all_stars") / F.sum("n_reviews")).first()[0]
    linked = _with_reviewer_totals(businesses, mean)
    # A reviewer of one business links it to no other; only the rest need passes.
    links = linked.where(F.col("n_businesses") > 1).select("business", "reviewer", "n", "weight")
    offsets = _solve(_equations(businesses, linked, mean), links, tolerance)
    return businesses.join(offsets.select("business", "offset"), "business").select(
        "gmap_id",
        "n_reviews",
        (F.col("all_stars") / F.col("n_reviews")).alias("avg_rating"),
        (F.lit(mean).cast("double") + F.col("offset")).alias("adjusted_rating"),
    )


def _with_reviewer_totals(businesses: DataFrame, mean: float | None) -> DataFrame:
    """Pairs of a business and a known reviewer, with the reviewer's totals.

    Both are numbers, as every pass moves them. ``reviewer_excess`` is the sum of the
    reviewer's stars above the mean.
    """
    excess = F.col("stars") - F.col("n") * F.lit(mean).cast("double")
    return written(
        businesses.select("business", F.inline("reviewers"))
        .where(F.col("user_id").isNotNull())
        .select("user_id", "business", "n", excess.alias("excess"))
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            (F.sum("n") + 1).alias("weight"),
            F.sum("excess").alias("reviewer_excess"),
            F.count(F.lit(1)).alias("n_businesses"),
            F.collect_list(F.struct("business", "n")).alias("rated"),
        )
        .withColumn("reviewer", F.monotonically_increasing_id())
        .select("reviewer", "weight", "reviewer_excess", "n_businesses", F.inline("rated")),
        "linked-pairs",
    )


def _equations(businesses: DataFrame, linked: DataFrame, mean: float | None) -> DataFrame:
    """One equation per business, with the starting state of the solver.

    ``own`` is the factor of the business's own offset. ``margin`` is how far that
    factor exceeds the sum of all others in the equation, which bounds the error of
    a solution by its residual.
    """
    n, weight = F.col("n"), F.col("weight")
    by_reviewers = linked.groupBy("business").agg(
        F.sum(F.when(F.col("n_businesses") == 1, n * n / weight).otherwise(F.lit(0.0))).alias("alone"),
        F.sum(n - n / weight).alias("explained"),
        F.sum(n * F.col("reviewer_excess") / weight).alias("expected"),
    )
    excess = F.col("all_stars") - F.col("n_reviews") * F.lit(mean).cast("double")
    return (
        businesses.select("business", "n_reviews", "all_stars")
        .join(by_reviewers, "business", "left")
        .na.fill(0.0, ["alone", "explained", "expected"])
        .select(
            "business",
            (F.col("n_reviews") + 1 - F.col("alone")).alias("own"),
            (F.col("n_reviews") + 1 - F.col("explained")).alias("margin"),
            (excess - F.col("expected")).alias("residual"),
            F.lit(0.0).alias("offset"),
        )
        .withColumn("direction", F.col("residual") / F.col("own"))
    )


def _solve(equations: DataFrame, links: DataFrame, tolerance: float) -> DataFrame:
    """Conjugate gradients until no offset is off by more than ``tolerance``.

    Each pass sends the search direction from businesses to reviewers and back.
    Only sums over all businesses reach the driver.
    """
    energy_of = F.sum(F.col("residual") * F.col("residual") / F.col("own"))
    error_of = F.max(F.abs("residual") / F.col("margin"))
    state = written(equations, "rating-offsets")
    energy, error = state.agg(energy_of, error_of).first()
    while error is not None and error > tolerance:
        through_reviewers = (
            links.join(state.select("business", "direction"), "business")
            .groupBy("reviewer")
            .agg(F.sum(F.col("n") * F.col("direction") / F.col("weight")).alias("passed"))
        )
        shared = (
            links.join(through_reviewers, "reviewer")
            .groupBy("business")
            .agg(F.sum(F.col("n") * F.col("passed")).alias("shared"))
        )
        image = F.col("own") * F.col("direction") - F.coalesce("shared", F.lit(0.0))
        step = written(
            state.join(shared, "business", "left").withColumn("image", image).drop("shared"),
            "rating-offsets",
        )
        length = energy / step.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = step.withColumns(
            {
                "offset": F.col("offset") + F.lit(length) * F.col("direction"),
                "residual": F.col("residual") - F.lit(length) * F.col("image"),
            }
        ).drop("image")
        left, error = moved.agg(energy_of, error_of).first()
        state = moved.withColumn(
            "direction",
            F.col("residual") / F.col("own") + F.lit(left / energy) * F.col("direction"),
        )
        energy = left
    return state
