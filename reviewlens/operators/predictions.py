"""How reviewers will rate the businesses they review next, learned from earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.time import utc_year
from reviewlens.operators.prepare import reviews_after
from reviewlens.sources.storage import written

#: Ratings at the mean that every business and every reviewer has in advance. Reviewers
#: write few reviews each, so that their own habits show late.
BUSINESS_PRIOR, REVIEWER_PRIOR = 5, 20
#: The prediction where there is nothing to learn from.
MIDDLE = 3.0


def predicted_ratings(reviews: DataFrame) -> DataFrame:
    """(user_id, gmap_id, time, rating, predicted_rating) for the latest year's reviews.

    A prediction is the mean of the earlier years, plus how far the business lies from it,
    plus how far the reviewer's other ratings lie from what their businesses would
    explain. Unknown businesses and reviewers add nothing.
    """
    rated = reviews_after(reviews).where("gmap_id IS NOT NULL AND rating BETWEEN 1 AND 5").select(
        "user_id", "gmap_id", "time", "rating", utc_year(F.col("time")).alias("year")
    )
    last = rated.agg(F.max("year")).first()[0]
    sums = written(
        rated.where(F.col("year") < F.lit(last)).groupBy("gmap_id", "user_id").agg(
            F.sum("rating").alias("stars"), F.count("*").alias("n")
        ),
        "earlier-ratings",
    )
    mean = F.lit(sums.agg(F.sum("stars") / F.sum("n")).first()[0] or MIDDLE)

    def offset(excess: Column, prior: int) -> Column:
        return F.sum(excess) / (F.sum("n") + prior)

    businesses = sums.groupBy("gmap_id").agg(
        offset(F.col("stars") - F.col("n") * mean, BUSINESS_PRIOR).alias("business")
    )
    reviewers = (
        sums.where("user_id IS NOT NULL")
        .join(businesses, "gmap_id")
        .groupBy("user_id")
        .agg(offset(F.col("stars") - F.col("n") * (mean + F.col("business")), REVIEWER_PRIOR).alias("reviewer"))
    )
    predicted = mean + F.coalesce("business", F.lit(0.0)) + F.coalesce("reviewer", F.lit(0.0))
    return (
        rated.where(F.col("year") == F.lit(last))
        .join(businesses, "gmap_id", "left")
        .join(reviewers, "user_id", "left")
        .select(
            "user_id", "gmap_id", "time", "rating",
            F.least(F.greatest(predicted, F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"),
        )
    )
