"""Runs of poor reviews: when a business suddenly disappoints its customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.operators.listings import row_digest
from reviewlens.operators.prepare import reviews_after
from reviewlens.sources.schemas import REVIEW_COLUMNS

#: Ratings up to this are poor. An alert has so many of them in a row, each within this
#: time of the one before.
POOR_RATING, FEWEST_POOR, LONGEST_GAP_MS = 2, 3, 30 * 86_400_000


def alert_reviews(reviews: DataFrame) -> DataFrame:
    """What alerts need of each review: gmap_id, time, rating and a digest to find repeats by."""
    values = {c: F.col(c) for c in REVIEW_COLUMNS} | {"rating": F.col("rating") + F.lit(0.0)}
    return (
        reviews_after(reviews)
        .where("gmap_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
        .select("gmap_id", "time", "rating", row_digest(values).alias("digest"))
    )


def poor_review_alerts(reviews: DataFrame) -> DataFrame:
    """(gmap_id, start_time, end_time, n_reviews, avg_rating) of all runs of poor reviews.

    ``reviews`` come from ``alert_reviews``; repeats count once.
    """
    in_order = Window.partitionBy("gmap_id").orderBy("time", "rating", "digest")
    poor = F.col("rating") <= POOR_RATING
    goes_on = F.lag(poor).over(in_order) & (F.col("time") - F.lag("time").over(in_order) <= LONGEST_GAP_MS)
    return (
        reviews.dropDuplicates(["gmap_id", "digest"])
        .withColumn("starts", F.when(poor & F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(poor)
        .groupBy("gmap_id", "run")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("n_reviews"),
            F.avg("rating").alias("avg_rating"),
        )
        .where(F.col("n_reviews") >= FEWEST_POOR)
        .drop("run")
    )
