"""How long reviews wait for a reply, with those still waiting taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.functions.time import SECONDS_PER_DAY, epoch_seconds, int_div, utc_year_of_seconds
from reviewlens.operators.prepare import reviews_after


def reply_time_curves(reviews: DataFrame, located_listings: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of the time until a reply, per year and state.

    (year, state, day, n_waiting, n_replied, unanswered_share) for each day of waiting on
    which replies came. ``located_listings`` has distinct (gmap_id, state) rows. A review
    without a reply counts as waiting until the latest review of all, and then leaves the
    count without an answer. Reviews are reduced to counts per business and day before
    they meet the listings.
    """
    studied = reviews_after(reviews).where("gmap_id IS NOT NULL")
    end = studied.agg(F.max("time")).first()[0] or 0
    asked, reply, last = epoch_seconds(F.col("time")), epoch_seconds(F.col("resp.time")), epoch_seconds(F.lit(end))
    answered = F.coalesce(reply <= last, F.lit(False))
    waited = F.greatest(F.when(answered, reply).otherwise(last) - asked, F.lit(0))
    per_business = (
        studied.select(
            "gmap_id",
            utc_year_of_seconds(asked).alias("year"),
            int_div(waited, SECONDS_PER_DAY).cast("int").alias("day"),
            answered.cast("long").alias("replied"),
        )
        .groupBy("gmap_id", "year", "day")
        .agg(F.count("*").alias("n"), F.sum("replied").alias("n_replied"))
    )
    per_state = (
        per_business.join(located_listings, "gmap_id")
        .groupBy("year", "state", "day")
        .agg(F.sum("n").alias("n"), F.sum("n_replied").alias("n_replied"))
    )
    # A year and state has one row per day at most.
    by_day = Window.partitionBy("year", "state").orderBy("day")
    onwards = by_day.rowsBetween(0, Window.unboundedFollowing)
    return (
        per_state.withColumn("n_waiting", F.sum("n").over(onwards))
        .where("n_replied > 0")
        .withColumn("unanswered_share", F.product(1 - F.col("n_replied") / F.col("n_waiting")).over(by_day))
        .select("year", "state", "day", "n_waiting", "n_replied", "unanswered_share")
    )
