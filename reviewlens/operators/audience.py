"""Businesses that largely the same people review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.prepare import reviews_after
from reviewlens.sources.storage import written

#: Reviewers that two businesses share at least, and the share that they are of both's.
FEWEST_SHARED, PERCENT_SHARED = 2, 10


def shared_reviewer_businesses(reviews: DataFrame) -> DataFrame:
    """(gmap_id_a, gmap_id_b, n_shared, similarity) of all pairs with a common audience.

    An exact set-similarity join. Each business's reviewers are ordered from the least to
    the most active. The first reviewers that two businesses share must leave enough others
    behind in both orders, so only such reviewers bring pairs together. Very active
    reviewers, who would pair most businesses with each other, are nearly always among
    the last few. Pairs are then counted by comparing the two audiences.

    Businesses and reviewers are numbered, as most of the work is moving their ids.
    """
    businesses = written(
        reviews_after(reviews)
        .where("gmap_id IS NOT NULL AND user_id IS NOT NULL")
        .select("gmap_id", "user_id")
        .repartition("gmap_id")
        .groupBy("gmap_id")
        .agg(F.collect_set("user_id").alias("users"))
        .where(F.size("users") >= FEWEST_SHARED)
        .withColumn("business", F.monotonically_increasing_id()),
        "reviewed-businesses",
    )
    audiences = written(_audiences(businesses), "audiences")
    pairs = _candidates(audiences)
    lesser, greater = (
        audiences.select(F.col("business").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("size", "shared")))
        for name in ("lesser", "greater")
    )
    n_shared = F.size(F.array_intersect("lesser_shared", "greater_shared")).cast("long")
    together = F.col("lesser_size") + F.col("greater_size") - F.col("n_shared")
    found = (
        pairs.join(lesser, "lesser")
        .join(greater, "greater")
        .select("lesser", "greater", "lesser_size", "greater_size", n_shared.alias("n_shared"))
        .where((F.col("n_shared") >= FEWEST_SHARED) & (F.col("n_shared") * 100 >= together * PERCENT_SHARED))
        .select("lesser", "greater", "n_shared", (F.col("n_shared") / together).alias("similarity"))
    )
    one, other = (
        businesses.select(F.col("business").alias(name), F.col("gmap_id").alias(f"{name}_id"))
        for name in ("lesser", "greater")
    )
    return found.join(one, "lesser").join(other, "greater").select(
        F.least("lesser_id", "greater_id").alias("gmap_id_a"),
        F.greatest("lesser_id", "greater_id").alias("gmap_id_b"),
        "n_shared",
        "similarity",
    )


def _audiences(businesses: DataFrame) -> DataFrame:
    """(business, size, shared): ``shared`` has its reviewers with other businesses.

    They are numbers, from the least to the most active reviewer.
    """
    reviewers = (
        businesses.select("business", F.size("users").alias("size"), F.explode("users").alias("user_id"))
        .repartition("user_id")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("business", "size")).alias("seen"))
        .where(F.size("seen") > 1)
        .select(F.monotonically_increasing_id().alias("reviewer"), F.size("seen").alias("activity"), "seen")
    )
    return (
        reviewers.select("reviewer", "activity", F.inline("seen"))
        .repartition("business")
        .groupBy("business", "size")
        .agg(F.sort_array(F.collect_list(F.struct("activity", "reviewer"))).alias("ordered"))
        .select("business", "size", F.col("ordered.reviewer").alias("shared"))
    )


def _candidates(audiences: DataFrame) -> DataFrame:
    """Pairs of businesses, ``lesser`` and ``greater``, that may share enough reviewers.

    A shared reviewer counts if both businesses have at least ``behind`` reviewers from
    this one on. So fewer than ``behind`` of those shared go uncounted, and the counted
    ones must make up the rest. Mostly these are two, so businesses that share a single
    reviewer by chance, as most pairs do, are out before their audiences are moved.
    """
    # How many reviewers a business has from this one on.
    left = F.size("shared") - F.col("nth")
    leading = (
        audiences.select("business", "size", "shared", F.posexplode("shared").alias("nth", "reviewer"))
        .withColumn("left", left)
        .where(F.col("left") >= _behind(F.ceil(F.col("size") * PERCENT_SHARED / 100)))
        .select("reviewer", "business", "size", "left")
    )
    a, b = (leading.select("reviewer", *(F.col(c).alias(f"{c}_{s}") for c in ("business", "size", "left"))) for s in "ab")
    in_order = F.struct("size_a", "business_a") < F.struct("size_b", "business_b")
    of_both = F.ceil((F.col("size_a") + F.col("size_b")) * PERCENT_SHARED / (100 + PERCENT_SHARED))
    fewest = F.greatest(F.lit(FEWEST_SHARED), of_both)
    return (
        a.join(b, "reviewer")
        .where(in_order & (F.least("left_a", "left_b") >= _behind(fewest)))
        .select(
            F.col("business_a").alias("lesser"),
            F.col("business_b").alias("greater"),
            (fewest - _behind(fewest) + 1).alias("needed"),
        )
        # Few pairs repeat within a task, so counting them there first would only take memory.
        .repartition("lesser", "greater")
        .groupBy("lesser", "greater", "needed")
        .agg(F.count("*").alias("n_counted"))
        .where("n_counted >= needed")
        .select("lesser", "greater")
    )


def _behind(fewest: Column) -> Column:
    return F.greatest(F.lit(FEWEST_SHARED), fewest - 1)
