"""Words that set poor reviews apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewlens.operators.prepare import STUDY_CUTOFF_MS, reviews_after

# A run of letters and combining marks.
WORD_PATTERN = r"[\p{L}\p{M}]+"
POOR_RATING = 2
WORDS_PER_CATEGORY = 20


def complaint_words(
    reviews: DataFrame,
    businesses: DataFrame,
    cutoff_ms: int = STUDY_CUTOFF_MS,
    top: int = WORDS_PER_CATEGORY,
) -> DataFrame:
    """Per business category, the words most over-represented in poor reviews.

    (category, rank, word, n_poor, poor_share, other_share): the shares of poor
    (two stars at most) and of other reviews with the word, ranked by their
    difference. Words are counted per category as soon as they are found: a table of
    the words of every business would be nearly as long as the texts.
    """
    rating = F.col("rating")
    poor = F.when(rating <= POOR_RATING, F.lit(1)).otherwise(F.lit(0))
    studied = (
        reviews_after(reviews, cutoff_ms)
        .where(F.col("gmap_id").isNotNull() & F.col("text").isNotNull())
        .where(rating.isNotNull() & ~F.isnan(rating))
        .select("gmap_id", "text", poor.alias("poor"))
    )
    categories = (
        businesses.select("gmap_id", F.explode("category").alias("category"))
        .where(F.col("gmap_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("gmap_id")
        .agg(F.collect_set("category").alias("categories"))
    )
    found = F.transform(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), F.lower)
    words = (
        studied.join(categories, "gmap_id")
        .select("poor", "categories", F.explode(F.array_distinct(found)).alias("word"))
        .select("poor", "word", F.explode("categories").alias("category"))
        .groupBy("category", "word")
        .agg(F.sum("poor").alias("n_poor"), F.sum(1 - F.col("poor")).alias("n_other"))
    )
    totals = (
        studied.groupBy("gmap_id")
        .agg(F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("other"))
        .join(categories, "gmap_id")
        .select("poor", "other", F.explode("categories").alias("category"))
        .groupBy("category")
        .agg(F.sum("poor").alias("all_poor"), F.sum("other").alias("all_other"))
        .where("all_poor > 0 AND all_other > 0")
    )
    shares = (
        words.join(totals, "category")
        .withColumn("poor_share", F.col("n_poor") / F.col("all_poor"))
        .withColumn("other_share", F.col("n_other") / F.col("all_other"))
        .withColumn("lead", F.round(F.col("poor_share") - F.col("other_share"), 9))
        .where(F.col("lead") > 0)
    )
    by_lead = Window.partitionBy("category").orderBy(F.col("lead").desc(), "word")
    return (
        shares.withColumn("rank", F.row_number().over(by_lead))
        .where(F.col("rank") <= top)
        .select("category", "rank", "word", "n_poor", "poor_share", "other_share")
    )
