"""Streaming jobs over a data folder: each table is streamed as it is stored.

Each job takes an optional ``root`` folder for its checkpoint and tables. Without
one, a new folder is used and the whole table is processed; with the same root
on every run, a run resumes where the previous one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans.inputs import Inputs
from reviewlens.sources.storage import run_folder
from reviewlens.streaming import jobs


def stream_source(data_dir: str, name: str) -> str:
    """Glob matching exactly the stored files of table ``name``.

    A file stream source needs a folder or a pattern; the bracket makes the path
    a pattern that matches only the table itself.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_business_year_reply_metrics_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return jobs.stream_business_year_reply_metrics(
        spark, stream_source(data_dir, "reviews"), root or run_folder(spark, "stream_business_years")
    )


def stream_reply_strategy_ratings_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return jobs.stream_reply_strategy_ratings(
        spark,
        stream_source(data_dir, "reviews"),
        inputs.businesses(),
        inputs.states(),
        root or run_folder(spark, "stream_reply_strategy"),
    )


def stream_category_suggestions_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return jobs.stream_category_suggestions(
        spark,
        stream_source(data_dir, "reviews"),
        inputs.businesses(),
        inputs.states(),
        root or run_folder(spark, "stream_category"),
    )


def stream_prepare_reviews_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return jobs.stream_prepare_reviews(
        spark, stream_source(data_dir, "reviews"), root or run_folder(spark, "stream_prepare")
    )


def stream_review_shard_ingest_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return jobs.stream_review_shard_ingest(
        spark, stream_source(data_dir, "review_lines"), root or run_folder(spark, "stream_shard_ingest")
    )


def stream_poor_review_alerts_job(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    return jobs.stream_poor_review_alerts(
        spark, stream_source(data_dir, "reviews"), root or run_folder(spark, "stream_alerts")
    )


# The alerts that stand after all reviews, as reference SQL over the input tables.
POOR_REVIEW_ALERTS_SQL = """
WITH seen AS (
    SELECT DISTINCT user_id, name, time, rating, text, pics, resp, gmap_id FROM reviews
    WHERE gmap_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND time > 1420070400000
),
steps AS (
    SELECT gmap_id, time, rating, row_number() OVER w AS nth,
           coalesce(rating <= 2 AND lag(rating) OVER w <= 2 AND time - lag(time) OVER w <= 2592000000, false) AS goes_on
    FROM seen WINDOW w AS (PARTITION BY gmap_id ORDER BY time, rating)
),
runs AS (
    SELECT *, sum((NOT goes_on)::INTEGER) OVER (PARTITION BY gmap_id ORDER BY nth) AS run FROM steps
)
SELECT gmap_id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM runs WHERE rating <= 2 GROUP BY gmap_id, run HAVING count(*) >= 3"""
