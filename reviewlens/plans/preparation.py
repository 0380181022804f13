"""Building the studied review data set and its reproducible sample.

The merged review files are cut to reviews strictly after 2015-01-01 UTC and
saved as NDJSON in the raw layout, so the jobs can read them back with the raw
schema. The output always goes to a new folder, never over an input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.prepare import (
    STUDY_CUTOFF_MS,
    merge_shards,
    normalize_businesses,
    normalize_reviews,
    priced_businesses,
    rated_reviews,
    raw_review_columns,
    reviews_after,
    sample_reviews,
)
from reviewlens.plans import reference_sql
from reviewlens.plans.inputs import Inputs
from reviewlens.sources.ndjson import read_reviews_json
from reviewlens.sources.sinks import write_ndjson
from reviewlens.sources.storage import ensure_distinct, run_folder


def prepare_reviews(
    shards: Sequence[DataFrame],
    cutoff_ms: int = STUDY_CUTOFF_MS,
    fraction: float | None = None,
) -> DataFrame:
    """Merge review shards, cut off old reviews and optionally sample them."""
    prepared = raw_review_columns(reviews_after(merge_shards(*shards), cutoff_ms))
    return prepared if fraction is None else sample_reviews(prepared, fraction)


def save_reviews(df: DataFrame, path: str, inputs: Sequence[str] = ()) -> DataFrame:
    """Write raw-layout reviews as NDJSON and return them read back."""
    ensure_distinct(path, *inputs)
    write_ndjson(raw_review_columns(df), path)
    return read_reviews_json(df.sparkSession, path)


def prepare_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    prepared = prepare_reviews([inputs.reviews()])
    return save_reviews(prepared, run_folder(spark, "prepared_reviews"), [inputs.path("reviews")])


def sample_prepared_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    sample = prepare_reviews([inputs.reviews()], fraction=0.05)
    return save_reviews(sample, run_folder(spark, "sampled_reviews"), [inputs.path("reviews")])


def normalize_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_reviews(Inputs(spark, data_dir).reviews())


def normalize_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_businesses(Inputs(spark, data_dir).businesses())


def rated_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_reviews(Inputs(spark, data_dir).reviews())


def priced_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_businesses(Inputs(spark, data_dir).businesses())


# Studied reviews: strictly after the cutoff, raw columns unchanged.
PREPARE_REVIEWS_SQL = """
SELECT user_id, name, time, rating, text, pics, resp, gmap_id
FROM reviews WHERE time > 1420070400000"""

# The 5% sample keyed by md5 of '42|gmap_id|user_id|time' (null parts left out).
SAMPLE_PREPARED_REVIEWS_SQL = """
SELECT user_id, name, time, rating, text, pics, resp, gmap_id
FROM reviews
WHERE time > 1420070400000
  AND CAST(('0x' || substr(md5(concat_ws('|', '42', gmap_id, user_id, CAST(time AS VARCHAR))), 1, 8)) AS UBIGINT)
      < 0.05 * 4294967296"""

PRICED_BUSINESSES_SQL = """
SELECT gmap_id, name, address, category, price FROM businesses WHERE price IS NOT NULL"""

# Rated studied reviews with whole-second UTC timestamps.
RATED_REVIEWS_SQL = f"""
WITH {reference_sql.RATED_STUDIED}
SELECT gmap_id, make_timestamp(time_s * 1000000) AS time, year, rating,
       make_timestamp(reply_s * 1000000) AS reply_time
FROM rated"""
