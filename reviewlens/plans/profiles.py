"""Profiling, data-quality and listing-attribute jobs over a data folder.

Quality jobs write the rows they flag to a quarantine folder (Parquet) and
return them read back, so the flagged set is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import approx, enrich, profiling, quality
from reviewlens.operators.prepare import STUDY_CUTOFF_MS, reviews_after
from reviewlens.plans import reference_sql
from reviewlens.plans.inputs import Inputs
from reviewlens.sources.sinks import write_parquet
from reviewlens.sources.storage import run_folder


def quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write flagged rows to ``path`` and return them read back."""
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(df: DataFrame, column: str) -> str | None:
    """The most frequent non-null value of ``column`` (ties: the smallest)."""
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column))
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None


# Listing attributes -------------------------------------------------------


def business_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return enrich.business_states(inputs.businesses(), inputs.states())


def zip_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.zip_states(Inputs(spark, data_dir).businesses())


def business_price_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.business_price_bands(Inputs(spark, data_dir).businesses())


def business_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.business_categories(Inputs(spark, data_dir).businesses())


def enrich_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return enrich.enrich_reviews(inputs.reviews(), inputs.businesses(), inputs.states())


def reply_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.reply_delays(Inputs(spark, data_dir).reviews())


# Quality ------------------------------------------------------------------


def review_required_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = quality.review_required_violations(Inputs(spark, data_dir).reviews())
    return quarantine(flagged, run_folder(spark, "review_quarantine"))


def business_required_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = quality.business_required_violations(Inputs(spark, data_dir).businesses())
    return quarantine(flagged, run_folder(spark, "business_quarantine"))


def duplicate_business_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_business_ids(Inputs(spark, data_dir).businesses())


def duplicate_review_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_review_rows(Inputs(spark, data_dir).reviews())


# Profiles -----------------------------------------------------------------


def missing_value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return profiling.missing_value_counts(inputs.reviews(), inputs.businesses())


def distinct_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_businesses(Inputs(spark, data_dir).businesses())


def reviews_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.reviews_per_user(Inputs(spark, data_dir).reviews())


def reviews_per_business_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.reviews_per_business(Inputs(spark, data_dir).reviews())


def overall_response_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.overall_response_rate(Inputs(spark, data_dir).reviews())


def businesses_per_zip_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.businesses_per_zip_state(Inputs(spark, data_dir).businesses())


def state_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return profiling.state_coverage(inputs.businesses(), inputs.states())


def state_resolution_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return profiling.state_resolution_rules(inputs.businesses(), inputs.states())


def unresolved_addresses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return profiling.unresolved_addresses(inputs.businesses(), inputs.states())


def reviews_by_name_job(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Reviews under ``name``; by default the most frequent author name."""
    reviews = Inputs(spark, data_dir).reviews()
    if name is None:
        name = most_frequent(reviews_after(reviews, STUDY_CUTOFF_MS), "name") or ""
    return profiling.reviews_by_name(reviews, name)


def business_by_id_job(spark: SparkSession, data_dir: str, gmap_id: str | None = None) -> DataFrame:
    """Listing rows of ``gmap_id``; by default the most often listed id."""
    businesses = Inputs(spark, data_dir).businesses()
    if gmap_id is None:
        gmap_id = most_frequent(businesses, "gmap_id") or ""
    return profiling.business_by_id(businesses, gmap_id)


# Estimates ----------------------------------------------------------------


def yearly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.yearly_activity(Inputs(spark, data_dir).reviews())


def approx_distinct_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_businesses(Inputs(spark, data_dir).businesses())


def approx_reviews_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_reviews_per_user(Inputs(spark, data_dir).reviews())


def approx_yearly_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_yearly_activity(Inputs(spark, data_dir).reviews())


# What the jobs return, as reference SQL over the input tables (see reference_sql).
_RATED = reference_sql.RATED_STUDIED
_METRICS = reference_sql.REPLY_METRICS
_STATE = reference_sql.STATE
_ZIP = reference_sql.ZIP_STATE

BUSINESS_STATES_SQL = f"SELECT gmap_id, address, {_STATE} AS state FROM businesses"

ZIP_STATES_SQL = f"SELECT gmap_id, address, {_ZIP} AS zip_state FROM businesses"

BUSINESS_PRICE_BANDS_SQL = """
SELECT gmap_id, price, repeat('*', length(price)) AS price_band FROM businesses"""

BUSINESS_CATEGORIES_SQL = """
SELECT gmap_id, CAST(generate_subscripts(category, 1) - 1 AS INTEGER) AS pos,
       unnest(category) AS category
FROM businesses"""

ENRICH_REVIEWS_SQL = f"""
WITH {_RATED}
SELECT r.gmap_id, r.user_id, make_timestamp(r.time_s * 1000000) AS time, r.year, r.rating,
       {_STATE} AS state, coalesce(b.category, []::VARCHAR[]) AS category,
       repeat('*', length(b.price)) AS price
FROM rated r JOIN businesses b USING (gmap_id)"""

REPLY_DELAYS_SQL = """
SELECT gmap_id, user_id, make_timestamp((time // 1000) * 1000000) AS time,
       (resp.time // 1000 - time // 1000) * 1000 AS delay_ms
FROM reviews WHERE time > 1420070400000 AND gmap_id IS NOT NULL"""

BUSINESS_REQUIRED_VIOLATIONS_SQL = """
SELECT gmap_id, name, address,
       list_filter([
           CASE WHEN gmap_id IS NULL THEN 'gmap_id' END,
           CASE WHEN latitude IS NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL THEN 'longitude' END,
           CASE WHEN avg_rating IS NULL THEN 'avg_rating' END,
           CASE WHEN num_of_reviews IS NULL THEN 'num_of_reviews' END,
           CASE WHEN url IS NULL THEN 'url' END], lambda x: x IS NOT NULL) AS violations
FROM businesses
WHERE gmap_id IS NULL OR latitude IS NULL OR longitude IS NULL OR avg_rating IS NULL
   OR num_of_reviews IS NULL OR url IS NULL"""

DUPLICATE_BUSINESS_IDS_SQL = """
WITH versions AS (
    SELECT gmap_id, count(*) AS copies FROM businesses WHERE gmap_id IS NOT NULL
    GROUP BY ALL_COLUMNS
)
SELECT gmap_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM versions GROUP BY gmap_id HAVING sum(copies) > 1""".replace(
    "ALL_COLUMNS",
    "name, address, gmap_id, description, latitude, longitude, category, avg_rating, "
    "num_of_reviews, price, hours, MISC, state, relative_results, url",
)

UNRESOLVED_ADDRESSES_SQL = f"""
SELECT gmap_id, address, state FROM (
    SELECT gmap_id, address, {_STATE} AS state FROM businesses WHERE address IS NOT NULL)
WHERE state = 'Unknown'"""

MISSING_VALUE_COUNTS_SQL = """
SELECT 'rating' AS "column", count_if(rating IS NULL) AS n_null FROM reviews WHERE time > 1420070400000
UNION ALL
SELECT 'user_id', count_if(user_id IS NULL) FROM reviews WHERE time > 1420070400000
UNION ALL
SELECT 'price', count_if(price IS NULL) FROM businesses
UNION ALL
SELECT 'address', count_if(address IS NULL) FROM businesses"""

DISTINCT_BUSINESSES_SQL = """
SELECT CAST(count(DISTINCT gmap_id) + coalesce(max(CASE WHEN gmap_id IS NULL THEN 1 ELSE 0 END), 0)
            AS BIGINT) AS n_businesses
FROM businesses"""

REVIEWS_PER_USER_SQL = """
SELECT count(*) / nullif(count(DISTINCT user_id), 0) AS avg_reviews_per_user
FROM reviews WHERE time > 1420070400000 AND user_id IS NOT NULL"""

REVIEWS_PER_BUSINESS_SQL = """
SELECT count(*) / nullif(count(DISTINCT gmap_id), 0) AS avg_reviews_per_business
FROM reviews WHERE time > 1420070400000 AND gmap_id IS NOT NULL"""

OVERALL_RESPONSE_RATE_SQL = """
SELECT 100.0 * count_if(resp IS NOT NULL) / nullif(count(*), 0) AS response_rate_pct
FROM reviews WHERE time > 1420070400000"""

BUSINESSES_PER_ZIP_STATE_SQL = f"""
SELECT {_ZIP} AS state, count(*) AS n FROM businesses GROUP BY 1"""

STATE_COVERAGE_SQL = f"""
SELECT count_if(address IS NULL) AS n_null_address,
       count_if({_ZIP} NOT IN ('AL', 'MS', 'NH', 'NM', 'WA')) AS n_outside_zip,
       count_if(({_STATE}) = 'Unknown') AS n_unknown
FROM businesses"""

STATE_RESOLUTION_RULES_SQL = f"""
SELECT CASE
           WHEN address IS NULL THEN 'no address'
           WHEN regexp_matches(address, ',\\s*[A-Z]{{2}}\\s+\\d{{5}}') THEN 'zip'
           WHEN regexp_matches(address,
               '(?:^|[^\\p{{L}}\\p{{Nd}}_])(Alabama|Mississippi|New Hampshire|New Mexico|Washington)(?:[^\\p{{L}}\\p{{Nd}}_]|$)')
               THEN 'name'
           WHEN regexp_matches(address, '(?:^|[^\\p{{L}}\\p{{Nd}}_])(AL|MS|NH|NM|WA)(?:[^\\p{{L}}\\p{{Nd}}_]|$)')
               THEN 'code'
           ELSE 'none' END AS rule,
       {_STATE} AS state,
       count(*) AS n
FROM businesses GROUP BY 1, 2"""

YEARLY_ACTIVITY_SQL = """
SELECT CAST(year(epoch_ms((time // 1000) * 1000)) AS INTEGER) AS year, count(*) AS n_reviews,
       count(DISTINCT gmap_id) AS n_businesses, count(DISTINCT user_id) AS n_users
FROM reviews WHERE time > 1420070400000 GROUP BY 1"""
