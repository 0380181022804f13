"""The category job: mean rating and a recommendation per category, state,
price band and year.

Plan: rated studied reviews -> per business-year mean (one shuffle of partial
aggregates) -> inner join with the exploded categories of priced listings, whose
state and band are computed once per listing row -> mean of business-year means
per (category, state, price, year) -> label -> one CSV file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.formatting import two_decimals
from reviewlens.operators import reports
from reviewlens.operators.enrich import category_business_years
from reviewlens.operators.metrics import business_year_ratings, category_summary
from reviewlens.operators.prepare import reviews_after, sample_reviews
from reviewlens.plans import reference_sql
from reviewlens.plans.inputs import Inputs
from reviewlens.sources.results import read_category_results
from reviewlens.sources.schemas import CATEGORY_FORMATTED_RESULT_SCHEMA, CATEGORY_RESULT_SCHEMA
from reviewlens.sources.sinks import read_written_csv, write_single_csv
from reviewlens.sources.storage import run_folder

States = list[tuple[str, str]]
RESULT_COLUMNS = ("category", "state", "price", "year", "avg_rating", "business_suggestion")
RESULT_ORDER = ("category", "state", "price", "year")


def category_suggestions(
    reviews: DataFrame,
    businesses: DataFrame,
    states: States,
    dedupe_businesses: bool = False,
    formatted: bool = False,
) -> DataFrame:
    """(category, state, price, year, avg_rating, business_suggestion).

    With ``formatted`` the mean is a two-decimal string; the label always comes
    from the full-precision mean.
    """
    yearly = business_year_ratings(reviews)
    pairs = category_business_years(yearly, businesses, states, dedupe_businesses)
    result = category_summary(pairs)
    if formatted:
        result = result.withColumn("avg_rating", two_decimals(F.col("avg_rating")))
    return result.select(*RESULT_COLUMNS)


def write_category_table(result: DataFrame, path: str) -> DataFrame:
    """Write the table as one headed CSV file and return it read back with types."""
    write_single_csv(result, path, RESULT_ORDER)
    formatted = dict(result.dtypes)["avg_rating"] == "string"
    schema = CATEGORY_FORMATTED_RESULT_SCHEMA if formatted else CATEGORY_RESULT_SCHEMA
    if "business suggestion" in result.columns:
        schema = _renamed(schema, "business_suggestion", "business suggestion")
    return read_written_csv(result, path, schema)


def _renamed(schema: T.StructType, old: str, new: str) -> T.StructType:
    return T.StructType(
        [T.StructField(new, f.dataType) if f.name == old else f for f in schema.fields]
    )


def _run(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    result = category_suggestions(inputs.reviews(), inputs.businesses(), inputs.states(), **options)
    return write_category_table(result, run_folder(spark, name))


def category_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "category_suggestions")


def category_suggestions_formatted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "category_suggestions_formatted", formatted=True)


def category_suggestions_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, "category_suggestions_dedup", dedupe_businesses=True)


def business_year_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_year_ratings(Inputs(spark, data_dir).reviews())


def category_business_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return category_business_years(
        business_year_ratings(inputs.reviews()), inputs.businesses(), inputs.states()
    )


def category_results_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as CSV, then load it back strictly as a report would."""
    inputs = Inputs(spark, data_dir)
    result = category_suggestions(inputs.reviews(), inputs.businesses(), inputs.states())
    path = run_folder(spark, "category_results")
    write_single_csv(result, path, RESULT_ORDER)
    return read_category_results(spark, path)


def sampled_category_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    sample = sample_reviews(reviews_after(inputs.reviews()))
    return category_suggestions(sample, inputs.businesses(), inputs.states())


def _full_results(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return category_suggestions(inputs.reviews(), inputs.businesses(), inputs.states())


def category_tier_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_price_tier(_full_results(spark, data_dir))


def category_trend_job(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None
) -> DataFrame:
    return reports.category_trend(_full_results(spark, data_dir), categories)


def category_trend_interval_job(
    spark: SparkSession, data_dir: str, categories: Sequence[str] | None = None
) -> DataFrame:
    return reports.category_trend_interval(_full_results(spark, data_dir), categories)


def state_price_matrix_job(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    return reports.state_price_matrix(_full_results(spark, data_dir), category)


def state_ratings_job(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    return reports.state_ratings(_full_results(spark, data_dir), category)


def list_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.list_categories(_full_results(spark, data_dir))


# What the jobs return, as reference SQL over the input tables (see reference_sql).
CATEGORY_SUGGESTIONS_SQL = reference_sql.category_table()
CATEGORY_SUGGESTIONS_DEDUP_SQL = reference_sql.category_table(dedupe=True)

# The mean (settled to 9 decimals) as text with two decimals, half up on its
# shortest decimal form: the double's shortest text, read as a decimal, rounded.
CATEGORY_SUGGESTIONS_FORMATTED_SQL = f"""
SELECT category, state, price, year,
       CAST(CAST(CAST(CAST(round(avg_rating, 9) AS VARCHAR) AS DECIMAL(38, 20)) AS DECIMAL(38, 2))
            AS VARCHAR) AS avg_rating,
       business_suggestion
FROM ({CATEGORY_SUGGESTIONS_SQL})"""

BUSINESS_YEAR_RATINGS_SQL = f"""
WITH {reference_sql.RATED_STUDIED}
SELECT gmap_id, year, avg(rating) AS avg_rating FROM rated GROUP BY gmap_id, year"""

CATEGORY_BUSINESS_YEARS_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
yearly AS (SELECT gmap_id, year, avg(rating) AS avg_rating FROM rated GROUP BY gmap_id, year),
cats AS (
    SELECT gmap_id, unnest(category) AS category, {reference_sql.STATE} AS state,
           repeat('*', length(price)) AS price
    FROM businesses WHERE price IS NOT NULL
)
SELECT c.gmap_id, c.category, c.state, c.price, y.year, y.avg_rating
FROM cats c JOIN yearly y USING (gmap_id)"""

STATE_PRICE_MATRIX_SQL = f"""
SELECT category, state,
       avg(CASE WHEN price = '*' THEN avg_rating END) AS p1,
       avg(CASE WHEN price = '**' THEN avg_rating END) AS p2,
       avg(CASE WHEN price = '***' THEN avg_rating END) AS p3,
       avg(CASE WHEN price = '****' THEN avg_rating END) AS p4
FROM ({CATEGORY_SUGGESTIONS_SQL})
GROUP BY category, state ORDER BY category, state"""

CATEGORY_TREND_SQL = f"""
SELECT category, year, avg(avg_rating) AS avg_rating
FROM ({CATEGORY_SUGGESTIONS_SQL})
GROUP BY category, year ORDER BY category, year"""

STATE_RATINGS_SQL = f"""
SELECT category, state, avg(avg_rating) AS avg_rating
FROM ({CATEGORY_SUGGESTIONS_SQL})
GROUP BY category, state ORDER BY category, state"""

LIST_CATEGORIES_SQL = f"""
SELECT DISTINCT category FROM ({CATEGORY_SUGGESTIONS_SQL}) ORDER BY category"""

CATEGORY_TIER_SUGGESTIONS_SQL = f"""
SELECT category, state,
       CASE price WHEN '*' THEN 'Low' WHEN '**' THEN 'Medium' WHEN '***' THEN 'High'
                  WHEN '****' THEN 'Premium' ELSE price END AS price,
       year, avg_rating, business_suggestion
FROM ({CATEGORY_SUGGESTIONS_SQL})"""

SAMPLED_CATEGORY_SUGGESTIONS_SQL = reference_sql.category_table(
    reviews_view=reference_sql.SAMPLED_REVIEWS
)
