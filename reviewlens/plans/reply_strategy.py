"""The reply-strategy job: how owners' replies relate to ratings, year by year.

Plan: rated studied reviews -> per business-year sums (one shuffle of partial
aggregates) -> metrics and strategy -> inner join with each listing's resolved
state -> mean of business-year means per (year, state, strategy) -> one CSV file.

``dedupe_businesses`` selects the join-first behaviour, where a listing repeated
with the same state counts once; the default counts every listing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.enrich import listing_states, located_business_years
from reviewlens.operators.metrics import (
    business_year_reply_metrics,
    reply_rate_by_rating,
    strategy_summary,
)
from reviewlens.operators.prepare import reviews_after, sample_reviews, studied_rated_reviews
from reviewlens.operators.reports import strategy_trend
from reviewlens.plans import reference_sql
from reviewlens.plans.inputs import Inputs
from reviewlens.sources.results import read_strategy_results
from reviewlens.sources.schemas import STRATEGY_COUNT_RESULT_SCHEMA, STRATEGY_RESULT_SCHEMA
from reviewlens.sources.sinks import read_written_csv, write_single_csv
from reviewlens.sources.storage import run_folder

States = list[tuple[str, str]]
RESULT_ORDER = ("year", "state", "response_strategy")


def reply_strategy_ratings(
    reviews: DataFrame,
    businesses: DataFrame,
    states: States,
    dedupe_businesses: bool = False,
    with_count: bool = False,
) -> DataFrame:
    """(year, state, response_strategy, avg_rating[, n_businesses])."""
    metrics = business_year_reply_metrics(reviews)
    located = located_business_years(metrics, businesses, states, dedupe_businesses)
    return strategy_summary(located, with_count)


def write_strategy_table(result: DataFrame, path: str) -> DataFrame:
    """Write the table as one headed CSV file and return it read back with types."""
    write_single_csv(result, path, RESULT_ORDER)
    schema = STRATEGY_COUNT_RESULT_SCHEMA if "n_businesses" in result.columns else STRATEGY_RESULT_SCHEMA
    return read_written_csv(result, path, schema)


def _run(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    result = reply_strategy_ratings(inputs.reviews(), inputs.businesses(), inputs.states(), **options)
    return write_strategy_table(result, run_folder(spark, name))


def reply_strategy_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row counts; written as one CSV table."""
    return _run(spark, data_dir, "reply_strategy_ratings")


def reply_strategy_business_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As above, with the number of business-years behind each mean."""
    return _run(spark, data_dir, "reply_strategy_business_counts", with_count=True)


def reply_strategy_ratings_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (gmap_id, state) listings count once."""
    return _run(
        spark, data_dir, "reply_strategy_ratings_dedup", dedupe_businesses=True, with_count=True
    )


def business_year_reply_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return business_year_reply_metrics(Inputs(spark, data_dir).reviews())


def located_business_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return located_business_years(
        business_year_reply_metrics(inputs.reviews()), inputs.businesses(), inputs.states()
    )


def reply_rate_by_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rated studied reviews answered, per year, state and star rating."""
    inputs = Inputs(spark, data_dir)
    return reply_rate_by_rating(
        studied_rated_reviews(inputs.reviews()), listing_states(inputs.businesses(), inputs.states())
    )


def strategy_results_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table as CSV, then load it back leniently as a report would."""
    inputs = Inputs(spark, data_dir)
    result = reply_strategy_ratings(inputs.reviews(), inputs.businesses(), inputs.states())
    path = run_folder(spark, "strategy_results")
    write_single_csv(result, path, RESULT_ORDER)
    return read_strategy_results(spark, path)


def strategy_trend_job(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Chart table of one state, by default of every state at once."""
    inputs = Inputs(spark, data_dir)
    return strategy_trend(
        reply_strategy_ratings(inputs.reviews(), inputs.businesses(), inputs.states()), state
    )


def sampled_reply_strategy_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with counts on the reproducible 5% sample of studied reviews."""
    inputs = Inputs(spark, data_dir)
    sample = sample_reviews(reviews_after(inputs.reviews()))
    return reply_strategy_ratings(sample, inputs.businesses(), inputs.states(), with_count=True)


# What the jobs return, as reference SQL over the input tables (see reference_sql).
REPLY_STRATEGY_RATINGS_SQL = reference_sql.strategy_table()
REPLY_STRATEGY_BUSINESS_COUNTS_SQL = reference_sql.strategy_table(with_count=True)
REPLY_STRATEGY_RATINGS_DEDUP_SQL = reference_sql.strategy_table(dedupe=True, with_count=True)

BUSINESS_YEAR_REPLY_METRICS_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
{reference_sql.REPLY_METRICS}
SELECT gmap_id, year, avg_rating, response_rate, avg_response_hours, response_strategy
FROM labelled"""

LOCATED_BUSINESS_YEARS_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
{reference_sql.REPLY_METRICS}
SELECT l.gmap_id, l.year, {reference_sql.STATE} AS state, l.avg_rating, l.response_rate,
       l.avg_response_hours, l.response_strategy
FROM labelled l JOIN businesses b USING (gmap_id)"""

STRATEGY_TREND_SQL = f"""
SELECT state, year, response_strategy, avg(avg_rating) AS avg_rating
FROM ({REPLY_STRATEGY_RATINGS_SQL})
GROUP BY state, year, response_strategy
ORDER BY state, year, response_strategy"""

SAMPLED_REPLY_STRATEGY_RATINGS_SQL = reference_sql.strategy_table(
    reviews_view=reference_sql.SAMPLED_REVIEWS, with_count=True
)

REPLY_RATE_BY_RATING_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
per_business AS (
    SELECT gmap_id, year, rating, count(*) AS n_reviews, count(reply_s) AS n_replies
    FROM rated GROUP BY gmap_id, year, rating
),
listing AS (SELECT gmap_id, {reference_sql.STATE} AS state FROM businesses)
SELECT p.year, l.state, p.rating, CAST(sum(p.n_reviews) AS BIGINT) AS n_reviews,
       CAST(sum(p.n_replies) AS BIGINT) AS n_replies,
       sum(p.n_replies) / sum(p.n_reviews) AS response_rate
FROM per_business p JOIN listing l USING (gmap_id)
GROUP BY p.year, l.state, p.rating"""
