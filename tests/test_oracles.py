"""Every job that has reference SQL, against that SQL, on two data folders."""

import os

import pytest

from reviewlens.plans import categories, preparation, profiles, reply_strategy, streams
from tests.helpers import assert_matches_sql, data_root, sql_rows, spark_rows, assert_same_rows

CASES = [
    (profiles.business_states_job, profiles.BUSINESS_STATES_SQL),
    (profiles.zip_states_job, profiles.ZIP_STATES_SQL),
    (profiles.business_price_bands_job, profiles.BUSINESS_PRICE_BANDS_SQL),
    (profiles.business_categories_job, profiles.BUSINESS_CATEGORIES_SQL),
    (profiles.enrich_reviews_job, profiles.ENRICH_REVIEWS_SQL),
    (profiles.reply_delays_job, profiles.REPLY_DELAYS_SQL),
    (profiles.business_required_violations_job, profiles.BUSINESS_REQUIRED_VIOLATIONS_SQL),
    (profiles.duplicate_business_ids_job, profiles.DUPLICATE_BUSINESS_IDS_SQL),
    (profiles.unresolved_addresses_job, profiles.UNRESOLVED_ADDRESSES_SQL),
    (profiles.state_resolution_rules_job, profiles.STATE_RESOLUTION_RULES_SQL),
    (profiles.yearly_activity_job, profiles.YEARLY_ACTIVITY_SQL),
    (profiles.missing_value_counts_job, profiles.MISSING_VALUE_COUNTS_SQL),
    (profiles.distinct_businesses_job, profiles.DISTINCT_BUSINESSES_SQL),
    (profiles.reviews_per_user_job, profiles.REVIEWS_PER_USER_SQL),
    (profiles.reviews_per_business_job, profiles.REVIEWS_PER_BUSINESS_SQL),
    (profiles.overall_response_rate_job, profiles.OVERALL_RESPONSE_RATE_SQL),
    (profiles.businesses_per_zip_state_job, profiles.BUSINESSES_PER_ZIP_STATE_SQL),
    (profiles.state_coverage_job, profiles.STATE_COVERAGE_SQL),
    (preparation.priced_businesses_job, preparation.PRICED_BUSINESSES_SQL),
    (preparation.rated_reviews_job, preparation.RATED_REVIEWS_SQL),
    (preparation.prepare_reviews_job, preparation.PREPARE_REVIEWS_SQL),
    (preparation.sample_prepared_reviews_job, preparation.SAMPLE_PREPARED_REVIEWS_SQL),
    (reply_strategy.business_year_reply_metrics_job, reply_strategy.BUSINESS_YEAR_REPLY_METRICS_SQL),
    (reply_strategy.located_business_years_job, reply_strategy.LOCATED_BUSINESS_YEARS_SQL),
    (reply_strategy.strategy_results_roundtrip_job, reply_strategy.REPLY_STRATEGY_RATINGS_SQL),
    (reply_strategy.strategy_trend_job, reply_strategy.STRATEGY_TREND_SQL),
    (reply_strategy.reply_rate_by_rating_job, reply_strategy.REPLY_RATE_BY_RATING_SQL),
    (reply_strategy.sampled_reply_strategy_ratings_job, reply_strategy.SAMPLED_REPLY_STRATEGY_RATINGS_SQL),
    (categories.business_year_ratings_job, categories.BUSINESS_YEAR_RATINGS_SQL),
    (categories.category_business_years_job, categories.CATEGORY_BUSINESS_YEARS_SQL),
    (categories.category_results_roundtrip_job, categories.CATEGORY_SUGGESTIONS_SQL),
    (categories.state_price_matrix_job, categories.STATE_PRICE_MATRIX_SQL),
    (categories.category_trend_job, categories.CATEGORY_TREND_SQL),
    (categories.state_ratings_job, categories.STATE_RATINGS_SQL),
    (categories.list_categories_job, categories.LIST_CATEGORIES_SQL),
    (categories.category_tier_suggestions_job, categories.CATEGORY_TIER_SUGGESTIONS_SQL),
    (categories.sampled_category_suggestions_job, categories.SAMPLED_CATEGORY_SUGGESTIONS_SQL),
    (streams.stream_business_year_reply_metrics_job, reply_strategy.BUSINESS_YEAR_REPLY_METRICS_SQL),
    (streams.stream_reply_strategy_ratings_job, reply_strategy.REPLY_STRATEGY_BUSINESS_COUNTS_SQL),
    (streams.stream_category_suggestions_job, categories.CATEGORY_SUGGESTIONS_SQL),
    (streams.stream_prepare_reviews_job, preparation.PREPARE_REVIEWS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    assert_matches_sql(job(spark, path), path, sql)


def test_ordered_reports_are_sorted(spark, sf001):
    rows = spark_rows(categories.category_trend_job(spark, sf001))
    assert rows == sorted(rows, key=lambda r: (r[0], r[1]))
    expected = sql_rows(sf001, categories.LIST_CATEGORIES_SQL)
    actual = spark_rows(categories.list_categories_job(spark, sf001))
    assert_same_rows(actual, expected)
    assert [r[0] for r in actual] == sorted(r[0] for r in actual)
