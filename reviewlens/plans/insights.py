"""Follow-up analyses over a data folder: what explains ratings, and what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import adjusted, complaints, effects, listings
from reviewlens.operators.enrich import listing_states
from reviewlens.operators.metrics import business_year_ratings, business_year_reply_metrics
from reviewlens.plans import reference_sql
from reviewlens.plans.inputs import Inputs


def reply_strategy_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return effects.reply_strategy_effect(
        business_year_reply_metrics(inputs.reviews()),
        listing_states(inputs.businesses(), inputs.states(), dedupe=True),
    )


def reply_habit_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.reply_habit_changes(
        business_year_reply_metrics(Inputs(spark, data_dir).reviews())
    )


def related_business_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return effects.related_business_benchmark(
        business_year_ratings(inputs.reviews()), inputs.businesses()
    )


def reviewer_adjusted_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted.reviewer_adjusted_ratings(Inputs(spark, data_dir).reviews())


def complaint_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return complaints.complaint_words(inputs.reviews(), inputs.businesses())


def current_business_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.current_business_listings(Inputs(spark, data_dir).businesses())


def review_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return listings.review_completeness(inputs.reviews(), inputs.businesses())


def nearest_listing_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return listings.nearest_listing_states(inputs.businesses(), inputs.states())


# What the jobs return, as reference SQL over the input tables (see reference_sql).
REPLY_HABIT_CHANGES_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
{reference_sql.REPLY_METRICS}
SELECT b.year, a.response_strategy AS from_strategy, b.response_strategy AS to_strategy,
       count(*) AS n_businesses, avg(a.avg_rating) AS avg_before, avg(b.avg_rating) AS avg_after
FROM labelled a JOIN labelled b ON a.gmap_id = b.gmap_id AND b.year = a.year + 1
GROUP BY b.year, a.response_strategy, b.response_strategy"""

RELATED_BUSINESS_BENCHMARK_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
yearly AS (SELECT gmap_id, year, avg(rating) AS avg_rating FROM rated GROUP BY gmap_id, year),
listed AS (SELECT gmap_id, unnest(relative_results) AS related_id FROM businesses),
related AS (SELECT DISTINCT gmap_id, related_id FROM listed WHERE related_id <> gmap_id)
SELECT y.gmap_id, y.year, any_value(y.avg_rating) AS avg_rating, count(*) AS n_related,
       avg(o.avg_rating) AS related_avg_rating
FROM yearly y JOIN related r ON r.gmap_id = y.gmap_id
JOIN yearly o ON o.gmap_id = r.related_id AND o.year = y.year
GROUP BY y.gmap_id, y.year"""

REVIEW_COMPLETENESS_SQL = """
WITH found AS (
    SELECT gmap_id, count(*) AS n_reviews
    FROM (SELECT DISTINCT user_id, name, time, rating, text, pics, resp, gmap_id FROM reviews)
    WHERE gmap_id IS NOT NULL GROUP BY gmap_id
),
listed AS (
    SELECT gmap_id, count(*) AS n_listings, max(num_of_reviews) AS listed_reviews
    FROM businesses WHERE gmap_id IS NOT NULL GROUP BY gmap_id
)
SELECT gmap_id, coalesce(n_listings, 0) AS n_listings, listed_reviews,
       coalesce(n_reviews, 0) AS n_reviews,
       CASE WHEN n_listings IS NULL THEN 'unlisted' WHEN listed_reviews IS NULL THEN 'unknown'
            WHEN coalesce(n_reviews, 0) < listed_reviews THEN 'incomplete'
            ELSE 'complete' END AS status
FROM listed FULL JOIN found USING (gmap_id)"""

COMPLAINT_WORDS_SQL = r"""
WITH studied AS (
    SELECT row_number() OVER () AS review, gmap_id, text, rating <= 2 AS poor FROM reviews
    WHERE time > 1420070400000 AND gmap_id IS NOT NULL AND text IS NOT NULL
      AND rating IS NOT NULL AND NOT isnan(rating)
),
cats AS (SELECT DISTINCT gmap_id, unnest(category) AS category FROM businesses),
filed AS (SELECT * FROM studied JOIN cats USING (gmap_id) WHERE category IS NOT NULL),
totals AS (
    SELECT category, count(*) FILTER (poor) AS all_poor, count(*) FILTER (NOT poor) AS all_other
    FROM filed GROUP BY category
),
words AS (
    SELECT DISTINCT category, review, poor,
           lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+'))) AS word
    FROM filed
),
counted AS (
    SELECT category, word, count(*) FILTER (poor) AS n_poor, count(*) FILTER (NOT poor) AS n_other
    FROM words GROUP BY category, word
),
shares AS (
    SELECT category, word, n_poor, n_poor / all_poor AS poor_share, n_other / all_other AS other_share
    FROM counted JOIN totals USING (category) WHERE all_poor > 0 AND all_other > 0
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY category ORDER BY round(poor_share - other_share, 9) DESC, word) AS rank
    FROM shares WHERE round(poor_share - other_share, 9) > 0
)
SELECT category, CAST(rank AS INTEGER) AS rank, word, n_poor, poor_share, other_share
FROM ranked WHERE rank <= 20"""

# Every pair of places is compared, which only small tables allow.
NEAREST_LISTING_STATES_SQL = rf"""
WITH placed AS (
    SELECT row_number() OVER () AS id, gmap_id, address, radians(latitude) AS lat,
           radians(longitude) AS lon, {reference_sql.STATE} AS state
    FROM businesses WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
open_rows AS (
    SELECT * FROM placed WHERE state = 'Unknown'
      AND (address IS NULL OR NOT regexp_matches(address, ',\s*[A-Z]{{2}}\s+\d{{5}}'))
),
pairs AS (
    SELECT o.id, k.state, round(2 * 6371.0 * asin(sqrt(least(1.0,
           sin((k.lat - o.lat) / 2) ** 2
           + cos(o.lat) * cos(k.lat) * sin((k.lon - o.lon) / 2) ** 2))), 9) AS km
    FROM open_rows o, placed k WHERE k.state <> 'Unknown'
),
best AS (SELECT id, min((km, state)) AS best FROM pairs GROUP BY id)
SELECT gmap_id, address, best[2] AS state, best[1] AS distance_km
FROM open_rows LEFT JOIN best USING (id)"""
