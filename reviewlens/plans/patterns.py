"""Patterns over time and between businesses, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import audience, graphs, levels, opening, overviews, places, predictions, waiting
from reviewlens.operators.enrich import listing_states
from reviewlens.plans import reference_sql
from reviewlens.plans.inputs import Inputs


def reply_time_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return waiting.reply_time_curves(
        inputs.reviews(), listing_states(inputs.businesses(), inputs.states(), dedupe=True)
    )


def rating_level_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return levels.rating_level_changes(Inputs(spark, data_dir).reviews())


def shared_reviewer_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.shared_reviewer_businesses(Inputs(spark, data_dir).reviews())


def same_place_businesses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.same_place_businesses(Inputs(spark, data_dir).businesses())


def open_businesses_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return opening.open_businesses_by_hour(inputs.businesses(), inputs.states())


def related_business_standing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.related_business_standing(Inputs(spark, data_dir).businesses())


def predicted_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.predicted_ratings(Inputs(spark, data_dir).reviews())


def review_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overviews.review_bursts(Inputs(spark, data_dir).reviews())


def reply_delay_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return overviews.reply_delay_percentiles(
        inputs.reviews(), listing_states(inputs.businesses(), inputs.states(), dedupe=True)
    )


def rating_subtotals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return overviews.rating_subtotals(inputs.reviews(), inputs.businesses(), inputs.states())


# What the jobs return, as reference SQL over the input tables (see reference_sql).
REPLY_TIME_CURVES_SQL = f"""
WITH studied AS (
    SELECT gmap_id, time, resp.time AS reply, max(time) OVER () AS last FROM reviews
    WHERE gmap_id IS NOT NULL AND time > 1420070400000
),
waits AS (
    SELECT gmap_id, CAST(year(epoch_ms((time // 1000) * 1000)) AS INTEGER) AS year,
           coalesce(reply // 1000 <= last // 1000, false) AS replied,
           greatest(CASE WHEN reply // 1000 <= last // 1000 THEN reply // 1000 ELSE last // 1000 END
                    - time // 1000, 0) // 86400 AS day
    FROM studied
),
located AS (SELECT DISTINCT gmap_id, {reference_sql.STATE} AS state FROM businesses),
days AS (
    SELECT year, state, CAST(day AS INTEGER) AS day, count(*) AS n, count(*) FILTER (replied) AS n_replied
    FROM waits JOIN located USING (gmap_id) GROUP BY ALL
),
risk AS (
    SELECT *, CAST(sum(n) OVER (PARTITION BY year, state ORDER BY day DESC) AS BIGINT) AS n_waiting FROM days
)
SELECT year, state, day, n_waiting, n_replied,
       product(1 - n_replied / n_waiting) OVER (PARTITION BY year, state ORDER BY day) AS unanswered_share
FROM risk WHERE n_replied > 0"""

SHARED_REVIEWER_BUSINESSES_SQL = """
WITH seen AS (
    SELECT DISTINCT gmap_id, user_id FROM reviews
    WHERE gmap_id IS NOT NULL AND user_id IS NOT NULL AND time > 1420070400000
),
sizes AS (SELECT gmap_id, count(*) AS n FROM seen GROUP BY gmap_id),
pairs AS (
    SELECT a.gmap_id AS a, b.gmap_id AS b, count(*) AS n_shared
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.gmap_id < b.gmap_id GROUP BY ALL
)
SELECT a AS gmap_id_a, b AS gmap_id_b, n_shared, n_shared / (x.n + y.n - n_shared) AS similarity
FROM pairs JOIN sizes x ON x.gmap_id = a JOIN sizes y ON y.gmap_id = b
WHERE n_shared >= 2 AND n_shared * 10 >= x.n + y.n - n_shared"""

# Pairs of all listings, and groups by repeated steps, which only small tables allow.
SAME_PLACE_BUSINESSES_SQL = r"""
WITH RECURSIVE named AS (
    SELECT DISTINCT gmap_id, radians(latitude) AS lat, radians(longitude) AS lon,
           regexp_replace(lower(name), '[^\p{L}\p{M}\p{Nd}]', '', 'g') AS name,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS placed
    FROM businesses WHERE gmap_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.gmap_id AS a, b.gmap_id AS b FROM named a, named b
    WHERE a.gmap_id <> b.gmap_id AND a.placed AND b.placed AND a.name <> '' AND b.name <> ''
      AND abs(a.lat - b.lat) < 1e-4
      AND 2 * 6371.0 * asin(sqrt(least(1.0, sin((b.lat - a.lat) / 2) ** 2
          + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 0.1
      AND levenshtein(a.name, b.name) * 5 <= greatest(length(a.name), length(b.name))
),
reached AS (
    SELECT DISTINCT gmap_id, gmap_id AS other FROM named
    UNION
    SELECT r.gmap_id, p.b FROM reached r JOIN pairs p ON p.a = r.other
)
SELECT gmap_id, min(other) AS place_id, count(DISTINCT other) AS n_ids FROM reached GROUP BY gmap_id"""


REVIEW_BURSTS_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
steps AS (
    SELECT gmap_id, time, rating, coalesce(time - lag(time) OVER w > 86400000, true) AS starts
    FROM rated WHERE NOT isnan(rating) WINDOW w AS (PARTITION BY gmap_id ORDER BY time)
),
runs AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY gmap_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS run FROM steps
)
SELECT gmap_id, min(time) AS start_time, max(time) AS end_time, count(*) AS n_reviews, avg(rating) AS avg_rating
FROM runs GROUP BY gmap_id, run HAVING count(*) >= 5"""

RATING_SUBTOTALS_SQL = f"""
WITH {reference_sql.RATED_STUDIED},
yearly AS (SELECT gmap_id, year, avg(rating) AS avg_rating FROM rated GROUP BY gmap_id, year),
listed AS (
    SELECT DISTINCT gmap_id, {reference_sql.STATE} AS state, repeat('*', length(price)) AS price
    FROM businesses WHERE price IS NOT NULL
)
SELECT state, price, year, count(*) AS n_business_years, avg(avg_rating) AS avg_rating
FROM yearly JOIN listed USING (gmap_id) GROUP BY CUBE (state, price, year)"""
