"""Reference SQL building blocks for checking the Spark jobs.

The job modules state, next to each job, what it returns as a plain SQL query
over the input tables registered as views under their table names. The SQL is
written in the DuckDB dialect so it can run on a single machine over small test
folders; tests compare it with the Spark result. These fragments are the
shared steps: studied reviews, per business-year metrics and state resolution.
"""

# Reviews after the 2015 cutoff, with business and rating present.
RATED_STUDIED = """
rated AS (
    SELECT gmap_id, user_id, rating, time,
           time // 1000 AS time_s,
           CAST(year(epoch_ms((time // 1000) * 1000)) AS INTEGER) AS year,
           resp.time // 1000 AS reply_s
    FROM reviews
    WHERE time > 1420070400000 AND gmap_id IS NOT NULL AND rating IS NOT NULL
)"""

# Per business-year mean rating, reply share, truncated mean reply hours, strategy.
REPLY_METRICS = """
sums AS (
    SELECT gmap_id, year, avg(rating) AS avg_rating, count(*) AS n,
           count(reply_s) AS replies,
           sum(CASE WHEN reply_s IS NOT NULL THEN (reply_s - time_s) * 1000 END) AS delay_ms
    FROM rated GROUP BY gmap_id, year
),
metrics AS (
    SELECT gmap_id, year, avg_rating,
           CAST(replies AS DOUBLE) / n AS response_rate,
           CASE WHEN replies > 0
                THEN CAST((CAST(delay_ms AS HUGEINT) // replies) // 3600000 AS DOUBLE)
                ELSE CAST('Infinity' AS DOUBLE) END AS avg_response_hours
    FROM sums
),
labelled AS (
    SELECT *, CASE
        WHEN response_rate >= 0.5 AND avg_response_hours <= 96 THEN 'Rapid and frequent'
        WHEN response_rate >= 0.5 THEN 'Slow but frequent'
        WHEN response_rate >= 0.15 THEN 'Occasional'
        ELSE 'Rare or none' END AS response_strategy
    FROM metrics
)"""

# ZIP-form code; RE2 has no look-behind, so word edges consume a neighbour.
ZIP_STATE = r"""coalesce(nullif(regexp_extract(address, ',\s*([A-Z]{2})\s+\d{5}', 1), ''), 'Unknown')"""

STATE = r"""CASE WHEN coalesce(
        nullif(regexp_extract(address, ',\s*([A-Z]{2})\s+\d{5}', 1), ''),
        CASE nullif(regexp_extract(address,
                '(?:^|[^\p{L}\p{Nd}_])(Alabama|Mississippi|New Hampshire|New Mexico|Washington)(?:[^\p{L}\p{Nd}_]|$)', 1), '')
            WHEN 'Alabama' THEN 'AL' WHEN 'Mississippi' THEN 'MS' WHEN 'New Hampshire' THEN 'NH'
            WHEN 'New Mexico' THEN 'NM' WHEN 'Washington' THEN 'WA' END,
        nullif(regexp_extract(address, '(?:^|[^\p{L}\p{Nd}_])(AL|MS|NH|NM|WA)(?:[^\p{L}\p{Nd}_]|$)', 1), '')
    ) IN ('AL', 'MS', 'NH', 'NM', 'WA')
    THEN coalesce(
        nullif(regexp_extract(address, ',\s*([A-Z]{2})\s+\d{5}', 1), ''),
        CASE nullif(regexp_extract(address,
                '(?:^|[^\p{L}\p{Nd}_])(Alabama|Mississippi|New Hampshire|New Mexico|Washington)(?:[^\p{L}\p{Nd}_]|$)', 1), '')
            WHEN 'Alabama' THEN 'AL' WHEN 'Mississippi' THEN 'MS' WHEN 'New Hampshire' THEN 'NH'
            WHEN 'New Mexico' THEN 'NM' WHEN 'Washington' THEN 'WA' END,
        nullif(regexp_extract(address, '(?:^|[^\p{L}\p{Nd}_])(AL|MS|NH|NM|WA)(?:[^\p{L}\p{Nd}_]|$)', 1), '')
    ) ELSE 'Unknown' END"""

# Category rows with a recommendation from the mean rounded to 9 decimals.
SUGGESTION = """CASE
        WHEN avg_rating IS NULL OR isnan(avg_rating) THEN 'Undefined'
        WHEN round(avg_rating, 9) <= 2.0 THEN 'Not recommended'
        WHEN round(avg_rating, 9) <= 3.5 THEN 'Discreet'
        WHEN round(avg_rating, 9) <= 4.5 THEN 'Recommended'
        ELSE 'Highly recommended' END"""


def strategy_table(reviews_view: str = "reviews", businesses_view: str = "businesses",
                   dedupe: bool = False, with_count: bool = False) -> str:
    """SQL of the reply-strategy table over the given views."""
    listings = f"SELECT gmap_id, {STATE} AS state FROM {businesses_view}"
    if dedupe:
        listings = f"SELECT DISTINCT * FROM ({listings})"
    count = ", count(*) AS n_businesses" if with_count else ""
    return f"""
WITH {RATED_STUDIED.replace('FROM reviews', 'FROM ' + reviews_view)},
{REPLY_METRICS},
listing AS ({listings})
SELECT l.year, s.state, l.response_strategy, avg(l.avg_rating) AS avg_rating{count}
FROM labelled l JOIN listing s USING (gmap_id)
GROUP BY l.year, s.state, l.response_strategy"""


def category_table(reviews_view: str = "reviews", businesses_view: str = "businesses",
                   dedupe: bool = False) -> str:
    """SQL of the category table over the given views."""
    listings = (f"SELECT gmap_id, category, {STATE} AS state, repeat('*', length(price)) AS price "
                f"FROM {businesses_view} WHERE price IS NOT NULL")
    if dedupe:
        listings = f"SELECT DISTINCT * FROM ({listings})"
    return f"""
WITH {RATED_STUDIED.replace('FROM reviews', 'FROM ' + reviews_view)},
yearly AS (SELECT gmap_id, year, avg(rating) AS avg_rating FROM rated GROUP BY gmap_id, year),
listing AS ({listings}),
cats AS (SELECT gmap_id, unnest(category) AS category, state, price FROM listing),
grouped AS (
    SELECT c.category, c.state, c.price, y.year, avg(y.avg_rating) AS avg_rating
    FROM cats c JOIN yearly y USING (gmap_id)
    GROUP BY c.category, c.state, c.price, y.year
)
SELECT category, state, price, year, avg_rating, {SUGGESTION} AS business_suggestion
FROM grouped"""


# The reproducible 5% sample of studied reviews, as a derived table.
SAMPLED_REVIEWS = """(
    SELECT * FROM reviews
    WHERE time > 1420070400000
      AND CAST(('0x' || substr(md5(concat_ws('|', '42', gmap_id, user_id, CAST(time AS VARCHAR))), 1, 8))
               AS UBIGINT) < 0.05 * 4294967296
) AS sampled"""
