"""DuckDB SQL reference queries for :mod:`aftertaste.plans.ratings`."""

from aftertaste.plans.common_sql import (
    DISTINCT_RESTAURANT_REVIEWS,
    DISTINCT_REVIEWS,
    LENGTH,
    RESTAURANT_REVIEWS,
    RESTAURANTS,
)

STATE_CUISINE_DASHBOARD = f"""
SELECT coalesce(r.state, 'ALL') AS state, coalesce(r.category, 'ALL') AS category,
       count(*) AS review_count, count(DISTINCT business_id) AS restaurant_count,
       count(DISTINCT user_id) AS reviewer_count, avg(stars) AS average_stars,
       avg({LENGTH}) AS average_text_length
FROM {RESTAURANT_REVIEWS} r GROUP BY CUBE (r.state, r.category)
"""

RESTAURANT_SCORECARD = f"""
SELECT business_id, category, avg_star, count(review_id) AS review_count,
       count(DISTINCT user_id) AS reviewer_count,
       count(*) FILTER (stars > 3) AS positive_reviews,
       count(*) FILTER (stars < 3) AS negative_reviews,
       avg(stars) AS mean_review_star, max(review_date) AS last_review_date
FROM {RESTAURANTS} LEFT JOIN {DISTINCT_REVIEWS} USING (business_id) GROUP BY ALL
"""

TOP_RESTAURANTS = f"""
SELECT state, category,
       row_number() OVER (
           PARTITION BY state, category ORDER BY avg(stars) DESC, count(*) DESC, business_id
       ) AS restaurant_rank,
       business_id, count(*) AS review_count, avg(stars) AS average_stars
FROM {DISTINCT_RESTAURANT_REVIEWS} WHERE stars IS NOT NULL
GROUP BY state, category, business_id HAVING count(*) >= 5 QUALIFY restaurant_rank <= 3
"""

MONTHLY_CUISINE_TREND = f"""
WITH dated AS (
    SELECT category, stars, date_trunc('month', review_date)::DATE AS review_month
    FROM {RESTAURANT_REVIEWS} WHERE stars IS NOT NULL AND review_date IS NOT NULL
)
SELECT category, review_month, count(*) AS review_count, avg(stars) AS average_stars,
       avg((stars < 3)::INT) AS negative_share,
       (SELECT avg(span.stars) FROM dated span
        WHERE span.category = dated.category
          AND date_diff('month', span.review_month, dated.review_month) BETWEEN 0 AND 2
       ) AS trailing_stars
FROM dated GROUP BY category, review_month
"""

BUSINESS_RATING_HISTORY = f"""
SELECT review_id, business_id, row_number() OVER history AS review_number,
       avg(stars) OVER (history ROWS UNBOUNDED PRECEDING) AS running_stars,
       avg(stars) OVER (history ROWS 19 PRECEDING) AS recent_stars
FROM {DISTINCT_REVIEWS}
WHERE business_id IS NOT NULL AND stars IS NOT NULL AND review_date IS NOT NULL
WINDOW history AS (PARTITION BY business_id ORDER BY review_date, review_id)
"""

REVIEW_LENGTH_DISTRIBUTION = f"""
SELECT review_star, category, n AS text_count, lengths[1] AS min_length,
       lengths[(n + 1) // 2] AS median_length, lengths[(9 * n + 9) // 10] AS p90_length,
       lengths[n] AS max_length, list_stddev_pop(lengths) AS stddev_length
FROM (
    SELECT stars AS review_star, category, count(*) AS n, list_sort(list({LENGTH})) AS lengths
    FROM {RESTAURANT_REVIEWS} WHERE text IS NOT NULL GROUP BY stars, category
)
"""

REVIEWER_PROFILES = f"""
SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS restaurant_count,
       avg(stars) AS average_stars, avg({LENGTH}) AS average_text_length,
       first(category ORDER BY in_category DESC, category) AS top_category
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, category) AS in_category
    FROM {DISTINCT_RESTAURANT_REVIEWS} WHERE user_id IS NOT NULL
)
GROUP BY user_id
"""

_BIAS_STEPS = ",".join(f"""
businesses_{step} AS (
    SELECT business_id, sum(residual - bias) / (count(*) + 5) AS bias
    FROM rated JOIN users_{step - 1} USING (user_id) GROUP BY business_id
),
users_{step} AS (
    SELECT user_id, sum(residual - bias) / (count(*) + 5) AS bias
    FROM rated JOIN businesses_{step} USING (business_id) GROUP BY user_id
)""" for step in range(1, 11))

REVIEWER_ADJUSTED_RATINGS = f"""
WITH rated AS MATERIALIZED (
    SELECT user_id, business_id, stars, avg(stars) OVER () AS overall, stars - overall AS residual
    FROM {DISTINCT_REVIEWS}
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM rated),{_BIAS_STEPS}
SELECT business_id, count(*) AS review_count, avg(stars) AS average_stars,
       any_value(overall + bias) AS adjusted_stars
FROM rated JOIN businesses_10 USING (business_id) GROUP BY business_id
"""

NEARBY_COMPETITOR_RATINGS = f"""
WITH placed AS (
    SELECT business_id, category, radians(latitude) AS north, radians(longitude) AS east,
           avg(stars) AS average_stars
    FROM {RESTAURANTS} LEFT JOIN {DISTINCT_REVIEWS} USING (business_id)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
)
SELECT a.business_id, a.category, a.average_stars, count(b.business_id) AS competitor_count,
       avg(b.average_stars) AS competitor_stars,
       if(a.average_stars IS NULL, NULL,
          1 + count(*) FILTER (round(b.average_stars, 9) > round(a.average_stars, 9))) AS local_rank
FROM placed a LEFT JOIN placed b
  ON a.category = b.category AND a.business_id <> b.business_id AND b.average_stars IS NOT NULL
 AND 2 * 6371 * asin(least(1, sqrt(pow(sin((a.north - b.north) / 2), 2)
         + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)))) <= 5
GROUP BY a.business_id, a.category, a.average_stars
"""
