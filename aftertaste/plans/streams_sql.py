"""DuckDB SQL reference queries for the final results of :mod:`aftertaste.plans.streams`."""

from aftertaste.plans.analysis_sql import TOP_WORDS
from aftertaste.plans.common_sql import (
    DISTINCT_RESTAURANT_REVIEWS,
    DISTINCT_REVIEWS,
    LATEST_REVIEW_LINES,
    LENGTH,
    PARSED_REVIEW_LINES,
    RESTAURANT_REVIEWS,
)
from aftertaste.plans.sentiment_sql import UNRATED_PREDICTIONS

STREAM_REVIEW_UPSERT = f"""
SELECT review_id, line_id, received_at, business_id, stars, text, review_date, line_count
FROM {LATEST_REVIEW_LINES}
"""

STREAM_DELIVERY_MONITOR = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS line_count,
       count(*) FILTER (line_status <> 'ok') AS bad_lines,
       count(*) FILTER (line_status = 'ok' AND review_date IS NULL) AS undated_lines,
       count(*) FILTER (received_at > review_date + INTERVAL 24 HOURS) AS late_lines
FROM {PARSED_REVIEW_LINES} GROUP BY ALL
"""

STREAM_TEXT_LENGTH = f"""
SELECT stars AS review_star, category, count(*) AS review_count,
       avg({LENGTH}) AS average_text_length
FROM {RESTAURANT_REVIEWS} GROUP BY ALL
"""

STREAM_TOP_WORDS = TOP_WORDS

STREAM_DAILY_RATINGS = f"""
SELECT review_date::DATE AS review_day, category, count(*) AS review_count,
       count(*) FILTER (stars > 3) AS positive_reviews,
       count(*) FILTER (stars < 3) AS negative_reviews, avg(stars) AS average_stars
FROM {DISTINCT_RESTAURANT_REVIEWS} WHERE review_date IS NOT NULL GROUP BY ALL
"""

STREAM_COMPLAINT_BURSTS = f"""
WITH bad AS (
    SELECT *, review_date > lag(review_date) OVER (PARTITION BY business_id ORDER BY review_date)
                            + INTERVAL 72 HOURS AS after_pause
    FROM {DISTINCT_REVIEWS} WHERE stars < 3 AND business_id IS NOT NULL AND review_date IS NOT NULL
),
runs AS (
    SELECT *, count(*) FILTER (after_pause)
              OVER (PARTITION BY business_id ORDER BY review_date) AS run
    FROM bad
)
SELECT business_id, min(review_date) AS burst_start, max(review_date) AS burst_end,
       count(*) AS review_count, avg(stars) AS average_stars
FROM runs GROUP BY business_id, run HAVING count(*) >= 3
"""

STREAM_SENTIMENT_SCORING = (
    f"SELECT text_id, business_id, prediction FROM ({UNRATED_PREDICTIONS})"
)
