"""DuckDB reference queries for the exact values that :mod:`aftertaste.plans.estimates` estimates."""

from aftertaste.plans.common_sql import LENGTH, RESTAURANT_REVIEWS, WORDS
from aftertaste.plans.words_sql import BIGRAMS

EXACT_CUISINE_REACH = f"""
SELECT coalesce(r.category, 'ALL') AS category, count(*) AS review_count,
       count(DISTINCT user_id) AS reviewers,
       coalesce(list_unique(flatten(list({WORDS}))), 0) AS words
FROM {RESTAURANT_REVIEWS} r GROUP BY ROLLUP (r.category)
"""

EXACT_AUDIENCE_OVERLAP = f"""
WITH audiences AS (
    SELECT category, list(DISTINCT user_id) AS users
    FROM {RESTAURANT_REVIEWS} WHERE user_id IS NOT NULL GROUP BY category
)
SELECT a.category AS category_a, b.category AS category_b,
       len(list_intersect(a.users, b.users)) AS shared, list_unique(a.users || b.users) AS either
FROM audiences a JOIN audiences b ON a.category < b.category
"""

SORTED_LENGTHS = f"""
SELECT stars AS review_star, list_sort(list({LENGTH})) AS lengths
FROM reviews WHERE text IS NOT NULL GROUP BY stars
"""

EXACT_PHRASE_COUNTS = f"""
SELECT polarity, word || ' ' || next_word AS phrase, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY polarity))::BIGINT AS total_phrases
FROM ({BIGRAMS}) GROUP BY polarity, phrase
"""
