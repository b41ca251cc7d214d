"""DuckDB reference queries for :mod:`aftertaste.plans.analysis`."""

from aftertaste.plans.common_sql import (
    LENGTH,
    RESTAURANT_REVIEWS,
    ranked_specific_words,
)

TEXT_LENGTH_REPORT = f"""
SELECT stars AS review_star, category, avg({LENGTH}) AS average_text_length
FROM {RESTAURANT_REVIEWS} GROUP BY ALL
"""

TOP_WORDS = f"""
SELECT polarity, word, occurrences AS count
FROM {ranked_specific_words(RESTAURANT_REVIEWS, "polarity", 20)}
"""

TOP_POSITIVE_WORDS = (
    f"SELECT word, count FROM ({TOP_WORDS}) WHERE polarity = 'positive'"
)

TOP_NEGATIVE_WORDS = (
    f"SELECT word, count FROM ({TOP_WORDS}) WHERE polarity = 'negative'"
)

RESTAURANT_REVIEW_ANALYSIS = f"""
SELECT 'text_length' AS index_name, review_star, category, NULL AS word, average_text_length,
       NULL AS count
FROM ({TEXT_LENGTH_REPORT})
UNION ALL
SELECT polarity || '_common_count', NULL, NULL, word, NULL, count FROM ({TOP_WORDS})
"""
