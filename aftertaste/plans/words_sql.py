"""DuckDB SQL equivalents of the queries in :mod:`aftertaste.plans.words`."""

from aftertaste.plans.common_sql import (
    ALL_WORDS,
    DISTINCT_RESTAURANT_REVIEWS,
    DISTINCT_REVIEWS,
    LENGTH,
    LEXICON_ENTRIES,
    NORMALIZED,
    POLARITY,
    RESTAURANT_REVIEWS,
    STOP_WORDS,
    WORDS,
    ranked_specific_words,
    strip_special_chars,
)

_KNOWN_BUSINESS_REVIEWS = (
    f"(SELECT * FROM {DISTINCT_REVIEWS} SEMI JOIN businesses USING (business_id))"
)

CLEAN_REVIEW_TEXT = f"""
SELECT review_id, {strip_special_chars("text")} AS cleaned_text, {LENGTH} AS cleaned_length,
       {NORMALIZED} AS normalized_text
FROM {DISTINCT_REVIEWS}
"""

REVIEW_TOKENS = f"""
SELECT review_id, unnest(range(len(pieces))) AS token_index, unnest(pieces) AS word,
       {POLARITY} AS rating_polarity
FROM (SELECT *, string_split({NORMALIZED}, ' ') AS pieces FROM {DISTINCT_RESTAURANT_REVIEWS})
"""

WORD_COUNTS_BY_POLARITY = f"""
SELECT polarity, word, count(*) AS occurrences, count(DISTINCT row_id) AS review_count
FROM (
    SELECT row_id, {POLARITY} AS polarity, unnest({WORDS}) AS word
    FROM (SELECT *, row_number() OVER () AS row_id FROM reviews)
)
WHERE polarity IS NOT NULL GROUP BY ALL
"""

TOP_WORDS_BY_CUISINE = f"""
SELECT * FROM {ranked_specific_words(RESTAURANT_REVIEWS, "category, polarity", 20)}
"""

BUSINESS_PRAISE_AND_COMPLAINTS = f"""
SELECT * FROM {ranked_specific_words(_KNOWN_BUSINESS_REVIEWS, "business_id, polarity", 3)}
"""

BIGRAMS = f"""
SELECT polarity, unnest(words[:-2]) AS word, unnest(words[2:]) AS next_word
FROM (SELECT {POLARITY} AS polarity, {WORDS} AS words, business_id FROM reviews)
WHERE polarity IS NOT NULL AND len(words) > 1
"""

CUSTOMER_EXPECTATIONS = f"""
WITH phrases AS (
    SELECT polarity, word, next_word AS subject, count(*) AS uses
    FROM ({BIGRAMS} AND business_id IN (SELECT business_id FROM {RESTAURANT_REVIEWS}))
    SEMI JOIN {LEXICON_ENTRIES} USING (polarity, word)
    WHERE next_word NOT IN (SELECT word FROM {LEXICON_ENTRIES}) AND next_word NOT IN {STOP_WORDS}
    GROUP BY ALL
)
SELECT polarity, subject, sum(uses)::BIGINT AS mentions,
       first(word ORDER BY uses DESC, word) AS top_word
FROM phrases GROUP BY polarity, subject
QUALIFY row_number() OVER (PARTITION BY polarity ORDER BY mentions DESC, subject) <= 20
"""

BUSINESS_KEYWORDS = f"""
WITH counts AS (
    SELECT business_id, word, count(*) AS occurrences
    FROM (SELECT business_id, unnest({ALL_WORDS}) AS word FROM {_KNOWN_BUSINESS_REVIEWS})
    WHERE word NOT IN {STOP_WORDS} GROUP BY ALL
),
weighted AS (
    SELECT *, occurrences * ln(((SELECT count(DISTINCT business_id) FROM counts) + 1)
                               / (count(*) OVER (PARTITION BY word) + 1)) AS weight
    FROM counts
)
SELECT *, row_number() OVER (
    PARTITION BY business_id ORDER BY round(weight, 9) DESC, word) AS word_rank
FROM weighted QUALIFY word_rank <= 5
"""

_BAD_REVIEWS_AND_COMPLAINTS = f"""
bad AS (
    SELECT review_id, text, year(review_date)::INT AS review_year
    FROM {DISTINCT_REVIEWS} WHERE stars < 3 AND text IS NOT NULL
),
complaints AS (
    SELECT DISTINCT * FROM (SELECT review_id, review_year, unnest({WORDS}) AS word FROM bad)
    WHERE word IN (SELECT word FROM negative_words)
)"""

COMPLAINT_WORD_PAIRS = f"""
WITH {_BAD_REVIEWS_AND_COMPLAINTS},
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS support FROM complaints)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS review_count,
       count(*) * (SELECT count(*) FROM bad) / any_value(a.support * b.support) AS lift
FROM counted a JOIN counted b USING (review_id)
WHERE a.word < b.word GROUP BY a.word, b.word HAVING count(*) >= 5
"""

RISING_COMPLAINTS = f"""
WITH {_BAD_REVIEWS_AND_COMPLAINTS},
years AS (SELECT review_year, count(*) AS n FROM bad GROUP BY ALL),
uses AS (SELECT review_year, word, count(*) AS n FROM complaints GROUP BY ALL),
compared AS (
    SELECT now.review_year, now.word, now.n / this_year.n AS year_share,
           coalesce(earlier.n, 0) / last_year.n AS previous_share,
           now.n * last_year.n - coalesce(earlier.n, 0) * this_year.n AS growth
    FROM uses now
    JOIN years this_year ON this_year.review_year = now.review_year
    JOIN years last_year ON last_year.review_year = now.review_year - 1
    LEFT JOIN uses earlier ON earlier.word = now.word AND earlier.review_year = now.review_year - 1
)
SELECT * EXCLUDE (growth),
       row_number() OVER (PARTITION BY review_year ORDER BY growth DESC, word) AS word_rank
FROM compared WHERE growth > 0 QUALIFY word_rank <= 10
"""
