"""DuckDB SQL reference queries for :mod:`aftertaste.plans.lexicon`."""

from aftertaste.functions.text import NEGATORS
from aftertaste.plans.common_sql import (
    ALL_WORDS,
    DISTINCT_RESTAURANT_REVIEWS,
    DISTINCT_REVIEWS,
    LOWERCASE_CLEANED,
    LEXICON_SCORES,
    LEXICON_ENTRIES,
    POLARITY,
    STOP_WORDS,
    WORDS,
    quoted,
)

REVIEW_LEXICON_SCORES = f"""
SELECT review_id, positive_hits, negative_hits, score, {POLARITY} AS rating_polarity
FROM {DISTINCT_RESTAURANT_REVIEWS} JOIN {LEXICON_SCORES} USING (review_id)
"""

NEGATION_AWARE_SCORES = f"""
WITH entries AS (
    SELECT DISTINCT polarity, regexp_replace(lower(word), '[^a-z0-9]', '', 'g') AS word
    FROM {LEXICON_ENTRIES}
),
tokens AS (
    SELECT review_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT review_id, {ALL_WORDS} AS words FROM {DISTINCT_REVIEWS})
),
marked AS (
    SELECT *, coalesce(bool_or(word IN ({quoted(NEGATORS)})) OVER (
        PARTITION BY review_id ORDER BY place ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING
    ), false) AS negated
    FROM tokens
)
SELECT review_id,
       count(*) FILTER ((polarity = 'positive') <> negated) AS positive_hits,
       count(*) FILTER ((polarity = 'negative') <> negated) AS negative_hits,
       count(*) FILTER (negated) AS negated_hits, positive_hits - negative_hits AS score
FROM {DISTINCT_REVIEWS} LEFT JOIN (FROM marked JOIN entries USING (word)) USING (review_id)
GROUP BY review_id
"""

LEXICON_STAR_AGREEMENT = f"""
SELECT coalesce({POLARITY}, 'neutral') AS star_verdict, word_verdict, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY star_verdict) AS verdict_share
FROM {DISTINCT_REVIEWS} JOIN {LEXICON_SCORES} USING (review_id)
WHERE stars IS NOT NULL AND text IS NOT NULL GROUP BY star_verdict, word_verdict
"""

LEXICON_WORD_USAGE = f"""
SELECT polarity, word, entry_count,
       count(*) FILTER (stars > 3) AS uses_above, count(*) FILTER (stars < 3) AS uses_below,
       count(review_id) FILTER (stars = 3 OR stars IS NULL) AS uses_other
FROM (SELECT polarity, word, count(*) AS entry_count FROM {LEXICON_ENTRIES} GROUP BY ALL)
LEFT JOIN (SELECT review_id, stars, unnest({WORDS}) AS word FROM reviews) USING (word)
GROUP BY ALL
"""

NEGATED_WORDS = rf"""
SELECT word, count(*) AS occurrences, avg(stars) AS average_stars,
       word IN (SELECT word FROM positive_words) AS in_positive,
       word IN (SELECT word FROM negative_words) AS in_negative
FROM (SELECT stars, unnest(regexp_extract_all({LOWERCASE_CLEANED}, 'not (\w+)', 1)) AS word FROM reviews)
GROUP BY word
"""

LEXICON_CANDIDATES = f"""
WITH taken AS (SELECT * FROM {DISTINCT_REVIEWS} WHERE text IS NOT NULL AND stars <> 3)
SELECT word, count(*) FILTER (stars > 3) AS positive_reviews,
       count(*) FILTER (stars < 3) AS negative_reviews,
       ((positive_reviews + 1) / (SELECT count(*) + 2 FROM taken WHERE stars > 3))
       / ((negative_reviews + 1) / (SELECT count(*) + 2 FROM taken WHERE stars < 3))
       AS positive_ratio
FROM (SELECT stars, unnest(list_distinct({WORDS})) AS word FROM taken)
WHERE word NOT IN (SELECT word FROM {LEXICON_ENTRIES}) AND word NOT IN {STOP_WORDS}
GROUP BY word HAVING count(*) >= 10
"""

_PROPAGATION_STEPS = ",".join(f"""
values_{step} AS MATERIALIZED (
    SELECT word, coalesce(any_value(seed), avg(review_mean)) AS positivity
    FROM (SELECT word, seed, avg(positivity) OVER (PARTITION BY review_id) AS review_mean
          FROM links JOIN values_{step - 1} USING (word))
    GROUP BY word
)""" for step in range(1, 11))

LEXICON_PROPAGATION = f"""
WITH seeds AS (
    SELECT word, (min(polarity) = 'positive')::DOUBLE AS seed
    FROM {LEXICON_ENTRIES} GROUP BY word HAVING count(DISTINCT polarity) = 1
),
links AS MATERIALIZED (
    SELECT review_id, word, seed, count(*) OVER (PARTITION BY word) AS review_count
    FROM (SELECT review_id, unnest(list_distinct({WORDS})) AS word FROM {DISTINCT_REVIEWS})
    LEFT JOIN seeds USING (word)
    WHERE word NOT IN {STOP_WORDS} QUALIFY review_count >= 5
),
values_0 AS (SELECT DISTINCT word, coalesce(seed, 0.5) AS positivity FROM links),{_PROPAGATION_STEPS}
SELECT DISTINCT word, review_count, positivity
FROM links JOIN values_10 USING (word) WHERE seed IS NULL
"""
