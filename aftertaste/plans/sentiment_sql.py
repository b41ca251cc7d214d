"""DuckDB SQL reference queries for :mod:`aftertaste.plans.sentiment`."""

from aftertaste.plans.common_sql import (
    DISTINCT_REVIEWS,
    LEXICON_SCORES,
    RESTAURANTS,
    STOP_WORDS,
)

_TOKENS = r"""CASE WHEN regexp_full_match(text, '[ \t-\r]+') THEN []
    ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \t-\r]+$', ''), '[ \t-\r]') END"""

_HASH_DIGIT = "('0x' || md5('1234:' || review_id)[1])::INT"


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % {2**32})"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} + ({value} >> {32 - bits}))"


def _xor_shift(value: str, bits: int) -> str:
    return f"xor({value}, {value} >> {bits})"


def _mix_block(index: str) -> str:
    little_endian = " || ".join(
        f"substr(digits, 8 * {index} + {offset}, 2)" for offset in (7, 5, 3, 1)
    )
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(f"'0x' || {little_endian}", 0xCC9E2D51), 15),
        0x1B873593,
    )


# MurmurHash3 (x86, 32 bits, seed 42) of each term's UTF-8 bytes, modulo the number of buckets.
_HASHED_TERMS = f"""(
    SELECT term,
           list_reduce(
               list_transform(range(size // 4), lambda i: {_mix_block("i")}),
               lambda state, block:
                   ({_rotate_left("xor(state, block)", 13)} * 5 + {0xE6546B64}) % {2**32},
               42::UBIGINT) AS body,
           xor(xor(body, {_mix_block("(size // 4)")}), size::UBIGINT) AS whole,
           {_multiply_uint32(_xor_shift("whole", 16), 0x85EBCA6B)} AS mixed,
           {_multiply_uint32(_xor_shift("mixed", 13), 0xC2B2AE35)} AS remixed,
           ({_xor_shift("remixed", 16)} % 262144)::INT AS feature
    FROM (SELECT DISTINCT term, strlen(term) AS size, hex(term) || '00000000' AS digits FROM terms)
)"""


def labelled(reviews: str) -> str:
    """Build a subquery of labelled reviews with a train/test flag for :func:`classifier_ctes`.

    The split is 50/50. Reviews with null stars or text are excluded.
    """
    return f"""(
    SELECT *, (stars >= 3)::INT AS label, {_HASH_DIGIT} < 8 AS trains, 0 AS model, 1.0 AS smoothing
    FROM {reviews} WHERE stars IS NOT NULL AND text IS NOT NULL
)"""


def classifier_ctes(source_sql: str, hashed: bool = True) -> str:
    """Build a WITH clause that fits one classifier per ``model`` on rows where ``trains`` is true.

    The final CTE, ``scored``, has every ``source_sql`` row with its model's scores and prediction.
    """
    features = (
        _HASHED_TERMS
        if hashed
        else "(SELECT DISTINCT term, term AS feature FROM terms)"
    )
    return f"""
WITH documents AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {source_sql}),
terms AS MATERIALIZED (
    FROM (SELECT row_id, model, trains, label, unnest({_TOKENS}) AS term FROM documents)
    WHERE term NOT IN {STOP_WORDS}
),
counts AS MATERIALIZED (
    SELECT row_id, model, trains, label, feature, count(*) AS term_count
    FROM terms JOIN {features} USING (term) GROUP BY ALL
),
priors AS (
    SELECT model, any_value(smoothing)::DOUBLE AS alpha, count(*) FILTER (trains) AS n,
           ln((count(*) FILTER (trains AND label = 0) + alpha) / (n + 2 * alpha)) AS prior_0,
           ln((count(*) FILTER (trains AND label = 1) + alpha) / (n + 2 * alpha)) AS prior_1
    FROM documents GROUP BY model
),
sums AS (
    SELECT model, feature, alpha, count(*) FILTER (trains) AS document_frequency,
           ln((n + 1) / (document_frequency + 1)) AS idf,
           idf * sum(if(trains AND label = 0, term_count, 0)) AS sum_0,
           idf * sum(if(trains AND label = 1, term_count, 0)) AS sum_1
    FROM counts JOIN priors USING (model)
    GROUP BY model, feature, alpha, n HAVING {hashed} OR document_frequency > 0
),
weights AS MATERIALIZED (
    SELECT *, if({hashed}, 262144, count(*) OVER per_model) AS size,
           ln((sum_0 + alpha) / (sum(sum_0) OVER per_model + alpha * size)) AS log_negative,
           ln((sum_1 + alpha) / (sum(sum_1) OVER per_model + alpha * size)) AS log_positive
    FROM sums WINDOW per_model AS (PARTITION BY model)
),
evidence AS (
    SELECT row_id, sum(term_count * idf * log_negative) AS evidence_0,
           sum(term_count * idf * log_positive) AS evidence_1
    FROM counts JOIN weights USING (model, feature) GROUP BY row_id
),
scored AS (
    SELECT documents.*, n AS train_rows,
           prior_0 + coalesce(evidence_0, 0) AS score_negative,
           prior_1 + coalesce(evidence_1, 0) AS score_positive,
           if(text IS NULL, NULL, score_positive - score_negative > 1e-9)::DOUBLE AS prediction
    FROM documents JOIN priors USING (model) LEFT JOIN evidence USING (row_id)
)"""


ACCURACY = "avg((prediction = label)::INT)"

_LABELLED = labelled("reviews")

LABELLED_SPLIT = (
    f"SELECT DISTINCT review_id, label, trains AS is_train FROM {_LABELLED}"
)

CLASSIFIER_TERMS = f"""
SELECT review_id, len(tokens) AS token_count, len(kept) AS term_count,
       coalesce(array_to_string(kept, ' '), '') AS terms
FROM (
    SELECT review_id, {_TOKENS} AS tokens,
           list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS kept
    FROM {DISTINCT_REVIEWS}, (SELECT coalesce(list(lower(word)), []) AS stop_list FROM stop_words)
    WHERE text IS NOT NULL
)
"""

TERM_IDF = f"""{classifier_ctes(_LABELLED, hashed=False)}
SELECT feature AS term, document_frequency, idf FROM weights
"""

HASHED_TFIDF_FEATURES = f"""{classifier_ctes(_LABELLED)}
SELECT DISTINCT review_id, feature AS bucket, term_count, term_count * idf AS weight
FROM counts JOIN weights USING (feature) JOIN documents USING (row_id)
"""

SENTIMENT_TRAIN = f"""{classifier_ctes(_LABELLED)}
SELECT (SELECT count(*) FROM documents WHERE trains) AS train_rows, count(*) AS test_rows,
       (SELECT count(*) FROM reviews WHERE stars IS NULL OR text IS NULL) AS skipped_rows,
       {ACCURACY} AS accuracy, greatest(avg(label), 1 - avg(label)) AS majority_share
FROM scored WHERE NOT trains
"""

_WITH_UNRATED = f"""(
    SELECT text, label, trains, model, smoothing FROM {_LABELLED} WHERE trains
    UNION ALL BY NAME
    SELECT *, false AS trains, 0 AS model, 1.0 AS smoothing FROM unrated_texts
)"""

UNRATED_PREDICTIONS = f"""{classifier_ctes(_WITH_UNRATED)}
SELECT text_id, business_id, text, prediction FROM scored WHERE NOT trains
"""

SENTIMENT_PREDICT = f"SELECT text_id, text, prediction FROM ({UNRATED_PREDICTIONS})"

RESTAURANT_PREDICTED_SENTIMENT = f"""
SELECT business_id, category, avg_star, count(*) AS text_count, avg(prediction) AS positive_share
FROM {RESTAURANTS} JOIN ({UNRATED_PREDICTIONS}) USING (business_id)
WHERE text IS NOT NULL GROUP BY ALL
"""

SENTIMENT_TERM_WEIGHTS = f"""{classifier_ctes(_LABELLED, hashed=False)}
SELECT feature AS term, document_frequency, log_negative, log_positive FROM weights
"""

SENTIMENT_HOLDOUT_SCORES = f"""{classifier_ctes(_LABELLED, hashed=False)}
SELECT DISTINCT ON (review_id) review_id, label, score_negative, score_positive, prediction
FROM scored WHERE NOT trains
"""

SENTIMENT_ERRORS_BY_STAR = f"""{classifier_ctes(_LABELLED)}
SELECT stars AS review_star, count(*) AS test_rows,
       count(*) FILTER (prediction = 1) AS predicted_positive, {ACCURACY} AS accuracy
FROM scored WHERE NOT trains GROUP BY stars
"""

SENTIMENT_LABEL_METRICS = f"""{classifier_ctes(_LABELLED)},
tallies AS (
    SELECT side,
           (SELECT count(*) FROM scored WHERE NOT trains AND label = side) AS test_rows,
           (SELECT count(*) FROM scored WHERE NOT trains AND prediction = side) AS predicted_rows,
           (SELECT count(*) FROM scored
            WHERE NOT trains AND label = side AND prediction = side) AS hits
    FROM unnest([0, 1]) sides(side)
)
SELECT side AS label, test_rows, predicted_rows, hits / nullif(predicted_rows, 0) AS precision,
       hits / nullif(test_rows, 0) AS recall, 2 * hits / nullif(test_rows + predicted_rows, 0) AS f1
FROM tallies
"""

CONTRADICTED_RATINGS = f"""{classifier_ctes(_LABELLED)}
SELECT review_id, business_id, stars AS review_star, positive_hits, negative_hits
FROM (SELECT DISTINCT review_id, business_id, stars, prediction FROM scored WHERE NOT trains)
JOIN {LEXICON_SCORES} USING (review_id)
WHERE stars > 3 AND prediction = 0 AND score < 0 OR stars < 3 AND prediction = 1 AND score > 0
"""

LEXICON_MODEL_COMPARISON = f"""{classifier_ctes(_LABELLED)}
SELECT label, prediction, word_verdict, count(*) AS review_count
FROM scored JOIN {LEXICON_SCORES} USING (review_id) WHERE NOT trains GROUP BY ALL
"""

_CROSS_VALIDATION_ROWS = f"""(
    SELECT text, label, {_HASH_DIGIT} % 4 <> fold AS trains, [fold, choice] AS model,
           choice::DOUBLE AS smoothing
    FROM {_LABELLED}, range(4) folds(fold), unnest([0.1, 1, 10]) choices(choice)
)"""

SENTIMENT_CROSS_VALIDATION = f"""{classifier_ctes(_CROSS_VALIDATION_ROWS)}
SELECT smoothing, {ACCURACY} AS accuracy,
       row_number() OVER (ORDER BY accuracy DESC, smoothing) = 1 AS is_best
FROM unnest([0.1, 1, 10]::DOUBLE[]) choices(smoothing)
LEFT JOIN (FROM scored WHERE NOT trains) USING (smoothing) GROUP BY smoothing
"""

_YEARLY_ROWS = f"""(
    SELECT text, label, smoothing, year(review_date) < test_year AS trains, test_year AS model
    FROM {_LABELLED} JOIN (SELECT DISTINCT year(review_date) AS test_year FROM {_LABELLED})
    ON year(review_date) <= test_year
)"""

SENTIMENT_YEARLY_BACKTEST = f"""{classifier_ctes(_YEARLY_ROWS)}
SELECT model::INT AS review_year, train_rows, count(*) AS test_rows, {ACCURACY} AS accuracy
FROM scored
WHERE NOT trains AND model IN (
    SELECT model FROM documents WHERE trains GROUP BY model HAVING count(DISTINCT label) = 2)
GROUP BY model, train_rows
"""

_KEYED_BY_TEXT = labelled("(SELECT text AS review_id, stars, text FROM reviews)")

SENTIMENT_MODEL_EXPORT = f"""{classifier_ctes(_KEYED_BY_TEXT)}
SELECT text, label, count(*) AS row_count,
       if((SELECT count(DISTINCT label) FROM documents WHERE trains) = 2,
          any_value(prediction), NULL) AS prediction
FROM scored WHERE NOT trains GROUP BY text, label
"""
