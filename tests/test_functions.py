"""Test column expressions against known outputs and Python reference implementations."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from aftertaste.functions import listings, ratings, text
from aftertaste.functions.sql_text import quote_identifier, is_in, literal
from aftertaste.sources.files import from_texts

_TEXT_FRAGMENTS = [
    "not",
    "NOT ",
    "not ",
    "can",
    "a",
    "7",
    "_",
    "-",
    "é",
    "İ",
    "K",
    "Σ",
    "👍",
    "\xa0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*_TEXT_FRAGMENTS, *text.WHITESPACE]), max_size=9).map(
        "".join
    ),
    min_size=40,
    max_size=40,
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True)


def evaluate_expression(spark, expression, texts):
    return [row[0] for row in from_texts(spark, texts).select(expression).collect()]


@pytest.mark.parametrize(
    ("function", "given_text", "expected"),
    [
        (text.strip_symbols, "Top-notch Café!\n", "Topnotch Caf\n"),
        (text.cleaned_length, "Café\x0b!", 4),
        (text.cleaned_length, None, None),
        (text.normalize, "I cannot stay", "i can"),
        (text.normalize, "not  good, not\ngood", "not  good not\ngood"),
        (text.pieces, " A  b!\nc ", ["", "a", "", "b\nc", ""]),
        (text.words, "not very rude", ["rude"]),
        (text.all_words, "not very\trude", ["not", "very", "rude"]),
        (text.negated_words, "not not good, cannot stay", ["not", "stay"]),
        (
            text.words_with_negation,
            "Wasn't very fresh knot of",
            ["not_fresh", "knot", "of"],
        ),
        (
            text.sentences,
            "It cost $4.50. Fine!\nOk",
            ["It cost $4.50", " Fine", "", "Ok"],
        ),
        (text.classifier_tokens, " A  b!\nc  ", ["", "a", "", "b!", "c"]),
        (text.classifier_tokens, "", [""]),
        (text.classifier_tokens, " \n", []),
        (text.classifier_tokens, None, None),
    ],
)
def test_text_function_returns_expected_output(spark, function, given_text, expected):
    assert evaluate_expression(spark, function("text"), [given_text]) == [expected]


def test_separator_and_negation_patterns_are_configurable(spark):
    words = text.words(
        "text", separator=text.WHITESPACE_PATTERN, negation=r"\bnever \w+"
    )
    assert evaluate_expression(spark, words, ["cannot stay\nnever again"]) == [
        ["cannot", "stay"]
    ]


@few_examples
@given(TEXTS)
def test_tokenization_matches_python_reference(spark, texts):
    normalized = [re.sub("[^a-z0-9 \t-\r]", "", value.lower()) for value in texts]
    expected = [re.sub(r"not \w+", "", value).split(" ") for value in normalized]
    assert evaluate_expression(spark, text.pieces("text"), texts) == expected


@few_examples
@given(TEXTS)
def test_classifier_tokens_match_mllib(spark, texts):
    # Replace capital sigma: the JVM and Unicode use different word-final rules when lowercasing it.
    df = from_texts(spark, [value.replace("Σ", "Ω") for value in texts])
    tokenized_df = Tokenizer(inputCol="text", outputCol="theirs").transform(df)
    for row in tokenized_df.withColumn(
        "ours", text.classifier_tokens("text")
    ).collect():
        assert row.ours == row.theirs


def test_three_stars_are_neutral_but_labelled_positive(spark):
    stars = col("text").cast("double")
    sentiment = struct(
        ratings.polarity(stars), ratings.verdict(stars), ratings.label(stars)
    )
    assert evaluate_expression(spark, sentiment, ["2.5", "3", "10", None]) == [
        ("negative", "negative", 0),
        (None, "neutral", 1),
        ("positive", "positive", 1),
        (None, "neutral", None),
    ]


def test_split_and_fold_are_assigned_by_key_hash(spark):
    keys = [f"é{i}" for i in range(50)]
    digits = [
        int(hashlib.md5(f"1234:{key}".encode()).hexdigest()[0], 16) for key in keys
    ]
    expr = struct(ratings.in_training_split("text"), ratings.assign_fold("text", 4))
    assert evaluate_expression(spark, expr, keys) == [
        (digit < 8, digit % 4) for digit in digits
    ]


def test_rejects_fold_count_that_splits_unevenly():
    with pytest.raises(ValueError, match="folds"):
        ratings.assign_fold("text", 3)


def test_cuisine_rule_order_takes_precedence_over_tag_order(spark):
    tags = ["Mexican, Latin American", "Middle Eastern", "thai", None]
    assert evaluate_expression(spark, listings.cuisine(categories="text"), tags) == [
        "American",
        *[None] * 3,
    ]
    assert evaluate_expression(spark, listings.cuisine([], "text"), tags) == [None] * 4


def test_topics_are_trimmed_distinct_and_sorted(spark):
    tags = [" b,a , ,b,\tc,B", "", None]
    assert evaluate_expression(spark, listings.topics("text"), tags) == [
        ["\tc", "B", "a", "b"],
        [],
        None,
    ]


def test_us_states_has_51_distinct_codes():
    assert len(set(listings.US_STATES)) == 51


def test_sql_quoting_preserves_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "\\%_",
        "\\u0041",
        "a\nb",
        "`",
        "👍",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"id AS {quote_identifier('a`.b')}").columns == [
        "a`.b"
    ]
    assert evaluate_expression(spark, F.expr(is_in("text", [])), ["a"]) == [False]
