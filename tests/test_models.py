"""Test models with no exact reference: holdout quality, pattern recovery and degenerate inputs.

All texts built in this module are synthetic.
"""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from aftertaste.models.aspects import (
    learn_aspect_words,
    split_sentences,
    summarize_aspects,
)
from aftertaste.models.cuisine import suggest_cuisines
from aftertaste.models.features import Featurizer
from aftertaste.models.linear import (
    NotConverged,
    Optimizer,
    positive_probability,
    predict_stars,
)
from aftertaste.models.recommendations import recommend
from aftertaste.models.themes import discover_themes
from aftertaste.operators.lexicon import Lexicon
from aftertaste.plans import predictions, words
from aftertaste.plans.common_sql import (
    CUISINE,
    DISTINCT_RESTAURANT_REVIEWS,
    RESTAURANTS,
)
from aftertaste.plans.sentiment_sql import LABELLED_SPLIT
from aftertaste.sources.files import from_texts
from aftertaste.workspace import session_settings
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, table


def create_reviews_df(spark, texts_by_business):
    rows = [
        {"review_id": f"{business_id}-{i}", "business_id": business_id, "text": text}
        for business_id, texts in texts_by_business.items()
        for i, text in enumerate(texts)
    ]
    return table(spark, "reviews", rows + rows[:1])


@pytest.fixture
def lexicon(spark):
    positive_df = table(spark, "positive_words", ["fresh", "Top-notch", "value"])
    return Lexicon.of(positive_df, table(spark, "negative_words", ["cold", "rude"]))


@pytest.fixture
def stop_words(spark):
    return table(spark, "stop_words", ["The", "was", "and"])


def test_probabilities_meet_auc_and_brier_score_thresholds(spark, sample_dir):
    result_df = predictions.sentiment_probability_model(spark, sample_dir)
    holdout_sql = f"SELECT review_id, label FROM ({LABELLED_SPLIT}) WHERE NOT is_train"
    assert_matches_sql(result_df.select("review_id", "label"), sample_dir, holdout_sql)
    label, probability, prediction = np.array(result_df.drop("review_id").collect()).T
    roc_auc = np.mean(probability[label == 1][:, None] > probability[label == 0])
    assert roc_auc > 0.9
    assert np.mean((probability - label) ** 2) < 0.5 * np.var(label)
    assert np.array_equal(prediction, probability > 0.5)


def test_star_predictions_outperform_mean_baseline(spark, sample_dir):
    result_df = predictions.star_rating_prediction(spark, sample_dir)
    stars, predicted = np.array(result_df.drop("review_id").collect()).T
    assert 1 <= min(*stars, *predicted) and max(*stars, *predicted) <= 5
    assert np.sqrt(np.mean((predicted - stars) ** 2)) < 0.75 * np.std(stars)


@pytest.mark.parametrize(
    ("training", "probability", "stars"),
    [
        ([], 0.5, 3.0),
        ([("fresh", 1, 4.0), ("warm", 1, 4.0)], 0.75, 4.0),
        ([("", 1, 5.0), ("?!", 0, 2.0)], 0.5, 3.5),
    ],
)
def test_linear_models_with_degenerate_training_data(
    spark, training, probability, stars
):
    training = spark.createDataFrame(training, "text string, label int, stars double")
    df = from_texts(spark, ["fresh", "", None])
    featurizer = Featurizer(())
    scored_df = positive_probability(
        training, predict_stars(training, df, featurizer), featurizer
    )
    for row in scored_df.collect():
        assert (row.probability, row.predicted_stars) == pytest.approx(
            (probability, stars)
        )


@pytest.mark.parametrize("fit", [positive_probability, predict_stars])
def test_fit_raises_convergence_error_at_max_steps(spark, fit):
    rows = [
        ("fresh soup", 1, 5.0),
        ("cold soup", 0, 1.0),
        ("fresh but cold bread", 1, 4.0),
    ]
    train_df = spark.createDataFrame(
        rows, "text string, label int, stars double"
    ).coalesce(1)
    with pytest.raises(NotConverged):
        fit(train_df, train_df, Featurizer(()), [0.1], Optimizer(max_steps=1))


def test_cuisine_predictions_outperform_majority_class_baseline(spark, sample_dir):
    result_df = predictions.cuisine_from_reviews(spark, sample_dir)
    non_training_sql = f"""
        SELECT business_id, {CUISINE} AS known_category FROM businesses
        WHERE contains(categories, 'Restaurants')
          AND business_id IN (SELECT business_id FROM reviews WHERE text IS NOT NULL)
          AND (known_category IS NULL OR md5('1234:' || business_id) >= '8')"""
    assert_matches_sql(
        result_df.drop("predicted_category"), sample_dir, non_training_sql
    )
    labelled_pdf = result_df.toPandas().dropna(subset="known_category")
    baseline = labelled_pdf.known_category.value_counts(normalize=True).max()
    assert (
        labelled_pdf.known_category == labelled_pdf.predicted_category
    ).mean() > baseline + 0.3


def test_cuisine_falls_back_to_majority_class_without_informative_words(spark):
    labelled = [
        {"business_id": f"b{n}", "categories": "Restaurants, Thai"} for n in range(8)
    ]
    unlabelled = [
        {"business_id": name, "categories": "Restaurants"} for name in ("mute", "null")
    ]
    texts = {f"b{n}": [f"curry {n}"] for n in range(8)} | {
        "mute": ["?!"],
        "null": [None],
    }
    for businesses, expected in [(labelled + unlabelled, "Thai"), (unlabelled, None)]:
        businesses_df = table(spark, "businesses", businesses)
        result_df = suggest_cuisines(businesses_df, create_reviews_df(spark, texts))
        assert_rows_equal(
            result_df.where(col("known_category").isNull()), [("mute", None, expected)]
        )


def test_recovers_synthetic_themes(spark, stop_words):
    rng = random.Random(3)
    theme_counts = {"bread, rice, soup": 200, "garage, lot, ramp": 100}
    texts = [
        " and ".join(
            f"the {word} was lovely" for word in rng.choices(vocab.split(", "), k=5)
        )
        for vocab, count in theme_counts.items()
        for _ in range(count)
    ]
    df = create_reviews_df(spark, {"b": [*texts, "", "lovely", None]})
    themes = discover_themes(df, stop_words, themes=2, words_per_theme=3).collect()
    top_words = [
        ", ".join(sorted((row.leading_words or "").split(", "))) for row in themes
    ]
    assert dict(
        zip(top_words, (row.review_count for row in themes))
    ) == theme_counts | {"": 2}
    assert sum(row.review_share for row in themes) == pytest.approx(1)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rerun_df = discover_themes(
            df.repartition(3), stop_words, themes=2, words_per_theme=3
        )
    assert sorted(rerun_df.collect()) == sorted(themes)


def test_discovers_theme_outside_20k_most_frequent_words(spark, stop_words):
    rng = random.Random(4)

    def make_texts(prefix, vocab_size, frequency):
        phrases = [f"the {prefix}{i}" for i in range(vocab_size)] * frequency
        rng.shuffle(phrases)
        return [
            " ".join(phrases[start : start + 40])
            for start in range(0, len(phrases), 40)
        ]

    df = create_reviews_df(
        spark, {"b": make_texts("common", 20_040, 5) + make_texts("rare", 10_000, 4)}
    )
    themes = discover_themes(df, stop_words, themes=2, words_per_theme=1).collect()
    theme_counts = {
        row.leading_words.rstrip("0123456789"): row.review_count for row in themes
    }
    assert theme_counts == {"common": 2505, "rare": 1000}


def test_theme_fit_iterations_do_not_shuffle_reviews(
    spark, stop_words, written_plans, monkeypatch
):
    texts = (
        ["the soup, the rice"] * 9 + ["the lot, the ramp"] * 6 + ["the rice, the lot"]
    )
    df = create_reviews_df(spark, {"b": texts})
    themes = discover_themes(df, stop_words, themes=2, words_per_theme=2).collect()
    step_plans = [plan for plan in written_plans if "lifts#" in plan]
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?)\)", "".join(step_plans))
    assert len(step_plans) >= 3 and set(re.findall(r"(\w+)#", " ".join(shuffles))) == {
        "word_id"
    }
    monkeypatch.setattr("aftertaste.models.themes._USES_PER_BLOCK", 3)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            discover_themes(df, stop_words, themes=2, words_per_theme=2), themes
        )


def test_sample_themes_separate_food_and_service(spark, sample_dir):
    themes = words.review_theme_discovery(spark, sample_dir).collect()
    count_sql = "SELECT count(DISTINCT review_id) FROM reviews WHERE text IS NOT NULL"
    assert [(sum(row.review_count for row in themes),)] == run_sql(
        sample_dir, count_sql
    )[1]
    top_words = [
        set(row.leading_words.split(", ")) for row in themes if row.leading_words
    ]
    assert any(
        {"food", "soup"} <= word_set and "service" not in word_set
        for word_set in top_words
    )
    assert any(
        {"service", "staff"} <= word_set and "food" not in word_set
        for word_set in top_words
    )


def test_aspect_sentiment_is_scored_per_sentence(spark, lexicon, stop_words):
    texts = [
        "The food was fresh. The waiter was rude!\nThe food wasn't very fresh",
        "Top-notch coffee and food; cold. The value",
        None,
        "",
    ]
    assert_rows_equal(
        summarize_aspects(create_reviews_df(spark, {"b": texts}), lexicon, stop_words),
        [
            ("b", "food", 3, 2, 1, 1 / 3, "positive"),
            ("b", "service", 1, 0, 1, -1.0, "negative"),
            ("b", "drinks", 1, 1, 0, 1.0, "positive"),
            ("b", "price", 1, 0, 0, 0.0, "neutral"),
        ],
    )


def test_aspect_words_are_learned_from_cooccurrence(spark, lexicon, stop_words):
    text = "The food and soup today, fresh. The waiter and host today. The price today."
    sentences_df = split_sentences(create_reviews_df(spark, {"b": [text] * 20}))
    learned_df = learn_aspect_words(sentences_df, lexicon, stop_words).dropna()
    evidence = "sentences", 20, 3.0
    assert_rows_equal(
        learned_df, [("soup", "food", *evidence), ("host", "service", *evidence)]
    )


def test_learns_relevant_words_for_every_aspect_in_sample(spark, sample_dir):
    vocab = dict(
        words.aspect_vocabulary(spark, sample_dir).select("word", "aspect").collect()
    )
    assert vocab.items() >= {
        ("soup", "food"),
        ("tea", "drinks"),
        ("host", "service"),
        ("coupon", "price"),
        ("patio", "ambience"),
        ("booking", "waiting"),
        ("driver", "delivery"),
        ("entrance", "location"),
    }


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    _, reviews = run_sql(
        sample_dir,
        f"""SELECT user_id, business_id, stars > 3, md5('1234:' || review_id) < '8'
            FROM {DISTINCT_RESTAURANT_REVIEWS} WHERE user_id IS NOT NULL""",
    )
    seen = {(user, business) for user, business, _, is_train in reviews if is_train}
    relevant = {
        (user, business)
        for user, business, liked, is_train in reviews
        if liked and not is_train
    }
    likes = Counter(
        business for _, business, liked, is_train in reviews if liked and is_train
    )
    most_liked = sorted(likes, key=lambda business: (-likes[business], business))
    users = {user for user, _ in seen}
    unseen = (
        [(user, item) for item in most_liked if (user, item) not in seen]
        for user in users
    )
    baseline_hits = sum(len(relevant.intersection(pairs[:10])) for pairs in unseen)

    results = predictions.restaurant_recommendations(spark, sample_dir).collect()
    pairs = {(user, business) for user, business, _ in results}
    assert len(pairs) == len(results) and not pairs & seen
    assert sorted((user, rank) for user, _, rank in results) == sorted(
        product(users, range(1, 11))
    )
    assert len(pairs & relevant) >= 1.1 * baseline_hits


def test_recommends_all_unreviewed_restaurants_when_few_remain(spark):
    listings = [{"business_id": str(i), "state": "CA"} for i in range(30)]
    reviews = [{"user_id": "u", "business_id": str(i)} for i in range(28)]
    result_df = recommend(
        table(spark, "businesses", listings), table(spark, "reviews", reviews * 2)
    )
    assert_rows_equal(result_df, [("u", "28", 1), ("u", "29", 2)])


def test_aspect_summary_covers_restaurants_only(spark, odd_dir):
    summary = words.aspect_sentiment_summary(spark, odd_dir).collect()
    _, restaurants = run_sql(odd_dir, f"SELECT business_id FROM {RESTAURANTS}")
    assert summary and {(row.business_id,) for row in summary} <= set(restaurants)
    assert len({(row.business_id, row.aspect) for row in summary}) == len(summary)
