"""Classifier evaluation on held-out reviews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from aftertaste.functions.ratings import POSITIVE, label, polarity, verdict
from aftertaste.models.features import is_labelled, trains
from aftertaste.models.naive_bayes import predict_label
from aftertaste.models.sentiment import SentimentModel
from aftertaste.operators.lexicon import Lexicon, score_reviews


def accuracy(prediction: Column) -> Column:
    """Return an aggregate for the fraction of predictions matching ``label`` (null if no rows)."""
    return avg((prediction == col("label")).cast("double"))


def training_report(model: SentimentModel, reviews: DataFrame) -> DataFrame:
    """Return one row with the split sizes, test accuracy and majority-class baseline.

    Runs in a single pass and scores only the test texts.
    """
    is_test = is_labelled() & ~trains()
    split_df = reviews.select(
        (is_labelled() & trains()).alias("trains"),
        when(is_test, label(col("stars"))).alias("label"),
        when(is_test, col("text")).alias("text"),
    )
    positive_count = F.sum("label")
    majority_count = greatest(positive_count, count("label") - positive_count)
    return model.predict(split_df).agg(
        count_if("trains").alias("train_rows"),
        count("label").alias("test_rows"),
        count_if(~col("trains") & col("label").isNull()).alias("skipped_rows"),
        accuracy(col("prediction")).alias("accuracy"),
        try_divide(majority_count, count("label")).alias("majority_share"),
    )


def compare_models(models: Mapping[str, SentimentModel], test: DataFrame) -> DataFrame:
    """Return each model's accuracy on the same labelled test set, hashing the texts only once."""
    featurizers = {model.featurizer for model in models.values()}
    if len(featurizers) != 1:
        raise ValueError("The models must prepare text in the same way")
    df = featurizers.pop().with_term_counts(test).select("label", "term_counts")
    results = []
    for i, (name, model) in enumerate(models.items()):
        df = model.with_margin(df, f"margin_{i}")
        results.append(
            struct(
                lit(name).alias("model_name"),
                lit(model.training_rows).cast("long").alias("train_rows"),
                count("*").alias("test_rows"),
                accuracy(predict_label(col(f"margin_{i}"))).alias("accuracy"),
            )
        )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def accuracy_by_star(predictions: DataFrame) -> DataFrame:
    """Return the row count, positive prediction count and accuracy for each star rating."""
    return predictions.groupBy(col("stars").alias("review_star")).agg(
        count("*").alias("test_rows"),
        count_if(col("prediction") == 1).alias("predicted_positive"),
        accuracy(col("prediction")).alias("accuracy"),
    )


def metrics_by_label(predictions: DataFrame) -> DataFrame:
    """Return the support, prediction count, precision, recall and F1 for each label."""

    def build_metrics(label_value: int) -> Column:
        has_label = col("label") == label_value
        is_predicted = col("prediction") == label_value
        actual = count_if(has_label)
        predicted = count_if(is_predicted)
        true_positives = count_if(has_label & is_predicted)
        return struct(
            lit(label_value).alias("label"),
            actual.alias("test_rows"),
            predicted.alias("predicted_rows"),
            try_divide(true_positives, predicted).alias("precision"),
            try_divide(true_positives, actual).alias("recall"),
            try_divide(2 * true_positives, actual + predicted).alias("f1"),
        )

    return predictions.agg(
        array(build_metrics(0), build_metrics(1)).alias("both")
    ).select(inline("both"))


def find_label_conflicts(predictions: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return reviews where both the classifier and the lexicon contradict the star rating.

    Either signal alone produces too many false positives to be useful.
    """
    stars = col("stars")
    star_polarity = polarity(col("stars"))
    flagged = predictions.withColumn(
        "doubted", (star_polarity == POSITIVE) != (col("prediction") == 1)
    )
    # Null out unflagged texts to skip scoring them. A filter would evaluate the prediction twice.
    masked = flagged.withColumn("text", when(col("doubted"), col("text")))
    scores = score_reviews(masked, lexicon, "business_id", "stars")
    return scores.filter(polarity(col("score"), pivot=0) != star_polarity).select(
        "review_id",
        "business_id",
        stars.alias("review_star"),
        "positive_hits",
        "negative_hits",
    )


def compare_with_lexicon(predictions: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count review rows by label, classifier prediction and lexicon sentiment."""
    scores = score_reviews(predictions, lexicon, "label", "prediction")
    lexicon_sentiment = verdict(col("score"), pivot=0).alias("word_verdict")
    return scores.groupBy("label", "prediction", lexicon_sentiment).agg(
        F.sum("copies").alias("review_count")
    )
