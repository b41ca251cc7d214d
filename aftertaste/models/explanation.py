"""Naive Bayes over an explicit vocabulary, with interpretable weights and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from aftertaste.models.features import Featurizer
from aftertaste.models.naive_bayes import (
    COUNT_COLUMNS,
    TermFeatures,
    count_features,
    predict_label,
    compute_feature_weights,
)
from aftertaste.operators.lexicon import match_vocabulary
from aftertaste.workspace import materialize


class VocabularyModel:
    """A model with one row of weights per term, kept distributed because it grows with the data."""

    def __init__(
        self, training: DataFrame, featurizer: Featurizer, smoothing: float = 1.0
    ):
        self._features = TermFeatures(featurizer)
        statistics = materialize(count_features(self._features.uses(training, "label")))
        self._weights = compute_feature_weights(statistics, self._features, smoothing)

    def terms(self) -> DataFrame:
        """Return each ``term``'s document frequency, IDF and per-label log probabilities."""
        return self._weights.filter(col("feature") != self._features.marker).select(
            col("feature").alias("term"),
            "document_frequency",
            "idf",
            "log_negative",
            "log_positive",
        )

    def score(self, reviews: DataFrame, *keep_cols: str) -> DataFrame:
        """Return both log scores and the prediction, one row per review. Unknown terms add 0."""
        weights = materialize(self._weights.drop(*COUNT_COLUMNS, "margin"))
        terms = self._features.uses(reviews, "review_id", *keep_cols)
        weighted_terms = match_vocabulary(terms, weights, "feature")
        row_count = count_if(col("feature") == self._features.marker)

        def compute_score(label_name: str) -> Column:
            return (F.sum(col("idf") * col(f"log_{label_name}")) / row_count).alias(
                f"score_{label_name}"
            )

        scores = weighted_terms.groupBy("review_id", *keep_cols).agg(
            compute_score("negative"), compute_score("positive")
        )
        margin = col("score_positive") - col("score_negative")
        return scores.withColumn("prediction", predict_label(margin))
