"""Training, inference, inspection and evaluation for the sentiment classifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from aftertaste.folders import join_path
from aftertaste.functions.ratings import in_training_split
from aftertaste.models import evaluation, resampling
from aftertaste.models.explanation import VocabularyModel
from aftertaste.models.export import export_classifier
from aftertaste.models.features import (
    Featurizer,
    describe_terms,
    labelled,
    train_test_split,
)
from aftertaste.models.sentiment import SentimentModel, load_classifier
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.operators.lexicon import Lexicon
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.sources import schemas
from aftertaste.sources.files import from_texts, read_json_lines
from aftertaste.sources.tables import Tables
from aftertaste.workspace import resolve_output_folder, create_scratch_folder


def train_from_files(
    spark: SparkSession,
    reviews_path: str,
    model_path: str,
    stop_words: DataFrame | None = None,
) -> DataFrame:
    """Fit the classifier on half of the reviews in JSON Lines files and save it at ``model_path``.

    Returns one row with the train/test split statistics and the saved model's test accuracy.
    Reviews without an id use their text as the split key. ``stop_words`` defaults to Spark's list.
    """
    reviews = read_json_lines(spark, reviews_path, schemas.REVIEW)
    train_df, _ = train_test_split(labelled(reviews))
    model = SentimentModel.fit(train_df, Featurizer.with_stop_words(stop_words)).save(
        model_path
    )
    return evaluation.training_report(model, reviews)


def predict_texts(
    spark: SparkSession, model_path: str, texts: DataFrame | Sequence[str | None]
) -> DataFrame:
    """Add a saved model's ``prediction`` to a DataFrame with a ``text`` column or a few strings."""
    texts_df = texts if isinstance(texts, DataFrame) else from_texts(spark, texts)
    return (
        load_classifier(spark, model_path)
        .predict(texts_df)
        .select(*texts_df.columns, "prediction")
    )


def get_or_train_model_path(tables: Tables, model_path: str | None) -> str:
    """Return ``model_path`` if given; otherwise train a model and return its scratch path."""
    if model_path is None:
        model_path = create_scratch_folder(tables.spark)
        _fit(tables).save(model_path)
    return model_path


def sentiment_train(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Label and split the reviews, then fit the classifier, save it and measure its accuracy."""
    tables = Tables(spark, data_dir)
    model = _fit(tables).save(resolve_output_folder(spark, model_path))
    return evaluation.training_report(model, repartition_if_small(tables.reviews))


def sentiment_model_export(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train on stars and text alone, and save a model that any Spark installation can load."""
    tables = Tables(spark, data_dir)
    path = model_path or join_path(create_scratch_folder(spark), "model")
    reviews = repartition_if_small(tables.reviews).select("stars", "text")
    return export_classifier(reviews, path, _build_featurizer(tables))


def sentiment_predict(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Classify each unrated text as positive (1.0) or negative (0.0) with a saved model."""
    tables = Tables(spark, data_dir)
    texts = repartition_if_small(tables.unrated_texts).select("text_id", "text")
    return predict_texts(spark, get_or_train_model_path(tables, model_path), texts)


def restaurant_predicted_sentiment(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each restaurant's listed rating and share of unrated texts predicted positive."""
    tables = Tables(spark, data_dir)
    texts = repartition_if_small(tables.unrated_texts).filter(col("text").isNotNull())
    positive_shares = (
        predict_texts(spark, get_or_train_model_path(tables, model_path), texts)
        .groupBy("business_id")
        .agg(count("*").alias("text_count"), avg("prediction").alias("positive_share"))
    )
    restaurants = select_restaurants(tables.businesses).withColumnRenamed(
        "stars", "avg_star"
    )
    return restaurants.select("business_id", "category", "avg_star").join(
        positive_shares, "business_id"
    )


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's rating-based label and train/test assignment."""
    unique_reviews = deduplicate_reviews(
        labelled(Tables(spark, data_dir).reviews), "label"
    )
    return unique_reviews.withColumn("is_train", in_training_split("review_id"))


def classifier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's terms after the classifier's tokenization and stop word removal."""
    tables = Tables(spark, data_dir)
    unique_reviews = deduplicate_reviews(
        tables.reviews.filter(col("text").isNotNull()), "text"
    )
    return describe_terms(unique_reviews, _build_featurizer(tables))


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's document frequency and IDF in the training split."""
    terms = _fit_vocabulary(Tables(spark, data_dir)).terms()
    return terms.select("term", "document_frequency", "idf")


def hashed_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse hashed TF-IDF features, one row per labelled review and non-empty bucket."""
    tables = Tables(spark, data_dir)
    return _fit(tables).tf_idf(
        deduplicate_reviews(labelled(tables.reviews), "text"), "review_id"
    )


def sentiment_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training term's log probability per label, to explain the classifier."""
    return _fit_vocabulary(Tables(spark, data_dir)).terms().drop("idf")


def sentiment_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out reviews for both labels using an explicit vocabulary, for error analysis."""
    tables = Tables(spark, data_dir)
    return _fit_vocabulary(tables).score(_test_split(tables), "label")


def sentiment_errors_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's held-out prediction counts and accuracy per star rating."""
    tables = Tables(spark, data_dir)
    return evaluation.accuracy_by_star(_fit(tables).predict(_test_split(tables)))


def sentiment_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out precision and recall per label.

    Accuracy alone can mask poor performance on negative reviews.
    """
    tables = Tables(spark, data_dir)
    return evaluation.metrics_by_label(_fit(tables).predict(_test_split(tables)))


def contradicted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out reviews whose rating conflicts with both the classifier and the lexicon."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words)
    return evaluation.find_label_conflicts(
        _fit(tables).predict(_test_split(tables)), lexicon
    )


def lexicon_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate classifier and lexicon predictions on the held-out reviews."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words)
    return evaluation.compare_with_lexicon(
        _fit(tables).predict(_test_split(tables)), lexicon
    )


def sentiment_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the smoothing parameter over 0.1, 1 and 10 with four-fold cross-validation."""
    tables = Tables(spark, data_dir)
    return resampling.cross_validate(
        labelled(repartition_if_small(tables.reviews)), _build_featurizer(tables)
    )


def sentiment_yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the classifier on each year after retraining it on all earlier years."""
    tables = Tables(spark, data_dir)
    return resampling.backtest_by_year(
        labelled(repartition_if_small(tables.reviews)), _build_featurizer(tables)
    )


def _build_featurizer(tables: Tables) -> Featurizer:
    return Featurizer.with_stop_words(tables.stop_words)


def _train_split(tables: Tables) -> DataFrame:
    return train_test_split(labelled(repartition_if_small(tables.reviews)))[0]


def _test_split(tables: Tables) -> DataFrame:
    return train_test_split(labelled(repartition_if_small(tables.reviews)))[1]


def _fit(tables: Tables) -> SentimentModel:
    return SentimentModel.fit(_train_split(tables), _build_featurizer(tables))


def _fit_vocabulary(tables: Tables) -> VocabularyModel:
    return VocabularyModel(_train_split(tables), _build_featurizer(tables))
