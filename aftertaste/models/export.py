"""Export the sentiment classifier as a plain MLlib pipeline, for use without this library."""

from __future__ import annotations

from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from aftertaste.folders import HadoopDirectory
from aftertaste.models.features import Featurizer, labelled, train_test_split
from aftertaste.workspace import temporary_tables


def export_classifier(
    reviews: DataFrame, model_path: str, featurizer: Featurizer
) -> DataFrame:
    """Fit on half of ``reviews`` (stars, text) and save a model for ``PipelineModel.load``.

    The split is keyed on text, so duplicate texts land in the same set. Returns each distinct text
    and label in the test set with its ``row_count`` and the reloaded model's ``prediction``. If the
    training set lacks either label, nothing is saved and the predictions are null.
    """
    training, test = train_test_split(
        labelled(reviews).select("text", "label"), key="text"
    )
    test = test.groupBy("text", "label").agg(count("*").alias("row_count"))
    model = _fit_pipeline(training, featurizer)
    if model is None:
        return test.withColumn("prediction", lit(None).cast("double"))
    _replace_saved_model(reviews.sparkSession, model, str(model_path).rstrip("/"))
    return (
        PipelineModel.load(str(model_path))
        .transform(test)
        .select(*test.columns, "prediction")
    )


def _fit_pipeline(training: DataFrame, featurizer: Featurizer) -> PipelineModel | None:
    stop_word_params = {"stopWords": list(featurizer.stop_words), "locale": "en_US"}
    feature_stages = [
        Tokenizer(inputCol="text", outputCol="tokens"),
        StopWordsRemover(inputCol="tokens", outputCol="terms", **stop_word_params),
        HashingTF(
            inputCol="terms", outputCol="term_counts", numFeatures=featurizer.buckets
        ),
    ]
    with temporary_tables(training.sparkSession) as store:
        counts = PipelineModel(feature_stages).transform(training)
        counts = store(counts.select("label", "term_counts"))
        if counts.select("label").distinct().count() < 2:
            return None
        estimators = [IDF(inputCol="term_counts", outputCol="features"), NaiveBayes()]
        return PipelineModel(
            [*feature_stages, *Pipeline(stages=estimators).fit(counts).stages]
        )


def _replace_saved_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save to a staging path, then rename it to ``path``. Back up any old model for rollback."""
    parent_path, slash, name = path.rpartition("/")
    parent = HadoopDirectory(spark, parent_path + slash or ".")
    suffix = uuid4().hex
    existing_entries = (
        HadoopDirectory(spark, path).names() if parent.contains(name) else None
    )
    if existing_entries and "metadata" not in existing_entries:
        raise FileExistsError(f"{path} holds something other than an MLlib model")
    model.save(f"{path}.new-{suffix}")
    if existing_entries is not None:
        parent.rename(name, f"{name}.replaced-{suffix}")
    parent.rename(f"{name}.new-{suffix}", name)
