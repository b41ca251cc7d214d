"""Sentiment classifier using hashed TF-IDF features and multinomial Naive Bayes."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    struct,
    unwrap_udt,
    when,
)

from aftertaste.folders import HadoopDirectory
from aftertaste.models.features import Featurizer
from aftertaste.models.naive_bayes import (
    COUNT_COLUMNS,
    HashedFeatures,
    adjust_statistics,
    count_features,
    predict_label,
    compute_feature_weights,
)
from aftertaste.sinks.versions import Version, VersionedFolder
from aftertaste.workspace import cached

# Sentinel feature ID for all hash buckets absent from the training data.
_UNSEEN = -2


@dataclass(frozen=True)
class _Coefficients:
    """Model coefficients per hash bucket. Their size is independent of the training data."""

    idf: DenseVector
    margin: DenseVector
    prior_margin: float
    training_rows: int


@dataclass(frozen=True)
class SentimentModel:
    """Equivalent of an MLlib Tokenizer, StopWordsRemover, HashingTF, IDF and NaiveBayes pipeline.

    It trains in one pass instead of two, supports incremental updates without the original training
    data, and accepts null text and training data with a missing label. See :mod:`.naive_bayes`.
    """

    featurizer: Featurizer
    statistics: DataFrame
    smoothing: float = 1.0

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        featurizer: Featurizer,
        smoothing: float = 1.0,
        text_col: str = "text",
    ) -> SentimentModel:
        """Fit on ``text_col`` and ``label``. The data is read when the model is saved or used."""
        if smoothing <= 0:
            raise ValueError(f"smoothing must be positive, not {smoothing}")
        return cls(featurizer, _count(train_df, featurizer, text_col), smoothing)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, number: int | None = None
    ) -> SentimentModel:
        """Load model version ``number`` (1-based) from ``path``, defaulting to the latest."""
        folder = VersionedFolder(spark, path)
        version = folder.published() if number is None else folder.numbered(number)
        settings = version.details
        schema = ", ".join(
            ["feature int", *[f"{name} bigint" for name in COUNT_COLUMNS]]
        )
        statistics = spark.read.schema(schema).parquet(folder.path_of(version.parts[0]))
        featurizer = Featurizer(tuple(settings["stop_words"]), settings["buckets"])
        return cls(featurizer, statistics, settings["smoothing"])

    def save(self, path: str, source_version: int | None = None) -> SentimentModel:
        """Atomically replace the model and featurizer settings at ``path``, then reload them."""
        spark = self.statistics.sparkSession
        folder = VersionedFolder(spark, path)
        number = folder.latest().number + 1
        part = folder.new_part()
        self.statistics.write.parquet(folder.path_of(part))
        settings = {**asdict(self.featurizer), "smoothing": self.smoothing}
        folder.publish(Version(number, [part], source_version, settings))
        return self.load(spark, path)

    def updated(
        self, added: DataFrame, removed: DataFrame, text_col: str = "text"
    ) -> SentimentModel:
        """Return a model identical to a full refit with ``added`` and without ``removed`` rows."""
        statistics = adjust_statistics(
            self.statistics,
            _count(added, self.featurizer, text_col),
            _count(removed, self.featurizer, text_col),
        )
        return replace(self, statistics=statistics)

    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``margin`` (log odds) and ``prediction`` (1.0 or 0.0), both null for null text.

        Scoring requires no shuffle, so this also works on streaming DataFrames.
        """
        scored = self.with_margin(
            self.featurizer.with_term_counts(df, text_col), "margin"
        )
        scored = scored.withColumn(
            "margin", when(col(text_col).isNotNull(), col("margin"))
        )
        return scored.withColumn("prediction", predict_label(col("margin"))).drop(
            "term_counts"
        )

    def with_margin(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add log odds as ``output_col``. The input must have this model's ``term_counts``."""
        prior = lit(self._coefficients.prior_margin)
        margin = aggregate(
            unwrap_udt("_scaled")["values"], prior, lambda acc, x: acc + x
        )
        return (
            _scale_features(features_df, self._coefficients.margin)
            .withColumn(output_col, margin)
            .drop("_scaled")
        )

    def tf_idf(
        self, df: DataFrame, *keep_cols: str, text_col: str = "text"
    ) -> DataFrame:
        """Return the ``term_count`` and TF-IDF ``weight`` per row and non-empty ``bucket``."""
        counts = unwrap_udt("term_counts")
        weights = unwrap_udt("_scaled")
        features_df = self.featurizer.with_term_counts(df, text_col)
        vectors = _scale_features(features_df, self._coefficients.idf).select(
            *keep_cols,
            counts["indices"].alias("bucket"),
            counts["values"].cast("array<bigint>").alias("term_count"),
            weights["values"].alias("weight"),
        )
        return vectors.select(
            *keep_cols, inline(arrays_zip("bucket", "term_count", "weight"))
        )

    @property
    def training_rows(self) -> int:
        return self._coefficients.training_rows

    @cached_property
    def _coefficients(self) -> _Coefficients:
        features = HashedFeatures(self.featurizer)
        unseen = self.statistics.sparkSession.range(1, numPartitions=1).select(
            lit(_UNSEEN).alias("feature"),
            *[lit(0).alias(name) for name in COUNT_COLUMNS],
        )
        with cached(self.statistics.unionByName(unseen)) as statistics:
            weights = compute_feature_weights(statistics, features, self.smoothing)
            arrow_table = weights.select(
                "feature", "document_frequency", "idf", "margin"
            ).toArrow()
        weights_pdf = arrow_table.to_pandas().set_index("feature")
        buckets_pdf = weights_pdf.reindex(np.arange(self.featurizer.buckets)).fillna(
            weights_pdf.loc[_UNSEEN]
        )
        return _Coefficients(
            idf=DenseVector(buckets_pdf["idf"].to_numpy()),
            margin=DenseVector(buckets_pdf["margin"].to_numpy()),
            prior_margin=float(weights_pdf["margin"].get(features.marker, 0.0)),
            training_rows=int(
                weights_pdf["document_frequency"].get(features.marker, 0)
            ),
        )


@dataclass(frozen=True)
class MllibModel:
    """Wrapper for a classifier trained and saved with MLlib. Its input column must be ``text``."""

    stages: PipelineModel

    def predict(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``prediction``. Null text, which would fail MLlib's tokenizer, yields null."""
        input_df = df.select(
            struct("*").alias("_row"), coalesce(text_col, lit("")).alias("text")
        )
        prediction = when(col("_row")[text_col].isNotNull(), col("prediction"))
        return self.stages.transform(input_df).select(
            "_row.*", prediction.alias("prediction")
        )


def load_classifier(spark: SparkSession, path: str) -> SentimentModel | MllibModel:
    """Load the classifier at ``path``, whether this library or MLlib saved it."""
    is_native_model = VersionedFolder(spark, path).latest().number > 0
    if not is_native_model and HadoopDirectory(spark, path).contains("stages"):
        return MllibModel(PipelineModel.load(path))
    return SentimentModel.load(spark, path)


def _count(df: DataFrame, featurizer: Featurizer, text_col: str) -> DataFrame:
    return count_features(HashedFeatures(featurizer).uses(df, "label", text=text_col))


def _scale_features(features_df: DataFrame, factors: DenseVector) -> DataFrame:
    scaler = ElementwiseProduct(
        scalingVec=factors, inputCol="term_counts", outputCol="_scaled"
    )
    return scaler.transform(features_df)
