"""Linear models that predict a calibrated sentiment probability or star rating from review text."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    xxhash64,
)

from aftertaste.functions.text import words_with_negation
from aftertaste.models.features import Featurizer
from aftertaste.workspace import temporary_tables

# Kept moderate because every optimizer iteration aggregates one gradient of this length per task.
NUM_FEATURES = 2**16

MIN_STARS, MAX_STARS = 1.0, 5.0

# One fold of the training texts is held out to tune the regularization penalty.
_VALIDATION_FOLDS = 4

# Adds an ``estimate`` column to a DataFrame with a ``features`` column.
_Predictor = Callable[[DataFrame], DataFrame]


class NotConverged(RuntimeError):
    """Raised when a fit reaches the iteration limit before converging."""


@dataclass(frozen=True)
class Optimizer:
    """Fits an estimator until its loss converges within ``tolerance``, failing at ``max_steps``."""

    tolerance: float = 1e-4
    max_steps: int = 1000

    def fit(self, estimator: type, examples: DataFrame, penalty: float):
        params = {"standardization": False, "aggregationDepth": 3, "regParam": penalty}
        model = estimator(maxIter=self.max_steps, tol=self.tolerance, **params).fit(
            examples
        )
        if model.summary.totalIterations >= self.max_steps:
            raise NotConverged(
                f"{estimator.__name__} needs more than {self.max_steps} steps"
            )
        return model


def positive_probability(
    training: DataFrame,
    rows: DataFrame,
    featurizer: Featurizer,
    penalties: Sequence[float] = (0.1, 1.0),
    optimizer: Optimizer = Optimizer(),
) -> DataFrame:
    """Fit logistic regression on ``training``; add ``probability`` and ``prediction`` to ``rows``.

    Naive Bayes treats correlated words as independent and is overconfident, whereas this model's
    output can be used as a probability. The penalty is selected from ``penalties`` on a validation
    split of ``training``. It is relative to the summed loss, so its effect shrinks with more rows.
    """

    def fit(examples: DataFrame, penalty: float) -> _Predictor:
        count, positive_count = examples.agg(
            F.count("*"), count_if(col("label") == 1)
        ).first()
        if positive_count in (0, count):
            return _constant_predictor((positive_count + 1) / (count + 2))
        model = optimizer.fit(LogisticRegression, examples, penalty / count)
        probability = vector_to_array(col("probability"))[1]
        return lambda df: model.transform(df).withColumn("estimate", probability)

    scored = _tune_and_predict(training, "label", rows, featurizer, fit, penalties)
    scored = scored.select(*rows.columns, col("estimate").alias("probability"))
    return scored.withColumn("prediction", (col("probability") > 0.5).cast("double"))


def predict_stars(
    training: DataFrame,
    rows: DataFrame,
    featurizer: Featurizer,
    penalties: Sequence[float] = (1.0, 10.0),
    optimizer: Optimizer = Optimizer(),
) -> DataFrame:
    """Fit ridge regression on ``training``; add ``predicted_stars``, from 1 to 5, to ``rows``."""

    def fit(examples: DataFrame, penalty: float) -> _Predictor:
        count, min_label, max_label = examples.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return _constant_predictor(
                min_label if count else (MIN_STARS + MAX_STARS) / 2
            )
        model = optimizer.fit(LinearRegression, examples, penalty / count)
        return model.setPredictionCol("estimate").transform

    scored = _tune_and_predict(training, "stars", rows, featurizer, fit, penalties)
    clipped = least(greatest("estimate", lit(MIN_STARS)), lit(MAX_STARS))
    return scored.select(*rows.columns, clipped.alias("predicted_stars"))


def _tune_and_predict(
    training: DataFrame,
    target_col: str,
    rows: DataFrame,
    featurizer: Featurizer,
    fit: Callable[[DataFrame, float], _Predictor],
    penalties: Sequence[float],
) -> DataFrame:
    """Select the penalty by validation MSE, refit on all of ``training`` and score ``rows``."""
    is_validation = (xxhash64("text") % _VALIDATION_FOLDS == 0).alias("validates")
    examples = _with_features(training, featurizer)
    with temporary_tables(training.sparkSession) as store:
        examples = store(
            examples.select(col(target_col).alias("label"), "features", is_validation)
        )

        def compute_mse(penalty: float) -> float:
            scored = fit(examples.filter("NOT validates"), penalty)(
                examples.filter("validates")
            )
            return scored.selectExpr("avg(pow(estimate - label, 2))").first()[0] or 0.0

        penalty = (
            min(penalties, key=compute_mse) if len(penalties) > 1 else penalties[0]
        )
        return fit(examples, penalty)(_with_features(rows, featurizer))


def _constant_predictor(value: float) -> _Predictor:
    return lambda rows: rows.withColumn("estimate", lit(value))


def _with_features(rows: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Add binary bag-of-words ``features``, treating negated words as separate terms.

    Vectors are L2-normalized so that long texts do not dominate.
    """
    words = featurizer.drop_stop_words(words_with_negation(coalesce("text", lit(""))))
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_present", numFeatures=NUM_FEATURES, binary=True
    )
    normalizer = Normalizer(inputCol="_present", outputCol="features")
    return normalizer.transform(hashing_tf.transform(rows.withColumn("_words", words)))
