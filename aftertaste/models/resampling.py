"""Cross-validation and backtesting, evaluating many classifiers at once on held-out data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    year,
)

from aftertaste.functions.ratings import assign_fold
from aftertaste.models.features import Featurizer
from aftertaste.models.naive_bayes import (
    COUNT_COLUMNS,
    HashedFeatures,
    count_features,
    predict_label,
    compute_feature_weights,
)
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.sizing import FIXED_TABLE_BYTES
from aftertaste.workspace import materialize


def cross_validate(
    rows: DataFrame,
    featurizer: Featurizer,
    smoothings: Sequence[float] = (0.1, 1.0, 10.0),
    num_folds: int = 4,
) -> DataFrame:
    """Return the k-fold cross-validation accuracy on labelled rows for each smoothing value.

    ``is_best`` marks the most accurate value, with ties going to the smallest.
    """
    smoothings = sorted({float(value) for value in smoothings})
    evaluator = _HoldoutEvaluator(
        rows.withColumn("part", assign_fold("review_id", num_folds)), featurizer
    )
    feature_window = Window.partitionBy("feature")
    models = evaluator.models(
        lambda count_col: F.sum(count_col).over(feature_window) - col(count_col)
    )
    accuracies = array(*[_accuracy(i) for i in range(len(smoothings))])
    results = evaluator.outcomes(models, smoothings).agg(accuracies.alias("accuracies"))
    best_index = coalesce(
        array_position("accuracies", array_max("accuracies")) - 1, lit(0)
    )
    return results.select("*", posexplode("accuracies").alias("at", "accuracy")).select(
        get(lit(smoothings), "at").alias("smoothing"),
        "accuracy",
        (col("at") == best_index).alias("is_best"),
    )


def backtest_by_year(
    rows: DataFrame, featurizer: Featurizer, smoothing: float = 1.0
) -> DataFrame:
    """Return each year's accuracy using a model trained on all earlier years.

    Years whose training data lacks either label are omitted.
    """
    dated = rows.filter(col("review_date").isNotNull()).withColumn(
        "part", year("review_date")
    )
    evaluator = _HoldoutEvaluator(dated, featurizer)
    cumulative_window = Window.partitionBy("feature").orderBy("part")
    models = evaluator.models(
        lambda count_col: F.sum(count_col).over(cumulative_window) - col(count_col)
    )
    train_counts = models.filter(
        (col("feature") == HashedFeatures.marker)
        & (col("negative_count") > 0)
        & (col("positive_count") > 0)
    ).select("part", col("document_frequency").alias("train_rows"))
    test_metrics = (
        evaluator.outcomes(models, [smoothing])
        .groupBy("part")
        .agg(count("*").alias("test_rows"), _accuracy(0).alias("accuracy"))
    )
    return train_counts.join(test_metrics, "part").withColumnRenamed(
        "part", "review_year"
    )


class _HoldoutEvaluator:
    """Evaluates each fold (``part``) of the labelled rows with a model trained on other folds.

    Texts are hashed, counted and scored once, regardless of the number of models.
    """

    def __init__(self, rows: DataFrame, featurizer: Featurizer):
        self.features = HashedFeatures(featurizer)
        packed = self.features.pack(rows, "part", "label")
        indexed = materialize(packed.withColumn("row", monotonically_increasing_id()))
        self.uses = self.features.unpack(indexed)

    def models(self, sum_training_counts: Callable[[str], Column]) -> DataFrame:
        """Return each fold's training statistics, combining folds with ``sum_training_counts``."""
        fold_stats = materialize(count_features(self.uses, ["part"]))
        # A model's totals need every feature, including those absent from its held-out fold.
        folds = fold_stats.agg(collect_set("part")).scalar()
        features = fold_stats.select("feature").distinct().withColumn("parts", folds)
        grid = features.select("feature", explode("parts").alias("part"))
        dense_stats = grid.join(fold_stats, ["feature", "part"], "left").fillna(0)
        totals = [sum_training_counts(name).alias(name) for name in COUNT_COLUMNS]
        is_used = (col("document_frequency") > 0).alias("is_used")
        return materialize(dense_stats.select("part", "feature", is_used, *totals))

    def outcomes(self, models: DataFrame, smoothings: Sequence[float]) -> DataFrame:
        """Return an ``is_right`` array per row, flagging correct predictions by smoothing value."""
        variants = models.select(
            "*", posexplode(lit(smoothings)).alias("at", "smoothing")
        )
        weights = compute_feature_weights(
            variants, self.features, col("smoothing"), ["part", "at"]
        )
        margin_cols = [str(i) for i in range(len(smoothings))]
        margins = materialize(
            weights.filter("is_used")
            .groupBy("part", "feature")
            .pivot("at", margin_cols)
            .sum("margin")
        )
        scored = lookup_join(
            self.uses, margins, ["part", "feature"], "inner", FIXED_TABLE_BYTES
        )
        is_correct = [
            predict_label(F.sum(col("term_count") * col(name))) == col("label")
            for name in margin_cols
        ]
        return scored.groupBy("row", "part", "label").agg(
            array(*is_correct).alias("is_right")
        )


def _accuracy(smoothing_index: int) -> Column:
    """Return an aggregate for the accuracy of the smoothing value at ``smoothing_index``."""
    return avg(col("is_right")[smoothing_index].cast("double"))
