"""Multinomial Naive Bayes on TF-IDF features, implemented as DataFrame aggregations.

A feature's IDF is the same in every row, so it can be applied after summing instead of before.
Training therefore needs only three counts per feature, from one pass over the texts::

    feature, document_frequency, negative_count, positive_count

These *statistics* are additive. A model is updated incrementally by adding the counts of new rows
and subtracting those of replaced ones, and all cross-validation or backtest models share one pass.

With ``N`` training rows, ``N_c`` of them with label ``c``, ``D`` features and smoothing ``a``::

    idf(t)      = ln((N + 1) / (df(t) + 1))
    S(c, t)     = count(c, t) * idf(t)
    log_c(t)    = ln((S(c, t) + a) / (sum of S(c, .) + a * D))
    score(d, c) = ln((N_c + a) / (N + 2 * a)) + sum over t of count(d, t) * idf(t) * log_c(t)

Every row also has one sentinel feature, the *marker*. Its statistics are ``N`` and ``N_c``, and its
weights are the log priors, so row counts and priors need no separate pass or table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count_if,
    inline_outer,
    lit,
    log,
    log1p,
    struct,
    when,
)

from aftertaste.models.features import Featurizer, vector_entries
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.keys import adjust_sums
from aftertaste.operators.sizing import FIXED_TABLE_BYTES
from aftertaste.operators.words import explode_occurrences

COUNT_COLUMNS = ("document_frequency", "negative_count", "positive_count")

# Score differences within this tolerance are rounding error. Such ties get the negative label.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class HashedFeatures:
    """Terms hashed into a fixed number of buckets, which bounds the model size."""

    featurizer: Featurizer
    marker = -1

    def feature_count(self) -> Column:
        return lit(self.featurizer.buckets)

    def uses(self, df: DataFrame, *keep_cols: str, text: str = "text") -> DataFrame:
        """Return the ``term_count`` for each input row and ``feature``, including the marker."""
        return self.unpack(self.pack(df, *keep_cols, text=text))

    def pack(self, df: DataFrame, *keep_cols: str, text: str = "text") -> DataFrame:
        """Pack each row's feature counts into an ``entries`` array, which is cheaper to store."""
        marker = struct(lit(self.marker).alias("feature"), lit(1.0).alias("term_count"))
        entries = concat(vector_entries("term_counts"), array(marker))
        return self.featurizer.with_term_counts(df, text).select(
            *keep_cols, entries.alias("entries")
        )

    @staticmethod
    def unpack(packed: DataFrame) -> DataFrame:
        # The array is never empty. inline_outer avoids an emptiness check that rehashes every text.
        occurrences = packed.select("*", inline_outer("entries")).drop("entries")
        return occurrences.withColumn("first_use", lit(True))


@dataclass(frozen=True)
class TermFeatures:
    """Unhashed term features. The model is interpretable but grows with the training vocabulary."""

    featurizer: Featurizer
    marker = " "

    def feature_count(self) -> Column:
        return count_if(col("feature") != self.marker)

    def uses(self, df: DataFrame, *keep_cols: str, text: str = "text") -> DataFrame:
        """Return one row per occurrence of a ``feature``, including the marker."""
        terms = array_append(self.featurizer.terms(text), self.marker)
        return explode_occurrences(df, terms, "feature", *keep_cols).withColumn(
            "term_count", lit(1.0)
        )


Features = HashedFeatures | TermFeatures


def count_features(occurrences: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate labelled occurrences into per-feature statistics, grouped by ``group_cols``."""
    count = col("term_count").cast("long")
    return occurrences.groupBy(*group_cols, "feature").agg(
        count_if("first_use").alias("document_frequency"),
        F.sum(count * (1 - col("label"))).alias("negative_count"),
        F.sum(count * col("label")).alias("positive_count"),
    )


def adjust_statistics(
    statistics: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update statistics incrementally, dropping features whose document frequency reaches zero."""
    updated = adjust_sums(statistics, added, removed, ["feature"])
    return updated.filter(col("document_frequency") > 0)


def compute_feature_weights(
    statistics: DataFrame,
    features: Features,
    smoothing: Column | float = 1.0,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``idf``, ``log_negative``, ``log_positive`` and ``margin`` to the statistics.

    ``margin`` is one occurrence's contribution to the positive score minus the negative score. Each
    ``group_cols`` group is a separate model. The statistics are read twice and should be
    materialized or cached.
    """
    totals = statistics.groupBy(*group_cols).agg(
        _aggregate_totals(features).alias("_all")
    )
    if group_cols:
        with_totals = lookup_join(
            statistics, totals, group_cols, broadcast_limit=FIXED_TABLE_BYTES
        )
    else:
        with_totals = statistics.withColumn("_all", totals.scalar())
    is_marker = col("feature") == features.marker
    total = col("_all")
    idf = log((total["rows"] + 1) / (col("document_frequency") + 1))

    def compute_log_probability(count_col: str) -> Column:
        tfidf_sum = (
            log(total["rows"] + 1) * total[count_col] - total[f"{count_col}_discount"]
        )
        likelihood = (col(count_col) * idf + smoothing) / (
            tfidf_sum + smoothing * total["features"]
        )
        prior = (col(count_col) + smoothing) / (total["rows"] + 2 * smoothing)
        return log(when(is_marker, prior).otherwise(likelihood))

    weighted = with_totals.withColumns(
        {
            "idf": when(is_marker, 1.0).otherwise(idf),
            "log_negative": compute_log_probability("negative_count"),
            "log_positive": compute_log_probability("positive_count"),
        }
    )
    margin = col("idf") * (col("log_positive") - col("log_negative"))
    return weighted.withColumn("margin", margin).drop("_all")


def predict_label(margin: Column) -> Column:
    """Convert a margin (positive score minus negative score) to a label of 1.0 or 0.0."""
    return (margin > _TIE_TOLERANCE).cast("double")


def _aggregate_totals(features: Features) -> Column:
    """Return a struct of the model-level totals.

    The IDF's two log terms are summed separately, so the sum of ``S(c, .)`` can be derived from the
    same aggregation that computes ``N``.
    """
    is_marker = col("feature") == features.marker

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    sums = [
        sum_if(is_marker, col("document_frequency")).alias("rows"),
        features.feature_count().alias("features"),
    ]
    for count_col in ("negative_count", "positive_count"):
        discount = col(count_col) * log1p("document_frequency")
        sums.append(sum_if(~is_marker, col(count_col)).alias(count_col))
        sums.append(sum_if(~is_marker, discount).alias(f"{count_col}_discount"))
    return struct(*sums)
