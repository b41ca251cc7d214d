"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

A rule rejects a document whose signal exceeds its cutoff. The rules are predefined and no model is
trained, so all labelled documents serve as a holdout set for testing cutoffs.

A cutoff at the k-th highest signal among a stratum's n good documents consumes k of the rejection
budget. If the rules consume K in total, the probability that the false rejection rate exceeds ``a``
is at most the exact binomial tail P(Binomial(n, a) < K) (Tukey, 1947). K is the largest budget that
meets the confidence level after a Bonferroni correction for the number of strata, and it is split
across the rules. Each rule selects a cutoff within its budget that best separates the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count_if,
    posexplode,
    size,
    when,
    xxhash64,
)

from aftertaste.llm.binomial import binomial_lower_cutoff
from aftertaste.llm.quality_signals import (
    COUNT_FIELDS,
    SIGNAL_FIELDS,
    compute_quality_signals,
)
from aftertaste.llm.rows import null_safe_key, wrap_in_struct
from aftertaste.llm.tokens import limit_arrow_batch_size
from aftertaste.operators.joins import lookup_join
from aftertaste.workspace import materialize, temporary_tables

# Cutoffs are multiples of 1 / _QUANTIZATION_STEPS, which bounds each stratum's histogram size.
_QUANTIZATION_STEPS = 500

# Rules tend to reject the same bad documents but different good ones. To compensate, each rule treats
# good examples above _MARGIN * cutoff as false rejections, weighted by _FALSE_REJECTION_COST.
_MARGIN = 0.8
_FALSE_REJECTION_COST = 10


@dataclass(frozen=True)
class QualityPolicy:
    """Quality filter settings. The base rules reject texts with fewer than ``min_words`` words or
    more than ``max_repeat_percent`` percent repeated words. With probability ``confidence``, the
    false rejection rate on the remaining good documents is at most ``max_false_rejection`` for all
    values of the ``stratum`` column simultaneously.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    min_words: int = 20
    max_repeat_percent: int = 30


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate ``documents`` (doc_id, text and the stratum column), returning counts, ``base_failed``,
    ``kept`` and ``failed_rules`` for each. ``labels`` (doc_id, quality) marks good documents with 1.

    Null and empty texts fail the base rules. Null is treated as a separate stratum. Strata with too
    few labels for the guarantee use only the base rules. Null labels are ignored, conflicting labels
    resolve to good, and identical texts count as one example. A signal equal to its cutoff passes.
    Duplicate input rows each produce an output row.
    """
    with limit_arrow_batch_size(documents.sparkSession):
        signals_df = materialize(documents.select("doc_id", *_quality_columns(policy)))
    evaluated = _apply_quality_rules(
        signals_df, _fit_cutoffs(signals_df, labels, policy), policy
    )
    count_columns = [f"signals.{name}" for name in COUNT_FIELDS]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, preserving all columns.

    Signals are recomputed during filtering to avoid shuffling the text.
    """
    cutoffs = _fit_cutoffs(
        documents.select("doc_id", *_quality_columns(policy)), labels, policy
    )
    signals = compute_quality_signals("text", once=True)
    signals_df = wrap_in_struct(
        documents, stratum=null_safe_key(policy.stratum), signals=signals
    )
    return (
        _apply_quality_rules(signals_df, cutoffs, policy)
        .filter("kept")
        .select("document.*")
    )


def _quality_columns(policy: QualityPolicy) -> list[Column]:
    return [
        null_safe_key(policy.stratum).alias("stratum"),
        xxhash64("text").alias("fingerprint"),
        compute_quality_signals("text", once=True).alias("signals"),
    ]


def _fails_base_rules(policy: QualityPolicy) -> Column:
    n_words = col("signals.n_words")
    n_repeated = col("signals.n_repeat_words")
    return (n_words < policy.min_words) | (
        100 * n_repeated > policy.max_repeat_percent * n_words
    )


def _quantize_signals() -> list[Column]:
    return [
        ceil(col(f"signals.{name}").cast("double") * _QUANTIZATION_STEPS)
        for name in SIGNAL_FIELDS
    ]


def _apply_quality_rules(
    signals_df: DataFrame, cutoffs: DataFrame, policy: QualityPolicy
) -> DataFrame:
    rules = enumerate(zip(SIGNAL_FIELDS, _quantize_signals()))
    failures = [when(signal > col("cutoffs")[i], name) for i, (name, signal) in rules]
    evaluated = lookup_join(signals_df, cutoffs, ["stratum"], "left").withColumns(
        {
            "base_failed": _fails_base_rules(policy),
            "failed_rules": array_compact(array(*failures)),
        }
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _fit_cutoffs(
    signals_df: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return the highest passing quantized value of each signal, per stratum."""
    labels = labels.select(
        "doc_id", (col("quality").cast("int") > 0).alias("is_good")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("is_good").alias("is_good"))
    quantized = when(~_fails_base_rules(policy), array(*_quantize_signals())).alias(
        "steps"
    )
    examples = signals_df.select("doc_id", "stratum", "fingerprint", quantized).join(
        labels, "doc_id"
    )
    examples = examples.groupBy("stratum", "fingerprint", "steps")
    examples = examples.agg(F.max("is_good").alias("is_good"))
    exploded = examples.select(
        "stratum", "is_good", posexplode("steps").alias("rule", "step")
    )
    histograms = exploded.groupBy("stratum", "rule", "step").agg(
        count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad")
    )
    with limit_arrow_batch_size(signals_df.sparkSession), temporary_tables(
        signals_df.sparkSession
    ) as store:
        histograms = store(histograms)
        n_strata = histograms.select("stratum").distinct().count()
        max_false_rejection = policy.max_false_rejection
        alpha = (1 - policy.confidence) / max(n_strata, 1)

        def fit_stratum(histogram: pa.Table) -> pa.Table:
            cutoffs = _select_stratum_cutoffs(histogram, max_false_rejection, alpha)
            return pa.table({"stratum": histogram["stratum"][:1], "cutoffs": [cutoffs]})

        schema = "stratum string, cutoffs array<long>"
        return materialize(
            histograms.groupBy("stratum").applyInArrow(fit_stratum, schema)
        )


def _select_stratum_cutoffs(
    histogram: pa.Table, max_false_rejection: float, alpha: float
) -> list[int]:
    """Select a stratum's cutoffs from its good and bad counts per rule and quantization step."""
    good, bad = np.zeros((2, len(SIGNAL_FIELDS), _QUANTIZATION_STEPS + 1), np.int64)
    indices = histogram["rule"].to_numpy(), histogram["step"].to_numpy()
    good[indices], bad[indices] = (
        histogram["good"].to_numpy(),
        histogram["bad"].to_numpy(),
    )
    rejection_budget = binomial_lower_cutoff(
        int(good[0].sum()), max_false_rejection, alpha
    )
    cutoffs = []
    for rule in range(len(SIGNAL_FIELDS)):
        rule_budget = len(range(rule, rejection_budget, len(SIGNAL_FIELDS)))
        good_rejected, bad_rejected = (
            counts[rule].sum() - counts[rule].cumsum() for counts in (good, bad)
        )
        good_above_margin = good_rejected[
            (_MARGIN * np.arange(_QUANTIZATION_STEPS + 1)).astype(int)
        ]
        gain = np.where(
            good_rejected < rule_budget,
            bad_rejected - _FALSE_REJECTION_COST * good_above_margin,
            0,
        )
        best_steps = np.flatnonzero(gain == gain.max())
        cutoffs.append(
            int(best_steps[len(best_steps) // 2])
            if gain.max() > 0
            else _QUANTIZATION_STEPS
        )
    return cutoffs
