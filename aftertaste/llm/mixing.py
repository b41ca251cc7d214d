"""Weighted source mixing using deterministic hash-based sampling.

If a source's target is 1.4 times its size, every document is included once, and documents whose
hash is below a threshold are included a second time. The threshold is found from a histogram of
word counts per hash bucket, refining only the boundary bucket. Documents are never sorted or
shuffled. All budgets use the same hashes, so a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from aftertaste.llm.rows import null_safe_key, wrap_in_struct
from aftertaste.llm.tokens import word_count
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.ordering import number_rows
from aftertaste.workspace import Store, materialize, temporary_tables

_HASH_BITS = 60
_BITS_PER_LEVEL = 12
_QUOTA_COLUMNS = ["source_key", "budget", "source_size", "target", "repeats"]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with a ``sizes`` row per document and a ``quotas`` row per source and budget."""

    sizes: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self) -> DataFrame:
        """Return the number of ``copies`` and sampled words (``taken``) per document and budget."""
        report_df = lookup_join(self.sizes, self.quotas, ["source_key"])
        report_df = report_df.withColumn("copies", _num_copies())
        sampled_words = (col("copies") * col("size")).alias("taken")
        return report_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "copies",
            "budget",
        )

    def sample(self, documents: DataFrame, budget: float) -> DataFrame:
        """Sample documents for a planned budget, returning one row per copy with all columns."""
        if budget not in self.budgets:
            raise ValueError(f"budget must be one of {self.budgets}, not {budget}")
        rows = wrap_in_struct(
            documents,
            source_key=null_safe_key("source"),
            hash=_sampling_hash(self.seed),
        )
        rows = lookup_join(
            rows, self.quotas.filter(col("budget") == budget), ["source_key"]
        )
        sampled = rows.select("document", explode(array_repeat(lit(0), _num_copies())))
        return sampled.select("document.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan for ``documents`` (doc_id, text, source) and ``weights`` (source, weight).

    Each budget is a multiple of the total word count and is allocated to sources by weight. A source
    is capped at ``max_repeats`` times its size, and the excess is redistributed to the others. Each
    source ends up within half a document of its target. The result is independent of partitioning.

    A null source is treated as a regular source. Sources with no words or no positive weight are not
    sampled. Null and empty texts have size 0. Duplicate rows all count toward the size and are
    sampled together as one document. If ``doc_id`` is null, the text is hashed instead.
    """
    if not budgets or min(budgets) < 0 or max_repeats < 1:
        raise ValueError(
            "Give at least one budget, none below 0, and max_repeats of at least 1."
        )
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    sizes = materialize(
        documents.select(
            "doc_id",
            "source",
            null_safe_key("source").alias("source_key"),
            _sampling_hash(seed).alias("hash"),
            word_count("text").alias("size"),
        )
    )
    weights = weights.filter("weight > 0").groupBy(
        null_safe_key("source").alias("source_key")
    )
    weights = weights.agg(F.max("weight").cast("double").alias("weight"))
    with temporary_tables(documents.sparkSession) as store:
        sources = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        sources = store(
            sources.join(weights, "source_key", "left").fillna(0.0, "weight")
        )
        targets = [
            _allocate_targets(sources, budget, max_repeats) for budget in budgets
        ]
        quotas = _find_hash_thresholds(
            sizes, store(reduce(DataFrame.unionByName, targets)), store
        )
        return MixPlan(sizes, materialize(quotas), budgets, seed)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""
    sources = number_rows(
        documents.select("source").distinct(), [null_safe_key("source")], "place"
    )
    weight_idx = ((col("place") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit([float(weight) for weight in cycle])[weight_idx].alias("weight")
    )


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    return shiftrightunsigned(hashed, 64 - _HASH_BITS)


def _num_copies() -> Column:
    return col("repeats") + (col("hash") < col("threshold")).cast("int")


def _allocate_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    level, next_level = -1.0, 0.0
    while next_level is not None and next_level > level:
        level = next_level
        is_capped = weight * level >= cap
        remaining = F.sum(size * budget - when(is_capped, cap).otherwise(0))
        next_level = sources.select(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).head()[0]
    target = least(cap, weight * level)
    repeats = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    targets = sources.withColumns(
        {"budget": lit(budget), "target": target, "repeats": repeats}
    )
    return targets.select(
        *_QUOTA_COLUMNS, (col("target") - col("repeats") * size).alias("missing")
    )


def _find_hash_thresholds(
    sizes: DataFrame, targets: DataFrame, store: Store
) -> DataFrame:
    """Find the hash threshold that samples each target's remaining (``missing``) words."""
    threshold_dfs = [
        targets.filter("missing <= 0").select(
            *_QUOTA_COLUMNS, lit(0).alias("threshold")
        )
    ]
    boundaries = targets.filter("missing > 0").withColumn("bucket", lit(0).cast("long"))
    for shift in range(_HASH_BITS, 0, -_BITS_PER_LEVEL):
        if boundaries.isEmpty():
            break
        boundary_docs = lookup_join(
            sizes.filter("size > 0").withColumn("bucket", shiftright("hash", shift)),
            boundaries.select(*_QUOTA_COLUMNS, "missing", "bucket"),
            ["source_key", "bucket"],
        )
        refined = store(_find_boundary_buckets(boundary_docs, shift - _BITS_PER_LEVEL))
        # Include the boundary document unless excluding it gets closer to the target.
        threshold = col("lowest") + (2 * col("missing") >= col("words")).cast("long")
        resolved = refined.filter("lowest = highest")
        threshold_dfs.append(
            resolved.select(*_QUOTA_COLUMNS, threshold.alias("threshold"))
        )
        boundaries = refined.filter("lowest < highest")
    return reduce(DataFrame.unionByName, threshold_dfs)


def _find_boundary_buckets(documents: DataFrame, shift: int) -> DataFrame:
    """Return the bucket where each target is reached and the word count still needed from it."""
    histogram = documents.groupBy(
        *_QUOTA_COLUMNS, "missing", shiftright("hash", shift).alias("bucket")
    )
    histogram = histogram.agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    # Each window partition has at most 2 ** _BITS_PER_LEVEL rows, regardless of source size.
    running_total = F.sum("words").over(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    )
    histogram = histogram.withColumn(
        "missing", col("missing") - (running_total - col("words"))
    )
    return histogram.filter("missing >= 0 AND missing < words")
