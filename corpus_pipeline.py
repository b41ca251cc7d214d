"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory of input tables. Every stage except the last preserves its input
columns, including any extra ones. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftertaste.llm.jobs import (
    MIX_BUDGET,
    TOXICITY_THRESHOLD,
    read_table,
    plan_default_mix,
)
from aftertaste.llm.near_duplicates import drop_near_duplicates
from aftertaste.llm.packing import pack_documents
from aftertaste.llm.quality import drop_low_quality
from aftertaste.llm.toxicity import drop_toxic, fit_toxicity
from aftertaste.workspace import materialize, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on ``labels``. Null and empty texts are kept."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their ids."""
    return plan_default_mix(docs).sample(docs, MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk a sequence and offset. Copies of a document never share a sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
