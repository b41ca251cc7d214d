"""Jobs that run the corpus operators on a directory of tables stored as ``<name>.parquet``.

``documents``   doc_id, text, lang, source
``labels``      doc_id, quality (1 is good), toxic (1 is toxic), for a subset of the documents
``pages``       page_id, url, html
``embeddings``  vec_id, embedding
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, greatest, regexp_extract

from aftertaste.folders import join_path
from aftertaste.llm.language import fit_language_identifier
from aftertaste.llm.language_model import fit_language_model
from aftertaste.llm.minhash import MinHash
from aftertaste.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from aftertaste.llm.near_duplicates import find_near_duplicates
from aftertaste.llm.neighbours import build_index
from aftertaste.llm.packing import pack_documents
from aftertaste.llm.quality import evaluate_quality
from aftertaste.llm.toxic_terms import EVIDENCE_FIELDS
from aftertaste.llm.toxicity import fit_toxicity
from aftertaste.llm.urls import ALLOW, BLOCK, UrlRule, evaluate_urls
from aftertaste.llm.warc import read_archives, resolve_revisits, write_archives
from aftertaste.operators.joins import lookup_join
from aftertaste.workspace import materialize, resolve_output_folder

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document to meet the target source weights."""
    return (
        plan_default_mix(read_table(spark, data_dir, "documents"))
        .report()
        .drop("budget")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select("doc_id", model.assess("text").alias("found"))
    predicted = (
        (col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    evidence = [f"found.{name}" for name in EVIDENCE_FIELDS]
    return scored.select(
        "doc_id", held_out.alias("held_out"), "found.score", predicted, *evidence
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template.

    Pages have no labels of their own. A page whose last path segment is a document ID inherits
    that document's labels, and is marked bad if the document is toxic or low quality.
    """
    url_doc_id = regexp_extract("url", r"^[^?#]*/([0-9]+)(?:/|\.[a-z]+)?(?:[?#]|$)", 1)
    pages = read_table(spark, data_dir, "pages")
    pages = pages.select("page_id", "url", url_doc_id.try_cast("long").alias("doc_id"))
    is_bad = F.max(greatest(col("quality") == 0, col("toxic") == 1)).alias("is_bad")
    labels = materialize(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    )
    return evaluate_urls(lookup_join(pages, labels, ["doc_id"], "left"), URL_RULES)


def web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back to verify."""
    archive_dir = join_path(resolve_output_folder(spark, output_dir), "archives")
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, now)
    records = resolve_revisits(read_archives(spark, archive_dir, with_payloads=False))
    summary_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return records.select(*summary_cols, "segments", "error")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    prediction = (
        fit_language_identifier(documents.filter(~held_out))
        .identify("text")
        .alias("found")
    )
    identified = documents.select("doc_id", held_out.alias("held_out"), prediction)
    return identified.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine for each vector whose ID is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document by quality, bounding false rejections per language."""
    documents = read_table(spark, data_dir, "documents")
    return evaluate_quality(documents, read_table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log probability, holding out a fifth from training."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents"), ~_in_fold(1, of=5)
    )
    scores = model.score()
    return scores.select(
        "doc_id", (~col("trained")).alias("held_out"), *scores.columns[2:]
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-word sequences, keeping duplicate texts apart."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def plan_default_mix(documents: DataFrame) -> MixPlan:
    """Build the default source mix plan shared by the jobs and the pipeline."""
    weights = assign_cyclic_weights(documents, MIX_WEIGHTS)
    return plan_mix(documents, weights, [MIX_BUDGET], MIX_MAX_REPEATS)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
