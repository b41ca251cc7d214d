"""Core analysis jobs: review length by star rating and cuisine, and top words by polarity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftertaste.folders import join_path
from aftertaste.functions.listings import CUISINES
from aftertaste.functions.ratings import NEGATIVE, POSITIVE, has_polarity
from aftertaste.operators.analysis import analyze_reviews
from aftertaste.operators.lengths import average_lengths, restaurant_length_totals
from aftertaste.operators.lexicon import GENERIC_WORDS, Lexicon
from aftertaste.operators.restaurants import filter_by_cuisine, select_restaurants
from aftertaste.operators.sizing import repartition_if_small
from aftertaste.operators.words import (
    count_polarity_words_for_businesses,
    top_words_for_polarity,
)
from aftertaste.sinks.documents import DocumentExport
from aftertaste.sinks.reports import TEXT_LENGTH, Reports
from aftertaste.sinks.search import SearchCluster
from aftertaste.sources import schemas
from aftertaste.sources.files import read_json_lines, read_word_list
from aftertaste.sources.tables import Tables
from aftertaste.workspace import resolve_output_folder


def analyze_files(
    spark: SparkSession,
    businesses_path: str,
    reviews_path: str,
    positive_words_path: str,
    negative_words_path: str,
    output_dir: str,
    cluster: SearchCluster | None = None,
) -> DataFrame:
    """Run the analysis on JSON Lines and word list files, and return the three published reports.

    Reports are written to ``output_dir`` and sent to the search ``cluster``, if given. Each is
    published atomically, so reruns are idempotent, even after an interrupted run.
    """
    reports = _publish(
        read_json_lines(spark, businesses_path, schemas.BUSINESS),
        read_json_lines(spark, reviews_path, schemas.REVIEW),
        Lexicon.of(
            read_word_list(spark, positive_words_path),
            read_word_list(spark, negative_words_path),
        ),
        output_dir,
        cluster,
    )
    return reports.read()


def restaurant_review_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the length report and both word rankings from one pass over the reviews."""
    return _publish_tables(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    ).read()


def text_length_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuisines: Sequence[str] = CUISINES,
) -> DataFrame:
    """Publish the mean cleaned text length of restaurant reviews by star rating and cuisine.

    Rows are upserted, so running on a subset of ``cuisines`` preserves the other cuisines' rows.
    """
    tables = Tables(spark, data_dir)
    restaurants = filter_by_cuisine(select_restaurants(tables.businesses), cuisines)
    totals = restaurant_length_totals(repartition_if_small(tables.reviews), restaurants)
    reports = Reports(spark, resolve_output_folder(spark, output_dir))
    reports.text_length.upsert(average_lengths(totals))
    return reports.documents(TEXT_LENGTH)


def top_positive_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 20 non-generic positive words in restaurant reviews above three stars."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.of(positive=tables.positive_words)
    return _publish_ranking(tables, POSITIVE, lexicon, output_dir)


def top_negative_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 20 non-generic negative words in restaurant reviews below three stars."""
    tables = Tables(spark, data_dir)
    lexicon = Lexicon.of(negative=tables.negative_words)
    return _publish_ranking(tables, NEGATIVE, lexicon, output_dir)


def search_cluster_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cluster: SearchCluster | None = None,
) -> DataFrame:
    """Publish the three reports as search documents, and return one row per document.

    ``cluster`` defaults to the one configured by ``spark.es.nodes`` and ``spark.es.port``. The
    documents are also exported as files for bulk loading. Without a cluster, only the files are
    written and ``sent_to`` is null.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    cluster = cluster or SearchCluster.from_session(spark)
    reports = _publish_tables(tables, folder, cluster)
    exported = []
    for name, table in reports.tables.items():
        export = DocumentExport(spark, join_path(folder, "documents"), name)
        export.replace(reports.documents(name), table.keys)
        exported.append(export.read().select(lit(name).alias("index_name"), "*"))
    sent_to = lit(cluster.address if cluster else None).cast("string")
    return reduce(DataFrame.union, exported).withColumn("sent_to", sent_to)


def _publish_tables(
    tables: Tables, folder: str, cluster: SearchCluster | None = None
) -> Reports:
    lexicon = Lexicon.of(tables.positive_words, tables.negative_words)
    return _publish(
        tables.businesses,
        repartition_if_small(tables.reviews),
        lexicon,
        folder,
        cluster,
    )


def _publish(
    businesses: DataFrame,
    reviews: DataFrame,
    lexicon: Lexicon,
    folder: str,
    cluster: SearchCluster | None,
) -> Reports:
    restaurants = select_restaurants(businesses)
    analysis = analyze_reviews(restaurants, reviews, lexicon.without(GENERIC_WORDS))
    reports = Reports(reviews.sparkSession, folder)
    reports.text_length.upsert(analysis.lengths)
    reports.replace_rankings(analysis.word_counts)
    if cluster:
        reports.send_to(cluster)
    return reports


def _publish_ranking(
    tables: Tables, side: str, lexicon: Lexicon, output_dir: str | None
) -> DataFrame:
    restaurants = select_restaurants(tables.businesses)
    polarity_reviews = repartition_if_small(tables.reviews).filter(has_polarity(side))
    counts = count_polarity_words_for_businesses(
        restaurants, polarity_reviews, lexicon.without(GENERIC_WORDS)
    )
    ranking = Reports(
        tables.spark, resolve_output_folder(tables.spark, output_dir)
    ).ranking(side)
    return ranking.replace(top_words_for_polarity(counts, side))
