"""Read input tables from a directory. Each table is a single file or a directory of files.

A table is read from ``<name>.parquet``, falling back to JSON Lines in ``<name>.json``. A word list
may also be a text file, ``<name>.txt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aftertaste.folders import HadoopDirectory, join_path
from aftertaste.sources import schemas
from aftertaste.sources.files import read_json_lines, read_word_list

TABLE_SCHEMAS = {
    "businesses": schemas.BUSINESS,
    "reviews": schemas.REVIEW,
    "business_lines": schemas.DELIVERED_LINE,
    "review_lines": schemas.DELIVERED_LINE,
    "unrated_texts": schemas.UNRATED_TEXT,
    "positive_words": schemas.WORD,
    "negative_words": schemas.WORD,
    "stop_words": schemas.WORD,
}


class Tables:
    """Loads input tables on demand, so only the tables a job reads need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self._files = HadoopDirectory(spark, data_dir)

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}.parquet")

    def has(self, file_name: str) -> bool:
        return self._files.contains(file_name)

    def read(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        if not self.has(f"{name}.parquet"):
            if self.has(f"{name}.json"):
                return read_json_lines(
                    self.spark, join_path(self.folder, f"{name}.json"), schema
                )
            if schema == schemas.WORD and self.has(f"{name}.txt"):
                return read_word_list(self.spark, join_path(self.folder, f"{name}.txt"))
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def businesses(self) -> DataFrame:
        """One row per listed business."""
        return self.read("businesses")

    @property
    def reviews(self) -> DataFrame:
        """Stored reviews. Rows that share a ``review_id`` are exact duplicates."""
        return self.read("reviews")

    @property
    def business_lines(self) -> DataFrame:
        """Raw JSON lines with new businesses and full or partial updates."""
        return self.read("business_lines")

    @property
    def review_lines(self) -> DataFrame:
        """Raw JSON lines with new and updated reviews."""
        return self.read("review_lines")

    @property
    def unrated_texts(self) -> DataFrame:
        """Comments without a star rating."""
        return self.read("unrated_texts")

    @property
    def positive_words(self) -> DataFrame:
        """The positive sentiment lexicon, without normalization."""
        return self.read("positive_words")

    @property
    def negative_words(self) -> DataFrame:
        """The negative sentiment lexicon, without normalization."""
        return self.read("negative_words")

    @property
    def stop_words(self) -> DataFrame:
        """Common function words to exclude from text analysis."""
        return self.read("stop_words")
