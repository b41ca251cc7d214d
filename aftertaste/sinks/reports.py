"""Output tables for the text length report and the positive and negative word rankings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftertaste.folders import join_path
from aftertaste.functions.ratings import POLARITIES
from aftertaste.operators.lengths import LENGTH_KEYS
from aftertaste.operators.words import top_words_for_polarity
from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sinks.search import SearchCluster

TEXT_LENGTH = "text_length"


class Reports:
    """Keyed report tables in one directory, named after their target search indexes.

    Each table uses its full natural key, so distinct rows with the same star rating or count
    never overwrite each other.
    """

    def __init__(self, spark: SparkSession, directory: str):
        table_keys = {
            TEXT_LENGTH: LENGTH_KEYS,
            **{_ranking_name(polarity): ["word"] for polarity in POLARITIES},
        }
        self.tables = {
            name: KeyedTable(spark, join_path(directory, name), keys)
            for name, keys in table_keys.items()
        }

    @property
    def text_length(self) -> KeyedTable:
        return self.tables[TEXT_LENGTH]

    def ranking(self, polarity: str) -> KeyedTable:
        return self.tables[_ranking_name(polarity)]

    def documents(self, name: str) -> DataFrame:
        """Read a report for export, dropping the length report's internal ``review_count``."""
        return self.tables[name].read().drop("review_count")

    def replace_rankings(self, word_counts: DataFrame) -> None:
        """Overwrite both rankings, removing any words that are no longer ranked."""
        for polarity in POLARITIES:
            self.ranking(polarity).replace(
                top_words_for_polarity(word_counts, polarity)
            )

    def send_to(self, cluster: SearchCluster) -> None:
        """Upsert the length report and overwrite the rankings in a search cluster."""
        for name, table in self.tables.items():
            write = cluster.upsert if name == TEXT_LENGTH else cluster.replace
            write(self.documents(name), name, table.keys)

    def read(self) -> DataFrame:
        """Union all three reports, tagged by ``index_name``. Missing columns are null."""
        report_dfs = [
            table.read().withColumn("index_name", lit(name))
            for name, table in self.tables.items()
        ]
        df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            report_dfs,
        )
        return df.select(
            "index_name", *LENGTH_KEYS, "word", "average_text_length", "count"
        )


def _ranking_name(polarity: str) -> str:
    return f"{polarity}_common_count"
