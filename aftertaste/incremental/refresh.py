"""Materialized views over stored tables, refreshed incrementally after each batch."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from aftertaste.folders import join_path
from aftertaste.incremental.merge import (
    ChangeSet,
    RowUpsertStore,
    get_business_store,
    get_review_store,
)
from aftertaste.models.features import Featurizer, labelled, train_test_split
from aftertaste.models.sentiment import SentimentModel
from aftertaste.operators.keys import deduplicate_reviews
from aftertaste.operators.lengths import (
    LENGTH_KEYS,
    adjust_totals,
    average_lengths,
    length_totals,
    review_lengths,
)
from aftertaste.operators.restaurants import select_restaurants
from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sinks.reports import Reports
from aftertaste.sinks.versions import VersionedFolder
from aftertaste.sources.deliveries import ARRIVAL_ORDER


class IncrementalView(ABC):
    """A materialized view that tracks the store version it was computed from.

    The view is normally one merge behind and is refreshed from that change set alone. If a run was
    interrupted after its merge, the versions do not match and the view is rebuilt from the store.
    In both cases, no row is lost or double-counted.
    """

    def __init__(self, store: RowUpsertStore):
        self.store = store

    def start_from(self, initial_df: DataFrame) -> None:
        """Initialize the store and the view from ``initial_df`` if they do not already exist."""
        self.store.start_from(self._starting_rows(initial_df))
        if self._reflected_version() is None:
            self._rebuild(self.store.table.read(), self.store.table.version)

    def apply(self, updates_df: DataFrame) -> None:
        """Merge a batch of records into the store and refresh the view."""
        change_set = self.store.merge(self._delivered_rows(updates_df))
        if self._reflected_version() == change_set.from_version:
            self._adjust(change_set, self.store.table.version)
        else:
            self._rebuild(self.store.table.read(), self.store.table.version)

    def _starting_rows(self, initial_df: DataFrame) -> DataFrame:
        return initial_df

    def _delivered_rows(self, updates_df: DataFrame) -> DataFrame:
        return updates_df

    @abstractmethod
    def _reflected_version(self) -> int | None:
        """Return the store version that the published view was computed from."""

    @abstractmethod
    def _rebuild(self, snapshot_df: DataFrame, version: int) -> None:
        """Recompute and publish the view from a full snapshot of the store."""

    @abstractmethod
    def _adjust(self, change_set: ChangeSet, version: int) -> None:
        """Apply a single change set to the published view."""


class LengthReport(IncrementalView):
    """The ``text_length`` report, backed by a table of per-review lengths. No text is stored."""

    def __init__(self, spark: SparkSession, base_dir: str, restaurants_df: DataFrame):
        lengths_table = KeyedTable(
            spark, join_path(base_dir, "text_length_ledger"), ["review_id"]
        )
        super().__init__(RowUpsertStore(lengths_table))
        self.restaurants = restaurants_df
        self.totals = KeyedTable(
            spark, join_path(base_dir, "text_length_totals"), LENGTH_KEYS
        )
        self.report = Reports(spark, base_dir).text_length

    def _starting_rows(self, initial_df: DataFrame) -> DataFrame:
        lengths_df = review_lengths(initial_df, self.restaurants, "review_id")
        return deduplicate_reviews(lengths_df, *LENGTH_KEYS, "text_length")

    def _delivered_rows(self, updates_df: DataFrame) -> DataFrame:
        # Keep unmatched reviews, since an update may reassign a review to a non-restaurant.
        return review_lengths(
            updates_df, self.restaurants, "review_id", *ARRIVAL_ORDER, how="left"
        )

    def _reflected_version(self) -> int | None:
        return self.report.source_version

    def _rebuild(self, snapshot_df: DataFrame, version: int) -> None:
        self._publish(length_totals(snapshot_df), version)

    def _adjust(self, change_set: ChangeSet, version: int) -> None:
        self._publish(
            adjust_totals(self.totals.read(), change_set.written, change_set.replaced),
            version,
        )

    def _publish(self, totals_df: DataFrame, version: int) -> None:
        # Write the report last, so its source version implies the totals were also committed.
        self.report.replace(
            average_lengths(self.totals.replace(totals_df)), source_version=version
        )


class RestaurantCatalog(IncrementalView):
    """A view of restaurants. All listings are stored, since any may qualify after an update."""

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(get_business_store(spark, base_dir))
        self.selection = KeyedTable(
            spark, join_path(base_dir, "restaurants"), ["business_id"]
        )

    def _reflected_version(self) -> int | None:
        return self.selection.source_version

    def _rebuild(self, snapshot_df: DataFrame, version: int) -> None:
        self.selection.replace(
            self._select(snapshot_df), assume_unique=True, source_version=version
        )

    def _adjust(self, change_set: ChangeSet, version: int) -> None:
        self.selection.upsert(
            self._select(change_set.written),
            removing=change_set.written,
            assume_unique=True,
            source_version=version,
        )

    @staticmethod
    def _select(listings_df: DataFrame) -> DataFrame:
        return select_restaurants(listings_df.drop("arrival", "merge_action"))


class Classifier(IncrementalView):
    """The saved sentiment model, trained on the latest version of each training review."""

    def __init__(self, spark: SparkSession, base_dir: str, featurizer: Featurizer):
        super().__init__(get_review_store(spark, base_dir))
        self.spark = spark
        self.featurizer = featurizer
        self.model_path = join_path(base_dir, "sentiment_model")

    def model(self) -> SentimentModel:
        return SentimentModel.load(self.spark, self.model_path)

    def first_model(self) -> SentimentModel:
        """Load the model trained on the initial reviews, before any incremental update."""
        return SentimentModel.load(self.spark, self.model_path, number=1)

    def _starting_rows(self, initial_df: DataFrame) -> DataFrame:
        return initial_df.dropDuplicates(["review_id"])

    def _reflected_version(self) -> int | None:
        return VersionedFolder(self.spark, self.model_path).latest().source_version

    def _rebuild(self, snapshot_df: DataFrame, version: int) -> None:
        SentimentModel.fit(self._training(snapshot_df), self.featurizer).save(
            self.model_path, version
        )

    def _adjust(self, change_set: ChangeSet, version: int) -> None:
        added_df = self._training(change_set.written)
        removed_df = self._training(change_set.replaced)
        self.model().updated(added_df, removed_df).save(self.model_path, version)

    @staticmethod
    def _training(reviews_df: DataFrame) -> DataFrame:
        return train_test_split(labelled(reviews_df))[0]
