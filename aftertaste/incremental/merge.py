"""Last-write-wins upserts of incoming records into a keyed table.

The table tracks the arrival order of each value and only overwrites it with a later one. Batches
can therefore be replayed, split or applied out of order without changing the final state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from aftertaste.folders import join_path
from aftertaste.functions.sql_text import quote_identifier, literal
from aftertaste.operators.keys import latest_per_key
from aftertaste.sinks.keyed_table import KeyedTable
from aftertaste.sources.deliveries import ARRIVAL_ORDER

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_ARRIVAL_TYPE = "struct<received_at:timestamp_ntz,line_id:bigint>"


@dataclass(frozen=True)
class ChangeSet:
    """The rows replaced and written by one merge into a table at ``from_version``."""

    from_version: int
    replaced: DataFrame
    written: DataFrame


class RowUpsertStore:
    """A table where the latest record per key overwrites the whole row, including with nulls.

    ``merge_action`` is 'kept' for an initial row with no matching incoming record, 'updated' for
    an initial row with one, and 'inserted' for a key that was not in the initial load.
    """

    def __init__(self, table: KeyedTable):
        self.table = table

    def start_from(self, initial_df: DataFrame) -> None:
        """Create the table from ``initial_df`` if it does not exist. Keys must be unique."""
        if not self.table.exists():
            metadata_cols = {
                "arrival": self._no_arrival(initial_df),
                "merge_action": lit(KEPT),
            }
            self.table.replace(
                initial_df.withColumns(metadata_cols), assume_unique=True
            )

    def merge(self, updates_df: DataFrame) -> ChangeSet:
        """Upsert records, which must have the table's columns plus the arrival order columns.

        Only changed rows are written. The rest of the table is not shuffled when the incoming
        key set is small enough to broadcast.
        """
        self.start_from(updates_df.drop(*ARRIVAL_ORDER, "named_fields").limit(0))
        version = self.table.version
        existing_df = self.table.read_matching(updates_df)
        written_df = self.table.upsert(
            self._changed_rows(existing_df, updates_df), assume_unique=True
        )
        return ChangeSet(
            version,
            existing_df.join(written_df, self.table.keys, "left_semi"),
            written_df,
        )

    def _no_arrival(self, df: DataFrame) -> Column:
        return lit(None).cast(_ARRIVAL_TYPE)

    def _changed_rows(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        keys = self.table.keys
        latest_df = latest_per_key(updates_df, keys, ARRIVAL_ORDER)
        latest_df = latest_df.withColumn("arrival", struct(*ARRIVAL_ORDER)).drop(
            *ARRIVAL_ORDER
        )
        metadata_df = existing_df.select(
            *keys, struct("arrival", "merge_action").alias("old")
        )
        newer_df = latest_df.join(metadata_df, keys, "left").filter(
            _is_later("arrival", "old.arrival")
        )
        return newer_df.withColumn(
            "merge_action", _next_merge_action("old.merge_action")
        ).drop("old")


class PartialUpsertStore(RowUpsertStore):
    """A table where each record updates only its ``named_fields``, like a document upsert."""

    def _no_arrival(self, df: DataFrame) -> Column:
        fields = [
            quote_identifier(name) for name in df.columns if name not in self.table.keys
        ]
        fields_ddl = ", ".join(f"{field}: {_ARRIVAL_TYPE}" for field in fields)
        return lit(None).cast(f"struct<{fields_ddl}>")

    def _changed_rows(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        keys = self.table.keys
        last_write_aggs = []
        update_conditions = []
        value_exprs = []
        arrival_exprs = []
        for name in existing_df.schema["arrival"].dataType.names:
            field = quote_identifier(name)
            write_struct = f"struct(struct({', '.join(ARRIVAL_ORDER)}) AS arrival, {field} AS value)"
            is_provided = f"array_contains(named_fields, {literal(name)})"
            is_later = _is_later(f"{field}.arrival", f"old.arrival.{field}")
            last_write_aggs.append(
                expr(f"max({write_struct}) FILTER (WHERE {is_provided}) AS {field}")
            )
            update_conditions.append(is_later)
            value_exprs.append(f"if({is_later}, {field}.value, old.{field}) AS {field}")
            arrival_exprs.append(
                f"if({is_later}, {field}.arrival, old.arrival.{field}) AS {field}"
            )

        latest_df = updates_df.groupBy(*keys).agg(*last_write_aggs)
        joined_df = latest_df.join(
            existing_df.select(*keys, struct("*").alias("old")), keys, "left"
        )
        with_action_df = joined_df.withColumn(
            "merge_action", _next_merge_action("old.merge_action")
        )
        # A key-only record sets no fields but still counts as an insert or update.
        changed_df = with_action_df.filter(
            " OR ".join([*update_conditions, "NOT merge_action <=> old.merge_action"])
        )
        return changed_df.selectExpr(
            *keys,
            *value_exprs,
            f"struct({', '.join(arrival_exprs)}) AS arrival",
            "merge_action",
        )


def get_review_store(spark: SparkSession, base_dir: str) -> RowUpsertStore:
    """Return the store that holds the latest version of each review."""
    return RowUpsertStore(
        KeyedTable(spark, join_path(base_dir, "reviews"), ["review_id"])
    )


def get_business_store(spark: SparkSession, base_dir: str) -> PartialUpsertStore:
    """Return the store that holds the current state of each listing."""
    return PartialUpsertStore(
        KeyedTable(spark, join_path(base_dir, "businesses"), ["business_id"])
    )


def _is_later(new_arrival: str, old_arrival: str) -> str:
    return f"coalesce({new_arrival} > {old_arrival}, {new_arrival} IS NOT NULL)"


def _next_merge_action(previous_action_col: str) -> Column:
    return when(col(previous_action_col).isin(KEPT, UPDATED), UPDATED).otherwise(
        INSERTED
    )
