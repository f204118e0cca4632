"""Streams that maintain the current-state and history tables for customers and watchlist entries.

Each micro-batch reads and writes only the rows of the keys that it changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators import conform, versions
from fraudlens.operators.joins import Keys
from fraudlens.session import cached
from fraudlens.storage import tables
from fraudlens.storage.kinds import KeyedTable
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import start_append_stream, start_foreach_batch


def _upsert_stream(
    warehouse: Warehouse,
    table: KeyedTable,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Upsert each micro-batch, using ``merge_fn`` to merge it with the existing rows for its keys."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            existing_df = warehouse.read_keys(
                table, Keys.of(batch_df, table.key), before=batch_id
            )
            warehouse.append(
                table,
                merge_fn(batch_df.unionByName(existing_df.select(batch_df.columns))),
                batch_id,
            )

    return start_foreach_batch(warehouse, table.name, changes, upsert_batch)


def upsert_customers(warehouse: Warehouse, changes: DataFrame) -> StreamingQuery:
    """Upsert a stream of change records, keeping each customer's latest valid version."""
    table = tables.CURRENT_CUSTOMERS
    return _upsert_stream(
        warehouse,
        table,
        conform.get_valid_customers(changes).select(*table.columns),
        versions.latest_customers,
    )


def upsert_entries(
    warehouse: Warehouse, files: DataFrame | None = None
) -> StreamingQuery:
    """Upsert new silver rows, or a stream of raw ``files``, keeping each watchlist entry's latest state."""
    table = tables.CURRENT_WATCHLIST
    valid_df = (
        warehouse.read_new(tables.SILVER_WATCHLIST)
        if files is None
        else conform.get_valid_entries(files)
    )
    return _upsert_stream(
        warehouse, table, valid_df.select(*table.columns), versions.latest_entries
    )


def track_customer_history(warehouse: Warehouse, changes: DataFrame) -> StreamingQuery:
    """Merge a change stream into the customer history. A late change splits the validity period it falls in."""
    valid_df = versions.to_customer_changes(conform.get_valid_customers(changes))
    return _upsert_stream(
        warehouse, tables.CUSTOMER_HISTORY, valid_df, versions.customer_history
    )


def track_entry_history(warehouse: Warehouse) -> StreamingQuery:
    """Update the history of the watchlist entries that have new silver rows.

    Their history is rebuilt from all their silver rows, because a late file can turn an
    unchanged record, which the history omits, into a change.
    """
    table = tables.WATCHLIST_HISTORY
    source_table = tables.SILVER_WATCHLIST

    def rebuild_history(batch_df: DataFrame) -> DataFrame:
        return versions.build_entry_history(
            Keys.of(batch_df, table.key).select(warehouse.read(source_table))
        )

    return start_append_stream(
        warehouse,
        table,
        warehouse.read_new(source_table).select(table.key),
        rebuild_history,
    )
