"""Plans for the customer dimension and the current-state and history tables."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.jobs import dimensions, ingest
from fraudlens.plans.inputs import Inputs, stream_to_silver
from fraudlens.sources.replay import Replay
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries

_NUM_LOADS = 2


def customer_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the cleaned customer dimension, including every valid version."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.publish_customers(
            warehouse, Inputs(spark, data_dir).stream("customer_versions")
        )
    )
    return warehouse.read(tables.SILVER_CUSTOMERS)


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest valid version, upserted over two incremental loads."""
    warehouse = Warehouse.scratch(spark)
    for changes in Replay.evenly(
        Inputs(spark, data_dir).changes, "change_id", _NUM_LOADS
    ):
        await_queries(dimensions.upsert_customers(warehouse, changes))
    return warehouse.read(tables.CURRENT_CUSTOMERS)


def customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, merged over two incremental loads."""
    warehouse = Warehouse.scratch(spark)
    for changes in Replay.evenly(
        Inputs(spark, data_dir).changes, "change_id", _NUM_LOADS
    ):
        await_queries(dimensions.track_customer_history(warehouse, changes))
    return warehouse.read(tables.CUSTOMER_HISTORY)


def watchlist_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist entry's latest state, upserted over two incremental loads."""
    warehouse = Warehouse.scratch(spark)
    for files in Replay.evenly(
        Inputs(spark, data_dir).files, "modified_at", _NUM_LOADS
    ):
        await_queries(dimensions.upsert_entries(warehouse, files))
    return warehouse.read(tables.CURRENT_WATCHLIST)


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist history with system-time periods, merged over two incremental loads."""
    warehouse = Warehouse.scratch(spark)
    for files in Replay.evenly(
        Inputs(spark, data_dir).files, "modified_at", _NUM_LOADS
    ):
        stream_to_silver(warehouse, files=files)
        await_queries(dimensions.track_entry_history(warehouse))
    return warehouse.read(tables.WATCHLIST_HISTORY)
