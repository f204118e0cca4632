"""Plans for recurring reports, incremental refreshes and data retention."""

from collections.abc import Iterator
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fraudlens.jobs import alerting, ingest, maintenance, reporting, retention
from fraudlens.operators import reports
from fraudlens.operators.notifications import FRAUD_CARD
from fraudlens.plans.inputs import (
    MID_PERIOD,
    REPORT_DATE,
    RETENTION_RUN,
    Inputs,
    stream_to_silver,
)
from fraudlens.session import checkpoint, run_concurrently
from fraudlens.storage import tables
from fraudlens.storage.kinds import DATA_DATE
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Inputs(spark, data_dir).silver_warehouse()
    maintenance.recompute_alerts(warehouse)
    return warehouse


def _load_in_two_runs(
    inputs: Inputs, warehouse: Warehouse, cut: datetime
) -> Iterator[None]:
    """Load silver and alerts in two runs split at ``cut``, yielding after each. Late data is not dropped."""
    runs, _ = run_concurrently(
        inputs.spark,
        lambda: inputs.replay_around(cut),
        lambda: stream_to_silver(warehouse, changes=inputs.stream("customer_versions")),
    )
    for feeds in runs:
        stream_to_silver(warehouse, *feeds)
        await_queries(
            alerting.stream_high_value_alerts(warehouse),
            alerting.stream_stateless_card_alerts(warehouse),
        )
        yield


def customer_risk_profile(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each customer record with its spending metrics, alert history and risk tier."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    reporting.refresh_risk_profile(warehouse, as_of)
    return warehouse.read(tables.RISK_PROFILE)


def daily_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transaction volume with breakdowns and alert counts."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    reporting.refresh_daily_summary(warehouse)
    return warehouse.read(tables.DAILY_SUMMARY).orderBy("transaction_date")


def fraud_trends_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card alerts by day and merchant category."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        tables.CARD_ALERTS, Inputs(spark, data_dir).alerts(FRAUD_CARD)[FRAUD_CARD]
    )
    reporting.refresh_category_trends(warehouse)
    return warehouse.read(tables.CATEGORY_TRENDS).orderBy(
        "alert_date", "merchant_category"
    )


def category_alert_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in card alerts per merchant category, relative to the preceding week."""
    card_alerts = Inputs(spark, data_dir).alerts(FRAUD_CARD)[FRAUD_CARD]
    return reports.detect_alert_spikes(reports.build_category_trends(card_alerts))


def channel_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up logged volume by day and raw channel and status values, with subtotals."""
    return reports.build_channel_status_rollup(Inputs(spark, data_dir).logged)


def daily_summary_incremental_refresh(
    spark: SparkSession, data_dir: str, cut: datetime = MID_PERIOD
) -> DataFrame:
    """Update the daily summary with data arriving from ``cut`` onward and include the previous counts."""
    warehouse = Warehouse.scratch(spark)
    runs = _load_in_two_runs(Inputs(spark, data_dir), warehouse, cut)
    next(runs)
    await_queries(reporting.update_daily_summary(warehouse))
    previous_counts = checkpoint(
        warehouse.read(tables.DAILY_SUMMARY).select(
            "transaction_date",
            col("total_transactions").alias("previous_transactions"),
            col("fraud_alert_count").alias("previous_fraud_alerts"),
        )
    )
    next(runs)
    await_queries(reporting.update_daily_summary(warehouse))
    return warehouse.read(tables.DAILY_SUMMARY).join(
        previous_counts, "transaction_date", "left"
    )


def risk_tier_changes(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = MID_PERIOD,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Return customers whose risk tier increased after loading data arriving from ``cut`` onward."""
    warehouse = Warehouse.scratch(spark)
    for _ in _load_in_two_runs(Inputs(spark, data_dir), warehouse, cut):
        reporting.update_risk_profile(warehouse, as_of)
    return warehouse.read(tables.TIER_CHANGES)


def transaction_retention(
    spark: SparkSession, data_dir: str, now: datetime = RETENTION_RUN
) -> DataFrame:
    """Apply the retention policy at ``now`` and count the bronze and silver rows removed per day."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        ingest.ingest_messages(
            warehouse, Inputs(spark, data_dir).stream("transaction_messages")
        )
    )
    await_queries(ingest.load_silver_transactions(warehouse))

    def count_rows_per_day(count_column: str) -> DataFrame:
        layers = {
            "bronze": tables.BRONZE_TRANSACTIONS,
            "silver": tables.SILVER_TRANSACTIONS,
        }
        layer_dates = [
            warehouse.scan(table).select(lit(layer).alias("dataset"), DATA_DATE)
            for layer, table in layers.items()
        ]
        return (
            reduce(DataFrame.union, layer_dates)
            .groupBy("dataset", DATA_DATE)
            .agg(count("*").alias(count_column))
        )

    counts_before = checkpoint(count_rows_per_day("rows_before"))
    retention.apply_retention(warehouse, now=now)
    return (
        counts_before.join(
            count_rows_per_day("rows_kept"), ["dataset", DATA_DATE], "left"
        )
        .fillna(0, "rows_kept")
        .withColumn("rows_removed", col("rows_before") - col("rows_kept"))
    )
