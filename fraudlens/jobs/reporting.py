"""Full and incremental refreshes of the report tables. Both modes cover the entire history."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import utc_day
from fraudlens.jobs.retention import History
from fraudlens.operators import reports
from fraudlens.operators.joins import Keys
from fraudlens.session import run_concurrently
from fraudlens.storage import tables
from fraudlens.storage.kinds import BATCH_ID, DATA_DATE, LogTable, Table
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries, start_foreach_batch

_ALERT_TABLES = (tables.HIGH_VALUE_ALERTS, tables.CARD_ALERTS)
_SOURCE_TABLES = (tables.SILVER_TRANSACTIONS, *_ALERT_TABLES)
_CUSTOMER_KEY = "customer_id"

# Dates in ascending order, or None for all dates.
Days = Sequence[date] | None


def _read_alerts(warehouse: Warehouse, table: LogTable, days: Days) -> DataFrame:
    if days is None:
        return warehouse.read(table)
    # A predicate on the raw timestamp is pushed down to Parquet, skipping alert files from earlier days.
    lower_bound = col("transaction_timestamp") >= datetime.combine(days[0], time(), UTC)
    return warehouse.read(
        table, lower_bound & utc_day("transaction_timestamp").isin(days)
    )


def _build_daily_summary(warehouse: Warehouse, days: Days = None) -> DataFrame:
    history = History.of(warehouse)
    transactions = history.rows(None if days is None else col(DATA_DATE).isin(days))
    totals = history.with_expired(
        reports.to_daily_totals(transactions), tables.EXPIRED_DAILY_TOTALS
    )
    totals = (
        totals if days is None else totals.filter(col("transaction_date").isin(days))
    )
    return reports.build_daily_summary(
        totals, *[_read_alerts(warehouse, table, days) for table in _ALERT_TABLES]
    )


def _build_category_trends(warehouse: Warehouse, days: Days = None) -> DataFrame:
    return reports.build_category_trends(
        _read_alerts(warehouse, tables.CARD_ALERTS, days)
    )


def _overwrite_changed_days(
    warehouse: Warehouse,
    table: Table,
    sources: Sequence[LogTable],
    build_report: Callable[[Warehouse, Days], DataFrame],
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            warehouse.replace(table, build_report(warehouse, None))
        elif days := sorted(day for (day,) in batch_df.distinct().collect()):
            warehouse.replace_partitions(table, build_report(warehouse, days))

    streams = [
        warehouse.read_new(source).select(utc_day("transaction_timestamp").alias("day"))
        for source in sources
    ]
    return start_foreach_batch(
        warehouse, table.name, reduce(DataFrame.union, streams), process_batch
    )


def refresh_daily_summary(warehouse: Warehouse) -> None:
    """Fully rebuild the daily summary."""
    warehouse.replace(tables.DAILY_SUMMARY, _build_daily_summary(warehouse))


def update_daily_summary(warehouse: Warehouse) -> StreamingQuery:
    """Overwrite only the daily summary partitions that have new transactions or alerts."""
    return _overwrite_changed_days(
        warehouse, tables.DAILY_SUMMARY, _SOURCE_TABLES, _build_daily_summary
    )


def refresh_category_trends(warehouse: Warehouse) -> None:
    """Fully rebuild the card-alert category trends."""
    warehouse.replace(tables.CATEGORY_TRENDS, _build_category_trends(warehouse))


def update_category_trends(warehouse: Warehouse) -> StreamingQuery:
    """Overwrite only the daily category trend partitions that have new card alerts."""
    return _overwrite_changed_days(
        warehouse, tables.CATEGORY_TRENDS, [tables.CARD_ALERTS], _build_category_trends
    )


def _compute_customer_totals(
    warehouse: Warehouse, only_unstreamed: bool = False
) -> DataFrame:
    history = History.of(warehouse)
    predicate = col(BATCH_ID) < 0 if only_unstreamed else None
    totals = reports.to_customer_totals(
        history.rows(predicate),
        *[warehouse.read(table, predicate) for table in _ALERT_TABLES],
    )
    return history.with_expired(totals, tables.EXPIRED_CUSTOMER_TOTALS)


def _read_profile_date(warehouse: Warehouse) -> date | None:
    return (
        warehouse.read(tables.PROFILE_DATE).first().as_of
        if warehouse.is_written(tables.PROFILE_DATE)
        else None
    )


def _replace_profile(warehouse: Warehouse, totals: DataFrame, as_of: date) -> None:
    warehouse.replace(
        tables.RISK_PROFILE,
        reports.build_risk_profile(
            warehouse.read(tables.SILVER_CUSTOMERS), totals, as_of
        ),
    )
    warehouse.replace(
        tables.PROFILE_DATE, warehouse.rows_for(tables.PROFILE_DATE, [(as_of,)])
    )


def _start_profile_stream(warehouse: Warehouse, as_of: date) -> StreamingQuery:
    table = tables.RISK_PROFILE

    def initialize_profile(totals: DataFrame) -> None:
        totals = totals.unionByName(
            _compute_customer_totals(warehouse, only_unstreamed=True)
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                tables.CUSTOMER_TOTALS, reports.compact_customer_totals(totals), 0
            ),
            lambda: _replace_profile(warehouse, totals, as_of),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = batch_df.filter(col("origin").isNotNull())
        if batch_id == 0:
            return initialize_profile(totals)
        changed_keys, _ = run_concurrently(
            warehouse.spark,
            lambda: Keys.of(batch_df, _CUSTOMER_KEY),
            lambda: warehouse.append(
                tables.CUSTOMER_TOTALS,
                reports.compact_customer_totals(totals),
                batch_id,
            ),
        )
        profile_inputs = [
            changed_keys.select(warehouse.read(source))
            for source in (tables.SILVER_CUSTOMERS, tables.CUSTOMER_TOTALS)
        ]
        warehouse.append(
            table, reports.build_risk_profile(*profile_inputs, as_of), batch_id
        )
        previous = warehouse.read_keys(table, changed_keys, before=batch_id)
        current = warehouse.read_batches(table, [batch_id])
        warehouse.append(
            tables.TIER_CHANGES, reports.find_tier_changes(previous, current), batch_id
        )

    activity = reports.to_customer_totals(*map(warehouse.read_new, _SOURCE_TABLES))
    changes = activity.unionByName(
        warehouse.read_new(tables.SILVER_CUSTOMERS).select(_CUSTOMER_KEY), True
    )
    return start_foreach_batch(warehouse, table.name, changes, process_batch)


def update_risk_profile(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Update profiles for customers with new transactions, alerts or record versions, and log tier changes.

    New rows are added to the stored totals, so earlier transactions are not rescanned. Account ages are
    computed at ``as_of`` (default: today). When that date changes, all profiles are rebuilt from the totals.
    """
    as_of = as_of or datetime.now(UTC).date()
    await_queries(_start_profile_stream(warehouse, as_of))
    if _read_profile_date(warehouse) not in (None, as_of):
        _replace_totals(warehouse, warehouse.read(tables.CUSTOMER_TOTALS), as_of)


def _replace_totals(warehouse: Warehouse, totals: DataFrame, as_of: date) -> None:
    warehouse.replace(tables.CUSTOMER_TOTALS, reports.compact_customer_totals(totals))
    _replace_profile(warehouse, warehouse.read(tables.CUSTOMER_TOTALS), as_of)


def refresh_risk_profile(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Fully rebuild the risk profile and any stored running totals from the silver and alert tables."""
    as_of = as_of or datetime.now(UTC).date()
    if warehouse.is_written(tables.CUSTOMER_TOTALS):
        # Let the stream catch up first, or it would later double-count rows already in the rebuilt totals.
        await_queries(_start_profile_stream(warehouse, as_of))
        _replace_totals(warehouse, _compute_customer_totals(warehouse), as_of)
    else:
        _replace_profile(warehouse, _compute_customer_totals(warehouse), as_of)


def refresh_reports(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Fully rebuild all three reports."""
    run_concurrently(
        warehouse.spark,
        partial(refresh_risk_profile, warehouse, as_of),
        partial(refresh_daily_summary, warehouse),
        partial(refresh_category_trends, warehouse),
    )


def update_reports(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Incrementally update all three reports. Writes nothing if the input and as-of date are unchanged."""
    run_concurrently(
        warehouse.spark,
        partial(update_risk_profile, warehouse, as_of),
        lambda: await_queries(update_daily_summary(warehouse)),
        lambda: await_queries(update_category_trends(warehouse)),
    )
