"""Delete expired transactions from bronze and silver while preserving their totals in the reports.

Before deleting silver rows, a run stores their totals and then records itself in the run log. Reports switch
from the rows to the totals only once that record exists, so a failure at any point leaves them unchanged.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from fraudlens.jobs import ingest
from fraudlens.jobs.schema_versions import TransactionSchema
from fraudlens.operators import reports
from fraudlens.session import run_concurrently
from fraudlens.storage import tables
from fraudlens.storage.kinds import BATCH_ID, DATA_DATE, LogTable
from fraudlens.storage.warehouse import Warehouse

RETENTION = timedelta(days=30)


@dataclass(frozen=True)
class History:
    """The full silver transaction history: retained rows plus aggregated totals of expired rows."""

    warehouse: Warehouse
    runs: list[dict]

    @classmethod
    def of(cls, warehouse: Warehouse) -> "History":
        has_runs = warehouse.is_written(tables.RETENTION_RUNS)
        return cls(
            warehouse,
            (
                warehouse.scan(tables.RETENTION_RUNS).toArrow().to_pylist()
                if has_runs
                else []
            ),
        )

    @property
    def cutoff(self) -> datetime | None:
        """The latest retention cutoff. Older rows may have been deleted."""
        return max((run["cutoff"].astimezone(UTC) for run in self.runs), default=None)

    @property
    def is_row(self) -> Column:
        """Predicate excluding silver rows already in the expired totals. Such rows remain only after a failed run."""
        location = self.warehouse.location(tables.SILVER_TRANSACTIONS)
        is_aggregated = lit(False)
        for run in self.runs:
            if run["silver_location"] == location:
                is_aggregated |= (col(BATCH_ID) <= run["silver_batch"]) & (
                    col("transaction_timestamp") < run["cutoff"]
                )
        return ~is_aggregated

    def rows(self, where: Column | None = None) -> DataFrame:
        """Read the silver transactions that are not included in the expired totals."""
        return self.warehouse.read(
            tables.SILVER_TRANSACTIONS,
            self.is_row if where is None else self.is_row & where,
        )

    def with_expired(self, totals: DataFrame, table: LogTable) -> DataFrame:
        """Union ``totals`` with the expired transaction totals stored in ``table``."""
        if not self.runs:
            return totals
        is_committed = col(BATCH_ID).isin([run[BATCH_ID] for run in self.runs])
        return totals.unionByName(self.warehouse.read(table, is_committed))


def apply_retention(
    warehouse: Warehouse, keep: timedelta = RETENTION, now: datetime | None = None
) -> None:
    """Expire bronze messages by broker timestamp and silver transactions by event time.

    Streams reading from silver must have caught up. Messages not yet processed into silver are retained.
    """
    history, cutoff = (
        History.of(warehouse),
        (now or datetime.now(UTC)).astimezone(UTC) - keep,
    )
    # Rows aggregated by an earlier run must be deleted, even if the retention period has since been extended.
    cutoff = max(cutoff, history.cutoff or cutoff)
    _record_retention_run(history, cutoff)
    last_processed_batch = ingest.get_last_processed_batches(warehouse)[
        tables.BRONZE_TRANSACTIONS
    ]
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.expire(
            tables.BRONZE_TRANSACTIONS, cutoff, followed_to=last_processed_batch
        ),
        lambda: warehouse.expire(TransactionSchema.newest(warehouse).silver, cutoff),
    )


def _record_retention_run(history: History, cutoff: datetime) -> None:
    warehouse = history.warehouse
    silver = tables.SILVER_TRANSACTIONS
    expiring = history.rows(
        (col(DATA_DATE) <= cutoff.date()) & (col("transaction_timestamp") < cutoff)
    )
    if cutoff == history.cutoff and expiring.isEmpty():
        return
    totals = {
        tables.EXPIRED_DAILY_TOTALS: reports.compact_daily_totals(
            reports.to_daily_totals(expiring)
        ),
        tables.EXPIRED_CUSTOMER_TOTALS: reports.compact_customer_totals(
            reports.to_spending_totals(expiring)
        ),
    }
    next_batch_id = 1 + max(
        (batch_id for table in totals for batch_id in warehouse.batch_ids(table)),
        default=-1,
    )
    warehouse.append_all(totals, next_batch_id)
    run = (
        cutoff,
        warehouse.location(silver),
        max(warehouse.batch_ids(silver), default=-1),
    )
    warehouse.append(
        tables.RETENTION_RUNS,
        warehouse.rows_for(tables.RETENTION_RUNS, [run]),
        next_batch_id,
    )
