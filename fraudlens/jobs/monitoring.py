"""The end-to-end monitoring job, from the two raw feeds to notifications and reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fraudlens.jobs import alerting, ingest, maintenance, notify, reporting, retention
from fraudlens.operators.notifications import FRAUD_CARD, HIGH_VALUE, Sender
from fraudlens.operators.quality import Rule
from fraudlens.operators.repairs import STANDARD_REPAIRS, Repair
from fraudlens.schemas import Columns
from fraudlens.session import run_concurrently
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.matching import Matching
from fraudlens.streaming.runs import await_queries, run_with_state_metrics


@dataclass(frozen=True)
class MonitoringJob:
    """Incremental job that processes new data and stops. If a step fails, the next run resumes it.

    The customer job, ``publish_customers``, is separate and must run first. By default, cards are
    matched against the silver tables, which is stateless and drops no late rows. Set
    ``matching`` to use a streaming join instead, which avoids scanning silver on every run.
    """

    warehouse: Warehouse
    sender: Sender
    matching: Matching | None = None
    transaction_rules: Sequence[Rule] = ()
    watchlist_rules: Sequence[Rule] = ()
    as_of: date | None = None
    mail_connections: int | None = None

    def run(self, messages: DataFrame | None, watchlist_files: DataFrame) -> None:
        """Ingest, clean, alert, notify and report.

        Pass None for ``messages`` when a long-running ingestion stream populates bronze.
        """
        warehouse = self.warehouse
        customers_table = tables.SILVER_CUSTOMERS
        if not warehouse.has_stream(customers_table.name) and not warehouse.is_written(
            customers_table
        ):
            raise RuntimeError(
                "publish the customers first: transactions are judged only once"
            )
        self._catch_up(messages, watchlist_files)

    def backfill(self) -> DataFrame:
        """Backfill card alerts missed because of late data, refresh the reports and return the added alerts."""
        self._catch_up()
        added_alerts = maintenance.backfill_card_alerts(self.warehouse)
        self._report()
        return added_alerts

    def rebuild(self) -> None:
        """Rebuild silver transactions, alerts and reports from bronze after a faulty release."""
        self._catch_up()
        maintenance.rebuild_from_bronze(self.warehouse, self.transaction_rules)
        maintenance.backfill_card_alerts(self.warehouse)
        self._report()

    def apply_retention(
        self, keep: timedelta = retention.RETENTION, now: datetime | None = None
    ) -> None:
        """Remove expired transactions from bronze and silver, once all have been processed and reported."""
        self._catch_up()
        retention.apply_retention(self.warehouse, keep, now)

    def replay_quarantine(
        self, repairs: Mapping[str, Repair] = STANDARD_REPAIRS
    ) -> DataFrame:
        """Reprocess the quarantined messages that ``repairs`` can fix, then update alerts and reports."""
        self._take_messages(None)
        validation_results = maintenance.replay_quarantine(
            self.warehouse, repairs, self.transaction_rules
        )
        self._catch_up()
        return validation_results

    def upgrade_schema(self, fields: Columns) -> int:
        """Upgrade the transaction schema to ``fields`` and return its version number."""
        self._catch_up()
        return maintenance.upgrade_schema(self.warehouse, fields).version

    def _catch_up(
        self, messages: DataFrame | None = None, files: DataFrame | None = None
    ) -> None:
        spark = self.warehouse.spark
        run_concurrently(
            spark,
            lambda: self._take_messages(messages),
            lambda: self._take_watchlist(files),
        )
        run_concurrently(spark, self._check_limits, self._match_cards)
        run_concurrently(
            spark,
            lambda: reporting.update_reports(self.warehouse, self.as_of),
            self._notify,
        )

    def _take_messages(self, messages: DataFrame | None) -> None:
        if messages is not None:
            await_queries(ingest.ingest_messages(self.warehouse, messages))
        await_queries(
            ingest.load_silver_transactions(self.warehouse, self.transaction_rules)
        )

    def _take_watchlist(self, files: DataFrame | None) -> None:
        if files is not None:
            await_queries(ingest.ingest_watchlist(self.warehouse, files))
        await_queries(
            ingest.load_silver_watchlist(self.warehouse, self.watchlist_rules)
        )

    def _check_limits(self) -> None:
        await_queries(alerting.stream_high_value_alerts(self.warehouse))

    def _match_cards(self) -> None:
        if self.matching is None:
            await_queries(alerting.stream_stateless_card_alerts(self.warehouse))
        else:
            run_with_state_metrics(
                self.warehouse,
                lambda: alerting.raise_card_alerts(self.warehouse, self.matching),
            )

    def _notify(self) -> None:
        notify.send_all_emails(self.warehouse, self.sender, self.mail_connections)

    def _report(self) -> None:
        reporting.refresh_reports(self.warehouse, self.as_of)


def get_output_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the total amount of each of the job's outputs."""
    read = warehouse.read
    alert_kind = col("alert_kind")
    outputs = {
        "bronze_transactions": (read(tables.BRONZE_TRANSACTIONS), None),
        "bronze_watchlist": (read(tables.BRONZE_WATCHLIST), None),
        "silver_transactions": (read(tables.SILVER_TRANSACTIONS), "amount"),
        "silver_watchlist": (read(tables.SILVER_WATCHLIST), None),
        "high_value_alerts": (read(tables.HIGH_VALUE_ALERTS), "amount"),
        "fraud_card_alerts": (read(tables.CARD_ALERTS), "amount"),
        "high_value_notifications": (
            read(tables.OUTBOX, alert_kind == HIGH_VALUE),
            None,
        ),
        "fraud_card_notifications": (
            read(tables.OUTBOX, alert_kind == FRAUD_CARD),
            None,
        ),
        "customer_risk_profile": (
            read(tables.RISK_PROFILE),
            "total_transaction_amount",
        ),
        "daily_transaction_summary": (read(tables.DAILY_SUMMARY), "total_volume"),
        "fraud_trends_by_category": (
            read(tables.CATEGORY_TRENDS),
            "total_fraud_amount",
        ),
    }
    totals = [
        df.agg(
            lit(dataset).alias("dataset"),
            count("*").alias("row_count"),
            (F.sum(amount_column) if amount_column else lit(None).cast("double")).alias(
                "amount_total"
            ),
        )
        for dataset, (df, amount_column) in outputs.items()
    ]
    return reduce(DataFrame.union, totals)
