"""Shared plan inputs: exported tables, derived DataFrames and default dates."""

from collections.abc import Iterator
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, from_json, transform, trim

from fraudlens.functions.text import decode_utf8
from fraudlens.functions.times import parse_instant
from fraudlens.jobs import ingest, maintenance
from fraudlens.operators import conform, scoring, versions
from fraudlens.operators.alerts import card_alerts, high_value_alerts
from fraudlens.operators.notifications import FRAUD_CARD, HIGH_VALUE
from fraudlens.operators.score_reports import with_fraud_label
from fraudlens.schemas import TRANSACTION_SCHEMA
from fraudlens.session import materialize, run_concurrently
from fraudlens.sources.exports import ExportReader
from fraudlens.sources.replay import Replay
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries

# Default dates for the plans, used unless the caller overrides them.
FIRST_WATCHLIST_RUN = datetime(2025, 1, 8, tzinfo=UTC)
CUSTOMER_RELEASE = datetime(2025, 2, 1, tzinfo=UTC)
MID_PERIOD = datetime(2025, 2, 15, tzinfo=UTC)
MID_PERIOD_RETENTION = datetime(2025, 2, 15, 12, tzinfo=UTC)
RETENTION_RUN = datetime(2025, 3, 1, 12, tzinfo=UTC)
REPORT_DATE = date(2025, 4, 1)

# Number of triggered runs a replay is split into.
REPLAY_RUNS = 3

# A (message stream, watchlist file stream) pair.
Feeds = tuple[DataFrame, DataFrame]


class Inputs(ExportReader):
    """Provides the exported tables and the operator inputs derived from them in batch."""

    @property
    def messages(self) -> DataFrame:
        return self.spread("transaction_messages", self.read("transaction_messages"))

    @property
    def message_stream(self) -> DataFrame:
        return self.spread("transaction_messages", self.stream("transaction_messages"))

    @property
    def files(self) -> DataFrame:
        return self.read("watchlist_files")

    @property
    def changes(self) -> DataFrame:
        return self.read("customer_versions")

    @property
    def merchants(self) -> DataFrame:
        return self.read("merchants")

    @property
    def log(self) -> DataFrame:
        return self.read("card_transactions")

    @property
    def streamed(self) -> DataFrame:
        """Valid transactions from the topic."""
        return conform.get_valid_transactions(self.messages)

    @property
    def logged(self) -> DataFrame:
        """Valid transactions from the authorisation log."""
        return conform.get_valid_log_records(self.log)

    @property
    def entries(self) -> DataFrame:
        return conform.get_valid_entries(self.files)

    @property
    def customers(self) -> DataFrame:
        return conform.get_valid_customers(self.changes)

    @property
    def current_customers(self) -> DataFrame:
        return versions.latest_customers(self.customers)

    def alerts(self, *alert_kinds: str) -> dict[str, DataFrame]:
        """Return the requested alerts keyed by kind, parsing the messages only once."""
        transactions = self.streamed.select(*TRANSACTION_SCHEMA)
        if len(alert_kinds) > 1:
            transactions = materialize(transactions)
        alert_builders = {
            HIGH_VALUE: lambda: high_value_alerts(transactions, self.customers),
            FRAUD_CARD: lambda: card_alerts(transactions, self.entries, self.customers),
        }
        return {kind: alert_builders[kind]() for kind in alert_kinds}

    def scored(self) -> DataFrame:
        """Score the logged transactions using the standard rules."""
        return scoring.score_transactions(
            self.logged, self.current_customers, self.merchants
        )

    def labelled(self) -> DataFrame:
        """Return the scored transactions with their confirmed fraud labels."""
        return with_fraud_label(self.scored(), self.read("fraud_labels"))

    def silver_warehouse(self) -> Warehouse:
        """Create a scratch warehouse and batch-load its silver tables."""
        warehouse = Warehouse.scratch(self.spark)
        maintenance.load_silver(warehouse, self.messages, self.files, self.changes)
        return warehouse

    def replay_by_event_time(self, num_runs: int) -> Iterator[Feeds]:
        """Replay messages and watchlist files in event-time order, so no records arrive late."""

        def extract_event_time(payload: Column, field_name: str) -> Column:
            # Bind the field to a lambda variable so the JSON is parsed once rather than once per use.
            value_array = array(
                trim(from_json(payload, f"{field_name} string")[field_name])
            )
            return transform(value_array, parse_instant)[0]

        message_time = extract_event_time(
            decode_utf8(col("msg_value")), "transaction_timestamp"
        )
        return self._replay(
            message_time,
            extract_event_time(col("file_text"), "effective_from"),
            num_runs,
        )

    def replay_by_arrival(self, num_runs: int) -> Iterator[Feeds]:
        """Replay messages and watchlist files in arrival order."""
        return self._replay("msg_timestamp", "modified_at", num_runs)

    def replay_around(self, cutoff: datetime) -> Iterator[Feeds]:
        """Replay the messages and watchlist files that arrived before ``cutoff``, then the rest."""
        replays = run_concurrently(
            self.spark,
            lambda: Replay(self.messages, "msg_timestamp", [cutoff]),
            lambda: Replay(self.files, "modified_at", [cutoff]),
        )
        return zip(*replays, strict=True)

    def _replay(
        self, message_time: Column | str, file_time: Column | str, num_runs: int
    ) -> Iterator[Feeds]:
        replays = run_concurrently(
            self.spark,
            lambda: Replay.evenly(self.messages, message_time, num_runs),
            lambda: Replay.evenly(self.files, file_time, num_runs),
        )
        return zip(*replays, strict=True)


def stream_to_silver(
    warehouse: Warehouse,
    messages: DataFrame | None = None,
    files: DataFrame | None = None,
    changes: DataFrame | None = None,
) -> None:
    """Load the given raw streams into silver in one triggered run, without writing to bronze."""
    queries = []
    if messages is not None:
        queries.append(
            ingest.load_silver_transactions(
                warehouse, bronze=conform.to_bronze_messages(messages)
            )
        )
    if files is not None:
        queries.append(
            ingest.load_silver_watchlist(
                warehouse, bronze=conform.to_bronze_watchlist(files)
            )
        )
    if changes is not None:
        queries.append(ingest.publish_customers(warehouse, changes))
    await_queries(*queries)
