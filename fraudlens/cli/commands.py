"""CLI command implementations. Each command's docstring is used as its help text."""

import os
import pkgutil
from argparse import Namespace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fraudlens import schemas
from fraudlens.jobs import (
    alerting,
    detection,
    dimensions,
    ingest,
    notify,
    publish,
    reporting,
    training,
)
from fraudlens.jobs.monitoring import MonitoringJob, get_output_totals
from fraudlens.jobs.schema_versions import TransactionSchema
from fraudlens.operators.notifications import Sender, make_dry_run_sender
from fraudlens.operators.repairs import STANDARD_REPAIRS
from fraudlens.plans.catalog import discover_plans
from fraudlens.plans.inputs import Inputs
from fraudlens.session import build_session
from fraudlens.sources.broker import Broker, TopicFolder
from fraudlens.sources.files import stream_parquet
from fraudlens.sources.landing import LandingFolder, read_sheet
from fraudlens.sources.mail import MailSender
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.matching import Matching
from fraudlens.streaming.runs import PROCESSING_TIME_TRIGGER, await_queries, run_for

DETECTORS = (
    "scores",
    "arrival-flags",
    "new-devices",
    "bursts",
    "card-testing",
    "cooldown",
)
# Opt-in, because it requires the weights saved by the train command.
MODEL_DETECTOR = "model-scores"


def _get_credentials(service: str) -> tuple[str, str]:
    """Read credentials from environment variables to keep them out of process lists and shell history."""
    user_var = f"FRAUDLENS_{service}_USER"
    password_var = f"FRAUDLENS_{service}_PASSWORD"
    if user_var not in os.environ or password_var not in os.environ:
        raise SystemExit(f"set {user_var} and {password_var}")
    return os.environ[user_var], os.environ[password_var]


class Commands:
    """CLI command handlers, configured by the parsed ``options``."""

    def __init__(self, options: Namespace, spark: SparkSession | None = None) -> None:
        self._options = options
        self._given_session = spark

    def customers(self) -> None:
        """Publish customer changes, upsert each customer's latest record and update the history table."""
        changes = stream_parquet(
            self._spark, self._options.changes, schemas.CUSTOMER_CHANGE_SCHEMA
        )
        steps = (
            ingest.publish_customers,
            dimensions.upsert_customers,
            dimensions.track_customer_history,
        )
        await_queries(*[start_query(self._warehouse, changes) for start_query in steps])

    def monitor(self) -> None:
        """Process new messages and watchlist files into alerts, emails and reports, then stop.

        Omit the topic if bronze is populated by the ingest command.
        """
        options = self._options
        messages = (
            self._messages() if options.kafka_servers or options.topic_folder else None
        )
        self._job().run(messages, LandingFolder(options.landing).read(self._spark))

    def ingest(self) -> None:
        """Continuously append messages from the topic to bronze."""
        run_for(
            self._options.duration,
            ingest.ingest_messages(
                self._warehouse, self._messages(), PROCESSING_TIME_TRIGGER
            ),
        )

    def live_alerts(self) -> None:
        """Stream high-value alerts directly from the topic and email them if a sender is configured.

        The monitor command does not send duplicate emails for these alerts.
        """
        warehouse = self._warehouse
        options = self._options
        sender = (
            self._sender()
            if options.smtp_host or options.sender or options.no_delivery
            else None
        )
        queries = [alerting.stream_live_alerts(warehouse, self._messages())]
        if sender:
            queries.append(
                notify.send_emails(
                    warehouse,
                    notify.LIVE_HIGH_VALUE,
                    sender,
                    trigger=PROCESSING_TIME_TRIGGER,
                )
            )
        run_for(options.duration, *queries)

    def ingest_inferred(self) -> None:
        """Ingest new watchlist files into a bronze table whose schema is inferred on the first run."""
        landing = LandingFolder(self._options.landing)
        fields = ingest.get_or_infer_fields(
            self._warehouse, landing.snapshot(self._spark)
        )
        await_queries(
            ingest.ingest_inferred_watchlist(
                self._warehouse, landing.read(self._spark), fields
            )
        )

    def watchlist_versions(self) -> None:
        """Update each watchlist entry's latest state and history from silver."""
        warehouse = self._warehouse
        await_queries(
            dimensions.upsert_entries(warehouse),
            dimensions.track_entry_history(warehouse),
        )

    def detect(self) -> None:
        """Run the scorer and the other detectors on new records in the authorisation log."""
        warehouse = self._warehouse
        options = self._options
        if not warehouse.has_stream(tables.CURRENT_CUSTOMERS.name):
            raise SystemExit(
                "run the customers command first: transactions are judged only once"
            )
        auth_log = stream_parquet(
            self._spark, options.log, schemas.LOGGED_TRANSACTION_SCHEMA
        )
        customers, entries = map(
            warehouse.read, (tables.CURRENT_CUSTOMERS, tables.SILVER_WATCHLIST)
        )
        merchants = self._parquet(options.merchants, schemas.MERCHANT_SCHEMA)
        query_factories = {
            "scores": lambda: detection.score_stream(
                warehouse, auth_log, customers, merchants, options.rules
            ),
            "arrival-flags": lambda: detection.flag_in_arrival_order(
                warehouse, auth_log, options.rules
            ),
            "new-devices": lambda: detection.report_new_devices(
                warehouse, auth_log, customers
            ),
            "bursts": lambda: detection.report_bursts(warehouse, auth_log),
            "card-testing": lambda: detection.report_card_testing(warehouse, auth_log),
            "cooldown": lambda: detection.throttle_alerts(warehouse, auth_log, entries),
            MODEL_DETECTOR: lambda: detection.score_stream_with_model(
                warehouse, auth_log, customers, merchants
            ),
        }
        await_queries(*[query_factories[name]() for name in options.only])

    def train(self) -> None:
        """Fit the classifier, rule weights, peer groups and anomaly model on exported data and save them."""
        labelled = Inputs(self._spark, self._options.data).labelled()
        training.train_models(self._warehouse, labelled, self._options.until)
        self._warehouse.read(tables.CLASSIFIER_QUALITY).show()

    def retry(self) -> None:
        """Retry each failed email once and dead-letter those that reach the attempt limit."""
        await_queries(
            notify.retry_failed_emails(
                self._warehouse, self._sender(), self._options.attempts
            )
        )

    def reports(self) -> None:
        """Run a full refresh of the three reports."""
        reporting.refresh_reports(self._warehouse, self._options.as_of)

    def backfill(self) -> None:
        """Backfill card alerts that the streaming join missed because of late data."""
        print(f"{self._job().backfill().count()} alerts added")

    def rebuild(self) -> None:
        """Rebuild silver transactions, alerts and reports from bronze."""
        self._job().rebuild()

    def replay(self) -> None:
        """Repair quarantined messages and replay those that pass validation into alerts and reports."""
        validated = self._job().replay_quarantine(
            {name: STANDARD_REPAIRS[name] for name in self._options.repairs}
        )
        print(
            f"{validated.filter('size(failed_rules) = 0').count()} of {validated.count()} messages replayed"
        )

    def upgrade_schema(self) -> None:
        """Add fields to the transaction schema and backfill them from bronze for existing transactions."""
        fields = {
            **TransactionSchema.newest(self._warehouse).fields,
            **dict(self._options.add),
        }
        print(f"schema version {self._job().upgrade_schema(fields)}")

    def retention(self) -> None:
        """Remove expired transactions from bronze and silver. They still count towards the reports."""
        self._job().apply_retention(timedelta(days=self._options.days))

    def retired(self) -> None:
        """List folders that are no longer used by any table. Nothing is deleted."""
        for folder in self._warehouse.retired_folders():
            print(folder)

    def totals(self) -> None:
        """Print row counts per layer for reconciliation after a load."""
        get_output_totals(self._warehouse).show(truncate=False)

    def show(self) -> None:
        """Print the first rows of a table."""
        table = tables.BY_NAME[self._options.table]
        if table is tables.SILVER_TRANSACTIONS:
            table = TransactionSchema.newest(self._warehouse).silver
        self._warehouse.read(table).show(self._options.rows)

    def publish_transactions(self) -> None:
        """Publish the authorisation log to the topic as keyed JSON messages."""
        auth_log = self._parquet(self._options.log, schemas.LOGGED_TRANSACTION_SCHEMA)
        publish.publish_transactions(auth_log, self._topic())

    def publish_watchlist(self) -> None:
        """Publish new entries from the analysts' CSV sheet to the landing folder."""
        records = read_sheet(self._spark, self._options.sheet)
        published = publish.publish_new_entries(
            records, LandingFolder(self._options.landing)
        )
        print(f"{published.count()} entries published")

    def plans(self) -> None:
        """List the available plans: predefined pipelines that run on a folder of exported tables."""
        for name, plan in discover_plans().items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")

    def run(self) -> None:
        """Run a plan and print its first rows, or write the full result to a new folder."""
        options = self._options
        result = discover_plans()[options.plan](self._spark, options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(options.rows)

    @cached_property
    def _spark(self) -> SparkSession:
        return self._given_session or build_session(dict(self._options.conf))

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._options.warehouse, self._options.database)

    def _parquet(self, path: str, schema: schemas.Columns) -> DataFrame:
        return self._spark.read.schema(schemas.to_ddl(schema)).parquet(path)

    def _topic(self) -> Broker | TopicFolder:
        options = self._options
        if options.topic_folder:
            return TopicFolder(options.topic_folder, options.topic)
        return Broker(
            options.kafka_servers,
            options.topic,
            *_get_credentials("KAFKA"),
            options.starting_offsets,
        )

    def _messages(self) -> DataFrame:
        return self._topic().read(self._spark, self._options.batch_limit)

    def _sender(self) -> Sender:
        options = self._options
        if options.smtp_host:
            user, password = _get_credentials("SMTP")
            return MailSender(
                options.smtp_host, options.mail_from or user, user, password
            )
        return (
            pkgutil.resolve_name(options.sender)
            if options.sender
            else make_dry_run_sender("@")
        )

    def _job(self) -> MonitoringJob:
        options = self._options
        matching = (
            Matching(options.lateness, options.salts)
            if options.streaming_join
            else None
        )
        return MonitoringJob(
            self._warehouse,
            self._sender(),
            matching,
            as_of=options.as_of,
            mail_connections=options.mail_connections,
        )
