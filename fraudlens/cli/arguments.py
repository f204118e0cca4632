"""The arguments of the commands."""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from functools import partial
from pathlib import Path

from fraudlens.cli.commands import DETECTORS, MODEL_DETECTOR, Commands
from fraudlens.jobs.retention import RETENTION
from fraudlens.operators.feed_audits import ALLOWED_LATENESS
from fraudlens.operators.repairs import STANDARD_REPAIRS
from fraudlens.operators.scoring import STANDARD_RULES, ScoringRules
from fraudlens.plans.catalog import discover_plans
from fraudlens.storage import tables


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def rules_file(path: str) -> ScoringRules:
    return ScoringRules.from_settings(
        json.loads(Path(path).read_text(encoding="utf-8"))
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="root folder of the tables and checkpoints"
    )
    parser.add_argument(
        "--database", default="fraudlens", help="catalog database of the tables"
    )


def _topic(parser: ArgumentParser, required: bool = True) -> None:
    place = parser.add_mutually_exclusive_group(required=required)
    place.add_argument(
        "--kafka-servers",
        help="log in as FRAUDLENS_KAFKA_USER with FRAUDLENS_KAFKA_PASSWORD",
    )
    place.add_argument(
        "--topic-folder", help="Parquet files of messages, in the place of a broker"
    )
    parser.add_argument("--topic", default="transactions")
    parser.add_argument(
        "--starting-offsets", default="latest", help="where a first run starts in Kafka"
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="messages (Kafka) or files (folder) per micro-batch",
    )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing",
        required=True,
        help="folder of watchlist entries, one JSON object per file",
    )


def _log(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--log", required=True, help="folder with the authorisation log as Parquet"
    )


def _sender(parser: ArgumentParser, required: bool = True) -> None:
    way = parser.add_mutually_exclusive_group(required=required)
    way.add_argument(
        "--smtp-host", help="log in as FRAUDLENS_SMTP_USER with FRAUDLENS_SMTP_PASSWORD"
    )
    way.add_argument("--sender", metavar="MODULE:FUNCTION", help="a sender of your own")
    way.add_argument(
        "--no-delivery",
        action="store_true",
        help="record letters as sent, but send none",
    )
    parser.add_argument(
        "--mail-from", help="the letters' From address; by default the SMTP user"
    )


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day of the account ages; by default today",
    )


def _job(parser: ArgumentParser) -> None:
    for group in (_warehouse, _sender, _as_of):
        group(parser)
    parser.add_argument(
        "--streaming-join", action="store_true", help="match cards in streaming state"
    )
    parser.add_argument(
        "--lateness",
        type=seconds,
        default=ALLOWED_LATENESS,
        help="that join's allowance in seconds",
    )
    parser.add_argument(
        "--salts",
        type=int,
        help="over how many keys that join spreads a card; fixed by its first run",
    )
    parser.add_argument(
        "--mail-connections",
        type=int,
        help="how many tasks send the letters of each kind at once",
    )


def _export(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of exported tables")


def _duration(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--duration", type=seconds, help="stop after so many seconds; by default never"
    )


def _rows(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fraudlens", description="Card-fraud monitoring on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Commands], None], *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = inspect.getdoc(command)
        own = commands.add_parser(name, help=text.splitlines()[0], description=text)
        own.set_defaults(command=command)
        for group in groups:
            group(own)
        return own

    customers = add(Commands.customers, _warehouse)
    customers.add_argument(
        "--changes", required=True, help="folder with the replicated rows as Parquet"
    )
    add(Commands.monitor, _job, partial(_topic, required=False), _landing)
    add(Commands.ingest, _warehouse, _topic, _duration)
    add(
        Commands.live_alerts,
        _warehouse,
        _topic,
        _duration,
        partial(_sender, required=False),
    )
    add(Commands.ingest_inferred, _warehouse, _landing)
    add(Commands.watchlist_versions, _warehouse)

    detect = add(Commands.detect, _warehouse, _log)
    detect.add_argument("--merchants", required=True, help="the merchants as Parquet")
    detect.add_argument(
        "--only", nargs="+", choices=[*DETECTORS, MODEL_DETECTOR], default=DETECTORS
    )
    detect.add_argument(
        "--rules",
        type=rules_file,
        default=STANDARD_RULES,
        help="JSON file of rule settings",
    )

    train = add(Commands.train, _warehouse, _export)
    train.add_argument(
        "--until", type=instant, required=True, help="later transactions are held out"
    )
    retry = add(Commands.retry, _warehouse, _sender)
    retry.add_argument(
        "--attempts",
        type=int,
        default=3,
        help="attempts per letter, the first included",
    )
    add(Commands.reports, _warehouse, _as_of)
    add(Commands.backfill, _job)
    add(Commands.rebuild, _job)
    replay = add(Commands.replay, _job)
    replay.add_argument(
        "--repairs", nargs="*", choices=STANDARD_REPAIRS, default=list(STANDARD_REPAIRS)
    )
    upgrade = add(Commands.upgrade_schema, _job)
    upgrade.add_argument(
        "--add",
        type=setting,
        nargs="+",
        required=True,
        metavar="FIELD=TYPE",
        help="new fields",
    )
    retention = add(Commands.retention, _job)
    retention.add_argument(
        "--days", type=float, default=RETENTION.days, help="how many days to keep"
    )
    add(Commands.retired, _warehouse)
    add(Commands.totals, _warehouse)
    show = add(Commands.show, _warehouse, _rows)
    show.add_argument(
        "table", choices=tables.BY_NAME, metavar="TABLE", help=", ".join(tables.BY_NAME)
    )

    add(Commands.publish_transactions, _log, _topic)
    publish_watchlist = add(Commands.publish_watchlist, _landing)
    publish_watchlist.add_argument("--sheet", required=True, help="CSV file or folder")

    add(Commands.plans)
    run = add(Commands.run, _export, _rows)
    run.add_argument("plan", choices=discover_plans(), metavar="PLAN")
    run.add_argument("--output", help="new folder for the whole result as Parquet")
    return parser
