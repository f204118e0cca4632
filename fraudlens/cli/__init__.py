"""Command-line interface with one subcommand per job. Run ``python -m fraudlens --help`` to list them."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from fraudlens.cli.arguments import build_parser
from fraudlens.cli.commands import Commands


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using ``spark`` if provided and creating a session otherwise."""
    options = build_parser().parse_args(argv)
    options.command(Commands(options, spark))
