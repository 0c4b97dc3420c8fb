"""Command-line interface for manual and scheduled runs. Failed jobs exit with a non-zero status."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from barhouse.analytics.screens import STANDARD_SCREEN
from barhouse.commands import COMMANDS, QuerySource, exchange_today, parse_instant
from barhouse.plans.warehouse import DATABASE, Warehouse
from barhouse.queries.catalog import QUERIES
from barhouse.session import get_session
from barhouse.sources.inputs import Inputs
from barhouse.streaming.arrivals import Arrivals
from barhouse.streaming.tables import LiveWarehouse


def _add_options(parser: argparse.ArgumentParser, parameter: str) -> None:
    """Add the CLI options for one command parameter."""
    add = parser.add_argument
    match parameter:
        case "warehouse":
            add("--warehouse", required=True, help="root folder of the stored tables")
            add(
                "--strict-mart",
                action="store_true",
                help="the mart needs known baselines",
            )
        case "live":
            add(
                "--live",
                required=True,
                help="root folder of the tables that streams write",
            )
        case "source":
            source_group = parser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--data", help="folder of input tables")
            source_group.add_argument(
                "--warehouse", help="root folder of the stored tables"
            )
        case "grain":
            add(
                "--grain",
                choices=("month", "day"),
                required=True,
                help="span of a partition",
            )
        case "inputs":
            add("--data", required=True, help="folder of input tables")
            add(
                "--watchlist",
                help="CSV file or folder to use instead of the watchlist table",
            )
        case "arrivals":
            add("--arrivals", required=True, help="folder in which Parquet files land")
            add("--checkpoint", required=True, help="folder for this stream's progress")
            add("--bytes-per-batch", type=int, default=Arrivals.bytes_per_batch)
            add(
                "--poll-seconds",
                type=int,
                help="keep running; by default, stop once caught up",
            )
        case "run_id":
            add(
                "--run-id",
                type=int,
                required=True,
                help="the run's id in the load_runs table",
            )
        case "day":
            add("--day", type=date.fromisoformat, required=True, help="the trade date")
        case "loaded_at":
            add(
                "--loaded-at",
                type=parse_instant,
                default=datetime.now(UTC),
                help="default: now",
            )
        case "today":
            today = exchange_today()
            add(
                "--today",
                type=date.fromisoformat,
                default=today,
                help="default: New York's date",
            )
        case "corrections":
            add(
                "--corrections",
                action="store_true",
                help="let newer rows update stored bars",
            )
        case "min_return" | "max_volatility" | "picks":
            default = getattr(STANDARD_SCREEN, parameter)
            flag = f"--{parameter.replace('_', '-')}"
            add(flag, type=type(default), default=default, help=f"default: {default}")
        case "database":
            add(
                "--database",
                default=DATABASE,
                help=f"qualifies the names; default: {DATABASE}",
            )
        case "statement":
            add(
                "statement",
                help="for example: SELECT max(trade_date) FROM mart_stock_features",
            )
        case "model_dir":
            add(
                "--model-dir", required=True, help="folder in which the model was saved"
            )
        case "name":
            add(
                "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
            )
            parser.epilog = "\n".join(
                f"{name}: {query.__doc__}" for name, query in QUERIES.items()
            )
        case "parameters":
            add(
                "--set",
                dest="parameters",
                action="append",
                default=[],
                metavar="KEY=VALUE",
            )


def _resolve_argument(
    spark: SparkSession, options: argparse.Namespace, parameter: str
) -> object:
    match parameter:
        case "spark":
            return spark
        case "warehouse":
            return Warehouse(spark, options.warehouse, options.strict_mart)
        case "live":
            return LiveWarehouse(spark, options.live)
        case "source":
            return QuerySource(options.data, options.warehouse)
        case "inputs":
            return Inputs(spark, options.data, options.watchlist)
        case "arrivals":
            return Arrivals(
                options.arrivals,
                options.checkpoint,
                options.bytes_per_batch,
                options.poll_seconds,
            )
    return getattr(options, parameter)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in :data:`barhouse.commands.COMMANDS`."""
    parser = argparse.ArgumentParser(prog="barhouse", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subcommand.set_defaults(command=command)
        signature = inspect.signature(command, eval_str=True)
        for parameter in signature.parameters:
            _add_options(subcommand, parameter)
        if signature.return_annotation is DataFrame:
            subcommand.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subcommand.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any, or write it to Parquet."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("barhouse").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or get_session()
    parameters = inspect.signature(options.command).parameters
    result = options.command(
        *(_resolve_argument(spark, options, name) for name in parameters)
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
