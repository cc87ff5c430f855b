"""Command-line interface: `python -m stockwire <command> ...`."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockwire import audits, insurance, jobs, models, plans, sales, stock
from stockwire.session import get_or_create_session
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.database import DERBY, ORACLE, POSTGRESQL, STANDARD_SQL, Receiver
from stockwire.sinks.runs import Target
from stockwire.sources.database import Database
from stockwire.sources.registry import read_registry_file
from stockwire.sources.tables import Tables, open_tables
from stockwire.vocabulary import TenantOutcome

QUERIES = {
    name: getattr(package, name)
    for package in (plans, audits, stock, sales, insurance, models)
    for name in package.__all__
}

_SQL_TYPES = {
    "standard": STANDARD_SQL,
    "derby": DERBY,
    "oracle": ORACLE,
    "postgresql": POSTGRESQL,
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockwire").setLevel(logging.INFO)
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    options.command(get_or_create_session(), settings, options)


def _upload(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Report opening stock and unreported movements, and mark them."""
    tables = _tables(spark, options)
    totals = jobs.upload_run(
        spark, tables, options.target, settings, options.copy_ledger
    )
    _show(totals.orderBy("tenant", "bill_type"))


def _rebuild(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Rebuild third-party tenants' ledgers from their bills."""
    movements = jobs.ledger_rebuild(
        spark, _tables(spark, options), options.target, settings
    )
    _show(
        movements.groupBy("tenant", "come_from").count().orderBy("tenant", "come_from")
    )


def _export(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Write the movement report as ordered files, without marking anything."""
    report = jobs.ordered_report_export(
        spark, _tables(spark, options), options.target, settings
    )
    _show(report.groupBy("tenant", "bill_type").count().orderBy("tenant", "bill_type"))


def _correct(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Write reversals and replacements for received movements that have changed since."""
    corrections = jobs.report_corrections(
        spark, _tables(spark, options), options.target, settings
    )
    _show(corrections.groupBy("tenant", "action").count().orderBy("tenant", "action"))


def _list_obsolete_folders(
    spark: SparkSession, _settings: Settings, options: Namespace
) -> None:
    """List the folders of a target that nothing will read again."""
    for folder in jobs.obsolete_folders(Target(spark, options.target)):
        print(folder)


def _query(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Run an audit, analysis or model."""
    query = QUERIES[options.name]
    kwargs = (
        {"settings": settings}
        if "settings" in inspect.signature(query).parameters
        else {}
    )
    result = query(spark, _tables(spark, options), **kwargs)
    if options.output:
        result.write.parquet(options.output)
        result = spark.read.parquet(options.output)
    _show(result)


def _sync(spark: SparkSession, settings: Settings, options: Namespace) -> None:
    """Upload from the tenants' databases to the receiver's. Ends in an error if a tenant failed."""
    connections = json.loads(options.connections.read_text(encoding="utf-8"))
    clusters = {
        name: Database(**config) for name, config in connections["clusters"].items()
    }
    receiver_config = connections["receiver"]
    schema = receiver_config.pop("schema")
    sql_types = _SQL_TYPES[receiver_config.pop("types", "standard")]
    table_names = {
        name: receiver_config.pop(name)
        for name in Receiver._fields
        if name in receiver_config
    }
    outcomes = jobs.upload_databases(
        read_registry_file(spark, options.registry_file),
        clusters,
        Receiver(Database(**receiver_config), schema, sql_types, **table_names),
        Target(spark, options.target),
        settings,
    )
    _show(outcomes.orderBy("tenant"))
    if failed_count := outcomes.where(outcomes.outcome == TenantOutcome.FAILED).count():
        raise SystemExit(
            f"{failed_count} tenant(s) failed; their errors are in the run log"
        )


def _tables(spark: SparkSession, options: Namespace) -> Tables:
    return open_tables(spark, options.source, options.registry_file)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stockwire", description="Stock-movement reporting.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        _add_settings_arguments(subparser)
        return subparser

    upload_parser = add_command("upload", _upload)
    upload_parser.add_argument(
        "--copy-ledger", action="store_true", help="also write the marked ledger"
    )
    job_handlers = {"rebuild": _rebuild, "export": _export, "correct": _correct}
    for job_parser in (
        upload_parser,
        *(add_command(name, handler) for name, handler in job_handlers.items()),
    ):
        _add_source_arguments(job_parser)
        job_parser.add_argument("target", help="folder to write to")

    add_command("obsolete", _list_obsolete_folders).add_argument(
        "target", help="folder that jobs have written to"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    _add_source_arguments(query_parser)

    sync_parser = add_command("sync", _sync)
    sync_parser.add_argument("registry_file", help="tenant list as a text file")
    sync_parser.add_argument(
        "connections", type=Path, help="JSON file with the clusters and the receiver"
    )
    sync_parser.add_argument(
        "target", help="folder that keeps the rows and marks in between"
    )
    return parser


def _add_source_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "source", help="folder that holds each source table as <name>.parquet"
    )
    parser.add_argument(
        "--registry-file", help="tenant list as a text file, instead of a table"
    )


def _add_settings_arguments(parser: ArgumentParser) -> None:
    add_option = parser.add_argument_group("settings").add_argument
    add_option(
        "--programme",
        default=DEFAULT_SETTINGS.programme,
        help="LIKE pattern of the programme",
    )
    add_option(
        "--enrollment",
        default=DEFAULT_SETTINGS.enrollment,
        help="programme of rebuilt enrollments",
    )
    add_option(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.combine(date.today(), time()),
        help="local time that counts as now (default: the start of today)",
    )
    add_option(
        "--default-software",
        default=DEFAULT_SETTINGS.default_software,
        help="for tenants without one",
    )
    add_option(
        "--opening-memo",
        default=DEFAULT_SETTINGS.opening_memo,
        help="memo of opening stock entries",
    )
    add_option(
        "--programme-codes-only", action="store_true", help="count each movement once"
    )
    add_option(
        "--force-single-store",
        action="store_true",
        help="rebuild chains as single stores",
    )
    add_option(
        "--set-direction",
        action="store_true",
        help="give rebuilt movements an inout_flag",
    )
