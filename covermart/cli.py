"""Run covermart jobs and queries."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from covermart.jobs.feed_intake import validate_feed
from covermart.jobs.late_feed import merge_imports_since
from covermart.jobs.leads import export_leads
from covermart.jobs.margin_revisions import merge_releases
from covermart.jobs.mart import recreate_mart, refresh_mart, restart_mart
from covermart.jobs.report import apply_new_policies, store_report
from covermart.jobs.warehouse import refresh_datasets
from covermart.queries import discover_queries
from covermart.session import build_session
from covermart.sources.book import Book
from covermart.sources.schemas import ALL_SCHEMAS
from covermart.sources.streams import read_stream
from covermart.storage.database import Database
from covermart.storage.scratch import release_scratch, new_scratch_path
from covermart.streaming import feed, ownership, policies
from covermart.streaming.job import backfill

# Maps each streaming job name to its factory and the sources it reads as streams.
STREAMS = {
    "latest_submissions": (feed.latest_submissions, ["submissions"]),
    "daily_totals": (feed.daily_totals, ["submissions"]),
    "feed_values": (feed.feed_values, ["submissions"]),
    "import_runs": (feed.import_runs, ["submissions"]),
    "upsell_matches": (policies.upsell_matches, ["policies"]),
    "buyer_status": (policies.buyer_status, ["policies"]),
    "unissued_cases": (policies.unissued_cases, ["submissions", "policies"]),
    "owned_matches": (ownership.owned_matches, ["policies", "owner_link_changes"]),
}

_OPTIONS = {
    "--run-date": {"type": date.fromisoformat, "help": "the day to report as of"},
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day of the new rows",
    },
    "--database": {"required": True, "help": "the working database"},
    "--location": {"help": "folder for the working database, if it is new"},
    "--output": {"required": True, "help": "folder under which the results are stored"},
    "--arrivals": {
        "required": True,
        "help": "folder with a subfolder of new files per source",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}

Command = Callable[[Book, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Every command validates its source schemas before writing."""
    options = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        options.command(_book(spark, options), options)
    finally:
        release_scratch(spark)


def _book(spark: SparkSession, options: argparse.Namespace) -> Book:
    if options.sources:
        return Book.from_folder(spark, options.sources)
    bindings = _build_source_bindings(options)
    return Book.from_catalog(
        spark,
        {source: binding["table"] for source, binding in bindings.items()},
        {source: binding.get("columns", {}) for source, binding in bindings.items()},
    )


def _build_source_bindings(options: argparse.Namespace) -> dict[str, dict]:
    if options.bindings:
        return json.loads(options.bindings.read_text(encoding="utf-8"))
    return {
        source: {"table": f"{options.source_database}.{source}"}
        for source in ALL_SCHEMAS
    }


def _refresh_mart(book: Book, options: argparse.Namespace) -> None:
    """Overwrite the data in the mart and its staging tables."""
    refresh_mart(book, _database(book, options), options.run_date)


def _recreate_mart(book: Book, options: argparse.Namespace) -> None:
    """Drop and recreate the mart and its staging tables."""
    recreate_mart(book, _database(book, options), options.run_date)


def _restart_mart(book: Book, options: argparse.Namespace) -> None:
    """Resume an interrupted mart refresh."""
    restart_mart(book, _database(book, options))


def _merge_feed(book: Book, options: argparse.Namespace) -> None:
    """Merge recently imported feed rows into the stored mart."""
    merge_imports_since(book, _database(book, options), options.since)


def _merge_margins(book: Book, options: argparse.Namespace) -> None:
    """Apply the published margin revisions to the stored mart."""
    merge_releases(book, _database(book, options), options.since)


def _refresh_all(book: Book, options: argparse.Namespace) -> None:
    """Refresh the mart and write the submission report from the same sources."""
    refresh_datasets(book, _database(book, options), options.output, options.run_date)


def _store_report(book: Book, options: argparse.Namespace) -> None:
    """Write the submission report, partitioned by issue month."""
    store_report(book, options.output, options.run_date)


def _update_report(book: Book, options: argparse.Namespace) -> None:
    """Apply recently issued policies to the stored report."""
    new_policies = book.policies.filter(
        f"pol_iss_dt >= TIMESTAMP_NTZ '{options.since}'"
    )
    apply_new_policies(book, options.output, new_policies, options.run_date)


def _validate_feed(book: Book, options: argparse.Namespace) -> None:
    """Write valid feed rows and quarantine invalid ones."""
    validate_feed(book, options.output)


def _export_leads(book: Book, options: argparse.Namespace) -> None:
    """Export the call list of open upsell leads as CSV."""
    export_leads(book, options.output, options.run_date)


def _stream(book: Book, options: argparse.Namespace) -> None:
    """Run a streaming job over incoming files."""
    job_factory, tables = STREAMS[options.name]
    streams = {
        name: read_stream(book.spark, name, f"{options.arrivals}/{name}")
        for name in tables
    }
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job_factory(book.replace(**streams), options.output).start(
        **trigger
    ).awaitTermination()


def _backfill(book: Book, options: argparse.Namespace) -> None:
    """Backfill a streaming job's tables from historical source data."""
    job_factory, tables = STREAMS[options.name]
    backfill(job_factory, book, tables, options.output)


def _run_query(book: Book, options: argparse.Namespace) -> None:
    """Write the result of a built-in query as Parquet to a subfolder named after the query."""
    query = discover_queries()[options.name]
    if options.run_date and "run_date" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} takes no run date.")
    kwargs = {"run_date": options.run_date} if options.run_date else {}
    book.check_schemas()
    result = query(
        book.spark, options.sources or _ensure_source_folder(book, options), **kwargs
    )
    result.write.mode("overwrite").parquet(f"{options.output}/{options.name}")


def _ensure_source_folder(book: Book, options: argparse.Namespace) -> str:
    """Export catalog sources to a scratch folder, since built-in queries read from a folder."""
    folder = new_scratch_path(book.spark, "book")
    for source, binding in _build_source_bindings(options).items():
        if book.spark.catalog.tableExists(binding["table"]):
            book.table(source).write.parquet(f"{folder}/{source}.parquet")
    return folder


def _database(book: Book, options: argparse.Namespace) -> Database:
    return Database(book.spark, options.database, options.location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="covermart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--sources", help="folder that holds <source>.parquet"
        )
        source_group.add_argument(
            "--source-database", help="database that holds the sources"
        )
        source_group.add_argument(
            "--bindings",
            type=Path,
            help='JSON file of {source: {"table": "db.table", "columns": {declared: stored}}}',
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
        return subparser

    add_command("refresh-mart", _refresh_mart, "--database", "--location", "--run-date")
    add_command(
        "recreate-mart", _recreate_mart, "--database", "--location", "--run-date"
    )
    add_command("restart-mart", _restart_mart, "--database", "--location")
    add_command("merge-feed", _merge_feed, "--database", "--location", "--since")
    add_command("merge-margins", _merge_margins, "--database", "--location", "--since")
    add_command(
        "refresh-all",
        _refresh_all,
        "--database",
        "--location",
        "--output",
        "--run-date",
    )
    add_command("store-report", _store_report, "--output", "--run-date")
    add_command("update-report", _update_report, "--output", "--since", "--run-date")
    add_command("validate-feed", _validate_feed, "--output")
    add_command("export-leads", _export_leads, "--output", "--run-date")
    stream_parser = add_command("stream", _stream, "--arrivals", "--output", "--every")
    stream_parser.add_argument("name", choices=STREAMS)
    add_command("backfill", _backfill, "--output").add_argument("name", choices=STREAMS)
    query_parser = add_command("query", _run_query, "--output", "--run-date")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    return parser
