"""Command-line interface with one subcommand per job, for use with cron, an orchestrator or spark-submit."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.config import SiteConfig
from tallyhouse.jobs import archive, exports, history_tables, publishing, reporting
from tallyhouse.jobs.audits import audit_excluded_stock
from tallyhouse.jobs.daily import Mode, run_daily
from tallyhouse.jobs.depot_reports import report_depot_folders
from tallyhouse.jobs.restatements import REPORT_DELAY, restate_reports
from tallyhouse.operators.receipts import get_latest_pages, with_page_urls
from tallyhouse.operators.snapshots import get_latest_snapshot_rows
from tallyhouse.plans.scratch import scratch_scope
from tallyhouse.queries import documents, drift, files, insights, positions
from tallyhouse.session import build_session
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.sources.database import DEFAULT_CONNECTIONS, read_source_tables
from tallyhouse.sources.file_tree import read_file_tree, read_snapshot_tree
from tallyhouse.sources.sql_file import DEFAULT_EXTRACT_PATH
from tallyhouse.sources.tables import SourceTables, conform_to_table_schema
from tallyhouse.streaming import snapshots
from tallyhouse.streaming.alerts import start_chat_alerts
from tallyhouse.streaming.deliveries import read_inbox
from tallyhouse.streaming.files import start_folder_ingest

QUERIES = {
    name: function
    for module in (positions, drift, files, documents, insights)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_QUERY_HELP = "\n".join(
    f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
)

# Maps each stream name to its start function and the table that defines its input schema.
STREAMS = {
    "history": (snapshots.start_history, "stock_history"),
    "drift": (snapshots.start_drift, "stock_history"),
    "open-mismatches": (snapshots.start_open_mismatches, "stock_history"),
    "weekly-accuracy": (snapshots.start_weekly_accuracy, "stock_history"),
    "chat-alerts": (start_chat_alerts, "report_docs"),
}
FOLDER_STREAM = "files"

ARGUMENTS = {
    "query": {"choices": QUERIES, "metavar": "QUERY", "help": _QUERY_HELP},
    "table": {"help": "folder of a stored table"},
    "stream": {"choices": [*STREAMS, FOLDER_STREAM]},
    "--config": {"type": Path, "help": "TOML file with the site's settings"},
    "--at": {
        "type": datetime.fromisoformat,
        "help": "local time of the run (default: this minute)",
    },
    "--tables": {
        "help": "folder of Parquet tables; without it, the configured database is read"
    },
    "--history": {"help": "Parquet table with the columns of stock_history"},
    "--docs": {"help": "Parquet table with the columns of report_docs"},
    "--receipts": {
        "help": "Parquet table with the page service's answers, in the columns of page_receipts"
    },
    "--files": {"help": "folder tree of CSV files, with one folder per depot"},
    "--inbox": {
        "help": "folder in which Parquet deliveries, or the depots' CSV files, arrive"
    },
    "--output": {"help": "folder for the results"},
    "--company": {"help": "company code"},
    "--branch": {"type": int, "help": "branch code"},
    "--mode": {"type": Mode, "choices": list(Mode), "default": Mode.BOTH},
    "--sql-file": {"type": Path, "help": "file with one SELECT statement"},
    "--split-column": {
        "help": "number, date or time column by which to fetch in parallel"
    },
    "--connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "1 fetches without a split column",
    },
    "--delay": {
        "type": float,
        "default": REPORT_DELAY / timedelta(minutes=1),
        "help": "minutes from export to report",
    },
    "--name": {"help": "file name to use instead of one made from the snapshot's time"},
    "--prefix": {"help": "name the reports by this prefix and the time of the run"},
    "--template": {
        "default": archive.DATED_NAME,
        "help": "file name with {date} in it (default: %(default)s)",
    },
    "--page-database": {
        "help": "id of a page database to publish into, instead of the parent page"
    },
    "--interval": {
        "help": 'keep running and look for new files this often, such as "5 minutes"'
    },
}

Command = Callable[[SparkSession, Namespace, SiteConfig], None]
_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def register_command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name that takes the given ``ARGUMENTS``."""

    def decorator(handler: Command) -> Command:
        _COMMANDS.append((handler, required, optional))
        return handler

    return decorator


@register_command(
    "--output", optional=["--tables", "--mode", "--history", "--receipts", "--at"]
)
def daily(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Export all branches into the history table, report their drift, or both."""
    sources = None if args.mode is Mode.REPORT else _read_sources(spark, args, site)
    history_df = _read_history(spark, args) if args.history else None
    settings = site.report_settings(args.at)
    pages_df = _read_pages(spark, args)
    run_daily(
        spark,
        args.mode,
        args.at,
        args.output,
        sources,
        history_df,
        settings,
        site.channels,
        site.rules,
        pages_df,
    )


@register_command("--company", "--branch", "--output", optional=["--tables", "--at"])
def export_branch(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Export one branch's scored stock position as a CSV snapshot."""
    exports.export_branch(
        _read_sources(spark, args, site),
        args.company,
        args.branch,
        args.at,
        args.output,
        site.rules,
    )


@register_command(
    "--company",
    "--output",
    optional=["--tables", "--branch", "--sql-file", "--history", "--at"],
)
def export_sql(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Export CSV snapshots from a Spark SQL file, or from the history's active products if the file is missing."""
    sources = _read_sources(spark, args, site)
    sql_file = args.sql_file or DEFAULT_EXTRACT_PATH
    latest_df = (
        get_latest_snapshot_rows(_read_history(spark, args)) if args.history else None
    )
    exports.export_from_sql_file(
        sources,
        sql_file,
        args.company,
        args.branch,
        args.at,
        args.output,
        latest_df,
        site.rules,
    )


@register_command(
    "--sql-file", "--output", optional=["--split-column", "--name", "--at"]
)
def export_database(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Export a CSV snapshot from a query pushed down to the configured database."""
    database = site.require_database()
    exports.export_from_database(
        spark,
        database,
        _read_sql(args),
        args.at,
        args.output,
        args.split_column,
        args.name,
    )


@register_command(
    "--sql-file", "--output", optional=["--split-column", "--connections"]
)
def extract(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Copy the result of a query on the configured database into a staging table."""
    partition_options = {
        "split_column": args.split_column,
        "connections": args.connections,
    }
    exports.stage_extract(
        spark,
        site.require_database(),
        _read_sql(args),
        args.output,
        **partition_options,
    )


@register_command("--files", "--output", optional=["--receipts", "--at"])
def depot_reports(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Report the drift between each depot's two latest CSV snapshots."""
    settings = site.report_settings(args.at)
    pages_df = _read_pages(spark, args)
    report_depot_folders(
        spark,
        args.files,
        args.at.date(),
        args.output,
        settings,
        site.channels,
        pages_df,
    )


@register_command("--files", "--output")
def backfill(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Load the depots' CSV archives into one history table."""
    snapshot_tree = read_snapshot_tree(spark, args.files)
    archive.backfill_history(
        snapshot_tree, f"{args.output}/history", f"{args.output}/quarantine"
    )


@register_command("--files", "--output", optional=["--template", "--at"])
def load_day(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Load each depot's snapshot for the run date, matched by file name, into the daily snapshot table."""
    archive.store_dated_snapshots(
        read_snapshot_tree(spark, args.files),
        args.at.date(),
        args.output,
        args.template,
    )


@register_command("--files", "--output")
def clean(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Write copies of CSV files with all-empty records removed."""
    archive.clean_raw_files(
        read_file_tree(spark, args.files),
        f"{args.output}/processed",
        f"{args.output}/quarantine",
    )


@register_command("--history", "--output", optional=["--name", "--prefix", "--at"])
def change_reports(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Export the changes between each branch's two latest snapshots as CSV."""
    file_name = (
        reporting.timestamped_name(args.prefix, args.at) if args.prefix else args.name
    )
    reporting.export_change_reports(_read_history(spark, args), args.output, file_name)


@register_command("--history", "--output", optional=["--at"])
def history_reports(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Write a Markdown report for every pair of consecutive snapshots."""
    reporting.save_history_reports(
        _read_history(spark, args), args.output, site.report_settings(args.at)
    )


@register_command("--history", "--output")
def update_tables(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Update the drift, current stock and stock version tables."""
    history_df = _read_history(spark, args)
    history_tables.replay_drift(history_df, f"{args.output}/drift")
    history_tables.merge_current_stock(history_df, f"{args.output}/current_stock")
    history_tables.extend_stock_versions(history_df, f"{args.output}/stock_versions")


@register_command("--history", "--output", optional=["--delay"])
def restate(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Write restatements for reports affected by late-arriving rows."""
    restate_reports(
        _read_history(spark, args), args.output, timedelta(minutes=args.delay)
    )


@register_command("--output", optional=["--tables"])
def audit_exclusions(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Write the source rows excluded from all stock positions, and show their totals per reason."""
    audit_excluded_stock(
        _read_sources(spark, args, site), args.output, site.rules
    ).orderBy("table_name", "reason").show()


@register_command("--docs", "--output", optional=["--page-database", "--receipts"])
def publish(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Queue page requests and chat alerts for Markdown reports on the enabled channels."""
    docs_df = conform_to_table_schema(spark.read.parquet(args.docs), "report_docs")
    page_outbox = f"{args.output}/page_outbox"
    linked_docs_df = (
        with_page_urls(docs_df, _read_pages(spark, args)) if args.receipts else docs_df
    )
    publishing.queue_chat_alerts(
        linked_docs_df, f"{args.output}/chat_outbox", site.channels.chat
    )
    if site.channels.pages and args.page_database:
        publishing.queue_database_pages(docs_df, args.page_database, page_outbox)
    elif site.channels.pages:
        publishing.queue_pages(docs_df, site.channels.parent_page_id, page_outbox)


@register_command("--docs", "--receipts", "--output")
def retry_pages(spark: SparkSession, args: Namespace, site: SiteConfig) -> None:
    """Requeue the outstanding requests for missing and partially written pages."""
    docs_df = conform_to_table_schema(spark.read.parquet(args.docs), "report_docs")
    receipts_df = conform_to_table_schema(
        spark.read.parquet(args.receipts), "page_receipts"
    )
    publishing.queue_page_retries(
        docs_df,
        receipts_df,
        site.channels.parent_page_id,
        f"{args.output}/retry_outbox",
    )


@register_command("stream", "--inbox", "--output", optional=["--interval"])
def stream(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Process the files that have arrived in an inbox since the last run."""
    if args.stream == FOLDER_STREAM:
        streaming_query = start_folder_ingest(
            spark, args.inbox, args.output, args.interval
        )
    else:
        start_stream, table_name = STREAMS[args.stream]
        streaming_query = start_stream(
            read_inbox(spark, args.inbox, table_name), args.output, args.interval
        )
    streaming_query.awaitTermination()


@register_command("query", "--tables", optional=["--output"])
def query(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Run a predefined query, and save its result as Parquet or show its first rows."""
    _save_or_show(QUERIES[args.query](spark, args.tables), args.output)


@register_command("table", optional=["--output"])
def read(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Save the current rows of a stored table as plain Parquet, or show its first rows."""
    _save_or_show(KeyedTable.open(spark, args.table).read(), args.output)


@register_command("table")
def compact(spark: SparkSession, args: Namespace, _: SiteConfig) -> None:
    """Compact a stored table into a single run. No job or stream may write to it concurrently."""
    KeyedTable.open(spark, args.table).compact()


def build_parser() -> ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Inventory reconciliation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, required, optional in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        for name in (*required, *optional, "--config"):
            subparser.add_argument(name, **ARGUMENTS[name]).required = name in required
        subparser.set_defaults(
            run=handler, at=datetime.now().replace(second=0, microsecond=0)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its intermediate results."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    site = SiteConfig.load(args.config) if args.config else SiteConfig()
    spark = build_session()
    with scratch_scope(spark):
        args.run(spark, args, site)


def _read_sources(
    spark: SparkSession, args: Namespace, site: SiteConfig
) -> SourceTables:
    if args.tables:
        return SourceTables.read(spark, args.tables)
    return read_source_tables(spark, site.require_database(), site.extracts)


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    return conform_to_table_schema(spark.read.parquet(args.history), "stock_history")


def _read_pages(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Read the latest pages without casting IDs: generated reports are keyed by name, external ones by number."""
    return (
        get_latest_pages(spark.read.parquet(args.receipts)) if args.receipts else None
    )


def _read_sql(args: Namespace) -> str:
    return args.sql_file.read_text(encoding="utf-8-sig")


def _save_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)
