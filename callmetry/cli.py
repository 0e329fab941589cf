"""The command line: one subcommand for each job that a team would schedule."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from callmetry import schemas
from callmetry.curated import CALL_TABLES
from callmetry.curated.tables import UnfinishedLoadError
from callmetry.ingest import deliveries
from callmetry.ingest.archive import ARCHIVE_TABLE, LogArchive
from callmetry.maintenance.erasure import CustomerErasure, find_deleted_customers
from callmetry.maintenance.incremental_usage import IncrementalUsage
from callmetry.maintenance.live_warehouse import LiveWarehouse
from callmetry.maintenance.retention import RetentionManager
from callmetry.plans import analysis, dashboard, load, requests, update
from callmetry.session import build_session
from callmetry.sources.batch_tables import list_superseded_paths
from callmetry.sources.inputs import read_input, read_logs, read_profiles
from callmetry.sources.warehouse import Warehouse
from callmetry.streaming.customers import OutreachStream, UnrecoveredFailureStream
from callmetry.streaming.ingest import LogIngestStream
from callmetry.streaming.job import StreamJob
from callmetry.streaming.models import DailyMetricsStream, ErrorAlertStream
from callmetry.streaming.spend import BudgetAlertStream, RevisedSpendStream

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "accounts",
    "curated",
    "experiments",
    "ingest",
    "maintenance",
    "modelling",
    "plans",
    "reliability",
    "reports",
    "sketches",
)
FEEDS = {
    "logs": deliveries.LOG_FEED,
    "profiles": deliveries.PROFILE_FEED,
    "experiments": deliveries.EXPERIMENT_FEED,
}
STREAMS = {
    job.name: job
    for job in (
        LogIngestStream,
        DailyMetricsStream,
        ErrorAlertStream,
        BudgetAlertStream,
        RevisedSpendStream,
        OutreachStream,
        UnrecoveredFailureStream,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its results."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callmetry").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    for title, table in (
        result if isinstance(result, dict) else {"result": result}
    ).items():
        print(title)
        table.show(args.rows, truncate=False)


def discover_queries() -> dict[str, Query]:
    """The functions of ``(spark, data_dir)`` in each package's ``queries`` module, by name."""
    modules = (
        importlib.import_module(f"callmetry.{name}.queries") for name in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a module defines, by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_and_store_query(
    spark: SparkSession, query: Query, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a query and store its result, with any tables that it writes, below ``output_dir``."""
    writes_tables = "output_dir" in inspect.signature(query).parameters
    result = query(spark, data_dir, *([output_dir] if writes_tables else []))
    return Warehouse(spark, output_dir).publish(f"results/{query.__name__}", result)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the three CSV extracts into the four curated tables."""
    load.run_load(spark, args.raw_dir, args.warehouse_dir, args.load_id)
    return load.compute_control_totals(Warehouse(spark, args.warehouse_dir))


def _publish_experiments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace only the experiments table from its CSV extract."""
    return load.publish_experiments(spark, args.raw_dir, args.warehouse_dir)


def _analyse(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Write the reports and the what-if table from a loaded warehouse."""
    return vars(analysis.run_analysis(spark, args.warehouse_dir, args.report_dir))


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write one report from the stored table that it needs, without raw logs."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    try:
        return requests.run_report(
            warehouse, args.report_dir, args.name, *args.settings
        )
    except (requests.BadRequestError, UnfinishedLoadError) as refusal:
        raise SystemExit(str(refusal)) from refusal


def _charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Analyse a warehouse as it stands and store the points of the charts."""
    return dashboard.redraw_dashboard(
        Warehouse(spark, args.warehouse_dir), args.report_dir
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV extracts, analyse them and store the points of the charts."""
    inputs = load.read_extracts(spark, args.raw_dir)
    warehouse = Warehouse(spark, args.warehouse_dir)
    return dashboard.refresh_dashboard(inputs, warehouse, args.report_dir, args.load_id)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn CSV files that may hold damaged lines into an input table of a data folder."""
    return deliveries.ingest_files(
        args.csv_dir, FEEDS[args.feed], Warehouse(spark, args.data_dir)
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """File Parquet logs of whole days in the archive, replacing those days."""
    logs = spark.read.schema(schemas.INFERENCE_LOGS).parquet(args.logs_dir)
    archive = LogArchive(Warehouse(spark, args.warehouse_dir))
    archive.reload_days(logs)
    return archive.compare_with(logs).filter("delivered > 0")


def _add_usage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add a named batch of Parquet logs to the stored customer usage, once."""
    usage = IncrementalUsage(Warehouse(spark, args.warehouse_dir))
    usage.add(
        args.batch, spark.read.schema(schemas.INFERENCE_LOGS).parquet(args.logs_dir)
    )
    return (
        usage.publish(read_profiles(spark, args.data_dir))
        if args.data_dir
        else usage.callers()
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a warehouse current with log files and a data folder's revisions and profile changes."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    data = Warehouse(spark, args.data_dir)
    LiveWarehouse(warehouse).initialise(
        read_logs(spark, data.root), read_profiles(spark, data.root)
    )
    feeds = [
        (
            read_input(spark, data.root, name)
            if data.location(f"{name}.parquet").exists()
            else None
        )
        for name in ("log_revisions", "profile_updates")
    ]
    update.run_update(warehouse, args.landing_dir, *feeds)
    return load.compute_control_totals(warehouse, CALL_TABLES)


def _expire(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise and drop the archived calls before a day, and compact the others."""
    retention = RetentionManager(Warehouse(spark, args.warehouse_dir))
    retention.expire(args.cut_off)
    return retention.all_time_usage()


def _erase(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the customers whom a data folder's profile updates have removed."""
    erasure = CustomerErasure(Warehouse(spark, args.warehouse_dir))
    erasure.erase(
        find_deleted_customers(read_input(spark, args.data_dir, "profile_updates"))
    )
    return erasure.audit()


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    """Print the files and folders of a table that earlier runs wrote and no job reads any more."""
    warehouse = Warehouse(spark, args.warehouse_dir)
    table = warehouse.below(args.table)
    retired = (
        LogArchive(warehouse).retired_files() if args.table == ARCHIVE_TABLE else []
    )
    for path in [*map(table.path, retired), *list_superseded_paths(table)]:
        print(path)
    return {}


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files that land in a folder."""
    job = _create_stream_job(
        STREAMS[args.job], Warehouse(spark, args.warehouse_dir), args.data_dir
    )
    job.start(args.landing_dir, args.every, args.max_files).awaitTermination()
    return job.read()


def _create_stream_job(
    kind: type[StreamJob], warehouse: Warehouse, data_dir: str | None
) -> StreamJob:
    if kind not in (BudgetAlertStream, RevisedSpendStream):
        return kind(warehouse)
    if data_dir is None:
        raise SystemExit(f"the stream {kind.name} needs --data-dir")
    if kind is BudgetAlertStream:
        return BudgetAlertStream(warehouse, read_profiles(warehouse.spark, data_dir))
    job = RevisedSpendStream(warehouse)
    job.initialise(read_logs(warehouse.spark, data_dir))
    return job


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query on a data folder and store its result, with any tables that it writes."""
    return run_and_store_query(
        spark, discover_queries()[args.name], args.data_dir, args.output_dir
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="callmetry", description="Analytics for inference logs."
    )
    parser.add_argument("--master", help="a Spark master such as local[8]")
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def command(
        run: Callable, *folders: str, **choices: dict
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        summary = inspect.getdoc(run)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=run)
        for argument, options in choices.items():
            subparser.add_argument(
                argument, choices=options, metavar=argument, help="%(choices)s"
            )
        for folder in folders:
            subparser.add_argument(folder)
        return subparser

    for loading in (
        command(_load, "raw_dir", "warehouse_dir"),
        command(_dashboard, "raw_dir", "warehouse_dir", "report_dir"),
    ):
        loading.add_argument(
            "--load-id", help="give the id of a stopped load to resume it"
        )
    command(_publish_experiments, "raw_dir", "warehouse_dir")
    command(_analyse, "warehouse_dir", "report_dir")
    command(_charts, "warehouse_dir", "report_dir")
    report = command(_report, "warehouse_dir", "report_dir", name=requests.REPORTS)
    report.add_argument(
        "settings", nargs="*", metavar="parameter=value", help="such as n=100"
    )
    live = command(_update, "data_dir", "warehouse_dir")
    live.add_argument("--landing-dir", help="the folder in which CSV log files land")
    command(_expire, "warehouse_dir").add_argument("cut_off", type=date.fromisoformat)
    command(_erase, "data_dir", "warehouse_dir")
    command(_leftovers, "warehouse_dir", "table")
    command(_ingest, "csv_dir", "data_dir", feed=FEEDS)
    command(_archive, "logs_dir", "warehouse_dir")
    usage = command(_add_usage, "batch", "logs_dir", "warehouse_dir")
    usage.add_argument(
        "--data-dir", help="the data folder with profiles, to publish the result"
    )
    stream = command(_stream, "landing_dir", "warehouse_dir", job=STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch every so often: '5 minutes'"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    stream.add_argument(
        "--data-dir", help="the data folder with the budgets or the first calls"
    )
    command(_query, "data_dir", "output_dir", name=discover_queries())
    return parser
