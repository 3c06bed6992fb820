"""Command-line entry points, for a scheduler or `spark-submit` to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from waferline.dashboard import panels, view
from waferline.fab import ETCH_STEP, MAIN_SENSORS
from waferline.operators.days import day_range
from waferline.plans import daily_etl, landing, loading, retention
from waferline.schemas import FEED_FILES
from waferline.session import build_session
from waferline.sources import feeds
from waferline.sources.jdbc import JdbcWarehouse
from waferline.sources.layout import Layout, RawZone
from waferline.sources.tables import table
from waferline.sources.warehouse import Warehouse
from waferline.streaming.corrections import DeliveryLanding, SiteCorrections
from waferline.streaming.ingest import LakeIngest, SensorIngest
from waferline.streaming.readiness import FeedReadiness
from waferline.streaming.results import YieldDashboard
from waferline.streaming.steps import StepMeasurements
from waferline.streaming.tools import SensorWindows, ToolStatus
from waferline.streaming.wafers import SpikeAlerts, WaferRuns

QUERY_PACKAGES = (
    "sources operators plans dashboard quality yields flow sensors models".split()
)
STREAMS = {
    "sensor-ingest": SensorIngest,
    "step-measurements": StepMeasurements,
    "sensor-windows": SensorWindows,
    "wafer-runs": WaferRuns,
    "spike-alerts": SpikeAlerts,
    "tool-status": ToolStatus,
    "yield-dashboard": YieldDashboard,
    "feed-readiness": FeedReadiness,
    "lake-ingest": LakeIngest,
    "delivery-landing": DeliveryLanding,
    "site-corrections": SiteCorrections,
}

# Exit codes from sysexits.h: EX_DATAERR, and EX_TEMPFAIL, which tells a scheduler to retry later.
EXIT_BAD_DATA = 65
EXIT_FEEDS_MISSING = 75

# Spark settings with this prefix become connection properties, keeping credentials out of the URL.
JDBC_SETTINGS = "spark.waferline.jdbc."


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"waferline.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query_fn
        for module in modules
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store delivered files in their sites' raw zones."""
    deliveries_df = spark.read.schema(FEED_FILES).parquet(args.deliveries)
    landing.land(deliveries_df, args.lake_root, args.layout).groupBy(
        "outcome"
    ).count().show()


def check_feeds(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show which feeds have arrived; fail if any are missing."""
    arrivals = feeds.arrivals(spark, _build_raw_zone(args), _get_run_dates(args))
    feeds.arrival_table(spark, arrivals).show(len(arrivals))
    return 0 if all(map(all, arrivals.values())) else EXIT_FEEDS_MISSING


def transform(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build both fact tables for the run dates; write nothing if any raw feed is missing."""
    exit_code = check_feeds(spark, args)
    if not exit_code:
        daily_etl.run(
            spark,
            _get_run_dates(args),
            _build_raw_zone(args),
            args.processed_root,
            args.sensors,
        )
    return exit_code


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill dates with valid feeds, then fail if any date was rejected or incomplete."""
    dates = _get_run_dates(args)
    report_df = daily_etl.backfill(
        spark, dates, _build_raw_zone(args), args.processed_root, args.sensors
    )
    report_df.show(len(dates), truncate=False)
    statuses = {row.status for row in report_df.collect()}
    return (
        EXIT_BAD_DATA
        if "rejected" in statuses
        else EXIT_FEEDS_MISSING if "incomplete" in statuses else 0
    )


def load_facts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load processed facts for the run dates, then fail if any date had no readable file."""
    warehouse = _build_warehouse(spark, args)
    unreadable_dates = loading.load_facts(
        args.processed_root, warehouse, _get_run_dates(args), args.sensors
    )
    return EXIT_BAD_DATA if any(unreadable_dates.values()) else 0


def process_and_load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Transform and load dates with complete feeds, then fail if any date was incomplete."""
    dates = _get_run_dates(args)
    raw_zone = _build_raw_zone(args)
    warehouse = _build_warehouse(spark, args)
    report_df = loading.process_and_load(
        dates, raw_zone, args.processed_root, warehouse, args.sensors
    )
    report_df.orderBy("dt").show(len(dates))
    return 0 if report_df.filter("NOT is_loaded").isEmpty() else EXIT_FEEDS_MISSING


def expire_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store readings for the run dates, roll up expired ones, and print folders safe to delete."""
    readings_df = table(spark, args.data_dir, "sensor_readings")
    history = retention.SensorHistory(spark, args.root, args.kept_days)
    history.store(readings_df.filter(readings_df["dt"].isin(_get_run_dates(args))))
    for folder in history.expire():
        print(folder)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's four data sets from a warehouse."""
    view_df = view.warehouse_view(_build_warehouse(spark, args), args.step)
    panels.refresh(view_df, args.output).orderBy("panel", "label").show(args.show)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, model or backfill over a folder of history tables."""
    query_fn = named_queries()[args.name]
    if args.output and "output" not in inspect.signature(query_fn).parameters:
        raise SystemExit(
            f"{args.name} writes no files of its own; keep its result with --save"
        )
    result_df = query_fn(
        spark, args.data_dir, **({"output": args.output} if args.output else {})
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files in an inbox, resuming from its checkpoint."""
    job = STREAMS[args.name](spark, args.root)
    job.start(args.inbox, args.every, args.files_per_batch).awaitTermination()


def _get_run_dates(args: argparse.Namespace) -> list[date]:
    return sorted(set().union(*args.dates))


def _build_raw_zone(args: argparse.Namespace) -> RawZone:
    return RawZone(args.raw_root, args.layout)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> loading.Target:
    if args.warehouse.startswith("jdbc:"):
        properties = {
            key.removeprefix(JDBC_SETTINGS): value
            for key, value in spark.sparkContext.getConf().getAll()
            if key.startswith(JDBC_SETTINGS)
        }
        return JdbcWarehouse(spark, args.warehouse, properties)
    return Warehouse(spark, args.database, args.warehouse)


def run_dates(text: str) -> list[date]:
    """Parse a single date (`2025-03-03`) or an inclusive range (`2025-03-03..2025-03-09`)."""
    start, _, end = text.partition("..")
    dates = day_range(date.fromisoformat(start), date.fromisoformat(end or start))
    if not dates:
        raise argparse.ArgumentTypeError(f"{text} ends before it starts")
    return dates


_OPTIONS = {
    "--dates": dict(
        type=run_dates, nargs="+", required=True, help="yyyy-MM-dd, or first..last"
    ),
    "--raw-root": dict(required=True, help="folder or URI of the raw files"),
    "--layout": dict(type=Layout, choices=list(Layout), default=Layout.LAKE),
    "--processed-root": dict(required=True, help="folder or URI of the fact tables"),
    "--sensors": dict(
        nargs="+", default=MAIN_SENSORS, help="sensors that get fact columns"
    ),
    "--all-sensors": dict(
        dest="sensors",
        action="store_const",
        const=None,
        help="give columns to every sensor found",
    ),
    "--warehouse": dict(
        required=True, help="folder of a catalog warehouse, or a JDBC URL"
    ),
    "--database": dict(default="fab", help="name of a catalog warehouse"),
    "--deliveries": dict(required=True, help="Parquet table of delivered files"),
    "--lake-root": dict(
        required=True, help="folder or URI that holds all sites' raw zones"
    ),
    "--data-dir": dict(
        required=True, help="folder with one <table>.parquet per history table"
    ),
    "--show": dict(type=int, default=20, help="rows to print"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("waferline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    raw_options = ("--dates", "--raw-root", "--layout")
    warehouse_options = ("--warehouse", "--database")
    add_command("land", land, "--deliveries", "--lake-root", "--layout")
    add_command("check-feeds", check_feeds, *raw_options)
    fact_options = "--processed-root", "--sensors", "--all-sensors"
    add_command("daily-etl", transform, *raw_options, *fact_options)
    add_command("backfill", backfill, *raw_options, *fact_options)
    add_command(
        "load-facts",
        load_facts,
        "--dates",
        "--processed-root",
        "--sensors",
        *warehouse_options,
    )
    add_command(
        "process-and-load",
        process_and_load,
        *raw_options,
        *fact_options,
        *warehouse_options,
    )

    subparser = add_command("expire-history", expire_history, "--dates", "--data-dir")
    subparser.add_argument(
        "--root", required=True, help="shared folder of the sensor store"
    )
    subparser.add_argument(
        "--kept-days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="days kept whole",
    )

    subparser = add_command("dashboard", dashboard, *warehouse_options, "--show")
    subparser.add_argument(
        "--output", required=True, help="folder for the four data sets"
    )
    subparser.add_argument(
        "--step", default=ETCH_STEP, help="the process step to look at"
    )

    queries = named_queries()
    subparser = add_command("query", query, "--data-dir", "--show")
    subparser.formatter_class = argparse.RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    subparser.add_argument("name", choices=queries, metavar="name")
    subparser.add_argument(
        "--output", help="folder for the files that the job itself writes"
    )
    subparser.add_argument(
        "--save", help="new Parquet folder for the result, instead of printing it"
    )

    subparser = add_command("stream", stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--inbox", required=True, help="folder with one per input table, or a lake"
    )
    subparser.add_argument(
        "--root", required=True, help="shared folder for the checkpoint and tables"
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    subparser.add_argument("--files-per-batch", type=int, default=1000)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return args.action(build_session(f"waferline {args.action.__name__}"), args) or 0
