"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import discover_queries
from starmart.cube.model import MEASURE_GROUPS
from starmart.cube.processing import open_cube, process_cube
from starmart.cube.requests import (
    Cube,
    CubeRequest,
    all_levels,
    drill_through,
    rollup_levels,
)
from starmart.dashboard.filters import ALL_CATEGORIES
from starmart.dashboard.refresh import CachedView, Dashboard
from starmart.errors import StarmartError
from starmart.plans.flat import purchases_view, sales_view
from starmart.plans.views import Star
from starmart.schema import FACT_SALES, FACTS, TABLES
from starmart.session import build_session, create_local_dataframe
from starmart.sources.csv_folders import open_csv_sources
from starmart.sources.exports import Sources
from starmart.sources.landing import open_landing_sources
from starmart.sources.snapshots import open_snapshot_sources
from starmart.sources.store import TableStore
from starmart.streaming import products, purchases, sales
from starmart.streaming.batches import Inbox
from starmart.warehouse.catch_up import sync_warehouse
from starmart.warehouse.incremental import load_new_orders
from starmart.warehouse.publish import database_star, publish_warehouse
from starmart.warehouse.refresh import summarize_refresh, refresh_warehouse
from starmart.warehouse.tables import StoredStar, reset_warehouse, read_star_snapshot

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]
AddCommand = Callable[..., argparse.ArgumentParser]

_MEASURE_GROUPS_BY_NAME = {group.name: group for group in MEASURE_GROUPS}
_SUBTOTALS = {"rollup": rollup_levels, "all": all_levels}
# Each stream's start function, the table that it keeps, and whether it also reads landing tables.
_STREAMS = {
    "sales-fact": (sales.keep_sales_fact_current, FACT_SALES.name, True),
    "monthly-kpis": (sales.keep_monthly_kpis_current, sales.MONTHLY_KPIS, True),
    "daily-freight-tax": (
        sales.keep_daily_freight_tax_current,
        sales.DAILY_FREIGHT_TAX,
        False,
    ),
    "unique-order-lines": (sales.drop_repeated_lines, sales.UNIQUE_ORDER_LINES, False),
    "purchase-lines": (purchases.match_purchase_lines, purchases.MATCHED_LINES, False),
    "product-master": (
        products.keep_product_master_current,
        products.PRODUCT_MASTER,
        True,
    ),
}
_LOCATION_HELP = {
    "landing": "folder of Parquet landing tables",
    "warehouse": "folder of the stored warehouse",
    "reports": "folder of the stored reports",
    "cube": "folder of the stored cube",
    "tables": "folder of the stored tables",
}


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the whole warehouse. Exits with an error, and stores nothing, if a rule is broken."""
    store = TableStore(spark, args.warehouse)
    report = refresh_warehouse(_sources(spark, args), store)
    report.exports.show(truncate=False)
    report.tables.show(truncate=False)
    if report.blocked:
        report.violations.show(args.rows, truncate=False)
        raise SystemExit("The refresh is blocked; the stored tables are unchanged.")
    return summarize_refresh(store, report)


def load_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add new members, sales orders and purchase orders to the warehouse."""
    return load_new_orders(
        _sources(spark, args), TableStore(spark, args.warehouse), FACTS
    ).orderBy("month_start")


def catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring the warehouse up to a later, complete export without re-keying it, and list what changed."""
    later = (
        open_snapshot_sources(spark, args.snapshot)
        if args.snapshot
        else _sources(spark, args)
    )
    store = TableStore(spark, args.warehouse)
    changes = sync_warehouse(
        later.with_date_formats(args.date_formats), store, args.block_on_bad_rows
    )
    return changes.where("action <> 'unchanged' OR lines_added + lines_removed > 0")


def reset(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the missing warehouse tables and empty all six."""
    return reset_warehouse(TableStore(spark, args.warehouse))


def publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the warehouse to a SQL database."""
    return publish_warehouse(
        TableStore(spark, args.warehouse), args.url, options=args.options
    )


def dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the dashboard's reports for one choice of filters."""
    kept = StorageLevel.MEMORY_AND_DISK if args.url else None
    sales = CachedView(lambda: _star(spark, args).view(FACT_SALES), storage_level=kept)
    return Dashboard(sales, TableStore(spark, args.reports)).refresh(
        args.years, args.category
    )


def process(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process the cube from the warehouse."""
    return process_cube(
        _star(spark, args), TableStore(spark, args.cube), args.aggregate
    )


def ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Put a request to the processed cube, or to the warehouse, where it can also address single sales lines."""
    levels = _SUBTOTALS[args.subtotals](args.by) if args.subtotals else None
    cube = (
        open_cube(TableStore(spark, args.cube))
        if args.cube
        else Cube(_star(spark, args))
    )
    return cube.answer(CubeRequest(args.measures, args.by, _parse_slices(args), levels))


def drill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the warehouse's lines behind a cell or slice of the cube."""
    return drill_through(
        _star(spark, args),
        _MEASURE_GROUPS_BY_NAME[args.group],
        _parse_slices(args),
        args.show,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the files that have arrived in an inbox to the stored tables, resuming where it left off."""
    start, table, needs_landing = _STREAMS[args.name]
    if needs_landing and not args.landing:
        raise SystemExit(
            f"The {args.name} stream needs --landing for the tables that are not streamed."
        )
    store = TableStore(spark, args.tables)
    inbox = Inbox(spark, args.inbox, args.files_per_batch, args.every)
    running = (
        start(inbox, store, open_landing_sources(spark, args.landing))
        if needs_landing
        else start(inbox, store)
    )
    running.awaitTermination()
    return store.read(table)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the tables stored in a folder. A warehouse also offers sales_view and purchases_view."""
    snapshot = TableStore(spark, args.tables).snapshot()
    snapshot.create_views()
    if all(snapshot.has(table.name) for table in TABLES):
        for flat in (sales_view, purchases_view):
            flat(StoredStar(snapshot.read)).createOrReplaceTempView(flat.__name__)
    return spark.sql(args.statement)


def compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge each table's appended folders into one, and list the folders that are no longer needed."""
    store = TableStore(spark, args.tables)
    with store.transaction() as transaction:
        for name in transaction.table_names():
            if len(transaction.folders(name)) > 1:
                transaction.compact(name)
    return create_local_dataframe(
        spark, zip(store.superseded_folders()), "superseded_folder string"
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one ready-made query straight from the landing tables."""
    run = discover_queries()[args.name]
    if not args.location:
        return run(spark, args.landing)
    if "location" not in inspect.signature(run).parameters:
        raise SystemExit(
            f"{args.name} stores no tables; use --output to keep its result."
        )
    return run(spark, args.landing, location=args.location)


def _sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if bool(args.landing) == bool(args.csv_a or args.csv_b):
        raise SystemExit("Give either --landing, or --csv-a and --csv-b.")
    if args.landing:
        sources = open_landing_sources(spark, args.landing)
    else:
        sources = open_csv_sources(
            spark,
            args.csv_a,
            args.csv_b,
            args.encoding,
            args.null_markers,
            args.multi_line,
        )
    return sources.with_date_formats(args.date_formats)


def _star(spark: SparkSession, args: argparse.Namespace) -> Star:
    if bool(args.warehouse) == bool(args.url):
        raise SystemExit("Give either --warehouse or --url.")
    if args.url:
        return database_star(spark, args.url, options=args.options)
    return read_star_snapshot(TableStore(spark, args.warehouse))


def _parse_slices(args: argparse.Namespace) -> dict[str, list[str]]:
    slices = defaultdict(list)
    for attribute, _, value in (condition.partition("=") for condition in args.where):
        slices[attribute].append(value)
    return slices


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Job, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for name in locations:
            added.add_argument(f"--{name}", required=True, help=_LOCATION_HELP[name])
        added.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        added.add_argument(
            "--output", help="write the whole result to this new Parquet folder instead"
        )
        return added

    _add_loading_commands(command)
    _add_reading_commands(command)
    return parser


def _add_loading_commands(command: AddCommand) -> None:
    catching_up = command(catch_up, "warehouse")
    catching_up.add_argument(
        "--snapshot",
        help="folder of the stacked later_ tables, in place of other sources",
    )
    catching_up.add_argument(
        "--block-on-bad-rows",
        action="store_true",
        help="store nothing if a rule is broken",
    )
    for loading in (
        command(refresh, "warehouse"),
        command(load_new, "warehouse"),
        catching_up,
    ):
        loading.add_argument("--landing", help=_LOCATION_HELP["landing"])
        loading.add_argument("--csv-a", help="folder of system A's CSV exports")
        loading.add_argument("--csv-b", help="folder of system B's CSV exports")
        loading.add_argument(
            "--encoding", default="UTF-8", help="encoding of the CSV exports"
        )
        loading.add_argument(
            "--null-markers",
            nargs="+",
            default=[],
            help="CSV texts that stand for no value",
        )
        loading.add_argument(
            "--date-formats",
            nargs="+",
            default=[],
            help="more date layouts, such as MM/dd/yyyy",
        )
        loading.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="whether quoted CSV fields may hold line breaks; if not, many tasks can share one file",
        )

    arrivals = command(stream, "tables")
    arrivals.add_argument("name", choices=_STREAMS)
    arrivals.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of files per landing table",
    )
    arrivals.add_argument(
        "--landing", help="folder of the landing tables that are not streamed"
    )
    arrivals.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    arrivals.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    _add_database_arguments(command(publish, "warehouse"), required=True)
    command(reset, "warehouse")
    command(compact, "tables")


def _add_reading_commands(command: AddCommand) -> None:
    filters = command(dashboard, "reports")
    processing = command(process, "cube")
    drilling = command(drill)
    request = command(ask)
    for reading in (filters, processing, drilling, request):
        reading.add_argument(
            "--warehouse",
            help=f"{_LOCATION_HELP['warehouse']}, unless a database is read",
        )
        _add_database_arguments(reading, required=False)

    filters.add_argument(
        "--years", type=int, nargs="*", help="default: the latest three; no value: all"
    )
    filters.add_argument("--category", default=ALL_CATEGORIES)
    attributes = {"nargs": "+", "default": [], "metavar": "ATTRIBUTE"}
    processing.add_argument(
        "--aggregate", **attributes, action="append", help="also store totals by these"
    )
    drilling.add_argument("group", choices=_MEASURE_GROUPS_BY_NAME)
    drilling.add_argument("--show", **attributes, help="what to add to each line")

    request.add_argument(
        "--cube", help=f"{_LOCATION_HELP['cube']}, in place of the warehouse"
    )
    request.add_argument("--measures", nargs="+", required=True)
    request.add_argument("--by", **attributes)
    request.add_argument("--subtotals", choices=_SUBTOTALS)
    for slicing in (request, drilling):
        slicing.add_argument(
            "--where", nargs="+", default=[], metavar="ATTRIBUTE=VALUE"
        )

    command(sql, "tables").add_argument("statement")

    queries = discover_queries()
    ready_made = command(query, "landing")
    ready_made.formatter_class = argparse.RawDescriptionHelpFormatter
    ready_made.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run).splitlines()[0]}"
        for name, run in queries.items()
    )
    ready_made.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries listed below"
    )
    ready_made.add_argument(
        "--location", help="where a query that stores tables keeps them"
    )


def _add_database_arguments(command: argparse.ArgumentParser, required: bool) -> None:
    command.add_argument("--url", required=required, help="JDBC URL of the database")
    command.add_argument(
        "--options",
        type=_json_file,
        help="JSON file of JDBC options, such as credentials",
    )


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        result = args.job(build_session(), args)
    except (StarmartError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
