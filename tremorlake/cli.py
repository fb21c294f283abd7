"""Command-line interface with one subcommand per scheduled job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.extents import midnight_after
from tremorlake.operators.polygons import parse_polygon_layer
from tremorlake.plans.inputs import read_warehouse_report_events
from tremorlake.plans.loads.catalog import load_catalog_exports, load_catalog_history
from tremorlake.plans.loads.constraints import check_constraints
from tremorlake.plans.loads.feed import set_up_feed
from tremorlake.plans.loads.marks import build_delta_requests
from tremorlake.plans.loads.regions import replace_regions_and_retag, load_region_grid
from tremorlake.plans.loads.scheduled import run_delta_loads
from tremorlake.plans.reports.period import (
    MONTHLY,
    YEARLY,
    format_headlines,
    get_report_period,
    write_report,
)
from tremorlake.plans.reports.reissue import run_loads_and_refresh_reports
from tremorlake.queries import discover_queries
from tremorlake.schemas import TABLE_SCHEMAS
from tremorlake.session import build_session
from tremorlake.settings import CATALOG_MONTHS, CATALOG_YEARS, FEED_SLICE_BOUNDS
from tremorlake.sources import folders
from tremorlake.sources.tables import read_table, stream_table
from tremorlake.storage.warehouse import EVENT_TABLES, FEED, LOCAL, Warehouse
from tremorlake.streaming.loads import load_folders, stream_catalog, stream_feed

# Maps each input option to its table name and the reader for a folder of raw files.
_INPUTS = {
    "maps": ("region_files", folders.read_map_folder),
    "documents": ("feed_documents", folders.read_feed_folder),
    "pages": ("catalog_pages", folders.read_page_folder),
    "exports": ("catalog_exports", folders.read_export_folder),
}
_STREAMS = {
    FEED: ("feed_documents", stream_feed),
    LOCAL: ("catalog_pages", stream_catalog),
}


def _read_input(spark: SparkSession, args: Namespace, option: str) -> DataFrame:
    table_name, read_folder = _INPUTS[option]
    path = getattr(args, option).rstrip("/")
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    return read_folder(spark, path)


def _adopt(warehouse: Warehouse, args: Namespace) -> None:
    """Initialize the warehouse from existing Parquet event and region tables."""
    for name in EVENT_TABLES.values():
        check_constraints(read_table(warehouse.spark, args.data, name))
    for name in (*EVENT_TABLES.values(), "region_polygons"):
        warehouse.declared(name).replace(read_table(warehouse.spark, args.data, name))


def _set_up(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Bootstrap the feed tables: load regions and history, tag events and run the first delta."""
    maps, documents = (
        _read_input(warehouse.spark, args, name) for name in ("maps", "documents")
    )
    end = midnight_after(args.history_until) if args.history_until else datetime.max
    bounds = (FEED_SLICE_BOUNDS[0], end)
    return set_up_feed(
        warehouse, maps, documents, args.history_fetched_before, slice_bounds=bounds
    )


def _backfill_catalog(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Backfill full years and months of the local catalog from saved pages."""
    years, months = args.years, args.months
    if not years and not months:
        years, months = CATALOG_YEARS, CATALOG_MONTHS
    pages = _read_input(warehouse.spark, args, "pages")
    return load_catalog_history(
        warehouse, pages, load_region_grid(warehouse), years, months
    )


def _load_csv(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load CSV exports of the local catalog."""
    exports = _read_input(warehouse.spark, args, "exports")
    return load_catalog_exports(warehouse, exports, load_region_grid(warehouse))


def _requests(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Show the next incremental requests for each source."""
    return build_delta_requests(
        warehouse.events(FEED).read(), warehouse.events(LOCAL).read(), args.as_of
    )


def _delta(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally load both event tables. Rerun to resume an interrupted load."""
    documents, pages = (
        _read_input(warehouse.spark, args, name) for name in ("documents", "pages")
    )
    grid = load_region_grid(warehouse)
    return run_delta_loads(
        warehouse, documents, pages, grid, args.as_of, run_id=args.run_id
    )


def _daily(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Incrementally load both event tables and refresh the reports whose events have changed."""
    documents, pages = (
        _read_input(warehouse.spark, args, name) for name in ("documents", "pages")
    )
    return run_loads_and_refresh_reports(
        warehouse, documents, pages, load_region_grid(warehouse), args.as_of
    )


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest new feed documents and catalog pages from their folders, loading each file once."""
    grid = load_region_grid(warehouse)
    load_folders(warehouse, args.documents, args.pages, grid, every=args.every)


def _redraw(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Replace the regions with those from KML maps and retag all stored events."""
    retagged_df = replace_regions_and_retag(
        warehouse, _read_input(warehouse.spark, args, "maps")
    )
    return retagged_df.groupBy("catalog_name").count()


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Stream new Parquet files from a data folder into one event table."""
    table_name, start = _STREAMS[args.catalog]
    source_df = stream_table(warehouse.spark, args.data, table_name)
    start(
        warehouse, source_df, load_region_grid(warehouse), every=args.every
    ).awaitTermination()


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Write a yearly or monthly report and print its headlines."""
    period_args = (YEARLY if args.month is None else MONTHLY, args.year, args.month)
    period = None if args.zone else get_report_period(*period_args)
    events = read_warehouse_report_events(warehouse, period)
    regions = parse_polygon_layer(warehouse.regions.read())
    print(
        format_headlines(
            write_report(warehouse, events, regions, *period_args, args.zone)
        )
    )


def _superseded(warehouse: Warehouse, args: Namespace) -> None:
    """List superseded versions of the event tables that a retention policy may delete."""
    for catalog in EVENT_TABLES:
        for get_table in (warehouse.events, warehouse.staging, warehouse.changes):
            for folder in get_table(catalog).superseded():
                print(folder)


def _query(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Run a predefined query on the warehouse or on a folder of Parquet tables."""
    result = discover_queries()[args.name](warehouse.spark, warehouse.root)
    return result.write.parquet(args.output) if args.output else result


def _parse_year_month(text: str) -> tuple[int, int]:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tremorlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *input_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("warehouse", help="the folder of the stored tables")
        for option in input_options:
            subparser.add_argument(
                f"--{option}", required=True, help="a folder, or a .parquet table"
            )
        return subparser

    as_of_kwargs = {
        "type": date.fromisoformat,
        "required": True,
        "help": "the last day to take in",
    }
    data_kwargs = {"required": True, "help": "a folder of <table>.parquet tables"}
    every_kwargs = {"help": "such as '1 minute'; without it, stop when caught up"}

    add_command("adopt", _adopt).add_argument("--data", **data_kwargs)
    setup_parser = add_command("set-up", _set_up, "maps", "documents")
    setup_parser.add_argument(
        "--history-until",
        type=date.fromisoformat,
        help="the last day of the history; by default all landed events are history",
    )
    setup_parser.add_argument(
        "--history-fetched-before",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="documents fetched from then on count as updates only",
    )
    backfill_parser = add_command("backfill-catalog", _backfill_catalog, "pages")
    backfill_parser.add_argument("--years", type=int, nargs="+", default=())
    backfill_parser.add_argument(
        "--months", type=_parse_year_month, nargs="+", default=(), help="YYYY-MM"
    )
    add_command("load-csv", _load_csv, "exports")
    add_command("requests", _requests).add_argument("--as-of", **as_of_kwargs)
    delta_parser = add_command("delta", _delta, "documents", "pages")
    delta_parser.add_argument("--as-of", **as_of_kwargs)
    delta_parser.add_argument(
        "--run-id", default="delta", help="another one loads the same input anew"
    )
    add_command("daily", _daily, "documents", "pages").add_argument(
        "--as-of", **as_of_kwargs
    )
    watch_parser = add_command("watch", _watch)
    for option in ("--documents", "--pages"):
        watch_parser.add_argument(option, required=True, help="a folder of saved files")
    watch_parser.add_argument("--every", **every_kwargs)
    add_command("redraw", _redraw, "maps")
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("catalog", choices=_STREAMS)
    stream_parser.add_argument("--data", **data_kwargs)
    stream_parser.add_argument("--every", **every_kwargs)
    report_parser = add_command("report", _report)
    report_parser.add_argument("--year", type=int, required=True)
    report_parser.add_argument("--month", type=int, choices=range(1, 13))
    report_parser.add_argument("--zone", help="report by this clock instead of UTC")
    add_command("superseded", _superseded)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show a few rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    result = args.run(Warehouse(build_session(), args.warehouse), args)
    if result is not None:
        result.show(truncate=False)
