"""The command line: the nightly jobs on a warehouse, and any named query on a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starledger.functions.dates import GRANULARITIES
from starledger.operators.filters import FILTER_COLUMNS, Filters
from starledger.operators.star import Star
from starledger.plans import access, appends, loads, maintenance, merges
from starledger.plans.dashboard import refresh_dashboard
from starledger.plans.extracts import Extract
from starledger.plans.validation import validate_star
from starledger.quality.volumes import row_counts
from starledger.reports.panels import PANELS, build_panel
from starledger.reports.products import DEFAULT_TOP_N
from starledger.schema import CUSTOMERS, PRODUCTS, SALES, STAR_TABLES
from starledger.session import build_session
from starledger.sources.catalog import create_database
from starledger.sources.datasets import write_dataset
from starledger.sources.tables import read_table, stream_table
from starledger.sources.warehouse import Warehouse
from starledger.streaming.feed import EnrichedChangeLog, FeedHealth
from starledger.streaming.ingest import CsvIngest, DeliveryLog
from starledger.streaming.live_figures import MonthlyKpis, TopProducts

QUERY_PACKAGES = ("reports", "quality", "plans", "streaming", "models")
NULL_ARGUMENT = r"\N"

_FEED_JOBS = {
    job.name: job for job in (EnrichedChangeLog, FeedHealth, MonthlyKpis, TopProducts)
}
_TABLE_LOADS = {
    SALES.name: loads.load_transactions,
    PRODUCTS.name: loads.load_products,
    CUSTOMERS.name: loads.load_customers,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the packages' ``queries`` modules, by name."""
    modules = [
        import_module(f"starledger.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    result = discover_queries()[args.name](
        spark, args.data_dir, **_build_query_options(args)
    )
    return write_dataset(result, args.output, args.name) if args.output else result


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star from a landing folder."""
    if args.by_file:
        return loads.load_flat_folder(_build_warehouse(spark, args), args.landing_dir)
    if not args.all_or_nothing:
        return loads.load_star(_build_warehouse(spark, args), args.landing_dir)
    report = loads.validate_and_load_star(
        _build_warehouse(spark, args), args.landing_dir
    )
    if not report.first().published:
        report.show(truncate=False)
        raise SystemExit("The load was refused and no table was changed")
    return report


def _reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bulk-load one table from a landing folder, keeping repeated keys."""
    *earlier, last = _TABLE_LOADS[args.table](
        _build_warehouse(spark, args), args.landing_dir
    ).values()
    for report in earlier:
        report.show(args.rows, truncate=False)
    return last


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the sales files of a landing folder, each wholly or not at all."""
    return appends.append_transaction_files(
        _build_warehouse(spark, args), args.landing_dir
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the sales feed and the product revisions of a data folder."""
    warehouse = _build_warehouse(spark, args)
    merges.merge_product_revisions(
        warehouse, read_table(spark, args.data_dir, "product_revisions")
    )
    merges.merge_transaction_feed(
        warehouse, read_table(spark, args.data_dir, "transaction_feed")
    )
    return row_counts(Star.from_warehouse(warehouse)).select("table_name", "row_count")


def _optimize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Confirm the keys, rewrite the tables for fast filters and refresh their statistics."""
    warehouse = _build_warehouse(spark, args)
    return maintenance.validate_keys_and_optimize(
        Star.from_warehouse(warehouse), warehouse
    )


def _statistics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the statistics that the tables have had since they were first optimized."""
    return _build_warehouse(spark, args).statistics()


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the eight post-load checks."""
    return validate_star(
        Star.from_warehouse(_build_warehouse(spark, args)), args.folder
    )


def _share(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the star, without cost, as a database of read-only views, and audit that database."""
    warehouse = _build_warehouse(spark, args)
    reporting = create_database(spark, args.reporting_database)
    if reporting == warehouse.database:
        raise SystemExit("The views need a database of their own")
    access.publish_read_only(
        spark,
        {table: warehouse.published_name(table) for table in STAR_TABLES},
        reporting,
    )
    return access.audit_read_only(spark, reporting)


def _extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the extract that dashboards read."""
    star = Star.from_warehouse(_build_warehouse(spark, args))
    extract = Extract(spark, args.folder)
    if args.only_stale and extract.is_built():
        extract.rebuild_months(star, extract.stale_months(star))
    else:
        extract.refresh(star)
    return extract.control_totals().orderBy("sale_year", "month_num")


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data of every panel from an extract."""
    source = Extract(spark, args.extract_folder).source()
    return refresh_dashboard(
        source, args.folder, _build_filters(args), args.granularity, args.top_n
    )


def _panel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the data of one panel from an extract."""
    source = Extract(spark, args.extract_folder).source()
    return build_panel(
        source, args.name, _build_filters(args), args.granularity, args.top_n
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job on a data folder, resuming from its last run in the same folder."""
    if args.name == CsvIngest.name:
        job = CsvIngest(spark, args.folder)
        table = "transaction_csv_lines"
    elif args.name == DeliveryLog.name:
        job = DeliveryLog(spark, args.folder)
        table = "transaction_feed_batches"
    else:
        job = _FEED_JOBS[args.name](
            spark, args.folder, Star.from_folder(spark, args.data_dir)
        )
        table = "transaction_feed"
    job.start(
        stream_table(spark, args.data_dir, table), args.every, args.state_partitions
    ).awaitTermination()
    return job.result()


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.location)


def _build_filters(args: argparse.Namespace) -> Filters:
    return Filters(**{name: getattr(args, name) for name in FILTER_COLUMNS})


def _build_query_options(args: argparse.Namespace) -> dict:
    given = {
        "folder": args.folder,
        "filters": _build_filters(args) if _build_filters(args).selections() else None,
    }
    return {name: value for name, value in given.items() if value}


def _text_or_null(value: str) -> str | None:
    return None if value == NULL_ARGUMENT else value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        for name in positionals:
            added.add_argument(name)
        if "database" in positionals:
            added.add_argument(
                "--location",
                help="where the database keeps its files, unless the catalog knows",
            )
        added.add_argument(
            "--rows", type=int, default=40, help="how many rows of the result to print"
        )
        added.set_defaults(job=job)
        return added

    query = command(_query, "name", "data_dir")
    query.add_argument("--output", help="a folder in which to store the whole result")
    query.add_argument(
        "--folder",
        help="where a query that writes an extract, export or report puts it",
    )
    stream = command(_stream, "data_dir", "folder")
    stream.add_argument("name", choices=[CsvIngest.name, DeliveryLog.name, *_FEED_JOBS])
    stream.add_argument(
        "--every", help="keep running, with a batch every so often, like '5 minutes'"
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="how far the state is spread; fixed by the first run",
    )
    load = command(_load, "landing_dir", "database").add_mutually_exclusive_group()
    load.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="fail on any bad record or repeated key",
    )
    load.add_argument(
        "--by-file",
        action="store_true",
        help="account for every file and record of a flat folder",
    )
    command(_reload, "landing_dir", "database").add_argument(
        "table", choices=_TABLE_LOADS
    )
    command(_append, "landing_dir", "database")
    command(_merge, "data_dir", "database")
    command(_optimize, "database")
    command(_statistics, "database")
    command(_validate, "database", "folder")
    command(_share, "database", "reporting_database")
    extract = command(_extract, "database", "folder")
    extract.add_argument(
        "--only-stale",
        action="store_true",
        help="rewrite only the months that differ from the star",
    )
    dashboard = command(_dashboard, "extract_folder", "folder")
    panel = command(_panel, "extract_folder")
    panel.add_argument("name", choices=PANELS)
    for controlled in (dashboard, panel):
        controlled.add_argument("--granularity", choices=GRANULARITIES, default="Month")
        controlled.add_argument("--top-n", type=int, default=DEFAULT_TOP_N)
    for filtered in (dashboard, panel, query):
        filtered.add_argument("--sale-years", nargs="+", type=int)
        for option in (
            "--regions",
            "--sales-channels",
            "--customer-segments",
            "--product-categories",
        ):
            filtered.add_argument(
                option,
                nargs="+",
                type=_text_or_null,
                help=f"{NULL_ARGUMENT} selects null",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:30}{query.__doc__}\n"
                for name, query in discover_queries().items()
            ),
            end="",
        )
        return
    if args.command == "query":
        if args.name not in discover_queries():
            parser.error(f"there is no query {args.name!r}; see 'starledger list'")
        for option in (
            _build_query_options(args).keys()
            - inspect.signature(discover_queries()[args.name]).parameters.keys()
        ):
            parser.error(f"{args.name} takes no {option}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starledger").setLevel(logging.INFO)
    args.job(build_session(), args).show(args.rows, truncate=False)
