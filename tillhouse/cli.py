"""Command-line interface with one subcommand per job, run against the --warehouse location."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import ConfigurationError, TillhouseError
from tillhouse.jobs import (
    bronze,
    gold,
    history,
    monthly_sales,
    publish,
    retention,
    silver,
    star_updates,
)
from tillhouse.jobs.database_refresh import refresh_in_database
from tillhouse.jobs.gold_revisions import apply_revisions
from tillhouse.jobs.incremental_scores import CustomerState
from tillhouse.jobs.integrity import check_key_constraints
from tillhouse.jobs.refresh import refresh, resume
from tillhouse.models import alive, churn, clusters, forecast, recommend, spend
from tillhouse.plans import rfm
from tillhouse.queries.catalogue import all_queries
from tillhouse.scratch import is_single_process, job_scratch
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.tables import CLEANED_TRANSACTIONS, LAYERS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import lapses, loading, returns, totals, winback
from tillhouse.streaming.feed import FILES_PER_BATCH, read_feed

Option = tuple[str, dict]
Handler = Callable[[Warehouse, Namespace], object]

SOURCE: Option = ("source", {"help": "folder of .xlsx files"})
FEED: Option = ("feed", {"help": "Parquet file or folder of feed messages"})
LINES: Option = (
    "--lines",
    {"help": "Parquet invoice lines to read instead of the bronze table"},
)
COLUMNS: Option = (
    "--columns",
    {"nargs": "*", "default": (), "help": "further columns to unpack"},
)
REVISIONS: Option = ("revisions", {"help": "Parquet rows of revised invoices"})
SPLIT_BY: Option = (
    "--split-by",
    {"default": "invoicedate", "help": "column to read in ranges of"},
)
RUN_DATE: Option = (
    "--run-date",
    {"type": date.fromisoformat, "help": "default: today in UTC"},
)
OUTPUT: Option = ("--output", {"help": "new folder for the whole result, as Parquet"})
TRIGGER_INTERVAL: Option = (
    "--every",
    {"help": "keep running and look for files this often: '1 minute'"},
)
BATCH_SIZE: Option = ("--files-per-batch", {"type": int, "default": FILES_PER_BATCH})

STREAMS = {
    "sales": loading.clean_feed,
    "customers": totals.keep_customer_measures,
    "countries": totals.keep_daily_country_sales,
    "winbacks": winback.keep_winback_alerts,
    "lapses": lapses.keep_lapse_alerts,
    "returns": returns.keep_return_matches,
}
TRAINERS = {
    "clusters": clusters.train_clusters,
    "churn": churn.train_churn,
    "spend": spend.train_spend,
    "alive": alive.train_alive,
    "recommendations": recommend.backtest_recommendations,
    "revenue": forecast.backtest_revenue,
}
PREDICTORS = {
    "clusters": clusters.assign_clusters,
    "churn": churn.predict_churn,
    "spend": spend.predict_spend,
    "alive": alive.predict_alive,
    "recommendations": lambda _, sales: recommend.Recommender(sales).recommend(),
    "revenue": lambda _, sales: forecast.forecast_revenue(sales),
}

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, output its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        with job_scratch(spark):
            _output_result(args.handler(_get_warehouse(spark, args), args), args)
    except TillhouseError as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    requires_warehouse = args.handler not in (_query, _refresh_database)
    if requires_warehouse and not args.warehouse and not is_single_process(spark):
        raise ConfigurationError(
            "on a cluster, give --warehouse a folder all executors share"
        )
    return Warehouse(spark, args.warehouse or "warehouse")


def _output_result(result: object, args: Namespace) -> None:
    if not isinstance(result, DataFrame):
        print(json.dumps(result, default=str))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--warehouse", help="root folder; on one machine, by default ./warehouse"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _read_optional_parquet(warehouse: Warehouse, path: str | None) -> DataFrame | None:
    return warehouse.spark.read.parquet(path) if path else None


def _read_sales(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(CLEANED_TRANSACTIONS)


@_command("refresh", SOURCE, RUN_DATE)
def _refresh(warehouse, args):
    """Rebuild bronze, silver and gold from a folder of workbooks."""
    return refresh(warehouse, args.source, args.run_date)


@_command("resume")
def _resume(warehouse, args):
    """Resume the latest refresh from its first incomplete stage."""
    return resume(warehouse)


@_command("bronze", SOURCE, COLUMNS)
def _bronze(warehouse, args):
    """Load a folder of workbooks into the bronze table."""
    return bronze.ingest_workbooks(warehouse, args.source, args.columns)


@_command(
    "silver",
    LINES,
    ("--by-month", {"action": "store_true", "help": "partition by month"}),
)
def _silver(warehouse, args):
    """Build the silver table by cleaning the bronze table."""
    return silver.build_silver(
        warehouse, _read_optional_parquet(warehouse, args.lines), args.by_month
    )


@_command("gold", RUN_DATE)
def _gold(warehouse, args):
    """Build the star schema from the silver table."""
    return gold.build_gold(warehouse, args.run_date)


@_command("check", OUTPUT)
def _check(warehouse, args):
    """Count unique and foreign key violations in the star schema."""
    return check_key_constraints(warehouse)


@_command("quarantine", LINES)
def _quarantine(warehouse, args):
    """Quarantine lines that fail the cleaning rules, with their rejection reasons."""
    return silver.quarantine_rejects(
        warehouse, _read_optional_parquet(warehouse, args.lines)
    )


@_command("load-sheets", ("rows", {"help": "Parquet rows of text cells"}))
def _load_sheets(warehouse, args):
    """Union sheets of text cells, cast their columns, and quarantine malformed rows."""
    return bronze.load_sheet_rows(
        warehouse, _read_optional_parquet(warehouse, args.rows)
    )


@_command("dashboard")
def _dashboard(warehouse, args):
    """Publish the dashboard extracts from the gold tables."""
    return publish.publish_dashboard(warehouse)


@_command("sql", ("text", {"help": "a query over the gold tables"}), OUTPUT)
def _sql(warehouse, args):
    """Run a SQL query against the gold tables."""
    return gold.query_gold(warehouse, args.text)


@_command("export-segments")
def _export_segments(warehouse, args):
    """Write each segment's customers as CSV files."""
    return {"folder": publish.export_segment_lists(warehouse)}


@_command("to-database", ("layers", {"nargs": "+", "choices": LAYERS}))
def _to_database(warehouse, args):
    """Copy layers to the SQL database configured by the RFM_DB_* environment variables."""
    return publish.copy_to_database(warehouse, Database.from_environment(), args.layers)


@_command("refresh-database", RUN_DATE, SPLIT_BY)
def _refresh_database(warehouse, args):
    """Rebuild silver and gold in the configured SQL database from its bronze.raw_lines table."""
    database = Database.from_environment()
    return refresh_in_database(warehouse.spark, database, args.run_date, args.split_by)


@_command(
    "erase-dormant", ("--days", {"type": int, "default": retention.RETENTION_DAYS})
)
def _erase_dormant(warehouse, args):
    """Delete customers inactive for --days days from bronze, silver and the star schema."""
    return retention.erase_dormant_customers(warehouse, args.days)


@_command("revise-gold", REVISIONS, RUN_DATE)
def _revise_gold(warehouse, args):
    """Merge revised invoices into silver and propagate the changes to the star schema."""
    return apply_revisions(
        warehouse, _read_optional_parquet(warehouse, args.revisions), args.run_date
    )


@_command("merge-revisions", REVISIONS)
def _merge_revisions(warehouse, args):
    """Merge corrected, voided and missing invoices into the silver table."""
    return silver.merge_revisions(
        warehouse, _read_optional_parquet(warehouse, args.revisions)
    )


@_command(
    "upsert-products",
    ("--start-from", {"help": "Parquet product list to take over first"}),
)
def _upsert_products(warehouse, args):
    """Upsert products from the silver table into the product list, preserving existing IDs."""
    if args.start_from:
        warehouse.replace(
            star_updates.PRODUCT_LIST,
            _read_optional_parquet(warehouse, args.start_from),
        )
    return star_updates.upsert_product_list(warehouse, _read_sales(warehouse))


@_command("append-lines", FEED)
def _append_lines(warehouse, args):
    """Incrementally load feed lines into the dimensions and the order line fact table."""
    return star_updates.append_order_lines(
        warehouse, _read_optional_parquet(warehouse, args.feed)
    )


@_command("update-scores", FEED)
def _update_scores(warehouse, args):
    """Apply a feed batch to the customer state (initialised from silver if needed) and rescore."""
    state = CustomerState(warehouse)
    if not state.is_started():
        state.start(_read_sales(warehouse))
    new_sales_count = state.apply(_read_optional_parquet(warehouse, args.feed))
    state.rescore()
    return {"new_sales": new_sales_count}


@_command("restate-months", FEED)
def _restate_months(warehouse, args):
    """Restate monthly sales with a feed batch, initialising the table from silver if needed."""
    if not monthly_sales.is_summarised(warehouse):
        monthly_sales.summarise_months(warehouse, _read_sales(warehouse))
    return {
        "rewritten": monthly_sales.restate_months(
            warehouse, _read_optional_parquet(warehouse, args.feed)
        )
    }


@_command(
    "backfill", ("--redo", {"type": date.fromisoformat, "nargs": "*", "default": ()})
)
def _backfill(warehouse, args):
    """Backfill missing month-end customer scores and recompute any --redo dates."""
    return {
        "written": history.backfill_snapshots(
            warehouse, _read_sales(warehouse), args.redo
        )
    }


@_command("sketch-buyers")
def _sketch_buyers(warehouse, args):
    """Store distinct-buyer sketches per country and month."""
    return history.store_buyer_sketches(warehouse, _read_sales(warehouse))


@_command("watch-workbooks", SOURCE, TRIGGER_INTERVAL, BATCH_SIZE)
def _watch_workbooks(warehouse, args):
    """Append workbooks to the bronze table as they land in a folder."""
    return loading.ingest_workbooks(
        warehouse, args.source, args.files_per_batch, args.every
    )


@_command(
    "watch-feed", ("table", {"choices": STREAMS}), FEED, TRIGGER_INTERVAL, BATCH_SIZE
)
def _watch_feed(warehouse, args):
    """Stream updates from the feed folder into the selected table."""
    if args.table == "winbacks" and not warehouse.has(winback.WATCH_LIST):
        scores = rfm.score_customers(rfm.rfm_measures(_read_sales(warehouse)))
        winback.store_watch_list(warehouse, scores)
    feed = read_feed(warehouse.spark, args.feed, args.files_per_batch)
    return STREAMS[args.table](warehouse, feed, args.every)


@_command("train", ("model", {"choices": TRAINERS}), OUTPUT)
def _train(warehouse, args):
    """Train a model on the silver table and save the model or its backtest results."""
    return TRAINERS[args.model](warehouse, _read_sales(warehouse))


@_command("predict", ("model", {"choices": PREDICTORS}), OUTPUT)
def _predict(warehouse, args):
    """Generate model predictions from the current silver table."""
    return PREDICTORS[args.model](warehouse, _read_sales(warehouse))


@_command(
    "query",
    (
        "name",
        {"choices": all_queries(), "metavar": "name", "help": "one of: %(choices)s"},
    ),
    ("data", {"help": "folder of input tables"}),
    OUTPUT,
)
def _query(warehouse, args):
    """Run a predefined query on a folder of input tables without accessing the warehouse."""
    return all_queries()[args.name](warehouse.spark, args.data)
