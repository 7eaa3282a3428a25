"""Command-line interface. Run with ``python -m tillroll <command>`` or ``spark-submit``."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import MissingBatchError, ReconciliationError, TableConflictError
from tillroll.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from tillroll.plans import (
    bulk_load,
    country_history,
    daily_revenue,
    dimensions,
    keyed_star,
)
from tillroll.plans.backfill import backfill
from tillroll.plans.daily import run_batch
from tillroll.plans.delivery import deliver, inspect_deliveries
from tillroll.plans.dump_load import load_dump
from tillroll.plans.erasure import erase_customers
from tillroll.plans.gold_import import import_gold_files
from tillroll.plans.history import compact_by_month, remove_redeliveries
from tillroll.plans.inferred import run_batch_inferred
from tillroll.plans.repair import repair_lines
from tillroll.plans.screening import quarantine_table, screen_records
from tillroll.quality import checks, numbering, profile, reconciliation, timeliness
from tillroll.reports import baskets, customers, estimates, products, revenue
from tillroll.session import build_session
from tillroll.sources.lake import Lake
from tillroll.sources.landing import LandingFolder
from tillroll.streaming.arrivals import watch_landing

_MAX_DISPLAY_ROWS = 400

# Checks, reports and models whose only input is the purchase lines.
_REPORTS = {
    "invoice-times": checks.invoices_with_several_times,
    "invoice-days": checks.invoices_on_several_days,
    "descriptions": checks.codes_with_several_details,
    "description-conflicts": checks.triage_details,
    "numbering-gaps": numbering.numbering_gaps,
    "profile": profile.profile_columns,
    "delays": timeliness.delivery_delays,
    "volumes": timeliness.volume_alerts,
    "star-joins": reconciliation.audit_star_joins,
    "rounding": reconciliation.compare_line_totals,
    "trading-hours": revenue.trading_hours,
    "rolling-revenue": revenue.rolling_revenue,
    "best-sellers": products.best_sellers,
    "abc-classes": products.abc_classes,
    "mispriced": products.mispriced_lines,
    "families": products.product_families,
    "rfm": customers.score_customers,
    "retention": customers.retention,
    "returns": customers.match_returns,
    "pairs": baskets.product_pairs,
    "baskets": baskets.product_sets,
    "invoice-quantiles": estimates.invoice_value_quantiles,
    "frequent-products": estimates.frequent_products,
    "segments": segments.segment_customers,
    "categories": categories.categorise_products,
    "offers": recommendations.recommend,
    "repeat-purchases": repeat_purchase.backtest_repeat_purchases,
    "forecast": demand.backtest_weekly_demand,
    "elasticities": demand.fit_elasticities,
    "unusual-invoices": anomalies.score_invoices,
}

_OPTIONS = {
    "landing": {"required": True, "help": "folder in which the daily files land"},
    "lake": {"required": True, "help": "folder of the stored tables"},
    "date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "batch date, as YYYY-MM-DD; today if not given",
    },
    "first": {"required": True, "type": date.fromisoformat, "help": "first batch date"},
    "last": {"required": True, "type": date.fromisoformat, "help": "last batch date"},
    "key": {
        "choices": ["random", "stable"],
        "default": "random",
        "help": "kind of sales id",
    },
    "single-file": {
        "action": "store_true",
        "help": "write one CSV file for each table",
    },
    "escape": {
        "choices": ['"', "\\"],
        "default": '"',
        "help": "what escapes a quote in the file",
    },
    "every": {"help": "keep watching at this interval, such as '5 seconds'"},
    "bronze-only": {"action": "store_true", "help": "leave silver and gold alone"},
    "to": {"required": True, "help": "folder that consumers read"},
    "exports": {"required": True, "help": "folder of CSV exports"},
    "dump": {
        "required": True,
        "help": "CSV file whose quoted fields may hold line breaks",
    },
    "gold": {"required": True, "help": "folder of files named <table>_<ddMMyyyy>.csv"},
    "ids": {"required": True, "help": "text file with one customer id on each line"},
    "location": {"required": True, "help": "folder of the table's files"},
    "table": {
        "default": bulk_load.PURCHASE_TABLE,
        "help": "name of the table in the catalog",
    },
    "name": {
        "required": True,
        "choices": _REPORTS,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "save": {"help": "new folder to write the whole report to, as Parquet"},
}


def _require_published_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    """Return the lake, raising if silver is empty so checks cannot pass on a mistyped path."""
    lake = Lake(spark, args.lake)
    if not lake.silver.partitions():
        raise MissingBatchError(f"nothing is published in {lake.silver.path}")
    return lake


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process one day's file through the bronze, silver and gold layers."""
    run_batch(spark, args.landing, args.lake, args.date, args.key)


def _run_daily_inferred(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily pipeline with schema inference and CSV output."""
    options = {"escape": args.escape, "single_file": args.single_file}
    run_batch_inferred(spark, args.landing, args.lake, args.date, **options)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish a range of dates, skipping those completed by an earlier backfill."""
    landing = LandingFolder(spark, args.landing)
    lake = Lake(spark, args.lake)
    return backfill(landing, lake, args.first, args.last, key=args.key)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every dated file that has landed since the last run."""
    landing = LandingFolder(spark, args.landing)
    lake = Lake(spark, args.lake)
    query = watch_landing(
        landing, lake, through_gold=not args.bronze_only, every=args.every
    )
    query.awaitTermination()


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate one day's records and quarantine the invalid ones."""
    lake = Lake(spark, args.lake)
    screen_records(LandingFolder(spark, args.landing), lake, [args.date])
    return quarantine_table(lake).read([args.date]).groupBy("fault").count()


def _run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a published batch's data quality and store the keys that violate a consistency rule."""
    lake = Lake(spark, args.lake)
    return checks.score_batches(lake, lake.silver.read([args.date]), [args.date])


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a published batch into the cumulative dimension and summary tables."""
    lake = Lake(spark, args.lake)
    lines_df = lake.silver.read([args.date])
    dimensions.merge_customers(lake, lines_df, [args.date])
    dimensions.merge_invoice_headers(lake, lines_df, [args.date])
    country_history.update_country_history(lake, lines_df, [args.date])
    daily_revenue.upsert_batches(lake, lines_df, [args.date])
    estimates.store_sketches(lake, lines_df, [args.date])


def _run_products(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the product dimension from the full silver table."""
    lake = _require_published_lake(spark, args)
    dimensions.refresh_products(lake, lake.silver.read())


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export one day's gold tables as three CSV files for downstream consumers."""
    deliveries = deliver(Lake(spark, args.lake), [args.date], args.to)
    return inspect_deliveries(spark, args.to, deliveries)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the silver table into a history table partitioned by month of sale."""
    compact_by_month(_require_published_lake(spark, args))


def _run_dedupe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the silver table, separating out lines already delivered in an earlier batch."""
    lake = _require_published_lake(spark, args)
    remove_redeliveries(lake, lake.silver.read())


def _run_repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the silver table with one timestamp per invoice and one description per product."""
    lake = _require_published_lake(spark, args)
    repair_lines(lake, lake.silver.read())


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a check, report or model on the full silver table, and preview or save the result."""
    report_df = _REPORTS[args.name](_require_published_lake(spark, args).silver.read())
    if not args.save:
        return report_df
    report_df.write.parquet(args.save)
    return None


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append valid CSV exports to the purchase table and list the rejected files."""
    bulk_load.create_purchase_table(spark, args.location, args.table)
    return bulk_load.load_exports(spark, args.exports, args.table)


def _run_load_dump(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append one large CSV dump to the purchase table, or report why it was rejected."""
    bulk_load.create_purchase_table(spark, args.location, args.table)
    return load_dump(spark, args.dump, args.table)


def _run_import_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a folder of daily gold CSV files into the typed gold tables."""
    import_gold_files(args.gold, Lake(spark, args.lake))


def _run_star(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a published batch into the star schema with stable dimension keys."""
    lake = Lake(spark, args.lake)
    keyed_star.load_star(lake, lake.silver.read([args.date]), [args.date])


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers' ids from bronze, silver and gold, keeping their sales as guest sales."""
    customer_ids_df = spark.read.csv(args.ids, "customer_id bigint", mode="FAILFAST")
    erase_customers(_require_published_lake(spark, args), customer_ids_df)


_COMMANDS = {
    "daily": (_run_daily, "landing lake date key"),
    "daily-inferred": (_run_daily_inferred, "landing lake date escape single-file"),
    "backfill": (_run_backfill, "landing lake first last key"),
    "watch": (_run_watch, "landing lake every bronze-only"),
    "screen": (_run_screen, "landing lake date"),
    "check": (_run_check, "lake date"),
    "merge": (_run_merge, "lake date"),
    "products": (_run_products, "lake"),
    "deliver": (_run_deliver, "lake date to"),
    "compact": (_run_compact, "lake"),
    "dedupe": (_run_dedupe, "lake"),
    "repair": (_run_repair, "lake"),
    "report": (_run_report, "lake name save"),
    "load": (_run_load, "exports location table"),
    "load-dump": (_run_load_dump, "dump location table"),
    "import-gold": (_run_import_gold, "gold lake"),
    "star": (_run_star, "lake date"),
    "erase": (_run_erase, "lake ids"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Jobs of the purchase lake."
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show its report if it has one, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        report_df = args.run(build_session(args.master), args)
    except (MissingBatchError, ReconciliationError, TableConflictError) as exc:
        print(f"tillroll: {exc}", file=sys.stderr)
        return 1
    if report_df is not None:
        report_df.orderBy(report_df.columns[0]).show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
