"""Command-line interface with one subcommand per job. For spark-submit, use ``tillhouse/__main__.py``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tillhouse.plans.bronze_etl import replay_quarantine
from tillhouse.plans.drop_etl import load_new_files, run_sales_etl
from tillhouse.plans.history import SaleHistory
from tillhouse.plans.lake import SalesLake
from tillhouse.plans.site_build import SiteBuild, build_site
from tillhouse.plans.staged import StagedChain
from tillhouse.plans.warehouse import Warehouse, load_from_drops
from tillhouse.queries import analytics, cleaning, loads, quality, reports
from tillhouse.queries import site as site_queries
from tillhouse.sales.metrics import PRICE_CAP
from tillhouse.sales.rules import Limits, RuleSet, basic_rules, mask_rules, strict_rules
from tillhouse.sales.tables import Grain
from tillhouse.session import build_session
from tillhouse.site.links import RESOLUTION_STRATEGIES
from tillhouse.site.pages import PUBLISH_POLICIES
from tillhouse.site.slugs import DEFAULT_IGNORE
from tillhouse.streaming import events
from tillhouse.streaming.changes import apply_change_stream, read_changes
from tillhouse.streaming.drops import ingest_drops
from tillhouse.streaming.runner import Schedule

RULE_SETS = {
    "strict": strict_rules,
    "mask": mask_rules,
    "basic": lambda limits: basic_rules(),
}

QUERIES = {
    name: function
    for module in (cleaning, quality, loads, analytics, reports, site_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def etl(spark: SparkSession, args: Namespace) -> None:
    """Load new source files and refresh the SQL tables, exports and report."""
    options = {"rules": _build_rules(args), "cap": args.price_cap, "label": args.label}
    run_sales_etl(spark, args.input, _build_lake(spark, args), args.run_time, **options)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load new source files into the tables without refreshing the exports or report."""
    load_new_files(
        _build_lake(spark, args),
        args.input,
        args.run_time,
        _build_rules(args),
        label=args.label,
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest source files in micro-batches as they arrive."""
    lake = _build_lake(spark, args)
    schedule = _build_schedule(args)
    ingest_drops(
        lake, args.input, _build_rules(args), schedule, label=args.label
    ).awaitTermination()


def history(spark: SparkSession, args: Namespace) -> None:
    """Update the stored history of each sale to reflect all loads so far."""
    SaleHistory(_build_lake(spark, args)).update(_build_rules(args))


def changes(spark: SparkSession, args: Namespace) -> None:
    """Stream inserts, updates and deletes from a Parquet change feed into silver."""
    changes_df = read_changes(spark, args.input)
    apply_change_stream(
        changes_df, _build_lake(spark, args).silver, _build_schedule(args)
    ).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Standardize the IDs of quarantined rows and move those that now pass validation to silver."""
    replay_quarantine(_build_lake(spark, args), _build_rules(args)).groupBy(
        "outcome"
    ).count().show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by frequent loads in bronze, quarantine and ledger."""
    for table in SalesLake(spark, args.output).logs:
        table.compact()


def staged(spark: SparkSession, args: Namespace) -> None:
    """Run the three-stage pipeline (ingest, clean, overview) on CSV source files."""
    pipeline = StagedChain(spark, args.output)
    pipeline.ingest(args.input, args.run_time)
    pipeline.refresh_clean()
    pipeline.write_overview(args.run_time)


def warehouse(spark: SparkSession, args: Namespace) -> None:
    """Load catalog and sales into the star schema, and write its report."""
    if args.catalog:
        star_schema = Warehouse(spark, args.output)
        star_schema.load(
            spark.read.parquet(args.catalog), spark.read.parquet(args.input)
        )
    else:
        star_schema = load_from_drops(spark, args.input, args.output)
    star_schema.write_report(args.run_time)


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Refresh an existing warehouse with new Parquet catalog rows, and write its report."""
    star_schema = Warehouse(spark, args.output)
    star_schema.refresh_catalog(spark.read.parquet(args.input))
    star_schema.write_report(args.run_time)


def web(spark: SparkSession, args: Namespace) -> None:
    """Stream Parquet events into the silver, dead-letter and daily totals tables."""
    events_df = events.read_events(spark, args.input)
    lake = events.EventLake(spark, args.output, args.grain, args.buckets)
    streaming_query = events.upsert_silver(
        events_df, lake, basic_rules(), _build_schedule(args), with_gold=True
    )
    streaming_query.awaitTermination()


def site(spark: SparkSession, args: Namespace) -> None:
    """Build the site's data from a content folder, or update it from Parquet file events."""
    options = {
        "policy": args.policy,
        "strategy": args.links,
        "keep_empty": not args.skip_empty,
    }
    if args.events:
        SiteBuild(spark, args.output, args.ignore, **options).update(
            spark.read.parquet(args.input)
        )
    else:
        build_site(spark, args.input, args.output, args.ignore, **options)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of datasets and write the result to <output>/<name>."""
    query_fn = QUERIES[args.name]
    output_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(query_fn).parameters
        else {}
    )
    query_fn(spark, args.input, **output_kwargs).write.parquet(
        f"{args.output}/{args.name}"
    )


def _build_lake(spark: SparkSession, args: Namespace) -> SalesLake:
    layout = {"grain": args.grain, "buckets": args.buckets}
    return SalesLake(spark, args.output, database=args.database, **layout)


def _build_rules(args: Namespace) -> RuleSet:
    as_of = args.as_of or (args.run_time.date() if "run_time" in args else None)
    patterns = args.customer_pattern, args.product_pattern
    limits = Limits(args.min_date, as_of, args.max_units, args.max_price, *patterns)
    return RULE_SETS[args.rules](limits)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(f"{args.output}/checkpoints/{args.job.__name__}", args.every)


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _add_arguments(subparser: ArgumentParser, job) -> None:
    add = subparser.add_argument
    if job is query:
        add("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    if job not in (history, replay, compact):
        add("input", help="folder to read")
    add("output", help="folder that holds the job's tables and documents")
    if job in (etl, load, staged, warehouse, catalog):
        add(
            "--run-time",
            type=_instant,
            default=datetime.now(UTC),
            help="ISO time; default: now",
        )
    if job is etl:
        add(
            "--price-cap",
            type=Decimal,
            default=PRICE_CAP,
            help="for the report's tables",
        )
    if job in (etl, load, watch):
        add("--label", help="name of this load, kept in bronze, quarantine and ledger")
    if job in (etl, load, watch, history, replay):
        add("--rules", choices=RULE_SETS, default="strict")
        add("--min-date", type=date.fromisoformat, default=Limits.min_date)
        add(
            "--as-of",
            type=date.fromisoformat,
            help="last valid sale date; default: the run's",
        )
        add("--max-units", type=float, default=Limits.max_units)
        add("--max-price", type=float, default=Limits.max_price)
        add(
            "--customer-pattern",
            default=Limits.customer_pattern,
            help="for the whole id",
        )
        add(
            "--product-pattern", default=Limits.product_pattern, help="for the whole id"
        )
    if job in (etl, load, watch, history, changes, replay, web):
        add(
            "--grain",
            type=Grain,
            choices=list(Grain),
            default=Grain.MONTH,
            help="of a new silver",
        )
        add("--buckets", type=int, default=1, help="for each date of a new silver")
    if job in (etl, load, watch, history, changes, replay):
        add("--database", help="catalog database for the SQL tables")
    if job in (watch, changes, web):
        add("--every", help='interval such as "30 seconds"; default: catch up and end')
    if job is warehouse:
        add(
            "--catalog",
            help="Parquet bronze catalog, if the input is Parquet bronze, not drops",
        )
    if job is site:
        add("--ignore", nargs="*", default=DEFAULT_IGNORE, help="glob patterns to skip")
        add(
            "--policy",
            choices=PUBLISH_POLICIES,
            default="remove_drafts",
            help="which pages to publish",
        )
        add(
            "--links",
            choices=RESOLUTION_STRATEGIES,
            default="shortest",
            help="how to resolve links",
        )
        add("--skip-empty", action="store_true", help="leave out pages without text")
        add("--events", action="store_true", help="the input is a table of file events")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    lake_jobs = etl, load, watch, history, changes, replay, compact
    for job in (*lake_jobs, staged, warehouse, catalog, web, site, query):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.job(build_session(), args)
