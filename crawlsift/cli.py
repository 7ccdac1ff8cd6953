"""The command line: ``python -m crawlsift COMMAND --input FOLDER --output FOLDER ...``."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crawlsift import files, layouts
from crawlsift.plans.fetching import plan_fetches
from crawlsift.plans.overlap import record_side_by_side
from crawlsift.plans.runs import publish_contact_lists, run_day, run_resumably
from crawlsift.plans.site_paths import SitePaths, read_site_paths
from crawlsift.queries import (
    contacts,
    estimates,
    extraction,
    jobs,
    listings,
    records,
    reports,
    requests,
)
from crawlsift.session import build_session
from crawlsift.sources.ledger import Ledger, describe_ledger_files, read_ledger
from crawlsift.sources.pages import PageIntake, PageSnapshot, StoredPageTables
from crawlsift.sources.store import read_saved, save
from crawlsift.sources.tables import SCHEMAS, Tables
from crawlsift.streaming.core import read_file_stream

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        jobs,
        extraction,
        requests,
        listings,
        contacts,
        records,
        reports,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all sites, or some, for one day; store new contacts, office records and a report."""
    return run_day(
        _load_tables(spark, args),
        args.output,
        _get_target_date(args),
        args.sites,
        site_paths=_resolve_site_paths(spark, args),
    )


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append one day's new contacts to each site's plain text list, one value per line."""
    tables = _load_tables(spark, args)
    folder = f"{args.output}/lists"
    paths = _resolve_site_paths(spark, args)
    return (
        publish_contact_lists(tables, folder, _get_target_date(args), args.sites, paths)
        .groupBy("site_id")
        .count()
    )


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one day's contact jobs one by one, skipping those that an earlier attempt finished."""
    tables = _load_tables(spark, args)
    inputs = tables.crawl_inputs
    ledger = Ledger(spark, f"{args.output}/ledger").start_from(tables.ledger)
    run_resumably(
        inputs,
        ledger,
        _get_target_date(args),
        site_paths=_resolve_site_paths(spark, args),
    )
    return ledger.read().groupBy("site_id").count()


def side_by_side(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one day's contact jobs at the same time, each adding its contacts as soon as it has them."""
    hits = read_file_stream(spark, args.hits, "contact_hits") if args.hits else None
    tables = _load_tables(spark, args)
    paths = _resolve_site_paths(spark, args)
    return (
        record_side_by_side(
            tables, args.output, _get_target_date(args), hits, site_paths=paths
        )
        .groupBy("writer")
        .count()
    )


def plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the URLs that one day's jobs still lack, in the order and at the pace at which to fetch them."""
    inputs = _load_tables(spark, args).crawl_inputs
    delays = layouts.DOWNLOAD_DELAYS_MS | dict(args.delays)
    planned = plan_fetches(
        inputs,
        _get_target_date(args),
        delays,
        site_paths=_resolve_site_paths(spark, args),
    )
    return save(planned, f"{args.output}/fetch_plan").groupBy("site_id").count()


def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn the paths of rebuilt sites, which --repaired then uses, and report on each site."""
    estimates.rebuilt_site_rows(spark, args.input, args.output)
    return read_saved(spark, f"{args.output}/repair/report")


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the contacts of a range of missed days to the ledger."""
    return (
        jobs.backfill_days(spark, args.input, args.output, args.first, args.last)
        .groupBy("target_day")
        .count()
    )


def replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild what past daily runs would have added, leaving the ledger as it is."""
    return (
        jobs.replay_daily_runs(spark, args.input, args.output, args.first, args.last)
        .groupBy("run_day")
        .count()
    )


def load_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of JSON-lines page dumps, quarantining the lines that cannot be used."""
    return PageIntake(spark, f"{args.output}/pages").load(args.input)


def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the input's fetches into the snapshot of current pages, which --from-snapshot reads."""
    tables = Tables(spark, args.input)
    pages = PageSnapshot(spark, f"{args.output}/snapshot")
    tables.check("crawl_pages")
    pages.upsert(tables.read("crawl_pages"))
    return pages.describe().groupBy("site_id").count()


def import_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start the stored ledger from text files in site_id=N folders, and report their state."""
    Ledger(spark, f"{args.output}/ledger").start_from(read_ledger(spark, args.files))
    return describe_ledger_files(Tables(spark, args.input).sites, args.files)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one ready-made query with its default parameters and store its result."""
    function = QUERIES[args.name]
    tables = Tables(spark, args.input)
    tables.check(*(name for name in SCHEMAS if files.exists(spark, tables.path(name))))
    stores_more = "out_dir" in inspect.signature(function).parameters
    result = function(
        spark, args.input, **({"out_dir": args.output} if stores_more else {})
    )
    return save(result, f"{args.output}/results/{args.name}")


def _load_tables(spark: SparkSession, args: Namespace) -> Tables:
    if args.from_snapshot:
        return StoredPageTables(
            spark, args.input, PageSnapshot(spark, f"{args.output}/snapshot")
        )
    if args.from_loaded:
        return StoredPageTables(
            spark, args.input, PageIntake(spark, f"{args.output}/pages")
        )
    return Tables(spark, args.input)


def _resolve_site_paths(spark: SparkSession, args: Namespace) -> SitePaths:
    """The learned paths, if asked for. A site that the JSON file names takes all its paths from there."""
    learned = (
        read_site_paths(spark, f"{args.output}/repair/site_paths")
        if args.repaired
        else {}
    )
    return {**learned, **(args.paths or {})}


def _get_target_date(args: Namespace) -> date:
    return args.day - timedelta(args.days_back)


def _read_site_paths(path: str) -> SitePaths:
    return {
        int(site_id): paths
        for site_id, paths in json.loads(Path(path).read_text()).items()
    }


def _delay(written: str) -> tuple[str, int]:
    layout, milliseconds = written.split("=")
    return layout, int(milliseconds)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="crawlsift", description="Turn stored web pages into contacts and records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[SparkSession, Namespace], DataFrame]) -> ArgumentParser:
        options = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.add_argument("--input", required=True, help="the folder to read")
        options.add_argument("--output", required=True, help="the folder to write to")
        options.set_defaults(run=run)
        return options

    by_site = [command(daily), command(publish)]
    today = datetime.now(UTC).date()
    for options in by_site:
        options.add_argument("--sites", nargs="+", metavar="NAME", help="default: all")
    together = command(side_by_side)
    planning = command(plan)
    together.add_argument(
        "--hits",
        help="a folder of arriving contact hits, to stream into the ledger meanwhile",
    )
    planning.add_argument(
        "--delays",
        type=_delay,
        nargs="+",
        default=[],
        metavar="LAYOUT=MS",
        help="other pauses",
    )
    for options in (*by_site, command(resume), together, planning):
        source = options.add_mutually_exclusive_group()
        source.add_argument(
            "--from-snapshot",
            action="store_true",
            help="read the output's snapshot of pages",
        )
        source.add_argument(
            "--from-loaded",
            action="store_true",
            help="read the dumps loaded into the output",
        )
        options.add_argument(
            "--repaired",
            action="store_true",
            help="use the paths that repair has learned",
        )
        options.add_argument(
            "--paths",
            type=_read_site_paths,
            help="a JSON file of own paths by site id and field",
        )
        options.add_argument(
            "--day",
            type=date.fromisoformat,
            default=today,
            help="default: today, in UTC",
        )
        options.add_argument(
            "--days-back",
            type=int,
            default=0,
            help="look at postings this many days earlier",
        )
    for options in (command(backfill), command(replay)):
        options.add_argument("--first", type=date.fromisoformat, required=True)
        options.add_argument("--last", type=date.fromisoformat, required=True)
    command(load_pages)
    command(snapshot)
    command(repair)
    command(import_ledger).add_argument(
        "--files", required=True, help="the folder of text ledgers"
    )
    command(query).add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crawlsift").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args).show(
        50, truncate=60
    )
