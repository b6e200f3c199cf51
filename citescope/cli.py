"""The command line: one subcommand per job, and one for the named queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from citescope.errors import CitescopeError, UsageError
from citescope.jobs import queries as job_queries
from citescope.jobs.citations import enrich_citations, export_citations
from citescope.jobs.combine import combine_exports
from citescope.jobs.daily import run_daily
from citescope.jobs.dimensions import rebuild_dimensions, rebuild_market_dimensions
from citescope.jobs.ingest import ingest_answers
from citescope.jobs.prompts import export_prompts
from citescope.jobs.pull_plan import Mode, check_options
from citescope.jobs.reload import reload_tables
from citescope.jobs.run import Run
from citescope.jobs.scores import export_scores
from citescope.jobs.streams import Stream, catch_up
from citescope.jobs.upgrade import migrate_fact_schema
from citescope.models import queries as model_queries
from citescope.operators import queries as operator_queries
from citescope.operators.authors import get_recorded_authors, get_pending_lookups
from citescope.operators.live_lookup import AuthorLedger
from citescope.operators.selection import TOP_BRANDS
from citescope.periods import Calendar, reporting_now
from citescope.reports import queries as report_queries
from citescope.session import build_session
from citescope.sources.inputs import Inputs
from citescope.sources.tables import CITATIONS, FACTS, TABLES
from citescope.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the `queries` modules. Each takes a session and a folder of input tables."""
    return {
        name: function
        for module in (job_queries, operator_queries, report_queries, model_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_calendar(args: argparse.Namespace) -> Calendar:
    return Calendar(args.run_day, args.start, args.lookback_days)


def _run(spark: SparkSession, args: argparse.Namespace) -> Run:
    inputs = Inputs(spark, args.inputs)
    warehouse = Warehouse(spark, args.warehouse)
    ledger = AuthorLedger(warehouse.author_ledger())
    return Run(
        inputs,
        warehouse,
        _build_calendar(args),
        only_markets=args.market,
        strict=args.strict,
        keep_history=args.keep_history,
        files=not args.tables_only,
        tables=not args.files_only,
        top_brands=args.top_brands,
        directory=ledger.directory(
            get_recorded_authors(inputs.author_lookups), args.remote_sites
        ),
    )


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=80)


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run scores, prompts and citations, and publish all eight shared tables."""
    _show(run_daily(_run(spark, args), args.mode, args.fresh).orderBy("table_name"))


def scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the score fact."""
    _show(export_scores(_run(spark, args)).summary().orderBy("market"))


def prompts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the prompt snapshot."""
    export_prompts(_run(spark, args))


def citations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the citation fact, or enrich the stored one."""
    check_options(args.mode, args.fresh)
    run = _run(spark, args)
    export = (
        enrich_citations(run, args.mode)
        if args.enrich
        else export_citations(run, args.mode, args.fresh)
    )
    _show(export.summary().orderBy("market"))


def combine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the waiting market exports into the shared CSV files."""
    combine_exports(_run(spark, args))


def dimensions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the five slicer dimensions."""
    (rebuild_market_dimensions if args.per_market else rebuild_dimensions)(
        _run(spark, args)
    )


def authors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ask the remote sites for the authors that the stored citations lack, and save the replies for later exports."""
    if not args.remote_sites:
        raise UsageError("Name the sites to ask with --remote-sites")
    run = _run(spark, args)
    wanted = get_pending_lookups(run.stored(CITATIONS), run.inputs.social)
    recorded = get_recorded_authors(run.inputs.author_lookups)
    _show(
        AuthorLedger(run.warehouse.author_ledger()).work_off(
            wanted, args.remote_sites, recorded
        )
    )


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV exports into the typed tables."""
    _show(reload_tables(_run(spark, args), args.exports, args.create_only))


def upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring facts in an older layout up to date."""
    run = _run(spark, args)
    for fact in FACTS:
        for dataset in run.targets(fact):
            if dataset.exists():
                migrate_fact_schema(run, fact, dataset)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a drop of answers in JSON lines to the inputs."""
    answers = Inputs(spark, args.inputs).dataset("answers")
    warehouse = Warehouse(spark, args.warehouse)
    print(
        f"Accepted {ingest_answers(args.drop, answers, warehouse.quarantine('answers')).count()} answers"
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a continuously kept table up to date with the drops that have arrived."""
    warehouse = Warehouse(spark, args.warehouse)
    catch_up(
        Run(Inputs(spark, args.inputs, warehouse), warehouse, _build_calendar(args)),
        args.name,
        args.drops,
    )


def locate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that hold each table's current files, or those that nothing needs any more."""
    warehouse = Warehouse(spark, args.warehouse)
    published = [dataset for table in TABLES for dataset in warehouse.datasets(table)]
    for dataset in (*published, *map(warehouse.stream, Stream)):
        for folder in dataset.unused_folders() if args.unused else dataset.folders():
            print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query; without a name, list them all."""
    if args.name is None:
        for name, function in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(function)}")
        return
    function = discover_queries()[args.name]
    offered = {
        "calendar": _build_calendar(args),
        "strict": args.strict,
        "save_to": args.save_to,
    }
    options = {
        name: value
        for name, value in offered.items()
        if name in inspect.signature(function).parameters
    }
    published = Warehouse(spark, args.warehouse) if args.warehouse else None
    rows = function(spark, Inputs(spark, args.inputs, published), **options)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _build_parser() -> argparse.ArgumentParser:
    inputs, warehouse, days, strict, job = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    inputs.add_argument("--inputs", default=".", help="folder of input tables")
    warehouse.add_argument("--warehouse", required=True, help="folder to publish to")
    days.add_argument(
        "--run-day",
        type=date.fromisoformat,
        default=reporting_now().date(),
        help="default: today",
    )
    days.add_argument(
        "--start",
        type=date.fromisoformat,
        default=Calendar.start,
        help="first day to report on",
    )
    days.add_argument(
        "--lookback-days",
        type=int,
        default=Calendar.lookback_days,
        help="days to rank brands over",
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="stop instead of warning about what would be published",
    )
    job.add_argument(
        "--keep-history",
        action="store_true",
        help="keep displaced citations and add no repeats",
    )
    job.add_argument(
        "--market",
        action="append",
        help="slug of a market to run; repeatable; default: all",
    )
    job.add_argument(
        "--top-brands",
        type=int,
        default=TOP_BRANDS,
        help="length of each topic's top lists",
    )
    job.add_argument(
        "--remote-sites",
        type=resolve_name,
        metavar="MODULE:NAME",
        help="a RemoteSite per kind, to ask for authors",
    )
    only = job.add_mutually_exclusive_group()
    only.add_argument("--files-only", action="store_true", help="write no typed tables")
    only.add_argument("--tables-only", action="store_true", help="write no CSV files")

    parser = argparse.ArgumentParser(prog="citescope", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        parents = parents or (inputs, warehouse, days, strict, job)
        options = commands.add_parser(
            action.__name__, parents=parents, help=action.__doc__
        )
        options.set_defaults(action=action)
        return options

    for action in (scores, prompts, combine, authors, upgrade):
        command(action)
    command(dimensions).add_argument(
        "--per-market", action="store_true", help="those beside each market's own files"
    )
    pulls = {action: command(action) for action in (daily, citations)}
    for options in pulls.values():
        options.add_argument(
            "--mode",
            type=Mode,
            choices=list(Mode),
            help="default: incremental where possible",
        )
        options.add_argument(
            "--fresh",
            action="store_true",
            help="discard the progress of a stopped pull",
        )
    pulls[citations].add_argument(
        "--enrich", action="store_true", help="pull nothing; re-derive the stored rows"
    )

    options = command(reload)
    options.add_argument(
        "--exports",
        help="folder of TABLE.csv exports; default: the warehouse's own files",
    )
    options.add_argument(
        "--create-only", action="store_true", help="create the missing tables and stop"
    )
    command(ingest, inputs, warehouse).add_argument(
        "drop", help="file or folder of JSON lines"
    )
    options = command(stream, inputs, warehouse, days)
    options.add_argument("name", type=Stream, choices=list(Stream))
    options.add_argument(
        "--drops",
        required=True,
        help="folder with a subfolder of Parquet drops per input table",
    )
    command(locate, warehouse).add_argument(
        "--unused", action="store_true", help="list superseded folders"
    )
    options = command(query, inputs, days, strict)
    options.add_argument(
        "name", nargs="?", choices=sorted(discover_queries()), metavar="NAME"
    )
    options.add_argument(
        "--warehouse",
        help="take the stored facts from what is published here; changes nothing",
    )
    options.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show the first rows",
    )
    options.add_argument(
        "--save-to", help="folder for the model or the sketches, if the query has any"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("citescope").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except CitescopeError as error:
        print(f"citescope: {error}", file=sys.stderr)
        return 1
    return 0
