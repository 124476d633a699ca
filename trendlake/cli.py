"""Run the jobs and reports on daily trending-video charts."""

import argparse
import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from trendlake.plans.ingest.runs import ingest_runs
from trendlake.plans.maintenance import compaction, facts, removals
from trendlake.plans.reports import saved
from trendlake.plans.warehouse.clean import clean_records
from trendlake.plans.warehouse.enrich import MAX_FILES_PER_PARTITION
from trendlake.plans.warehouse.lake import TABLE_PARTITIONS, Lake
from trendlake.plans.warehouse.workflow import run_daily_workflow
from trendlake.query_index import QUERIES
from trendlake.scratch import materialize, scratch_scope
from trendlake.session import build_session
from trendlake.sources.inputs import read_staging_folder
from trendlake.sources.landing import LandingZone
from trendlake.streaming.jobs import JOBS, Folders
from trendlake.streaming.runner import Checkpoint

Command = Callable[[SparkSession, Namespace], None]

# The options that name a place. Each is required by the commands that take it.
_PATH_ARGUMENT_HELP = {
    "staging": "folder of delivered files, such as USvideos.csv and US_category_id.json",
    "raw": "landing zone",
    "processed": "processed zone",
    "database": "catalog database",
    "tables": "folder of input tables",
    "source": "landing zone for the jobs on landed files, else a folder of input tables",
    "target": "folder for the job's output",
    "checkpoint": "folder for the job's progress and state",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and remove the scratch tables that it made."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:30}{_get_docstring_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("trendlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.run(spark, args)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate the staged files, land the sound ones and write the run's manifest."""
    staged = read_staging_folder(spark, args.staging, args.run_at or datetime.now(UTC))
    ingest_runs(staged, LandingZone(spark, args.raw)).show(
        truncate=False, vertical=True
    )


def workflow(spark: SparkSession, args: Namespace) -> None:
    """Merge newly landed files: clean, map categories, enrich, summarise and catalogue."""
    counts = run_daily_workflow(
        spark, args.raw, args.processed, args.database, args.run_id, args.max_files
    )
    print(json.dumps(counts, indent=2))


def reports(spark: SparkSession, args: Namespace) -> None:
    """Save the top, engagement and category reports."""
    lake = Lake(spark, args.processed)
    saved.save_reports(
        lake["enriched_trending"].read(), lake, args.as_of, args.min_year
    )


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Register the processed folders, their new columns and their new partitions."""
    Lake(spark, args.processed).register(args.database)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Replace the fact partitions that a delivery's landing zone covers."""
    delivery = materialize(
        clean_records(LandingZone(spark, args.raw).read_records()), "delivery"
    )
    facts.backfill(Lake(spark, args.processed)["trending_videos"], delivery)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Keep only the latest version of each key in the fact table."""
    facts.repair_in_place(Lake(spark, args.processed)["trending_videos"])


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete the videos that were taken down from the facts, the enriched table and the summary."""
    lake = Lake(spark, args.processed)
    counts = removals.purge_removed(
        lake, lake["category_mapping"].read(), args.max_files
    )
    print(json.dumps(counts, indent=2))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a partitioned table."""
    compaction.compact(Lake(spark, args.processed)[args.table], args.max_files)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from where it left off."""
    checkpoint = Checkpoint(spark, args.checkpoint)
    job = JOBS[args.job].writer(
        Folders(spark, args.source, args.target, args.raw), checkpoint
    )
    if args.every:
        checkpoint.follow(job, args.every).awaitTermination()
    else:
        checkpoint.catch_up(job)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a folder of input tables, and show or store its result."""
    result = QUERIES[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="trendlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Command, *places: str) -> Callable[..., argparse.Action]:
        command = commands.add_parser(
            run.__name__,
            help=_get_docstring_summary(run),
            description=_get_docstring_summary(run),
        )
        command.set_defaults(run=run)
        for place in places:
            command.add_argument(
                f"--{place}", required=True, help=_PATH_ARGUMENT_HELP[place]
            )
        return command.add_argument

    max_files = {
        "type": lambda text: int(text) or None,
        "default": MAX_FILES_PER_PARTITION,
        "help": "most files per partition; 0 lets the size decide (default: %(default)s)",
    }

    option = add(ingest, "staging", "raw")
    option(
        "--run-at",
        type=_instant,
        help="start of the run; reuse it to redo one (default: now)",
    )

    option = add(workflow, "raw", "processed", "database")
    option("--run-id", help="name of the run; reuse it to resume a stopped one")
    option("--max-files", **max_files)

    option = add(reports, "processed")
    option(
        "--as-of",
        type=date.fromisoformat,
        help="day of the top report (default: today)",
    )
    option(
        "--min-year",
        type=int,
        default=saved.MIN_YEAR,
        help="start of the engagement report",
    )

    add(catalog, "processed", "database")
    add(backfill, "raw", "processed")
    add(repair, "processed")

    option = add(purge, "processed")
    option("--max-files", **max_files)

    option = add(compact, "processed")
    option(
        "--table",
        choices=[name for name in TABLE_PARTITIONS if TABLE_PARTITIONS[name]],
        default="trending_videos",
    )
    option("--max-files", **max_files)

    option = add(stream, "source", "target", "checkpoint")
    option("job", choices=JOBS)
    option(
        "--raw",
        help="landing zone that holds the announced files (default: the source)",
    )
    option("--every", help="keep running at an interval such as '5 minutes'")

    option = add(query, "tables")
    option(
        "name", choices=QUERIES, metavar="NAME", help="one of those that 'list' shows"
    )
    option("--output", help="new folder for the result as Parquet")

    commands.add_parser("list", help="List the queries.")
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
