"""Land, ingest, cleanse, serve and query job postings.

A TOPIC is a folder or kafka://host:port/name. Timestamps are ISO 8601 and default to UTC.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from jobtide import flow, schemas
from jobtide.functions.times import epoch_ms
from jobtide.operators.frames import repartition_small_input
from jobtide.plans import dashboard, maintenance, topic_audit
from jobtide.plans.changed_ads import ChangedAds
from jobtide.plans.ingest import ingest_folder, recover_from_json
from jobtide.plans.landing import Landing, land_pages
from jobtide.queries import all_queries
from jobtide.session import build_session
from jobtide.sources.chunk_folders import ChunkFolder
from jobtide.sources.serving_table import TABLE_NAME, ServingTable
from jobtide.sources.topics import open_topic
from jobtide.streaming.cleansing import run_cleansing, start_validating
from jobtide.streaming.loading import (
    Retention,
    outcome_table,
    start_serving_load,
    start_ingesting_folder,
)
from jobtide.streaming.runner import await_all

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], DataFrame | None]


def land(spark: SparkSession, args: Args) -> DataFrame:
    """Write each crawl's ads as CSV and JSON chunk files."""
    return land_pages(
        _read_pages(spark, args), args.folder, _build_landing_config(args)
    ).files


def land_changes(spark: SparkSession, args: Args) -> None:
    """Incrementally land ads that are new or changed since previously landed crawls."""
    ChangedAds(spark, args.folder).land(_read_pages(spark, args), args.batch)


def ingest(spark: SparkSession, args: Args) -> DataFrame:
    """Publish all CSV chunks under a folder to the raw topic."""
    return ingest_folder(spark, args.folder, args.destination, args.zone, args.now)


def watch(spark: SparkSession, args: Args) -> DataFrame:
    """Watch a folder and publish each CSV chunk once as it arrives."""
    outcomes = outcome_table(spark, f"{args.progress}/outcomes")
    chunk_folder = ChunkFolder(spark, args.folder)
    options = {"zone": args.zone, "now": args.now, "interval": args.interval}
    await_all(
        start_ingesting_folder(
            chunk_folder, args.destination, outcomes, args.progress, **options
        )
    )
    return outcomes.read()


def recover(spark: SparkSession, args: Args) -> DataFrame:
    """Publish the JSON copies of missing or corrupt CSV chunks, and list unrecoverable chunks."""
    files = ChunkFolder(spark, args.folder).read()
    return recover_from_json(files, args.destination, args.zone, args.now)


def cleanse(spark: SparkSession, args: Args) -> None:
    """Cleanse the raw topic into the cleansed topic, and print throughput."""
    options = {"start": args.start, "added": args.add, "interval": args.interval}
    run_cleansing(spark, args.source, args.destination, args.progress, **options)


def validate(spark: SparkSession, args: Args) -> None:
    """Cleanse valid messages from the raw topic, and route invalid ones to a quarantine topic."""
    messages = args.source.stream(spark, args.progress, args.start)
    topics = args.destination, args.quarantine
    await_all(
        start_validating(messages, *topics, args.progress, interval=args.interval)
    )


def replay(spark: SparkSession, args: Args) -> DataFrame:
    """Read a topic from the earliest offset and decode its messages as text."""
    return topic_audit.decode_as_text(args.source.read(spark))


def serve(spark: SparkSession, args: Args) -> None:
    """Load the cleansed topic into the serving table, compacting files and expiring old rows."""
    table = _table(spark, args)
    table.create()
    table.add_dimensions(args.add)
    retention = None if args.keep_days is None else Retention(args.keep_days)
    await_all(
        start_serving_load(
            args.source, table, retention=retention, interval=args.interval
        )
    )


def migrate(spark: SparkSession, args: Args) -> None:
    """Recreate the serving table as an empty table and reset its load progress."""
    _table(spark, args).recreate()


def drop(spark: SparkSession, args: Args) -> None:
    """Drop the serving table and its load progress."""
    _table(spark, args).drop()


def expire(spark: SparkSession, args: Args) -> None:
    """Delete rows older than the retention period from the serving table."""
    maintenance.expire(_table(spark, args), _resolve_now(args), args.days)


def compact(spark: SparkSession, args: Args) -> DataFrame:
    """Compact the serving table's small files into fewer, larger files."""
    table = _table(spark, args)
    maintenance.compact(table, args.rows_per_file)
    return maintenance.date_sizes(table)


def leftovers(spark: SparkSession, args: Args) -> DataFrame:
    """List orphaned folders from earlier commands that the serving table no longer needs."""
    return _table(spark, args).leftovers()


def backfill(spark: SparkSession, args: Args) -> DataFrame:
    """Insert postings from the raw topic that are missing from the serving table."""
    return maintenance.backfill(_table(spark, args), args.source.read(spark))


def sql(spark: SparkSession, args: Args) -> DataFrame:
    """Run a SQL query against job_postings, or job_postings_by_date, which adds listing_date."""
    since_ms, until_ms = (
        timestamp and epoch_ms(timestamp) for timestamp in (args.since, args.until)
    )
    return dashboard.query_table(
        _table(spark, args), args.statement, since_ms, until_ms
    )


def run(spark: SparkSession, args: Args) -> DataFrame:
    """Run the full pipeline from pages to a new serving table, and summarise the result."""
    table = flow.run_pipeline(
        _read_pages(spark, args), args.folder, _build_landing_config(args)
    )
    return dashboard.region_tier_overview(
        table.read(), maintenance.retention_cutoff_ms(_resolve_now(args))
    )


def query(spark: SparkSession, args: Args) -> DataFrame:
    """Run a predefined query against a data folder; use `queries` to list them."""
    return args.name(spark, args.data_dir)


def _query_named(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return all_queries()[name]
    except KeyError:
        raise argparse.ArgumentTypeError(f"no query is named {name!r}") from None


_ARGUMENTS = {
    "pages": {"help": "Parquet table of fetched pages"},
    "folder": {"help": "folder of the job's files"},
    "source": {"type": open_topic, "help": "TOPIC to read"},
    "destination": {"type": open_topic, "help": "TOPIC to publish to"},
    "quarantine": {"type": open_topic, "help": "TOPIC for bad messages"},
    "statement": {"help": "a query in Spark SQL"},
    "name": {"type": _query_named, "help": "name of the query"},
    "data_dir": {"help": "folder with the input tables"},
    "--batch": {
        "required": True,
        "help": "name of this run; repeating a name adds nothing",
    },
    "--category": {
        "default": Landing.category,
        "help": "category code of the ads to keep",
    },
    "--budget": {"type": int, "default": Landing.budget, "help": "most ads per crawl"},
    "--chunk-size": {
        "type": int,
        "default": Landing.chunk_size,
        "help": "ads per file",
    },
    "--zone": {
        "default": Landing.zone,
        "help": "time zone of the times in chunk files",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "time to use instead of the clock's",
    },
    "--progress": {
        "required": True,
        "help": "shared folder where the stream saves its progress",
    },
    "--start": {
        "choices": ["earliest", "latest"],
        "default": "earliest",
        "help": "first position",
    },
    "--interval": {
        "help": "run until stopped, with a batch this often, such as '5 seconds'"
    },
    "--table": {
        "default": TABLE_NAME,
        "help": "the serving table's name, or its database's path",
    },
    "--days": {
        "type": int,
        "default": maintenance.RETENTION_DAYS,
        "help": "days of retention",
    },
    "--keep-days": {
        "type": int,
        "help": "expire rows listed longer ago than this while loading",
    },
    "--add": {
        "nargs": "+",
        "default": [],
        "help": "further ad fields to carry as text dimensions",
    },
    "--since": {"type": datetime.fromisoformat, "help": "first listing time to read"},
    "--until": {
        "type": datetime.fromisoformat,
        "help": "read only what was listed before this",
    },
    "--rows-per-file": {
        "type": int,
        "default": maintenance.ROWS_PER_FILE,
        "help": "most rows",
    },
    "--output": {
        "help": "write the whole result to this new folder instead of printing some"
    },
    "--show": {"type": int, "default": 50, "help": "rows of the result to print"},
}
_LANDING_OPTIONS = "--category --budget --chunk-size --zone --now"
_OUTPUT_OPTIONS = "--output --show"

_COMMANDS: dict[Command, str] = {
    land: f"pages folder {_LANDING_OPTIONS} {_OUTPUT_OPTIONS}",
    land_changes: "pages folder --batch",
    ingest: f"folder destination --zone --now {_OUTPUT_OPTIONS}",
    watch: f"folder destination --progress --interval --zone --now {_OUTPUT_OPTIONS}",
    recover: f"folder destination --zone --now {_OUTPUT_OPTIONS}",
    cleanse: "source destination --progress --start --add --interval",
    validate: "source destination quarantine --progress --start --interval",
    replay: f"source {_OUTPUT_OPTIONS}",
    serve: "source --table --keep-days --add --interval",
    migrate: "--table",
    drop: "--table",
    expire: "--table --days --now",
    compact: f"--table --rows-per-file {_OUTPUT_OPTIONS}",
    leftovers: f"--table {_OUTPUT_OPTIONS}",
    backfill: f"source --table {_OUTPUT_OPTIONS}",
    sql: f"statement --table --since --until {_OUTPUT_OPTIONS}",
    run: f"pages folder {_LANDING_OPTIONS} {_OUTPUT_OPTIONS}",
    query: f"name data_dir {_OUTPUT_OPTIONS}",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="jobtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in sorted(all_queries().items()):
            print(f"{name:30} {inspect.getdoc(query_fn)}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    result = args.command(build_session(f"jobtide {args.command.__name__}"), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _read_pages(spark: SparkSession, args: Args) -> DataFrame:
    return repartition_small_input(
        spark.read.schema(schemas.PAGE_SCHEMA).parquet(args.pages)
    )


def _build_landing_config(args: Args) -> Landing:
    return Landing(args.category, args.budget, args.chunk_size, args.zone, args.now)


def _resolve_now(args: Args) -> datetime:
    return args.now or datetime.now(timezone.utc)


def _table(spark: SparkSession, args: Args) -> ServingTable:
    if "/" in args.table:
        return ServingTable.in_folder(spark, args.table)
    return ServingTable(spark, args.table)
