"""Command-line interface with one subcommand per job.

Each command is a function that takes the Spark session followed by its options. The option parameters
become the command's flags, and the first line of its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtide.analytics.lateness import DEFAULT_DELAY
from tagtide.analytics.reports import print_lines
from tagtide.jobs import archive_upkeep, retention, summaries, volume_table
from tagtide.jobs.replay import replay_archive
from tagtide.plans.catalog import QUERIES
from tagtide.session import build_live_session, build_session
from tagtide.sources import tables
from tagtide.sources.archive import (
    DEFAULT_PATTERN,
    DEFAULT_PREFIX,
    read_archive,
    write_archive,
)
from tagtide.sources.inbox import (
    KAFKA_SCHEME,
    read_feed_stream,
    read_inbox,
    send_heartbeat,
    read_status_stream,
)
from tagtide.sources.scratch import temporary_tables
from tagtide.streaming import boards, tracked
from tagtide.streaming.capture import start_capture, start_feed_ingest
from tagtide.streaming.current import start_current_statuses
from tagtide.streaming.cutoff import start_volume_with_cutoff
from tagtide.streaming.episodes import start_tag_episodes
from tagtide.streaming.floods import FLOOD_THRESHOLD, start_flood_alerts
from tagtide.streaming.new_tags import start_new_tags
from tagtide.streaming.redeliveries import start_first_deliveries
from tagtide.streaming.runtime import CONSOLE, monitor_query
from tagtide.streaming.stories import start_story_tracking
from tagtide.streaming.totals import start_tag_totals
from tagtide.streaming.withdrawals import start_net_volume

_FLAGS = {
    "archive": {"help": "root folder of the archive"},
    "checkpoint": {"help": "folder from which the job restarts"},
    "data": {"help": "folder of <table>.parquet tables"},
    "days": {"help": "days for which archive folders are retained", "type": int},
    "delay": {
        "help": "seconds for which a window stays open after its end",
        "type": int,
    },
    "every": {
        "help": "keep running, with a batch this often ('2 seconds'); default: catch up and stop"
    },
    "keywords": {"help": "words to follow, in any case", "nargs": "+"},
    "name": {
        "help": "the query; see the command 'queries'",
        "choices": QUERIES,
        "metavar": "NAME",
    },
    "notices": {"help": "Parquet folder of deletion notices"},
    "output": {"help": "folder for the result"},
    "pattern": {"help": "glob that selects archive folders"},
    "prefix": {"help": "name of this collector's archive folders"},
    "quiet": {"help": "do not print the end of the report", "action": "store_true"},
    "report": {"help": f"folder for the text report, or '{CONSOLE}' to print it"},
    "sink": {"help": f"folder, or {KAFKA_SCHEME}host:port"},
    "source": {
        "help": f"inbox folder, or {KAFKA_SCHEME}host:port/topic with the raw feed"
    },
    "statuses": {"help": "Parquet table of statuses"},
    "table": {"help": "folder of the table to maintain"},
    "threshold": {"help": "statuses within a minute that raise an alert", "type": int},
    "time": {"help": "ISO time in UTC; default: now", "type": datetime.fromisoformat},
    "topic": {"help": "topic of the messages"},
    "tracks": {"help": "Parquet table of track_name and keyword"},
}
_COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_parquet(
    spark: SparkSession, path: str, schema: str = tables.STATUSES
) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


@_command
def live_boards(spark, source, output, checkpoint, every=None, report=CONSOLE):
    """Maintain top-10 leaderboards by volume, users and activeness over the last 30 seconds."""
    return boards.start_trend_boards(
        read_status_stream(spark, source), output, checkpoint, every, report
    )


@_command
def top_tags_to_topic(
    spark,
    source,
    sink,
    checkpoint,
    keywords,
    topic=tracked.DEFAULT_TOPIC,
    every=None,
    report=CONSOLE,
):
    """Filter statuses by keyword and publish the top three tags per second to a topic."""
    stream = read_status_stream(spark, source)
    return tracked.start_topic_publisher(
        stream, sink, checkpoint, keywords, topic, every, report
    )


@_command
def capture(
    spark,
    source,
    archive,
    checkpoint,
    prefix=DEFAULT_PREFIX,
    every=None,
    report=CONSOLE,
):
    """Write the stream to ten-minute archive folders and report the ingestion rate."""
    return start_capture(
        read_status_stream(spark, source), archive, checkpoint, prefix, every, report
    )


@_command
def replay(spark, archive, output, pattern=DEFAULT_PATTERN, quiet=False):
    """Replay archived statuses in creation-time order and report the top 10 tags at every tick."""
    replay_archive(spark, archive, pattern, output)
    if not quiet:
        print_lines(spark.read.parquet(f"{output}/report"))


@_command
def ingest_feed(spark, source, output, checkpoint, every=None):
    """Validate the raw feed and write statuses, quarantined messages and message counts."""
    return start_feed_ingest(read_feed_stream(spark, source), output, checkpoint, every)


@_command
def feed_board(spark, source, output, checkpoint, every=None):
    """Maintain the volume leaderboard directly from the raw feed."""
    return boards.start_feed_board(
        read_feed_stream(spark, source), output, checkpoint, every
    )


@_command
def current_statuses(spark, source, table, checkpoint, every=None):
    """Maintain a table of the raw feed's statuses that have not been deleted."""
    return start_current_statuses(
        read_feed_stream(spark, source), table, checkpoint, every
    )


@_command
def distinct_users_board(spark, source, output, checkpoint, every=None):
    """Maintain a leaderboard of tags by distinct account count."""
    return boards.start_distinct_users_board(
        read_status_stream(spark, source), output, checkpoint, every
    )


@_command
def velocity_board(spark, source, output, checkpoint, every=None):
    """Maintain a leaderboard of the tags with the fastest-growing volume."""
    return boards.start_velocity_board(
        read_status_stream(spark, source), output, checkpoint, every
    )


@_command
def track_boards(spark, source, output, checkpoint, tracks, every=None):
    """Compute the top three tags per second for each keyword list."""
    keywords = _read_parquet(spark, tracks, tables.TRACK_KEYWORDS)
    return tracked.start_track_boards(
        read_status_stream(spark, source), output, checkpoint, keywords, every
    )


@_command
def volume_with_cutoff(
    spark, source, output, checkpoint, delay=DEFAULT_DELAY, every=None
):
    """Publish tag volume by creation time and route late statuses to a separate output."""
    return start_volume_with_cutoff(
        read_status_stream(spark, source), output, checkpoint, every, delay
    )


@_command
def drop_redeliveries(spark, source, output, checkpoint, every=None):
    """Deduplicate the stream, keeping the first delivery of each status."""
    return start_first_deliveries(
        read_status_stream(spark, source), output, checkpoint, every
    )


@_command
def tag_totals(spark, source, table, checkpoint, every=None):
    """Maintain a table of all-time totals per tag."""
    return start_tag_totals(read_status_stream(spark, source), table, checkpoint, every)


@_command
def episodes(spark, source, output, checkpoint, every=None):
    """Sessionize each tag's usage into episodes that end after a minute of inactivity."""
    return start_tag_episodes(
        read_status_stream(spark, source), output, checkpoint, every
    )


@_command
def new_tags(spark, source, archive, output, checkpoint, every=None):
    """Emit tags that are not in the archive once three accounts have used them."""
    archived = read_archive(spark, archive)
    return start_new_tags(
        read_status_stream(spark, source), output, checkpoint, archived, every
    )


@_command
def flood_alerts(
    spark, source, output, checkpoint, threshold=FLOOD_THRESHOLD, every=None
):
    """Raise an alert when an account posts too many statuses within a minute."""
    return start_flood_alerts(
        read_status_stream(spark, source), output, checkpoint, every, threshold
    )


@_command
def net_volume(spark, source, notices, output, checkpoint, every=None):
    """Publish tag volume per minute, excluding statuses that were quickly deleted."""
    deletions = read_inbox(spark, notices, tables.DELETION_NOTICES)
    return start_net_volume(
        read_status_stream(spark, source), deletions, output, checkpoint, every
    )


@_command
def stories(spark, source, output, checkpoint, every=None):
    """Track clusters of tags that burst together as they grow, split, merge and end."""
    return start_story_tracking(
        read_status_stream(spark, source), output, checkpoint, every
    )


@_command
def heartbeat(spark, source, time=None):
    """Send a heartbeat to advance time on an idle inbox so that its jobs close their windows."""
    send_heartbeat(spark, source, time or datetime.now(timezone.utc))


@_command
def import_archive(spark, statuses, archive):
    """Write a table of statuses to the archive, partitioned by its 'folder' column."""
    write_archive(_read_parquet(spark, statuses, tables.ARCHIVED_STATUSES), archive)


@_command
def compact(spark, archive, output, pattern="*"):
    """Copy archive folders to another archive, compacting each into a few large files."""
    archive_upkeep.compact(spark, archive, pattern, output)


@_command
def retire(spark, archive, table, days=retention.RETENTION_DAYS):
    """Save daily tag volumes of expired archive folders to a history table and list the folders safe to delete."""
    retention.retire_folders(spark, archive, table, days)
    print_lines(retention.read_retired_folders(spark, table).toDF("line"))


@_command
def backfill(spark, statuses, archive, prefix=archive_upkeep.BACKFILL_PREFIX):
    """Backfill stored statuses into archive folders by creation time."""
    archive_upkeep.backfill(_read_parquet(spark, statuses), archive, prefix)


@_command
def apply_deletions(spark, archive, notices):
    """Remove statuses with a deletion notice from the archive."""
    archive_upkeep.apply_deletions(
        archive, _read_parquet(spark, notices, tables.DELETION_NOTICES)
    )


@_command
def consolidate(spark, archive, table, pattern=DEFAULT_PATTERN):
    """Deduplicate overlapping captures into a table with one row per status."""
    archive_upkeep.consolidate(read_archive(spark, archive, pattern), table)


@_command
def merge(spark, statuses, table):
    """Upsert statuses into a consolidated table."""
    archive_upkeep.merge_statuses(table, _read_parquet(spark, statuses))


@_command
def store_volumes(spark, statuses, table, delay=DEFAULT_DELAY):
    """Write a table of 30-second tag volumes, excluding late data."""
    volume_table.store_on_time_volumes(
        _read_parquet(spark, statuses), table, delay=delay
    )


@_command
def repair_volumes(spark, statuses, table, delay=DEFAULT_DELAY):
    """Merge late statuses into a table of 30-second tag volumes."""
    volume_table.repair_volumes(_read_parquet(spark, statuses), table, delay=delay)


@_command
def history(spark, statuses, table):
    """Write each tag's volume, accounts and activeness by minute, hour and day."""
    summaries.store_history(_read_parquet(spark, statuses), table)


@_command
def sketch_folders(spark, archive, table, pattern="*"):
    """Store a mergeable sketch of the tags and accounts in each archive folder."""
    summaries.store_folder_sketches(read_archive(spark, archive, pattern), table)


@_command
def query(spark, name, data, output=None):
    """Run a predefined query and write its result or show its first rows."""
    result = QUERIES[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tagtide", description="Hashtag trend analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            flag_options = _FLAGS[parameter.name]
            subparser.add_argument(
                f"--{parameter.name}",
                required=required,
                default=default,
                **flag_options,
            )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command on ``spark``, or on a new session if none is given, and block until it finishes."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        for name, function in QUERIES.items():
            print(f"{name:<28} {_get_doc_summary(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    spark = spark or (build_live_session if "checkpoint" in options else build_session)(
        f"tagtide {command}"
    )
    with temporary_tables(spark):
        result = _COMMANDS[command](spark, **options)
        if isinstance(result, StreamingQuery):
            monitor_query(result)
