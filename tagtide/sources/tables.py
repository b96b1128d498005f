"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data folder.

Timestamps are ``timestamp_ntz`` in UTC. ``created_at`` is when a status was posted and is nullable;
``received_at`` is when it reached the receiver and is never null. Ids are never null, but a status may
be delivered more than once.
"""

from pyspark.sql import DataFrame, SparkSession

STATUSES = (
    "status_id bigint, created_at timestamp_ntz, received_at timestamp_ntz, "
    "screen_name string, text string"
)
ARCHIVED_STATUSES = "status_id bigint, folder string, created_at timestamp_ntz, screen_name string, text string"
FEED_MESSAGES = "message_id bigint, received_at timestamp_ntz, payload string"
CONNECTION_MESSAGES = (
    "message_id bigint, connection_id bigint, received_at timestamp_ntz, payload string"
)
DELETION_NOTICES = "status_id bigint, received_at timestamp_ntz"
ACCOUNT_LABELS = "screen_name string, is_spam boolean"
TRACK_KEYWORDS = "track_name string, keyword string"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statuses received from the live stream, one row per delivery."""
    return _read_table(spark, data_dir, "statuses", STATUSES)


def archived_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously captured statuses, one row per stored record, each with its archive folder name."""
    return _read_table(spark, data_dir, "archived_statuses", ARCHIVED_STATUSES)


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, one row per message."""
    return _read_table(spark, data_dir, "feed_messages", FEED_MESSAGES)


def connection_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feeds of several rate-limited connections, one row per message."""
    return _read_table(spark, data_dir, "connection_messages", CONNECTION_MESSAGES)


def deletion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notices for statuses deleted by their authors."""
    return _read_table(spark, data_dir, "deletion_notices", DELETION_NOTICES)


def account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the spam labels assigned by moderators, one row per labelled account."""
    return _read_table(spark, data_dir, "account_labels", ACCOUNT_LABELS)


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the named keyword lists ("tracks"), one row per entry."""
    return _read_table(spark, data_dir, "track_keywords", TRACK_KEYWORDS)
