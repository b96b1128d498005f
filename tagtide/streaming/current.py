"""A table of current (non-deleted) statuses, maintained from the raw feed's statuses and delete notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.sources.feed import parse_feed
from tagtide.streaming.ledger import ChangeLog
from tagtide.streaming.runtime import start

_SCHEMA = """
    status_id bigint,
    first struct<received_at timestamp_ntz, message_id bigint, created_at timestamp_ntz,
                 screen_name string, text string>
"""


def start_current_statuses(
    messages: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate statuses, keeping the first delivery, and apply delete notices regardless of arrival order.

    A deleted status leaves an id-only tombstone, so redelivery cannot restore it. Its text is hidden immediately
    and physically removed when the change log is compacted. Read the table with ``read_current_statuses``.
    """
    is_status = col("kind") == "status"
    delivery = struct("received_at", "message_id", "created_at", "screen_name", "text")
    changes = parse_feed(messages).select(
        when(is_status, col("status_id"))
        .otherwise(col("withdrawn_id"))
        .alias("status_id"),
        when(is_status, delivery).alias("first"),
    )
    change_log = _open_change_log(messages.sparkSession, output)
    valid_changes = changes.dropna(subset="status_id")
    return start(
        valid_changes,
        lambda batch: change_log.add(batch.number, _merge_changes(batch.rows)),
        checkpoint,
        every,
    )


def read_current_statuses(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the non-deleted statuses from the table written by ``start_current_statuses``."""
    current_statuses = (
        _open_change_log(spark, table_path).read().filter(col("first").isNotNull())
    )
    return current_statuses.select("status_id", "first.*").drop("message_id")


def _open_change_log(spark: SparkSession, table_path: str) -> ChangeLog:
    return ChangeLog(spark, table_path, _SCHEMA, _merge_changes)


def _merge_changes(changes: DataFrame) -> DataFrame:
    not_deleted = count("first") == count("*")
    return changes.groupBy("status_id").agg(
        when(not_deleted, F.min("first")).alias("first")
    )
