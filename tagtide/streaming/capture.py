"""Streaming jobs that archive statuses and ingest the raw feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tagtide.analytics.monitoring import with_rate
from tagtide.functions.aggregates import sum_columns
from tagtide.functions.clock import plus_seconds, slot_index, slot_start
from tagtide.sources import archive
from tagtide.sources.archive import FOLDER_SECONDS
from tagtide.sources.feed import REJECTED_KINDS, parse_feed
from tagtide.streaming.arrival import get_watermark_delay_seconds
from tagtide.streaming.runtime import MicroBatch, start


def start_capture(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    prefix: str = archive.DEFAULT_PREFIX,
    every: str | None = None,
    report: str | None = None,
) -> StreamingQuery:
    """Write every status unchanged to the archive at ``output``, partitioned by arrival interval.

    If ``report`` is given, write each interval's ingest rate there when it closes (zero if it was empty).
    """
    folder = archive.folder_name(prefix, "received_at")

    def archive_batch(batch: MicroBatch) -> None:
        batch_statuses = batch.rows.filter(col("status_id").isNotNull())
        archive.write_archive(
            batch_statuses.withColumn("folder", folder), output, part=batch.label
        )
        if report:
            _report_rates(batch, report)

    return start(statuses, archive_batch, checkpoint, every)


def _report_rates(batch: MicroBatch, report: str) -> None:
    """Report rates for the intervals closed by this batch, and save the counts of open intervals as state."""
    interval = col("interval")
    arrival_interval = slot_index("received_at", FOLDER_SECONDS)
    watermark_interval = slot_index(
        plus_seconds("received_at", -get_watermark_delay_seconds(batch.spark)),
        FOLDER_SECONDS,
    )
    min_interval, first_open_interval = batch.rows.agg(
        F.min(arrival_interval), F.max(watermark_interval)
    ).first()
    if min_interval is None:
        return
    start_interval, end_interval = batch.advance(
        "reported", min_interval, first_open_interval
    )

    batch_counts = batch.rows.groupBy(arrival_interval.alias("interval")).agg(
        count("status_id").alias("n_statuses")
    )
    previous_counts = batch.kept("counts", batch_counts.schema).filter(
        interval >= start_interval
    )
    counts = batch.keep(
        "counts",
        previous_counts.union(batch_counts)
        .groupBy(interval)
        .agg(*sum_columns("n_statuses")),
    )
    closed_intervals = batch.spark.range(start_interval, end_interval).toDF("interval")
    rates = with_rate(closed_intervals.join(counts, "interval", "left").fillna(0))
    batch.report(
        rates.select(
            slot_start(interval + 1, FOLDER_SECONDS).alias("interval_end"), "line"
        ),
        report,
    )


def start_feed_ingest(
    messages: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Validate the raw feed and write three tables under ``output``.

    ``statuses`` holds the valid statuses as typed columns. ``quarantine`` holds the raw rejected messages,
    each with a reason. ``counts`` holds message counts by kind, including skipped notices and keep-alives.
    """
    kind = col("kind")
    is_rejected = kind.isin(*REJECTED_KINDS)
    status_columns = [
        "message_id",
        "received_at",
        "status_id",
        "created_at",
        "screen_name",
        "text",
    ]

    def route_messages(batch: MicroBatch) -> None:
        parsed = batch.rows.persist()
        try:
            batch.publish(
                parsed.filter(kind == "status").select(status_columns),
                f"{output}/statuses",
            )
            batch.publish(
                parsed.filter(is_rejected).select(*messages.columns, "reason"),
                f"{output}/quarantine",
            )
            batch.publish(
                parsed.groupBy(kind).agg(count("*").alias("n_messages")),
                f"{output}/counts",
            )
        finally:
            parsed.unpersist()

    return start(
        parse_feed(messages.filter(col("message_id").isNotNull())),
        route_messages,
        checkpoint,
        every,
    )
