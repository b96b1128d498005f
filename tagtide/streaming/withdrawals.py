"""Compute streaming hashtag volume, net of statuses that were quickly withdrawn."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.aggregates import sum_if
from tagtide.functions.clock import MINUTE, floor_time, from_instant, plus_seconds
from tagtide.functions.text import extract_hashtags
from tagtide.operators.skew import lookup
from tagtide.operators.windows import Sliding
from tagtide.streaming.arrival import (
    with_arrival_watermark,
    window_column,
    with_window_bounds,
)
from tagtide.streaming.runtime import MicroBatch, start


def start_net_volume(
    statuses: DataFrame,
    notices: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    reach_minutes: int = 10,
) -> StreamingQuery:
    """Publish per-minute tag volumes, subtracting statuses with a withdrawal notice within ``reach_minutes``.

    A row-level stream-stream join would duplicate statuses that have several notices, and send all copies
    of a status to one task. Instead, both streams are aggregated per status and minute before the join,
    using windows that close together once no further notice can apply to that minute.
    Both streams need heartbeats, because the slower one determines the watermark.
    """
    if reach_minutes < 1:
        raise ValueError("a notice must reach at least one minute")
    tolerance_seconds = reach_minutes * MINUTE
    deliveries = with_window_bounds(
        with_arrival_watermark(statuses, lead=tolerance_seconds)
        .groupBy(
            window_column(Sliding(MINUTE, MINUTE)),
            "status_id",
            "received_at",
            extract_hashtags().alias("tags"),
        )
        .agg(count("*").alias("copies"))
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.hold(batch.rows)
        join_keys = ["window_end", "status_id"]
        notice_coverage = batch_df.filter(col("copies").isNull()).select(
            *join_keys, "covered_until", "covered_from"
        )
        received_at = col("received_at")
        is_withdrawn = (received_at <= col("covered_until")) | (
            received_at >= col("covered_from")
        )
        volumes = (
            lookup(
                batch_df.filter(size("tags") > 0).select(deliveries.columns),
                notice_coverage,
                join_keys,
                "left",
            )
            .withColumn("tag", explode("tags"))
            .groupBy(floor_time(received_at, MINUTE).alias("minute_start"), "tag")
            .agg(
                F.sum("copies").alias("volume"),
                sum_if(is_withdrawn, "copies").alias("withdrawn"),
            )
        )
        batch.publish(
            volumes.withColumn("net_volume", col("volume") - col("withdrawn")), output
        )

    combined_stream = deliveries.unionByName(
        _compute_notice_coverage(notices, tolerance_seconds), allowMissingColumns=True
    )
    return start(combined_stream, process_batch, checkpoint, every)


def _compute_notice_coverage(notices: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Compute, per status and minute, where coverage by earlier notices ends and coverage by later ones starts.

    Each window is centered on its minute and extends ``tolerance_seconds`` to either side of it.
    """
    notice_time = col("received_at")
    is_before_minute = notice_time < plus_seconds(
        from_instant("window.start"), tolerance_seconds
    )
    return with_window_bounds(
        with_arrival_watermark(notices)
        .withColumn(
            "window", window_column(Sliding(2 * tolerance_seconds + MINUTE, MINUTE))
        )
        .groupBy("window", "status_id")
        .agg(
            F.max(
                when(is_before_minute, plus_seconds(notice_time, tolerance_seconds))
            ).alias("covered_until"),
            F.min(
                when(~is_before_minute, plus_seconds(notice_time, -tolerance_seconds))
            ).alias("covered_from"),
        )
    )
