"""Report a line for every closed window, including empty ones, so that an idle job does not appear stalled."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.functions.clock import MICROS_PER_SECOND
from tagtide.operators.windows import Sliding
from tagtide.streaming.runtime import MicroBatch

_WINDOWS_PER_TASK = 10_000


def make_reporting_sink(
    window: Sliding,
    rank: Callable[[DataFrame], DataFrame],
    write: Callable[[MicroBatch, DataFrame], object],
    render: Callable[[DataFrame], DataFrame],
    report: str | None,
) -> Callable[[MicroBatch], None]:
    """Create a sink that ranks closed windows once, writes the result, and renders it to ``report`` if given.

    The stream must retain untagged statuses with a null ``tag``, because the report runs from the very first
    status up to the watermark. For each window, ``render`` also receives a placeholder row with only
    ``window_start`` set.
    """
    has_tag = col("tag").isNotNull()
    window_start = window.start()

    def write_with_report(batch: MicroBatch) -> None:
        batch_df = batch.rows
        first_window = batch.mark("reported")
        if first_window is None:
            # Rows read back from storage are no longer partitioned by shard.
            batch_df = batch.hold(batch_df.drop("shard"))
            (first_window,) = batch_df.agg(
                F.min(window.pane("window_start")) + (window.span - 1)
            ).first()
        watermark_window = batch.watermark // (window.step * MICROS_PER_SECOND)
        first_window, end_window = (
            (0, 0)
            if first_window is None
            else batch.advance("reported", first_window, watermark_window)
        )
        n_partitions = (end_window - first_window) // _WINDOWS_PER_TASK + 1
        windows = (
            batch.spark.range(first_window, end_window, numPartitions=n_partitions)
            .toDF("window")
            .select(window_start)
        )
        ranked = rank(batch_df.filter(has_tag)).persist()
        try:
            write(batch, ranked)
            batch.report(
                render(
                    ranked.unionByName(windows, allowMissingColumns=True).coalesce(
                        n_partitions
                    )
                ),
                report,
            )
        finally:
            ranked.unpersist()

    return (
        write_with_report
        if report
        else lambda batch: write(batch, rank(batch.rows.filter(has_tag)))
    )
