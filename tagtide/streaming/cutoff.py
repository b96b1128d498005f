"""Streaming hashtag volume by creation time, with a fixed cutoff for late statuses.

A watermark on creation time would close a window as soon as a status *created* later arrives, so one
future-dated status would close all windows, and results would depend on micro-batch boundaries.
Instead, windows close on arrival time, and the counts of open panes are kept as state between batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagtide.analytics.boards import BOARD_WINDOW
from tagtide.analytics.lateness import (
    DEFAULT_DELAY,
    compute_lateness_panes,
    compute_lateness_runs,
    with_missed_windows,
)
from tagtide.functions.clock import MICROS_PER_SECOND
from tagtide.operators.runs import explode_windows
from tagtide.operators.windows import Sliding
from tagtide.streaming.runtime import MicroBatch, start


def start_volume_with_cutoff(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    delay: int = DEFAULT_DELAY,
    window: Sliding = BOARD_WINDOW,
) -> StreamingQuery:
    """Publish each window to ``<output>/volumes`` once, ``delay`` seconds after it ends.

    A status that arrives too late for any of its windows is also written to ``<output>/late`` for backfilling.
    """

    def process_batch(batch: MicroBatch) -> None:
        start_window, end_window = (
            (micros // MICROS_PER_SECOND - delay) // window.step
            for micros in batch.completed_span()
        )
        statuses_with_lateness = with_missed_windows(batch.rows, window, delay)
        new_panes = compute_lateness_panes(statuses_with_lateness)
        open_panes = batch.kept("panes", new_panes.schema).filter(
            col("pane") + window.span > start_window
        )
        panes = batch.keep("panes", open_panes.union(new_panes))
        volumes = (
            explode_windows(compute_lateness_runs(panes, window).filter("on_time > 0"))
            .filter(col("window").between(start_window, end_window - 1))
            .select(*window.bounds(), "tag", col("on_time").alias("volume"))
        )
        batch.publish(volumes, f"{output}/volumes")
        batch.publish(
            statuses_with_lateness.filter("missed_windows > 0").drop("pane"),
            f"{output}/late",
        )

    return start(statuses, process_batch, checkpoint, every)
