"""Pane-based sliding window aggregation over a stream.

Spark's built-in sliding windows store each key in the state once per window. That is too expensive when key
cardinality is close to the row count, and does not allow comparing a window with an earlier one. Here the state
holds a key once per open pane, and closed panes are retained across batches for as long as they are needed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.clock import MICROS_PER_SECOND
from tagtide.operators.runs import (
    sum_runs_in_shards,
    clip,
    explode_windows,
    panes_to_runs,
)
from tagtide.operators.windows import Sliding
from tagtide.sources import files
from tagtide.streaming.arrival import last_pane, window_column
from tagtide.streaming.runtime import MicroBatch, start

_MIN_WINDOW_INDEX = -(2**62)
# Large enough that few panes fall in two blocks, and small enough to parallelize a backlog across a large cluster.
_SPANS_PER_BLOCK = 8


def aggregate_closed_windows(
    batch: MicroBatch, panes: DataFrame, window: Sliding, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` per ``tag`` for each ``window`` that this batch closes, keeping the ``shard`` column.

    ``panes`` holds the per-tag measures of each ``pane`` that the batch closes. Only panes are shuffled;
    they are exploded into windows afterwards.
    """
    first_window, end_window = batch.advance(
        "windows",
        _MIN_WINDOW_INDEX,
        batch.watermark // (window.step * MICROS_PER_SECOND),
    )
    previous_panes = batch.kept("panes", panes.schema).filter(
        col("pane") > first_window - window.span
    )
    # Sort by pane so that the next batch can skip expired panes using Parquet statistics.
    retained_panes = batch.keep(
        "panes", panes.union(previous_panes).sortWithinPartitions("pane")
    )
    runs = clip(
        panes_to_runs(retained_panes, window.span), first_window, end_window - 1
    )
    totals = sum_runs_in_shards(
        runs, ["tag"], measures, (window.span * _SPANS_PER_BLOCK).bit_length()
    )
    return explode_windows(totals).select(
        "shard", "window", window.start(), "tag", *measures
    )


def start_from_panes(
    watermarked: DataFrame,
    panes: DataFrame,
    window: Sliding,
    combine: Callable[[DataFrame, int, int], DataFrame],
    *,
    schema: str,
    reach: int,
    output: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Publish ``combine(closed_panes, first_window, last_window)`` whenever a range of windows closes.

    ``watermarked`` is a stream with an arrival time watermark, and ``panes`` is its aggregate per
    ``window.panes``. Each pane contributes to ``reach`` windows. ``schema`` is the output schema.
    """
    panes = panes.withColumn("pane", last_pane(window)).drop("window")
    closed_windows = (
        watermarked.groupBy(window_column(window))
        .count()
        .select(last_pane(window).alias("closed"))
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.hold(batch.rows)
        first_window, last_window = batch_df.agg(
            F.min("closed"), F.max("closed")
        ).first()
        if first_window is None:
            batch.publish(files.empty_dataframe(batch.spark, schema), output)
            return
        new_panes = batch_df.filter(col("closed").isNull()).select(panes.columns)
        closed_panes = batch.kept("panes", new_panes.schema).union(new_panes)
        batch.publish(combine(closed_panes, first_window, last_window), output)
        batch.keep(
            "panes", closed_panes.filter(col("pane") + (reach - 1) > last_window)
        )

    return start(
        panes.unionByName(closed_windows, allowMissingColumns=True),
        process_batch,
        checkpoint,
        every,
    )
