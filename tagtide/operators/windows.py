"""Sliding windows over batch data.

Time is bucketed into indexed *panes*, each one slide interval long. A window consists of consecutive
panes and is identified by the index of its last pane. Rows are pre-aggregated per pane, so the cost of
sliding depends on the number of distinct keys per pane rather than on the input row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tagtide.functions.clock import slot_index, slot_start
from tagtide.operators.runs import explode_windows, split_into_blocks, panes_to_runs
from tagtide.operators.skew import spread

_SPANS_PER_BLOCK = 8
_RANGE_CHUNK = 100_000


@dataclass(frozen=True)
class Sliding:
    """Epoch-aligned windows ``[start, end)`` of ``length`` seconds, sliding every ``step`` seconds."""

    length: int
    step: int

    def __post_init__(self) -> None:
        if not 0 < self.step <= self.length or self.length % self.step:
            raise ValueError(
                "the length of a window must be a positive multiple of its step"
            )

    @property
    def span(self) -> int:
        """Number of panes per window."""
        return self.length // self.step

    @property
    def panes(self) -> "Sliding":
        """Tumbling windows of one pane each."""
        return Sliding(self.step, self.step)

    def pane(self, time_col: Column | str) -> Column:
        """Return the index of the pane containing the timestamp in ``time_col``."""
        return slot_index(time_col, self.step).alias("pane")

    def start(self) -> Column:
        """Return ``window_start`` for the index in the ``window`` column."""
        return slot_start(col("window") + (1 - self.span), self.step).alias(
            "window_start"
        )

    def bounds(self) -> list[Column]:
        """Return ``window_start`` and ``window_end`` for the index in the ``window`` column."""
        return [
            self.start(),
            slot_start(col("window") + 1, self.step).alias("window_end"),
        ]


def count_per_pane(
    df: DataFrame, time_col: str, window: Sliding, key: str, output_col: str
) -> DataFrame:
    """Count rows per ``pane`` and ``key`` as ``output_col``, excluding rows with a null timestamp or key."""
    valid_df = df.filter(col(time_col).isNotNull() & col(key).isNotNull())
    return valid_df.groupBy(window.pane(time_col), key).agg(
        count("*").alias(output_col)
    )


def aggregate_sliding_windows(
    panes: DataFrame, keys: Sequence[str], span: int, *measures: Column
) -> DataFrame:
    """Aggregate rows with a ``pane`` index by ``keys`` and by ``window`` of ``span`` panes.

    Use this for ``measures`` that reference both ``pane`` and ``window`` and so differ in every window.
    Panes are shuffled once per block of windows that needs them and only then exploded into windows,
    so the ``span``-fold row expansion is never shuffled.
    """
    blocks = split_into_blocks(
        panes_to_runs(panes, span), (span * _SPANS_PER_BLOCK).bit_length()
    )
    windows = explode_windows(spread(blocks, "block", *keys))
    return windows.groupBy("window", *keys, "block").agg(*measures).drop("block")


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    The range is built in parallel chunks, so an outlier timestamp cannot make a task run out of memory.
    """
    chunk_end = least(last, col("chunk") + (_RANGE_CHUNK - 1))
    return (
        df.withColumn("chunk", explode(sequence(first, last, lit(_RANGE_CHUNK))))
        .transform(spread, "chunk")
        .withColumn(output_col, explode(sequence("chunk", chunk_end)))
        .drop("chunk")
    )


def build_spine(df: DataFrame, index_col: str, beyond: int = 0) -> DataFrame:
    """Return every integer from the minimum of ``index_col`` to its maximum plus ``beyond``.

    Join counts to this spine to fill in intervals that have no data.
    """
    bounds = df.agg(
        F.min(index_col).alias("first"), (F.max(index_col) + beyond).alias("last")
    )
    return explode_range(bounds, col("first"), col("last"), index_col).select(index_col)
