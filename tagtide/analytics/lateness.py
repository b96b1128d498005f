"""Late data analysis for event-time windows that close based on arrival time.

A status is on time for a window if it is received before the window's end plus the allowed lateness. Windows
close in order, so a late status misses its earliest windows but still counts in any that remain open.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit

from tagtide.functions.clock import plus_seconds, slot_index
from tagtide.operators.occurrences import explode_tags
from tagtide.operators.runs import sum_runs, panes_to_runs, split_runs
from tagtide.operators.windows import Sliding

DEFAULT_DELAY = 2


def with_missed_windows(
    statuses: DataFrame, window: Sliding, allowed_lateness: int
) -> DataFrame:
    """Add each status's ``pane`` and ``missed_windows`` count, dropping statuses with a null ``created_at``."""
    first_open_window = slot_index(
        plus_seconds("received_at", -allowed_lateness), window.step
    )
    missed_windows = least(
        greatest(first_open_window - col("pane"), lit(0)), lit(window.span)
    )
    timestamped = statuses.filter(col("created_at").isNotNull())
    return timestamped.select("*", window.pane("created_at")).withColumn(
        "missed_windows", missed_windows
    )


def compute_lateness_panes(statuses: DataFrame) -> DataFrame:
    """Compute ``volume`` per ``pane``, ``tag`` and ``missed_windows`` from the output of ``with_missed_windows``."""
    return (
        explode_tags(statuses)
        .groupBy("pane", "tag", "missed_windows")
        .agg(count("*").alias("volume"))
    )


def compute_lateness_runs(panes: DataFrame, window: Sliding) -> DataFrame:
    """Count ``on_time`` and ``late`` occurrences per ``tag`` and run of consecutive windows."""
    first_open_window = col("pane") + col("missed_windows")
    runs = split_runs(
        panes_to_runs(panes, window.span),
        first_open_window,
        "volume",
        "late",
        "on_time",
    )
    return sum_runs(runs, ["tag"], ["on_time", "late"])
