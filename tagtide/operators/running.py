"""Cumulative aggregates over the full time range, without a single-task global sort.

This is a hierarchical prefix scan. Time is bucketed into 17-second cells, which roll up into 19-hour cells.
Each level is scanned within its cells and takes its starting offset from the level above. The top level has
one row per non-empty 19-hour cell. Regardless of data volume, no scan covers more than 2**24 rows.

The input is read once per level, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright, zeroifnull

from tagtide.functions.clock import epoch_micros

_CELL_BITS = (24, 12)


def with_preceding_sum(
    df: DataFrame,
    time_col: str,
    value: Column,
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over earlier rows in ``group``. Timestamps must be unique per group."""
    return _with_preceding_aggregate(
        df,
        time_col,
        value,
        output_col,
        group,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def with_preceding_max(
    df: DataFrame,
    time_col: str,
    value: Column,
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the max of ``value`` over earlier rows in ``group``. Timestamps must be unique per group."""
    return _with_preceding_aggregate(
        df, time_col, value, output_col, group, F.max, greatest
    )


def _with_preceding_aggregate(
    df: DataFrame,
    time_col: str,
    value: Column,
    output_col: str,
    group: Sequence[str],
    agg_func: Callable[[str], Column],
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    def prefix_scan(entries: DataFrame, cell_bits: Sequence[int]) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*group)
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if not cell_bits:
            return entries.withColumn(
                "before", agg_func("amount").over(preceding_window)
            )
        entries = entries.withColumn("cell", shiftright("position", cell_bits[0]))
        cells = entries.groupBy(*group, col("cell").alias("position"))
        cell_offsets = prefix_scan(
            cells.agg(agg_func("amount").alias("amount")), cell_bits[1:]
        )
        return (
            entries.withColumn(
                "in_cell",
                agg_func("amount").over(preceding_window.partitionBy(*group, "cell")),
            )
            .join(
                cell_offsets.select(*group, col("position").alias("cell"), "before"),
                [*group, "cell"],
            )
            .withColumn("before", combine_func(col("before"), col("in_cell")))
        )

    entries = df.withColumns({"position": epoch_micros(time_col), "amount": value})
    return prefix_scan(entries, _CELL_BITS).select(
        *df.columns, col("before").alias(output_col)
    )
