"""Run-length encoded sliding-window sums.

A key's sum changes only when one of its panes enters or leaves the window, so sums are stored as *runs*:
one row for the consecutive windows from ``first`` to ``last`` that share the same values. There are at
most two runs per pane and key, regardless of window length. Shuffles and sorts operate on runs, which
are exploded to one row per window only for the final output.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    when,
)

from tagtide.operators.skew import repartition_with_salt

_BLOCK_BITS = 4
_SCAN_BITS = 10

BLOCK_SIZE = 2**_BLOCK_BITS


def panes_to_runs(panes: DataFrame, span: int) -> DataFrame:
    """Add ``first`` and ``last``, the range of ``span`` windows that contain each row's ``pane``."""
    return panes.withColumns({"first": col("pane"), "last": col("pane") + (span - 1)})


def split_runs(
    runs: DataFrame, split_at: Column, measure: str, before_col: str, after_col: str
) -> DataFrame:
    """Split runs, putting ``measure`` in ``before_col`` for windows before ``split_at``, else in ``after_col``."""
    is_head, amount = col("is_head"), col(measure)
    split_cols = {
        "first": when(is_head, col("first")).otherwise(split_at),
        "last": when(is_head, split_at - 1).otherwise(col("last")),
        before_col: when(is_head, amount).otherwise(0),
        after_col: when(is_head, 0).otherwise(amount),
    }
    return (
        runs.withColumn("is_head", explode(lit([True, False])))
        .withColumns(split_cols)
        .filter(col("first") <= col("last"))
        .drop("is_head")
    )


def sum_runs(
    runs: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the ``measures`` of overlapping runs, returning non-overlapping runs per ``keys``.

    Each run emits a positive delta at its start and a negative delta after its end, and a running sum
    gives the totals. Time is split into blocks that are summed in parallel, so even a key present in
    every window needs no long scan. Each partition holds many keys from a few blocks, which lets
    downstream steps partially aggregate per window before they shuffle.
    """
    return sum_runs_in_shards(runs, keys, measures, _SCAN_BITS).drop("shard")


def sum_runs_in_shards(
    runs: DataFrame, keys: Sequence[str], measures: Sequence[str], block_bits: int
) -> DataFrame:
    """Like ``sum_runs``, in blocks of ``2 ** block_bits`` windows. Keeps the salted partitioning and ``shard``."""
    sign = col("sign")
    boundary = when(sign > 0, col("first")).otherwise(col("last") + 1)
    window_spec = Window.partitionBy(*keys, "block", "shard").orderBy("first")
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        repartition_with_salt(split_into_blocks(runs, block_bits), ["block"], keys)
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn("first", boundary)
        .select(
            "shard",
            *keys,
            "first",
            (lead("first").over(window_spec) - 1).alias("last"),
            F.sum(sign).over(cumulative_window).alias("open_runs"),
            *[
                F.sum(sign * col(name)).over(cumulative_window).alias(name)
                for name in measures
            ],
        )
        .filter((col("open_runs") > 0) & (col("first") <= col("last")))
        .drop("open_runs")
    )


def sliding_sums(
    panes: DataFrame, keys: Sequence[str], measures: Sequence[str], span: int
) -> DataFrame:
    """Sum ``measures`` by ``keys`` over every window of ``span`` panes and return the result as runs."""
    return sum_runs(panes_to_runs(panes, span), keys, measures)


def sliding_aggregate(
    panes: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[Column], Column]],
    span: int,
) -> DataFrame:
    """Like ``sliding_sums``, but for non-invertible aggregates such as sketch unions.

    ``measures`` maps each column to its aggregate function. Aggregates are recomputed in full, but only
    where a pane enters or leaves the window.
    """
    is_entering = col("enters")
    boundary = col("edge")
    window_spec = Window.partitionBy(*keys, "block", "shard").orderBy(boundary)
    sliding_window = window_spec.rangeBetween(1 - span, 0)
    block_start = shiftleft("block", _SCAN_BITS)
    return (
        repartition_with_salt(
            split_into_blocks(panes_to_runs(panes, span), _SCAN_BITS), ["block"], keys
        )
        .withColumn("enters", explode(lit([True, False])))
        .withColumn("edge", col("pane") + when(is_entering, 0).otherwise(span))
        .select(
            *keys,
            greatest(boundary, block_start).alias("first"),
            (
                least(lead(boundary).over(window_spec), block_start + 2**_SCAN_BITS) - 1
            ).alias("last"),
            bool_or(is_entering).over(sliding_window).alias("has_panes"),
            *[
                agg_func(when(is_entering, col(name))).over(sliding_window).alias(name)
                for name, agg_func in measures.items()
            ],
        )
        .filter(col("has_panes") & (col("first") <= col("last")))
        .drop("has_panes")
    )


def clip(runs: DataFrame, first: int, last: int) -> DataFrame:
    """Clip runs to the windows from ``first`` to ``last``, dropping runs outside that range."""
    bounds = {"first": greatest("first", lit(first)), "last": least("last", lit(last))}
    return runs.withColumns(bounds).filter(col("first") <= col("last"))


def split_into_blocks(runs: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Split runs so that each falls within a single ``block`` of ``2 ** block_bits`` windows."""
    block_ids = sequence(
        shiftright("first", block_bits), shiftright("last", block_bits)
    )
    block_start = shiftleft("block", block_bits)
    bounds = {
        "first": greatest("first", block_start),
        "last": least("last", block_start + (2**block_bits - 1)),
    }
    return runs.withColumn("block", explode(block_ids)).withColumns(bounds)


def window_mask() -> Column:
    """Return a bitmask of the windows a run covers within its block."""
    return expr(
        f"shiftleft(2, int(pmod(last, {BLOCK_SIZE}))) - shiftleft(1, int(pmod(first, {BLOCK_SIZE})))"
    )


def mask_bits(mask_col: str) -> list[Column]:
    """Unpack the ``window_mask`` in ``mask_col`` into one 0/1 column per window of a block."""
    return [expr(f"getbit({mask_col}, {offset})") for offset in range(BLOCK_SIZE)]


def explode_windows(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per ``window`` it covers."""
    return runs.withColumn("window", explode(sequence("first", "last")))


def element_at_window(array_col: str) -> Column:
    """Return the element for this row's ``window`` from an array with one element per window of a block."""
    return col(array_col)[pmod("window", lit(BLOCK_SIZE)).cast("int")]
