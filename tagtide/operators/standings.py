"""Rank keys in every sliding window using runs (see ``tagtide.operators.runs``).

Ranks start at 1 and are ordered by score descending, then key ascending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    map_from_entries,
    posexplode,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tagtide.operators.ranking import ranking_window, board_name, top_k
from tagtide.operators.runs import (
    BLOCK_SIZE,
    element_at_window,
    explode_windows,
    split_into_blocks,
    mask_bits,
    sliding_sums,
    window_mask,
)
from tagtide.operators.skew import hash_bucket, lookup, get_shuffle_partitions, spread
from tagtide.sources.scratch import materialize

ROWS_PER_SORT = 2_000_000


def top_per_window(runs: DataFrame, score_cols: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` tags per ``window``, with one leaderboard (``board``) for each of ``score_cols``.

    Each row includes its ``score``, its ``rank`` and the window's ``total_tags``. A null score excludes
    a tag from that leaderboard. Most tags are too rare to make the top ``k``, so they are pruned before
    the sort using a threshold that at least ``k`` tags in the window meet.
    """
    runs = materialize(runs, "runs")
    thresholds = col("bars")[col("window")]
    candidate_scores = [
        when(col(name) >= coalesce(thresholds[name], name), col(name))
        for name in score_cols
    ]
    candidates = (
        explode_windows(
            lookup(
                split_into_blocks(runs),
                _compute_score_thresholds(runs, score_cols, k),
                ["block"],
                "left",
            )
        )
        .filter(coalesce(*candidate_scores).isNotNull())
        .withColumn("total_tags", thresholds["total_tags"])
        .select("*", posexplode(array(*candidate_scores)).alias("board_no", "score"))
        .filter(col("score").isNotNull())
    )
    ranked = top_k(candidates, ["window", "board_no"], "score", k)
    return ranked.select(
        "window", board_name(score_cols), "rank", "score", "total_tags", *runs.columns
    )


def _compute_score_thresholds(
    runs: DataFrame, score_cols: Sequence[str], k: int
) -> DataFrame:
    """Build a map per ``block`` from each window to its ``total_tags`` and a threshold for each score.

    Tags are hashed into ``k`` buckets. The bucket maxima belong to ``k`` distinct tags, so the smallest
    of them is a lower bound on the top ``k`` scores. If any bucket is empty, the threshold is null.
    """
    bucket_stats = (
        explode_windows(split_into_blocks(runs))
        .groupBy("block", "window", hash_bucket(["tag"], k))
        .agg(
            count("*").alias("entrants"),
            *[F.max(name).alias(name) for name in score_cols],
        )
    )
    thresholds = [
        when(count(name) == k, F.min(name)).alias(name) for name in score_cols
    ]
    return (
        spread(bucket_stats, "block")
        .groupBy("block", "window")
        .agg(struct(F.sum("entrants").alias("total_tags"), *thresholds).alias("bar"))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("window", "bar"))).alias("bars"))
    )


def rank_windows(
    panes: DataFrame,
    key: str,
    score_col: str,
    span: int,
    rows_per_sort: int = ROWS_PER_SORT,
) -> DataFrame:
    """Sum ``score_col`` per ``window`` of ``span`` panes and ``rank`` every ``key``, with no top-k limit.

    Each block of windows is sorted once, and a running count per window over the sorted runs gives
    the ranks. If no block has more than ``rows_per_sort`` runs, each block is sorted by a single task.
    Otherwise blocks are range-partitioned into bands that are ranked in parallel.
    """
    runs = _split_into_masked_blocks(
        materialize(sliding_sums(panes, [key], [score_col], span), "runs")
    )
    if runs.groupBy("block").count().filter(col("count") > rows_per_sort).isEmpty():
        ranked = spread(runs, "block").withColumn(
            "ranks", _running_window_counts(ranking_window(["block"], score_col, key))
        )
        rank = element_at_window("ranks")
    else:
        ranked = _rank_within_bands(runs, key, score_col)
        rank = element_at_window("ahead") + element_at_window("ranks")
    return explode_windows(ranked).select(
        "window", key, score_col, rank.cast("int").alias("rank")
    )


def with_window_totals(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per ``window`` and add ``total_tags``, the number of runs covering that window."""
    blocks = _split_into_masked_blocks(materialize(runs, "runs"))
    with_counts = explode_windows(
        lookup(blocks, _sizes(blocks, "block"), ["block"], "left")
    )
    return with_counts.select(
        "window", *runs.columns, element_at_window("sizes").alias("total_tags")
    )


def _rank_within_bands(runs: DataFrame, key: str, score_col: str) -> DataFrame:
    """Add each run's ``ranks`` within its band (range partition) and ``ahead``, the offsets from earlier bands."""
    range_partitioned = runs.repartitionByRange(
        get_shuffle_partitions(runs), "block", desc(score_col), key
    )
    banded = materialize(
        range_partitioned.withColumn("band", spark_partition_id()), "bands"
    )
    preceding_window = (
        Window.partitionBy("block")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_counts = array(
        *[
            zeroifnull(F.sum(col("sizes")[i]).over(preceding_window))
            for i in range(BLOCK_SIZE)
        ]
    )
    offsets = _sizes(banded, "block", "band").select(
        "block", "band", preceding_counts.alias("ahead")
    )
    return (
        spread(banded, "block", "band")
        .withColumn(
            "ranks",
            _running_window_counts(ranking_window(["block", "band"], score_col, key)),
        )
        .join(offsets, ["block", "band"])
    )


def _split_into_masked_blocks(runs: DataFrame) -> DataFrame:
    return split_into_blocks(runs).withColumn("windows", window_mask())


def _running_window_counts(window_spec: WindowSpec) -> Column:
    return array(*[F.sum(bit).over(window_spec) for bit in mask_bits("windows")])


def _sizes(runs: DataFrame, *group_cols: str) -> DataFrame:
    return runs.groupBy(*group_cols).agg(
        array(*map(F.sum, mask_bits("windows"))).alias("sizes")
    )
