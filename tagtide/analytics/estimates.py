"""Approximate metrics from sketches and samples, for when exact computation is too expensive.

Every sketch has a bounded size and is merged map-side, so hot keys cost no more than others.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.analytics.boards import BOARD_WINDOW
from tagtide.functions.aggregates import sum_columns
from tagtide.functions.clock import HOUR, MINUTE, floor_div, floor_time, micros_between
from tagtide.functions.text import extract_hashtags
from tagtide.operators.occurrences import explode_tags, count_tags
from tagtide.operators.runs import explode_windows, sliding_aggregate
from tagtide.operators.windows import Sliding
from tagtide.sources.archive import folder_prefix

# Log2 of the HyperLogLog bucket count: the standard error is 1.6% at 12 and 0.8% at 14.
WINDOW_PRECISION = 12
FOLDER_PRECISION = 14

_QUANTILE_ACCURACY = 10_000
_LAG_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def _build_distinct_sketch(col_name: str, precision: int) -> Column:
    """Build an HLL sketch of a column's non-null values, hashing them first because the sketch skips empty strings."""
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), precision
    )


def estimate_window_users(
    statuses: DataFrame, window: Sliding = BOARD_WINDOW
) -> DataFrame:
    """Compute exact volume and approximate distinct accounts per window and tag by merging per-pane sketches."""
    panes = (
        explode_tags(statuses.dropna(subset=["created_at", "screen_name"]))
        .groupBy(window.pane("created_at"), "tag")
        .agg(
            count("*").alias("volume"),
            _build_distinct_sketch("screen_name", WINDOW_PRECISION).alias("users"),
        )
    )
    runs = sliding_aggregate(
        panes, ["tag"], {"volume": F.sum, "users": hll_union_agg}, window.span
    )
    estimates = runs.withColumn("approx_users", hll_sketch_estimate("users"))
    return explode_windows(estimates).select(
        *window.bounds(), "tag", "volume", "approx_users"
    )


def summarize_folders(archived: DataFrame) -> DataFrame:
    """Return each archive folder's row count and mergeable sketches of its tags and accounts."""
    return (
        archived.select(
            "folder",
            "screen_name",
            posexplode_outer(extract_hashtags()).alias("position", "tag"),
        )
        .groupBy("folder")
        .agg(
            count_if(zeroifnull("position") == 0).alias("n_statuses"),
            _build_distinct_sketch("tag", FOLDER_PRECISION).alias("tags"),
            _build_distinct_sketch("screen_name", FOLDER_PRECISION).alias("users"),
        )
    )


def estimate_reach(summaries: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate folder summaries by ``group_cols`` into status counts and approximate distinct tags and accounts."""
    return summaries.groupBy(*group_cols).agg(
        *sum_columns("n_statuses"),
        hll_sketch_estimate(hll_union_agg("tags")).alias("approx_tags"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_reach_by_level(summaries: DataFrame) -> DataFrame:
    """Apply ``estimate_reach`` per folder, per prefix and to the whole archive."""
    level_exprs = {
        "folder": col("folder"),
        "prefix": folder_prefix(),
        "all": lit("all"),
    }
    group_keys = [
        struct(lit(level).alias("level"), expr.alias("name"))
        for level, expr in level_exprs.items()
    ]
    return estimate_reach(
        summaries.select("*", inline(array(*group_keys))), "level", "name"
    )


def find_frequent_tags(
    statuses: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all tags with at least ``min_share`` of an hour's occurrences, and none ``tolerance`` or more below it.

    A frequent-items sketch with m counters has a maximum error of 3.5 / m of the total. It is sized to
    keep the error within half the tolerance, and the threshold is half the tolerance below ``min_share``.
    """
    threshold = min_share - tolerance / 2
    n_counters = math.ceil(3.5 / (tolerance / 2))
    heavy_hitters = call_function(
        "approx_top_k", col("tag"), lit(math.ceil(2 / threshold)), lit(n_counters)
    )
    return (
        explode_tags(statuses)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(heavy_hitters.alias("heaviest"), count("*").alias("total_volume"))
        .select(
            "hour_start",
            inline("heaviest").alias("tag", "approx_volume"),
            "total_volume",
        )
        .filter(col("approx_volume") >= col("total_volume") * threshold)
    )


def estimate_lag_quantiles(
    statuses: DataFrame, interval_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return approximate p50, p90 and p99 and maximum creation-to-arrival lag in milliseconds per arrival interval."""
    lag_ms = floor_div(micros_between("created_at", "received_at"), 1000)
    quantiles = percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        statuses.filter(col("created_at").isNotNull())
        .select(
            floor_time("received_at", interval_seconds).alias("interval_start"),
            lag_ms.alias("lag"),
        )
        .groupBy("interval_start")
        .agg(
            count("*").alias("n_statuses"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ],
            F.max("lag").alias("max_ms"),
        )
    )


def sample_statuses(
    statuses: DataFrame, sampling_factor: int, seed: int = 0
) -> DataFrame:
    """Sample each status, with all of its deliveries, with probability ``1 / sampling_factor``.

    Sampling hashes the status id, so it is deterministic across runs and row orders, in batch or streaming.
    """
    id_hash = shiftrightunsigned(xxhash64("status_id", lit(seed)), 1)
    return statuses.filter(id_hash <= (2**63 - 1) // sampling_factor)


def estimate_volumes_from_sample(
    statuses: DataFrame, sampling_factor: int = 10
) -> DataFrame:
    """Compute each tag's volume in a sample of the statuses and extrapolate it to the full dataset."""
    return count_tags(sample_statuses(statuses, sampling_factor)).select(
        "tag",
        col("volume").alias("sample_volume"),
        (col("volume") * sampling_factor).alias("approx_volume"),
    )
