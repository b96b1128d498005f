"""A table of windowed hashtag volumes, written from on-time data and then backfilled with late arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tagtide.analytics.boards import BOARD_WINDOW
from tagtide.analytics.lateness import (
    DEFAULT_DELAY,
    compute_lateness_panes,
    compute_lateness_runs,
    with_missed_windows,
)
from tagtide.functions.clock import HOUR, slot_index
from tagtide.operators.runs import explode_windows
from tagtide.operators.windows import Sliding
from tagtide.sources import files
from tagtide.sources.partitioned import (
    replace_partitions,
    rewrite_partitions,
    filter_affected_partitions,
)
from tagtide.sources.scratch import materialize

_KEY_COLUMNS = ["hour", "window_start", "window_end", "tag"]
_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, tag string, "
    "volume bigint, late_volume bigint, hour bigint"
)


def store_on_time_volumes(
    statuses: DataFrame,
    table_path: str,
    window: Sliding = BOARD_WINDOW,
    delay: int = DEFAULT_DELAY,
) -> None:
    """Write the volumes as of each window's close, overwriting the affected hour partitions."""
    volumes = compute_lateness_runs(
        compute_lateness_panes(with_missed_windows(statuses, window, delay)), window
    )
    on_time_df = _explode_with_window_keys(
        volumes.filter("on_time > 0"), window
    ).select(
        *_KEY_COLUMNS,
        col("on_time").alias("volume"),
        lit(0).cast("long").alias("late_volume")
    )
    replace_partitions(on_time_df, table_path, ["hour"])


def repair_volumes(
    statuses: DataFrame,
    table_path: str,
    window: Sliding = BOARD_WINDOW,
    delay: int = DEFAULT_DELAY,
) -> None:
    """Upsert late-arriving occurrences, rewriting only the affected hour partitions.

    ``statuses`` must contain every late status received so far for the affected windows. A window's late
    count is overwritten rather than incremented, so the repair is idempotent.
    """
    spark = statuses.sparkSession
    late_statuses = with_missed_windows(statuses, window, delay).filter(
        "missed_windows > 0"
    )
    volumes = compute_lateness_runs(
        compute_lateness_panes(late_statuses), window
    ).filter("late > 0")
    late_df = materialize(
        _explode_with_window_keys(volumes, window).select(*_KEY_COLUMNS, "late"),
        "late-volumes",
    )

    def merge_late_volumes() -> DataFrame:
        existing_df = filter_affected_partitions(
            files.read_parquet_or_empty(spark, table_path, _SCHEMA), late_df, "hour"
        )
        on_time_volume = zeroifnull(col("volume") - col("late_volume"))
        late_volume = coalesce("late", "late_volume")
        return existing_df.join(late_df, _KEY_COLUMNS, "full").select(
            *_KEY_COLUMNS,
            (on_time_volume + late_volume).alias("volume"),
            late_volume.alias("late_volume")
        )

    rewrite_partitions(spark, table_path, ["hour"], merge_late_volumes)


def read_volumes(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table and add the repair ``action`` for each row: kept, updated or inserted."""
    late_volume = col("late_volume")
    action = (
        when(late_volume == 0, "kept")
        .when(late_volume == col("volume"), "inserted")
        .otherwise("updated")
    )
    return (
        files.read_parquet_or_empty(spark, table_path, _SCHEMA)
        .drop("hour")
        .withColumn("action", action)
    )


def _explode_with_window_keys(runs: DataFrame, window: Sliding) -> DataFrame:
    return (
        explode_windows(runs)
        .select("*", *window.bounds())
        .withColumn("hour", slot_index("window_start", HOUR))
    )
