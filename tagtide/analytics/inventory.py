"""Archive inventory: folder statistics, per-collector capture summaries and overlap between captures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, length

from tagtide.analytics.monitoring import with_rate
from tagtide.functions.clock import floor_div, slot_start
from tagtide.operators.windows import build_spine
from tagtide.sources.archive import (
    FOLDER_SECONDS,
    folder_end,
    folder_millis,
    folder_name,
    folder_prefix,
)
from tagtide.sources.scratch import materialize


def build_folder_inventory(archived: DataFrame) -> DataFrame:
    """Return summary statistics for each archive folder, with the prefix and interval end parsed from its name."""
    agg_exprs = {
        "n_statuses": count("*"),
        "n_ids": count_distinct("status_id"),
        "n_undated": count_if(col("created_at").isNull()),
        "first_created_at": F.min("created_at"),
        "last_created_at": F.max("created_at"),
    }
    return (
        archived.groupBy("folder")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            "folder",
            folder_prefix().alias("prefix"),
            folder_end().alias("interval_end"),
            *agg_exprs
        )
    )


def summarize_capture(archived: DataFrame, prefix: str) -> DataFrame:
    """Summarize one collector's output per interval, from its first folder to its last, including empty intervals."""
    with_interval = archived.withColumn(
        "interval", floor_div(folder_millis(prefix), FOLDER_SECONDS * 1000) - 1
    )
    interval_stats = with_interval.groupBy("interval").agg(
        count("*").alias("n_statuses"),
        count_distinct("status_id").alias("n_ids"),
        F.sum(length("text")).alias("n_chars"),
    )
    interval_stats = materialize(interval_stats, "intervals")
    return with_rate(
        build_spine(interval_stats, "interval")
        .join(interval_stats, "interval", "left")
        .select(
            slot_start(col("interval") + 1, FOLDER_SECONDS).alias("interval_end"),
            folder_name(prefix, slot_start("interval", FOLDER_SECONDS)).alias("folder"),
            "n_statuses",
            "n_ids",
            "n_chars",
        )
        .fillna(0)
    )


def compute_folder_overlap(archived: DataFrame) -> DataFrame:
    """Count each folder's distinct statuses and how many appear in no other folder (``n_unique``).

    A replay counts every copy of a status, so a folder with few unique statuses mostly inflates the leaderboards.
    """
    n_folders = count("*").over(Window.partitionBy("status_id"))
    return (
        archived.select("folder", "status_id")
        .distinct()
        .withColumn("holders", n_folders)
        .groupBy("folder")
        .agg(count("*").alias("n_ids"), count_if(col("holders") == 1).alias("n_unique"))
        .withColumn("unique_share", col("n_unique") / col("n_ids"))
    )
