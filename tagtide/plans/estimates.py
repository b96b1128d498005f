"""Approximate queries that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analytics import estimates
from tagtide.jobs import summaries
from tagtide.sources import tables
from tagtide.sources.scratch import work_dir


def approx_users_30s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts per tag and 30-second window."""
    return estimates.estimate_window_users(tables.statuses(spark, data_dir))


def approx_archive_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per archive folder, then estimate distinct tags and accounts from the sketches alone."""
    table_path = work_dir(spark, "folder-sketches")
    summaries.store_folder_sketches(
        tables.archived_statuses(spark, data_dir), table_path
    )
    return estimates.estimate_reach_by_level(
        summaries.read_folder_sketches(spark, table_path)
    )


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tags per hour without keeping a counter for every rare tag."""
    return estimates.find_frequent_tags(tables.statuses(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of delivery lag per ten-minute interval."""
    return estimates.estimate_lag_quantiles(tables.statuses(spark, data_dir))


def sampled_tag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tag volumes from a deterministic 10% sample of the statuses."""
    return estimates.estimate_volumes_from_sample(tables.statuses(spark, data_dir))
