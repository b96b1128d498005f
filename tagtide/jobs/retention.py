"""Archive retention: roll up expired folders into a history table of daily hashtag volumes.

A folder is retired once its volumes are in the history table, which is partitioned by folder. Since this is a
single step, each occurrence is counted exactly once, in either the history or the archive, even after reruns or
failures. The library never deletes archive folders: pass ``read_retired_folders`` output to your own cleanup job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagtide.functions.aggregates import sum_if
from tagtide.functions.clock import DAY, floor_time, plus_seconds
from tagtide.operators.occurrences import explode_tags
from tagtide.sources import files
from tagtide.sources.archive import folder_end, read_archive
from tagtide.sources.partitioned import replace_partitions, filter_affected_partitions
from tagtide.sources.scratch import materialize

RETENTION_DAYS = 7

_HISTORY_SCHEMA = "day_start timestamp_ntz, tag string, volume bigint, folder string"


def retire_folders(
    spark: SparkSession,
    root: str,
    history_path: str,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Retire folders that end more than ``retention_days`` before the latest folder does.

    Folders with no end time in their name never expire.
    """
    folders = _list_retained_folders(spark, root, history_path)
    latest_end = folders.agg(F.max(folder_end())).scalar()
    expired_folders = folders.filter(
        plus_seconds(folder_end(), retention_days * DAY) < latest_end
    )
    statuses = filter_affected_partitions(
        read_archive(spark, root), expired_folders, "folder"
    )
    replace_partitions(_compute_daily_volumes(statuses), history_path, ["folder"])


def read_retired_folders(spark: SparkSession, history_path: str) -> DataFrame:
    """Return each ``folder`` in the history table. These can safely be deleted from the archive."""
    return (
        files.read_parquet_or_empty(spark, history_path, _HISTORY_SCHEMA)
        .select("folder")
        .distinct()
    )


def read_retained(spark: SparkSession, root: str, history_path: str) -> DataFrame:
    """Read the statuses from folders that have not been retired."""
    return filter_affected_partitions(
        read_archive(spark, root),
        _list_retained_folders(spark, root, history_path),
        "folder",
    )


def read_daily_volumes(spark: SparkSession, root: str, history_path: str) -> DataFrame:
    """Return ``expired_volume`` (from the history) and ``kept_volume`` (from the archive) per creation day and tag."""
    expired_volumes = files.read_parquet_or_empty(
        spark, history_path, _HISTORY_SCHEMA
    ).withColumn("expired", lit(True))
    retained_volumes = _compute_daily_volumes(
        read_retained(spark, root, history_path)
    ).withColumn("expired", lit(False))
    return (
        expired_volumes.unionByName(retained_volumes)
        .dropna(subset=["day_start", "tag"])
        .groupBy("day_start", "tag")
        .agg(
            sum_if(col("expired"), "volume").alias("expired_volume"),
            sum_if(~col("expired"), "volume").alias("kept_volume"),
        )
    )


def _list_retained_folders(
    spark: SparkSession, root: str, history_path: str
) -> DataFrame:
    folders = read_archive(spark, root).groupBy("folder").count()
    return materialize(folders, "folders").join(
        read_retired_folders(spark, history_path), "folder", "anti"
    )


def _compute_daily_volumes(statuses: DataFrame) -> DataFrame:
    """Count occurrences per folder, day and tag. Null tags and dates are kept so that every folder has a row."""
    occurrences = explode_tags(statuses, keep_untagged=True)
    day_start = floor_time("created_at", DAY).alias("day_start")
    return occurrences.groupBy("folder", day_start, "tag").agg(
        count("*").alias("volume")
    )
