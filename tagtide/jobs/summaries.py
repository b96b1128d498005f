"""Pre-aggregated summary tables that dashboards query instead of the raw statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tagtide.analytics.estimates import summarize_folders
from tagtide.analytics.trends import compute_time_rollup
from tagtide.sources import files
from tagtide.sources.archive import folder_prefix
from tagtide.sources.partitioned import replace_partitions, upsert
from tagtide.sources.scratch import materialize

_HISTORY_SCHEMA = (
    "period_start timestamp_ntz, tag string, volume bigint, n_users bigint, activeness bigint, "
    "grain string, day date"
)
_SKETCHES_SCHEMA = (
    "folder string, n_statuses bigint, tags binary, users binary, collector int"
)


def store_history(statuses: DataFrame, table_path: str) -> None:
    """Write per-tag metrics by minute, hour and day. Pass complete days, as their partitions are overwritten."""
    rollup = compute_time_rollup(statuses).withColumn(
        "day", col("period_start").cast("date")
    )
    replace_partitions(rollup, table_path, ["grain", "day"])


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by ``store_history``."""
    history = files.read_parquet_or_empty(spark, table_path, _HISTORY_SCHEMA)
    return history.select(
        "grain", "period_start", "tag", "volume", "n_users", "activeness"
    )


def store_folder_sketches(archived: DataFrame, table_path: str) -> None:
    """Upsert one row of sketches per archive folder. Pass complete folders; rows for other folders are unchanged."""
    sketches = summarize_folders(archived).withColumn(
        "collector", F.hash(folder_prefix())
    )
    upsert(materialize(sketches, "sketches"), table_path, "folder", "collector")


def read_folder_sketches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the sketches written by ``store_folder_sketches``, as input to ``estimates.estimate_reach``."""
    return files.read_parquet_or_empty(spark, table_path, _SKETCHES_SCHEMA).drop(
        "collector"
    )
