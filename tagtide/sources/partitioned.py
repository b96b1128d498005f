"""In-place updates to partitioned Parquet tables. Concurrent writers are not supported."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.operators.skew import lookup
from tagtide.sources import files

_PENDING = "_pending-"
_MAX_LISTED_PARTITIONS = 10_000


def replace_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions of ``table`` that appear in ``rows``.

    The rebalance hint writes a small partition as one file and splits a large one across tasks.
    """
    (
        rows.hint("rebalance", *map(col, partition_by))
        .write.partitionBy(*partition_by)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(table, mode="overwrite")
    )


def rewrite_partitions(
    spark: SparkSession,
    table: str,
    partition_by: Sequence[str],
    rewritten: Callable[[], DataFrame],
) -> None:
    """Overwrite partitions of ``table`` with rows that ``rewritten`` derives from the table itself.

    The new rows are fully staged before any partition is overwritten. If the application fails during
    the commit, the next rewrite completes it from the staged copy before reading the table.
    """

    def commit_staged(staging_dir: str) -> None:
        replace_partitions(
            spark.read.parquet(f"{staging_dir}/rows"), table, partition_by
        )
        files.move(
            spark, f"{staging_dir}/rows/_SUCCESS", f"{staging_dir}/rows/_SWAPPED"
        )

    for name in files.list_names(spark, table, f"{_PENDING}*"):
        if files.exists(spark, f"{table}/{name}/rows/_SUCCESS"):
            commit_staged(f"{table}/{name}")
    owned_folders = files.OwnedFolders(spark)
    staging_dir = owned_folders.claim(f"{table}/{_PENDING}{uuid.uuid4().hex}")
    rewritten().write.parquet(f"{staging_dir}/rows")
    commit_staged(staging_dir)
    owned_folders.release()


def upsert(updates: DataFrame, table: str, key: str, partition_col: str) -> None:
    """Upsert ``updates`` into ``table`` by ``key``. ``partition_col`` must depend only on ``key``."""
    spark = updates.sparkSession

    def merge_updates() -> DataFrame:
        existing = filter_affected_partitions(
            files.read_parquet_or_empty(spark, table, updates.schema),
            updates,
            partition_col,
        )
        return existing.join(updates, key, "anti").unionByName(updates)

    rewrite_partitions(spark, table, [partition_col], merge_updates)


def filter_affected_partitions(
    existing: DataFrame, updates: DataFrame, partition_col: str
) -> DataFrame:
    """Filter ``existing`` to the partitions that appear in ``updates``.

    When there are few enough, filter on their literal values to enable partition pruning.
    """
    affected_partitions = updates.select(partition_col).distinct()
    partition_values = [
        value for (value,) in affected_partitions.take(_MAX_LISTED_PARTITIONS + 1)
    ]
    if len(partition_values) > _MAX_LISTED_PARTITIONS:
        return lookup(existing, affected_partitions, [partition_col], "semi")
    return existing.filter(col(partition_col).isin(partition_values))
