"""Parquet archive of statuses, with one folder per collector and ten-minute interval.

Folders are named ``<prefix>-<interval end in epoch milliseconds>`` and stored at
``<root>/folder=<name>/part=<writer>/``. Each writer overwrites only its own ``part`` partition, so
writes are idempotent and multiple collectors can share a root.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
)

from tagtide.functions.clock import MINUTE, from_epoch_micros, slot_index
from tagtide.sources import files, tables
from tagtide.sources.partitioned import replace_partitions

FOLDER_SECONDS = 10 * MINUTE
DEFAULT_PREFIX = "capture"
DEFAULT_PATTERN = f"{DEFAULT_PREFIX}-*"
PARTITION_COLUMNS = ("folder", "part")
SCHEMA = f"{tables.STATUSES}, folder string, part string"


def validate_prefix(prefix: str) -> str:
    """Return ``prefix``, or raise ``ValueError`` if it is not safe to use literally in a glob pattern."""
    if not re.fullmatch(r"[\w.-]+", prefix, re.ASCII):
        raise ValueError(
            f"an archive prefix takes only letters, digits, '_', '.' and '-': {prefix!r}"
        )
    return prefix


def interval_end_millis(timestamp: Column | str) -> Column:
    """Return the end of the archive interval ``[start, end)`` containing ``timestamp``, in epoch milliseconds."""
    return (slot_index(timestamp, FOLDER_SECONDS) + 1) * (FOLDER_SECONDS * 1000)


def folder_name(prefix: str, timestamp: Column | str) -> Column:
    """Return the archive folder name for ``timestamp``."""
    return concat(
        lit(f"{validate_prefix(prefix)}-"),
        interval_end_millis(timestamp).cast("string"),
    )


def folder_prefix(folder: Column | str = "folder") -> Column:
    """Return the folder name up to its last ``-``, or the whole name if it has none."""
    return regexp_replace(folder, r"-[^-]*\z", "")


def folder_millis(prefix: str) -> Column:
    """Extract the epoch milliseconds from a ``folder`` value built by ``folder_name`` with this ``prefix``."""
    return substr("folder", lit(len(prefix) + 2)).try_cast("long")


def folder_end(folder: Column | str = "folder") -> Column:
    """Parse the interval end from any folder name; null unless its suffix is 1 to 13 digits."""
    millis = regexp_extract(folder, r"-([0-9]{1,13})\z", 1).try_cast("long")
    return from_epoch_micros(millis * 1000)


def is_capture() -> Column:
    """Return whether a row's ``folder`` matches ``DEFAULT_PATTERN``."""
    return col("folder").startswith(f"{DEFAULT_PREFIX}-")


def write_archive(statuses: DataFrame, root: str, part: str = "import") -> None:
    """Write statuses to the archive, partitioned by their ``folder`` column and ``part``."""
    replace_partitions(statuses.withColumn("part", lit(part)), root, PARTITION_COLUMNS)


def read_archive(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Read statuses from the folders matching the glob ``pattern``, without listing other folders.

    Rows with a null id are dropped: they are placeholders for partitions whose statuses were all deleted.
    """
    folder_glob = f"{root}/folder={pattern}"
    if not files.exists(spark, folder_glob):
        return files.empty_dataframe(spark, SCHEMA)
    return (
        spark.read.schema(SCHEMA)
        .option("basePath", root)
        .parquet(folder_glob)
        .filter(col("status_id").isNotNull())
        .withColumn("folder", coalesce("folder", lit("")))
    )
