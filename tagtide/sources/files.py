"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Collection
from contextlib import closing
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


@cache
def _get_hadoop_path_class(context: SparkContext):
    """Return Hadoop's ``Path`` class, cached because the JVM lookup costs more than most file operations."""
    return context._jvm.org.apache.hadoop.fs.Path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark.sparkContext)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the path or glob ``pattern``."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match the glob ``pattern``; empty if the folder does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return [
        file_status.getPath().getName()
        for file_status in file_system.globStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver, avoiding the overhead of a Spark job."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet data from ``folder``, or return an empty DataFrame if it does not exist."""
    if exists(spark, folder):
        return spark.read.schema(schema).parquet(folder)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(columns).limit(0)


class OwnedFolders:
    """Tracks newly created folders so that cleanup never deletes pre-existing ones."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def claim(self, folder: str) -> str:
        """Register ``folder`` for cleanup unless it already exists. Call this just before writing to it."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, folder)
        if not file_system.exists(hadoop_path):
            self._folders.append(folder)
        return folder

    def release(self, keep: int = 0) -> None:
        """Delete the registered folders, except for the ``keep`` most recent."""
        self.release_all_but(self._folders[-keep:] if keep else [])

    def release_all_but(self, folders_to_keep: Collection[str]) -> None:
        """Delete the registered folders that are not in ``folders_to_keep``."""
        for folder in [
            folder for folder in self._folders if folder not in folders_to_keep
        ]:
            file_system, hadoop_path = _get_fs_and_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
            self._folders.remove(folder)
