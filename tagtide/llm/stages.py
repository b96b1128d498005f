"""Helpers that limit the disk and memory usage of multi-step jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tagtide.sources.scratch import materialize, temporary_tables, work_dir

MAX_BROADCAST_VALUES = 4_000_000

_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch has several off-heap copies, on top of these steps' heavy heap usage.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step, and delete the tables written in this block on exit.

    Each step materializes a table, which survives executor loss. Its shuffle files would otherwise remain
    until the next JVM garbage collection.
    """
    original_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    for key, value in _LOW_FOOTPRINT_CONF.items():
        spark.conf.set(key, value)
    try:
        with temporary_tables(spark):
            yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_in_stages(
    spark: SparkSession, name: str, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``job`` inside ``lean_steps`` and materialize its result as Parquet."""
    output_dir = work_dir(spark, name)
    with lean_steps(spark):
        result = job()
        result.write.parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def light_side(numeric_df: DataFrame) -> DataFrame:
    """Materialize the numeric side of a join with texts, and broadcast it if it is small enough.

    Up to ``MAX_BROADCAST_VALUES`` values are broadcast to avoid shuffling the texts. Larger inputs fall
    back to a shuffle join, with the same result.
    """
    stored = materialize(numeric_df, "join-side")
    return (
        broadcast(stored)
        if stored.count() * len(stored.columns) <= MAX_BROADCAST_VALUES
        else stored
    )
