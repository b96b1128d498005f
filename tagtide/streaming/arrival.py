"""Arrival-time watermark and windowing helpers for the streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_seconds, when

from tagtide.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    from_instant,
)
from tagtide.operators.windows import Sliding

DISORDER_SETTING = "spark.tagtide.disorderSeconds"


def get_watermark_delay_seconds(spark: SparkSession) -> int:
    """Return the tolerance for out-of-order rows, in seconds. Output is delayed by the same amount."""
    return int(spark.conf.get(DISORDER_SETTING, "2"))


def with_arrival_watermark(stream: DataFrame, lead: int = 0) -> DataFrame:
    """Add ``arrived`` (``received_at`` plus ``lead`` seconds) with a watermark that tracks arrival time.

    Do not filter the stream on its source columns afterwards: Catalyst would push the filter below
    the watermark, so heartbeats would no longer advance it. Use ``clear_text_unless`` instead.
    """
    arrival_time = timestamp_micros(
        epoch_micros("received_at") + lead * MICROS_PER_SECOND
    )
    delay = lead + get_watermark_delay_seconds(stream.sparkSession)
    return stream.withColumn("arrived", arrival_time).withWatermark(
        "arrived", f"{delay} seconds"
    )


def clear_text_unless(statuses: DataFrame, condition: Column) -> DataFrame:
    """Set ``text`` to null in rows that fail ``condition``, so they advance the watermark but yield no tags."""
    return statuses.withColumn("text", when(condition, col("text")))


def window_column(window: Sliding, time_col: str = "arrived") -> Column:
    """Build Spark's ``window`` grouping column. ``time_col`` may itself be a finer-grained window column."""
    return F.window(time_col, f"{window.length} seconds", f"{window.step} seconds")


def with_window_bounds(windowed: DataFrame) -> DataFrame:
    """Replace Spark's ``window`` column with ``window_start`` and ``window_end`` in UTC."""
    bounds = [
        from_instant(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return windowed.select(*bounds, "*").drop("window")


def last_pane(window: Sliding) -> Column:
    """Return the index of the last pane in Spark's ``window`` column."""
    return floor_div(unix_seconds("window.end"), window.step) - 1
