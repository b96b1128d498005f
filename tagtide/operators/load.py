"""Per-account status counts over a trailing time window ending at each status."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, inline, lit, struct

from tagtide.functions.clock import MICROS_PER_SECOND, epoch_micros, floor_div


def count_account_arrivals(statuses: DataFrame) -> DataFrame:
    """Count statuses as ``n`` per named account and ``instant``, the arrival time in epoch microseconds."""
    return (
        statuses.filter(col("screen_name").isNotNull())
        .groupBy("screen_name", epoch_micros("received_at").alias("instant"))
        .agg(count("*").alias("n"))
    )


def compute_trailing_load(arrivals: DataFrame, seconds: int) -> DataFrame:
    """Compute ``load`` per account and ``instant`` t: the sum of ``n`` over ``(t - seconds, t]``.

    Statuses add to the load on arrival and expire ``seconds`` later. Time is split into buckets (``stretch``)
    of that length, so a bucket's initial load equals the total that expires within it. Each bucket is
    therefore an independent running sum, which distributes a high-volume account across many tasks.
    """
    window_micros = seconds * MICROS_PER_SECOND
    instant = col("instant")
    n = col("n")
    delta = col("change")
    arrival_event = struct(instant.alias("instant"), n.alias("change"))
    expiry_event = struct(
        (instant + window_micros).alias("instant"), (-n).alias("change")
    )
    running_window = Window.partitionBy("screen_name", "stretch").orderBy(instant)
    bucket_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        arrivals.select("screen_name", inline(array(arrival_event, expiry_event)))
        .withColumn("stretch", floor_div(instant, window_micros))
        .withColumn(
            "load",
            F.sum(greatest(-delta, lit(0))).over(bucket_window)
            + F.sum(delta).over(running_window),
        )
        .filter(delta > 0)
        .select("screen_name", "stretch", instant, "load")
    )
