"""Hashtag trends over time: bursts, lifecycle, adoption and historical rollups.

Window functions partitioned by tag run on per-minute aggregates to limit skew: even the hottest tag
contributes only one row per minute to its task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagtide.functions.aggregates import argmax, sum_columns
from tagtide.functions.clock import DAY, HOUR, MINUTE, floor_time, slot_start
from tagtide.functions.text import normalize_tag
from tagtide.operators.occurrences import (
    count_tags_per_minute,
    explode_tags,
    count_tags,
)
from tagtide.operators.skew import lookup
from tagtide.sources.scratch import materialize

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def tag_bursts(
    statuses: DataFrame,
    min_volume: int = 5,
    factor: int = 3,
    baseline_minutes: int = 10,
) -> DataFrame:
    """Find the minutes in which a tag's volume is at least ``factor`` times its mean over the preceding minutes."""
    baseline_window = (
        Window.partitionBy("tag").orderBy("minute").rangeBetween(-baseline_minutes, -1)
    )
    scaled_volume = col("volume") * baseline_minutes
    previous_volume = col("previous_volume")
    return (
        count_tags_per_minute(statuses, "created_at")
        .withColumn(
            "previous_volume", zeroifnull(F.sum("volume").over(baseline_window))
        )
        .filter(
            (col("volume") >= min_volume) & (scaled_volume >= previous_volume * factor)
        )
        .select(
            "tag",
            slot_start("minute", MINUTE).alias("minute_start"),
            "volume",
            previous_volume,
            try_divide(scaled_volume, previous_volume).alias("ratio"),
        )
    )


def compute_tag_lifecycle(statuses: DataFrame) -> DataFrame:
    """Compute each tag's first user, peak minute, and first, median and last occurrence times.

    ``half_time`` is an exact median, computed in two steps: find its minute, then the timestamp within it.
    """
    timestamp_counts = materialize(
        explode_tags(statuses.filter(col("created_at").isNotNull()))
        .groupBy("tag", "created_at")
        .agg(count("*").alias("n"), F.min("screen_name").alias("screen_name"))
        .withColumn("minute", floor_time("created_at", MINUTE)),
        "tag-instants",
    )
    minute_counts = timestamp_counts.groupBy("tag", "minute").agg(
        F.sum("n").alias("n"),
        F.min(struct("created_at", "screen_name")).alias("opening"),
        F.max("created_at").alias("last_seen"),
    )
    tag_window = Window.partitionBy("tag")
    median_rank = ceil(F.sum("n").over(tag_window) / 2)
    median_offset = median_rank - (
        F.sum("n").over(tag_window.orderBy("minute")) - col("n")
    )
    contains_median = col("missing").between(1, col("n"))
    lifecycles = (
        minute_counts.withColumn("missing", median_offset)
        .groupBy("tag")
        .agg(
            F.sum("n").alias("volume"),
            F.min("opening")["created_at"].alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("opening")["screen_name"].alias("first_user"),
            argmax("minute", "n").alias("peak_minute"),
            F.max("n").alias("peak_volume"),
            F.max(when(contains_median, col("minute"))).alias("minute"),
            F.max(when(contains_median, col("missing"))).alias("missing"),
        )
    )
    minute_window = Window.partitionBy("tag", "minute").orderBy("created_at")
    preceding_count = F.sum("n").over(minute_window) - col("n")
    return (
        lifecycles.join(timestamp_counts.drop("screen_name"), ["tag", "minute"])
        .withColumn("missing", col("missing") - preceding_count)
        .filter(contains_median)
        .withColumnRenamed("created_at", "half_time")
        .drop("minute", "missing", "n")
    )


def compute_adoption_curves(statuses: DataFrame) -> DataFrame:
    """Count active, new and cumulative distinct accounts per tag and minute."""
    minute = col("minute_start")
    return (
        explode_tags(statuses.dropna(subset=["created_at", "screen_name"]))
        .select(
            "tag", "screen_name", floor_time("created_at", MINUTE).alias("minute_start")
        )
        .distinct()
        .withColumn(
            "is_new",
            minute == F.min(minute).over(Window.partitionBy("tag", "screen_name")),
        )
        .groupBy("tag", minute)
        .agg(count("*").alias("n_users"), count_if("is_new").alias("new_users"))
        .withColumn(
            "total_users",
            F.sum("new_users").over(Window.partitionBy("tag").orderBy(minute)),
        )
    )


def compute_time_rollup(statuses: DataFrame) -> DataFrame:
    """Roll up each tag's volume, distinct accounts and activeness by UTC minute, hour and day."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            floor_time("minute", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return (
        explode_tags(statuses.filter(col("created_at").isNotNull()))
        .groupBy("tag", "screen_name", floor_time("created_at", MINUTE).alias("minute"))
        .agg(count("*").alias("volume"), F.sum("n_tags").alias("activeness"))
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "tag")
        .agg(
            *sum_columns("volume"),
            count_distinct("screen_name").alias("n_users"),
            *sum_columns("activeness")
        )
    )


def find_rising_tags(live: DataFrame, past: DataFrame) -> DataFrame:
    """Compute each live tag's ``lift``: its share of live occurrences divided by its share of past ones.

    Statuses that appear in ``live`` are excluded from ``past``. Add-one smoothing keeps the lift
    finite for tags with no past occurrences.
    """
    past_only = lookup(past, live.select("status_id").distinct(), ["status_id"], "anti")
    combined = live.select("text", lit(True).alias("is_live")).union(
        past_only.select("text", lit(False))
    )
    volumes = materialize(
        explode_tags(combined)
        .groupBy("tag")
        .agg(
            count_if("is_live").alias("live_volume"),
            count_if(~col("is_live")).alias("past_volume"),
        ),
        "tag-volumes",
    )
    live_share, past_share = (
        (col(name) + 1) / (volumes.agg(F.sum(name)).scalar() + 1)
        for name in ("live_volume", "past_volume")
    )
    return volumes.filter("live_volume > 0").withColumn("lift", live_share / past_share)


def aggregate_spelling_variants(statuses: DataFrame) -> DataFrame:
    """Sum the volume of tags that differ only in case, Unicode normalization or attached punctuation."""
    return (
        count_tags(statuses)
        .groupBy(normalize_tag("tag").alias("base"))
        .agg(
            F.sum("volume").alias("volume"),
            count("*").alias("n_spellings"),
            argmax("tag", "volume").alias("top_spelling"),
            F.max("volume").alias("top_volume"),
        )
        .filter(col("base") != "")
    )
