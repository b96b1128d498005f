"""Stream health metrics: throughput, outages, late data and malformed messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagtide.analytics.reports import RATE_LINE
from tagtide.functions.aggregates import sum_if, sum_columns
from tagtide.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    floor_time,
    micros_between,
    slot_index,
    slot_start,
)
from tagtide.functions.text import tag_count
from tagtide.operators.running import with_preceding_max
from tagtide.operators.skew import lookup
from tagtide.operators.windows import (
    aggregate_sliding_windows,
    build_spine,
    explode_range,
)
from tagtide.sources.archive import FOLDER_SECONDS
from tagtide.sources.feed import parse_feed
from tagtide.sources.scratch import materialize

AUDITED_DELAYS = (0, 2, 10, 30, 60, 600, 3600)


def compute_minute_rates(statuses: DataFrame, trailing_minutes: int = 10) -> DataFrame:
    """Count statuses received per minute, including empty minutes, with a trailing average rounded down."""
    counts = statuses.groupBy(slot_index("received_at", MINUTE).alias("pane")).count()
    windows = aggregate_sliding_windows(
        counts,
        [],
        trailing_minutes,
        sum_if(col("pane") == col("window"), "count").alias("n_statuses"),
        floor_div(F.sum("count"), trailing_minutes).alias("per_minute"),
    )
    return (
        build_spine(counts.withColumnRenamed("pane", "window"), "window")
        .join(windows, "window", "left")
        .select(
            slot_start("window", MINUTE).alias("minute_start"),
            "n_statuses",
            "per_minute",
        )
        .fillna(0)
    )


def with_rate(intervals: DataFrame) -> DataFrame:
    """Add the ``per_minute`` rate (rounded down) and report ``line`` from each archive interval's ``n_statuses``."""
    rates = intervals.withColumn(
        "per_minute", floor_div("n_statuses", FOLDER_SECONDS // MINUTE)
    )
    return rates.withColumn("line", format_string(RATE_LINE, "per_minute"))


def compute_interval_rates(statuses: DataFrame) -> DataFrame:
    """Count statuses received per archive interval, including empty ones, with the rate the capture job reports."""
    intervals = statuses.groupBy(
        slot_index("received_at", FOLDER_SECONDS).alias("interval")
    )
    counts = intervals.agg(count("*").alias("n_statuses"))
    interval_end = slot_start(col("interval") + 1, FOLDER_SECONDS).alias("interval_end")
    filled = build_spine(counts, "interval").join(counts, "interval", "left").fillna(0)
    return with_rate(filled.select(interval_end, "n_statuses"))


def compute_feed_health(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per minute and kind, with each kind's share of the minute's messages."""
    minute_total = F.sum("n_messages").over(Window.partitionBy("minute_start"))
    return (
        parse_feed(messages)
        .groupBy(floor_time("received_at", MINUTE).alias("minute_start"), "kind")
        .agg(
            count("*").alias("n_messages"),
            zeroifnull(F.sum(octet_length("payload"))).alias("n_bytes"),
        )
        .withColumn("share", col("n_messages") / minute_total)
    )


def count_withheld_statuses(messages: DataFrame) -> DataFrame:
    """Count limit notices and statuses ``withheld`` by the service for every minute of the feed.

    Notice counts are cumulative per ``connection_id``, and notices may be duplicated or arrive out of
    order. Each minute therefore sums the increase in each connection's running maximum.
    """
    cumulative_count = when(col("n_withheld") >= 0, col("n_withheld"))
    per_connection = materialize(
        parse_feed(messages)
        .groupBy("connection_id", slot_index("received_at", MINUTE).alias("minute"))
        .agg(
            count(cumulative_count).alias("n_notices"),
            zeroifnull(F.max(cumulative_count)).alias("total"),
        ),
        "connection-minutes",
    )
    preceding = (
        Window.partitionBy("connection_id")
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    delta = greatest(col("total") - zeroifnull(F.max("total").over(preceding)), lit(0))
    minutes = (
        per_connection.withColumn("withheld", delta)
        .groupBy("minute")
        .agg(*sum_columns("n_notices", "withheld"))
    )
    filled = (
        build_spine(per_connection, "minute").join(minutes, "minute", "left").fillna(0)
    )
    return filled.select(
        slot_start("minute", MINUTE).alias("minute_start"), "n_notices", "withheld"
    )


def detect_delivery_outages(statuses: DataFrame, min_seconds: int = 30) -> DataFrame:
    """Find gaps between arrivals and count the statuses created during each gap and delivered after it.

    A gap of at least ``min_seconds`` cannot fit inside an interval of that length, so only the first
    and last arrival of each such interval are compared.
    """
    start = col("outage_start")
    end = col("outage_end")
    arrivals = statuses.groupBy(
        slot_index("received_at", min_seconds).alias("interval")
    ).agg(
        F.min("received_at").alias("outage_end"), F.max("received_at").alias("latest")
    )
    outages = materialize(
        with_preceding_max(
            materialize(arrivals, "arrivals"),
            "outage_end",
            col("latest"),
            "outage_start",
        )
        .select(
            start, end, floor_div(micros_between(start, end), 1000).alias("duration_ms")
        )
        .filter(col("duration_ms") >= min_seconds * 1000),
        "outages",
    )
    # Run the range join as an equi-join on time bins, each of which can overlap only a few outages.
    bin_seconds = min_seconds * 10
    outage_bins = explode_range(
        outages, slot_index(start, bin_seconds), slot_index(end, bin_seconds), "stretch"
    )
    delayed = statuses.filter(col("received_at") > col("created_at"))
    recovered = (
        lookup(
            delayed.withColumn("stretch", slot_index("created_at", bin_seconds)),
            outage_bins,
            ["stretch"],
        )
        .filter((col("created_at") > start) & (col("created_at") < end))
        .groupBy(start)
        .agg(count_distinct("status_id").alias("n_recovered"))
    )
    return outages.join(recovered, "outage_start", "left").fillna(0)


def audit_lateness(
    statuses: DataFrame, delays: Sequence[int] = AUDITED_DELAYS
) -> DataFrame:
    """Count the statuses and tags that a watermark on creation time would drop for each of ``delays``.

    A status is late if it was created more than the delay before ``front``, the maximum creation
    time among all statuses that arrived before it.
    """
    dated = statuses.filter(col("created_at").isNotNull())
    counts = dated.groupBy("received_at", "created_at").agg(
        count("*").alias("n_rows"), F.sum(tag_count()).alias("n_tags")
    )
    counts = materialize(counts, "deliveries")
    arrivals = materialize(
        counts.groupBy("received_at").agg(F.max("created_at").alias("latest")),
        "arrivals",
    )
    max_event_times = with_preceding_max(
        arrivals, "received_at", col("latest"), "front"
    )
    joined = lookup(counts, max_event_times, ["received_at"])
    with_lateness = joined.withColumn("behind", micros_between("created_at", "front"))

    def build_delay_metrics(delay: int) -> Column:
        is_late = col("behind") > delay * MICROS_PER_SECOND
        return struct(
            lit(delay).alias("delay_seconds"),
            zeroifnull(F.sum("n_rows")).alias("n_statuses"),
            sum_if(is_late, "n_rows").alias("n_late"),
            sum_if(is_late, "n_tags").alias("late_volume"),
        )

    return with_lateness.agg(
        array(*map(build_delay_metrics, delays)).alias("outcomes")
    ).select(inline("outcomes"))


def redelivery_audit(
    statuses: DataFrame, interval_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Summarize redelivery counts, delays and content changes by the interval of each status's first arrival.

    ``n_rows`` counts every row of those statuses, including exact duplicates. ``max_gap_ms`` is how long
    deduplication would have needed to retain an ID in state.
    """
    content_hash = xxhash64("created_at", "screen_name", isnull("screen_name"), "text")
    gap_ms = floor_div(micros_between("first", "last"), 1000)
    per_status = statuses.groupBy("status_id").agg(
        count("*").alias("n_rows"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
        (F.min(content_hash) != F.max(content_hash)).alias("is_altered"),
    )
    return per_status.groupBy(
        floor_time("first", interval_seconds).alias("interval_start")
    ).agg(
        count("*").alias("n_ids"),
        F.sum("n_rows").alias("n_rows"),
        count_if(col("last") > col("first")).alias("n_redelivered"),
        count_if("is_altered").alias("n_altered"),
        F.max(gap_ms).alias("max_gap_ms"),
    )
