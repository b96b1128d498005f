"""Forecast each active hashtag's volume in the next minute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, greatest, least, lit, log1p, signum

from tagtide.functions.aggregates import sum_if
from tagtide.functions.clock import MINUTE, slot_index, slot_start
from tagtide.models.linear import fit_linear_regression
from tagtide.operators.occurrences import count_tags_per_minute
from tagtide.operators.skew import lookup
from tagtide.operators.windows import aggregate_sliding_windows
from tagtide.sources.scratch import materialize

HISTORY_MINUTES = 10
MIN_RECENT_VOLUME = 5


def forecast_volumes(statuses: DataFrame, test_minutes: int = 30) -> DataFrame:
    """Train on all but the last ``test_minutes`` and return one-step-ahead forecasts for those minutes.

    A tag is active if it occurred at least ``MIN_RECENT_VOLUME`` times in the previous ten minutes. The model
    is linear in log volumes. Minutes with no tags at all are treated as outages and excluded from training,
    since they carry no information about any tag.
    """
    last_minute = statuses.agg(F.max(slot_index("received_at", MINUTE))).first()[0] or 0
    volumes = count_tags_per_minute(statuses, "received_at")
    panes = materialize(volumes.withColumnRenamed("minute", "pane"), "minutes")
    age = col("window") - col("pane")
    volume = sum_if(age == 0, "volume")
    history = array(
        *[sum_if(age == lag, "volume") for lag in range(1, HISTORY_MINUTES + 1)]
    )
    examples = materialize(
        aggregate_sliding_windows(
            panes,
            ["tag"],
            HISTORY_MINUTES + 1,
            volume.alias("volume"),
            history.alias("history"),
        ).filter(
            (sum(_recent_volumes(HISTORY_MINUTES)) >= MIN_RECENT_VOLUME)
            & (col("window") <= last_minute)
        ),
        "examples",
    )
    is_test = col("window") > last_minute - test_minutes
    observed_minutes = panes.select(col("pane").alias("window")).distinct()
    training = lookup(examples.filter(~is_test), observed_minutes, ["window"], "semi")
    log_forecast = fit_linear_regression(
        training, _build_features(), log1p("volume"), fallback=_log_mean_volume(3)
    )
    return examples.filter(is_test).select(
        slot_start("window", MINUTE).alias("minute_start"),
        "tag",
        "volume",
        col("history")[0].alias("previous_volume"),
        expm1(greatest(log_forecast, lit(0.0))).alias("forecast"),
    )


def _recent_volumes(minutes: int) -> list[Column]:
    return [col("history")[index] for index in range(minutes)]


def _log_mean_volume(minutes: int) -> Column:
    return log1p(sum(_recent_volumes(minutes)) / minutes)


def _build_features() -> list[Column]:
    """Build volume and activity features. The last minute is more predictive for steady tags than for bursty ones."""
    volumes = _recent_volumes(HISTORY_MINUTES)
    active_ratio = sum(signum(volume) for volume in volumes) / HISTORY_MINUTES
    log_means = [_log_mean_volume(minutes) for minutes in (1, 2, 3, 5, HISTORY_MINUTES)]
    log_mins = [log1p(least(*_recent_volumes(minutes))) for minutes in (2, 3)]
    log_max = log1p(greatest(*volumes))
    return [
        *log_means,
        *log_mins,
        active_ratio,
        active_ratio * log_means[0],
        active_ratio * log_means[-1],
        log_max,
    ]
