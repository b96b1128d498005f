"""Alert on accounts whose posting rate reaches a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.aggregates import sum_columns
from tagtide.functions.clock import MICROS_PER_SECOND, MINUTE, from_epoch_micros
from tagtide.operators.load import count_account_arrivals, compute_trailing_load
from tagtide.operators.skew import lookup
from tagtide.streaming.runtime import MicroBatch, start

FLOOD_THRESHOLD = 10


def start_flood_alerts(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    threshold: int = FLOOD_THRESHOLD,
    seconds: int = MINUTE,
    pause: int = 10 * MINUTE,
) -> StreamingQuery:
    """Alert when an account reaches ``threshold`` statuses in ``seconds``, with a cooldown of ``pause`` seconds.

    Keyed state would cause skew by sending every status of a flooding account to one task. Instead, the
    trailing load is computed across the cluster from counts per timestamp. The state between batches holds
    the counts for the last ``seconds`` and the alerts that are still in cooldown.
    """
    instant = col("instant")

    def process_batch(batch: MicroBatch) -> None:
        start_micros, end_micros = batch.completed_span()
        new_counts = count_account_arrivals(batch.rows)
        recent_counts = batch.kept("instants", new_counts.schema).filter(
            instant > start_micros - seconds * MICROS_PER_SECOND
        )
        counts = (
            recent_counts.union(new_counts)
            .groupBy("screen_name", instant)
            .agg(*sum_columns("n"))
        )
        candidates = compute_trailing_load(
            batch.keep("instants", counts), seconds
        ).filter(
            instant.between(start_micros, end_micros - 1) & (col("load") >= threshold)
        )
        cooldown_alerts = batch.kept("alerts", candidates.schema).filter(
            instant > start_micros - pause * MICROS_PER_SECOND
        )
        alerts = (
            batch.keep(
                "alerts",
                _throttle_alerts(
                    batch, candidates, cooldown_alerts, pause * MICROS_PER_SECOND
                ),
            )
            .filter(instant >= start_micros)
            .select("screen_name", from_epoch_micros(instant), "load")
        )
        batch.publish(alerts.toDF("screen_name", "alert_at", "n_statuses"), output)

    return start(
        statuses.select("screen_name", "received_at"), process_batch, checkpoint, every
    )


def _throttle_alerts(
    batch: MicroBatch,
    candidates: DataFrame,
    cooldown_alerts: DataFrame,
    cooldown_micros: int,
) -> DataFrame:
    """Return ``cooldown_alerts`` plus each candidate at least ``cooldown_micros`` after its account's last alert.

    Each alert depends on the previous one, so each iteration finds the next alert for all accounts at once.
    A min aggregation means no task needs all of an account's rows. A batch shorter than the cooldown takes
    one iteration.
    """

    def find_next_alerts(previous_alerts: DataFrame, join_type: str) -> DataFrame:
        cooldown_ends = previous_alerts.groupBy("screen_name").agg(
            (F.max("instant") + max(cooldown_micros, 1)).alias("resumes")
        )
        eligible = lookup(candidates, cooldown_ends, ["screen_name"], join_type).filter(
            "instant >= coalesce(resumes, instant)"
        )
        earliest_values = (
            min_by(name, "instant").alias(name)
            for name in candidates.drop("screen_name").columns
        )
        return batch.hold(eligible.groupBy("screen_name").agg(*earliest_values))

    candidates = batch.hold(candidates)
    alerts = cooldown_alerts
    new_alerts = find_next_alerts(cooldown_alerts, "left")
    while not new_alerts.isEmpty():
        alerts = alerts.unionByName(new_alerts)
        new_alerts = find_next_alerts(new_alerts, "inner")
    return alerts
