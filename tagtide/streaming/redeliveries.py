"""Deduplicate redelivered statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from tagtide.streaming.runtime import MicroBatch, start


def start_first_deliveries(
    statuses: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish the earliest delivery of each status and drop duplicates, however late they arrive.

    ``dropDuplicates`` would keep an arbitrary row within a batch and send all duplicates of a status to
    one task. Instead, the state counts deliveries per ID, and an ID is new if all of its deliveries are in
    the current batch. The state holds one count per status and never expires, so use the RocksDB state store.
    """
    deliveries = statuses.filter(col("status_id").isNotNull())
    delivery_counts = deliveries.groupBy("status_id").agg(
        count("*").alias("deliveries_ever")
    )
    value_columns = [name for name in statuses.columns if name != "status_id"]

    def process_batch(batch: MicroBatch) -> None:
        deduplicated = batch.rows.groupBy("status_id").agg(
            min_by(struct(*value_columns), "received_at").alias("first"),
            (count("received_at") == F.max("deliveries_ever")).alias("is_new"),
        )
        batch.publish(
            deduplicated.filter("is_new").select("status_id", "first.*"), output
        )

    return start(
        deliveries.unionByName(delivery_counts, allowMissingColumns=True),
        process_batch,
        checkpoint,
        every,
        "update",
    )
