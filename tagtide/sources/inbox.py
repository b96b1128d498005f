"""Streaming sources: an *inbox* folder that receivers write Parquet files to, or a Kafka topic.

Rows arrive in ``received_at`` order, to within a few seconds. That column also drives the watermark of
the streaming jobs, so no window would close on an idle stream. A receiver therefore sends *heartbeats*,
rows with only ``received_at`` set, while it is idle and when it shuts down.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.types import StructType

from tagtide.functions.clock import from_instant
from tagtide.sources import tables
from tagtide.sources.feed import statuses_from_feed

KAFKA_SCHEME = "kafka://"
MAX_FILES_SETTING = "spark.tagtide.maxFilesPerBatch"

_OFFSET_BITS = 48


def read_inbox(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Stream the files under ``folder``, oldest first. ``MAX_FILES_SETTING`` caps the files per micro-batch.

    When the cap is set, the files must also have been written in arrival order, as a receiver writes them.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files := spark.conf.get(MAX_FILES_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def read_feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream raw feed messages from an inbox or from ``kafka://host:port/topic``."""
    if source.startswith(KAFKA_SCHEME):
        return read_kafka_feed(spark, *source.removeprefix(KAFKA_SCHEME).split("/", 1))
    return read_inbox(spark, source, tables.FEED_MESSAGES)


def read_status_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stream statuses from an inbox, or from the raw feed at ``kafka://host:port/topic``."""
    if source.startswith(KAFKA_SCHEME):
        return statuses_from_feed(read_feed_stream(spark, source))
    return read_inbox(spark, source, tables.STATUSES)


def send_heartbeat(spark: SparkSession, folder: str, timestamp: datetime) -> None:
    """Write a heartbeat to the inbox to advance arrival time to ``timestamp``. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    received_at = lit(timestamp.isoformat()).cast("timestamp_ntz").alias("received_at")
    spark.range(1, numPartitions=1).select(received_at).write.parquet(
        folder, mode="append"
    )


def read_kafka_feed(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Stream raw feed messages from Kafka. Requires Spark's Kafka connector on the classpath."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    return feed_from_records(spark.readStream.format("kafka").options(**options).load())


def feed_from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages, deriving ``message_id`` from the partition and offset."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        from_instant("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )
