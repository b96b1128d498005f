"""Maintain a table of all-time totals per hashtag from the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    max_by,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.occurrences import with_tags
from tagtide.streaming.ledger import ChangeLog
from tagtide.streaming.runtime import start

_SCHEMA = (
    "tag string, volume bigint, n_statuses bigint, activeness bigint, "
    "first_received_at timestamp_ntz, last_received_at timestamp_ntz"
)


def start_tag_totals(
    statuses: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the totals of the tags updated in each batch into the table at ``output``.

    Running totals are held in Spark's state store. The table receives totals rather than increments, so
    batch retries are idempotent. Read the table with ``read_tag_totals``.
    """
    tags, position = col("tags"), col("position")
    totals = (
        with_tags(statuses)
        .withColumn("tags", sort_array(tags))
        .select("*", posexplode_outer(tags).alias("position", "tag"))
        .filter(col("tag").isNotNull())
        .groupBy("tag")
        .agg(
            count("*").alias("volume"),
            count_if(~get(tags, position - 1).eqNullSafe(col("tag"))).alias(
                "n_statuses"
            ),
            F.sum("n_tags").alias("activeness"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    change_log = _open_change_log(statuses.sparkSession, output)
    return start(
        totals,
        lambda batch: change_log.add(batch.number, batch.rows),
        checkpoint,
        every,
        "update",
    )


def read_tag_totals(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``start_tag_totals``, with one row per tag."""
    return _open_change_log(spark, table).read()


def _open_change_log(spark: SparkSession, path: str) -> ChangeLog:
    def get_latest_totals(totals: DataFrame) -> DataFrame:
        return (
            totals.groupBy("tag")
            .agg(max_by(struct("*"), "volume").alias("row"))
            .select("row.*")
        )

    return ChangeLog(spark, path, _SCHEMA, get_latest_totals)
