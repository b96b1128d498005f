"""Detect and announce hashtags that are not in the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number
from pyspark.sql.streaming import StreamingQuery

from tagtide.operators.occurrences import explode_tags
from tagtide.sources import files
from tagtide.streaming.ledger import ChangeLog
from tagtide.streaming.runtime import MicroBatch, start

_ADOPTIONS_SCHEMA = "tag string, screen_name string, received_at timestamp_ntz"


def start_new_tags(
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    archived: DataFrame,
    every: str | None = None,
    min_users: int = 3,
) -> StreamingQuery:
    """Publish each tag that is not in ``archived`` once, as soon as ``min_users`` accounts have used it.

    A snapshot of the archive's tags is taken on the first run and stored with the checkpoint, along with
    the first ``min_users`` accounts to use each new tag.
    """
    spark = statuses.sparkSession
    known_tags_path = f"{checkpoint}/known-tags"
    if not files.exists(spark, f"{known_tags_path}/_SUCCESS"):
        explode_tags(archived).select("tag").distinct().write.parquet(
            known_tags_path, mode="overwrite"
        )
    known_tags = spark.read.schema("tag string").parquet(known_tags_path)
    adoptions_log = ChangeLog(
        spark,
        f"{checkpoint}/adoptions",
        _ADOPTIONS_SCHEMA,
        lambda uses: _get_earliest_adoptions(uses, min_users),
    )

    def get_qualifying_tags(earliest_adoptions: DataFrame) -> DataFrame:
        time_bounds = F.min("received_at").alias("first_received_at"), F.max(
            "received_at"
        ).alias("announced_at")
        return (
            earliest_adoptions.groupBy("tag")
            .agg(*time_bounds, count("*").alias("n"))
            .filter(f"n = {min_users}")
            .drop("n")
        )

    def process_batch(batch: MicroBatch) -> None:
        new_adoptions = batch.hold(
            _get_earliest_adoptions(batch.rows, min_users).join(
                known_tags, "tag", "anti"
            )
        )
        previous_adoptions = _get_earliest_adoptions(
            adoptions_log.before(batch.number).join(new_adoptions, "tag", "semi"),
            min_users,
        )
        unannounced = new_adoptions.join(
            get_qualifying_tags(previous_adoptions), "tag", "anti"
        )
        pending_adoptions = previous_adoptions.join(unannounced, "tag", "semi")
        batch.publish(
            get_qualifying_tags(
                _get_earliest_adoptions(pending_adoptions.union(unannounced), min_users)
            ),
            output,
        )
        adoptions_log.add(batch.number, unannounced)

    uses = explode_tags(statuses.filter(col("screen_name").isNotNull()))
    return start(
        uses.select("tag", "screen_name", "received_at"),
        process_batch,
        checkpoint,
        every,
    )


def _get_earliest_adoptions(uses: DataFrame, n_users: int) -> DataFrame:
    """Return the first use by each of a tag's first ``n_users`` accounts.

    The rank limit is applied within each partition before the shuffle.
    """
    first_uses = uses.groupBy("tag", "screen_name").agg(
        F.min("received_at").alias("received_at")
    )
    adoption_rank = row_number().over(
        Window.partitionBy("tag").orderBy("received_at", "screen_name")
    )
    return (
        first_uses.withColumn("place", adoption_rank)
        .filter(col("place") <= n_users)
        .drop("place")
    )
