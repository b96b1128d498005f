"""Replay stored rows through a streaming job, to backfill history or test a change."""

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
)
from tagtide.operators.skew import get_shuffle_partitions
from tagtide.sources import files
from tagtide.sources.inbox import MAX_FILES_SETTING, read_inbox
from tagtide.sources.scratch import temporary_tables, work_dir
from tagtide.streaming.runtime import monitor_query

ROWS_PER_PARTITION = 75_000
FOREVER = 10_000 * 366 * DAY

_MIN_ROWS_PER_PARTITION = 5_000
_MAX_FOLDERS_PER_TASK = 16

_log = logging.getLogger(__name__)


def replay_as_stream(
    job: Callable[..., StreamingQuery],
    *tables: DataFrame,
    silence: int = FOREVER,
    min_instalments: int = 2,
) -> str:
    """Stream ``tables`` through ``job(*streams, output=..., checkpoint=...)`` and return the output path.

    Rows are delivered unchanged and in arrival order, in batches (instalments) small enough to bound the
    job's state. The job stops after each batch and restarts from its checkpoint for the next. To mimic a
    live receiver, the final batch ends with a heartbeat ``silence`` seconds after the last row.

    Each batch is read as a single micro-batch, so no row should be late. Raises ``RuntimeError`` if the
    watermark drops one anyway.
    """
    spark = tables[0].sparkSession
    n_rows = sum(table.count() for table in tables)
    n_batches = max(
        min_instalments,
        math.ceil(n_rows / get_shuffle_partitions(tables[0]) / ROWS_PER_PARTITION),
    )
    n_partitions = _choose_state_partitions(tables[0], n_rows // n_batches)
    boundaries, max_arrival_micros = _compute_batch_boundaries(tables, n_batches)

    playback_dir = work_dir(spark, "playback")
    session = _create_playback_session(spark, n_partitions)
    with temporary_tables(spark):
        rows_per_file = max(
            n_rows // n_batches // n_partitions + 1, _MIN_ROWS_PER_PARTITION
        )
        tables_with_heartbeat = [
            _with_heartbeat(table, max_arrival_micros + silence * MICROS_PER_SECOND)
            for table in tables
        ]
        inboxes = [
            _StagedInbox(session, table, boundaries, rows_per_file)
            for table in tables_with_heartbeat
        ]
        streams = [inbox.stream for inbox in inboxes]
        for batch_index in range(len(boundaries) + 1):
            for inbox in inboxes:
                inbox.deliver(batch_index)
            if n_dropped := monitor_query(
                job(
                    *streams,
                    output=f"{playback_dir}/output",
                    checkpoint=f"{playback_dir}/checkpoint",
                )
            ):
                raise RuntimeError(
                    f"the job dropped {n_dropped} rows of instalment {batch_index + 1} as late"
                )
            _log.info(
                "played instalment %d of %d", batch_index + 1, len(boundaries) + 1
            )
    return f"{playback_dir}/output"


def _create_playback_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Create a session with ``spark``'s config, ``n_partitions`` shuffle partitions and no per-batch file limit."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.unset(MAX_FILES_SETTING)
    return session


class _StagedInbox:
    """Stages a table as batches and feeds them to ``stream`` one at a time through an inbox directory."""

    def __init__(
        self,
        spark: SparkSession,
        table: DataFrame,
        boundaries: Sequence[int],
        rows_per_file: int,
    ):
        self._spark = spark
        self._staged = work_dir(self._spark, "staged")
        self._inbox = work_dir(self._spark, "inbox")
        self._delivered = files.OwnedFolders(self._spark)
        _stage_batches(table, boundaries, rows_per_file, self._staged)
        files.make_folder(self._spark, self._inbox)
        self.stream = read_inbox(self._spark, self._inbox, table.schema)

    def deliver(self, batch_index: int) -> None:
        """Move a staged batch into the inbox. Delete old ones, since every micro-batch lists the whole inbox."""
        staged_path = f"{self._staged}/instalment={batch_index}"
        if files.exists(self._spark, staged_path):
            files.move(
                self._spark,
                staged_path,
                self._delivered.claim(f"{self._inbox}/{batch_index}"),
            )
            self._delivered.release(keep=2)


def _choose_state_partitions(table: DataFrame, rows_per_batch: int) -> int:
    """Choose the number of state partitions from the batch size and the available cores.

    Each partition writes a file per batch, however little data it holds.
    """
    required_partitions = rows_per_batch // ROWS_PER_PARTITION + 1
    max_useful_partitions = rows_per_batch // _MIN_ROWS_PER_PARTITION + 1
    n_cores = table.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(table),
        max(required_partitions, min(max_useful_partitions, n_cores)),
    )


def _compute_batch_boundaries(
    tables: Sequence[DataFrame], n_batches: int
) -> tuple[list[int], int]:
    """Return the arrival times that split the rows into roughly equal batches, and the latest arrival time."""
    arrivals = reduce(
        DataFrame.union, [table.select("received_at") for table in tables]
    )
    arrival_micros = epoch_micros("received_at")
    probabilities = [i / n_batches for i in range(1, n_batches + 1)]
    quantiles = percentile_approx(arrival_micros, probabilities, 100 * n_batches)
    boundaries, max_arrival_micros = arrivals.agg(
        quantiles, F.max(arrival_micros)
    ).first()
    return (sorted(set(boundaries[:-1])), max_arrival_micros) if boundaries else ([], 0)


def _with_heartbeat(table: DataFrame, heartbeat_micros: int) -> DataFrame:
    received_at = from_epoch_micros(lit(heartbeat_micros)).alias("received_at")
    heartbeat = table.sparkSession.range(1, numPartitions=1).select(received_at)
    return table.unionByName(heartbeat, allowMissingColumns=True)


def _stage_batches(
    table: DataFrame, boundaries: Sequence[int], rows_per_file: int, staging_dir: str
) -> None:
    """Write one directory per batch, with a file for each task of the micro-batch that will read it.

    Rows are shuffled only if each task would otherwise write small files to many directories.
    """
    batched_df = (
        table.withColumn("instant", epoch_micros("received_at"))
        .withColumn("instalment", _bisect_right(col("instant"), boundaries))
        .drop("instant")
    )
    if len(boundaries) >= _MAX_FOLDERS_PER_TASK:
        batched_df = batched_df.hint("rebalance", col("instalment"))
    batched_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "instalment"
    ).parquet(staging_dir)


def _bisect_right(value: Column, boundaries: Sequence[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``boundaries`` less than or equal to ``value``."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    left = _bisect_right(value, boundaries[:middle], offset)
    right = _bisect_right(value, boundaries[middle + 1 :], offset + middle + 1)
    return when(value < boundaries[middle], left).otherwise(right)
