"""Start streaming jobs and write their micro-batch output idempotently."""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagtide.analytics.reports import print_lines
from tagtide.functions.clock import MICROS_PER_SECOND, epoch_micros
from tagtide.sources import files
from tagtide.sources.scratch import temporary_tables, work_dir
from tagtide.streaming.arrival import DISORDER_SETTING, get_watermark_delay_seconds

CONSOLE = "-"

_MIN_TIMESTAMP = -(2**62)
# Spark retains progress for the last 100 micro-batches, which take longer than this interval to run.
_POLL_SECONDS = 30

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MicroBatch:
    """The data and context of one micro-batch, as passed to a job's sink.

    After a failure, Spark retries a micro-batch with the same rows, number, start time and ``watermark``
    (in epoch microseconds). Write paths are derived from this metadata, so a retry overwrites its own
    earlier attempt.

    Consume the ``rows`` of a stateful query exactly once. DataFrames returned by the methods can be reused,
    and are planned with adaptive query execution, which Spark disables inside a stateful query.
    """

    rows: DataFrame
    number: int
    started: datetime
    watermark: int
    spark: SparkSession
    checkpoint: str
    made: Mapping[str, files.OwnedFolders]

    @property
    def label(self) -> str:
        """An identifier for this micro-batch that is unique across checkpoints."""
        return f"{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{self.number:09d}"

    def publish(self, df: DataFrame, output: str) -> DataFrame:
        """Write ``df`` to the table that ``read_output`` reads, and return the written rows."""
        return self._write(
            df, f"{output}/hour={self.started:%Y-%m-%dT%H}/batch={self.label}"
        )

    def report(self, lines: DataFrame, destination: str) -> None:
        """Publish rows with a ``line`` text column, or print them if the destination is ``CONSOLE``."""
        if destination == CONSOLE:
            print_lines(lines)
        else:
            self.publish(lines, destination)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` until the end of this micro-batch, and return the written rows."""
        return self._write(df, work_dir(self.spark, "batch"))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` under the checkpoint as state for later micro-batches, and return the written rows."""
        state_df = self._write(
            df, self.made[name].claim(f"{self.checkpoint}/kept/{name}/{self.number}")
        )
        self.made[name].release(keep=2)
        return state_df

    def kept(self, name: str, schema: StructType | str) -> DataFrame:
        """Load the latest state saved under ``name`` by an earlier micro-batch, or an empty DataFrame if none."""
        state_dir = f"{self.checkpoint}/kept/{name}"
        previous_batch_ids = [
            batch_id
            for batch_id in map(int, files.list_names(self.spark, state_dir))
            if batch_id < self.number
        ]
        if not previous_batch_ids:
            return files.empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{state_dir}/{max(previous_batch_ids)}"
        )

    def mark(self, name: str, initial: int | None = None) -> int | None:
        """Return the high-water mark ``name`` recorded by earlier micro-batches, or ``initial`` if unset.

        Marks are encoded in directory names as ``<batch>=<mark>``.
        """
        marks = [
            entry.split("=")
            for entry in files.list_names(self.spark, f"{self.checkpoint}/marks/{name}")
        ]
        return max(
            (int(mark) for batch_id, mark in marks if int(batch_id) < self.number),
            default=initial,
        )

    def advance(self, name: str, initial: int, target: int) -> tuple[int, int]:
        """Advance the high-water mark ``name`` to ``target`` and return its old and new values.

        The mark starts at ``initial`` and never decreases.
        """
        mark_dir = f"{self.checkpoint}/marks/{name}"
        old_mark = self.mark(name, initial)
        new_mark = max(old_mark, target)
        files.make_folder(
            self.spark,
            self.made[mark_dir].claim(f"{mark_dir}/{self.number}={new_mark}"),
        )
        self.made[mark_dir].release(keep=2)
        return old_mark, new_mark

    def completed_span(self) -> tuple[int, int]:
        """Return the arrival time range ``[start, end)``, in epoch microseconds, that this batch finalizes.

        Ranges of consecutive batches are contiguous. Rows that fall in an earlier range are logged as late.
        """
        arrival_micros = epoch_micros("received_at")
        end_expr = coalesce(
            F.max(arrival_micros)
            - get_watermark_delay_seconds(self.spark) * MICROS_PER_SECOND,
            lit(_MIN_TIMESTAMP),
        )
        end_micros, n_late = self.rows.agg(
            end_expr, count_if(arrival_micros < self.mark("clock", _MIN_TIMESTAMP))
        ).first()
        _warn_of_late_rows(self.number, n_late)
        return self.advance("clock", _MIN_TIMESTAMP, end_micros)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)


def start(
    stream: DataFrame,
    sink: Callable[[MicroBatch], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream`` to ``sink``.

    ``every`` is the trigger interval. If omitted, the query processes all available input and stops.
    """
    spark = stream.sparkSession
    owned_folders = defaultdict(lambda: files.OwnedFolders(spark))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # foreachBatch exposes neither the batch timestamp nor the watermark. Both are on line 2 of the offset log.
        metadata = json.loads(
            files.read_text(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[1]
        )
        started_at = datetime.fromtimestamp(
            metadata["batchTimestampMs"] / 1000, timezone.utc
        )
        with temporary_tables(spark):
            sink(
                MicroBatch(
                    batch_df,
                    batch_id,
                    started_at,
                    metadata["batchWatermarkMs"] * 1000,
                    spark,
                    checkpoint,
                    owned_folders,
                )
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


def monitor_query(query: StreamingQuery) -> int:
    """Wait for ``query`` to terminate, logging and returning the number of rows dropped by its watermark.

    Spark counts rows at the stateful operator, where one row may represent several statuses.
    """
    n_dropped, next_batch_id, terminated = 0, 0, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            n_late = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if n_late and progress.batchId >= next_batch_id:
                _warn_of_late_rows(progress.batchId, n_late)
                n_dropped = n_dropped + n_late
                next_batch_id = progress.batchId + 1
    return n_dropped


def _warn_of_late_rows(batch_id: int, n_late: int) -> None:
    if n_late:
        _log.warning(
            "batch %d: %d rows came too late to count; see %s",
            batch_id,
            n_late,
            DISORDER_SETTING,
        )


def read_output(spark: SparkSession, output: str, hours: str = "*") -> DataFrame:
    """Read the rows published to ``output`` during the UTC ``hours``, a glob such as ``2024-03-01T*``."""
    return spark.read.parquet(f"{output}/hour={hours}", recursiveFileLookup=True)


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
