"""A log-structured table for streaming jobs, whose update cost scales with the changes rather than the history.

Each micro-batch appends an entry with its changes. Every 16th entry compacts the previous 15, every 256th the
previous 255, and so on. A row is therefore rewritten only a few times, and a read merges at most a few dozen
entries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources import files
from tagtide.sources.scratch import materialize

_COMPACTION_FAN_IN = 16


class ChangeLog:
    """A change log stored under ``folder`` and owned by a single checkpoint.

    ``fold`` is the compaction function: it reduces any rows of ``schema`` to the smallest equivalent set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._fold = fold
        self._written = files.OwnedFolders(spark)

    def add(self, batch_id: int, changes: DataFrame) -> None:
        """Append the changes of a micro-batch. A retried batch overwrites its own entry."""
        entry_id = batch_id + 1
        if batch_id == 0 and self._latest() > entry_id:
            raise FileExistsError(f"{self._folder} belongs to another checkpoint")
        ids_to_compact = [
            previous_id
            for previous_id in _entries(batch_id)
            if previous_id > entry_id - _count_batches(entry_id)
        ]
        entry_df = (
            self._fold(self._rows(ids_to_compact).unionByName(changes))
            if ids_to_compact
            else changes
        )
        entry_df.write.parquet(
            self._written.claim(self._path(entry_id)), mode="overwrite"
        )
        retained_ids = {
            retained_id
            for age in range(_COMPACTION_FAN_IN)
            for retained_id in _entries(entry_id - age)
        }
        self._written.release_all_but(set(map(self._path, retained_ids)))

    def add_and_read(self, batch_id: int, changes: DataFrame) -> DataFrame:
        """Append ``changes`` and read them back, materializing them separately if this batch triggers compaction."""
        if _count_batches(batch_id + 1) == 1:
            self.add(batch_id, changes)
            return self._rows([batch_id + 1])
        materialized_changes = materialize(changes, "changes")
        self.add(batch_id, materialized_changes)
        return materialized_changes

    def before(self, batch_id: int) -> DataFrame:
        """Return the changes of all micro-batches before ``batch_id``, without merging them."""
        return self._rows(_entries(batch_id))

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the latest committed entry."""
        return self._fold(self.before(self._latest()))

    def _latest(self) -> int:
        entry_ids = sorted(
            map(int, filter(str.isdigit, files.list_names(self._spark, self._folder))),
            reverse=True,
        )
        return next(
            (
                entry_id
                for entry_id in entry_ids
                if files.exists(self._spark, f"{self._path(entry_id)}/_SUCCESS")
            ),
            0,
        )

    def _rows(self, entry_ids: list[int]) -> DataFrame:
        if not entry_ids:
            return files.empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._path, entry_ids)
        )

    def _path(self, entry_id: int) -> str:
        return f"{self._folder}/{entry_id}"


def _count_batches(entry_id: int) -> int:
    """Return the number of micro-batches that an entry covers."""
    return (
        1
        if entry_id % _COMPACTION_FAN_IN
        else _COMPACTION_FAN_IN * _count_batches(entry_id // _COMPACTION_FAN_IN)
    )


def _entries(n_batches: int) -> list[int]:
    """Return the IDs of the entries that together cover the first ``n_batches`` micro-batches."""
    return (
        [n_batches, *_entries(n_batches - _count_batches(n_batches))]
        if n_batches > 0
        else []
    )
