"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the planner its
true size instead of an estimate.
"""

import atexit
import itertools
import logging
import shutil
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.files import OwnedFolders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)

_LOCAL_MASTERS = ("local", "local-cluster")
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIN_CLEANUP_INTERVAL = 2
_MAX_CLEANUP_FRACTION = 0.05
_temporary_folders: ContextVar[OwnedFolders | None] = ContextVar(
    "temporary_folders", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one, deleted at exit."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] not in _LOCAL_MASTERS:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tagtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique folder path in this Spark application's scratch space."""
    app_id = spark.sparkContext.applicationId
    folder = f"{scratch_root(spark)}/tagtide-{app_id}/{name}-{uuid.uuid4().hex}"
    owned_folders = _temporary_folders.get()
    return owned_folders.claim(folder) if owned_folders else folder


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Write out any results before then."""
    owned_folders = OwnedFolders(spark)
    token = _temporary_folders.set(owned_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        owned_folders.release()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they can be reused without recomputation."""
    return _write_and_read(rows, work_dir(rows.sparkSession, name))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in this block as soon as the query finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, name: str, job: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Materialize the result of ``job(*args)`` and delete its intermediate tables and shuffle files."""
    folder = work_dir(spark, name)
    with temporary_tables(spark), short_lived_shuffles(spark):
        return _write_and_read(job(*args), folder)


@contextmanager
def sweeping(spark: SparkSession) -> Iterator[None]:
    """Trigger JVM garbage collection every few seconds in this block, so Spark deletes the files of unused RDDs.

    Spark only detects unused RDDs on garbage collection. ``spark.cleaner.periodicGC.interval`` serves the same
    purpose, but it defaults to 30 minutes and cannot be changed in a running session.
    """
    run_gc = spark._jvm.System.gc
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        interval = _MIN_CLEANUP_INTERVAL
        while not stop_event.wait(interval):
            start_time = time.monotonic()
            run_gc()
            interval = max(
                _MIN_CLEANUP_INTERVAL,
                (time.monotonic() - start_time) / _MAX_CLEANUP_FRACTION,
            )

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the two most recent checkpoints."""

    def __init__(self, spark: SparkSession, name: str):
        self._name = name
        self._folders = OwnedFolders(spark)
        self._numbers = itertools.count(1)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the next checkpoint and return a DataFrame that reads from it."""
        checkpointed = _write_and_read(
            rows, self._folders.claim(work_dir(rows.sparkSession, self._name))
        )
        self._folders.release(keep=2)
        _log.info("%s: step %d is saved", self._name, next(self._numbers))
        return checkpointed


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
