"""SparkSession builders for the CLI and scripts. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_FS_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming and iterative jobs build the same plans repeatedly. These settings let them reuse generated
    # code and skip recording a Python call site for every column expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tagtide",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Start a session in UTC. Sizing and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_live_session(
    app_name: str = "tagtide",
    master: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a session for a streaming job, defaulting to one shuffle partition per four cores.

    Each partition commits its state in every micro-batch, so Spark's default of 200 would far exceed the
    trigger interval. The partition count is fixed when a job first starts on its checkpoint.
    """
    spark = build_session(app_name, master, settings)
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING,
            max(spark.sparkContext.defaultParallelism // 4, 1),
        )
    if (
        spark.sparkContext.master.partition("[")[0] == "local"
        and spark.conf.get(_FILE_MANAGER_SETTING, None) is None
    ):
        spark.conf.set(_FILE_MANAGER_SETTING, _FS_FILE_MANAGER_CLASS)
    return spark
