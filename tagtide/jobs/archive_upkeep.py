"""Archive maintenance: backfills, compaction, deletions and consolidation of captures.

Every job is idempotent: rerunning it after a failure or a success produces the same rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tagtide.operators.skew import lookup
from tagtide.sources import archive, files, tables
from tagtide.sources.partitioned import (
    replace_partitions,
    rewrite_partitions,
    filter_affected_partitions,
)
from tagtide.sources.scratch import materialize

BACKFILL_PREFIX = "created"
UNDATED_PREFIX = "undated"
ROWS_PER_RANGE = 1_000_000

_CONSOLIDATED_SCHEMA = f"{tables.STATUSES}, action string, id_range string"


def backfill(statuses: DataFrame, root: str, prefix: str = BACKFILL_PREFIX) -> None:
    """Partition statuses into archive folders by creation time, so late-arriving rows land in the right folder.

    Only the folders that these statuses cover are overwritten. Statuses without a creation time are
    partitioned by arrival time into separate folders with the prefix ``undated``.
    """
    folder = coalesce(
        archive.folder_name(prefix, "created_at"),
        archive.folder_name(UNDATED_PREFIX, "received_at"),
    )
    archive.write_archive(
        statuses.withColumn("folder", folder), root, part=f"backfill-{prefix}"
    )


def compact(
    spark: SparkSession,
    root: str,
    pattern: str,
    target: str,
    file_bytes: int = 128 << 20,
) -> None:
    """Compact the matching folders into the archive at ``target``, as files of about ``file_bytes``.

    A capture adds a partition to a folder on every micro-batch, and the resulting small files are slow to
    list and read. The source files are left in place for their owner to delete.
    """
    if target.rstrip("/") == root.rstrip("/"):
        raise ValueError(
            "compact into another archive, or every status would be stored twice"
        )
    statuses = archive.read_archive(spark, root, pattern)
    if statuses.isEmpty():
        return
    n_output_files = least("n_files", ceil(col("n_bytes") / file_bytes))
    salted = statuses.withColumn(
        "draw", xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    (
        lookup(salted, compute_folder_file_stats(statuses), ["folder"])
        .repartition("folder", pmod("draw", n_output_files))
        .select(statuses.columns)
        .withColumn("part", lit("compacted"))
        .write.partitionBy(*archive.PARTITION_COLUMNS)
        .option("partitionOverwriteMode", "dynamic")
        .parquet(target, mode="overwrite")
    )


def compute_folder_file_stats(archived: DataFrame) -> DataFrame:
    """Compute ``n_files`` and ``n_bytes`` for each ``folder`` in the result of ``read_archive``."""
    if archived.isEmpty():
        return files.empty_dataframe(
            archived.sparkSession, "folder string, n_files long, n_bytes long"
        )
    file_sizes = archived.select(
        "folder", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return file_sizes.groupBy("folder").agg(
        count("*").alias("n_files"), F.sum("file_size").alias("n_bytes")
    )


def apply_deletions(root: str, deletions: DataFrame) -> None:
    """Delete every archived copy of the statuses listed in ``deletions``.

    An ID-only scan finds the partitions that contain those statuses, and only those partitions are rewritten.
    """
    spark = deletions.sparkSession
    partition_cols = list(archive.PARTITION_COLUMNS)
    deleted_ids = deletions.select("status_id", lit(True).alias("withdrawn")).distinct()

    def build_remaining_rows() -> DataFrame:
        archived = archive.read_archive(spark, root)
        affected_partitions = materialize(
            lookup(archived, deleted_ids, ["status_id"], "left")
            .groupBy(partition_cols)
            .agg(count("*").alias("n_rows"), count("withdrawn").alias("n_withdrawn"))
            .filter("n_withdrawn > 0"),
            "affected-parts",
        )
        remaining = (
            filter_affected_partitions(archived, affected_partitions, "folder")
            .transform(lookup, affected_partitions, partition_cols, "semi")
            .transform(lookup, deleted_ids, ["status_id"], "anti")
        )
        # Only partitions that receive rows are overwritten, so emptied ones get a placeholder row that readers skip.
        placeholders = affected_partitions.filter("n_withdrawn = n_rows").select(
            partition_cols
        )
        return remaining.unionByName(placeholders, allowMissingColumns=True)

    rewrite_partitions(spark, root, partition_cols, build_remaining_rows)


def consolidate(
    archived: DataFrame, table: str, rows_per_range: int = ROWS_PER_RANGE
) -> None:
    """Deduplicate the archive into a new table with one row per status and ``action`` set to "kept".

    Duplicates are ordered by ``folder`` descending, then by ``created_at``, ``screen_name`` and ``text``
    ascending with nulls last, and the first is kept.
    """
    if files.exists(archived.sparkSession, f"{table}/id_range=*"):
        raise FileExistsError(f"{table} already holds a table; merge into it instead")
    fields = ["created_at", "screen_name", "text"]
    nulls_last_keys = [
        key for name in fields for key in (isnull(name).alias(f"no_{name}"), col(name))
    ]
    deduplicated = (
        archived.groupBy("status_id", "folder")
        .agg(F.min(struct(*nulls_last_keys)).alias("copy"))
        .groupBy("status_id")
        .agg(max_by("copy", "folder").alias("copy"))
        .select(
            "status_id",
            *[f"copy.{name}" for name in fields],
            lit("kept").alias("action"),
        )
    )
    replace_partitions(
        _assign_new_id_ranges(deduplicated, archived.count() // rows_per_range + 1),
        table,
        ["id_range"],
    )


def merge_statuses(
    table: str, statuses: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> None:
    """Upsert the most recently received record for each status into a consolidated table.

    A record replaces the entire existing row, unless that row was received at the same time or later. Its
    ``action`` is "updated" if the status was in the archive and "inserted" otherwise.

    The table is partitioned into narrow ID ranges. An ID scan finds the partitions with changed rows, and only
    those are rewritten. New statuses are written to new partitions.
    """
    spark = statuses.sparkSession
    record = struct("created_at", "received_at", "screen_name", "text")
    latest = statuses.groupBy("status_id").agg(
        max_by(record, "received_at").alias("delivery")
    )

    def build_merged_rows() -> DataFrame:
        existing = _read_table(spark, table)
        min_id, max_id = statuses.agg(F.min("status_id"), F.max("status_id")).first()
        existing_in_range = existing.filter(col("status_id").between(min_id, max_id))
        is_newer = col("received_at").isNull() | (
            col("delivery.received_at") > col("received_at")
        )
        action = when(col("action") == "kept", "updated").otherwise(
            coalesce("action", lit("inserted"))
        )
        changes = materialize(
            latest.join(existing_in_range, "status_id", "left")
            .filter(is_newer)
            .select("status_id", "delivery.*", action.alias("action"), "id_range"),
            "changes",
        )
        updates = changes.dropna(subset="id_range")
        inserts = changes.filter("id_range IS NULL")
        unchanged = filter_affected_partitions(existing, updates, "id_range").join(
            updates, "status_id", "anti"
        )
        inserts = _assign_new_id_ranges(inserts, inserts.count() // rows_per_range + 1)
        return unchanged.unionByName(updates).unionByName(inserts)

    rewrite_partitions(spark, table, ["id_range"], build_merged_rows)


def read_consolidated(spark: SparkSession, table: str) -> DataFrame:
    """Read the consolidated table: one row per status, with the last ``action`` applied to it."""
    return _read_table(spark, table).drop("received_at", "id_range")


def _read_table(spark: SparkSession, table: str) -> DataFrame:
    return files.read_parquet_or_empty(spark, table, _CONSOLIDATED_SCHEMA)


def _assign_new_id_ranges(statuses: DataFrame, n_ranges: int) -> DataFrame:
    """Range-partition statuses by ID, so that a merge touches few partitions when IDs increase over time."""
    id_range = concat_ws("-", lit(uuid.uuid4().hex), spark_partition_id())
    return materialize(
        statuses.repartitionByRange(n_ranges, "status_id").withColumn(
            "id_range", id_range
        ),
        "ranges",
    )
