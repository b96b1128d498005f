"""Test the archive and other stored tables: which partitions a run touches, and that reruns are idempotent."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tagtide.analytics.estimates import estimate_reach
from tagtide.jobs import archive_upkeep, retention, summaries, volume_table
from tagtide.jobs.replay import replay_archive
from tagtide.plans.archive import archive_compaction
from tagtide.sources import partitioned, tables
from tagtide.sources.archive import folder_name, read_archive, write_archive
from tests.made_up import (
    Status,
    timestamp_at,
    create_df,
    make_statuses,
    collect_sorted_rows,
)


def create_archive_df(spark, *entries):
    """Create an archive DataFrame from (status_id, folder, text) tuples."""
    rows = [
        (status_id, folder, timestamp_at(status_id), "ann", text)
        for status_id, folder, text in entries
    ]
    return create_df(spark, rows, "archived_statuses")


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "table")


def test_glob_pattern_reads_only_matching_folders(spark, root):
    archive_df = create_archive_df(
        spark, (1, "capture-1", ""), (2, "capture-b-1", ""), (3, "capture_old-1", "")
    )
    write_archive(archive_df, root)
    for path in list_parquet_files(f"{root}/folder=capture_old-1"):
        path.write_text("made-up damage that would fail any read")
    assert collect_sorted_rows(read_archive(spark, root, "capture-*"), "folder") == [
        ("capture-1",),
        ("capture-b-1",),
    ]
    assert collect_sorted_rows(read_archive(spark, root, "absent-*")) == []


def test_folder_prefix_rejects_glob_characters(spark):
    with pytest.raises(ValueError, match="prefix"):
        folder_name("a*/b", "received_at")


def test_replay_writes_report_and_fails_if_output_exists(spark, root, tmp_path):
    write_archive(
        create_archive_df(spark, (1, "capture-1", "#a #b #b"), (2, "trial-1", "#c")),
        root,
    )
    replay_archive(spark, root, "capture-*", str(tmp_path / "out"))
    expected_lines = [
        "Popular topics in last 10 seconds (2 total):",
        "#b (2 tweets)",
        "#a (1 tweets)",
    ]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out/report"))) == [
        (tick, line_number, line)
        for tick in range(1, 11)
        for line_number, line in enumerate(expected_lines, 1)
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        replay_archive(spark, root, "capture-*", str(tmp_path / "out"))


def test_backfill_overwrites_its_intervals_and_stores_undated_rows_separately(
    spark, root
):
    initial_rows = make_statuses((0, "ann", "early"), (600, "ann", "replaced")) + [
        Status(9, None, timestamp_at(0), "bo", "undated")
    ]
    archive_upkeep.backfill(create_df(spark, initial_rows), root)
    archive_upkeep.backfill(create_df(spark, initial_rows), root)
    archive_upkeep.backfill(create_df(spark, make_statuses((1199, "cy", "new"))), root)
    assert collect_sorted_rows(read_archive(spark, root), "folder", "text") == [
        ("created-1710036600000", "early"),
        ("created-1710037200000", "new"),
        ("undated-1710036600000", "undated"),
    ]


def test_deletions_rewrite_only_affected_partitions_and_can_empty_one(spark, root):
    archive_df = create_archive_df(
        spark,
        (1, "a", "gone"),
        (2, "a", "kept"),
        (1, "b", "gone"),
        (1, "b", "gone"),
        (3, "c", "kept"),
    )
    deletion_notices = create_df(
        spark,
        [(1, timestamp_at(0)), (1, timestamp_at(5)), (99, timestamp_at(0))],
        "deletion_notices",
    )
    write_archive(archive_df, root)
    unaffected_files = list_parquet_files(f"{root}/folder=c")

    archive_upkeep.apply_deletions(root, deletion_notices)
    files_after_first_run = list_parquet_files(root)
    archive_upkeep.apply_deletions(root, deletion_notices)

    assert collect_sorted_rows(read_archive(spark, root), "status_id", "folder") == [
        (2, "a"),
        (3, "c"),
    ]
    assert unaffected_files < files_after_first_run == list_parquet_files(root)
    assert ("gone",) not in collect_sorted_rows(
        spark.read.parquet(*map(str, files_after_first_run)), "text"
    )


def test_merge_is_idempotent_and_ignores_stale_records(spark, root):
    archive_df = create_archive_df(
        spark, (1, "a", "old"), (3, "a", "a"), (3, "b", None), (3, "b", "z")
    )
    archive_upkeep.consolidate(archive_df, root)
    live_df = create_df(spark, make_statuses((10, None, None), (10, "bo", "live")))
    for statuses in (
        live_df,
        live_df,
        create_df(spark, make_statuses((9, "cy", "stale"), (9, "cy", "stale"))),
    ):
        archive_upkeep.merge_statuses(root, statuses)
        assert collect_sorted_rows(
            archive_upkeep.read_consolidated(spark, root), "status_id", "text", "action"
        ) == [
            (1, None, "updated"),
            (2, "live", "inserted"),
            (3, "z", "kept"),
        ]
    with pytest.raises(FileExistsError):
        archive_upkeep.consolidate(create_archive_df(spark), root)


def test_small_merge_rewrites_only_affected_range_partition(spark, root):
    archive_upkeep.consolidate(
        create_archive_df(spark, *[(n, "a", "old") for n in range(2, 2002)]), root, 100
    )
    original_files = list_parquet_files(root)
    archive_upkeep.merge_statuses(
        root,
        create_df(spark, make_statuses((0, "ann", "added"), (0, "ann", "changed"))),
    )
    new_files = list_parquet_files(root) - original_files

    assert (
        len(original_files) > 15 and len(original_files - list_parquet_files(root)) == 1
    )
    assert spark.read.parquet(*map(str, new_files)).count() < 200
    assert archive_upkeep.read_consolidated(spark, root).count() == 2001


def test_volume_repair_is_idempotent(spark, root):
    statuses = create_df(
        spark,
        make_statuses((0, "ann", "#a #b"))
        + [Status(2, timestamp_at(0), timestamp_at(500), "bo", "#a #c")],
    )
    volume_table.store_on_time_volumes(statuses, root)
    for _ in range(2):
        volume_table.repair_volumes(statuses, root)
    repaired_volumes = volume_table.read_volumes(spark, root)
    assert collect_sorted_rows(
        repaired_volumes, "tag", "volume", "late_volume", "action"
    ) == sorted(
        [("#a", 2, 1, "updated"), ("#b", 1, 0, "kept"), ("#c", 1, 1, "inserted")] * 15
    )


def test_upsert_completes_interrupted_partition_swap(spark, root, monkeypatch):
    def upsert(*rows):
        changes = spark.createDataFrame(rows, "key string, n int, bucket int")
        partitioned.upsert(changes, root, "key", "bucket")

    def fail_after_deleting_old_files(*_):
        for path in list_parquet_files(f"{root}/bucket=0"):
            path.unlink()
        raise OSError("made-up crash")

    upsert(("a", 1, 0), ("b", 1, 0))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(partitioned, "replace_partitions", fail_after_deleting_old_files)
        upsert(("b", 2, 0))
    upsert(("c", 1, 1))
    assert collect_sorted_rows(spark.read.parquet(root)) == [
        ("a", 1, 0),
        ("b", 2, 0),
        ("c", 1, 1),
    ]
    assert len(list(Path(root).glob("_pending*"))) == 1


def test_history_overwrites_only_days_present_in_input(spark, root):
    for second, text in ((0, "#old"), (86400, "#replaced"), (86400, "#new")):
        summaries.store_history(
            create_df(spark, make_statuses((second, "ann", text))), root
        )
    daily_history = summaries.read_history(spark, root).filter("grain = 'day'")
    assert collect_sorted_rows(daily_history, "tag") == [("#new",), ("#old",)]


def test_folder_sketches_from_different_runs_merge(spark, root):
    summaries.store_folder_sketches(
        create_archive_df(spark, (1, "c-1", "#a #b"), (2, "c-2", "#stale")), root
    )
    summaries.store_folder_sketches(
        create_archive_df(spark, (2, "c-2", "#b"), (3, "c-2", "#c")), root
    )
    assert collect_sorted_rows(
        estimate_reach(summaries.read_folder_sketches(spark, root))
    ) == [(3, 3, 1)]


def test_compaction_preserves_rows_and_writes_one_part_per_small_folder(spark, odd_dir):
    original_df = tables.archived_statuses(spark, odd_dir)
    compacted_df = archive_compaction(spark, odd_dir)
    assert (
        compacted_df.select(original_df.columns).exceptAll(original_df).isEmpty()
        and compacted_df.count() == original_df.count()
    )
    assert compacted_df.filter("parts_before < 2 OR parts_after <> 1").isEmpty()


def test_retention_rerun_after_partial_deletion_counts_each_occurrence_once(
    spark, root, tmp_path
):
    week_ms = 7 * 86_400_000
    history_path = str(tmp_path / "history")
    write_archive(
        create_archive_df(
            spark, (1, "c-0", "#a #a"), (2, "c-1", "#a"), (3, f"c-{week_ms + 1}", "#b")
        ),
        root,
    )
    write_archive(
        create_archive_df(
            spark, (4, "c-0", "#a"), (5, "d-0", None), (6, "undated", "#a")
        ),
        root,
        part="more",
    )
    retention.retire_folders(spark, root, history_path)
    for path in list_parquet_files(f"{root}/folder=c-0/part=more"):
        path.unlink()
    retention.retire_folders(spark, root, history_path)

    assert collect_sorted_rows(retention.read_retired_folders(spark, history_path)) == [
        ("c-0",),
        ("d-0",),
    ]
    volumes = retention.read_daily_volumes(spark, root, history_path)
    assert collect_sorted_rows(volumes, "tag", "expired_volume", "kept_volume") == [
        ("#a", 3, 2),
        ("#b", 0, 1),
    ]
