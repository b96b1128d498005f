"""End-to-end CLI tests, from inbox files to output tables and printed reports."""

import pytest

from tagtide.cli import main
from tagtide.jobs import archive_upkeep, summaries, volume_table
from tagtide.plans.catalog import QUERIES
from tagtide.sources.archive import read_archive
from tagtide.sources.inbox import MAX_FILES_SETTING
from tagtide.streaming.runtime import read_output
from tests.made_up import (
    Status,
    timestamp_at,
    generate_edge_case_tables,
    make_statuses,
    collect_sorted_rows,
    write_parquet_file,
)

STATUSES = make_statuses((0, "ann", "show #a #a #b"), (1, "bo", "#b"), (1, "cy", "#b"))


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout lines."""

    def run_command(command: str) -> list[str]:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out.splitlines()

    write_parquet_file(tmp_path / "inbox/0.parquet", STATUSES)
    run_command(f"heartbeat --source @inbox --time {timestamp_at(700).isoformat()}")
    return run_command


def test_live_boards_print_every_window(run):
    lines = run("live-boards --source @inbox --output @out --checkpoint @state")
    assert lines[0] == "Top Volume Hashtags in past 30 seconds (2 total):"
    assert lines[1:3] == ["#b (3 tweets)", "#a (2 tweets)"]
    assert lines[15 * 9 :: 3] == [
        "Top Volume Hashtags in past 30 seconds (0 total):"
    ] * (698 // 2 - 15)
    assert run("live-boards --source @inbox --output @out --checkpoint @state") == []


def test_top_tags_are_published_to_topic(run, spark, tmp_path):
    lines = run(
        "top-tags-to-topic --source @inbox --sink @topic --checkpoint @state --keywords SHOW absent"
    )
    assert lines == [
        f"Popular Hash Votes in last 1 seconds ({total} total):"
        for total in [2] + [0] * 697
    ]
    messages_df = read_output(spark, f"{tmp_path}/topic")
    assert collect_sorted_rows(messages_df, "rank", "topic", "value") == [
        (1, "Hashtag", "#a"),
        (2, "Hashtag", "#b"),
    ]


def test_capture_compact_apply_deletions_and_replay(run, tmp_path):
    write_parquet_file(
        tmp_path / "notices/0.parquet", [(3, timestamp_at(5))], "deletion_notices"
    )
    rates = run("capture --source @inbox --archive @raw --checkpoint @state")
    assert rates == ["Receiving: 0 tweets per minutes"]
    run("compact --archive @raw --output @archive")
    run("apply-deletions --archive @archive --notices @notices")
    lines = run("replay --archive @archive --output @replay")
    assert lines[3:6] == [
        "Popular topics in last 10 seconds (2 total):",
        "#a (2 tweets)",
        "#b (2 tweets)",
    ]
    with pytest.raises(ValueError, match="twice"):
        run("compact --archive @raw --output @raw")


def test_table_commands(run, spark, tmp_path):
    write_parquet_file(
        tmp_path / "old/0.parquet",
        [(1, "capture-1", timestamp_at(0), "ann", "#old")],
        "archived_statuses",
    )
    write_parquet_file(
        tmp_path / "new/0.parquet",
        [*STATUSES, Status(4, timestamp_at(0), timestamp_at(99), "di", "#late")],
    )
    run("import-archive --statuses @old --archive @archive")
    run("backfill --statuses @new --archive @archive")
    run("sketch-folders --archive @archive --table @sketches")
    run("consolidate --archive @archive --table @all")
    run("merge --statuses @new --table @all")
    run("store-volumes --statuses @new --table @volumes")
    run("repair-volumes --statuses @new --table @volumes")
    run("history --statuses @new --table @history")

    assert read_archive(spark, f"{tmp_path}/archive").count() == 5
    assert summaries.read_folder_sketches(spark, f"{tmp_path}/sketches").count() == 2
    assert archive_upkeep.read_consolidated(spark, f"{tmp_path}/all").count() == 4
    assert volume_table.read_volumes(spark, f"{tmp_path}/volumes").count() == 3 * 15
    assert summaries.read_history(spark, f"{tmp_path}/history").count() == 3 * 3


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    [
        ("distinct-users-board --source @inbox --output @out", "out", 2 * 15),
        ("velocity-board --source @inbox --output @out", "out", 2 * 15),
        ("track-boards --source @inbox --tracks @tracks --output @out", "out", 2),
        (
            "volume-with-cutoff --source @inbox --delay 5 --output @out",
            "out/volumes",
            2 * 15,
        ),
        ("drop-redeliveries --source @inbox --output @out", "out", 3),
        ("tag-totals --source @inbox --table @out", "out", 2),
        ("episodes --source @inbox --output @out", "out", 2),
        ("new-tags --source @inbox --archive @none --output @out", "out", 1),
        ("flood-alerts --source @inbox --threshold 1 --output @out", "out", 3),
        ("net-volume --source @inbox --notices @inbox --output @out", "out", 2),
        ("ingest-feed --source @feed --output @out", "out/counts", 6),
    ],
)
def test_streaming_commands(run, spark, tmp_path, line, table, n_rows):
    write_parquet_file(
        tmp_path / "tracks/0.parquet", [("tv", "show")], "track_keywords"
    )
    write_parquet_file(
        tmp_path / "feed/0.parquet",
        generate_edge_case_tables()["feed_messages"],
        "feed_messages",
    )
    run(f"{line} --checkpoint @state")
    assert (
        spark.read.parquet(f"{tmp_path}/{table}", recursiveFileLookup=True).count()
        == n_rows
    )


def test_max_files_setting_splits_backlog_into_micro_batches(run, spark, tmp_path):
    spark.conf.set(MAX_FILES_SETTING, "1")
    try:
        run("drop-redeliveries --source @inbox --output @out --checkpoint @state")
    finally:
        spark.conf.unset(MAX_FILES_SETTING)
    assert len(list(tmp_path.glob("out/hour=*/batch=*"))) == 2


def test_queries_are_listed_shown_and_written(run, spark, odd_dir, tmp_path):
    assert [line.split()[0] for line in run("queries")] == list(QUERIES)
    assert any(
        "#hot" in line for line in run(f"query --name alltime_top20 --data {odd_dir}")
    )
    run(f"query --name top3_volume_1s --data {odd_dir} --output @out")
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0
