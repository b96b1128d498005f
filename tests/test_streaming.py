"""Tests for streaming job output timing and for consistent results across batch boundaries, restarts and retries."""

import itertools
import json
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tagtide.analytics.boards import build_trend_boards
from tagtide.analytics.inventory import summarize_capture
from tagtide.analytics.reports import build_board_report
from tagtide.operators.windows import Sliding
from tagtide.plans import live
from tagtide.sources import tables
from tagtide.sources.archive import read_archive
from tagtide.sources.inbox import MAX_FILES_SETTING, read_inbox, send_heartbeat
from tagtide.streaming import boards, capture, tracked
from tagtide.streaming.current import read_current_statuses, start_current_statuses
from tagtide.streaming.cutoff import start_volume_with_cutoff
from tagtide.streaming.episodes import start_tag_episodes
from tagtide.streaming.floods import start_flood_alerts
from tagtide.streaming.new_tags import start_new_tags
from tagtide.streaming.playback import replay_as_stream
from tagtide.streaming.redeliveries import start_first_deliveries
from tagtide.streaming.runtime import monitor_query, read_output, start
from tagtide.streaming.totals import read_tag_totals, start_tag_totals
from tagtide.streaming.withdrawals import start_net_volume
from tests.made_up import (
    Status,
    timestamp_at,
    create_df,
    generate_edge_case_tables,
    make_statuses,
    collect_sorted_rows,
    write_parquet_file,
)
from tests.sql_check import assert_matches_sql

# Later than every timestamp in the test data, including the status dated in the year 9000.
FAR_FUTURE_SECONDS = 7_500 * 365 * 86400


class LiveJob:
    """Test harness that runs a streaming job on its own inbox and restarts it for each delivery."""

    def __init__(self, spark, folder: Path, start_job, table: str = "statuses"):
        self.spark = spark
        self.job = start_job
        self.table = table
        self.inbox = folder / "inbox"
        self.output = folder / "output"
        self.checkpoint = folder / "checkpoint"
        self.numbers = itertools.count()
        self.n_dropped = 0
        self.inbox.mkdir(parents=True)

    def deliver(self, rows=(), heartbeat: float | None = None) -> "LiveJob":
        write_parquet_file(
            self.inbox / f"{next(self.numbers)}.parquet", rows, self.table
        )
        if heartbeat is not None:
            send_heartbeat(self.spark, str(self.inbox), timestamp_at(heartbeat))
        stream_df = read_inbox(
            self.spark, str(self.inbox), getattr(tables, self.table.upper())
        )
        self.n_dropped = monitor_query(
            self.job(
                stream_df, output=str(self.output), checkpoint=str(self.checkpoint)
            )
        )
        return self

    def lose_last_commit(self) -> None:
        """Delete the latest commit file to simulate a crash between writing a batch and committing it."""
        latest_commit = max(
            (self.checkpoint / "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)

    def rows(self, *columns: str, table: str = "") -> list[tuple]:
        return collect_sorted_rows(
            read_output(self.spark, str(self.output / table)), *columns
        )


@pytest.fixture
def live_job(spark, tmp_path):
    return lambda start_job, **options: LiveJob(
        spark, tmp_path, partial(start_job, **options)
    )


JOBS = {
    "live_trend_boards": (boards.start_trend_boards, read_output),
    "tracked_top_tags_to_topic": (
        partial(tracked.start_topic_publisher, keywords=["Quelzorn"]),
        read_output,
    ),
    "archive_status_stream": (
        capture.start_capture,
        lambda spark, root: summarize_capture(read_archive(spark, root), "capture"),
    ),
    "stream_distinct_users_board": (boards.start_distinct_users_board, read_output),
    "stream_volume_late_cutoff": (
        start_volume_with_cutoff,
        lambda spark, output: read_output(spark, f"{output}/volumes"),
    ),
    "stream_drop_redeliveries": (start_first_deliveries, read_output),
    "stream_tag_totals_upsert": (start_tag_totals, read_tag_totals),
    "stream_tag_episodes": (start_tag_episodes, read_output),
    "stream_flood_alerts": (start_flood_alerts, read_output),
    "stream_new_tags": (start_new_tags, read_output),
}


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_crashes_and_ties_split_across_batches(
    spark, odd_dir, live_job, name
):
    start_job, read_result = JOBS[name]
    options = (
        {"archived": tables.archived_statuses(spark, odd_dir)}
        if start_job is start_new_tags
        else {}
    )
    rows = sorted(
        generate_edge_case_tables()["statuses"], key=lambda status: status.received_at
    )
    tie_indices = [
        index
        for index in range(1, len(rows))
        if rows[index].received_at == rows[index - 1].received_at
    ]
    first_split = tie_indices[len(tie_indices) // 3]
    second_split = tie_indices[2 * len(tie_indices) // 3]

    job = live_job(start_job, **options)
    job.deliver(rows[:first_split]).lose_last_commit()
    job.deliver(rows[first_split:second_split]).lose_last_commit()
    job.deliver(rows[second_split:], heartbeat=FAR_FUTURE_SECONDS)

    assert_matches_sql(
        read_result(spark, str(job.output)),
        odd_dir,
        getattr(live, f"{name.upper()}_SQL"),
    )


def test_boards_are_emitted_on_window_close_and_empty_windows_are_reported(
    spark, live_job, tmp_path
):
    statuses = make_statuses(
        (0, "ann", "#a #a #b"), (6, "bo", "no tags"), (40, "cy", "#c")
    )
    job = live_job(boards.start_trend_boards, report=str(tmp_path / "report"))

    assert set(job.deliver(statuses[:2]).rows("window_end")) == {
        (timestamp_at(2),),
        (timestamp_at(4),),
    }
    job.deliver(heartbeat=34)
    job.deliver(statuses[2:], heartbeat=72)

    report_df = read_output(spark, str(tmp_path / "report"))
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        build_board_report(create_df(spark, statuses))
    )


@pytest.mark.parametrize("window", [Sliding(30, 2), Sliding(3, 3)])
def test_boards_handle_nulls_and_duplicates_across_batches_and_drop_late_rows(
    spark, live_job, window
):
    initial_rows = (
        make_statuses(
            (0, None, "#a #a #b"),
            (1, "ann", None),
            (1, "ann", ""),
            (2, "ann", "#c"),
            (11, "bo", "#a #"),
        )
        * 2
    )
    out_of_order_rows = make_statuses((10, "bo", "#a"), (10, "", "#a"))
    rows_after_gap = make_statuses(
        *[(second, "cy", "#a #d") for second in range(1000, 1600, 7)]
    )

    job = live_job(boards.start_trend_boards, window=window)
    job.deliver(initial_rows).lose_last_commit()
    assert (
        job.deliver(
            out_of_order_rows + make_statuses((3, "di", "#late")), heartbeat=32
        ).n_dropped
        == 1
    )
    job.lose_last_commit()
    job.deliver(rows_after_gap, heartbeat=2000)

    on_time_df = create_df(spark, initial_rows + out_of_order_rows + rows_after_gap)
    assert job.rows() == collect_sorted_rows(
        build_trend_boards(on_time_df, "received_at", window)
    )


def test_out_of_order_rows_are_counted_unless_their_window_is_closed(live_job, caplog):
    job = live_job(tracked.start_topic_publisher, keywords=[])
    job.deliver(make_statuses((0, "ann", "#first"), (10, "ann", "#ahead")))
    job.deliver(
        make_statuses((8.5, "bo", "#behind"), (0.5, "bo", "#lost")), heartbeat=20
    )
    assert job.rows("window_start", "value") == [
        (timestamp_at(0), "#first"),
        (timestamp_at(8), "#behind"),
        (timestamp_at(10), "#ahead"),
    ]
    assert job.n_dropped == 1 and "1 rows came too late" in caplog.text


def test_topic_messages_are_written_in_rank_order_and_each_second_is_reported(
    spark, live_job, capsys
):
    job = live_job(
        tracked.start_topic_publisher, keywords=["SHOW"], topic="Votes", report="-"
    )
    statuses = make_statuses(
        (0, "ann", "show #d #c #c #B #a"), (0, "bo", "#x #x #x"), (1, "cy", "shows #e")
    )
    job.deliver(statuses, heartbeat=9)

    messages = [
        (row.topic, row.key, row.value)
        for row in read_output(spark, str(job.output)).collect()
    ]
    first_window_messages = [message for message in messages if message[2] != "#e"]
    assert first_window_messages == [("Votes", None, tag) for tag in ("#c", "#B", "#a")]
    assert capsys.readouterr().out.splitlines() == [
        "Popular Hash Votes in last 1 seconds (4 total):",
        "Popular Hash Votes in last 1 seconds (1 total):",
        *["Popular Hash Votes in last 1 seconds (0 total):"] * 5,
    ]


def test_kafka_writer_receives_bootstrap_servers_and_messages_in_rank_order(
    live_job, monkeypatch
):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: save_calls.append((options, writer._df.collect())),
    )
    job = live_job(tracked.start_topic_publisher, keywords=[])
    job.output = "kafka://made-up-broker:9092"
    job.deliver(make_statuses((0, "ann", "#d #c #c #b #a")), heartbeat=9)

    assert all(
        options == {"format": "kafka", "kafka.bootstrap.servers": "made-up-broker:9092"}
        for options, _ in save_calls
    )
    messages = [
        (row.topic, row.key, row.value) for _, rows in save_calls for row in rows
    ]
    assert messages == [("Hashtag", None, tag) for tag in ("#c", "#a", "#b")]


@pytest.mark.parametrize(
    ("keyword", "totals"), [("show", [0, 0, 1, 0, 0, 0, 2, 0, 0]), ("never", [0] * 9)]
)
def test_every_closed_window_is_reported_after_crash_recovery(
    spark, live_job, tmp_path, keyword, totals
):
    report_path = str(tmp_path / "report")
    job = live_job(
        tracked.start_topic_publisher, keywords=[keyword], report=report_path
    )
    job.deliver(
        make_statuses((0, "bo", None), (2, "ann", "show #a"), (5, "bo", "#untracked"))
    ).lose_last_commit()
    assert read_output(spark, report_path).count() == 3
    job.deliver(make_statuses((6, "cy", "show #b #c")), heartbeat=11)
    assert collect_sorted_rows(read_output(spark, report_path)) == [
        (
            timestamp_at(second),
            total,
            f"Popular Hash Votes in last 1 seconds ({total} total):",
        )
        for second, total in enumerate(totals)
    ]


def test_long_running_job_cleans_up_old_batch_state(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = read_inbox(spark, f"{tmp_path}/inbox", tables.STATUSES)
    query = start_volume_with_cutoff(
        stream_df, f"{tmp_path}/output", f"{tmp_path}/state", "100 milliseconds"
    )
    try:
        for second in (0, 40, 80, 120):
            write_parquet_file(
                tmp_path / "next.parquet", make_statuses((second, "ann", "#a"))
            )
            (tmp_path / "next.parquet").rename(tmp_path / f"inbox/{second}.parquet")
            while not (tmp_path / f"state/commits/{second // 40}").exists():
                query.processAllAvailable()
    finally:
        query.stop()
    assert read_output(spark, f"{tmp_path}/output/volumes").count() == 3 * 15
    assert (
        len(list(tmp_path.glob("state/kept/panes/*")))
        == len(list(tmp_path.glob("state/marks/*/*")))
        == 2
    )


def test_capture_reports_each_interval_after_it_closes(live_job, capsys):
    job = live_job(capture.start_capture, report="-")
    job.deliver(make_statuses(*[(5, "ann", "x")] * 12))
    assert capsys.readouterr().out == ""
    job.deliver(make_statuses(*[(599, "ann", "x")] * 17), heartbeat=1300)
    job.deliver(make_statuses(*[(1800, "ann", "x")] * 10), heartbeat=2402)
    expected_lines = [f"Receiving: {rate} tweets per minutes" for rate in (2, 0, 0, 1)]
    assert capsys.readouterr().out.splitlines() == expected_lines


def test_capture_with_new_checkpoint_appends_to_archive(spark, tmp_path):
    first_job, second_job = (
        LiveJob(spark, tmp_path / name, capture.start_capture)
        for name in ("first", "second")
    )
    second_job.output = first_job.output
    first_job.deliver(make_statuses((0, "ann", "one")))
    second_job.deliver(make_statuses((1, "bo", "two")))
    assert collect_sorted_rows(read_archive(spark, str(first_job.output)), "text") == [
        ("one",),
        ("two",),
    ]


def test_feed_ingest_outputs_reconcile_with_input(spark, odd_dir):
    messages_df = tables.feed_messages(spark, odd_dir)
    output = replay_as_stream(capture.start_feed_ingest, messages_df)
    counts = Counter()
    for kind, n_messages in collect_sorted_rows(read_output(spark, f"{output}/counts")):
        counts[kind] += n_messages
    quarantined_rows = collect_sorted_rows(read_output(spark, f"{output}/quarantine"))

    assert counts.total() == messages_df.count()
    assert read_output(spark, f"{output}/statuses").count() == counts["status"]
    assert len(quarantined_rows) == counts["malformed"] + counts["invalid"] > 0
    assert {row[:3] for row in quarantined_rows} <= set(
        collect_sorted_rows(messages_df)
    )
    assert all(reason for *_, reason in quarantined_rows)


def test_feed_ingest_is_exactly_once_after_crash_recovery(spark, odd_dir, tmp_path):
    messages = generate_edge_case_tables()["feed_messages"]
    job = LiveJob(spark, tmp_path, capture.start_feed_ingest, "feed_messages")
    job.deliver(messages[:200]).lose_last_commit()
    job.deliver(messages[200:])

    assert_matches_sql(
        read_output(spark, f"{job.output}/statuses"), odd_dir, live.FEED_INGEST_SQL
    )
    assert sum(n for (n,) in job.rows("n_messages", table="counts")) == len(messages)


def test_current_statuses_keep_first_delivery_and_preserve_deletes_after_crash(
    spark, tmp_path
):
    def make_status(status_id, text):
        created_at = "Fri Mar 01 02:00:05 +0000 2024"
        return {
            "created_at": created_at,
            "id": status_id,
            "text": text,
            "user": {"screen_name": "ann"},
        }

    def make_deletion(status_id):
        return {"delete": {"status": {"id": status_id}}}

    def deliver_and_read(second, *payloads):
        job.deliver(
            [
                (second + n, timestamp_at(second), json.dumps(payload))
                for n, payload in enumerate(payloads)
            ]
        )
        return collect_sorted_rows(
            read_current_statuses(spark, str(job.output)), "status_id", "text"
        )

    job = LiveJob(spark, tmp_path, start_current_statuses, "feed_messages")
    assert deliver_and_read(
        0,
        make_status(1, "a"),
        make_status(1, "later"),
        make_status(2, "b"),
        make_deletion(3),
    ) == [(1, "a"), (2, "b")]
    job.lose_last_commit()
    assert deliver_and_read(
        10, make_deletion(2), make_status(3, "c"), make_deletion("1")
    ) == [(1, "a")]
    assert deliver_and_read(20, make_status(2, "b"), make_status(1, "again")) == [
        (1, "a")
    ]


def test_late_status_counts_only_in_open_windows(live_job):
    lag_by_tag = {"#prompt": 3.999, "#tardy": 4, "#last": 31.999, "#missed": 32}
    job = live_job(start_volume_with_cutoff)
    job.deliver(
        [
            Status(1, timestamp_at(0), timestamp_at(lag), "ann", tag)
            for tag, lag in lag_by_tag.items()
        ],
        heartbeat=60,
    )
    assert Counter(job.rows("tag", table="volumes")) == {
        ("#prompt",): 15,
        ("#tardy",): 14,
        ("#last",): 1,
    }
    assert job.rows("missed_windows", "text", table="late") == [
        (1, "#tardy"),
        (14, "#last"),
        (15, "#missed"),
    ]


def test_episode_stays_open_across_exact_one_minute_gap_and_restart(spark, live_job):
    job = live_job(start_tag_episodes)
    assert (
        job.deliver(
            make_statuses((3590, "ann", "#a"), (3591, None, "#a")), heartbeat=3651
        ).rows()
        == []
    )
    job.deliver(
        make_statuses(
            (3651, "ann", "#a #a"), (3652, "bo", "#a"), (3712.000001, "cy", "#a")
        ),
        heartbeat=3720,
    )
    assert job.rows() == [("#a", timestamp_at(3590), timestamp_at(3652), 5, 2)]
    usage_df = (
        spark.read.parquet(f"{job.checkpoint}/uses/*").groupBy("screen_name").sum("n")
    )
    assert [name for name, n in collect_sorted_rows(usage_df) if n] == ["cy"]


def test_episodes_count_nulls_duplicates_and_rows_in_the_closing_batch(live_job):
    job = live_job(start_tag_episodes)
    initial_rows = make_statuses(
        (0, None, "#a #a #b"),
        (1, "ann", None),
        (1, "ann", "x#y"),
        (2, "", "#a"),
        (100, "bo", ""),
    )
    job.deliver(initial_rows * 2).lose_last_commit()
    # Delete the offsets of the batch that closed both episodes so it is replanned to include the next delivery.
    (job.checkpoint / "offsets/1").unlink()
    (job.checkpoint / "offsets/.1.crc").unlink(missing_ok=True)
    job.output = job.output.with_name("replanned")
    job.deliver(make_statuses((3, "cy", "#a #a")))
    assert job.rows() == [
        ("#a", timestamp_at(0), timestamp_at(3), 8, 2),
        ("#b", timestamp_at(0), timestamp_at(0), 2, 0),
    ]


def test_usage_table_compaction_preserves_episode_account_counts(spark, odd_dir):
    output = replay_as_stream(
        start_tag_episodes, tables.statuses(spark, odd_dir), min_instalments=9
    )
    assert_matches_sql(
        read_output(spark, output), odd_dir, live.STREAM_TAG_EPISODES_SQL
    )


def test_flood_alert_counts_timestamp_ties_across_batches_and_applies_cooldown(
    live_job,
):
    def make_burst(second):
        return make_statuses(*[(second, "ann", "x")] * 10)

    job = live_job(start_flood_alerts)
    job.deliver(make_burst(0))
    job.deliver(
        make_burst(0)[:2]
        + make_burst(540)
        + make_statuses(*[(0, "bo", "x")] * 5, *[(60, "bo", "x")] * 5)
    )
    job.deliver(make_burst(600), heartbeat=700)
    assert job.rows() == [("ann", timestamp_at(0), 12), ("ann", timestamp_at(600), 10)]


def test_new_tag_is_emitted_once_on_third_distinct_account(spark, live_job):
    job = live_job(
        start_new_tags, archived=create_df(spark, make_statuses((0, "old", "#known")))
    )
    initial_rows = make_statuses(
        (1, None, "#new"),
        (2, "ann", "#new #known"),
        (3, "ann", "#new"),
        (4, "bo", "#new #known"),
    )
    assert job.deliver(initial_rows).rows() == []
    job.deliver(
        make_statuses(
            (9001, "di", "#new"), (9000, "cy", "#new #known"), (8000, "ann", "#new")
        )
    )
    assert job.deliver(make_statuses((9002, "ed", "#new"))).rows() == [
        ("#new", timestamp_at(2), timestamp_at(9000))
    ]


def test_deletion_notices_match_within_ten_minutes_and_apply_once(spark):
    statuses = make_statuses(*[(1030, "ann", f"#t{i}") for i in range(1, 6)])
    notices = [
        (1, timestamp_at(430)),
        (2, timestamp_at(1630)),
        (3, timestamp_at(429.999)),
        (3, timestamp_at(1630.001)),
        (4, timestamp_at(1000)),
        (4, timestamp_at(1040)),
    ]
    input_dfs = create_df(spark, statuses + statuses[3:4]), create_df(
        spark, notices, "deletion_notices"
    )
    volumes_df = read_output(spark, replay_as_stream(start_net_volume, *input_dfs))
    assert collect_sorted_rows(volumes_df, "tag", "withdrawn", "net_volume") == [
        ("#t1", 1, 0),
        ("#t2", 1, 0),
        ("#t3", 0, 1),
        ("#t4", 2, 0),
        ("#t5", 0, 1),
    ]


def test_boards_are_unchanged_when_keywords_exceed_inline_limit(spark, odd_dir):
    keywords_df = tables.track_keywords(spark, odd_dir)
    start_job = partial(
        tracked.start_track_boards, keywords=keywords_df, inline_characters=0
    )
    output = replay_as_stream(
        start_job, tables.statuses(spark, odd_dir), min_instalments=1
    )
    assert_matches_sql(read_output(spark, output), odd_dir, live.STREAM_TRACK_TOP3_SQL)


def test_keywords_can_grow_past_inline_limit_between_runs(spark, live_job):
    initial_keywords = [("t", "show")]
    expanded_keywords = initial_keywords + [
        ("t", f"made-up-keyword-{i}") for i in range(700)
    ]
    job = live_job(
        tracked.start_track_boards,
        keywords=create_df(spark, initial_keywords, "track_keywords"),
    )
    job.deliver(
        make_statuses((0, "ann", "show #a"), (5, "bo", "show #b"))
    ).lose_last_commit()
    job.job = partial(
        tracked.start_track_boards,
        keywords=create_df(spark, expanded_keywords, "track_keywords"),
    )
    job.deliver(
        make_statuses((5.5, "cy", "made-up-keyword-69 #b"), (6, "di", "#untracked")),
        heartbeat=20,
    )
    assert job.rows("window_start", "tag", "volume") == [
        (timestamp_at(0), "#a", 1),
        (timestamp_at(5), "#b", 2),
    ]


def test_small_batch_writes_totals_only_for_updated_tags(spark, live_job):
    job = live_job(start_tag_totals)
    job.deliver(make_statuses(*[(0, "ann", f"#t{i}") for i in range(500)]))
    existing_files = set(job.output.rglob("*.parquet"))
    job.deliver(make_statuses((1, "bo", "#t7")))
    changed_files = set(job.output.rglob("*.parquet")) ^ existing_files
    assert collect_sorted_rows(
        spark.read.parquet(*map(str, changed_files)), "tag", "volume"
    ) == [("#t7", 2)]


def test_playback_fails_if_the_job_drops_rows(spark):
    def start_event_time_publisher(stream, output, checkpoint):
        event_time_df = stream.withColumn("received_at", stream["created_at"])
        return tracked.start_topic_publisher(
            event_time_df, output, checkpoint, keywords=[]
        )

    statuses = [
        Status(i, timestamp_at(-100 * i), timestamp_at(i), "ann", "#a")
        for i in range(6)
    ]
    with pytest.raises(RuntimeError, match="as late"):
        replay_as_stream(start_event_time_publisher, create_df(spark, statuses))


@pytest.mark.parametrize("instalments", [4, 17])
def test_playback_delivers_every_row_in_order_and_ends_with_a_heartbeat(
    spark, instalments
):
    statuses = make_statuses(*[(second * 7 % 20, "ann", None) for second in range(20)])
    batches = []

    def record_batches(stream, output, checkpoint):
        arrivals_df = stream.select("received_at", "status_id")
        return start(
            arrivals_df,
            lambda batch: batches.append(collect_sorted_rows(batch.rows)),
            checkpoint,
        )

    rate_limited_spark = spark.newSession()
    rate_limited_spark.conf.set(MAX_FILES_SETTING, 1)
    replay_as_stream(
        record_batches,
        create_df(rate_limited_spark, statuses).repartition(4),
        silence=5,
        min_instalments=instalments,
    )
    assert len(batches) == instalments
    assert sum(batches, []) == sorted(
        (row.received_at, row.status_id) for row in statuses
    ) + [(timestamp_at(24), None)]
