"""Tests for the counting rules, using small inputs and hand-computed expected results."""

from pyspark.sql.functions import col, lit

from tagtide.analytics import audiences, boards, monitoring, replay, reports, trends
from tests.made_up import (
    Status,
    timestamp_at,
    create_df,
    make_statuses,
    collect_sorted_rows,
)


def filter_first_full_window(df):
    return df.filter(
        col("window_start") == lit(timestamp_at(0).isoformat()).cast("timestamp_ntz")
    )


def test_volume_counts_occurrences_and_activeness_sums_status_tag_counts(spark):
    metrics_df = filter_first_full_window(
        boards.compute_tag_metrics(
            create_df(spark, make_statuses((0, None, "#a #a #b")))
        )
    )
    assert collect_sorted_rows(metrics_df, "tag", "volume", "users", "activeness") == [
        ("#a", 2, 0, 6),
        ("#b", 1, 0, 3),
    ]


def test_users_are_deduplicated_per_pane_and_distinct_users_per_window(spark):
    statuses_df = create_df(
        spark,
        make_statuses(
            (0, "ann", "#a #b"), (1, "ann", "#a"), (2, "ann", "#b"), (30, "bo", "#a")
        ),
    )
    assert collect_sorted_rows(
        filter_first_full_window(boards.compute_tag_metrics(statuses_df)),
        "tag",
        "users",
    ) == [("#a", 1), ("#b", 2)]
    distinct_users_df = filter_first_full_window(
        boards.count_distinct_users(statuses_df)
    )
    assert collect_sorted_rows(distinct_users_df, "tag", "n_users", "overcount") == [
        ("#a", 1, 0),
        ("#b", 1, 1),
    ]


def test_board_report_matches_established_format(spark):
    report_df = filter_first_full_window(
        reports.build_board_report(
            create_df(spark, make_statuses((0, "ann", "#b #b #a")))
        )
    )
    assert [line for _, line in collect_sorted_rows(report_df, "line_no", "line")] == [
        "Top Volume Hashtags in past 30 seconds (2 total):",
        "#b (2 tweets)",
        "#a (1 tweets)",
        "Top Unique User Count Hashtags in past 30 seconds:",
        "#a (1 Unique Users)",
        "#b (1 Unique Users)",
        "Top Active (Chain)Hashtags in past 30 seconds:",
        "#b (6 tweets)",
        "#a (3 tweets)",
    ]


def test_replay_skips_idle_periods_and_emits_trailing_windows(spark):
    replay_df = replay.build_replay_boards(
        create_df(
            spark, make_statuses((600, "cy", "#a"), (0, "ann", "#a"), (1, "bo", "#a"))
        )
    )
    assert collect_sorted_rows(replay_df, "tick", "tick_time", "volume") == [
        *[(1, timestamp_at(0), 1), (2, timestamp_at(1), 2), (3, timestamp_at(600), 3)],
        *[(tick, None, 3) for tick in range(4, 11)],
        *[(11, None, 2), (12, None, 1)],
    ]


def test_rates_round_down_and_empty_minutes_have_zero_count(spark):
    rates_df = monitoring.compute_minute_rates(
        create_df(spark, make_statuses(*[(0, "ann", None)] * 19, (120, "bo", "")))
    )
    assert collect_sorted_rows(rates_df) == [
        (timestamp_at(0), 19, 1),
        (timestamp_at(60), 0, 1),
        (timestamp_at(120), 1, 2),
    ]


def test_outage_counts_statuses_created_strictly_within_its_bounds(spark):
    created_at_by_id = {
        1: timestamp_at(0),
        2: timestamp_at(10),
        3: timestamp_at(30),
        4: None,
    }
    post_outage_rows = [
        Status(status_id, created_at, timestamp_at(30), "bo", "")
        for status_id, created_at in created_at_by_id.items()
    ]
    rows = make_statuses((0, "ann", "")) + post_outage_rows * 2
    assert collect_sorted_rows(
        monitoring.detect_delivery_outages(create_df(spark, rows))
    ) == [(timestamp_at(0), timestamp_at(30), 30_000, 1)]


def test_only_latest_ballot_per_account_counts_as_vote(spark):
    statuses = make_statuses(
        (0, "ann", "show #VoteA"),
        (1, "ann", "SHOW #votec #VoteB"),
        (2, "ann", "#VoteC"),
        (0, None, "show #VoteA"),
    )
    assert collect_sorted_rows(
        audiences.count_votes(create_df(spark, statuses), ["Show"])
    ) == [
        ("#votea", 1, 0, 0.0),
        ("#voteb", 1, 1, 1.0),
        ("#votec", 1, 0, 0.0),
    ]


def test_half_time_is_reached_at_exactly_half_of_total_volume(spark):
    statuses = make_statuses(
        (5, None, "#a"), (5, "bo", "#a"), (7, "ann", "#a"), (70, "ann", "#a #a #a")
    )
    lifecycle_df = trends.compute_tag_lifecycle(create_df(spark, statuses))
    assert collect_sorted_rows(lifecycle_df) == [
        (
            "#a",
            6,
            timestamp_at(5),
            timestamp_at(70),
            "bo",
            timestamp_at(0),
            3,
            timestamp_at(7),
        )
    ]
