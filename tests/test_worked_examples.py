"""Tests that compare catalog queries on small synthetic datasets with hand-calculated results."""

import json

import pytest

from tagtide.plans.catalog import QUERIES
from tests.made_up import (
    Status,
    timestamp_at,
    make_statuses,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_rows(
        QUERIES[query_name](spark, write_tables(tmp_path, **tables))
    )


RANK_CHANGE_STATUSES = make_statuses((0, "ann", "#a"), (4, "bo", "#b #b"))


def test_board_changes(run):
    assert run("board_changes", statuses=RANK_CHANGE_STATUSES) == [
        (timestamp_at(-28), "#a", None, 1, "entered"),
        (timestamp_at(-24), "#a", 1, 2, "down"),
        (timestamp_at(-24), "#b", None, 1, "entered"),
        (timestamp_at(2), "#a", 2, None, "left"),
        (timestamp_at(6), "#b", 1, None, "left"),
    ]


def test_board_streaks(run):
    assert run(
        "board_streaks", statuses=RANK_CHANGE_STATUSES + make_statuses((32, "cy", "#a"))
    ) == [
        ("#a", timestamp_at(-28), timestamp_at(0), 15, 1, 1),
        ("#a", timestamp_at(4), timestamp_at(32), 15, 1, 1),
        ("#b", timestamp_at(-24), timestamp_at(4), 15, 1, 2),
    ]


def test_board_clock_drift(run):
    assert run(
        "board_clock_drift",
        statuses=[Status(1, timestamp_at(0), timestamp_at(2), "ann", "#a")],
    ) == [
        (timestamp_at(-28), None, "#a", 0, 1, 0, 0),
        *[(timestamp_at(start), "#a", "#a", 1, 1, 1, 1) for start in range(-26, 2, 2)],
        (timestamp_at(2), "#a", None, 1, 0, 0, 0),
    ]


def test_spam_free_board(run):
    statuses = (
        make_statuses(
            (0, "bot", "#ad #ad #ad #ad #ad #b"),
            (1, None, "#a #b"),
            (2, "ann", "#b #b"),
        )
        * 2
    )
    assert run(
        "spam_free_board_1m",
        statuses=statuses,
        account_labels=[("bot", True), ("ann", False)],
    ) == [
        (timestamp_at(0), 1, "#b", 2, 8, 2),
        (timestamp_at(0), 2, "#a", 1, 2, 3),
    ]


def test_tag_velocity(run):
    statuses = make_statuses((0, "ann", "#a #b"), (30, "bo", "#a #a #a #b"))
    assert run("tag_velocity_30s", statuses=statuses) == [
        *[
            (timestamp_at(start), timestamp_at(start + 30), rank, tag, 1, 0, 1)
            for start in range(-28, 2, 2)
            for rank, tag in ((1, "#a"), (2, "#b"))
        ],
        *[
            (timestamp_at(start), timestamp_at(start + 30), 1, "#a", 3, 1, 2)
            for start in range(2, 32, 2)
        ],
    ]


def test_tag_bursts(run):
    statuses = make_statuses(
        (0, "ann", "#a " * 20 + "#b " * 4),
        (600, "bo", "#a " * 5),
        (660, "cy", "#a " * 6),
    )
    assert run("tag_bursts", statuses=statuses) == [
        ("#a", timestamp_at(0), 20, 0, None),
        ("#a", timestamp_at(660), 6, 5, 12.0),
    ]


def test_tag_adoption_curve(run):
    statuses = make_statuses(
        (0, "ann", "#a #a"),
        (1, None, "#a"),
        (120, "ann", "#a"),
        (121, "bo", "#a"),
        (180, "bo", "#a"),
    )
    assert run("tag_adoption_curve", statuses=statuses) == [
        ("#a", timestamp_at(0), 1, 1, 1),
        ("#a", timestamp_at(120), 2, 1, 2),
        ("#a", timestamp_at(180), 1, 0, 2),
    ]


def test_tags_rising_over_archive(run):
    archive_entries = [
        (7, "capture-1", "#old"),
        (1, "capture-1", "#new"),
        (8, "trial-1", "#new"),
    ]
    archived_statuses = [
        (status_id, folder, None, None, text)
        for status_id, folder, text in archive_entries
    ]
    statuses = make_statuses((0, "ann", "#new #new #old"))
    assert run(
        "tags_rising_over_archive",
        statuses=statuses,
        archived_statuses=archived_statuses,
    ) == [
        ("#new", 2, 0, 1.5),
        ("#old", 1, 1, 0.5),
    ]


def test_first_degree_volume(run):
    assert run(
        "first_degree_volume_30s",
        statuses=make_statuses((0, "ann", "#a #a #b"), (28, "bo", "#b #b #b")),
    ) == [
        (timestamp_at(start), timestamp_at(start + 30), *row)
        for start in range(-28, 2, 2)
        for row in (("#a", 2, 1, 1 if start else 4), ("#b", 1 if start else 4, 1, 2))
    ]


def test_watermark_delay_audit(run):
    events = [(100, 100, ""), (0, 100, "#tied"), (98, 101, "#a"), (69, 102, "#a #a")]
    statuses = [
        Status(1, timestamp_at(created), timestamp_at(received), "ann", text)
        for created, received, text in events
    ]
    assert run("watermark_delay_audit", statuses=statuses) == [
        (0, 4, 2, 3),
        *[(delay, 4, 1, 2) for delay in (2, 10, 30)],
        *[(delay, 4, 0, 0) for delay in (60, 600, 3600)],
    ]


def test_redelivery_audit(run):
    first_status, second_status = make_statuses((0, "ann", "x"), (1, "bo", "y"))
    statuses = [
        first_status,
        first_status,
        second_status,
        second_status._replace(received_at=timestamp_at(701), screen_name="BO"),
    ]
    assert run("redelivery_audit", statuses=statuses) == [
        (timestamp_at(0), 2, 4, 1, 1, 700_000)
    ]


def test_track_keyword_yield(run):
    keywords = [("t", "Show"), ("t", "showtime"), ("t", "unused"), ("t", None)]
    statuses = make_statuses((0, "ann", "SHOW"), (1, "bo", "showtime"))
    assert run("track_keyword_yield", statuses=statuses, track_keywords=keywords) == [
        ("t", "show", 2, 1),
        ("t", "showtime", 1, 0),
        ("t", "unused", 0, 0),
    ]


def test_tag_repost_share(run):
    texts = ["#a #a #b", "RT @zed: #a", "RT @zed: #a", "RT @ann: #a"]
    assert run(
        "tag_repost_share", statuses=make_statuses(*[(0, "cy", text) for text in texts])
    ) == [
        ("#a", 4, 3, 0.75, "zed"),
        ("#b", 1, 0, 0.0, None),
    ]


def test_tag_withdrawal_share(run):
    statuses, notices = make_statuses((0, "ann", "#a #a #b"), (1, "bo", "#a")) * 2, [
        (2, timestamp_at(0)),
        (2, timestamp_at(9)),
        (99, timestamp_at(0)),
    ]
    assert run("tag_withdrawal_share", statuses=statuses, deletion_notices=notices) == [
        ("#a", 2, 1, 0.5),
        ("#b", 1, 0, 0.0),
    ]


def test_replay_reports_every_tick_with_or_without_tags(run):
    archived_statuses = [
        (n, "capture-1", timestamp_at(7 * n), "ann", "#a" if n == 4 else "x")
        for n in range(1, 21)
    ]
    assert run("replay_report_lines", archived_statuses=archived_statuses) == sorted(
        [
            (
                tick,
                1,
                f"Popular topics in last 10 seconds ({int(4 <= tick < 14)} total):",
            )
            for tick in range(1, 30)
        ]
        + [(tick, 2, "#a (1 tweets)") for tick in range(4, 14)]
    )


def test_withheld_count_sums_counter_increases_per_connection(run):
    limit_notices = [
        (1, 0, 5),
        (1, 1, 5),
        (2, 2, 3),
        (1, 120, 4),
        (2, 121, 10),
        (1, 180, -1),
    ]
    messages = [
        (
            n,
            connection_id,
            timestamp_at(second),
            json.dumps({"limit": {"track": total}}),
        )
        for n, (connection_id, second, total) in enumerate(limit_notices)
    ]
    assert run("feed_withheld_1m", connection_messages=messages) == [
        (timestamp_at(0), 3, 8),
        (timestamp_at(60), 0, 0),
        (timestamp_at(120), 2, 7),
        (timestamp_at(180), 0, 0),
    ]


def test_digest_lists_distinctive_words_and_best_matching_status(run):
    texts = ["the Goal #a #a", "the Goal win #a", "the goal", "the #b"]
    assert run(
        "trend_digest_10m",
        statuses=make_statuses(*[(0, "ann", text) for text in texts]),
    ) == [
        (timestamp_at(0), 1, "#a", 3, ["Goal", "win"], 2),
        (timestamp_at(0), 2, "#b", 1, [], 4),
    ]


def test_digest_handles_duplicate_rows_missing_text_and_repeated_tags(run):
    first_window_rows = make_statuses(
        *[
            (0, None, text)
            for text in ["all #a #b #a #a", "all #a x", "all x", "#c", None, ""]
        ]
    )
    later_rows = make_statuses(
        (600, "ann", None), (1200, "ann", "no tags"), (1800, "ann", "#only")
    )
    assert run(
        "trend_digest_10m",
        statuses=first_window_rows + first_window_rows[:1] + later_rows,
    ) == [
        (timestamp_at(0), 1, "#a", 7, ["all", "x"], 2),
        (timestamp_at(0), 2, "#b", 2, ["all"], 1),
        (timestamp_at(0), 3, "#c", 1, [], 4),
        (timestamp_at(1800), 1, "#only", 1, [], 3),
    ]


def test_repost_is_attributed_to_latest_prior_matching_status(run):
    statuses = make_statuses(
        (0, "ann", "big\nnews"),
        (90_000, "bo", "RT @ann: big\nnews"),
        (90_000, "ann", "big\nnews"),
        (90_000, "ann", "big day"),
        (90_001, None, "RT @ann: big…"),
        (90_002, "cy", "RT @ann: big day"),
        (90_050, "cy", "RT @ann: …"),
        (90_060, "di", "RT @bo: RT @ann: big\nnews"),
        (90_070, "ed", "RT @Ann: big day"),
    )
    assert run(
        "repost_cascades",
        statuses=statuses + [statuses[1]._replace(received_at=timestamp_at(99_000))],
    ) == [
        (
            1,
            "ann",
            timestamp_at(0),
            1,
            1,
            timestamp_at(90_000),
            timestamp_at(90_000),
            timestamp_at(90_000),
        ),
        (
            2,
            "bo",
            timestamp_at(90_000),
            1,
            1,
            timestamp_at(90_060),
            timestamp_at(90_060),
            timestamp_at(90_060),
        ),
        (
            4,
            "ann",
            timestamp_at(90_000),
            3,
            1,
            timestamp_at(90_001),
            timestamp_at(90_002),
            timestamp_at(90_050),
        ),
    ]
