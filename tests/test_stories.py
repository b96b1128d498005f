"""Test story tracking on a synthetic scenario in which stories start, grow, merge, split and end."""

from tagtide.graph.stories import track_stories
from tagtide.streaming.playback import replay_as_stream
from tagtide.streaming.runtime import read_output
from tagtide.streaming.stories import start_story_tracking
from tests.made_up import timestamp_at, create_df, make_statuses, collect_sorted_rows

SLOT_SECONDS = 300
BACKGROUND_COUNTS = {"#always #there": 200, None: 3, "#lonely": 1}
BURST_COUNTS_BY_SLOT = [
    {},
    {},
    {},
    {"#a #b": 10, "#c #d": 8, "#lonely": 30},
    {"#a #b": 30, "#c #d": 9},
    {"#a #b #c #d": 40},
    {"#a #b": 50, "#c #d": 35},
    {"#e #f #f": 10},
]
FIRST, SECOND = (
    f"{timestamp_at(3 * SLOT_SECONDS)} #a",
    f"{timestamp_at(3 * SLOT_SECONDS)} #c",
)
THIRD, FOURTH = (
    f"{timestamp_at(6 * SLOT_SECONDS)} #c",
    f"{timestamp_at(7 * SLOT_SECONDS)} #e",
)
EXPECTED_EVENTS = [
    (FIRST, timestamp_at(3 * SLOT_SECONDS), "born", None, 2, 20, ["#a", "#b"]),
    (FIRST, timestamp_at(4 * SLOT_SECONDS), "grew", None, 2, 60, ["#a", "#b"]),
    (
        FIRST,
        timestamp_at(5 * SLOT_SECONDS),
        "grew",
        None,
        4,
        160,
        ["#a", "#b", "#c", "#d"],
    ),
    (FIRST, timestamp_at(6 * SLOT_SECONDS), "faded", None, 2, 100, ["#a", "#b"]),
    (FIRST, timestamp_at(7 * SLOT_SECONDS), "ended", None, 0, 0, []),
    (SECOND, timestamp_at(3 * SLOT_SECONDS), "born", None, 2, 16, ["#c", "#d"]),
    (SECOND, timestamp_at(4 * SLOT_SECONDS), "steady", None, 2, 18, ["#c", "#d"]),
    (SECOND, timestamp_at(5 * SLOT_SECONDS), "merged", FIRST, 0, 0, []),
    (THIRD, timestamp_at(6 * SLOT_SECONDS), "split", FIRST, 2, 70, ["#c", "#d"]),
    (THIRD, timestamp_at(7 * SLOT_SECONDS), "ended", None, 0, 0, []),
    (FOURTH, timestamp_at(7 * SLOT_SECONDS), "born", None, 2, 20, ["#e", "#f"]),
]


def create_burst_statuses_df(spark):
    entries = [
        (slot * SLOT_SECONDS + offset, None, text)
        for slot, burst_counts in enumerate(BURST_COUNTS_BY_SLOT)
        for text, count in {**BACKGROUND_COUNTS, **burst_counts}.items()
        for offset in range(count)
    ]
    return create_df(spark, make_statuses(*entries))


def test_batch_tracking_emits_expected_events(spark):
    assert (
        collect_sorted_rows(track_stories(create_burst_statuses_df(spark)))
        == EXPECTED_EVENTS
    )


def test_streaming_tracking_emits_expected_events_across_restart(spark):
    assert (
        collect_sorted_rows(
            read_output(
                spark,
                replay_as_stream(start_story_tracking, create_burst_statuses_df(spark)),
            )
        )
        == EXPECTED_EVENTS
    )


def test_low_volume_bridge_tag_does_not_merge_stories(spark):
    burst_counts = {"#a #b": 20, "#c #d": 20, "#bridge #a": 4, "#bridge #c": 3}
    entries = [(0, None, "#quiet")] + [
        (SLOT_SECONDS, None, text)
        for text in burst_counts
        for _ in range(burst_counts[text])
    ]
    stories = track_stories(create_df(spark, make_statuses(*entries)))
    assert collect_sorted_rows(stories, "top_tags") == [
        (["#a", "#b", "#bridge"],),
        (["#c", "#d"],),
    ]


def test_burst_of_one_large_tag_set_forms_single_story(spark):
    long_text = " ".join(f"#t{index:04}" for index in range(5000))
    stories = track_stories(
        create_df(
            spark,
            make_statuses((0, None, "#quiet"), *[(SLOT_SECONDS, None, long_text)] * 4),
        )
    )
    assert collect_sorted_rows(stories, "story", "n_tags", "volume") == [
        (f"{timestamp_at(SLOT_SECONDS)} #t0000", 5000, 20_000)
    ]
