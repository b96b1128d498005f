"""Test the reusable operators against naive, non-distributed reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tagtide.functions.aggregates import sum_columns
from tagtide.operators.load import compute_trailing_load
from tagtide.operators.ranking import top_tags
from tagtide.operators.running import with_preceding_max, with_preceding_sum
from tagtide.operators.runs import (
    clip,
    explode_windows,
    sliding_aggregate,
    sliding_sums,
)
from tagtide.operators.standings import rank_windows, top_per_window, with_window_totals
from tagtide.operators.windows import Sliding, aggregate_sliding_windows, build_spine
from tests.made_up import collect_sorted_rows

PANE_COUNTS_SCHEMA = "pane long, tag string, n long"
KEYS = [
    "#a",
    "#B",
    "#b",
    "#",
    "#é",
    "#～",
    "#\U0001f525",
    *[f"#k{index}" for index in range(30)],
]


@pytest.fixture(scope="module")
def pane_counts():
    rng = random.Random(2)
    return Counter((rng.randrange(-70, 70), rng.choice(KEYS)) for _ in range(900))


@pytest.fixture(scope="module")
def panes(spark, pane_counts):
    return spark.createDataFrame(
        [(*key, n) for key, n in pane_counts.items()], PANE_COUNTS_SCHEMA
    )


def rank_tags_by_window(pane_counts, span):
    """Return (window, tag, n, rank, total_tags) for every window and tag."""
    counts_by_window = {}
    for (pane, tag), n in pane_counts.items():
        for window in range(pane, pane + span):
            counts_by_window.setdefault(window, Counter())[tag] += n
    return sorted(
        (window, tag, counts[tag], rank, len(counts))
        for window, counts in counts_by_window.items()
        for rank, tag in enumerate(
            sorted(counts, key=lambda tag: (-counts[tag], tag)), 1
        )
    )


@pytest.mark.parametrize("span", [1, 3, 15])
def test_sliding_windows_across_block_boundaries_and_zero(panes, pane_counts, span):
    expected = [row[:3] for row in rank_tags_by_window(pane_counts, span)]
    assert (
        collect_sorted_rows(
            aggregate_sliding_windows(panes, ["tag"], span, *sum_columns("n")),
            "window",
            "tag",
            "n",
        )
        == expected
    )


@pytest.mark.parametrize("span", [1, 3, 15, 1100])
def test_exploded_runs_match_sliding_sums(panes, pane_counts, span):
    expected = [row[:3] for row in rank_tags_by_window(pane_counts, span)]
    summed_runs = sliding_sums(panes, ["tag"], ["n"], span)
    aggregated_runs = sliding_aggregate(panes, ["tag"], {"n": F.sum}, span)
    assert (
        collect_sorted_rows(explode_windows(summed_runs), "window", "tag", "n")
        == expected
    )
    assert (
        collect_sorted_rows(explode_windows(aggregated_runs), "window", "tag", "n")
        == expected
    )


def test_run_count_stays_small_for_long_windows(spark):
    panes = spark.createDataFrame(
        [(0, "#a", 1), (5, "#a", 0), (900, "#a", 2)], PANE_COUNTS_SCHEMA
    )
    runs = sliding_sums(panes, ["tag"], ["n"], 100)
    assert collect_sorted_rows(runs, "first", "last", "n") == [
        (0, 4, 1),
        (5, 99, 1),
        (100, 104, 0),
        (900, 999, 2),
    ]
    assert collect_sorted_rows(clip(runs, 99, 101), "first", "last", "n") == [
        (99, 99, 1),
        (100, 101, 0),
    ]


def test_window_totals_add_tag_count_to_every_row(panes, pane_counts):
    with_totals = with_window_totals(sliding_sums(panes, ["tag"], ["n"], 5))
    expected = [(*row[:3], row[4]) for row in rank_tags_by_window(pane_counts, 5)]
    assert (
        collect_sorted_rows(with_totals, "window", "tag", "n", "total_tags") == expected
    )


@pytest.mark.parametrize("k", [1, 4, 100])
def test_pruning_threshold_keeps_all_top_k_tags(panes, pane_counts, k):
    top_k = top_per_window(sliding_sums(panes, ["tag"], ["n"], 5), ["n"], k)
    expected = [row for row in rank_tags_by_window(pane_counts, 5) if row[3] <= k]
    assert (
        collect_sorted_rows(top_k, "window", "tag", "score", "rank", "total_tags")
        == expected
    )


def test_top_tags_breaks_ties_by_code_point_and_counts_all_tags(panes, pane_counts):
    top_k = top_tags(
        aggregate_sliding_windows(panes, ["tag"], 5, *sum_columns("n")),
        ["window"],
        ["n"],
        4,
    )
    expected = [row for row in rank_tags_by_window(pane_counts, 5) if row[3] <= 4]
    assert (
        collect_sorted_rows(top_k, "window", "tag", "score", "rank", "total_tags")
        == expected
    )


@pytest.mark.parametrize("rows_per_sort", [10**6, 10])
def test_full_ranks_match_for_single_and_partitioned_sorts(
    panes, pane_counts, rows_per_sort
):
    ranked = rank_windows(panes, "tag", "n", 5, rows_per_sort)
    expected = [row[:4] for row in rank_tags_by_window(pane_counts, 5)]
    assert collect_sorted_rows(ranked, "window", "tag", "n", "rank") == expected


@pytest.mark.parametrize(("length", "step"), [(30, 4), (2, 4), (0, 0)])
def test_window_length_must_be_positive_multiple_of_step(length, step):
    with pytest.raises(ValueError, match="multiple"):
        Sliding(length, step)


def test_multi_chunk_spine_has_no_gaps_or_duplicates(spark):
    spine = build_spine(
        spark.createDataFrame([(-5,), (250_000,)], "n long"), "n", beyond=2
    )
    stats = spine.agg(F.min("n"), F.max("n"), count("n"), count_distinct("n"))
    assert stats.first() == (-5, 250_002, 250_008, 250_008)


def test_running_aggregates_from_microseconds_to_centuries(spark):
    rng = random.Random(4)
    offsets = {
        rng.choice([-1, 1]) * rng.randrange(10 ** rng.randrange(1, 17))
        for _ in range(400)
    }
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=offset)
        for offset in sorted(offsets)
    ]
    rows = [(timestamp, rng.randrange(100)) for timestamp in timestamps]
    df = spark.createDataFrame(rows, "time timestamp_ntz, n long")
    values = [n for _, n in rows]

    assert [
        row[2]
        for row in collect_sorted_rows(
            with_preceding_sum(df, "time", col("n"), "total")
        )
    ] == [sum(values[:index]) for index in range(len(values))]
    assert [
        row[2]
        for row in collect_sorted_rows(with_preceding_max(df, "time", col("n"), "best"))
    ] == [max(values[:index], default=None) for index in range(len(values))]


def test_trailing_load_excludes_window_lower_bound(spark):
    rng = random.Random(5)
    counts = Counter(
        (rng.choice("ab"), rng.randrange(-20, 20) * 15_000_000 + rng.randrange(2))
        for _ in range(200)
    )
    rows = [(*key, n) for key, n in counts.items()]
    counts_df = spark.createDataFrame(rows, "screen_name string, instant long, n long")
    window_us = 60_000_000
    assert collect_sorted_rows(compute_trailing_load(counts_df, 60)) == [
        (
            name,
            end_us // window_us,
            end_us,
            sum(
                n
                for author, event_us, n in rows
                if author == name and end_us - window_us < event_us <= end_us
            ),
        )
        for name, end_us in sorted(counts)
    ]
