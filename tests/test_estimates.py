"""Tests that approximate queries match exact results within their error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tagtide.plans import estimates, sql
from tests.made_up import (
    Status,
    timestamp_at,
    generate_edge_case_tables,
    collect_sorted_rows,
    tags_in,
    write_tables,
)
from tests.sql_check import run_sql


@pytest.fixture(scope="module")
def statuses():
    """Return the edge-case rows plus enough distinct accounts and tags to make the sketches approximate."""
    rng = random.Random(6)

    def make_status(index: int) -> Status:
        offset_seconds = rng.uniform(0, 8)
        text = f"#t{int(rng.paretovariate(0.7))} #rare{index}"
        created_at = timestamp_at(offset_seconds - rng.expovariate(0.5))
        return Status(
            10_000 + index,
            created_at,
            timestamp_at(offset_seconds),
            f"u{rng.randrange(20_000)}",
            text,
        )

    return generate_edge_case_tables()["statuses"] + [
        make_status(index) for index in range(25_000)
    ]


@pytest.fixture(scope="module")
def archive(statuses):
    high_cardinality_rows = [
        (status_id, f"crowd-{status_id % 3}", None, screen_name, text)
        for status_id, _, _, screen_name, text in statuses
    ]
    return generate_edge_case_tables()["archived_statuses"] + high_cardinality_rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, statuses, archive):
    return write_tables(
        tmp_path_factory.mktemp("crowd"), statuses=statuses, archived_statuses=archive
    )


def test_approx_distinct_users_per_window(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT window_start, window_end, tag, count(*) AS volume, count(DISTINCT screen_name) AS n_users
            FROM {sql.windowed(sql.occurrences(), "created_at")}
            WHERE screen_name IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    estimated = estimates.approx_users_30s(spark, data_dir).toArrow().to_pandas()
    joined = exact.merge(estimated, on=["window_start", "window_end", "tag", "volume"])
    error = (joined.approx_users - joined.n_users).abs()

    assert len(joined) == len(exact) == len(estimated)
    assert joined.approx_users.min() >= 1
    assert (error <= (0.05 * joined.n_users).clip(lower=1)).all()


def test_approx_archive_reach_by_folder_prefix_and_overall(spark, data_dir, archive):
    groups = defaultdict(list)
    for _, folder, _, screen_name, text in archive:
        for group in (
            ("folder", folder),
            ("prefix", folder.rsplit("-", 1)[0]),
            ("all", "all"),
        ):
            groups[group].append((screen_name, text))

    def approx_cardinality(values: set):
        return pytest.approx(len(values - {None}), rel=0.05, abs=2)

    assert collect_sorted_rows(estimates.approx_archive_reach(spark, data_dir)) == [
        (
            *group,
            len(rows),
            approx_cardinality({tag for _, text in rows for tag in tags_in(text)}),
            approx_cardinality(set(dict(rows))),
        )
        for group, rows in sorted(groups.items())
    ]


def test_approx_heavy_hitter_tags(spark, data_dir, statuses):
    counts_by_hour = defaultdict(Counter)
    for status in statuses:
        counts_by_hour[
            status.received_at.replace(minute=0, second=0, microsecond=0)
        ].update(tags_in(status.text))
    shares = {
        (hour, tag): n / counts.total()
        for hour, counts in counts_by_hour.items()
        for tag, n in counts.most_common(300)
    }
    heavy_hitters = collect_sorted_rows(estimates.approx_heavy_tags(spark, data_dir))

    assert {key for key, share in shares.items() if share >= 0.005} <= {
        row[:2] for row in heavy_hitters
    }
    for hour, tag, volume, total in heavy_hitters:
        assert total == counts_by_hour[hour].total()
        assert shares[hour, tag] >= 0.004
        assert abs(volume - counts_by_hour[hour][tag]) <= 0.001 * total


def test_approx_lag_quantiles(spark, data_dir, statuses):
    lags_by_window = defaultdict(list)
    for status in statuses:
        if status.created_at:
            window_start = status.received_at - (
                status.received_at - timestamp_at(0)
            ) % timedelta(minutes=10)
            lags_by_window[window_start].append(
                (status.received_at - status.created_at) // timedelta(milliseconds=1)
            )
    rows = collect_sorted_rows(estimates.approx_lag_quantiles(spark, data_dir))

    assert [row[0] for row in rows] == sorted(lags_by_window)
    for window_start, n_statuses, *quantiles, max_lag in rows:
        lags = lags_by_window[window_start]
        assert (n_statuses, max_lag, quantiles) == (
            len(lags),
            max(lags),
            sorted(quantiles),
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in lags
            assert sum(lag < value for lag in lags) / len(lags) <= probability + 0.005
            assert sum(lag <= value for lag in lags) / len(lags) >= probability - 0.005


def test_sampling_is_unbiased_and_independent_of_row_order(
    spark, data_dir, statuses, tmp_path
):
    counts_by_tag_and_status = Counter(
        (tag, status.status_id) for status in statuses for tag in tags_in(status.text)
    )
    counts_by_tag = defaultdict(list)
    for (tag, _), n in counts_by_tag_and_status.items():
        counts_by_tag[tag].append(n)
    rows = collect_sorted_rows(estimates.sampled_tag_volume(spark, data_dir))
    estimated_volumes = Counter({tag: estimate for tag, _, estimate in rows})

    def is_within_tolerance(estimate: int, counts) -> bool:
        return abs(estimate - sum(counts)) <= 15 * math.hypot(*counts)

    assert all(
        estimate == 10 * sample_count and sample_count <= sum(counts_by_tag[tag])
        for tag, sample_count, estimate in rows
    )
    assert is_within_tolerance(
        estimated_volumes.total(), list(counts_by_tag_and_status.values())
    )
    assert all(
        is_within_tolerance(estimated_volumes[tag], counts)
        for tag, counts in counts_by_tag.items()
        if len(counts) >= 100
    )
    reversed_dir = write_tables(tmp_path, statuses=statuses[::-1])
    assert (
        collect_sorted_rows(estimates.sampled_tag_volume(spark, reversed_dir)) == rows
    )
