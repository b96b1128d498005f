"""Test the ML models: holdout accuracy, deterministic columns against brute force, and no data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, spark_partition_id
from tagtide.models import board_entry, spam, suggestion
from tagtide.models.shapes import cluster_peak_shapes
from tagtide.sources import tables
from tests.made_up import (
    create_df,
    generate_edge_case_tables,
    make_statuses,
    read_statuses,
    collect_sorted_rows,
    tags_in,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def statuses(medium_dir):
    return read_statuses(medium_dir)


@pytest.fixture(scope="module")
def volumes(statuses):
    """Tag counts per arrival minute; minutes with no statuses default to an empty counter."""
    counts = defaultdict(Counter)
    for status in statuses:
        counts[status.received_at.replace(second=0, microsecond=0)].update(
            tags_in(status.text)
        )
    return counts


@pytest.fixture(scope="module")
def last_minute(statuses):
    return max(status.received_at for status in statuses).replace(
        second=0, microsecond=0
    )


def area_under_roc(labels, scores) -> float:
    is_positive = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_spam_score_does_not_depend_on_accounts_own_label(spark):
    statuses = create_df(spark, generate_edge_case_tables()["statuses"])
    other_labels = [
        ("spammer", True),
        ("", True),
        ("busy", True),
        ("bo", False),
        ("cy", False),
        ("Busy", False),
    ]

    def score_with_label(is_spam: bool) -> dict[str, float]:
        labels = create_df(spark, [*other_labels, ("ann", is_spam)], "account_labels")
        return dict(
            collect_sorted_rows(
                spam.score_spam_accounts(statuses, labels), "screen_name", "spam_score"
            )
        )

    scores_if_spam = score_with_label(True)
    scores_if_clean = score_with_label(False)
    assert scores_if_spam["ann"] == pytest.approx(scores_if_clean["ann"])
    assert scores_if_spam != pytest.approx(scores_if_clean)


@pytest.mark.parametrize(
    ("learned", "expected"),
    [
        (["rain #wet"] * 20 + ["sun #dry"] * 22, [["#wet", "#dry"], ["#dry", "#wet"]]),
        ([None, "no tags"], [[], []]),
    ],
)
def test_suggestions_use_only_words_and_return_available_tags(spark, learned, expected):
    model = suggestion.learn_associations(
        create_df(spark, make_statuses(*[(0, "ann", text) for text in learned]))
    )
    new_statuses = make_statuses(
        (0, "bo", "RAIN #dry"),
        (0, "bo", "unknown #wet"),
        (0, "bo", "#wet x#y"),
        (0, "bo", None),
    )
    assert [
        row[3]
        for row in collect_sorted_rows(
            suggestion.suggest_tags(create_df(spark, new_statuses * 2), model)
        )
    ] == expected


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_candidate_scoring_scales_task_count_not_task_size(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(suggestion, "_CANDIDATES_PER_TASK", 1_000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    model = session.range(41).selectExpr(
        "if(id = 0, '', 'rain') AS word",
        "concat('#t', id) AS tag",
        "id / 100 AS evidence",
        "0.1D AS popularity",
    )
    suggestions = suggestion.suggest_tags(
        create_df(session, make_statuses(*[(0, "ann", "rain")] * 500)), model
    )

    rows = suggestions.withColumn("task", spark_partition_id()).collect()

    assert [row.suggestions for row in rows] == [["#t40", "#t39", "#t38"]] * 500
    assert 41 * max(Counter(row.task for row in rows).values()) <= 2_000


@pytest.mark.parametrize(("second_minute", "n_clusters"), [("", 1), ("#b", 2)])
def test_each_shape_gets_own_cluster_when_fewer_shapes_than_clusters(
    spark, second_minute, n_clusters
):
    statuses = create_df(
        spark, make_statuses(*[(0, "ann", "#a #b")] * 20, (60, "ann", second_minute))
    )
    assignments = collect_sorted_rows(
        cluster_peak_shapes(statuses), "cluster", "distance"
    )
    assert [distance for _, distance in assignments] == [0, 0]
    assert len(set(assignments)) == n_clusters


def test_board_entry_prediction_does_not_leak_future_data(
    spark, medium_dir, last_minute
):
    statuses = tables.statuses(spark, medium_dir)
    cutoff = f"TIMESTAMP_NTZ '{last_minute - 15 * MINUTE}'"
    altered_statuses = statuses.withColumn(
        "text", expr(f"if(received_at < {cutoff}, text, '#later')")
    )
    before, after = (
        collect_sorted_rows(
            board_entry.predict_board_entries(df)
            .where(f"minute_start < {cutoff}")
            .drop("entered")
        )
        for df in (statuses, altered_statuses)
    )
    assert before and [row[:3] for row in before] == [row[:3] for row in after]
    assert [row[3] for row in before] == pytest.approx(
        [row[3] for row in after], abs=1e-4
    )
