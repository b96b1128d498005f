import math
import random

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from tagtide.llm.mixing import (
    truncate_to_size,
    assign_cyclic_weights,
    mix_sources,
    repeat_copies,
    with_size_and_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
    tokenize,
)

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long, quality double"


def run_mix_sources(spark, rows, weights, **kwargs):
    weights = spark.createDataFrame(list(weights.items()), "source string, weight int")
    return mix_sources(
        spark.createDataFrame(rows, SIZED_DOCS_SCHEMA), weights, **kwargs
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = [
        "",
        "Z",
        "a",
        *(f"s{i:03}" for i in range(200)),
        "é",
        "\uffff",
        "😀",
        None,
    ]
    docs_df = spark.createDataFrame(
        [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect()) == dict(
        zip(sources, [5, 2, 1] * 100)
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rows = [(1, "a", 10, 1.0), (2, "b", 100, 1.0), (3, None, 890, 1.0)]
    mix_df = run_mix_sources(spark, rows, {"a": 5, "b": 2, None: 1}).orderBy("doc_id")
    assert [(row.target, row.copies) for row in mix_df.collect()] == [
        (30, 3),
        (300, 3),
        (670, 1),
    ]
    assert sorted(
        repeat_copies(mix_df).filter("doc_id = 1").select("epoch").collect()
    ) == [(1,), (2,), (3,)]


def test_sampling_matches_sorted_scan_and_favors_high_quality(spark):
    rng = random.Random(5)
    rows = [
        (i, rng.choice("aaabbc"), rng.randrange(1, 99), rng.choice([0.1, 1.0]))
        for i in range(6000)
    ]
    result = run_mix_sources(spark, rows, {"a": 1, "b": 4, "c": 3}).withColumn(
        "hash", xxhash64("doc_id", lit(0))
    )
    result = result.collect()
    for source in "abc":
        source_rows = [row for row in result if row.source == source]
        source_rows.sort(
            key=lambda row: -math.log(((row.hash % 2**64 >> 12) + 0.5) / 2**52)
            / row.quality
        )
        epochs, budget = divmod(source_rows[0].target, source_rows[0].source_size)
        for row in source_rows:
            assert row.copies == epochs + (budget >= row.size / 2)
            budget -= row.size
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=50
        )
    sampled_qualities = [
        row.quality for row in result if row.source == "a" and row.copies
    ]
    assert sampled_qualities.count(1.0) > 5 * sampled_qualities.count(0.1)


def test_exact_mix_meets_each_target_by_truncating_one_copy(spark):
    lengths = {0: 200_000, 1: 30, 2: 41, 3: 50_000, 4: 0, 5: 29}
    texts = {
        i: "\n" + "".join(f"w{j}\xa0😀 \t" for j in range(n))
        for i, n in lengths.items()
    } | {6: None}
    docs_df = with_size_and_quality(
        make_docs_df(spark, texts.items()).withColumn(
            "source", expr("string(doc_id % 2)")
        )
    )
    copies = truncate_to_size(
        repeat_copies(
            mix_sources(docs_df, assign_cyclic_weights(docs_df, [3, 2]), exact=True)
        )
    ).collect()
    assert all(
        len(tokenize(row.text)) == row.size and texts[row.doc_id].startswith(row.text)
        for row in copies
    )
    assert [
        sum(row.size for row in copies if row.source == source) for source in "01"
    ] == [150_060, 100_040]
    assert sorted(
        (row.source, row.epoch) for row in copies if row.text != texts[row.doc_id]
    ) == [("0", 1), ("1", 2)]


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    rows = [
        (1, "a", 5, 1.0),
        (1, "a", 5, 1.0),
        (2, "a", 5, None),
        (None, "a", 5, math.nan),
        (3, "a", None, 1.0),
    ]
    rows += [(4, "empty", 0, 1.0), (5, "unweighted", 20, 1.0)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SIZED_DOCS_SCHEMA),
        "key pool doc target route epochs",
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("empty", 1)], "source string, weight int"
    )
    result = mix_sources(docs_df, weights_df, share=0.25).orderBy("doc_id").collect()
    assert [row.copies for row in result] == [0, 1, 1, 0, 0, 0, 0]
    assert {(row.key, row.pool, row.doc, row.route, row.epochs) for row in result} == {
        ("mine",) * 5
    }
    assert run_mix_sources(spark, [], {}).count() == 0


def test_size_counts_words(spark):
    for row in with_size_and_quality(
        make_docs_df(spark, enumerate(EDGE_CASE_TEXTS))
    ).collect():
        assert row.size == len(tokenize(row.text)) and 0 <= row.quality <= 1
