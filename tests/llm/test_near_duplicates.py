import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tagtide.llm import circles
from tagtide.llm.minhash import (
    compute_miss_rate,
    build_shingle_sets,
    compute_sketches,
    explode_lsh_keys,
)
from tagtide.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_docs_df,
    random_words,
    with_conflicting_columns,
    tokenize,
)

SHINGLE_SETS_SCHEMA = "doc_id long, set_hash long, shingles array<long>"


def shingles(text):
    words = [word.encode().lower() for word in tokenize(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(rows, min_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left & right)
        if (
            overlap
            and right_id not in groups[left_id]
            and 100 * overlap >= min_percent * (len(left) + len(right) - overlap)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def rows():
    """Return two clusters with a bridge document, a chain of small edits, pairs at the threshold, boilerplate and edge cases."""
    rng = random.Random(14)
    base = random_words(rng, 150)
    boilerplate = random_words(rng, 60)
    texts = [replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(200)]
    texts += [replace_random_words(rng, words, 1) for words in texts[:40]]
    bridge = replace_random_words(rng, base, 2)
    second_base = replace_random_words(rng, bridge, 2)
    texts += [
        base,
        bridge,
        second_base,
        *(replace_random_words(rng, words, 1) for words in (base, second_base) * 90),
    ]
    texts += itertools.accumulate(
        range(40),
        lambda words, _: replace_random_words(rng, words, 2),
        initial=random_words(rng, 200),
    )
    texts += [boilerplate + random_words(rng, rng.randrange(1, 30)) for _ in range(60)]
    for n_shared in (79, 80, 84, 85):
        full_doc = random_words(rng, 104)
        texts += [full_doc, full_doc[: n_shared + 4]]
    long_doc = random_words(rng, 30_000)
    texts = [
        " ".join(words)
        for words in [
            *texts,
            long_doc,
            replace_random_words(rng, long_doc, 300),
            *[texts[0]] * 20,
        ]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n\tB",
        "b a",
        "a b a",
        "É b",
        "é b",
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(("min_percent", "block_size"), [(85, 256), (85, 8), (80, 16)])
def test_groups_match_brute_force_regardless_of_block_size(
    spark, rows, min_percent, block_size
):
    groups_df = group_near_duplicates(
        make_docs_df(spark, rows), min_percent, block_size=block_size
    )
    assert sorted(groups_df.collect()) == brute_force_groups(rows, min_percent)


def test_separates_similar_clusters_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    rng, join_row_counts = random.Random(19), []
    base_a = random_words(rng, 150)
    base_b = ["changed" if i % 30 == 29 else word for i, word in enumerate(base_a)]
    texts = [replace_random_words(rng, base, 1) for base in (base_a, base_b) * 400] + [
        random_words(rng, 150)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    docs_df = make_docs_df(spark, rows)
    monkeypatch.setattr(
        circles, "light_side", lambda df: join_row_counts.append(df.count()) or df
    )

    links = circles.find_verified_links(
        docs_df.selectExpr("0L AS leader", "doc_id"),
        build_shingle_sets(docs_df, 5),
        85,
        16,
    ).collect()
    cluster_sizes = Counter(row.root for row in set(links))
    assert [size for _, size in cluster_sizes.most_common(2)] == [400, 400]
    assert all(row.doc_id % 2 == row.root % 2 for row in links)
    assert sum(join_row_counts) < 2 * len(rows)


def test_pages_sharing_a_template_link_only_to_their_near_duplicates(
    spark, monkeypatch
):
    rng, join_row_counts = random.Random(21), []
    template = random_words(rng, 100)
    pages = [random_words(rng, 40) for _ in range(400)]
    rows = list(
        enumerate(
            " ".join(template + body)
            for page in pages
            for body in (page, replace_random_words(rng, page, 1))
        )
    )
    docs_df = make_docs_df(spark, rows)
    monkeypatch.setattr(
        circles, "light_side", lambda df: join_row_counts.append(df.count()) or df
    )

    links_df = circles.find_verified_links(
        docs_df.selectExpr("0L AS leader", "doc_id"),
        build_shingle_sets(docs_df, 5),
        85,
        16,
    )
    assert {
        tuple(sorted(row)) for row in links_df.filter("doc_id <> root").collect()
    } == {(i, i + 1) for i in range(0, len(rows), 2)}
    assert sum(join_row_counts) < 3 * len(rows)


@pytest.mark.parametrize("min_percent", [50, 80, 85, 100])
def test_sets_at_threshold_share_one_of_their_rarest_shingles(spark, min_percent):
    rows = []
    for size in range(1, 60):
        full_set = [100 * size + i for i in range(size)]
        rows += [
            (size, 0, full_set),
            (-size, 1, full_set[: math.ceil(size * min_percent / 100)]),
        ]
    keys_df = circles.rarest_shingles(
        spark.createDataFrame(rows * 2, SHINGLE_SETS_SCHEMA), min_percent
    ).distinct()
    shared_keys_df = (
        keys_df.groupBy("key")
        .agg(F.max("doc_id").alias("size"), count("*").alias("n"))
        .filter("n = 2")
    )
    assert {row.size for row in shared_keys_df.collect()} == set(range(1, 60))


def test_lsh_miss_rate_matches_theoretical_rate(spark):
    rng = random.Random(15)
    full_docs = [random_words(rng, 54) for _ in range(2000)]
    docs_df = make_docs_df(
        spark,
        [
            (i, " ".join(words[:n]))
            for i, words in enumerate(full_docs)
            for n in (54, 34)
        ],
    )
    keys_df = explode_lsh_keys(compute_sketches(docs_df, width=5, side=4))
    n_colliding_pairs = (
        keys_df.groupBy("doc_id", "key")
        .count()
        .filter("count = 2")
        .agg(count_distinct("doc_id"))
        .first()[0]
    )
    assert keys_df.count() == 4000 * 64
    assert 1 - n_colliding_pairs / 2000 == pytest.approx(
        compute_miss_rate(0.6, 4), abs=0.03
    )


def test_handles_edge_cases_column_conflicts_and_empty_input(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "b"),
        (3, "c"),
        (4, "c"),
        (5, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "component_id root leader count row"
    )
    deduplicated_df = drop_near_duplicates(docs_df).orderBy("doc_id")
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.collect()] == [None, None, 1, 2, 5, 6]
    assert group_near_duplicates(make_docs_df(spark, [])).count() == 0
