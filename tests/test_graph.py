"""Test the graph algorithms against single-machine reference implementations."""

from collections import Counter

import pytest

from tagtide.graph.communities import detect_tag_communities
from tagtide.graph.components import find_tag_components
from tagtide.graph.cores import compute_core_numbers
from tagtide.graph.distances import compute_hops_from_top_tag
from tagtide.graph.itemsets import find_frequent_itemsets
from tagtide.graph.links import build_links, count_tag_sets
from tagtide.graph.neighbours import (
    find_top_neighbours,
    count_neighbours,
    compute_neighbour_volumes,
)
from tagtide.graph.pagerank import compute_tag_pagerank
from tagtide.graph.stories import track_stories
from tests import brute_force
from tests.made_up import (
    create_df,
    generate_edge_case_tables,
    make_statuses,
    read_statuses,
    collect_sorted_rows,
    tags_in,
)


def create_statuses_df(spark, texts):
    return create_df(spark, make_statuses(*[(0, "ann", text) for text in texts]))


@pytest.fixture(scope="module")
def texts(small_dir):
    """Typical and edge-case status texts, plus a path, a star, an isolated tag and two overlapping large cliques."""
    return [
        *[
            status.text
            for status in read_statuses(small_dir)
            + generate_edge_case_tables()["statuses"]
        ],
        "#hot #tail0",
        *[f"#tail{index} #tail{index + 1}" for index in range(4)],
        *[f"#star #ray{index}" for index in range(20)],
        "#alone #alone",
        " ".join(f"#long{index}" for index in range(150)),
        " ".join(f"#long{index}" for index in range(10, 170)),
    ]


@pytest.fixture(scope="module")
def statuses(spark, texts):
    return create_statuses_df(spark, texts)


@pytest.fixture(scope="module")
def graph(texts):
    return brute_force.build_tag_graph(texts)


def test_neighbour_counts(statuses, graph):
    expected = sorted(
        (tag, len(neighbours)) for tag, neighbours in graph.items() if neighbours
    )
    assert collect_sorted_rows(count_neighbours(statuses)) == expected


def test_top_neighbours(statuses, graph):
    expected = [
        (tag, rank, neighbour, graph[tag][neighbour])
        for tag in sorted(graph)
        for rank, neighbour in enumerate(
            sorted(
                graph[tag], key=lambda neighbour: (-graph[tag][neighbour], neighbour)
            )[:5],
            1,
        )
    ]
    assert (
        collect_sorted_rows(
            find_top_neighbours(statuses), "tag", "rank", "other_tag", "n_together"
        )
        == expected
    )


def test_large_clique_links_are_counted_without_enumerating_pairs(spark):
    long_text = " ".join(f"#t{index:05}" for index in range(40_000))
    statuses = create_statuses_df(
        spark, [long_text, long_text, "#t00007 #t39999 #outside"]
    )

    assert build_links(count_tag_sets(statuses)).listed.count() == 6
    assert Counter(collect_sorted_rows(count_neighbours(statuses), "n_neighbours")) == {
        (39_999,): 39_998,
        (40_000,): 2,
        (2,): 1,
    }
    top_neighbours = find_top_neighbours(statuses, size=2).filter("tag = '#t00007'")
    assert collect_sorted_rows(top_neighbours, "rank", "other_tag", "n_together") == [
        (1, "#t39999", 3),
        (2, "#t00000", 2),
    ]


def test_two_large_cliques_differing_by_one_tag_form_three_tag_groups(spark):
    shared_tags = " ".join(f"#t{index:05}" for index in range(19_999))
    long_texts = [f"{shared_tags} #x", f"{shared_tags} #y"]
    statuses = create_statuses_df(spark, long_texts)

    links = build_links(count_tag_sets(statuses))
    assert (links.listed.count(), links.ties.count(), links.members.count()) == (
        0,
        7,
        20_001,
    )
    assert Counter(collect_sorted_rows(count_neighbours(statuses), "n_neighbours")) == {
        (20_000,): 19_999,
        (19_999,): 2,
    }
    assert set(collect_sorted_rows(compute_core_numbers(statuses), "core_number")) == {
        (19_999,)
    }
    top_neighbours = (
        find_top_neighbours(statuses, size=1).groupBy("other_tag", "n_together").count()
    )
    assert collect_sorted_rows(top_neighbours) == [
        ("#t00000", 1, 2),
        ("#t00000", 2, 19_998),
        ("#t00001", 2, 1),
    ]
    volumes = (
        compute_neighbour_volumes(statuses)
        .groupBy("volume", "n_neighbours", "neighbour_volume")
        .count()
    )
    assert collect_sorted_rows(volumes) == [
        (1, 19_999, 39_998, 15 * 2),
        (2, 20_000, 39_998, 15 * 19_999),
    ]
    burst_statuses = create_df(
        spark,
        make_statuses(
            (0, None, "#quiet"), *[(3600, None, text) for text in long_texts * 4]
        ),
    )
    assert collect_sorted_rows(track_stories(burst_statuses), "n_tags") == [(20_001,)]


def test_connected_components(statuses, graph):
    expected = sorted(
        (tag, *component)
        for tag, component in brute_force.connected_components(graph).items()
    )
    assert collect_sorted_rows(find_tag_components(statuses)) == expected


def test_long_chain_is_one_component(spark):
    chain = create_statuses_df(
        spark, [f"#n{index:03} #n{index + 1:03}" for index in range(300)]
    )
    assert set(
        collect_sorted_rows(find_tag_components(chain), "component", "component_size")
    ) == {("#n000", 301)}


def test_hops_from_top_tag(statuses, graph, texts):
    volumes = Counter(tag for text in texts for tag in tags_in(text))
    hops = brute_force.shortest_path_lengths(
        graph, min(volumes, key=lambda tag: (-volumes[tag], tag))
    )

    def find_predecessor(tag):
        predecessors = [
            neighbour
            for neighbour in graph[tag]
            if tag in hops and hops[neighbour] == hops[tag] - 1
        ]
        return min(predecessors, default=None)

    assert collect_sorted_rows(compute_hops_from_top_tag(statuses)) == [
        (tag, hops.get(tag), find_predecessor(tag)) for tag in sorted(graph)
    ]


def test_top_tag_counts_repeated_occurrences_and_can_be_isolated(spark):
    statuses = create_statuses_df(spark, ["#z #z #z", "#a #b", "#a #b"])
    assert collect_sorted_rows(compute_hops_from_top_tag(statuses)) == [
        ("#a", None, None),
        ("#b", None, None),
        ("#z", 0, None),
    ]


def test_pagerank_scores_are_within_one_percent_of_reference(statuses, graph):
    linked_graph = brute_force.drop_isolated_nodes(graph)
    rows = collect_sorted_rows(compute_tag_pagerank(statuses))
    assert {tag: strength for tag, strength, _ in rows} == {
        tag: linked_graph[tag].total() for tag in linked_graph
    }
    assert {tag: score for tag, _, score in rows} == pytest.approx(
        brute_force.pagerank(linked_graph), rel=0.01
    )


def test_core_numbers(statuses, graph):
    expected = sorted(
        (tag, len(graph[tag]), core)
        for tag, core in brute_force.core_numbers(graph).items()
    )
    assert collect_sorted_rows(compute_core_numbers(statuses)) == expected


@pytest.mark.parametrize("shape", ["statuses", "chain", "long lists"])
def test_community_modularity_is_close_to_louvain(spark, small_dir, texts, shape):
    texts = {
        "statuses": [status.text for status in read_statuses(small_dir)],
        "chain": [f"#n{index:03} #n{index + 1:03}" for index in range(60)],
        "long lists": texts,
    }[shape]
    graph = brute_force.drop_isolated_nodes(brute_force.build_tag_graph(texts))
    rows = collect_sorted_rows(detect_tag_communities(create_statuses_df(spark, texts)))
    community_by_tag = {tag: label for tag, label, _ in rows}
    component_by_tag = brute_force.connected_components(graph)

    assert [tag for tag, _, _ in rows] == sorted(graph)
    for tag, label, size in rows:
        members = [
            other_tag
            for other_tag in community_by_tag
            if community_by_tag[other_tag] == label
        ]
        assert (label, size) == (min(members), len(members))
        assert component_by_tag[tag] == component_by_tag[label]
    assert brute_force.modularity(
        graph, community_by_tag
    ) >= 0.9 * brute_force.louvain_modularity(graph)


@pytest.mark.parametrize("n_tags", [128, 130, 1000])
def test_large_clique_does_not_merge_heavily_weighted_pairs(spark, n_tags):
    tags = [f"#t{index:03}" for index in range(n_tags)]
    texts = [" ".join(tags)] + [
        f"{tag} {other_tag}" for tag, other_tag in zip(tags[::2], tags[1::2])
    ] * 100
    graph = brute_force.build_tag_graph(texts)
    community_by_tag = dict(
        collect_sorted_rows(
            detect_tag_communities(create_statuses_df(spark, texts)), "tag", "community"
        )
    )
    assert brute_force.modularity(
        graph, community_by_tag
    ) >= 0.9 * brute_force.louvain_modularity(graph)


def test_frequent_itemsets(statuses, texts):
    expected = [
        (tag_set, len(tag_set.split(" ")), count, count / len(texts))
        for tag_set, count in sorted(brute_force.frequent_itemsets(texts, 5).items())
    ]
    assert collect_sorted_rows(find_frequent_itemsets(statuses)) == expected


def test_support_threshold_counts_rows_without_tags(spark):
    statuses = create_statuses_df(spark, ["#a #b"] * 7 + ["#c #d"] * 6 + [None] * 87)
    assert collect_sorted_rows(
        find_frequent_itemsets(statuses, max_tags=2, min_support=0.07)
    ) == [("#a #b", 2, 7, 0.07)]
