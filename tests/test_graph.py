"""Validate graph algorithms against BFS and linear algebra reference results on chains, cycles and hubs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from quadmill.operators.blank_nodes import canonicalise
from quadmill.operators.distances import hop_distances
from quadmill.operators.pagerank import pagerank
from quadmill.operators.traversal import connected_components, propagate_labels
from tests.support import link, literal, rows, statements, table

LINK_SCHEMA = "source string, target string"


def chain(prefix: str, length: int) -> list[tuple]:
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def make_random_edges(seed: int, num_nodes: int, num_edges: int) -> list[tuple]:
    rng = random.Random(seed)
    return sorted(
        {
            (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
            for _ in range(num_edges)
        }
    )


def search(edges, start: str, both_ways: bool = False) -> dict[str, int]:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        if both_ways:
            neighbours[target].add(source)
    depths, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - depths.keys():
            depths[neighbour] = depths[node] + 1
            queue.append(neighbour)
    return depths


def test_labels_propagate_through_long_chains_and_cycles(spark):
    edges = [
        *chain("c", 500),
        *make_random_edges(1, 25, 36),
        ("c500", "n0"),
        ("c3", "c90"),
        *chain("r", 6),
        ("r6", "r0"),
    ]
    origins = ["c0", "n1", "n2", "r3", "unlinked"]
    actual = propagate_labels(
        table(spark, edges, LINK_SCHEMA),
        table(spark, [(o,) for o in origins], "origin string"),
    )
    expected = [
        (node, origin, depth)
        for origin in origins
        for node, depth in search(edges, origin).items()
    ]
    assert rows(actual) == sorted(expected)


def test_connected_components_match_bfs(spark):
    edges = [
        *chain("c", 80),
        *make_random_edges(2, 60, 45),
        *(("hub", f"leaf{n}") for n in range(50)),
        ("loop", "loop"),
    ]
    members = defaultdict(set)
    for node, component in rows(connected_components(table(spark, edges, LINK_SCHEMA))):
        members[component].add(node)
    expected = {frozenset(search(edges, source, both_ways=True)) for source, _ in edges}
    assert set(map(frozenset, members.values())) == expected


def test_contraction_computes_hop_distances_beyond_bfs_depth_limit(spark):
    edges = [
        *chain("c", 60),
        *make_random_edges(3, 14, 30),
        ("c60", "n0"),
        ("c10", "c25"),
        ("c7", "twig"),
        *chain("apart", 3),
    ]
    distances = hop_distances(table(spark, edges, LINK_SCHEMA), "c4", plain_levels=2)
    assert rows(distances) == sorted(search(edges, "c4", both_ways=True).items())


def test_pagerank_is_within_tolerance_with_hub_and_sink(spark):
    edges = [
        *make_random_edges(4, 40, 70),
        *((f"fan{n}", "hub") for n in range(200)),
        ("hub", "sink"),
        ("sink", "hub"),
    ]
    non_loop_edges = [(source, target) for source, target in edges if source != target]
    nodes = sorted({node for edge in non_loop_edges for node in edge})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target in non_loop_edges:
        transition_matrix[nodes.index(target), nodes.index(source)] = 1
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    exact = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    scores = dict(rows(pagerank(table(spark, edges, LINK_SCHEMA))))
    assert scores == pytest.approx(dict(zip(nodes, exact)), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def address(label: str, street: str) -> list[tuple]:
    return [
        link("org", "address", f"_:{label}"),
        link(f"_:{label}", "previous", f"_:{label}old"),
        literal(f"_:{label}old", "street", street),
    ]


def make_blank_node_cycle(labels: str, predicate: str) -> list[tuple]:
    return [
        link(f"_:{predicate}{a}", predicate, f"_:{predicate}{b}")
        for a, b in zip(labels, labels[1:] + labels[0])
    ]


def test_canonicalise_deduplicates_only_isomorphic_blank_node_structures(spark):
    data = [
        *address("a", "High"),
        *address("b", "High"),
        *address("c", "Low"),
        *make_blank_node_cycle("abc", "next"),
        *make_blank_node_cycle("zyx", "next"),
        *make_blank_node_cycle("defghi", "next"),
        literal("s", "note", "x", g="_:g1"),
        literal("s", "note", "x", g="_:g2"),
        literal("s", "note", "_:not a node"),
    ]
    canonical = canonicalise(statements(spark, data)).collect()
    copy_counts = defaultdict(list)
    for row in canonical:
        copy_counts[row.p].append(row.copies)
    assert {predicate: sorted(counts) for predicate, counts in copy_counts.items()} == {
        "address": [1, 2],
        "previous": [1, 2],
        "street": [1, 2],
        "next": [1] * 6 + [2] * 3,
        "note": [2],
    }
    single_address = canonicalise(statements(spark, address("other", "High"))).collect()
    assert {row[:-1] for row in single_address} <= {row[:-1] for row in canonical}


def test_canonicalise_deduplicates_highly_symmetric_structures(spark):
    def make_symmetric_graph(prefix: str) -> list[tuple]:
        labels = random.Random(prefix).sample(range(1000), 50)
        bipartite_links = [
            link(f"_:{prefix}{side}", "twin", f"_:{prefix}twin{n}")
            for n in labels
            for side in ("left", "right")
        ]
        branch_links = [
            link(f"_:{prefix}root", "branch", f"_:{prefix}branch{n}") for n in labels
        ]
        return (
            bipartite_links
            + branch_links
            + [
                link(f"_:{prefix}branch{n}", "leaf", f"_:{prefix}leaf{999 - n}")
                for n in labels
            ]
        )

    canonical = canonicalise(
        statements(spark, make_symmetric_graph("a") + make_symmetric_graph("b"))
    )
    assert rows(canonical.groupBy("p", "copies").count()) == [
        ("branch", 2, 50),
        ("leaf", 2, 50),
        ("twin", 2, 100),
    ]
