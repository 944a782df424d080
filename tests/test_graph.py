"""Test graph algorithms against Python reference implementations."""

import random

import pytest

from roadtally.operators import graph
from tests import plain
from tests.builders import frame
from tests.compare import assert_rows, to_sorted_rows


def edges_frame(spark, edges):
    return frame(spark, edges, a="string", b="string")


def test_connected_components_of_chain_star_and_random_edges(
    spark, many_partitions, monkeypatch
):
    # Only the first iteration exceeds the broadcast limit.
    monkeypatch.setattr("roadtally.runtime.BROADCAST_MAX_ROWS", 500)
    rng = random.Random(1)
    edges = [(f"chain{index}", f"chain{index + 1}") for index in range(400)]
    edges += [("hub", f"leaf{index}") for index in range(400)] + [
        ("loop", "loop"),
        ("x", "y"),
        ("y", "x"),
    ]
    edges += [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(220)]
    nodes_by_component = {}
    for node, component in to_sorted_rows(
        graph.connected_components(edges_frame(spark, edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
    expected = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_without_edges_every_node_is_its_own_component(spark):
    nodes_df = frame(spark, [("a",), ("b",)], name="string")
    assert_rows(
        graph.label_components(nodes_df, "name", edges_frame(spark, [])),
        [("a", "a"), ("b", "b")],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_hop_distances_use_nearest_anchor_and_break_ties_by_smallest_id(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(graph, "BROADCAST_MAX_ROWS", broadcast_limit)
    edges = [
        ("m2", "p"),
        ("p", "q"),
        ("q", "r"),
        ("r", "m1"),
        ("s", "q"),
        ("s", "t"),
        ("m1", "m2"),
        ("x", "y"),
    ]
    anchors_df = frame(spark, [("m1",), ("m2",), ("m3",)], node="string")
    expected = [
        ("p", 1, "m2"),
        ("r", 1, "m1"),
        ("q", 2, "m1"),
        ("s", 3, "m1"),
        ("t", 4, "m1"),
    ]
    assert_rows(
        graph.compute_hop_distances(anchors_df, edges_frame(spark, edges)).filter(
            "hops > 0"
        ),
        expected,
    )
