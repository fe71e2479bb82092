"""Test that small connected components of a large graph are labelled without block partitioning."""

import random
from itertools import pairwise

import pytest

from synweave.operators import islands, turn_voting
from synweave.operators.blocks import cut_into_blocks
from synweave.operators.turn_voting import ascending, hash_order, vote_sequentially
from tests import brute_force
from tests.graphs import patch_block_size, make_random_graph, make_symmetric_edges
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.fixture
def always_searched(monkeypatch):
    monkeypatch.setattr(islands, "MIN_SEARCHED_EDGES", 1)
    monkeypatch.setattr(islands, "SEARCH_STEPS", 4)
    monkeypatch.setattr(islands, "PACK_EDGES", 400)


def test_small_components_are_excluded_from_block_partitioning(
    spark, frame, monkeypatch
):
    original_cut_into_blocks = turn_voting.cut_into_blocks
    edge_counts = []

    def record_edge_count(nodes, edges, order):
        edge_counts.append(edges.count())
        return original_cut_into_blocks(nodes, edges, order)

    monkeypatch.setattr(turn_voting, "cut_into_blocks", record_edge_count)
    chain = make_symmetric_edges(*pairwise(range(-100, 0)))
    pairs_df = spark.range(500_000).selectExpr("id AS u", "id ^ 1 AS v", "1D AS weight")
    labels_df = vote_sequentially(pairs_df.union(frame(chain, "sense_links")), 2)
    assert edge_counts == [len(chain)]
    assert (
        labels_df.count()
        == labels_df.filter("cls = IF(node < 0, -99, node | 1)").count()
        == 500_100
    )


@pytest.mark.parametrize(
    ("order", "weighting"), [(ascending, "TOP"), (hash_order, "DIST_LOG")]
)
def test_mixed_small_components_and_blocks_match_sequential_reference(
    frame, monkeypatch, always_searched, order, weighting
):
    monkeypatch.setattr(islands, "MAX_ISLAND_EDGES", 60)
    edges = [
        (u + 10 * n, v + 10 * n, weight)
        for n in range(-10, 20)
        for u, v, weight in make_random_graph(seed=n, nodes=6, edges=7)
    ]
    edges += make_symmetric_edges(
        *pairwise(range(300, 330)), *((400, n) for n in range(401, 440)), (400, 400)
    )
    edges += [(n, 500, 1.0) for n in range(501, 570)] + [(400, 3, 2.0), (13, 400, 2.0)]
    edges_with_counts = [(*edge, 1 + n % 3) for n, edge in enumerate(edges)]
    edges_df = frame(
        edges_with_counts, "u BIGINT, v BIGINT, weight DOUBLE, copies BIGINT"
    )

    nodes_df = edges_df.selectExpr("explode(array(u, v)) AS node").distinct()
    node_order = [row.node for row in nodes_df.orderBy(order("node")).collect()]
    expanded_edges = edges + [
        (u, v, 0.0) for u, v, _, copies in edges_with_counts for _ in range(copies - 1)
    ]
    expected, _ = brute_force.propagate_labels_sequentially(
        expanded_edges, node_order, 4, weighting
    )
    labels = collect_sorted_rows(vote_sequentially(edges_df, 4, order, weighting))
    assert_same_rows([row[:2] for row in labels], expected.items())
    assert labels == collect_sorted_rows(
        vote_sequentially(edges_df.selectExpr("*", "1 AS graph"), 4, order, weighting)
    )


def test_handles_graph_with_only_small_components(frame, always_searched):
    labels_df = vote_sequentially(
        frame(make_symmetric_edges((1, 2)), "sense_links"), 3, weighting="DIST_LOG"
    )
    assert collect_sorted_rows(labels_df) == [(1, 2, 1), (2, 2, 0)]


def test_subgraphs_attached_to_hub_are_not_split_across_blocks(
    frame, monkeypatch, always_searched
):
    patch_block_size(monkeypatch, 250)
    nodes = random.Random(1).sample(range(1, 1501), 1500)
    paths = [[0, *nodes[start : start + 5]] for start in range(0, 1500, 5)]
    edges_df = frame(
        make_symmetric_edges(*(edge for path in paths for edge in pairwise(path))),
        "sense_links",
    )
    labels_df, remaining_df = islands.vote_on_small_components(
        edges_df, 1, hash_order, "TOP"
    )
    assert labels_df.isEmpty()
    expected_centres = [
        (0, None),
        *((node, min(path[1:])) for path in paths for node in path[1:]),
    ]
    assert_same_rows(remaining_df.select("u", "centre").distinct(), expected_centres)
    with cut_into_blocks(
        remaining_df.selectExpr("u AS node"), remaining_df, hash_order
    ) as blocks:
        assert blocks.members.filter("block != home").count() < 100


def test_block_boundaries_are_computed_only_once(frame):
    edges_df = frame(make_symmetric_edges((1, 2), (2, 3)), "sense_links")
    with cut_into_blocks(
        edges_df.selectExpr("u AS node"), edges_df, ascending
    ) as blocks:
        assert "Aggregate" not in get_executed_plan(
            blocks.nodes.filter("home IS NOT NULL")
        )
