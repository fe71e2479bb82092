import pytest

from synweave.operators import pack_voting, voting
from synweave.operators.voting import init_singleton_labels, vote_simultaneously
from tests import brute_force
from tests.graphs import make_random_graph
from tests.support import assert_same_rows

LABELS_SCHEMA = "node BIGINT, cls BIGINT"


def test_large_graph_avoids_shuffling_one_row_per_vote(spark, monkeypatch):
    monkeypatch.setattr(
        voting, "elect", lambda *_: pytest.fail("votes were grouped as rows")
    )
    endpoint_exprs = "id DIV 5 AS u", "id DIV 25 * 5 + id % 5 AS v"
    cliques = spark.range(250_000).selectExpr(*endpoint_exprs, "1D AS weight")
    labels = vote_simultaneously(cliques, init_singleton_labels(cliques, "u"), 2)
    assert_same_rows(labels, [(node, node - node % 5) for node in range(50_000)])


@pytest.mark.parametrize(("steps", "packs"), [(1, 3), (11, 2)])
def test_partitioned_voting_handles_null_classes_dropped_labels_and_extreme_ids(
    frame, steps, packs
):
    min_long, max_long = -(2**63), 2**63 - 1
    dead_end_chain = [(n, n + 1, 1.0) for n in range(500, 507)]
    edges = make_random_graph(1, 200, 500, hub_share=0.3) + dead_end_chain
    edges += [
        (min_long, max_long, 1.0),
        (max_long, min_long, 1.0),
        (-1, min_long, 1.0),
        (-1, max_long, 1.0),
        (-2, -1, 1.0),
    ]
    initial_labels = {u: None if u % 9 == 3 else u for u, _, _ in edges} | {900: 900}
    graph = frame(edges, "sense_links")
    labels = frame(initial_labels.items(), LABELS_SCHEMA)
    expected = brute_force.propagate_labels_synchronously(edges, initial_labels, steps)
    assert_same_rows(
        pack_voting.vote_in_partitions(graph, labels, steps, packs), expected.items()
    )


@pytest.mark.parametrize("start", [{}, {2: 7}, {3: None}])
def test_voting_handles_partitions_without_edges_consumers_or_labels(frame, start):
    edges = [(1, 2, 1.0), (2, 3, 1.0)]
    graph = frame(edges, "sense_links")
    labels = frame(start.items(), LABELS_SCHEMA)
    expected = brute_force.propagate_labels_synchronously(edges, start, 2)
    assert_same_rows(
        pack_voting.vote_in_partitions(graph, labels, 2, 7), expected.items()
    )


def test_unsupported_graphs_fall_back_to_joins(frame, monkeypatch):
    monkeypatch.setattr(pack_voting, "MIN_PACKED_EDGES", 0)
    monkeypatch.setattr(pack_voting, "MAX_PACKED_DEGREE", 1)

    def get_partition_count(edge, labels_schema=LABELS_SCHEMA):
        return pack_voting.choose_partition_count(
            frame([(1, 2, 1.0), edge], "sense_links"), frame([], labels_schema)
        )

    assert get_partition_count((2, 1, 1.0)) and not get_partition_count(
        (2, 1, 1.0), "node BIGINT, cls STRING"
    )
    assert not any(
        map(
            get_partition_count,
            [(1, 3, 1.0), (2, None, 1.0), (2, 1, None), (2, 1, 1e308)],
        )
    )
