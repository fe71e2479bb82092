import pytest
from synweave.operators import small_graphs, triangles, turn_voting
from synweave.operators.turn_voting import seeded_order, vote_sequentially
from tests.graphs import patch_block_size, make_random_graph
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("weighting", ["TOP", "DIST_LOG"])
def test_reusing_blocks_with_different_node_order_preserves_labels(
    frame, monkeypatch, weighting
):
    rows = [(1, *edge) for edge in make_random_graph(2, 25, 60, hub_share=0.2)] + [
        (2, 90, 91, 1.0)
    ]
    edges = frame(rows, "graph BIGINT, u BIGINT, v BIGINT, weight DOUBLE")
    in_task_labels = collect_sorted_rows(
        vote_sequentially(edges, 2, seeded_order(1), weighting)
    )

    monkeypatch.setattr(small_graphs, "SMALL_GRAPH_ROWS", 10)
    patch_block_size(monkeypatch, 15)
    with turn_voting.shared_blocks(edges, weighting) as blocks:
        assert (
            collect_sorted_rows(
                vote_sequentially(edges, 2, seeded_order(1), weighting, blocks)
            )
            == in_task_labels
        )
