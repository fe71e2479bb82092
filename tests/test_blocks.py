from itertools import pairwise

from synweave.operators import turn_voting
from synweave.operators.blocks import cut_into_blocks
from synweave.operators.turn_voting import ascending
from tests import brute_force
from tests.graphs import patch_block_size, make_random_graph, make_symmetric_edges
from tests.support import assert_same_rows


def test_hub_that_fits_one_block_does_not_replicate_neighbours_to_all_blocks(
    frame, monkeypatch
):
    patch_block_size(monkeypatch, 500)
    hub = 9999
    edges = make_symmetric_edges(
        *pairwise(range(2000)), *((hub, n) for n in range(0, 2000, 5))
    )
    edges_df = frame(edges, "sense_links")
    with cut_into_blocks(
        edges_df.selectExpr("u AS node"), edges_df, ascending
    ) as blocks:
        assert (
            blocks.hub_edges is None
            and blocks.members.filter(f"node = {hub}").count() == 1
        )
        assert blocks.nodes.filter(f"node != {hub} AND size(readers) > 3").isEmpty()


def test_later_exchanges_send_only_subgraphs_with_incoming_updates(frame, monkeypatch):
    patch_block_size(monkeypatch, 12)
    monkeypatch.setattr(turn_voting, "MIN_SPARSE_NEWS", 0)
    monkeypatch.setattr(turn_voting, "SPARSE_SHARE", 1)
    find_active = turn_voting._BlockVotingRunner._awake
    active_fractions = []

    def record_active_fraction(runner, latest):
        active_df = find_active(runner, latest)
        active_fractions.append(active_df.count() / runner._pieces[1])
        return active_df

    monkeypatch.setattr(
        turn_voting._BlockVotingRunner, "_awake", record_active_fraction
    )
    edges = make_random_graph(seed=5, nodes=60, edges=150, hub_share=0.15)
    labels_df = turn_voting.vote_sequentially(frame(edges, "sense_links"), 4)
    node_order = sorted({node for edge in edges for node in edge[:2]})
    expected, _ = brute_force.propagate_labels_sequentially(edges, node_order, 4)
    assert_same_rows(labels_df.select("node", "cls"), expected.items())
    assert len(active_fractions) > 1 and active_fractions[-1] < active_fractions[0]
