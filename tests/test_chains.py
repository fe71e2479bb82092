"""Long chains, in which each node waits for the one before it, take few jobs."""

import random
from itertools import pairwise

import pytest

from synweave.operators import distances, small_graphs, spreading, turn_voting
from synweave.operators.distances import compute_sparse_graph_distances
from synweave.operators.pointers import propagate_root_values
from synweave.operators.senses import build_ego_graphs, induce_senses, name_senses
from tests import brute_force
from tests.graphs import patch_block_size, make_symmetric_edges
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "node BIGINT, cls BIGINT"
PATHS_SCHEMA = "graph INT, u BIGINT, v BIGINT, length INT"


@pytest.fixture
def exchanges(monkeypatch):
    """For each exchange of a vote in turn, the number of histories that it left behind."""
    store = turn_voting.materialize_and_measure
    sizes = []

    def record(rows, *aggregates):
        table, (size, *values) = store(rows, "count(*)", *aggregates)
        sizes.append(size)
        return table, values

    monkeypatch.setattr(turn_voting, "materialize_and_measure", record)
    return sizes


def propagate_seed_labels_reference(edges, seeds):
    ballots = brute_force.compute_votes(edges, "TOP")
    watchers = brute_force.compute_votes(
        [(v, u, weight) for u, v, weight in edges], "TOP"
    )
    labels, waves, front = dict(seeds), dict.fromkeys(seeds, 0), seeds
    while front:
        wave = waves[next(iter(front))] + 1
        reached = {u for node in front for u, _ in watchers[node] if u not in labels}
        front = {
            node: brute_force.select_label(ballots[node], labels) for node in reached
        }
        labels |= front
        waves |= dict.fromkeys(front, wave)
    return [(node, cls, waves[node]) for node, cls in labels.items()]


def test_a_hub_over_a_chain_of_20_000_words(frame, exchanges):
    words = [f"word {n:05d}" for n in range(20_000)]
    chain = make_symmetric_edges(*pairwise(words))
    egos = build_ego_graphs(
        frame(chain + [("hub", word, 1.0) for word in words], "word_edges")
    )
    senses = (
        name_senses(induce_senses(egos))
        .filter("word = 'hub'")
        .select("neighbour", "sense")
    )

    labels, _ = brute_force.propagate_labels_sequentially(chain, words, 10)
    groups = brute_force.group_by_label(labels)
    assert_same_rows(senses, [(word, group[0]) for group in groups for word in group])
    assert len(exchanges) < 15


def test_chains_along_and_across_the_turn_order_span_blocks_of_the_default_size(
    frame, exchanges
):
    across = random.Random(1).sample(range(20_000, 40_000), 20_000)
    chains = make_symmetric_edges(*pairwise(range(20_000)), *pairwise(across))
    labels = turn_voting.vote_sequentially(frame(chains, "sense_links"), 10)
    expected, _ = brute_force.propagate_labels_sequentially(chains, range(40_000), 10)
    assert_same_rows(labels.select("node", "cls"), expected.items())
    assert 1 < len(exchanges) < 15 and set(exchanges) == {40_000}


def test_a_chain_through_a_hundred_blocks_is_jumped(frame, exchanges, monkeypatch):
    patch_block_size(monkeypatch, 30)
    rungs = [(n, n + 2) for n in range(2000, 2300)]
    edges = make_symmetric_edges(
        *pairwise(range(1500)), *pairwise(range(2000, 2302)), *rungs
    )
    labels = turn_voting.vote_sequentially(frame(edges, "sense_links"), 4)
    expected, _ = brute_force.propagate_labels_sequentially(
        edges, sorted({edge[0] for edge in edges}), 4
    )
    assert_same_rows(labels.select("node", "cls"), expected.items())
    assert len(exchanges) < 10


def test_rows_inherit_the_values_of_their_roots(frame):
    chain = [(n, n - 1, n) for n in range(1, 20)]
    rows = [(0, None, None), *chain, (50, 99, 7), (51, 50, 8)]
    inherited = propagate_root_values(frame(rows, "key INT, parent INT, value INT"))
    assert collect_sorted_rows(inherited) == [
        *((n, None) for n in range(20)),
        (50, 7),
        (51, 7),
    ]


def test_classes_spread_along_a_chain_of_20_000_nodes(frame, monkeypatch):
    nodes = random.Random(2).sample(range(10, 20_010), 20_000)
    detours = [(nodes[n + 2], 30_000 + n, 2.0) for n in range(0, 19_000, 500)]
    detours += [(30_000 + n, nodes[n], 1.0) for n in range(0, 19_000, 500)]
    edges = make_symmetric_edges(*pairwise(nodes)) + detours
    seeds = {nodes[0]: 4_000, nodes[14_000]: 3}
    elect, waves = spreading.elect, []
    monkeypatch.setattr(
        spreading, "elect", lambda votes: waves.append(1) or elect(votes)
    )

    spread = spreading.spread_classes(
        frame(edges, "sense_links"), frame(seeds.items(), LABELS_SCHEMA)
    )
    assert_same_rows(spread, propagate_seed_labels_reference(edges, seeds))
    assert len(waves) == spreading.FIRST_SPLIT_WAVE


def test_a_graph_without_nodes_to_bypass_is_not_thin(frame, monkeypatch):
    monkeypatch.setattr(small_graphs, "SMALL_GRAPH_ROWS", 10)
    monkeypatch.setattr(distances, "MAX_BYPASSED_ENDS", 4)
    clique = [(1, u, v, 1) for u in range(6) for v in (None, *range(6))]
    assert compute_sparse_graph_distances(frame(clique, PATHS_SCHEMA)) is None


def test_news_that_moves_on_to_later_passes_is_not_jumped(
    frame, exchanges, monkeypatch
):
    patch_block_size(monkeypatch, 1)
    monkeypatch.setattr("synweave.operators.blocks.RINGS", 0)
    monkeypatch.setattr(
        turn_voting._BlockVotingRunner, "jump_chains", lambda *_: pytest.fail("jumped")
    )
    edges = [(n, n + 1, 1.0) for n in range(16)]
    labels = turn_voting.vote_sequentially(frame(edges, "sense_links"), 5)
    expected, _ = brute_force.propagate_labels_sequentially(edges, range(17), 5)
    assert_same_rows(labels.select("node", "cls"), expected.items())
    assert len(exchanges) > turn_voting.MAX_STALLED_EXCHANGES + 1
