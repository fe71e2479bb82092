"""Small synthetic graphs and edge changes for tests."""

import random
from datetime import UTC, datetime, timedelta
from itertools import combinations

from synweave.operators import blocks

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def make_symmetric_edges(*pairs, weight=1.0):
    return [edge for a, b in pairs for edge in ((a, b, weight), (b, a, weight))]


def make_clique(*nodes, weight=1.0):
    return make_symmetric_edges(*combinations(nodes, 2), weight=weight)


BOW_TIE_EDGES = make_clique("bank", "river", "shore") + make_clique(
    "bank", "money", "loan"
)


def make_random_graph(seed, nodes, edges, hub_share=0.0):
    """Generate directed integer edges with self-loops, duplicates, ties and negative weights."""
    rng = random.Random(seed)

    def sample_node():
        return 0 if rng.random() < hub_share else rng.randrange(nodes)

    return [
        (sample_node(), sample_node(), rng.choice([1.0, 1.0, 2.0, 0.1, 0.2, -1.5]))
        for _ in range(edges)
    ]


def make_edge_change(change_id, src, dst, weight=None, hours=0.0):
    """Build an ``edge_changes`` row: an upsert, or a delete if ``weight`` is None."""
    op = "delete" if weight is None else "upsert"
    return (
        change_id,
        START_TIME + timedelta(hours=hours),
        START_TIME,
        op,
        src,
        dst,
        weight,
    )


def patch_block_size(monkeypatch, edges):
    """Set the number of edges per graph block for the duration of a test."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_EDGES", edges)
    monkeypatch.setattr(blocks, "MAX_BLOCK_EDGES", edges)
