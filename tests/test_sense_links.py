from synweave.operators.senses import build_ego_graphs, induce_senses, link_senses
from tests.graphs import make_clique
from tests.support import measure_shuffle_bytes


def test_ego_edges_are_shuffled_without_entry_columns(frame, no_broadcasts):
    ego_graphs = build_ego_graphs(
        frame(make_clique(*map(str, range(40))), "word_edges")
    )
    links = link_senses.__wrapped__(ego_graphs, induce_senses(ego_graphs))
    assert measure_shuffle_bytes(links) < 150 * ego_graphs.edges.count()
    assert len(set(links.collect())) == 40 * 39
