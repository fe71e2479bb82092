import pytest

from synweave import settle_graph
from synweave.queries.clustering import graph_clustering_coloured
from tests.graphs import make_symmetric_edges
from tests.support import collect_sorted_rows


def test_connected_pair_converges_and_empty_graph_has_no_clusters(
    spark, frame, empty_lexicon
):
    result = settle_graph(
        frame(make_symmetric_edges((1, 2)), "sense_links"), mode="by_colours"
    )
    assert (result.passes, result.settled) == (2, True)
    assert collect_sorted_rows(result.clusters) == [(1, 1, 2), (2, 1, 2)]
    assert collect_sorted_rows(graph_clustering_coloured(spark, empty_lexicon)) == []
