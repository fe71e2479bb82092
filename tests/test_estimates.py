from collections import Counter, defaultdict

import pytest

from synweave.queries import estimates
from synweave.queries.edge_files_sql import EDGE_FILE_INGEST
from tests.brute_force import build_adjacency
from tests.support import collect_sorted_rows, run_sql, read_table_rows


@pytest.fixture(params=["medium_lexicon", "awkward_lexicon"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_dictionary_profiles_are_within_tolerance(spark, data_dir):
    edges_by_dictionary = defaultdict(list)
    for name, *edge in collect_sorted_rows(run_sql(EDGE_FILE_INGEST, data_dir)):
        edges_by_dictionary[name].append(edge)
    profiles = collect_sorted_rows(estimates.approx_graph_profile(spark, data_dir))
    assert [profile[0] for profile in profiles] == sorted(edges_by_dictionary)

    for name, edge_count, word_count, pair_count, *quantiles in profiles:
        sources, targets, weights = zip(*edges_by_dictionary[name])
        assert edge_count == len(weights)
        assert word_count == pytest.approx(len({*sources, *targets}), rel=0.05, abs=2)
        assert pair_count == pytest.approx(
            len(set(zip(sources, targets))), rel=0.05, abs=2
        )
        for probability, quantile in zip((0.5, 0.99), quantiles):
            assert quantile in weights
            assert (
                sum(weight <= quantile for weight in weights) / edge_count
                >= probability - 0.005
            )
            assert (
                sum(weight < quantile for weight in weights) / edge_count
                <= probability + 0.005
            )


def test_approx_ego_sizes_are_within_tolerance(spark, data_dir):
    adjacency = build_adjacency(read_table_rows(data_dir, "word_edges"))
    word_counts = Counter()
    member_counts = Counter()
    edge_counts = Counter()
    for neighbours in adjacency.values():
        bucket = 10 ** (len(str(len(neighbours))) - 1)
        word_counts[bucket] += 1
        member_counts[bucket] += len(neighbours)
        edge_counts[bucket] += (
            sum(len(neighbours & adjacency[node]) for node in neighbours) // 2
        )

    buckets = collect_sorted_rows(estimates.approx_ego_sizes(spark, data_dir))
    assert [row[:3] for row in buckets] == sorted(
        (b, word_counts[b], member_counts[b]) for b in word_counts
    )
    for bucket, _, _, estimate in buckets:
        assert estimate == pytest.approx(
            edge_counts[bucket], rel=0.1, abs=0.1 * member_counts[bucket]
        )


def test_approx_two_hop_reach_is_within_tolerance(spark, data_dir):
    adjacency = build_adjacency(read_table_rows(data_dir, "word_edges"))
    actual = collect_sorted_rows(estimates.approx_two_hop_reach(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (w, len(neighbours)) for w, neighbours in adjacency.items()
    )
    for word, degree, approx_reach in actual:
        exact_reach = len(
            adjacency[word].union(*(adjacency[node] for node in adjacency[word]))
        )
        assert approx_reach > degree
        assert approx_reach == pytest.approx(exact_reach, rel=0.1, abs=2)
