import numpy as np
import pytest

from synweave.llm import candidates, embedding_dedup
from synweave.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    l2_normalise,
)
from synweave.llm.embedding_dedup import find_embedding_groups
from tests.llm.corpus import components
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - unit_vectors * np.vecdot(unit_vectors, orthogonal)[:, None]
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    values = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(values), matrix @ values)


@pytest.mark.parametrize(
    "corpus_size, dimension", [(500, 64), (10**6, 100), (10**10, 64)]
)
def test_recall_at_similarity_threshold_holds_across_corpus_sizes(
    corpus_size, dimension
):
    rng = np.random.default_rng(5)
    hasher = CrossPolytopeHash.for_corpus(corpus_size, dimension, 0.98, 1e-4, probes=6)
    unit_vectors = l2_normalise(rng.normal(size=(1500, dimension)))
    buckets = hasher.buckets(unit_vectors)

    def compute_collision_rate(other_buckets):
        return (
            (buckets[:, :, None] == other_buckets[:, None, :]).any(axis=(1, 2)).mean()
        )

    assert (
        compute_collision_rate(
            hasher.buckets(rotate_to_cosine(unit_vectors, 0.98, rng))
        )
        > 0.997
    )
    assert compute_collision_rate(np.roll(buckets, 1, axis=0)) < 0.002


def test_vectors_with_a_common_direction_get_finer_buckets():
    rng = np.random.default_rng(2)
    mean_candidate_counts = []
    for size in (4000, 8000):
        unit_vectors = rotate_to_cosine(np.full((size, 64), 1 / 8), 0.75**0.5, rng)
        hasher = CrossPolytopeHash.for_corpus(
            size, 64, 0.98, 1e-4, 6, sample=unit_vectors[:1000]
        )
        buckets = hasher.buckets(unit_vectors)
        neighbour_buckets = hasher.buckets(
            rotate_to_cosine(unit_vectors[:300], 0.98, rng)
        )
        assert (
            np.mean(
                [
                    np.isin(left, right).any()
                    for left, right in zip(buckets, neighbour_buckets)
                ]
            )
            >= 0.99
        )
        mean_candidate_counts.append(
            np.mean(
                [np.isin(buckets, query).any(axis=1).sum() for query in buckets[:20]]
            )
        )
    assert max(mean_candidate_counts) < 50


def test_links_and_groups_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_NODES", 40)
    rng = np.random.default_rng(1)
    originals = l2_normalise(rng.normal(size=(60, 48)))
    cluster = rotate_to_cosine(originals[[0] * 150], 0.989, rng)
    above_threshold = rotate_to_cosine(originals, 0.9801, rng)
    below_threshold = rotate_to_cosine(originals, 0.9799, rng)
    unit_vectors = np.vstack(
        [
            originals,
            above_threshold,
            below_threshold,
            rotate_to_cosine(above_threshold, 0.981, rng),
            cluster,
            cluster[[0, 0, 1]],
        ]
    )
    labels = (rng.random(len(unit_vectors)) < 0.1).astype(int)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = components(range(len(unit_vectors)), lambda a, b: adjacency[a, b])

    rows = zip(range(len(unit_vectors)), (3 * unit_vectors).tolist(), labels.tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]
    assert (
        collect_sorted_rows(find_embedding_groups(frame(list(rows), VECTORS_SCHEMA)))
        == expected
    )


def test_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    rows += [(23, [-1.0, -2.0], 1), (24, [1.0, 2.0], 2)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e200, 2e200], 1), (31, [1e-200, 2e-200], 1), (None, [2.0, 4.0], 1)]
    rows += [(32, [1.0, 2.0], 1)] * 2
    expected_duplicates = [
        (vec_id, 4, 30, vec_id == 30) for vec_id in (30, 31, None, 32, 32)
    ]

    vectors = frame(
        [(*row, "a", "b") for row in rows],
        f"{VECTORS_SCHEMA}, node STRING, kept STRING",
    )
    assert collect_sorted_rows(find_embedding_groups(vectors)) == collect_sorted_rows(
        expected_singletons + expected_duplicates
    )


def test_empty_input(frame):
    assert find_embedding_groups(frame([], VECTORS_SCHEMA)).collect() == []


def make_near_duplicates(noise_scales):
    """Return one noisy copy of the same base vector for each value in ``noise_scales``."""
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=32)
        + rng.normal(size=(len(noise_scales), 32)) * noise_scales[:, None]
    )


def test_dense_cluster_is_linked_without_pairwise_comparisons(frame, monkeypatch):
    original_verified = embedding_dedup._verified
    row_counts = []

    def record_row_count(tiles, min_cosine):
        row_counts.append(tiles.count())
        return original_verified(tiles, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_verified", record_row_count)
    rows = [
        (n, vector, 1)
        for n, vector in enumerate(make_near_duplicates(np.full(3000, 0.01)).tolist())
    ]
    actual = find_embedding_groups(
        frame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    )
    assert collect_sorted_rows(actual) == [(n, 2999, 0, n == 0) for n in range(3000)]
    assert row_counts == [0]


def test_links_are_counted_once_across_cluster_core_and_periphery(frame):
    vectors = make_near_duplicates(np.linspace(0.02, 0.2, 400))
    vectors = np.concatenate([vectors, vectors[:20]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = ((unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1).tolist()
    # Vector 300, on the cluster's periphery, shares its ID with a vector in the core.
    ids = [50 if n == 300 else n for n in range(len(vectors))]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in zip(ids, (vectors * 1e200).tolist())
    ]
    actual = find_embedding_groups(frame(rows, VECTORS_SCHEMA))
    assert collect_sorted_rows(
        actual.select("vec_id", "n_links")
    ) == collect_sorted_rows(zip(ids, n_links))
