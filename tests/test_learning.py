"""Tests for trained models and tuning, evaluated on held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from synweave.learning.pair_classifier import PairClassifier, with_pair_features
from synweave.learning.sense_classifier import SenseClassifier
from synweave.queries import learning
from synweave.sources.tables import read_table
from tests import brute_force
from tests.support import collect_sorted_rows, read_table_rows


def roc_auc(positive_scores, negative_scores):
    """Return the area under the ROC curve, counting ties as 0.5."""
    differences = np.subtract.outer(
        np.array(positive_scores, float), np.array(negative_scores, float)
    )
    return (np.sign(differences).mean() + 1) / 2


def test_pair_classifier_outperforms_edge_baseline_and_reloads(
    spark, frame, medium_lexicon, tmp_path
):
    result = learning.synonym_pair_classifier(spark, medium_lexicon, str(tmp_path))
    scores = {pair_id: score for pair_id, _, score in collect_sorted_rows(result)}
    pairs = read_table_rows(medium_lexicon, "judged_pairs")
    neighbours = brute_force.build_adjacency(
        read_table_rows(medium_lexicon, "word_edges")
    )
    baseline_scores = {
        pair_id: b in neighbours.get(a, ()) for pair_id, a, b, _, _ in pairs
    }

    def compute_test_auc(scores_by_id):
        positive_scores = [
            scores_by_id[pair[0]] for pair in pairs if pair[3:] == (True, "test")
        ]
        negative_scores = [
            scores_by_id[pair[0]] for pair in pairs if pair[3:] == (False, "test")
        ]
        return roc_auc(positive_scores, negative_scores)

    assert compute_test_auc(scores) >= compute_test_auc(baseline_scores) + 0.1
    reported_auc = spark.read.parquet(str(tmp_path / "quality")).first().area_under_roc
    assert reported_auc == pytest.approx(compute_test_auc(scores), abs=0.01)

    pair_id, word_a, word_b, _, _ = pairs[0]
    swapped_pair = frame([(word_b, word_a)], "word_a STRING, word_b STRING")
    features = with_pair_features(
        swapped_pair, read_table(spark, medium_lexicon, "word_edges")
    )
    rescored = PairClassifier.load(str(tmp_path / "model")).score(features)
    assert rescored.first().score == pytest.approx(scores[pair_id], abs=1e-5)


def test_pair_classifier_ignores_test_labels_and_scores_edge_cases(
    spark, awkward_lexicon, make_lexicon
):
    pairs = read_table_rows(awkward_lexicon, "judged_pairs")
    masked_pairs = [
        (*pair[:3], None, "test") if pair[4] == "test" else pair for pair in pairs
    ]
    masked_lexicon = make_lexicon(
        judged_pairs=masked_pairs,
        word_edges=read_table_rows(awkward_lexicon, "word_edges"),
    )
    scores, masked_scores = (
        [
            score
            for _, _, score in collect_sorted_rows(
                learning.synonym_pair_classifier(spark, data_dir)
            )
        ]
        for data_dir in (awkward_lexicon, masked_lexicon)
    )
    assert len(scores) == len(pairs) and all(0 <= score <= 1 for score in scores)
    assert masked_scores == pytest.approx(scores, abs=1e-5)


def test_sense_classifier_outperforms_most_frequent_sense_baseline(
    spark, frame, medium_lexicon, tmp_path
):
    result = collect_sorted_rows(
        learning.usage_sense_classifier(spark, medium_lexicon, str(tmp_path))
    )
    usages = sorted(set(read_table_rows(medium_lexicon, "word_usages")))
    tag_counts = defaultdict(Counter)
    for _, _, word, _, tag, fold in usages:
        if fold == "train" and None not in (word, tag):
            tag_counts[word][tag] += 1
    assert [row[:3] for row in result] == [
        (u[0], u[2], u[2] in tag_counts) for u in usages
    ]

    predictions = {usage_id: sense_no for usage_id, _, _, sense_no in result}
    most_frequent_tags = {
        word: max(sorted(counts), key=counts.get) for word, counts in tag_counts.items()
    }
    held_out = [
        u for u in usages if u[5] == "test" and u[2] in tag_counts and u[4] is not None
    ]
    accuracy = np.mean([predictions[u[0]] == u[4] for u in held_out])
    assert (
        accuracy >= np.mean([most_frequent_tags[u[2]] == u[4] for u in held_out]) + 0.05
    )
    assert spark.read.parquet(
        str(tmp_path / "quality")
    ).first().accuracy == pytest.approx(accuracy)

    unlabelled = frame(
        [(*usage[:4], None, "test") for usage in held_out], "word_usages"
    )
    retagged = SenseClassifier.load(spark, str(tmp_path / "model")).tag(unlabelled)
    expected = [(usage[0], predictions[usage[0]]) for usage in held_out]
    assert collect_sorted_rows(retagged.select("usage_id", "sense_no")) == expected


def test_sense_classifier_ignores_test_labels(spark, make_lexicon):
    usages = [
        (1, None, "bank", ["river", None], 4, "train"),
        (2, None, "bank", ["money"], 9, "train"),
        (3, None, "bank", ["money"], 4, "test"),
        (4, None, "bank", None, 9, "test"),
        (5, None, "bat", ["cave"], 1, "test"),
        (6, None, None, ["river"], 1, "train"),
    ]
    result = learning.usage_sense_classifier(
        spark, make_lexicon(word_usages=usages * 2)
    )
    assert [row[3] for row in collect_sorted_rows(result)] == [4, 9, 9, 4, None, None]


def test_linked_nodes_have_more_similar_embeddings(spark, medium_lexicon):
    edges = brute_force.filter_valid_rows(
        read_table_rows(medium_lexicon, "sense_links")
    )
    neighbours = brute_force.build_adjacency(edge for edge in edges if edge[2] > 0)
    result = collect_sorted_rows(learning.sense_vectors(spark, medium_lexicon))
    assert [row[:2] for row in result] == sorted(
        (n, len(adjacent)) for n, adjacent in neighbours.items()
    )
    vectors = {node: np.array(vector) for node, _, vector in result}
    assert all(v.shape == (32,) and abs(v @ v - 1) < 1e-9 for v in vectors.values())

    rng, nodes = random.Random(8), sorted(neighbours)
    linked_similarities = [
        vectors[a] @ vectors[b] for a in nodes for b in neighbours[a] if a < b
    ]
    sampled_pairs = (rng.sample(nodes, 2) for _ in range(2_000))
    unlinked_similarities = [
        vectors[a] @ vectors[b] for a, b in sampled_pairs if b not in neighbours[a]
    ]
    assert roc_auc(linked_similarities, unlinked_similarities) >= 0.9
