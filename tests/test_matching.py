"""Tests for selecting a word's best sense when many of its senses share a token."""

import random

import pytest

from synweave.operators import matching
from synweave.operators.matching import SenseIndex
from tests.support import assert_same_rows

POSTINGS_SCHEMA = "word STRING, token STRING, sense_no INT, value DOUBLE"
VECTORS_SCHEMA = "id INT, word STRING, token STRING, weight DOUBLE"


def test_best_senses_match_brute_force_with_ties_and_negative_values(
    frame, monkeypatch
):
    monkeypatch.setattr(matching, "CROWDED_SENSES", 6)
    rng = random.Random(8)

    def make_sparse_vector():
        tokens = [*rng.sample("abc", rng.randint(0, 3)), f"rare{rng.randrange(90)}"]
        return {token: rng.choice([-2.0, -1.0, 0.0, 1.0, 1.0, 2.0]) for token in tokens}

    sense_counts = {"hub": 300, "common": 20, "plain": 4}
    senses = {
        word: [make_sparse_vector() | {None: 0.0} for _ in range(count)]
        for word, count in sense_counts.items()
    }
    vectors = [
        (rng.choice(list(sense_counts)), make_sparse_vector() | {None: 1.0})
        for _ in range(400)
    ]

    def find_best_sense(word, vector):
        scores = [
            sum(vector.get(t, 0) * value for t, value in s.items())
            for s in senses[word]
        ]
        return scores.index(max(scores)), max(scores)

    postings = [
        (w, t, n, v)
        for w in senses
        for n, s in enumerate(senses[w])
        for t, v in s.items()
    ]
    query_rows = [
        (n, word, *term)
        for n, (word, terms) in enumerate(vectors)
        for term in terms.items()
    ]
    index = SenseIndex(frame(postings, POSTINGS_SCHEMA))
    actual = index.best_senses(index.hits(frame(query_rows, VECTORS_SCHEMA)), ["id"])
    assert_same_rows(
        actual, [(n, *find_best_sense(*vector)) for n, vector in enumerate(vectors)]
    )


def test_join_fanout_is_bounded_when_many_senses_share_a_token(frame, monkeypatch):
    postings = [("hub", "common", n, float(1 + n * 7 % 1000)) for n in range(20_000)]
    index = SenseIndex(frame(postings, POSTINGS_SCHEMA))
    join_results = []
    original_hub_join = matching.hub_join

    def record_hub_join(*args):
        join_results.append(original_hub_join(*args))
        return join_results[-1]

    monkeypatch.setattr(matching, "hub_join", record_hub_join)
    vectors = frame(
        [(n, "hub", "common", 1.0 - n % 2 * 2) for n in range(1000)], VECTORS_SCHEMA
    )
    actual = index.best_senses(index.hits(vectors), ["id"])
    assert_same_rows(
        actual, [(n, 0, -1.0) if n % 2 else (n, 857, 1000.0) for n in range(1000)]
    )
    assert sum(joined.count() for joined in join_results) < 100 * 1000
