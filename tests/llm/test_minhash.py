import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from synweave.llm import candidates
from synweave.llm.minhash import (
    MinHasher,
    estimate_jaccard,
    find_minhash_groups,
    with_fingerprints,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    components,
    mutate_text,
    generate_text,
)
from tests.support import collect_sorted_rows


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_signatures_estimate_jaccard_similarity_without_bias():
    hasher, errors = MinHasher(), []
    for seed in range(100):
        text = generate_text(seed, 700)
        mutated = mutate_text(text, 1 + 2 * seed, seed)
        estimate = np.mean(hasher.signature(text) == hasher.signature(mutated))
        errors.append(estimate - jaccard(shingles(text), shingles(mutated)))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.05


@pytest.mark.parametrize("words", [0, 3, 5, 1500])
def test_signature_matches_reference_minhash(words):
    hasher = MinHasher(bands=4, band_size=2, seed=9)
    text = generate_text(1, words).title()
    coefficients = [
        xxhash.xxh3_64_intdigest(index.to_bytes(4), 9) for index in range(16)
    ]

    def hash_shingle(shingle):
        terms = enumerate(map(xxhash.xxh3_64_intdigest, reversed(shingle)))
        return (
            sum(word_hash * 0x9E3779B97F4A7C15**power for power, word_hash in terms)
            % 2**64
            >> 32
        )

    shingle_hashes = list(map(hash_shingle, shingles(text)))
    hash_params = zip(coefficients[:8], coefficients[8:])
    expected = [
        min((factor * x + offset) % 2**64 >> 32 for x in shingle_hashes)
        for factor, offset in hash_params
    ]
    assert hasher.signature(text).tolist() == expected


def test_fingerprints_of_edge_case_rows(frame):
    prefix = generate_text(1, 30_000)
    pairs = [(None, " "), ("One two", "one\nTWO"), ("one", "two"), ("one", "two")]
    pairs.append((prefix, f"{prefix} {generate_text(2, 30_000)}"))
    docs = frame(
        [(n, *pair, 7) for n, pair in enumerate(pairs)],
        f"{DOCS_SCHEMA}, other STRING, a INT",
    )
    fingerprinted = with_fingerprints(docs, {"a": "text", "b": "other"})
    actual = [
        row[1]
        for row in collect_sorted_rows(
            fingerprinted.select("doc_id", estimate_jaccard("a", "b"))
        )
    ]
    assert actual == [1.0, 1.0, 0.0, 0.0, pytest.approx(0.5, abs=0.15)]
    assert (
        with_fingerprints(frame([], DOCS_SCHEMA)).select("fingerprint").collect() == []
    )


def test_groups_match_brute_force(frame, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_NODES", 16)
    original = generate_text(0, 150)
    chain = [generate_text(1, 300)]
    for seed in range(12):
        chain.append(mutate_text(chain[-1], 5, seed))
    cluster = [mutate_text(original, 1 + seed % 5, seed) for seed in range(80)]
    pair_at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    texts = [
        *cluster,
        *chain,
        *[original] * 40,
        *EDGE_CASE_TEXTS,
        *pair_at_threshold,
        generate_text(2, 9000),
    ]
    roots = components(list(map(shingles, texts)), lambda a, b: jaccard(a, b) >= 0.8)

    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0]), (None, "alone")]
    docs = frame([(*row, 1, 2) for row in rows], f"{DOCS_SCHEMA}, node INT, digest INT")
    expected = [(n, root, n == root) for n, root in enumerate(roots)]
    expected += [(0, 0, True), (None, 0, False), (None, None, True)]
    assert collect_sorted_rows(find_minhash_groups(docs)) == collect_sorted_rows(
        expected
    )


def test_empty_input(frame):
    assert find_minhash_groups(frame([], DOCS_SCHEMA)).collect() == []


def test_splits_skewed_bucket_and_skips_pairs_of_settled_nodes(spark, monkeypatch):
    monkeypatch.setattr(candidates, "BLOCK_NODES", 100)
    skewed_bucket = spark.range(3000).selectExpr(
        "0 AS bucket", "id AS node", "0 AS leader", "1 AS weight"
    )
    tiles = candidates.assign_candidate_tiles(
        skewed_bucket.withColumn("settled", F.col("node") >= 5)
    )
    sizes = [row["count"] for row in tiles.groupBy("tile").count().collect()]
    assert max(sizes) < 150 and sum(sizes) < 3200
