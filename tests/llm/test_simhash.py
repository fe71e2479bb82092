import random
import re

import pytest
import xxhash

from synweave.llm.queries import simhash_duplicates
from synweave.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_simhash_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    components,
    mutate_text,
    generate_text,
)
from tests.support import collect_sorted_rows, read_table_rows


def compute_fingerprint_reference(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_duplicates_reference(texts):
    fingerprints = list(map(compute_fingerprint_reference, texts))
    group_ids = components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 2)
    return [(n, f"{fingerprints[n]:016x}", group_ids[n]) for n in range(len(texts))]


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_all_pairs_reference(frame):
    original = generate_text(0, 600)
    near_duplicates = [mutate_text(original, 1 + seed % 4, seed) for seed in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        original.upper(),
        *[original] * 30,
        "a b c d",
        generate_text(1, 20_000),
    ]
    expected = group_duplicates_reference(texts)
    assert 10 < len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert (
        collect_sorted_rows(
            find_simhash_groups(
                frame(list(enumerate(texts)), DOCS_SCHEMA).repartition(3)
            )
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_links_connect_fingerprints_within_hamming_radius(frame, radius):
    rng = random.Random(radius)
    random_walk = [0, 1 << 63]
    for _ in range(25):
        random_walk.append(
            random_walk[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = [value - (value >> 63 << 64) for value in random_walk]
    fingerprints_df = frame([(value,) for value in values * 2], "simhash BIGINT")
    links = collect_sorted_rows(link_similar_fingerprints(fingerprints_df, radius))
    assert len(set(links)) == len(links) and all(
        0 < hamming_distance(*link) <= radius for link in links
    )
    actual = components(values, lambda a, b: (a, b) in links or (b, a) in links)
    assert actual == components(values, lambda a, b: hamming_distance(a, b) <= radius)


def test_deduplication_keeps_one_row_per_group(frame):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (6, text_a),
        (5, text_b),
        (8, None),
        (9, ""),
    ]
    rows += [(None, text_c), (None, text_c)]
    docs_df = frame(
        [(*row, 1, 2) for row in rows], f"{DOCS_SCHEMA}, row INT, simhash INT"
    )
    expected = [(None, text_c), (5, text_a), (5, text_b), (8, None)]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        (*row, 1, 2) for row in expected
    )
    groups = collect_sorted_rows(find_simhash_groups(docs_df).drop("fingerprint"))
    assert groups == [
        *[(None, None)] * 2,
        (None, 5),
        *[(5, 5)] * 3,
        (6, 5),
        (8, 8),
        (9, 8),
    ]


def test_texts_are_shuffled_only_once(frame, configure):
    deduped_df = drop_near_duplicates(frame([(1, "one"), (2, "one")], DOCS_SCHEMA))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2, plan


def test_empty_input_returns_no_groups(frame):
    assert find_simhash_groups(frame([], DOCS_SCHEMA)).collect() == []


def test_sample_document_groups_match_reference(spark, small_lexicon):
    texts = [row[1] for row in read_table_rows(small_lexicon, "documents")]
    assert collect_sorted_rows(
        simhash_duplicates(spark, small_lexicon)
    ) == group_duplicates_reference(texts)
