import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from synweave.llm import phrase_counts
from synweave.llm.collocations import mine_collocations, score_phrases
from synweave.llm.parcels import pack_records, unpack_records
from synweave.llm.phrase_counts import PhraseCounts, count_phrases
from synweave.llm.queries import top_collocations
from synweave.llm.queries_sql import TOP_COLLOCATIONS
from synweave.llm.rabin_karp import NGrams
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

TEXTS_SCHEMA = "lang STRING, text STRING"


def count_ngrams_reference(rows, max_words=4):
    counts = Counter()
    for lang, text in rows:
        for clause in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", clause)
            for size in range(1, max_words + 1):
                for start in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[start : start + size])] += 1
    return counts


def mine_collocations_reference(rows, min_count, wanted):
    counts = count_ngrams_reference(rows)
    candidates = {
        key: freq for key, freq in counts.items() if freq >= min_count and " " in key[1]
    }
    collocations = []
    for lang in {lang for lang, _ in candidates}:
        lang_counts = {
            phrase: freq
            for (phrase_lang, phrase), freq in candidates.items()
            if phrase_lang == lang
        }
        n_words = sum(
            freq
            for (phrase_lang, phrase), freq in counts.items()
            if phrase_lang == lang and " " not in phrase
        )
        scored = []
        for phrase, freq in lang_counts.items():
            superphrase_counts = [
                f
                for p, f in lang_counts.items()
                if p != phrase and f" {phrase} " in f" {p} "
            ]
            if 100 * max(superphrase_counts, default=0) >= 80 * freq:
                continue
            words, splits = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = (
                    counts[lang, " ".join(part)] for part in (words[:k], words[k:])
                )
                splits.append((2_000_000 * freq // (left + right), k, left, right))
            score, _, left, right = min(splits)
            scored.append((phrase, freq, left, right, n_words, score))
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        collocations += [
            (lang, rank, *row) for rank, row in enumerate(scored[:wanted], 1)
        ]
    return collocations


def make_random_documents(seed, documents):
    rng = random.Random(seed)
    words = ["new york", "New York Times", "a", "a a", "b", "É", "é", "😀"]
    words += ["\uffff", "x\xa0y", "\x00"]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", " ! ", "\n", "\x0b", "?;:"]
    return [
        (
            rng.choice(["en", "en", "de", "und", None]),
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randrange(60))
            ),
        )
        for _ in range(documents)
    ]


def test_query_matches_reference_sql(spark, medium_lexicon):
    expected = run_sql(TOP_COLLOCATIONS, medium_lexicon)
    assert expected.num_rows > 100
    assert_same_rows(top_collocations(spark, medium_lexicon), expected)


def test_matches_reference_with_small_slabs_and_counter_collisions(frame, monkeypatch):
    monkeypatch.setattr(phrase_counts, "SLAB_BYTES", 150)
    monkeypatch.setattr(phrase_counts, "SLOT_BITS", 10)
    rows = make_random_documents(seed=1, documents=120) + [
        ("en", text) for text in EDGE_CASE_TEXTS
    ]
    rows += rows[:5]
    docs_with_conflicting_columns = frame(
        [(*row, 1, 2, 3) for row in rows],
        f"{TEXTS_SCHEMA}, slab INT, count INT, rank INT",
    )
    expected = mine_collocations_reference(rows, min_count=3, wanted=150)
    assert len(expected) > 300
    assert_same_rows(
        mine_collocations(docs_with_conflicting_columns, min_count=3, per_language=150),
        expected,
    )


def test_unpunctuated_text_spanning_multiple_slabs(frame):
    counts = count_phrases(
        frame([("en", "a " * 2_500_000 + "z" * 4_100_000)], TEXTS_SCHEMA)
    )
    assert collect_sorted_rows(counts.totals) == [("en", 2_500_001)]
    assert collect_sorted_rows(counts.phrases) == [
        ("en", "a" + " a" * n, 2_500_000 - n) for n in range(4)
    ]


def test_phrases_with_colliding_fingerprints_are_counted_separately(frame):
    # Any polynomial hash modulo 2 ** 64 collides on a long Thue-Morse word and its complement.
    word, complement = (
        "".join(alphabet[n.bit_count() % 2] for n in range(2048))
        for alphabet in ("ab", "ba")
    )
    fingerprints, _, _ = NGrams(f"{word}\n{complement}\n".encode(), 1).tally(2, seed=0)
    assert len(fingerprints) == 2 and fingerprints[0] == fingerprints[1]

    docs = frame(
        [("en", f"{word} x. {complement} x. {word} x. {complement} x. {word} x")],
        TEXTS_SCHEMA,
    )
    expected = [("en", word, 3), ("en", f"{word} x", 3), ("en", "x", 5)]
    assert collect_sorted_rows(count_phrases(docs, min_count=3).phrases) == expected


def test_scores_are_exact_beyond_64_bits(frame):
    freq = 10**18 - 1
    left = 2 * 10**18
    right = 2 * 10**18
    rows = [("en", "a b", freq), ("en", "a", left), ("en", "b", right)]
    counts = PhraseCounts(frame(rows, "lang STRING, phrase STRING, count BIGINT"), None)
    assert collect_sorted_rows(score_phrases(counts)) == [
        ("en", "a b", freq, left, right, 499_999)
    ]


def test_empty_input(frame):
    assert collect_sorted_rows(mine_collocations(frame([], TEXTS_SCHEMA))) == []


@settings(max_examples=200, deadline=None, database=None)
@given(text=st.text("ab é\n", max_size=60), max_words=st.integers(1, 5))
def test_ngram_counts_match_reference(text, max_words):
    ngrams = NGrams(f"a {text}".encode(), max_words)
    _, pointers, counts = ngrams.tally(first_words=100, seed=7)
    actual = {
        ("en", phrase): n
        for phrase, n in zip(ngrams.spell(pointers).to_pylist(), counts)
    }
    assert actual == count_ngrams_reference([("en", f"a {text}")], max_words)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.integers(0, 2**48 - 1), st.integers(0, 2**24 - 1)
        )
    )
)
def test_packed_records_round_trip(records):
    routing_keys, packed = pack_records(*np.array(records, np.int64).reshape(-1, 3).T)
    keys, counts, sizes = unpack_records(pa.chunked_array([packed]))
    assert list(zip(np.repeat(routing_keys, sizes), keys, counts)) == records


def test_slab_emits_one_row_per_bucket_regardless_of_frequent_phrase_count(
    frame, monkeypatch
):
    original_spelled = phrase_counts._spelled
    row_counts = []

    def record_row_count(*args):
        result = original_spelled(*args)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(phrase_counts, "_spelled", record_row_count)
    rows = [(lang, " ".join(f"w{n}" for n in range(200))) for lang in ("en", "de")] * 3
    counts = count_phrases(frame(rows, TEXTS_SCHEMA), min_count=3)
    assert_same_rows(
        counts.phrases, [(*key, n) for key, n in count_ngrams_reference(rows).items()]
    )
    assert row_counts == [2]
