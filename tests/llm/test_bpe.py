import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from synweave.llm.batches import WordCache
from synweave.llm.bpe import (
    BytePairCodec,
    build_vocabulary_tables,
    with_decoded,
    with_token_ids,
)
from synweave.llm.inputs import SPLIT_PATTERN, read_ranks
from synweave.llm.queries import token_round_trip
from synweave.llm.word_splitting import WordSplitter, find_tiktoken_unmatched_chars
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_rows, read_table_rows


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(encoding.encode_ordinary(text or ""))


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(read_ranks())


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(
        *build_vocabulary_tables(read_ranks()), newer=find_tiktoken_unmatched_chars()
    )


def test_word_splitting_matches_tiktoken_for_every_code_point(codec, expected_ids):
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code <= 0xDFFF]
    # In this synthetic vocabulary, the first two bytes of a word that starts with "a" or "1" merge.
    tokens = [
        bytes([*prefix, byte]) for prefix in (b"", b"a", b"1") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    text = "".join(f"a{character}!1{character}!" for character in characters[128:])
    ids = np.frombuffer(make_reference_encoder(ranks)(text), "<u4")
    words = (
        WordSplitter(SPLIT_PATTERN, find_tiktoken_unmatched_chars())
        .split(pa.array([text]))[0]
        .as_py()
    )
    prefix_ids = [
        ranks[word.encode()[:2]] for word in words if word[0] in "a1" and word[1:]
    ]
    assert np.array_equal(ids[ids > 255], prefix_ids)

    texts = [
        f"a{character}'s"
        for character in characters[:128] + [*find_tiktoken_unmatched_chars()[::10]]
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


EDGE_CASE_CHARS = "ab 's'LL\n\r\t\x1c\x85\xa0 ​0٣½é́ßж中😀.=<|"


@settings(deadline=None, database=None, max_examples=25)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=60), min_size=5))
def test_token_ids_match_tiktoken_and_round_trip(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids) == [text.encode() for text in texts]


def test_very_long_words(codec, expected_ids):
    texts = ["a" * 50_001, "ab" * 20_000, " " * 9999 + "x", "=" * 777, "中文" * 500]
    texts.append(generate_text(1, 150).replace(" ", ""))
    texts.append(
        "".join(map(chr, np.random.default_rng(0).integers(0x4E00, 0x9FA5, 30_000)))
    )
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize(
    "letters", ["ab", "aaaahlo", "etaoinshrl", "-=*.", "01", "оеаинт"]
)
def test_parallel_merges_within_a_word_match_tiktoken(codec, expected_ids, letters):
    rng = np.random.default_rng(0)
    runs = zip(
        rng.choice(list(letters), 3000), rng.choice([*[1] * 40, 2, 3, 37, 90], 3000)
    )
    word = "".join(str(letter) * int(run_length) for letter, run_length in runs)
    assert codec.encode(pa.array([word])).to_pylist() == [expected_ids(word)]


def test_merges_that_enable_lower_rank_merges_match_tiktoken():
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aba",
        b"aaa",
        b"ab",
        b"aa",
        b"xyz",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["ababab", "aaaaaaa", "ab" * 70, "a" * 131, "xyz", "xyzx"]
    ids = BytePairCodec(*build_vocabulary_tables(ranks)).encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks), texts))


def test_word_cache_returns_correct_ids_after_eviction():
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, max_bytes=200)
    for seed in range(5):
        texts = [
            generate_text(seed, 40).split(),
            [],
            generate_text(seed + 1, 3).split(),
        ]
        actual = [ids.tolist() for ids in cache.encode(pa.array(texts))]
        assert actual == [list("".join(words).encode()) for words in texts]


def test_edge_case_rows(frame, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "twice",
        "twice",
        generate_text(0, 60_000),
    ]
    schema = f"{DOCS_SCHEMA}, n_tokens STRING, computed STRING"
    docs = frame([(None, text, "a", "b") for text in texts], schema)
    actual = with_token_ids(docs, decode=True)
    assert collect_sorted_rows(
        actual.select("text", "token_ids", "n_tokens", "decoded", "computed")
    ) == collect_sorted_rows(
        (
            text,
            expected_ids(text),
            len(expected_ids(text)) // 4,
            (text or "").encode(),
            "b",
        )
        for text in texts
    )
    assert with_token_ids(frame([], DOCS_SCHEMA)).collect() == []


def test_invalid_token_ids_decode_to_null(frame, expected_ids):
    rows = [
        expected_ids("fine"),
        b"",
        None,
        b"\x01\x00",
        pack_token_ids([5, 4_000_000_000]),
    ]
    decoded = with_decoded(frame(list(enumerate(rows)), "n INT, token_ids BINARY"))
    assert [row[2] for row in collect_sorted_rows(decoded)] == [
        b"fine",
        b"",
        None,
        None,
        None,
    ]


def test_round_trip_query_digests_match_reference(spark, small_lexicon, expected_ids):
    def build_expected_row(doc_id, text, *_):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(b).hexdigest() for b in (ids, text.encode())),
        )

    expected = [
        build_expected_row(*row) for row in read_table_rows(small_lexicon, "documents")
    ]
    assert collect_sorted_rows(token_round_trip(spark, small_lexicon)) == expected
