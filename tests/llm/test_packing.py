import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from synweave.llm.inputs import resolve_tokenizer_path
from synweave.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_documents,
    assign_sequence_positions,
    build_text_encoder,
)
from synweave.llm.packing_plan import fit_repeats, enumerate_full_patterns, plan_layouts
from synweave.llm.queries import sequence_places
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_rows, read_table_rows


def load_tokenizer(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(str(resolve_tokenizer_path(None, name)))


def chunk_documents_reference(docs, max_tokens):
    tokenizer = load_tokenizer()
    for doc_id, text, *_ in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = np.array(token_ids[start : start + max_tokens], "<u4")
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


def check_and_get_sequence_sizes(chunks):
    """Assert that chunk offsets and sequence IDs are contiguous; return tokens per sequence."""
    sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_fit_repeats_satisfies_optimality_conditions():
    patterns = enumerate_full_patterns(40)
    weights = np.arange(41) / 40
    counts = np.random.default_rng(0).integers(1000, size=41).astype(float)
    slots = np.array([np.bincount(pattern, minlength=41) for pattern in patterns])
    repeats = fit_repeats(patterns, counts, weights)
    gains = slots @ (weights * (counts - repeats @ slots))
    assert (patterns.sum(axis=1) == 40).all() and len(patterns) == round(43**2 / 12)
    assert (
        repeats.min() >= 0
        and gains.max() < 0.01
        and abs(gains[repeats > 0]).max() < 0.01
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.data(), st.sampled_from([1, 2, 7, 64, 1025]))
def test_every_chunk_gets_exactly_one_slot(data, capacity):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**11))
    )
    slots = Counter()
    for layout in plan_layouts(histogram, capacity):
        assert 0 < sum(length * copies for length, copies in layout.runs) <= capacity
        for length, copies in layout.runs:
            slots[length] += copies * layout.repeats
    assert slots == histogram


def test_pattern_packing_finds_optimum_missed_by_best_fit():
    assert (
        sum(layout.repeats for layout in plan_layouts({40: 600, 30: 1200}, 100)) == 600
    )
    assert sum(layout.repeats for layout in plan_layouts({100: 2000}, 2048)) == 100


def test_length_bucketing_adds_negligible_padding():
    lengths = np.random.default_rng(0).lognormal(6, 1.1, 250_000).astype(int) % 2048 + 1
    num_sequences = sum(
        layout.repeats for layout in plan_layouts(Counter(lengths.tolist()), 2048)
    )
    assert lengths.sum() > 0.9995 * 2048 * num_sequences


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_lookup_encoder_matches_tokenizer(name):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["It's ΟΔΟΣ İ e ́é 12,5\x1cx\x85y", "a<|endoftext|> <|endoftext|>b"]
    tokenizer = load_tokenizer(name)
    actual = [ids.tolist() for ids in build_text_encoder(tokenizer)(pa.array(texts))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_edge_case_rows_are_packed_and_assembled(frame):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 31, "a " * 32, generate_text(0, 3000)])
    ]
    docs += [(None, "no id"), *[(50, "again and again")] * 40]
    packed_df = pack_documents(
        frame([(*doc, 1) for doc in docs], f"{DOCS_SCHEMA}, piece INT"), max_tokens=32
    )
    chunks = packed_df.collect()
    assert collect_sorted_rows(chunk[:5] for chunk in chunks) == collect_sorted_rows(
        chunk_documents_reference(docs, 32)
    )
    assert max(check_and_get_sequence_sizes(chunks)) == 32

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[c.sequence_id].startswith(c.token_ids, 4 * c.offset) for c in chunks
    )


def test_positions_are_independent_of_partitioning_and_extra_columns(frame):
    rows = [(n, 0, 1 + n * n % 16, "a", "b") for n in range(3000)]
    chunks_df = frame(
        rows, "doc_id BIGINT, piece INT, length BIGINT, rank STRING, part STRING"
    )
    packed = collect_sorted_rows(assign_sequence_positions(chunks_df, 16))
    assert [row[:5] for row in packed] == rows and len(
        {row[5:] for row in packed}
    ) == len(rows)
    assert (
        collect_sorted_rows(assign_sequence_positions(chunks_df.repartition(7), 16))
        == packed
    )
    with pytest.raises(ValueError, match="1 to 9 tokens"):
        assign_sequence_positions(chunks_df, 9)


def test_empty_input_returns_no_rows(frame):
    assert pack_documents(frame([], DOCS_SCHEMA)).collect() == []


def test_sample_documents_pack_with_minimal_padding(spark, medium_lexicon):
    chunks = sequence_places(spark, medium_lexicon).collect()
    expected = chunk_documents_reference(
        read_table_rows(medium_lexicon, "documents"), 2048
    )
    assert collect_sorted_rows(chunk[:5] for chunk in chunks) == collect_sorted_rows(
        expected
    )
    sizes = check_and_get_sequence_sizes(chunks)
    assert max(sizes) <= 2048 and sum(sizes) > 0.99 * 2048 * len(sizes)
