import random
import re
from collections import defaultdict

import pytest

from synweave.llm import exact_dedup
from synweave.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from synweave.llm.queries import exact_duplicates
from synweave.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    uses_python_udf,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def mark_duplicates_reference(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append((doc_id, text))
    marked = []
    for members in groups.values():
        keep_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        marked += [(*row, keep_id, len(members), row[0] == keep_id) for row in members]
    return marked


def test_query_matches_reference_sql_without_python_udfs(
    spark, small_lexicon, monkeypatch
):
    original_materialize = exact_dedup.materialize_and_measure
    udf_flags = []

    def record_udf_usage(df, *aggregates):
        udf_flags.append(uses_python_udf(df))
        return original_materialize(df, *aggregates)

    monkeypatch.setattr(exact_dedup, "materialize_and_measure", record_udf_usage)
    result = exact_duplicates(spark, small_lexicon)
    assert_same_rows(result, run_sql(EXACT_DUPLICATES, small_lexicon))
    assert len(udf_flags) > 3 and not any(udf_flags) and not uses_python_udf(result)


def test_groups_match_reference_with_tiny_blocks_and_hot_keys(frame, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MIN_CROWD", 2)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaaé \t", k=rng.randrange(9))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a\xa0b",
        "a\x1cb",
        "a\x0b\x0cb",
        "a b",
        " a b",
        "a\x00",
        "a\x00\x00",
    ]
    rows = list(enumerate(texts + ["a" * length for length in range(17)]))
    rows += [rows[0], rows[-1], (None, "aaaa"), (None, "nameless"), (3, "an id twice")]
    assert_same_rows(
        mark_exact_duplicates(frame(rows, DOCS_SCHEMA), block_bytes=2),
        mark_duplicates_reference(rows),
    )


def test_long_texts_differing_in_last_character_are_not_duplicates(frame):
    long_text = generate_text(seed=1, words=200_000)
    rows = [
        (4, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text.replace(" ", "\r\n") + "a"),
    ]
    marked = mark_exact_duplicates(frame(rows, DOCS_SCHEMA), block_bytes=1 << 17).drop(
        "text"
    )
    assert collect_sorted_rows(marked) == [
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 3, 2, False),
    ]


def test_deduplication_keeps_one_row_and_preserves_conflicting_columns(frame):
    schema = f"{DOCS_SCHEMA}, row INT, name INT, level INT, verdict INT, kept INT"
    rows = [
        (doc_id, text, 1, 2, 3, 4, 5)
        for doc_id, text in [(2, "a  b"), (1, "a b"), (5, None)]
    ]
    docs = frame([*rows, rows[1]], schema)
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [rows[1], rows[2]]
    marked = mark_exact_duplicates(docs).filter("doc_id = 2")
    assert collect_sorted_rows(marked) == [(2, "a  b", 1, 2, 3, 4, False, 1, 3)]


def test_accepts_empty_input_and_rejects_zero_block_size(frame):
    assert collect_sorted_rows(mark_exact_duplicates(frame([], DOCS_SCHEMA))) == []
    with pytest.raises(ValueError, match="at least one byte"):
        mark_exact_duplicates(frame([], DOCS_SCHEMA), block_bytes=0)
