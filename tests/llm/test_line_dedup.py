import random

import duckdb
import pytest

from synweave.llm.line_dedup import drop_repeated_lines
from synweave.llm.queries import repeated_lines
from synweave.llm.queries_sql import REPEATED_LINES
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, uses_python_udf
from tests.support import assert_same_rows, collect_sorted_rows, write_rows

COPYRIGHT_NOTICE = "All rights reserved"


@pytest.fixture
def odd_corpus(spark, tmp_path):
    texts = [
        f"{COPYRIGHT_NOTICE}\nnine char\n{COPYRIGHT_NOTICE}\nÉcole du soir\nten chars.",
        f" \t{COPYRIGHT_NOTICE.upper()}\r\nnine char\nécole du soir\n\nTEN CHARS.\n",
        f" {COPYRIGHT_NOTICE}\nonly in this one\nonly in this one\n{'😀' * 9}",
        f"{COPYRIGHT_NOTICE}\n{'😀' * 9}",
        *[
            "\n".join(f"numbered line {n}" for n in range(step, 20_000, step))
            for step in (2, 3)
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    write_rows(
        tmp_path / "documents.parquet", DOCS_SCHEMA, list(enumerate(texts, start=-3))
    )
    return str(tmp_path)


@pytest.mark.parametrize("corpus", ["medium_lexicon", "odd_corpus"])
def test_query_matches_reference_sql(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(REPEATED_LINES).to_arrow_table()
    assert_same_rows(repeated_lines(spark, data_dir), expected)


def test_null_and_duplicate_ids_and_conflicting_columns(frame):
    unique_line = "a line of its own"
    texts = [
        (None, COPYRIGHT_NOTICE),
        (1, COPYRIGHT_NOTICE),
        (1, COPYRIGHT_NOTICE),
        (2, f"{COPYRIGHT_NOTICE}\n{unique_line}"),
        (2, unique_line),
        (3, None),
    ]
    schema = f"{DOCS_SCHEMA}, row INT, dropped INT, `a.b` INT, n_lines STRING"
    actual = drop_repeated_lines(
        frame([(*row, 7, 8, 9, "old") for row in texts], schema)
    )
    assert not uses_python_udf(actual)
    assert actual.columns == [
        "doc_id",
        "text",
        "row",
        "dropped",
        "a.b",
        "n_lines",
        "n_dropped",
    ]
    assert collect_sorted_rows(actual) == [
        (None, "", 7, 8, 9, 1, 1),
        *[(1, COPYRIGHT_NOTICE, 7, 8, 9, 1, 0)] * 2,
        (2, unique_line, 7, 8, 9, 1, 0),
        (2, unique_line, 7, 8, 9, 2, 1),
        (3, None, 7, 8, 9, 1, 0),
    ]


def test_higher_threshold_with_keep_first_disabled(frame):
    shared_lines = "in two documents\nin two documents"
    docs = frame(
        [
            (1, f"{COPYRIGHT_NOTICE}\n{shared_lines}"),
            (2, f"{shared_lines}\n{COPYRIGHT_NOTICE}"),
            (3, COPYRIGHT_NOTICE),
        ],
        DOCS_SCHEMA,
    )
    actual = drop_repeated_lines(docs, min_documents=3, keep_first=False)
    assert collect_sorted_rows(actual.select("doc_id", "text")) == [
        (1, shared_lines),
        (2, shared_lines),
        (3, ""),
    ]


def test_empty_input(frame):
    assert drop_repeated_lines(frame([], DOCS_SCHEMA)).collect() == []


def test_deduplicated_texts_match_reference(frame):
    rng = random.Random(1)
    lines = [
        COPYRIGHT_NOTICE,
        f" {COPYRIGHT_NOTICE.upper()}\r",
        "short",
        "",
        *(f"É line no. {n}" for n in range(40)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(6))) for _ in range(60)]
    expected, seen = [], set()
    for text in texts:
        keys = {
            line: line.encode().strip().lower().decode() for line in text.split("\n")
        }
        expected.append(
            "\n".join(line for line in text.split("\n") if keys[line] not in seen)
        )
        seen |= {key for key in keys.values() if len(key) >= 10}
    actual = drop_repeated_lines(frame(enumerate(texts), DOCS_SCHEMA)).select(
        "doc_id", "text"
    )
    assert collect_sorted_rows(actual) == list(enumerate(expected))
