import pytest

import corpus_pipeline
from synweave.scratch import materialize
from tests.llm.corpus import mutate_text, generate_text
from tests.support import write_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_each_stage_processes_previous_stage_output(spark, frame):
    # The boilerplate line and the card number are synthetic test data.
    boilerplate = generate_text(90, 8)
    card_number = "4111111111111111"
    long_text = generate_text(91, 6000)
    languages = ("north", "south")
    texts = {n: generate_text(n, 80, languages[n % 2]) for n in range(20)} | {
        20: None,
        22: "12345 !!!",
        24: f"{generate_text(24, 40)}\n{boilerplate}",
        26: f"{boilerplate}\n{generate_text(26, 40)}",
        28: long_text,
        30: mutate_text(long_text, 1, seed=1),
        32: f"{generate_text(32, 40)} {card_number}",
    }
    rows = [
        (n, text, languages[n % 2], None, len(text or "")) for n, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text(92, 50), None, None, None)]
    schema = (
        f"{DOCUMENTS_SCHEMA}, n_lines STRING, score STRING, others STRING, `a.b` STRING"
    )
    docs_df = input_df = frame([(*row, *"wxyz") for row in rows], schema)

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        actual = docs_df.collect()
        assert docs_df.dtypes == input_df.dtypes and all(
            row[5:] == tuple("wxyz") for row in actual
        )
        stage_outputs.append({row.doc_id: row.text for row in actual})
    lang_filtered, line_deduped, near_deduped, redacted = stage_outputs

    assert lang_filtered.keys() == {*texts, None} - {20, 22}
    assert line_deduped == lang_filtered | {26: generate_text(26, 40)}
    assert near_deduped.keys() == lang_filtered.keys() - {30} and len(actual) == len(
        near_deduped
    )
    assert [n for n in near_deduped if redacted[n] != near_deduped[n]] == [
        32
    ] and card_number not in redacted[32]
    assert all(row.n_chars == len(row.text) for row in actual)

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert {chunk.doc_id for chunk in chunks} == redacted.keys()
    assert all(chunk.offset + chunk.length <= 2048 for chunk in chunks)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_most_sample_documents_are_packed(spark, small_lexicon):
    packed_count = (
        corpus_pipeline.run(spark, small_lexicon).select("doc_id").distinct().count()
    )
    assert 170 < packed_count < 200


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, frame, name, stage
):
    texts = {
        1: None,
        2: "",
        3: generate_text(3, 100_000),
        4: generate_text(4, 30),
        None: generate_text(5, 30),
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    actual = stage(spark, frame(rows, DOCUMENTS_SCHEMA), "").collect()
    if name == "best_fit_packing":
        assert {chunk.doc_id for chunk in actual} == texts.keys()
        assert [chunk.length for chunk in actual if chunk.doc_id in (1, 2)] == [1, 1]
    else:
        duplicate_ids = [2] if name == "simhash_near_dedup" else []
        expected = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in duplicate_ids
        }
        assert {row.doc_id: row.text for row in actual} == expected
