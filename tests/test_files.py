"""Tests for edge files, synset files and the side-output tables written by queries."""

import pytest
from pyspark.sql import functions as F

from synweave.functions.text import normalise_spelling
from synweave.operators.edges import symmetrise, find_one_way_pairs
from synweave.queries import edge_files, graph, senses, vocabulary
from synweave.sources.edge_files import (
    MalformedLinesError,
    parse_lines,
    read_dictionaries,
    read_lines,
    parse_valid_edges,
    write_dictionaries,
    write_edge_file,
)
from synweave.sources.replay import restore_text_files
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, read_table_rows


def test_parse_lines_validates_weights(frame):
    # All lines, including the malformed ones, are synthetic test data.
    valid = {
        "3": 3.0,
        "4.": 4.0,
        "+.5": 0.5,
        "25E-1": 2.5,
        " -2 ": -2.0,
        "1\tnote": 1.0,
    }
    invalid = [
        "",
        ".",
        "1,5",
        "2d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "٣",
        "1 2",
        "1\u0085",
    ]
    lines_df = frame(
        [(f"a\tb\t{text}",) for text in [*valid, *invalid]] + [("a\tb",)], "line STRING"
    )
    parsed = {
        row.line[4:]: row.reason or row.weight
        for row in parse_lines(lines_df).collect()[:-1]
    }
    assert parsed == valid | dict.fromkeys(invalid, "bad_weight")
    assert parse_lines(lines_df).collect()[-1].reason == "too_short"


def test_ingested_and_quarantined_counts_sum_to_input_count(
    spark, awkward_lexicon, tmp_path
):
    edges_df = edge_files.edge_file_ingest(spark, awkward_lexicon, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {row.reason for row in quarantined_df.collect()} == {
        "too_short",
        "bad_weight",
    }
    assert edges_df.count() + quarantined_df.count() == len(
        read_table_rows(awkward_lexicon, "edge_lines")
    )
    with pytest.raises(MalformedLinesError):
        edge_files.edge_file_ingest(spark, awkward_lexicon, strict=True)


@pytest.mark.parametrize(
    "query",
    [
        edge_files.edges_symmetrise,
        edge_files.dictionary_count_graph,
        edge_files.cooccurrence_edges,
    ],
)
def test_edge_files_round_trip_as_symmetric_graphs(
    spark, awkward_lexicon, tmp_path, query
):
    written_df = query(spark, awkward_lexicon, str(tmp_path / "out")).select(
        "src", "dst", "weight"
    )
    reloaded_df = parse_valid_edges(read_lines(spark, str(tmp_path / "out")))
    assert_same_rows(reloaded_df, collect_sorted_rows(written_df))
    assert find_one_way_pairs(reloaded_df).isEmpty()
    assert_same_rows(
        symmetrise(reloaded_df),
        [(*edge, False) for edge in collect_sorted_rows(written_df)],
    )


def test_edges_with_delimiters_in_words_are_quarantined(spark, frame, tmp_path):
    edges = [("a", "b", 1e-12), ("a\tb", "c", 1.0), ("a", "b\nc", 1.0)]
    assert not find_one_way_pairs(frame(edges, "word_edges")).isEmpty()
    assert write_edge_file(frame(edges, "word_edges"), str(tmp_path / "out")) == 2
    assert (
        collect_sorted_rows(parse_valid_edges(read_lines(spark, str(tmp_path / "out"))))
        == edges[:1]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out-unwritable")), edges[1:])


@pytest.mark.parametrize("files", [1, 4])
def test_leading_byte_order_mark_in_word_is_preserved(spark, frame, tmp_path, files):
    words = [
        ("one", "\ufeffa"),
        ("one", "\ufeffa"),
        ("one", "a"),
        ("two", "\ufeff\ufeffa"),
    ]
    rows = [(name, f"{word}\tb\t1.0") for name, word in words]
    lines_df = frame(rows, "dict_name STRING, line STRING").repartition(files)
    write_dictionaries(lines_df, str(tmp_path / "split"))
    write_edge_file(parse_valid_edges(lines_df), str(tmp_path / "edges"))
    assert_same_rows(read_dictionaries(spark, str(tmp_path / "split")), rows)
    for directory in (restore_text_files(lines_df), str(tmp_path / "edges")):
        assert_same_rows(read_lines(spark, directory), [row[1:] for row in rows])


@pytest.mark.parametrize("symmetric", [True, False])
def test_symmetry_check_result_is_written(spark, make_lexicon, tmp_path, symmetric):
    data_dir = make_lexicon(
        word_edges=[("a", "b", 1.0), ("b", "a" if symmetric else "b", None)]
    )
    assert (
        graph.one_way_edges(spark, data_dir, str(tmp_path / "out")).isEmpty()
        == symmetric
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().asDict() == {
        "symmetric": symmetric
    }


def test_edges_with_unknown_words_are_quarantined(spark, awkward_lexicon, tmp_path):
    encoded_df = vocabulary.edges_encode(spark, awkward_lexicon, str(tmp_path))
    words_by_id = dict(read_table_rows(awkward_lexicon, "vocabulary"))
    decoded = [
        (words_by_id[u], words_by_id[v], weight)
        for u, v, weight in collect_sorted_rows(encoded_df)
    ]
    unknown = collect_sorted_rows(spark.read.parquet(str(tmp_path / "unknown")))
    edges = brute_force.filter_valid_rows(
        read_table_rows(awkward_lexicon, "word_edges")
    )
    assert unknown
    assert_same_rows(decoded + unknown, edges)


def test_sense_graph_writes_a_node_for_every_sense(spark, make_lexicon, tmp_path):
    rows = [("a", 0, "b", 2.0), ("b", 7, "a", 1.0), ("c", 1, "nothing", 1.0)]
    senses.sense_graph(spark, make_lexicon(sense_contexts=rows), str(tmp_path))
    nodes = collect_sorted_rows(spark.read.parquet(str(tmp_path / "nodes")))
    assert nodes == [
        (word, sense_no, (word, sense_no)) for word, sense_no, _, _ in rows
    ]


def test_merged_inventory_keeps_max_weights(spark, make_lexicon, tmp_path):
    rows = [
        ("a", 3, "x", 2.0),
        ("a", 5, "x", 9.0),
        ("a", 5, "y", 1.0),
        ("a", 8, "z", 1.0),
    ]
    senses.duplicate_senses_merge(
        spark, make_lexicon(sense_contexts=rows), str(tmp_path / "out")
    )
    merged = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    assert merged == [("a", 3, "x", 9.0), ("a", 3, "y", 1.0), ("a", 8, "z", 1.0)]


def test_normalise_spelling_follows_full_unicode_rules(frame):
    expected = {
        "ΟΔΟΣ": "οδος",
        "İ": "i̇",
        " É \tx\u0085": "é x",
        "a\x1fb​": "a\x1fb​",
    }
    words_df = frame([(word,) for word in expected], "word STRING")
    assert (
        dict(
            collect_sorted_rows(
                words_df.withColumn("folded", normalise_spelling(F.col("word")))
            )
        )
        == expected
    )
