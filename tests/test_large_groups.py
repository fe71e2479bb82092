"""Tests for the large-group code paths, triggered here by lowering the size thresholds."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from synweave.operators import (
    components,
    similar_senses,
    similarity,
    small_graphs,
    triangles,
)
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.operators.numbering import number_rows, number_rows_within_groups
from synweave.queries import (
    clustering,
    clustering_sql,
    senses,
    senses_sql,
)
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def cluster_like(configure):
    """Configure Spark to plan queries on small data as it would on large data."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    configure(overrides)


def test_skew_join_applies_between_aggregations_on_join_key(spark, cluster_like):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    key_counts = df.groupBy("key").count()

    def sum_by_key(joined):
        return joined.groupBy("key").agg(F.sum(F.col("x") / F.col("count")))

    assert "skew=true" not in get_executed_plan(sum_by_key(df.join(key_counts, "key")))
    assert "skew=true" in get_executed_plan(
        sum_by_key(hub_join(df, key_counts, ["key"]))
    )
    with_counts = with_group_aggregates(df, ["key"], count=F.count("*"))
    assert "skew=true" in get_executed_plan(sum_by_key(with_counts))


def test_row_numbers_are_consecutive_across_partitions(spark, cluster_like):
    df = spark.range(0, 500, 1, 7).selectExpr("id", "id >= 20 AS hot")
    numbered = number_rows(df, [F.desc("id")], "n", start=-3)
    assert len(numbered.inputFiles()) > 8
    assert collect_sorted_rows(numbered.select("id", "n")) == [
        (i, 496 - i) for i in range(500)
    ]
    numbered_by_group = number_rows_within_groups(df, ["hot"], ["id"], "n")
    assert collect_sorted_rows(numbered_by_group.select("id", "n")) == [
        (i, i if i < 20 else i - 20) for i in range(500)
    ]


def test_connected_components_handle_long_chains_and_stars(frame, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    shuffled_nodes = random.Random(3).sample(range(1_000, 1_300), 300)
    edges = [*pairwise(range(300)), *pairwise(shuffled_nodes), (900, 901)]
    edges += [(5_000, leaf) for leaf in range(4_000, 4_200)]
    expected = brute_force.components(edges) | {7_777: 7_777}
    nodes = frame([(node,) for node in expected], "node BIGINT")
    actual = components.label_components(nodes, frame(edges, "a BIGINT, b BIGINT"))
    assert_same_rows(actual.select("node", "component"), expected.items())


def test_clique_adjacency_lists_are_shuffled_once_per_cell(spark, monkeypatch):
    num_words, num_cells = 100, 4
    monkeypatch.setattr(triangles, "CELL_EDGES", num_words**2 // num_cells)
    edges = spark.range(num_words**2).selectExpr(
        f"id DIV {num_words} AS src", f"id % {num_words} AS dst"
    )
    pairs = triangles.with_word_ids(edges)
    routed_lists = triangles.route_adjacency_lists_to_cells(pairs, ["src"])
    num_lists, num_links = routed_lists.selectExpr(
        "count(*)", "sum(size(links))"
    ).first()
    assert (
        num_lists <= (num_cells + 1) * num_words
        and num_links <= (num_cells + 1) * num_words**2
    )
    assert triangles.find_ego_edges(pairs, ["src"]).count() == num_words**3


def test_hub_neighbours_are_distributed_across_cells(spark, monkeypatch):
    monkeypatch.setattr(triangles, "CELL_EDGES", 200)
    monkeypatch.setattr(triangles, "VISITORS_PER_LANE", 100)
    star = triangles.with_word_ids(
        spark.range(1, 4000).selectExpr("0L AS src", "id AS dst")
    )
    cell_sizes = (
        triangles.route_adjacency_lists_to_cells(star, ["src"])
        .filter("is_visit")
        .groupBy("cell")
        .count()
    )
    assert max(size for _, size in cell_sizes.collect()) < 300


def test_class_spread_matches_sql_on_large_regions(spark, make_lexicon, monkeypatch):
    monkeypatch.setattr(small_graphs, "SMALL_GRAPH_ROWS", 6)
    long_chain = [1, *range(10, 20), 3]
    short_chain = [2, 30, 31, 32, 33]
    edges = [
        (b, a, 1.0) for chain in (long_chain, short_chain) for a, b in pairwise(chain)
    ]
    edges += [(14, 32, 0.5), (50, 51, 1.0), (60, 4, 1.0), (61, 60, 1.0), (62, 61, 1.0)]
    data_dir = make_lexicon(
        sense_links=edges, start_classes=[(1, 9), (3, 9), (2, 8), (4, 8)]
    )
    expected = run_sql(clustering_sql.CLASS_SPREAD, data_dir)
    assert_same_rows(clustering.class_spread(spark, data_dir), expected)


def test_near_duplicate_merge_matches_sql_on_large_buckets(
    spark, make_lexicon, monkeypatch
):
    monkeypatch.setattr(similar_senses, "CROWDED_BUCKET", 5)
    monkeypatch.setattr(similarity, "TILE_ROWS", 2)
    rng = random.Random(5)
    entries = [
        ("hub", sense_no, neighbour, rng.choice([1.0, 2.0, 4.0, -2.0]))
        for sense_no in range(60)
        for neighbour in ("common", *rng.sample("abcdefghijklmnopqrstuvwxyz", 2))
    ]
    data_dir = make_lexicon(sense_contexts=entries)
    expected = run_sql(senses_sql.DUPLICATE_SENSES_MERGE, data_dir)
    assert 2 < len(set(expected["merged_no"].to_pylist())) < 40
    assert_same_rows(senses.duplicate_senses_merge(spark, data_dir), expected)


def test_prefix_filter_excludes_high_frequency_items(frame):
    items = [(owner, "hub", 1_000, 0.25) for owner in range(3)]
    items += [(owner, f"rare{owner}", 2, 0.75) for owner in range(3)]
    items_df = frame(items, "owner INT, item STRING, frequency BIGINT, share DOUBLE")
    prefix_items = similarity.select_prefix_items(items_df, ["owner"], threshold=0.5)
    assert collect_sorted_rows(prefix_items.select("item")) == [
        ("rare0",),
        ("rare1",),
        ("rare2",),
    ]


def test_word_ids_are_unique_for_hubs_and_hash_collisions(frame, monkeypatch):
    monkeypatch.setattr(triangles, "_HASH_BITS", 8)
    edges = [("hub", str(n), 1.0) for n in range(300)]
    pairs = triangles.with_hashed_ids(frame(edges, "word_edges")).collect()
    word_ids = {
        (row[f"{endpoint}_word"], row[endpoint])
        for row in pairs
        for endpoint in ("src", "dst")
    }
    assert (
        len(word_ids) == len(dict(word_ids)) == len(set(dict(word_ids).values())) == 301
    )
    assert all(row.src > row.dst for row in pairs)
    assert 50 < sum(row.dst < 256 for row in pairs) < 150
