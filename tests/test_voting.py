from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from synweave import cluster_graph, settle_graph
from synweave.operators import blocks, in_task, small_graphs, turn_voting, voting
from synweave.operators.turn_voting import ascending, hash_order, vote_sequentially
from synweave.operators.voting import (
    in_first_half,
    init_singleton_labels,
    vote_simultaneously,
)
from synweave.queries.clustering import (
    graph_clustering_halves,
    graph_clustering_settled,
)
from synweave.settings import WEIGHTINGS
from tests import brute_force
from tests.graphs import (
    make_clique,
    patch_block_size,
    make_random_graph,
    make_symmetric_edges,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    read_table_rows,
)

LABELS_SCHEMA = "node BIGINT, cls BIGINT"


def get_node_order(frame, edges, order):
    nodes = frame({(node,) for edge in edges for node in edge[:2]}, "node BIGINT")
    return [row.node for row in nodes.orderBy(order("node")).collect()]


def labels_to_clusters(labels):
    groups = brute_force.group_by_label(labels)
    return [(node, group[0], len(group)) for group in groups for node in group]


def test_single_step_selects_label_with_highest_total_weight(frame):
    labels = [(10, 7), (11, 5), (12, None), (13, 7)]
    cases_by_node = {
        1: ([(10, 1.0), (11, 1.0)], 5),
        2: ([(11, 1.0), (12, 1.0)], None),
        3: ([(10, 0.1), (13, 0.2), (11, 0.3)], 5),
        4: ([(10, 1.0), (10, 1.0), (11, 1.5)], 7),
        5: ([(10, -1.0)], None),
        6: ([(10, -0.5), (12, -0.7)], 7),
    }
    edges = [(u, *vote) for u, (votes, _) in cases_by_node.items() for vote in votes]
    unlabelled_target_edges = [(9, 99, 1.0)]
    graph = frame(edges + unlabelled_target_edges, "sense_links")
    expected = [(u, label) for u, (_, label) in cases_by_node.items()]
    assert_same_rows(
        vote_simultaneously(graph, frame(labels, LABELS_SCHEMA), 1), expected
    )


def test_salting_hub_edges_preserves_labels(frame, monkeypatch):
    monkeypatch.setattr(voting, "MIN_PARTITION_EDGES", 10)
    edges = make_random_graph(seed=1, nodes=900, edges=900, hub_share=0.45)
    graph = frame(edges, "sense_links")
    with voting._PlacedGraph(graph, by=()) as partitioned_graph:
        assert partitioned_graph._hubs == [0]
        next_labels = partitioned_graph.step(frame([], LABELS_SCHEMA))
        assert (
            next_labels._jdf.queryExecution().optimizedPlan().toString().count("Join ")
            == 1
        )
    expected = brute_force.propagate_labels_synchronously(
        edges, {u: u for u, _, _ in edges}, 4
    )
    assert_same_rows(
        vote_simultaneously(graph, init_singleton_labels(graph, "u"), 4),
        expected.items(),
    )


def test_step_shuffles_labels_and_votes_but_not_edges(frame):
    graph = frame(make_random_graph(seed=1, nodes=50, edges=200), "sense_links")
    with voting._PlacedGraph(graph, by=()) as partitioned_graph:
        next_labels = partitioned_graph.step(
            frame([(node, node) for node in range(50)], LABELS_SCHEMA)
        )
        plan = get_executed_plan(next_labels)
    plan_above_edge_scan = plan.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_edge_scan
    assert plan_above_edge_scan.count("Exchange") == 1
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_extreme_totals_and_classes_are_compared_exactly(frame):
    min_long, max_long = -(2**63), 2**63 - 1
    votes = [
        (1, max_long, 1.7e290),
        (1, min_long, 1.6e290),
        (2, max_long, 0.0),
        (2, max_long - 1, -1e-12),
    ]
    votes += [
        (3, min_long, 2.0),
        (3, None, 2.0),
        (4, min_long, 1.0),
        (4, min_long + 1, 1.000000001),
    ]
    labels = voting.elect(frame(votes, f"{LABELS_SCHEMA}, weight DOUBLE"))
    assert collect_sorted_rows(labels) == [
        (1, max_long),
        (2, max_long - 1),
        (3, None),
        (4, min_long + 1),
    ]


def test_later_steps_join_fewer_edges_and_match_brute_force(
    frame, medium_lexicon, monkeypatch, caplog
):
    monkeypatch.setattr(voting, "MIN_WORKSET_EDGES", 0)
    edges = brute_force.filter_valid_rows(
        read_table_rows(medium_lexicon, "sense_links")
    )
    graph = frame(edges, "sense_links")
    with caplog.at_level("INFO", voting.log.name):
        labels = vote_simultaneously(graph, init_singleton_labels(graph, "u"), 10)
    expected = brute_force.propagate_labels_synchronously(
        edges, {u: u for u, _, _ in edges}, 10
    )
    assert_same_rows(labels, expected.items())
    join_sizes = [
        record.args[0] for record in caplog.records if record.name == voting.log.name
    ]
    assert (
        len(join_sizes) >= 4
        and max(join_sizes) < len(edges) / 2
        and join_sizes[-1] < len(edges) / 4
    )


def test_workset_handles_hubs_dropped_labels_and_multiple_graphs(frame, monkeypatch):
    monkeypatch.setattr(voting, "MIN_WORKSET_EDGES", 0)
    monkeypatch.setattr(voting, "WORKSET_SHARE", 9)
    monkeypatch.setattr(voting, "MIN_PARTITION_EDGES", 9)
    dead_end_chain = [(n, n + 1, 1.0) for n in range(500, 507)]
    graphs = [
        make_random_graph(seed, 200, 400, hub_share=0.45) + dead_end_chain
        for seed in (1, 2)
    ]
    rows = [(run, *edge) for run, edges in enumerate(graphs) for edge in edges]
    edges = frame(rows, "run INT, u BIGINT, v BIGINT, weight DOUBLE")
    initial_labels = edges.selectExpr("run", "u AS node", "u AS cls").distinct()
    expected = [
        (run, *label)
        for run, graph in enumerate(graphs)
        for label in brute_force.propagate_labels_synchronously(
            graph, {u: u for u, _, _ in graph}, 5
        ).items()
    ]
    labels = vote_simultaneously(edges, initial_labels, 5, by=["run"])
    assert_same_rows(labels.select("run", "node", "cls"), expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    edges=st.lists(
        st.tuples(
            st.integers(-3, 5),
            st.integers(-3, 5),
            st.sampled_from([-1, 0, 0.1, 0.2, 1]),
        ),
        min_size=1,
        max_size=30,
    ),
    order=st.permutations(range(-3, 6)),
    passes=st.integers(0, 6),
    weighting=st.sampled_from(WEIGHTINGS),
)
def test_in_task_voting_matches_sequential_brute_force(edges, order, passes, weighting):
    rows = [
        (u, v, float(weight), 1, order.index(u), order.index(v))
        for u, v, weight in edges
    ]
    partition = pa.table(
        list(zip(*rows)), ["u", "v", "weight", "copies", "u_turn", "v_turn"]
    )
    node_order = [node for node in order if any(node in edge[:2] for edge in edges)]
    labels, passes_with_changes = brute_force.propagate_labels_sequentially(
        edges, node_order, passes, weighting
    )
    result = in_task.vote_sequentially_in_partition(
        partition, passes, weighting
    ).to_pydict()
    assert dict(zip(result["node"], result["cls"])) == labels
    assert max(result["last_change"]) == passes_with_changes


@pytest.mark.parametrize(
    ("order", "weighting", "hub_share"),
    [(ascending, "TOP", 0.25), (hash_order, "DIST_LOG", 0)],
)
def test_block_partitioning_preserves_labels(
    frame, monkeypatch, order, weighting, hub_share
):
    large_graph = make_random_graph(seed=2, nodes=25, edges=60, hub_share=hub_share) + [
        (3, 77, 5.0)
    ]
    graphs = {
        1: large_graph + make_clique(100, 101, 102),
        2: make_symmetric_edges((200, 201)),
    }
    rows = [(graph_id, *edge) for graph_id, edges in graphs.items() for edge in edges]
    edges = frame(rows, "graph BIGINT, u BIGINT, v BIGINT, weight DOUBLE")
    in_task_labels = collect_sorted_rows(vote_sequentially(edges, 3, order, weighting))

    all_edges = [row[1:] for row in rows]
    node_order = get_node_order(frame, all_edges, order)
    expected, _ = brute_force.propagate_labels_sequentially(
        all_edges, node_order, 3, weighting
    )
    assert_same_rows([row[:2] for row in in_task_labels], expected.items())

    monkeypatch.setattr(small_graphs, "SMALL_GRAPH_ROWS", 10)
    patch_block_size(monkeypatch, 9)
    assert (max(Counter(edge[0] for edge in large_graph).values()) > 9) == (
        hub_share > 0
    )
    assert (
        collect_sorted_rows(vote_sequentially(edges, 3, order, weighting))
        == in_task_labels
    )


def test_block_size_is_bounded_for_large_graphs(frame, monkeypatch):
    patch_block_size(monkeypatch, 200)
    edges = frame(
        make_random_graph(seed=3, nodes=2000, edges=9000, hub_share=0.3), "sense_links"
    )
    with blocks.cut_into_blocks(
        edges.selectExpr("u AS node"), edges, ascending
    ) as graph_blocks:
        block_sizes = (
            graph_blocks.members.groupBy("block")
            .agg(F.sum(F.size("targets")))
            .collect()
        )
        assert (
            graph_blocks.hub_edges.count() > 2500
            and max(size for _, size in block_sizes) < 6 * 200
        )


def test_hub_votes_are_recomputed_only_for_dirty_passes(frame):
    def make_history_row(node, history, dirty_from):
        return node, 0, [blocks.HUB_BLOCK], history, dirty_from

    hub_edges = frame(
        [(5, 1, 1.0), (5, 9, 1.0), (6, 9, 1.0), (7, 2, 1.0)], "sense_links"
    )
    rows = [
        make_history_row(1, [1, 2, 3, 4, 5, 6], 4),
        make_history_row(9, [9, 8, 7, 6, 5], 4),
        make_history_row(2, [2], None),
    ]
    runner = turn_voting._BlockVotingRunner(
        blocks.Blocks(None, None, hub_edges, 1), 10, ascending
    )
    votes = runner.hub_votes(frame(rows, turn_voting._HISTORY_SCHEMA))
    assert collect_sorted_rows(votes.select("node", "pass_no").distinct()) == [
        (5, 4),
        (5, 5),
        (5, 6),
        (6, 5),
    ]


def test_converged_clusters_match_brute_force_and_satisfy_invariants(
    spark, frame, medium_lexicon, tmp_path, monkeypatch
):
    patch_block_size(monkeypatch, 1000)
    edges = brute_force.filter_valid_rows(
        read_table_rows(medium_lexicon, "sense_links")
    )
    node_order = get_node_order(frame, edges, hash_order)
    labels, passes_with_changes = brute_force.propagate_labels_sequentially(
        edges, node_order, 10
    )
    report_path = str(tmp_path / "report")
    assert_same_rows(
        graph_clustering_settled(spark, medium_lexicon, report_path),
        labels_to_clusters(labels),
    )
    passes, converged = spark.read.parquet(report_path).first()
    assert (passes, converged) == (
        min(passes_with_changes + 1, 10),
        passes_with_changes < 10,
    )

    def is_locally_optimal(node, votes_by_node=brute_force.compute_votes(edges, "TOP")):
        totals = Counter()
        for target, weight in votes_by_node[node]:
            totals[labels[target]] += weight
        return (
            labels[node] is None or totals[labels[node]] >= max(totals.values()) - 1e-9
        )

    assert sum(map(is_locally_optimal, labels)) >= 0.97 * len(labels)
    reverse_order_labels, _ = brute_force.propagate_labels_sequentially(
        edges, node_order[::-1], 10
    )
    clusters, reverse_order_clusters = (
        {*map(tuple, brute_force.group_by_label(x))}
        for x in (labels, reverse_order_labels)
    )
    assert len(clusters & reverse_order_clusters) >= 0.7 * max(
        len(clusters), len(reverse_order_clusters)
    )


def test_semi_synchronous_voting_matches_brute_force(spark, frame, awkward_lexicon):
    edges = brute_force.filter_valid_rows(
        read_table_rows(awkward_lexicon, "sense_links")
    )
    labels = {node: node for edge in edges for node in edge[:2]}
    nodes = frame([(n,) for n in labels], "node BIGINT")
    votes_by_node = brute_force.compute_votes(edges, "TOP")
    for pass_no in range(1, 11):
        first_half = {
            row.node for row in nodes.filter(in_first_half(pass_no)).collect()
        }
        for half in (first_half, labels.keys() - first_half):
            labels |= {
                node: brute_force.select_label(votes_by_node[node], labels)
                for node in half
            }
    assert_same_rows(
        graph_clustering_halves(spark, awkward_lexicon), labels_to_clusters(labels)
    )


def test_semi_synchronous_voting_converges_on_linked_pair(frame):
    result = settle_graph(
        frame(make_symmetric_edges((1, 2)), "sense_links"), mode="in_halves"
    )
    assert result.settled and result.passes < 10
    assert collect_sorted_rows(result.clusters) == [(1, 1, 2), (2, 1, 2)]


def test_settle_graph_reports_pass_count_and_convergence(frame):
    triangle = frame(make_clique(1, 2, 3), "sense_links")
    converged_result = settle_graph(triangle)
    capped_result = settle_graph(triangle, max_passes=1)
    assert (converged_result.passes, converged_result.settled) == (2, True)
    assert (capped_result.passes, capped_result.settled) == (1, False)


def test_dist_log_weighting_keeps_nodes_whose_edges_are_dropped(frame):
    edges = frame([*make_symmetric_edges((1, 2)), (3, 4, 1.0)], "sense_links")
    clusters = settle_graph(edges, weighting="DIST_LOG").clusters
    assert collect_sorted_rows(clusters) == [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)]


def test_cluster_graph_rejects_invalid_arguments(frame):
    edges = frame([], "sense_links")
    classes = frame([], "start_classes")
    with pytest.raises(ValueError, match="weight"):
        cluster_graph(edges.drop("weight"), classes)
    with pytest.raises(ValueError, match="cls"):
        cluster_graph(edges, classes.drop("cls"))
    with pytest.raises(ValueError, match="unknown weighting"):
        cluster_graph(edges, classes, weighting="FLAT")
    with pytest.raises(ValueError, match="step limit"):
        cluster_graph(edges, classes, steps=-1)


def test_partition_size_is_bounded_for_large_graphs(spark):
    edges = spark.range(4_000_000).selectExpr("id % 1000 AS u", "id % 999 AS v")
    num_edges, num_partitions, _ = voting._plan_partitions(edges)
    assert num_edges / num_partitions <= 500_000


def test_workset_step_reuses_label_changes_from_previous_step(frame, monkeypatch):
    monkeypatch.setattr(voting, "MIN_WORKSET_EDGES", 0)
    monkeypatch.setattr(voting, "WORKSET_SHARE", 9)
    original_differing = voting._PlacedGraph._differing
    diff_calls = []
    monkeypatch.setattr(
        voting._PlacedGraph,
        "_differing",
        lambda *args: diff_calls.append(1) or original_differing(*args),
    )
    edges = make_random_graph(seed=4, nodes=60, edges=120) + [
        (n, n + 1, 1.0) for n in range(100, 108)
    ]
    graph = frame(edges, "sense_links")
    expected = brute_force.propagate_labels_synchronously(
        edges, {u: u for u, _, _ in edges}, 6
    )
    assert_same_rows(
        vote_simultaneously(graph, init_singleton_labels(graph, "u"), 6),
        expected.items(),
    )
    assert len(diff_calls) == 1
