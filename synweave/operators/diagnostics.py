"""Voting and clustering metrics: margins, convergence, agreement and quality."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import WINNING_TOTAL, argmax, pair_count, sum_or_zero
from synweave.operators.joins import hub_join, union_by_name, with_group_aggregates
from synweave.operators.voting import cast_votes, tally
from synweave.scratch import materialize


def vote_margins(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(node, cls, total, runner_up, classes)`` for one voting step.

    Totals are rounded to their display precision of six decimals before comparison.
    """
    totals = tally(cast_votes(edges, labels)).select(
        "node", "cls", F.round("total", 6).alias("total")
    )
    with_best_class = with_group_aggregates(
        materialize(totals), ["node"], best=argmax(F.col("total"), "cls")["cls"]
    )
    margins = with_best_class.groupBy("node", "best").agg(
        F.max("total").alias("total"),
        F.expr("max(IF(cls <=> best, NULL, total)) AS runner_up"),
        F.count("*").alias("classes"),
    )
    winner = F.when(F.col("total") > WINNING_TOTAL, F.col("best"))
    return margins.select("node", winner.alias("cls"), "total", "runner_up", "classes")


def vote_shares(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute soft membership: each non-null class's ``share`` of a node's positive votes."""
    votes = cast_votes(edges.filter(F.col("weight") > 0), labels.dropna(subset=["cls"]))
    totals = with_group_aggregates(
        materialize(tally(votes)), ["node"], whole=F.sum("total")
    )
    return totals.selectExpr("node", "cls", "votes", "total", "total / whole AS share")


def convergence_trace(history: Sequence[DataFrame]) -> DataFrame:
    """Summarize each step of a ``voting_history``: the ``labelled``, ``changed`` and ``dropped``
    node counts, the number of ``classes`` and the size of the ``largest``.
    """
    last_step = len(history) - 1
    all_labels = union_by_name(
        labels.withColumn("at", F.lit(step)) for step, labels in enumerate(history)
    )
    # Pivot each node's labels into one row so that each label is shuffled only once.
    steps = range(last_step + 1)
    node_history = (
        all_labels.repartition("node")
        .groupBy("node")
        .agg(
            F.array(*(F.expr(f"bool_or(at = {n})") for n in steps)).alias("labelled"),
            F.array(*(F.expr(f"max(IF(at = {n}, cls, NULL))") for n in steps)).alias(
                "classes"
            ),
        )
    )
    transitions = (
        node_history.selectExpr("*", "posexplode(classes) AS (step, cls)")
        .filter("step > 0")
        .selectExpr(
            "step",
            "cls",
            "labelled[step] AS is_labelled",
            "get(labelled, step - 1) AS was_labelled",
            "get(classes, step - 1) AS old_cls",
        )
        .filter("is_labelled OR was_labelled")
    )
    class_stats = transitions.groupBy("step", "cls").agg(
        F.expr("count_if(is_labelled) AS size"),
        F.expr(
            "count_if(is_labelled AND NOT (was_labelled AND cls <=> old_cls)) AS changed"
        ),
        F.expr("count_if(NOT is_labelled) AS dropped"),
    )
    all_steps = (
        history[0]
        .sparkSession.range(1, last_step + 1, 1, 1)
        .selectExpr("int(id) AS step")
    )
    return (
        union_by_name([class_stats, all_steps])
        .groupBy("step")
        .agg(
            sum_or_zero("size").alias("labelled"),
            sum_or_zero("changed").alias("changed"),
            sum_or_zero("dropped").alias("dropped"),
            F.count_if(F.col("size") > 0).alias("classes"),
            F.coalesce(F.max("size"), F.lit(0)).alias("largest"),
        )
    )


def oscillations(history: Sequence[DataFrame]) -> DataFrame:
    """Return ``(node, cls, previous_cls)`` for nodes whose last step reverted the step before."""
    earlier, previous, latest = history[-3:]
    recent_labels = latest.join(
        previous.selectExpr("node", "cls AS previous_cls"), "node"
    ).join(earlier.selectExpr("node", "cls AS earlier_cls"), "node")
    oscillating = recent_labels.filter(
        "cls <=> earlier_cls AND NOT cls <=> previous_cls"
    )
    return oscillating.select("node", "cls", "previous_cls")


def pairwise_agreement(
    labels: DataFrame, run_col: str, runs: Sequence[str]
) -> DataFrame:
    """Compare each pair of clusterings, identified by ``run_col``.

    Among the ``nodes`` labelled in both, counts the node pairs that share a class in the first
    (``pairs_a``), in the second (``pairs_b``) and in both. Counts are derived from class sizes.
    """
    comparisons = F.array(
        *(
            F.struct(F.lit(run_a).alias("run_a"), F.lit(run_b).alias("run_b"))
            for run_a, run_b in combinations(sorted(runs), 2)
        )
    )
    # Wrap the class in a struct to distinguish a null class from a missing label.
    label_by_run = F.map_from_entries(
        F.collect_list(F.struct(run_col, F.struct("cls")))
    )
    paired_labels = (
        labels.groupBy("node")
        .agg(label_by_run.alias("labels"))
        .select(F.inline(comparisons), "labels")
        .selectExpr("run_a", "run_b", "labels[run_a] AS a", "labels[run_b] AS b")
        .dropna()
    )
    keys = ["run_a", "run_b"]
    contingency = paired_labels.groupingSets(
        [[*keys, "a"], [*keys, "b"], [*keys, "a", "b"]], *keys, "a", "b"
    )
    all_comparisons = labels.sparkSession.range(1).select(F.inline(comparisons))

    def sum_if(value: Column, condition: str) -> Column:
        return sum_or_zero(F.when(F.expr(condition), value))

    num_pairs = pair_count(F.col("count"))
    is_joint = "a IS NOT NULL AND b IS NOT NULL"
    agreement = (
        union_by_name([contingency.count(), all_comparisons])
        .groupBy(*keys)
        .agg(
            sum_if(F.col("count"), is_joint).alias("nodes"),
            sum_if(num_pairs, "b IS NULL").alias("pairs_a"),
            sum_if(num_pairs, "a IS NULL").alias("pairs_b"),
            sum_if(num_pairs, is_joint).alias("pairs_both"),
        )
    )
    return agreement.withColumnsRenamed(
        {"run_a": f"{run_col}_a", "run_b": f"{run_col}_b"}
    )


def build_class_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its class, keeping only edges between non-null classes."""
    classes = labels.dropna(subset=["cls"]).select("node", "cls")
    for endpoint in "uv":
        edges = hub_join(edges, classes.toDF(endpoint, f"{endpoint}_cls"), [endpoint])
    return edges.selectExpr("u_cls AS u", "v_cls AS v", "weight")


def class_quality(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each non-null class's outgoing, incoming and internal positive edge weight, its
    ``cohesion`` (internal / outgoing) and its contribution to the directed ``modularity``.
    """
    endpoints = build_class_graph(edges.filter(F.col("weight") > 0), labels).select(
        F.posexplode(F.array("u", "v")).alias("end", "cls"),
        "weight",
        F.expr("u = v AS is_inner"),
    )
    class_stats = materialize(
        union_by_name([endpoints, labels.dropna(subset=["cls"])])
        .groupBy("cls")
        .agg(
            F.count("node").alias("nodes"),
            F.expr("sum(IF(end = 0, weight, 0)) AS out_weight"),
            F.expr("sum(IF(end = 1, weight, 0)) AS in_weight"),
            F.expr("sum(IF(end = 0 AND is_inner, weight, 0)) AS inner_weight"),
        )
    )
    return class_stats.withColumn(
        "whole", class_stats.agg(F.sum("out_weight")).scalar()
    ).selectExpr(
        *class_stats.columns,
        "try_divide(inner_weight, out_weight) AS cohesion",
        "try_divide(inner_weight, whole) - try_divide(out_weight * in_weight, whole * whole)"
        " AS modularity",
    )
