"""Build a sense graph from a word graph.

Every distinct edge ``word -> neighbour`` is an *entry*: the neighbour's node in the word's ego
graph. Entries get ids in ``(word, neighbour)`` order, and all later stages operate on those ids.
The ego graphs therefore form a single integer graph, in which ids break ties the same way the
words would. Each sense is identified by the id of its first entry.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import argmax, round_score
from synweave.operators.blocks import Blocks
from synweave.operators.bundles import (
    bundle_ego_graphs,
    cluster_bundles,
    link_non_hub_words,
)
from synweave.operators.contexts import CONTEXT_NORM_SQL, PROBE_NORM_SQL
from synweave.operators.edges import aggregate_duplicate_edges
from synweave.operators.joins import hub_join, union_by_name, with_group_aggregates
from synweave.operators.numbering import number_rows, number_rows_within_groups
from synweave.operators.triangles import is_hashed, with_hashed_ids
from synweave.operators.turn_voting import TurnOrder, ascending, vote_sequentially
from synweave.scratch import materialize, materialize_result
from synweave.settings import (
    DEFAULT_SETTINGS,
    DUPLICATE_EDGE_POLICIES,
    InductionSettings,
    check_choice,
)


@dataclass(frozen=True)
class EgoGraphs:
    """All ego graphs of a word graph, reusable across clustering runs with different settings.

    Attributes:
        entries: ``(node, word, neighbour, weight)``, with the maximum weight of each edge.
        edges: ``(graph, u, v, via, weight, copies)``. ``u`` and ``v`` are entries of one word,
            and ``via`` is the entry of the edge from ``u``'s neighbour to ``v``'s. ``graph`` is a
            numeric id for the word, used only to group the rows of an ego graph.
        bundles: The same graphs in the format of ``bundles.bundle_ego_graphs``, if available.
        busy: The graphs not fully contained in one bundle. Their entries also have the ``graph``,
            ``member`` and ``back`` columns of bundled entries.
        blocks: The ``turn_voting.shared_blocks`` of the edges, for runs that use the same local
            weighting.
    """

    entries: DataFrame
    edges: DataFrame
    bundles: DataFrame | None = None
    busy: "EgoGraphs | None" = None
    blocks: Blocks | None = None


def build_ego_graphs(edges: DataFrame, duplicate_policy: str = "keep") -> EgoGraphs:
    """Build the ego graph of every source word."""
    check_choice("rule for repeats", duplicate_policy, DUPLICATE_EDGE_POLICIES)
    pairs = aggregate_duplicate_edges(
        edges.withColumn("weight", F.col("weight").cast("double"))
    ).select(
        "src",
        "dst",
        F.col("weight_max").alias("weight"),
        F.col("weight_max" if duplicate_policy == "max" else "weight_sum").alias(
            "vote"
        ),
        (F.col("copies") if duplicate_policy == "keep" else F.lit(1))
        .cast("bigint")
        .alias("copies"),
    )
    pairs = number_rows(pairs, ["src", "dst"], "node")
    entries = pairs.selectExpr("node", "src AS word", "dst AS neighbour", "weight")
    pairs = with_hashed_ids(pairs)
    bundles = materialize(bundle_ego_graphs(pairs), compact=True)
    edges = bundles.selectExpr("graph", "inline(edges)")
    hub_dfs = _build_high_degree_entries(pairs), edges.filter(
        f"NOT {is_hashed('graph')}"
    )
    return EgoGraphs(entries, edges, bundles, EgoGraphs(*map(materialize, hub_dfs)))


def _build_high_degree_entries(pairs: DataFrame) -> DataFrame:
    outgoing, incoming = (
        pairs.filter(f"NOT {is_hashed(endpoint)}") for endpoint in ("src", "dst")
    )
    word_exprs = "src_word AS word", "dst_word AS neighbour"
    entries = outgoing.selectExpr(
        "node", *word_exprs, "weight", "src AS graph", "dst AS member"
    )
    reverse_entries = incoming.selectExpr(
        "dst AS graph", "src AS member", "node AS back"
    )
    return hub_join(entries, reverse_entries, ["graph", "member"], "left")


def decode_ego_edges(egos: EgoGraphs) -> DataFrame:
    """Return the ego graph edges as ``(ego, member, target, weight)``, with ids decoded to words."""
    if egos.bundles is None:
        members = egos.entries.selectExpr(
            "node AS u", "word AS ego", "neighbour AS member"
        )
        targets = egos.entries.selectExpr("node AS v", "neighbour AS target")
        decoded = hub_join(hub_join(egos.edges, members, ["u"]), targets, ["v"])
        return decoded.select("ego", "member", "target", "weight")
    member_sql, target_sql = (
        f"entries[int(e.{endpoint} - entries[0].node)].neighbour" for endpoint in "uv"
    )
    edges_sql = f"inline(transform(edges, e -> ({member_sql} AS member, {target_sql} AS target, e.weight)))"
    non_hub_edges = egos.bundles.filter(is_hashed("graph")).selectExpr(
        "word AS ego", edges_sql
    )
    return non_hub_edges.unionByName(decode_ego_edges(egos.busy))


@materialize_result
def induce_senses(
    egos: EgoGraphs,
    settings: InductionSettings = DEFAULT_SETTINGS,
    order: TurnOrder = ascending,
) -> DataFrame:
    """Cluster each ego graph by sequential voting, in lexicographic member order by default.

    Returns the entries with their ``sense`` id, whether they are ``unattached`` (in the null
    class), and the ``first_member``, ``context_length`` and ``probe_length`` of their sense.
    """
    if egos.bundles is None:
        return _induce_by_joins(egos, settings, order)
    non_hub_senses = cluster_bundles(egos.bundles, settings, order)
    return materialize(
        union_by_name([non_hub_senses, _induce_by_joins(egos.busy, settings, order)]),
        compact=True,
    )


def _induce_by_joins(
    egos: EgoGraphs, settings: InductionSettings, order: TurnOrder
) -> DataFrame:
    labels = vote_sequentially(
        egos.edges, settings.local_steps, order, settings.local_weighting, egos.blocks
    )

    # An isolated entry has no label, so it is in the null class after the first pass.
    label = F.col("cls") if settings.local_steps else F.col("node")
    singleton_key = F.when(
        label.isNull() & F.lit(settings.split_unattached), F.col("node")
    )
    labelled = materialize(
        egos.entries.join(labels, "node", "left").select(
            *egos.entries.columns, label.alias("cls"), singleton_key.alias("apart")
        )
    )
    senses = with_group_aggregates(
        labelled,
        ["word", "cls", "apart"],
        sense=F.min("node"),
        first_member=F.min("neighbour"),
        context_length=F.expr(CONTEXT_NORM_SQL),
        probe_length=F.expr(PROBE_NORM_SQL),
    )
    return senses.withColumn("unattached", F.col("cls").isNull()).drop("cls", "apart")


def sense_nodes(senses: DataFrame) -> DataFrame:
    """Return one ``(node, word, first_member)`` row per induced sense."""
    first_entries = senses.filter(F.col("node") == F.col("sense"))
    return first_entries.select(
        "node", "word", F.col("neighbour").alias("first_member")
    )


def name_senses(senses: DataFrame) -> DataFrame:
    """Replace each entry's ``sense`` id with the smallest neighbour in that sense."""
    return senses.drop("sense").withColumnRenamed("first_member", "sense")


def to_inventory(senses: DataFrame) -> DataFrame:
    """Convert entries to ``(word, neighbour, sense_no, weight)``, numbering senses from 0 per word."""
    sense_numbers = number_rows_within_groups(
        sense_nodes(senses).drop("first_member"), ["word"], ["node"], "number"
    )
    sense_numbers = sense_numbers.selectExpr(
        "node AS sense", "CAST(number AS INT) AS sense_no"
    )
    return hub_join(senses, sense_numbers, ["sense"]).select(
        "word", "neighbour", "sense_no", "weight"
    )


@materialize_result
def link_senses(egos: EgoGraphs, senses: DataFrame) -> DataFrame:
    """Link each induced sense to the best sense of each member, returning ``(u, v, weight, entry)``.

    Selects the same senses as ``disambiguation.choose_senses``, but skips the search for words
    shared by two contexts, because each shared word is the target of an ego graph edge.

    Also accepts edges decoded to words, as returned by ``decode_ego_edges``. An ``entry`` is then
    ``(word, neighbour)``, and a ``sense`` only needs to be unique within its word.
    """
    term_sql = "try_divide(weight, context_length) AS term"
    if "ego" in egos.edges.columns:
        return _link_by_words(egos.edges, senses, term_sql)
    contexts = senses.selectExpr("node AS via", "sense AS candidate", term_sql)
    if egos.bundles is None or "vias" not in senses.columns:
        shared_terms = _with_target_shares(
            hub_join(egos.edges, contexts, ["via"]), senses
        )
        return _select_best_links(
            union_by_name([shared_terms, _own_word_terms(senses, term_sql)]), senses
        )

    # A hub word's contexts don't fit in one task, so entries from or to a hub are resolved by joins.
    hub_incident_entries = senses.filter(
        f"NOT ({is_hashed('graph')} AND {is_hashed('member')})"
    )
    hub_senses = senses.filter(f"NOT {is_hashed('graph')}")
    explode_shares_sql = (
        "inline(zip_with(vias, probe_weights, (via, w) -> (via, w / probe_length)))"
    )
    probes = union_by_name(
        [
            hub_incident_entries.selectExpr(
                "node AS u", "sense", f"{explode_shares_sql} AS (via, share)"
            ),
            hub_senses.selectExpr(
                "node AS u", "sense", "back AS via", "1 / probe_length AS share"
            ),
            _with_target_shares(egos.busy.edges, hub_senses).select(
                "u", "sense", "via", "share"
            ),
        ]
    )
    return link_non_hub_words(senses).union(
        _select_best_links(hub_join(probes, contexts, ["via"]), hub_incident_entries)
    )


def _link_by_words(edges: DataFrame, senses: DataFrame, term_sql: str) -> DataFrame:
    """Link senses using words as join keys.

    Each row holds each of its words only once, and is joined to its sense before its candidate.
    """
    probes = senses.filter("word != neighbour").selectExpr(
        "word AS ego", "neighbour AS target", "sense", "weight / probe_length AS share"
    )
    own_words = senses.selectExpr(
        "word AS ego",
        "neighbour AS member",
        "word AS target",
        "sense",
        "1 / probe_length AS share",
    )
    probe_terms = union_by_name([hub_join(edges, probes, ["ego", "target"]), own_words])
    word_exprs = "word AS member", "neighbour AS target"
    contexts = senses.selectExpr(*word_exprs, "sense AS candidate", term_sql)
    join_keys = ["ego", "member", "sense"]
    best_candidates = _select_best_candidates(
        hub_join(probe_terms, contexts, ["member", "target"]), join_keys
    )
    entries = senses.selectExpr("word AS ego", "neighbour AS member", "sense", "weight")
    entry_sql = "(ego AS word, member AS neighbour) AS entry"
    return best_candidates.join(entries, join_keys).selectExpr(
        "sense AS u", "v", "weight", entry_sql
    )


def _with_target_shares(edges: DataFrame, senses: DataFrame) -> DataFrame:
    """Add the ``sense`` and ``share`` (normalized probe weight) of each ego edge's target."""
    probes = senses.filter("word != neighbour")
    probes = probes.selectExpr("node AS v", "sense", "weight / probe_length AS share")
    return hub_join(edges, probes, ["v"])


def _select_best_links(shared_terms: DataFrame, senses: DataFrame) -> DataFrame:
    """Select each entry's best link from one ``(u, sense, share, candidate, term)`` per shared word."""
    best_candidates = _select_best_candidates(shared_terms, ["u", "sense"])
    links = best_candidates.join(
        senses.selectExpr("node AS u", "sense", "weight"), ["u", "sense"]
    )
    return links.selectExpr("sense AS u", "v", "weight", "u AS entry")


def _select_best_candidates(shared_terms: DataFrame, keys: list[str]) -> DataFrame:
    # An entry has at most min(word degree, neighbour degree) + 1 dot product terms. They are
    # shuffled once, and only the best candidates are joined to the entry's own sense and weight.
    return (
        shared_terms.selectExpr(*keys, "candidate", "term * share AS part")
        .repartition(*keys)
        .groupBy(*keys, "candidate")
        .agg(round_score(F.sum("part")).alias("cosine"))
        .filter(F.col("cosine") > 0)
        .groupBy(*keys)
        .agg(argmax(F.col("cosine"), "candidate")["candidate"].alias("v"))
    )


def _own_word_terms(senses: DataFrame, term_sql: str) -> DataFrame:
    """Match each probe's own word, which has weight 1, with the neighbour's reverse edge.

    An entry and its reverse are grouped by their unordered word pair, so the words are shuffled
    only once.
    """
    keyed_entries = senses.selectExpr(
        "least(word, neighbour) AS a",
        "greatest(word, neighbour) AS b",
        f"(node, sense, 1 / probe_length AS share, {term_sql}) AS side",
    )
    grouped = (
        keyed_entries.repartition("a", "b")
        .groupBy("a", "b")
        .agg(F.collect_list("side").alias("sides"))
    )
    both_directions_sql = "inline(arrays_zip(sides, reverse(sides))) AS (own, back)"
    reciprocal = grouped.filter("size(sides) = 2 OR a = b").selectExpr(
        both_directions_sql
    )
    return reciprocal.selectExpr(
        "own.node AS u",
        "own.sense",
        "own.share",
        "back.sense AS candidate",
        "back.term",
    )
