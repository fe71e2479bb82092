"""Evaluate word sense induction by scoring synsets and baseline clusters against a thesaurus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.operators.edges import count_word_mentions
from synweave.operators.evaluation import count_pairs
from synweave.operators.joins import hub_join, union_by_name
from synweave.operators.senses import build_ego_graphs
from synweave.operators.thesaurus import memberships, word_sets
from synweave.plans.clustering import label_words
from synweave.plans.induction import induce_sense_graph, label_senses
from synweave.scratch import materialize, materialize_result
from synweave.session import background_jobs
from synweave.settings import DEFAULT_SETTINGS, InductionSettings

_EXPLODE_METHODS_SQL = "explode(array('senses', 'plain')) AS method"


@materialize_result
def compare_methods(
    edges: DataFrame,
    thesaurus: DataFrame,
    settings: InductionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute pairwise precision, recall and F1 per ``method`` and thesaurus ``edition``.

    ``edges`` must be valid and materialized. The ``senses`` method induces synsets, while ``plain``
    clusters the words directly. Evaluation is restricted to each edition's ``common_words``: those
    that appear in at least one edge. A pair is two distinct words in the same cluster or synset,
    and is counted once.
    """
    with background_jobs(edges.sparkSession) as submit:
        plain_future = submit(
            label_words, edges, settings.global_steps, settings.global_weighting
        )
        sense_graph = induce_sense_graph(
            build_ego_graphs(edges, settings.repeats), settings
        )
        labels = {
            "senses": label_senses(sense_graph, settings),
            "plain": plain_future.result(),
        }
    clusters = union_by_name(
        df.select("word", "cls", F.lit(method).alias("method"))
        for method, df in labels.items()
    )

    gold = memberships(word_sets(thesaurus)).select("edition", "synset_id", "word")
    gold = materialize(
        hub_join(gold, count_word_mentions(edges), ["word"], "left_semi")
    )
    common_words = materialize(gold.select("edition", "word").distinct())
    predicted = hub_join(clusters.distinct(), common_words, ["word"])

    # Count pairs in the union of both sides, then derive the intersection by inclusion-exclusion.
    members = union_by_name(
        [predicted, gold.selectExpr("*", _EXPLODE_METHODS_SQL)]
    ).selectExpr(
        "*", "explode(array(nvl2(synset_id, 'gold', 'found'), 'either')) AS kind"
    )
    member_exprs = (
        "(method, edition, kind) AS family",
        "(synset_id, cls) AS synset_id",
        "word",
    )
    pair_counts = count_pairs(materialize(members.selectExpr(*member_exprs)))
    counts = union_by_name(
        [
            pair_counts.selectExpr("family.*", "pairs AS n"),
            common_words.selectExpr(
                _EXPLODE_METHODS_SQL, "edition", "'words' AS kind", "1L AS n"
            ),
            thesaurus.selectExpr(_EXPLODE_METHODS_SQL, "edition"),
        ]
    )
    count_cols = ["words", "found", "gold", "either"]
    totals = counts.groupBy("method", "edition").pivot("kind", count_cols).sum("n")
    return totals.fillna(0, count_cols).selectExpr(
        "method",
        "edition",
        "words AS common_words",
        "found AS found_pairs",
        "gold AS gold_pairs",
        "found + gold - either AS shared_pairs",
        "try_divide(shared_pairs, found) AS pair_precision",
        "try_divide(shared_pairs, gold) AS pair_recall",
        "try_divide(2 * shared_pairs, found + gold) AS pair_f1",
    )
