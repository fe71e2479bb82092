"""Find senses with near-duplicate contexts, within one word or across words."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synweave.functions.scores import round_score
from synweave.operators.components import find_component_roots, label_components
from synweave.operators.contexts import (
    CONTEXT_NORM_SQL,
    SENSE_KEY,
    clean_contexts,
    probes,
)
from synweave.operators.joins import (
    hub_join,
    intersect_set_pairs,
    with_group_aggregates,
)
from synweave.operators.similarity import (
    TOLERANCE,
    generate_candidate_pairs,
    select_prefix_items,
)
from synweave.scratch import materialize, materialize_result

# In buckets larger than this, every sense is first compared with a few sampled leaders.
CROWDED_BUCKET = 64
LEADERS_PER_BUCKET = 3


def find_similar_senses_across_words(
    contexts: DataFrame, min_cosine: float, min_shared: int
) -> DataFrame:
    """Find all pairs of senses of different words with similar probe vectors.

    Returns ``(word_a, sense_a, word_b, sense_b, cosine)`` with ``word_a < word_b``, for probes
    that share at least ``min_shared`` words and have a cosine similarity of at least ``min_cosine``.
    """
    vectors = _normalize_vectors(
        probes(contexts, contexts.select(*SENSE_KEY).distinct()), "neighbour"
    )
    buckets = _build_prefix_index(vectors, min_cosine, min_shared).withColumn(
        "group", F.col("sense.word")
    )
    similar_pairs = _filter_similar_pairs(
        _pairs_across_groups(buckets, min_cosine), vectors, min_cosine
    )
    return similar_pairs.filter(F.col("shared") >= min_shared).selectExpr(
        "a.word AS word_a",
        "a.sense_no AS sense_a",
        "b.word AS word_b",
        "b.sense_no AS sense_b",
        "cosine",
    )


@materialize_result
def find_duplicate_groups(contexts: DataFrame, min_cosine: float) -> DataFrame:
    """Group each word's senses into connected components of near-duplicates.

    Two senses are linked if their contexts have a cosine similarity of at least ``min_cosine``.
    Returns one row per sense with ``merged_no`` (the group's smallest sense number) and
    ``group_size``.

    Large sets of near-duplicates are first linked through a few leaders. After that, only senses
    in different groups need comparing, so these sets take linear rather than quadratic work.
    """
    vectors = _normalize_vectors(contexts, "struct(word, neighbour)")
    buckets = _build_prefix_index(vectors, min_cosine, min_shared=1)

    def build_similarity_links(pairs: DataFrame) -> DataFrame:
        similar_pairs = _filter_similar_pairs(pairs, vectors, min_cosine)
        return similar_pairs.selectExpr(
            "a.word AS graph", "a.sense_no AS a", "b.sense_no AS b"
        )

    large_buckets = (
        buckets.groupBy("item").count().filter(F.col("count") > CROWDED_BUCKET)
    )
    if large_buckets.isEmpty():
        candidates = generate_candidate_pairs(buckets, ["item"], "sense")
        links = build_similarity_links(_filter_by_cosine_bound(candidates, min_cosine))
    else:
        large_bucket_members = hub_join(buckets, large_buckets, ["item"], "left_semi")
        links = materialize(
            build_similarity_links(_pairs_with_leaders(large_bucket_members))
        )
        roots = find_component_roots(links).selectExpr(
            "struct(graph AS word, node AS sense_no) AS sense", "root"
        )
        grouped = hub_join(buckets, roots, ["sense"], "left").select(
            *buckets.columns, F.coalesce("root", "sense.sense_no").alias("group")
        )
        links = links.union(
            build_similarity_links(
                _pairs_across_groups(materialize(grouped), min_cosine)
            )
        )

    senses = contexts.select(*SENSE_KEY).distinct().toDF("graph", "node")
    groups = label_components(senses, links).select(
        "graph", "node", "component", "size"
    )
    return groups.toDF(*SENSE_KEY, "merged_no", "group_size")


def merge_duplicate_groups(contexts: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge each group into one inventory sense, keeping the maximum weight of each neighbour."""
    merged = hub_join(contexts, groups, SENSE_KEY).withColumn(
        "sense_no", F.col("merged_no")
    )
    return clean_contexts(merged)


@materialize_result
def _normalize_vectors(entries: DataFrame, item: str) -> DataFrame:
    """Return L2-normalized vectors as ``(sense, item, value)``, dropping all-zero vectors."""
    with_norms = with_group_aggregates(
        entries, SENSE_KEY, length=F.expr(CONTEXT_NORM_SQL)
    )
    return with_norms.filter(F.col("length") > 0).selectExpr(
        "struct(word, sense_no) AS sense", f"{item} AS item", "weight / length AS value"
    )


@materialize_result
def _build_prefix_index(
    vectors: DataFrame, min_cosine: float, min_shared: int
) -> DataFrame:
    """Build an inverted index ``(item, sense, reach)`` over the prefix items of each sense."""
    items = with_group_aggregates(vectors, ["item"], frequency=F.count("*")).selectExpr(
        "item", "sense", "frequency", "value * value AS share"
    )
    prefix_items = select_prefix_items(items, ["sense"], min_cosine**2, min_shared)
    return prefix_items.select("item", "sense", "reach")


def _pairs_with_leaders(buckets: DataFrame) -> DataFrame:
    sampling_window = Window.partitionBy("item").orderBy(
        F.xxhash64("item", "sense"), "sense"
    )
    leaders = buckets.withColumn("lot", F.row_number().over(sampling_window)).filter(
        F.col("lot") <= LEADERS_PER_BUCKET
    )
    candidates = hub_join(
        buckets.selectExpr("item", "sense AS a"),
        leaders.selectExpr("item", "sense AS b"),
        ["item"],
    )
    return candidates.filter(F.col("a") != F.col("b")).select("a", "b").distinct()


def _pairs_across_groups(buckets: DataFrame, min_cosine: float) -> DataFrame:
    """Generate candidate pairs ``(a, b)`` across groups, without forming within-group pairs."""
    candidates = generate_candidate_pairs(
        buckets.select("item", "group").distinct(), ["item"], "group"
    )
    for side in "ab":
        members = buckets.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("group", "sense", "reach")}
        )
        candidates = hub_join(candidates, members, ["item", f"group_{side}"])
    return _filter_by_cosine_bound(candidates, min_cosine)


def _filter_by_cosine_bound(candidates: DataFrame, min_cosine: float) -> DataFrame:
    """Prune candidate pairs whose cosine upper bound is below ``min_cosine``.

    By Cauchy-Schwarz, the squared cosine is at most ``reach_a * reach_b``.
    """
    viable_pairs = candidates.filter(
        F.col("reach_a") * F.col("reach_b") >= min_cosine**2 - TOLERANCE
    )
    return viable_pairs.selectExpr("sense_a AS a", "sense_b AS b").distinct()


def _filter_similar_pairs(
    pairs: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    left, right = (vectors.toDF(side, "item", f"value_{side}") for side in "ab")
    scored = (
        intersect_set_pairs(materialize(pairs), left, right, ["a"], ["b"])
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.expr("sum(value_a * value_b) AS cosine"))
    )
    return scored.filter(round_score(F.col("cosine")) >= min_cosine)
