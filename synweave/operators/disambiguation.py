"""Disambiguate a sense inventory by resolving each neighbour in a context to one of its senses.

All functions take materialized contexts as returned by ``contexts.clean_contexts``. Matching
shuffles many rows per entry, so it runs on word ids and only the result is decoded back to words.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import round_score, sum_or_zero
from synweave.operators.contexts import (
    CONTEXT_NORM_SQL,
    PROBE_NORM_SQL,
    SENSE_KEY,
    compute_sense_stats,
)
from synweave.operators.edges import find_one_way_pairs
from synweave.operators.joins import (
    hub_join,
    intersect_set_pairs,
    combine_summaries,
    union_by_name,
    with_group_aggregates,
)
from synweave.operators.matching import SenseIndex
from synweave.operators.numbering import number_rows
from synweave.scratch import materialize

ENTRY_KEY = [*SENSE_KEY, "neighbour"]

# Key of an entry's query vector: ``word`` is the neighbour, whose senses are the candidates.
_QUERY_KEY = ["own_word", "own_sense", "word"]


def score_candidate_senses(contexts: DataFrame) -> DataFrame:
    """Score each entry's probe against all senses of its neighbour that share a word with it.

    Adds ``neighbour_sense``, the number of ``shared`` words and the ``cosine`` similarity. All-zero
    contexts are omitted because their cosine is undefined.
    """
    encoded, with_norms = _encode_entries_with_norms(contexts)
    hits = _join_postings(
        with_norms, _normalize_probes(with_norms), _normalize_contexts(with_norms)
    )
    scored = hits.groupBy(*_QUERY_KEY, "sense_no").agg(
        F.count("*"), F.expr("sum(weight * value)")
    )
    return _spelled(
        scored.toDF(*ENTRY_KEY, "neighbour_sense", "shared", "cosine"), encoded
    )


def choose_senses(contexts: DataFrame) -> DataFrame:
    """Resolve each entry to the neighbour's sense with the highest positive cosine to the probe.

    Returns ``(word, sense_no, neighbour, neighbour_sense, weight, cosine)``, the edges of the
    sense graph. Ties go to the lowest sense number; unmatched entries are dropped.
    """
    encoded, with_norms = _encode_entries_with_norms(contexts)
    index = SenseIndex(_normalize_contexts(with_norms))
    hits = _join_postings(with_norms, _normalize_probes(with_norms), index.rows)
    return _spelled(_select_best_senses(index, hits, above=0.0), encoded)


def choose_senses_by_plain_context(contexts: DataFrame) -> DataFrame:
    """Like ``choose_senses``, but compare unmodified contexts and accept any cosine above -1.

    Senses with no shared words have cosine 0 and can still be selected. To keep them in the join,
    every context gets a null placeholder token with zero weight.
    """
    encoded, with_norms = _encode_entries_with_norms(contexts)
    with_norms = with_norms.filter("context_length > 0")
    unit_vectors = _normalize_contexts(with_norms)
    null_tokens = with_norms.filter("neighbour = first_neighbour").selectExpr(
        *SENSE_KEY, "0D AS value"
    )
    index = SenseIndex(union_by_name([unit_vectors, null_tokens]))
    queries = with_norms.select(*ENTRY_KEY).toDF(*_QUERY_KEY)
    null_hits = index.hits(
        queries.selectExpr("*", "bigint(NULL) AS token", "0D AS weight")
    )
    best_senses = _select_best_senses(
        index,
        union_by_name(
            [_join_postings(with_norms, unit_vectors, index.rows), null_hits]
        ),
        above=-1.0,
    )
    return _spelled(best_senses.withColumn("cosine", F.round("cosine", 9)), encoded)


def find_unresolved_entries(contexts: DataFrame) -> DataFrame:
    """Return the entries ``choose_senses`` drops, with a ``candidates`` count and a ``reason``."""
    unresolved = contexts.join(
        choose_senses(contexts).select(*ENTRY_KEY), ENTRY_KEY, "left_anti"
    )
    neighbour_stats = (
        compute_sense_stats(contexts)
        .groupBy(F.col("word").alias("neighbour"))
        .agg(F.count("*").alias("candidates"), F.max("context_length").alias("longest"))
    )
    reason = (
        F.when(F.col("candidates").isNull(), "no_senses")
        .when(F.col("longest") == 0, "zero_contexts")
        .otherwise("no_similarity")
    )
    return hub_join(unresolved, neighbour_stats, ["neighbour"], "left").select(
        *ENTRY_KEY,
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        reason.alias("reason"),
    )


def linking_summary(contexts: DataFrame) -> DataFrame:
    """Return a one-row summary of what is linked and dropped when building the sense graph."""
    links = materialize(
        choose_senses(contexts).selectExpr(
            "struct(word, sense_no) AS src",
            "struct(neighbour AS word, neighbour_sense AS sense_no) AS dst",
        )
    )
    sense_counts = compute_sense_stats(contexts).agg(
        F.count_distinct("word").alias("words"),
        F.count("*").alias("senses"),
        sum_or_zero("entries").alias("entries"),
    )
    link_counts = links.agg(
        F.count("*").alias("links"), F.count_distinct("src").alias("linked_senses")
    )
    one_way_counts = find_one_way_pairs(links).agg(F.count("*").alias("one_way_links"))
    return combine_summaries(sense_counts, link_counts, one_way_counts).selectExpr(
        "words",
        "senses",
        "entries",
        "links",
        "entries - links AS unresolved",
        "senses - linked_senses AS unlinked_senses",
        "one_way_links",
    )


def _encode_entries_with_norms(contexts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Encode words as ids and return ``(entries with word text, entries with sense norms)``."""
    words = contexts.selectExpr("explode(array(word, neighbour)) AS text").distinct()
    word_ids = number_rows(words, ["text"], "id")
    encoded = contexts.select(*ENTRY_KEY, "weight")
    for word_col in ("word", "neighbour"):
        text_col = f"{word_col}_text"
        encoded = hub_join(
            encoded.withColumnRenamed(word_col, text_col),
            word_ids.toDF(text_col, word_col),
            [text_col],
        )
    encoded = materialize(encoded)
    entries = encoded.select(*ENTRY_KEY, "weight")
    norm_aggs = {
        "context_length": F.expr(CONTEXT_NORM_SQL),
        "probe_length": F.expr(PROBE_NORM_SQL),
    }
    with_norms = with_group_aggregates(
        entries, SENSE_KEY, first_neighbour=F.min("neighbour"), **norm_aggs
    )
    return encoded, materialize(with_norms)


def _spelled(scored: DataFrame, encoded: DataFrame) -> DataFrame:
    """Decode the word ids of each scored entry and ``neighbour_sense``, and add the entry's weight."""
    entry_cols = "word_text AS word", "sense_no", "neighbour_text AS neighbour"
    score_cols = scored.drop(*ENTRY_KEY, "neighbour_sense").columns
    return hub_join(scored, encoded, ENTRY_KEY).selectExpr(
        *entry_cols, "neighbour_sense", "weight", *score_cols
    )


def _normalize_contexts(entries: DataFrame) -> DataFrame:
    return entries.filter("context_length > 0").selectExpr(
        *SENSE_KEY, "neighbour AS token", "weight / context_length AS value"
    )


def _normalize_probes(entries: DataFrame) -> DataFrame:
    neighbours, senses = (
        entries.filter(f"neighbour {x}") for x in ("!= word", "= first_neighbour")
    )
    return neighbours.selectExpr(
        *SENSE_KEY, "neighbour AS token", "weight / probe_length AS value"
    ).union(senses.selectExpr(*SENSE_KEY, "word", "1 / probe_length"))


def _join_postings(
    entries: DataFrame, vectors: DataFrame, postings: DataFrame
) -> DataFrame:
    """Join each entry to its neighbour's postings for the tokens in the entry's sense vector."""
    source_key = _QUERY_KEY[:2]
    return intersect_set_pairs(
        entries.select(*ENTRY_KEY).toDF(*_QUERY_KEY),
        vectors.select(*SENSE_KEY, "token", "value").toDF(
            *source_key, "item", "weight"
        ),
        postings.withColumnRenamed("token", "item"),
        source_key,
        ["word"],
    ).withColumnRenamed("item", "token")


def _select_best_senses(index: SenseIndex, hits: DataFrame, above: float) -> DataFrame:
    best_senses = index.best_senses(hits, _QUERY_KEY).filter(
        round_score(F.col("score")) > above
    )
    return best_senses.toDF(*ENTRY_KEY, "neighbour_sense", "cosine")
