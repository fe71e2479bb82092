"""Queries on an existing sense inventory: disambiguation, quality metrics and sense tagging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.functions.scores import round_score
from synweave.operators import disambiguation
from synweave.operators.contexts import (
    SENSE_KEY,
    build_inventory_records,
    is_valid_entry,
    polysemy_profile,
)
from synweave.operators.joins import combine_summaries
from synweave.operators.similar_senses import (
    find_duplicate_groups,
    merge_duplicate_groups,
    find_similar_senses_across_words,
)
from synweave.operators.usages import build_sense_index, tag_usages, tagging_accuracy
from synweave.queries import inputs
from synweave.scratch import materialize
from synweave.sources.tables import read_table, write_table

MIN_DUPLICATE_COSINE = 0.7
MIN_SIMILAR_COSINE = 0.8
MIN_SHARED_WORDS = 2


def sense_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table with one record per word, containing all its senses and their contexts."""
    records = build_inventory_records(inputs.read_contexts(spark, data_dir))
    return write_table(
        records, inputs.resolve_output_dir(spark, output_dir, "inventory")
    )


def polysemy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, senses and context entries, grouped by the number of senses per word."""
    return polysemy_profile(inputs.read_contexts(spark, data_dir))


def context_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sense's positive cosine similarities to its neighbours' candidate senses."""
    cosines = disambiguation.score_candidate_senses(
        _materialize_contexts(spark, data_dir)
    )
    return cosines.filter(round_score(F.col("cosine")) > 0).drop("weight")


def sense_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sense graph to the ``edges`` and ``nodes`` tables, and return the edges."""
    contexts = _materialize_contexts(spark, data_dir)
    output_path = inputs.resolve_output_dir(spark, output_dir, "sense-graph")
    nodes = (
        contexts.select(*SENSE_KEY).distinct().withColumn("cls", F.struct(*SENSE_KEY))
    )
    write_table(nodes, f"{output_path}/nodes")
    return write_table(disambiguation.choose_senses(contexts), f"{output_path}/edges")


def sense_graph_plain_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sense graph from unmodified contexts, accepting a cosine similarity of zero."""
    return disambiguation.choose_senses_by_plain_context(
        _materialize_contexts(spark, data_dir)
    )


def unresolved_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the context entries that can't be disambiguated, each with the reason."""
    return disambiguation.find_unresolved_entries(
        _materialize_contexts(spark, data_dir)
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of retained and dropped counts per stage, from inventory to sense graph."""
    raw_contexts = read_table(spark, data_dir, "sense_contexts")
    skipped = raw_contexts.agg(F.count_if(~is_valid_entry()).alias("skipped_rows"))
    return combine_summaries(
        skipped, disambiguation.linking_summary(_materialize_contexts(spark, data_dir))
    )


def duplicate_senses_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inventory with near-duplicate senses merged, and return each sense's group."""
    contexts = _materialize_contexts(spark, data_dir)
    groups = find_duplicate_groups(contexts, MIN_DUPLICATE_COSINE)
    output_path = inputs.resolve_output_dir(spark, output_dir, "merged-inventory")
    write_table(merge_duplicate_groups(contexts, groups), output_path)
    return groups


def similar_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of senses of different words with similar contexts, whether linked or not."""
    contexts = _materialize_contexts(spark, data_dir)
    return find_similar_senses_across_words(
        contexts, MIN_SIMILAR_COSINE, MIN_SHARED_WORDS
    )


def usage_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each word usage with the sense that best matches its context, if any."""
    index = build_sense_index(inputs.read_contexts(spark, data_dir))
    tagged = tag_usages(materialize(inputs.read_usages(spark, data_dir)), index)
    return tagged.select("usage_id", "word", "sense_no", "cosine")


def disambiguation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cosine tagging and the first-sense baseline against the annotations, per word."""
    usages = materialize(inputs.read_usages(spark, data_dir))
    return tagging_accuracy(usages, inputs.read_contexts(spark, data_dir))


def _materialize_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(inputs.read_contexts(spark, data_dir))
