"""Vocabulary queries: word ids, packed sense ids and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synweave.operators.contexts import SENSE_KEY
from synweave.operators.edges import count_word_mentions
from synweave.operators.vocabulary import (
    decode_senses,
    encode_edges,
    number_by_first_appearance,
    pack_senses,
    find_variant_spellings,
)
from synweave.plans.stores import VocabularyStore
from synweave.queries import inputs
from synweave.scratch import materialize
from synweave.sources.tables import read_table, write_table


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words differing only in case, whitespace or Unicode form, and the preferred spelling."""
    return find_variant_spellings(
        count_word_mentions(read_table(spark, data_dir, "word_edges"))
    )


def word_numbering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of consecutive ids for the words in the edge files, by first appearance."""
    words = number_by_first_appearance(inputs.read_delivered_edges(spark, data_dir))
    return write_table(words, inputs.resolve_output_dir(spark, output_dir, "word-ids"))


def vocabulary_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the graph's new words to the stored vocabulary; ``old_id`` is null for new words."""
    vocabulary = read_table(spark, data_dir, "vocabulary")
    store = VocabularyStore(
        spark, inputs.resolve_output_dir(spark, output_dir, "vocabulary")
    )
    store.load(vocabulary)
    store.extend(count_word_mentions(read_table(spark, data_dir, "word_edges")))
    old_ids = vocabulary.withColumnRenamed("word_id", "old_id")
    return (
        store.words().join(old_ids, "word", "left").select("word", "old_id", "word_id")
    )


def edges_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write id-encoded edges to ``edges`` and edges with out-of-vocabulary words to ``unknown``."""
    vocabulary = read_table(spark, data_dir, "vocabulary")
    edges = materialize(
        encode_edges(inputs.read_word_graph(spark, data_dir), vocabulary)
    )
    is_encoded = F.col("u").isNotNull() & F.col("v").isNotNull()
    output_path = inputs.resolve_output_dir(spark, output_dir, "encoded")
    write_table(
        edges.filter(~is_encoded).select("src", "dst", "weight"),
        f"{output_path}/unknown",
    )
    return write_table(
        edges.filter(is_encoded).select("u", "v", "weight"), f"{output_path}/edges"
    )


def sense_ids_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sense's packed id, or the reason it can't be packed."""
    senses = (
        read_table(spark, data_dir, "sense_contexts")
        .select(*SENSE_KEY)
        .dropna()
        .distinct()
    )
    return pack_senses(senses, read_table(spark, data_dir, "vocabulary"))


def sense_links_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode both endpoints of each sense graph edge into a word and a sense number."""
    vocabulary = read_table(spark, data_dir, "vocabulary")
    return decode_senses(inputs.read_sense_edges(spark, data_dir), vocabulary, "u", "v")
