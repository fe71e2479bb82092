"""Word id assignment, and conversion between words, word ids and packed sense ids.

A vocabulary is ``(word, word_id)``, unique in both columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import argmax
from synweave.functions.sense_ids import (
    fits_packed_id,
    pack_sense_id,
    extract_sense_no,
    extract_word_id,
)
from synweave.functions.text import normalise_spelling
from synweave.operators.joins import hub_join, with_group_aggregates
from synweave.operators.numbering import number_rows
from synweave.scratch import materialize


def number_by_first_appearance(edges: DataFrame) -> DataFrame:
    """Assign consecutive word ids by first occurrence: by ``line_id``, source before target."""
    mentions = edges.select(
        "line_id", F.posexplode(F.array("src", "dst")).alias("field", "word")
    )
    first_seen = mentions.groupBy("word").agg(
        F.min("line_id").alias("line_id"),
        F.expr("min(IF(field = 0, line_id, NULL)) AS first_as_source"),
    )
    positions = first_seen.selectExpr(
        "word", "line_id", "NOT line_id <=> first_as_source AS is_target"
    )
    return number_rows(positions, ["line_id", "is_target"], "word_id").select(
        "word", "word_id"
    )


def number_new_words(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Assign ids to distinct ``word`` rows not in the vocabulary, continuing after its max id."""
    max_id = vocabulary.agg(F.max("word_id")).first()[0]
    new_words = words.select("word").join(vocabulary, "word", "left_anti")
    return number_rows(
        new_words, ["word"], "word_id", 0 if max_id is None else max_id + 1
    )


def encode_edges(edges: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``u`` and ``v``, the ids of ``src`` and ``dst``; null for an unknown word."""
    for word_col, id_col in (("src", "u"), ("dst", "v")):
        ids = vocabulary.select(
            F.col("word").alias(word_col), F.col("word_id").alias(id_col)
        )
        edges = hub_join(edges, ids, [word_col], "left")
    return edges


def decode_senses(df: DataFrame, vocabulary: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_word`` and ``<column>_sense`` for each given column of packed sense ids.

    The word is null if it is not in the vocabulary.
    """
    for column in columns:
        words = vocabulary.select("word_id", F.col("word").alias(f"{column}_word"))
        with_id = df.withColumn("word_id", extract_word_id(F.col(column)))
        df = hub_join(with_id, words, ["word_id"], "left").select(
            *df.columns,
            f"{column}_word",
            extract_sense_no(F.col(column)).alias(f"{column}_sense"),
        )
    return df


def pack_senses(senses: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``(word, sense_no, status, sense_id)``; only senses with status ``ok`` get an id."""
    word_id = F.col("word_id")
    sense_no = F.col("sense_no")
    status = (
        F.when(word_id.isNull(), "unknown_word")
        .when(fits_packed_id(sense_no), "ok")
        .otherwise("out_of_range")
    )
    return hub_join(senses, vocabulary, ["word"], "left").select(
        "word",
        "sense_no",
        status.alias("status"),
        pack_sense_id(word_id, sense_no).alias("sense_id"),
    )


def find_variant_spellings(mentions: DataFrame) -> DataFrame:
    """Find the ``(word, mentions)`` rows that share a normalized (``folded``) spelling.

    ``preferred`` is the most frequent spelling, with ties broken by the smallest word.
    """
    normalized = materialize(mentions.withColumn("folded", normalise_spelling("word")))
    grouped = with_group_aggregates(
        normalized,
        ["folded"],
        spellings=F.count("*"),
        preferred=argmax(F.col("mentions"), "word")["word"],
    )
    return grouped.filter(F.col("spellings") > 1).select(
        "word", "folded", "mentions", "preferred"
    )
