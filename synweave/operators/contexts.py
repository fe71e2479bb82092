"""Clean, summarize and reshape sense inventories.

A sense's *context* maps its neighbours to weights. Its *probe* is the query vector compared with
the contexts of other words: the context with the weight of the sense's own word set to 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.functions.scores import is_finite, l2_norm_sql

SENSE_KEY = ["word", "sense_no"]

# Aggregations over a sense's entries: the L2 norms of its context and its probe.
CONTEXT_NORM_SQL = l2_norm_sql("weight")
PROBE_NORM_SQL = f"hypot({l2_norm_sql('IF(neighbour = word, 0, weight)')}, 1)"


def is_valid_entry() -> Column:
    """Check that an inventory row has all required fields and a finite weight. Never null."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*SENSE_KEY, "neighbour", "weight")
    )
    return F.expr(not_null_sql) & is_finite("weight")


def clean_contexts(inventory: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by sense and neighbour, keeping the maximum weight."""
    entries = inventory.filter(is_valid_entry()).groupBy(*SENSE_KEY, "neighbour")
    return entries.agg(F.max("weight").alias("weight"))


def compute_sense_stats(contexts: DataFrame) -> DataFrame:
    """Compute the ``entries`` count, ``context_length`` and ``probe_length`` of each sense."""
    return contexts.groupBy(*SENSE_KEY).agg(
        F.count("*").alias("entries"),
        F.expr(CONTEXT_NORM_SQL).alias("context_length"),
        F.expr(PROBE_NORM_SQL).alias("probe_length"),
    )


def probes(contexts: DataFrame, senses: DataFrame) -> DataFrame:
    """Build probe vectors with the schema of ``contexts``. ``senses`` must have one row per sense."""
    self_entries = senses.select(
        *SENSE_KEY, F.col("word").alias("neighbour"), F.lit(1.0).alias("weight")
    )
    return self_entries.unionByName(
        contexts.filter(F.col("neighbour") != F.col("word"))
    )


def build_inventory_records(contexts: DataFrame) -> DataFrame:
    """Nest each word's senses and their sorted contexts in one record for key-value lookup."""
    context = F.sort_array(F.collect_list(F.struct("neighbour", "weight")))
    senses = contexts.groupBy(*SENSE_KEY).agg(context.alias("context"))
    return senses.groupBy("word").agg(
        F.count("*").alias("sense_count"),
        F.sort_array(F.collect_list(F.struct("sense_no", "context"))).alias("senses"),
    )


def polysemy_profile(contexts: DataFrame) -> DataFrame:
    """Summarize word counts, sense counts and context sizes by number of senses per word."""
    word_stats = (
        compute_sense_stats(contexts)
        .groupBy("word")
        .agg(
            F.count("*").alias("senses_per_word"),
            F.sum("entries").alias("entries"),
            F.max("entries").alias("largest_context"),
            F.count_if(F.col("entries") == 1).alias("single_contexts"),
        )
    )
    return word_stats.groupBy("senses_per_word").agg(
        F.count("*").alias("words"),
        F.sum("senses_per_word").alias("senses"),
        F.sum("entries").alias("entries"),
        F.max("largest_context").alias("largest_context"),
        F.sum("single_contexts").alias("single_contexts"),
    )
