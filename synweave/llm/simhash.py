"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints.

Two fingerprints within a given radius share a bit-flipped variant halfway between them. Each
distinct fingerprint therefore emits its variants within half the radius, and fingerprints that
share a variant are linked. Skew is bounded for any corpus: the fingerprints per variant cannot
exceed the size of that Hamming ball, which is 65 for a search radius of 2.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from synweave.llm.batches import with_computed_columns
from synweave.llm.candidates import with_component_aggregates
from synweave.llm.columns import null_to_empty, row_key, unique_column_name
from synweave.scratch import materialize, materialize_result

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A radius of 5 would need 43,745 variants per fingerprint.
_MAX_RADIUS = 4


@materialize_result
def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, with fingerprints as 16 hex digits.

    ``component_id`` is the smallest id in the connected component formed by linking fingerprints
    within ``max_distance`` bits. Texts are never truncated. Null texts and texts without words get
    fingerprint zero, which is linked like any other. Duplicate rows are preserved. A row with a
    null id still links other rows, but ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "row.doc_id",
        F.format_string("%016x", "node").alias("fingerprint"),
        F.col("first_row.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_simhash_groups`` group, with the smallest id."""
    join_key = unique_column_name(docs, "row")
    canonical_keys = _select_canonical_row_keys(docs, shingle_words, max_distance).toDF(
        join_key
    )
    # Match the key types exactly so that dropDuplicates can reuse the join's partitioning.
    keyed = docs.withColumn(
        join_key, row_key().cast(canonical_keys.schema[join_key].dataType)
    )
    return (
        keyed.join(canonical_keys, join_key).dropDuplicates([join_key]).drop(join_key)
    )


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``simhash``, the fingerprint of each ``text`` as a signed integer."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_texts(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            yield ([simhash(text.as_py(), shingle_words) for text in texts],)

    return with_computed_columns(
        docs, null_to_empty("text").cast("binary"), hash_texts, "simhash BIGINT"
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Only A-Z are lower-cased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct links ``(a, b)`` connecting all ``simhash`` values within ``max_distance``.

    Fingerprints that share a variant are paired only with the smallest of them. This keeps the
    link count linear in the number of variants and gives the same components as linking all pairs.
    """
    if not 0 <= max_distance <= _MAX_RADIUS:
        raise ValueError(f"max_distance must be 0 to {_MAX_RADIUS} bits")
    # An odd radius splits unevenly: one fingerprint flips an extra bit to reach the shared variant.
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flips = (
        bits
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    mask_array = F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")

    # Repartition explicitly: AQE would size the partitions without accounting for the explode.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = (
        fingerprints.select(F.col("simhash").alias("b"))
        .distinct()
        .repartition(n_partitions)
    )
    variants = distinct.select("b", F.explode(mask_array).alias("mask")).selectExpr(
        "b ^ mask AS variant", "mask"
    )
    inner_hash = F.expr(f"IF(bit_count(mask) <= {inner_radius}, variant ^ mask, NULL)")
    candidate_pairs = variants.select(
        F.min(inner_hash).over(Window.partitionBy("variant")).alias("a"),
        F.expr("variant ^ mask AS b"),
    )
    return candidate_pairs.distinct().filter(
        f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    hashed = with_simhash(docs.select(row_key().alias("row"), "text"), shingle_words)
    fingerprints = materialize(hashed.drop("text"))
    links = link_similar_fingerprints(fingerprints, max_distance)
    nodes = fingerprints.withColumnRenamed("simhash", "node")
    return with_component_aggregates(nodes, links, first_row=F.min("row"))


@materialize_result
def _select_canonical_row_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    return (
        _assign_groups(docs, shingle_words, max_distance).select("first_row").distinct()
    )
