"""MinHash document fingerprints and near-duplicate detection.

Each text is represented as a set of lowercased word shingles. Universal hash functions approximate
random permutations of the shingles, and the signature stores the minimum value of each function.
The fraction of matching positions in two signatures estimates the sets' Jaccard similarity.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synweave.llm.batches import with_computed_columns
from synweave.llm.candidates import (
    assign_candidate_tiles,
    canonical_node_id,
    explode_partner_links,
    filter_shared_buckets,
    find_spanning_partners,
    split_tile_sides,
    with_component_aggregates,
)
from synweave.llm.columns import hash128, let, null_to_empty
from synweave.operators.joins import hub_join
from synweave.scratch import materialize, materialize_result

MIN_JACCARD = 0.8

_HEX_DIGITS = 8
_SHINGLE_BATCH_SIZE = 512
_BLOOM_FILTER_WORDS = 1 << 19
# When sizing tiles, a long document is weighted as one node per this many shingles.
_SHINGLES_PER_NODE = 256
# Odd multiplier that mixes a sequence of word hashes across 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class MinHasher:
    """Computes MinHash signatures and LSH band keys.

    The default 25 bands of 5 hashes give a false negative rate of 1 in 20,000 at similarity 0.8.
    """

    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError("shingle_words, bands and band_size must be positive")
        indices = range(2 * self.bands * self.band_size)
        coefficients = [
            xxhash.xxh3_64_intdigest(index.to_bytes(4), self.seed) for index in indices
        ]
        self._factors, self._offsets = np.array(coefficients, np.uint64).reshape(
            2, -1, 1
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return a 64-bit hash per shingle. Empty or too-short texts produce a single shingle."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().encode().split()), np.uint64
        )
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for start in range(width):
            hashes = hashes * _HASH_MULTIPLIER + words[start : start + len(hashes)]
        return hashes

    def signature(self, text: str) -> np.ndarray:
        """Return the minimum 32-bit shingle hash for each multiply-add-shift hash function."""
        keys = self.shingles(text) >> 32
        min_hashes = np.full(len(self._factors), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * keys[start : start + _SHINGLE_BATCH_SIZE]
            permuted += self._offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 32).astype(">u4")

    def band_keys(self, text: str) -> np.ndarray:
        bands = self.signature(text).reshape(self.bands, -1)
        keys = map(xxhash.xxh3_64_intdigest, map(np.ndarray.tobytes, bands), count())
        return np.fromiter(keys, np.uint64).view(np.int64)


def with_fingerprints(
    docs: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    hasher: MinHasher = MinHasher(),
) -> DataFrame:
    """Add a ``fingerprint`` column with the hex-encoded MinHash signature of the full ``text``.

    To fingerprint other columns instead, pass ``text_cols`` as a mapping from output column to
    source column. Identical texts, including duplicate rows, get identical fingerprints. Null is
    treated as empty, and all texts with no words share one fingerprint. Other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    num_columns = len(text_cols)

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[list]:
        for batch in batches:
            encoded = batch.flatten().dictionary_encode()
            signatures = [
                hasher.signature(text.as_py()).tobytes().hex()
                for text in encoded.dictionary
            ]
            indices_by_row = encoded.indices.to_numpy().reshape(-1, num_columns)
            yield [
                pa.array(signatures, pa.string()).take(indices)
                for indices in indices_by_row.T
            ]

    source = F.array(*map(null_to_empty, text_cols.values()))
    return with_computed_columns(
        docs,
        source,
        compute_fingerprints,
        ", ".join(f"`{name}` STRING" for name in text_cols),
    )


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching hashes in two fingerprints from the same hasher."""

    def match_fraction(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            left_hash, right_hash = (
                F.substring(pair[side], start, _HEX_DIGITS) for side in (0, 1)
            )
            return left_hash == right_hash

        starts = F.sequence(F.lit(1), F.length(pair[0]), F.lit(_HEX_DIGITS))
        return F.when(
            pair[1].isNotNull(),
            F.array_size(F.filter(starts, matches_at)) / F.size(starts),
        )

    return let(F.array(left, right).cast("array<binary>"), match_fraction)


@materialize_result
def find_minhash_groups(
    docs: DataFrame, min_jaccard: float = MIN_JACCARD, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Group near-duplicate documents, returning ``(doc_id, component_id, kept)`` for each row.

    Documents that share an LSH band are candidates, and are linked if the Jaccard similarity of
    their shingles is at least ``min_jaccard``. ``component_id`` is the smallest ID in the connected
    component, and ``kept`` marks the rows with that ID.

    Null texts and texts with no words are duplicates of each other, as are identical rows. Rows
    that share an ID belong to the same component. ``component_id`` is null only if every ID in the
    component is null. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    texts = texts.withColumn("digest", hash128("text"))

    def compute_buckets(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            batch_texts = batch.to_pylist()
            weights = [
                1 + len(text.split()) // _SHINGLES_PER_NODE for text in batch_texts
            ]
            yield list(map(hasher.band_keys, batch_texts)), weights

    bucketed = with_computed_columns(
        texts, "text", compute_buckets, "buckets ARRAY<BIGINT>, weight INT"
    )
    doc_buckets = materialize(bucketed.drop("text"))
    nodes = materialize(
        doc_buckets.groupBy("digest", "buckets", "weight").agg(
            canonical_node_id("doc_id"), F.min("doc_id").alias("doc_id")
        )
    )
    members = filter_shared_buckets(
        nodes.select("node", "weight", F.explode("buckets").alias("bucket"))
    )
    leaders = members.select("node", "leader").distinct()
    candidates = materialize(nodes.drop("buckets").join(leaders, "node"))
    links = _verify_candidate_links(
        members, _build_shingle_sets(texts, candidates, hasher), min_jaccard
    )

    doc_nodes = hub_join(
        doc_buckets.select("doc_id", "digest"),
        nodes.select("digest", "node"),
        ["digest"],
    )
    components = with_component_aggregates(
        doc_nodes.drop("digest"), links, component_id=F.min("doc_id")
    )
    return components.selectExpr(
        "doc_id", "component_id", "doc_id <=> component_id AS kept"
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return ``(node, leader, shingles)`` per candidate, using one representative document."""

    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for batch in batches:
            yield (
                [
                    np.unique(hasher.shingles(text.as_py()).view(np.int64))
                    for text in batch
                ],
            )

    join_key = F.struct("doc_id", "digest").alias("copy")
    prefiltered = _bloom_filter_texts(texts, candidates).select(join_key, "text")
    matched = prefiltered.join(candidates.select(join_key, "node", "leader"), "copy")
    shingle_sets = with_computed_columns(
        matched.dropDuplicates(["copy"]),
        "text",
        compute_shingles,
        "shingles ARRAY<BIGINT>",
    )
    return materialize(shingle_sets.select("node", "leader", "shingles"))


def _bloom_filter_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Prefilter texts with a fixed-size Bloom filter of the candidates to reduce shuffle volume."""
    bit_index = F.pmod(F.xxhash64("doc_id", "digest"), F.lit(64 * _BLOOM_FILTER_WORDS))
    by_word = candidates.select(bit_index.alias("slot")).groupBy(
        F.expr("slot >> 6 AS word")
    )
    word_masks = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")
    ).toArrow()
    words = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    bitmap = texts.sparkSession.sparkContext.broadcast(words)

    def probe_bitmap(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for bit_indices in map(np.asarray, batches):
            yield (bitmap.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1,)

    return with_computed_columns(
        texts, bit_index, probe_bitmap, "is_marked BOOLEAN"
    ).filter("is_marked")


def _verify_candidate_links(
    members: DataFrame, shingle_sets: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return links that connect all candidates with a similarity of at least ``min_jaccard``.

    Each node is first compared only with its leader and linked to it on a match, so a large cluster
    of near duplicates costs one comparison per node. The remaining pairs are compared in tiles.
    """
    leaders = shingle_sets.select(
        F.col("node").alias("leader"), F.col("shingles").alias("leading")
    )
    intersection_size = F.size(F.array_intersect("shingles", "leading"))
    jaccard = let(
        intersection_size, lambda n: n / (F.size("shingles") + F.size("leading") - n)
    )
    matches = hub_join(shingle_sets, leaders, ["leader"]).filter(jaccard >= min_jaccard)
    leader_links = materialize(matches.select("node", "leader").distinct())

    def verify_tile(tile: pa.Table) -> pa.Table:
        partners = find_spanning_partners(tile, _jaccard_matrix(tile) >= min_jaccard)
        return pa.table({"node": tile["node"], "partners": partners})

    matched_nodes = leader_links.select("node", F.lit(True).alias("settled"))
    tiles = assign_candidate_tiles(
        materialize(members.join(matched_nodes, "node", "left").fillna(False))
    )
    by_tile = tiles.join(shingle_sets.drop("leader"), "node").groupBy("tile")
    verified = by_tile.applyInArrow(verify_tile, "node BIGINT, partners ARRAY<BIGINT>")
    return materialize(explode_partner_links(verified)).union(leader_links)


def _jaccard_matrix(tile: pa.Table) -> np.ndarray:
    left, right = split_tile_sides(tile)
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    shingle_ids = (
        shingle_sets.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    )

    intersection_sizes = np.empty((len(left), len(right)), np.int32)
    for row, doc_index in enumerate(left):
        in_doc = np.zeros(len(shingle_ids), bool)
        in_doc[
            shingle_ids[starts[doc_index] : starts[doc_index] + sizes[doc_index]]
        ] = True
        intersection_sizes[row] = np.add.reduceat(
            in_doc[shingle_ids], starts, dtype=np.int32
        )[right]
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
