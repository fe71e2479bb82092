"""Compute exact counts of frequent phrases without materializing the text of rare ones.

1. Concatenate the texts of each language into *slabs* (chunks of a few megabytes).
2. Fingerprint every n-gram in a slab. Shuffle the fingerprints into buckets, each with its
   per-slab count and a pointer to one occurrence.
3. Sum the counts by fingerprint in each bucket, and shuffle the frequent pointers back by slab.
4. Resolve the pointers to phrase text, producing one list of phrases per slab and bucket.
5. Re-aggregate the counts by text in each bucket. Identical phrases always share a bucket.

A hash collision can only inflate a count, and the last step removes those false positives. Short
fingerprints are therefore sufficient, and the shuffle costs about five bytes per n-gram.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.llm.batches import limit_arrow_batch_size, sizes_to_offsets
from synweave.llm.columns import null_to_empty
from synweave.llm.parcels import pack_records, unpack_records
from synweave.llm.rabin_karp import POINTER_BITS, NGrams, is_word_byte
from synweave.scratch import materialize, materialize_and_measure, release

UNKNOWN_LANGUAGE = "und"
SLAB_BYTES = 4_000_000

# Number of fingerprint bits used to index the counters within a bucket.
SLOT_BITS = 20

# Phrases never span these characters.
_PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(_PHRASE_DELIMITERS),
)
_WORD_END_PATTERN = re.compile(rb"[ \n]")

_SLAB_SCHEMA = "lang STRING, n_words BIGINT, n_bytes BIGINT, text BINARY"
_PARCEL_SCHEMA = "bucket BIGINT, slab BIGINT, parcel BINARY"
_PHRASE_TEXT_SCHEMA = "bucket BIGINT, lang STRING, phrases BINARY, counts ARRAY<INT>"


@dataclass(frozen=True)
class PhraseCounts:
    """``phrases`` has columns ``(lang, phrase, count)``; ``totals`` has ``(lang, n_words)``."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame, min_count: int = 30, max_words: int = 4
) -> PhraseCounts:
    """Count phrases of 1 to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    A-Z are lower-cased. Words are split on spaces and tabs, and phrases never span a line break or
    any of ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted. A null ``text``
    is treated as empty and a null ``lang`` as ``und``. Texts may have any length, other columns
    are ignored, and empty input produces empty output.
    """
    if min_count < 1 or not 1 <= max_words <= 64:
        raise ValueError(
            "phrases must occur at least once, and have between 1 and 64 words"
        )
    slabs, (total_words,) = materialize_and_measure(
        _build_slabs(docs, max_words), "sum(n_words)"
    )
    # Allocate enough counters that each averages at most min(2, min_count / 15) occurrences.
    n_counters = (total_words or 1) * max_words / min(2, min_count / 15)
    fingerprints = _count_fingerprints(
        slabs, max_words, math.ceil(n_counters / 2**SLOT_BITS)
    )
    phrase_texts = _spelled(
        slabs, _find_frequent_pointers(fingerprints, min_count), max_words
    )
    counts = PhraseCounts(
        materialize(_aggregate_counts_by_text(phrase_texts, min_count)),
        materialize(slabs.groupBy("lang").agg(F.sum("n_words").alias("n_words"))),
    )
    release(slabs)
    return counts


def _build_slabs(docs: DataFrame, max_words: int) -> DataFrame:
    """Split normalised text into compressed slabs.

    Each slab has ``n_words`` words of its own, plus an overlap that completes its last phrases.
    """
    slab_size = min(SLAB_BYTES, 2 * (2**POINTER_BITS // max_words - max_words))
    overlap_pattern = re.compile(rb"(?: *+[^ \n]++){0,%d}" % (max_words - 1))

    def pop_slab(lang: str, buffer: bytearray) -> pa.RecordBatch:
        split_offset = _WORD_END_PATTERN.search(
            buffer, min(slab_size, len(buffer)) - 1
        ).end()
        text = bytes(buffer[: overlap_pattern.match(buffer, split_offset).end()])
        del buffer[:split_offset]
        in_word = is_word_byte(np.frombuffer(text, np.uint8, split_offset))
        n_words = np.count_nonzero(in_word[:-1] & ~in_word[1:])
        row = [
            [lang],
            [n_words],
            [len(text)],
            [pa.compress(text, "zstd", asbytes=True)],
        ]
        return pa.record_batch(row, ["lang", "n_words", "n_bytes", "text"])

    def concatenate_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(bytearray)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                buffers[lang] += text.translate(_NORMALISATION_TABLE) + b"\n"
                while len(buffers[lang]) >= slab_size:
                    yield pop_slab(lang, buffers[lang])
            if sum(map(len, buffers.values())) > 8 * slab_size:
                yield from (
                    pop_slab(lang, buffer) for lang, buffer in buffers.items() if buffer
                )
                buffers.clear()
        yield from (
            pop_slab(lang, buffer) for lang, buffer in buffers.items() if buffer
        )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    slabs = texts.mapInArrow(concatenate_texts, _SLAB_SCHEMA).filter("n_words > 0")
    return slabs.withColumn("slab", F.monotonically_increasing_id())


def _count_fingerprints(slabs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """Return packed n-gram counts for each slab and bucket, keyed by slot and pointer."""
    slot_bits = SLOT_BITS
    slot_width = np.uint64(-(-(2**64) // (buckets << slot_bits)))

    def build_records(slab: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, pointers, counts = _load_slab_ngrams(slab, max_words).tally(
            slab["n_words"], slab["seed"]
        )
        global_slots = (hashes // slot_width).view(np.int64)
        keys = (global_slots & ((1 << slot_bits) - 1)) << POINTER_BITS | pointers
        return global_slots >> slot_bits, keys, counts

    def fingerprint_slabs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for slab in (row for batch in batches for row in batch.to_pylist()):
            # Unpacked records are many times larger than the slab; don't retain them across slabs.
            bucket_ids, payloads = pack_records(*build_records(slab))
            columns = [bucket_ids, np.full(len(bucket_ids), slab["slab"]), payloads]
            yield pa.record_batch(columns, ["bucket", "slab", "parcel"])

    return slabs.withColumn("seed", F.crc32("lang")).mapInArrow(
        fingerprint_slabs, _PARCEL_SCHEMA
    )


def _find_frequent_pointers(fingerprints: DataFrame, min_count: int) -> DataFrame:
    """Return the packed pointers and counts of frequent fingerprints for each slab and bucket."""

    def filter_frequent(bucket: pa.Table) -> pa.Table:
        keys, counts, sizes = unpack_records(bucket["parcel"])
        slots = keys >> POINTER_BITS
        frequent = np.flatnonzero((np.bincount(slots, counts) >= min_count)[slots])
        row_ids = np.searchsorted(np.cumsum(sizes), frequent, side="right")
        pointers = keys[frequent] & ((1 << POINTER_BITS) - 1)
        order = np.argsort(row_ids << POINTER_BITS | pointers)
        row_ids, payloads = pack_records(
            row_ids[order], pointers[order], counts[frequent][order]
        )
        return (
            bucket.select(["bucket", "slab"])
            .take(row_ids)
            .append_column("parcel", payloads)
        )

    return fingerprints.groupBy("bucket").applyInArrow(filter_frequent, _PARCEL_SCHEMA)


def _spelled(slabs: DataFrame, pointers: DataFrame, max_words: int) -> DataFrame:
    """Resolve each row of packed pointers to newline-delimited ``phrases`` and their ``counts``."""

    def resolve_phrases(slab_table: pa.Table, pointer_table: pa.Table) -> pa.Table:
        (slab,) = slab_table.to_pylist()
        slab_pointers, counts, sizes = unpack_records(pointer_table["parcel"])
        offsets = sizes_to_offsets(sizes)
        phrases = pa.ListArray.from_arrays(
            offsets, _load_slab_ngrams(slab, max_words).spell(slab_pointers)
        )
        return pa.table(
            {
                "bucket": pointer_table["bucket"],
                "lang": pa.repeat(slab["lang"], len(pointer_table)),
                "phrases": pc.binary_join(phrases, "\n").cast(pa.binary()),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )

    return (
        slabs.groupBy("slab")
        .cogroup(pointers.groupBy("slab"))
        .applyInArrow(resolve_phrases, _PHRASE_TEXT_SCHEMA)
    )


def _aggregate_counts_by_text(phrase_texts: DataFrame, min_count: int) -> DataFrame:
    def sum_counts(bucket: pa.Table) -> pa.Table:
        langs = bucket["lang"].take(
            pc.list_parent_indices(bucket["counts"].combine_chunks())
        )
        phrases = pc.list_flatten(pc.split_pattern(bucket["phrases"], "\n"))
        exploded = pa.table(
            [langs, phrases, pc.list_flatten(bucket["counts"])], ["lang", "text", "n"]
        )
        totals = exploded.group_by(["lang", "text"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        return totals.filter(pc.greater_equal(totals["n_sum"], min_count))

    totals = phrase_texts.groupBy("bucket").applyInArrow(
        sum_counts, "lang STRING, text BINARY, n_sum LONG"
    )
    return totals.selectExpr("lang", "string(text) AS phrase", "n_sum AS count")


def _load_slab_ngrams(slab: dict, max_words: int) -> NGrams:
    return NGrams(pa.decompress(slab["text"], slab["n_bytes"], "zstd"), max_words)
