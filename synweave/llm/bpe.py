"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB SQL within each partition.

Each word starts as one row per byte. A recursive query joins adjacent tokens to the merge table and
merges each word's leftmost lowest-rank pair until no mergeable pairs remain. Decoding joins ids to
their bytes and concatenates them in order.

Ids are stored as binary values of little-endian unsigned 32-bit integers, the format trainers read.
"""

from collections.abc import Iterator
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.llm.batches import (
    TOKEN_ID,
    WordCache,
    sizes_to_offsets,
    broadcast_worker_resource,
    slice_by_bytes,
    with_computed_columns,
)
from synweave.llm.columns import null_to_empty
from synweave.llm.inputs import SPLIT_PATTERN, read_ranks
from synweave.llm.word_splitting import WordSplitter, find_tiktoken_unmatched_chars

# Merging one pair per step is quadratic in word length, so longer words merge several per step.
LONG_WORD_BYTES = 128

# The merged token replaces the right token, and the row before the pair is updated to point to it.
_MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state AS (
    SELECT word, place, token, place + 1 AS next_place, next_token, false AS done FROM symbols
    UNION ALL
    SELECT
        word,
        place,
        if(place = best.right_place, best.rank, token),
        if(next_place = best.left_place, best.right_place, next_place),
        if(next_place = best.left_place, best.rank, next_token),
        best.rank IS NULL
    FROM state
    LEFT JOIN (
        SELECT
            word,
            (choice >> 32)::INTEGER AS rank,
            ((choice >> 16) & 65535)::INTEGER AS left_place,
            (choice & 65535)::INTEGER AS right_place
        FROM (
            SELECT word, min((rank::BIGINT * 65536 + place) * 65536 + next_place) AS choice
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT done
            GROUP BY word
        )
    ) AS best USING (word)
    WHERE NOT done AND place IS DISTINCT FROM best.left_place
)
SELECT word, token FROM state WHERE done ORDER BY word, place
"""

# If a merge can't enable a lower-rank one, the next steps would merge the other pairs of its rank
# from left to right: all of them, or every second one where they overlap. This query does that in
# one step. Lower-rank pairs beyond $reach don't block a merge, since no token can span both pairs.
_MERGE_LOWEST_RANK_SQL = """
WITH RECURSIVE state AS (
    SELECT word, place::BIGINT AS place, token, false AS done FROM symbols
    UNION ALL (
        WITH paired AS (
            SELECT
                word, row_number() OVER along AS place, token, lead(token) OVER along AS next_token
            FROM state
            WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY state.place)
        ),
        ranked AS (
            SELECT
                *,
                min(rank) OVER (PARTITION BY word) AS least_rank,
                min(rank) OVER (in_word ROWS BETWEEN $reach PRECEDING AND $reach FOLLOWING)
                    AS least_nearby,
                rank IS NOT DISTINCT FROM lag(rank) OVER in_word AS overlaps_previous
            FROM paired LEFT JOIN merges USING (token, next_token)
            WINDOW in_word AS (PARTITION BY word ORDER BY place)
        ),
        hits AS (
            SELECT *, row_number() OVER (PARTITION BY word ORDER BY place) AS hit
            FROM ranked
            WHERE rank = least_nearby
        ),
        chosen AS (
            SELECT word, place, true AS merges_now
            FROM hits
            WINDOW overlapping AS (PARTITION BY word, place - hit)
            QUALIFY (hit = 1 OR NOT opens_lower)
                AND (place - min(place) FILTER (NOT overlaps_previous) OVER overlapping) % 2 = 0
        )
        SELECT word, place, if(merges_now, rank, token), least_rank IS NULL
        FROM ranked
        LEFT JOIN chosen USING (word, place)
        ANTI JOIN (SELECT word, place + 1 AS place FROM chosen) USING (word, place)
    )
)
SELECT word, token FROM state WHERE done ORDER BY word, place
"""

_DECODE_SQL = """
SELECT document, count(*) AS known_ids, unhex(string_agg(hex, '' ORDER BY place)) AS decoded
FROM ids JOIN tokens USING (token)
GROUP BY document
"""


def with_token_ids(
    docs: DataFrame,
    ranks_path: str | Path | None = None,
    pattern: str = SPLIT_PATTERN,
    decode: bool = False,
) -> DataFrame:
    """Tokenise each full ``text``, adding ``token_ids`` and the token count ``n_tokens``.

    Each match of ``pattern`` is encoded independently using the ranks in a ``.tiktoken`` file, with
    no special tokens. Null and empty texts produce no ids. Among pairs of equal rank, the leftmost
    merges first. Texts and words may be any length, and duplicate rows are preserved.
    If ``decode`` is set, the same pass decodes the ids into a binary ``decoded`` column for audits.
    Existing columns are kept unless an output column has the same name. Empty input yields no rows.
    """
    tables = build_vocabulary_tables(read_ranks(ranks_path))
    codec_args = (*tables, pattern, find_tiktoken_unmatched_chars())
    get_codec = broadcast_worker_resource(
        docs.sparkSession, codec_args, lambda args: BytePairCodec(*args)
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            ids = get_codec().encode(texts)
            yield (ids, get_codec().decode(ids)) if decode else (ids,)

    schema = "token_ids BINARY, decoded BINARY" if decode else "token_ids BINARY"
    n_tokens = F.octet_length("token_ids") / TOKEN_ID.itemsize
    encoded = with_computed_columns(docs, null_to_empty("text"), encode_batches, schema)
    return encoded.withColumn("n_tokens", n_tokens.cast("long"))


def with_decoded(df: DataFrame, ranks_path: str | Path | None = None) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is valid UTF-8 unless the ids were split mid-character. Empty ids decode to empty
    bytes. Ids that are null, end in a truncated integer or include an unknown id decode to null.
    """
    tables = build_vocabulary_tables(read_ranks(ranks_path))
    get_codec = broadcast_worker_resource(
        df.sparkSession, tables, lambda args: BytePairCodec(*args)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for ids in batches:
            yield (get_codec().decode(ids),)

    return with_computed_columns(df, "token_ids", decode_batches, "decoded BINARY")


def build_vocabulary_tables(ranks: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the token table and the merge table, which maps token pairs to their merged token.

    In a BPE-trained vocabulary, every token can be built from lower-rank tokens. When that holds,
    the other candidate pairs are never adjacent, so they are omitted from the merge table.
    """
    tokens = pa.table(
        {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    splits = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    left, right, merged = np.array(splits, np.int32).reshape(-1, 3).T
    merges = pa.table({"token": left, "next_token": right, "rank": merged})

    monotonic = merges.filter(np.maximum(left, right) < merged)
    monotonic = monotonic.append_column("opens_lower", pa.repeat(False, len(monotonic)))
    with closing(BytePairCodec(tokens, monotonic)) as codec:
        if len(codec.merge(tokens["bytes"].combine_chunks()).values) == len(tokens):
            return tokens, monotonic
    enables_lower_rank = np.isin(
        merged, np.concatenate([left[left > merged], right[right > merged]])
    )
    return tokens, merges.append_column("opens_lower", pa.array(enables_lower_rank))


class BytePairCodec:
    """BPE encoder and decoder backed by vocabulary tables in an in-memory DuckDB database."""

    def __init__(
        self,
        tokens: pa.Table,
        merges: pa.Table,
        pattern: str = SPLIT_PATTERN,
        newer: str = "",
    ):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.execute("SET enable_progress_bar = false")
        self._database.from_arrow(tokens).project("token, hex(bytes) AS hex").create(
            "tokens"
        )
        self._database.from_arrow(merges).create("merges")
        self._tokens = tokens
        self._byte_tokens = self._whole_tokens(
            pa.array([bytes([b]) for b in range(256)])
        )
        self._can_join = np.zeros((256, 256), bool)
        for pair in {
            pair for token in tokens["bytes"].to_pylist() for pair in pairwise(token)
        }:
            self._can_join[pair] = True
        max_token_bytes = pc.max(pc.binary_length(tokens["bytes"])).as_py()
        self._reach = (
            1 << 31 if pc.any(merges["opens_lower"]).as_py() else max_token_bytes
        )
        self._splitter = WordSplitter(pattern, newer)
        self._cache = WordCache(self._encode_words)

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: pa.Array) -> pa.Array:
        words = [
            self._splitter.split(chunk) for chunk in slice_by_bytes(texts, 256 << 10)
        ]
        encoded = self._cache.encode(pa.concat_arrays(words)) if words else []
        return pa.array([ids.tobytes() for ids in encoded], pa.binary())

    def decode(self, token_ids: pa.Array) -> list[bytes | None]:
        chunks = slice_by_bytes(token_ids, 1 << 20)
        return [text for chunk in chunks for text in self._decode(chunk.to_pylist())]

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each word's bytes until none remain, and return the tokens.

        A merge can't join two bytes that are never adjacent in any token, so words are split at
        those points first. This reduces the number of steps for scripts written without spaces.
        """
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        splits = np.union1d(
            word_offsets, np.flatnonzero(~self._can_join[data[:-1], data[1:]]) + 1
        )
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        merged = self._contract(
            pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
        )
        offsets = merged.offsets.take(splits.searchsorted(word_offsets))
        return pa.ListArray.from_arrays(offsets, merged.values)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        word_indices = np.empty(0, np.int64)
        tokens = np.empty(0, np.int32)
        for mask, *query in (
            (~is_long, _MERGE_LEFTMOST_PAIR_SQL),
            (is_long, _MERGE_LOWEST_RANK_SQL, {"reach": self._reach}),
        ):
            if mask.any():
                self._database.register("symbols", self._symbols(words.filter(mask)))
                result = self._database.execute(*query).fetchnumpy()
                word_indices = np.append(
                    word_indices, np.flatnonzero(mask)[result["word"]]
                )
                tokens = np.append(tokens, result["token"])
        offsets = sizes_to_offsets(np.bincount(word_indices, minlength=len(words)))
        return pa.ListArray.from_arrays(
            offsets, tokens[np.argsort(word_indices, kind="stable")]
        )

    def _decode(self, documents: list[bytes | None]) -> list[bytes | None]:
        aligned_ids = [
            ids if ids and len(ids) % TOKEN_ID.itemsize == 0 else b""
            for ids in documents
        ]
        counts = [len(ids) // TOKEN_ID.itemsize for ids in aligned_ids]
        tokens = np.frombuffer(b"".join(aligned_ids), TOKEN_ID).astype(np.int32)
        columns = {
            "document": np.repeat(np.arange(len(aligned_ids), dtype=np.int32), counts),
            "place": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
        }
        self._database.register("ids", pa.table(columns))
        texts = [b"" if ids == b"" else None for ids in documents]
        for doc_index, matched_count, decoded in self._database.execute(
            _DECODE_SQL
        ).fetchall():
            if matched_count == counts[doc_index]:
                texts[doc_index] = decoded
        return texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. An in-vocabulary word maps to its token, even if no merges produce it."""
        words = words.cast(pa.binary())
        whole_word_ids = self._whole_tokens(words)
        singletons = pa.ListArray.from_arrays(np.arange(len(words) + 1), whole_word_ids)
        return pc.if_else(whole_word_ids >= 0, singletons, self.merge(words))

    def _whole_tokens(self, words: pa.Array) -> np.ndarray:
        """Look up each word's token id, returning -1 for words not in the vocabulary."""
        token_ids = self._tokens["token"].take(
            pc.index_in(words, self._tokens["bytes"])
        )
        return token_ids.fill_null(-1).to_numpy()

    def _symbols(self, words: pa.Array) -> pa.Table:
        """Explode words into one row per byte, with that byte's token and the next token."""
        sizes = pc.binary_length(words).to_numpy()
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        position = (np.arange(len(word)) - sizes_to_offsets(sizes)[word]).astype(
            np.int32
        )
        token = self._byte_tokens[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        next_token = pa.array(np.roll(token, -1), mask=position == sizes[word] - 1)
        return pa.table(
            {"word": word, "place": position, "token": token, "next_token": next_token}
        )
