"""Packing tokenised documents into sequences of a fixed size, cutting only those that are longer.

Only the histogram of piece lengths leaves the executors. The plan made from it says which
sequences take the first, second, ... piece of each length, and a join hands those places out.
"""

import os
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from synweave.llm.batches import (
    TOKEN_ID,
    WordCache,
    broadcast_worker_resource,
    slice_by_bytes,
    with_computed_columns,
)
from synweave.llm.columns import null_to_empty, unique_column_name
from synweave.llm.inputs import resolve_tokenizer_path
from synweave.llm.packing_plan import Layout, plan_layouts
from synweave.scratch import materialize

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048

# A third of all pieces may share a length, so they are counted in parts of about this many.
_PIECES_PER_PART = 256
_BYTES_PER_CALL = 4096
_SLOT_FIELDS = (
    "length",
    "first_rank",
    "pieces",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """The rows of ``cut_into_pieces`` with the places that ``place_pieces`` gives them."""
    return assign_sequence_positions(
        chunk_documents(docs, tokenizer_path, max_tokens, end_id), max_tokens
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | Path | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, token_ids)`` for each piece of each document.

    A document is the ids of its whole text and then ``end_id``, so a null or empty text is one
    piece of one token. Longer documents are cut every ``max_tokens`` ids. ``token_ids`` holds
    little-endian unsigned 32-bit integers. Each row is a document, even if its id is null or
    repeated.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    definition = resolve_tokenizer_path(tokenizer_path, DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )
    encoder = broadcast_worker_resource(
        docs.sparkSession, definition, _load_text_encoder
    )
    end = np.array(end_id, TOKEN_ID).tobytes()
    piece_bytes = max_tokens * TOKEN_ID.itemsize

    def cut(ids: bytes) -> list[bytes]:
        return [
            ids[start : start + piece_bytes]
            for start in range(0, len(ids), piece_bytes)
        ]

    def tokenise(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            yield ([cut(ids.tobytes() + end) for ids in encoder()(texts)],)

    texts = docs.select("doc_id", "text")
    tokenised = with_computed_columns(
        texts, null_to_empty("text"), tokenise, "pieces ARRAY<BINARY>"
    )
    return tokenised.select(
        "doc_id", F.posexplode("pieces").alias("piece", "token_ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.octet_length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def assign_sequence_positions(
    pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, a ``piece`` and a ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length take
    their places in an order that depends on ``doc_id`` and ``piece`` alone; repeated rows each get
    a place. No pieces make no sequences. A length that can't fit a sequence is an error.
    """
    pieces = materialize(pieces)
    histogram = dict(pieces.groupBy("length").count().limit(max_tokens + 1).collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, max_tokens))
    )

    rank_name = unique_column_name(pieces, "rank")
    slot_name = unique_column_name(pieces, "slot")
    slot = F.col(slot_name)
    turn = F.col(rank_name) - slot.first_rank
    placed = _with_rank_in_length(pieces, histogram, rank_name).join(
        # The plan has a few rows for each possible length, however many pieces there are.
        F.broadcast(slots.select(F.struct(*_SLOT_FIELDS).alias(slot_name))),
        (F.col("length") == slot.length) & turn.between(0, slot.pieces - 1),
    )
    places = {
        "sequence_id": slot.first_sequence + F.floor(turn / slot.copies),
        "offset": slot.first_offset + turn % slot.copies * slot.length,
    }
    return placed.withColumns(places).drop(rank_name, slot_name)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """A row per sequence: its ``token_ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    grouped = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), in_order.alias("pieces")
    )
    joined = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda ids, more: F.concat(ids, more)
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        joined.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def build_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], list[np.ndarray]]:
    """A function from texts to their ids.

    A tokenizer that drops white space treats each word on its own, so a word that comes again is
    looked up. Any other tokenizer gets the whole texts.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [
            found.ids
            for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_words(words: pa.Array) -> pa.ListArray:
        parts = (
            ids_of(part.to_pylist()) for part in slice_by_bytes(words, _BYTES_PER_CALL)
        )
        return pa.concat_arrays(
            [pa.array(part, pa.list_(pa.int32())) for part in parts]
        )

    probe = " One  two,\n3\t's "
    if ids_of([probe]) != [list(chain(*ids_of(probe.split())))]:
        return lambda texts: [
            np.array(*ids_of([text.as_py()]), TOKEN_ID) for text in texts
        ]
    cache = WordCache(encode_words)
    return lambda texts: cache.encode(pc.ascii_split_whitespace(texts))


def _load_text_encoder(definition: str) -> Callable[[pa.Array], list[np.ndarray]]:
    # A task has one core, and the library would start a thread for each of the machine's.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return build_text_encoder(Tokenizer.from_str(definition))


def _with_rank_in_length(
    pieces: DataFrame, histogram: dict[int, int], name: str
) -> DataFrame:
    """Number the pieces of each length from 0, without gathering a length in one task."""
    part = unique_column_name(pieces, "part")
    before = unique_column_name(pieces, "before")
    lengths = range(max(histogram, default=0) + 1)
    parts = ", ".join(
        f"{1 + histogram.get(length, 0) // _PIECES_PER_PART}L" for length in lengths
    )
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.expr(f"array({parts})[int(length)]"))
    salted = pieces.withColumn(part, salt * len(lengths) + F.col("length"))
    running = F.sum("count").over(Window.partitionBy("length").orderBy(part))
    sizes = salted.groupBy("length", part).count()
    starts = sizes.select(part, (running - F.col("count")).alias(before))
    within = (
        F.row_number().over(Window.partitionBy(part).orderBy("doc_id", "piece")) - 1
    )
    return (
        salted.join(starts, part)
        .withColumn(name, F.col(before) + within)
        .drop(part, before)
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """For each run of each layout, which of the pieces of its length it takes and where to."""
    rows, taken, sequence = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.runs:
            rows.append(
                (
                    length,
                    taken[length],
                    copies * layout.repeats,
                    copies,
                    sequence,
                    offset,
                )
            )
            taken[length] += copies * layout.repeats
            offset += copies * length
        sequence += layout.repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_FIELDS)).T
    return pa.table(dict(zip(_SLOT_FIELDS, columns)))
