"""Helpers for processing Arrow batches of text in Python with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from synweave.llm.columns import unique_column_name

BATCH_BYTES = 8 << 20
TOKEN_ID = np.dtype("<u4")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_RECORDS_PER_BATCH = 32
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})

_Definition = TypeVar("_Definition")
_Tool = TypeVar("_Tool")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size to suit full documents, unless the user has already set it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def broadcast_worker_resource(
    spark: SparkSession,
    definition: _Definition,
    factory: Callable[[_Definition], _Tool],
) -> Callable[[], _Tool]:
    """Broadcast ``definition`` and return a getter that lazily builds ``factory(definition)``.

    Python workers retain broadcasts across tasks, so the resource and its caches are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_resource() -> _Tool:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = factory(broadcast.value["definition"])
        return broadcast.value["tool"]

    return get_resource


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``. ``compute`` yields their values for each ``input_col`` batch.

    It is called once per task, so it can set up a model or a connection before its first batch.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so the optimiser doesn't rerun it for a filter on its result.
    udf = F.arrow_udf(compute_structs, output_schema).asNondeterministic()
    struct_col = unique_column_name(df, "computed")
    output_columns = {name: F.col(struct_col)[name] for name in output_schema.names}
    return (
        df.withColumn(struct_col, udf(input_col))
        .withColumns(output_columns)
        .drop(struct_col)
    )


def map_records(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as dictionaries, preserving order."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(row for batch in batches for row in batch.to_pylist())
        while records := list(islice(results, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string array, each at most ``max_bytes`` plus one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class WordCache:
    """Converts lists of words to token ids, encoding only the cache misses.

    ``encode_words`` maps each distinct word to a list of ids. When the cache is full it evicts
    the most recently added half, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 48 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._known = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.ListArray) -> list[np.ndarray]:
        """Return the token ids for each text, where a text is a list of words."""
        if self._known.nbytes > self._max_bytes:
            self._known = self._known[: len(self._known) // 2]
        pa.default_memory_pool().release_unused()

        # Build the hash table from the batch's words and probe it with the much larger cache.
        batch_words = texts.flatten().cast(pa.string()).dictionary_encode()
        positions = pc.index_in(self._known["word"], batch_words.dictionary)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(batch_words.dictionary)), hits)
        id_chunks = self._known["ids"].filter(positions.is_valid()).chunks
        for words in slice_by_bytes(batch_words.dictionary.take(misses), 512 << 10):
            id_chunks.append(self._encode_words(words))
            new_entries = pa.table([words, id_chunks[-1]], schema=_CACHE_SCHEMA)
            self._known = pa.concat_tables([self._known, new_entries])

        lookup_indices = np.argsort(np.concatenate([hits, misses]), kind="stable")
        id_lookup = pa.chunked_array(
            id_chunks, _CACHE_SCHEMA.field("ids").type
        ).combine_chunks()
        ids_by_word = id_lookup.take(lookup_indices[batch_words.indices.to_numpy()])
        offsets = ids_by_word.offsets.to_numpy()[
            sizes_to_offsets(texts.value_lengths().to_numpy())
        ]
        ids = ids_by_word.values.to_numpy().astype(TOKEN_ID)
        return [ids[start:end] for start, end in zip(offsets, offsets[1:])]
