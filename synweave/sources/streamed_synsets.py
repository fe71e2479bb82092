"""Write synset files from one row per member, so that no line has to fit in memory.

Spark's text writer ends every row with a newline. Instead, each task here streams its sorted
members to its own file, and the files of successful attempts are then committed by renaming.
"""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synweave.folders import create_marker, resolve_hadoop_path, require_path_absent
from synweave.functions.text import WORD_SEPARATOR
from synweave.scratch import materialize

_WRITE_STATS_SCHEMA = "synset_id BIGINT, size BIGINT, n_bytes BIGINT, attempt STRING"


def write_synset_members(
    members_df: DataFrame, path: str, order: Sequence[str] = ("word",)
) -> DataFrame:
    """Write ``(synset_id, size, word)`` rows in the format of ``synset_files.write_synset_file``.

    Words within a line are sorted by the ``order`` columns. ``path`` must not exist and must be on
    a file system that PyArrow can also access. Returns ``(synset_id, size, n_bytes)`` per line.
    """
    spark = members_df.sparkSession
    require_path_absent(spark, path)
    hadoop_fs, attempts_dir = resolve_hadoop_path(spark, f"{path}/_attempts")
    hadoop_fs.mkdirs(attempts_dir)
    attempts_uri = hadoop_fs.makeQualified(attempts_dir).toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, folder = FileSystem.from_uri(attempts_uri)
        name = f"part-{TaskContext.get().partitionId():07d}.txt.{uuid.uuid4().hex}"
        with arrow_fs.open_output_stream(f"{folder}/{name}") as file:
            last_synset_id = None
            for batch in batches:
                ids = batch["synset_id"].to_numpy()
                offsets = np.append(0, np.flatnonzero(np.diff(ids)) + 1)
                word_lists = pa.ListArray.from_arrays(
                    np.append(offsets, len(ids)), batch["word"]
                )
                headers, chunks = batch.take(offsets).select(["synset_id", "size"]), []
                joined_words = pc.binary_join(word_lists, WORD_SEPARATOR).to_pylist()
                for synset_id, size, words in zip(
                    *headers.to_pydict().values(), joined_words
                ):
                    prefix = (
                        WORD_SEPARATOR
                        if synset_id == last_synset_id
                        else f"\n{synset_id}\t{size}\t"
                    )
                    chunks.append(f"{prefix}{words}".encode())
                # Move the newline before the first line to the end of the file.
                file.write(b"".join(chunks)[last_synset_id is None :])
                last_synset_id = ids[-1]
                batch_stats = headers.append_column(
                    "n_bytes", pa.array(map(len, chunks))
                )
                yield batch_stats.append_column("attempt", pa.repeat(name, len(chunks)))
            file.write(b"\n")

    sorted_df = (
        members_df.repartitionByRange("synset_id")
        .sortWithinPartitions("synset_id", *order)
        .select(
            F.col("synset_id").cast("bigint"),
            F.col("size").cast("bigint"),
            F.translate("word", "\t\r\n", "   ").alias("word"),
        )
    )
    stats_df = materialize(sorted_df.mapInArrow(write_partition, _WRITE_STATS_SCHEMA))
    for (name,) in stats_df.select("attempt").distinct().collect():
        final_path = resolve_hadoop_path(spark, f"{path}/{name.rpartition('.')[0]}")[1]
        if not hadoop_fs.rename(attempts_dir.suffix(f"/{name}"), final_path):
            raise OSError(f"could not give {name} its final name in {path}")
    hadoop_fs.delete(attempts_dir, True)
    create_marker(spark, f"{path}/_SUCCESS")
    return stats_df.groupBy("synset_id", "size").agg(F.sum("n_bytes").alias("n_bytes"))
