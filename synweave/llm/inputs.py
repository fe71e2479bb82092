"""Readers for corpus tables and tokenizer vocabulary files."""

import base64
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern for byte-level vocabularies. Matches a contraction, or a run of letters,
# digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(path: str | Path | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``$TOKENIZER_DIR``.

    Operators read the file on the driver and broadcast it, so executors need no local copy.
    """
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def read_ranks(path: str | Path | None = None) -> dict[bytes, int]:
    """Load a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = resolve_tokenizer_path(path, DEFAULT_RANKS).read_bytes().splitlines()
    entries = (line.split() for line in lines if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary must have a token for each of the 256 bytes"
        )
    return ranks
