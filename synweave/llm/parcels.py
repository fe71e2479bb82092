"""Pack small records into binary blocks to avoid shuffling one row per record.

Each record has a 48-bit key and a 24-bit count. Within a block, keys are delta-encoded and records
are stored as byte planes: the first byte of every record, then the second, and so on. When keys are
mostly ascending, the high bytes of the deltas form runs of zeros that compress well in the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from synweave.llm.batches import sizes_to_offsets

_KEY_BYTES, _COUNT_BYTES = 6, 3
_RECORD_BYTES = _KEY_BYTES + _COUNT_BYTES


def pack_records(
    shuffle_keys: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack each run of consecutive records with the same shuffle key into a binary block.

    Returns the shuffle key of each run and the corresponding blocks.
    """
    run_starts = np.flatnonzero(np.diff(shuffle_keys, prepend=-1))
    sizes = np.diff(run_starts, append=len(shuffle_keys))
    deltas = np.diff(keys, prepend=0).astype("<i8")
    deltas[run_starts] = keys[run_starts]

    data = np.empty(_RECORD_BYTES * len(keys), np.uint8)
    byte_offsets, strides = _compute_byte_layout(sizes)
    for plane in _to_byte_planes(deltas, counts.astype("<i4")):
        data[byte_offsets] = plane
        byte_offsets += strides
    block_offsets = (_RECORD_BYTES * sizes_to_offsets(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(block_offsets), pa.py_buffer(data)]
    return shuffle_keys[run_starts], pa.Array.from_buffers(
        pa.binary(), len(sizes), buffers
    )


def unpack_records(
    blocks: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode blocks into their keys, their counts and the number of records per block."""
    sizes = pc.binary_length(blocks).to_numpy() // _RECORD_BYTES
    data = np.frombuffer(b"".join(blocks.to_numpy()), np.uint8)
    deltas = np.zeros(sizes.sum(), "<i8")
    counts = np.zeros(sizes.sum(), "<i4")
    byte_offsets, strides = _compute_byte_layout(sizes)
    for plane in _to_byte_planes(deltas, counts):
        plane[:] = data[byte_offsets]
        byte_offsets += strides

    prefix_sums = sizes_to_offsets(deltas)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes)
    return keys & ((1 << 8 * _KEY_BYTES) - 1), counts, sizes


def _compute_byte_layout(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset of each record's first byte and the stride between its bytes."""
    base_offsets = np.repeat((_RECORD_BYTES - 1) * sizes_to_offsets(sizes)[:-1], sizes)
    return base_offsets + np.arange(len(base_offsets)), np.repeat(sizes, sizes)


def _to_byte_planes(deltas: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    key_planes = deltas.view(np.uint8).reshape(-1, 8).T[:_KEY_BYTES]
    return [*key_planes, *counts.view(np.uint8).reshape(-1, 4).T[:_COUNT_BYTES]]
