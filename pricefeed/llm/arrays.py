"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Rows = pa.Table | pa.RecordBatch
Values = pa.Array | pa.ChunkedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def slice_by_text_bytes(batch: Rows, target_bytes: int) -> Iterator[Rows]:
    """Yield consecutive slices of `batch` with about `target_bytes` of `text` each. Texts are never split."""
    lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
    for start, stop in runs(lengths_to_offsets(lengths)[:-1] // target_bytes):
        yield batch.slice(start, stop - start)


def to_contiguous(values: Values) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def flatten_text_bytes(texts: Values) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their boundary offsets. Nulls are treated as empty."""
    contiguous = to_contiguous(texts.cast(pa.large_binary()).fill_null(b""))
    _, offset_buffer, data_buffer = contiguous.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        contiguous.offset : contiguous.offset + len(contiguous) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the given spans of `data`, which may overlap."""
    buffers = (
        lengths_to_offsets(lengths).astype(np.int32),
        data[concat_ranges(starts, lengths)],
    )
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: Values) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of `lists` and the length of each list. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` over all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last one."""
    return np.append(np.flatnonzero(differs_from_previous(values)), len(values))


def runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(find_run_boundaries(values).tolist())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash for each span of `data`. Spans must be non-empty."""
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    bytes_left = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        eight_byte_windows(data)[np.repeat(starts, block_counts) + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + bytes_left.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(block_counts)[:-1],
    )
