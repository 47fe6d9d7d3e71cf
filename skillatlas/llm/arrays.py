"""NumPy helpers for processing a single Arrow batch inside a Spark task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

TEXTS_PER_CHUNK = 1 << 15

# An odd base for polynomial hashes, and the multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class TextChunk:
    """Consecutive texts as UTF-8 bytes. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must ascend."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds))
        )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying. The inverse of ``to_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[TextChunk]:
    """Yield chunks of whole texts of at most ``chunk_bytes``. A longer text gets its own chunk."""
    data, offsets = to_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        end_by_size = (
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1
        )
        end = min(max(end_by_size, start + 1), start + TEXTS_PER_CHUNK)
        yield TextChunk(
            start,
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def build_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


class SliceHasher:
    """Vectorized polynomial hash of array slices. Equal slices hash equally at any position."""

    def __init__(self):
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        if len(values) > len(self._powers):
            self._powers = np.cumprod(np.full(len(values), _HASH_BASE, np.uint64))
            inverse_base = pow(_HASH_BASE, -1, 1 << 64)
            self._inverse_powers = np.cumprod(
                np.full(len(values), inverse_base, np.uint64)
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        lengths = (ends - starts).astype(np.uint64)
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
            + (lengths << 56)
        )


def cumulative_count(sorted_values: np.ndarray) -> np.ndarray:
    """Return the number of equal values preceding each element of a sorted array."""
    positions = np.arange(len(sorted_values))
    is_duplicate = np.zeros(len(sorted_values), bool)
    is_duplicate[1:] = sorted_values[1:] == sorted_values[:-1]
    return positions - np.maximum.accumulate(np.where(is_duplicate, 0, positions))
