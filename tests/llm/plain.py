"""Pure-Python reference implementations of the operators' hashes, and a peak memory helper."""

import tracemalloc
from collections.abc import Callable, Sequence

_UINT64_MODULUS = 1 << 64


def reference_splitmix64(value: int) -> int:
    """Apply the SplitMix64 finaliser."""
    value %= _UINT64_MODULUS
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % _UINT64_MODULUS
    value = (value ^ value >> 27) * 0x94D049BB133111EB % _UINT64_MODULUS
    return value ^ value >> 31


def reference_hash(values: Sequence[int]) -> int:
    acc = 0
    for value in reversed(values):
        acc = (acc * 0x9E3779B97F4A7C15 + value) % _UINT64_MODULUS
    return reference_splitmix64(acc + (len(values) << 56))


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
