"""Hashed edit patterns, used as join keys to match names that are within one edit of each other.

A name's hash is the sum of a strong hash of each (character, position) pair. The hashes of all
edited variants can then be derived from prefix sums, in time linear in the length of the name.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A value outside the Unicode range that represents any single character.
_WILDCARD = 0x110000

# Two independent 64-bit hashes make accidental collisions negligible at any scale.
_HASH_LANES = np.array([[1], [2]], dtype=np.uint64)


def _hash_characters(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (position, character, lane) with the SplitMix64 finalizer."""
    state = ((positions << 24) + (code_points << 2)).astype(np.uint64) + _HASH_LANES
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return state ^ (state >> 31)


def patterns(names: list[str], as_typo: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return the pattern hashes as a two-row array, and the index of each pattern's source name.

    A correct name yields itself and each variant with one character replaced by a wildcard.
    A typo yields each variant with one character deleted, or one wildcard substituted or inserted.
    """
    # Append a terminator to each name to allow for an insertion at the end.
    text = "".join(f"{name}\0" for name in names)
    code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.int64)
    lengths = np.array([len(name) + 1 for name in names], dtype=np.int64)
    name_indices = np.repeat(np.arange(len(names)), lengths)
    ends = np.cumsum(lengths)[name_indices]
    starts = ends - lengths[name_indices]
    offsets = np.arange(len(code_points))
    positions = offsets - starts
    is_terminator = offsets + 1 == ends

    def compute_prefix_sums(shift: int) -> np.ndarray:
        sums = np.cumsum(_hash_characters(code_points, positions + shift), axis=1)
        return np.pad(sums, ((0, 0), (1, 0)))

    unshifted = compute_prefix_sums(0)
    prefix = unshifted[:, offsets] - unshifted[:, starts]
    wildcard_prefix = prefix + _hash_characters(
        np.full_like(code_points, _WILDCARD), positions
    )
    variants = [
        (
            wildcard_prefix + unshifted[:, ends] - unshifted[:, offsets + 1],
            ~is_terminator,
        )
    ]
    if as_typo:
        shifted_left = compute_prefix_sums(-1)
        shifted_right = compute_prefix_sums(1)
        variants.append(
            (
                prefix + shifted_left[:, ends] - shifted_left[:, offsets + 1],
                ~is_terminator,
            )
        )
        variants.append(
            (
                wildcard_prefix + shifted_right[:, ends] - shifted_right[:, offsets],
                offsets >= 0,
            )
        )
    else:
        variants.append((unshifted[:, ends] - unshifted[:, starts], is_terminator))
    hashes = np.concatenate([variant[:, mask] for variant, mask in variants], axis=1)
    return hashes.view(np.int64), np.concatenate(
        [name_indices[mask] for _, mask in variants]
    )
