"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if their inner product meets a threshold. The
directions are all concatenations of one random codeword per block of coordinates, so the few
filters a vector passes can be enumerated without scanning the millions that it does not.

High-dimensional vectors are first rotated with sign flips and Hadamard transforms (Ailon and
Chazelle, 2009), after which any small subset of coordinates is representative. The size of a code
therefore does not grow with the vector dimension.
"""

import math
from dataclasses import dataclass

import numpy as np

from skillatlas.llm.arrays import mix64, expand_counts

# Number of independent codes. Many low-recall codes need fewer filters than one high-recall code.
NUM_CODES = 32

# Maximum number of coordinates used by a code.
WORKING_DIMENSION = 128

_MAX_BITS_PER_BLOCK = 10
_MAX_BITS = 48
_TRIAL_PAIRS = 2000
_TRIAL_DIMENSION = 16 * WORKING_DIMENSION
_TRIAL_COSINES = 5
# A candidate pair moves two sketches, which costs about as much as this many filter entries.
_COST_PER_PAIR = 10


class ProductCode:
    """About ``2 ** bits`` unit directions in a randomly rotated subspace of the coordinates."""

    def __init__(self, dimension: int, bits: int, rng: np.random.Generator):
        self._picked = None
        if dimension > WORKING_DIMENSION:
            self._picked = rng.choice(dimension, WORKING_DIMENSION, replace=False)
            dimension = WORKING_DIMENSION
        num_blocks = min(dimension, math.ceil(bits / _MAX_BITS_PER_BLOCK))
        self.words = round(2 ** (bits / num_blocks))
        rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        # Each block stores its basis and short codewords; a direction sums one codeword per block.
        self._blocks = [
            (
                basis,
                normalize_rows(rng.standard_normal((self.words, len(basis))))
                / math.sqrt(num_blocks),
            )
            for basis in np.array_split(rotation, num_blocks)
        ]
        self.size = self.words**num_blocks

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return inner products indexed by (block, vector, codeword)."""
        if self._picked is not None:
            vectors = normalize_rows(vectors[:, self._picked])
        scores = np.empty((len(self._blocks), len(vectors), self.words))
        for block_scores, (basis, codewords) in zip(scores, self._blocks):
            np.matmul(vectors @ basis.T, codewords.T, out=block_scores)
        return scores

    def nearest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest direction."""
        return np.ravel_multi_index(scores.argmax(axis=2), [self.words] * len(scores))

    def list_decode(
        self, scores: np.ndarray, threshold: float | np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return every (vector, direction) whose inner product meets the vector's ``threshold``.

        Partial directions are extended one block at a time. A codeword is pruned if even the best
        codewords of the remaining blocks could not bring the total up to the threshold.
        """
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - threshold
        vector_ids = np.flatnonzero(slack >= 0)
        directions = np.zeros(len(vector_ids), np.int64)
        remaining_slack = slack[vector_ids]
        for block_scores, block_max in zip(scores, max_scores):
            rows, codeword_ids = np.divmod(
                np.flatnonzero(block_scores >= (block_max - slack)[:, None]), self.words
            )
            losses = block_max[rows] - block_scores[rows, codeword_ids]
            # Losses are at most 2, so this key sorts the codewords by vector and then by loss.
            sort_keys = 4.0 * rows + losses
            order = np.argsort(sort_keys)
            starts = np.searchsorted(sort_keys[order], 4.0 * vector_ids)
            ends = np.searchsorted(
                sort_keys[order], 4.0 * vector_ids + remaining_slack, "right"
            )
            parents, offsets = expand_counts(ends - starts)
            selected = order[starts[parents] + offsets]
            vector_ids = vector_ids[parents]
            remaining_slack = np.maximum(remaining_slack[parents] - losses[selected], 0)
            directions = directions[parents] * self.words + codeword_ids[selected]
        return vector_ids, directions


@dataclass(frozen=True)
class CapFilters:
    """Filters for vectors of a given dimension. Every task derives the same codes from the seed.

    ``levels`` holds the threshold that achieves the target recall at each of the ascending
    ``cosines``.
    """

    dimension: int
    bits: int
    cosines: tuple[float, ...]
    levels: tuple[float, ...]
    seed: int

    def codes(self) -> list[ProductCode]:
        rng = np.random.default_rng(self.seed)
        return [
            ProductCode(_padded_dimension(self.dimension), self.bits, rng)
            for _ in range(NUM_CODES)
        ]

    def decode(
        self,
        codes: list[ProductCode],
        vectors: np.ndarray,
        cosines: float | np.ndarray = 1.0,
    ) -> tuple[np.ndarray, ...]:
        """Return each unit vector's cell and every (vector, filter) passing its cosine's threshold.

        The cell is the nearest direction of the first code. It counts as a passed filter, so
        identical vectors always collide.
        """
        vectors = spread(vectors, self.seed)
        threshold = np.interp(cosines, self.cosines, self.levels)
        vector_ids, filter_keys = [], []
        for code_index, code in enumerate(codes):
            scores = code.scores(vectors)
            if code_index == 0:
                vector_ids.append(np.arange(len(vectors)))
                filter_keys.append(self._keys(len(codes), code.nearest(scores)))
            matched_ids, directions = code.list_decode(scores, threshold)
            vector_ids.append(matched_ids)
            filter_keys.append(self._keys(code_index, directions))
        return filter_keys[0], np.concatenate(vector_ids), np.concatenate(filter_keys)

    def _keys(self, code_index: int, directions: np.ndarray) -> np.ndarray:
        config_id = self.dimension * _TRIAL_COSINES + len(self.cosines)
        key_offset = mix64(
            np.array([config_id * (NUM_CODES + 1) + code_index], np.uint64)
        )
        return (directions.astype(np.uint64) + key_offset).view(np.int64)


def design_filters(
    dimension: int,
    num_vectors: int,
    min_cosine: float,
    recall: float,
    seed: int,
    lowest_cosine: float | None = None,
    typical_cosine: float = 1.0,
) -> CapFilters:
    """Return the cheapest filters that find a pair at ``min_cosine`` with probability ``recall``.

    The codes are randomly rotated, so any pair behaves like a random pair at the same angle.
    Thresholds calibrated on simulated pairs therefore hold for any data. Larger codes give fewer
    false positives but more filters per vector; ``num_vectors`` determines the trade-off.

    If ``lowest_cosine`` is set, thresholds are calibrated for cosines down to that value, and the
    cost is minimized for vectors decoded at ``typical_cosine``.
    """
    rng = np.random.default_rng(seed)
    trial_dimension = min(_padded_dimension(dimension), _TRIAL_DIMENSION)
    cosines = (
        (min_cosine,)
        if lowest_cosine is None
        else np.linspace(lowest_cosine, min_cosine, _TRIAL_COSINES)
    )
    left = normalize_rows(rng.standard_normal((_TRIAL_PAIRS, trial_dimension)))
    orthogonal = rng.standard_normal(left.shape)
    orthogonal = normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )

    def calibrate_threshold(
        cosine: float, code: ProductCode, scores: np.ndarray
    ) -> float:
        right = normalize_rows(cosine * left + math.sqrt(1 - cosine**2) * orthogonal)
        pair_thresholds = _best_shared_level(scores, code.scores(right))
        return (
            float(np.quantile(pair_thresholds, (1 - recall) ** (1 / NUM_CODES))) - 1e-9
        )

    best_filters, best_cost = None, math.inf
    for bits in range(4, _MAX_BITS + 1, 2):
        code = ProductCode(trial_dimension, bits, rng)
        scores = code.scores(left)
        thresholds = tuple(
            calibrate_threshold(cosine, code, scores) for cosine in cosines
        )
        typical_threshold = np.interp(typical_cosine, cosines, thresholds)
        filters_per_vector = (
            len(code.list_decode(scores, typical_threshold)[0]) / _TRIAL_PAIRS
        )
        cost = (1 + filters_per_vector) * (
            1 + _COST_PER_PAIR * num_vectors * filters_per_vector / code.size / 2
        )
        if cost < best_cost:
            best_filters = CapFilters(dimension, bits, tuple(cosines), thresholds, seed)
            best_cost = cost
        if 1 + filters_per_vector > best_cost:
            break
    return best_filters


def spread(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Apply randomized Hadamard transforms to vectors wider than ``WORKING_DIMENSION``.

    This preserves angles without materializing a rotation matrix.
    """
    num_vectors, dimension = vectors.shape
    if dimension <= WORKING_DIMENSION:
        return vectors
    padded_dim = _padded_dimension(dimension)
    rotated = np.zeros((padded_dim, num_vectors))
    rotated[:dimension] = vectors.T
    for signs in np.random.default_rng([seed, padded_dim]).choice(
        [-1.0, 1.0], (3, padded_dim, 1)
    ):
        rotated *= signs / math.sqrt(padded_dim)
        for step in range(padded_dim.bit_length() - 1):
            low, high = rotated.reshape(
                padded_dim >> step + 1, 2, num_vectors << step
            ).swapaxes(0, 1)
            low[:], high[:] = low + high, low - high
    return rotated.T


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def _padded_dimension(dimension: int) -> int:
    return (
        dimension
        if dimension <= WORKING_DIMENSION
        else 1 << (dimension - 1).bit_length()
    )


def _best_shared_level(left_scores: np.ndarray, right_scores: np.ndarray) -> np.ndarray:
    """For each pair, return a threshold that both vectors meet on a common direction.

    Only the directions nearest to a few points interpolated between the two vectors are tried.
    """
    thresholds = []
    for weight in (0.2, 0.35, 0.5, 0.65, 0.8):
        codeword_ids = (weight * left_scores + (1 - weight) * right_scores).argmax(
            axis=2
        )[..., None]
        pair_scores = [
            np.take_along_axis(scores, codeword_ids, 2).sum(axis=(0, 2))
            for scores in (left_scores, right_scores)
        ]
        thresholds.append(np.minimum(*pair_scores))
    return np.max(thresholds, axis=0)
