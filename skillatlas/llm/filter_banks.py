"""Spherical-cap filters fitted to the distribution of the input vectors.

Real embeddings are often anisotropic: they cluster around one axis and would all pass the same
filters. To avoid this, only each vector's residual (its component orthogonal to the axis) is
decoded. The minimum cosine between the residuals of two linked vectors follows from their norms, so
each vector is decoded at the threshold for its own residual norm. The few vectors with a near-zero
residual, called hosts, use the plain filters, which their potential matches also probe.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from skillatlas.llm.product_codes import CapFilters, design_filters, normalize_rows

# Project out the axis if it contributes at least this much to the cosine of two typical vectors.
_SIGNIFICANT_COSINE = 0.2
# Finding pairs below this cosine would take too many filters.
_COSINE_FLOOR = 0.3


class Decoded(NamedTuple):
    """Each vector's cell and host flag, plus the filters it passes and probes (``visits``).

    ``passes`` and ``visits`` are 2-row arrays of (vector index, filter) pairs.
    """

    cells: np.ndarray
    is_host: np.ndarray
    passes: np.ndarray
    visits: np.ndarray

    @classmethod
    def into(cls, cell: int, count: int) -> "Decoded":
        """Assign ``count`` vectors to a single cell, with no filters."""
        return cls(
            np.full(count, cell), np.zeros(count, bool), *np.empty((2, 2, 0), np.int64)
        )


@dataclass(frozen=True)
class FilterBank:
    """Spherical-cap filters for vectors of a single dimensionality."""

    min_cosine: float
    plain: CapFilters
    axis: np.ndarray | None = None
    aside: CapFilters | None = None

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "FilterBank":
        """Fit the filters to a sample of unit vectors. The sample affects cost, but not recall."""
        design_args = (sample.shape[1], num_vectors, min_cosine, recall, seed)
        plain = design_filters(*design_args)
        if not len(sample):
            return cls(min_cosine, plain)
        axis = normalize_rows(sample.sum(axis=0, keepdims=True))[0]
        median_projection = np.median(np.abs(sample @ axis))
        threshold = float(_min_orthogonal_cosine(median_projection, min_cosine))
        if median_projection**2 < _SIGNIFICANT_COSINE or threshold < _COSINE_FLOOR:
            return cls(min_cosine, plain)
        return cls(
            min_cosine,
            plain,
            axis,
            design_filters(*design_args, _COSINE_FLOOR, threshold),
        )

    def decode(self, units: np.ndarray) -> Decoded:
        indices = np.arange(len(units))
        if self.axis is None:
            cells, passes = self._plainly(units, indices)
            return Decoded(cells, np.zeros(len(units), bool), passes, passes[:, :0])
        projections = units @ self.axis
        thresholds = _min_orthogonal_cosine(projections, self.min_cosine)
        is_host = thresholds < _COSINE_FLOOR
        near_axis = indices[is_host]
        off_axis = indices[~is_host]
        residuals = normalize_rows(
            units[off_axis] - np.outer(projections[off_axis], self.axis)
        )

        cells = np.empty(len(units), np.int64)
        cells[near_axis], passes = self._plainly(units, near_axis)
        cells[off_axis], positions, filters = self.aside.decode(
            self._aside_codes, residuals, thresholds[off_axis]
        )
        max_host_angle = math.asin(
            math.sqrt((1 - self.min_cosine) / (1 - _COSINE_FLOOR))
        )
        may_match_host = (
            np.abs(projections[off_axis])
            >= math.cos(max_host_angle + math.acos(self.min_cosine)) - 1e-9
        )
        _, visits = self._plainly(units, off_axis[may_match_host])
        return Decoded(
            cells, is_host, np.hstack([passes, [off_axis[positions], filters]]), visits
        )

    def split(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's angle to the axis and its residual.

        Without an axis, the residual is the whole vector.
        """
        axis = np.zeros(units.shape[1]) if self.axis is None else self.axis
        projections = units @ axis
        residuals = units - np.outer(projections, axis)
        return np.arctan2(np.linalg.norm(residuals, axis=1), projections), residuals

    def _plainly(
        self, units: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells, positions, filters = self.plain.decode(self._plain_codes, units[indices])
        return cells, np.stack([indices[positions], filters])

    @cached_property
    def _plain_codes(self):
        return self.plain.codes()

    @cached_property
    def _aside_codes(self):
        return self.aside.codes()


def _min_orthogonal_cosine(projections: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the minimum residual cosine of linked vectors with these projections on the axis."""
    return 1 - (1 - min_cosine) / np.maximum(1 - projections**2, 1e-12)
