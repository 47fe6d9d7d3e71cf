"""K-Means centre initialization based on k-means|| (Bahmani et al., 2012).

A few passes over all points sample a fixed number of candidates and compute their weights. Initial
centres are then chosen from these candidates, so the cost of that step is independent of data size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skillatlas.clustering.points import Points, deterministic_uniform, nearest
from skillatlas.functions.vectors import (
    find_nearest_centres,
    squared_distances,
    squared_norms,
    sum_by_label,
)

CANDIDATES_PER_ROUND = 512
DISTANCE_SAMPLING_ROUNDS = 2


@dataclass(frozen=True)
class Candidates:
    """Weighted candidate centres that summarize the data, at most ``CANDIDATES_PER_ROUND`` per round."""

    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, points: Points, seed: int) -> "Candidates":
        """Sample candidates by weight, then by weighted squared distance so outliers are covered."""
        candidates, weights = points.top(
            col("weight") / deterministic_uniform(seed), CANDIDATES_PER_ROUND
        )
        for round_num in range(1, DISTANCE_SAMPLING_ROUNDS + 1):
            if len(candidates) == points.distinct:
                break
            cost = col("weight") * F.pow(nearest(candidates)["distance"], 2)
            new_candidates, new_weights = points.top(
                cost / deterministic_uniform(seed + round_num), CANDIDATES_PER_ROUND
            )
            candidates = np.vstack(
                [candidates, new_candidates.reshape(-1, candidates.shape[1])]
            )
            weights = np.concatenate([weights, new_weights])
        if len(candidates) == points.distinct:
            return cls(candidates, weights.astype(float))

        def sum_by_candidate(
            batch: np.ndarray, batch_weights: np.ndarray
        ) -> np.ndarray:
            labels, _ = find_nearest_centres(batch, candidates)
            return sum_by_label(
                np.c_[batch_weights, batch * batch_weights[:, None]],
                labels,
                len(candidates),
            )

        totals = points.add_up(
            sum_by_candidate, (len(candidates), 1 + candidates.shape[1])
        )
        totals = totals[totals[:, 0] > 0]
        return cls(totals[:, 1:] / totals[:, :1], totals[:, 0])

    def start(
        self, k: int, rng: np.random.Generator, max_iterations: int
    ) -> np.ndarray:
        """Return up to ``k`` initial centres: greedy k-means++, then Lloyd iterations on the candidates."""
        centres = self._spread(k, rng)
        weighted_points = np.c_[self.weights, self.places * self.weights[:, None]]
        labels = None
        for _ in range(max_iterations):
            previous_labels = labels
            labels = find_nearest_centres(self.places, centres)[0]
            if np.array_equal(previous_labels, labels):
                break
            totals = sum_by_label(weighted_points, labels, len(centres))
            is_nonempty = totals[:, 0] > 0
            centres[is_nonempty] = totals[is_nonempty, 1:] / totals[is_nonempty, :1]
        return centres

    def _spread(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Run greedy k-means++, taking the best of a few trials (Arthur and Vassilvitskii, 2007)."""
        num_candidates = len(self.places)
        centre_indices = [
            rng.choice(num_candidates, p=self.weights / self.weights.sum())
        ]
        min_sq_dists = squared_norms(self.places - self.places[centre_indices[0]])
        while (
            len(centre_indices) < k and (costs := min_sq_dists * self.weights).sum() > 0
        ):
            trial_indices = rng.choice(
                num_candidates, 2 + int(np.log(k)), p=costs / costs.sum()
            )
            trial_sq_dists = np.minimum(
                min_sq_dists, squared_distances(self.places[trial_indices], self.places)
            )
            centre_indices.append(
                trial_indices[
                    np.argmin((trial_sq_dists @ self.weights).astype(np.float32))
                ]
            )
            min_sq_dists = np.minimum(
                min_sq_dists,
                squared_norms(self.places - self.places[centre_indices[-1]]),
            )
        return self.places[centre_indices]
