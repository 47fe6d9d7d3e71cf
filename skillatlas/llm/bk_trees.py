"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched in bulk."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skillatlas.llm.arrays import expand_counts

_NUM_DISTANCES = 65

# Search batches that would visit more nodes than this are split to bound memory usage.
MAX_VISITS_PER_BATCH = 1 << 16


class BKTree(NamedTuple):
    """A BK-tree stored in flat arrays. Node ``i`` holds ``fingerprints[i]``; node 0 is the root.

    Each non-root node has an entry in the sorted ``edges``: its parent's index times 65 plus its
    Hamming distance to that parent. No two children of a node have the same distance.
    """

    fingerprints: np.ndarray
    edges: np.ndarray


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> BKTree:
    """Build the tree level by level. The first fingerprint mapped to an edge becomes its child."""
    levels = [fingerprints[:1]]
    edges = [np.empty(0, np.int64)]
    num_nodes = 1
    remaining = fingerprints[1:]
    edge_keys = hamming_distance(remaining, levels[0])
    while len(remaining):
        new_edges, first_indices, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(new_edges)
        levels.append(remaining[first_indices])
        edge_keys = (num_nodes + inverse) * _NUM_DISTANCES + hamming_distance(
            remaining, levels[-1][inverse]
        )
        edge_keys = np.delete(edge_keys, first_indices)
        remaining = np.delete(remaining, first_indices)
        num_nodes += len(new_edges)
    return BKTree(np.concatenate(levels), np.concatenate(edges))


def visits(
    tree: BKTree, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (probe, node, distance) for each node visited by a ``radius`` search.

    By the triangle inequality, a subtree can contain a match only if its edge's distance is within
    ``radius`` of the probe's distance to the parent. All other subtrees are pruned.
    """
    edge_offsets = np.zeros(len(tree.fingerprints) * _NUM_DISTANCES + 1, np.int32)
    edge_offsets[tree.edges + 1] = 1
    np.cumsum(edge_offsets, out=edge_offsets)
    all_probes = np.arange(len(fingerprints) if len(tree.fingerprints) else 0)
    stack = [(all_probes, np.zeros_like(all_probes))]
    while stack:
        probes, nodes = stack.pop()
        if len(probes) > MAX_VISITS_PER_BATCH:
            stack += zip(np.array_split(probes, 2), np.array_split(nodes, 2))
        elif len(probes):
            distance = hamming_distance(fingerprints[probes], tree.fingerprints[nodes])
            yield probes, nodes, distance
            start = edge_offsets[
                nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            end = edge_offsets[
                nodes * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            ]
            parents, child_offsets = expand_counts(end - start)
            stack.append((probes[parents], 1 + start[parents] + child_offsets))


def search_tree(
    tree: BKTree, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, node) for each node within Hamming distance ``radius`` of a probe."""
    for probes, nodes, distance in visits(tree, fingerprints, radius):
        yield probes[distance <= radius], nodes[distance <= radius]
