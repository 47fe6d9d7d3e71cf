"""512-bit sign sketches (Charikar, 2002) for pruning false-positive candidate pairs.

Each bit records which side of a random hyperplane a vector lies on, so two vectors differ in a bit
with probability equal to their angle divided by π. The Hamming distance takes a few instructions
inside a join, whereas an exact cosine would require fetching both vectors.

Vectors concentrated around one axis would agree in most bits. Each vector is therefore described
by its polar angle to that axis and by the sketch of its orthogonal component. Without an axis,
every polar angle is π/2.
"""

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    bit_and,
    bit_count,
    bit_or,
    col,
    cos,
    greatest,
    lit,
    sin,
    sqrt,
    struct,
)

from skillatlas.llm.product_codes import spread

SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS

# Tolerance well above the floating-point error of a cosine.
_EPSILON = 1e-9


def sketch(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return each vector's sign sketch as ``SKETCH_WORDS`` signed 64-bit integers.

    High-dimensional vectors use Hadamard transforms instead of a projection matrix.
    """
    dimension = vectors.shape[1]
    if dimension < SKETCH_BITS:
        projections = vectors @ np.random.default_rng(
            [seed, SKETCH_BITS]
        ).standard_normal((dimension, SKETCH_BITS))
    else:
        projections = spread(vectors, seed + 1)[:, :SKETCH_BITS]
    return np.ascontiguousarray(np.packbits(projections > 0, axis=1)).view("<i8")


def outline(sketch_column: str, angle_column: str) -> Column:
    """Aggregate a group of vectors into a summary struct, which is lossless for a single vector.

    The struct holds the bitwise AND of the sketches, the number of bits on which they disagree
    (``slack``), the range of polar angles and the smallest orthogonal component norm (``aside``).
    """
    words = [col(sketch_column)[i] for i in range(SKETCH_WORDS)]
    differing_bits = [
        bit_count(bit_or(word).bitwiseXOR(bit_and(word))) for word in words
    ]
    return struct(
        *[bit_and(word).alias(f"word_{i}") for i, word in enumerate(words)],
        sum(differing_bits).alias("slack"),
        F.min(angle_column).alias("low"),
        F.max(angle_column).alias("high"),
        F.min(sin(angle_column)).alias("aside"),
    )


def is_candidate_pair(
    summary_a: str, summary_b: str, min_cosine: float, miss_rate: float
) -> Column:
    """Return whether two groups need exact verification.

    A true match is rejected with probability at most ``miss_rate``. By the spherical law of
    cosines, the polar angles of two matching vectors bound the angle between their orthogonal
    components, and hence the Hamming distance between their sketches.
    """
    a, b = col(summary_a), col(summary_b)
    angle_gap = greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0))
    cosine_margin = cos(angle_gap) - (min_cosine - _EPSILON)
    min_orthogonal_cosine = 1 - cosine_margin / greatest(
        a["aside"] * b["aside"], lit(_EPSILON**2)
    )
    hamming_distance = sum(
        bit_count(a[f"word_{n}"].bitwiseXOR(b[f"word_{n}"]))
        for n in range(SKETCH_WORDS)
    )
    return (cosine_margin >= 0) & (
        hamming_distance - a["slack"] - b["slack"]
        <= max_hamming_distance(min_orthogonal_cosine, miss_rate)
    )


def max_hamming_distance(cosine: Column, miss_rate: float) -> Column:
    """Return the distance that a pair at ``cosine`` exceeds with probability at most ``miss_rate``.

    This is the binomial quantile from the Cornish-Fisher expansion, assuming worst-case skewness.
    """
    z = -NormalDist().inv_cdf(miss_rate)
    mismatch_prob = acos(greatest(cosine, lit(-1.0))) / math.pi
    return (
        SKETCH_BITS * mismatch_prob
        + z * sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        + (z * z / 6 + 1)
    )
