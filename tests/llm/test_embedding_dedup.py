import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from skillatlas.llm import embedding_dedup, queries
from skillatlas.llm.embedding_dedup import find_near_duplicate_vectors
from skillatlas.llm.filter_banks import FilterBank
from skillatlas.llm.product_codes import (
    ProductCode,
    design_filters,
    spread,
    normalize_rows,
)
from skillatlas.llm.sign_sketches import (
    SKETCH_BITS,
    is_candidate_pair,
    outline,
    sketch,
    max_hamming_distance,
)
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import label_connected_components, with_conflicting_columns
from tests.llm.plain import measure_peak_memory

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors_at_cosine(unit_vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids: list, vectors: np.ndarray) -> list[tuple]:
    unit_vectors = normalize_rows(np.asarray(vectors, float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    labels = label_connected_components(len(ids), np.argwhere(adjacency).tolist(), ids)
    return [
        (i, int(n), label, i == label)
        for i, n, label in zip(ids, adjacency.sum(axis=1), labels)
    ]


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode(12, 18, rng)
    scores = code.scores(normalize_rows(rng.standard_normal((5, 12))))
    all_scores = sum(np.ix_(*scores[:, 0]), start=0.0).ravel()
    vector_indices, directions = code.list_decode(scores, 0.8)
    assert (
        sorted(directions[vector_indices == 0])
        == np.flatnonzero(all_scores >= 0.8).tolist()
        != []
    )
    assert code.nearest(scores)[0] == all_scores.argmax()


@pytest.mark.parametrize(
    "dimension, count", [(64, 50_000), (3, 100), (256, 1_000), (4_096, 1_000)]
)
def test_filters_meet_target_recall_at_similarity_threshold(dimension, count):
    rng = np.random.default_rng(1)
    filters = design_filters(dimension, count, 0.9, 0.99, seed=0)
    left = normalize_rows(rng.standard_normal((800, dimension)))
    filter_hits = [
        set(
            zip(
                *(
                    array.tolist()
                    for array in filters.decode(filters.codes(), vectors)[1:]
                )
            )
        )
        for vectors in (left, make_vectors_at_cosine(left, 0.9, rng))
    ]
    assert len({index for index, _ in filter_hits[0] & filter_hits[1]}) >= 0.975 * len(
        left
    )


def test_high_dimensional_vectors_preserve_angles_and_use_bounded_memory():
    sparse = normalize_rows(np.eye(64, 3_000) + np.eye(64, 3_000, 1))
    rotated = spread(sparse, seed=0)
    assert (
        rotated @ rotated.T == pytest.approx(sparse @ sparse.T)
        and np.abs(rotated).max() < 0.1
    )
    filters = design_filters(3_000, 10**6, 0.9, 0.99, seed=0)
    assert measure_peak_memory(lambda: filters.decode(filters.codes(), sparse)) < 80e6


def make_correlated_vectors(count: int, rng) -> np.ndarray:
    """Generate unit vectors with a mean cosine similarity of 0.7, so near-duplicates are rare."""
    return normalize_rows(
        rng.normal(np.eye(1, 64) * 0.7**0.5, (0.3 / 64) ** 0.5, (count, 64))
    )


def test_correlated_vectors_have_low_collision_rate():
    def count_hits_and_collisions(count: int) -> np.ndarray:
        vectors = make_correlated_vectors(count, np.random.default_rng(count))
        bank = FilterBank.fit(vectors[:1_000], count, 0.9, 0.99, seed=0)
        filter_hits = np.hstack(
            [bank.decode(batch).passes[1] for batch in np.split(vectors, count // 250)]
        )
        bucket_sizes = np.unique(filter_hits, return_counts=True)[1]
        return np.array(
            [len(filter_hits), (bucket_sizes * (bucket_sizes - 1)).sum() / 2]
        )

    small_counts = count_hits_and_collisions(2_000)
    large_counts = count_hits_and_collisions(8_000)
    assert small_counts[1] < 0.02 * math.comb(2_000, 2) and large_counts[
        1
    ] < 0.01 * math.comb(8_000, 2)
    assert large_counts.sum() < 4**1.4 * small_counts.sum()


@pytest.mark.parametrize("dimension", [64, 512, 1_500])
@pytest.mark.parametrize("cosine", [0.3, 0.9])
def test_sketch_hamming_distance_is_proportional_to_angle(dimension, cosine):
    rng = np.random.default_rng(6)
    sparse = np.eye(dimension)[rng.integers(dimension, size=500)]
    left = np.vstack([sparse, normalize_rows(rng.standard_normal((500, dimension)))])
    differing_bits = sketch(left, 0) ^ sketch(
        make_vectors_at_cosine(left, cosine, rng), 0
    )
    hamming_distances = np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)
    flip_prob = math.acos(cosine) / math.pi
    assert hamming_distances.mean() == pytest.approx(SKETCH_BITS * flip_prob, abs=2)
    assert hamming_distances.std() < 1.1 * math.sqrt(
        SKETCH_BITS * flip_prob * (1 - flip_prob)
    )


def test_max_hamming_distance_is_just_above_binomial_quantile(spark):
    def binomial_tail(bits: float, p: float) -> float:
        tail = range(math.floor(bits) + 1, SKETCH_BITS + 1)
        return sum(
            math.comb(SKETCH_BITS, k) * p**k * (1 - p) ** (SKETCH_BITS - k)
            for k in tail
        )

    rows = [(cosine,) for cosine in (-7.0, -0.9, 0.0, 0.3, 0.67, 0.9, 0.99, 0.9999)]
    cosines_df = create_local_df(spark, rows, "cosine double")
    for cosine, bits in collect_rows(
        cosines_df.select("cosine", max_hamming_distance(col("cosine"), 0.0005))
    ):
        flip_prob = math.acos(max(cosine, -1)) / math.pi
        assert (
            binomial_tail(bits, flip_prob)
            <= 0.0005
            < binomial_tail(bits - 6, flip_prob)
        )


def test_candidate_filter_retains_near_duplicate_groups_at_any_angle_to_axis(spark):
    rng = np.random.default_rng(7)
    axis = np.eye(1, 64)
    outliers = [
        make_vectors_at_cosine(axis, cosine, rng)
        for cosine in (1, -1, 0.99, 0.93, 0, -0.8)
    ]
    base_vectors = np.vstack([make_correlated_vectors(60, rng), *outliers])
    base_vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors, 0.9001, rng)]
    )
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:20], 0.999, rng)]
    )
    group_ids = np.append(np.arange(len(base_vectors)), np.arange(20))
    tilts, residuals = FilterBank(0.9, None, axis[0]).split(vectors)
    rows = list(zip(group_ids.tolist(), sketch(residuals, 0).tolist(), tilts.tolist()))
    members_df = create_local_df(
        spark, rows, "owner int, sketch array<bigint>, tilt double"
    )
    summaries_df = members_df.groupBy("owner").agg(outline("sketch", "tilt"))
    join_condition = is_candidate_pair("of_a", "of_b", 0.9, 1e-5)
    pairs_df = summaries_df.toDF("a", "of_a").join(
        summaries_df.toDF("b", "of_b"), join_condition
    )
    candidate_pairs = set(collect_rows(pairs_df.select("a", "b")))
    assert {
        *map(tuple, group_ids[np.argwhere(vectors @ vectors.T >= 0.9)].tolist())
    } <= candidate_pairs
    assert len(candidate_pairs) < len(base_vectors) ** 2 / 5


def test_candidate_count_scales_with_true_matches_not_random_collisions(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = embedding_dedup._verify

    def verify_spy(members, groups, pairs, min_cosine):
        candidate_counts.append(pairs.count())
        return original_verify(members, groups, pairs, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_verify", verify_spy)
    rng = np.random.default_rng(8)
    base_vectors = make_correlated_vectors(3_800, rng)
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:200], 0.9001, rng)]
    )
    df = create_local_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    detected_df = find_near_duplicate_vectors(df).where(
        "vec_id >= 3800 and n_links > 0"
    )
    assert detected_df.count() >= 194 and candidate_counts[0] < len(vectors)


def test_finds_injected_duplicates_at_any_angle_to_shared_direction(spark):
    rng = np.random.default_rng(5)
    axis = np.repeat(np.eye(1, 64), 12, axis=0)
    outliers = [
        make_vectors_at_cosine(axis, cosine, rng)
        for cosine in (-1, -0.92, 0, 0.92, 0.94)
    ]
    base_vectors = np.vstack([make_correlated_vectors(500, rng), axis[:1], *outliers])
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[300:], 0.9001, rng)]
    )
    df = create_local_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    actual_counts = np.array(sorted(collect_rows(find_near_duplicate_vectors(df))))[
        :, 1
    ]
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual_counts <= expected_counts).all()
    for subset in (
        slice(500),
        slice(500, len(base_vectors)),
        slice(len(base_vectors), None),
    ):
        assert actual_counts[subset].sum() >= 0.97 * expected_counts[subset].sum() > 0


def test_small_set_of_high_dimensional_vectors_is_compared_directly(spark):
    rows = [(0, [1.0] * 50_000), (1, [2.0] * 50_000), (2, [1.0, -1.0] * 25_000)]
    result_df = find_near_duplicate_vectors(
        create_local_df(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert_rows(result_df, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_dense_clusters_chains_and_near_misses_match_brute_force(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_SIZE", 16)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((60, 64)))
    chain = list(
        itertools.accumulate(
            range(12),
            lambda v, _: make_vectors_at_cosine(v, 0.95, rng),
            initial=base_vectors[:1],
        )
    )
    vectors = np.vstack(
        [
            base_vectors[1:],
            *chain,
            make_vectors_at_cosine(
                np.repeat(base_vectors[1:2], 300, axis=0), 0.997, rng
            ),
            make_vectors_at_cosine(np.repeat(base_vectors[1:2], 10, axis=0), 0.97, rng),
            np.repeat(base_vectors[2:3], 40, axis=0) * 7,
            make_vectors_at_cosine(base_vectors[10:30], 0.899, rng),
            make_vectors_at_cosine(base_vectors[30:50], 0.93, rng),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    df = create_local_df(spark, list(zip(ids, vectors.tolist())), EMBEDDINGS_SCHEMA)
    assert_rows(
        find_near_duplicate_vectors(df, recall=0.9999), brute_force_dedup(ids, vectors)
    )


def test_dense_cluster_is_counted_without_materializing_pairs(spark):
    """The cluster's 12,000 vectors form 72 million near-duplicate pairs."""
    rng = np.random.default_rng(3)
    vectors = make_vectors_at_cosine(
        np.repeat(normalize_rows(rng.standard_normal((1, 32))), 12_000, axis=0),
        0.999,
        rng,
    )
    result_df = find_near_duplicate_vectors(
        create_local_df(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    )
    assert_rows(
        result_df.groupBy("n_links", "component_id").count(), [(11_999, 0, 12_000)]
    )


def test_handles_edge_case_vectors_and_ids(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = list(enumerate(unmatched_vectors, 10)) + [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (None, [1e300, 1e298]),
        (None, [0.0, -1e-300]),
        (7, [2.0]),
        (8, [3.0]),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert_rows(
        result_df,
        [(i, 0, i, True) for i in range(10, 18)]
        + [(5, 2, 5, True)] * 2
        + [
            (None, 2, 5, False),
            (None, 0, None, True),
            (7, 1, 7, True),
            (8, 1, 7, False),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            find_near_duplicate_vectors(create_local_df(spark, [], EMBEDDINGS_SCHEMA))
        )
        == []
    )


def test_embedding_duplicates_match_brute_force_on_sample_data(
    spark, sample_dir, sample
):
    ids, vectors = zip(
        *[(row["vec_id"], row["embedding"]) for row in sample("embeddings")]
    )
    assert_rows(
        queries.embedding_duplicates(spark, sample_dir),
        brute_force_dedup(list(ids), vectors),
    )
