"""Test the clustering algorithms against brute-force references on synthetic points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillatlas.clustering import employees, kmeans, mean_silhouette, silhouette
from skillatlas.clustering.density import dbscan
from skillatlas.clustering.kmeans import KMeansSettings, fit_from_centres, fit_kmeans
from skillatlas.clustering.model import SkillModel
from skillatlas.clustering.names import NameVectorizer, add_combined_features
from skillatlas.clustering.points import Points
from skillatlas.clustering.scaling import Scaler, standardize
from skillatlas.clustering.seeding import Candidates
from skillatlas.clustering.selection import (
    TRAINING_K_RANGE,
    choose_by_elbow,
    choose_by_silhouette,
    compute_inertia_curve,
    run_silhouette_sweep,
)
from skillatlas.schemas import PROFILE_SCHEMA
from skillatlas.sources.tables import create_local_df
from tests import laws
from tests.builders import make_input_df
from tests.compare import assert_rows, collect_rows
from tests.effort import effort


def make_points_df(spark, points, labels=None):
    labels = [None] * len(points) if labels is None else np.asarray(labels).tolist()
    rows = [
        (f"p{i:06}", point, label)
        for i, (point, label) in enumerate(
            zip(np.asarray(points, float).tolist(), labels)
        )
    ]
    df = create_local_df(
        spark, rows, "skill string, features array<double>, cluster_id bigint"
    )
    return df if labels and labels[0] is not None else df.drop("cluster_id")


def collect_column(df, column) -> list:
    return [value for _, value in sorted(collect_rows(df.select("skill", column)))]


def make_blobs(
    centres, points_per_blob: int, stddev: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.vstack(
        [
            rng.normal(centre, stddev, (points_per_blob, len(centre)))
            for centre in centres
        ]
    )


def test_z_scores_use_population_stddev(spark):
    years = [1.0, None, 3.0, None, 2.0]
    rows = [(f"s{i}", count, 0.1, years[i]) for i, count in enumerate([0, 1, 4, 6, 20])]
    profile_df = create_local_df(spark, rows, PROFILE_SCHEMA)
    scaler = Scaler.fit(profile_df)
    assert scaler.means == pytest.approx((6.2, 0.1, 2.0))
    assert scaler.deviations == pytest.approx((7.222188, 1.0, 0.4**0.5))
    assert collect_column(scaler.transform(profile_df), "z_proficiency") == [0.0] * 5
    assert_rows(
        standardize(profile_df.where("skill = 's1'")).select("features"),
        [([0.0, 0.0, 0.0],)],
    )


def test_name_tfidf_weights_are_smoothed_and_l2_normalized(spark):
    names = ["R", "Node.js", "CI/CD", "B2B Sales", "Café Sales", "C++"]
    profile_df = create_local_df(
        spark, [(name, 1, 1.0, 1.0) for name in names], PROFILE_SCHEMA
    )
    vectorizer = NameVectorizer.fit(profile_df)
    assert vectorizer.terms == ("b2b", "café", "cd", "ci", "js", "node", "sales")
    assert vectorizer.idf == pytest.approx((2.252763,) * 6 + (1.847298,))
    assert NameVectorizer.fit(profile_df, max_terms=2).terms == ("b2b", "sales")
    features = dict(
        collect_rows(
            add_combined_features(profile_df, text_weight=0.5).select(
                "skill", "features"
            )
        )
    )
    assert features["B2B Sales"] == pytest.approx(
        [0] * 3 + [0.773262 / 2] + [0] * 5 + [0.634086 / 2], abs=1e-6
    )
    assert features["R"] == [0] * 10
    no_terms_df = profile_df.where("skill = 'R'")
    assert_rows(
        NameVectorizer.fit(no_terms_df).term_weights(no_terms_df),
        [("R", None, None, 0.0)],
    )


def test_kmeans_handles_more_points_than_sampled_candidates(spark):
    """Fit a Gaussian blob, one point duplicated in a third of the rows, and outliers that need their own clusters."""
    points = np.vstack(
        [
            make_blobs([(0, 0, 0)], 6_000, 1),
            np.ones((3_000, 3)),
            [(400, 0, 0), (0, -300, 0)],
        ]
    )
    points_df = make_points_df(spark, points)
    labels_by_run = []
    for num_partitions in (1, 5):
        weighted_points = Points.of(points_df)
        repartitioned_df = weighted_points.frame.repartition(num_partitions)
        weighted_points = Points(
            repartitioned_df,
            weighted_points.distinct,
            weighted_points.total,
            num_partitions,
        )
        models = fit_kmeans(weighted_points, [3, 8])
        labels_by_run.append(
            [
                collect_column(model.transform(points_df), "cluster_id")
                for model in models.values()
            ]
        )
    assert labels_by_run[0] == labels_by_run[1]
    for (k, model), labels in zip(models.items(), labels_by_run[0]):
        laws.assert_good_kmeans(points, labels, k, np.array(model.centres)[labels])
        assert model.inertia == pytest.approx(laws.inertia(points, np.array(labels)))


def test_kmeans_caps_k_at_distinct_point_count(spark):
    model = fit_kmeans(Points.of(make_points_df(spark, [(5, 5), (1, 1), (5, 5)])), [4])[
        4
    ]
    assert (model.centres, model.inertia) == (((1.0, 1.0), (5.0, 5.0)), 0.0)


def test_extreme_outlier_does_not_collapse_other_points(spark):
    years = [1, 2, 5, 9, 14, 20, 30, 2_000_000_000]
    scaled_df = standardize(
        create_local_df(
            spark, [(f"s{y}", 1, 2.0, float(y)) for y in years], PROFILE_SCHEMA
        )
    )
    sweep = run_silhouette_sweep(Points.of(scaled_df), TRAINING_K_RANGE)
    assert list(sweep) == [3, 4, 5, 6, 7]
    for k, clustering in sweep.items():
        points, labels = zip(
            *collect_rows(clustering.label(scaled_df).select("features", "cluster_id"))
        )
        assert set(labels) == set(range(k))
        expected = laws.silhouettes(np.array(points), np.array(labels)).mean()
        assert clustering.silhouette == pytest.approx(expected, abs=1e-6)


def test_kmeans_restarts_share_passes_and_lowest_final_inertia_is_selected(
    spark, monkeypatch
):
    """The first initialization has already converged. The second starts far worse but ends with lower inertia."""
    initial_centres = iter([[[0.0], [1.0], [15.5]], [[-50.0], [60.0], [-40.0]]])
    monkeypatch.setattr(Candidates, "start", lambda *_: np.array(next(initial_centres)))
    runs_per_pass = []
    original_take_steps = kmeans._take_steps

    def spy_take_steps(points, runs, *args):
        runs_per_pass.append(len(runs))
        return original_take_steps(points, runs, *args)

    monkeypatch.setattr(kmeans, "_take_steps", spy_take_steps)
    points = Points.of(make_points_df(spark, [(0,), (1,), (10,), (11,), (20,), (21,)]))
    model = fit_kmeans(points, [3], KMeansSettings(starts=2))[3]
    assert (model.centres, runs_per_pass[0]) == (((0.5,), (10.5,), (20.5,)), 2)


def test_kmeans_reseeds_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        Candidates, "start", lambda *_: np.array([[0.0], [500.0], [900.0]])
    )
    model = fit_kmeans(
        Points.of(make_points_df(spark, [(0,), (1,), (10,), (30,)])),
        [3],
        KMeansSettings(starts=1),
    )[3]
    assert model.centres == ((0.5,), (10.0,), (30.0,))


def test_fit_from_centres_preserves_ids_and_breaks_ties_by_lowest_id(spark):
    points = Points.of(make_points_df(spark, [(0,), (2,), (4,)]))
    assert fit_from_centres(points, [(3,), (1,), (99,)]).centres == (
        (3.0,),
        (0.0,),
        (99.0,),
    )


def test_cluster_employees_groups_similar_scores(spark):
    scores = [(5, 4, 3, 5), (2, 1, 4, 1), (5, 5, 2, 4), (1, 2, 5, 1)]
    scores_df = make_input_df(
        spark,
        "employee_scores",
        [(f"e{i}", None, *row) for i, row in enumerate(scores)],
    )
    high_centre = [5.0, 4.5, 2.5, 4.5]
    low_centre = [1.5, 1.5, 4.5, 1.0]
    assert_rows(
        employees.cluster_employees(scores_df).select("employee_id", "centre"),
        [
            ("e0", high_centre),
            ("e1", low_centre),
            ("e2", high_centre),
            ("e3", low_centre),
        ],
    )


def test_k_selection_recovers_true_cluster_count(spark):
    points = Points.of(make_points_df(spark, make_blobs(20 * np.eye(4), 30, 0.5)))
    assert choose_by_silhouette(points).num_clusters == 4
    assert [entry.k for entry in compute_inertia_curve(points) if entry.is_elbow] == [4]


@pytest.mark.parametrize(
    "points, clusters",
    [([(1,)] * 9, 1), ([(1,), (2,), (3,)], 1), ([(1,), (2,), (3,), (3,)], 3)],
)
def test_k_selection_skips_infeasible_values(spark, points, clusters):
    clustering = choose_by_silhouette(Points.of(make_points_df(spark, points)))
    assert (clustering.num_clusters, clustering.silhouette is None) == (
        clusters,
        clusters == 1,
    )


def test_elbow_falls_back_to_smallest_k_on_short_curve(spark):
    clustering = choose_by_elbow(Points.of(make_points_df(spark, [(1,), (2,), (3,)])))
    assert (clustering.num_clusters, clustering.silhouette) == (3, 0.0)


def test_silhouettes_use_unsquared_distances(spark):
    scores_df = silhouette.compute_exact_silhouettes(
        make_points_df(spark, [(0,), (1,), (4,), (6,), (20,)], [0, 0, 1, 1, 2])
    )
    assert collect_column(scores_df, "silhouette") == pytest.approx(
        [0.8, 0.75, 3 / 7, 7 / 11, 0]
    )
    assert scores_df.first().mean_silhouette == pytest.approx(0.522987, abs=1e-6)
    single_cluster_df = silhouette.compute_exact_silhouettes(
        make_points_df(spark, [(0,), (1,)], [4, 4])
    )
    assert_rows(
        single_cluster_df, [("p000000", 4, None, None), ("p000001", 4, None, None)]
    )


def test_tiled_silhouettes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(silhouette, "PROBES_PER_TILE", 3)
    monkeypatch.setattr(silhouette, "POINTS_PER_TILE", 3)
    rng = np.random.default_rng(4)
    points = rng.integers(0, 3, (60, 2)) + 1000.1
    labels = rng.choice([-1, 7, 2**40], 60)
    scores_df = silhouette.compute_exact_silhouettes(
        make_points_df(spark, points, labels)
    )
    assert collect_column(scores_df, "silhouette") == pytest.approx(
        laws.silhouettes(points, labels), abs=1e-9
    )


def test_exact_silhouettes_do_not_shuffle_points_to_distant_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(silhouette, "PROBES_PER_TILE", 256)
    monkeypatch.setattr(silhouette, "POINTS_PER_TILE", 4_096)
    points = make_blobs([(0, 0), (3, 0), (0, 5), (9, 9), (20, 0)], 1_100, 1)
    labels = np.repeat(range(5), 1_100)
    with effort(spark) as metrics:
        scores = collect_rows(
            silhouette.compute_exact_silhouettes(make_points_df(spark, points, labels))
        )
    assert metrics.rows_shuffled < 20 * len(points)
    assert [score for _, _, score, _ in sorted(scores)] == pytest.approx(
        laws.silhouettes(points, labels), abs=1e-9
    )


def test_pruning_keeps_nearest_cluster_with_ties_duplicates_and_singletons(
    spark, monkeypatch
):
    monkeypatch.setattr(silhouette, "LARGE_CLUSTER_POINTS", 1)
    monkeypatch.setattr(silhouette, "PROBES_PER_TILE", 100)
    monkeypatch.setattr(silhouette, "POINTS_PER_TILE", 100)
    rng = np.random.default_rng(6)
    blob = rng.normal(size=(150, 3))
    duplicates = np.full((7, 3), 1000.1)
    clusters = [
        blob,
        blob,
        rng.normal(size=(300, 3)).round(),
        duplicates,
        duplicates[:3],
        blob[:1] + 9,
    ]
    points = np.vstack(clusters)
    labels = np.repeat([-1, 0, 7, 8, 9, 2**40], [len(cluster) for cluster in clusters])
    scores_df = silhouette.compute_exact_silhouettes(
        make_points_df(spark, points, labels)
    )
    assert collect_column(scores_df, "silhouette") == pytest.approx(
        laws.silhouettes(points, labels), abs=1e-9
    )


def test_sampled_silhouettes_are_accurate_and_deterministic(spark):
    points = np.vstack(
        [
            make_blobs([(0, 0), (3, 0)], 2_500, 1),
            np.full((2_000, 2), 1.2),
            make_blobs([(0, 4)], 40, 1),
        ]
    )
    labels = np.repeat([0, 1, 1, 2], [2_500, 2_500, 2_000, 40])
    points_df = make_points_df(spark, points, labels)
    expected = laws.silhouettes(points, labels)
    first_run, second_run = (
        sorted(
            collect_rows(
                silhouette.estimate_cluster_silhouettes(points_df, 3_000, 1_000)
            )
        )
        for _ in range(2)
    )
    assert first_run == second_run
    for cluster_id, size, estimate, overall_mean in first_run:
        assert size == (labels == cluster_id).sum()
        assert estimate == pytest.approx(
            expected[labels == cluster_id].mean(), abs=0.03
        )
        assert overall_mean == pytest.approx(expected.mean(), abs=0.01)


def test_mean_silhouette_accounts_for_all_points_in_large_input(spark, monkeypatch):
    """The initial reference sample is too small, so it must grow until the error is within tolerance."""
    monkeypatch.setattr(mean_silhouette, "REFERENCES", 64)
    points = np.vstack(
        [make_blobs([(0, 0), (3, 0)], 8_300, 1), np.full((400, 2), 1.2), [(90, 0)]]
    )
    points_df = make_points_df(spark, points)
    model = kmeans.KMeansModel(((0.0, 0.0), (3.0, 0.0), (90.0, 0.0)), 0.0)
    expected = laws.silhouettes(
        points, np.array(collect_column(model.transform(points_df), "cluster_id"))
    )
    single_cluster_model = kmeans.KMeansModel(((0.0, 0.0),), 0.0)
    estimates = mean_silhouette.estimate_mean_silhouettes(
        Points.of(points_df), [single_cluster_model, model]
    )
    assert [estimate.score for estimate in estimates] == [
        None,
        pytest.approx(expected.mean(), abs=0.01),
    ]
    assert (
        estimates[1].error <= 0.01 and 100 < estimates[1].references < len(points) / 2
    )


def make_points_with_name_features(count: int) -> np.ndarray:
    """Generate points with three z-scores (the first heavy-tailed) and two of fifty term weights set."""
    rng = np.random.default_rng(count)
    numeric_features = laws.z_scores(
        np.c_[rng.pareto(1.5, count), rng.normal(size=(count, 2))]
    )
    term_features = (rng.random((count, 50)).argsort(axis=1) < 2) / 2**0.5
    return np.c_[numeric_features, term_features]


def test_high_dimensional_silhouette_sample_size_is_stable_as_input_grows(spark):
    points = make_points_with_name_features(24_000)
    weighted_points = Points.of(make_points_df(spark, points))
    models = list(
        fit_kmeans(weighted_points, [3, 5, 7], KMeansSettings(starts=2)).values()
    )
    estimates = mean_silhouette.estimate_mean_silhouettes(weighted_points, models)
    labels = [
        laws.distances_to(points, np.array(m.centres)).argmin(axis=1) for m in models
    ]
    for estimate, expected in zip(estimates, laws.mean_silhouettes(points, labels)):
        assert abs(estimate.score - expected) <= estimate.error <= 0.01

    doubled_points = Points.of(
        make_points_df(
            spark, np.vstack([points, make_points_with_name_features(24_001)])
        )
    )
    doubled_input_sample_size = mean_silhouette.estimate_mean_silhouettes(
        doubled_points, models
    )[0].references
    coarse_sample_size = mean_silhouette.estimate_mean_silhouettes(
        weighted_points, models, max_error=0.04
    )[0].references
    assert (
        doubled_input_sample_size < 1.15 * estimates[0].references < 8_000
        and coarse_sample_size < 600
    )


def _make_adjacent_dense_cells() -> np.ndarray:
    """Build pairs of dense grid cells that connect, or narrowly fail to, only through non-extreme points."""
    left = [(0.01, 0.01), (0.3, 0.01), (0.01, 0.3), (0.29, 0.29), (0.1, 0.1)]
    pairs = []
    for x_offset, nearest in [(0.0, 0.64), (10 * 0.5 / 2**0.5, 0.66)]:
        right = [
            (0.7, 0.7),
            (nearest - 0.005, 0.7),
            (0.7, nearest - 0.005),
            (nearest, nearest),
            (0.69, 0.69),
        ]
        pairs.append(np.array(left + right) + (x_offset, 0))
    return np.vstack(pairs)


POINT_LAYOUTS = {
    "clouds": np.vstack(
        [make_blobs([(0, 0, 0), (3, 0, 0), (0, 9, 0)], 250, 0.7), np.zeros((300, 3))]
    ),
    "exact radius": np.array(
        [[0.0]] * 3 + [[0.5], [1.0], [1.5], [2.0]] + [[2.5]] * 3 + [[-0.0], [7.0]]
    ),
    "facing cells": _make_adjacent_dense_cells(),
    "only noise": np.array([[0.0, 0.0], [5.0, 5.0]]),
}


@pytest.mark.parametrize("layout", POINT_LAYOUTS)
def test_dbscan_matches_flood_fill_reference(spark, layout):
    rows = sorted(collect_rows(dbscan(make_points_df(spark, POINT_LAYOUTS[layout]))))
    assert [row[1:] for row in rows] == laws.dbscan(POINT_LAYOUTS[layout], 0.5, 5)


def test_interrupted_save_preserves_previous_model(spark, tmp_path):
    old_model, new_model = (
        SkillModel(Scaler((mean,), (1.0,)), kmeans.KMeansModel(((mean,),), 0.0))
        for mean in (1.0, 2.0)
    )
    old_model.save(spark, str(tmp_path))
    new_model.save(spark, str(tmp_path))
    max(tmp_path.glob("v*/_SUCCESS")).unlink()
    assert SkillModel.load(spark, str(tmp_path)) == old_model
    new_model.save(spark, str(tmp_path))
    assert SkillModel.load(spark, str(tmp_path)) == new_model


def test_model_save_load_round_trip(spark, tmp_path):
    profile_df = create_local_df(
        spark, [(f"Café {n}", n * n, n / 7, None) for n in range(12)], PROFILE_SCHEMA
    )
    fitted = SkillModel.fit(profile_df, 3)
    model = SkillModel(
        fitted.scaler, fitted.clustering_model, NameVectorizer.fit(profile_df)
    )
    model.save(spark, str(tmp_path))
    assert SkillModel.load(spark, str(tmp_path)) == model
    scored_df = model.transform(
        create_local_df(spark, [("NEW", 1, 1.0, 4.0)], PROFILE_SCHEMA)
    )
    assert_rows(scored_df.select("z_experience", F.size("centre")), [(4.0, 3)])
    with pytest.raises(FileNotFoundError):
        SkillModel.load(spark, str(tmp_path / "elsewhere"))
