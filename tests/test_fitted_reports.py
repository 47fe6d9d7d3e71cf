"""Test invariants of reports with multiple valid outputs on sample, edge-case and empty data."""

from collections import defaultdict

import numpy as np
import pytest

from skillatlas.jobs.clustering import Results, backfill_clustering
from skillatlas.queries import (
    clustering,
    clustering_sql,
    gaps,
    history,
    inputs,
    profiles,
    similarity,
    topics,
    topics_sql,
)
from skillatlas.queries.inputs_sql import (
    CLEAN_CTE,
    HISTORY_CTE,
    PROFILE_AGGREGATES,
    PROFILE_CTE,
)
from tests import laws
from tests.compare import assert_rows, assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def vectors_by_skill(rows) -> dict[str, np.ndarray]:
    return {skill: np.array(values, dtype=float).ravel() for skill, *values in rows}


def standardize_profile(
    profile: dict, training_profile: dict | None = None
) -> dict[str, np.ndarray]:
    matrix, training_matrix = (
        np.array(list(vectors.values()))
        for vectors in (profile, training_profile or profile)
    )
    return dict(zip(profile, laws.z_scores(matrix, training_matrix)))


def load_profile(data_dir: str) -> dict[str, np.ndarray]:
    return vectors_by_skill(
        fetch_sql_rows(data_dir, f"WITH {PROFILE_CTE} SELECT * FROM profile")
    )


def load_profiles_by_date(data_dir: str) -> dict:
    query = f"""
        WITH {HISTORY_CTE}
        SELECT snapshot_date, skill, {PROFILE_AGGREGATES} FROM history GROUP BY ALL ORDER BY snapshot_date"""
    rows_by_date = defaultdict(list)
    for snapshot_date, *row in fetch_sql_rows(data_dir, query):
        rows_by_date[snapshot_date].append(row)
    return {
        snapshot_date: vectors_by_skill(rows)
        for snapshot_date, rows in rows_by_date.items()
    }


def assert_good_clustering(rows, points: dict, k_range) -> None:
    """Validate clustering ``rows``, which must have skill, cluster_id, num_clusters and silhouette_score."""
    assert sorted(row.skill for row in rows) == sorted(points)
    ((k, score),) = {(row.num_clusters, row.silhouette_score) for row in rows}
    matrix = np.array([points[row.skill] for row in rows])
    labels = np.array([row.cluster_id for row in rows])
    assert k in k_range
    laws.assert_good_kmeans(matrix, labels, k)
    assert score == pytest.approx(laws.silhouettes(matrix, labels).mean(), abs=1e-6)


def test_kmeans_fit_produces_five_skill_clusters(spark, data_dir):
    points = standardize_profile(load_profile(data_dir))
    rows = clustering.kmeans_fit(spark, data_dir).collect()
    matrix = np.array([points[row.skill] for row in rows])
    centres = np.array([row.centre for row in rows])
    assert len(rows) == len(points)
    laws.assert_good_kmeans(matrix, [row.cluster_id for row in rows], 5, centres)
    assert [row.distance for row in rows] == pytest.approx(
        np.linalg.norm(matrix - centres, axis=1)
    )


def test_clustering_job_selects_k_with_best_silhouette(spark, data_dir):
    profile = load_profile(data_dir)
    rows = clustering.skill_clustering_job(spark, data_dir).collect()
    assert_good_clustering(rows, standardize_profile(profile), range(3, 8))
    for row in rows:
        assert np.array(row[1:4], dtype=float) == pytest.approx(
            profile[row.skill], nan_ok=True
        )
    candidates = clustering.select_k(spark, data_dir).collect()
    best = max(candidates, key=lambda row: row.silhouette_score)
    assert [row.k for row in candidates] == [3, 4, 5, 6, 7]
    assert (
        [row.k for row in candidates if row.is_best]
        == [best.k]
        == [rows[0].num_clusters]
    )


def test_stored_statistics_cover_every_skill(spark, odd_dir):
    profile = load_profile(odd_dir)
    stats = clustering.results_csv_sink(spark, odd_dir).collect()
    assert sum(row.num_skills for row in stats) == len(profile)
    assert sum(row.total_employees for row in stats) == sum(
        metrics[0] for metrics in profile.values()
    )


def test_summary_and_dashboard_kpis_are_consistent(spark, odd_dir):
    summary = clustering.summary_json_sink(spark, odd_dir).first()
    ((num_skills, _, num_employees, mean),) = fetch_sql_rows(
        odd_dir, topics_sql.KPI_TILES
    )
    kpis = collect_rows(clustering.dashboard_kpis(spark, odd_dir))
    assert summary.num_skills == num_skills
    assert kpis == [(num_skills, summary.num_clusters, num_employees, mean)]


def test_saved_centres_match_unscaled_cluster_means(spark, odd_dir):
    profile = load_profile(odd_dir)
    vectors_by_cluster = defaultdict(list)
    feature_means = np.nanmean(list(profile.values()), axis=0)
    for row in clustering.kmeans_fit(spark, odd_dir).collect():
        vectors_by_cluster[row.cluster_id].append(
            np.where(np.isnan(profile[row.skill]), feature_means, profile[row.skill])
        )
    expected = [
        (cluster_id, *np.mean(vectors, axis=0).tolist())
        for cluster_id, vectors in vectors_by_cluster.items()
    ]
    assert_same_rows(collect_rows(clustering.model_save(spark, odd_dir)), expected)


def test_elbow_has_largest_second_difference(spark, data_dir):
    matrix = np.array(list(standardize_profile(load_profile(data_dir)).values()))
    rows = clustering.elbow_curve(spark, data_dir).collect()
    second_differences = np.diff([row.inertia for row in rows], 2)
    assert [row.k for row in rows] == list(range(3, 10))
    assert [row.second_difference for row in rows] == pytest.approx(
        [None, *second_differences, None]
    )
    assert [row.k for row in rows if row.is_elbow] == [4 + second_differences.argmax()]
    assert all(row.inertia <= 1.25 * laws.lowest_inertia(matrix, row.k) for row in rows)


def test_text_and_combined_features_produce_valid_clusters(spark, data_dir):
    combined_features = vectors_by_skill(
        fetch_sql_rows(data_dir, clustering_sql.COMBINED_FEATURES)
    )
    text_features = {
        skill: vector[3:].round(12) for skill, vector in combined_features.items()
    }
    assert_good_clustering(
        clustering.skill_text_clusters(spark, data_dir).collect(),
        text_features,
        range(4, 9),
    )
    assert_good_clustering(
        clustering.combined_feature_clusters(spark, data_dir).collect(),
        combined_features,
        range(3, 10),
    )


def test_model_score_uses_scaler_fitted_on_latest_snapshot(spark, data_dir):
    training_profile = list(load_profiles_by_date(data_dir).values())[-1]
    points = standardize_profile(load_profile(data_dir), training_profile)
    rows = clustering.model_score(spark, data_dir).collect()
    centres = np.array(list({row.cluster_id: row.centre for row in rows}.values()))
    assert len(rows) == len(points)
    for row in rows:
        assert row[1:4] == pytest.approx(tuple(points[row.skill]), abs=1e-8)
        assert row.distance == pytest.approx(
            np.linalg.norm(points[row.skill] - row.centre), abs=1e-8
        )
        assert (
            row.distance
            <= np.linalg.norm(centres - points[row.skill], axis=1).min() + 1e-8
        )


def test_cluster_drift_applies_same_model_to_all_snapshots(spark, data_dir):
    profiles_by_date = load_profiles_by_date(data_dir)
    rows = clustering.cluster_drift(spark, data_dir).collect()
    dates = list(profiles_by_date)
    points = {
        snapshot_date: standardize_profile(profile, profiles_by_date[dates[0]])
        for snapshot_date, profile in profiles_by_date.items()
    }
    baseline_rows = [row for row in rows if row.snapshot_date == dates[0]]
    matrix = [points[dates[0]][row.skill] for row in baseline_rows]
    laws.assert_good_kmeans(
        matrix,
        [row.cluster_id for row in baseline_rows],
        5,
        [row.centre for row in baseline_rows],
    )

    centres = np.array(
        list({row.cluster_id: row.centre for row in baseline_rows}.values())
    )
    assignments = {(row.snapshot_date, row.skill): row.cluster_id for row in rows}
    previous_dates = dict(zip(dates[1:], dates))
    assert len(rows) == len(assignments) == sum(map(len, profiles_by_date.values()))
    for row in rows:
        point = points[row.snapshot_date][row.skill]
        assert (
            np.linalg.norm(point - row.centre)
            <= np.linalg.norm(centres - point, axis=1).min() + 1e-8
        )
        assert row.previous_cluster_id == assignments.get(
            (previous_dates.get(row.snapshot_date), row.skill)
        )
        assert row.moved == (row.previous_cluster_id not in (None, row.cluster_id))


def test_cluster_table_is_built_from_latest_upload(spark, data_dir):
    profile = list(load_profiles_by_date(data_dir).values())[-1]
    points = standardize_profile(profile)
    rows = clustering.upload_to_cluster_table(spark, data_dir).collect()
    labels = [row.skill_cluster_id for row in rows]
    assert_same_rows(
        [(row.skill_name, *row[3:]) for row in rows],
        [
            (skill, int(metrics[0]), float(metrics[1]))
            for skill, metrics in profile.items()
        ],
    )
    laws.assert_good_kmeans(
        [points[row.skill_name] for row in rows], labels, max(labels) + 1
    )
    ranked_rows = sorted(rows, key=lambda row: (-row.employee_count, row.skill_name))
    for row in rows:
        cluster_skills = [
            other.skill_name
            for other in ranked_rows
            if other.skill_cluster_id == row.skill_cluster_id
        ]
        assert row.cluster_label == " / ".join(cluster_skills[:3])


def test_backfill_produces_valid_clustering_per_snapshot(spark, odd_dir, tmp_path):
    runs = backfill_clustering(inputs.history(spark, odd_dir), str(tmp_path)).collect()
    profiles_by_run_stamp = {
        f"{snapshot_date.isoformat().replace('-', '')}_000000": profile
        for snapshot_date, profile in load_profiles_by_date(odd_dir).items()
    }
    assert {run.run_stamp: run.num_skills for run in runs} == {
        s: len(p) for s, p in profiles_by_run_stamp.items()
    }
    for run in runs:
        profile = profiles_by_run_stamp[run.run_stamp]
        assignments_df = Results(spark, str(tmp_path)).assignments(run.run_stamp)
        cluster_by_skill = dict(
            collect_rows(assignments_df.select("skill", "cluster_id"))
        )
        points = laws.z_scores(np.array(list(profile.values())))
        labels = np.array([cluster_by_skill[skill] for skill in profile])
        assert 3 <= run.num_clusters <= 7
        laws.assert_good_kmeans(points, labels, run.num_clusters)
        assert run.silhouette_score == pytest.approx(
            laws.silhouettes(points, labels).mean(), abs=0.01
        )


def test_redeployment_plan_is_feasible_and_maximal(spark, sample_dir):
    skills_by_employee = defaultdict(dict)
    query = f"WITH {CLEAN_CTE} SELECT employee_id, skill, department, proficiency_score FROM clean"
    for employee, skill, *skill_info in fetch_sql_rows(sample_dir, query):
        skills_by_employee[employee][skill] = tuple(skill_info)
    gap_rows = gaps.department_gap_analysis(spark, sample_dir).collect()
    vacancies = {(row.department, row.skill): row.gap for row in gap_rows}
    surplus = {
        (row.department, row.skill): max(row.current - row.required, 0)
        for row in gap_rows
    }

    def can_move(skill_info: dict, skill: str, target_dept: str) -> bool:
        has_surplus = all(
            surplus.get((source_dept, held_skill), 1) > 0
            for held_skill, (source_dept, _) in skill_info.items()
        )
        is_outside_target = all(
            source_dept != target_dept for source_dept, _ in skill_info.values()
        )
        return (
            vacancies[target_dept, skill] > 0
            and skill in skill_info
            and has_surplus
            and is_outside_target
        )

    moves = collect_rows(gaps.redeployment_plan(spark, sample_dir))
    for employee, skill, source_dept, target_dept, score in moves:
        skill_info = skills_by_employee.pop(employee)
        assert can_move(skill_info, skill, target_dept) and skill_info[skill] == (
            source_dept,
            score,
        )
        vacancies[target_dept, skill] -= 1
        for vacated_key in {
            (source_dept, held_skill)
            for held_skill, (source_dept, _) in skill_info.items()
        } & surplus.keys():
            surplus[vacated_key] -= 1
    assert moves and not any(
        can_move(skill_info, skill, target_dept)
        for target_dept, skill in vacancies
        for skill_info in skills_by_employee.values()
    )


def test_assessed_employees_form_two_clusters(spark, data_dir):
    rows = clustering.cluster_employees(spark, data_dir).collect()
    assert_same_rows(
        [tuple(row[:6]) for row in rows],
        fetch_sql_rows(data_dir, "FROM employee_scores"),
    )
    points = [[score or 0 for score in row[2:6]] for row in rows]
    laws.assert_good_kmeans(
        points, [row.cluster_id for row in rows], 2, [row.centre for row in rows]
    )


def test_silhouette_margins_flag_selected_k_as_best_candidate(spark, odd_dir):
    selected = clustering.combined_feature_clusters(spark, odd_dir).first()
    margins_df = clustering.silhouette_margins(spark, odd_dir)
    assert margins_df.count() == 7
    assert_rows(
        margins_df.where("could_be_best"),
        [(selected.num_clusters, selected.silhouette_score, 0.0, True)],
    )


def test_all_employees_form_five_segments(spark, odd_dir):
    scores = defaultdict(dict)
    for employee, skill, score in fetch_sql_rows(
        odd_dir,
        f"WITH {CLEAN_CTE} SELECT employee_id, skill, proficiency_score FROM clean",
    ):
        scores[employee][skill] = score
    skills = sorted(set().union(*scores.values()))
    rows = clustering.employee_skill_segments(spark, odd_dir).collect()
    points = [
        [scores[row.employee_id].get(skill, 0) for skill in skills] for row in rows
    ]
    assert len(rows) == len(scores)
    laws.assert_good_kmeans(points, [row.cluster_id for row in rows], 5)


def test_approx_silhouette_matches_sql_reference(spark, data_dir):
    query = f"""
        SELECT cluster_id, count(*), avg(silhouette), min(mean_silhouette)
        FROM ({topics_sql.SILHOUETTES}) GROUP BY cluster_id"""
    assert_same_rows(
        collect_rows(topics.approx_silhouette(spark, data_dir)),
        fetch_sql_rows(data_dir, query),
    )


def test_each_cluster_has_unique_theme_name(spark, data_dir):
    themes = clustering.cluster_theme_names(spark, data_dir).collect()
    assert sorted(row.cluster_id for row in themes) == list(range(len(themes)))
    assert len({row.theme_name for row in themes}) == len(themes)
    assert sum(row.num_skills for row in themes) == len(load_profile(data_dir))


@pytest.mark.parametrize(
    "report",
    [
        clustering.kmeans_fit,
        clustering.select_k,
        clustering.elbow_curve,
        clustering.skill_clustering_job,
        clustering.results_csv_sink,
        clustering.model_save,
        clustering.clustering_run_history,
        clustering.upload_to_cluster_table,
        clustering.model_score,
        clustering.cluster_drift,
        clustering.skill_text_clusters,
        clustering.combined_feature_clusters,
        clustering.silhouette_margins,
        clustering.cluster_theme_names,
        clustering.cluster_employees,
        clustering.employee_skill_segments,
        gaps.redeployment_plan,
        history.approx_skill_reach,
        history.skill_gap_forecast,
        history.skill_recommendations,
        history.learning_path_plans,
        profiles.approx_experience_quantiles,
        similarity.approx_employee_backups,
        topics.approx_silhouette,
        topics.skill_group_classifier,
    ],
    ids=lambda report: report.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
