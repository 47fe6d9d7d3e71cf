"""Test estimates and predictions against brute-force references or held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from skillatlas.functions.edit_patterns import patterns
from skillatlas.operators.backups import find_employee_backups
from skillatlas.operators.classification import classify_skills
from skillatlas.operators.learning import build_learning_paths, find_routes_to_gaps
from skillatlas.operators.profiles import experience_quantiles
from skillatlas.operators.recommendations import recommend_skills
from skillatlas.operators.spelling import find_spelling_variants
from skillatlas.operators.themes import generate_theme_names
from skillatlas.operators.trends import (
    gap_forecast,
    holder_sketches,
    estimate_skill_reach,
)
from skillatlas.queries import history, profiles, similarity, topics
from skillatlas.queries.inputs_sql import CLEAN_CTE, GAPS_CTE, HISTORY_CTE
from skillatlas.schemas import ASSIGNMENTS_SCHEMA
from skillatlas.sources.tables import create_local_df
from tests.builders import make_clean_df, make_input_df
from tests.compare import assert_rows, collect_rows, fetch_sql_rows

LABELS_SCHEMA = "skill string, cluster_id bigint"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_skill_sets(data_dir: str) -> dict[str, set]:
    query = f"WITH {CLEAN_CTE} SELECT employee_id, list(skill) FROM clean GROUP BY 1"
    return {
        employee: set(skills) for employee, skills in fetch_sql_rows(data_dir, query)
    }


def assert_quantiles(rows, values_by_group: dict) -> None:
    assert {row[:2] for row in rows} == set(values_by_group)
    for skill, score, count, *estimates in rows:
        values = values_by_group[skill, score]
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.9), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * count
            )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    query = f"""
        WITH {CLEAN_CTE} SELECT skill, proficiency_score, list(years_experience)
        FROM clean WHERE years_experience IS NOT NULL GROUP BY ALL"""
    values_by_group = {
        (skill, score): values
        for skill, score, values in fetch_sql_rows(data_dir, query)
    }
    assert_quantiles(
        collect_rows(profiles.approx_experience_quantiles(spark, data_dir)),
        values_by_group,
    )


def test_quantile_sketches_merge_across_partitions(spark):
    years = (col("id") * col("id") % 100_003).cast("int").alias("years_experience")
    clean_df = spark.range(200_000, numPartitions=16).select(
        lit("A").alias("skill"), lit(2).alias("proficiency_score"), years
    )
    assert_quantiles(
        collect_rows(experience_quantiles(clean_df)),
        {("A", 2): [n * n % 100_003 for n in range(200_000)]},
    )


def test_reach_counts_distinct_employees(spark, data_dir):
    query = f"""
        WITH {HISTORY_CTE}
        SELECT skill, min(snapshot_date), max(snapshot_date), count(DISTINCT employee_id)
        FROM history GROUP BY skill"""
    expected = {skill: stats for skill, *stats in fetch_sql_rows(data_dir, query)}
    rows = collect_rows(history.approx_skill_reach(spark, data_dir))
    assert len(rows) == len(expected)
    for skill, first_seen, last_seen, reach in rows:
        assert [first_seen, last_seen, pytest.approx(reach, rel=0.03)] == expected[
            skill
        ]


def test_reach_is_accurate_for_large_overlapping_snapshots(spark):
    history_df = spark.range(600_000).select(
        (col("id") % 3).alias("snapshot_date"),
        lit("A").alias("skill"),
        (col("id") % 250_000).cast("string").alias("employee_id"),
    )
    assert estimate_skill_reach(
        holder_sketches(history_df)
    ).first().reach == pytest.approx(250_000, rel=0.03)


def assert_backups(rows, skill_sets: dict[str, set]) -> None:
    def jaccard(left: str, right: str) -> float:
        return len(skill_sets[left] & skill_sets[right]) / len(
            skill_sets[left] | skill_sets[right]
        )

    best = {
        employee: max(
            jaccard(employee, other) for other in skill_sets if other != employee
        )
        for employee in skill_sets
    }
    actual = {employee: similarity for employee, _, _, similarity in rows}
    assert len(actual) == len(rows)
    for employee, backup, shared_count, similarity in rows:
        assert employee != backup and shared_count == len(
            skill_sets[employee] & skill_sets[backup]
        )
        assert 0.6 <= similarity == jaccard(employee, backup)
    assert all(actual[employee] == 1 for employee in skill_sets if best[employee] == 1)
    within_tolerance = [
        actual.get(employee, 0) >= best[employee] - 0.1
        for employee in skill_sets
        if best[employee] >= 0.6
    ]
    assert sum(within_tolerance) >= 0.97 * len(within_tolerance)


def test_approximate_backups_are_near_optimal(spark, data_dir):
    assert_backups(
        collect_rows(similarity.approx_employee_backups(spark, data_dir)),
        load_skill_sets(data_dir),
    )


def test_backups_handle_large_and_duplicate_skill_sets(spark, no_broadcast):
    rng = random.Random(6)
    skill_sets = {f"twin{n}": {"PYTHON", "SQL"} for n in range(150)} | {
        "near": {"PYTHON", "SQL", "R"}
    }
    for group in range(40):
        skill_pool = [
            f"S{rng.randrange(600)}" for _ in range(rng.choice([13, 16, 30, 200]))
        ]
        for member in range(rng.choice([2, 3, 12])):
            skill_sets[f"e{group}-{member}"] = set(
                rng.sample(skill_pool, int(len(skill_pool) * rng.uniform(0.7, 0.95)))
            )
    assert_backups(
        collect_rows(find_employee_backups(make_clean_df(spark, skill_sets))),
        skill_sets,
    )


def test_exact_backups_match_brute_force_and_more_leaders_improve_recall(spark):
    rng = random.Random(9)
    skills = [f"S{n}" for n in range(18)]
    skill_sets = {
        f"e{n}": set(rng.sample(skills, rng.randint(3, 9))) for n in range(500)
    }
    best = {
        employee: max(
            len(left & right) / len(left | right)
            for candidate, right in skill_sets.items()
            if candidate != employee
        )
        for employee, left in skill_sets.items()
    }
    expected = [
        (employee, similarity)
        for employee, similarity in best.items()
        if similarity >= 0.6
    ]

    def collect_similarities(**settings) -> list[tuple]:
        backups_df = find_employee_backups(make_clean_df(spark, skill_sets), **settings)
        return collect_rows(backups_df.select("employee_id", "similarity"))

    assert sorted(collect_similarities(exact=True)) == sorted(expected)
    one_leader_hits, eight_leader_hits = (
        len({*collect_similarities(minhashes=6, leaders=n)} & {*expected})
        for n in (1, 8)
    )
    assert one_leader_hits < eight_leader_hits


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def test_spelling_variants_match_brute_force(spark):
    # Use a small alphabet so that most random strings have several neighbours at edit distance 1.
    rng = random.Random(7)
    names = {"".join(rng.choices("ab 😀\0", k=rng.randrange(7))) for _ in range(2_000)}
    holder_counts = {name: rng.randrange(1, 5) for name in sorted(names)} | {
        "x" * 50_000: 1,
        "x" * 50_001: 2,
    }
    expected = []
    for name, count in holder_counts.items():
        candidates = [
            (-other_count, other_name)
            for other_name, other_count in holder_counts.items()
            if other_count > count
            and len(name) >= 5
            and is_one_edit_apart(name, other_name)
        ]
        if candidates:
            expected.append((name, count, min(candidates)[1], -min(candidates)[0]))
    assert len(expected) > 100
    assert_rows(
        find_spelling_variants(
            create_local_df(
                spark,
                list(holder_counts.items()),
                "skill string, employee_count bigint",
            )
        ),
        expected,
    )


def test_transposed_characters_share_no_edit_pattern():
    typo_patterns, correct_patterns = (
        set(zip(*patterns([text], text == "PYHTON")[0]))
        for text in ("PYHTON", "PYTHON")
    )
    assert not typo_patterns & correct_patterns


def test_held_out_skills_are_classified_correctly(spark, sample_dir):
    rows = topics.skill_group_classifier(spark, sample_dir).collect()
    labelled = [row for row in rows if row.catalog_group is not None]
    assert len(rows) == len(set().union(*load_skill_sets(sample_dir).values()))
    assert sum(
        row.predicted_group == row.catalog_group for row in labelled
    ) >= 0.9 * len(labelled)
    assert all(
        row.is_doubtful == (row.catalog_group not in (None, row.predicted_group))
        for row in rows
    )


def test_predictions_have_no_label_leakage(spark):
    other_labels = [
        ("TAX AUDIT", 1),
        ("TAX LAW", 1),
        ("GO TOOLING", 2),
        ("RUST TOOLING", 2),
    ]
    for name, expected in [
        ("TAX TOOLING AUDIT", 1),
        ("TOOLNG", None),
        ("TOOLINGS", 2),
        ("Q", 1),
    ]:
        skill_df = create_local_df(spark, [(name,)], "skill string")
        predictions = {
            classify_skills(
                skill_df,
                create_local_df(spark, other_labels + own_labels, LABELS_SCHEMA),
            )
            .first()
            .predicted_group
            for own_labels in ([], [(name, 2)], [(name, 9)])
        }
        assert len(predictions) == 1 and expected in (None, *predictions)
    single_skill_df = create_local_df(spark, [("Q", 4)], LABELS_SCHEMA)
    assert_rows(
        classify_skills(single_skill_df, single_skill_df), [("Q", 4, None, False)]
    )


def test_theme_names_combine_cluster_trait_and_topics(spark):
    skills = {
        "PYTHON": (90, 2.0, 5.0, 0, 0),
        "TAX": (3, 2.0, 30.0, 1, 1),
        "AUDIT": (2, 2.0, 28.0, 1, 2),
        "OLD": (2, 2.0, 29.0, 1, None),
        "MYSTERY": (1, 4.0, 5.0, 2, None),
        "RIDDLE": (1, 4.0, 5.0, 3, None),
    }
    themes_df = generate_theme_names(
        create_local_df(
            spark,
            [(name, *row[:4]) for name, row in skills.items()],
            ASSIGNMENTS_SCHEMA,
        ),
        create_local_df(
            spark,
            [(name, row[4]) for name, row in skills.items() if row[4] is not None],
            LABELS_SCHEMA,
        ),
        create_local_df(
            spark,
            [(0, "Code"), (1, "Ledgers"), (2, "Rules")],
            "cluster_id bigint, name string",
        ),
    )
    assert_rows(
        themes_df,
        [
            (0, "Widely Held Code", 1.0, 1, "PYTHON"),
            (1, "Veteran Ledgers & Rules", 5 / 7, 3, "TAX"),
            (2, "Expert Skills", 0.0, 1, "MYSTERY"),
            (3, "Expert Skills 2", 0.0, 1, "RIDDLE"),
        ],
    )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    snapshots = defaultdict(lambda: defaultdict(set))
    for snapshot_date, employee, skill in fetch_sql_rows(
        sample_dir,
        f"WITH {HISTORY_CTE} SELECT snapshot_date, employee_id, skill FROM history",
    ):
        snapshots[snapshot_date][employee].add(skill)
    train, holdout = (
        snapshots[snapshot_date] for snapshot_date in sorted(snapshots)[-2:]
    )
    holder_counts = Counter(skill for skills in train.values() for skill in skills)
    popular_skills = sorted(
        holder_counts, key=lambda skill: (-holder_counts[skill], skill)
    )
    baseline_hits = sum(
        len(set([s for s in popular_skills if s not in train[e]][:5]) & holdout[e])
        for e in train
    )

    rows = collect_rows(history.skill_recommendations(spark, sample_dir))
    assert sorted(row[:2] for row in rows) == [
        (e, rank) for e in sorted(train) for rank in range(1, 6)
    ]
    assert len({(employee, skill) for employee, _, skill, _ in rows}) == len(rows)
    for employee, _, skill, acquired in rows:
        assert (
            skill in holder_counts
            and skill not in train[employee]
            and acquired == (skill in holdout[employee])
        )
    assert sum(row[3] for row in rows) > 2 * baseline_hits


def test_recommendations_fall_back_to_remaining_skills(spark):
    skill_sets = {
        "a": "PQ",
        "b": "PQ",
        "c": "PQ",
        "learner": "P",
        "loner": "Z",
        "master": "PQRSZ",
    }
    rows = sorted(collect_rows(recommend_skills(make_clean_df(spark, skill_sets), k=3)))
    recommendations = {
        name: "".join(skill for employee, _, skill in rows if employee == name)
        for name in skill_sets
    }
    assert recommendations == {
        "a": "ZRS",
        "b": "ZRS",
        "c": "ZRS",
        "learner": "QZR",
        "loner": "PQR",
        "master": "",
    }


def test_learning_paths_follow_historical_skill_transitions(spark):
    def make_snapshot_df(snapshot_date: str, skill_sets: dict):
        return make_clean_df(spark, skill_sets).withColumn(
            "snapshot_date", lit(snapshot_date).cast("date")
        )

    before = {f"{skill}{n}": skill for skill in "AB" for n in range(3)}
    after = {
        employee: {"A": "AB", "B": "BC"}[skill] for employee, skill in before.items()
    }
    plans_df = build_learning_paths(
        make_clean_df(spark, {"far": "A", "near": "AB", "done": "ACZ", "apart": "Q"}),
        make_snapshot_df("2024-01-01", before).union(
            make_snapshot_df("2024-02-01", after)
        ),
        make_input_df(spark, "skill_requirements", [("C", 2, None), ("Z", 4, None)]),
    )
    assert_rows(
        plans_df,
        [
            ("near", 1, "C", "B", "C", 1, 3 / 8, True),
            ("far", 1, "B", "A", "C", 1, 9 / 64, False),
            ("far", 2, "C", "B", "C", 1, 9 / 64, False),
            ("apart", 1, "Z", None, "Z", 3, None, True),
        ],
    )


def test_route_limit_applies_per_source_skill(spark):
    sources = [f"S{n}" for n in range(30)]
    goals = [f"G{n}" for n in range(2_000)]
    edges = [(source, "HUB", 3, 9) for source in sources] + [
        ("HUB", goal, 3, 9) for goal in goals
    ]
    edge_schema = "from_skill string, to_skill string, employees int, could_have int"
    routes_df = find_routes_to_gaps(
        create_local_df(spark, edges, edge_schema),
        create_local_df(
            spark, [(goal, 1) for goal in goals], "skill string, gap bigint"
        ),
        create_local_df(
            spark,
            [(s, 2) for s in sources] + [("S0", 1_500)],
            "skill string, depth int",
        ),
        max_steps=3,
    )
    assert_rows(
        routes_df.groupBy("skill").count(),
        [("S0", 1_500)] + [(s, 2) for s in sources[1:]],
    )


def test_acquired_goal_skills_do_not_displace_remaining_goal(spark):
    goals = [f"G{n}" for n in range(1, 7)]
    goal_by_employee = {
        f"{goal}-{n}": goal for goal in goals for n in range(3 if goal == "G6" else 5)
    }
    before_df = make_clean_df(spark, dict.fromkeys(goal_by_employee, ["A"]))
    after_df = make_clean_df(
        spark, {employee: ["A", goal] for employee, goal in goal_by_employee.items()}
    )
    plans_df = build_learning_paths(
        make_clean_df(spark, {"nearly": ["A", *goals[:5]]}),
        before_df.withColumn("snapshot_date", lit("2024-01-01").cast("date")).union(
            after_df.withColumn("snapshot_date", lit("2024-02-01").cast("date"))
        ),
        make_input_df(
            spark,
            "skill_requirements",
            [(s, 9, None) for s in goals] + [("Z", 99, None)],
        ),
    )
    assert_rows(plans_df.select("skill", "builds_on"), [("G6", "A")])


def test_employee_with_many_skills_gets_model_based_recommendation(spark):
    """The employee already has all the most similar skills, and the most popular skill is unrelated."""
    core_skills = [f"CORE{n}" for n in range(20)]
    skill_sets = {f"c{n}": core_skills + ["NEXT"] * (n < 3) for n in range(9)}
    skill_sets |= {f"p{n}": ["POPULAR"] for n in range(30)}
    recommendations_df = recommend_skills(make_clean_df(spark, skill_sets), k=1).where(
        "employee_id = 'c8'"
    )
    assert_rows(recommendations_df.select("skill"), [("NEXT",)])


def test_gap_forecast_extrapolates_trend_and_includes_backtest(spark):
    holder_counts = {
        "UP": [100, 110, 120, 130],
        "GONE": [3, 2, 1, 0],
        "OTHER": [27, 18, 9, 0],
    }
    rows = [
        (date(2024, month, 1), f"e{n}", skill)
        for skill, counts in holder_counts.items()
        for month, count in enumerate(counts, 1)
        for n in range(count)
    ]
    history_df = create_local_df(
        spark, rows, "snapshot_date date, employee_id string, skill string"
    )
    requirements_df = make_input_df(
        spark,
        "skill_requirements",
        [("up", 150, None), ("gone", 3, None), ("new", 0, None)],
    )
    assert_rows(
        gap_forecast(history_df, requirements_df),
        [
            ("UP", 150, 130, 130, 140, 10, "High"),
            ("GONE", 3, 0, 1, 0, 3, "Medium"),
            ("NEW", 0, 0, 0, 0, 0, "Low"),
        ],
    )
    first_forecast_df = gap_forecast(
        history_df.where("month(snapshot_date) = 1"), requirements_df
    ).where("skill = 'UP'")
    assert_rows(
        first_forecast_df.select("backtest_holders", "forecast_holders"), [(None, 100)]
    )
    assert gap_forecast(history_df.limit(0), requirements_df).count() == 0


def test_learning_paths_respect_prerequisites_and_end_at_skill_gap(spark, data_dir):
    skill_sets = load_skill_sets(data_dir)
    gaps = dict(
        fetch_sql_rows(
            data_dir, f"WITH {GAPS_CTE} SELECT skill, gap FROM gaps WHERE gap > 0"
        )
    )
    plans = defaultdict(list)
    for row in sorted(
        history.learning_path_plans(spark, data_dir).collect(), key=lambda row: row[:2]
    ):
        plans[row.employee_id].append(row)
    assert set(plans) == {
        employee for employee, skills in skill_sets.items() if set(gaps) - skills
    }
    for employee, steps in plans.items():
        known_skills = set(skill_sets[employee])
        for step_no, step in enumerate(steps, 1):
            assert step.step_no == step_no and step.goal_gap == gaps[step.goal_skill]
            assert step.skill not in known_skills and step.builds_on in {
                None,
                *known_skills,
            }
            known_skills.add(step.skill)
        assert {step.goal_skill for step in steps} <= known_skills
