import math
import random

import pytest
from pyspark.sql.functions import col

from skillatlas.llm import hard_negatives, queries
from skillatlas.llm.hard_negatives import mine_hard_negatives
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows
from tests.effort import effort
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_triples(rows, every, positives=5, negatives=3, window_percent=(50, 95)):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    min_pct, max_pct = window_percent
    triples = []
    for anchor in (row for row in valid_rows if row[0] % every == 0):
        scored = [
            (sum(a * b for a, b in zip(anchor[1], row[1])), row[0], row[2] == anchor[2])
            for row in valid_rows
            if row is not anchor and len(row[1]) == len(anchor[1])
        ]
        scored = sorted(
            (s for s in scored if abs(s[0]) < 2**63), key=lambda s: (-s[0], s[1])
        )
        for positive_score, positive_id, _ in [s for s in scored if s[2]][:positives]:
            candidates = [s for s in scored if not s[2]]
            in_window = [
                s
                for s in candidates
                if min_pct * positive_score <= 100 * s[0] <= max_pct * positive_score
            ]
            triples += [
                (
                    anchor[0],
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                )
                for rank, (negative_score, negative_id, _) in enumerate(
                    in_window[:negatives], 1
                )
            ]
    return triples


def make_quantized_vectors(count: int) -> list[tuple]:
    """Generate vectors with few distinct values so scores tie and hit the window boundaries."""
    rng = random.Random(count)
    return [
        (
            n - 20,
            [rng.randint(-5, 5) / 256 + 1e-3 for _ in range(3)],
            rng.choice([0, 0, 1, n % 40]),
        )
        for n in range(count)
    ]


EDGE_CASE_ROWS = [
    (1000, None, 0),
    (1005, [1.0, None, 0.0], 0),
    (1010, [math.nan, 0.0, 0.0], 1),
    (1015, [math.inf, 0.0, 0.0], 1),
    (1020, [1.0, 1.0, 1.0], None),
    (None, [1.0, 1.0, 1.0], 0),
    (1025, [0.0, 0.0, 0.0], 0),
    *[(1030, [0.01, 0.02, 0.0], 1)] * 3,
    *[(1035 + n, [], n // 2) for n in range(3)],
    (1040, [1.0], 99),
    (1045, [2.0**22 + 0.5, 1 / 256], 0),
    (1046, [2.0**22 + 0.25, 1 / 256], 0),
    (1047, [3.0 * 2**20 + 0.25, 3 / 256], 1),
    (1048, [1e300, -1e300], 0),
]


@pytest.mark.parametrize(
    "settings", [{}, {"positives": 9, "negatives": 7, "window_percent": (90, 100)}]
)
def test_triples_match_brute_force_on_edge_cases(
    spark, no_broadcast, monkeypatch, settings
):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 16)
    rows = make_quantized_vectors(200) + EDGE_CASE_ROWS
    df = with_conflicting_columns(create_local_df(spark, rows, VECTORS_SCHEMA))
    expected = reference_triples(rows, 5, **settings)
    assert len(expected) > 400
    assert_rows(mine_hard_negatives(df, col("vec_id") % 5 == 0, **settings), expected)


def test_supports_string_ids_and_labels(spark):
    rows = [
        ("q", [1.0], "x"),
        ("p", [1.0], "x"),
        ("n2", [0.5], "y"),
        ("n1", [0.5], "z"),
    ]
    df = create_local_df(spark, rows, "name string, v array<float>, topic string")
    triples_df = mine_hard_negatives(
        df,
        col("name") == "q",
        id_column="name",
        vector_column="v",
        label_column="topic",
    )
    assert_rows(
        triples_df,
        [("q", "p", 1, "n1", 65536, 32768), ("q", "p", 2, "n2", 65536, 32768)],
    )


def test_duplicate_vectors_do_not_cause_quadratic_shuffle(spark):
    rows = [(n, [1.0, 0.0] if n % 2 else [0.75, 0.5], n % 2) for n in range(6000)]
    with effort(spark) as metrics:
        triples_df = mine_hard_negatives(
            create_local_df(spark, rows, VECTORS_SCHEMA), col("vec_id") % 3 == 0
        )
        assert triples_df.count() == 2000 * 5 * 3
    assert metrics.rows_shuffled < 10 * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]])
def test_no_triples_without_anchors_positives_or_negatives(spark, rows):
    assert_rows(
        queries.build_training_triples(create_local_df(spark, rows, VECTORS_SCHEMA)), []
    )


def test_triples_match_brute_force_on_sample_data(spark, sample, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"]) for row in sample("embeddings")
    ]
    triples_df = queries.build_training_triples(
        queries.read_table(spark, sample_dir, "embeddings")
    )
    assert_rows(triples_df, reference_triples(rows, 50))
