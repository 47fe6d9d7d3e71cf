from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from skillatlas.llm import queries
from skillatlas.llm.mixing import Corpus, assign_cyclic_weights, mix_sources
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import documents, with_conflicting_columns


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in weights
            if budget_per_weight * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_sample_data_mix_meets_targets_and_is_deterministic(spark, sample_dir, sample):
    rows = queries.source_mix(spark, sample_dir).collect()
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split()) for row in sample("documents")
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    targets = reference_targets(
        {s: sum(row.size for row in group) for s, group in by_source.items()}
    )
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in group) - targets[source])
            <= max(r.size for r in group) / 2
        )
        assert max(r.copies for r in group) <= min(3, min(r.copies for r in group) + 1)
    assert sorted(queries.source_mix(spark, sample_dir).collect()) == sorted(rows)


def test_thresholds_match_full_sort_and_smaller_budget_is_subset(spark, no_broadcast):
    """With 40,000 documents in a source, the boundary bucket has multiple rows and needs refining."""
    df = spark.range(60_000).selectExpr(
        "id as doc_id",
        "'' as text",
        "if(id % 3 = 0, 'b', 'a') as source",
        "id % 50 as tokens",
    )
    corpus = Corpus.of(df, size=col("tokens"))
    weights_df = create_local_df(
        spark, [("a", 1.0), ("b", 1.0), ("b", 2.0)], "source string, weight double"
    )
    small_mix, large_mix = (
        mix.decisions().toPandas()
        for mix in mix_sources(corpus, weights_df, [0.1, 0.9])
    )
    assert (
        small_mix.set_index("id").copies
        <= large_mix.set_index("id").copies.loc[small_mix.id]
    ).all()
    draws = corpus.ledger.toPandas().set_index("id").draw
    for mix, budget_fraction in ((small_mix, 0.1), (large_mix, 0.9)):
        for source, group in (
            mix.assign(draw=draws.loc[mix.id].values)
            .sort_values("draw")
            .groupby("source")
        ):
            target = (
                budget_fraction * mix["size"].sum() * {"a": 0.25, "b": 0.75}[source]
            )
            epochs, remainder = divmod(target, group["size"].sum())
            non_empty = group[group["size"] > 0]
            has_extra_copy = (
                non_empty["size"].cumsum() - non_empty["size"] / 2 <= remainder
            )
            assert (non_empty.copies == epochs + has_extra_copy).all()


def test_mix_handles_edge_case_rows_and_caps_epochs(spark):
    rows = [
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (None, None, "a"),
        (2, " \t", "a"),
        (3, "x\u00a0y", "é"),
    ]
    rows += [(n, "w " * 10, None) for n in range(10, 20)]
    df = with_conflicting_columns(documents(spark, rows))
    corpus = Corpus.of(df)
    weights_df = assign_cyclic_weights(corpus, (5, 2, 1))
    assert_rows(weights_df, [("Z", 5.0), ("a", 2.0), ("é", 1.0), (None, 5.0)])
    (mix,) = mix_sources(corpus, weights_df)
    assert_rows(
        mix.decisions().select("source", "source_size", "target").distinct(),
        [("Z", 4, 12.0), ("a", 0, 0.0), ("é", 1, 3.0), (None, 100, 90.0)],
    )
    mixed_df = mix.documents()
    assert mixed_df.dtypes == df.dtypes
    assert Counter(collect_rows(mixed_df.select("source", "draw"))) == {
        ("Z", "my draw"): 6,
        ("é", "my draw"): 3,
        (None, "my draw"): 9,
    }


def test_caps_oversized_budget_and_excludes_sources_without_positive_weight(spark):
    corpus = Corpus.of(
        documents(spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")])
    )
    weights_df = create_local_df(
        spark, [("x", 1.0), ("y", -1.0), ("q", 9.0)], "source string, weight double"
    )
    (mix,) = mix_sources(corpus, weights_df, [100.0], max_epochs=2)
    assert_rows(mix.decisions().select("id", "copies"), [(1, 2), (2, 0), (3, 0)])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(queries.build_weighted_mix(documents(spark, [])).documents()) == []
    )


def test_long_text_is_counted_and_sampled_without_truncation(spark):
    rows = [(0, "word " * 1_000_000, "a"), (1, "word " * 400_000, "b")]
    decisions_df = queries.build_weighted_mix(documents(spark, rows)).decisions()
    assert_rows(decisions_df.select("size", "copies"), [(1_000_000, 1), (400_000, 1)])
