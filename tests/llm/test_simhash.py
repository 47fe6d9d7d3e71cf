import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from skillatlas.llm import queries, simhash
from skillatlas.llm.bk_trees import build_tree, hamming_distance, search_tree, visits
from skillatlas.llm.groups import add_component_leaders
from skillatlas.plans.lineage import measure
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.effort import effort
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    label_connected_components,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [(xxhash.xxh64_intdigest(s.encode(), 42), n) for s, n in shingles.items()]
    total = shingles.total()
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes if h >> bit & 1) > total
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, x in enumerate(fingerprints)
        for b in range(a)
        if (x ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(
        zip(ids, fingerprints, label_connected_components(len(rows), edges, ids))
    )


def make_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate distinct fingerprints, each within a few bits of one of three cluster centres."""
    rng = np.random.default_rng(0)
    flips = np.bitwise_xor.reduce(
        np.int64(1) << rng.integers(0, 64, (count, 4)) // 3 * 3, axis=1
    )
    return np.unique(rng.choice(rng.integers(-(2**63), 2**63, 3), count) ^ flips)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(600)
    tree = build_tree(fingerprints)
    matches = [
        (probe, int(tree.fingerprints[node]))
        for probes, nodes in search_tree(tree, fingerprints, radius)
        for probe, node in zip(probes.tolist(), nodes)
    ]
    within_radius = hamming_distance(fingerprints[:, None], fingerprints) <= radius
    assert sorted(matches) == sorted(
        (a, int(fingerprints[b])) for a, b in np.argwhere(within_radius).tolist()
    )


def test_each_shard_builds_one_deep_tree_and_search_prunes_most_nodes(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    measured_results = []
    originals = rng.integers(-(2**63), 2**63, 10_000)
    near_duplicates = originals[:2_000] ^ np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (2, 2_000))
    )

    def spy_measure(*args, **kwargs):
        measured_results.append(measure(*args, **kwargs))
        return measured_results[-1]

    monkeypatch.setattr(simhash, "measure", spy_measure)
    nodes = measure(
        create_local_df(
            spark,
            list(zip([*originals.tolist(), *near_duplicates.tolist()])),
            "node bigint",
        )
    )
    pairs = {
        frozenset(pair)
        for pair in collect_rows(simhash.find_near_duplicate_edges(nodes, 2))
    }
    assert pairs == set(
        map(frozenset, zip(originals.tolist(), near_duplicates.tolist()))
    )

    for row in collect_rows(measured_results[-1].frame.select(*simhash.BKTree._fields)):
        tree, depths = simhash.BKTree(*map(np.array, row)), [0]
        for edge in tree.edges:
            depths.append(depths[edge // 65] + 1)
        num_visits = sum(
            len(probes) for probes, _, _ in visits(tree, tree.fingerprints, 2)
        )
        assert len(depths) == len(tree.fingerprints) > 1_500 and max(depths) >= 4
        assert num_visits < 0.1 * len(depths) ** 2


@pytest.mark.parametrize("count, copies", [(100, 1), (10**6, 3), (10**11, 6)])
def test_any_two_bit_flips_leave_at_least_one_shard_key_unchanged(count, copies):
    masks = simhash.build_shard_masks(count, 2)
    flips = [1 << a | 1 << b for a in range(64) for b in range(a)]
    assert len(masks) == copies and all(
        any(not flip & mask for mask in masks) for flip in flips
    )


def test_chunked_simhash_matches_whole_text_reference(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", 7)
    rows = [
        (n, generate_text(n, n) + " " * n + generate_text(n, n % 3)) for n in range(30)
    ]
    actual = collect_rows(
        documents(spark, rows).select("doc_id", simhash.simhash("text"))
    )
    assert {n: fp % 2**64 for n, fp in actual} == {
        n: reference_simhash(text) for n, text in rows
    }


def test_oversized_shards_preserve_connected_components(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(simhash, "PART_SIZE", 24)
    fingerprints = make_clustered_fingerprints(500)
    nodes = measure(
        create_local_df(
            spark, [(fp, fp) for fp in fingerprints.tolist()], "node bigint, id bigint"
        )
    )
    edges = np.argwhere(
        hamming_distance(fingerprints[:, None], fingerprints) <= 2
    ).tolist()
    expected = label_connected_components(
        len(fingerprints), edges, fingerprints.tolist()
    )
    assert 3 < len(set(expected)) < len(fingerprints) / 2
    components_df = add_component_leaders(
        nodes.frame, simhash.find_near_duplicate_edges(nodes, 2), "id"
    )
    assert_rows(
        components_df.select("id", "leader"), list(zip(fingerprints.tolist(), expected))
    )


def make_edge_case_rows() -> list[tuple]:
    long_text = generate_text(1, 70_000)
    return list(enumerate(EDGE_CASE_TEXTS, 20)) + [
        (9, long_text),
        (3, long_text.upper().replace("É", "é") + " more"),
        (None, long_text),
        (4, generate_text(2, 50)),
        (4, generate_text(2, 50)),
        (4, generate_text(3, 50)),
        (None, generate_text(4, 50)),
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    groups_df = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert_rows(
        groups_df,
        [
            (i, int(np.uint64(fp).view(np.int64)), leader)
            for i, fp, leader in reference_groups(make_edge_case_rows())
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(
        deduplicated_df.select("doc_id", "identity"),
        [(i, "my identity") for i in (20, 23, 24, 25, 26, 3, 4, 4, None)],
    )


def test_deduplication_does_not_shuffle_retained_rows(spark):
    rows = [(n, generate_text(n % 190, 3_000)) for n in range(200)]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, rows))
    with effort(spark) as metrics:
        assert_rows(deduplicated_df.select("doc_id", "text"), rows[:190])
    assert metrics.bytes_shuffled < 0.1 * sum(len(text) for _, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(simhash.near_duplicate_groups(documents(spark, []))) == []


def test_groups_match_brute_force_on_sample_data(spark, sample_dir, sample):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in sample("documents")]
    )
    assert any(doc_id != leader for doc_id, _, leader in expected)
    assert_rows(
        queries.simhash_duplicates(spark, sample_dir),
        [(i, f"{fp:016x}", leader) for i, fp, leader in expected],
    )
