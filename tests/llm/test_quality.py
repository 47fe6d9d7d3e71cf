import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skillatlas.llm import attention, passages, quality, queries
from skillatlas.llm.passages import (
    NUM_FEATURES,
    MAX_PASSAGE_WORDS,
    extract_passage_features,
)
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import measure_peak_memory, reference_hash

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_features(text: str | None) -> list[list[float]]:
    data = (text or "").encode()
    matches = list(re.finditer(rb"\S+", data))
    words = [match[0] for match in matches]
    num_passages = max(1, math.ceil(len(matches) / MAX_PASSAGE_WORDS))
    word_offsets = [i * len(words) // num_passages for i in range(num_passages + 1)]
    byte_offsets = [
        0,
        *(matches[offset].start() for offset in word_offsets[1:-1]),
        len(data),
    ]
    ngram_lists = [
        [words[max(0, i + 1 - n) : i + 1] for i in range(len(words))] for n in (1, 2, 4)
    ]

    def sqrt_frequencies(values: list[int], num_bins: int) -> list[float]:
        return [
            math.sqrt(values.count(value) / max(1, len(values)))
            for value in range(num_bins)
        ]

    def featurize_passage(word_indices: range, content: bytes) -> list[float]:
        passage_words = [words[i] for i in word_indices]
        return [
            *sqrt_frequencies(
                [passages._BYTE_CLASS_TABLE[byte] for byte in content],
                passages._NUM_BYTE_CLASSES,
            ),
            *sqrt_frequencies([min(len(word), 16) - 1 for word in passage_words], 16),
            *sqrt_frequencies(
                [reference_hash(word) % 96 for word in passage_words], 96
            ),
            *(
                sum(ngrams[i] in ngrams[:i] for i in word_indices)
                / max(1, len(passage_words))
                for ngrams in ngram_lists
            ),
            math.log1p(len(passage_words)) / 8,
            math.log1p(len(content)) / 8,
        ]

    return [
        featurize_passage(
            range(*word_offsets[n : n + 2]), data[byte_offsets[n] : byte_offsets[n + 1]]
        )
        for n in range(num_passages)
    ]


def reference_score(weights: dict, text: str | None) -> float:
    total_weight, pooled = 0.0, 0.0
    for passage in np.array(reference_features(text), np.float16):
        centred = passage - weights["centre"]
        hidden = np.tanh(centred @ weights["encoder"] + weights["encoder_bias"])
        gated = np.tanh(hidden @ weights["content"]) / (
            1 + np.exp(-hidden @ weights["gate"])
        )
        weight = math.exp(gated @ weights["attention"])
        total_weight = total_weight + weight
        pooled = pooled + weight * hidden
    return 1 / (
        1
        + math.exp(
            -(pooled / total_weight) @ weights["output"] - weights["output_bias"][0]
        )
    )


def make_random_network() -> attention.GatedAttention:
    rng = np.random.default_rng(3)
    initial_weights = attention.init_weights(NUM_FEATURES, rng)
    return attention.GatedAttention(
        {k: rng.normal(0, 0.4, v.shape) for k, v in initial_weights.items()}
    )


def test_scores_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 129),
        " " + generate_text(2, 700) + "\n",
        "la LA 1. " * 200,
    ]
    df = documents(spark, list(enumerate(texts)))
    network = make_random_network()
    assert_rows(
        df.select("doc_id", quality.QualityModel(network).score("text")),
        [
            (doc_id, reference_score(network.weights, text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_long_text_is_fully_processed_with_bounded_memory():
    text = (generate_text(6, 100_000) + " ") * 30 + "x" * 1_200_000
    texts = pa.array([text])
    network = make_random_network()
    assert (
        measure_peak_memory(
            lambda: network.apply(*next(extract_passage_features(texts)))
        )
        < 6 * texts.nbytes
    )
    ((features, counts),) = extract_passage_features(texts)
    assert counts.tolist() == [len(features)]
    word_and_byte_totals = np.expm1(8 * features[:, -2:].astype(float)).sum(axis=0)
    assert word_and_byte_totals == pytest.approx(
        [3_000_000, len(text.encode())], rel=0.003
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    df = documents(
        spark, [(n, generate_text(n, 40) + "$" * (n % 2 * 50)) for n in range(80)]
    )
    labels_df = create_local_df(spark, [(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    flipped_df = labels_df.withColumn(
        "quality", F.abs(col("quality") - queries.held_out().cast("int"))
    )
    scores = []
    for name, variant_df in {"true": labels_df, "flipped": flipped_df}.items():
        df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        variant_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scores.append(queries.quality_scores(spark, f"{tmp_path}/{name}"))
    assert collect_rows(labels_df) != collect_rows(flipped_df)
    assert_rows(scores[0], collect_rows(scores[1]))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5, rng) | {
        "output": rng.standard_normal(attention.HIDDEN_DIM)
    }
    features = rng.standard_normal((9, 5))
    counts = np.array([1, 5, 3])
    targets = np.array([1, 0, 0.5])

    def compute_loss(overrides: dict) -> float:
        scores, _ = attention.GatedAttention(weights | overrides).apply(
            features, counts
        )
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in attention.compute_gradients(
        weights, features, counts, targets
    ).items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_passage_features_cover_each_text_and_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, MAX_PASSAGE_WORDS),
        generate_text(1, MAX_PASSAGE_WORDS + 1),
        "w " * 1_000,
        "",
    ]
    ((batched, counts),) = extract_passage_features(pa.array(texts))
    assert counts.tolist() == [1] * len(EDGE_CASE_TEXTS) + [1, 2, 8, 1]
    unbatched = [
        next(extract_passage_features(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert (
        np.array_equal(batched, np.vstack(unbatched))
        and batched.shape[1] == NUM_FEATURES
    )
    assert np.isfinite(batched).all()


def test_model_detects_and_attends_to_single_spam_passage_at_any_position(spark):
    def make_text(n: int) -> str:
        parts = [generate_text(100 * n + i, MAX_PASSAGE_WORDS) for i in range(12)]
        if n % 2:
            # Replace one passage with synthetic spam.
            parts[n % 12] = " ".join(
                random.Random(n).choices(["WIN$$$", "NOW!!"], k=MAX_PASSAGE_WORDS)
            )
        return " ".join(parts)

    df = documents(spark, [(n, make_text(n)) for n in range(240)])
    model = quality.fit_quality_classifier(
        df, create_local_df(spark, [(n, 1 - n % 2) for n in range(160)], LABELS_SCHEMA)
    )
    held_out_df = df.where("doc_id >= 160")
    for n, score, weights in collect_rows(
        held_out_df.select("doc_id", model.score("text"), model.attention("text"))
    ):
        assert (score < 0.3) == bool(n % 2) and sum(weights) == pytest.approx(1)
        assert not n % 2 or np.argmax(weights) == n % 12
    reloaded = quality.QualityModel(
        attention.GatedAttention.from_json(model.network.to_json())
    )
    assert_rows(
        reloaded.keep(held_out_df, 0.3).select("doc_id"),
        [(n,) for n in range(160, 240, 2)],
    )


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    captured_counts = []
    monkeypatch.setattr(
        quality,
        "fit_attention",
        lambda _, counts, *__: captured_counts.append(counts.tolist()),
    )
    df = documents(
        spark,
        [(n, generate_text(n, 300)) for n in range(30)]
        + [(0, generate_text(0, 300))] * 50,
    )
    labels_df = create_local_df(spark, [(n, 1) for n in range(500)], LABELS_SCHEMA)
    quality.fit_quality_classifier(df, labels_df, max_documents=10)
    quality.fit_quality_classifier(df, labels_df, max_passages=20)
    assert captured_counts == [[3] * 10, [3] * 6]


def test_edge_case_rows_get_valid_scores(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (3, "one"),
        (50, generate_text(0, 200_000)),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    labels_df = create_local_df(
        spark,
        [(0, 0), (3, 1), (3, 0), (4, None), (5, 7), (None, 1), (6, 1)],
        LABELS_SCHEMA,
    )
    model = quality.fit_quality_classifier(df, with_conflicting_columns(labels_df))
    scores = collect_rows(df.select("doc_id", model.score("text")))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == pytest.approx(dict(scores)[1]) and dict(scores)[
        3
    ] == pytest.approx(0.5, abs=0.1)
    assert model.keep(df, 0.3).dtypes == df.dtypes


def test_score_defaults_to_one_half_without_training_data(spark):
    model = quality.fit_quality_classifier(
        documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert_rows(documents(spark, [(1, "x")]).select(model.score("text")), [(0.5,)])


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample):
    labels = {row["doc_id"]: row["quality"] for row in sample("labels")}
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert len(rows) == len(sample("documents")) and np.mean(is_correct) >= 0.97
