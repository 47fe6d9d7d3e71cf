"""Verify that recomputing stages after shuffle file loss gives the same rows as a normal run."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from skillatlas.llm import queries
from tests.outages import losing_shuffles


def training_triples(spark, tables: str):
    return queries.build_training_triples(
        queries.read_table(spark, tables, "embeddings")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_duplicates,
        queries.url_verdicts,
        queries.archived_pages,
        queries.token_lengths,
        queries.top_collocations,
        queries.piece_round_trips,
        training_triples,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, query):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = Counter(map(repr, query(spark, tables).collect()))
    with losing_shuffles(spark) as injected_failures:
        actual = Counter(map(repr, query(spark, tables).collect()))
    assert injected_failures and expected
    assert actual == expected
