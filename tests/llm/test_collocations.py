import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import coalesce, lit

from skillatlas.llm import collocations as module
from skillatlas.llm import phrase_counts, queries, queries_sql
from skillatlas.llm.collocations import find_collocations, add_context_counts
from skillatlas.llm.phrase_counts import frequent_phrases
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

TEXTS_SCHEMA = "text string, lang string"


def reference_ngram_counts(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ()] += len(words)
            for n in range(1, max_words + 1):
                counts.update(
                    (lang, ngram) for ngram in zip(*(words[i:] for i in range(n)))
                )
    return +counts


def reference_collocations(
    rows, max_words=3, min_count=10, covered_percent=50, top=2000
):
    counts = reference_ngram_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    covered = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= covered_percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - covered:
        count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left_count, right_count = min(
            split_counts, key=lambda pair: 10**6 * count * count // (pair[0] * pair[1])
        )
        score = 10**6 * count * count // (left_count * right_count)
        scored.append(
            (
                lang,
                " ".join(words),
                count,
                left_count,
                right_count,
                counts[lang, ()],
                score,
            )
        )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if top is None or ranks[lang] <= top:
            ranked.append((lang, ranks[lang], *rest))
    return ranked


def make_text_rows(num_rows: int) -> list[tuple]:
    """Generate texts whose words share prefixes and contain bytes that sort before and after a space."""
    rng = random.Random(num_rows)
    words = [
        "a",
        "A",
        "a\x01",
        'a"',
        "ab",
        "É",
        "é",
        "😀",
        "￿",
        "b\x1c",
        "new York",
        "x y z",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!", "\r\n", " "]
    langs = ["en", "en", "en", "e", "en a", "", "und", None]
    return [
        (
            "".join(
                rng.choice(words) + rng.choice(separators)
                for _ in range(rng.randint(0, 60))
            ),
            rng.choice(langs),
        )
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"max_words": 4, "min_count": 2, "covered_percent": 30, "top": None}],
)
def test_collocations_match_brute_force_on_edge_cases(
    spark, setting, no_broadcast, settings
):
    rows = (
        make_text_rows(400)
        + [(text, None) for text in EDGE_CASE_TEXTS]
        + [("Same row again", "de")] * 12
    )
    df = with_conflicting_columns(create_local_df(spark, rows, TEXTS_SCHEMA))
    df = df.withColumns(dict.fromkeys(["words", "count", "group", "a"], lit(1)))
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        assert_rows(
            find_collocations(df, **settings), reference_collocations(rows, **settings)
        )


def test_chunking_long_texts_preserves_ngram_counts(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "CHUNK_BYTES", 23)
    monkeypatch.setattr(phrase_counts, "_UNSUMMED_BYTES", 0)
    rows = make_text_rows(20) + [
        ("la " * 300, "en"),
        ("a" + " " * 90 + "b c" + "d" * 70 + " e", "en"),
    ]
    df = create_local_df(spark, rows, TEXTS_SCHEMA)
    counts_df = frequent_phrases(df, coalesce("lang", lit("und")), 4, 1)
    assert {
        (lang, tuple(words)): n for lang, words, n in collect_rows(counts_df)
    } == reference_ngram_counts(rows, 4)


def test_bigram_spanning_multiple_ranges_is_covered_by_longer_ngram(spark):
    long_tail_rows = [
        (f"of the w{n}. w{n} in a", "en") for n in range(100) for _ in range(2)
    ]
    rows = long_tail_rows + [("of the zebra. zebra in a", "en")] * 200
    actual = collect_rows(
        find_collocations(
            create_local_df(spark, rows, TEXTS_SCHEMA), min_count=2, top=150
        )
    )
    assert sorted(actual) == sorted(reference_collocations(rows, min_count=2, top=150))
    assert not {"of the", "in a"} & {row[2] for row in actual}


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    count = 10**15 - 1
    left_count = 10**15
    right_count = 4 * 10**15
    rows = [
        ([], 9 * 10**15),
        (["x"], left_count),
        (["y"], right_count),
        (["x", "y"], count),
    ]
    counts_df = create_local_df(spark, rows, "words array<string>, count bigint")
    counts_df = counts_df.withColumn("group", lit("en"))
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: counts_df)
    assert_rows(
        find_collocations(counts_df),
        [("en", 1, "x y", count, left_count, right_count, 9 * 10**15, 249_999)],
    )
    contexts_df = add_context_counts(counts_df).where("size(words) = 1")
    assert_rows(contexts_df.select("endings", "extension"), [([9 * 10**15], count)] * 2)


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), (" . ", "en")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert_rows(find_collocations(create_local_df(spark, rows, TEXTS_SCHEMA)), [])


def test_top_collocations_match_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.TOP_COLLOCATIONS).fetchall()
    assert len(expected) > 1000
    assert_rows(queries.top_collocations(spark, sample_dir), expected)
