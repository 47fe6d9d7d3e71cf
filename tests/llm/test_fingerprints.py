import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from skillatlas.llm import fingerprints
from skillatlas.llm.fingerprints import fingerprint, estimate_similarity, phrases
from skillatlas.sources.tables import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import measure_peak_memory, reference_hash, reference_splitmix64


def reference_phrase_levels(text: str) -> list[list[tuple]]:
    """Parse the text sequentially and return each level's phrases as (start, end, hash)."""
    levels = []
    symbols = [(offset, offset + 1, byte) for offset, byte in enumerate(text.encode())]
    while len(symbols) > bool(levels):
        runs = []
        for symbol_id, run_symbols in groupby(symbols, lambda symbol: symbol[2]):
            run = list(run_symbols)
            symbol_id = (
                reference_splitmix64(reference_splitmix64(symbol_id) + len(run))
                if len(run) > 1
                else symbol_id
            )
            runs.append((run[0][0], run[-1][1], symbol_id))
        labels = [symbol_id for _, _, symbol_id in runs]
        for _ in range(4):
            differences = [1] + [a ^ b for a, b in zip(labels, labels[1:])]
            bits = [
                (difference & -difference).bit_length() - 1
                for difference in differences
            ]
            labels = [2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels)]
        peaks = [
            i
            for i in range(2, len(runs) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        groups = [runs[a:b] for a, b in zip([0, *peaks], [*peaks, None])]
        symbols = [
            (g[0][0], g[-1][1], reference_hash([symbol_id for _, _, symbol_id in g]))
            for g in groups
        ]
        levels.append(symbols)
    return levels


def plain_fingerprint(text: str) -> str:
    levels = reference_phrase_levels(text)
    prefix_counts = Counter(
        phrase_hash >> 16
        for level in levels[1:] or levels
        for _, _, phrase_hash in level
    )
    hashes = [
        reference_splitmix64(reference_splitmix64(prefix << 16) + occurrence)
        for prefix, count in prefix_counts.items()
        for occurrence in range(count)
    ]
    min_hashes = {
        value % 64: (value >> 8) % 0xFFFF + 1 for value in sorted(hashes, reverse=True)
    }
    root_hash = levels[-1][0][2] if levels else 0
    return f"{root_hash:016x}" + "".join(
        f"{min_hashes.get(slot, 0):04x}" for slot in range(64)
    )


@pytest.mark.parametrize("window", [3, 50, 1 << 17])
def test_phrases_and_fingerprints_match_reference(spark, monkeypatch, window):
    monkeypatch.setattr(fingerprints, "_CHUNK_BYTES", window)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(5, 300),
        "ab" * 400 + "c" + "abc" * 99,
        "x" + " " * 200 + "y",
    ]
    texts += ["".join(random.Random(n).choices("aab", k=n)) for n in range(70)]
    df = documents(spark, list(enumerate(texts)))
    assert_rows(
        df.select("doc_id", fingerprint("text")),
        list(enumerate(map(plain_fingerprint, texts))),
    )
    assert_rows(
        phrases(df, min_level=1),
        [
            (doc_id, level, start, end, (phrase_hash + 2**63) % 2**64 - 2**63)
            for doc_id, text in enumerate(texts)
            for level, spans in enumerate(reference_phrase_levels(text), 1)
            for start, end, phrase_hash in spans
        ],
    )


def test_peak_memory_is_bounded_for_long_text():
    texts = pa.array([generate_text(6, 100_000) * 30])
    assert (
        measure_peak_memory(lambda: fingerprints.fingerprint_batch(texts))
        < 4 * texts.nbytes
    )


def test_fingerprint_is_unique_per_text_and_independent_of_row_order(spark):
    long_text = generate_text(0, 60_000)
    texts = EDGE_CASE_TEXTS + [
        long_text,
        long_text[:-1] + "!",
        "!" + long_text[1:],
        "ab" * 999,
        "ab" * 1000,
        "a",
        "aa",
    ]
    texts += ["".join(random.Random(n).choices("ab", k=n % 14)) for n in range(300)]
    rows = list(enumerate(texts))
    results = []
    for input_rows in (rows, random.Random(1).sample(rows, len(rows))):
        df = with_conflicting_columns(documents(spark, input_rows))
        results.append(dict(collect_rows(df.select("doc_id", fingerprint("text")))))
    assert results[0] == results[1]
    pairs = {(text or "", results[0][doc_id]) for doc_id, text in rows}
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert {len(digest) for _, digest in pairs} == {272}


def test_phrases_nest_and_cover_the_text(spark):
    text = generate_text(1, 400) + " " * 50 + "é😀" * 30
    rows = collect_rows(
        phrases(documents(spark, [(7, text), (None, None), (8, "")]), min_level=1)
    )
    assert {row[0] for row in rows} == {7}
    phrase_bytes = {}
    child_starts = set(range(len(text.encode())))
    for level in range(1, max(row[1] for row in rows) + 1):
        spans = sorted(row[2:] for row in rows if row[1] == level)
        assert [0] + [end for _, end, _ in spans] == [s for s, _, _ in spans] + [
            len(text.encode())
        ]
        assert {start for start, _, _ in spans} <= child_starts and 2 * len(
            spans
        ) <= max(2, len(child_starts))
        child_starts = {start for start, _, _ in spans}
        for start, end, phrase_hash in spans:
            assert (
                phrase_bytes.setdefault((level, phrase_hash), text.encode()[start:end])
                == text.encode()[start:end]
            )
    assert child_starts == {0}


def test_shared_passage_has_same_interior_phrases_at_any_offset(spark):
    passage = generate_text(2, 2_000).replace("é", "e")
    prefixes = {
        n: generate_text(n, 50).replace("é", "e")[:n] for n in (0, 1, 2, 37, 150)
    }
    rows = [
        (n, prefix + passage + generate_text(n + 9, 30))
        for n, prefix in prefixes.items()
    ]
    interior_phrases = {n: set() for n in prefixes}
    for n, level, start, end, phrase_hash in collect_rows(
        phrases(documents(spark, rows), min_level=1)
    ):
        if level <= 4 and start - n > 1_000 and end - n < len(passage) - 1_000:
            interior_phrases[n].add((level, start - n, end - n, phrase_hash))
    assert len(interior_phrases[0]) > 1_000 and all(
        spans == interior_phrases[0] for spans in interior_phrases.values()
    )


def test_similarity_estimate_approximates_jaccard(spark):
    text = generate_text(3, 3_000)
    other_text = generate_text(4, 3_000).upper()
    pairs = [
        (
            overlap,
            text,
            other_text[: int((1 - overlap) * len(text))]
            + text[: int(overlap * len(text))],
        )
        for overlap in (0.0, 0.5, 0.9, 1.0)
    ]
    df = create_local_df(
        spark,
        [*pairs, (1.0, None, ""), (0.0, "", "x")],
        "share double, a string, b string",
    )
    for overlap, similarity in collect_rows(
        df.select("share", estimate_similarity(fingerprint("a"), fingerprint("b")))
    ):
        assert abs(similarity - overlap / (2 - overlap)) <= (
            0.2 if 0 < overlap < 1 else 0.02
        )
    assert_rows(
        spark.range(1).select(
            estimate_similarity(lit(None).cast("string"), lit("0" * 272))
        ),
        [(None,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(documents(spark, []).select(fingerprint("text"))) == []
    assert collect_rows(phrases(with_conflicting_columns(documents(spark, [])))) == []
