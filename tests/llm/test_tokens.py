"""Tests for encoding, token counting and sequence packing against the reference tokenizer."""

import math
import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
import tokenizers

from skillatlas.llm import queries, token_counts, tokenizer
from skillatlas.llm.packing import OpenBins, assemble_sequences, pack_documents
from skillatlas.llm.tokenizer import Encoder, Vocabulary
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(0, 3_000)),
    (9, "same row"),
    (9, "same row"),
]
EDGE_CASE_ROWS += [(10, "one <|endoftext|> two")]


def encode_texts(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    return [
        ids[start:end].tolist()
        for _, ids, offsets in Encoder(vocabulary).encode(pa.array(texts, pa.string()))
        for start, end in zip(offsets, offsets[1:])
    ]


def test_fast_path_matches_reference_tokenizer(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizer, "CHUNK_BYTES", 20_000)
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.-0a",
        "'s",
        "'ll",
        "the",
        "É",
        "я",
        "漢",
        "😀",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6_000)]
    texts += [f"x {c}{c}a {c}1 a{c} {c}  .{c}" for c in map(chr, range(0x520))]
    texts += [*EDGE_CASE_TEXTS, " " * 30_000 + "x", generate_text(1, 9_000)]
    assert encode_texts(vocabulary, texts) == [plain_ids(text) for text in texts]
    assert encode_texts(vocabulary, [None, ""]) == [[], []]


def test_special_token_encoding_respects_special_as_text(vocabulary):
    texts = ["a <|endoftext|> b", "a\n\n <|endoftext|><|endoftext|>b <|endof", "text|>"]
    assert encode_texts(vocabulary, texts)[0] == [64, 220, 50256, 275]
    reference = tokenizers.Tokenizer.from_str(vocabulary.definition)
    for as_text in (False, True):
        reference.encode_special_tokens = as_text
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_texts(Vocabulary.load(special_as_text=as_text), texts) == expected


def test_alternate_vocabulary_matches_reference_tokenizer():
    vocabulary = Vocabulary.load("word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_str(vocabulary.definition)
    texts = ["Hello  World", "", generate_text(2, 200)]
    assert encode_texts(vocabulary, texts) == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]


def test_histogram_statistics_match_raw_token_lengths(spark, vocabulary, plain_ids):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n * n % 700)) for n in range(60)]
    lengths = sorted(len(plain_ids(text)) for _, text in rows)
    histogram_df = token_counts.length_histogram(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )

    def count_retained(limit: int) -> int:
        return sum(min(n, limit) for n in lengths)

    def build_expected_row(length: int) -> tuple:
        tail_lengths = [n for n in lengths if n >= length]
        cdf = sum(n <= length for n in lengths) / len(rows)
        totals = len(tail_lengths), sum(tail_lengths), len(rows), sum(lengths)
        return length, lengths.count(length), *totals, cdf, count_retained(length)

    assert_rows(histogram_df, [build_expected_row(length) for length in set(lengths)])
    limits = [0, 1, lengths[30], lengths[30] + 1, 10**9]
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert_rows(
        token_counts.truncated_totals(histogram_df, limits),
        [
            (
                limit,
                count_retained(limit),
                sum(lengths) - count_retained(limit),
                sum(n > limit for n in lengths),
            )
            for limit in limits
        ],
    )
    assert_rows(
        token_counts.length_quantiles(histogram_df, quantiles),
        [(q, lengths[max(0, math.ceil(q * len(rows)) - 1)]) for q in quantiles],
    )


@pytest.mark.parametrize("limit", [1, 3, 1_000])
def test_open_bins_match_reference_bounded_best_fit(limit):
    rng = random.Random(limit)
    bins, capacities, bins_opened = OpenBins(50, limit), [], 0
    for length in rng.choices(range(1, 51), k=2_000):
        if not any(remaining >= length for remaining in capacities):
            if len(capacities) == limit:
                capacities.remove(min(capacities))
            capacities.append(50)
            bins_opened += 1
        remaining = min(remaining for remaining in capacities if remaining >= length)
        capacities.remove(remaining)
        capacities += [remaining - length] * (remaining > length)
        bin_id, offset = bins.place(length)
        assert (offset, bins.open) == (
            50 - remaining,
            len(capacities),
        ) and bin_id < bins_opened


def assert_contiguous_packing(placements: list[tuple], capacity: int) -> int:
    """Assert that (sequence, offset, length) placements are contiguous and within capacity.

    Return the number of sequences.
    """
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)


def reference_pieces(ids: list[int], capacity: int) -> list[tuple]:
    ends = list(range(len(ids), 0, -capacity))[::-1]
    return [
        (
            piece_index,
            start,
            end - start,
            struct.pack(f"<{end - start}I", *ids[start:end]),
        )
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def test_edge_case_rows_are_packed_without_token_loss(spark, vocabulary, plain_ids):
    rows = EDGE_CASE_ROWS + [(20 + n, "a" + " a" * n) for n in (13, 14, 15, 30)]
    df = with_conflicting_columns(documents(spark, rows)).repartition(2)
    pieces_df = (
        pack_documents(df, vocabulary, 16, end_id=7, open_bins=4).coalesce(1).cache()
    )
    assert_rows(
        pieces_df.select("doc_id", "piece", "start", "length", "ids"),
        [
            (doc_id, *piece)
            for doc_id, text in rows
            for piece in reference_pieces(plain_ids(text) + [7], 16)
        ],
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert assert_contiguous_packing(
        collect_rows(pieces_df.select("sequence_id", "offset", "length")), 16
    ) == len(sequences)
    for row in pieces_df.collect():
        assert row.offset in sequences[row.sequence_id].offsets
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_sample_packing_is_near_optimal(spark, sample_dir, sample, plain_ids):
    actual = collect_rows(queries.packed_pieces(spark, sample_dir))
    expected = [
        (row["doc_id"], *piece[:3], zlib.crc32(piece[3]))
        for row in sample("documents")
        for piece in reference_pieces(plain_ids(row["text"]) + [0], 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    token_count = sum(row[3] for row in actual)
    assert (
        assert_contiguous_packing([(*row[5:], row[3]) for row in actual], 2048)
        <= 1.005 * token_count / 2048 + 1
    )
    assert queries.token_lengths(
        spark, sample_dir
    ).first().total_tokens == token_count - len(sample("documents"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_rows(pack_documents(documents(spark, []), vocabulary)) == []
    histogram_df = token_counts.length_histogram(documents(spark, []), vocabulary)
    assert (
        collect_rows(histogram_df)
        == collect_rows(token_counts.truncated_totals(histogram_df, [5]))
        == []
    )
