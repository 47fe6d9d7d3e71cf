"""Compute exact counts of all frequent phrases in a corpus with a single shuffle.

Nearly all phrases are rare, so shuffling one row per phrase would cost many times the text size.
Instead, each task pre-aggregates a chunk of text by sorting and emits its distinct phrases as one
compressed row per hash bucket (the ``cell`` column). Bucketing on the whole phrase avoids skew from
very common words.
"""

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, split, unhex

from skillatlas.llm.arrays import (
    SliceHasher,
    to_binary_array,
    to_bytes_and_offsets,
    build_list_array,
    counts_to_offsets,
    mix64,
)
from skillatlas.llm.columns import to_valid_utf8, text_or_empty
from skillatlas.plans.joins import get_shuffle_partitions

# Bytes of text a task counts at a time, and bytes of corpus per hash bucket.
CHUNK_BYTES = 1 << 22
BUCKET_BYTES = 1 << 21

# Phrases never cross a clause delimiter; word delimiters only separate words.
_CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_WORD_DELIMITERS = b" \t"

_SPACE, _LINE_END = b" \n"
_SEPARATOR_TRANSLATION = bytes.maketrans(
    _CLAUSE_DELIMITERS + _WORD_DELIMITERS,
    b"\n" * len(_CLAUSE_DELIMITERS) + b" " * len(_WORD_DELIMITERS),
)
_SEPARATOR_PATTERN = re.compile(b"[ \n]")
_BUCKETS_PER_TASK = 64
_UNSUMMED_BYTES = 1 << 25
_MIN_COMPRESSION_BYTES = 512


class _TextSegment(NamedTuple):
    """A segment of a text whose first ``repeated`` words overlap with the previous segment."""

    group: bytes
    text: bytes
    repeated: int


def frequent_phrases(
    documents: DataFrame,
    group: Column,
    max_words: int,
    min_count: int,
    text_column: str = "text",
) -> DataFrame:
    """Return ``(group, words, count)`` for phrases that occur at least ``min_count`` times.

    Phrases have up to ``max_words`` words, and ASCII letters are lowercased. Spaces and tabs delimit
    words; line breaks and ``.,;:!?`` delimit phrases. Overlapping occurrences are all counted. The
    empty phrase holds the total word count of its group.

    Null texts and groups are treated as '', and duplicate rows are each counted. Very long texts are
    processed in overlapping segments. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.hex(text_or_empty(group.cast("string"))).alias("group"),
        to_valid_utf8(text_column).alias("text"),
    )
    total_bytes = documents.agg(F.sum(octet_length(text_column))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(texts), math.ceil(total_bytes / BUCKET_BYTES)
    )

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SliceHasher()
        for chunk in _chunks(_iter_text_segments(batches, max_words - 1)):
            for keys, counts, hashes in _count_chunk_phrases(chunk, max_words, hasher):
                yield _group_by_bucket(
                    keys, counts, (hashes % num_buckets).astype(np.int32)
                )
        # Spark reuses the worker, which would otherwise hold on to this memory in later stages.
        pa.default_memory_pool().release_unused()

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_counts(batches)
        is_frequent = counts >= min_count
        yield pa.record_batch(
            {
                "key": keys.filter(is_frequent).cast(pa.string()),
                "count": counts[is_frequent],
            }
        )

    key_fields = split("key", " ")
    num_partitions = max(
        get_shuffle_partitions(texts), num_buckets // _BUCKETS_PER_TASK
    )
    return (
        texts.mapInArrow(
            count_chunks, "cell int, keys binary, size bigint, counts array<int>"
        )
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(aggregate_bucket, "key string, count bigint")
        .select(
            unhex(key_fields[0]).cast("string").alias("group"),
            F.slice(key_fields, 2, F.size(key_fields) - 2).alias("words"),
            "count",
        )
    )


def _iter_text_segments(
    batches: Iterable[pa.RecordBatch], overlap: int
) -> Iterator[_TextSegment]:
    """Yield bounded segments of lowercased text, with delimiters normalized to space or newline."""
    for batch in batches:
        for group, raw_text in zip(
            *(column.cast(pa.large_binary()) for column in batch.columns)
        ):
            text = raw_text.as_py().lower().translate(_SEPARATOR_TRANSLATION)
            start = 0
            overlap_words = []
            while separator := _SEPARATOR_PATTERN.search(text, start + CHUNK_BYTES):
                segment_text = b" ".join(
                    [*overlap_words, text[start : separator.start()]]
                )
                yield _TextSegment(group.as_py(), segment_text, len(overlap_words))
                last_clause = segment_text.rpartition(b"\n")[2].rsplit(None, overlap)
                start = separator.start()
                overlap_words = last_clause[max(0, len(last_clause) - overlap) :]
            yield _TextSegment(
                group.as_py(),
                b" ".join([*overlap_words, text[start:]]),
                len(overlap_words),
            )


def _chunks(segments: Iterable[_TextSegment]) -> Iterator[list[_TextSegment]]:
    chunk, size = [], 0
    for segment in segments:
        chunk.append(segment)
        size += len(segment.text) + len(segment.group) + 1
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _count_chunk_phrases(
    chunk: list[_TextSegment], max_words: int, hasher: SliceHasher
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the distinct phrase keys, counts and hashes for each phrase length, starting at 0.

    A key consists of the group and the words, each followed by a space, and ends with a newline.
    """
    terms, group_ids, word_ids, clause_positions, is_new = _tokenize_chunk(chunk)
    data, offsets = to_bytes_and_offsets(terms)
    term_hashes = hasher(data, offsets[:-1], offsets[1:])
    terms = pa.concat_arrays([terms, pa.array([b"\n"], terms.type)])

    # Each occurrence is identified by the position of its last word and extended to the left.
    ends = np.flatnonzero(is_new)
    phrase_ids = group_ids[is_new]
    for length in range(max_words + 1):
        if length:
            fits_in_clause = clause_positions[ends] >= length
            ends = ends[fits_in_clause]
            phrase_ids = (
                phrase_ids[fits_in_clause] * len(terms) + word_ids[ends - length + 1]
            )
        if not len(ends):
            return
        _, phrase_ids, counts = np.unique(
            phrase_ids, return_inverse=True, return_counts=True
        )
        phrase_ends = np.empty(len(counts), np.int64)
        phrase_ends[phrase_ids] = ends
        key_fields = [
            group_ids[phrase_ends],
            *(word_ids[phrase_ends - lag] for lag in reversed(range(length))),
        ]
        hashes = np.zeros(len(phrase_ends), np.uint64)
        for field in key_fields:
            hashes = mix64(hashes + term_hashes[field])
        key_term_ids = np.column_stack(
            [*key_fields, np.full(len(phrase_ends), len(terms) - 1)]
        )
        data, offsets = to_bytes_and_offsets(terms.take(key_term_ids.ravel()))
        yield to_binary_array(data, offsets[:: length + 2].copy()), counts, hashes


def _tokenize_chunk(
    chunk: list[_TextSegment],
) -> tuple[pa.Array, *tuple[np.ndarray, ...]]:
    """Return a dictionary of the chunk's distinct groups and words, plus four per-token arrays.

    The arrays hold the dictionary id of the token's group, the dictionary id of its word, its
    1-based position in its clause, and whether it is new rather than overlap from the previous
    segment.
    """
    data = np.frombuffer(
        b"\n".join([b"", *(segment.text for segment in chunk), b""]), np.uint8
    )
    in_word = (data != _SPACE) & (data != _LINE_END)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    in_word[ends] = True
    word_bytes = data[in_word]
    offsets = counts_to_offsets(ends - starts + 1)
    word_bytes[offsets[1:] - 1] = _SPACE
    group_names = pa.array(
        [segment.group + b" " for segment in chunk], pa.large_binary()
    )
    encoded = pa.concat_arrays(
        [group_names, to_binary_array(word_bytes, offsets)]
    ).dictionary_encode()
    group_ids, word_ids = np.split(
        encoded.indices.to_numpy().astype(np.int64), [len(chunk)]
    )

    def locate_words(boundaries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's range index and position in that range, given byte boundaries."""
        first_word_indices = np.searchsorted(starts, boundaries)
        range_indices = np.repeat(
            np.arange(len(first_word_indices) - 1), np.diff(first_word_indices)
        )
        return range_indices, np.arange(len(starts)) - first_word_indices[range_indices]

    _, clause_positions = locate_words(np.flatnonzero(data == _LINE_END))
    segment_indices, segment_positions = locate_words(
        counts_to_offsets([len(segment.text) + 1 for segment in chunk])
    )
    overlaps = np.array([segment.repeated for segment in chunk])
    return (
        encoded.dictionary,
        group_ids[segment_indices],
        word_ids,
        clause_positions + 1,
        segment_positions >= overlaps[segment_indices],
    )


def _group_by_bucket(
    keys: pa.Array, counts: np.ndarray, cells: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket. ``size`` is its keys' original byte size, or null if uncompressed."""
    order = np.argsort(cells, kind="stable")
    bucket_ids, keys_per_bucket = np.unique(cells, return_counts=True)
    data, key_offsets = to_bytes_and_offsets(keys.take(order))
    bucket_offsets = key_offsets[counts_to_offsets(keys_per_bucket)]
    payloads, uncompressed_sizes = to_binary_array(data, bucket_offsets), pa.nulls(
        len(bucket_ids), pa.int64()
    )
    if len(data) >= _MIN_COMPRESSION_BYTES * len(bucket_ids):
        payloads = pa.array(
            [
                pa.compress(payload.as_buffer(), "zstd", asbytes=True)
                for payload in payloads
            ]
        )
        uncompressed_sizes = np.diff(bucket_offsets)
    return pa.record_batch(
        {
            "cell": bucket_ids,
            "keys": payloads.cast(pa.binary()),
            "size": uncompressed_sizes,
            "counts": build_list_array(counts[order].astype(np.int32), keys_per_bucket),
        }
    )


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Return a bucket's distinct keys and total counts, merging incrementally as rows arrive."""

    def sum_by_key(
        partials: list[tuple[pa.Array, np.ndarray]],
    ) -> tuple[pa.Array, np.ndarray]:
        keys, counts = zip(*partials)
        encoded = pa.concat_arrays(keys).dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            totals, encoded.indices.to_numpy(), np.concatenate(counts, dtype=np.int64)
        )
        return encoded.dictionary, totals

    partials, buffered_bytes = [], 0
    for batch in batches:
        rows = zip(batch["keys"].to_pylist(), batch["size"].to_pylist())
        decompressed = [
            pa.decompress(keys, size, "zstd") if size else keys for keys, size in rows
        ]
        data = np.frombuffer(b"".join(decompressed), np.uint8)
        keys = to_binary_array(
            data, np.append(0, np.flatnonzero(data == _LINE_END) + 1)
        )
        partials.append((keys, batch["counts"].flatten().to_numpy()))
        buffered_bytes += len(data)
        if buffered_bytes > _UNSUMMED_BYTES:
            partials, buffered_bytes = [sum_by_key(partials)], 0
    return sum_by_key(partials)
