"""Document fingerprinting by locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

The bytes of a text are grouped into phrases, which are recursively grouped into longer phrases
until one remains. Phrase boundaries are chosen by deterministic coin tossing (Cole and Vishkin,
1986), which depends on only a few neighbours, and each phrase is identified by a content hash (its
``name``). A passage shared by two texts therefore yields the same hashes in both regardless of its
offset, except near its ends.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    lit,
    regexp_extract_all,
    substring,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from skillatlas.llm.arrays import (
    TextChunk,
    SliceHasher,
    to_binary_array,
    cumulative_count,
    mix64,
    iter_text_chunks,
)
from skillatlas.llm.columns import bind_once

# Level 2 phrases span about eight bytes. Shorter ones are common to all texts in a language.
MIN_SKETCH_LEVEL = 2
SKETCH_BINS = 64

_CHUNK_BYTES = 1 << 17
# Four rounds reduce 64-bit hashes to labels below 6, so a phrase has at most about ten children.
_COIN_TOSS_ROUNDS = 4
_PHRASE_HASH_BITS = 48
_EMPTY_BIN = "0000"


class Level(NamedTuple):
    """Consecutive phrases at one parse level: their hashes, byte offsets and text-start flags."""

    names: np.ndarray
    starts: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def inside(cls, hashes: np.ndarray, starts: np.ndarray) -> "Level":
        """Build a level from phrases within a single text, with no text-start flags set."""
        return cls(hashes.astype(np.uint64), starts, np.zeros(len(hashes), bool))

    def only(self, selection: np.ndarray | slice) -> "Level":
        return Level(*(values[selection] for values in self))

    def then(self, other: "Level") -> "Level":
        return Level(*map(np.concatenate, zip(self, other)))

    def is_whole_text(self) -> np.ndarray:
        return self.opens_text & np.append(self.opens_text[1:], True)


def fingerprint(text: Column | str) -> Column:
    """Return 272 hex digits: the hash of the whole text, then a sketch of its multiset of phrases.

    Identical texts have identical fingerprints, and null is treated as an empty text. The sketch
    uses one-permutation MinHash with 64 bins (Li, Owen and Zhang, 2012), so its size is fixed.
    Very long texts are parsed in windows and need about four times their size in memory.
    """

    @arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return fingerprint_batch(texts)

    return fingerprints(text)


def fingerprint_batch(texts: pa.Array) -> pa.Array:
    """Fingerprint an Arrow array of texts. This is the executor-side part of ``fingerprint``."""
    hasher = SliceHasher()
    parts = [
        _compute_fingerprints(chunk, hasher)
        for chunk in iter_text_chunks(texts, _CHUNK_BYTES)
    ]
    return pa.chunked_array(parts, pa.string()).combine_chunks()


def estimate_similarity(a: Column | str, b: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from their fingerprints.

    Returns 1 for identical texts, including empty ones, and null if either fingerprint is null.
    """

    def extract_bins(column: Column | str) -> Column:
        return regexp_extract_all(
            substring(column, 17, 4 * SKETCH_BINS), lit("...."), 0
        )

    def bins_match(x: Column, y: Column) -> Column:
        return when((x != _EMPTY_BIN) | (y != _EMPTY_BIN), x == y)

    def match_ratio(matches: Column) -> Column:
        num_matches = F.size(F.filter(matches, lambda is_match: is_match))
        return when(F.size(matches) == 0, 1.0).otherwise(num_matches / F.size(matches))

    return bind_once(
        array_compact(zip_with(extract_bins(a), extract_bins(b), bins_match)),
        match_ratio,
    )


def phrases(
    documents: DataFrame,
    min_level: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return id, ``level``, ``start``, ``end`` and ``name`` for each phrase from ``min_level`` up.

    Offsets are in UTF-8 bytes, and phrases are about three times as long at each successive level.
    Join on ``name``, the content hash, to find shared passages. Null and empty texts produce no
    rows. Ids pass through unchanged, even if null or duplicated. Other columns are ignored.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SliceHasher()
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(1), _CHUNK_BYTES):
                for level_number, level, end in parse_phrases(chunk, hasher):
                    if level_number < min_level:
                        continue
                    text_indices = chunk.texts_at(level.starts)
                    next_starts = np.append(level.starts[1:], end)
                    ends = np.minimum(next_starts, chunk.bounds[text_indices + 1])
                    yield pa.record_batch(
                        {
                            id_column: batch.column(0).take(
                                chunk.first_row + text_indices
                            ),
                            "level": np.full(len(text_indices), level_number, np.int32),
                            "start": level.starts - chunk.bounds[text_indices],
                            "end": ends - chunk.bounds[text_indices],
                            "name": level.names.view(np.int64),
                        }
                    )

    texts = documents.select(id_column, text_column)
    phrase_schema = StructType.fromDDL(
        "level int, start bigint, end bigint, name bigint"
    )
    return texts.mapInArrow(
        parse_partition, StructType([texts.schema[0], *phrase_schema])
    )


def parse_phrases(
    chunk: TextChunk, hasher: SliceHasher
) -> Iterator[tuple[int, Level, int]]:
    """Yield batches of phrases as (1-based level number, phrases, end byte offset).

    Each text is parsed until it is reduced to a single phrase. An oversized chunk holds one long
    text and is parsed window by window, which produces the same phrases.
    """
    return (
        _parse_single_pass if len(chunk.data) <= _CHUNK_BYTES else _parse_in_windows
    )(chunk, hasher)


def _parse_single_pass(
    chunk: TextChunk, hasher: SliceHasher
) -> Iterator[tuple[int, Level, int]]:
    is_text_start = np.zeros(len(chunk.data) + 1, bool)
    is_text_start[chunk.bounds] = True
    level = Level(
        chunk.data.astype(np.uint64), np.arange(len(chunk.data)), is_text_start[:-1]
    )
    for level_number in count(1):
        if not len(level.names):
            return
        level = _merge_runs(level)[0]
        boundaries = np.flatnonzero(_find_landmarks(level))
        hashes = hasher(
            level.names, boundaries, np.append(boundaries[1:], len(level.names))
        )
        level = Level(hashes, level.starts[boundaries], level.opens_text[boundaries])
        yield level_number, level, len(chunk.data)
        if (finished := level.is_whole_text()).any():
            level = level.only(~finished)


def _parse_in_windows(
    chunk: TextChunk, hasher: SliceHasher
) -> Iterator[tuple[int, Level, int]]:
    size, parsers = len(chunk.data), []
    for start in range(0, size, _CHUNK_BYTES):
        end = min(start + _CHUNK_BYTES, size)
        level = Level.inside(chunk.data[start:end], np.arange(start, end))
        for level_number in count(1):
            if level_number > len(parsers):
                parsers.append(_StreamingLevelParser(hasher))
            parser = parsers[level_number - 1]
            level = parser.feed(level, is_last=end == size)
            if end == size and parser.phrases == 1:
                yield level_number, level._replace(opens_text=np.ones(1, bool)), size
                return
            if not len(level.names):
                break
            yield level_number, level, size if end == size else parser.open_since


class _StreamingLevelParser:
    """Incrementally groups one level of a long text into the phrases of the next level.

    Between calls it buffers the last run, which may continue, and the incomplete phrase along with
    the left context that coin tossing needs.
    """

    def __init__(self, hasher: SliceHasher):
        self._hasher = hasher
        self._held = self._run = Level.inside(np.empty(0), np.empty(0, np.int64))
        self._hidden = self._context = self.phrases = self.open_since = 0

    def feed(self, parts: Level, is_last: bool) -> Level:
        """Consume the next ``parts`` and return the phrases they complete."""
        parts = self._run.then(parts)
        merged, last_run_length = _merge_runs(parts, self._hidden)
        if not is_last:
            self._run = Level.inside(parts.names[-1:], merged.starts[-1:])
            merged, self._hidden = merged.only(slice(-1)), last_run_length - 1
        level = self._held.then(merged)
        if not len(level.names):
            return level
        level.opens_text[0] = True
        landmarks = (
            np.flatnonzero(_find_landmarks(level)[self._context + 1 :])
            + self._context
            + 1
        )
        boundaries = np.concatenate(
            [[self._context], landmarks, np.full(int(is_last), len(level.names))]
        )
        if not is_last:
            self._context, self.open_since = (
                min(boundaries[-1], _COIN_TOSS_ROUNDS),
                level.starts[boundaries[-1]],
            )
            self._held = level.only(slice(boundaries[-1] - self._context, None))
        self.phrases += len(boundaries) - 1
        hashes = self._hasher(level.names, boundaries[:-1], boundaries[1:])
        return Level.inside(hashes, level.starts[boundaries[:-1]])


def _merge_runs(level: Level, hidden: int = 0) -> tuple[Level, int]:
    """Collapse each run of equal hashes into one, since coin tossing needs neighbours to differ.

    ``hidden`` is the number of elements of the first run that precede ``level``. Returns the merged
    level and the length of the last run.
    """
    is_run_start = level.opens_text.copy()
    is_run_start[0], is_run_start[1:] = True, is_run_start[1:] | (
        level.names[1:] != level.names[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    lengths = np.diff(run_starts, append=len(is_run_start))
    lengths[0] += hidden
    merged = level.only(run_starts)
    runs = np.flatnonzero(lengths > 1)
    merged.names[runs] = mix64(
        mix64(merged.names[runs]) + lengths[runs].astype(np.uint64)
    )
    return merged, lengths[-1]


def _find_landmarks(level: Level) -> np.ndarray:
    """Return a mask of phrase starts: text starts and local maxima of the coin-tossing labels."""
    text_starts = np.flatnonzero(level.opens_text)
    labels = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        # Encode the index and value of the lowest bit that differs from the left neighbour.
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)
    is_landmark = level.opens_text.copy()
    is_interior = ~(level.opens_text[:-2] | level.opens_text[2:])
    is_landmark[1:-1] |= (
        is_interior & (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    )
    return is_landmark


def _compute_fingerprints(chunk: TextChunk, hasher: SliceHasher) -> pa.Array:
    root_hashes = np.zeros(len(chunk), ">u8")
    buffer = bytearray()
    for level_number, level, _ in parse_phrases(chunk, hasher):
        is_root = level.is_whole_text()
        root_hashes[chunk.texts_at(level.starts[is_root])] = level.names[is_root]
        sketched = level if level_number >= MIN_SKETCH_LEVEL else level.only(is_root)
        text_indices = chunk.texts_at(sketched.starts).astype(np.uint64)
        buffer += (
            text_indices << _PHRASE_HASH_BITS
            | sketched.names >> (64 - _PHRASE_HASH_BITS)
        ).tobytes()

    # Hash each occurrence of a phrase separately, so the sketch weights phrases by frequency.
    phrase_keys = np.frombuffer(buffer, np.uint64)
    phrase_keys.sort()
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(chunk) * SKETCH_BINS, sentinel, np.uint64)
    for start in range(0, len(phrase_keys), _CHUNK_BYTES):
        keys = phrase_keys[start : start + _CHUNK_BYTES]
        occurrences = cumulative_count(keys)
        occurrences[keys == keys[0]] += start - np.searchsorted(phrase_keys, keys[0])
        hashes = mix64(
            mix64(keys << (64 - _PHRASE_HASH_BITS)) + occurrences.astype(np.uint64)
        )
        bin_indices = (keys >> _PHRASE_HASH_BITS) * SKETCH_BINS + hashes % SKETCH_BINS
        np.minimum.at(min_hashes, bin_indices.view(np.int64), hashes)
    sketch = np.where(min_hashes == sentinel, 0, (min_hashes >> 8) % 0xFFFF + 1).astype(
        ">u2"
    )

    rows = np.hstack(
        [part.view(np.uint8).reshape(len(chunk), -1) for part in (root_hashes, sketch)]
    )
    hex_digits = np.frombuffer(rows.tobytes().hex().encode(), np.uint8)
    return to_binary_array(
        hex_digits, np.arange(len(chunk) + 1) * 2 * rows.shape[1]
    ).cast(pa.string())
