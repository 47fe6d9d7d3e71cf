"""Split texts into passages and extract a fixed-length feature vector for each passage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skillatlas.llm.arrays import (
    TextChunk,
    SliceHasher,
    counts_to_offsets,
    mix64,
    iter_text_chunks,
    expand_counts,
)

MAX_PASSAGE_WORDS = 128
SECTION_BYTES = 1 << 19

_WORD_BUCKETS = 96
_WORD_LENGTH_BUCKETS = 16
_NGRAM_SIZES = (1, 2, 4)
# A sort key packs the text's index in its chunk, the n-gram hash and its position in the text.
_RUN_BITS, _PLACE_BITS = 25, 24


def _build_byte_class_table() -> np.ndarray:
    """Map bytes to class ids: one per ASCII symbol or lowercase letter, the rest by category."""

    def classify_byte(byte: int) -> str:
        if byte >= 0x80:
            return f"high {byte >> 4}"
        char = chr(byte)
        if char.isupper() or char.isdigit():
            return "capital" if char.isupper() else "digit"
        return char if char.isprintable() or char in "\t\n" else "control"

    return np.unique([classify_byte(byte) for byte in range(256)], return_inverse=True)[
        1
    ]


_BYTE_CLASS_TABLE = _build_byte_class_table()
_NUM_BYTE_CLASSES = int(_BYTE_CLASS_TABLE.max()) + 1
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

NUM_FEATURES = (
    _NUM_BYTE_CLASSES + _WORD_LENGTH_BUCKETS + _WORD_BUCKETS + len(_NGRAM_SIZES) + 2
)


def extract_passage_features(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passage feature matrix and the passage count per text for each chunk of texts.

    Each text is split evenly into passages of at most ``MAX_PASSAGE_WORDS`` words. A null or blank
    text produces one passage. The features are the relative frequencies of byte classes, word
    lengths and hashed words, the fractions of words that end an n-gram seen earlier in the text,
    and the passage size.

    A text larger than ``SECTION_BYTES`` is split into sections that are processed as independent
    texts, and their passages are concatenated.
    """
    hasher = SliceHasher()
    for chunk in iter_text_chunks(texts, SECTION_BYTES):
        if len(chunk.data) <= SECTION_BYTES:
            yield _extract_chunk_features(chunk, hasher)
        else:
            features = np.vstack(
                [
                    _extract_chunk_features(section, hasher)[0]
                    for section in _split_into_sections(chunk.data)
                ]
            )
            yield features, np.array([len(features)])


def _split_into_sections(data: np.ndarray) -> Iterator[TextChunk]:
    """Yield sections of roughly equal size, splitting after whitespace where possible."""
    while len(data):
        end = len(data) // -(-len(data) // SECTION_BYTES)
        if end < len(data):
            end -= np.argmin(_IS_WORD_BYTE[data[end - 1 :: -1]])
        yield TextChunk(0, data[:end], np.array([0, end]))
        data = data[end:]


def _extract_chunk_features(
    chunk: TextChunk, hasher: SliceHasher
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = _words(chunk)
    text_word_offsets = np.searchsorted(starts, chunk.bounds)
    words_per_text = np.diff(text_word_offsets)
    passage_counts = np.maximum(1, -(-words_per_text // MAX_PASSAGE_WORDS))
    text_indices, passage_indices = expand_counts(passage_counts)
    word_offsets = np.append(
        text_word_offsets[text_indices]
        + passage_indices
        * words_per_text[text_indices]
        // passage_counts[text_indices],
        len(starts),
    )
    first_word_starts = np.append(starts, 0)[word_offsets[:-1]]
    byte_offsets = np.append(
        np.where(passage_indices == 0, chunk.bounds[text_indices], first_word_starts),
        len(chunk.data),
    )
    word_counts = np.diff(word_offsets)
    byte_counts = np.diff(byte_offsets)

    hashes = hasher(chunk.data, starts, ends)
    repetition_rates = [
        np.diff(counts_to_offsets(is_repeat)[word_offsets]) / np.maximum(word_counts, 1)
        for is_repeat in _flag_repeated_ngrams(hashes, words_per_text)
    ]
    features = np.column_stack(
        [
            np.sqrt(
                _class_frequencies(
                    _BYTE_CLASS_TABLE[chunk.data], byte_counts, _NUM_BYTE_CLASSES
                )
            ),
            np.sqrt(
                _class_frequencies(
                    np.minimum(ends - starts, _WORD_LENGTH_BUCKETS) - 1,
                    word_counts,
                    _WORD_LENGTH_BUCKETS,
                )
            ),
            np.sqrt(
                _class_frequencies(
                    (hashes % _WORD_BUCKETS).astype(np.int64),
                    word_counts,
                    _WORD_BUCKETS,
                )
            ),
            *repetition_rates,
            np.log1p(word_counts) / 8,
            np.log1p(byte_counts) / 8,
        ]
    )
    return features.astype(np.float16), passage_counts


def _words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word. Words never cross text boundaries."""
    in_word = _IS_WORD_BYTE[chunk.data]
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[chunk.bounds] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _class_frequencies(
    classes: np.ndarray, sizes: np.ndarray, num_classes: int
) -> np.ndarray:
    """Return the relative frequency of each class in consecutive slices of the given sizes."""
    flat_indices = np.repeat(np.arange(len(sizes)) * num_classes, sizes) + classes
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_classes).reshape(
        len(sizes), num_classes
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _flag_repeated_ngrams(
    hashes: np.ndarray, words_per_text: np.ndarray
) -> Iterator[np.ndarray]:
    """For each size in ``_NGRAM_SIZES``, flag words that end an n-gram seen earlier in the text."""
    text_indices, positions = expand_counts(words_per_text)
    for ngram_size in _NGRAM_SIZES:
        if ngram_size > 1:
            prefix_hashes = np.where(
                positions >= ngram_size // 2, np.roll(hashes, ngram_size // 2), 0
            )
            hashes = mix64(hashes + mix64(prefix_hashes))
        # A single sort groups identical n-grams within each text and orders them by position.
        ngram_keys = text_indices.astype(np.uint64) << _RUN_BITS | hashes >> (
            64 - _RUN_BITS
        )
        sorted_keys = np.sort(
            ngram_keys << _PLACE_BITS | positions.astype(np.uint64) % (1 << _PLACE_BITS)
        )
        ngram_keys, sorted_positions = np.divmod(
            sorted_keys, np.uint64(1 << _PLACE_BITS)
        )
        repeat_indices = np.flatnonzero(ngram_keys[1:] == ngram_keys[:-1]) + 1
        text_offsets = counts_to_offsets(words_per_text)[
            ngram_keys[repeat_indices] >> _RUN_BITS
        ]
        is_repeat = np.zeros(len(hashes), bool)
        is_repeat[text_offsets + sorted_positions[repeat_indices].astype(np.int64)] = (
            True
        )
        yield is_repeat
