"""Encode batches of text as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from skillatlas.llm.arrays import (
    TextChunk,
    to_binary_array,
    to_bytes_and_offsets,
    counts_to_offsets,
    iter_text_chunks,
)

# Each distinct word in a chunk is encoded once, so larger chunks are faster but use more memory.
CHUNK_BYTES = 1 << 22

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Lookup table of UTF-8 leading bytes that cannot start a whitespace character.
_IS_VISIBLE_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
# Limit the fast path to short Latin, Greek and Cyrillic words, which all Unicode versions classify alike.
_PLAIN_WORD_BYTES = 64
_LAST_PLAIN_BYTE = 0xD3
_SLOW_PATH_BYTES = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, serialized with each task so executors need no local copy.

    Special token strings in a text are encoded as that token's id unless ``special_as_text`` is set.
    """

    definition: str
    special_as_text: bool = False

    @classmethod
    def load(
        cls,
        name: str = "byte_bpe_50k.json",
        folder: str | None = None,
        special_as_text: bool = False,
    ) -> "Vocabulary":
        """Load the file from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), special_as_text)


class Encoder:
    """A faster encoder that exactly matches ``tokenizers`` with ``add_special_tokens=False``.

    In byte-level BPE, no token crosses a space that starts a word, so each chunk can be split into
    words and deduplicated. Plain words take a fast path through ``tiktoken`` with the same merge
    ranks, and the rest fall back to ``tokenizers``. For any other vocabulary type, whole texts are
    encoded with ``tokenizers``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._definition = vocabulary.definition
        self._special_as_text = vocabulary.special_as_text

    def encode(
        self, texts: pa.Array
    ) -> Iterator[tuple[TextChunk, np.ndarray, np.ndarray]]:
        """Yield each chunk of texts with its flattened token ids and each text's offset into them."""
        for chunk in iter_text_chunks(texts, CHUNK_BYTES):
            if self._merger is None:
                encoded = self._slowly(to_binary_array(chunk.data, chunk.bounds))
                text_starts = slice(None)
            else:
                word_offsets = _find_word_boundaries(
                    chunk, self._special_spans(chunk.data)
                )
                words = to_binary_array(chunk.data, word_offsets).dictionary_encode()
                encoded = self._distinct_words(words.dictionary).take(words.indices)
                text_starts = np.searchsorted(word_offsets, chunk.bounds)
            yield chunk, encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
                text_starts
            ]
        # Spark reuses the worker, which would otherwise hold on to this memory in later stages.
        pa.default_memory_pool().release_unused()

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray] | None:
        """The ``tiktoken`` encoding and each token's byte length, or None for unsupported vocabularies."""
        ranks = _build_byte_ranks(json.loads(self._definition))
        if ranks is None:
            return None
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        encoding = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return encoding, token_lengths

    def _special_spans(self, data: np.ndarray) -> list[tuple[int, int]]:
        """Find the byte spans of special tokens. Words containing them fall back to ``tokenizers``."""
        tokens = [
            t.content.encode()
            for t in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return [
            match.span()
            for token in tokens
            for match in re.finditer(re.escape(token), data)
        ]

    def _distinct_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = to_bytes_and_offsets(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_plain = (lengths > 1) & (lengths <= _PLAIN_WORD_BYTES)
        is_plain &= np.maximum.reduceat(data, starts) <= _LAST_PLAIN_BYTE
        is_plain &= (data[starts] == 0x20) & _IS_VISIBLE_BYTE[
            data.take(starts + 1, mode="clip")
        ]
        special_starts = [start for start, _ in self._special_spans(data)]
        is_plain[np.searchsorted(offsets, special_starts, "right") - 1] = False
        encoded = pa.concat_arrays(
            [
                self._quickly(words.filter(is_plain)),
                self._slowly(words.filter(~is_plain)),
            ]
        )
        return encoded.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )

    def _quickly(self, words: pa.Array) -> pa.LargeListArray:
        """Encode plain words in one ``tiktoken`` call, which is safe as each starts with a space."""
        encoding, token_lengths = self._merger
        data, offsets = to_bytes_and_offsets(words)
        token_ids = encoding.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(counts_to_offsets(token_lengths[token_ids]), offsets),
            token_ids,
        )

    def _slowly(self, texts: pa.Array) -> pa.LargeListArray:
        list_type = pa.large_list(pa.uint32())
        encoded_chunks = [pa.array([], list_type)]
        for chunk in iter_text_chunks(texts, _SLOW_PATH_BYTES):
            chunk_texts = (
                texts.slice(chunk.first_row, len(chunk))
                .cast(pa.large_string())
                .to_pylist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return pa.concat_arrays(encoded_chunks)


def _find_word_boundaries(
    chunk: TextChunk, special_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces followed by non-whitespace in the same text.

    A space before a special token belongs to the preceding whitespace and does not start a word.
    """
    space_offsets = np.flatnonzero(chunk.data[:-1] == 0x20)
    is_boundary = np.zeros(len(chunk.data) + 1, bool)
    is_boundary[space_offsets] = _IS_VISIBLE_BYTE[chunk.data[space_offsets + 1]]
    for start, end in special_spans:
        is_boundary[max(start - 1, 0) : end] = False
    is_boundary[chunk.bounds - 1] = False
    is_boundary[chunk.bounds] = True
    return np.flatnonzero(is_boundary)


def _build_byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless this is plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        return None
    # Printable bytes map to themselves; the rest map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = {
        256 + i: byte for i, byte in enumerate(sorted({*range(256)} - {*printable}))
    }
    alphabet = [chr(code) for code in (*printable, *non_printable)]
    merged_tokens = [
        "".join(m) if isinstance(m, list) else m.replace(" ", "")
        for m in model["merges"]
    ]
    token_ids = [model["vocab"][token] for token in merged_tokens]
    if token_ids != sorted(set(token_ids)) or not all(
        char in model["vocab"] for char in alphabet
    ):
        return None
    return {
        token.translate(non_printable).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged_tokens
    }
