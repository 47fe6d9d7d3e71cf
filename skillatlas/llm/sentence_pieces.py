"""SentencePiece encoding and decoding with a cache of distinct chunks.

A model marks whitespace with "▁". If no piece spans a word and the marker after it, a text's ids
are the concatenated ids of its marked words. Each distinct word is therefore tokenized once, and
its ids are joined back to every occurrence. Decoding does the same with each word's run of ids.

The column expressions here use a per-task cache, so they need no shuffle and work with streaming.
``word_table.encode_documents`` uses a single lookup table for a whole corpus.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from skillatlas.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    iter_text_chunks,
)
from skillatlas.llm.columns import to_valid_utf8

WORD_BOUNDARY_MARKER = "▁"

# Bytes per lookup batch, and the cache size above which the newer half of the entries is evicted.
CHUNK_BYTES = 1 << 22
TABLE_BYTES = 1 << 24

TOKEN_ID_DTYPE = np.dtype(np.int32)
_TRANSLATE_BATCH_SIZE = 1 << 17

# Protocol buffer fields that override a model's normalizer when appended to it: no character map,
# no dummy prefix and no whitespace removal.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A serialized model. It is shipped with the tasks, so executors do not need the file."""

    definition: bytes

    @classmethod
    def load(
        cls, name: str = "piece_bpe_32k.model", folder: str | None = None
    ) -> "PieceModel":
        """Load the model from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode text to the same token ids as the ``sentencepiece`` library, without BOS or EOS.

        Null or empty text yields no ids, and invalid UTF-8 is replaced first. Every row is encoded,
        including duplicates. A very long text needs about twenty times its size in memory. If the
        model's pieces cross word boundaries, each text is processed as a single chunk.
        """

        @arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(self)
            for texts in batches:
                yield from codec.encode(texts)

        return encode_pieces(to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids as the library does, including control ids and invalid byte sequences.

        A null or empty list yields an empty string. Null ids are skipped, and out-of-vocabulary ids
        are decoded as the unknown piece. Memory usage is the same as for ``encode``.
        """

        @arrow_udf("string")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = Codec(self)
            for id_lists in batches:
                yield from codec.decode(id_lists)

        return decode_pieces(ids)


class ChunkCache:
    """A size-bounded cache of ``translate`` results, keyed by byte chunk."""

    def __init__(self, translate: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._translate = translate
        self._limit = max_bytes
        self._chunks = self._translations = pa.array([], pa.large_binary())
        self.translated = 0

    def join(self, chunks: pa.Array) -> pa.Array:
        """Return the translation of each chunk, calling ``translate`` only for cache misses."""
        num_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        misses = dict_encoded.dictionary[num_cached:]
        new_translations = [
            self._translate(to_binary_array(batch.data, batch.bounds))
            for batch in iter_text_chunks(misses, _TRANSLATE_BATCH_SIZE)
        ]
        self.translated += len(misses)
        self._chunks = dict_encoded.dictionary
        self._translations = pa.concat_arrays([self._translations, *new_translations])
        result = self._translations.take(dict_encoded.indices[num_cached:])
        # Frequent words tend to appear early, so evict the newest entries first.
        while (
            len(self._chunks)
            and self._chunks.nbytes + self._translations.nbytes > self._limit
        ):
            half = len(self._chunks) // 2
            self._chunks, self._translations = (
                self._chunks[:half],
                self._translations[:half],
            )
        return result


class Codec:
    """A per-task model instance, with caches for marked ``words`` and for ``runs`` of token ids."""

    def __init__(self, model: PieceModel):
        self._model = SentencePieceProcessor(model_proto=model.definition)
        self._bare = SentencePieceProcessor(
            model_proto=model.definition + _IDENTITY_NORMALIZER_SPEC
        )
        ids = list(range(self._model.vocab_size()))
        pieces = self._model.id_to_piece(ids)
        self.splits_at_markers = WORD_BOUNDARY_MARKER in pieces and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        self._opens_word = np.array(
            [piece.startswith(WORD_BOUNDARY_MARKER) for piece in pieces]
        )
        self._is_visible = np.array(
            [bool(piece.strip(WORD_BOUNDARY_MARKER)) for piece in pieces]
        )
        self._is_visible &= ~np.array(self._model.is_control(ids))
        self._is_visible[self._model.unk_id()] = False
        # Decoding strips a text's leading space, so non-initial runs are prefixed with this piece.
        self._lead = int(
            np.flatnonzero(self._is_visible & ~np.array(self._model.is_byte(ids)))[0]
        )
        self.words = ChunkCache(self.segment, TABLE_BYTES)
        self.runs = ChunkCache(self._spell, TABLE_BYTES)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode texts, yielding their token id lists in batches."""
        for chunk in iter_text_chunks(texts, CHUNK_BYTES):
            words, text_offsets = self.marked_words(
                to_binary_array(chunk.data, chunk.bounds)
            )
            ids, word_offsets = to_bytes_and_offsets(self.words.join(words))
            yield unpack_id_lists(to_binary_array(ids, word_offsets[text_offsets]))

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.StringArray]:
        """Decode token id lists, yielding their texts in batches."""
        for chunk in iter_text_chunks(self._known_ids(id_lists), CHUNK_BYTES):
            ids = chunk.data.view(TOKEN_ID_DTYPE)
            offsets = chunk.bounds // TOKEN_ID_DTYPE.itemsize
            starts = (
                np.flatnonzero(self._opens_word[ids[1:]] & self._is_visible[ids[:-1]])
                + 1
            )
            run_offsets = _merge_boundaries(starts, offsets)
            # Complement each text's first id to distinguish its first run from an equal later one.
            flagged_ids = ids.copy()
            flagged_ids[offsets[:-1][np.diff(offsets) > 0]] ^= -1
            text, byte_offsets = to_bytes_and_offsets(
                self.runs.join(
                    to_binary_array(flagged_ids, run_offsets * TOKEN_ID_DTYPE.itemsize)
                )
            )
            yield to_binary_array(
                text, byte_offsets[np.searchsorted(run_offsets, offsets)]
            ).cast(pa.string())

    def marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts, returning a flat word array and the texts' offsets into it."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        normalized = pa.array(map(self._model.normalize, raw_texts), pa.large_binary())
        data, text_offsets = to_bytes_and_offsets(normalized)
        word_offsets = _merge_boundaries(self._word_starts(data), text_offsets)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def segment(self, words: pa.Array) -> pa.Array:
        """Tokenize each marked word and return its ids packed as bytes."""
        ids = self._bare.encode(words.to_pylist(), num_threads=1)
        id_lists = pa.array(ids, pa.large_list(pa.int32()))
        return to_binary_array(
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return the offset of only the first marker in each run, since pieces may span a run."""
        marker = WORD_BOUNDARY_MARKER.encode()
        positions = (
            np.flatnonzero(data == marker[0])
            if self.splits_at_markers
            else np.empty(0, int)
        )
        for offset in range(1, len(marker)):
            positions = positions[data[positions + offset] == marker[offset]]
        return positions[np.diff(positions, prepend=positions[:1]) != len(marker)]

    def _spell(self, runs: pa.Array) -> pa.Array:
        flagged_runs = unpack_id_lists(runs).to_pylist()
        decoder_inputs = [
            [~run[0], *run[1:]] if run[0] < 0 else [self._lead, *run]
            for run in flagged_runs
        ]
        prefix, *texts = self._model.decode(
            [[self._lead], *decoder_inputs], num_threads=1
        )
        run_texts = [
            text if run[0] < 0 else text[len(prefix) :]
            for run, text in zip(flagged_runs, texts)
        ]
        return pa.array(run_texts, pa.large_binary())

    def _known_ids(self, id_lists: pa.ListArray) -> pa.Array:
        """Pack each list as bytes, dropping nulls and mapping out-of-vocabulary ids to UNK."""
        values = id_lists.flatten()
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0), dtype=np.int64)
        )
        if values.null_count:
            offsets -= np.searchsorted(np.flatnonzero(values.is_null()), offsets)
        ids = values.drop_null().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._opens_word)), ids, self._model.unk_id()
        )
        return to_binary_array(
            ids.astype(TOKEN_ID_DTYPE, copy=False), offsets * TOKEN_ID_DTYPE.itemsize
        )


def _merge_boundaries(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[starts] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def unpack_id_lists(packed: pa.Array) -> pa.ListArray:
    """Convert packed bytes to token id lists without copying the ids."""
    data, offsets = to_bytes_and_offsets(packed)
    return pa.ListArray.from_arrays(
        (offsets // TOKEN_ID_DTYPE.itemsize).astype(np.int32), data.view(TOKEN_ID_DTYPE)
    )
