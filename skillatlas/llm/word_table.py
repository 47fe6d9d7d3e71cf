"""Tokenize a corpus with SentencePiece using a lookup table of its distinct marked words.

1. Dictionary-encode each block of text into its distinct words and one index per word position.
2. Hash-partition the words into cells, each of which tokenizes every distinct word once.
3. Shuffle the token IDs back to their blocks and join them to the positions.

The positions make up most of the data. They are bucketed by block, so they are never shuffled. Each
block requests a word only once, so even a word that is a third of the corpus causes no skew.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, monotonically_increasing_id, octet_length

from skillatlas.llm.arrays import (
    SliceHasher,
    to_binary_array,
    to_bytes_and_offsets,
    counts_to_offsets,
    iter_text_chunks,
)
from skillatlas.llm.columns import to_valid_utf8
from skillatlas.llm.sentence_pieces import (
    TOKEN_ID_DTYPE,
    ChunkCache,
    Codec,
    PieceModel,
    unpack_id_lists,
)
from skillatlas.plans.joins import get_shuffle_partitions
from skillatlas.plans.lineage import materialize_as_bucketed_table, new_temp_dir

# Target text size per block and cache size limit per cell. A full cache evicts the newer half of
# its words, which are tokenized again if they recur.
BLOCK_BYTES = 1 << 24
CELL_TABLE_BYTES = 1 << 28

_SLICE_BYTES = 1 << 21
_ROW_BYTES = 64
_SIZE_BYTES = 8
_REQUESTS_SCHEMA = "array<struct<cell int, lengths binary, words binary>>"


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    decode: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID and token ``ids``, matching ``sentencepiece`` run on the full text.

    No BOS or EOS tokens are added. If ``decode`` is set, a ``decoded`` column holds the detokenized
    text. If the model's pieces span word boundary markers, each text is treated as a single word.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced before encoding. Rows with
    null IDs and duplicate rows are preserved. A very long text forms its own block and needs about
    20 times its size in memory. Other columns are dropped, and empty input gives an empty result.
    """
    texts = documents.select(
        monotonically_increasing_id().alias("serial"),
        col(id_column).alias("id"),
        to_valid_utf8(text_column).alias("text"),
    )
    total_bytes = documents.agg(F.sum(octet_length(text_column))).first()[0] or 0
    # Vocabulary size grows roughly with the square root of corpus size, so scale the cells to match.
    cells = max(get_shuffle_partitions(texts), math.isqrt(total_bytes >> 20))
    id_type = texts.schema["id"].dataType.simpleString()
    indexed = texts.mapInArrow(
        lambda batches: index_blocks(batches, Codec(model), cells),
        f"block bigint, rows array<{id_type}>, sizes binary, positions binary, cells binary, "
        f"requests {_REQUESTS_SCHEMA}",
    )
    num_buckets = max(
        get_shuffle_partitions(texts), math.ceil(total_bytes / BLOCK_BYTES)
    )
    temp_dir = new_temp_dir(documents.sparkSession, "words")
    blocks = materialize_as_bucketed_table(
        indexed, "block", num_buckets, temp_dir, shuffle=False
    )
    codec_cache = []

    def get_codec() -> Codec:
        """Lazily create one codec per task and reuse it across groups."""
        if not codec_cache:
            codec_cache.append(Codec(model))
        return codec_cache[0]

    def encode_cell(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode_cell_requests(
            requests, ChunkCache(get_codec().segment, CELL_TABLE_BYTES)
        )

    def assemble_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        parts = list(assemble_token_ids(block, responses))
        if decode:
            decoded = [
                pa.concat_arrays(list(get_codec().decode(part["ids"])))
                for part in parts
            ]
            parts = [
                part.append_column("decoded", text)
                for part, text in zip(parts, decoded)
            ]
        return pa.Table.from_batches(parts)

    responses = (
        blocks.select("block", inline("requests"))
        .repartitionById(cells, "cell")
        .groupBy("cell")
        .applyInArrow(encode_cell, "block bigint, cell int, lengths binary, ids binary")
    )
    output_schema = f"id {id_type}, ids array<int>" + (
        ", decoded string" if decode else ""
    )
    return (
        blocks.drop("requests")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(assemble_block, output_schema)
        .withColumnRenamed("id", id_column)
    )


def index_blocks(
    batches: Iterable[pa.RecordBatch], codec: Codec, cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of ``(serial, id, text)``, with its words partitioned into requests.

    ``sizes`` holds the word count of each text. ``positions`` holds dictionary indices, assigned by
    descending word frequency for better compression. ``cells`` maps each index to its cell.
    """
    hasher = SliceHasher()
    for block in _blocks(batches):
        marked = [codec.marked_words(part["text"]) for part in block]
        dict_encoded = pa.concat_arrays(
            [words for words, _ in marked]
        ).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        words = dict_encoded.dictionary.take(frequency_order)
        hashes = [
            hasher(chunk.data, chunk.bounds[:-1], chunk.bounds[1:])
            for chunk in iter_text_chunks(words, _SLICE_BYTES)
        ]
        cell_ids = (np.concatenate([np.empty(0, np.uint64), *hashes]) % cells).astype(
            TOKEN_ID_DTYPE
        )
        row_ids = pa.concat_arrays([part["id"] for part in block])
        yield pa.record_batch(
            {
                "block": block[0]["serial"][:1],
                "rows": pa.ListArray.from_arrays([0, len(row_ids)], row_ids),
                "sizes": [
                    _compress_ints(
                        np.concatenate(
                            [np.diff(offsets) for _, offsets in marked],
                            dtype=TOKEN_ID_DTYPE,
                        )
                    )
                ],
                "positions": [
                    _compress_ints(_invert_permutation(frequency_order)[codes])
                ],
                "cells": [_compress_ints(cell_ids)],
                "requests": _build_requests(words, cell_ids),
            }
        )
    # Spark reuses the worker, which would otherwise hold on to this memory in later stages.
    pa.default_memory_pool().release_unused()


def encode_cell_requests(
    requests: Iterable[pa.RecordBatch], table: ChunkCache
) -> Iterator[pa.RecordBatch]:
    """Yield the concatenated token IDs and per-word token counts for each request to one cell."""
    for batch in requests:
        for chunk in iter_text_chunks(batch["words"], _SLICE_BYTES):
            chunk_requests = batch.slice(chunk.first_row, len(chunk))
            lengths = _decompress_int_arrays(chunk_requests["lengths"], TOKEN_ID_DTYPE)
            words = _to_binary_array(
                _decompress_int_arrays(chunk_requests["words"], np.uint8), lengths
            )
            data, offsets = to_bytes_and_offsets(table.join(words))
            ids, offsets = data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
            request_offsets = counts_to_offsets(
                [len(word_lengths) for word_lengths in lengths]
            )
            spans = [
                offsets[start : end + 1]
                for start, end in zip(request_offsets, request_offsets[1:])
            ]
            yield pa.record_batch(
                {
                    "block": chunk_requests["block"],
                    "cell": chunk_requests["cell"],
                    "lengths": [
                        _compress_ints(np.diff(span).astype(TOKEN_ID_DTYPE))
                        for span in spans
                    ],
                    "ids": [_compress_ints(ids[span[0] : span[-1]]) for span in spans],
                }
            )


def assemble_token_ids(
    block: pa.Table, responses: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``(id, ids)`` for the rows of one block."""
    responses = responses.sort_by("cell")
    word_tokens = _to_binary_array(
        _decompress_int_arrays(responses["ids"], TOKEN_ID_DTYPE),
        _decompress_int_arrays(responses["lengths"], TOKEN_ID_DTYPE),
    )
    (sizes,), (positions,), (cell_ids,) = (
        _decompress_int_arrays(block[name], TOKEN_ID_DTYPE)
        for name in ("sizes", "positions", "cells")
    )
    if len(word_tokens) != len(cell_ids):
        raise RuntimeError(
            f"{len(word_tokens)} of a block's {len(cell_ids)} words came back."
        )
    word_indices = _invert_permutation(np.argsort(cell_ids, kind="stable"))[positions]
    row_ids = block["rows"][0].values
    for chunk in iter_text_chunks(
        _to_binary_array([word_indices], [sizes]), _SLICE_BYTES
    ):
        ids, offsets = to_bytes_and_offsets(
            word_tokens.take(chunk.data.view(TOKEN_ID_DTYPE))
        )
        id_lists = unpack_id_lists(
            to_binary_array(ids, offsets[chunk.bounds // TOKEN_ID_DTYPE.itemsize])
        )
        yield pa.record_batch(
            {"id": row_ids.slice(chunk.first_row, len(chunk)), "ids": id_lists}
        )


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], min(_SLICE_BYTES, BLOCK_BYTES)):
            block.append(batch.slice(chunk.first_row, len(chunk)))
            size += len(chunk.data) + _ROW_BYTES * len(chunk)
            if size >= BLOCK_BYTES:
                yield block
                block, size = [], 0
    if block:
        yield block


def _build_requests(words: pa.Array, cell_ids: np.ndarray) -> pa.ListArray:
    """Group the words by cell and return a single list with one request per non-empty cell."""
    data, offsets = to_bytes_and_offsets(
        words.take(np.argsort(cell_ids, kind="stable"))
    )
    cells, counts = np.unique(cell_ids, return_counts=True)
    cell_offsets = counts_to_offsets(counts)
    spans = [
        offsets[start : end + 1] for start, end in zip(cell_offsets, cell_offsets[1:])
    ]
    fields = {
        "cell": pa.array(cells),
        "lengths": pa.array(
            [_compress_ints(np.diff(span).astype(TOKEN_ID_DTYPE)) for span in spans],
            pa.binary(),
        ),
        "words": pa.array(
            [_compress_ints(data[span[0] : span[-1]]) for span in spans], pa.binary()
        ),
    }
    requests = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays([0, len(cells)], requests)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), TOKEN_ID_DTYPE)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _to_binary_array(values: list[np.ndarray], lengths: list[np.ndarray]) -> pa.Array:
    """Concatenate ``values`` and split them by ``lengths`` into the elements of a binary array."""
    if not values:
        return pa.array([], pa.large_binary())
    data = np.concatenate(values)
    return to_binary_array(
        data, counts_to_offsets(np.concatenate(lengths)) * data.itemsize
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle integers (low bytes first), compress them and prepend the uncompressed size."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(_SIZE_BYTES) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_int_arrays(
    compressed: pa.Array | pa.ChunkedArray, kind: np.dtype
) -> list[np.ndarray]:
    def decompress(value: bytes) -> np.ndarray:
        planes = pa.decompress(
            value[_SIZE_BYTES:], int.from_bytes(value[:_SIZE_BYTES]), "zstd"
        )
        by_plane = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
        return np.ascontiguousarray(by_plane.T).view(kind).ravel()

    return [decompress(value) for value in compressed.to_pylist()]
