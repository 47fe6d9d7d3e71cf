"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

The algorithm is online, so each task tokenizes, splits and packs its documents as it reads them.
There is no shuffle, memory is bounded by one text chunk plus the open bins, and a failed task can
simply be retried. Sequences never span tasks, so avoid very small input partitions.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from skillatlas.llm.arrays import to_binary_array, counts_to_offsets, expand_counts
from skillatlas.llm.columns import to_valid_utf8
from skillatlas.llm.tokenizer import Encoder, Vocabulary

_PIECE_SCHEMA = "piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCE_BITS_PER_PARTITION = 36
_PIECES_PER_BATCH = 1024


class OpenBins:
    """Best-fit packing state with at most ``max_open_bins`` open bins.

    Bit ``n`` of the bitset is set if any open bin has exactly ``n`` free slots.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._bitset = self._started = self.open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest bin that fits it, and return the bin id and offset.

        If no bin fits, open a new one, first closing the fullest bin if the limit has been reached.
        """
        if fit_mask := self._bitset >> length:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            if self.open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            free_slots, bin_id = self._capacity, self._started
            self._started += 1
        if free_slots > length:
            self._by_free[free_slots - length].append(bin_id)
            self._bitset |= 1 << (free_slots - length)
            self.open += 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_ids = self._by_free[free_slots]
        if len(bin_ids) == 1:
            self._bitset ^= 1 << free_slots
        self.open -= 1
        return bin_ids.pop()


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its assigned position.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a
    sequence are split: the first piece may be shorter, and the rest are full length. Within each
    text chunk, pieces are packed longest first.

    The output columns are the id, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``sequence_id``, ``offset`` (contiguous from 0) and ``ids`` (little-endian 32-bit).
    A null or empty text produces only the end id. Rows with null or duplicate ids are still packed.
    Other columns are ignored. The output is deterministic for the same input partitions.
    """
    if sequence_length < 1 or open_bins < 1:
        raise ValueError("sequence_length and open_bins must be at least 1.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        bins = OpenBins(sequence_length, open_bins)
        for batch in batches:
            base_sequence_id = (
                batch.column(2)[0].as_py() << _SEQUENCE_BITS_PER_PARTITION
            )
            for chunk, token_ids, doc_offsets in encoder.encode(batch.column(1)):
                token_ids = np.insert(
                    token_ids.astype(_TOKEN_ID_DTYPE, copy=False),
                    doc_offsets[1:],
                    end_id,
                )
                doc_indices, piece_indices, starts, lengths = _split_into_pieces(
                    np.diff(doc_offsets) + 1, sequence_length
                )
                placements = np.empty((len(lengths), 2), np.int64)
                order = np.argsort(-lengths, kind="stable")
                placements[order] = [
                    bins.place(length) for length in lengths[order].tolist()
                ]
                token_bytes = to_binary_array(
                    token_ids, counts_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize
                )
                pieces = pa.table(
                    {
                        id_column: batch.column(0).take(chunk.first_row + doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": starts,
                        "length": lengths,
                        "sequence_id": base_sequence_id + placements[:, 0],
                        "offset": placements[:, 1].copy(),
                        "ids": token_bytes.cast(pa.binary()),
                    }
                )
                yield from pieces.to_batches(_PIECES_PER_BATCH)

    texts = documents.select(
        id_column,
        to_valid_utf8(text_column).alias("_text"),
        spark_partition_id().alias("_part"),
    )
    return texts.mapInArrow(
        pack_partition,
        StructType([texts.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]),
    )


def repartition_duplicates(documents: DataFrame, max_copies: int) -> DataFrame:
    """Repartition so that duplicate rows within a partition go to different partitions.

    Sequences never span partitions, so this keeps a piece from appearing twice in one sequence.
    Spark sorts rows before round-robin partitioning, which also makes task retries deterministic.
    """
    return documents.repartition(max(max_copies, documents.rdd.getNumPartitions()))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its unpadded ``ids`` and the ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("held")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("held.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("held.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    """Return the document index, piece index, start and length of every piece, in order."""
    doc_indices, piece_indices = expand_counts(-(-doc_lengths // capacity))
    ends = (doc_lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    return doc_indices, piece_indices, starts, ends - starts


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
