"""Hard negative mining for contrastive training, using slot-decomposed selection.

Each positive of an anchor needs the top-scoring negatives in a window below its own score, and
these windows overlap. Their upper bounds partition the score range into disjoint slots, so each
negative falls in only one. Tasks keep the top k of each slot, and merging the slots from lowest to
highest then gives the top k of every window in one pass.

The search is exact. Blocks of anchors are scored against blocks of rows in tiles whose size is
bounded regardless of label skew, and only the top scores of each tile are emitted as rows.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_prepend,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    floor,
    forall,
    get,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skillatlas.functions.vectors import to_matrix, iter_row_slices
from skillatlas.plans.joins import attach, get_shuffle_partitions
from skillatlas.plans.lineage import materialize_as_table, measure
from skillatlas.plans.ranking import top_k_per_group

# Target number of vectors per block, reduced if the block would exceed the element limit.
BLOCK_VECTORS = 1 << 13
ELEMENTS_PER_BLOCK = 1 << 21

_TILES_PER_TASK = 64
_NO_SCORE = np.iinfo(np.int64).min
_TOP_SCORE = np.iinfo(np.int64).max
_EXACT_DOUBLE_LIMIT = 2.0**52

# Takes anchors, their scores and a same-label mask, and yields a mask of eligible pairs per slot.
_SlotMaskFn = Callable[[pa.Table, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return triplets: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Each element ``x`` is quantized to ``floor(scale * x)``, and a row's score is its exact inner
    product with the anchor. Rows are ordered by descending score, then ascending id. An anchor's
    positives are the top ``positives`` other rows with the same label. Each positive gets the top
    ``negatives`` rows with a different label whose scores lie within ``window_percent`` of its own
    (inclusive), ranked from 1.

    Rows are dropped if their id, label or vector is null, or any element is null or non-finite.
    Pairs are skipped if their vector lengths differ or their score overflows 64 bits. Empty vectors
    score 0. Duplicate rows are treated as separate rows. Other columns are ignored, and empty input
    produces an empty result.
    """
    min_percent, max_percent = window_percent
    if min(positives, negatives) < 1 or not 0 <= min_percent <= max_percent <= 100:
        raise ValueError(
            "The counts must be at least 1, and the window from 0 to 100 percent."
        )
    vector = col(vector_column)
    is_finite = forall(vector, lambda x: F.abs(x.cast("double") * scale) < math.inf)
    rows = materialize_as_table(
        embeddings.where(
            isnotnull(id_column) & isnotnull(label_column) & is_finite
        ).select(
            monotonically_increasing_id().alias("row"),
            col(id_column).alias("id"),
            col(label_column).alias("label"),
            size(vector).alias("length"),
            vector.alias("vector"),
            is_anchor.eqNullSafe(True).alias("is_anchor"),
        )
    )
    anchors = rows.where("is_anchor")
    top_positives = _top_k_per_slot(
        anchors, rows, ["length", "label"], _same_label_slot_mask, positives, scale
    )
    windows = materialize_as_table(
        _build_score_windows(top_positives, min_percent, max_percent).join(
            anchors, "row"
        )
    )
    slot_negatives = _top_k_per_slot(
        windows.drop("windows"),
        rows,
        ["length"],
        _score_range_slot_masks,
        negatives,
        scale,
    )
    return _top_k_per_window(windows, slot_negatives, negatives)


def exact_inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute all inner products of integer-valued doubles, with ``_NO_SCORE`` on 64-bit overflow.

    Doubles sum integers exactly up to 2**53. Pairs that might exceed this use Python integers.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        scores = (anchors @ rows.T).astype(np.int64)
        max_norms = np.abs(rows).max(axis=1, initial=0)
        l1_norms = np.abs(anchors).sum(axis=1)
        for anchor in np.flatnonzero(
            l1_norms * max_norms.max(initial=0) >= _EXACT_DOUBLE_LIMIT
        ):
            for row in np.flatnonzero(
                l1_norms[anchor] * max_norms >= _EXACT_DOUBLE_LIMIT
            ):
                score = sum(int(a) * int(b) for a, b in zip(anchors[anchor], rows[row]))
                scores[anchor, row] = score if abs(score) <= _TOP_SCORE else _NO_SCORE
    return scores


def _same_label_slot_mask(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
):
    yield same_label


def _score_range_slot_masks(
    anchors: pa.Table, scores: np.ndarray, same_label: np.ndarray
):
    """Yield a mask of negatives per slot. Slot ``n`` covers ``(limits[n + 1], limits[n]]``."""
    limits = anchors["limits"].to_pylist()
    width = max(map(len, limits))
    padded = np.array(
        [bounds + bounds[-1:] * (width - len(bounds)) for bounds in limits]
    ).T[..., None]
    for upper, lower in zip(padded, padded[1:]):
        yield ~same_label & (scores <= upper) & (scores > lower)


def _build_score_windows(
    positives: DataFrame, min_percent: int, max_percent: int
) -> DataFrame:
    """Return the score ``windows`` and descending slot ``limits`` for each anchor ``row``."""
    one_percent = col("score").cast("decimal(19,0)") * lit("0.01").cast("decimal(2,2)")
    lower = ceil(one_percent * min_percent).cast("bigint")
    upper = floor(one_percent * max_percent).cast("bigint")
    upper_bounds = sort_array(collect_set("upper"), asc=False)
    return (
        positives.withColumns({"lower": lower, "upper": upper})
        .where("lower <= upper")
        .groupBy(col("anchor").alias("row"))
        .agg(
            collect_list(struct("id", "score", "lower", "upper")).alias("windows"),
            array_append(upper_bounds, F.min("lower") - 1).alias("limits"),
        )
    )


def _top_k_per_window(
    windows: DataFrame, slot_negatives: DataFrame, count: int
) -> DataFrame:
    """Select each window's top negatives from its slot and all lower ones, down to its lower bound."""
    entries = sort_array(collect_list(struct("slot", "rank", "id", "score")))
    candidates = slot_negatives.groupBy(col("anchor").alias("row")).agg(
        entries.alias("entries")
    )

    def merge_slot(acc: Column, slot: Column) -> Column:
        slot_entries = F.filter("entries", lambda entry: entry["slot"] == slot)
        return array_prepend(acc, F.slice(concat(slot_entries, acc[0]), 1, count))

    reversed_slots = sequence(size("limits") - 2, lit(0))
    suffixes = aggregate(reversed_slots, array(F.slice("entries", 1, 0)), merge_slot)
    window_slot = array_position("limits", col("window.upper")).cast("int") - 1
    top_negatives = F.filter(
        get("suffixes", window_slot), lambda e: e["score"] >= col("window.lower")
    )
    return (
        windows.join(candidates, "row")
        .select("id", "limits", "windows", suffixes.alias("suffixes"))
        .withColumn("window", explode("windows"))
        .select("id", "window", posexplode(top_negatives).alias("place", "negative"))
        .select(
            col("id").alias("anchor_id"),
            col("window.id").alias("positive_id"),
            (col("place") + 1).alias("rank"),
            col("negative.id").alias("negative_id"),
            col("window.score").alias("positive_score"),
            col("negative.score").alias("negative_score"),
        )
    )


def _top_k_per_slot(
    anchors: DataFrame,
    rows: DataFrame,
    join_keys: list[str],
    mask_fn: _SlotMaskFn,
    count: int,
    scale: int,
) -> DataFrame:
    """Return ``(anchor, slot, rank, id, score)`` for the top ``count`` rows per anchor and slot.

    Each anchor is scored against all other rows that match it on ``join_keys``.
    """
    block_size = least(
        lit(BLOCK_VECTORS), ceil(ELEMENTS_PER_BLOCK / (col("length") + 1))
    )
    block_counts = measure(
        rows.groupBy(*join_keys)
        .agg(
            ceil(count_if("is_anchor") / block_size).alias("anchor_block"),
            ceil(F.count("*") / block_size).alias("row_block"),
        )
        .where("anchor_block > 0"),
        tiles=F.sum(col("anchor_block") * col("row_block") - 1),
    )
    tile_keys = [*join_keys, "anchor_block", "row_block"]
    # Tiles are cheap to read but expensive to score, so their partitions must not be coalesced.
    num_partitions = max(
        get_shuffle_partitions(rows),
        (block_counts.totals["tiles"] or 0) // _TILES_PER_TASK,
    )

    def group_by_tile(df: DataFrame, bucket_column: str, replica_column: str):
        tiled = attach(df, block_counts, join_keys).select(
            *df.columns,
            pmod(xxhash64("row"), col(bucket_column)).alias(bucket_column),
            explode(sequence(lit(0), col(replica_column) - 1)).alias(replica_column),
        )
        return (
            tiled.toDF(*tiled.columns)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    def score_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
        return _top_k_in_tile(
            tile_anchors, tile_rows.sort_by("id"), mask_fn, count, scale
        )

    fields = [
        *StructType.fromDDL("anchor bigint, slot int, score bigint"),
        rows.schema["id"],
    ]
    tile_top_k = (
        group_by_tile(anchors, "anchor_block", "row_block")
        .cogroup(group_by_tile(rows, "row_block", "anchor_block"))
        .applyInArrow(score_tile, StructType(fields))
    )
    return top_k_per_group(tile_top_k, ["anchor", "slot"], [desc("score"), "id"], count)


def _top_k_in_tile(
    anchors: pa.Table, rows: pa.Table, mask_fn: _SlotMaskFn, count: int, scale: int
) -> pa.Table:
    """Return the top ``count`` rows per anchor and slot within one tile (the combiner step).

    ``rows`` must be sorted by id so that ties go to the smallest id.
    """
    anchor_matrix, row_matrix = (
        np.floor(to_matrix(side["vector"]).astype(np.float64) * scale)
        for side in (anchors, rows)
    )
    labels = pa.concat_arrays(
        [side["label"].combine_chunks() for side in (anchors, rows)]
    )
    anchor_labels, row_labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
    )
    anchor_keys = anchors["row"].to_numpy()
    row_keys = rows["row"].to_numpy()

    results = [np.empty((4, 0), np.int64)]
    for batch in iter_row_slices(len(anchors) if len(rows) else 0, len(rows)):
        scores = exact_inner_products(anchor_matrix[batch], row_matrix)
        scores[anchor_keys[batch, None] == row_keys] = _NO_SCORE
        indices = np.arange(len(scores))
        for slot, mask in enumerate(
            mask_fn(anchors[batch], scores, anchor_labels[batch, None] == row_labels)
        ):
            remaining = np.where(mask, scores, _NO_SCORE)
            for _ in range(count):
                best = remaining.argmax(axis=1)
                results.append(
                    [
                        batch.start + indices,
                        [slot] * len(indices),
                        remaining[indices, best],
                        best,
                    ]
                )
                remaining[indices, best] = _NO_SCORE
    results = np.hstack(results)
    anchor, slot, score, row = results[:, results[2] != _NO_SCORE]
    return pa.table(
        {
            "anchor": anchor_keys[anchor],
            "slot": slot.astype(np.int32),
            "score": score,
            "id": rows["id"].take(row),
        }
    )
