"""Near-duplicate document detection using SimHash (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated first, so exact duplicates become a single node. The distinct values
are replicated to shards so that any pair within the maximum Hamming distance shares a shard, using
the lowest replication factor their count allows. Each shard is indexed by one BK-tree, and
fingerprints are compared only through the tree search. Trees are broadcast to their probe
fingerprints when their measured size allows, and shuffle-joined on the shard otherwise. Oversized
shards are split into parts, each with its own tree.
"""

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from skillatlas.llm.bk_trees import BKTree, build_tree, search_tree
from skillatlas.llm.columns import pack_row, unpack_row
from skillatlas.llm.groups import UnionFind, add_component_leaders
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import Measured, materialize_as_table, measure
from skillatlas.plans.ranking import top_k_per_group
from skillatlas.plans.sieve import with_suspects

HASH_SEED = 42

# Target number of fingerprints per part when splitting a shard.
PART_SIZE = 4096

_BK_TREE_SCHEMA = "shard bigint, parts bigint, part bigint, fingerprints array<bigint>, edges array<bigint>"
_STRETCH_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in more than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text
    shorter than one shingle is treated as a single shingle; null or blank text has fingerprint 0.
    Very long texts are processed in overlapping chunks to limit memory overhead.
    """

    def compute_fingerprint(data: bytes | None) -> int:
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        for words in _iter_word_chunks(data or b"", shingle_words):
            shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
            hashes = map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
            )
            bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(
                -1, 64
            )
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
            num_shingles = num_shingles + len(bits)
        return np.packbits(2 * bit_counts > num_shingles).view("<i8")[0]

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(data.as_py())
                for data in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return simhash_udf(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    The component id is the smallest id in the connected component, or null if all its ids are null.
    Null and blank texts are matched like any other, and duplicate rows are preserved. Other columns
    are ignored.
    """
    fingerprints_df = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    # Materializing the leaders forces a new shuffle, so Spark can split skewed fingerprint keys.
    leaders = measure(
        _find_representatives(fingerprints_df, max_distance).drop("identity"),
        as_table=True,
    )
    return attach(fingerprints_df, leaders, "node").select(
        col("identity.id").alias(id_column),
        col("node").alias("fingerprint"),
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content,
    so the result does not depend on input order. Rows that are certain to be kept are not shuffled.
    """
    fingerprints_df = _compute_fingerprints(
        documents, shingle_words, id_column, text_column
    )
    leaders_df = _find_representatives(fingerprints_df, max_distance).where(
        col("identity") == col("leader")
    )
    candidate_keys_df = materialize_as_table(
        attach(
            fingerprints_df.groupBy("identity").count(), leaders_df, "identity", "left"
        )
        .where(isnull("leader") | (col("count") > 1))
        .select(
            col("identity").cast("string").alias("key"), isnull("leader").alias("goes")
        )
    )
    tiebreaker = struct("*").dropFields(text_column).cast("string")
    # Cast the key to string so its type matches on both sides and the join reuses the window's shuffle.
    key = _row_key(id_column, text_column).cast("string")
    flagged_df = with_suspects(
        pack_row(documents, key=key, others=tiebreaker), candidate_keys_df, ["key"]
    )
    deduplicated_df = top_k_per_group(
        flagged_df.where("is_suspect"), "key", ["others"], 1
    )
    retained_df = deduplicated_df.join(candidate_keys_df.where("goes"), "key", "anti")
    return unpack_row(
        flagged_df.where(~col("is_suspect"))
        .select("row")
        .union(retained_df.select("row"))
    )


def find_near_duplicate_edges(fingerprints: Measured, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``node``.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = build_shard_masks(fingerprints.rows, max_distance)
    num_shards = max(1, math.ceil(2 * fingerprints.rows * len(masks) / PART_SIZE))
    shard_hashes = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    shard_ids = array_distinct(
        array(*[pmod(shard_hash, lit(num_shards)) for shard_hash in shard_hashes])
    )
    sharded_df = fingerprints.frame.select("node", explode(shard_ids).alias("shard"))
    oversized_shards = measure(
        sharded_df.groupBy("shard")
        .agg(ceil(count("*") / PART_SIZE).alias("parts"))
        .where("parts > 1")
    )
    parts_df = (
        attach(sharded_df, oversized_shards, "shard", "left")
        .fillna({"parts": 1})
        .groupBy("shard", "parts", pmod(xxhash64("node"), "parts").alias("part"))
        .agg(sort_array(collect_list("node")).alias("members"))
    )
    trees = measure(
        parts_df.mapInArrow(_build_bk_trees, _BK_TREE_SCHEMA), as_table=True
    )
    target_parts = explode(sequence("part", col("parts") - 1)).alias("part")
    probes_df = trees.frame.select(
        "shard", target_parts, col("fingerprints").alias("probes")
    )
    joined_df = attach(
        probes_df, trees.select("shard", "part", *BKTree._fields), ["shard", "part"]
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                tree = BKTree(
                    *(
                        _get_numpy_array(batch, name, row_index)
                        for name in BKTree._fields
                    )
                )
                probes = _get_numpy_array(batch, "probes", row_index)
                nodes, node_indices = np.unique(
                    np.append(probes, tree.fingerprints), return_inverse=True
                )
                union_find = UnionFind(len(nodes))
                for probe, node in search_tree(tree, probes, max_distance):
                    union_find.link(
                        node_indices[probe], node_indices[len(probes) + node]
                    )
                has_parent = union_find.roots != np.arange(len(nodes))
                yield pa.record_batch(
                    {"a": nodes[has_parent], "b": nodes[union_find.roots[has_parent]]}
                )

    return joined_df.mapInArrow(search_batches, "a bigint, b bigint")


def build_shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    The masks are used only for shard assignment. When the bits are split into ``max_distance + n``
    blocks, near-duplicates match on at least ``n`` of them. A larger ``n`` increases replication,
    so it is used only if the shards would otherwise be too large.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62.")
    required_bits = math.log2(max(1, 2 * num_fingerprints / PART_SIZE))
    if not required_bits:
        return [0]
    blocks_per_mask = 1 if 64 // (max_distance + 1) >= required_bits else 2
    num_blocks = max_distance + blocks_per_mask
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        int(np.uint64(sum(subset)).view(np.int64))
        for subset in combinations(blocks, blocks_per_mask)
    ]


def _row_key(id_column: str, text_column: str) -> Column:
    """Build the sort key for rows in a group, using a text hash to break null or duplicate id ties."""
    return struct(
        isnull(id_column).alias("nameless"),
        col(id_column).alias("id"),
        xxhash64(text_column, isnull(text_column)).alias("content"),
    )


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return materialize_as_table(
        documents.select(
            _row_key(id_column, text_column).alias("identity"),
            simhash(text_column, shingle_words).alias("node"),
        )
    )


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return the smallest row key of each distinct fingerprint and of its connected component."""
    nodes = measure(
        fingerprints_df.groupBy("node").agg(F.min("identity").alias("identity")),
        as_table=True,
    )
    return add_component_leaders(
        nodes.frame, find_near_duplicate_edges(nodes, max_distance), "identity"
    )


def _iter_word_chunks(data: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield the text's words in overlapping chunks, with each shingle in exactly one chunk."""
    words, start = [], 0
    while boundary := _WHITESPACE_PATTERN.search(data, start + _STRETCH_BYTES):
        words = words + data[start : boundary.start()].lower().split()
        start = boundary.start()
        if len(words) > shingle_words:
            yield words[:-1]
            words = words[-shingle_words:]
    yield words + data[start:].lower().split()


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            build_tree(_get_numpy_array(batch, "members", row_index))
            for row_index in range(batch.num_rows)
        ]
        for name, arrays in zip(BKTree._fields, zip(*trees)):
            batch = batch.append_column(name, pa.array(arrays, pa.list_(pa.int64())))
        yield batch.drop_columns("members")


def _get_numpy_array(batch: pa.RecordBatch, column: str, row_index: int) -> np.ndarray:
    return batch[column][row_index].values.to_numpy()
