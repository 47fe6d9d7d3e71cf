"""Near-duplicate embedding detection using spherical-cap filters and exact verification.

Each vector is decoded to the filters it passes and to its cell (the nearest direction). Vectors are
grouped by cell, and two groups that share a filter are compared once, block by block. Most filter
collisions are false positives, which sketches prune inside the join before any vector is fetched.
In a hot cell, the vectors near the centre form a separate group called a core. When the triangle
inequality proves that all vectors of two cores are linked, the links are counted without
enumerating pairs, so a large cluster of near-duplicates is processed in linear time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skillatlas.functions.vectors import to_matrix
from skillatlas.llm.arrays import build_list_array
from skillatlas.llm.filter_banks import Decoded, FilterBank
from skillatlas.llm.groups import UnionFind, add_component_leaders
from skillatlas.llm.product_codes import normalize_rows
from skillatlas.llm.sign_sketches import (
    SKETCH_WORDS,
    is_candidate_pair,
    outline,
    sketch,
)
from skillatlas.plans.joins import attach, get_shuffle_partitions, tiled_join
from skillatlas.plans.lineage import Measured, materialize_as_table, measure
from skillatlas.plans.ranking import top_k_per_group

# Approximate number of vectors per comparison block. A cell with more vectors is considered hot.
BLOCK_SIZE = 128

# Limits on the sample used to fit the filters for each vector length: vectors and total elements.
MAX_SAMPLE_VECTORS = 1_024
MAX_SAMPLE_ELEMENTS = 1 << 21

_DECODE_BATCH_SIZE = 256
_VECTORS_PER_CENTRE = 32
# Fraction of the false-negative budget allocated to the sketches. The filters get the rest.
_SKETCH_MISS_RATE = 0.05
# Safety margin in radians, well above rounding error. Borderline pairs are verified individually.
_ANGLE_MARGIN = 1e-6


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    A pair whose double-precision cosine is exactly ``min_cosine`` is linked with probability
    ``recall``, and more similar pairs with higher probability. Identical vectors are always linked,
    and pairs below the threshold never are. ``n_links`` counts a vector's direct links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` marks the rows with
    that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows are treated as separate vectors.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.

    Memory use is linear in the vector length. If all vectors of a given length fit in one block,
    they are compared directly. Otherwise a bounded sample is collected to the driver, which affects
    performance only.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1.")
    vector = col(vector_column).cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    rows = measure(
        embeddings.select(
            monotonically_increasing_id().alias("node"),
            col(id_column).alias("id"),
            when(is_valid, vector).alias("vector"),
            when(is_valid, size(vector)).alias("length"),
        ),
        as_table=True,
    )
    length_counts = (
        rows.frame.groupBy("length").count().dropna().where(col("count") > BLOCK_SIZE)
    )
    miss_rate = _SKETCH_MISS_RATE * (1 - recall)
    fit_args = (min_cosine, recall + miss_rate, seed)
    banks = {
        length: FilterBank.fit(
            _sample_unit_vectors(rows.frame, length, count), count, *fit_args
        )
        for length, count in length_counts.collect()
    }
    decoded = _decode_vectors(rows.frame.dropna(subset="length"), banks, seed)
    has_visits = any(bank.axis is not None for bank in banks.values())
    node_links = materialize_as_table(
        _find_links(decoded, min_cosine, miss_rate, has_visits)
    )

    link_counts = node_links.groupBy("node").agg(F.sum("links").alias("links"))
    edges = node_links.select(col("node").alias("a"), col("root").alias("b"))
    with_leaders = add_component_leaders(rows.frame.select("node", "id"), edges, "id")
    return attach(with_leaders, link_counts, "node", "left").select(
        col("id").alias(id_column),
        coalesce("links", lit(0)).alias("n_links"),
        col("leader").alias("component_id"),
        col("id").eqNullSafe(col("leader")).alias("kept"),
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize the vectors, rescaling first so that squaring cannot overflow or underflow."""
    matrix = to_matrix(vectors)
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0))


def _sample_unit_vectors(rows: DataFrame, length: int, count: int) -> np.ndarray:
    """Return a hash-based sample of distinct vectors of the given length, normalized."""
    limit = min(MAX_SAMPLE_VECTORS, MAX_SAMPLE_ELEMENTS // length)
    row_hash = xxhash64("vector")
    candidates = rows.where(
        (col("length") == length) & (pmod(row_hash, lit(count)) < limit)
    )
    sample = candidates.select("vector").distinct().orderBy(row_hash).limit(limit)
    return _normalize_vectors(sample.toArrow()["vector"]).reshape(-1, length)


def _decode_vectors(
    vectors: DataFrame, banks: dict[int, FilterBank], seed: int
) -> DataFrame:
    """Compute each vector's cell, filters and sketch.

    Vectors of a length that has no filter bank share one cell, where all pairs are compared.
    """

    def group_by_vector(entries: np.ndarray, count: int) -> pa.ListArray:
        vector_indices, filters = entries
        sorted_filters = filters[np.argsort(vector_indices, kind="stable")]
        return build_list_array(
            sorted_filters, np.bincount(vector_indices, minlength=count)
        )

    def decode_batch(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        units = _normalize_vectors(batch["vector"])
        count = batch.num_rows
        if bank := banks.get(length):
            decoded, (axis_angles, residuals) = bank.decode(units), bank.split(units)
            sketches = sketch(residuals, seed)
        else:
            decoded = Decoded.into(length, count)
            axis_angles = np.zeros(count)
            sketches = np.zeros((count, SKETCH_WORDS), np.int64)
        return pa.record_batch(
            {
                "node": batch["node"],
                "unit": build_list_array(units.ravel(), np.full(count, length)),
                "cell": decoded.cells,
                "is_host": decoded.is_host,
                "filters": group_by_vector(decoded.passes, count),
                "visits": group_by_vector(decoded.visits, count),
                "sketch": build_list_array(
                    sketches.ravel(), np.full(count, SKETCH_WORDS)
                ),
                "tilt": axis_angles,
            }
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(batch["length"]).to_pylist():
                same_length = batch.filter(pc.equal(batch["length"], length))
                for start in range(0, same_length.num_rows, _DECODE_BATCH_SIZE):
                    yield decode_batch(
                        same_length.slice(start, _DECODE_BATCH_SIZE), length
                    )

    schema = (
        "node bigint, unit array<double>, cell bigint, is_host boolean, "
        "filters array<bigint>, visits array<bigint>, sketch array<bigint>, tilt double"
    )
    return materialize_as_table(
        vectors.select("node", "vector", "length").mapInArrow(decode_partition, schema)
    )


def _find_links(
    decoded: DataFrame, min_cosine: float, miss_rate: float, has_visits: bool
) -> DataFrame:
    """Return ``(node, links, root)`` rows: a partial link count and a node in the same component."""
    max_angle = math.acos(min_cosine) - _ANGLE_MARGIN
    centres = _compute_hot_cell_centres(decoded)
    with_angles = attach(decoded, centres, "cell", "left").withColumn(
        "angle", _angle_between("unit", "centre")
    )
    in_core = coalesce(col("angle") <= max_angle / 3, lit(False))
    members = with_angles.withColumns(
        {"core": in_core, "group": xxhash64("cell", in_core)}
    )
    if centres.rows:
        members = materialize_as_table(members.drop("centre"))
    groups = measure(
        members.groupBy("group", "cell", "core").agg(
            F.count("*").alias("size"),
            F.min("node").alias("root"),
            F.max("angle").alias("radius"),
            outline("sketch", "tilt").alias("outline"),
        ),
        as_table=True,
    )
    cores = measure(attach(groups.frame.where("core").drop("outline"), centres, "cell"))

    is_candidate = is_candidate_pair("outline_a", "outline_b", min_cosine, miss_rate)
    pairs = _find_candidate_group_pairs(members, groups.frame, is_candidate, has_visits)
    for side in "ab":
        core_stats = _add_side_suffix(cores, side, "centre", "radius", "size", "root")
        pairs = attach(pairs, core_stats, f"group_{side}", "left")
    angle_bound = (
        _angle_between("centre_a", "centre_b") + col("radius_a") + col("radius_b")
    )
    pairs = materialize_as_table(
        pairs.withColumn("whole", coalesce(angle_bound <= max_angle, lit(False))).drop(
            "centre_a", "centre_b"
        )
    )
    counted_links = _count_fully_linked_pairs(members, pairs.where("whole"))
    verified_links = _verify(members, groups, pairs.where("not whole"), min_cosine)
    return counted_links.unionByName(verified_links)


def _compute_hot_cell_centres(decoded: DataFrame) -> Measured:
    """Estimate each hot cell's mean direction from a sample. Any centre gives correct results."""
    hot_cells = measure(
        decoded.groupBy("cell").count().where(col("count") > BLOCK_SIZE)
    )
    hot_vectors = attach(decoded.select("cell", "unit"), hot_cells, "cell", "semi")
    sample = top_k_per_group(
        hot_vectors, "cell", [xxhash64("unit")], _VECTORS_PER_CENTRE
    )
    units = sample.groupBy("cell").agg(sort_array(collect_list("unit")).alias("units"))
    zero_vector = transform(col("units")[0], lambda x: x * 0)
    vector_sum = aggregate(
        "units", zero_vector, lambda acc, unit: zip_with(acc, unit, lambda a, b: a + b)
    )
    return measure(units.select("cell", vector_sum.alias("centre")))


def _find_candidate_group_pairs(
    members: DataFrame, groups: DataFrame, is_candidate: Column, has_visits: bool
) -> DataFrame:
    """Return distinct candidate pairs of groups that share a filter.

    Each group with multiple members is also paired with itself. Most filters match only one group,
    so group summaries are joined only to the entries of shared filters.
    """
    exploded = members.select("group", explode("filters").alias("filter"), "angle")
    # Only hot cells (non-null angle) repeat filters often enough to be worth deduplicating first.
    hot, regular = (
        exploded.where(f"angle is {negation} null").drop("angle")
        for negation in ("not", "")
    )
    filter_window = Window.partitionBy("filter")
    is_shared = F.min("group").over(filter_window) < F.max("group").over(filter_window)
    flagged = regular.union(hot.distinct()).withColumn("is_shared", is_shared)
    entries = _attach_group_summaries(flagged.where("is_shared"), groups)
    pairs = _join_groups_on_filter(
        entries, entries, (col("group_a") < col("group_b")) & is_candidate
    )
    self_pairs = groups.where("size > 1").selectExpr(
        "group as group_a", "group as group_b"
    )
    if has_visits:
        pairs = pairs.union(_find_visited_group_pairs(members, groups, is_candidate))
    return pairs.distinct().unionByName(self_pairs)


def _find_visited_group_pairs(
    members: DataFrame, groups: DataFrame, is_candidate: Column
) -> DataFrame:
    """Pair each host (near-axis) group with the candidate groups that probe any of its filters."""
    host_filters = members.where("is_host").select(
        "group", explode("filters").alias("filter")
    )
    hosts = _attach_group_summaries(host_filters, groups)
    visits = members.select("group", explode("visits").alias("filter"))
    probes = _attach_group_summaries(
        attach(visits, hosts.select("filter").distinct(), "filter", "semi"), groups
    )
    pairs = _join_groups_on_filter(hosts, probes, is_candidate)
    return pairs.select(least("group_a", "group_b"), greatest("group_a", "group_b"))


def _attach_group_summaries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Deduplicate ``(filter, group)`` entries, join each group's ``outline`` and materialize."""
    deduplicated = entries.select("filter", "group").distinct()
    return materialize_as_table(
        attach(deduplicated, groups.select("group", "outline"), "group")
    )


def _join_groups_on_filter(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Return pairs of groups that share a filter, applying ``condition`` inside the join."""
    sides = [
        entries.withColumnsRenamed(
            {"group": f"group_{side}", "outline": f"outline_{side}"}
        )
        for side, entries in zip("ab", (left, right))
    ]
    return tiled_join(*sides, "filter").where(condition).select("group_a", "group_b")


def _count_fully_linked_pairs(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Derive each core member's link count from the sizes of the cores fully linked to its own."""
    is_self_pair = col("group_a") == col("group_b")
    forward = pairs.select(
        "group_a", col("size_b") - is_self_pair.cast("int"), "root_b"
    )
    reverse = pairs.where(~is_self_pair).select("group_b", "size_a", "root_a")
    partial_counts = forward.union(reverse).toDF("group", "links", "root")
    totals = measure(
        partial_counts.groupBy("group").agg(
            F.sum("links").alias("links"), F.min("root").alias("root")
        )
    )
    root_edges = pairs.select(
        col("root_a").alias("node"), lit(0).alias("links"), col("root_b").alias("root")
    )
    member_links = attach(
        members.where("core").select("group", "node"), totals, "group"
    )
    return member_links.select("node", "links", "root").unionByName(root_edges)


def _verify(
    members: DataFrame, groups: Measured, pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Verify each group pair by computing all pairwise cosines, block by block."""
    num_blocks = ceil(col("size") / BLOCK_SIZE).alias("blocks")
    large_groups = measure(
        groups.frame.where(col("size") > BLOCK_SIZE).select("group", num_blocks)
    )
    blocks = measure(
        attach(members.select("group", "node", "unit"), large_groups, "group", "left")
        .fillna({"blocks": 1})
        .groupBy("group", pmod(xxhash64("node"), "blocks").alias("block"))
        .agg(collect_list(struct("node", "unit")).alias("held"))
        .select(
            "group",
            "block",
            col("held.node").alias("nodes"),
            flatten("held.unit").alias("units"),
        ),
        as_table=True,
    )
    tiles = pairs.select("group_a", "group_b")
    for side in "ab":
        with_counts = attach(
            tiles,
            _add_side_suffix(large_groups, side, "blocks"),
            f"group_{side}",
            "left",
        )
        block_ids = sequence(lit(0), coalesce(f"blocks_{side}", lit(1)) - 1)
        tiles = with_counts.withColumn(f"block_{side}", explode(block_ids))
    # Tile keys are small but joining in their vectors is expensive, so repartition first.
    tiles = tiles.where("group_a != group_b or block_a <= block_b")
    tiles = tiles.repartition(get_shuffle_partitions(tiles), *tiles.columns)
    for side in "ab":
        side_blocks = _add_side_suffix(blocks, side, "block", "nodes", "units")
        tiles = attach(tiles, side_blocks, [f"group_{side}", f"block_{side}"])

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_links = [
                links
                for tile in zip(*map(_iter_list_arrays, batch.columns))
                if (links := _find_links_in_tile(*tile, min_cosine)) is not None
            ]
            if tile_links:
                yield pa.record_batch(
                    list(np.hstack(tile_links)), ["node", "links", "root"]
                )

    tile_vectors = tiles.select("nodes_a", "units_a", "nodes_b", "units_b")
    return tile_vectors.mapInArrow(
        compare_tiles, "node bigint, links bigint, root bigint"
    )


def _find_links_in_tile(
    nodes_a, units_a, nodes_b, units_b, min_cosine: float
) -> np.ndarray | None:
    """Return a 3-row array of two blocks' linked nodes, link counts and roots, or None if empty."""
    cosines = units_a.reshape(len(nodes_a), -1) @ units_b.reshape(len(nodes_b), -1).T
    a, b = np.nonzero(cosines >= min_cosine)
    if nodes_a[0] == nodes_b[0]:
        nodes, a, b = nodes_a, a[a < b], b[a < b]
    else:
        nodes = np.append(nodes_a, nodes_b)
        b = b + len(nodes_a)
    if not len(a):
        return None
    union_find = UnionFind(len(nodes))
    union_find.link(a, b)
    link_counts = np.bincount(np.append(a, b), minlength=len(nodes))
    return np.stack([nodes, link_counts, nodes[union_find.roots]])[:, link_counts > 0]


def _iter_list_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    offsets = column.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def _add_side_suffix(table: Measured, side: str, *columns: str) -> Measured:
    return table.select(
        *[col(name).alias(f"{name}_{side}") for name in ("group", *columns)]
    )


def _angle_between(a: str, b: str) -> Column:
    """Return the angle between two vectors, or null if either is null or zero."""

    def dot(x: str, y: str) -> Column:
        return aggregate(
            zip_with(x, y, lambda p, q: p * q), lit(0.0), lambda acc, p: acc + p
        )

    cosine = try_divide(dot(a, b), sqrt(dot(a, a) * dot(b, b)))
    return when(isnotnull(a) & isnotnull(b), acos(F.round(cosine, 14)))
