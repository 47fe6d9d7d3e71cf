"""Find a backup for each employee: a colleague with a highly similar skill set.

This avoids an all-pairs comparison of employees. Identical skill sets are first deduplicated by
fingerprint. Each set, regardless of size, is then hashed into MinHash LSH bands (Broder, 1997) and
compared exactly with a fixed number of leaders per bucket, so the cost stays linear however many
employees share skills. The exact search instead joins sets on shared rare skills, and compares sets
with the same size and common skills only once, as a group.

Each set carries two 64-bit bitmaps: one for the most common skills and a hashed sketch of the rest.
These prune most candidate pairs at the join (Sandes et al., 2020), so few pairs are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from skillatlas.plans.joins import attach, tiled_join
from skillatlas.plans.lineage import (
    Measured,
    materialize,
    materialize_as_table,
    measure,
)
from skillatlas.plans.ranking import add_row_numbers, top_k_per_group
from skillatlas.plans.sizing import repartition_for_rows

# With 32 bands of three hashes, two sets of similarity 0.6 collide with 99.96% probability. The
# wider bands isolate close matches when the narrow bands produce oversized buckets.
NUM_MINHASHES = 96
BAND_WIDTHS = (3, 4, 6, 12)

# Number of most frequent skills that get a dedicated bit in a 64-bit bitmap.
NUM_COMMON_SKILLS = 64

# An LSH bucket is hot if it holds more than CROWD sets from a sample of about SAMPLED_SETS.
CROWD, SAMPLED_SETS = 16, 4_096

# Checking a pair takes only a few instructions, so tiles can be large to reduce row replication.
_TILE_ROWS = 4_096

_SET_COLUMNS = ("set", "size", "common", "sketch")
_PARTNER_COLUMNS = ("partner", "partner_size", "partner_common", "partner_sketch")
_PAIR_COLUMNS = ("set", "size", "partner", "partner_size")


def find_employee_backups(
    clean_df: DataFrame,
    min_similarity: float = 0.6,
    minhashes: int = NUM_MINHASHES,
    leaders: int = 2,
    exact: bool = False,
) -> DataFrame:
    """Return ``(employee_id, backup_id, shared_skills, similarity)`` by exact Jaccard similarity.

    Increasing ``minhashes`` or ``leaders`` per bucket makes it more likely that an employee's best
    match is among the candidates. ``exact`` guarantees this, but its cost is quadratic in the
    number of distinct combinations of common skills and in the number of holders of a rare skill.
    """
    if leaders < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "A band needs a leader, and min_similarity must be above 0 and at most 1."
        )
    employee_skills = materialize_as_table(clean_df.select("employee_id", "skill"))
    fingerprint = array(*[bit_xor(xxhash64(lit(seed), "skill")) for seed in (1, 2)])
    employees = materialize_as_table(
        employee_skills.groupBy("employee_id").agg(
            count("*").alias("size"), fingerprint.alias("fingerprint")
        )
    )
    distinct_sets = employees.groupBy("size", "fingerprint").agg(
        F.min("employee_id").alias("first"), F.max("employee_id").alias("last")
    )
    # Set IDs are assigned in size order, so the lowest ID in a bucket is its smallest set.
    sets = measure(
        add_row_numbers(distinct_sets, [], ["size", "first"], "set"), as_table=True
    )
    has_duplicate = col("first") != col("last")

    duplicate_id = when(col("employee_id") == col("first"), col("last")).otherwise(
        col("first")
    )
    identical_matches = (
        attach(employees, sets, ["size", "fingerprint"])
        .where(has_duplicate)
        .select(
            "employee_id",
            duplicate_id.alias("backup_id"),
            col("size").alias("shared_skills"),
        )
        .withColumn("similarity", lit(1.0))
    )

    representatives = sets.select(col("first").alias("employee_id"), "set", "size")
    set_skills = _add_set_features(
        attach(employee_skills, representatives, "employee_id").drop("employee_id")
    )
    if exact:
        candidates = _prefix_filter_candidates(
            set_skills.frame.where(_is_rare()), min_similarity
        )
        pairs = _verify_candidates(candidates, set_skills, min_similarity)
        pairs = pairs.unionByName(
            _best_by_common_skills(set_skills.frame, min_similarity)
        )
    else:
        candidates = _lsh_candidates(set_skills.frame, sets.rows, minhashes, leaders)
        pairs = _verify_candidates(candidates, set_skills, min_similarity)
    best_matches = _select_best_partners(pairs)
    singletons = sets.frame.where(~has_duplicate).select(
        "set", col("first").alias("employee_id")
    )
    backups = sets.select(col("set").alias("partner"), col("first").alias("backup_id"))
    similar_matches = attach(best_matches.join(singletons, "set"), backups, "partner")
    return identical_matches.unionByName(
        similar_matches.select(*identical_matches.columns)
    )


def _jaccard_similarity(shared: Column) -> Column:
    return shared / (col("size") + col("partner_size") - shared)


def _select_best_partners(pairs: DataFrame) -> DataFrame:
    """Return each set's most similar partner, considering both directions of every pair."""

    def build_directed_match(
        set_col: str, partner_col: str, partner_size_col: str
    ) -> Column:
        match = struct(
            _jaccard_similarity(col("shared_skills")).alias("similarity"),
            "shared_skills",
            col(partner_col).alias("partner"),
            col(partner_size_col).alias("partner_size"),
        )
        return struct(col(set_col).alias("set"), match.alias("match"))

    both_directions = array(
        build_directed_match("set", "partner", "partner_size"),
        build_directed_match("partner", "set", "size"),
    )
    best_matches = (
        pairs.select(inline(both_directions))
        .groupBy("set")
        .agg(F.max("match").alias("match"))
    )
    return best_matches.select("set", "match.*")


def _add_set_features(set_skills: DataFrame) -> Measured:
    """Encode each skill as a global ``number`` and a ``rank`` within its set, most frequent first.

    Each row also gets the skill's ``hash`` and its set's two bitmaps, ``common`` and ``sketch``.
    """
    measured = measure(set_skills, as_table=True)
    skill_counts = measured.frame.groupBy("skill").agg(count("*").alias("holders"))
    skill_numbers = add_row_numbers(
        skill_counts, [], [desc("holders"), "skill"], "number"
    ).drop("holders")
    numbered = attach(measured.frame, skill_numbers, "skill").select(
        "set", "size", "number", xxhash64("skill").alias("hash")
    )
    rank_window = Window.partitionBy("set").orderBy("number")
    set_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def build_bitmap(is_included: Column, position: Column) -> Column:
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), pmod(position, 64).cast("int")
        )
        return bit_or(when(is_included, bit).otherwise(0)).over(set_window)

    with_features = repartition_for_rows(numbered, measured.rows, "set").select(
        "*",
        row_number().over(rank_window).alias("rank"),
        build_bitmap(~_is_rare(), col("number") - 1).alias("common"),
        build_bitmap(_is_rare(), col("hash")).alias("sketch"),
    )
    return measure(with_features, as_table=True)


def _is_rare() -> Column:
    return col("number") > NUM_COMMON_SKILLS


def _count_shared_common_skills() -> Column:
    return bit_count(col("common").bitwiseAND(col("partner_common"))).cast("bigint")


def _prefix_filter_candidates(
    set_skills: DataFrame, min_similarity: float
) -> DataFrame:
    """Generate candidate pairs with ``partner <= set`` by prefix filtering (Xiao et al., 2008).

    Two sets that share ``n`` skills must share one outside the ``n - 1`` most common of either set.
    """

    def select_prefix(min_overlap_ratio: float) -> DataFrame:
        return set_skills.where(col("rank") >= col("size") * (min_overlap_ratio - 1e-9))

    larger = select_prefix(min_similarity).select("number", *_SET_COLUMNS)
    smaller = select_prefix(2 * min_similarity / (1 + min_similarity)).select(
        "number", *_alias_as_partner()
    )
    return tiled_join(larger, smaller, "number", _TILE_ROWS).where("partner <= set")


def _best_by_common_skills(set_skills: DataFrame, min_similarity: float) -> DataFrame:
    """Find each set's best partner, counting only common skills toward the overlap.

    Sets with the same size and common skills form a group, represented by its highest set ID. The
    overlap of a pair that also shares a rare skill is underestimated, so its exact count wins later.
    """
    may_match = bit_count("common") >= col("size") * (min_similarity - 1e-9)
    eligible = set_skills.where(may_match & ~_is_rare())
    members = eligible.where("rank = 1").select("set", "size", "common")
    last_two = top_k_per_group(members, ["size", "common"], [desc("set")], 2)
    groups = materialize_as_table(
        last_two.groupBy("size", "common").agg(
            F.max("set").alias("last"), F.min("set").alias("second")
        )
    )
    representatives = eligible.join(
        groups.select(col("last").alias("set")), "set", "semi"
    )
    candidates = _prefix_filter_candidates(
        materialize_as_table(representatives), min_similarity
    ).where("partner < set")
    is_similar = _jaccard_similarity(col("shared_skills")) >= min_similarity
    cross_group_pairs = candidates.select(
        *_PAIR_COLUMNS, _count_shared_common_skills().alias("shared_skills")
    ).where(is_similar)
    # A group can have thousands of matches, so reduce them with a hash aggregate to avoid a sort.
    set_cols = _PAIR_COLUMNS[:2]
    partner_cols = _PAIR_COLUMNS[2:]
    swapped = struct(
        *[
            col(old).alias(new)
            for old, new in zip(partner_cols + set_cols, _PAIR_COLUMNS)
        ]
    )
    best_matches = _select_best_partners(
        cross_group_pairs.select(
            inline(array(struct(*_PAIR_COLUMNS), swapped)), "shared_skills"
        )
        .groupBy(*set_cols, "partner_size", "shared_skills")
        .agg(F.max("partner").alias("partner"))
    )
    group_matches = groups.join(
        best_matches.withColumnRenamed("set", "last"), "last", "left"
    )

    def build_match(partner: Column, size_col: str, shared: Column) -> Column:
        sizes = col(size_col).alias("partner_size"), shared.alias("shared_skills")
        return struct(partner.alias("partner"), *sizes)

    same_group_partner = when(col("set") == col("last"), col("second")).otherwise(
        col("last")
    )
    matches = array(
        build_match(col("partner"), "partner_size", col("shared_skills")),
        build_match(same_group_partner, "size", bit_count("common").cast("bigint")),
    )
    pairs = attach(members, group_matches, ["size", "common"]).select(
        "set", "size", inline(matches)
    )
    return pairs.where((col("set") != col("partner")) & is_similar)


def _alias_as_partner() -> list[Column]:
    return [
        col(name).alias(alias) for name, alias in zip(_SET_COLUMNS, _PARTNER_COLUMNS)
    ]


def _lsh_candidates(
    set_skills: DataFrame, num_sets: int, minhashes: int, num_leaders: int
) -> DataFrame:
    """Pair each set with ``num_leaders`` leaders from each of its LSH buckets.

    One leader is the bucket's smallest set, and the rest are sampled by hash. Most buckets hold few
    sets and get their leaders in a single shuffle. Leaders of hot buckets are broadcast instead, so
    those buckets' rows are not shuffled. The sample size bounds the number of hot buckets.
    """
    minhash_sql = ", ".join(f"min(xxhash64(hash, {seed}))" for seed in range(minhashes))
    bands = [
        f"xxhash64(slice(minima, {start + 1}, {width}))"
        for width in BAND_WIDTHS
        for start in range(0, minhashes - width + 1, width)
    ]
    signatures = materialize(
        repartition_for_rows(
            set_skills.select(*_SET_COLUMNS, "hash"), num_sets * len(bands), "set"
        )
        .groupBy(*_SET_COLUMNS)
        .agg(expr(f"array({minhash_sql})").alias("minima"))
        .select(*_SET_COLUMNS, expr(f"array({', '.join(bands)})").alias("signatures"))
    ).select(*_SET_COLUMNS, explode("signatures").alias("signature"))

    sampling_keys = [
        xxhash64("signature", "set", *[lit(0)] * i) for i in range(num_leaders - 1)
    ]
    leader_aggs = [
        min_by(struct(*_alias_as_partner()), key)
        for key in [*sampling_keys, col("set")]
    ]
    sample = signatures.where(col("set") % max(1, num_sets // SAMPLED_SETS) == 0)
    hot_buckets = sample.groupBy("signature").count().where(col("count") > CROWD)
    hot_leaders = materialize(
        signatures.join(broadcast(hot_buckets), "signature", "semi")
        .groupBy("signature")
        .agg(array(*leader_aggs).alias("leaders"))
    )
    cold_rows = signatures.join(
        broadcast(hot_leaders.select("signature")), "signature", "anti"
    )
    bucket_window = Window.partitionBy("signature")
    cold_with_leaders = repartition_for_rows(
        cold_rows, num_sets * len(bands), "signature"
    ).withColumn(
        "leaders", array(*[leader.over(bucket_window) for leader in leader_aggs])
    )
    with_leaders = cold_with_leaders.unionByName(
        signatures.join(broadcast(hot_leaders), "signature")
    )
    return with_leaders.select(*_SET_COLUMNS, inline("leaders"))


def _verify_candidates(
    candidates: DataFrame, set_skills: Measured, min_similarity: float
) -> DataFrame:
    """Return the pairs that meet ``min_similarity``, computed from actual skills, not hashes.

    Each differing bit implies a skill held by only one set, which gives an upper bound on the
    overlap. Rare skills are joined only for pairs that pass this bound and whose sketches overlap.
    """
    hamming_distance = expr(
        "bit_count(common ^ partner_common) + bit_count(sketch ^ partner_sketch)"
    )
    bitmap_bound = shiftright(col("size") + col("partner_size") - hamming_distance, 1)
    max_overlap = least(bitmap_bound, "size", "partner_size")
    filtered_pairs = materialize_as_table(
        candidates.where(
            (col("set") != col("partner"))
            & (_jaccard_similarity(max_overlap) >= min_similarity)
        )
        .select(
            *_PAIR_COLUMNS,
            _count_shared_common_skills().alias("shared_skills"),
            expr("(sketch & partner_sketch) != 0").alias("overlaps"),
        )
        .distinct()
    )
    rare_skills = set_skills.where(_is_rare()).select("set", "number")
    own_skills = attach(rare_skills.frame, filtered_pairs.where("overlaps"), "set")
    partner_skills = rare_skills.select(col("set").alias("partner"), "number")
    shared_rare = attach(own_skills, partner_skills, ["partner", "number"], "semi")
    return (
        filtered_pairs.select(*_PAIR_COLUMNS, "shared_skills")
        .unionByName(shared_rare.select(*_PAIR_COLUMNS, lit(1).alias("shared_skills")))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared_skills").alias("shared_skills"))
        .where(_jaccard_similarity(col("shared_skills")) >= min_similarity)
    )
