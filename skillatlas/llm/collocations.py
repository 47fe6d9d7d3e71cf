"""Find collocations from sorted n-gram count streams, using the layout of Heafield et al. (2013).

The counts for each phrase length form a stream. In prefix order a phrase immediately precedes its
right extensions, so a merge join with one cursor per stream gives each phrase the counts of its
prefixes and of its most frequent extension. The same pass in suffix order gives the counts of its
suffixes and left extensions. No hash lookups are needed. The streams are range-partitioned evenly,
and a prefix whose extensions span several partitions is replicated at the start of each.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_prepend,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    inline,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
)

from skillatlas.llm.arrays import build_list_array
from skillatlas.llm.phrase_counts import frequent_phrases
from skillatlas.llm.ranges import compute_key_ranges
from skillatlas.plans.joins import get_shuffle_partitions
from skillatlas.plans.lineage import materialize_as_table, measure
from skillatlas.plans.ranking import add_row_numbers

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
PHRASES_PER_RANGE = 1 << 22


def find_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    covered_percent: int = 50,
    top: int | None = 2000,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``top`` collocations per language, or all of them if ``top`` is None.

    The output columns are lang, rank, phrase, a, l, r, n and score.

    A candidate has two to ``max_words`` words, as tokenized by ``frequent_phrases``, and occurs
    ``a`` >= ``min_count`` times among the ``n`` words of its language. Each split into two parts,
    with counts ``l`` and ``r``, scores floor(1,000,000 * a^2 / (l * r)) in exact arithmetic. The
    minimum score is used, with ties going to the first split. A candidate is dropped if a longer
    one contains it and has at least ``covered_percent`` percent of its count. Results are ranked by
    descending score, then descending ``a``, then the phrase's bytes.

    A null language becomes 'und', null text is treated as empty, and rows are not deduplicated. A
    very long text needs about four times its size in memory. Other columns are ignored, and empty
    input gives an empty result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "A collocation has at least two words and occurs at least once."
        )
    language = coalesce(col(language_column).cast("string"), lit(UNKNOWN_LANGUAGE))
    counts = frequent_phrases(documents, language, max_words, min_count, text_column)
    is_covered = 100 * _to_decimal("extension") >= covered_percent * _to_decimal(
        "count"
    )
    scored_df = (
        add_context_counts(counts)
        .where((size("words") > 1) & ((col("extension") == 0) | ~is_covered))
        .select(
            col("group").alias("lang"),
            array_join("words", " ").alias("phrase"),
            col("count").alias("a"),
            col("beginnings")[0].alias("n"),
            inline(array(_min_split_score())),
        )
    )
    sort_order = [desc("score"), desc("a"), "phrase"]
    ranked_df = add_row_numbers(materialize_as_table(scored_df), "lang", sort_order)
    top_df = ranked_df if top is None else ranked_df.where(col("rank") <= top)
    return top_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def add_context_counts(counts: DataFrame) -> DataFrame:
    """Add prefix, suffix and extension counts to the output of ``frequent_phrases``.

    ``beginnings[k]`` and ``endings[k]`` are the counts of the phrase's ``k``-word prefix and suffix.
    ``extension`` is the highest count among frequent phrases that extend it by one word, or 0 if
    there are none.
    """
    measured = measure(
        counts.withColumn("extension", lit(0).cast("bigint")), as_table=True
    )
    prefix_counts_df = _add_prefix_counts(
        measured.frame, measured.rows, col("words"), "beginnings"
    )
    return _add_prefix_counts(
        prefix_counts_df, measured.rows, reverse("words"), "endings"
    )


def merge_join_phrase_streams(
    batches: Iterable[pa.RecordBatch], parts: str
) -> Iterator[pa.RecordBatch]:
    """Merge-join the streams for all phrase lengths, which arrive interleaved in sorted order.

    Each stream's cursor stays on its latest phrase until the longer streams have advanced past that
    phrase's extensions. Only the rows at the cursors are carried over to the next batch.
    """
    carryover = None
    for batch in batches:
        if carryover is not None:
            batch = pa.concat_batches([carryover.drop_columns(parts), batch])
        lengths = batch["length"].to_numpy()
        counts = batch["count"].to_numpy()
        row_indices = np.arange(len(counts))
        stream_ids = np.arange(lengths.max() + 1)
        cursors = np.maximum.accumulate(
            np.where(lengths[:, None] == stream_ids, row_indices[:, None], 0)
        )

        extensions = batch["extension"].to_numpy().copy()
        non_empty_rows = np.flatnonzero(lengths)
        np.maximum.at(
            extensions,
            cursors[non_empty_rows, lengths[non_empty_rows] - 1],
            counts[non_empty_rows],
        )
        field_index = batch.schema.get_field_index("extension")
        joined = batch.set_column(
            field_index, batch.schema.field(field_index), pa.array(extensions)
        ).append_column(
            parts,
            build_list_array(counts[cursors[stream_ids < lengths[:, None]]], lengths),
        )
        is_carryover = np.isin(row_indices, cursors[-1, : lengths[-1] + 1])
        carryover = joined.filter(is_carryover)
        yield joined.filter(~is_carryover)
    if carryover is not None:
        yield carryover


def _add_prefix_counts(
    phrases_df: DataFrame, rows: int, words: Column, parts: str
) -> DataFrame:
    """Sort by ``words``, add prefix counts as column ``parts`` and update the max ``extension``."""
    key_prefix = array_join(array_prepend(words, F.hex("group")), " ")
    # The key range [prefix + " ", prefix + "!") contains exactly the phrase and its extensions.
    sort_key = concat(key_prefix, lit(" "))
    upper_bound = concat(key_prefix, lit("!"))
    num_partitions = max(
        get_shuffle_partitions(phrases_df), math.ceil(rows / PHRASES_PER_RANGE)
    )
    ranges = compute_key_ranges(
        phrases_df.select(sort_key.alias("key")), rows, num_partitions
    )
    with_ranges_df = phrases_df.withColumn(
        "ranges", sequence(ranges.number(sort_key), ranges.number(upper_bound))
    )
    replicated_df = with_ranges_df.select(
        *phrases_df.columns,
        size("words").alias("length"),
        (size("ranges") > 1).alias("is_repeated"),
        explode("ranges").alias("range"),
    )
    sorted_df = (
        ranges.deal(replicated_df, "range").sortWithinPartitions(sort_key).drop("range")
    )
    merged_df = materialize_as_table(
        sorted_df.mapInArrow(
            lambda batches: merge_join_phrase_streams(batches, parts),
            f"{sorted_df.schema.toNullable().toDDL()}, {parts} array<bigint>",
        )
    )
    group_columns = [
        column for column in (*phrases_df.columns, parts) if column != "extension"
    ]
    deduplicated_df = (
        merged_df.where("is_repeated")
        .groupBy(*group_columns)
        .agg(F.max("extension").alias("extension"))
    )
    return (
        merged_df.where(~col("is_repeated"))
        .select(*deduplicated_df.columns)
        .union(deduplicated_df)
    )


def _min_split_score() -> Column:
    def score_split(k: Column) -> Column:
        left_count = get("beginnings", k)
        right_count = get("endings", size("words") - k)
        numerator = SCORE_SCALE * _to_decimal("count") * _to_decimal("count")
        score = call_function(
            "div", numerator, _to_decimal(left_count) * _to_decimal(right_count)
        )
        return struct(
            score.alias("score"),
            k.alias("k"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    return array_min(transform(sequence(lit(1), size("words") - 1), score_split))


def _to_decimal(count: Column | str) -> Column:
    return (col(count) if isinstance(count, str) else count).cast("decimal(19,0)")
