"""Exact single-pass token statistics, based on a histogram of document lengths in tokens.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram is small. Its
suffix sums give totals, quantiles and truncation counts for any context limit without a second pass.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, explode, floor, lit, when

from skillatlas.functions.literals import array_literal
from skillatlas.llm.columns import to_valid_utf8
from skillatlas.llm.tokenizer import Encoder, Vocabulary
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize, measure

# Suffix sums are computed within length buckets of this width, then combined across buckets.
LENGTH_BUCKET_WIDTH = 256


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in a text without adding special tokens. Null text has a count of 0.

    A very long text is encoded by a single task and needs about 15 times its size in memory.
    """

    @arrow_udf("bigint")
    def token_count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            lengths = [np.diff(offsets) for _, _, offsets in encoder.encode(texts)]
            yield pa.chunked_array(lengths, pa.int64()).combine_chunks()

    return token_count_udf(to_valid_utf8(text))


def length_histogram(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens, with these columns:

    - ``documents``: the number of documents of that length;
    - ``documents_from`` and ``tokens_from``: totals for documents of at least that length;
    - ``total_documents`` and ``total_tokens``: totals for the corpus;
    - ``quantile``: the fraction of documents of at most that length;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length.

    Duplicate rows are counted, and null texts have length 0. Other columns are ignored. Empty input
    returns no rows. A very long text adds at most one row; see ``token_count`` for its memory cost.
    """
    length = col("length")
    length_counts = measure(
        documents.groupBy(token_count(text_column, vocabulary).alias("length"))
        .agg(count("*").alias("documents"))
        .withColumns(
            {
                "tokens": length * col("documents"),
                "band": floor(length / LENGTH_BUCKET_WIDTH),
            }
        ),
        documents=F.sum("documents"),
        tokens=F.sum("tokens"),
    )
    metrics = ("documents", "tokens")
    bucket_totals_df = length_counts.frame.groupBy("band").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    cross_bucket_window = Window.orderBy(desc("band"))
    bucket_offsets_df = bucket_totals_df.select(
        "band",
        *[
            (F.sum(name).over(cross_bucket_window) - col(name)).alias(f"{name}_above")
            for name in metrics
        ],
    )
    bucket_window = Window.partitionBy("band").orderBy(length.desc())
    suffix_sums_df = attach(length_counts.frame, bucket_offsets_df, "band").select(
        "length",
        "documents",
        *[
            (F.sum(name).over(bucket_window) + col(f"{name}_above")).alias(
                f"{name}_from"
            )
            for name in metrics
        ],
        *[
            lit(length_counts.totals[name]).cast("bigint").alias(f"total_{name}")
            for name in metrics
        ],
    )
    cumulative_count = col("total_documents") - col("documents_from") + col("documents")
    return materialize(
        suffix_sums_df.withColumns(
            {
                "quantile": cumulative_count / col("total_documents"),
                "truncated_tokens": _tokens_kept(length),
            }
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share`` in [0, 1], return the smallest ``length`` whose quantile is at least that."""
    exploded_df = histogram.withColumn(
        "share", explode(array_literal(list(probabilities), "double"))
    )
    return (
        exploded_df.where("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``tokens_kept``, ``tokens_lost`` and ``documents_cut`` for each context ``limit``.

    All three are derived from the suffix sums at the smallest length that exceeds the limit.
    """
    exploded_df = histogram.withColumn(
        "limit", explode(array_literal(list(limits), "bigint"))
    )
    exceeds_limit = col("length") > col("limit")
    suffix_sums_df = exploded_df.groupBy("limit", "total_tokens").agg(
        *[
            F.max(when(exceeds_limit, col(name)).otherwise(0)).alias(name)
            for name in ("documents_from", "tokens_from")
        ]
    )
    tokens_kept = _tokens_kept(col("limit"))
    return suffix_sums_df.select(
        "limit",
        tokens_kept.alias("tokens_kept"),
        (col("total_tokens") - tokens_kept).alias("tokens_lost"),
        col("documents_from").alias("documents_cut"),
    )


def _tokens_kept(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_from") + limit * col("documents_from")
