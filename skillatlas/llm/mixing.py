"""Mix sources to target weights using hash-based sampling, without sorting any documents.

Every document has a sampling hash (``draw``) that orders it within its source. A source contributes
all its documents once per full epoch of its target size, plus one more copy of those whose hash is
below a threshold. The threshold is found from a histogram of sizes over the hash's leading bits,
refining only the boundary bucket. The hashes do not depend on the budget, so the mix for a smaller
budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from skillatlas.llm.columns import pack_row, unpack_row, word_count
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import (
    Measured,
    materialize,
    materialize_as_table,
    measure,
)
from skillatlas.plans.ranking import add_row_numbers

SAMPLING_HASH_BITS = 60
BITS_PER_LEVEL = 12


@dataclass(frozen=True)
class Corpus:
    """Documents with their ids, sources, sizes and sampling hashes materialized for reuse.

    Size defaults to the word count; null or negative sizes become 0. Documents with a null source
    are treated as a separate source. Rows with the same id and text have the same hash and are
    sampled equally often. A very long text is counted and hashed within its partition and never
    shuffled; it is either sampled whole or skipped.
    """

    documents: DataFrame
    source: Column
    draw: Column
    ledger: DataFrame
    sources: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        size: Column | None = None,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
        seed: int = 0,
    ) -> "Corpus":
        source = col(source_column)
        sampling_hash = shiftrightunsigned(
            xxhash64(lit(seed), id_column, text_column), 64 - SAMPLING_HASH_BITS
        )
        size = word_count(text_column) if size is None else size.cast("bigint")
        doc_metadata = materialize_as_table(
            documents.select(
                col(id_column).alias("id"),
                source.alias("source"),
                greatest(size, lit(0)).alias("size"),
                sampling_hash.alias("draw"),
            )
        )
        source_sizes = materialize(
            doc_metadata.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        return cls(documents, source, sampling_hash, doc_metadata, source_sizes)


@dataclass(frozen=True)
class CorpusMix:
    """The sampling plan for one budget, which determines the number of copies of each document."""

    corpus: Corpus
    plan: Measured

    def decisions(self) -> DataFrame:
        """Return id, source, size, ``source_size``, ``target`` and ``copies`` per input row."""
        return attach(self.corpus.ledger, self.plan, "source").select(
            "id",
            "source",
            "size",
            "source_size",
            "target",
            _num_copies().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, each repeated as many times as it is sampled.

        Row order is preserved, so copies of a row are adjacent.
        """
        packed_rows = pack_row(
            self.corpus.documents, source=self.corpus.source, draw=self.corpus.draw
        )
        rows_with_plan = attach(packed_rows, self.plan, "source")
        return unpack_row(
            rows_with_plan.select("row", explode(array_repeat(lit(0), _num_copies())))
        )


def assign_cyclic_weights(corpus: Corpus, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    ranked = add_row_numbers(
        corpus.sources.select("source"), [], [asc_nulls_last("source")]
    )
    weight = lit([float(w) for w in pattern])[
        ((col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    corpus: Corpus,
    weights: DataFrame,
    budget_fractions: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> list[CorpusMix]:
    """Return one mix per budget, each given as a fraction of the total corpus size.

    The budget is allocated in proportion to ``weights`` (source, weight). Each target is capped at
    ``max_epochs`` times its source's size. The excess is redistributed among the other sources
    until none exceeds its cap, and is left unused if all are capped. A source's sampled size is
    within half a document of its target.

    Duplicate weights for a source are summed. A source with no positive weight, or of size 0,
    contributes nothing. An empty corpus produces empty mixes.
    """
    if not budget_fractions or min(budget_fractions) < 0 or max_epochs < 1:
        raise ValueError(
            "Shares must not be negative, and max_epochs must be at least 1."
        )
    positive_weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    source_weights = positive_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = measure(
        attach(corpus.sources, source_weights, "source", "left").fillna(
            {"weight": 0.0}
        ),
        size=F.sum("source_size"),
    )
    targets = reduce(
        DataFrame.unionByName,
        [
            _compute_target_sizes(
                sources.frame, fraction * (sources.totals["size"] or 0), max_epochs
            ).withColumn("budget", lit(budget_id))
            for budget_id, fraction in enumerate(budget_fractions)
        ],
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("epochs", full_epochs.cast("int"))
    remainder = (col("target") - col("epochs") * col("source_size")).alias("missing")
    thresholds = _find_sampling_thresholds(
        corpus.ledger, targets.select("source", "budget", remainder)
    )
    plan = measure(
        attach(targets, thresholds, ["source", "budget"], "left").fillna(
            {"threshold": 0}
        )
    )
    return [
        CorpusMix(corpus, plan.where(col("budget") == budget_id))
        for budget_id in range(len(budget_fractions))
    ]


def _num_copies() -> Column:
    return col("epochs") + (col("draw") < col("threshold")).cast("int")


def _compute_target_sizes(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling.

    The size per unit of weight is increased until the uncapped sources absorb the remaining budget.
    """
    size_cap = col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * size_per_weight >= size_cap)
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, size_cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_size_per_weight = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            target = least(col("weight") * size_per_weight, size_cap)
            return sources.select("source", "source_size", target.alias("target"))
        size_per_weight = next_size_per_weight


def _find_sampling_thresholds(
    doc_metadata: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Find the hash threshold whose sampled size is closest to ``missing``, per source and budget."""
    pending = measure(
        remainders.where("missing > 0").withColumn("prefix", lit(0).cast("bigint"))
    )
    resolved = []
    for shift in range(SAMPLING_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        bucket = shiftright("draw", shift)
        prefixed = doc_metadata.where("size > 0").withColumn(
            "prefix", shiftright(bucket, BITS_PER_LEVEL)
        )
        candidates = (
            attach(prefixed, pending, ["source", "prefix"], "semi")
            if resolved
            else prefixed
        )
        histogram = candidates.groupBy("source", "prefix", bucket.alias("bucket")).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        cumulative_size = F.sum("size").over(
            Window.partitionBy("source", "budget").orderBy("bucket")
        )
        has_single_hash = col("lowest") == col("highest")
        boundary_buckets = measure(
            attach(histogram, pending, ["source", "prefix"])
            .withColumn("missing", col("missing") - (cumulative_size - col("size")))
            .where("missing > 0 and missing <= size"),
            unsettled=count_if(~has_single_hash),
        )
        threshold = col("lowest") + (2 * col("missing") >= col("size")).cast("int")
        resolved.append(
            boundary_buckets.frame.where(has_single_hash).select(
                "source", "budget", threshold.alias("threshold")
            )
        )
        if not boundary_buckets.totals["unsettled"]:
            break
        pending = boundary_buckets.where(~has_single_hash).select(
            "source", "budget", "missing", col("bucket").alias("prefix")
        )
    return reduce(DataFrame.unionByName, resolved)
