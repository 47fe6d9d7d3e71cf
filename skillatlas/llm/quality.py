"""A document quality classifier that uses attention pooling over all passages of a text.

The model is fitted on a bounded sample of the labelled documents, and then scores a corpus of any
size in one pass without a shuffle. Scores depend only on the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from skillatlas.llm.arrays import to_binary_array, build_list_array, counts_to_offsets
from skillatlas.llm.attention import GatedAttention, fit_attention
from skillatlas.llm.passages import NUM_FEATURES, extract_passage_features
from skillatlas.plans.lineage import materialize_as_table

_PASSAGE_BYTES = NUM_FEATURES * np.dtype(np.float16).itemsize


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Serialize it with ``network.to_json()``."""

    network: GatedAttention

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where higher means label 1 is more likely.

        Null text is scored as empty text. Long texts are not truncated, and scoring one takes
        about five times its size in memory.
        """
        network = self.network

        @arrow_udf("double")
        def predict_scores(texts: pa.Array) -> pa.Array:
            chunks = [
                network.apply(*bags)[0] for bags in extract_passage_features(texts)
            ]
            return pa.chunked_array(chunks, pa.float64()).combine_chunks()

        return predict_scores(text)

    def attention(self, text: Column | str) -> Column:
        """Return the attention weight of each passage, in order. The weights sum to 1."""
        network = self.network

        @arrow_udf("array<double>")
        def compute_weights(texts: pa.Array) -> pa.Array:
            chunks = [
                build_list_array(
                    network.apply(features, passage_counts)[1], passage_counts
                )
                for features, passage_counts in extract_passage_features(texts)
            ]
            return pa.chunked_array(chunks, pa.list_(pa.float64())).combine_chunks()

        return compute_weights(text)

    def keep(
        self, documents: DataFrame, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows scoring at least ``min_score``, unchanged and including duplicates."""
        return documents.where(self.score(text_column) >= min_score)


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on whole labelled documents, sampled in order of their id hash.

    Sampling stops at ``max_documents`` or ``max_passages``, whichever comes first, so at most
    ``max_passages`` passages of about 400 bytes each are collected to the driver. Only labels 0
    and 1 with a matching document are used; null ids never match, and multiple labels for one id
    are averaged. With no labels, every text scores 0.5. Other columns are ignored.
    """
    valid_labels = labels.where(col(label_column).isin(0, 1)).select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("target")
    )
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    id_hash = xxhash64(lit(seed), "id")
    sampled_labels = (
        valid_labels.groupBy("id")
        .agg(avg("target").alias("target"))
        .join(texts.select("id"), "id", "semi")
        .orderBy(id_hash)
        .limit(max_documents)
    )
    # The limit above bounds the broadcast size, and broadcasting avoids shuffling the text.
    sample = texts.join(broadcast(sampled_labels), "id").select(
        id_hash.alias("turn"), xxhash64("text").alias("content"), "target", "text"
    )
    schema = (
        "turn bigint, content bigint, target double, passages bigint, features binary"
    )
    bags = materialize_as_table(sample.mapInArrow(_encode_passages, schema))

    sort_keys = ["turn", "content"]
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    keys_within_budget = (
        bags.where(col("passages") <= max_passages)
        .groupBy(*sort_keys)
        .agg(F.max("passages").alias("passages"))
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("total", F.sum("passages").over(cumulative_window))
        .where(col("total") <= max_passages)
    )
    train_table = (
        bags.join(broadcast(keys_within_budget), sort_keys, "semi")
        .dropDuplicates(sort_keys)
        .toArrow()
    )
    train_table = train_table.sort_by([(name, "ascending") for name in sort_keys])
    features = np.frombuffer(b"".join(train_table["features"].to_pylist()), np.float16)
    passage_counts = train_table["passages"].to_numpy()
    targets = train_table["target"].to_numpy()
    return QualityModel(
        fit_attention(features.reshape(-1, NUM_FEATURES), passage_counts, targets, seed)
    )


def _encode_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for features, passage_counts in extract_passage_features(batch["text"]):
            blobs = to_binary_array(
                features.ravel(), counts_to_offsets(passage_counts) * _PASSAGE_BYTES
            )
            rows = batch.drop_columns("text").slice(row_offset, len(passage_counts))
            yield rows.append_column(
                "passages", pa.array(passage_counts)
            ).append_column("features", blobs.cast(pa.binary()))
            row_offset += len(passage_counts)
