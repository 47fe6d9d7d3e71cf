"""Classify skills into curated topics based on the tokens in their names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    count,
    desc,
    flatten,
    floor,
    inline,
    isnotnull,
    left,
    lit,
    right,
    struct,
    transform,
    when,
)

from skillatlas.functions.fields import tokenize_name
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import measure
from skillatlas.plans.ranking import top_k_per_group

# Token prefixes and suffixes are robust to most typos, so they are used as lower-weight features.
_STEM_LENGTH = 5
_STEM_WEIGHT = 0.2

_NAMES_PER_TASK = 1_024


def classify_skills(skills: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict each skill's topic from its name and flag labels that disagree with the prediction.

    Each token votes for topics in proportion to its frequency in their labelled names. The model
    is count-based, so subtracting a labelled skill's own counts gives an exact leave-one-out
    prediction. Names with no known token fall back to the most common topic.
    """
    labels = measure(labels.select("skill", col("cluster_id").alias("catalog_group")))
    distinct_skills = measure(
        skills.select("skill").distinct().join(labels.frame, "skill", "left")
    )
    feature_counts = (
        labels.spread(_NAMES_PER_TASK)
        .select(col("catalog_group").alias("topic"), _explode_name_features())
        .groupBy("clue", "topic")
        .agg(count("*").alias("names"))
        .withColumn("all_names", F.sum("names").over(Window.partitionBy("clue")))
    )
    loo_count = col("names") - col("topic").eqNullSafe(col("catalog_group")).cast("int")
    loo_total = col("all_names") - isnotnull("catalog_group").cast("int")
    # Scale votes to integers so that sums are order-independent and results are deterministic.
    vote = floor(1e9 * col("weight") * loo_count / (loo_total + 1))
    topic_votes = (
        attach(
            distinct_skills.spread(_NAMES_PER_TASK).select(
                "*", _explode_name_features()
            ),
            feature_counts,
            "clue",
        )
        .where(loo_count > 0)
        .groupBy("skill", "topic")
        .agg(F.sum(vote).alias("votes"))
    )
    top_topics = top_k_per_group(topic_votes, "skill", [desc("votes"), "topic"], 1)
    predicted = coalesce("topic", _most_common_topic(labels.frame))
    return distinct_skills.frame.join(top_topics, "skill", "left").select(
        "skill",
        "catalog_group",
        predicted.alias("predicted_group"),
        coalesce(predicted != col("catalog_group"), lit(False)).alias("is_doubtful"),
    )


def _explode_name_features() -> Column:
    """Explode ``skill`` into distinct tokens, prefixes and suffixes as ``(clue, weight)`` rows."""

    def make_feature(text: Column, weight: float) -> Column:
        return struct(text.alias("clue"), lit(weight).alias("weight"))

    def extract_features(token: Column) -> Column:
        prefix = concat(left(token, lit(_STEM_LENGTH)), lit("-"))
        suffix = concat(lit("-"), right(token, lit(_STEM_LENGTH)))
        return array(
            make_feature(token, 1.0),
            make_feature(prefix, _STEM_WEIGHT),
            make_feature(suffix, _STEM_WEIGHT),
        )

    return inline(
        array_distinct(flatten(transform(tokenize_name("skill"), extract_features)))
    )


def _most_common_topic(labels: DataFrame) -> Column:
    """Return the most common topic in ``labels``, excluding the current row's own label."""
    topic_counts = labels.groupBy("catalog_group").count()
    top_topics = topic_counts.orderBy(desc("count"), "catalog_group").limit(2).collect()

    def make_sort_key(topic: int, label_count: int) -> Column:
        loo_count = label_count - col("catalog_group").eqNullSafe(topic).cast("bigint")
        return when(
            loo_count > 0,
            struct(
                (-loo_count).alias("order"), lit(topic).cast("bigint").alias("topic")
            ),
        )

    if not top_topics:
        return lit(None).cast("bigint")
    return array_min(array(*[make_sort_key(*row) for row in top_topics]))["topic"]
