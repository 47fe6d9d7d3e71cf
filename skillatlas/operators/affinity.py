"""Skill co-occurrence and community detection, based on the employees that skills share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from skillatlas.operators.profiles import headcount
from skillatlas.plans.components import connected_components
from skillatlas.plans.joins import attach
from skillatlas.plans.lineage import materialize
from skillatlas.plans.pairs import count_cooccurrences


def to_holder_item_pairs(clean_df: DataFrame) -> DataFrame:
    return clean_df.select(
        col("employee_id").alias("holder"), col("skill").alias("item")
    )


def skill_cooccurrence(clean_df: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Jaccard similarity and lift for skill pairs with at least ``min_shared`` holders."""
    shared = col("shared")
    count_a = col("holders_a")
    count_b = col("holders_b")
    return count_cooccurrences(to_holder_item_pairs(clean_df), min_shared).select(
        col("item_a").alias("skill_a"),
        col("item_b").alias("skill_b"),
        shared.alias("both_count"),
        count_a.alias("count_a"),
        count_b.alias("count_b"),
        (shared / (count_a + count_b - shared)).alias("jaccard"),
        (
            shared.cast("double")
            * headcount(clean_df)
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )


def skill_communities(
    clean_df: DataFrame, min_shared: int = 3, max_union_ratio: int = 4
) -> DataFrame:
    """Group skills into connected components, each labeled with its alphabetically first skill.

    Two skills share an edge if at least ``min_shared`` employees hold both and their Jaccard
    similarity is at least ``1 / max_union_ratio``.
    """
    shared = col("shared")
    count_a = col("holders_a")
    count_b = col("holders_b")
    size_filter = max_union_ratio * least(count_a, count_b) >= greatest(
        count_a, count_b
    )
    edges = (
        count_cooccurrences(
            to_holder_item_pairs(clean_df), min_shared, keep=size_filter
        )
        .where(max_union_ratio * shared >= count_a + count_b - shared)
        .select(col("item_a").alias("a"), col("item_b").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "skill")
    members = materialize(
        clean_df.select("skill")
        .distinct()
        .join(components, "skill", "left")
        .withColumn("component", coalesce("component", "skill"))
    )
    communities = members.groupBy("component").agg(
        F.min("skill").alias("community"), count("*").alias("community_size")
    )
    return attach(members, communities, "component").drop("component")
