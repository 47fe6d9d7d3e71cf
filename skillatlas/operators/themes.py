"""Generate short names for fitted clusters from curated topic labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    first,
    greatest,
    isnotnull,
    lit,
    row_number,
    struct,
    trim,
    when,
)

from skillatlas.clustering.scaling import standardize
from skillatlas.plans.lineage import materialize
from skillatlas.plans.ranking import concat_in_order, top_k_per_group

# (positive, negative) labels for the metric with a cluster's largest absolute mean z-score.
_TRAIT_LABELS = {
    "z_count": ("Widely Held", "Niche"),
    "z_proficiency": ("Expert", "Entry-Level"),
    "z_experience": ("Veteran", "Emerging"),
}


def generate_theme_names(
    assignments: DataFrame, labels: DataFrame, label_names: DataFrame
) -> DataFrame:
    """Generate a unique name for each cluster, such as 'Veteran Ledger Work & People Care'.

    The name is the cluster's strongest trait followed by its dominant topics, taken from the
    curated ``labels`` and ``label_names``. ``theme_share`` is the share of the cluster they cover.
    """
    assignments = materialize(assignments)
    topics = labels.join(label_names.where(trim("name") != ""), "cluster_id").select(
        "skill", "name"
    )
    base_name = concat_ws(" ", "trait", coalesce("theme", lit("Skills")))
    name_index = row_number().over(Window.partitionBy(base_name).orderBy("cluster_id"))
    return (
        _compute_cluster_traits(assignments)
        .join(_find_dominant_topics(assignments, topics), "cluster_id", "left")
        .select(
            "cluster_id",
            concat_ws(" ", base_name, when(name_index > 1, name_index)).alias(
                "theme_name"
            ),
            coalesce("theme_share", lit(0.0)).alias("theme_share"),
            "num_skills",
            "leading_skill",
        )
    )


def _compute_cluster_traits(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's size, most widely held skill and strongest trait label."""

    def build_trait(z_column: str) -> Column:
        mean, (positive_label, negative_label) = avg(z_column), _TRAIT_LABELS[z_column]
        label = when(mean > 0, positive_label).otherwise(negative_label)
        return struct(F.abs(mean).alias("strength"), label.alias("word"))

    return (
        standardize(assignments)
        .groupBy("cluster_id")
        .agg(
            count("*").alias("num_skills"),
            greatest(*map(build_trait, _TRAIT_LABELS))["word"].alias("trait"),
            F.min(struct(-col("employee_count"), "skill"))["skill"].alias(
                "leading_skill"
            ),
        )
    )


def _find_dominant_topics(assignments: DataFrame, topics: DataFrame) -> DataFrame:
    """Find the topic whose share of each cluster's holders most exceeds its overall share.

    The second-ranked topic is included if the first covers less than half of the holders. All
    windows operate on aggregated data with one row per cluster and topic.
    """
    topic_counts = materialize(
        assignments.join(topics, "skill", "left")
        .groupBy("cluster_id", "name")
        .agg(F.sum("employee_count").alias("holders"))
    )
    cluster_window = Window.partitionBy("cluster_id")
    total_holders = topic_counts.select(F.sum("holders")).scalar()
    shares = topic_counts.withColumns(
        {
            "share": col("holders") / F.sum("holders").over(cluster_window),
            "usual": F.sum("holders").over(Window.partitionBy("name")) / total_holders,
        }
    )
    excess_share_order = [(col("share") - col("usual")).desc(), "name"]
    return (
        top_k_per_group(
            shares.where(isnotnull("name")), "cluster_id", excess_share_order, 2
        )
        .withColumn("first_share", first("share").over(cluster_window.orderBy("rank")))
        .where((col("rank") == 1) | (col("first_share") < 0.5))
        .groupBy("cluster_id")
        .agg(
            concat_in_order("name", "rank", " & ").alias("theme"),
            F.sum("share").alias("theme_share"),
        )
    )
