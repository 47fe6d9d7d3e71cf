"""Feature engineering and clustering reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from skillatlas.clustering import density, employees, model, names, scaling, selection
from skillatlas.clustering.kmeans import fit_kmeans
from skillatlas.clustering.model import DEFAULT_K, SkillModel
from skillatlas.clustering.points import Points
from skillatlas.clustering.scaling import Z_COLUMNS
from skillatlas.clustering.segments import skill_segments
from skillatlas.jobs.clustering import Results, run_clustering, backfill_clustering
from skillatlas.jobs.etl import publish_processed
from skillatlas.jobs.training import run_scoring
from skillatlas.jobs.upload_report import run_upload_report
from skillatlas.operators import assessments, dashboard, themes
from skillatlas.operators.profiles import METRIC_TYPES, skill_profile
from skillatlas.plans.lineage import materialize, new_temp_dir
from skillatlas.queries import inputs
from skillatlas.sources.tables import read_input, create_local_df

_CLUSTER_RESULT_COLUMNS = ("skill", "cluster_id", "num_clusters", "silhouette_score")


def _load_scaled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.standardize(inputs.materialize_profile(spark, data_dir))


def _load_skill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(inputs.clean(spark, data_dir).select("skill").distinct())


def _run_clustering_job(spark: SparkSession, data_dir: str):
    temp_dir = new_temp_dir(spark, "clustering")
    publish_processed(inputs.records(spark, data_dir), f"{temp_dir}/processed")
    return Results(spark, f"{temp_dir}/results"), run_clustering(
        spark, f"{temp_dir}/results"
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each skill's employee count, proficiency and experience into an unscaled vector."""
    return scaling.assemble_features(inputs.profile(spark, data_dir)).select(
        "skill", "features"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's three z-scores and whether its experience was imputed."""
    is_imputed = isnull("avg_experience").alias("is_imputed")
    return _load_scaled_profile(spark, data_dir).select("skill", *Z_COLUMNS, is_imputed)


def skill_name_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the frequent terms in each skill name."""
    skills = _load_skill_names(spark, data_dir)
    return names.NameVectorizer.fit(skills).term_weights(skills)


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each skill's z-scores and name TF-IDF weights into one feature vector."""
    return names.add_combined_features(
        inputs.materialize_profile(spark, data_dir)
    ).select("skill", "features")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group skills into five k-means clusters by employee count, proficiency and experience."""
    scaled = _load_scaled_profile(spark, data_dir)
    kmeans_model = fit_kmeans(Points.of(scaled), [DEFAULT_K])[DEFAULT_K]
    return kmeans_model.transform(scaled).select(
        "skill", "cluster_id", "centre", "distance"
    )


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inertia and silhouette for each k the clustering job tries, flagging the best."""
    sweep = selection.run_silhouette_sweep(
        Points.of(_load_scaled_profile(spark, data_dir)), selection.JOB_K_RANGE
    )
    best_k = selection.best_k(sweep)
    rows = [
        (k, result.model.inertia, result.silhouette, k == best_k)
        for k, result in sweep.items()
    ]
    return create_local_df(
        spark, rows, "k int, inertia double, silhouette_score double, is_best boolean"
    )


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia for each k and identify the elbow."""
    curve = selection.compute_inertia_curve(
        Points.of(_load_scaled_profile(spark, data_dir))
    )
    return selection.build_inertia_curve_table(spark, curve)


def skill_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job on the processed table and return the stored assignments."""
    store, run = _run_clustering_job(spark, data_dir)
    return store.assignments(run.timestamp).withColumns(
        {
            "num_clusters": lit(run.num_clusters),
            "silhouette_score": lit(run.silhouette_score).cast("double"),
        }
    )


def results_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job and return the stored cluster statistics."""
    store, run = _run_clustering_job(spark, data_dir)
    return store.stats(run.timestamp)


def summary_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job and return the metrics from the stored JSON summary."""
    store, _ = _run_clustering_job(spark, data_dir)
    return store.summaries().drop("timestamp")


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a five-cluster model, and return its centroids in the original units."""
    path = new_temp_dir(spark, "model")
    SkillModel.fit(inputs.materialize_profile(spark, data_dir)).save(spark, path)
    return SkillModel.load(spark, path).describe(spark)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four dashboard KPIs using fitted clusters."""
    clean_df = inputs.materialize_clean(
        spark, data_dir, "proficiency_score", "years_experience"
    )
    scaled = scaling.standardize(materialize(skill_profile(clean_df)))
    labels = selection.choose_by_silhouette(Points.of(scaled)).label(scaled)
    return dashboard.compute_kpis(clean_df, labels.select("skill", "cluster_id"))


def clustering_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clustering job for every snapshot date and return the stored summaries."""
    return backfill_clustering(
        inputs.history(spark, data_dir), new_temp_dir(spark, "run-history")
    )


def upload_to_cluster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cluster table for the latest upload, persisting each pipeline stage."""
    return run_upload_report(
        inputs.uploads(spark, data_dir), new_temp_dir(spark, "upload-report")
    )


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current skills to clusters using a saved model fitted on the latest snapshot."""
    temp_dir = new_temp_dir(spark, "scoring")
    snapshot = inputs.boundary_history(spark, data_dir, newest=1)
    SkillModel.fit(materialize(skill_profile(snapshot))).save(
        spark, f"{temp_dir}/model"
    )
    scored = run_scoring(
        inputs.profile(spark, data_dir), f"{temp_dir}/model", f"{temp_dir}/assignments"
    )
    return scored.drop(*METRIC_TYPES)


def cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skills whose cluster assignment changes over time under a fixed model."""
    return model.compute_cluster_drift(inputs.history(spark, data_dir))


def skill_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills on name TF-IDF features, selecting k with the elbow method."""
    features = materialize(names.add_name_features(_load_skill_names(spark, data_dir)))
    return (
        selection.choose_by_elbow(Points.of(features))
        .label(features)
        .select(*_CLUSTER_RESULT_COLUMNS)
    )


def combined_feature_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills on combined numeric and name features, selecting k by silhouette score."""
    combined = names.add_combined_features(inputs.materialize_profile(spark, data_dir))
    features = materialize(combined.select("skill", "features"))
    best_clustering = selection.choose_by_silhouette(
        Points.of(features), selection.TRAINING_K_RANGE
    )
    return best_clustering.label(features).select(*_CLUSTER_RESULT_COLUMNS)


def silhouette_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each k's silhouette on combined features, its error and whether it may be the best."""
    combined = names.add_combined_features(inputs.materialize_profile(spark, data_dir))
    sweep = selection.run_silhouette_sweep(
        Points.of(combined), selection.TRAINING_K_RANGE
    )
    return selection.build_silhouette_margin_table(spark, sweep)


def cluster_theme_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short theme name for each cluster the clustering job would produce."""
    scaled = _load_scaled_profile(spark, data_dir)
    assignments = selection.choose_by_silhouette(Points.of(scaled)).label(scaled)
    return themes.generate_theme_names(
        assignments.select("skill", *METRIC_TYPES, "cluster_id"),
        inputs.curated_labels(spark, data_dir),
        inputs.curated_names(spark, data_dir),
    )


def dbscan_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster skills with DBSCAN, labelling unclustered skills as noise."""
    return density.dbscan(_load_scaled_profile(spark, data_dir))


def cluster_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assessed employees into two clusters by their four assessment scores."""
    return employees.cluster_employees(read_input(spark, data_dir, "employee_scores"))


def employee_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean scores of clusters seeded with engineer and analyst centroids."""
    scores = read_input(spark, data_dir, "employee_scores")
    clustered = employees.cluster_employees(
        scores, centres=employees.DEFAULT_INITIAL_CENTRES
    )
    return assessments.cluster_profile(clustered)


def employee_skill_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all employees into five segments by their scores across all skills."""
    return skill_segments(inputs.clean(spark, data_dir))
