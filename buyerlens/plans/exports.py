"""Analyses of segment exports: dashboard metrics, cluster quality and changes across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyerlens.models import classifier, rules
from buyerlens.models.outlook import is_held_out
from buyerlens.operators import drift, profiles, runs, silhouette, sketches
from buyerlens.operators.personas import cluster_personas
from buyerlens.operators.segments import latest_run, with_segment
from buyerlens.plans import inputs
from buyerlens.schemas import RFM_MEASURES
from buyerlens.sources.reports import publish
from buyerlens.sources.segment_files import read_csv, write_csv
from buyerlens.sources.workspace import checkpoint, scratch_folder

_RUN_COLUMN = "run_date"
_DIMS = len(RFM_MEASURES)
_EXPORT_ROW_COLUMNS = ("customer_id", "country_group", "prediction")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the latest exported segments using current features."""
    return profiles.cluster_profile(_segmented_features(spark, data_dir), "segment")


def segment_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each exported segment with the overall mean on every model feature."""
    return profiles.feature_contrast(_segmented_features(spark, data_dir), "segment")


def cluster_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted KPIs for each cluster in the latest run."""
    return profiles.kpi_cards(latest_run(inputs.exports(spark, data_dir)))


def cluster_member_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest run's customers to CSV, partitioned by cluster and ranked by spend."""
    output = output or scratch_folder(spark, "member-lists")
    members = profiles.member_lists(latest_run(inputs.exports(spark, data_dir)))
    sorted_members = members.sortWithinPartitions("prediction", "spend_rank")
    write_csv(sorted_members, output, folder_per=["prediction"])
    return read_csv(spark, output, members.schema)


def cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten customers per run and cluster."""
    return profiles.cluster_sample(inputs.exports(spark, data_dir), [_RUN_COLUMN])


def personas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a persona to each cluster in each run."""
    return cluster_personas(
        inputs.exports(spark, data_dir), inputs.persona_rules(spark, data_dir)
    )


def segment_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's country distribution to detect clusters driven by country alone."""
    return profiles.country_mix(inputs.exports(spark, data_dir), [_RUN_COLUMN])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per cluster, since a few large customers skew the means."""
    return sketches.cluster_quantiles(inputs.exports(spark, data_dir), [_RUN_COLUMN])


def explain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a few interpretable rules per run and cluster, each with its precision and recall."""
    return rules.explain_segments(inputs.exports(spark, data_dir))


def segment_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the latest run's labels, save ``model`` and ``report``, and score holdout rows."""
    output = output or scratch_folder(spark, "classifier")
    labelled = checkpoint(latest_run(inputs.exports(spark, data_dir)).distinct())
    model = classifier.fit_classifier(labelled.filter(~is_held_out()))
    if model is not None:
        model.write().overwrite().save(f"{output}/model")
    predictions = classifier.classify(model, labelled.filter(is_held_out()))
    publish(classifier.accuracy_report(predictions), f"{output}/report")
    return predictions.select(*_EXPORT_ROW_COLUMNS, "learned_prediction", "confidence")


def silhouette_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores per run and cluster using squared Euclidean distance."""
    points = silhouette.export_points(inputs.exports(spark, data_dir))
    return silhouette.cluster_silhouettes(points, _RUN_COLUMN, _DIMS)


def approx_euclidean_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's standard silhouette score using Euclidean distance."""
    points = silhouette.export_points(inputs.exports(spark, data_dir))
    return silhouette.estimate_euclidean(points, _RUN_COLUMN, _DIMS)


def misplaced_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers in the latest run who are closer to another cluster than to their own."""
    points = silhouette.export_points(latest_run(inputs.exports(spark, data_dir)))
    return (
        silhouette.find_misassigned_rows(points, _RUN_COLUMN, _DIMS)
        .select(
            *_EXPORT_ROW_COLUMNS, "nearer_cluster", "own_distance", "nearer_distance"
        )
        .dropDuplicates(list(_EXPORT_ROW_COLUMNS))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster transitions between consecutive runs, including new and dropped customers."""
    return runs.cluster_migration(inputs.exports(spark, data_dir))


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure clustering agreement on shared customers for each pair of runs."""
    return runs.agreement(inputs.exports(spark, data_dir))


def align_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable cluster IDs across runs."""
    return runs.align_labels(inputs.exports(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's feature drift against the first run to indicate when to refit."""
    return drift.feature_drift(inputs.exports(spark, data_dir))


def _segmented_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_segment(
        inputs.features(spark, data_dir), inputs.segments(spark, data_dir)
    )
