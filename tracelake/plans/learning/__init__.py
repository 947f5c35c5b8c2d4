"""Machine learning jobs. Each fits a model on trace data, saves it, and returns its predictions for the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.models import anomalies, clusters, duration, failure, log_templates
from tracelake.models.holdout import hold_out_last_day
from tracelake.operators.logs import get_current_logs
from tracelake.plans import job
from tracelake.session import checkpoint
from tracelake.sources.store import Outputs
from tracelake.sources.tables import read_events


@job
def trace_failure_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict failure probability from a trace's opening event, and evaluate it on the last day."""
    examples_df = hold_out_last_day(failure.openings(read_events(spark, data_dir)))
    model = failure.train(examples_df.filter("NOT is_test"))
    scored_df = failure.score(model, examples_df)
    failure.publish_model(
        model, failure.quality(scored_df.filter("is_test")), Outputs(spark, out_dir)
    )
    return scored_df.select("trace_id", "is_test", "failed", "risk")


@job
def span_duration_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model to predict span duration from service, version and children, and evaluate it on the last day."""
    examples_df = hold_out_last_day(
        duration.build_examples(read_events(spark, data_dir))
    )
    outputs = Outputs(spark, out_dir)
    model_df = (
        outputs.table("model")
        .write(duration.train(examples_df.filter("NOT is_test")))
        .read()
    )
    scored_df = duration.score(model_df, examples_df)
    outputs.table("quality").write(
        duration.evaluate_predictions(scored_df.filter("is_test"))
    )
    return scored_df.select(
        "trace_id", "span_id", "is_test", "duration_us", "expected_us"
    )


@job
def trace_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group traces into eight clusters by size, breadth, logging and errors, and save cluster centroids and sizes."""
    clustered_df, centroids_df = clusters.cluster_traces(
        clusters.compute_trace_sizes(read_events(spark, data_dir))
    )
    Outputs(spark, out_dir).table("centres").write(centroids_df)
    return clustered_df


@job
def log_template_learning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mine log templates without hand-written masks, and return each log's template and extracted variables."""
    logs_df = checkpoint(get_current_logs(read_events(spark, data_dir)))
    assignments_df = log_templates.assign_templates(
        logs_df, checkpoint(log_templates.mine_templates(logs_df))
    )
    Outputs(spark, out_dir).table("templates").write(
        log_templates.build_template_catalogue(assignments_df)
    )
    template_columns = ["template_id", "template", "n_variables", "variables_json"]
    return assignments_df.select(
        "trace_id", "span_id", "event_id", "record_id", *template_columns
    )


@job
def trace_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a baseline of calls and timings per action, and compute an anomaly score for each trace."""
    calls_df = anomalies.aggregate_trace_calls(read_events(spark, data_dir))
    return anomalies.score(
        Outputs(spark, out_dir)
        .table("baseline")
        .write(anomalies.fit_baseline(calls_df))
        .read(),
        calls_df,
    )
