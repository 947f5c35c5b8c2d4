"""Predict a trace's failure probability from its start event alone, using logistic regression on hashed features."""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.events import IS_FAILURE, IS_START, IS_TRACE_START
from tracelake.functions.facts import any_row, first
from tracelake.functions.metadata import get_signal_key, with_metadata_keys
from tracelake.functions.sql import columns, literal, alias_exprs, named_struct, when
from tracelake.functions.text import empty_if_null
from tracelake.functions.times import RECEIVED_US
from tracelake.operators.ordered import over_preceding, running_in_windows
from tracelake.session import checkpoint
from tracelake.sources.store import Outputs

_METADATA_FEATURES = {
    "app_version": "app.version",
    "device_os": "device.os",
    "country": "http.request.country",
}
FEATURES = ["trace_name", "service_name", *_METADATA_FEATURES]

NUM_HASHED_FEATURES = 2**14
# Precision of the Gaussian prior on the weights (L2). It limits the influence of rare values at any dataset size.
PRIOR_PRECISION = 4.0
NUM_RISK_BINS = 10_000


def openings(events: DataFrame) -> DataFrame:
    """Return one row per trace with a start event: that event's features and `arrived_us`, and the `failed` label."""
    relevant_events = events.filter(f"{IS_START} OR {IS_FAILURE}")
    with_metadata = with_metadata_keys(
        relevant_events, signal=get_signal_key(events), **_METADATA_FEATURES
    )
    start_event = first(
        when(
            IS_TRACE_START,
            named_struct(
                arrived_us=RECEIVED_US,
                **{name: empty_if_null(name) for name in FEATURES},
            ),
        )
    )
    by_trace = with_metadata.filter(f"{IS_TRACE_START} OR {IS_FAILURE}").groupBy(
        "trace_id"
    )
    traces = by_trace.agg(
        *columns(opening=start_event.sql, failed=any_row(IS_FAILURE).sql)
    )
    return traces.filter("opening IS NOT NULL").select(
        "trace_id", "failed", "opening.*"
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model. Identical examples become one weighted row, so iteration cost does not grow with traffic."""
    weighted_examples = examples.groupBy(
        *FEATURES, *columns(label="CAST(failed AS double)")
    ).agg(*columns(weight="count(*) * 1D"))
    # A featureless pseudo-example of weight 0.5 per class keeps the fit defined on single-class or empty data.
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "CAST(id AS double) AS label", "0.5D AS weight"
    )
    weighted_examples = checkpoint(
        weighted_examples.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    )
    reg_param = PRIOR_PRECISION / weighted_examples.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted failure probability, `risk`, to the examples returned by `openings`."""
    return model.transform(examples).select(
        *examples.columns, vector_to_array("probability")[1].alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: trace count, failure count, ROC AUC and Brier score. AUC uses binned risks."""
    bins = predictions.groupBy(*columns(step=f"floor(risk * {NUM_RISK_BINS})")).agg(
        *columns(
            bad="count_if(failed)",
            good="count_if(NOT failed)",
            error="sum(pow(risk - CAST(failed AS int), 2))",
        )
    )
    cumulative_bins = running_in_windows(
        bins, [], ["step"], good_below=over_preceding("sum", "good")
    )
    return cumulative_bins.agg(
        *columns(
            n_traces="coalesce(sum(bad + good), 0)",
            n_failed="coalesce(sum(bad), 0)",
            area_under_roc="try_divide(sum(bad * (good_below + good / 2)), sum(bad) * 1D * sum(good))",
            brier_score="try_divide(sum(error), sum(bad + good))",
        )
    )


def publish_model(model: PipelineModel, report: DataFrame, outputs: Outputs) -> None:
    """Save the model to a unique directory, then write the quality report that marks it as the current model."""
    path = f"{outputs.path}/models/{uuid.uuid4().hex}"
    model.save(path)
    outputs.table("quality").write(
        report.selectExpr("*", *alias_exprs(model_path=literal(path)))
    )


def load(outputs: Outputs) -> PipelineModel:
    """Load the most recently published model."""
    return PipelineModel.load(outputs.table("quality").read().first().model_path)
