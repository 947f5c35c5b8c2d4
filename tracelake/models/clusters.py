"""Cluster traces by span, service, log and error counts, using k-means on distinct points weighted by trace count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.events import IS_FAILURE, IS_LOG
from tracelake.functions.sql import columns, alias_exprs, when
from tracelake.functions.text import null_if_blank
from tracelake.schema import SPAN_KEY
from tracelake.session import checkpoint
from tracelake.skew import skew_safe_join

COUNTS = ("n_spans", "n_services", "n_logs", "n_errors")

# Run k-means with up to this many seeds, stopping once the fraction of unexplained variance is within the threshold.
MAX_INITIALIZATIONS = 5
GOOD_FIT_THRESHOLD = 0.3


def compute_trace_sizes(events: DataFrame) -> DataFrame:
    """Count the distinct spans, services, logs and error logs in each trace."""
    by_log = events.groupBy(*SPAN_KEY, *columns(log_id=when(IS_LOG, "event_id")))
    per_log = by_log.agg(*columns(is_error=f"max({IS_FAILURE})"))
    sizes = per_log.groupBy("trace_id").agg(
        *columns(
            n_spans="count(DISTINCT span_id)",
            n_logs="count(log_id)",
            n_errors="count_if(is_error)",
        )
    )
    service_counts = events.groupBy("trace_id").agg(
        *columns(n_services=f"count(DISTINCT {null_if_blank('service_name')})")
    )
    return sizes.join(service_counts, "trace_id").select("trace_id", *COUNTS)


def _weighted_mean(value: str) -> str:
    return f"sum(count * {value}) / sum(count)"


def _assign_clusters(points: DataFrame, k: int) -> DataFrame:
    """Fit k-means on distinct points weighted by `count`, and add `cluster_no`."""
    log_features = [f"ln(1 + {name})" for name in COUNTS]
    variance = " + ".join(
        f"{_weighted_mean(f'pow({x}, 2)')} - pow({_weighted_mean(x)}, 2)"
        for x in log_features
    )
    total_sum_of_squares = points.agg(F.expr(f"sum(count) * ({variance})")).first()[0]
    if total_sum_of_squares is None:
        return points.selectExpr("*", "0 AS cluster_no")
    vectors = points.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(log_features)})"))
    )
    fits = []
    for seed in range(MAX_INITIALIZATIONS):
        model = KMeans(
            k=k, seed=seed, weightCol="count", predictionCol="cluster_no", tol=1e-2
        ).fit(vectors)
        fits.append((model.summary.trainingCost, seed, model))
        if min(fits)[0] <= GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    return min(fits)[2].transform(vectors).drop("features")


def cluster_traces(sizes: DataFrame, k: int = 8) -> tuple[DataFrame, DataFrame]:
    """Return each trace's cluster and distance to its centroid, and each cluster's log-scale centroid and size."""
    sizes = checkpoint(sizes)
    points = checkpoint(_assign_clusters(checkpoint(sizes.groupBy(*COUNTS).count()), k))
    means = {f"centre_{name}": _weighted_mean(f"ln(1 + {name})") for name in COUNTS}
    centroids = points.groupBy("cluster_no").agg(
        *columns(n_traces="sum(count)", **means)
    )
    distance = (
        "sqrt("
        + " + ".join(f"pow(ln(1 + {name}) - centre_{name}, 2)" for name in COUNTS)
        + ")"
    )
    # Safe to broadcast: there are at most k centroids.
    with_centroids = points.join(F.broadcast(centroids), "cluster_no")
    assignments = with_centroids.selectExpr(
        *COUNTS, "cluster_no", *alias_exprs(centre_distance=distance)
    )
    return (
        skew_safe_join(sizes, assignments, COUNTS).select(
            "trace_id", *assignments.columns
        ),
        centroids,
    )
