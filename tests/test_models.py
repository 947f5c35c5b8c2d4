"""Tests for the models on synthetic traffic with known patterns, evaluated on held-out data where applicable."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.compare import ask
from tests.rough_data import write_table_file, make_event, written
from tracelake.functions.times import DAY
from tracelake.models import anomalies, failure
from tracelake.models.clusters import COUNTS
from tracelake.plans import learning
from tracelake.sources.store import Outputs


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def run(spark, tmp_path, outputs):
    def run_job(job, rows):
        write_table_file(tmp_path, "span_events", written(*rows))
        return job(spark, str(tmp_path), outputs.path).collect()

    return run_job


def span(trace_id, span_id, service, duration_us, **overrides):
    common_fields = {"trace_id": trace_id, "service_name": service, **overrides}
    return [
        make_event(span_id, "START", **common_fields),
        make_event(span_id, "END", 2, timestamp_us=1 + duration_us, **common_fields),
    ]


def area_under_roc(scores, labels):
    positive_scores, negative_scores = (
        np.array(scores)[np.array(labels) == label] for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_failure_model_learns_from_training_days_only(run, outputs, events):
    rng, rows = random.Random(1), []
    # Version 3 fails only on the held-out day, and version 4 is absent from the training data.
    failure_rates = [
        {"1": 0.05, "2": 0.6, "3": 0.0, None: 0.2},
        {"1": 0.05, "2": 0.6, "3": 0.3, "4": 0.2},
    ]
    for i in range(2_000):
        version, failure_rate = rng.choice(list(failure_rates[i % 2].items()))
        metadata_json = json.dumps(
            {"trace.signal": "START_TRACE", "app.version": version}
        )
        common_fields = {"trace_id": f"{version}/{i}", "after_us": i % 2 * DAY}
        rows.append(
            make_event(
                "a",
                "START",
                metadata_json=metadata_json,
                trace_name=rng.choice(["x", "y", None]),
                **common_fields,
            )
        )
        rows.append(
            make_event(
                "b",
                "LOG",
                log_level="ERROR" if rng.random() < failure_rate else "WARN",
                **common_fields,
            )
        )

    test_rows = [row for row in run(learning.trace_failure_model, rows) if row.is_test]
    assert len(test_rows) == 1_000
    risk = {
        version: np.mean([row.risk for row in test_rows if row.trace_id[0] == version])
        for version in "1234"
    }
    assert risk["3"] < risk["1"] < 0.12 < risk["4"] < 0.45 < risk["2"]

    auc = area_under_roc(
        [row.risk for row in test_rows], [row.failed for row in test_rows]
    )
    assert auc > 0.65
    assert outputs.table("quality").read().first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    new_events_df = events(
        make_event(
            "a",
            "START",
            metadata_json='{"trace.signal":"START_TRACE","app":{"version":2}}',
        )
    )
    assert failure.score(
        failure.load(outputs), failure.openings(new_events_df)
    ).first().risk == pytest.approx(0.6, abs=0.15)


def test_duration_model_uses_service_version_and_child_count(run, outputs):
    rng, rows = random.Random(1), []
    for i in range(600):
        version = rng.choice("12")
        n_children = rng.choice([0, 3])
        arrival = {"after_us": i % 2 * DAY}
        median_us = 1_000 * (5 if version == "2" else 1) * (1 + n_children)
        metadata_json = json.dumps({"service.version": version})
        rows += span(
            str(i),
            "top",
            "web",
            round(median_us * rng.lognormvariate(0, 0.1)),
            metadata_json=metadata_json,
            **arrival,
        )
        for child in range(n_children):
            rows += span(
                str(i), str(child), "cache", 0, parent_span_id="top", **arrival
            )
    rows += span("unseen", "top", "new service", 10**12, after_us=DAY)
    for i in range(8):
        rows += span(
            "hung",
            str(i),
            "web",
            10**12,
            metadata_json='{"service.version":"3"}',
            after_us=i % 2 * DAY,
        )

    test_rows = [row for row in run(learning.span_duration_model, rows) if row.is_test]
    assert all(0 < row.expected_us < 10**6 for row in test_rows)
    errors = {
        row: abs(math.log1p(row.expected_us) - math.log1p(row.duration_us))
        for row in test_rows
    }
    # Predicting a single median for the whole service would give an error of about 0.8.
    assert (
        np.mean(
            [
                error
                for row, error in errors.items()
                if row.span_id == "top" and row.trace_id != "unseen"
            ]
        )
        < 0.2
    )
    assert outputs.table(
        "quality"
    ).read().first().mean_absolute_log_error == pytest.approx(
        np.mean(list(errors.values()))
    )


def test_clusters_are_compact_and_distances_match_centroids(spark, sample_dir, outputs):
    rows = learning.trace_clusters(spark, sample_dir, outputs.path).collect()
    counts_sql = """SELECT trace_id, count(DISTINCT span_id), count(DISTINCT own_service),
        count(DISTINCT (span_id, event_id)) FILTER (event_kind = 'LOG'),
        count(DISTINCT (span_id, event_id)) FILTER (is_failure)
        FROM records GROUP BY trace_id"""
    assert sorted(row[:5] for row in rows) == sorted(
        tuple(row.values()) for row in ask(sample_dir, counts_sql)
    )

    points = np.log1p([[row[name] for name in COUNTS] for row in rows])
    labels = np.array([row.cluster_no for row in rows])
    distances = np.array([row.centre_distance for row in rows])
    centroids = {label: points[labels == label].mean(axis=0) for label in range(8)}
    assert distances == pytest.approx(
        [
            np.linalg.norm(point - centroids[label])
            for point, label in zip(points, labels)
        ],
        abs=1e-9,
    )
    assert (distances**2).sum() <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    centroid_rows = outputs.table("centres").read().collect()
    assert {row.cluster_no: row.n_traces for row in centroid_rows} == dict(
        enumerate(np.bincount(labels))
    )


def test_log_templates_are_recovered_and_reconstruct_messages(run):
    rng = random.Random(1)
    generators = {
        "N": lambda: str(rng.randrange(10_000)),
        "W": lambda: rng.choice("ant bee cat dog eel fox gnu hen".split()),
    }
    patterns = [
        "W lookup took N ms",
        "retry N for W call",
        "user W left",
        "disk N is full",
        "moved N rows from W to W",
    ]
    # A value that is far more frequent than the others must still be treated as a variable.
    patterns += ["W entry N is locked", "F entry N is locked", "F entry N is locked"]
    generators["F"] = lambda: "favourite"
    patterns += [
        f"[pool] {verb} {noun} N"
        for verb, noun in zip("open close drop grow scan".split(), "a b c d e".split())
    ]
    templates_by_message = {
        "shutting down": "shutting down",
        "": "",
        None: "",
        " odd \t spacing\n": "odd spacing",
    }
    for pattern in rng.choices(patterns, k=1_500):
        tokens = [
            generators[token]() if token in generators else token
            for token in pattern.split()
        ]
        templates_by_message[" ".join(tokens)] = " ".join(
            "<*>" if token in generators else token for token in pattern.split()
        )

    rows = sorted(
        run(
            learning.log_template_learning,
            [
                make_event("a", "LOG", i, message=text)
                for i, text in enumerate(templates_by_message)
            ],
        )
    )
    assert [row.template for row in rows] == list(templates_by_message.values())
    for row, text in zip(rows, templates_by_message):
        assert (
            row.template.replace("<*>", "{}")
            .format(*json.loads(row.variables_json))
            .split()
            == (text or "").split()
        )


def test_injected_anomalies_rank_highest_with_correct_attribution(run):
    rng = random.Random(1)

    def make_trace(trace_id, callees, slow_callee=None, name="search"):
        rows = span(trace_id, "top", "web", rng.randint(9_000, 11_000), trace_name=name)
        for i, callee in enumerate(callees):
            duration_us = rng.randint(900, 1_100) * (
                100 if callee == slow_callee else 1
            )
            rows += span(trace_id, str(i), callee, duration_us, parent_span_id="top")
        return rows

    normal_callees = ["index", "store"]
    rows = [
        row
        for i in range(200)
        for row in make_trace(str(i), normal_callees + ["ads"] * (i % 2))
    ]
    rows += [
        row for i in range(50) for row in make_trace(f"pay {i}", ["bank"], name="pay")
    ]
    rows += make_trace("extra", [*normal_callees, "bank"]) + make_trace(
        "missing", ["index"]
    )
    rows += make_trace("slow", normal_callees, "store") + make_trace(
        "storm", normal_callees * 30
    )

    ranked = sorted(
        run(learning.trace_anomaly_scores, rows), key=lambda row: -row.anomaly_score
    )
    top = {row.trace_id: row for row in ranked[:4]}
    assert (
        len(ranked) == 254
        and top.keys() == {"extra", "missing", "slow", "storm"}
        and ranked[4].anomaly_score < 1
    )
    assert (
        top["extra"].rarest_call == "web>bank"
        and top["slow"].slowest_call == "web>store"
    )
    assert (
        min(
            top["missing"].structure_score,
            top["slow"].timing_score,
            top["storm"].volume_score,
        )
        > 3
    )


def test_call_absent_from_baseline_increases_anomaly_score(events):
    def make_trace(trace_id, *callees):
        children = (
            span(trace_id, callee, callee, 10, parent_span_id="top")
            for callee in callees
        )
        return sum(children, span(trace_id, "top", "web", 100, trace_name="search"))

    baseline_rows = (row for i in range(50) for row in make_trace(str(i), "index"))
    baseline = anomalies.fit_baseline(
        anomalies.aggregate_trace_calls(events(*baseline_rows))
    )
    new_calls_df = anomalies.aggregate_trace_calls(
        events(*make_trace("usual", "index"), *make_trace("odd", "index", "bank"))
    )
    anomalous, normal = sorted(anomalies.score(baseline, new_calls_df).collect())
    assert (
        normal.anomaly_score == 0
        and anomalous.anomaly_score > 3
        and anomalous.rarest_call == "web>bank"
    )


@pytest.fixture
def large_dir(samples):
    """Return the path to realistic sample tables with over a thousand traces on the held-out day."""
    return str(samples / "sf0.1")


def test_failure_model_auc_is_comparable_to_per_version_failure_rate(spark, large_dir):
    versions_sql = """SELECT trace_id, arg_min_null(said['app.version'], record_id) AS version
        FROM described WHERE event_kind = 'START' AND signal = 'START_TRACE' GROUP BY trace_id"""
    versions_pdf = pd.DataFrame(ask(large_dir, versions_sql)).fillna("")
    predictions_pdf = (
        learning.trace_failure_model(spark, large_dir).toPandas().merge(versions_pdf)
    )
    train_pdf = predictions_pdf[~predictions_pdf.is_test]
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    baseline_risk = test_pdf.version.map(
        train_pdf.groupby("version").failed.mean()
    ).fillna(train_pdf.failed.mean())
    assert len(test_pdf) >= 1_000
    assert (
        area_under_roc(test_pdf.risk, test_pdf.failed)
        >= area_under_roc(baseline_risk, test_pdf.failed) - 0.08
    )


def test_duration_model_error_is_comparable_to_per_service_median(spark, large_dir):
    services_pdf = pd.DataFrame(
        ask(large_dir, "SELECT trace_id, span_id, service_name FROM timed")
    )
    predictions_pdf = (
        learning.span_duration_model(spark, large_dir).toPandas().merge(services_pdf)
    )
    train_pdf = predictions_pdf[~predictions_pdf.is_test]
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    service_medians = train_pdf.groupby("service_name").duration_us.median()
    estimates = test_pdf.expected_us, test_pdf.service_name.map(service_medians).fillna(
        train_pdf.duration_us.median()
    )
    model_error, baseline_error = (
        (np.log1p(estimate) - np.log1p(test_pdf.duration_us)).abs().mean()
        for estimate in estimates
    )
    assert len(test_pdf) >= 1_000 and model_error <= 1.25 * baseline_error


def test_template_is_not_split_when_constants_are_rarer_than_variables(
    spark, large_dir
):
    templates = (
        learning.log_template_learning(spark, large_dir)
        .select("template")
        .distinct()
        .collect()
    )
    assert [template for (template,) in templates if "crashed" in template] == [
        "<*> crashed 💥 signal <*>"
    ]
