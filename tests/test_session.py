"""Tests for session configuration, scratch space and the CLI."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tracelake import cli, session
from tracelake.plans import spans
from tracelake.plans.definitions import get_all_jobs
from tracelake.sources.store import Table
from tracelake.sources.tables import read_events


def test_defaults_do_not_override_session_settings(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        session.apply_default_settings(new_session).conf.get(
            "spark.sql.adaptive.forceOptimizeSkewedJoin"
        )
        == "false"
    )


def test_only_jobs_modify_session_settings(spark, rough_dir):
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    read_events(new_session, rough_dir)
    assert new_session.conf.getAll == initial_conf
    spans.span_lifecycle(new_session, rough_dir)
    assert new_session.conf.getAll == initial_conf | session.DEFAULT_SETTINGS


def test_temp_paths_use_configured_shared_dir(spark):
    stub_session = SimpleNamespace(
        conf={session.SHARED_DIR_SETTING: "hdfs://cluster/shared/"},
        sparkContext=spark.sparkContext,
    )
    session.get_shared_dir(spark)
    assert session.new_temp_path(stub_session, "stage").startswith(
        "hdfs://cluster/shared/tracelake-stage-"
    )


def test_scratch_space_removes_only_dirs_created_in_its_scope(spark):
    def list_temp_dirs():
        return {
            path
            for pattern in ("tracelake-*", "*/rdd-*")
            for path in Path(session.get_shared_dir(spark)).glob(pattern)
        }

    existing_df = session.materialize(spark.range(3))
    initial_dirs = list_temp_dirs()
    with session.scratch_space():
        session.run_concurrently(
            spark,
            lambda: session.materialize(spark.range(3)),
            lambda: session.checkpoint(spark.range(3)),
        )
        assert len(list_temp_dirs() - initial_dirs) == 2
    assert list_temp_dirs() == initial_dirs and existing_df.count() == 3


def test_materialize_steps_releases_previous_result(spark):
    def list_staging_dirs():
        return set(Path(session.get_shared_dir(spark)).glob("tracelake-stage-*"))

    def increment_id(df):
        dir_counts.append(len(list_staging_dirs() - initial_dirs))
        return session.materialize(df.selectExpr("id + 1 AS id"))

    initial_dirs, dir_counts = list_staging_dirs(), []
    with session.scratch_space():
        assert session.materialize_steps(
            spark.range(1), [increment_id] * 3
        ).collect() == [(3,)]
    assert dir_counts == [0, 1, 1] and list_staging_dirs() == initial_dirs


def test_cluster_without_shared_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_SETTING):
        session.get_shared_dir(cluster_session)


def test_job_prunes_unused_columns(spark, sample_dir, capsys):
    spans.span_lifecycle(spark, sample_dir).explain("formatted")
    (read_schema,) = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert (
        "span_id" in read_schema
        and "message" not in read_schema
        and "metadata_json" not in read_schema
    )


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in get_all_jobs().values())


def test_cli_forwards_job_options(spark, rough_dir, tmp_path):
    options = [
        "--service",
        "größe",
        "--min-duration-us",
        "1",
        "--word",
        'QUOTE " and \\',
    ]
    cli.main(
        ["trace_search", "--data-dir", rough_dir, "--save", str(tmp_path), *options]
    )
    assert {
        row.first_message for row in Table(spark, str(tmp_path)).read().collect()
    } == {'quote " and \\ slash'}
