from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import rough_data
from tests.scenarios import Scenario
from tracelake.schema import TABLE_SCHEMAS
from tracelake.session import apply_default_settings
from tracelake.skew import MAX_GROUP_ROWS_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        # The suite runs many short jobs, so the optimizing JIT and call-site capture are not worth their overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = apply_default_settings(
        SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting(spark: SparkSession) -> SparkSession:
    """Return a session that treats groups of more than five rows as skewed and disables AQE partition coalescing."""
    session = apply_default_settings(spark.newSession())
    session.conf.set(MAX_GROUP_ROWS_SETTING, "5")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing realistic sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    """Return the path to the sf0.01 sample tables (about 13,000 events)."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def rough_tables() -> dict[str, list[dict]]:
    return rough_data.generate_tables()


@pytest.fixture(scope="session")
def rough_dir(
    spark: SparkSession,
    rough_tables: dict[str, list[dict]],
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Write each edge-case table with its rows shuffled across multiple files, and return the directory."""
    data_dir = tmp_path_factory.mktemp("rough")
    for name, rows in rough_tables.items():
        for chunk in rough_data.cut(rows, 2):
            rough_data.write_table_file(data_dir, name, chunk)
    return str(data_dir)


@pytest.fixture
def events(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a span events DataFrame from handwritten rows, given in arrival order."""
    return lambda *rows: spark.createDataFrame(
        rough_data.to_arrow_table("span_events", rough_data.written(*rows)),
        TABLE_SCHEMAS["span_events"],
    )


@pytest.fixture(scope="session")
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable]:
    """Run all selected cases of a parametrized test concurrently, since one small Spark job leaves most cores idle.

    Each test passes its `request` and a function that takes its parameters, then waits for its own case's result.
    """
    futures: dict[str, Future] = {}

    def run_case(test_request: pytest.FixtureRequest, check_fn: Callable) -> None:
        for item in request.session.items:
            if (
                getattr(item, "function", None) is test_request.function
                and item.nodeid not in futures
            ):
                futures[item.nodeid] = pool.submit(check_fn, **item.callspec.params)
        futures[test_request.node.nodeid].result()

    with ThreadPoolExecutor(8) as pool:
        yield run_case
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def play_scenarios(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Callable]:
    """Run a module's selected scenarios concurrently. Each test passes its `request` and waits for its own result."""
    futures: dict[str, Future] = {}

    def run_scenario(test_request: pytest.FixtureRequest) -> None:
        for item in test_request.session.items:
            if (
                item.module is test_request.module
                and hasattr(item.function, "story")
                and item.nodeid not in futures
            ):
                scenario = Scenario.within(tmp_path_factory.mktemp("scenario"), spark)
                futures[item.nodeid] = pool.submit(item.function.story, scenario)
        futures[test_request.node.nodeid].result()

    with ThreadPoolExecutor(8) as pool:
        yield run_scenario
        pool.shutdown(cancel_futures=True)
