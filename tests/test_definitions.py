"""Every job that SQL can state gives exactly the rows, columns and types of its SQL."""

import shutil

import pytest

from tests.compare import assert_same_rows, run_sql
from tracelake.plans.definitions import get_all_jobs, get_reference_sql
from tracelake.schema import TABLE_SCHEMAS

JOBS = [job for job in get_all_jobs().values() if get_reference_sql(job)]


@pytest.fixture(scope="module")
def data_dir(rough_dir, samples, tmp_path_factory):
    """The edge cases together with the smallest realistic tables."""
    folder = shutil.copytree(rough_dir, tmp_path_factory.mktemp("mixed") / "tables")
    for name in TABLE_SCHEMAS:
        shutil.copyfile(
            samples / "sf0.001" / f"{name}.parquet",
            folder / f"{name}.parquet" / "sample.parquet",
        )
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_its_sql(job, spark, data_dir, side_by_side, request):
    def check(job):
        expected = run_sql(data_dir, get_reference_sql(job))
        result = job(spark, data_dir)
        assert expected.num_rows > 0
        assert_same_rows(result.toArrow(), expected)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            step in plan
            for step in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )

    side_by_side(request, check)
