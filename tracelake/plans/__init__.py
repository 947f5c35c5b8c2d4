"""Spark jobs, grouped by domain. Each wires input tables to operators and output tables, and returns its result.

Every job takes `(spark, data_dir)`. Jobs that write tables also take `out_dir`, which defaults to a new directory
under `spark.checkpoint.dir`. A streaming job processes the available input and stops, unless `live` is set.
Rerunning it with the same `out_dir` resumes where it left off.

Most jobs have a `.sql` file of the same name in their package. It defines the expected result in plain DuckDB SQL,
using the shared CTEs in `terms.sql`, and the tests compare the job's output against it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from tracelake.session import apply_default_settings

type Job[**Options] = Callable[Concatenate[SparkSession, Options], DataFrame]


def job[**Options](plan: Job[Options]) -> Job[Options]:
    """Wrap `plan` as a job entry point that applies the library's default session settings before running."""

    @wraps(plan)
    def wrapper(
        spark: SparkSession, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        return plan(apply_default_settings(spark), *args, **kwargs)

    return wrapper
