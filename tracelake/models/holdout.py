"""Time-based train/test split, so that a model is evaluated on a day later than all of its training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.times import DAY
from tracelake.session import checkpoint


def hold_out_last_day(examples: DataFrame) -> DataFrame:
    """Add `is_test`, true for the examples whose `arrived_us` falls on the latest UTC day."""
    examples = checkpoint(examples)
    max_arrived_us = examples.agg(F.max("arrived_us")).first()[0] or 0
    return examples.selectExpr(
        "*", f"arrived_us >= {max_arrived_us - max_arrived_us % DAY} AS is_test"
    )
