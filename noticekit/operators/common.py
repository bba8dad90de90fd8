"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a dimension table (organisation units, patron groups, hold
# types) that joins may broadcast. Beyond it joins fall back to Spark's own choice, a
# shuffle join unless adaptive execution finds the side small at run time.
DIMENSION_ROW_LIMIT = 100_000


def is_small(df: DataFrame, limit: int = DIMENSION_ROW_LIMIT) -> bool:
    """Whether ``df`` holds at most ``limit`` rows; counts no further than ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``df`` marked for broadcast when its size was checked to be small."""
    return F.broadcast(df) if small else df


def distinct_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Drop repeated rows of a table whose rows with equal ids are identical copies.

    Apply it after the filters and projections of a job, so that only the surviving
    rows are shuffled.
    """
    return df.dropDuplicates([key])
