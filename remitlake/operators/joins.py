"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row by construction),
    so the join adds columns without multiplying rows."""
    return df.join(F.broadcast(one_row), how="cross")
