"""Intermediate tables in the folder that the cluster shares.

Writing a result and reading it back cuts its lineage: later steps survive the
loss of an executor without repeating earlier ones, and a result that is used
twice is computed once.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from remitlake.session import new_run_folder

LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def ship_library(spark: SparkSession) -> None:
    """Let Python workers look for this library where the calling process found it.

    On a cluster without a common file system, install it on the executors.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", LIBRARY_ROOT)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's ``spark.checkpoint.dir`` and read it back."""
    path = f"{new_run_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
