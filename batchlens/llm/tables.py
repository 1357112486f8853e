"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchlens.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared scratch folder and return a frame over it.

    Later steps then start from the written files, also after an executor is lost, and
    read only the columns they need.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
