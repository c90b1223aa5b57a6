"""Intermediate results as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martkit.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The result survives lost executors and is computed once. Unlike a
    checkpoint it also forgets what the optimiser has inferred about the
    columns, which piles up over the rounds of an iterative job.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
