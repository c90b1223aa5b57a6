"""Relational database export and ranged read-back over JDBC.

Writes go out in parallel, one connection per task, in batches. Reads are
split into ``partitions`` ranges of a numeric or date column, so each
task issues one bounded ``WHERE lower <= col < upper`` query instead of
one task pulling the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Write ``df`` to ``table``; ``max_connections`` caps parallel writers."""
    out = df.coalesce(max_connections) if max_connections else df
    out.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties or {})


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` back split into ``partitions`` ranges of ``column``.

    The bounds come from one ``min``/``max`` query pushed to the database.
    """
    props = properties or {}
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props)
        .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
    )
    if bounds is None or bounds[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds[0]), int(bounds[1])
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lo, upperBound=hi + 1, numPartitions=max(1, partitions), properties=props
    )
