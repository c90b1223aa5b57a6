"""Ordered numbering and running totals without a single-task window.

A window ``row_number() OVER (ORDER BY ...)`` with no partition puts every
row in one task. Here rows are first cut into buckets of bounded size
(chosen by the caller, e.g. file plus a block of line numbers, or a time
slot). Values are summed inside each bucket in parallel, and each bucket's
offset comes from a running sum over the small table of bucket totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    name: str,
    value: Column,
    bucket: list[Column],
    order: list[Column],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including each one.

    The total order is ``bucket`` columns (bucket order must agree with the
    row order) followed by ``order`` within a bucket. ``partition_by``
    restarts the sum per group, e.g. per route. Among rows that tie on every
    order column the order is unspecified, so only exact copies should tie.
    """
    keys = list(partition_by or [])
    bucket_names = [f"_bucket{i}" for i in range(len(bucket))]
    with_bucket = df.select("*", *[b.alias(n) for b, n in zip(bucket, bucket_names)], value.cast("long").alias("_value"))
    sums = with_bucket.groupBy(*keys, *bucket_names).agg(F.sum("_value").alias("_sum"))
    running = Window.partitionBy(*keys).orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, *bucket_names, F.coalesce(F.sum("_sum").over(running), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys, *bucket_names).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = with_bucket.withColumn("_inside", F.sum("_value").over(inside))
    return summed.join(offsets, on=[*keys, *bucket_names], how="inner").select(
        *df.columns, (F.col("_offset") + F.col("_inside")).cast("long").alias(name)
    )


def sequence_numbers(
    df: DataFrame,
    name: str,
    bucket: list[Column],
    order: list[Column],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the total order of :func:`running_total`."""
    return running_total(df, name, F.lit(1), bucket, order, partition_by)


def previous_value(df: DataFrame, name: str, value: Column, bucket: list[Column], order: list[Column]) -> DataFrame:
    """Add ``name``: ``value`` of the row before each one in the total order of :func:`running_total`, null for the first."""
    buckets = [f"_bucket{i}" for i in range(len(bucket))]
    rows = df.select("*", *[b.alias(n) for b, n in zip(bucket, buckets)], value.alias("_value"))
    last = rows.groupBy(*buckets).agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    before = last.select(*buckets, F.lag("_last").over(Window.orderBy(*buckets)).alias("_before"))
    inside = Window.partitionBy(*buckets).orderBy(*order)
    rows = rows.withColumn("_within", F.lag("_value").over(inside)).withColumn("_first", F.row_number().over(inside) == 1)
    return rows.join(before, buckets).select(*df.columns, F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_within")).alias(name))
