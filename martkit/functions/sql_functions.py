"""SQL-bodied functions, callable from Spark SQL queries.

They are defined with ``CREATE TEMPORARY FUNCTION ... RETURN``, so Catalyst
inlines their bodies into the plan like any built-in expression: no Python
worker and no serialisation per row.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martkit.functions.keys import BUSINESS_KEY_SEPARATOR, HASH_SEPARATOR


def register_key_functions(spark: SparkSession) -> None:
    """Register ``hash_key(array<string>)`` and ``business_key(array<string>)`` for SQL use.

    A NULL part gives a NULL key, matching the DataFrame helpers.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hash_key(parts ARRAY<STRING>) RETURNS STRING "
        f"RETURN CASE WHEN exists(parts, p -> p IS NULL) THEN NULL ELSE md5(array_join(parts, '{HASH_SEPARATOR}')) END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION business_key(parts ARRAY<STRING>) RETURNS STRING "
        f"RETURN CASE WHEN exists(parts, p -> p IS NULL) THEN NULL ELSE array_join(parts, '{BUSINESS_KEY_SEPARATOR}') END"
    )
