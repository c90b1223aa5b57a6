"""Delimited text tables over a folder of files.

The table is a view with a declared schema over Spark's ``text`` source:
each line of every file in the folder is one row, split at the separator.
Files added to the folder appear on the next read, after the catalog
entry is refreshed. Lines keep a trailing carriage return, because only
'\\n' separates lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.logs import numbered, with_places


def define_text_table(spark: SparkSession, name: str, location: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Create (or replace) view ``name`` with src_file, line_no and ``columns`` over the text files in ``location``.

    Missing fields are NULL, further ones are dropped; quotes have no meaning.
    """
    raw = f"{name}__lines"
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    spark.sql(f"CREATE TABLE {raw} (value STRING) USING text OPTIONS (lineSep '\\n') LOCATION '{location}'")
    parts = F.split(F.col("line"), sep.replace("\\", "\\\\").replace("|", "\\|").replace(".", "\\."), -1)
    lines = numbered(with_places(spark.table(raw)))
    lines.select("src_file", "line_no", *[F.get(parts, i).alias(c) for i, c in enumerate(columns)]).createOrReplaceTempView(name)
    return spark.table(name)


def read_text_table(spark: SparkSession, name: str) -> DataFrame:
    """Current rows of a text table, including files added since it was defined."""
    spark.catalog.refreshTable(f"{name}__lines")
    return spark.table(name)


def append_text_rows(rows: DataFrame, location: str, sep: str = ",") -> None:
    """Add rows to a text table by writing one more file into its folder."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in rows.columns])
    rows.select(line.alias("value")).write.mode("append").text(location)
