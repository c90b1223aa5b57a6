"""Raw CSV export files read into position-bound text rows.

A record may span lines: line breaks inside double quotes belong to the field.
Files are still read in pieces. Each piece counts the records that begin in it
for both cases, entered inside or outside quotes; the pieces' quote counts then
tell which case holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.operators.staging import RETAIL_COLUMNS
from martkit.sources.logs import text_lines

FIELD_SCHEMA = StructType([StructField(c.name, StringType()) for c in RETAIL_COLUMNS])
# An unquoted empty field is NULL, a quoted one is empty text; no field equals this mark.
CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"', "multiLine": "true", "nullValue": "\x01", "emptyValue": ""}


def export_records(spark: SparkSession, path: str) -> DataFrame:
    """(src_file, record_no, line_no, exported_at, record) for every CSV record of the files under ``path``.

    ``record_no`` and ``line_no`` count from 1; a record that spans lines has
    the number of its first. A carriage return before the end of a record is
    dropped. A file whose last quote is never closed ends in one long record.
    """
    piece = ["src_file", "_block"]
    above = Window.partitionBy(*piece).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy(*piece).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = text_lines(spark, path).withColumn("_quotes", quotes)
    lines = lines.withColumn("_odd", F.coalesce(F.sum("_quotes").over(above), F.lit(0)) % 2)
    lines = lines.select(
        "*", F.sum(1 - F.col("_odd")).over(up_to).alias("_outside"), F.sum("_odd").over(up_to).alias("_inside"), F.row_number().over(up_to).alias("_line")
    )
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy(*piece).agg(
        (F.sum("_quotes") % 2).alias("_flips"), F.max("_outside").alias("_o"), F.max("_inside").alias("_i"), F.max("_line").alias("_n")
    )
    pieces = pieces.withColumn("_entered", F.coalesce(F.sum("_flips").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("_entered") == 0, F.col("_o")).otherwise(F.col("_i"))
    pieces = pieces.select(
        *piece, "_entered", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("_records"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_lines")
    )
    record = F.col("_records") + F.when(F.col("_entered") == 0, F.col("_outside")).otherwise(F.col("_inside"))
    numbered = lines.join(pieces, piece).select(
        "src_file", "exported_at", record.alias("record_no"), F.struct((F.col("_lines") + F.col("_line")).alias("no"), "line").alias("_part")
    )
    parts = numbered.groupBy("src_file", "record_no").agg(F.min("exported_at").alias("exported_at"), F.sort_array(F.collect_list("_part")).alias("_parts"))
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    return parts.select("src_file", "record_no", F.col("_parts")[0]["no"].alias("line_no"), "exported_at", F.regexp_replace(text, r"\r\z", "").alias("record"))


def export_rows(spark: SparkSession, path: str) -> DataFrame:
    """Export rows in the ``retail_rows`` shape, plus ``row_no``: header skipped, 13 fields as text.

    Double quotes group a field, two of them inside stand for one. Nothing
    between commas is NULL, two double quotes are empty text, and missing
    trailing fields are NULL. ``row_no`` counts a file's records without its header.
    """
    records = export_records(spark, path).where(F.col("record_no") > 1)
    fields = F.from_csv(F.col("record"), FIELD_SCHEMA.simpleString(), CSV_OPTIONS)
    return records.select("src_file", "line_no", (F.col("record_no") - 1).alias("row_no"), "exported_at", fields.alias("_f")).select(
        "src_file", "line_no", "row_no", "exported_at", "_f.*"
    )
