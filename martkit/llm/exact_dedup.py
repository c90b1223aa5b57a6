"""Exact duplicate removal that splits off heavy hitters before shuffling.

Two texts are equal when they are identical after every run of white space
(space, tab to carriage return) becomes one space; a null text counts as
empty. A frequent-items sketch (Misra-Gries family) finds the digests that
may hold a large share of the rows. Their exact winners are computed with
map-side aggregation and broadcast, so rows of huge groups are never
shuffled. All other digests go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.saved import saved

HEAVY_DIGESTS = 1000  # most digests whose winners are broadcast; about 100 bytes each
TRACKED_DIGESTS = 10000  # counters of the sketch: a digest with over 1/7500 of the rows is always found


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with white space normalised."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per input row of ``docs`` (doc_id, text): which row of its group stays.

    Returns doc_id, keep_id (smallest doc_id with an equal text), group_size,
    kept and text_sha256. Exactly one row of each group is kept, also when a
    row is repeated with the same doc_id. A null doc_id sorts after all
    others, so it stays only when no row with an id has the text. An empty
    table gives an empty result. Other columns are ignored.
    """
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"), F.monotonically_increasing_id().alias("row"))
    digests = saved(digests, "digests")
    frequent = digests.agg(F.expr(f"approx_top_k(text_sha256, {HEAVY_DIGESTS}, {TRACKED_DIGESTS})").alias("top"))
    heavy = frequent.select(F.explode("top").alias("t")).where("t.count > 1").select(F.col("t.item").alias("text_sha256"))
    heavy = saved(heavy, "heavy")

    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    winners = digests.join(F.broadcast(heavy), "text_sha256", "left_semi").groupBy("text_sha256")
    winners = saved(winners.agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("group_size")), "winners")
    group = Window.partitionBy("text_sha256")
    common = digests.join(F.broadcast(winners), "text_sha256")
    others = digests.join(F.broadcast(heavy), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", "row", F.min(place).over(group).alias("first"), F.count(F.lit(1)).over(group).alias("group_size")
    )
    return common.unionByName(others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        F.col("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, with all their columns."""
    kept = mark_duplicates(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    rows = docs.select(F.struct("*").alias("doc"), text_digest(docs["text"]).alias("text_digest"))
    joined = rows.join(kept, rows["doc.doc_id"].eqNullSafe(kept["id"]) & (rows["text_digest"] == kept["digest"]))
    repeats = Window.partitionBy("id", "digest").orderBy(F.lit(0))
    return joined.withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1").select("doc.*")
