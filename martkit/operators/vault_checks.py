"""Data-quality reports over staged keys and the loaded vault."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.vault import ENTITY, LINK_PARTS


def link_integrity(link: DataFrame, hubs: dict[str, DataFrame], satellites: dict[str, DataFrame]) -> DataFrame:
    """Per entity: link rows, and link rows whose hash key is missing in the hub or satellite.

    Each check is a left join of the link's key column against the distinct
    keys of one table, aggregated map-side; no row is ever collected.
    """
    link_rows = link.select(*[ENTITY[n].hkey for n in LINK_PARTS])
    parts = []
    for n in LINK_PARTS:
        e = ENTITY[n]
        hub_keys = hubs[n].select(F.col(e.hkey).alias("_h")).distinct().withColumn("_in_hub", F.lit(True))
        sat_keys = satellites[n].select(F.col(e.hkey).alias("_s")).distinct().withColumn("_in_sat", F.lit(True))
        checked = (
            link_rows.select(F.col(e.hkey).alias("_k"))
            .join(hub_keys, F.col("_k") == F.col("_h"), "left")
            .join(sat_keys, F.col("_k") == F.col("_s"), "left")
        )
        parts.append(
            checked.agg(
                F.count(F.lit(1)).alias("link_rows"),
                F.count_if(F.col("_in_hub").isNull()).alias("missing_in_hub"),
                F.count_if(F.col("_in_sat").isNull()).alias("missing_in_satellite"),
            ).select(F.lit(n).alias("entity"), "link_rows", "missing_in_hub", "missing_in_satellite")
        )
    return reduce(DataFrame.unionByName, parts)


def transaction_key_conflicts(keyed_full: DataFrame) -> DataFrame:
    """Transaction keys shared by several staged rows, with the profit that was kept."""
    return (
        keyed_full.groupBy("hkey_transaction")
        .agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_distinct("profit").alias("distinct_profits"),
            F.min("id").alias("first_id"),
            F.min_by("profit", "id").alias("kept_profit"),
        )
        .where(F.col("staged_rows") >= 2)
    )


def location_attribute_conflicts(keyed_full: DataFrame, order: str = "id") -> DataFrame:
    """Locations whose staged rows disagree on (country, region), with the kept pair."""
    return (
        keyed_full.groupBy("hkey_location")
        .agg(
            F.min_by("bkey_location", order).alias("bkey_location"),
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_distinct(F.struct("country", "region")).alias("variants"),
            F.min_by(F.struct("country", "region"), order).alias("_kept"),
        )
        .where(F.col("variants") > 1)
        .select(
            "hkey_location", "bkey_location", "staged_rows", "variants",
            F.col("_kept.country").alias("kept_country"), F.col("_kept.region").alias("kept_region"),
        )
    )


def staging_reconciliation(staged: DataFrame, link: DataFrame, satellites: dict[str, DataFrame]) -> DataFrame:
    """Per region: rows, sales and profit as staged, and as the link and its satellites give them; a missing side is 0."""

    def totals(rows: DataFrame, side: str, count: str) -> DataFrame:
        sums = [F.sum(c).cast("decimal(20,4)").alias(f"{side}_{c}") for c in ("sales", "profit")]
        return rows.groupBy("region").agg(F.count(F.lit(1)).alias(count), *sums)

    sales = link.select("hkey_location", "hkey_transaction")
    sales = sales.join(satellites["location"].select("hkey_location", "region"), "hkey_location")
    sales = sales.join(satellites["transaction"].select("hkey_transaction", "sales", "profit"), "hkey_transaction")
    both = totals(staged, "staged", "staged_rows").join(totals(sales, "vault", "vault_transactions"), "region", "full")
    columns = ["staged_rows", "staged_sales", "staged_profit", "vault_transactions", "vault_sales", "vault_profit"]
    return both.select("region", *[F.coalesce(c, F.lit(0).cast(both.schema[c].dataType)).alias(c) for c in columns])


def _key_hash(key: str) -> Column:
    return F.xxhash64(key).alias("_hash")


def repeated_hashes(table: DataFrame, key: str) -> DataFrame:
    """(_hash, n): 64-bit hashes of ``key`` that several rows have. All repeated keys are among them.

    Only hashes are moved, so rows whose keys are unique stay where they are.
    """
    return table.groupBy(_key_hash(key)).agg(F.count(F.lit(1)).alias("n")).where("n > 1")


def repeated_keys(table: DataFrame, key: str, hashes: DataFrame) -> DataFrame:
    """One row: values of ``key`` held by several rows of a stored table, and those of them whose rows differ otherwise.

    ``hashes`` are the table's :func:`repeated_hashes`. ``loaded_at`` may differ without a conflict.
    """
    others = F.xxhash64(*[c for c in table.columns if c not in (key, "loaded_at")], F.lit(0)).alias("_others")
    suspects = table.select(key, others, _key_hash(key)).join(hashes, "_hash", "left_semi")
    held = suspects.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.min("_others").alias("a"), F.max("_others").alias("b"))
    return held.agg(F.count_if(F.col("n") > 1).alias("repeated_keys"), F.count_if(F.col("a") != F.col("b")).alias("conflicting_keys"))


def first_loaded(table: DataFrame, key: str, hashes: DataFrame) -> DataFrame:
    """One row of ``table`` for each value of ``key``: the one loaded first. ``hashes`` are its :func:`repeated_hashes`."""
    hashed = table.select("*", _key_hash(key))
    alone = hashed.join(hashes, "_hash", "left_anti").select(*table.columns)
    several = hashed.join(hashes, "_hash", "left_semi").select(*table.columns)
    return alone.unionByName(several.groupBy(key).agg(F.min_by(F.struct("*"), "loaded_at").alias("_row")).select("_row.*"))
