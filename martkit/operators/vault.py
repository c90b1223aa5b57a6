"""Data Vault loads: keyed staging, hubs, satellites and the sales link.

Hubs are unique on the business key and satellites on the hash key. Within
a batch the earliest staged row (lowest id) wins; a key already stored is
never changed ("first write wins"). Winners are picked with ``min_by``, an
aggregate with a map-side partial step, so a hot key (one ship mode holding
a third of all rows) is reduced inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType, StructField, StructType, TimestampType

from martkit.functions.keys import BUSINESS_KEY_SEPARATOR, business_key, canonical_text, hash_key


@dataclass(frozen=True)
class Entity:
    """A hub with its business-key parts and its satellite's attributes."""

    name: str
    key_parts: tuple[str, ...]
    attributes: tuple[str, ...]

    @property
    def bkey(self) -> str:
        return f"bkey_{self.name}"

    @property
    def hkey(self) -> str:
        return f"hkey_{self.name}"

    def part_columns(self) -> list[Column]:
        # Numbers enter keys as text at the staging scale.
        return [canonical_text(F.col(p)) for p in self.key_parts]


ENTITIES: tuple[Entity, ...] = (
    Entity("ship_mode", ("ship_mode",), ("ship_mode",)),
    Entity("segment", ("segment",), ("segment",)),
    Entity("product", ("category", "sub_category"), ("category", "sub_category")),
    Entity("location", ("city", "state", "postal_code"), ("country", "city", "state", "postal_code", "region")),
    Entity(
        "transaction",
        ("city", "state", "postal_code", "category", "sub_category", "segment", "ship_mode", "sales", "quantity", "discount"),
        ("sales", "quantity", "discount", "profit"),
    ),
)
ENTITY = {e.name: e for e in ENTITIES}

# Business keys hashed, in this order, into the link's own key.
LINK_PARTS = ("transaction", "ship_mode", "segment", "product", "location")
LINK_KEY = "hkey_sales_link"

_STRING = StringType()
_TS = TimestampType()


def hub_schema(entity: Entity) -> StructType:
    return StructType(
        [StructField(entity.hkey, _STRING), StructField(entity.bkey, _STRING), StructField("loaded_at", _TS)]
    )


def satellite_types() -> dict[str, DataType]:
    """Stored type of every satellite attribute (discount widens to four places)."""
    return {
        "ship_mode": _STRING, "segment": _STRING, "country": _STRING, "city": _STRING, "state": _STRING,
        "postal_code": _STRING, "region": _STRING, "category": _STRING, "sub_category": _STRING,
        "sales": DecimalType(10, 4), "quantity": IntegerType(), "discount": DecimalType(5, 4), "profit": DecimalType(10, 4),
    }


def satellite_schema(entity: Entity) -> StructType:
    types = satellite_types()
    fields = [StructField(entity.hkey, _STRING)]
    for a in entity.attributes:
        fields.append(StructField(a, types[a]))
    fields.append(StructField("loaded_at", _TS))
    return StructType(fields)


def link_schema() -> StructType:
    return StructType(
        [StructField(LINK_KEY, _STRING)]
        + [StructField(ENTITY[n].hkey, _STRING) for n in LINK_PARTS]
        + [StructField("loaded_at", _TS)]
    )


def keyed_staging(staged: DataFrame, order: str = "id") -> DataFrame:
    """Every business key and hash key of a staged row, computed once.

    ``order`` names the column that ranks rows for first-write-wins: the
    staging id, or any column with the same order (such as arrival order).
    """
    cols = [F.col(order)]
    for e in ENTITIES:
        parts = e.part_columns()
        cols += [business_key(*parts).alias(e.bkey), hash_key(*parts).alias(e.hkey)]
    return staged.select(*cols)


def with_link_key(keyed: DataFrame) -> DataFrame:
    """Add the link's own hash key: MD5 of the five business keys."""
    return keyed.withColumn(LINK_KEY, hash_key(*[F.col(ENTITY[n].bkey) for n in LINK_PARTS]))


def has_separator(entity: Entity) -> Column:
    """Whether a part of the business key holds '|' itself. Only then can rows with this key have other hash keys."""
    bkey = F.col(entity.bkey)
    return F.length(bkey) - F.length(F.replace(bkey, F.lit(BUSINESS_KEY_SEPARATOR), F.lit(""))) >= len(entity.key_parts)


def first_sales(staged: DataFrame, order: str = "id") -> DataFrame:
    """The earliest staged row of each combination of the transaction's key parts.

    Every key of the vault is made from these parts, so the earliest row of any
    key is among them. ``plain`` marks rows without '|' in a part: no other row
    of the result has their transaction or link keys.
    """
    parts = ENTITY["transaction"].key_parts
    values = F.struct(*[c for c in staged.columns if c not in (*parts, "loaded_at")])
    firsts = staged.groupBy(*parts).agg(F.min_by(values, order).alias("_first")).select(*parts, "_first.*")
    return firsts.withColumn("plain", _plain())


def _plain() -> Column:
    """Whether no part of the transaction's key holds '|'."""
    texts = [p for p in ENTITY["transaction"].key_parts if isinstance(satellite_types()[p], StringType)]
    return F.instr(F.concat(*texts), BUSINESS_KEY_SEPARATOR) == 0


def first_values(staged: DataFrame, entity: Entity, order: str) -> DataFrame:
    """What ``entity``'s hub and satellite need of the staged rows: each combination of its values with its smallest ``order``.

    The earliest row of any of the entity's keys is among them. Transactions
    have the profit of their earliest row, and ``plain`` as in :func:`first_sales`.
    ``order`` is a number: Spark then groups by hashing, without sorting the rows.
    """
    earliest = F.min(order).alias(order)
    if entity.name != "transaction":
        return staged.groupBy(*entity.attributes).agg(earliest)
    return staged.groupBy(*entity.key_parts).agg(earliest, F.min_by("profit", order).alias("profit")).withColumn("plain", _plain())


def _earliest(rows: DataFrame, key: str, value: Column, order: str) -> DataFrame:
    """(key, _first): ``value`` of the earliest row of each ``key``; rows known to be alone with theirs are not grouped."""

    def grouped(some: DataFrame) -> DataFrame:
        return some.groupBy(key).agg(F.min_by(value, order).alias("_first"))

    if "plain" not in rows.columns or key not in (ENTITY["transaction"].bkey, ENTITY["transaction"].hkey):
        return grouped(rows)
    return rows.where("plain").select(key, value.alias("_first")).unionByName(grouped(rows.where("not plain")))


def new_keys(batch: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not stored yet (insert-if-absent)."""
    if stored is None:
        return batch
    return batch.join(stored.select(key), on=key, how="left_anti")


def hub_rows(
    keyed: DataFrame, entity: Entity, load_ts: datetime, stored: DataFrame | None = None, order: str = "id", also: Sequence[str] = ()
) -> DataFrame:
    """Hub rows to append: one per unseen business key, hash and ``also`` columns of its earliest row."""
    batch = _earliest(keyed, entity.bkey, F.struct(entity.hkey, *also), order).select(entity.bkey, "_first.*")
    batch = new_keys(batch, stored, entity.bkey)
    return batch.select(entity.hkey, entity.bkey, *also, F.lit(load_ts).cast(_TS).alias("loaded_at"))


def satellite_rows(
    keyed_full: DataFrame, entity: Entity, load_ts: datetime, stored: DataFrame | None = None, order: str = "id", also: Sequence[str] = ()
) -> DataFrame:
    """Satellite rows to append: attributes and ``also`` columns of the earliest row per unseen hash key.

    ``keyed_full`` is staged rows with their keys (:func:`keyed_full`).
    """
    types = satellite_types()
    attrs = [F.col(a).cast(types[a]).alias(a) if a == "discount" else F.col(a) for a in entity.attributes]
    batch = _earliest(keyed_full, entity.hkey, F.struct(*attrs, *also), order)
    batch = new_keys(batch, stored, entity.hkey)
    return batch.select(entity.hkey, "_first.*", F.lit(load_ts).cast(_TS).alias("loaded_at"))


def link_rows(
    keyed: DataFrame, hubs: dict[str, DataFrame], load_ts: datetime, stored: DataFrame | None = None, order: str = "id", also: Sequence[str] = ()
) -> DataFrame:
    """Link rows to append: per unseen link key, the stored hubs' hash keys.

    Staged rows are first reduced to one row per link key (earliest row),
    so the joins see distinct transactions rather than every staged row.
    Each business key is then resolved through its hub, which for a key made
    ambiguous by an unescaped '|' may carry another row's hash. ``plain`` rows
    of :func:`first_sales` have the hashes of their hubs already. ``also``
    names columns of the earliest row to keep.
    """
    linked, columns = with_link_key(keyed), [LINK_KEY, *[ENTITY[n].hkey for n in LINK_PARTS], *also]
    hubs, plain = dict(hubs), None
    if "plain" in keyed.columns:
        plain = new_keys(linked.where("plain").select(*columns), stored, LINK_KEY)
        linked = linked.where("not plain")
        hubs["transaction"] = hubs["transaction"].where(has_separator(ENTITY["transaction"]))
    bkeys = [ENTITY[n].bkey for n in LINK_PARTS]
    firsts = linked.groupBy(LINK_KEY).agg(F.min_by(F.struct(*bkeys, *also), order).alias("_k")).select(LINK_KEY, "_k.*")
    firsts = new_keys(firsts, stored, LINK_KEY)
    out = firsts
    for n in LINK_PARTS:
        e = ENTITY[n]
        out = out.join(hubs[n].select(e.bkey, e.hkey), on=e.bkey, how="inner")
    out = out.select(*columns) if plain is None else plain.select(*columns).unionByName(out.select(*columns))
    return out.select("*", F.lit(load_ts).cast(_TS).alias("loaded_at"))


@dataclass
class Vault:
    """The eleven vault tables as DataFrames."""

    hubs: dict[str, DataFrame]
    satellites: dict[str, DataFrame]
    link: DataFrame


def keyed_full(staged: DataFrame, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Staged rows with every key column of ``entities`` added (one projection, no join)."""
    cols = [F.col(c) for c in staged.columns]
    for e in entities:
        parts = e.part_columns()
        cols += [business_key(*parts).alias(e.bkey), hash_key(*parts).alias(e.hkey)]
    return staged.select(*cols)


def transaction_versions(keyed_full: DataFrame) -> DataFrame:
    """Every profit that a transaction has had, file by file in arrival order.

    ``keyed_full`` has the rows' ``arrival``. A file counts with its first row
    of a transaction; a later file with another profit starts a new version.
    """
    file = [F.col("arrival.exported_at").alias("valid_from"), F.col("arrival.src_file").alias("src_file")]
    profits = keyed_full.groupBy("hkey_transaction", *file).agg(F.min_by("profit", "arrival").alias("profit"))
    in_order = Window.partitionBy("hkey_transaction").orderBy("valid_from", "src_file")
    started = profits.withColumn("_before", F.lag("profit").over(in_order)).where("_before is null or _before <> profit")
    return started.select(
        "hkey_transaction", F.row_number().over(in_order).alias("version_no"), "profit", "src_file", "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
    )
