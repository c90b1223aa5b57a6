"""Typed staging of the retail export: validation, quarantine and row ids.

Raw export rows arrive with all 13 data fields as text. A row is staged
only when every field passes its rule; otherwise it is quarantined with one
reason per failing column. Text is never trimmed or case-folded, and
numbers are rounded once to the column scale, halves away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType, TimestampType

from martkit.operators.sequence import sequence_numbers

# Anchored patterns for numeric text. \z (not $) so a trailing newline fails.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^-?[0-9]+\z"

# Rules in the order they are checked for each column.
RULES = ("missing", "too_long", "not_number", "too_large")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: DataType
    max_length: int | None = None

    @property
    def numeric(self) -> bool:
        return not isinstance(self.dtype, StringType)


# The staging table's 13 data columns, in file order.
RETAIL_COLUMNS: tuple[ColumnSpec, ...] = (
    ColumnSpec("ship_mode", StringType(), 50),
    ColumnSpec("segment", StringType(), 50),
    ColumnSpec("country", StringType(), 50),
    ColumnSpec("city", StringType(), 50),
    ColumnSpec("state", StringType(), 50),
    ColumnSpec("postal_code", StringType(), 50),
    ColumnSpec("region", StringType(), 50),
    ColumnSpec("category", StringType(), 100),
    ColumnSpec("sub_category", StringType(), 100),
    ColumnSpec("sales", DecimalType(10, 4)),
    ColumnSpec("quantity", IntegerType()),
    ColumnSpec("discount", DecimalType(5, 2)),
    ColumnSpec("profit", DecimalType(10, 4)),
)

# Arrival order of export rows.
ARRIVAL_ORDER = ("exported_at", "src_file", "line_no")

# Line numbers per numbering bucket: bounds the rows one task numbers.
LINE_BLOCK = 1 << 20


def violation(spec: ColumnSpec) -> Column:
    """The first rule ``spec``'s column breaks, as 'rule:column', or NULL."""
    col = F.col(spec.name)
    expr = F.when(col.isNull(), F.lit(f"missing:{spec.name}"))
    if spec.max_length is not None:
        expr = expr.when(F.length(col) > spec.max_length, F.lit(f"too_long:{spec.name}"))
    if spec.numeric:
        pattern = INTEGER_TEXT if isinstance(spec.dtype, IntegerType) else DECIMAL_TEXT
        expr = expr.when(~col.rlike(pattern), F.lit(f"not_number:{spec.name}"))
        expr = expr.when(col.try_cast(spec.dtype).isNull(), F.lit(f"too_large:{spec.name}"))
    return expr


def with_reasons(rows: DataFrame, columns: tuple[ColumnSpec, ...] = RETAIL_COLUMNS) -> DataFrame:
    """Add ``reasons``: one 'rule:column' entry per failing column, in column order."""
    return rows.withColumn("reasons", F.array_compact(F.array(*[violation(c) for c in columns])))


def typed_columns(columns: tuple[ColumnSpec, ...] = RETAIL_COLUMNS) -> list[Column]:
    """Casts of the validated text fields to their staging types."""
    return [F.col(c.name).try_cast(c.dtype).alias(c.name) if c.numeric else F.col(c.name) for c in columns]


def stage(
    checked: DataFrame, load_ts: datetime, columns: tuple[ColumnSpec, ...] = RETAIL_COLUMNS, per: Sequence[str] = ()
) -> DataFrame:
    """Staged rows: passing rows, typed, with ids 1..n in arrival order.

    ``checked`` is the output of :func:`with_reasons`. Exact repeats stay and
    take consecutive ids. Ids begin anew for each value of the ``per`` columns,
    which are kept.
    """
    passing = checked.where(F.size("reasons") == 0)
    numbered = sequence_numbers(
        passing,
        "id",
        bucket=[F.col("exported_at"), F.col("src_file"), F.floor(F.col("line_no") / LINE_BLOCK)],
        order=[F.col("line_no")],
        partition_by=list(per),
    )
    return numbered.select(
        "id", *per, *typed_columns(columns), F.lit(load_ts).cast(TimestampType()).alias("loaded_at")
    )


def staged_in_arrival_order(
    checked: DataFrame, load_ts: datetime, columns: tuple[ColumnSpec, ...] = RETAIL_COLUMNS
) -> DataFrame:
    """Staged rows without ids, carrying their arrival order as ``arrival``.

    Ranking by ``arrival`` equals ranking by staging id (rows that tie are
    exact copies), so first-write-wins picks need no numbering pass.
    """
    return checked.where(F.size("reasons") == 0).select(
        F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).alias("arrival"),
        *typed_columns(columns),
        F.lit(load_ts).cast(TimestampType()).alias("loaded_at"),
    )


def rejects(checked: DataFrame) -> DataFrame:
    """Quarantine: one row per failing (src_file, line_no) with its copies and reasons."""
    failing = checked.where(F.size("reasons") > 0)
    return failing.groupBy("src_file", "line_no").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.first("reasons").alias("reasons")
    )


def constraint_summary(checked: DataFrame) -> DataFrame:
    """Violations per (column, rule), every input row counted, repeats included."""
    exploded = checked.where(F.size("reasons") > 0).select(F.explode("reasons").alias("reason"))
    parts = F.split(F.col("reason"), ":", 2)
    return (
        exploded.groupBy(parts.getItem(1).alias("column_name"), parts.getItem(0).alias("rule"))
        .agg(F.count(F.lit(1)).alias("violating_rows"))
    )


def infer_types(rows: DataFrame, names: list[str]) -> DataFrame:
    """Type text columns from their contents, as a CSV reader with inference would.

    One aggregate pass decides, per column, the narrowest of int, bigint,
    decimal or string that holds every non-NULL value exactly; a second
    projection applies the casts. Nothing is collected but one row of flags.
    """
    checks = []
    for n in names:
        c = F.col(n)
        checks += [
            F.bool_and(c.isNull() | (c.rlike(INTEGER_TEXT) & c.try_cast("int").isNotNull())).alias(f"{n}__int"),
            F.bool_and(c.isNull() | (c.rlike(INTEGER_TEXT) & c.try_cast("long").isNotNull())).alias(f"{n}__long"),
            F.bool_and(c.isNull() | c.rlike(DECIMAL_TEXT)).alias(f"{n}__dec"),
            F.max(F.length(F.regexp_extract(c, r"^-?0*([0-9]*)", 1))).alias(f"{n}__whole"),
            F.max(F.length(F.regexp_extract(c, r"\.([0-9]+)\z", 1))).alias(f"{n}__scale"),
        ]
    flags = rows.agg(*checks).first()
    out = []
    for n in names:
        if flags[f"{n}__int"]:
            out.append(F.col(n).cast("int").alias(n))
        elif flags[f"{n}__long"]:
            out.append(F.col(n).cast("long").alias(n))
        elif flags[f"{n}__dec"] and flags[f"{n}__whole"] + flags[f"{n}__scale"] <= 38:
            out.append(F.col(n).cast(DecimalType(38, flags[f"{n}__scale"])).alias(n))
        else:
            out.append(F.col(n))
    others = [c for c in rows.columns if c not in names]
    return rows.select(*others, *out)
