"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_slot_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned slot of ``seconds`` that holds ``ts`` (TIMESTAMP)."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)).cast("long") * F.lit(width))


def ntz_as_utc(ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock time as UTC, giving a TIMESTAMP."""
    seconds = F.date_format(ts_ntz, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(
        F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz), F.minute(ts_ntz), seconds, F.lit("UTC")
    )
