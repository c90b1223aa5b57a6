"""Business keys and hash keys of the Data Vault."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between key parts before hashing (two characters).
HASH_SEPARATOR = "||"
# Separator placed between key parts of a business key (one character).
BUSINESS_KEY_SEPARATOR = "|"


def _joined(parts: list[Column], separator: str) -> Column:
    """Concatenate parts with a separator; any NULL part makes the result NULL.

    ``concat_ws`` would silently skip NULL parts and merge different keys,
    so plain ``concat`` is used.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(separator))
        pieces.append(part)
    return F.concat(*pieces)


def business_key(*parts: Column) -> Column:
    """Parts joined by '|', unescaped, exactly as given (no trim or case change)."""
    return _joined(list(parts), BUSINESS_KEY_SEPARATOR)


def hash_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 parts joined by '||'."""
    return F.md5(_joined(list(parts), HASH_SEPARATOR))


def canonical_text(col: Column) -> Column:
    """A typed value as text at its declared scale (261.9600, 2, 0.00)."""
    return col.cast("string")
