import datetime


def norm(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows(seq):
    """Rows as sorted tuples of normalised values (NULL-safe ordering)."""
    out = [tuple(norm(v) for v in r) for r in seq]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
