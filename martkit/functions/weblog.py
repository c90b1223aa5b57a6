"""Access-log line parsing as native column expressions.

A line looks like ``IP,[dd/Mon/yyyy:HH:mm:ss,METHOD PATH HTTP/x.y,STATUS``
followed by a carriage return. Every step is independent: a bad address
does not stop the time from parsing. Failed steps leave NULLs and add
failure tags instead of dropping the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags added to lines whose fields could not all be extracted.
TAG_PATTERN_FAILURE = "_grokparsefailure"
TAG_TIME_FAILURE = "_rubyexception"

# Three-letter month names of the log time format, and their numbers.
MONTHS = {
    "Jan": "01", "Feb": "02", "Mar": "03", "Apr": "04", "May": "05", "Jun": "06",
    "Jul": "07", "Aug": "08", "Sep": "09", "Oct": "10", "Nov": "11", "Dec": "12",
}

# One comma-separated field: a double-quoted run ("" escapes a quote) that
# ends at a comma or the end of the line, or else any run of non-commas.
_FIELD = r'(?:"(?:[^"]|"")*"(?=,|\z)|[^,]*)'


def _ipv4() -> str:
    octet = r"(?:25[0-5]|2[0-4][0-9]|[0-1]?[0-9]{1,2})"
    return rf"(?<![0-9]){octet}\.{octet}\.{octet}\.{octet}(?![0-9])"


def _ipv6() -> str:
    """IPv6 text forms of RFC 4291 section 2.2, longest alternatives first."""
    h = r"[0-9A-Fa-f]{1,4}"
    ls32 = rf"(?:{h}:{h}|{_ipv4()})"
    forms = [rf"(?:{h}:){{6}}{ls32}", rf"::(?:{h}:){{5}}{ls32}"]
    # 'a::b' forms: up to n leading groups, '::', then 4..0 trailing groups.
    for lead, tail in ((0, 4), (1, 3), (2, 2), (3, 1), (4, 0)):
        head = rf"(?:(?:{h}:){{0,{lead}}}{h})?" if lead else rf"(?:{h})?"
        trail = "".join([rf"{h}:"] * tail)
        forms.append(rf"{head}::{trail}{ls32}")
    forms.append(rf"(?:(?:{h}:){{0,5}}{h})?::{h}")
    forms.append(rf"(?:(?:{h}:){{0,6}}{h})?::")
    return "(?:" + "|".join(forms) + ")"


IP_ADDRESS = f"(?:{_ipv6()}|{_ipv4()})"
# day/Mon/year:hh:mm:ss -- day and year digits, the rest word characters.
LOG_TIME = r"([0-9]+)/(\w+)/([0-9]+):(\w+):(\w+):(\w+)"
# METHOD PATH HTTP/number
REQUEST = r"\b(\w+)\b (\S+) HTTP/[+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)"


def csv_field(line: Column, k: int) -> Column:
    """Field ``k`` (1-based) of a comma-separated line; NULL if the line is shorter.

    Double quotes group a field that contains commas; the quotes are removed
    and a doubled quote inside becomes one.
    """
    prefix = "^" + "".join([_FIELD + ","] * (k - 1))
    raw = F.regexp_extract(line, prefix + "(" + _FIELD + ")", 1)
    quoted = raw.rlike(r'^"(?:[^"]|"")*"\z')
    inner = F.regexp_replace(F.regexp_extract(raw, r'^"((?:[^"]|"")*)"\z', 1), '""', '"')
    value = F.when(quoted, inner).otherwise(raw)
    if k == 1:
        return value
    return F.when(line.rlike(prefix), value)


def csv_fields(line: Column, n: int = 4) -> Column:
    """The first ``n`` fields of a line as an array (shorter when the line has fewer).

    Lines without a double quote take a plain split; only quoted lines pay
    for the quote-aware patterns.
    """
    quoted = F.array_compact(F.array(*[csv_field(line, k) for k in range(1, n + 1)]))
    return F.when(F.instr(line, '"') == 0, F.slice(F.split(line, ",", -1), 1, n)).otherwise(quoted)


def client_ip(field: Column) -> Column:
    """First IPv4 or IPv6 address anywhere in the field, or NULL."""
    return F.regexp_substr(field, F.lit(IP_ADDRESS))


def time_match(field: Column) -> Column:
    """The first ``day/Mon/year:hh:mm:ss`` in the field after one leading '[', or NULL."""
    return F.regexp_substr(F.regexp_replace(field, r"^\[", ""), F.lit(LOG_TIME))


def time_parts(match: Column) -> Column:
    """Struct of the six pieces of a time match (all NULL when there is none).

    The match holds exactly six runs separated by '/' and ':', so one split
    recovers them without running the pattern again. The struct is built
    unconditionally so the split is evaluated once per line.
    """
    p = F.split(match, "[/:]", 6)
    names = ("day", "month", "year", "hour", "minute", "second")
    return F.struct(*[F.get(p, i).alias(n) for i, n in enumerate(names)])


def month_number(name: Column) -> Column:
    """'Jan'..'Dec' -> '01'..'12', case-sensitive; NULL for anything else."""
    table = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    return F.try_element_at(table, name)


def iso_timestamp(parts: Column) -> Column:
    """``year-MM-dayTHH:mm:ss`` exactly as captured (no padding); NULL if month unknown."""
    mm = month_number(parts["month"])
    return F.concat(
        parts["year"], F.lit("-"), mm, F.lit("-"), parts["day"], F.lit("T"),
        parts["hour"], F.lit(":"), parts["minute"], F.lit(":"), parts["second"],
    )


def event_time(parts: Column) -> Column:
    """The captured time as TIMESTAMP_NTZ; NULL unless it is a real calendar time.

    Hours, minutes and seconds must be one or two digits within a day, and
    the date must exist (so 31/Feb gives NULL).
    """
    mm = month_number(parts["month"])
    clock_ok = (
        parts["hour"].rlike(r"^[0-9]{1,2}\z") & parts["minute"].rlike(r"^[0-9]{1,2}\z") & parts["second"].rlike(r"^[0-9]{1,2}\z")
    )
    second = parts["second"].try_cast("int")
    return F.when(
        clock_ok & mm.isNotNull() & (second < 60),
        F.try_make_timestamp_ntz(
            parts["year"].try_cast("int"), mm.try_cast("int"), parts["day"].try_cast("int"),
            parts["hour"].try_cast("int"), parts["minute"].try_cast("int"), second,
        ),
    )


def request_match(field: Column) -> Column:
    """The first 'METHOD PATH HTTP/number' in the field, or NULL."""
    return F.regexp_substr(field, F.lit(REQUEST))


def request_parts(match: Column) -> Column:
    """Struct (method, path) of a request match; method and path contain no spaces."""
    words = F.split(match, " ", 3)
    return F.struct(F.get(words, 0).alias("method"), F.get(words, 1).alias("path"))


def lenient_status(field: Column) -> Column:
    """Leading digits of the field as int; 0 when there are none, NULL for a missing field."""
    digits = F.regexp_extract(field, r"^([0-9]*)", 1)
    return F.when(field.isNotNull(), F.concat(F.lit("0"), digits).try_cast("int"))


def failure_tags(ip: Column, time_found: Column, request_found: Column, timestamp: Column) -> Column:
    """Each failure kind once, in order: pattern failure, then time failure."""
    return F.array_compact(
        F.array(
            F.when(ip.isNull() | ~time_found | ~request_found, F.lit(TAG_PATTERN_FAILURE)),
            F.when(~time_found | timestamp.isNull(), F.lit(TAG_TIME_FAILURE)),
        )
    )
