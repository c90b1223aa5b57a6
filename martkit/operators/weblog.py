"""Web-log events: parsing every line and the dashboard aggregates over them.

Parsing is a single projection (no shuffle, no Python worker), so it runs
inside whole-stage code generation and serves batch and streaming alike.
Aggregates group by small keys (day, status, hour, file) and combine
map-side before their one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from martkit.functions import weblog as W

PARSED_COLUMNS = (
    "src_file", "line_no", "message", "http_client_ip", "http_timestamp", "http_method",
    "http_request_path", "http_status_code", "tags", "event_time",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """One parsed event per input line, failures kept with their tags.

    ``lines`` needs ``src_file``, ``line_no`` and ``message``; the raw line
    is kept unchanged, carriage return included. Working fields (raw
    parts, time pieces, HTTP version) are dropped at the end.
    """
    msg = F.col("message")
    # Each stage references the previous one's expensive columns more than
    # once, so the optimizer keeps the stages apart and every pattern runs
    # once per line.
    fields = lines.select("src_file", "line_no", "message", W.csv_fields(msg).alias("_fields"))
    step1 = fields.select(
        "src_file", "line_no", "message",
        *[F.get(F.col("_fields"), i).alias(f"_f{i + 1}") for i in range(4)],
    )
    step2 = step1.select(
        "src_file", "line_no", "message",
        W.client_ip(F.col("_f1")).alias("http_client_ip"),
        W.time_match(F.col("_f2")).alias("_tm"),
        W.request_match(F.col("_f3")).alias("_rm"),
        W.lenient_status(F.col("_f4")).alias("http_status_code"),
    )
    step3 = step2.select(
        "src_file", "line_no", "message", "http_client_ip", "http_status_code",
        F.col("_tm").isNotNull().alias("_time_found"), F.col("_rm").isNotNull().alias("_req_found"),
        W.time_parts(F.col("_tm")).alias("_time"), W.request_parts(F.col("_rm")).alias("_req"),
    )
    step4 = step3.select(
        "*",
        W.iso_timestamp(F.col("_time")).alias("http_timestamp"),
        W.event_time(F.col("_time")).alias("event_time"),
    )
    return step4.select(
        "src_file", "line_no", "message", "http_client_ip", "http_timestamp",
        F.col("_req.method").alias("http_method"), F.col("_req.path").alias("http_request_path"),
        "http_status_code",
        W.failure_tags(
            F.col("http_client_ip"), F.col("_time_found"), F.col("_req_found"), F.col("http_timestamp")
        ).alias("tags"),
        "event_time",
    )


def derive_or_tag(events: DataFrame, name: str, value: Column, tag: str, applies: Column | None = None) -> DataFrame:
    """Set field ``name`` to ``value``; events for which that gives NULL are kept and get ``tag``, once.

    Write ``value`` with ``try_`` functions, which give NULL where others would
    stop the job. With ``applies`` only those events are tried: all others
    have a NULL field and no new tag.
    """
    tried = F.lit(True) if applies is None else F.coalesce(applies, F.lit(False))
    derived = events.withColumn(name, F.when(tried, value))
    failed = tried & F.col(name).isNull()
    tags = F.coalesce("tags", F.array().cast("array<string>"))
    return derived.withColumn("tags", F.when(failed, F.array_union(tags, F.array(F.lit(tag)))).otherwise(F.col("tags")))


# Aggregates below keep rows without an event time (or address) in their
# input and drop the resulting empty groups with a condition on an aggregate
# value. A filter on a parsed column would be pushed below the parse and
# repeat its patterns in the filter; a condition on an aggregate cannot be.


def _dated(events: DataFrame) -> DataFrame:
    return events.withColumn("day", F.to_date("event_time"))


def _counted(agg: DataFrame, name: str) -> DataFrame:
    return agg.where(F.col(name) > 0)


def status_by_day(events: DataFrame) -> DataFrame:
    """Requests per (day, status); NULL status is its own group, status 0 a normal value."""
    agg = _dated(events).groupBy("day", "http_status_code").agg(F.count_if(F.col("day").isNotNull()).alias("requests"))
    return _counted(agg, "requests")


def status_band_by_day(events: DataFrame, step: int = 100) -> DataFrame:
    """Requests per (day, status band), band = floor(status / step) * step."""
    band = (F.floor(F.col("http_status_code") / step) * step).cast("int")
    agg = _dated(events).groupBy("day", band.alias("status_band")).agg(F.count_if(F.col("day").isNotNull()).alias("requests"))
    return _counted(agg, "requests")


def top_status_by_day(events: DataFrame, n: int = 5) -> DataFrame:
    """Requests per day for the ``n`` most frequent status codes over the whole input.

    Built from the day x status histogram, so the events are parsed once.
    Code totals and their rank are windows over that histogram, whose size
    is bounded by days x distinct codes, not by the number of events.
    """
    daily = status_by_day(events).where(F.col("http_status_code").isNotNull())
    totals = daily.withColumn("_total", F.sum("requests").over(Window.partitionBy("http_status_code")))
    ranked = totals.withColumn("_rank", F.dense_rank().over(Window.orderBy(F.desc("_total"), "http_status_code")))
    return ranked.where(F.col("_rank") <= n).select("day", "http_status_code", "requests")


def failure_summary(events: DataFrame) -> DataFrame:
    """Per log file: lines, clean lines, lines per failure tag, status 0, no event time."""
    return events.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size("tags") == 0).alias("clean"),
        F.count_if(F.array_contains("tags", W.TAG_PATTERN_FAILURE)).alias("grok_failures"),
        F.count_if(F.array_contains("tags", W.TAG_TIME_FAILURE)).alias("ruby_failures"),
        F.count_if(F.col("http_status_code") == 0).alias("zero_status"),
        F.count_if(F.col("event_time").isNull()).alias("no_event_time"),
    )


def top_clients(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` client addresses with the most lines (a top-k report)."""
    agg = events.groupBy("http_client_ip").agg(F.count_if(F.col("http_client_ip").isNotNull()).alias("requests"))
    return _counted(agg, "requests").orderBy(F.desc("requests"), "http_client_ip").limit(n)


def hourly_error_rate(events: DataFrame) -> DataFrame:
    """Requests, errors (status >= 400) and error percentage per event hour."""
    et = F.col("event_time")
    hour = F.make_timestamp_ntz(F.year(et), F.month(et), F.dayofmonth(et), F.hour(et), F.lit(0), F.lit(0))
    agg = events.groupBy(hour.alias("hour")).agg(
        F.count_if(et.isNotNull()).alias("requests"),
        F.count_if(et.isNotNull() & (F.col("http_status_code") >= 400)).alias("errors"),
    )
    return _counted(agg, "requests").withColumn("error_percent", F.col("errors") * 100.0 / F.col("requests"))


def item_requests(events: DataFrame, page: str = "/item.php", parameter: str = "id") -> DataFrame:
    """Requests and errors per item shown by ``page``; requests that name no valid item are counted under NULL."""
    path = F.col("http_request_path")
    is_item = F.coalesce(F.substring_index(path, "?", 1) == page, F.lit(False))
    # The parameter's first occurrence after the '?' counts.
    number = F.regexp_extract(path, rf"^[^?]*\?(?:[^&]*&)*?{parameter}=([^&]*)", 1)
    digits = F.when(number.rlike(r"^[0-9]+\z"), number.try_cast("long"))
    found = derive_or_tag(events, "item_id", digits, "_noitem", is_item)
    agg = found.groupBy("item_id").agg(
        F.count_if(is_item).alias("requests"), F.count_if(is_item & (F.col("http_status_code") >= 400)).alias("errors")
    )
    return _counted(agg, "requests")


def approx_daily_clients(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per day."""
    agg = _dated(events).groupBy("day").agg(
        F.approx_count_distinct(F.when(F.col("day").isNotNull(), F.col("http_client_ip")), rsd).alias("_est")
    )
    return _counted(agg, "_est").select("day", F.greatest("_est", F.lit(1)).cast("long").alias("clients_estimate"))


def approx_heavy_clients(events: DataFrame, share: float = 0.01, candidates: int = 400, tracked: int = 16384) -> DataFrame:
    """Addresses sending at least ``share`` of all lines, from one sketch pass.

    A frequent-items sketch (bounded memory, merged across tasks) estimates
    each address's count within 3.5 / ``tracked`` of the total. Addresses
    are reported when their estimate reaches three quarters of the share, so
    every true heavy hitter appears and no address below half the share does.
    """
    sketch = events.agg(
        F.count("http_client_ip").alias("total"),
        F.expr(f"approx_top_k(http_client_ip, {candidates}, {tracked})").alias("top"),
    )
    items = sketch.select("total", F.explode("top").alias("t"))
    return items.where(
        F.col("t.item").isNotNull() & (F.col("t.count") >= F.col("total") * (0.75 * share))
    ).select(F.col("t.item").alias("http_client_ip"), F.col("t.count").cast("long").alias("requests_estimate"))


def sessions(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Visits of each client address: runs of lines with no gap of more than ``max_gap_seconds``.

    Lines without an address or an event time belong to no visit. Lines of
    one address and second are added up first, so an address has at most
    86,400 rows a day, however busy it is. Each day then finds its own
    visits, and those that continue over midnight are joined through their
    ends: an address has at most a day's length over the gap of them a day.
    """
    seconds = events.groupBy("http_client_ip", F.to_date("event_time").alias("_day"), "event_time").agg(
        F.count(F.when(F.col("http_client_ip").isNotNull() & F.col("event_time").isNotNull(), 1)).alias("requests"),
        F.count_if(F.col("http_status_code") >= 400).alias("errors"),
    )
    totals = [F.sum("requests").alias("requests"), F.sum("errors").alias("errors")]
    in_day = Window.partitionBy("http_client_ip", "_day").orderBy("event_time")
    visits = _cut_at_gaps(_counted(seconds, "requests"), "event_time", "event_time", in_day, max_gap_seconds)
    visits = visits.groupBy("http_client_ip", "_day", "_run").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"), *totals
    )
    all_days = Window.partitionBy("http_client_ip").orderBy("session_start")
    joined = _cut_at_gaps(visits.drop("_run"), "session_start", "session_end", all_days, max_gap_seconds)
    return joined.groupBy("http_client_ip", "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *totals
    ).drop("_run")


def _cut_at_gaps(rows: DataFrame, start: str, end: str, ordered: WindowSpec, max_gap_seconds: int) -> DataFrame:
    """Add ``_run``: how many gaps of more than ``max_gap_seconds`` lie before each row of its window."""
    limit = F.lag(end).over(ordered) + F.make_dt_interval(secs=F.lit(max_gap_seconds))
    rows = rows.withColumn("_opens", F.when(F.col(start) > limit, 1).otherwise(0))
    return rows.withColumn("_run", F.sum("_opens").over(ordered))


def page_flow(events: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """How often visitors go from one page to the next; NULL stands before a visit's first page and after its last.

    Visits are those of :func:`sessions`. A page is the request path without
    its query; lines without a path keep a visit going but are no page.
    ``visits`` counts the visits with at least one such step.

    Lines are ordered within one client's hour, so a busy client is spread
    over its hours. An hour can't tell when the visit began in which it
    starts: that, and the steps between hours, come from a table with one row
    for each client and hour. The events are read several times, so pass
    stored ones.
    """
    page = F.substring_index("http_request_path", "?", 1)
    lines = events.select(
        F.col("http_client_ip").alias("client"), F.struct(F.to_date("event_time"), F.hour("event_time")).alias("hour"),
        "event_time", "src_file", "line_no", page.alias("page"),
    )
    lines = lines.where("client is not null and event_time is not null")
    in_hour = Window.partitionBy("client", "hour").orderBy("event_time", "src_file", "line_no")
    # visit: when the line's visit began, NULL for the one in which the hour starts.
    lines = lines.withColumn("_opened", _after_gap("event_time", F.lag("event_time").over(in_hour), max_gap_seconds))
    lines = lines.withColumn("visit", F.max("_opened").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    viewed = F.struct("visit", "page")

    hours = _hours_with_visits(lines.withColumn("_viewed", F.when(F.col("page").isNotNull(), viewed)), max_gap_seconds)
    within = lines.where(F.col("page").isNotNull()).withColumn("_before", F.lag(viewed).over(in_hour)).where(F.col("_before").isNotNull())
    within = within.select("client", "hour", F.inline(_steps(F.col("_before"), viewed)))
    within = within.groupBy("client", "hour", "visit", "from_page", "to_page").agg(F.count(F.lit(1)).alias("steps"))
    within = within.join(hours.select("client", "hour", "first_visit"), ["client", "hour"])
    within = within.withColumn("visit", F.coalesce("visit", "first_visit")).drop("hour", "first_visit")

    of_client = Window.partitionBy("client").orderBy("hour")
    paged = hours.where(F.col("first_page").isNotNull())
    into = _steps(F.lag("last_page").over(of_client), F.col("first_page"))
    following = F.lead("first_page").over(of_client)
    last_exit = F.when(following.isNull(), _steps(F.col("last_page"), following)).otherwise(F.array())
    between = paged.select("client", into.alias("_into"), last_exit.alias("_last_exit"))
    between = between.select("client", F.inline(F.concat("_into", "_last_exit"))).withColumn("steps", F.lit(1).cast("long"))

    by_visit = within.unionByName(between).groupBy("client", "visit", "from_page", "to_page").agg(F.sum("steps").alias("steps"))
    return by_visit.groupBy("from_page", "to_page").agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("visits"))


def _after_gap(time: str, before: Column, max_gap_seconds: int) -> Column:
    """``time`` if it lies more than the gap after ``before``, else NULL."""
    return F.when(F.col(time) > before + F.make_dt_interval(secs=F.lit(max_gap_seconds)), F.col(time))


def _hours_with_visits(lines: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Per client and hour: start of the visit in which it begins, and its first and last page with their visits."""
    order = F.struct("event_time", "src_file", "line_no")
    viewed_at = F.when(F.col("_viewed").isNotNull(), order)
    hours = lines.groupBy("client", "hour").agg(
        F.min("event_time").alias("begin"), F.max("event_time").alias("end"), F.max("visit").alias("_last_opened"),
        F.min_by("_viewed", viewed_at).alias("_first"), F.max_by("_viewed", viewed_at).alias("_last"),
    )
    of_client = Window.partitionBy("client").orderBy("hour")
    before = F.lag("end").over(of_client)
    hours = hours.withColumn("_opened", F.when(before.isNull(), F.col("begin")).otherwise(_after_gap("begin", before, max_gap_seconds)))
    # Visits open in order of time, so the latest start is that of the current visit.
    earlier = F.max(F.greatest("_opened", "_last_opened")).over(of_client.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("first_visit", F.coalesce("_opened", earlier))

    def dated(viewed: str) -> Column:
        page = F.struct(F.coalesce(f"{viewed}.visit", "first_visit").alias("visit"), F.col(f"{viewed}.page").alias("page"))
        return F.when(F.col(viewed).isNotNull(), page)

    return hours.select("client", "hour", "first_visit", dated("_first").alias("first_page"), dated("_last").alias("last_page"))


def _steps(before: Column, after: Column) -> Column:
    """Steps that two pages viewed in a row make: one within a visit, else the exit of one visit and the entry of the next."""

    def step(visit: Column, from_page: Column, to_page: Column) -> Column:
        return F.struct(visit.alias("visit"), from_page.cast("string").alias("from_page"), to_page.cast("string").alias("to_page"))

    nothing = F.lit(None)
    leaves = F.when(before.isNotNull(), step(before["visit"], before["page"], nothing))
    enters = F.when(after.isNotNull(), step(after["visit"], nothing, after["page"]))
    same = before.isNotNull() & after.isNotNull() & before["visit"].eqNullSafe(after["visit"])
    return F.when(same, F.array(step(after["visit"], before["page"], after["page"]))).otherwise(F.array_compact(F.array(leaves, enters)))
