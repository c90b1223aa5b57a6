"""Message routing and bundling.

Messages are routed by content, then the bodies of one route are joined
into bundles bounded by entry count and age. Bundles never mix routes and
keep duplicate bodies; every message lands in exactly one bundle.
"""

from __future__ import annotations

import sys

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from martkit.functions.timeutil import epoch_slot_start
from martkit.operators.sequence import sequence_numbers
from martkit.session import checkpoint_root

# The pandas functions below run in Python workers. Pickling this module's
# functions by value ships them with the job, so executors need no copy of
# the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Routing rules in priority order: (route, text the body must contain).
DEFAULT_RULES: tuple[tuple[str, str], ...] = (("errortext", "ERROR"),)
UNMATCHED = "unmatched"
MAX_ENTRIES = 500
MAX_AGE_SECONDS = 90


def route_of(body: Column, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> Column:
    """Route name of a body: the first rule whose text it contains (case-sensitive)."""
    expr = None
    for name, text in rules:
        cond = body.contains(F.lit(text))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNMATCHED)) if expr is not None else F.lit(UNMATCHED)


def route_names(rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> list[str]:
    return [name for name, _ in rules] + [UNMATCHED]


def route(messages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    return messages.withColumn("route", route_of(F.col("body"), rules))


def route_totals(routed: DataFrame) -> DataFrame:
    """Per route: messages, UTF-8 body bytes, first and last arrival."""
    return routed.groupBy("route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.octet_length("body")).cast("long").alias("body_bytes"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def digest(messages: DataFrame) -> DataFrame:
    """Messages that differ only in numbers and ids, as one pattern with its senders and arrivals.

    Each longest run of ASCII letters and digits that holds a digit becomes '#'.
    """
    pattern = F.regexp_replace("body", r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
    return messages.groupBy(pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("senders"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def _content(entries: Column) -> Column:
    """Bodies of an array of (arrived_at, msg_id, body) structs, in order, joined by newlines."""
    return F.array_join(F.transform(F.sort_array(entries), lambda e: e["body"]), "\n")


def slot_bundles(routed: DataFrame, max_entries: int = MAX_ENTRIES, max_age_seconds: int = MAX_AGE_SECONDS) -> DataFrame:
    """Batch bundling: runs of ``max_entries`` within epoch-aligned age slots.

    A slot is bounded in time, so the numbering window and each bundle's
    collected list are bounded by ``max_entries`` bodies.
    """
    slotted = routed.withColumn("slot_start", epoch_slot_start(F.col("arrived_at"), max_age_seconds))
    w = Window.partitionBy("route", "slot_start").orderBy("arrived_at", "msg_id")
    numbered = slotted.withColumn(
        "bundle_no", (F.floor((F.row_number().over(w) - 1) / max_entries) + 1).cast("int")
    )
    return numbered.groupBy("route", "slot_start", "bundle_no").agg(
        F.count(F.lit(1)).cast("int").alias("entries"),
        F.min_by("msg_id", F.struct("arrived_at", "msg_id")).alias("first_msg_id"),
        F.max_by("msg_id", F.struct("arrived_at", "msg_id")).alias("last_msg_id"),
        _content(F.collect_list(F.struct("arrived_at", "msg_id", "body"))).alias("content"),
    )


# Messages per chunk of the merge-step scan; bounds every pandas group.
SCAN_CHUNK = 50_000

TRANSITION_SCHEMA = StructType(
    [
        StructField("route", StringType()), StructField("chunk", LongType()),
        StructField("entry", LongType()), StructField("exit", LongType()),
    ]
)
BIN_SCHEMA = StructType(
    [
        StructField("route", StringType()), StructField("chunk", LongType()), StructField("open_pos", LongType()),
        StructField("opened_us", LongType()), StructField("entries", IntegerType()),
        StructField("first_msg_id", LongType()), StructField("last_msg_id", LongType()),
    ]
)


def _next_openers(pdf: pd.DataFrame, max_entries: int, max_age_us: int):
    """Sorted chunk rows and, per row, the position where a bin opened there ends."""
    pdf = pdf.sort_values("pos", kind="mergesort").reset_index(drop=True)
    t = pdf["t"].to_numpy(dtype=np.int64)
    aged = np.searchsorted(t, t + max_age_us, side="left")
    nxt = np.minimum(np.arange(len(t)) + max_entries, aged)
    own = int((~pdf["ahead"].to_numpy()).sum())
    return pdf, t, nxt, own


def _chunk_transitions(max_entries: int, max_age_us: int):
    """Map every possible first opener of a chunk to the first opener after it."""

    def transitions(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, _, nxt, own = _next_openers(pdf, max_entries, max_age_us)
        start = int(pdf["pos"].iloc[0])
        exit_of = np.full(own, -1, dtype=np.int64)
        entries, exits = [], []
        for e in range(min(max_entries, own)):
            path, i = [], e
            while i < own and exit_of[i] < 0:
                path.append(i)
                i = int(nxt[i])
            end = i if i >= own else int(exit_of[i])
            exit_of[path] = end
            entries.append(start + e)
            exits.append(start + end)
        return pd.DataFrame(
            {"route": pdf["route"].iloc[0], "chunk": pdf["chunk"].iloc[0], "entry": entries, "exit": exits}
        )

    return transitions


def _chunk_bins(max_entries: int, max_age_us: int):
    """Bins opened inside one chunk, replayed from the chunk's known first opener."""

    def bins(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, t, nxt, own = _next_openers(pdf, max_entries, max_age_us)
        start = int(pdf["pos"].iloc[0])
        starts, i = [], int(pdf["entry"].iloc[0]) - start
        while i < own:
            starts.append(i)
            i = int(nxt[i])
        starts = np.asarray(starts, dtype=np.int64)
        ends = nxt[starts] - 1
        ids = pdf["msg_id"].to_numpy()
        return pd.DataFrame(
            {
                "route": pdf["route"].iloc[0], "chunk": pdf["chunk"].iloc[0], "open_pos": starts + start,
                "opened_us": t[starts], "entries": (ends - starts + 1).astype(np.int32),
                "first_msg_id": ids[starts], "last_msg_id": ids[ends],
            }
        )

    return bins


def _compose(transitions: DataFrame) -> DataFrame:
    """First opener of every chunk, from the per-chunk transition maps.

    Up-sweep: neighbouring blocks of chunks are merged pairwise by joining
    the left block's exits to the right block's entries, halving the table
    each level. Down-sweep: a block's known entry passes to its left half,
    and through the left half's map to its right half. Each level is a join
    of small tables (at most ``max_entries`` rows per chunk), checkpointed
    so lineage stays short; the number of levels is log2 of the chunk count.
    """
    level = transitions.withColumnRenamed("chunk", "block").checkpoint()
    levels = [level]
    while level.agg(F.max("block")).first()[0] > 0:
        left = level.where(F.col("block") % 2 == 0).alias("l")
        right = level.where(F.col("block") % 2 == 1).alias("r")
        merged = left.join(
            right,
            (F.col("l.route") == F.col("r.route")) & (F.col("r.block") == F.col("l.block") + 1)
            & (F.col("l.exit") == F.col("r.entry")),
            "left",
        ).select(
            F.col("l.route").alias("route"), (F.col("l.block") / 2).cast("long").alias("block"),
            F.col("l.entry").alias("entry"), F.coalesce(F.col("r.exit"), F.col("l.exit")).alias("exit"),
        )
        level = merged.checkpoint()
        levels.append(level)
    known = levels[-1].groupBy("route", "block").agg(F.min("entry").alias("entry"))
    for below in reversed(levels[:-1]):
        lefts = known.select("route", (F.col("block") * 2).alias("block"), "entry")
        maps = below.where(F.col("block") % 2 == 0)
        rights = lefts.join(maps, ["route", "block", "entry"]).select(
            "route", (F.col("block") + 1).alias("block"), F.col("exit").alias("entry")
        )
        existing = below.select("route", "block").distinct()
        known = lefts.unionByName(rights).join(existing, ["route", "block"]).checkpoint()
    return known.withColumnRenamed("block", "chunk")


def bins_from_first(
    routed: DataFrame,
    max_entries: int = MAX_ENTRIES,
    max_age_seconds: int = MAX_AGE_SECONDS,
    chunk: int = SCAN_CHUNK,
    bucket_seconds: int = 60,
) -> DataFrame:
    """Merge-step bins: each bin opens at a message and closes at the size or age limit.

    The scan is sequential by nature, so it is split into chunks of
    ``chunk`` messages per route (each chunk also sees the next
    ``max_entries`` messages, the farthest a bin can reach). A chunk's bins
    depend only on which of its first ``max_entries`` messages opens its
    first bin; each chunk maps every such entry to the first opener after
    the chunk, the maps are composed across chunks in log2(chunks) joins,
    and every chunk then replays its bins from its true entry. No group
    holds more than ``chunk + max_entries`` messages, whatever the traffic.
    """
    if chunk < max_entries:
        raise ValueError("chunk must hold at least max_entries messages")
    # Intermediate tables are checkpointed to the session's shared folder.
    checkpoint_root(routed.sparkSession)
    max_age_us = max_age_seconds * 1_000_000
    slim = routed.select("route", "msg_id", "arrived_at", F.unix_micros("arrived_at").alias("t"))
    numbered = sequence_numbers(
        slim, "pos", bucket=[F.floor(F.unix_seconds("arrived_at") / bucket_seconds)],
        order=[F.col("arrived_at"), F.col("msg_id")], partition_by=["route"],
    ).select("route", "msg_id", "t", (F.col("pos") - 1).alias("pos"))
    own = numbered.select("*", F.floor(F.col("pos") / chunk).cast("long").alias("chunk"), F.lit(False).alias("ahead"))
    ahead = numbered.where(F.col("pos") % chunk < max_entries).select(
        "*", (F.floor(F.col("pos") / chunk) - 1).cast("long").alias("chunk"), F.lit(True).alias("ahead")
    ).where(F.col("chunk") >= 0)
    rows = own.unionByName(ahead).checkpoint()
    transitions = rows.groupBy("route", "chunk").applyInPandas(_chunk_transitions(max_entries, max_age_us), TRANSITION_SCHEMA)
    entries = _compose(transitions)
    bins = rows.join(entries, ["route", "chunk"]).groupBy("route", "chunk").applyInPandas(
        _chunk_bins(max_entries, max_age_us), BIN_SCHEMA
    )
    numbered_bins = sequence_numbers(bins, "bin_no", bucket=[F.col("chunk")], order=[F.col("open_pos")], partition_by=["route"])
    return numbered_bins.select(
        "route", "bin_no", F.timestamp_micros("opened_us").alias("opened_at"), "entries", "first_msg_id", "last_msg_id"
    )


def bundles_of_day(routed: DataFrame, manifest: DataFrame, route: str, day: date) -> DataFrame:
    """Bundles of one route whose slots start on ``day`` (UTC), rebuilt from the messages, with their ``manifest`` columns.

    Raises ValueError if the route's entries in the manifest and its messages differ in number.
    """
    own, listed = routed.where(F.col("route") == route), manifest.where(F.col("route") == route)
    messages, entries = own.count(), listed.agg(F.sum("entries")).first()[0] or 0
    if messages != entries:
        raise ValueError(f"the manifest has {entries} entries of route {route}, but it has {messages} messages")
    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    end = start + timedelta(days=1)
    slots = (F.col("slot_start") >= F.lit(start)) & (F.col("slot_start") < F.lit(end))
    # The last slot of the day may reach into the next one.
    arrived = own.where((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end + timedelta(seconds=MAX_AGE_SECONDS))))
    bundles = slot_bundles(arrived).select("route", "slot_start", "bundle_no", F.concat("content", F.lit("\n")).alias("content"))
    return listed.where(slots).join(bundles, ["route", "slot_start", "bundle_no"])


def bundle_partition(slot_start: Column, bundle_no: Column) -> Column:
    """Name of one bundle object: slot time in UTC, in any session time zone, and bundle number."""
    seconds = F.make_dt_interval(secs=F.unix_seconds(slot_start).cast("decimal(18,6)"))
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds).cast("string")
    return F.concat(F.translate(text, " -:", "T"), F.lit("-"), bundle_no.cast("string"))

