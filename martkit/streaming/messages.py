"""Streaming message archive: one open bin per route in checkpointed state.

Each micro-batch adds a route's new messages to its open bin; a bin is
emitted when it reaches the entry limit, or by a processing-time timeout
once it is ``max_age`` old (measured from when its first message was
taken in). Open bins live in the state store, so a restart neither loses
nor repeats a message. Every micro-batch's bundles are written to a folder
named after the batch id, so a retried batch overwrites its own output.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from martkit.operators.messages import DEFAULT_RULES, MAX_AGE_SECONDS, MAX_ENTRIES, route_of

# The pandas functions below run in Python workers. Pickling this module's
# functions by value ships them with the job, so executors need no copy of
# the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()), StructField("arrived_at", TimestampType()),
        StructField("sender", StringType()), StructField("body", StringType()),
    ]
)
BUNDLE_SCHEMA = StructType(
    [
        StructField("route", StringType()), StructField("bundle_no", LongType()), StructField("entries", IntegerType()),
        StructField("msg_ids", ArrayType(LongType())), StructField("content", StringType()),
    ]
)
# Open bin of one route: its messages, when it opened, and the next bundle number.
STATE_SCHEMA = StructType(
    [
        StructField("msg_ids", ArrayType(LongType())), StructField("arrived_us", ArrayType(LongType())),
        StructField("bodies", ArrayType(StringType())), StructField("opened_ms", LongType()),
        StructField("next_no", LongType()),
    ]
)


def message_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _bin_updater(max_entries: int, max_age_ms: int):
    def emit(route: str, no: int, ids: list, arrived: list, bodies: list) -> dict:
        order = sorted(range(len(ids)), key=lambda k: (arrived[k], ids[k]))
        return {
            "route": route, "bundle_no": no, "entries": len(ids),
            "msg_ids": [ids[k] for k in order], "content": "\n".join(bodies[k] for k in order),
        }

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        route = key[0]
        now = state.getCurrentProcessingTimeMs()
        if state.exists:
            ids, arrived, bodies, opened, next_no = state.get
            ids, arrived, bodies = list(ids), list(arrived), list(bodies)
        else:
            ids, arrived, bodies, opened, next_no = [], [], [], None, 1
        out = []
        if state.hasTimedOut:
            if ids:
                out.append(emit(route, next_no, ids, arrived, bodies))
                next_no += 1
            ids, arrived, bodies, opened = [], [], [], None
        else:
            if ids and now - opened >= max_age_ms:  # a route with new messages never times out
                out.append(emit(route, next_no, ids, arrived, bodies))
                next_no += 1
                ids, arrived, bodies, opened = [], [], [], None
            for pdf in batches:
                pdf = pdf.sort_values(["arrived_us", "msg_id"], kind="mergesort")
                for mid, t, body in zip(pdf["msg_id"].tolist(), pdf["arrived_us"].tolist(), pdf["body"].tolist()):
                    if not ids:
                        opened = now
                    ids.append(mid)
                    arrived.append(t)
                    bodies.append(body)
                    if len(ids) >= max_entries:
                        out.append(emit(route, next_no, ids, arrived, bodies))
                        next_no += 1
                        ids, arrived, bodies, opened = [], [], [], None
        state.update((ids, arrived, bodies, opened, next_no))
        if ids:
            state.setTimeoutDuration(max(1, opened + max_age_ms - now))
        if out:
            yield pd.DataFrame(out)

    return update


def start_archive_stream(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    rules=DEFAULT_RULES,
    max_entries: int = MAX_ENTRIES,
    max_age_seconds: int = MAX_AGE_SECONDS,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Start the archive; bins are examined every ``every`` of processing time."""
    routed = messages.select(
        "msg_id", F.unix_micros("arrived_at").alias("arrived_us"), "body", route_of(F.col("body"), rules).alias("route")
    )
    bundles = routed.groupBy("route").applyInPandasWithState(
        _bin_updater(max_entries, max_age_seconds * 1000),
        outputStructType=BUNDLE_SCHEMA,
        stateStructType=STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("route").parquet(f"{sink.rstrip('/')}/batch={batch_id}")

    return (
        bundles.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        .foreachBatch(publish).trigger(processingTime=every).start()
    )


def read_bundles(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(
        "route string, bundle_no long, entries int, msg_ids array<long>, content string, batch long"
    ).parquet(sink).select("route", "bundle_no", "entries", "msg_ids", "content")


def bundled_messages(spark: SparkSession, sink: str) -> int:
    """Messages emitted so far (0 before the first bundle is written)."""
    from martkit.sources.tables import path_exists

    if not path_exists(spark, sink):
        return 0
    return int(read_bundles(spark, sink).agg(F.coalesce(F.sum("entries"), F.lit(0))).first()[0])
