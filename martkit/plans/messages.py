"""Message archive: receive, route by content, bundle per route, write objects.

Named queries take ``(spark, data_dir)`` and read ``inbound_messages``
(msg_id, arrived_at, sender, body).
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import messages as MS
from martkit.session import work_dir
from martkit.sources.named_files import write_files
from martkit.sources.tables import stream_path, read_table
from martkit.streaming import messages as MST

RAW_TABLE = "inbound_messages"


def inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.route(inbound(spark, data_dir))


def write_archive(bundles: DataFrame, root: str, routes: list[str]) -> DataFrame:
    """Write each bundle as one text object under its route's folder; return the manifest.

    Objects land at ``root/<route>/<day>/<slot>-<n>.txt`` holding the bundle
    content and a final newline. The manifest lists every written object with
    its key relative to ``root``; it is stored once all objects are in place.
    """
    spark = bundles.sparkSession
    bundle = MS.bundle_partition(F.col("slot_start"), F.col("bundle_no"))
    key = F.concat_ws("/", "route", F.substring(bundle, 1, 8), F.concat(bundle, F.lit(".txt")))
    keyed = bundles.where(F.col("route").isin(routes)).withColumn("object_key", key).persist()
    try:
        write_files(keyed, "object_key", "content", root)
        manifest = keyed.select("route", "slot_start", "bundle_no", "entries", "object_key")
        manifest.write.mode("overwrite").parquet(f"{root.rstrip('/')}/_manifest")
    finally:
        keyed.unpersist()
    return spark.read.parquet(f"{root.rstrip('/')}/_manifest")


# ---------------------------------------------------------------- queries


def route_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed(spark, data_dir).select("msg_id", "route")


def route_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.route_totals(routed(spark, data_dir))


def bundle_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.slot_bundles(routed(spark, data_dir))


def error_digest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patterns of the messages on the error route."""
    return MS.digest(routed(spark, data_dir).where(F.col("route") == "errortext"))


def bins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.bins_from_first(routed(spark, data_dir))


def archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, bundle and write every message; return the manifest of objects."""
    root = work_dir(spark, "message-archive")
    bundles = MS.slot_bundles(routed(spark, data_dir))
    return write_archive(bundles, root, MS.route_names())


def archive_replay_query(
    spark: SparkSession, data_dir: str, route: str = "errortext", day: date = date(2024, 2, 10)
) -> DataFrame:
    """Archive all messages, then write one route's objects of one day again, under their own keys, and return them."""
    root = work_dir(spark, "message-archive")
    messages = routed(spark, data_dir)
    manifest = write_archive(MS.slot_bundles(messages), root, MS.route_names())
    replay = work_dir(spark, "message-replay")
    MS.bundles_of_day(messages, manifest, route, day).write.parquet(f"{replay}/_bundles")
    rebuilt = spark.read.parquet(f"{replay}/_bundles")
    # The text writer ends each object with the line feed that its content ends with.
    bodies = rebuilt.select("object_key", F.expr("left(content, length(content) - 1)").alias("body"))
    write_files(bodies, "object_key", "body", replay)
    return rebuilt.select("route", "slot_start", "bundle_no", "entries", "object_key", "content")


def archive_stream_query(spark: SparkSession, data_dir: str, deadline_seconds: float = 600.0) -> DataFrame:
    """Run the streaming archive over the message table until every message is bundled.

    Bins close by size at once and by age 90 seconds after they open, so
    the query runs until the last bins time out, then stops.
    """
    base = work_dir(spark, "message-stream")
    expected = inbound(spark, data_dir).count()
    stream = MST.message_stream(spark, stream_path(data_dir, RAW_TABLE))
    query = MST.start_archive_stream(stream, f"{base}/bundles", f"{base}/checkpoint")
    started = time.monotonic()
    try:
        # Bins close on processing-time timeouts, so the query never becomes
        # idle on its own; poll the sink until every message is bundled.
        while time.monotonic() - started < deadline_seconds:
            time.sleep(5)
            if query.exception() is not None:
                raise query.exception()
            if MST.bundled_messages(spark, f"{base}/bundles") >= expected:
                break
        else:
            raise TimeoutError(f"not every message was bundled within {deadline_seconds:.0f} s")
    finally:
        query.stop()
    return MST.read_bundles(spark, f"{base}/bundles")
