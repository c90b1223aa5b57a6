"""Web-log jobs: parse, store as date-partitioned documents, and summarise.

Named queries take ``(spark, data_dir)`` and read the ``weblog_lines``
table (one record per log line with its file and line number).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators import weblog as W
from martkit.session import work_dir
from martkit.sources.tables import stream_path, read_table
from martkit.streaming import weblog as WS

RAW_TABLE = "weblog_lines"
# Each event date is spread over this many shards of the document store.
SHARDS = 3
# The same for the store that is looked up by client address.
CLIENT_SHARDS = 4
CLIENTS_PER_FILE = 10_000  # sizes the Bloom filters
STORED_COLUMNS = (
    "src_file string, line_no bigint, message string, http_client_ip string, http_timestamp string, http_method string,"
    " http_request_path string, http_status_code int, tags array<string>, event_time timestamp_ntz"
)


def weblog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TABLE)


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_lines(weblog_lines(spark, data_dir))


def store_documents(events: DataFrame, root: str, shards: int = SHARDS, fmt: str = "json") -> None:
    """Store every parsed event, failures included, partitioned by event date and shard.

    Each document gets an ingestion time. The shard is a hash of the line's
    identity. ``rebalance`` brings the documents of a shard together, so that
    their files do not multiply with the tasks that parse, and still has
    several tasks write a very busy date. JSON documents omit NULL fields and
    are stored compressed.
    """
    docs = events.select(
        "*",
        F.current_timestamp().alias("ingested_at"),
        F.to_date("event_time").alias("event_date"),
        F.pmod(F.xxhash64("src_file", "line_no"), F.lit(shards)).cast("int").alias("shard"),
    )
    writer = docs.hint("rebalance", "event_date", "shard").write.mode("append").partitionBy("event_date", "shard")
    writer.option("compression", "gzip").format(fmt).save(root)


def stored_partitions(spark: SparkSession, root: str, fmt: str = "json") -> DataFrame:
    """Documents per stored event date (NULL date for lines without an event time)."""
    docs = spark.read.format(fmt).schema("src_file string, event_date date, shard int").load(root)
    return docs.groupBy("event_date").agg(F.count(F.lit(1)).alias("documents"))


def store_by_client(events: DataFrame, root: str, shards: int = CLIENT_SHARDS) -> None:
    """Store every parsed event where the lines of one client are found without reading the rest.

    Folders by event date and shard of the client, files sorted by client with
    Bloom filters. ``rebalance`` gives files of an even size: a busy client's
    day is written by several tasks.
    """
    docs = events.select("*", F.to_date("event_time").alias("event_date"), client_shard(F.col("http_client_ip"), shards).alias("shard"))
    docs = docs.hint("rebalance", "event_date", "shard").sortWithinPartitions("event_date", "shard", "http_client_ip")
    writer = docs.write.mode("append").partitionBy("event_date", "shard")
    writer = writer.option("parquet.bloom.filter.enabled#http_client_ip", "true")
    writer.option("parquet.bloom.filter.expected.ndv#http_client_ip", str(CLIENTS_PER_FILE)).parquet(root)


def client_shard(client: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(client), F.lit(shards)).cast("int")


def client_events(spark: SparkSession, root: str, client: str, from_date: date, to_date: date, shards: int = CLIENT_SHARDS) -> DataFrame:
    """Stored events of ``client`` with from_date <= event date < to_date."""
    schema = f"{STORED_COLUMNS}, event_date date, shard int"
    wanted = spark.range(1).select(client_shard(F.lit(client), shards)).first()[0]
    stored = spark.read.schema(schema).parquet(root)
    dates = (F.col("event_date") >= F.lit(from_date)) & (F.col("event_date") < F.lit(to_date))
    return stored.where(dates & (F.col("shard") == wanted) & (F.col("http_client_ip") == client)).select(*W.PARSED_COLUMNS)


# ---------------------------------------------------------------- queries


def parse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line parsed into address, time, request, status and tags."""
    return parsed_events(spark, data_dir)


def ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store all lines as documents; return documents per stored date."""
    root = work_dir(spark, "weblog-documents")
    store_documents(parsed_events(spark, data_dir), root)
    return stored_partitions(spark, root)


def stream_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log table as a stream of finished files into a file sink; return the stored rows."""
    base = work_dir(spark, "weblog-stream")
    lines = WS.line_stream(spark, stream_path(data_dir, RAW_TABLE))
    WS.start_log_ingest(lines, f"{base}/events", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/events").select(*W.PARSED_COLUMNS)


def status_stream_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep day x status counts current from the streamed log table; return the final counts."""
    base = work_dir(spark, "weblog-status-stream")
    lines = WS.line_stream(spark, stream_path(data_dir, RAW_TABLE))
    WS.start_status_counts(lines, f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/counts")


def status_watermarked_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily status counts finalised by a two-day lateness bound."""
    base = work_dir(spark, "weblog-status-watermarked")
    lines = WS.line_stream(spark, stream_path(data_dir, RAW_TABLE))
    WS.start_watermarked_counts(lines, f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/counts")


def status_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.status_by_day(parsed_events(spark, data_dir))


def status_band_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.status_band_by_day(parsed_events(spark, data_dir))


def status_top_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_status_by_day(parsed_events(spark, data_dir))


def failure_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.failure_summary(parsed_events(spark, data_dir))


def top_clients_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.top_clients(parsed_events(spark, data_dir))


def hourly_error_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.hourly_error_rate(parsed_events(spark, data_dir))


def item_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each item was asked for, and how many links to the item page name none."""
    return W.item_requests(parsed_events(spark, data_dir))


def approx_daily_clients_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_daily_clients(parsed_events(spark, data_dir))


def approx_heavy_clients_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.approx_heavy_clients(parsed_events(spark, data_dir))


def sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of every client: requests with no gap of more than half an hour."""
    return W.sessions(parsed_events(spark, data_dir))


def page_flow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from page to page within visits, with their entry and exit pages.

    Parses the lines once, into a work table of the columns that are needed.
    """
    parsed = parsed_events(spark, data_dir).select("src_file", "line_no", "http_client_ip", "event_time", "http_request_path")
    parsed.write.parquet(path := work_dir(spark, "weblog-requests"))
    return W.page_flow(spark.read.schema(parsed.schema).parquet(path))


def document_lookup_query(
    spark: SparkSession, data_dir: str, client: str = "10.31.7.200", from_date: date = date(2024, 3, 1), to_date: date = date(2024, 4, 1)
) -> DataFrame:
    """Store all parsed lines, then read one client's events of a date range from the store."""
    root = work_dir(spark, "weblog-by-client")
    store_by_client(parsed_events(spark, data_dir), root)
    return client_events(spark, root, client, from_date, to_date)
