"""Incremental position-feed loads driven by Structured Streaming.

Each run picks up only responses landed since the last run (the file
source remembers processed files in the checkpoint), loads them with the
same insert-if-new step as the batch job, then stops (``availableNow``).
The per-batch load is idempotent: a retried micro-batch finds its
positions already stored and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from martkit.sources.lease import lease

RESPONSE_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()), StructField("fetched_at", TimestampNTZType()),
        StructField("status", IntegerType()), StructField("body", StringType()),
    ]
)


def response_stream(spark: SparkSession, folder: str, pattern: str = "*", files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_incremental_load(responses: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Load newly landed responses into the position table at ``root``, then stop."""
    from martkit.plans.feed import load_positions

    def load(batch: DataFrame, batch_id: int) -> None:
        load_positions(batch.sparkSession, batch, root)

    return (
        responses.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(load).trigger(availableNow=True).start()
    )


def run_incremental_load(responses: DataFrame, root: str, longest_seconds: float = 3600) -> None:
    """One run of the incremental load, to its end; raises AlreadyRunning while another one loads into ``root``.

    ``longest_seconds`` is how long a run that died keeps others out.
    """
    base = root.rstrip("/")
    with lease(responses.sparkSession, f"{base}/_lease", longest_seconds):
        start_incremental_load(responses, root, f"{base}/_checkpoint").awaitTermination()
