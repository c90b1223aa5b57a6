"""Parquet tables: reading inputs, creating targets and counted writes.

A "table" here is a folder of Parquet files. Targets are plain folders, so
uniqueness rules (primary keys, insert-if-absent) are enforced by the jobs
that write them, not by the storage.
"""

from __future__ import annotations

import io
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Hash keys are hex text, which this codec stores in half the space that the default one takes.
CODEC = "zstd"


def table_path(data_dir: str, name: str) -> str:
    """Location of the input table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of the table for a streaming read, whether it is one file or a folder of them.

    A stream takes a single file only through a pattern, so the path is
    written as one that matches nothing else.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters.

    With ``spread`` the rows are dealt over the cluster's cores when the
    files arrive in fewer splits than that (see :func:`spread_rows`).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_rows(df) if spread else df


def spread_rows(df: DataFrame) -> DataFrame:
    """Deal rows round-robin over all cores when the input has too few splits.

    A Parquet file with one row group is read by one task, so per-row
    parsing of a large single-file input would run on one core. With many
    input splits (the normal case at scale) the plan is left unchanged and
    nothing is shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= target:
        return df.repartition(target)
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its own or else the default file system, as Spark resolves it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty Parquet table with ``schema`` unless one exists; return it."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The table at ``path`` if it exists, else None (the first append creates it)."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def counted_write(df: DataFrame, path: str, mode: str, name: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return how many rows were written, in a single pass.

    The count comes from an observed metric gathered while the write job
    runs, so the data is not scanned a second time.
    """
    obs = Observation(name)
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def append_row(spark: SparkSession, path: str, row: pa.Table) -> None:
    """Add a file with one ``row`` to the table at ``path``; it appears at once or not at all.

    For log entries, which would each take a Spark job otherwise. On local disks
    Hadoop starts a process for every new file, so Python writes those itself.
    """
    folder, name, buffer = spark._jvm.org.apache.hadoop.fs.Path, f"{uuid.uuid4().hex}.parquet", io.BytesIO()
    pq.write_table(row, buffer)
    hidden, entry = folder(f"{path}/.{name}"), folder(f"{path}/{name}")
    files = entry.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getUri().getScheme() == "file":
        local = Path(entry.toUri().getPath())
        local.parent.mkdir(parents=True, exist_ok=True)
        (local.parent / f".{name}").write_bytes(buffer.getvalue())
        (local.parent / f".{name}").rename(local)
        return
    out = files.create(hidden)
    out.write(buffer.getvalue())
    out.close()
    if not files.rename(hidden, entry):
        raise OSError(f"could not write {path}/{name}")


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder of files to ``target``, which must not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    origin, target_folder = folder(source), folder(target)
    files = target_folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target_folder.getParent()):
        files.mkdirs(target_folder.getParent())
    if not files.rename(origin, target_folder):
        raise OSError(f"could not move {source} to {target}")


def replace_table(df: DataFrame, path: str) -> str | None:
    """Put ``df``, which may read the table at ``path``, in that table's place; returns where the old table now lies.

    The new table is complete before the folders are switched by two renames.
    A stop between them leaves both versions beside ``path``, until
    :func:`finish_replacement` is called.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    folder = spark._jvm.org.apache.hadoop.fs.Path
    target, new, old = folder(path.rstrip("/")), folder(f"{path.rstrip('/')}.new-{version}"), folder(f"{path.rstrip('/')}.old-{version}")
    df.write.parquet(new.toString(), compression=CODEC)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    replaced = files.exists(target)
    if (replaced and not files.rename(target, old)) or not files.rename(new, target):
        raise OSError(f"could not replace {path}")
    return old.toString() if replaced else None


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put the new version in place if :func:`replace_table` was stopped between its two renames."""
    folder = spark._jvm.org.apache.hadoop.fs.Path
    target = folder(path.rstrip("/"))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    for old in files.globStatus(folder(f"{target}.old-*")):
        new = folder(old.getPath().toString().replace(".old-", ".new-"))
        # Versions that were put in place have no folder of this name any more.
        if files.exists(new):
            if not files.rename(new, target):
                raise OSError(f"could not replace {path}")
            return
