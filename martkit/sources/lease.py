"""One active run at a time, kept by files next to the data."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class AlreadyRunning(RuntimeError):
    """Another run holds the lease."""


@contextmanager
def lease(spark: SparkSession, folder: str, seconds: float) -> Iterator[None]:
    """Hold the lease kept in ``folder`` while the body runs; raises AlreadyRunning if another run holds it.

    Leases are numbered files that hold their expiry time. A run takes the
    next number once the last lease has ended or expired. Creating a file that
    must not exist yet is atomic on HDFS and local disks, so of two runs only
    one gets a number. ``seconds`` must exceed the longest run: a run that died
    blocks others until then.
    """
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(folder))
    found = [status.getPath().getName() for status in files.listStatus(path(folder))]
    last = max((int(name.split("-")[1]) for name in found if name.startswith("lease-")), default=0)
    ended = f"ended-{last}" in found
    if last and not ended and _expiry(files, path(f"{folder}/lease-{last}")) > time.time():
        raise AlreadyRunning(f"another run holds lease {last} in {folder}")
    try:
        out = files.create(path(f"{folder}/lease-{last + 1}"), False)
    except Exception as error:
        raise AlreadyRunning(f"another run took lease {last + 1} in {folder}") from error
    out.writeLong(int(time.time() + seconds))
    out.close()
    try:
        yield
    finally:
        files.create(path(f"{folder}/ended-{last + 1}"), True).close()


def _expiry(files, file) -> float:
    """Expiry time written in a lease; one whose owner has not written it yet lasts a minute from its creation."""
    status = files.getFileStatus(file)
    if status.getLen() < 8:
        return status.getModificationTime() / 1000 + 60
    stream = files.open(file)
    try:
        return stream.readLong()
    finally:
        stream.close()
