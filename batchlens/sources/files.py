"""File-system steps through Hadoop's FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Requests to the store that are under way at once; each waits for the network, not for the driver.
REQUESTS = 32


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (``file:/...``, ``s3a://...``), as Spark reports file paths."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def move_files(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> int:
    """Move each ``(source, target)`` file, creating target folders; returns the number moved.

    A source that is already gone (moved by an earlier, interrupted run) is skipped.
    """

    def move(pair: tuple[str, str]) -> bool:
        source, target = pair
        fs, src = _fs_path(spark, source)
        if not fs.exists(src):
            return False
        _, dst = _fs_path(spark, target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not move {source} to {target}")
        return True

    with ThreadPoolExecutor(REQUESTS) as pool:
        return sum(pool.map(move, pairs))


def first_records(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """The first line of each text file, or as many as it takes to close its quotes."""

    def read(path: str) -> str:
        fs, hpath = _fs_path(spark, path)
        io = spark.sparkContext._jvm.java.io
        reader = io.BufferedReader(io.InputStreamReader(fs.open(hpath), "UTF-8"))
        try:
            record = reader.readLine() or ""
            while record.count('"') % 2 and (line := reader.readLine()) is not None:
                record += "\n" + line
            return record.removeprefix("\ufeff")
        finally:
            reader.close()

    with ThreadPoolExecutor(REQUESTS) as pool:
        return list(pool.map(read, paths))


def folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of all folders below ``root``, relative to it."""
    fs, hpath = _fs_path(spark, root)
    prefix = len(fs.makeQualified(hpath).toString().rstrip("/")) + 1
    found, waiting = [], [hpath]
    while waiting:
        for status in fs.listStatus(waiting.pop()):
            if status.isDirectory():
                found.append(status.getPath().toString()[prefix:])
                waiting.append(status.getPath())
    return found
