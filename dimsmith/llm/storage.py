"""Work folders and binary files on the storage that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from dimsmith.session import new_work_dir


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def new_file(folder: str, ending: str) -> str:
    """A file name of its own for every task attempt, so a repeated task never meets old bytes."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"


_recording: list[list[str]] = []


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a table in a new work folder: later reads neither recompute it nor need its executors."""
    spark: SparkSession = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    for made in _recording:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def recorded_tables() -> Iterator[list[str]]:
    """The folders of all tables that ``written`` makes within this context."""
    made: list[str] = []
    _recording.append(made)
    try:
        yield made
    finally:
        _recording.remove(made)


def remove_tables(spark: SparkSession, made: list[str]) -> None:
    """Delete tables that ``recorded_tables`` listed, once nothing reads them any more."""
    while made:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
