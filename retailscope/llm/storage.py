"""Intermediate tables in the cluster's shared checkpoint folder.

A table that two later steps read, or that an iteration replaces, is written as Parquet
under ``spark.checkpoint.dir`` and read back.  Lost executors then cost a re-read of
shared files, not a recomputation of everything before.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from retailscope.session import scratch_path

_made: ContextVar[list[StoredTable] | None] = ContextVar("tables made on the way to a result", default=None)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


class StoredTable:
    """A written table: ``df`` reads it, ``drop`` removes the files this object wrote."""

    def __init__(self, df: DataFrame, name: str):
        self._spark: SparkSession = df.sparkSession
        self._path = scratch_path(self._spark, name)
        # Nothing reads the shuffle files of this write again; without the setting they stay until a garbage collection.
        with _setting(self._spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            df.write.parquet(self._path)
        # The schema is given because a table without rows may have no files.
        self.df = self._spark.read.schema(df.schema).parquet(self._path)
        if (made := _made.get()) is not None:
            made.append(self)

    def drop(self) -> None:
        jvm = self._spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return a DataFrame that reads the files."""
    return StoredTable(df, name).df


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``make`` returns, and remove the tables that were stored on the way to it."""
    outer = _made.set([])
    try:
        table = StoredTable(make(), name)
        _made.get().remove(table)
    finally:
        for other in _made.get():
            other.drop()
        _made.reset(outer)
    if (made := _made.get()) is not None:
        made.append(table)
    return table.df


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most ``rows`` rows at once to Python in jobs that run meanwhile, since texts can be long."""
    with _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows)):
        yield
