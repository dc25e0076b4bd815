"""Versioned tables for incremental jobs.

An incremental job (a streaming micro-batch or a daily merge) writes its
results as version ``v`` of one or more tables under a state folder.  A
version counts as committed once its final table has Spark's ``_SUCCESS``
marker.  Re-running version ``v`` (after a failure, or when the same batch is
applied twice) rebuilds it from the last committed version *before* ``v`` and
overwrites whatever a failed attempt left, so replays change nothing.

Append-style state (lines and keys already seen) lives in tables partitioned
by ``v``; readers only look at partitions of committed versions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"^v=(\d+)$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Versions of a snapshot table whose write finished (sorted)."""
    fs, hpath, jvm = _fs_and_path(spark, table_root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        m = _VERSION_DIR.match(name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_before(spark: SparkSession, table_root: str, version: int) -> int | None:
    earlier = [v for v in committed_versions(spark, table_root) if v < version]
    return earlier[-1] if earlier else None


def latest(spark: SparkSession, table_root: str) -> int | None:
    vs = committed_versions(spark, table_root)
    return vs[-1] if vs else None


def version_path(table_root: str, version: int) -> str:
    return f"{table_root}/v={version}"


def write_snapshot(df: DataFrame, table_root: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` (replacing a failed attempt) and read it back."""
    path = version_path(table_root, version)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_snapshot(spark: SparkSession, table_root: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(table_root, version))


def append_partition(df: DataFrame, table_root: str, version: int, extra_partitions: tuple[str, ...] = ()) -> None:
    """Write rows of one version into a table partitioned by ``v`` (dynamic overwrite)."""
    from pyspark.sql import functions as F

    (
        df.withColumn("v", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("v", *extra_partitions)
        .parquet(table_root)
    )


def read_version_rows(spark: SparkSession, table_root: str, version: int, like: DataFrame) -> DataFrame:
    """Rows written for one version of a ``v``-partitioned table (empty if none)."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    schema = T.StructType(like.schema.fields + [T.StructField("v", T.IntegerType())])
    if not exists(spark, table_root):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(schema).parquet(table_root).filter(F.col("v") == version).select(*like.columns)


def read_partitions(spark: SparkSession, table_root: str, versions: list[int], like: DataFrame | None = None) -> DataFrame | None:
    """Rows of the given (committed) versions of a ``v``-partitioned table.

    Partitions left by an attempt that never committed are never read.  ``like`` has
    the table's columns: without rows so far there may be no file that tells them.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    if not versions or not exists(spark, table_root):
        return None
    reader = spark.read.schema(T.StructType([*like.schema.fields, T.StructField("v", T.IntegerType())])) if like is not None else spark.read
    return reader.parquet(table_root).filter(F.col("v").isin(list(versions)))
