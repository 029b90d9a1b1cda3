"""Writing stored tables and reading them back with their exact schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", balance: bool = True, whole: bool = False, **options: str) -> None:
    """Write ``df`` to ``path``, replacing only the partitions it holds, or the ``whole`` table.

    With partition columns the write runs in dynamic overwrite mode, so a
    rebuild of some periods leaves the other periods' files untouched and a
    re-run after a failure replaces, never duplicates, a period's rows.
    Rows are rebalanced by the partition columns first, so each partition
    value is written as a few well-sized files rather than one small file
    per task.  ``balance=False`` skips that shuffle for input that is
    already clustered by the partition columns.
    """
    if partition_by and balance:
        # Rows of one partition value meet in few tasks (one file each), and
        # AQE splits a partition value too large for one task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static" if whole else "dynamic")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a stored table back with ``schema`` (partition columns stay text)."""
    reader = spark.read.format(fmt).schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path).select(*schema.fieldNames())


def store(df: DataFrame, path: str, partition_by: list[str] | None = None,
          balance: bool = True, whole: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the stored copy.

    The returned frame reads the written files, which cuts the lineage: a
    lost executor later re-reads files instead of recomputing the plan.
    """
    write_table(df, path, partition_by, balance=balance, whole=whole)
    return read_stored(df.sparkSession, path, df.schema)


def write_merge(df: DataFrame, folder: str, number: int) -> None:
    """Write ``df`` as the folder of one merge, which must not exist yet."""
    (df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
     .parquet(merge_path(folder, number)))


def merge_path(folder: str, number: int) -> str:
    return f"{folder}/v{number:04d}"


def merges(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Numbers of the merges stored below ``folder``, in order, each with
    whether it was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return {}
    names = [s.getPath().getName() for s in fs.listStatus(path(folder))]
    numbers = sorted(int(n[1:]) for n in names if re.fullmatch(r"v[0-9]{4,}", n))
    return {n: fs.exists(path(f"{merge_path(folder, n)}/_SUCCESS")) for n in numbers}
