"""Reading the stored input tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingspark.schemas import EXPORT_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_export(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Raw export rows of one filing type (all source columns are text)."""
    return read_table(spark, root, EXPORT_TABLES[kind])


def read_exports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw export rows of all five filing types, keyed by type."""
    return {kind: read_export(spark, root, kind) for kind in EXPORT_TABLES}
