"""Typed inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingspark.operators import periods as P
from filingspark.sources.exports import accepted_amounts, typed_rows
from filingspark.sources.tables import read_export, read_exports
from filingspark.schemas import REQUIRED_TYPES


def accepted(spark: SparkSession, root: str, kind: str, keep: list[str] | None = None) -> DataFrame:
    """Accepted rows of ``kind`` (typed amounts), optionally narrowed."""
    raw = read_export(spark, root, kind)
    if keep is None:
        return typed_rows(raw, kind)
    return accepted_amounts(raw, kind, keep)


def required_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw rows of the four types a period needs."""
    tables = read_exports(spark, root)
    return {kind: tables[kind] for kind in REQUIRED_TYPES}


def complete(spark: SparkSession, root: str) -> DataFrame:
    """Complete periods of the table folder."""
    return P.complete_periods(required_raw(spark, root))
