"""Declared-format validation of text columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.functions.formats import check


def validate(df: DataFrame, key: str, rules: dict[str, str], source: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and a violations table.

    ``rules`` maps column names to format names; all formats are resolved
    before any row is read.  Null values are skipped.  Violations have one
    row per broken (row, column): ``(source_table, row_id, column, format,
    value)``; a row is valid when it has none.
    """
    checks = {column: (fmt, check(fmt)) for column, fmt in rules.items()}
    for column in checks:
        if column not in df.columns:
            raise ValueError(f"{source} has no column {column!r}")
    broken = [F.struct(F.lit(c).alias("column"), F.lit(fmt).alias("format"),
                       F.col(c).cast("string").alias("value"),
                       (fn(c) == F.lit(False)).alias("bad"))
              for c, (fmt, fn) in checks.items()]
    violations = (df.select(F.col(key).cast("bigint").alias("row_id"), F.inline(F.array(*broken)))
                  .filter("bad")
                  .select(F.lit(source).alias("source_table"), "row_id", "column", "format", "value"))
    any_bad = reduce(lambda a, b: a | b, [F.coalesce(fn(c) == F.lit(False), F.lit(False))
                                          for c, (_, fn) in checks.items()])
    return df.filter(~any_bad), violations
