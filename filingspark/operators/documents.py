"""Nested JSON documents: per-filer record arrays and per-year summary
documents, written and read back with a multiset check.

A group's rows are compared with what is read back through an
order-independent fingerprint (row count plus two sums of row hashes), so
the check is one aggregate on each side and one join, never a collection
of a group's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


K = ["year", "period", "filerid"]

# Rows of a group that one task writes; larger groups are written in this many parts.
LARGE_GROUP = 100_000
PARTS = 64

# Folder name of a missing partition value, which is read back as null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


# Times in JSON keep their microseconds.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def fingerprint(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Order-independent summary of each group's rows: count and two hash sums.

    Hashes skip nulls, so the places of nulls are hashed along with the values.
    """
    seen = [*columns, *(F.col(c).isNull() for c in columns)]
    h1 = F.xxhash64(*seen).cast("decimal(38,0)")
    h2 = F.hash(*seen).cast("decimal(38,0)")
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"),
                                 F.sum(h2).alias("h2"))


def large_groups(typed: DataFrame) -> DataFrame:
    """The groups of over ``LARGE_GROUP`` rows, with their first and last part."""
    part = _part(typed)
    return (typed.groupBy(*K).agg(F.count("*").alias("_n"), F.min(part).alias("_first"), F.max(part).alias("_last"))
            .filter(F.col("_n") > LARGE_GROUP).drop("_n"))


def _part(typed: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*typed.columns), F.lit(PARTS))


def record_documents(typed: DataFrame, large: DataFrame) -> DataFrame:
    """One JSON array per (year, period, filerid), one record a line, as ``value``.

    A group's first line opens the array and its last line closes it.  The
    lines are in order within and across partitions, so a group of any size
    is one document; those in ``large`` are written in parts, by several tasks.
    """
    # Spark sorts anew by nullable partition columns on writing, which could mix up the lines.
    year, period = (F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit(NO_VALUE)).alias(f"_at_{c}") for c in ("year", "period"))
    parted = typed.join(F.broadcast(large), K, "left").select(
        year, period, *typed.columns, "_first", "_last", F.when(F.col("_first").isNotNull(), _part(typed)).alias("_part"))
    group = ["_at_year", "_at_period", *K, "_part"]
    # The window keeps this distribution, so the rows are shuffled once.
    rows = Window.partitionBy(*group).orderBy("source_file", "line_no")
    opens = (F.row_number().over(rows) == 1) & F.coalesce(F.col("_part") == F.col("_first"), F.lit(True))
    closes = F.lead(F.lit(False), 1, True).over(rows) & F.coalesce(F.col("_part") == F.col("_last"), F.lit(True))
    record = F.to_json(F.struct(*typed.columns), {"ignoreNullFields": "false", **TIMES})
    value = F.concat(F.when(F.col("_opens"), F.lit("[")).otherwise(F.lit("")), record,
                     F.when(F.col("_closes"), F.lit("]")).otherwise(F.lit(",")))
    return (parted.repartitionByRange(*group).withColumns({"_opens": opens, "_closes": closes})
            .select(F.col("_at_year").alias("year"), F.col("_at_period").alias("period"), value.alias("value")))


def read_record_documents(documents: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows back out of the lines of record documents."""
    record = F.regexp_replace("value", r"\A\[|[,\]]\z", "")
    return documents.select(F.from_json(record, schema, TIMES).alias("r")).select("r.*")


def summary_documents(cells: DataFrame) -> DataFrame:
    """One ``{label: {metric: value}}`` document per filer and year.

    A page may repeat a label or a metric.  The document takes one cell of
    each pair, and ``repeats`` lists the others.
    """
    keys = ["filer_id", "year"]
    values = cells.groupBy(*keys, "label", "metric").agg(F.collect_list(F.struct("value")).alias("values"))
    others = F.transform(F.slice("values", 2, F.size("values")),
                         lambda v: F.struct("label", "metric", v["value"].alias("value")))
    inner = (values.groupBy(*keys, "label")
             .agg(F.map_from_entries(F.collect_list(F.struct("metric", F.col("values")[0]["value"]))).alias("metrics"),
                  F.flatten(F.collect_list(others)).alias("repeats")))
    return (inner.groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct("label", "metrics"))).alias("doc"),
                 F.flatten(F.collect_list("repeats")).alias("repeats")))


SUMMARY_DOC_SCHEMA = ("filer_id string, doc map<string, map<string, decimal(18,2)>>, "
                      "repeats array<struct<label: string, metric: string, value: decimal(18,2)>>, year string")


def summary_cells_of(docs: DataFrame) -> DataFrame:
    """Cells back out of summary documents, repeated ones included."""
    labels = docs.select("filer_id", "year", F.explode("doc").alias("label", "metrics"))
    cells = labels.select("filer_id", "year", "label", F.explode("metrics").alias("metric", "value"))
    return cells.unionByName(docs.select("filer_id", "year", F.inline("repeats")))


def roundtrip_flags(original: DataFrame, restored: DataFrame, keys: list[str],
                    columns: list[str]) -> DataFrame:
    """Per group of ``original``: its row count and whether ``restored``
    holds the same multiset of rows."""
    a = fingerprint(original, keys, columns)
    b = fingerprint(restored, keys, columns).select(
        *[F.col(c).alias(f"_b_{c}") for c in [*keys, "n", "h1", "h2"]])
    group = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in keys])
    same: Column = ((F.col("n") == F.col("_b_n")) & F.col("h1").eqNullSafe(F.col("_b_h1"))
                    & F.col("h2").eqNullSafe(F.col("_b_h2")))
    return (a.join(b, group, "left")
            .select(*keys, F.col("n"), F.coalesce(same, F.lit(False)).alias("roundtrip_equal")))
