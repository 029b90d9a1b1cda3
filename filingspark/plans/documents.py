"""JSON document jobs: per-filer record arrays and summary documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import documents as D
from filingspark.plans import annual
from filingspark.plans.inputs import accepted
from filingspark.schemas import EXPORT_TABLES
from filingspark.session import work_dir
from filingspark.sources.sinks import store, write_table


def filer_json_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each type's accepted rows as one JSON record array per year,
    period and filer (null fields kept), read them back and report per
    group whether the same rows came back.

    The arrays of a period follow each other in ``out/<type>/year=/period=``,
    one record a line; a large one runs on in the next file by name.
    """
    out = out or work_dir(spark, "filer_json_documents")
    staging = work_dir(spark, "large_groups")
    parts = []
    for kind in EXPORT_TABLES:
        typed = accepted(spark, root, kind)
        path = f"{out}/{kind}"
        large = store(D.large_groups(typed), f"{staging}/{kind}")
        write_table(D.record_documents(typed, large), path, ["year", "period"], fmt="text", balance=False,
                    lineSep="\n")
        restored = D.read_record_documents(spark.read.text(path, lineSep="\n"), typed.schema)
        flags = D.roundtrip_flags(typed, restored, D.K, typed.columns)
        parts.append(flags.select(F.lit(kind).alias("filing_type"), "year", "period", "filerid",
                                  F.col("n").alias("n_records"), "roundtrip_equal"))
    return reduce(DataFrame.unionByName, parts)


def summary_json_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each filer-year's cells as one nested document partitioned by
    year, read them back and report whether the same cells came back."""
    out = out or work_dir(spark, "summary_json_documents")
    cells = store(annual.summary_cells(spark, root), f"{out}/cells")
    path = f"{out}/documents"
    write_table(D.summary_documents(cells), path, ["year"], fmt="json", ignoreNullFields="false")
    restored = D.summary_cells_of(spark.read.schema(D.SUMMARY_DOC_SCHEMA).json(path))
    keys = ["filer_id", "year"]
    flags = D.roundtrip_flags(cells, restored, keys, ["filer_id", "year", "label", "metric", "value"])
    counts = cells.groupBy(*keys).agg(F.count_distinct("label").alias("n_labels"))
    return (flags.join(counts, keys)
            .select(*keys, "n_labels", F.col("n").alias("n_cells"), "roundtrip_equal"))
