"""Keeping stored cover pages current as export rows arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.operators.joins import small_side
from filingspark.plans.cover import COVER_INPUTS, cover_from_raw
from filingspark.sources.sinks import write_table
from filingspark.streaming.common import export_stream, exists, run_until_caught_up, write_batch

REFRESH_COLUMNS = ["year", "period", "filerid", "amt_brought_fwd", "ending_cash_bal"]


WIDE = sorted({c for cols in COVER_INPUTS.values() for c in cols} - {"year", "period"})
ROWS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ["filing_type"] + WIDE]
    + [T.StructField(c, T.StringType()) for c in ["year", "period"]]
    + [T.StructField("batch_id", T.LongType())])


def _stored(spark: SparkSession, out: str, touched: DataFrame) -> dict[str, DataFrame]:
    rows = (spark.read.schema(ROWS_SCHEMA).parquet(f"{out}/rows")
            .join(small_side(touched), ["year", "period"], "left_semi"))
    return {kind: rows.filter(F.col("filing_type") == kind).select(*cols)
            for kind, cols in COVER_INPUTS.items()}


def _refresh_batch(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        write_batch(batch, f"{out}/rows", batch_id, ["year", "period"], balance=False)
        touched = batch.select("year", "period").distinct()
        raw = _stored(spark, out, touched)
        write_table(cover_from_raw(raw).select(*REFRESH_COLUMNS), f"{out}/cover", ["year", "period"])
        batch.unpersist()
    return handle


def run_cover_refresh(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Fold every export file that has arrived into the stored cover pages.

    Each batch appends its rows (by batch id) to ``out/rows`` and rebuilds
    the cover pages of just the periods it touched from all stored rows of
    those periods, replacing only those periods' partitions of
    ``out/cover``.  Late rows re-open their period; a period appears once
    its last missing type arrives.
    """
    wide = ["year", "period"] + WIDE
    parts = []
    for kind in COVER_INPUTS:
        if not exists(spark, f"{landing.rstrip('/')}/{kind}"):
            continue
        s = export_stream(spark, landing, kind, files_per_batch)
        parts.append(s.select(F.lit(kind).alias("filing_type"),
                              *[F.col(c) if c in COVER_INPUTS[kind] else F.lit(None).cast("string").alias(c)
                                for c in wide]))
    rows = reduce(DataFrame.unionByName, parts)
    run_until_caught_up(rows.writeStream.foreachBatch(_refresh_batch(out)), checkpoint)


def stored_cover(spark: SparkSession, out: str) -> DataFrame:
    """The cover pages stored so far."""
    schema = T.StructType([
        T.StructField("amt_brought_fwd", T.DecimalType(18, 2)),
        T.StructField("ending_cash_bal", T.DecimalType(18, 2)),
        T.StructField("filerid", T.StringType()),
        T.StructField("year", T.StringType()), T.StructField("period", T.StringType())])
    path = f"{out}/cover"
    if not exists(spark, path):
        return spark.createDataFrame([], schema).select(*REFRESH_COLUMNS)
    return spark.read.schema(schema).parquet(path).select(*REFRESH_COLUMNS)
