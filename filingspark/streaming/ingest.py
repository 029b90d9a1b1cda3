"""Continuous ingest of export rows with the batch ingest's typing and
quarantine rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.schemas import EXPORT_TABLES, typed_schema
from filingspark.sources.exports import rejected_rows, status_counts, typed_rows
from filingspark.streaming.common import await_all, export_stream, exists, start_catching_up, write_batch

COUNT_SCHEMA = T.StructType([
    T.StructField("year", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("accepted", T.LongType()), T.StructField("rejected", T.LongType()),
    T.StructField("dropped", T.LongType()), T.StructField("filing_type", T.StringType()),
    T.StructField("batch_id", T.LongType())])


def _ingest_batch(kind: str, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(typed_rows(batch, kind), f"{out}/{kind}", batch_id, ["year", "period"])
        write_batch(rejected_rows(batch, kind).withColumn(
            "reason", F.concat(F.lit("invalid amount in "), F.col("bad_column"))),
            f"{out}/quarantine/{kind}", batch_id)
        write_batch(status_counts(batch, kind), f"{out}/_counts", batch_id, ["filing_type"])
        batch.unpersist()
    return handle


def run_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
               files_per_batch: int | None = None) -> None:
    """Ingest every export file that has arrived in ``landing`` and stop.

    Typed rows go to ``out/<type>``, rejects to ``out/quarantine/<type>``
    and row counts to ``out/_counts``.  Calling this again after more files
    arrive (or after a stop) resumes from ``checkpoint``.  The five types
    run as concurrent streaming queries with separate checkpoints.
    """
    queries = []
    for kind in EXPORT_TABLES:
        if not exists(spark, f"{landing.rstrip('/')}/{kind}"):
            continue
        stream = export_stream(spark, landing, kind, files_per_batch)
        queries.append(start_catching_up(stream.writeStream.foreachBatch(_ingest_batch(kind, out)),
                                         f"{checkpoint}/{kind}"))
    await_all(queries)


def ingest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Accepted, rejected and dropped rows per type, year and period so far."""
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{out}/_counts")
    return (counts.groupBy("filing_type", "year", "period")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ["accepted", "rejected", "dropped"]]))


def stored_rows(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Typed rows of ``kind`` ingested so far."""
    schema = T.StructType(typed_schema(kind).fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{out}/{kind}").drop("batch_id")
