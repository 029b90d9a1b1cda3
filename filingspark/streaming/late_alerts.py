"""Alerts for export rows that arrive long after their period's first export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.operators.joins import small_side
from filingspark.schemas import EXPORT_TABLES
from filingspark.streaming.common import export_stream, exists, run_until_caught_up, write_batch

GROUP = ["filing_type", "year", "period"]

FIRSTS_SCHEMA = T.StructType([
    T.StructField("filing_type", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("first_export", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType())])

ALERT_SCHEMA = T.StructType([
    T.StructField("filing_type", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("filerid", T.StringType()),
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("lateness_days", T.IntegerType()), T.StructField("batch_id", T.LongType())])


def _alert_batch(out: str, limit_days: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        mins = batch.groupBy(*GROUP).agg(F.min("exported_at").alias("first_export"))
        firsts = mins
        if exists(spark, f"{out}/_firsts"):
            earlier = (spark.read.schema(FIRSTS_SCHEMA).parquet(f"{out}/_firsts")
                       .filter(F.col("batch_id") < batch_id).drop("batch_id"))
            firsts = earlier.unionByName(mins)
        firsts = firsts.groupBy(*GROUP).agg(F.min("first_export").alias("first_export"))
        days = F.timestamp_diff("DAY", F.col("first_export"), F.col("exported_at")).cast("int")
        alerts = (batch.join(small_side(firsts), GROUP)
                  .withColumn("lateness_days", days)
                  .filter(F.col("lateness_days") > limit_days)
                  .select(*GROUP, "filerid", "source_file", "line_no", "lateness_days"))
        write_batch(alerts, f"{out}/alerts", batch_id)
        write_batch(mins, f"{out}/_firsts", batch_id)
        batch.unpersist()
    return handle


def run_late_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    limit_days: int = 30, files_per_batch: int | None = None) -> None:
    """Alert on every arrived row exported more than ``limit_days`` whole
    days after the first export of its filing type, year and period.

    The five types are read as one stream.  The first export of each group
    is kept in a small table of per-batch minimums; an alert once written
    is never withdrawn, and a replayed batch rewrites only its own alerts.
    """
    cols = ["year", "period", "filerid", "source_file", "line_no", "exported_at"]
    parts = [export_stream(spark, landing, kind, files_per_batch)
             .select(F.lit(kind).alias("filing_type"), *cols)
             for kind in EXPORT_TABLES if exists(spark, f"{landing.rstrip('/')}/{kind}")]
    rows = reduce(DataFrame.unionByName, parts)
    run_until_caught_up(rows.writeStream.foreachBatch(_alert_batch(out, limit_days)), checkpoint)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts").drop("batch_id")
