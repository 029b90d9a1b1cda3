"""Running section totals per filer and period as contributions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions.money import null_sum
from filingspark.schemas import COVER_SECTIONS, MONEY
from filingspark.sources.exports import accepted_filter
from filingspark.streaming.common import export_stream, run_until_caught_up, write_batch

KEY = ["year", "period", "filerid", "section"]

LOG_SCHEMA = T.StructType([
    T.StructField("year", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("filerid", T.StringType()), T.StructField("section", T.StringType()),
    T.StructField("total", MONEY), T.StructField("batch_id", T.LongType())])


def run_section_totals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Update the running totals with every contribution file that has arrived.

    The streaming aggregate keeps each key's running sum in the state store
    (no watermark: late rows are never dropped); each batch's changed keys
    are written to ``out/log`` under the batch id.
    """
    rows = (export_stream(spark, landing, "contrib", files_per_batch)
            .filter(accepted_filter("contrib") & F.col("section").isin(COVER_SECTIONS))
            .select(*KEY, null_sum(*[F.col(c).try_cast(MONEY) for c in
                                    ["contamt1", "contamt2", "contamt3"]]).alias("amount")))
    totals = rows.groupBy(*KEY).agg(F.sum("amount").cast(MONEY).alias("total"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/log", batch_id)

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(handle), checkpoint)


def current_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest total of every key: its row from the latest batch."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log")
    return (log.groupBy(*KEY).agg(F.max_by("total", "batch_id").alias("total"))
            .select(*KEY, "total"))
