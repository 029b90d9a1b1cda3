"""Stream sources and the idempotent batch writer shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.schemas import raw_schema
from filingspark.sources.sinks import write_table


def export_stream(spark: SparkSession, landing: str, kind: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Raw export rows of ``kind`` arriving as Parquet files in ``landing/<kind>``."""
    reader = spark.readStream.schema(raw_schema(kind))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(f"{landing.rstrip('/')}/{kind}")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                fmt: str = "parquet", balance: bool = True) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing any rows an
    earlier attempt of the same batch wrote."""
    tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    write_table(tagged, path, (partition_by or []) + ["batch_id"], fmt=fmt, balance=balance)


def start_catching_up(writer, checkpoint: str):
    """Start a streaming write that processes everything available, then stops."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def await_all(queries) -> None:
    """Wait for streaming queries to finish; re-raise the first failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available with one streaming write, then stop."""
    await_all([start_catching_up(writer, checkpoint)])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
