"""A store of the filing tables in which every run publishes a new version of all of them at once.

Rows are written once, below the run that took them in.  A version is a small list that says for
each filing type, year and period which run's rows are in force.  Writing that list is the last step
of a run: until then readers see the version before, and a run that stops midway leaves it in force.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.functions.money import money_sum
from filingspark.operators.exports import amount_total, ingest_counts
from filingspark.operators.joins import small_side
from filingspark.plans.exports import GROUP
from filingspark.schemas import EXPORT_TABLES, typed_schema
from filingspark.sources.exports import rejected_rows, typed_rows
from filingspark.sources.sinks import merge_path, merges, write_merge, write_table

REJECTS = "quarantine"
REJECTS_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "line_no" else T.StringType()) for c in
                               ("filerid", "source_file", "line_no", "bad_column", "bad_value", "filing_type", "year", "period")])


def published_versions(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the complete versions, in order."""
    return [number for number, whole in merges(spark, f"{store}/versions").items() if whole]


def _groups(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.schema("filing_type string, year string, period string, run int").parquet(merge_path(f"{store}/versions", version))


def publish_version(spark: SparkSession, raw: dict[str, DataFrame], store: str, force: bool = False) -> int:
    """Bring the store in step with the export rows ``raw`` (by filing type) and return the new version's number.

    Groups of filing type, year and period that the last version holds stay as they are, others are
    added.  With ``force`` all are built anew, and groups that ``raw`` no longer has are gone.
    Versions count from 1.  What a run that stopped midway left behind is never read.
    """
    done = published_versions(spark, store)
    number = max(merges(spark, f"{store}/versions"), default=0) + 1
    counts = ingest_counts(raw).where("accepted + rejected > 0").select(*GROUP)
    kept = _groups(spark, store, done[-1]) if done and not force else None
    if kept is not None:
        counts = counts.join(small_side(kept), GROUP, "left_anti")
    counts.write.mode("overwrite").parquet(f"{store}/_staging/{number}")
    new = spark.read.schema("filing_type string, year string, period string").parquet(f"{store}/_staging/{number}")
    rejects = []
    for kind, rows in raw.items():
        rows = rows.join(small_side(new.where(F.col("filing_type") == kind).select("year", "period")), ["year", "period"], "left_semi")
        write_table(typed_rows(rows, kind), f"{store}/{kind}/run={number}", ["year", "period"], whole=True)
        rejects.append(rejected_rows(rows, kind))
    write_table(reduce(DataFrame.unionByName, rejects), f"{store}/{REJECTS}/run={number}", GROUP, whole=True)
    groups = new.withColumn("run", F.lit(number))
    write_merge(groups if kept is None else kept.unionByName(groups), f"{store}/versions", number)
    return number


def _stored(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Rows of all runs, with the ``run`` that wrote them."""
    schema = REJECTS_SCHEMA if table == REJECTS else typed_schema(table)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.IntegerType())])).parquet(f"{store}/{table}")
    return rows if table == REJECTS else rows.withColumn("filing_type", F.lit(table))


def read_version(spark: SparkSession, store: str, table: str, version: int | None = None) -> DataFrame:
    """A typed table (by filing type) or the ``quarantine`` as of a version, by default the last one.

    Only the files of the groups in force are read.
    """
    groups = _groups(spark, store, published_versions(spark, store)[-1] if version is None else version)
    columns = REJECTS_SCHEMA.names if table == REJECTS else typed_schema(table).names
    return _stored(spark, store, table).join(small_side(groups), [*GROUP, "run"], "left_semi").select(*columns)


def version_totals(spark: SparkSession, store: str) -> DataFrame:
    """(version, filing_type, year, period, accepted, rejected, amount_total) of every group in every version.

    Stored rows are added up once for each run, however many versions hold them.
    """
    keys = [*GROUP, "run"]
    accepted = reduce(DataFrame.unionByName, [
        _stored(spark, store, kind).groupBy(*keys).agg(F.count("*").alias("accepted"), money_sum(amount_total(kind)).alias("amount_total"))
        for kind in EXPORT_TABLES])
    rejected = _stored(spark, store, REJECTS).groupBy(*keys).agg(F.count("*").alias("rejected"))
    groups = reduce(DataFrame.unionByName, [
        _groups(spark, store, version).withColumn("version", F.lit(version)) for version in published_versions(spark, store)])
    number = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("accepted", "rejected")}
    return groups.join(accepted, keys, "left").join(rejected, keys, "left").select("version", *GROUP, *number.values(), "amount_total")
