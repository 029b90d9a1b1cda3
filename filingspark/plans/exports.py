"""Jobs over the five export tables: typed scans, ingest, rejects and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingspark.operators import exports as X
from filingspark.operators.files import file_inventory as inventory_of
from filingspark.operators.joins import small_side
from filingspark.operators.periods import pending_groups
from filingspark.plans.inputs import accepted
from filingspark.schemas import EXPORT_TABLES, raw_schema, typed_schema
from filingspark.session import work_dir
from filingspark.sources.exports import oversized_amounts, rejected_rows, typed_rows
from filingspark.sources.sinks import read_stored, store, write_table
from filingspark.sources.tables import read_export, read_exports, read_table

K = ["year", "period", "filerid"]
GROUP = ["filing_type", "year", "period"]


def _scan(kind: str):
    def scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
        out = out or work_dir(spark, f"scan_{EXPORT_TABLES[kind]}")
        write_table(oversized_amounts(read_export(spark, root, kind), kind), f"{out}/oversized_amounts")
        return accepted(spark, root, kind)
    scan.__name__ = f"scan_{EXPORT_TABLES[kind]}"
    scan.__doc__ = (f"Accepted {kind} rows with typed amounts; rows without a filer id "
                    "and rows with bad amount text are left out.  Valid amounts too large for "
                    "their column are null there and listed in ``out/oversized_amounts``.")
    return scan


scan_filer_rows = _scan("filer")
scan_contribution_rows = _scan("contrib")
scan_receipt_rows = _scan("receipt")
scan_expense_rows = _scan("expense")
scan_debt_rows = _scan("debt")

COUNTS_SCHEMA = T.StructType([
    T.StructField("filing_type", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("accepted", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("dropped", T.LongType())])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("filerid", T.StringType()), T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("bad_column", T.StringType()),
    T.StructField("bad_value", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("filing_type", T.StringType()), T.StructField("year", T.StringType()),
    T.StructField("period", T.StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def ingest_filing_exports(spark: SparkSession, root: str, out: str | None = None,
                          force: bool = False) -> DataFrame:
    """Type, quarantine and store the five export tables by year and period.

    The (filing type, year, period) groups not yet recorded in
    ``out/_ingested`` (all groups under ``force``) are written: accepted rows
    to ``out/<type>``, rejected rows to ``out/quarantine`` and valid amounts too
    large for their column to ``out/oversized_amounts``, all by dynamic partition overwrite, and only then their counts to
    ``out/_ingested``.  A run stopped half-way rebuilds the unrecorded
    groups on restart, which replaces their partitions instead of appending
    twice.  ``force`` replaces the tables as a whole, so nothing stays that
    the source no longer has.  Returns accepted, rejected and dropped counts per filing type,
    year and period.
    """
    out = out or work_dir(spark, "ingest_filing_exports")
    ledger = f"{out}/_ingested"
    raw = {kind: spark.read.schema(raw_schema(kind)).parquet(f"{root.rstrip('/')}/{table}.parquet")
           for kind, table in EXPORT_TABLES.items()}
    counts = X.ingest_counts(raw)
    if not force and _exists(spark, ledger):
        counts = counts.join(read_stored(spark, ledger, COUNTS_SCHEMA).select(*GROUP), GROUP, "left_anti")
    counts = store(counts, f"{out}/_staging/counts", balance=False)
    rejects, oversized = [], []
    for kind, rows in raw.items():
        todo = small_side(counts.filter(F.col("filing_type") == kind).select("year", "period"))
        rows = rows.join(todo, ["year", "period"], "left_semi")
        write_table(typed_rows(rows, kind), f"{out}/{kind}", ["year", "period"], whole=force)
        rejects.append(rejected_rows(rows, kind))
        oversized.append(oversized_amounts(rows, kind))
    write_table(reduce(DataFrame.unionByName, oversized), f"{out}/oversized_amounts", GROUP, whole=force)
    quarantine = (reduce(DataFrame.unionByName, rejects)
                  .withColumn("reason", F.concat(F.lit("invalid amount in "), F.col("bad_column"))))
    write_table(quarantine.select(*QUARANTINE_SCHEMA.fieldNames()), f"{out}/quarantine",
                ["filing_type", "year", "period"], whole=force)
    write_table(counts, ledger, GROUP, balance=False, whole=force)
    return read_stored(spark, ledger, COUNTS_SCHEMA)


def stored_typed(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """A typed export table written by :func:`ingest_filing_exports`."""
    return read_stored(spark, f"{out}/{kind}", typed_schema(kind))


def rejected_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store and return the rejected rows of all five types.

    Good rows of the same file are unaffected; only the bad rows are listed.
    """
    out = out or work_dir(spark, "rejected_records")
    rejects = X.rejected_records(read_exports(spark, root))
    return store(rejects, f"{out}/quarantine", ["filing_type"], whole=True)


def debt_totals(spark: SparkSession, root: str) -> DataFrame:
    """Debts per filer and period, all periods."""
    return X.debt_totals(accepted(spark, root, "debt", K + ["dbtamt"]))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Filing type of every stored file."""
    return inventory_of(read_table(spark, root, "stored_files"))


def pending_periods(spark: SparkSession, root: str, built: DataFrame | None = None,
                    force: bool = False) -> DataFrame:
    """Source (filing_type, year, period) groups absent from ``built``."""
    inv = inventory_of(read_table(spark, root, "stored_files")).filter("known")
    if built is None:
        built = spark.createDataFrame([], "filing_type string, year string, period string")
    return pending_groups(inv, built, force)


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions without a filer row in their period, per type and period."""
    filer = accepted(spark, root, "filer", K)
    txn = {kind: accepted(spark, root, kind, K) for kind in ["contrib", "receipt", "expense", "debt"]}
    return X.orphan_transactions(filer, txn)


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Rows occurring more than once, per filing type."""
    return X.duplicate_rows(read_exports(spark, root))


def late_filings(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Rows exported more than ``limit`` days after their period's first export."""
    return X.late_rows(read_exports(spark, root), limit)


def contribution_slots_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per filled amount slot of every accepted contribution row."""
    return X.contribution_slots(accepted(spark, root, "contrib"))


def period_compaction(spark: SparkSession, root: str, out: str | None = None,
                      force: bool = False) -> DataFrame:
    """Store each type's accepted rows as one data set by year and period.

    Periods already present under ``out/<type>`` are skipped unless
    ``force``; the counts and amount totals are read from the stored data.
    """
    out = out or work_dir(spark, "period_compaction")
    parts = []
    for kind in EXPORT_TABLES:
        typed = accepted(spark, root, kind)
        path = f"{out}/{kind}"
        if not force and _exists(spark, path):
            done = read_stored(spark, path, typed_schema(kind)).select("year", "period").distinct()
            typed = typed.join(done, ["year", "period"], "left_anti")
        write_table(typed, path, ["year", "period"])
        parts.append(X.period_totals(read_stored(spark, path, typed_schema(kind)), kind))
    return reduce(DataFrame.unionByName, parts)
