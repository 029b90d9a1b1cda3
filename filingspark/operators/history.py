"""Filer rows over time: amendments, attribute versions and the directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.text import numeric_order
from filingspark.schemas import FILER_ATTRIBUTES

K = ["year", "period", "filerid"]


def amended_latest(filer: DataFrame) -> DataFrame:
    """Per filer and period: row counts and the row standing after amendments
    (the last in file order)."""
    chosen = F.max_by(F.struct("ammend", "beginning", "monetary", "inkind"),
                      F.struct("source_file", "line_no"))
    return (filer.groupBy(*K)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("ammend") == "Y", F.lit(1))).alias("n_amended"),
                 chosen.alias("_row"))
            .select(*K, "n_rows", "n_amended", "_row.ammend", "_row.beginning",
                    "_row.monetary", "_row.inkind"))


def attribute_history(filer: DataFrame) -> DataFrame:
    """Versions of each filer's 12 attributes with validity ranges.

    A version starts at a filer's first row and at every row whose
    attributes differ (nulls equal) from the previous row's.  The window
    holds one filer's rows, which grow with the number of periods only.
    """
    w = Window.partitionBy("filerid").orderBy(numeric_order("year"), numeric_order("period"),
                                              "source_file", "line_no")
    same = reduce(lambda a, b: a & b,
                  [F.col(a).eqNullSafe(F.lag(a).over(w)) for a in FILER_ATTRIBUTES])
    first = F.row_number().over(w) == 1
    starts = (filer.withColumn("_start", (first | ~same).cast("int"))
              .withColumn("version", F.sum("_start").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
              .filter(F.col("_start") == 1))
    v = Window.partitionBy("filerid").orderBy("version")
    return (starts.select(
        "filerid", "version",
        F.col("year").alias("from_year"), F.col("period").alias("from_period"),
        F.lead("year").over(v).alias("to_year"), F.lead("period").over(v).alias("to_period"),
        F.lead("version").over(v).isNull().alias("is_current"),
        *FILER_ATTRIBUTES))


def merge_history(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge filer rows of later periods into a stored history.

    Returns the changed part of the history: closed versions in ``stored``
    pass through unchanged, each touched filer's current version is
    re-opened with the new rows, and versions are numbered on from it.
    ``stored`` may hold only the current versions.  Rows must be later than
    everything already stored for their filer.
    """
    closed = stored.filter(~F.col("is_current"))
    current = stored.filter(F.col("is_current"))
    seed = current.select(
        "filerid", F.col("from_year").alias("year"), F.col("from_period").alias("period"),
        F.lit("").alias("source_file"), F.lit(-1).cast("bigint").alias("line_no"),
        *FILER_ATTRIBUTES, (F.col("version") - 1).alias("_base"))
    touched = new_rows.select("filerid").distinct()
    base = current.select("filerid", (F.col("version") - 1).alias("_base"))
    rows = (seed.join(touched, "filerid", "left_semi").drop("_base")
            .unionByName(new_rows.select("filerid", "year", "period", "source_file", "line_no",
                                         *FILER_ATTRIBUTES)))
    rebuilt = (attribute_history(rows)
               .join(base, "filerid", "left")
               .withColumn("version", (F.col("version") + F.coalesce("_base", F.lit(0))).cast("int"))
               .drop("_base"))
    untouched = current.join(touched, "filerid", "left_anti")
    return closed.unionByName(untouched).unionByName(rebuilt.select(*stored.columns))


def latest_versions(stored: DataFrame) -> DataFrame:
    """Each filer's versions as the last ``merge`` that wrote them left them.

    More rows never leave a filer with fewer versions, so none is out of date.
    """
    row = F.struct(*[c for c in stored.columns if c != "merge"])
    return (stored.groupBy("filerid", "version").agg(F.max_by(row, "merge").alias("_row"))
            .select("_row.*"))


DIRECTORY_ORDER = ["last_year", "last_period", "last_file", "last_line"]


def directory_candidates(filer: DataFrame) -> DataFrame:
    """Filer rows as directory entries carrying their ordering position."""
    return filer.select("filerid", *FILER_ATTRIBUTES,
                        F.col("year").alias("last_year"), F.col("period").alias("last_period"),
                        F.col("source_file").alias("last_file"), F.col("line_no").alias("last_line"))


def upsert_directory(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The directory after merging ``incoming`` entries: per filer the entry
    latest by year, period (as numbers), file and line wins.  Re-applying
    entries already merged changes nothing."""
    entries = incoming if stored is None else stored.unionByName(incoming)
    order = F.struct(numeric_order("last_year"), numeric_order("last_period"), "last_file",
                     "last_line", "last_year", "last_period")
    row = F.struct(*FILER_ATTRIBUTES, *DIRECTORY_ORDER)
    return (entries.groupBy("filerid").agg(F.max_by(row, order).alias("_row"))
            .select("filerid", *[F.col(f"_row.{c}").alias(c) for c in FILER_ATTRIBUTES + DIRECTORY_ORDER]))
