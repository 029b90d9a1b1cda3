"""Annual-summary jobs: pages to cells, roll-up, pivot, enrichment and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import annual as A
from filingspark.operators import codes as CL
from filingspark.plans.inputs import accepted
from filingspark.session import work_dir
from filingspark.sources.sinks import store, write_table
from filingspark.sources.tables import read_table


def _regular(spark: SparkSession, root: str) -> DataFrame:
    return CL.regular_cycles(read_table(spark, root, "code_lists"))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return A.parsed_pages(read_table(spark, root, "summary_pages"))


def summary_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells of every filer's latest summary page."""
    return A.summary_cells(_parsed(spark, root))


def summary_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pages and filer-years that cannot be summarised, with the reason.

    The parsed pages feed both the page and the filer-year checks, so they
    are stored once under ``out`` rather than parsed twice.
    """
    out = out or work_dir(spark, "summary_rejects")
    parsed = store(_parsed(spark, root), f"{out}/parsed_pages")
    return A.page_rejects(parsed).unionByName(
        A.year_rejects(A.summary_cells(parsed), _regular(spark, root)))


def latest_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Most recent cycle per filer-year."""
    return A.latest_cycle(summary_cells(spark, root), _regular(spark, root))


def total_or_latest(spark: SparkSession, root: str) -> DataFrame:
    """Per filer-year and metric, the totals value or the latest cycle's."""
    return A.total_or_latest(summary_cells(spark, root), _regular(spark, root))


def annual_summary_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per filer-year with the seven summary metrics."""
    return A.annual_pivot(total_or_latest(spark, root))


def filer_directory(spark: SparkSession, root: str, year: str | None = None) -> DataFrame:
    """Attributes of each filer's last accepted filer row."""
    keep = ["filerid", "year", "period", "source_file", "line_no", *A.FILER_ATTRIBUTES]
    return A.filer_directory(accepted(spark, root, "filer", keep), year)


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return A.enrich(annual_summary_pivot(spark, root), filer_directory(spark, root))


def write_annual_csv(rows: DataFrame, path: str) -> None:
    """One CSV file with a header row per year (folder ``year=<year>``).

    The annual summary has one row per filer and year, so a year's rows fit
    one writer task.
    """
    write_table(rows.repartition("year"), path, ["year"], fmt="csv", balance=False, header="true", escape='"')


def annual_summary_enriched(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Annual summary rows with filer attributes; also written as one CSV
    file set per year, with a header row."""
    out = out or work_dir(spark, "annual_summary_enriched")
    rows = store(_enriched(spark, root), f"{out}/annual_summary")
    write_annual_csv(rows, f"{out}/annual_csv")
    return rows


def annual_table_violations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Warehouse rule violations of the annual rows; valid rows replace the
    stored annual table."""
    out = out or work_dir(spark, "annual_table_violations")
    table = store(A.warehouse_names(_enriched(spark, root)), f"{out}/annual_named")
    broken = store(A.violations(table), f"{out}/violations")
    valid = table.join(broken.select("filer_id", "year").distinct(), ["filer_id", "year"], "left_anti")
    A.typed_annual(valid).write.mode("overwrite").parquet(f"{out}/annual_table")
    return broken


def annual_summary_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pages to a typed annual table.

    Parses the pages, writes one summary CSV set per year with a header,
    stores the violating rows separately, replaces the typed annual table
    with the valid rows and returns that table.
    """
    out = out or work_dir(spark, "annual_summary_load")
    regular = _regular(spark, root)
    parsed = store(_parsed(spark, root), f"{out}/parsed_pages")
    cells = store(A.summary_cells(parsed), f"{out}/cells", ["year"])
    pivot = A.annual_pivot(A.total_or_latest(cells, regular))
    enriched = store(A.enrich(pivot, filer_directory(spark, root)), f"{out}/annual_summary")
    write_annual_csv(enriched, f"{out}/annual_csv")
    table = A.warehouse_names(enriched)
    broken = store(A.violations(table), f"{out}/violations")
    valid = table.join(broken.select("filer_id", "year").distinct(), ["filer_id", "year"], "left_anti")
    typed = A.typed_annual(valid)
    typed.write.mode("overwrite").parquet(f"{out}/annual_table")
    return spark.read.schema(typed.schema).parquet(f"{out}/annual_table")


def regular_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Regular report-cycle codes with their group."""
    return _regular(spark, root)


def code_list_entries(spark: SparkSession, root: str) -> DataFrame:
    """All code-list rows with the number of times each code occurs in its list."""
    return CL.code_list_entries(read_table(spark, root, "code_lists"))
