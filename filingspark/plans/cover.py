"""Cover-page jobs: Items A-E and Boxes 1-4 per filer and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.operators import cover as C
from filingspark.operators import periods as P
from filingspark.plans.inputs import accepted, complete, required_raw
from filingspark.sources.exports import accepted_amounts
from filingspark.session import work_dir
from filingspark.sources.sinks import store, write_table

K = C.K


# The thirteen stored report tables, in the order of the cover page.
REPORT_TABLES = [
    "amount_brought_from_last_report", "total_under_50", "total_50_250_pac", "total_50_250_other",
    "total_50_250", "total_over_250_pac", "total_over_250_other", "total_over_250",
    "total_other_receipts", "total_monetary_contrib_and_receipt", "total_funds_available",
    "total_expenditures", "ending_cash_balance"]

# Columns of each required type that the cover page reads.
COVER_INPUTS = {
    "filer": K + ["beginning", "monetary", "inkind"],
    "contrib": K + ["section", "contamt1", "contamt2", "contamt3"],
    "receipt": K + ["recamt"],
    "expense": K + ["expamt"],
}


def accepted_inputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Accepted, typed and narrowed cover-page inputs from raw export rows."""
    return {kind: accepted_amounts(raw[kind], kind, cols) for kind, cols in COVER_INPUTS.items()}


def cover_from_raw(raw: dict[str, DataFrame]) -> DataFrame:
    """Cover page of the complete periods among raw rows of the four types."""
    t = accepted_inputs(raw)
    return C.cover_page(t["filer"], t["contrib"], t["receipt"], t["expense"],
                        P.complete_periods(raw))


def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return accepted_inputs(required_raw(spark, root))


def cover_page(spark: SparkSession, root: str) -> DataFrame:
    """Cover page of every accepted filer row of a complete period (no writes)."""
    t = _inputs(spark, root)
    return C.cover_page(t["filer"], t["contrib"], t["receipt"], t["expense"],
                        complete(spark, root))


def cover_page_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild and store the cover pages of all complete periods.

    Stores, under ``out``: ``missing_filings`` (the types absent from each
    incomplete period), ``key_totals`` (one row per filer and period) and
    the thirteen report tables, all partitioned by year and period, so a
    rebuild replaces only the periods it writes.  Ten tables are projected
    from the totals.  Those of Items B, C and E hold every filer row with
    all its columns; Item E's has the amounts of the others too, so it is
    joined and stored first and they are projected from it.  What is
    projected is clustered by period already and needs no other shuffle.
    Returns the cover page, one row per accepted filer row, read from the
    stored totals.
    """
    out = out or work_dir(spark, "cover_page_report")
    raw = required_raw(spark, root)
    write_table(P.missing_filings(raw), f"{out}/missing_filings", ["year", "period"], whole=True)
    periods = P.complete_periods(raw)
    t = _inputs(spark, root)
    per_key = C.key_totals(C.stacked_measures(t["filer"], t["contrib"], t["receipt"], t["expense"]))
    totals = store(C.with_boxes(C.gate(per_key, periods)), f"{out}/key_totals", ["year", "period"])
    tables = C.key_tables(totals)
    filer = accepted(spark, root, "filer")
    *others, last = C.FILER_TABLES
    rows = store(C.filer_amounts(filer, totals), f"{out}/report/{last}", ["year", "period"])
    columns = filer.columns
    for name in others:
        columns = columns + C.FILER_TABLES[name]
        tables[name] = rows.select(*columns)
    for name, table in tables.items():
        write_table(table, f"{out}/report/{name}", ["year", "period"], balance=False)
    return C.per_filer_row(totals).select(*C.COVER_COLUMNS)


def report_set_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the thirteen report tables and list them with their row counts."""
    out = out or work_dir(spark, "report_set_tables")
    cover_page_report(spark, root, out)
    parts = []
    for name in REPORT_TABLES:
        stored = spark.read.parquet(f"{out}/report/{name}")
        parts.append(stored.groupBy().agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), F.lit(f"{out}/report/{name}").alias("path"),
                             "n_rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _cover_subset(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return cover_page(spark, root).select(*K, *columns)


def monetary_receipts_total(spark: SparkSession, root: str) -> DataFrame:
    """Item B per filer row with Boxes 1-4."""
    return _cover_subset(spark, root, ["under_50", "from_50_to_250", "over_250",
                                       "other_rcpt", "total_mon"])


def funds_available(spark: SparkSession, root: str) -> DataFrame:
    """Item C per filer row."""
    return _cover_subset(spark, root, ["amt_brought_fwd", "total_mon", "total_funds_avail"])


def ending_cash_balance(spark: SparkSession, root: str) -> DataFrame:
    """Item E per filer row."""
    return _cover_subset(spark, root, ["total_funds_avail", "total_exp", "ending_cash_bal"])


def brought_forward(spark: SparkSession, root: str) -> DataFrame:
    """Item A per filer and complete period."""
    return C.brought_forward(accepted(spark, root, "filer", K + ["beginning"]),
                             complete(spark, root))


def small_contributions(spark: SparkSession, root: str) -> DataFrame:
    """Box 1 per filer and complete period."""
    return C.small_contributions(accepted(spark, root, "filer", K + ["monetary"]),
                                 complete(spark, root))


def other_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Box 4 per filer and complete period."""
    return C.other_receipts(accepted(spark, root, "receipt", K + ["recamt"]),
                            complete(spark, root))


def expenditures(spark: SparkSession, root: str) -> DataFrame:
    """Item D per filer and complete period."""
    return C.expenditures(accepted(spark, root, "expense", K + ["expamt"]),
                          complete(spark, root))


def _contrib(spark: SparkSession, root: str) -> DataFrame:
    return accepted(spark, root, "contrib", K + ["section", "contamt1", "contamt2", "contamt3"])


def section_totals(spark: SparkSession, root: str) -> DataFrame:
    """Section IA-ID totals per filer and complete period."""
    return C.section_totals(_contrib(spark, root), complete(spark, root))


def band_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Boxes 2 and 3 with their committee and other parts."""
    return C.band_subtotals(_contrib(spark, root), complete(spark, root))


def missing_filings(spark: SparkSession, root: str) -> DataFrame:
    """Required filing types absent from each present period."""
    return P.missing_filings(required_raw(spark, root))


def complete_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods holding all four required filing types."""
    return complete(spark, root)
