"""Annual summaries from saved summary pages.

Cells ``(filer_id, year, label, metric, value)`` are extracted from each
filer's latest page; each filer-year is rolled up to one value per metric
(the totals row for flows, the most recent cycle for balances), pivoted to
one row per filer and year, and enriched with the filer directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.functions.text import numeric_order, sql_name
from filingspark.operators.joins import small_side
from filingspark.schemas import FILER_ATTRIBUTES, MONEY
from filingspark.sources.documents import summary_page_cells

# Metrics of the annual summary table, as normalised from the page headers,
# and the column each fills.
SUMMARY_METRICS = {
    "total_expenditures": "total_expenditures",
    "total_monetary_contributions_and_receipts": "total_monetary_contributions_and_receipts",
    "value_of_in-kind_contributions_received": "value_of_inkind_contributions_received",
    "amount_brought_forward_from_last_report": "amount_brought_forward_from_last_report",
    "ending_cash_balance": "ending_cash_balance",
    "total_funds_available": "total_funds_available",
    "unpaid_debts_and_obligations": "unpaid_debts_and_obligations",
}
METRIC_COLUMNS = list(SUMMARY_METRICS.values())


def latest_pages(pages: DataFrame) -> DataFrame:
    """Id of each filer's most recent fetch (ties go to the larger page id)."""
    return (pages.groupBy("filer_id")
            .agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
            .select("page_id"))


def money_text(c: str | Column) -> Column:
    """Money cell text as decimal: '$', ',' and white space dropped,
    parentheses meaning negative, empty text null."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.regexp_replace(c, r"(?U)[$,\s]", "")
    negative = t.rlike(r"^\(.*\)$")
    body = F.when(negative, F.regexp_extract(t, r"^\((.*)\)$", 1)).otherwise(t)
    value = F.when(body != "", body.try_cast(MONEY))
    return F.when(negative, -value).otherwise(value).cast(MONEY)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Raw cells and page status of every filer's latest page.

    Pages are parsed in the tasks that read them, and the latest ones are
    picked among the small cells, so no page text is ever shuffled.
    """
    return summary_page_cells(pages).join(latest_pages(pages), "page_id", "left_semi")


def summary_cells(parsed: DataFrame) -> DataFrame:
    """Typed cells of the latest pages.

    Pairs with an empty year are skipped; a repeated year keeps its last
    pair; a metric null in every row of its filer-year is dropped.
    """
    cells = parsed.filter(F.col("metric_name").isNotNull() & (F.col("year") != ""))
    fy = Window.partitionBy("filer_id", "year")
    cells = (cells.withColumn("_last", F.max("pair").over(fy))
             .filter(F.col("pair") == F.col("_last"))
             .select("filer_id", "year", "label", sql_name("metric_name").alias("metric"),
                     money_text("value_text").alias("value")))
    fym = Window.partitionBy("filer_id", "year", "metric")
    return (cells.withColumn("_n", F.count("value").over(fym))
            .filter(F.col("_n") > 0).drop("_n"))


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Pages without a summary element or with an odd number of tables."""
    return (parsed.filter(F.col("status").isNotNull() & (F.col("status") != "ok"))
            .select("filer_id", F.lit(None).cast("string").alias("year"),
                    F.col("status").alias("reason")))


def _flag_regular(cells: DataFrame, regular: DataFrame) -> DataFrame:
    flags = regular.select(F.col("code").alias("label"), F.lit(True).alias("is_regular")).distinct()
    return (cells.join(small_side(flags), "label", "left")
            .withColumn("is_regular", F.coalesce("is_regular", F.lit(False))))


def _year_labels(flagged: DataFrame) -> DataFrame:
    """Per filer-year: least totals label and most recent cycle label."""
    label = F.col("label")
    one_char = (F.length(label) == 1) & ~label.contains("Totals")
    return (flagged.groupBy("filer_id", "year")
            .agg(F.min(F.when(label.contains("Totals"), label)).alias("totals_label"),
                 F.coalesce(F.max(F.when(F.col("is_regular"), label)),
                            F.max(F.when(one_char, label))).alias("most_recent_cycle")))


def latest_cycle(cells: DataFrame, regular: DataFrame) -> DataFrame:
    """Most recent cycle label per filer-year, labels compared as text."""
    return (_year_labels(_flag_regular(cells, regular))
            .filter(F.col("most_recent_cycle").isNotNull())
            .select("filer_id", "year", "most_recent_cycle"))


def year_rejects(cells: DataFrame, regular: DataFrame) -> DataFrame:
    """Filer-years without a totals row, or without any usable cycle label."""
    labels = _year_labels(_flag_regular(cells, regular))
    reason = (F.when(F.col("totals_label").isNull(), F.lit("no_totals_row"))
              .when(F.col("most_recent_cycle").isNull(), F.lit("no_cycle")))
    return (labels.select("filer_id", "year", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def total_or_latest(cells: DataFrame, regular: DataFrame) -> DataFrame:
    """One value per filer-year and metric: the totals row's value when not
    null, else the value at the most recent cycle (which may be null)."""
    flagged = _flag_regular(cells, regular)
    labels = _year_labels(flagged).filter(
        F.col("totals_label").isNotNull() & F.col("most_recent_cycle").isNotNull())
    label, value = F.col("label"), F.col("value")
    return (flagged.join(labels, ["filer_id", "year"])
            .groupBy("filer_id", "year", "metric")
            .agg(F.coalesce(F.max(F.when(label == F.col("totals_label"), value)),
                            F.max(F.when(label == F.col("most_recent_cycle"), value))).alias("value"),
                 F.first("most_recent_cycle").alias("most_recent_cycle")))


def annual_pivot(rolled: DataFrame) -> DataFrame:
    """One row per filer-year with one column per annual summary metric."""
    aggs = [F.max(F.when(F.col("metric") == m, F.col("value"))).cast(MONEY).alias(col)
            for m, col in SUMMARY_METRICS.items()]
    return (rolled.groupBy("filer_id", "year")
            .agg(*aggs, F.first("most_recent_cycle").alias("most_recent_cycle")))


def filer_directory(filer: DataFrame, year: str | None = None) -> DataFrame:
    """One row per filer id: the attributes of its last filed row.

    "Last" orders by year and period as numbers, then file and line.  The
    whole row is taken from one filer row; ``max_by`` aggregates map-side,
    so filers with very many rows cost no more than others.
    """
    if year is not None:
        filer = filer.filter(F.col("year") == year)
    order = F.struct(numeric_order("year"), numeric_order("period"), "source_file", "line_no",
                     "year", "period")
    row = F.struct(*FILER_ATTRIBUTES)
    return (filer.groupBy("filerid").agg(F.max_by(row, order).alias("_row"))
            .select("filerid", *[F.col(f"_row.{a}").alias(a) for a in FILER_ATTRIBUTES]))


def enrich(pivot: DataFrame, directory: DataFrame) -> DataFrame:
    """Annual summary rows with their filer's directory attributes."""
    d = directory.withColumnRenamed("filerid", "filer_id")
    return pivot.join(d, "filer_id", "left").select(
        "filer_id", "year", *METRIC_COLUMNS, "most_recent_cycle", *FILER_ATTRIBUTES)


# Column rules of the warehouse annual table: maximum text lengths.
MAX_LENGTHS = {
    "filer_id": 9, "filer_name": 114, "address1": 47, "address2": 30, "city": 19,
    "county": 4, "state": 4, "zipcode": 10, "office": 4, "party": 4, "phone": 10,
}
NOT_NULL = ["filer_id", *METRIC_COLUMNS, "most_recent_cycle"]
INTEGER_COLUMNS = ["most_recent_cycle", "filer_type", "district"]


def warehouse_names(enriched: DataFrame) -> DataFrame:
    """Rename enriched columns to the warehouse table's names."""
    return (enriched.withColumnRenamed("filername", "filer_name")
            .withColumnRenamed("filertype", "filer_type"))


def violations(table: DataFrame) -> DataFrame:
    """One row per (filer_id, year, column) breaking a warehouse rule."""
    checks = []
    columns = list(dict.fromkeys(NOT_NULL + list(MAX_LENGTHS) + INTEGER_COLUMNS))
    for c in columns:
        rule = F.when(F.lit(c in NOT_NULL) & F.col(c).isNull(), F.lit("null"))
        if c in MAX_LENGTHS:
            rule = rule.when(F.length(F.col(c).cast("string")) > MAX_LENGTHS[c], F.lit("length"))
        if c in INTEGER_COLUMNS:
            rule = rule.when(F.col(c).isNotNull() & F.col(c).cast("string").try_cast("int").isNull(),
                             F.lit("integer"))
        checks.append(F.struct(F.lit(c).alias("column"), rule.alias("rule")))
    return (table.select("filer_id", "year", F.inline(F.array(*checks)))
            .filter(F.col("rule").isNotNull()))


def typed_annual(table: DataFrame) -> DataFrame:
    """Warehouse-typed annual rows: metrics double, cycle and codes int."""
    cols = [F.col("filer_id"), F.col("year")]
    cols += [F.col(c).cast("double").alias(c) for c in METRIC_COLUMNS]
    cols += [F.col("most_recent_cycle").try_cast("int").alias("most_recent_cycle"),
             F.col("filer_name"), F.col("filer_type").try_cast("int").alias("filer_type"),
             "address1", "address2", "city", "county", "state", "zipcode", "office", "party",
             F.col("district").try_cast("int").alias("district"), "phone"]
    return table.select(*cols)
