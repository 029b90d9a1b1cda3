"""Report cover page (Items A-E, Boxes 1-4) rebuilt from itemised rows.

Every amount is a sum per key ``K = (year, period, filerid)``.  Instead of
one group-by and join per item, the four narrowed tables are stacked and
aggregated once by ``K``: the map-side partial aggregate absorbs very large
filers before the shuffle, and presence counts keep the difference between
"no rows" (null) and "rows with null amounts" (0 for Boxes 2 and 3).  The
cover page has one row per filer row, so each key's aggregate row is
repeated by its filer row count instead of joining back to the filer table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.money import money_sum, null_sum
from filingspark.schemas import MONEY

K = ["year", "period", "filerid"]

# Boxes 2 and 3: (band, committee section, other section).
BANDS = [("50_to_250", "IA", "IB"), ("over_250", "IC", "ID")]

_MEASURES = {
    "src": "string", "beginning": MONEY, "monetary": MONEY, "section": "string",
    "contrib_total": MONEY, "recamt": MONEY, "expamt": MONEY,
}


def _narrow(df: DataFrame, by: list[str], src: str, **measures: Column) -> DataFrame:
    cols = [F.col(c) for c in by] + [F.lit(src).alias("src")]
    for name, dtype in _MEASURES.items():
        if name == "src":
            continue
        cols.append(measures.get(name, F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def gate(df: DataFrame, periods: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose period is in ``periods`` (all rows when None).

    ``periods`` is an aggregate with one row per reporting period; AQE
    measures it once materialised and broadcasts it when it is small,
    falling back to a shuffle join otherwise.  ``df`` should be aggregated
    already, so that such a join never moves raw rows by their few periods.
    """
    if periods is None:
        return df
    return df.join(periods.select("year", "period"), ["year", "period"], "left_semi")


def stacked_measures(filer: DataFrame | None = None, contrib: DataFrame | None = None,
                     receipt: DataFrame | None = None,
                     expense: DataFrame | None = None, by: list[str] = K) -> DataFrame:
    """Accepted typed rows of the given types as one narrow frame keyed ``by`` columns."""
    parts = []
    if filer is not None:
        parts.append(_narrow(filer, by, "filer", beginning=F.col("beginning"),
                             monetary=F.col("monetary")))
    if contrib is not None:
        parts.append(_narrow(contrib, by, "contrib", section=F.col("section"),
                             contrib_total=null_sum("contamt1", "contamt2", "contamt3")))
    if receipt is not None:
        parts.append(_narrow(receipt, by, "receipt", recamt=F.col("recamt")))
    if expense is not None:
        parts.append(_narrow(expense, by, "expense", expamt=F.col("expamt")))
    return reduce(DataFrame.unionByName, parts)


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def key_totals(stacked: DataFrame, by: list[str] = K) -> DataFrame:
    """One aggregate row per key with every cover-page sum and presence count."""
    src, section = F.col("src"), F.col("section")
    aggs = [
        _count(src == "filer").alias("n_filer"),
        _count(src == "receipt").alias("n_receipt"),
        _count(src == "expense").alias("n_expense"),
        money_sum("beginning").alias("amt_brought_fwd"),
        money_sum("monetary").alias("under_50"),
        money_sum("recamt").alias("other_rcpt"),
        money_sum("expamt").alias("total_exp"),
    ]
    for s in ["IA", "IB", "IC", "ID"]:
        aggs.append(_count((src == "contrib") & (section == s)).alias(f"n_{s}"))
        aggs.append(money_sum(F.when(section == s, F.col("contrib_total"))).alias(f"t_{s}"))
    return stacked.groupBy(*by).agg(*aggs)


def with_boxes(totals: DataFrame) -> DataFrame:
    """Adds Boxes 2 and 3 and Items B, C and E to per-key totals."""
    def band(pac: str, other: str) -> Column:
        present = (F.col(f"n_{pac}") + F.col(f"n_{other}")) > 0
        value = F.coalesce(F.col(f"t_{pac}"), F.lit(0)) + F.coalesce(F.col(f"t_{other}"), F.lit(0))
        return F.when(present, value).cast(MONEY)

    out = (totals
           .withColumn("from_50_to_250", band("IA", "IB"))
           .withColumn("over_250", band("IC", "ID")))
    out = out.withColumn("total_mon", null_sum("under_50", "from_50_to_250", "over_250",
                                               "other_rcpt").cast(MONEY))
    out = out.withColumn("total_funds_avail",
                         null_sum("amt_brought_fwd", "total_mon").cast(MONEY))
    return out.withColumn("ending_cash_bal",
                          (F.col("total_funds_avail") - F.col("total_exp")).cast(MONEY))


COVER_COLUMNS = K + ["amt_brought_fwd", "under_50", "from_50_to_250", "over_250",
                     "other_rcpt", "total_mon", "total_funds_avail", "total_exp",
                     "ending_cash_bal"]


def per_filer_row(totals: DataFrame) -> DataFrame:
    """Repeats each key's row once per filer row; keys without one vanish."""
    return (totals.filter(F.col("n_filer") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("n_filer").cast("int"))))
            .drop("_copy"))


def cover_page(filer: DataFrame, contrib: DataFrame, receipt: DataFrame,
               expense: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """The cover page: one row per accepted filer row of the given periods.

    Inputs are accepted typed rows; ``periods`` holds the complete periods.
    """
    totals = gate(key_totals(stacked_measures(filer, contrib, receipt, expense)), periods)
    return per_filer_row(with_boxes(totals)).select(*COVER_COLUMNS)


def brought_forward(filer: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Item A per key with at least one filer row."""
    return gate(filer.groupBy(*K).agg(money_sum("beginning").alias("amt_brought_fwd")), periods)


def small_contributions(filer: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Box 1 per key with at least one filer row."""
    return gate(filer.groupBy(*K).agg(money_sum("monetary").alias("under_50")), periods)


def other_receipts(receipt: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Box 4 per key with at least one receipt row."""
    return gate(receipt.groupBy(*K).agg(money_sum("recamt").alias("other_rcpt")), periods)


def expenditures(expense: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Item D per key with at least one expense row."""
    return gate(expense.groupBy(*K).agg(money_sum("expamt").alias("total_exp")), periods)


def section_totals(contrib: DataFrame, periods: DataFrame | None = None,
                   sections: list[str] | None = None) -> DataFrame:
    """Sum of all three amount slots per key and exactly-matching section."""
    sections = sections or ["IA", "IB", "IC", "ID"]
    totals = (contrib.filter(F.col("section").isin(sections))
              .groupBy(*K, "section")
              .agg(money_sum(null_sum("contamt1", "contamt2", "contamt3")).alias("total")))
    return gate(totals, periods)


def band_subtotals(contrib: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Boxes 2 and 3 per key and band with at least one row in the band."""
    totals = section_totals(contrib, periods)
    cases = F.when(F.col("section").isin("IA", "IB"), F.lit("50_to_250")).otherwise(F.lit("over_250"))
    pac = F.col("section").isin("IA", "IC")
    return (totals.withColumn("band", cases)
            .groupBy(*K, "band")
            .agg(F.coalesce(F.sum(F.when(pac, F.col("total"))), F.lit(0)).cast(MONEY).alias("pac"),
                 F.coalesce(F.sum(F.when(~pac, F.col("total"))), F.lit(0)).cast(MONEY).alias("other"))
            .withColumn("subtotal", (F.col("pac") + F.col("other")).cast(MONEY)))


# Stored tables with one row per filer row: all of its columns, and these amounts.
# Each table holds the amounts of the one before it as well.
FILER_TABLES = {
    "total_monetary_contrib_and_receipt": ["under_50", "from_50_to_250", "over_250",
                                           "other_rcpt", "total_mon"],
    "total_funds_available": ["amt_brought_fwd", "total_funds_avail"],
    "ending_cash_balance": ["total_exp", "ending_cash_bal"],
}


def key_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """The ten report tables with one row per key, from per-key totals.

    Item A, Item D, Box 1 and Box 4 come from one source each and hold the keys having rows of
    it; Boxes 2 and 3 are stored with their committee and other parts.
    """
    t = totals
    out = {
        "amount_brought_from_last_report": t.filter("n_filer > 0").select(*K, "amt_brought_fwd"),
        "total_under_50": t.filter("n_filer > 0").select(*K, "under_50"),
        "total_other_receipts": t.filter("n_receipt > 0").select(*K, "other_rcpt"),
        "total_expenditures": t.filter("n_expense > 0").select(*K, "total_exp"),
    }
    for band, pac, other in BANDS:
        name = "50_250" if band == "50_to_250" else "over_250"
        pac_v = F.coalesce(F.col(f"t_{pac}"), F.lit(0)).cast(MONEY)
        other_v = F.coalesce(F.col(f"t_{other}"), F.lit(0)).cast(MONEY)
        out[f"total_{name}_pac"] = t.filter(f"n_{pac} > 0").select(*K, F.col(f"t_{pac}").alias("pac"))
        out[f"total_{name}_other"] = t.filter(f"n_{other} > 0").select(
            *K, F.col(f"t_{other}").alias("other"))
        out[f"total_{name}"] = (t.filter(f"n_{pac} + n_{other} > 0")
                                .select(*K, pac_v.alias("pac"), other_v.alias("other"),
                                        (pac_v + other_v).cast(MONEY).alias("subtotal")))
    return out


def filer_amounts(filer: DataFrame, totals: DataFrame) -> DataFrame:
    """Accepted filer rows of the periods in ``totals``, with all amounts of ``FILER_TABLES``."""
    amounts = [c for columns in FILER_TABLES.values() for c in columns]
    return filer.join(totals.select(*K, *amounts), K).select(*filer.columns, *amounts)
