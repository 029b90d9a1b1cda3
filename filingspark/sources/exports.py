"""Binding raw export rows to typed columns and splitting off bad rows.

A row is *dropped* when its filer id is null or empty, *rejected* when some
amount text is not valid money, and *accepted* otherwise.  Accepted rows get
decimal(18,2) amounts; every other column stays text exactly as exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.money import all_valid, first_invalid, to_money
from filingspark.functions.text import has_filer_id
from filingspark.schemas import AMOUNT_COLUMNS, typed_columns

ACCEPTED, REJECTED, DROPPED = "accepted", "rejected", "dropped"


def row_status(kind: str) -> Column:
    """'dropped', 'accepted' or 'rejected' for a raw row of ``kind``."""
    return (F.when(~has_filer_id("filerid"), F.lit(DROPPED))
            .when(all_valid(AMOUNT_COLUMNS[kind]), F.lit(ACCEPTED))
            .otherwise(F.lit(REJECTED)))


def accepted_filter(kind: str) -> Column:
    """Predicate selecting the accepted rows of ``kind``."""
    return has_filer_id("filerid") & all_valid(AMOUNT_COLUMNS[kind])


def typed_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Accepted rows of ``kind`` with money columns typed, in typed-table order."""
    amounts = AMOUNT_COLUMNS[kind]
    out = []
    for name in typed_columns(kind):
        out.append(to_money(name).alias(name) if name in amounts else F.col(name))
    return raw.filter(accepted_filter(kind)).select(*out)


def accepted_amounts(raw: DataFrame, kind: str, keep: list[str]) -> DataFrame:
    """Accepted rows of ``kind`` narrowed to ``keep``; amount columns typed."""
    amounts = AMOUNT_COLUMNS[kind]
    cols = [to_money(c).alias(c) if c in amounts else F.col(c) for c in keep]
    return raw.filter(accepted_filter(kind)).select(*cols)


def rejected_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Rows with a filer id whose amount text is not valid, with the first
    offending column and its text."""
    bad_column, bad_value = first_invalid(AMOUNT_COLUMNS[kind])
    return (raw.filter(has_filer_id("filerid") & ~all_valid(AMOUNT_COLUMNS[kind]))
            .select(F.lit(kind).alias("filing_type"), "year", "period", "filerid",
                    "source_file", "line_no", bad_column.alias("bad_column"),
                    bad_value.alias("bad_value")))


def oversized_amounts(raw: DataFrame, kind: str) -> DataFrame:
    """Valid amounts of accepted rows that are too large for their typed
    column, where they are null: (filing_type, year, period, filerid,
    source_file, line_no, column, text)."""
    amounts = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in AMOUNT_COLUMNS[kind]])
    return (raw.filter(accepted_filter(kind))
            .select(F.lit(kind).alias("filing_type"), "year", "period", "filerid", "source_file", "line_no", F.inline(amounts))
            .filter(F.col("text").isNotNull() & to_money("text").isNull()))


def status_counts(raw: DataFrame, kind: str) -> DataFrame:
    """Accepted, rejected and dropped row counts per year and period."""
    status = row_status(kind)
    return (raw.select("year", "period", status.alias("status"))
            .groupBy("year", "period")
            .agg(F.count(F.when(F.col("status") == ACCEPTED, 1)).alias("accepted"),
                 F.count(F.when(F.col("status") == REJECTED, 1)).alias("rejected"),
                 F.count(F.when(F.col("status") == DROPPED, 1)).alias("dropped"))
            .select(F.lit(kind).alias("filing_type"), "year", "period",
                    "accepted", "rejected", "dropped"))
