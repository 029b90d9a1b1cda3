"""Which reporting periods have which filing types, and what is left to build.

A period ``(year, period)`` is present when any of the four required tables
has a row for it, accepted or not; a type is present in a period when its
table has a row for it.  A period is complete when all four required types
are present; only complete periods get cover pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.schemas import REQUIRED_TYPES


def type_presence(tables: dict[str, DataFrame]) -> DataFrame:
    """Per period: the set of required types present and the filer row count.

    Reads only ``year`` and ``period`` of each table; the map-side partial
    aggregate leaves one row per period and type before the shuffle.
    """
    parts = [tables[kind].select("year", "period", F.lit(kind).alias("filing_type"))
             for kind in REQUIRED_TYPES]
    rows = reduce(DataFrame.unionByName, parts)
    return (rows.groupBy("year", "period", "filing_type").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("year", "period")
            .agg(F.collect_set("filing_type").alias("present"),
                 F.coalesce(F.sum(F.when(F.col("filing_type") == "filer", F.col("n"))),
                            F.lit(0)).cast("bigint").alias("n_filer_rows")))


def missing_filings(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per present period and required type that has no rows there."""
    required = F.array(*[F.lit(t) for t in REQUIRED_TYPES])
    return (type_presence(tables)
            .select("year", "period",
                    F.explode(F.array_except(required, F.col("present"))).alias("filing_type")))


def complete_periods(tables: dict[str, DataFrame]) -> DataFrame:
    """Periods where all four required types are present, with filer row counts."""
    return (type_presence(tables)
            .filter(F.size("present") == len(REQUIRED_TYPES))
            .select("year", "period", "n_filer_rows"))


def pending_groups(source: DataFrame, built: DataFrame, force: bool = False) -> DataFrame:
    """Distinct ``(filing_type, year, period)`` of ``source`` not in ``built``.

    With ``force`` every distinct source group is pending.  Existence alone
    decides; sizes and times are not compared.
    """
    keys = ["filing_type", "year", "period"]
    groups = source.select(*keys).distinct()
    if force:
        return groups
    return groups.join(built.select(*keys).distinct(), keys, "left_anti")
