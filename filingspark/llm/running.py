"""Running totals over an order that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, group: list[str], cell: list[str], order: list[str], amounts: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``amounts``, the sum over the group's earlier rows.

    Rows are ordered by ``cell`` and then ``order``; none of the ``group`` and ``cell`` columns may
    be null.  The totals of whole cells are added up first, so a task only sorts the rows of one
    cell, however large its group is.  Rows equal in all ``order`` columns should be alike.
    """
    keys, first, earlier = [*group, *cell], Window.unboundedPreceding, {n: f"_{n}_earlier" for n in amounts}
    over_cells = Window.partitionBy(*group).orderBy(*cell).rowsBetween(first, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(first, -1)
    cells = rows.groupBy(*keys).agg(*(F.sum(amount).alias(earlier[n]) for n, amount in amounts.items()))
    cells = cells.select(*keys, *(F.coalesce(F.sum(e).over(over_cells), F.lit(0)).alias(e) for e in earlier.values()))
    return rows.join(cells, keys).withColumns(
        {n: F.col(earlier[n]) + F.coalesce(F.sum(amount).over(within), F.lit(0)) for n, amount in amounts.items()}
    ).drop(*earlier.values())
