"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows.

    The row count is measured, not assumed; a larger side is returned
    unmarked and joins by shuffle.  Counting runs ``df`` once, so this is
    for sides that are cheap to evaluate (code lists, stored ledgers, a
    persisted micro-batch).  A side that is an aggregate over a large table
    is joined plainly instead: AQE materialises it once as a shuffle stage,
    measures it and broadcasts it only if it turned out small.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
