"""Dates written as text in the exports' mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date spellings: shape of the text and the matching parse pattern.
DATE_FORMATS = [
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
]


def parse_date(c: str | Column) -> Column:
    """The calendar date the text denotes, or null when it is not one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.when(c.rlike(shape), F.try_to_date(c, fmt))
                        for shape, fmt in DATE_FORMATS])
