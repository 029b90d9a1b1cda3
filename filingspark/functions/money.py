"""Money text validation, typing and null-aware sums."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingspark.schemas import MONEY

# Amount text accepted as money: optional minus, digits, and optionally a
# point followed by one or two digits; nothing else.
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_amount(c: str | Column) -> Column:
    """True when the text is null or a well-formed amount."""
    c = _col(c)
    return c.isNull() | c.rlike(AMOUNT_PATTERN)


def to_money(c: str | Column) -> Column:
    """Exact decimal(18,2) value of amount text; null when not valid."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast(MONEY))


def all_valid(columns: list[str]) -> Column:
    """True when every listed amount column holds null or valid text."""
    return reduce(lambda a, b: a & b, [valid_amount(c) for c in columns])


def first_invalid(columns: list[str]) -> tuple[Column, Column]:
    """Name and text of the first amount column, in order, that is not valid."""
    name = F.coalesce(*[F.when(~valid_amount(c), F.lit(c)) for c in columns])
    value = F.coalesce(*[F.when(~valid_amount(c), F.col(c)) for c in columns])
    return name, value


def null_sum(*cols: str | Column) -> Column:
    """Row-wise sum of the non-null inputs; null only when all are null."""
    cols = [_col(c) for c in cols]
    total = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])
    return F.when(F.coalesce(*cols).isNotNull(), total)


def money_sum(c: str | Column) -> Column:
    """Aggregate sum as decimal(18,2); null when all inputs are null."""
    return F.sum(_col(c)).cast(MONEY)
