"""Text keys and path-derived columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: str | Column) -> Column:
    """Comparison key for a person or organisation name.

    White space runs (Unicode-aware) collapse to one space, the ends are
    trimmed and letters are upper-cased with accents kept.
    """
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def has_filer_id(c: str | Column = "filerid") -> Column:
    """True when the filer id is present and not the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def path_segment(c: str | Column, index: int) -> Column:
    """The ``index``-th '/'-separated segment of a path (1-based), or null."""
    return F.get(F.split(_col(c), "/"), index - 1)


def last_segment(c: str | Column) -> Column:
    """The last '/'-separated segment of a path."""
    return F.substring_index(_col(c), "/", -1)


def filing_type_of(name: str | Column) -> Column:
    """Filing type named by an export file: the text before the first dot,
    digits removed, lower-cased (``Contrib2.Txt`` is ``contrib``)."""
    stem = F.substring_index(_col(name), ".", 1)
    return F.lower(F.regexp_replace(stem, "[0-9]", ""))


def sql_name(c: str | Column) -> Column:
    """Column-name normalisation: lower-case, each space turned into '_'."""
    return F.translate(F.lower(_col(c)), " ", "_")


def numeric_order(c: str | Column) -> Column:
    """Sort key for year or period text compared as a number."""
    return _col(c).try_cast("int")


def strip_ws(c: str | Column) -> Column:
    """The text with leading and trailing white space (Unicode-aware) removed."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def onclick_url(c: str | Column) -> Column:
    """URL inside a JavaScript ``onclick``: the text from the first '(' to
    the next parenthesis, single quotes removed; null without the attribute."""
    c = _col(c)
    inner = F.regexp_extract(c, r"\(([^()]*)", 1)
    return F.when(c.isNotNull(), F.translate(inner, "'", ""))
