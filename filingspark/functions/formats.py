"""Text format checks: UUIDs, HTTP and FTP URLs, e-mail addresses.

Each check maps a column to a boolean column; null input gives null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One atom of an e-mail address before the at sign.
ATOM_PATTERN = r"\A[-A-Za-z0-9!#$%&'*+/=?^_`{}|~]+\z"
# A quoted local part: no bare quotes, backslashes or spaces, but any character after a backslash.
QUOTED_PATTERN = r'\A"([^"\\\s]|\\[^\r\n])*"\z'

UUID_HEX_PATTERN = r"\A[0-9a-fA-F]{32}\z"
# Largest 128-bit unsigned integer, the top of the integer UUID range.
UUID_INT_MAX = str(2 ** 128 - 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_hex(c: str | Column) -> Column:
    """32 hex digits once 'urn:', 'uuid:', outer braces and hyphens are removed."""
    t = F.replace(F.replace(_col(c), F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    t = F.regexp_replace(t, r"\A[{}]+|[{}]+\z", "")
    t = F.replace(t, F.lit("-"), F.lit(""))
    return F.when(_col(c).isNotNull(), t.rlike(UUID_HEX_PATTERN))


def uuid_int(c: str | Column) -> Column:
    """An integer from 0 to 2^128 - 1 (compared as digit text, since the
    range exceeds every decimal type)."""
    t = _col(c).cast("string")
    digits = F.regexp_replace(t, r"^0+(?=\d)", "")
    in_range = ((F.length(digits) < len(UUID_INT_MAX))
                | ((F.length(digits) == len(UUID_INT_MAX)) & (digits <= F.lit(UUID_INT_MAX))))
    return F.when(t.isNotNull(), t.rlike(r"\A[0-9]+\z") & in_range)


def _domain(host: Column) -> Column:
    """Two or more labels separated by dots, with at most one dot after the last."""
    labels = F.split(F.regexp_replace(host, r"\.\z", ""), r"\.", -1)
    inner = F.slice(labels, 1, F.greatest(F.size(labels) - 1, F.lit(0)))
    sound = F.forall(inner, lambda x: F.length(x).between(1, 63) & x.rlike(r"\A[A-Za-z0-9-]+\z")
                     & ~x.startswith("-") & ~x.endswith("-"))
    return (F.size(labels) >= 2) & sound & F.element_at(labels, -1).rlike(r"\A[A-Za-z0-9-]{2,}\z")


def _numbers(host: Column, most: int) -> Column:
    """Four numbers of one to three digits, none above ``most``, separated by dots."""
    parts = F.split(host, r"\.", -1)
    return (F.size(parts) == 4) & F.forall(
        parts, lambda x: x.rlike(r"\A[0-9]{1,3}\z") & (F.coalesce(x.try_cast("int"), F.lit(most + 1)) <= most))


def _colon_form(host: Column) -> Column:
    """Hex digits and colons, as IPv6 addresses are written, with or without brackets."""
    bare = F.regexp_replace(host, r"\A\[|\]\z", "")
    return bare.rlike(r"\A[0-9A-Fa-f:]+\z") & F.instr(bare, ":").between(1, F.length(bare) - 1)


def _url(c: str | Column, schemes: list[str]) -> Column:
    """Scheme, host, optional port and optional path, each checked by its own rule."""
    c = _col(c)
    at = F.instr(c, "://")
    rest = F.substr(c, at + 3)
    authority = F.regexp_extract(rest, r"\A[^/?]*", 0)
    path = F.substr(rest, F.length(authority) + 1)
    host = F.regexp_replace(authority, r":[0-9]+\z", "")
    known_host = (_domain(host) | (F.lower(host) == "localhost") | _numbers(host, 999)
                  | _colon_form(host) | _colon_form(authority))
    valid = ((at > 0) & F.lower(F.substr(c, F.lit(1), F.greatest(at - 1, F.lit(0)))).isin(schemes)
             & known_host & (path.isin("", "/") | path.rlike(r"\A\S{2,}\z")))
    return F.when(c.isNotNull(), valid)


def url_http(c: str | Column) -> Column:
    """An http or https URL."""
    return _url(c, ["http", "https"])


def url_ftp(c: str | Column) -> Column:
    """An ftp or ftps URL."""
    return _url(c, ["ftp", "ftps"])


def email(c: str | Column) -> Column:
    """A local part, an at sign, and a domain or four bracketed numbers up to 255."""
    c = _col(c)
    host = F.substring_index(c, "@", -1)
    local = F.substr(c, F.lit(1), F.greatest(F.length(c) - F.length(host) - 1, F.lit(0)))
    known_local = F.forall(F.split(local, r"\.", -1), lambda x: x.rlike(ATOM_PATTERN)) | local.rlike(QUOTED_PATTERN)
    literal = host.startswith("[") & host.endswith("]") & _numbers(F.regexp_replace(host, r"\A\[|\]\z", ""), 255)
    return F.when(c.isNotNull(), c.contains("@") & known_local & (_domain(host) | literal))


FORMATS: dict[str, Callable[[str | Column], Column]] = {
    "uuid_hex": uuid_hex,
    "uuid_int": uuid_int,
    "url_http": url_http,
    "url_ftp": url_ftp,
    "email": email,
}


def check(fmt: str) -> Callable[[str | Column], Column]:
    """The check for format ``fmt``; an unknown name is an error."""
    try:
        return FORMATS[fmt]
    except KeyError:
        raise ValueError(f"unknown format {fmt!r}; known: {sorted(FORMATS)}") from None
