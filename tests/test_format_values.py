"""Hand-picked values for the format checks, trailing line breaks among them."""

from __future__ import annotations

import pytest

from filingspark.functions.formats import check
from filingspark.functions.money import to_money, valid_amount
from filingspark.sources.html import anchors, summary_page, SUMMARY_ID

VALUES = {
    "url_http": (["http://example.com", "HTTPS://a-b.example.co.uk/x?y=1", "http://localhost:8080/", "http://10.0.0.999/a",
                  "http://[::1]:80/x", "http://example.com.", "http://example.com?q"],
                 ["http://example.com\n", "http://example", "ftp://example.com", "http://-a.com", "http://a-.com/", "http://exa mple.com",
                  "http://example.com/a b", "http://example.com?", "http://.com", "example.com", "http://", ""]),
    "url_ftp": (["ftp://example.com/file", "ftps://example.com"], ["http://example.com", "ftp://example.com/x\n"]),
    "email": (["a.b+c@example.com", '"a@b"@example.com', "x@[10.0.0.255]", "X@EXAMPLE.CO"],
              ["a@example.com\n", "a@example", ".a@example.com", "a..b@example.com", "@example.com", "@[10.0.0.1]", "a@[10.0.0.256]",
               "a b@example.com", "a@b@example.com", "example.com", ""]),
    "uuid_hex": (["0" * 32, "{" + "a" * 32 + "}"], ["0" * 32 + "\n", "0" * 31, "g" * 32]),
}


@pytest.mark.parametrize("name", VALUES)
def test_values(spark, name):
    good, bad = VALUES[name]
    rows = spark.createDataFrame([(v,) for v in [*good, *bad, None]], "v string")
    found = {r.v: r.ok for r in rows.select("v", check(name)("v").alias("ok")).collect()}
    assert found == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False), None: None}


def test_amount_with_line_break_is_no_money(spark):
    row = spark.createDataFrame([("12.00\n", "12.00")], "a string, b string").select(
        valid_amount("a").alias("a"), to_money("a").alias("m"), valid_amount("b").alias("b")).first()
    assert (row.a, row.m, row.b) == (False, None, True)


# The pages below are made up for the tests.
TABLES = ("<table><tr><td>Year</td><td>2012</td></tr></table>"
          "<table><tr><td>x</td></tr><tr><td></td><td>Total</td></tr><tr><td>1{}</td><td>$5</td></tr></table>")


def test_stray_end_tag_stays_in_its_cell():
    page = f'<div id="{SUMMARY_ID}">{TABLES}</div>'
    assert summary_page(page.format("</div>")) == summary_page(page.format(""))
    assert summary_page(page.format(""))[0] == "ok"


def test_deeply_nested_page():
    assert anchors("<p>" * 5000 + '<a href="x">deep</a>') == [("deep", "x", None, False, False, False)]
    assert summary_page("<p>" * 5000)[0] == "no_summary"
